"""Jobs that start together on an empty warehouse return what each returns alone."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from chargewell import jobs
from chargewell.lake import WAREHOUSE_CONF, Warehouse
from chargewell.sources import feeds
from tests.conftest import lake

TOGETHER = [jobs.daily_activity, jobs.evse_arrivals, jobs.occupancy_day_legacy_join, jobs.build_occupancy_day,
            jobs.daily_average_charging_stations_occupancy, jobs.canton_sum_charging_stations_occupancy]


def _rows(spark, job):
    return sorted(map(str, job(spark, lake("sf0.001")).collect()))


def test_ingests_at_once_append_each_file_once(spark, scratch_dir):
    spark.conf.set(WAREHOUSE_CONF, scratch_dir)
    try:
        with ThreadPoolExecutor(3) as pool:
            list(pool.map(lambda _: _rows(spark, jobs.ingest_status_snapshots), range(3)))
        want = feeds.flatten_status_snapshots(spark.read.parquet(f"{lake('sf0.001')}/status_snapshots.parquet"))
        store = Warehouse.for_lake(spark, lake("sf0.001"))
        runs = store.fs.names(store.path("status_lake/_ledger"))
        for _ in range(2):  # another run appends nothing
            assert _rows(spark, jobs.ingest_status_snapshots) == sorted(map(str, want.select(*feeds.STATUS_HISTORY_COLUMNS).collect()))
            assert store.fs.names(store.path("status_lake/_ledger")) == runs
    finally:
        spark.conf.unset(WAREHOUSE_CONF)


def test_six_jobs_at_once(spark, scratch_dir):
    spark.conf.set(WAREHOUSE_CONF, f"{scratch_dir}/together")
    try:
        with ThreadPoolExecutor(len(TOGETHER)) as pool:
            together = list(pool.map(lambda job: _rows(spark, job), TOGETHER))
        spark.conf.set(WAREHOUSE_CONF, f"{scratch_dir}/alone")
        assert together == [_rows(spark, job) for job in TOGETHER]
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
