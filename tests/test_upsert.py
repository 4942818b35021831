"""The snapshot merge is repeatable and rewrites only the dates it touches."""

from __future__ import annotations

import glob
import os

from chargewell import jobs
from tests.conftest import lake


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_twice_and_after_a_rebuild_gives_the_same_fact(spark):
    lake_dir = lake("sf0.001")
    first = _rows(jobs.upsert_occupancy_days(spark, lake_dir))
    assert _rows(jobs.upsert_occupancy_days(spark, lake_dir)) == first
    jobs.build_occupancy_day(spark, lake_dir)          # back to the history alone
    assert _rows(jobs.upsert_occupancy_days(spark, lake_dir)) == first


def test_merge_leaves_dates_without_new_samples_alone(spark):
    lake_dir = lake("sf0.01")
    jobs.upsert_occupancy_days(spark, lake_dir)
    fact = jobs._lakehouse(spark, lake_dir).warehouse.path(jobs.TABLES["day"]).removeprefix("file:")
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{fact}/run=*/date=*/*.parquet")}
    jobs.upsert_occupancy_days(spark, lake_dir)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{fact}/run=*/date=*/*.parquet")}
    new_dates = {p.split("date=")[1].split("/")[0] for p in set(after) - set(before)}
    assert before.items() <= after.items(), "a written file changed"
    every = {p.split("date=")[1].split("/")[0] for p in before}
    assert new_dates < every, "the repeated merge rewrote every date"


def test_a_result_stays_readable_when_the_merge_replaces_the_table(spark):
    lake_dir = lake("sf0.001")
    built = jobs.build_occupancy_day(spark, lake_dir)
    rows = _rows(built)
    jobs.upsert_occupancy_days(spark, lake_dir)
    assert _rows(built) == rows
