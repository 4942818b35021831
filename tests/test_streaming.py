"""Streaming jobs over files that land in steps, with copies, late data and
restarts from the checkpoint; each final result equals the batch result."""

from __future__ import annotations

import datetime as dt
import os

from chargewell import jobs
from chargewell.operators.samples import arrivals, daily_activity
from chargewell.streaming import arrivals as stream_arrivals
from tests.conftest import lake


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _page(name, records):
    return (f"status/2024/04/29/status_{name}_p000000.json", [("OP", "Op", records)])


def _rows(items):
    return [("OP", "Op", e, s, d) for e, s, d in items]


def test_streams_read_a_table_stored_as_a_folder(spark, scratch_dir):
    one, parts = lake("sf0.001"), os.path.join(scratch_dir, "lake")
    for table in ("status_history", "status_snapshots"):
        spark.read.parquet(f"{one}/{table}.parquet").repartition(3).write.parquet(f"{parts}/{table}.parquet")
    for job in (jobs.stream_status_ingest, jobs.stream_daily_occupancy, jobs.stream_arrivals):
        assert sorted(map(str, job(spark, parts).collect())) == sorted(map(str, job(spark, one).collect()))
