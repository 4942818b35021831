"""The sample table follows an append-only status history file by file."""

from __future__ import annotations

import glob
import os

from chargewell.lake import Warehouse
from chargewell.operators.samples import merge_sample_tables, sample_table
from tests.helpers import stamp, status_rows

FIRST = [
    ("A", "Available", stamp("2024-04-01", "10:00")),
    ("A", "Occupied", stamp("2024-04-01", "11:00")),
    ("B", "Occupied", stamp("2024-04-01", "11:00")),
    ("A", "Occupied", stamp("2024-04-02", "10:00")),
    ("B", None, stamp("2024-04-02", "10:00")),
]
SECOND = [
    ("A", "Occupied", stamp("2024-04-02", "10:00")),    # a copy of a folded poll
    ("B", "Occupied", stamp("2024-04-02", "10:00")),    # completes a record that was NULL
    ("A", "Available", stamp("2024-04-02", "09:00")),   # a poll that landed late
    ("C", "Occupied", stamp("2024-04-03", "08:00")),    # a new day
]


def _rows(df):
    return sorted((r.evse_id, r.ts, r.occupied, r.date) for r in df.collect())


def _files(folder, date):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{folder}/run=*/date={date}/*.parquet")}


def test_new_files_fold_into_touched_dates_only(spark, scratch_dir):
    source = f"{scratch_dir}/lake/status_history.parquet"
    status_rows(spark, FIRST).coalesce(1).write.mode("append").parquet(source)
    warehouse = Warehouse(spark, f"{scratch_dir}/wh")

    def table():
        return warehouse.appended("samples", source, sample_table, merge_sample_tables, "date")

    first = _rows(table())
    assert first == _rows(sample_table(status_rows(spark, FIRST)))
    data = warehouse.path("samples")
    untouched = _files(data, "2024-04-01")
    assert untouched

    status_rows(spark, SECOND).coalesce(1).write.mode("append").parquet(source)
    folded = _rows(table())
    assert folded == _rows(sample_table(status_rows(spark, FIRST + SECOND)))
    assert _files(data, "2024-04-01") == untouched
    assert _rows(table()) == folded                       # nothing new: read as it is


def test_changed_source_is_rebuilt(spark, scratch_dir):
    source = f"{scratch_dir}/lake/status_history.parquet"
    status_rows(spark, FIRST).coalesce(1).write.mode("overwrite").parquet(source)
    warehouse = Warehouse(spark, f"{scratch_dir}/wh")

    def table():
        return warehouse.appended("samples", source, sample_table, merge_sample_tables, "date")

    table().count()
    # the history is replaced, not appended to: folded files vanished
    status_rows(spark, SECOND).coalesce(1).write.mode("overwrite").parquet(source)
    assert _rows(table()) == _rows(sample_table(status_rows(spark, SECOND)))


def test_day_pieces_follow_changed_sample_dates(spark, scratch_dir):
    from chargewell.operators.samples import daily_activity, daily_activity_of_pieces, day_pieces

    source = f"{scratch_dir}/lake/status_history.parquet"
    status_rows(spark, FIRST).coalesce(1).write.mode("append").parquet(source)
    warehouse = Warehouse(spark, f"{scratch_dir}/wh")

    def pieces():
        warehouse.appended("samples", source, sample_table, merge_sample_tables, "date")
        return warehouse.partitionwise("day_pieces", "samples", "date",
                                       day_pieces)

    pieces().count()
    data = warehouse.path("day_pieces")
    untouched = _files(data, "2024-04-01")
    status_rows(spark, SECOND).coalesce(1).write.mode("append").parquet(source)
    got = sorted(tuple(r) for r in daily_activity_of_pieces(pieces()).collect())
    want = sorted(tuple(r) for r in daily_activity(sample_table(status_rows(spark, FIRST + SECOND))).collect())
    assert got == want
    assert _files(data, "2024-04-01") == untouched


def test_packed_days_hold_the_same_samples_and_pieces(spark):
    from chargewell.operators.samples import (day_flips, day_pieces, merge_sample_days, packed_flips, packed_pieces,
                                              sample_days, unpacked)
    odd = [("D", "Occupied", s) for s in ("20240230-100000", "20240401-240000", "20240401-10000", " 0240401-100000", "09990101-000001", None)]
    turns = [("E", "Occupied" if i % 3 else "Unknown", stamp("2024-04-03", f"{i:02}:30")) for i in range(24)]
    first, second = [status_rows(spark, rows) for rows in (FIRST + odd + turns[::2], SECOND + odd + turns[1::2] + FIRST)]
    samples = sample_table(first.union(second))
    for days in (sample_days(first.union(second)), merge_sample_days(sample_days(first), sample_days(second))):
        assert _rows(unpacked(days)) == _rows(samples)
        for packed, plain in ((packed_pieces(days), day_pieces(samples)), (packed_flips(days), day_flips(samples))):
            assert sorted(map(tuple, packed.select(plain.columns).collect())) == sorted(map(tuple, plain.collect()))


def test_samples_are_moved_once_and_packed(spark, scratch_dir):
    from chargewell.operators.samples import packed_flips, packed_pieces, sample_days
    days = sample_days(status_rows(spark, FIRST))
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    days.write.parquet(f"{scratch_dir}/days")
    for work in (packed_pieces, packed_flips):
        assert "Exchange" not in work(spark.read.parquet(f"{scratch_dir}/days"))._jdf.queryExecution().executedPlan().toString()
