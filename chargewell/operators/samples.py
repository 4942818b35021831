"""Status samples and the sessions they form.

A *sample* is one reading of one charge point (EVSE) at one poll time.  An
*arrival* is an ``Occupied`` sample whose previous sample of the same EVSE is
not ``Occupied`` or does not exist.

Layout of the work, chosen so that no single task holds an unbounded group:

1. ``sample_days`` drops incomplete rows and packs each EVSE's samples of a UTC
   day into one row, partly before the shuffle.  Samples are moved once, as one
   number each, and whatever looks at single days needs no further shuffle.
2. ``packed_pieces`` reduces each day to counts, its opening and closing status
   and its first instant, from that day's samples alone, so a date's pieces can
   be recomputed on their own.
3. ``link_days`` resolves the carry-over between days on the per-day rows
   (one row per EVSE and day, a tiny fraction of the samples), ordering each
   EVSE's days.

``status_samples`` and ``day_pieces`` do the same on one row per sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewell.functions.codes import OCCUPIED
from chargewell.functions.time import day_date, poll_digits, poll_time, utc_date

AVAILABLE = "Available"
SLICES = 8  # parts of a date that are written by tasks of their own
PACKED_DAYS = "evse_id string, codes array<int>, pattern string, date date"


def _typed_rows(history: DataFrame) -> DataFrame:
    """Complete status rows as (evse_id, ts, is_occupied)."""
    return (history
            .where(F.col("EvseID").isNotNull() & F.col("EVSEStatus").isNotNull()
                   & F.col("datetime").isNotNull())
            .select(F.col("EvseID").alias("evse_id"), poll_time(F.col("datetime")).alias("ts"),
                    (F.col("EVSEStatus") == F.lit(OCCUPIED)).alias("is_occupied"))
            .where(F.col("ts").isNotNull()))


def status_samples(history: DataFrame) -> DataFrame:
    """Status rows -> one sample per (evse_id, ts) with an ``occupied`` flag.

    Rows missing EvseID, EVSEStatus or a readable datetime are dropped.  A
    (EVSE, time) with several statuses is occupied if any of them is exactly
    ``Occupied``.
    """
    return (_typed_rows(history)
            .groupBy("evse_id", "ts")
            .agg(F.bool_or("is_occupied").alias("occupied")))


def combined_status() -> Column:
    """The status of one (EVSE, time) with several rows: ``Occupied`` if any says
    so, else the smallest in binary text order.  Combining results again in any
    order gives the same."""
    return (F.when(F.bool_or(F.col("status") == F.lit(OCCUPIED)), F.lit(OCCUPIED))
            .otherwise(F.min("status")).alias("status"))


def status_readings(history: DataFrame) -> DataFrame:
    """Complete status rows as (evse_id, ts, status); works on batch and stream."""
    return (history.select(F.col("EvseID").alias("evse_id"), poll_time(F.col("datetime")).alias("ts"),
                           F.col("EVSEStatus").alias("status"))
            .dropna())


def date_layout(rows: DataFrame) -> DataFrame:
    """Rows with ``date`` and ``evse_id`` laid out for a write partitioned by date.

    Each date goes to at most ``SLICES`` tasks, so that it has few files and a large
    one is still shared out.  Files are sorted by EVSE, which keeps their EVSE
    statistics narrow.
    """
    return (rows.repartition("date", F.pmod(F.xxhash64("evse_id"), F.lit(SLICES)))
            .sortWithinPartitions("date", "evse_id"))


def sample_days(history: DataFrame) -> DataFrame:
    """Complete status rows, packed into one row per EVSE and UTC day.

    Columns: evse_id, codes, pattern, date.  ``codes`` has a number for each sample in
    order of time: four times its second of the day, plus 0 if it is occupied, 2 if it is
    available, 1 or 3 for statuses before or after that in binary text order.  The least
    counts if a time has several, as in ``combined_status``.  ``pattern`` has a 1 for
    each occupied sample and a 0 for each other one.
    """
    status = F.col("EVSEStatus")
    rank = F.when(status == OCCUPIED, 0).when(status < AVAILABLE, 1).when(status == AVAILABLE, 2).otherwise(3)
    return repacked(history.where(F.col("EvseID").isNotNull() & status.isNotNull())
                    .select(F.col("EvseID").alias("evse_id"), poll_digits(F.col("datetime")).alias("digits"), rank.alias("rank"))
                    .mapInArrow(_by_day, "evse_id string, day int, codes array<int>")
                    .select("evse_id", day_date(F.col("day")).alias("date"), "codes").where("date is not null"))


def merge_sample_days(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Fold new packed days into existing ones; folding the same ones twice changes nothing."""
    return repacked(existing.select("evse_id", "date", "codes").unionByName(new.select("evse_id", "date", "codes")))


def repacked(days: DataFrame) -> DataFrame:
    """Codes (evse_id, date, codes), in several rows for an EVSE and date perhaps, as
    packed days in ``date_layout``."""
    return (date_layout(days.select("evse_id", "date", "codes")).mapInArrow(_one_row_a_day, PACKED_DAYS)
            .sortWithinPartitions("date", "evse_id"))


def _tables(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Batches put together until their columns have ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield pa.Table.from_batches(held)
            held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Samples (evse_id, digits of the stamp, rank) that stand near each other, by EVSE and day yyyymmdd."""
    for table in _tables(batches, 1 << 25):
        table = table.filter(pc.is_valid(table["digits"]))
        digits = table["digits"].to_numpy()
        hour, minute, second = digits // 10000 % 100, digits // 100 % 100, digits % 100
        code = (hour * 3600 + minute * 60 + second) * 4 + table["rank"].to_numpy()
        samples = pa.table([table["evse_id"], pa.array((digits // 1000000).astype(np.int32)), pa.array(code.astype(np.int32))], ["evse_id", "day", "code"])
        samples = samples.filter(pa.array((hour < 24) & (minute < 60) & (second < 60)))
        days = samples.group_by(["evse_id", "day"], use_threads=False).aggregate([("code", "list")])
        yield from days.select(["evse_id", "day", "code_list"]).rename_columns(["evse_id", "day", "codes"]).to_batches(1 << 14)


def _one_row_a_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all successive rows of an EVSE and date, with one code for each time."""
    rest = None
    for table in _tables(batches, 1 << 24):
        table = (table if rest is None else pa.concat_tables([rest, table])).combine_chunks()
        ids, dates = [table[c].combine_chunks() for c in ("evse_id", "date")]
        begins = np.flatnonzero(np.append(True, pc.or_(pc.not_equal(ids[1:], ids[:-1]), pc.not_equal(dates[1:], dates[:-1])).to_numpy(False)))
        rest = table.slice(begins[-1])  # the last day may go on in the next table
        if len(begins) > 1:
            yield from _packed(table.slice(0, begins[-1]), begins[:-1])
    if rest is not None:
        yield from _packed(rest, np.zeros(1, np.int64))


def _packed(table: pa.Table, begins: np.ndarray) -> list[pa.RecordBatch]:
    """Packed days of a table whose days begin at the given rows."""
    codes = table["codes"].combine_chunks()
    row = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(table))))
    # day and code in one number, so that a sort puts both in order
    both = np.sort((np.repeat(row, pc.list_value_length(codes).to_numpy(False)) << 32) + codes.flatten().to_numpy(False))
    both = both[np.append(True, both[1:] >> 2 != both[:-1] >> 2)[:len(both)]]
    code, ends = (both & 0xFFFFFFFF).astype(np.int32), pa.array(np.searchsorted(both >> 32, np.arange(len(begins) + 1)).astype(np.int32))
    digits = np.where(code & 3 == 0, ord("1"), ord("0")).astype(np.uint8)
    days = table.take(pa.array(begins))
    return pa.table([days["evse_id"], pa.ListArray.from_arrays(ends, pa.array(code)),
                     pa.StringArray.from_buffers(len(begins), ends.buffers()[1], pa.py_buffer(digits)), days["date"]],
                    ["evse_id", "codes", "pattern", "date"]).to_batches(1 << 14)


def unpacked(days: DataFrame) -> DataFrame:
    """The samples of packed days: evse_id, ts, occupied, date."""
    return (days.select("evse_id", "date", F.explode("codes").alias("code"))
            .select("evse_id", code_time(F.col("code")).alias("ts"), (F.col("code") % 4 == 0).alias("occupied"), "date"))


def code_time(code: Column) -> Column:
    """The instant of a packed sample of the day ``date``."""
    return F.timestamp_seconds(F.unix_date("date").cast("long") * 86400 + F.shiftright(code, 2))


def _occurrences(text: str) -> Column:
    """How often two characters that differ follow each other in the pattern."""
    return F.expr(f"(length(pattern) - length(replace(pattern, '{text}', ''))) div 2")


def packed_pieces(days: DataFrame, *more: str) -> DataFrame:
    """``day_pieces`` of packed days, with the columns ``more``; every row is worked out by itself."""
    return days.select("evse_id", "date", F.expr("cast(length(replace(pattern, '0', '')) as long)").alias("day_occupancy"),
                       _occurrences("01").alias("inner_arrivals"), F.startswith("pattern", F.lit("1")).alias("opens_occupied"),
                       F.endswith("pattern", F.lit("1")).alias("closes_occupied"), code_time(F.get("codes", F.lit(0))).alias("first_ts"), *more)


def packed_arrivals(days: DataFrame) -> DataFrame:
    """``packed_pieces`` with the times of the inner arrivals as array ``arrivals``."""
    inner = F.filter("codes", lambda code, i: (i > 0) & (code % 4 == 0) & (F.get("codes", i - 1) % 4 != 0))
    return packed_pieces(days.withColumn("arrivals", F.transform(inner, code_time)), "arrivals")


def packed_flips(days: DataFrame) -> DataFrame:
    """``day_flips`` of packed days; every row is worked out by itself."""
    return days.select("evse_id", "date", F.length("pattern").cast("long").alias("samples"), (_occurrences("01") + _occurrences("10")).alias("flips"))


def sample_layout(samples: DataFrame) -> DataFrame:
    """Samples (evse_id, ts, occupied) with their UTC ``date`` in ``date_layout``,
    sorted by time within each EVSE."""
    return (samples
            .withColumn("date", utc_date(F.col("ts")))
            .repartitionByRange("date", "evse_id")
            .sortWithinPartitions("date", "evse_id", "ts"))


def sample_table(history: DataFrame) -> DataFrame:
    """``status_samples`` laid out by ``sample_layout``.

    Copies are merged (partially before the shuffle) before the range
    layout, so its bounds are sampled from the merged rows, not the raw input.
    """
    return sample_layout(status_samples(history))


def merge_sample_tables(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Fold new samples into existing ones; a (EVSE, time) in both counts once
    and is occupied if either says so.  Folding the same rows twice changes
    nothing."""
    both = (existing.select("evse_id", "ts", "occupied")
            .unionByName(new.select("evse_id", "ts", "occupied")))
    return sample_layout(both.groupBy("evse_id", "ts").agg(F.bool_or("occupied").alias("occupied")))


def _marked_samples(samples: DataFrame) -> DataFrame:
    """Samples with their UTC date and the previous sample's status that day."""
    within_day = Window.partitionBy("evse_id", "date").orderBy("ts")
    return (samples
            .withColumn("date", utc_date(F.col("ts")))
            .withColumn("prev_occupied", F.lag("occupied").over(within_day)))


def _piece() -> list[Column]:
    return [F.count_if("occupied").alias("day_occupancy"),
            F.count_if(F.col("occupied") & ~F.col("prev_occupied")).alias("inner_arrivals"),
            F.bool_or(F.col("prev_occupied").isNull() & F.col("occupied")).alias("opens_occupied"),
            F.max_by("occupied", "ts").alias("closes_occupied"),
            F.min("ts").alias("first_ts")]


def day_pieces(samples: DataFrame) -> DataFrame:
    """One row per EVSE and UTC day, from that day's samples alone.

    Columns: evse_id, date, day_occupancy (occupied samples), inner_arrivals
    (arrivals after the day's first sample), opens_occupied,
    closes_occupied, first_ts.  A day's row depends on no other day, so the
    rows of a date can be recomputed from that date's samples.
    """
    return _marked_samples(samples).groupBy("evse_id", "date").agg(*_piece())


def link_days(pieces: DataFrame) -> DataFrame:
    """Resolve the carry-over between an EVSE's sample days on ``day_pieces`` rows.

    A day's first sample is an arrival when it is occupied and the EVSE's
    previous sample day closed unoccupied (or there is none).  Columns:
    evse_id, date, day_occupancy, day_cars, first_ts, opens_arrival,
    closes_occupied.
    """
    by_evse = Window.partitionBy("evse_id").orderBy("date")
    prev_close = F.lag("closes_occupied").over(by_evse)
    opens_arrival = F.col("opens_occupied") & ~F.coalesce(prev_close, F.lit(False))
    return (pieces
            .withColumn("opens_arrival", opens_arrival)
            .withColumn("day_cars", F.col("inner_arrivals")
                        + F.when(F.col("opens_arrival"), F.lit(1)).otherwise(F.lit(0)))
            .select("evse_id", "date", "day_occupancy", "day_cars", "first_ts",
                    "opens_arrival", "closes_occupied"))


def day_summaries(samples: DataFrame) -> DataFrame:
    """One row per EVSE and UTC day that has samples, carry-over resolved.

    Columns: evse_id, date, day_occupancy (occupied samples), day_cars
    (arrivals, carry-over from the previous sample day resolved), first_ts,
    opens_arrival (whether the day's first sample is an arrival).
    """
    return link_days(day_pieces(samples))


def daily_activity(samples: DataFrame) -> DataFrame:
    """Arrivals and occupied samples per EVSE and UTC day (days with >= 1 occupied).

    Columns: evse_id string, date date, day_cars bigint, day_occupancy bigint.
    """
    return daily_activity_of_pieces(day_pieces(samples))


def daily_activity_of_pieces(pieces: DataFrame) -> DataFrame:
    """``daily_activity`` from stored ``day_pieces`` rows."""
    return (link_days(pieces)
            .where(F.col("day_occupancy") >= 1)
            .select("evse_id", "date",
                    F.col("day_cars").cast("bigint").alias("day_cars"),
                    F.col("day_occupancy").cast("bigint").alias("day_occupancy")))


def arrivals(samples: DataFrame, pieces: DataFrame | None = None) -> DataFrame:
    """Every arrival: columns evse_id, arrival_time.

    Arrivals inside a day come straight from the ordered samples; a day's
    first sample is an arrival when the previous sample day closed
    unoccupied, which the per-day rows decide.  ``pieces`` may give stored
    ``day_pieces`` of the same samples, which saves computing them again.
    """
    marked = _marked_samples(samples)
    inner = (marked.where(F.col("occupied") & ~F.col("prev_occupied"))
             .select("evse_id", F.col("ts").alias("arrival_time")))
    days = link_days(pieces if pieces is not None else day_pieces(samples))
    opening = (days.where(F.col("opens_arrival"))
               .select("evse_id", F.col("first_ts").alias("arrival_time")))
    return inner.unionByName(opening)


def day_sample_counts(samples: DataFrame) -> DataFrame:
    """All and occupied samples per EVSE and UTC day (every day with a sample).

    A plain grouped count, so it is combined map-side before the shuffle.
    Columns: evse_id, date, samples, occupied_samples.
    """
    return (samples
            .groupBy("evse_id", utc_date(F.col("ts")).alias("date"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count_if("occupied").alias("occupied_samples")))


def day_flips(samples: DataFrame) -> DataFrame:
    """Samples and status flips per EVSE and UTC day.

    A flip is a sample whose occupied flag differs from the previous sample of
    the same EVSE on the same day, so a day of ``n`` samples has at most
    ``n - 1`` flips.  Columns: evse_id, date, samples, flips.
    """
    marked = _marked_samples(samples)
    return (marked.groupBy("evse_id", "date")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count_if(F.col("occupied") != F.col("prev_occupied")).alias("flips")))


def poll_pairs(samples: DataFrame) -> DataFrame:
    """Consecutive poll times over the whole history: (prev_ts, ts, gap_seconds).

    A poll is a distinct sample time.  Polls are ordered within UTC days, so
    no task holds more than one day of polls; each day's first poll is then
    paired with the previous day's last poll on the per-day rows (one row per
    day, ordered in a single small window).
    """
    polls = samples.select("ts", utc_date(F.col("ts")).alias("date")).distinct()
    within_day = (polls
                  .withColumn("prev_ts", F.lag("ts").over(Window.partitionBy("date").orderBy("ts")))
                  .where(F.col("prev_ts").isNotNull())
                  .select("prev_ts", "ts"))
    days = polls.groupBy("date").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    across_days = (days
                   .withColumn("prev_ts", F.lag("last_ts").over(Window.orderBy("date")))
                   .where(F.col("prev_ts").isNotNull())
                   .select("prev_ts", F.col("first_ts").alias("ts")))
    return (within_day.unionByName(across_days)
            .withColumn("gap_seconds", F.unix_seconds("ts") - F.unix_seconds("prev_ts")))
