"""Merge newly landed status samples into the daily occupancy fact.

Only the samples of the dates that new ones fall on are read.  Their day pieces take
the place of the stored ones; whether a later day opens with an arrival then follows
from the pieces, one row per charge point and day.  Dates that have new samples or
changed rows are written anew, the others keep their files.  Running the merge twice
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.functions.time import utc_date
from chargewell.lake import CURRENT, Warehouse
from chargewell.operators.samples import daily_activity_of_pieces, day_pieces, status_samples
from chargewell.plans.occupancy import DAY_COLUMNS, occupancy_day


def recompute_days(samples: DataFrame, pieces: DataFrame, new_samples: DataFrame, power: DataFrame, days: list) -> DataFrame:
    """Daily fact rows from the first of ``days`` on, the dates of ``new_samples``.

    ``samples`` (deduplicated) and their ``pieces`` are partitioned by ``date``, so only
    the samples of ``days`` are read.
    """
    fields = ["evse_id", "ts", "occupied"]
    touched = (samples.where(F.col("date").isin(days)).select(*fields).unionByName(new_samples.select(*fields))
               .groupBy("evse_id", "ts").agg(F.bool_or("occupied").alias("occupied")))
    linked = daily_activity_of_pieces(pieces.where(~F.col("date").isin(days)).unionByName(day_pieces(touched)))
    return occupancy_day(linked.where(F.col("date") >= F.lit(min(days))), power)


def _touched_dates(recomputed: DataFrame, existing: DataFrame, new_dates: DataFrame) -> DataFrame:
    """Dates with new samples or with a row that differs from the fact."""
    r = recomputed.alias("r")
    e = existing.alias("e")
    changed = (r.join(e, ["evse_id", "date"], "full_outer")
               .where(~(F.col("r.day_cars").eqNullSafe(F.col("e.day_cars"))
                        & F.col("r.day_occupancy").eqNullSafe(F.col("e.day_occupancy"))
                        & F.col("r.day_kwh").eqNullSafe(F.col("e.day_kwh"))))
               .select("date").distinct())
    return new_dates.unionByName(changed).distinct()


def merge_snapshot_days(warehouse: Warehouse, table: str, samples: DataFrame, pieces: DataFrame,
                        new_rows: DataFrame, power: DataFrame) -> DataFrame:
    """Merge ``new_rows`` (status-history columns) into the version of the fact
    ``table`` that this job reads, and make the result its current version.

    ``samples`` holds the existing deduplicated samples (evse_id, ts,
    occupied, date), and ``pieces`` their day pieces, both partitioned by date.  The new samples and the
    recomputed days are each written once, so neither is computed twice;
    dates that didn't change keep their files.
    """
    fact = warehouse.used[table]
    new_samples = warehouse.replace(f"_merge/{table}/samples", status_samples(new_rows).withColumn("date", utc_date(F.col("ts"))))
    days = [r.date for r in new_samples.select("date").distinct().collect()]
    if days:
        staged = warehouse.replace(f"_merge/{table}/days", recompute_days(samples, pieces, new_samples, power, days), "date")
        existing = warehouse.rows(table, fact).where(F.col("date") >= F.lit(min(days)))
        touched = _touched_dates(staged, existing, new_samples.select("date").distinct())
        merged = warehouse.write(table, staged.join(F.broadcast(touched), "date", "left_semi").select(*DAY_COLUMNS), "date")
        fact = merged | {"parts": fact["parts"] | merged["parts"]}
    return warehouse.rows(table, warehouse.point(table, CURRENT, fact))
