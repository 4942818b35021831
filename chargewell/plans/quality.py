"""Data-quality checks.  Each returns a DataFrame of findings; an empty result
means the check passed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewell.functions.codes import (NON_PRODUCING_SUB_CATEGORIES, OCCUPIED,
                                        RENEWABLE_SUB_CATEGORIES)
from chargewell.functions.numeric import parse_integer
from chargewell.functions.time import poll_time
from chargewell.operators.samples import day_flips, poll_pairs
from chargewell.sources.feeds import evse_master_records


def occupancy_outliers(day: DataFrame, max_kwh: float = 1500, max_cars: int = 10) -> DataFrame:
    """Daily rows strictly above the energy or arrival limit, one row per reason."""
    reasons = F.array(F.when(F.col("day_kwh") > F.lit(max_kwh), F.lit("kwh")),
                      F.when(F.col("day_cars") > F.lit(max_cars), F.lit("cars")))
    return (day.withColumn("reason", F.explode(F.filter(reasons, lambda r: r.isNotNull())))
            .select("evse_id", "date", "reason", "day_occupancy", "day_kwh", "day_cars"))


def production_nulls(plants: DataFrame) -> DataFrame:
    """Plants whose production estimate is present where it must not be, or missing."""
    reason = (F.when(F.col("id_sub_category").isin(NON_PRODUCING_SUB_CATEGORIES)
                     & F.col("avg_monthly_production_kwh").isNotNull(), F.lit("unexpected_production"))
              .when(F.col("id_sub_category").isin(RENEWABLE_SUB_CATEGORIES)
                    & F.col("avg_monthly_production_kwh").isNull(), F.lit("missing_production")))
    return (plants.select("xtf_id", "id_sub_category", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_postal_codes(postal_dim: DataFrame) -> DataFrame:
    """Postal codes placed in more than one canton, with the sorted cantons."""
    return (postal_dim.groupBy("postal_code")
            .agg(F.count_distinct("canton_abbreviation").alias("n_cantons"),
                 F.array_sort(F.collect_set("canton_abbreviation")).alias("cantons"))
            .where(F.col("n_cantons") > 1)
            .select("postal_code", F.col("n_cantons").cast("bigint").alias("n_cantons"), "cantons"))


def traffic_lookup_loss(points: DataFrame, measuring_points: DataFrame,
                        coordinates: DataFrame) -> DataFrame:
    """Traffic points without a position, and why."""
    known = measuring_points.select("nr_measuring_point", F.lit(True).alias("_site"))
    placed = coordinates.select("nr_measuring_point", F.lit(True).alias("_xy")).distinct()
    return (points.where(F.col("longitude").isNull() | F.col("latitude").isNull())
            .select("nr_measuring_point")
            .join(known, "nr_measuring_point", "left")
            .join(placed, "nr_measuring_point", "left")
            .select(F.col("nr_measuring_point").cast("bigint").alias("nr_measuring_point"),
                    F.when(F.col("_site").isNull(), F.lit("no_site"))
                    .when(F.col("_xy").isNull(), F.lit("no_coordinates"))
                    .otherwise(F.lit("no_coordinates")).alias("reason")))


def evse_master_findings(master_pages: DataFrame, postal_dim: DataFrame,
                         max_length: int = 255) -> DataFrame:
    """EVSE master records breaking the charge point dimension's rules.

    Rules: duplicate_key (EvseID listed more than once), missing_value,
    unknown_postal_code, too_long.  A file landed twice counts once.
    """
    records = evse_master_records(master_pages.dropDuplicates(["source_file"]))
    duplicates = (records.where(F.col("EvseID").isNotNull()).groupBy("EvseID").count()
                  .where(F.col("count") > 1)
                  .select(F.lit("duplicate_key").alias("rule"), F.col("EvseID").alias("evse_id"),
                          F.lit("EvseID").alias("field")))
    codes = postal_dim.select(F.col("postal_code").alias("_code"), F.lit(True).alias("_known")).distinct()
    checked = (records.withColumn("_code", parse_integer(F.col("PostalCode")))
               .join(codes, "_code", "left"))
    rules = []
    for name in ["EvseID", "ChargingStationId", "OperatorID"]:
        rules.append(F.when(F.col(name).isNull(),
                            F.struct(F.lit("missing_value").alias("rule"), F.lit(name).alias("field"))))
    rules.append(F.when(F.col("_known").isNull(),
                        F.struct(F.lit("unknown_postal_code").alias("rule"),
                                 F.lit("PostalCode").alias("field"))))
    for name in ["EvseID", "ChargingStationId", "OperatorID", "City", "Street"]:
        rules.append(F.when(F.length(F.col(name)) > F.lit(max_length),
                            F.struct(F.lit("too_long").alias("rule"), F.lit(name).alias("field"))))
    per_record = (checked.select(F.col("EvseID").alias("evse_id"),
                                 F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("f"))
                  .select("f.rule", "evse_id", "f.field"))
    return per_record.unionByName(duplicates).distinct()


def reconcile_totals(day: DataFrame, views: dict[str, tuple[DataFrame, dict[str, str]]]) -> DataFrame:
    """Base totals of the daily fact against each view's totals.

    ``views`` maps a view name to (view rows, {measure: view column}).  One
    row per view and measure; ok when |difference| <= 0.5 x view rows, the
    most that rounding each row to a whole number can add.
    """
    base_cols = {"occupancy": "day_occupancy", "kwh": "day_kwh", "cars": "day_cars"}
    base = day.agg(*[F.sum(c).cast("double").alias(m) for m, c in base_cols.items()])
    base_long = base.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                                         F.col(m).alias("base_total"))
                                                for m in base_cols])).alias("b")).select("b.*")
    parts = []
    for name, (rows, measures) in views.items():
        agg = rows.agg(F.count(F.lit(1)).alias("view_rows"),
                       *[F.sum(col).cast("double").alias(m) for m, col in measures.items()])
        cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("view_total"))
                          for m in measures])
        parts.append(agg.select(F.lit(name).alias("view_name"), "view_rows",
                                F.explode(cells).alias("v"))
                     .select("view_name", "v.measure", "v.view_total", "view_rows"))
    view_totals = reduce(DataFrame.unionByName, parts)
    return (view_totals.join(F.broadcast(base_long), "measure", "left")
            .select("view_name", "measure", "base_total", "view_total",
                    (F.col("view_total") - F.col("base_total")).alias("difference"),
                    F.col("view_rows").cast("bigint").alias("view_rows"))
            .withColumn("ok", F.abs(F.col("difference")) <= F.lit(0.5) * F.col("view_rows")))


def first_status_samples(history: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` samples in EVSE and time order with their status.

    A (EVSE, time) with several statuses shows ``Occupied`` if any row says
    so, else the smallest status text.  The limit is a top-n sort, computed
    per partition before the final merge.
    """
    ts = poll_time(F.col("datetime"))
    samples = (history.where(F.col("EvseID").isNotNull() & F.col("EVSEStatus").isNotNull()
                             & F.col("datetime").isNotNull())
               .select(F.col("EvseID").alias("evse_id"), ts.alias("sample_time"), "EVSEStatus")
               .where(F.col("sample_time").isNotNull())
               .groupBy("evse_id", "sample_time")
               .agg(F.when(F.bool_or(F.col("EVSEStatus") == F.lit(OCCUPIED)), F.lit(OCCUPIED))
                    .otherwise(F.min("EVSEStatus")).alias("status")))
    top = samples.orderBy("evse_id", "sample_time").limit(n)
    # at most n rows remain, so a single ordered window is bounded
    order = Window.orderBy("evse_id", "sample_time")
    return (top.withColumn("position", F.row_number().over(order).cast("int"))
            .select("position", "evse_id", "sample_time", "status")
            .orderBy("position"))


def flapping_evses(samples: DataFrame, min_samples: int = 6,
                   min_flip_share: float = 0.8) -> DataFrame:
    """Days on which a charge point's status flips at nearly every poll.

    A working charge point stays occupied for a session and then free; a
    faulty sensor alternates between Occupied and free from one poll to the
    next, which would count an arrival at every other poll.  A day is
    reported when it has at least ``min_samples`` samples and its flips are
    at least ``min_flip_share`` of its consecutive sample pairs.

    Columns: evse_id, date, samples, flips, flip_share.
    """
    return flapping_days(day_flips(samples), min_samples, min_flip_share)


def flapping_days(flips: DataFrame, min_samples: int = 6, min_flip_share: float = 0.8) -> DataFrame:
    """``flapping_evses`` from each day's samples and flips."""
    pairs = F.col("samples") - F.lit(1)
    return (flips
            .where((F.col("samples") >= F.lit(min_samples))
                   & (F.col("flips") >= F.lit(min_flip_share) * pairs))
            .select("evse_id", "date", "samples", "flips",
                    (F.col("flips") / pairs).alias("flip_share"))
            .orderBy("date", "evse_id"))


def poll_gaps(samples: DataFrame, tolerance: float = 1.5) -> DataFrame:
    """Outages: consecutive polls further apart than the usual poll spacing.

    The usual spacing is the most common distance between consecutive polls,
    in whole minutes (the smaller one on a tie).  A pair of polls more than
    ``tolerance`` times that apart is a gap; ``missing_polls`` is how many
    polls of the usual spacing fit into it.  Daily counts can be read against
    these gaps: a day with missing polls has fewer samples to count.

    Columns: gap_start, gap_end, gap_minutes, poll_interval_minutes,
    missing_polls.
    """
    pairs = poll_pairs(samples)
    minutes = F.greatest(F.round(F.col("gap_seconds") / F.lit(60.0)).cast("bigint"), F.lit(1))
    usual = (pairs.groupBy(minutes.alias("minutes")).count()
             .agg(F.max(F.struct(F.col("count"), -F.col("minutes"))).alias("top"))
             .first()["top"])
    columns = ["gap_start", "gap_end", "gap_minutes", "poll_interval_minutes", "missing_polls"]
    if usual is None:
        return (pairs.where(F.lit(False))
                .select(F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                        (F.col("gap_seconds") / F.lit(60.0)).alias("gap_minutes"),
                        F.lit(None).cast("bigint").alias("poll_interval_minutes"),
                        F.lit(None).cast("bigint").alias("missing_polls")))
    interval = -usual[1]
    spacing = F.lit(interval * 60.0)
    return (pairs.where(F.col("gap_seconds") > F.lit(tolerance) * spacing)
            .select(F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    (F.col("gap_seconds") / F.lit(60.0)).alias("gap_minutes"),
                    F.lit(interval).cast("bigint").alias("poll_interval_minutes"),
                    (F.round(F.col("gap_seconds") / spacing).cast("bigint") - F.lit(1))
                    .alias("missing_polls"))
            .select(*columns)
            .orderBy("gap_start"))
