"""When and where charge points are in use: sessions and the weekly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def charging_sessions(samples: DataFrame, power: DataFrame) -> DataFrame:
    """One row per unbroken run of occupied samples of a charge point.

    Neither midnight nor a missing poll ends a session; the next sample that is
    not occupied does.  ``end_time`` is NULL while the session is open.  One
    shuffle by charge point serves the ordering and the grouping; a charge
    point has at most one sample per poll.
    """
    by_time = Window.partitionBy("evse_id").orderBy("ts")
    starts = F.col("occupied") & ~F.coalesce(F.lag("occupied").over(by_time), F.lit(False))
    sessions = (samples
                .select("evse_id", "ts", "occupied", starts.alias("starts"), F.lead("ts").over(by_time).alias("next_ts"))
                .withColumn("session", F.count_if("starts").over(by_time))
                .where("occupied")
                .groupBy("evse_id", "session")
                .agg(F.min("ts").alias("start_time"), F.max("ts").alias("last_occupied_time"),
                     F.max_by("next_ts", "ts").alias("end_time"), F.count("*").alias("occupied_minutes")))
    return (sessions.join(power, "evse_id", "left")
            .select("evse_id", "start_time", "last_occupied_time", "end_time", "occupied_minutes",
                    (F.col("occupied_minutes") / 60 * F.col("power")).alias("kwh")))


def weekly_load_profile(samples: DataFrame, evse_canton: DataFrame, power: DataFrame) -> DataFrame:
    """Occupancy rate and average charging load per canton, weekday (1 is
    Monday) and hour in UTC.

    Samples are counted per charge point and hour of the week before any join.
    The load is averaged over all polls in that hour of the week, so the
    cantons' loads add up to the national one.
    """
    seconds = F.unix_seconds("ts")
    slot = [(F.pmod(F.floor(seconds / 86400) + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
            F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int").alias("hour")]
    polls = samples.select("ts").distinct().groupBy(*slot).agg(F.count("*").alias("polls"))
    counts = (samples.groupBy("evse_id", *slot)
              .agg(F.count("*").alias("samples"), F.count_if("occupied").alias("occupied")))
    load = F.col("occupied") * F.coalesce("power", F.lit(0.0))
    return (counts.join(evse_canton, "evse_id", "left").join(power, "evse_id", "left")
            .groupBy("canton_abbreviation", "weekday", "hour")
            .agg(F.sum("samples").alias("n_samples"), F.sum("occupied").alias("n_occupied"), F.sum(load).alias("load"))
            .join(polls, ["weekday", "hour"])
            .select("canton_abbreviation", "weekday", "hour", "n_samples", "n_occupied",
                    (F.col("n_occupied") / F.col("n_samples")).alias("occupancy_rate"),
                    (F.col("load") / F.col("polls")).alias("avg_load_kw")))


def charging_capacity_per_vehicle(evse: DataFrame, evse_canton: DataFrame, cars: DataFrame,
                                  regions: DataFrame) -> DataFrame:
    """Charging capacity against registered electric vehicles, per canton and
    per region.  Every area has a row; what lies in no canton has a NULL area."""
    chargers = evse.join(evse_canton, "evse_id", "left").select(
        "canton_abbreviation", "charging_station_id", F.lit(1).alias("evses"), "power", F.lit(0).alias("vehicles"))
    vehicles = cars.where("fuel = 'Electricity'").select(
        "canton_abbreviation", F.lit(None).cast("string"), F.lit(0), F.lit(0), "count_2021")
    every_area = regions.select("canton_abbreviation", F.lit(None).cast("string"), F.lit(0), F.lit(0), F.lit(0))
    no_area = regions.limit(1).select(F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(0), F.lit(0), F.lit(0))
    canton = F.when(F.col("region_name").isNotNull(), F.col("canton_abbreviation"))
    levels = F.inline(F.array(F.struct(F.lit("canton").alias("level"), canton.alias("area")),
                              F.struct(F.lit("region").alias("level"), F.col("region_name").alias("area"))))
    sums = (chargers.union(vehicles).union(every_area).union(no_area)
            .join(regions.select("canton_abbreviation", "region_name"), "canton_abbreviation", "left")
            .select("charging_station_id", "evses", "power", "vehicles", levels)
            .groupBy("level", "area")
            .agg(F.count_distinct("charging_station_id").alias("n_stations"), F.sum("evses").alias("n_evses"),
                 F.coalesce(F.sum("power"), F.lit(0)).alias("capacity_kw"),
                 F.coalesce(F.sum("vehicles"), F.lit(0)).alias("electric_vehicles")))
    return sums.select("*", F.try_divide("capacity_kw", "electric_vehicles").alias("kw_per_vehicle"),
                       F.try_divide("electric_vehicles", "n_evses").alias("vehicles_per_evse"))
