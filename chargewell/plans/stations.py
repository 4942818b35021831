"""Charging stations over time: full spells, gaps on the roads, and the master's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewell.operators.closest import closest
from chargewell.operators.samples import AVAILABLE, code_time, sample_days


def evse_stations(evse_lake: DataFrame) -> DataFrame:
    """(evse_id, charging_station_id) of every EVSE that has a station."""
    return (evse_lake.select(F.col("EvseID").alias("evse_id"), F.col("ChargingStationId").alias("charging_station_id"))
            .dropna())


def station_polls(days: DataFrame, evse_lake: DataFrame) -> DataFrame:
    """One row per station and poll: whether it is full, and its number of available EVSEs.

    A poll is full if one of its samples is occupied and none available.  EVSEs
    without a station are left out.  ``days`` are packed (``sample_days``) and stay so
    until a station's are together, so that no sample is moved by itself.
    """
    status = F.col("code") % 4  # 0 is occupied, 2 available
    n_free = F.count_if(status == 2)
    return (days.select("evse_id", "date", "codes").join(evse_stations(evse_lake), "evse_id").repartition("charging_station_id")
            .select("charging_station_id", "date", F.explode("codes").alias("code"))
            .groupBy("charging_station_id", code_time(F.col("code")).alias("ts"))
            .agg((F.bool_or(status == 0) & (n_free == 0)).alias("full"), n_free.alias("n_free")))


def station_full_times(history: DataFrame, evse_lake: DataFrame) -> DataFrame:
    """``full_times`` of status rows."""
    return full_times(sample_days(history), evse_lake)


def full_times(days: DataFrame, evse_lake: DataFrame) -> DataFrame:
    """Per station, how many of its polls find it full and its longest full spell.

    Packed days are reduced to one row per station and poll (``station_polls``) before
    polls are put in order.
    """
    polls = station_polls(days, evse_lake)
    # a spell's polls share the number of polls before them that weren't full
    in_order = Window.partitionBy("charging_station_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    spells = (polls.withColumn("spell", F.count_if(~F.col("full")).over(in_order))
              .groupBy("charging_station_id", "spell")
              .agg(F.count(F.lit(1)).alias("polls"), F.count_if("full").alias("full_polls"),
                   F.min(F.when(F.col("full"), F.col("ts"))).alias("start")))
    longest = F.struct("full_polls", -F.unix_micros("start"))
    evses = (days.select("evse_id").distinct().join(evse_stations(evse_lake), "evse_id")
             .groupBy("charging_station_id").agg(F.count(F.lit(1)).alias("n_evses")))
    return (spells.groupBy("charging_station_id")
            .agg(F.sum("polls").alias("n_polls"), F.sum("full_polls").alias("n_full_polls"),
                 F.max("full_polls").alias("longest_full_polls"), F.max_by("start", longest).alias("longest_full_start"))
            .join(evses, "charging_station_id")
            .select("charging_station_id", "n_evses", "n_polls", "n_full_polls",
                    (F.col("n_full_polls") / F.col("n_polls")).alias("full_rate"), "longest_full_polls", "longest_full_start"))


def road_charging_gaps(traffic_points: DataFrame, evse_points: DataFrame) -> DataFrame:
    """Every measuring point with its nearest charging station, the worst served first."""
    points = traffic_points.withColumn("point_id", F.col("nr_measuring_point").cast("long"))
    found = closest(points, evse_points.withColumnRenamed("charging_station_id", "place_id"))
    return (points.join(found, "point_id", "left")
            .select(F.col("point_id").alias("nr_measuring_point"), "road", "canton_abbreviation", "annual_average",
                    F.col("place_id").alias("nearest_station_id"), "distance_km")
            .orderBy(F.desc_nulls_last("distance_km"), F.desc_nulls_last("annual_average")))


def evse_history(listings: DataFrame) -> DataFrame:
    """Versions of every EVSE: runs of its listing dates with equal values.

    ``listings`` has one row per EVSE and listing date.  A version ends where the
    next one begins; a date that doesn't list the EVSE ends nothing.
    """
    columns = ["OperatorID", "OperatorName", "ChargingStationId", "EvseID", "City", "PostalCode", "Street", "power"]
    by_date = Window.partitionBy("EvseID").orderBy("listed")
    values = F.struct(*columns)
    next_start = F.lead("listed").over(by_date)
    return (listings.withColumn("changed", ~F.lag(values).over(by_date).eqNullSafe(values)).where("changed")
            .select(*columns, F.col("listed").alias("valid_from"), next_start.alias("valid_to"),
                    next_start.isNull().alias("is_current")))
