"""Analytical views over the daily occupancy fact.

Each view first aggregates the fact per EVSE, which shrinks it to one row per
charge point, and only then joins the dimensions; EVSEs missing from a
dimension form one NULL group so totals are preserved.

Usage measures: sum_occupancy (minutes) and sum_cars as whole numbers;
avg_occupancy_per_car rounded half away from zero; sum_kwh and
avg_kwh_per_car rounded to 6 decimals and then to whole numbers with ties to
even.  Ratios use the unrounded sums and are NULL when there are no cars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.functions.numeric import ratio, round_half_up, round_measure


def _usage_measures(grouped_cols: list[str], df: DataFrame) -> DataFrame:
    """Sum minutes (m), kWh (k) and cars (c) per group and derive the measures."""
    sums = df.groupBy(*grouped_cols).agg(F.sum("m").alias("M"), F.sum("k").alias("K"),
                                         F.sum("c").alias("C"))
    return sums.select(
        *grouped_cols,
        F.col("M").cast("bigint").alias("sum_occupancy"),
        round_measure(F.col("K")).alias("sum_kwh"),
        F.col("C").cast("bigint").alias("sum_cars"),
        round_half_up(ratio(F.col("M"), F.col("C")), 0).alias("avg_occupancy_per_car"),
        round_measure(ratio(F.col("K"), F.col("C"))).alias("avg_kwh_per_car"))


def _per_evse_totals(day: DataFrame) -> DataFrame:
    return day.groupBy("evse_id").agg(F.sum("day_occupancy").alias("m"),
                                      F.sum("day_kwh").alias("k"),
                                      F.sum("day_cars").alias("c"))


def _station_of(evse: DataFrame) -> DataFrame:
    return evse.select("evse_id", "charging_station_id")


def _with_position(df: DataFrame, locations: DataFrame) -> DataFrame:
    pos = locations.select("charging_station_id", F.col("coordinate_east").alias("longitude"),
                           F.col("coordinate_nord").alias("latitude"))
    return df.join(pos, "charging_station_id", "left")


def sum_charging_stations_occupancy(day: DataFrame, evse: DataFrame,
                                    locations: DataFrame) -> DataFrame:
    """Usage measures per charging station over the whole period, with position."""
    per_evse = _per_evse_totals(day).join(_station_of(evse), "evse_id", "left")
    measures = _usage_measures(["charging_station_id"], per_evse)
    return (_with_position(measures, locations)
            .select("charging_station_id", "sum_occupancy", "sum_kwh", "sum_cars",
                    "avg_occupancy_per_car", "avg_kwh_per_car", "longitude", "latitude")
            .orderBy(F.desc_nulls_first("sum_kwh"), F.asc_nulls_first("charging_station_id")))


def daily_sum_charging_stations_occupancy(day: DataFrame, evse: DataFrame,
                                          locations: DataFrame) -> DataFrame:
    """Usage measures per charging station and date, with position."""
    rows = (day.select("evse_id", "date", F.col("day_occupancy").alias("m"),
                       F.col("day_kwh").alias("k"), F.col("day_cars").alias("c"))
            .join(_station_of(evse), "evse_id", "left"))
    measures = _usage_measures(["charging_station_id", "date"], rows)
    return (_with_position(measures, locations)
            .select("charging_station_id", "date", "sum_occupancy", "sum_kwh", "sum_cars",
                    "avg_occupancy_per_car", "avg_kwh_per_car", "longitude", "latitude")
            .orderBy(F.asc_nulls_first("charging_station_id"), "date"))


def daily_average_charging_stations_occupancy(day: DataFrame, evse: DataFrame,
                                              locations: DataFrame) -> DataFrame:
    """Per station, the sum over its EVSEs of each EVSE's mean over its days."""
    means = (day.groupBy("evse_id")
             .agg(F.avg("day_occupancy").alias("a"), F.avg("day_kwh").alias("k"),
                  F.avg("day_cars").alias("c"))
             .join(_station_of(evse), "evse_id", "left"))
    sums = means.groupBy("charging_station_id").agg(F.sum("a").alias("A"), F.sum("k").alias("K"),
                                                     F.sum("c").alias("C"))
    measures = sums.select(
        "charging_station_id",
        round_half_up(F.col("A"), 0).alias("avg_occupancy"),
        round_measure(F.col("K")).alias("avg_kwh"),
        round_half_up(F.col("C"), 0).alias("avg_cars"),
        round_half_up(ratio(F.col("A"), F.col("C")), 0).alias("avg_occupancy_per_car"),
        round_measure(ratio(F.col("K"), F.col("C"))).alias("avg_kwh_per_car"))
    return (_with_position(measures, locations)
            .select("charging_station_id", "avg_occupancy", "avg_kwh", "avg_cars",
                    "avg_occupancy_per_car", "avg_kwh_per_car", "longitude", "latitude")
            .orderBy(F.desc_nulls_first("avg_kwh"), F.asc_nulls_first("charging_station_id")))


def evse_canton_totals(day: DataFrame, evse_canton: DataFrame) -> DataFrame:
    """Per-EVSE sums with the EVSE's canton (NULL when unknown)."""
    return _per_evse_totals(day).join(evse_canton, "evse_id", "left")


def canton_sum_charging_stations_occupancy(day: DataFrame, evse_canton: DataFrame) -> DataFrame:
    """Usage measures per canton; EVSEs without a canton form the NULL group."""
    measures = _usage_measures(["canton_abbreviation"], evse_canton_totals(day, evse_canton))
    return measures.orderBy(F.desc_nulls_first("sum_kwh"),
                            F.asc_nulls_first("canton_abbreviation"))


def region_sum_charging_stations_occupancy(day: DataFrame, evse_canton: DataFrame,
                                           regions: DataFrame) -> DataFrame:
    """Usage measures per region from unrounded EVSE sums."""
    per_evse = (evse_canton_totals(day, evse_canton)
                .join(regions.select("canton_abbreviation", "region_name"),
                      "canton_abbreviation", "left"))
    measures = _usage_measures(["region_name"], per_evse)
    return measures.orderBy(F.desc_nulls_first("sum_kwh"), F.asc_nulls_first("region_name"))


def station_occupancy_rate(day_counts: DataFrame, evse: DataFrame) -> DataFrame:
    """Share of a charging station's samples that found a charge point occupied,
    per station and UTC day.

    ``day_counts`` holds all and occupied samples per EVSE and day; they are
    summed over the station's EVSEs, so a station with more charge points
    weighs each of them equally.  EVSEs missing from the dimension form one
    NULL station.

    Columns: charging_station_id, date, samples, occupied_samples,
    occupancy_rate.
    """
    sums = (day_counts.join(_station_of(evse), "evse_id", "left")
            .groupBy("charging_station_id", "date")
            .agg(F.sum("samples").alias("samples"),
                 F.sum("occupied_samples").alias("occupied_samples")))
    return (sums.select("charging_station_id", "date",
                        F.col("samples").cast("bigint").alias("samples"),
                        F.col("occupied_samples").cast("bigint").alias("occupied_samples"),
                        ratio(F.col("occupied_samples"), F.col("samples")).alias("occupancy_rate"))
            .orderBy(F.asc_nulls_first("charging_station_id"), "date"))
