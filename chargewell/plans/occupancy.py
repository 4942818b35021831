"""Occupancy facts from status samples.

One sample stands for one minute at the EVSE's rated power (``sample_minutes``),
as the warehouse has always estimated it: no gap filling between polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.functions.codes import EXCLUDED_DAILY_EVSES, OBSERVATION_DAYS
from chargewell.functions.numeric import energy_kwh
from chargewell.operators.samples import daily_activity

DAY_COLUMNS = ["evse_id", "date", "day_cars", "day_occupancy", "day_kwh"]


def evse_power(evse_lake: DataFrame) -> DataFrame:
    """evse_id -> untruncated first-facility power, EVSEs without power left out."""
    return (evse_lake.where(F.col("power").isNotNull())
            .select(F.col("EvseID").alias("evse_id"), "power"))


def occupancy_day(daily: DataFrame, power: DataFrame,
                  excluded: list[str] = EXCLUDED_DAILY_EVSES,
                  sample_minutes: float = 1.0) -> DataFrame:
    """Daily activity with estimated energy: day_kwh = minutes / 60 x power."""
    minutes = F.col("day_occupancy") * F.lit(sample_minutes) if sample_minutes != 1.0 \
        else F.col("day_occupancy")
    return (daily.where(~F.col("evse_id").isin(excluded))
            .join(power, "evse_id", "inner")
            .select("evse_id", "date", "day_cars", "day_occupancy",
                    energy_kwh(minutes, F.col("power")).alias("day_kwh")))


def occupancy_period(daily: DataFrame, power: DataFrame, days: int = OBSERVATION_DAYS,
                     sample_minutes: float = 1.0) -> DataFrame:
    """Per EVSE: average daily arrivals, occupied minutes and energy over ``days``.

    Totals over the whole history divided by the fixed period length; days
    without samples count as zero.
    """
    totals = daily.groupBy("evse_id").agg(F.sum("day_cars").alias("cars"),
                                          F.sum("day_occupancy").alias("occupied"))
    daily_occ = F.col("occupied") * F.lit(sample_minutes) / F.lit(days)
    return (totals.join(power, "evse_id", "inner")
            .select("evse_id",
                    (F.col("cars") / F.lit(days)).alias("daily_cars"),
                    daily_occ.alias("daily_occupancy"),
                    energy_kwh(daily_occ, F.col("power")).alias("daily_kwh")))


def legacy_occupancy_day(daily: DataFrame, power: DataFrame,
                         excluded: list[str] = EXCLUDED_DAILY_EVSES) -> DataFrame:
    """The legacy daily table: every arrival day paired with every occupied day
    of the same EVSE (date and day_cars from the arrival day, minutes from the
    occupied day).  Per EVSE the row count is arrival days x occupied days,
    which the period length bounds.  Kept to reconcile totals published
    before the grain was fixed to EVSE x date.
    """
    kept = daily.where(~F.col("evse_id").isin(excluded)).join(power, "evse_id", "inner")
    arrival_days = (kept.where(F.col("day_cars") > 0)
                    .select("evse_id", "date", "day_cars", "power"))
    occupied_days = kept.select("evse_id", "day_occupancy")
    return (arrival_days.join(occupied_days, "evse_id", "inner")
            .select("evse_id", "date", "day_cars", "day_occupancy",
                    energy_kwh(F.col("day_occupancy"), F.col("power")).alias("day_kwh")))


def daily_fact(samples: DataFrame, power: DataFrame) -> DataFrame:
    """Samples -> the daily occupancy fact (evse_id, date, day_cars, day_occupancy, day_kwh)."""
    return occupancy_day(daily_activity(samples), power)
