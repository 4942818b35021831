"""Charging demand against renewable production and installed capacity.

Renewable means the warehouse sub-categories 1, 3, 6 and 8 (biomass, hydro,
photovoltaic, wind); waste is filed as renewable but left out of the shares.
Production is an estimated monthly figure, so the yearly car demand shares are
twelve times a like-for-like yearly share; the column names say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.functions.codes import RENEWABLE_SUB_CATEGORIES
from chargewell.functions.numeric import ratio, round_half_up, round_measure



def _renewable():
    return F.col("id_sub_category").isin(RENEWABLE_SUB_CATEGORIES)


def canton_renewable_production(plants: DataFrame) -> DataFrame:
    """Per canton: rounded monthly renewable production (kWh) of its plants."""
    return (plants.where(_renewable()).groupBy("canton_abbreviation")
            .agg(round_measure(F.sum("avg_monthly_production_kwh")).alias("renewable_power_kwh")))


def cantons_renewable_charging_shares(canton_usage: DataFrame, plants: DataFrame) -> DataFrame:
    """Charging energy per canton as a percentage of its renewable production."""
    production = canton_renewable_production(plants)
    return (canton_usage.select("canton_abbreviation",
                                F.col("sum_kwh").alias("sum_kwh_at_charging_stations"))
            .join(production, "canton_abbreviation", "left")
            .select("canton_abbreviation", "sum_kwh_at_charging_stations", "renewable_power_kwh",
                    round_half_up(ratio(F.lit(100) * F.col("sum_kwh_at_charging_stations"),
                                        F.col("renewable_power_kwh")), 4)
                    .alias("percentage_renewable_energy"))
            .orderBy(F.desc_nulls_first("percentage_renewable_energy"),
                     F.asc_nulls_first("canton_abbreviation")))


def regions_renewable_charging_shares(canton_shares: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: summed canton values, the legacy sum of canton percentages
    and the percentage of the totals."""
    rows = canton_shares.join(regions.select("canton_abbreviation", "region_name"),
                              "canton_abbreviation", "left")
    quotient = ratio(F.col("sum_kwh_at_charging_stations"), F.col("renewable_power_kwh"))
    sums = rows.groupBy("region_name").agg(
        F.sum("sum_kwh_at_charging_stations").alias("sum_kwh_at_charging_stations"),
        F.sum("renewable_power_kwh").alias("renewable_power_kwh"),
        F.sum(quotient).alias("q"))
    return (sums.select(
        "region_name", "sum_kwh_at_charging_stations", "renewable_power_kwh",
        round_half_up(F.lit(100) * F.col("q"), 4).alias("percentage_renewable_energy"),
        round_half_up(ratio(F.lit(100) * F.col("sum_kwh_at_charging_stations"),
                            F.col("renewable_power_kwh")), 4)
        .alias("percentage_of_totals"))
        .orderBy(F.desc_nulls_first("percentage_renewable_energy"),
                 F.asc_nulls_first("region_name")))


def cantons_used_renewable_power(canton_shares: DataFrame, cars: DataFrame,
                                 kwh_per_car_year: tuple[int, int] = (2000, 2500)) -> DataFrame:
    """Yearly demand of each canton's vehicles as a percentage of its monthly
    renewable production."""
    fleet = cars.groupBy("canton_abbreviation").agg(F.sum("count_2021").alias("sum_ecars"))
    low, high = kwh_per_car_year
    base = (canton_shares.select("canton_abbreviation", "renewable_power_kwh")
            .join(fleet, "canton_abbreviation", "left"))

    def share(kwh):
        return round_half_up(ratio(F.lit(100) * F.col("sum_ecars") * F.lit(kwh),
                                   F.col("renewable_power_kwh")), 2)

    return (base.select("canton_abbreviation", F.col("sum_ecars").cast("bigint").alias("sum_ecars"),
                        share(low).alias(f"percentage_{low}_kwh_per_car_year"),
                        share(high).alias(f"percentage_{high}_kwh_per_car_year"),
                        "renewable_power_kwh")
            .orderBy(F.desc_nulls_first(f"percentage_{high}_kwh_per_car_year"),
                     F.asc_nulls_first("canton_abbreviation")))


def regions_renewable_energy_sources_kw_capacity(plants: DataFrame, regions: DataFrame) -> DataFrame:
    """Installed renewable and total power per region and the renewable share.

    Canton sums are rounded first; cantons without a renewable plant are left
    out of both totals.
    """
    per_canton = (plants.groupBy("canton_abbreviation")
                  .agg(round_measure(F.sum(F.when(_renewable(), F.col("total_power")))).alias("ren"),
                       round_measure(F.sum("total_power")).alias("tot"))
                  .where(F.col("ren").isNotNull()))
    per_region = (per_canton.join(regions.select("canton_abbreviation", "region_name"),
                                  "canton_abbreviation", "left")
                  .groupBy("region_name")
                  .agg(F.sum("ren").alias("renewable_power_region_kw"),
                       F.sum("tot").alias("total_power_region_kw")))
    return (per_region.withColumn("share_renewables",
                                  ratio(F.col("renewable_power_region_kw"),
                                        F.col("total_power_region_kw")))
            .orderBy(F.asc_nulls_first("region_name")))


def national_renewable_share(plants: DataFrame) -> DataFrame:
    """One row: renewable and total installed power and their ratio (unrounded)."""
    return (plants.agg(F.sum(F.when(_renewable(), F.col("total_power"))).alias("renewable_power_kw"),
                       F.sum("total_power").alias("total_power_kw"))
            .withColumn("share_renewables", ratio(F.col("renewable_power_kw"),
                                                  F.col("total_power_kw"))))


def capacity_by_start_year(plants_lake: DataFrame) -> DataFrame:
    """Installed power per main category and year of commissioning."""
    return (plants_lake.where(F.col("MainCategory").isNotNull()
                              & F.col("BeginningOfOperation").isNotNull())
            .groupBy(F.col("MainCategory").alias("main_category"),
                     F.col("BeginningOfOperation").alias("start_year"))
            .agg(F.count(F.lit(1)).alias("n_plants"),
                 F.coalesce(F.sum("TotalPower"), F.lit(0.0)).alias("sum_total_power"),
                 F.avg("TotalPower").alias("mean_total_power"))
            .orderBy("main_category", "start_year"))
