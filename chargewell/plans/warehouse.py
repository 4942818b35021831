"""Lake -> warehouse: dimensions and facts with their table contracts.

Dimensions are small compared with the status history; joins against them
are left to adaptive execution, which broadcasts a side only after measuring
it.  The literal seed tables have a fixed size and are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, StringType, StructField, StructType)

from chargewell.functions.codes import (ACTIVE_SITE_STATUS, CANTONS_AND_REGIONS, FLEET_CANTON_CODES,
                                        FLEET_TOTAL_ROWS, FOREIGN_POSTAL_AREAS,
                                        MAIN_CATEGORIES, ONLINE_ONLY_SITE_TYPE,
                                        REGISTER_MAIN_CATEGORIES,
                                        REGISTER_SUB_CATEGORIES, SUB_CATEGORIES,
                                        TRAFFIC_POINTS_WITHOUT_LOCATION)
from chargewell.functions.numeric import (monthly_production_kwh, parse_integer,
                                          recode)
from chargewell.operators.contracts import ColumnRule, ForeignKey, TableContract
from chargewell.operators.ids import assign_ids

# ---------------------------------------------------------------- seed tables


def regions_and_cantons(spark: SparkSession) -> DataFrame:
    """The 26 cantons with their names and regions."""
    schema = StructType([StructField("canton_abbreviation", StringType()),
                         StructField("canton_name", StringType()),
                         StructField("region_name", StringType())])
    return F.broadcast(spark.createDataFrame(CANTONS_AND_REGIONS, schema))


def main_categories(spark: SparkSession) -> DataFrame:
    schema = StructType([StructField("id_main_category", IntegerType()),
                         StructField("name_main_category", StringType())])
    return F.broadcast(spark.createDataFrame(MAIN_CATEGORIES, schema))


def sub_categories(spark: SparkSession) -> DataFrame:
    schema = StructType([StructField("id_sub_category", IntegerType()),
                         StructField("name_sub_category", StringType()),
                         StructField("id_main_category", IntegerType())])
    return F.broadcast(spark.createDataFrame(SUB_CATEGORIES, schema))


def sub_category_id(name) -> "F.Column":
    """Warehouse sub-category id of a decoded sub-category name, else NULL."""
    return recode(name, {n: i for i, n, _ in SUB_CATEGORIES}).cast("int")


# ---------------------------------------------------------------- postal codes


def dim_postal_codes(directory: DataFrame) -> DataFrame:
    """Distinct (postal code, canton) pairs with dense ids, foreign areas excluded."""
    pairs = (directory
             .where(F.col("postleitzahl").isNotNull() & F.col("kanton").isNotNull()
                    & ~F.col("kanton").isin(FOREIGN_POSTAL_AREAS))
             .select(F.col("postleitzahl").alias("postal_code"),
                     F.col("kanton").alias("canton_abbreviation"))
             .distinct())
    return (assign_ids(pairs, ["postal_code", "canton_abbreviation"], "id_postal_code")
            .select("id_postal_code", "postal_code", "canton_abbreviation"))


def new_postal_pairs(postal_dim: DataFrame, plants: DataFrame) -> DataFrame:
    """(code, canton) pairs of the plant register whose code the dimension lacks."""
    known = postal_dim.select(F.col("postal_code").alias("PostCode"))
    return (plants.where(F.col("PostCode").isNotNull() & F.col("Canton").isNotNull())
            .select("PostCode", "Canton").distinct()
            .join(known, "PostCode", "left_anti")
            .select(F.col("PostCode").alias("postal_code"),
                    F.col("Canton").alias("canton_abbreviation")))


def extend_postal_codes(postal_dim: DataFrame, plants: DataFrame) -> DataFrame:
    """The dimension plus plant-only pairs, numbered from max id + 1."""
    new = new_postal_pairs(postal_dim, plants)
    after = postal_dim.select(F.coalesce(F.max("id_postal_code"), F.lit(0)) + F.lit(1)).scalar()
    numbered = assign_ids(new, ["postal_code", "canton_abbreviation"], "id_postal_code",
                          start=after)
    return postal_dim.unionByName(
        numbered.select("id_postal_code", "postal_code", "canton_abbreviation"))


def postal_id_lookup(postal_dim: DataFrame) -> DataFrame:
    """One id per postal code: the highest, for codes that lie in two cantons."""
    return postal_dim.groupBy("postal_code").agg(F.max("id_postal_code").alias("id_postal_code"))


# ---------------------------------------------------------------- charge points


def dim_operators(master_pages: DataFrame) -> DataFrame:
    """One row per OperatorID with its greatest OperatorName."""
    blocks = master_pages.select(F.explode("EVSEData").alias("b")).select("b.OperatorID", "b.OperatorName")
    return (blocks.where(F.col("OperatorID").isNotNull())
            .groupBy("OperatorID").agg(F.max("OperatorName").alias("name_operator"))
            .select(F.col("OperatorID").alias("operator_id"), "name_operator"))


def dim_evse(evse_lake: DataFrame, postal_dim: DataFrame) -> DataFrame:
    """Charge point dimension: integer power and the id of the postal code.

    EVSEs whose postal code is missing, unreadable or unknown are left out.
    """
    codes = postal_id_lookup(postal_dim)
    rows = evse_lake.withColumn("postal_code", parse_integer(F.col("PostalCode")))
    return (rows.join(codes, "postal_code", "inner")
            .select(F.col("EvseID").alias("evse_id"),
                    F.col("ChargingStationId").alias("charging_station_id"),
                    F.col("OperatorID").alias("operator_id"),
                    F.col("City").alias("city"), F.col("Street").alias("street"),
                    F.col("power").try_cast("int").alias("power"),
                    F.col("id_postal_code").cast("bigint").alias("id_postal_code")))


def evse_cantons(evse: DataFrame, postal_ext: DataFrame) -> DataFrame:
    """evse_id -> canton_abbreviation through the EVSE's postal id."""
    return (evse.select("evse_id", "id_postal_code")
            .join(postal_ext.select("id_postal_code", "canton_abbreviation"),
                  "id_postal_code", "left")
            .select("evse_id", "canton_abbreviation"))


# ---------------------------------------------------------------- traffic


def measuring_sites_lake(sites: DataFrame) -> DataFrame:
    """Counting sites with English column names."""
    return sites.select(
        F.col("Nr"), F.col("Status_BGDI"),
        F.col("Zaehlstellen_Bezeichnung").alias("Measuring_Point"),
        F.col("Kanton").alias("Canton"), F.col("Strasse").alias("Street"),
        F.col("Koordinate_Ost").alias("Coordinate_East"),
        F.col("Koordinate_Nord").alias("Coordinate_Nord"),
        F.col("Status"), F.col("Messstellentyp").alias("Type_Measuring_Point"),
        F.col("Anzahl_Fahrstreifen_Tot").alias("Number_of_lanes"))


def _measuring_sites(sites: DataFrame) -> DataFrame:
    return sites.where(~F.col("Messstellentyp").eqNullSafe(ONLINE_ONLY_SITE_TYPE))


def dim_measuring_points(sites: DataFrame, active_only: bool = False) -> DataFrame:
    """Counting sites except online-only ones; with ``active_only``, those in operation."""
    sites = _measuring_sites(sites)
    return (sites.where(F.col("Status") == ACTIVE_SITE_STATUS) if active_only else sites).select(
        F.col("Nr").alias("nr_measuring_point"),
        F.col("Zaehlstellen_Bezeichnung").alias("point_name"),
        F.col("Status").alias("status"), F.col("Messstellentyp").alias("type_point"),
        F.col("Strasse").alias("road"), F.col("Kanton").alias("canton_abbreviation"))


def dim_measuring_point_coordinates(sites: DataFrame) -> DataFrame:
    """LV95 coordinates of the measuring points, numbered by site number."""
    located = (_measuring_sites(sites)
               .where(F.col("Koordinate_Ost").isNotNull() & F.col("Koordinate_Nord").isNotNull())
               .select(F.col("Nr").alias("nr_measuring_point"),
                       F.col("Koordinate_Ost").alias("coordinate_east"),
                       F.col("Koordinate_Nord").alias("coordinate_nord")))
    return (assign_ids(located, ["nr_measuring_point"], "nr")
            .select("nr", "nr_measuring_point", "coordinate_east", "coordinate_nord"))


def fact_traffic(results: DataFrame) -> DataFrame:
    """One row per traffic result line, points without a location excluded."""
    return (results.where(~F.col("Nr").isin(TRAFFIC_POINTS_WITHOUT_LOCATION))
            .select(F.col("line_no").alias("nr"), F.col("Nr").alias("nr_measuring_point"),
                    F.col("DTV").alias("annual_average")))


# ---------------------------------------------------------------- vehicles


def fact_cars(fleet_lake: DataFrame) -> DataFrame:
    """Fleet rows with canton codes; national total rows dropped."""
    return (fleet_lake.where(~F.col("canton").isin(FLEET_TOTAL_ROWS))
            .select("id", "vehicle_group", "year_of_first_registration", "fuel", "count_2021",
                    recode(F.col("canton"), FLEET_CANTON_CODES).alias("canton_abbreviation")))


# ---------------------------------------------------------------- power plants


def power_plants_lake(register: DataFrame) -> DataFrame:
    """Register rows with category names decoded and the start year extracted."""
    year = F.substring(F.col("BeginningOfOperation"), 1, 4)
    return register.select(
        F.col("xtf_id"), F.col("PostCode"), F.col("Municipality"), F.col("Canton"),
        F.when(year.rlike(r"^[+-]?\d+$"), year.try_cast("int")).alias("BeginningOfOperation"),
        recode(F.col("MainCategory"), REGISTER_MAIN_CATEGORIES).alias("MainCategory"),
        recode(F.col("SubCategory"), REGISTER_SUB_CATEGORIES).alias("SubCategory"),
        F.col("InitialPower"), F.col("TotalPower"))


def _plants_resolved(plants_lake: DataFrame, postal_ext: DataFrame) -> DataFrame:
    codes = postal_id_lookup(postal_ext).withColumnRenamed("postal_code", "PostCode")
    return (plants_lake
            .withColumn("id_sub_category", sub_category_id(F.col("SubCategory")))
            .join(codes, "PostCode", "left"))


def fact_plants(plants_lake: DataFrame, postal_ext: DataFrame) -> DataFrame:
    """Plants with sub-category and postal ids, complete rows only, and the
    estimated monthly production of the renewable sub-categories."""
    resolved = _plants_resolved(plants_lake, postal_ext)
    complete = resolved.na.drop("any", subset=["xtf_id", "id_postal_code", "Municipality", "Canton",
                                                "id_sub_category", "TotalPower"])
    return complete.select(
        F.col("xtf_id").cast("bigint").alias("xtf_id"),
        F.col("id_postal_code").cast("bigint").alias("id_postal_code"),
        F.col("Municipality").alias("municipality"),
        F.col("Canton").alias("canton_abbreviation"),
        F.col("id_sub_category"),
        F.col("TotalPower").alias("total_power"),
        monthly_production_kwh(F.col("TotalPower"), F.col("id_sub_category"))
        .alias("avg_monthly_production_kwh"))


def plant_lookup_loss(plants_lake: DataFrame, postal_ext: DataFrame) -> DataFrame:
    """Plants dropped from the fact, with the first reason that applies."""
    resolved = _plants_resolved(plants_lake, postal_ext)
    reason = (F.when(F.col("id_sub_category").isNull(), F.lit("no_sub_category"))
              .when(F.col("id_postal_code").isNull(), F.lit("no_postal_code"))
              .when(F.col("Municipality").isNull() | F.col("Canton").isNull()
                    | F.col("TotalPower").isNull(), F.lit("missing_value")))
    return (resolved.select(F.col("xtf_id").cast("bigint").alias("xtf_id"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- contracts

TEXT = 255


def _cols(*rules):
    return tuple(rules)


CONTRACTS = {
    "regions_and_cantons": TableContract(
        "regions_and_cantons",
        _cols(ColumnRule("canton_abbreviation", False, 2), ColumnRule("canton_name", False, TEXT),
              ColumnRule("region_name", False, TEXT)),
        ("canton_abbreviation",)),
    "postal_codes": TableContract(
        "postal_codes",
        _cols(ColumnRule("id_postal_code", False), ColumnRule("postal_code", False),
              ColumnRule("canton_abbreviation", False, 2)),
        ("id_postal_code",)),
    "operators": TableContract(
        "operators",
        _cols(ColumnRule("operator_id", False, TEXT), ColumnRule("name_operator", True, TEXT)),
        ("operator_id",)),
    "charging_stations_static": TableContract(
        "charging_stations_static",
        _cols(ColumnRule("evse_id", False), ColumnRule("charging_station_id", True),
              ColumnRule("operator_id", True), ColumnRule("city", True),
              ColumnRule("street", True), ColumnRule("power", True),
              ColumnRule("id_postal_code", False)),
        ("evse_id",),
        (ForeignKey(("id_postal_code",), "postal_codes", ("id_postal_code",)),
         ForeignKey(("operator_id",), "operators", ("operator_id",)))),
    "charging_stations_location": TableContract(
        "charging_stations_location",
        _cols(ColumnRule("charging_station_id", False, TEXT), ColumnRule("coordinate_east", False),
              ColumnRule("coordinate_nord", False)),
        ("charging_station_id",)),
    "electric_cars_21": TableContract(
        "electric_cars_21",
        _cols(ColumnRule("id", False), ColumnRule("vehicle_group", False, TEXT),
              ColumnRule("year_of_first_registration", False, TEXT), ColumnRule("fuel", False, TEXT),
              ColumnRule("count_2021", True), ColumnRule("canton_abbreviation", True, 2)),
        ("id",),
        (ForeignKey(("canton_abbreviation",), "regions_and_cantons", ("canton_abbreviation",)),)),
    "measuring_points": TableContract(
        "measuring_points",
        _cols(ColumnRule("nr_measuring_point", False), ColumnRule("point_name", True, TEXT),
              ColumnRule("status", True, TEXT), ColumnRule("type_point", True, TEXT),
              ColumnRule("road", True, TEXT), ColumnRule("canton_abbreviation", True, 2)),
        ("nr_measuring_point",)),
    "measuring_points_coordinates": TableContract(
        "measuring_points_coordinates",
        _cols(ColumnRule("nr", False), ColumnRule("nr_measuring_point", False),
              ColumnRule("coordinate_east", False), ColumnRule("coordinate_nord", False)),
        ("nr",),
        (ForeignKey(("nr_measuring_point",), "measuring_points", ("nr_measuring_point",)),)),
    "traffic_measurement_21": TableContract(
        "traffic_measurement_21",
        _cols(ColumnRule("nr", False), ColumnRule("nr_measuring_point", False),
              ColumnRule("annual_average", True)),
        ("nr",)),
    "main_categories_electricity_production": TableContract(
        "main_categories_electricity_production",
        _cols(ColumnRule("id_main_category", False), ColumnRule("name_main_category", False, TEXT)),
        ("id_main_category",)),
    "sub_categories_electricity_production": TableContract(
        "sub_categories_electricity_production",
        _cols(ColumnRule("id_sub_category", False), ColumnRule("name_sub_category", False, TEXT),
              ColumnRule("id_main_category", False)),
        ("id_sub_category",),
        (ForeignKey(("id_main_category",), "main_categories_electricity_production",
                    ("id_main_category",)),)),
    "electricity_production_plants": TableContract(
        "electricity_production_plants",
        _cols(ColumnRule("xtf_id", False), ColumnRule("id_postal_code", False),
              ColumnRule("municipality", False), ColumnRule("canton_abbreviation", False),
              ColumnRule("id_sub_category", False), ColumnRule("total_power", False),
              ColumnRule("avg_monthly_production_kwh", True)),
        ("xtf_id",),
        (ForeignKey(("id_postal_code",), "postal_codes", ("id_postal_code",)),
         ForeignKey(("id_sub_category",), "sub_categories_electricity_production",
                    ("id_sub_category",)))),
    "charging_stations_occupancy_day": TableContract(
        "charging_stations_occupancy_day",
        _cols(ColumnRule("evse_id", False, TEXT), ColumnRule("date", False),
              ColumnRule("day_cars", False), ColumnRule("day_occupancy", False),
              ColumnRule("day_kwh", False)),
        ("evse_id", "date")),
    "charging_stations_occupancy_period": TableContract(
        "charging_stations_occupancy_period",
        _cols(ColumnRule("evse_id", False, TEXT), ColumnRule("daily_cars", False),
              ColumnRule("daily_occupancy", False), ColumnRule("daily_kwh", False)),
        ("evse_id",)),
}
