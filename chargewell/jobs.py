"""Jobs over a lake folder: one function of (spark, lake_dir) per query.

``Lakehouse`` builds each intermediate DataFrame once per job so that views
sharing an input share its plan (and Spark reuses the shuffles).  Jobs that
publish a table check its contract, write it below the lake's warehouse
folder and return the rows read back from it.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType,
                               StructField, StructType)

from chargewell.functions.time import poll_time, utc_date
from chargewell.lake import CURRENT, Lake, Warehouse
from chargewell.operators import samples as samples_ops
from chargewell.operators.contracts import contract_findings, enforce
from chargewell.operators.stats import (describe_numeric, profile_columns,
                                        sorted_domains, value_counts)
from chargewell.plans import coverage, crowding, energy, forecast, occupancy, patterns, quality, stations, uptime, views
from chargewell.plans import warehouse as wh
from chargewell.sources import feeds, sinks, text
from chargewell.sources.delimited import read_delimited

DAY_SCHEMA = StructType([
    StructField("evse_id", StringType()),
    StructField("date", DateType()),
    StructField("day_cars", LongType()),
    StructField("day_occupancy", LongType()),
    StructField("day_kwh", DoubleType()),
])

TABLES = {
    "day": "charging_stations_occupancy_day",
    "period": "charging_stations_occupancy_period",
    "status_lake": "status_lake",
    "status_files": "status_files",
    "evse_lake": "chargingstations_static",
    "postal_lake": "zipcodes",
    "fleet_lake": "electriccars21",
    "traffic_lake": "measuringpoints",
    "sites_lake": "measuringpointscoordinates",
    "plants_lake": "electricityproductionplants",
    "road_coverage": "road_coverage",
    "roads_2_to_5km": "roads_with_chargers_2_to_5km",
    "plants_dropped": "electricity_production_plants_dropped",
}


class Lakehouse:
    """The lake's tables and everything derived from them, built lazily."""

    def __init__(self, spark: SparkSession, lake_dir: str):
        self.spark = spark
        self.lake = Lake(spark, lake_dir)
        self.warehouse = Warehouse.for_lake(spark, lake_dir)

    def _derived(self, name: str, tables: list[str], build) -> DataFrame:
        """A derived table written once per version of the named lake tables."""
        return self.warehouse.derived(f"_derived/{name}", [self.lake.path(t) for t in tables], build)

    # ------------------------------------------------------------ raw tables
    @cached_property
    def history(self) -> DataFrame:
        return self.lake.table("status_history")

    @cached_property
    def master_pages(self) -> DataFrame:
        return self.lake.table("evse_master", feeds.EVSE_MASTER_SCHEMA)

    @cached_property
    def snapshot_pages(self) -> DataFrame:
        return self.lake.table("status_snapshots", feeds.STATUS_SNAPSHOT_SCHEMA)

    @cached_property
    def register(self) -> DataFrame:
        return self.lake.table("power_plants")

    @cached_property
    def sites(self) -> DataFrame:
        return self.lake.table("measuring_sites")

    @cached_property
    def traffic_results(self) -> DataFrame:
        return self.lake.table("traffic_results", text.TRAFFIC_RESULTS_SCHEMA)

    # ------------------------------------------------------------ occupancy
    @cached_property
    def sample_days(self) -> DataFrame:
        """Deduplicated samples, packed by EVSE and UTC date and partitioned by date.

        Kept in step with the status history: only history files not yet
        folded in are read, and only the dates they touch are rewritten.
        """
        return self.warehouse.appended("samples", self.lake.path("status_history"),
                                       samples_ops.sample_days, samples_ops.merge_sample_days, partition_by="date")

    @cached_property
    def samples(self) -> DataFrame:
        """The samples of ``sample_days``, one row each."""
        return samples_ops.unpacked(self.sample_days)

    @cached_property
    def day_pieces(self) -> DataFrame:
        """Per EVSE and day pieces of the daily activity, partitioned by date;
        only dates whose samples changed are recomputed."""
        self.sample_days  # brings the sample table up to date
        return self.warehouse.partitionwise("day_pieces", "samples", "date", samples_ops.packed_pieces)

    @cached_property
    def daily_activity(self) -> DataFrame:
        """Daily activity, written once per version of the day pieces."""
        pieces = self.day_pieces
        return self.warehouse.derived("_derived/daily_activity", ["day_pieces"],
                                      lambda: samples_ops.daily_activity_of_pieces(pieces))

    @cached_property
    def evse_lake(self) -> DataFrame:
        return self._derived("evse_lake", ["evse_master"], lambda: feeds.latest_evse_listing(self.master_pages))

    @cached_property
    def station_polls(self) -> DataFrame:
        days = self.sample_days
        return self.warehouse.derived("_derived/station_polls", ["samples", self.lake.path("evse_master")],
                                      lambda: stations.station_polls(days, self.evse_lake))

    @cached_property
    def power(self) -> DataFrame:
        return occupancy.evse_power(self.evse_lake)

    @cached_property
    def day(self) -> DataFrame:
        """The daily occupancy fact, written once for all views that add it up.  Days are
        linked and given their power in one shuffle by EVSE."""
        pieces = self.day_pieces
        return self.warehouse.derived("_derived/day", ["day_pieces", self.lake.path("evse_master")], lambda: occupancy.occupancy_day(
            samples_ops.daily_activity_of_pieces(pieces), self.power))

    @cached_property
    def period(self) -> DataFrame:
        return occupancy.occupancy_period(self.daily_activity, self.power)

    # ------------------------------------------------------------ dimensions
    @cached_property
    def regions(self) -> DataFrame:
        return wh.regions_and_cantons(self.spark)

    @cached_property
    def postal_directory(self) -> DataFrame:
        return text.postal_directory(self.lake.table("postal_lines"))

    @cached_property
    def postal_dim(self) -> DataFrame:
        return self._derived("postal_dim", ["postal_lines"], lambda: wh.dim_postal_codes(self.postal_directory))

    @cached_property
    def plants_lake(self) -> DataFrame:
        return wh.power_plants_lake(self.register)

    @cached_property
    def postal_ext(self) -> DataFrame:
        return self._derived("postal_ext", ["postal_lines", "power_plants"], lambda: wh.extend_postal_codes(self.postal_dim, self.plants_lake))

    @cached_property
    def operators(self) -> DataFrame:
        return wh.dim_operators(self.master_pages)

    @cached_property
    def evse(self) -> DataFrame:
        return self._derived("evse", ["evse_master", "postal_lines", "power_plants"], lambda: wh.dim_evse(self.evse_lake, self.postal_ext))

    @cached_property
    def evse_canton(self) -> DataFrame:
        return wh.evse_cantons(self.evse, self.postal_ext)

    @cached_property
    def locations(self) -> DataFrame:
        return self._derived("locations", ["station_features"], lambda: feeds.station_positions(
            self.lake.table("station_features", feeds.STATION_FEATURE_SCHEMA)))

    @cached_property
    def measuring_points(self) -> DataFrame:
        return wh.dim_measuring_points(self.sites)

    @cached_property
    def point_coordinates(self) -> DataFrame:
        return self._derived("point_coordinates", ["measuring_sites"], lambda: wh.dim_measuring_point_coordinates(self.sites))

    @cached_property
    def traffic(self) -> DataFrame:
        return wh.fact_traffic(self.traffic_results)

    @cached_property
    def fleet_lake(self) -> DataFrame:
        return self._derived("fleet_lake", ["vehicle_fleet"], lambda: text.vehicle_fleet_lake(self.lake.table("vehicle_fleet", text.VEHICLE_FLEET_SCHEMA)))

    @cached_property
    def cars(self) -> DataFrame:
        return wh.fact_cars(self.fleet_lake)

    @cached_property
    def plants(self) -> DataFrame:
        return self._derived("plants", ["power_plants", "postal_lines"], lambda: wh.fact_plants(self.plants_lake, self.postal_ext))

    # ------------------------------------------------------------ views
    @cached_property
    def station_usage(self) -> DataFrame:
        return views.sum_charging_stations_occupancy(self.day, self.evse, self.locations)

    @cached_property
    def station_day_usage(self) -> DataFrame:
        return views.daily_sum_charging_stations_occupancy(self.day, self.evse, self.locations)

    @cached_property
    def station_average_usage(self) -> DataFrame:
        return views.daily_average_charging_stations_occupancy(self.day, self.evse, self.locations)

    @cached_property
    def canton_usage(self) -> DataFrame:
        return views.canton_sum_charging_stations_occupancy(self.day, self.evse_canton)

    @cached_property
    def region_usage(self) -> DataFrame:
        return views.region_sum_charging_stations_occupancy(self.day, self.evse_canton,
                                                            self.regions)

    @cached_property
    def canton_shares(self) -> DataFrame:
        return energy.cantons_renewable_charging_shares(self.canton_usage, self.plants)

    @cached_property
    def region_shares(self) -> DataFrame:
        return energy.regions_renewable_charging_shares(self.canton_shares, self.regions)

    @cached_property
    def car_demand(self) -> DataFrame:
        return energy.cantons_used_renewable_power(self.canton_shares, self.cars)

    # ------------------------------------------------------------ coverage
    @cached_property
    def traffic_points(self) -> DataFrame:
        return self._derived("traffic_points", ["traffic_results", "measuring_sites"],
                             lambda: coverage.traffic_points(self.traffic, self.measuring_points,
                                                             self.point_coordinates))

    @cached_property
    def evse_points(self) -> DataFrame:
        return coverage.evse_points(self.evse, self.locations)

    @cached_property
    def charger_pairs(self) -> DataFrame:
        return coverage.chargers_within_radius(self.traffic_points, self.evse_points)

    @cached_property
    def ring_counts(self) -> DataFrame:
        return coverage.point_ring_counts(self.traffic_points, self.charger_pairs)

    @cached_property
    def road_coverage(self) -> DataFrame:
        return coverage.road_coverage(self.ring_counts)

    # ------------------------------------------------------------ warehouse tables
    def warehouse_tables(self) -> dict[str, DataFrame]:
        """Every warehouse table by name, as it would be written."""
        return {
            "regions_and_cantons": self.regions,
            "postal_codes": self.postal_ext,
            "operators": self.operators,
            "charging_stations_static": self.evse,
            "charging_stations_location": self.locations,
            "electric_cars_21": self.cars,
            "measuring_points": self.measuring_points,
            "measuring_points_coordinates": self.point_coordinates,
            "traffic_measurement_21": self.traffic,
            "main_categories_electricity_production": wh.main_categories(self.spark),
            "sub_categories_electricity_production": wh.sub_categories(self.spark),
            "electricity_production_plants": self.plants,
        }

    def publish(self, name: str, df: DataFrame, parents: dict[str, DataFrame] | None = None,
                partition_by: str | None = None) -> DataFrame:
        """Write the table, check the written rows against its contract (if it has
        one), and only then make them current; returns them.  The plan runs once,
        and readers never see a table that breaks its contract."""
        version = self.warehouse.write(name, df, partition_by)
        written = self.warehouse.rows(name, version)
        contract = wh.CONTRACTS.get(name)
        if contract is not None:
            enforce(written, contract, parents)
        self.warehouse.point(name, CURRENT, version)
        return written


def _lakehouse(spark: SparkSession, lake_dir: str) -> Lakehouse:
    return Lakehouse(spark, lake_dir)


# ====================================================================== occupancy

def daily_activity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Arrivals and occupied samples per charge point and UTC day."""
    return _lakehouse(spark, lake_dir).daily_activity


def evse_arrivals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every arrival: the moment a charge point turns Occupied."""
    lh = _lakehouse(spark, lake_dir)
    return samples_ops.arrivals(lh.samples, lh.day_pieces)


def first_status_samples(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The first 100 samples in charge point and time order."""
    return quality.first_status_samples(_lakehouse(spark, lake_dir).history)


def build_occupancy_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the daily occupancy fact partitioned by date; return it read back."""
    lh = _lakehouse(spark, lake_dir)
    return lh.publish(TABLES["day"], lh.day, partition_by="date")


def build_occupancy_period(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the period occupancy table (averages over 28 days); return it read back."""
    lh = _lakehouse(spark, lake_dir)
    return lh.publish(TABLES["period"], lh.period)


def occupancy_day_legacy_join(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The legacy many-to-many daily table, for reconciling old totals."""
    lh = _lakehouse(spark, lake_dir)
    return occupancy.legacy_occupancy_day(lh.daily_activity, lh.power)


def export_occupancy_csv(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export the daily fact as CSV with a header and return the rows read back."""
    lh = _lakehouse(spark, lake_dir)
    path = lh.warehouse.path(f"exports/charging_stations_occupancy_day_csv/{uuid.uuid4().hex}")
    sinks.csv_export(lh.day, path)
    return sinks.csv_import(spark, path, DAY_SCHEMA)


def upsert_occupancy_days(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge landed snapshots into the daily fact, rewriting only touched dates.

    The merge starts from the fact of the status history, which is built once per
    version of the history and the master feed, so repeating it gives the same
    table.
    """
    from chargewell.plans.merge import merge_snapshot_days
    lh = _lakehouse(spark, lake_dir)
    pieces = lh.day_pieces
    lh.warehouse.derived(TABLES["day"], ["day_pieces", lh.lake.path("evse_master")], lambda: lh.day, "date")
    new_rows = feeds.flatten_status_snapshots(lh.snapshot_pages)
    return merge_snapshot_days(lh.warehouse, TABLES["day"], lh.samples, pieces, new_rows, lh.power)


# ====================================================================== views

def daily_average_charging_stations_occupancy(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).station_average_usage


def sum_charging_stations_occupancy(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).station_usage


def station_occupancy_rate(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per charging station and day, the share of samples that found it occupied."""
    lh = _lakehouse(spark, lake_dir)
    return views.station_occupancy_rate(samples_ops.day_sample_counts(lh.samples), lh.evse)


def daily_sum_charging_stations_occupancy(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).station_day_usage


def canton_sum_charging_stations_occupancy(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).canton_usage


def region_sum_charging_stations_occupancy(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).region_usage


def cantons_renewable_charging_shares(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).canton_shares


def regions_renewable_charging_shares(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).region_shares


def cantons_used_renewable_power(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).car_demand


def regions_renewable_energy_sources_kw_capacity(spark: SparkSession, lake_dir: str) -> DataFrame:
    lh = _lakehouse(spark, lake_dir)
    return energy.regions_renewable_energy_sources_kw_capacity(lh.plants, lh.regions)


def national_renewable_share(spark: SparkSession, lake_dir: str) -> DataFrame:
    return energy.national_renewable_share(_lakehouse(spark, lake_dir).plants)


def capacity_by_start_year(spark: SparkSession, lake_dir: str) -> DataFrame:
    return energy.capacity_by_start_year(_lakehouse(spark, lake_dir).plants_lake)


# ====================================================================== coverage

def traffic_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).traffic_points


def evse_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).evse_points


def chargers_within_radius(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).charger_pairs


def point_ring_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).ring_counts


def points_with_chargers_by_ring(spark: SparkSession, lake_dir: str) -> DataFrame:
    return coverage.points_with_chargers_by_ring(_lakehouse(spark, lake_dir).ring_counts)


def build_road_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the road coverage table (with a surrogate id) and the table of roads
    with chargers at 2 to 5 km; return the coverage rows read back."""
    lh = _lakehouse(spark, lake_dir)
    cov = lh.road_coverage
    columns = cov.columns
    written = lh.warehouse.replace(TABLES["road_coverage"], coverage.with_surrogate_id(cov).select("id", *columns))
    lh.warehouse.replace(TABLES["roads_2_to_5km"], coverage.roads_with_chargers_2_to_5km(written).select("id", *columns))
    return written.select(*columns).orderBy(F.desc("monthly_traffic_average"), "national_road")


def roads_with_chargers_2_to_5km(spark: SparkSession, lake_dir: str) -> DataFrame:
    return coverage.roads_with_chargers_2_to_5km(_lakehouse(spark, lake_dir).road_coverage)


# ====================================================================== warehouse

def dim_postal_codes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check and write the postal code dimension; return it read back."""
    lh = _lakehouse(spark, lake_dir)
    return lh.publish("postal_codes", lh.postal_dim).orderBy("id_postal_code")


def extend_postal_codes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Extend the directory's dimension by the pairs that only plants have; write it, read it back."""
    lh = _lakehouse(spark, lake_dir)
    return lh.publish("postal_codes", lh.postal_ext).orderBy("id_postal_code")


def dim_operators(spark: SparkSession, lake_dir: str) -> DataFrame:
    lh = _lakehouse(spark, lake_dir)
    return lh.publish("operators", lh.operators)


def dim_evse(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check key and foreign keys of the charge point dimension, write, read back."""
    lh = _lakehouse(spark, lake_dir)
    return lh.publish("charging_stations_static", lh.evse,
                      parents={"postal_codes": lh.postal_ext, "operators": lh.operators})


def dim_measuring_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).measuring_points


def dim_measuring_point_coordinates(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).point_coordinates


def fact_traffic(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).traffic


def fact_cars(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _lakehouse(spark, lake_dir).cars


def fact_plants(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report plants dropped by the lookups, check the fact and write it."""
    lh = _lakehouse(spark, lake_dir)
    lh.warehouse.replace(TABLES["plants_dropped"], wh.plant_lookup_loss(lh.plants_lake, lh.postal_ext))
    return lh.publish("electricity_production_plants", lh.plants,
                      parents={"postal_codes": lh.postal_ext,
                               "sub_categories_electricity_production": wh.sub_categories(spark)})


def import_warehouse(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Seed, check and write every warehouse table once; summarise the written rows."""
    lh = _lakehouse(spark, lake_dir)
    tables = lh.warehouse_tables()
    summary = []
    for name, df in tables.items():  # parents come first, so keys are checked against written tables
        tables[name] = lh.publish(name, df, parents=tables)
        summary.append(tables[name].agg(F.count(F.lit(1)).alias("rows_written"))
                       .select(F.lit(name).alias("table_name"), "rows_written",
                               F.lit(lh.warehouse.path(name)).alias("path")))
    result = summary[0]
    for part in summary[1:]:
        result = result.unionByName(part)
    return result


def check_warehouse_contracts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Key, foreign key, not-null and length findings for every warehouse table."""
    lh = _lakehouse(spark, lake_dir)
    tables = lh.warehouse_tables()
    found = [contract_findings(df, wh.CONTRACTS[name], tables) for name, df in tables.items()]
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


# ====================================================================== checks

def check_flapping_evses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Charge point days whose status flips at nearly every poll (faulty sensors)."""
    return quality.flapping_days(samples_ops.packed_flips(_lakehouse(spark, lake_dir).sample_days))


def check_poll_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Outages of the status feed: polls missing between consecutive polls."""
    return quality.poll_gaps(_lakehouse(spark, lake_dir).samples)


def check_occupancy_outliers(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.occupancy_outliers(_lakehouse(spark, lake_dir).day)


def reconcile_view_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Totals of the station, day, canton, region and share views against the fact."""
    lh = _lakehouse(spark, lake_dir)
    return view_totals(lh.day, dashboard_views(lh))


def view_totals(day: DataFrame, views: dict[str, DataFrame]) -> DataFrame:
    """Totals of those dashboard views that must add up to the daily fact, against it."""
    usage = {"occupancy": "sum_occupancy", "kwh": "sum_kwh", "cars": "sum_cars"}
    measures = {
        "sum_charging_stations_occupancy": usage,
        "daily_sum_charging_stations_occupancy": usage,
        "canton_sum_charging_stations_occupancy": usage,
        "region_sum_charging_stations_occupancy": usage,
        "cantons_renewable_charging_shares": {"kwh": "sum_kwh_at_charging_stations"},
        "regions_renewable_charging_shares": {"kwh": "sum_kwh_at_charging_stations"},
    }
    return quality.reconcile_totals(day, {name: (views[name], columns) for name, columns in measures.items()})


def check_production_nulls(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.production_nulls(_lakehouse(spark, lake_dir).plants)


def check_evse_master_contract(spark: SparkSession, lake_dir: str) -> DataFrame:
    lh = _lakehouse(spark, lake_dir)
    return quality.evse_master_findings(lh.master_pages, lh.postal_dim)


def profile_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    lh = _lakehouse(spark, lake_dir)
    return profile_columns(lh.register, "power_plants").unionByName(
        profile_columns(lh.sites, "measuring_sites"))


def check_duplicate_postal_codes(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.duplicate_postal_codes(_lakehouse(spark, lake_dir).postal_dim)


def check_plant_lookup_loss(spark: SparkSession, lake_dir: str) -> DataFrame:
    lh = _lakehouse(spark, lake_dir)
    return wh.plant_lookup_loss(lh.plants_lake, lh.postal_ext)


def check_traffic_lookup_loss(spark: SparkSession, lake_dir: str) -> DataFrame:
    lh = _lakehouse(spark, lake_dir)
    return quality.traffic_lookup_loss(lh.traffic_points, lh.measuring_points, lh.point_coordinates)


def value_frequencies(spark: SparkSession, lake_dir: str) -> DataFrame:
    return value_counts(_lakehouse(spark, lake_dir).sites,
                        ["Status", "Messstellentyp", "Kanton", "Strasse"])


def describe_period_occupancy(spark: SparkSession, lake_dir: str) -> DataFrame:
    return describe_numeric(_lakehouse(spark, lake_dir).period,
                            ["daily_cars", "daily_occupancy", "daily_kwh"])


def sorted_plant_domains(spark: SparkSession, lake_dir: str) -> DataFrame:
    return sorted_domains(_lakehouse(spark, lake_dir).plants_lake,
                          ["MainCategory", "SubCategory", "Canton"])


# ====================================================================== ingest

def ingest_status_snapshots(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Append landed snapshot files to the status lake, each file once, however
    often and by however many runs at a time; returns the rows of the landed files."""
    lh = _lakehouse(spark, lake_dir)
    rows = feeds.flatten_status_snapshots(lh.snapshot_pages).withColumn("date", utc_date(poll_time(F.col("datetime"))))
    held = lh.warehouse.append_once(TABLES["status_lake"], rows, "source_file", "date")
    landed = lh.snapshot_pages.select("source_file").distinct()
    return held.join(landed, "source_file", "left_semi").select(*feeds.STATUS_HISTORY_COLUMNS)


def ingest_evse_master(spark: SparkSession, lake_dir: str) -> DataFrame:
    lh = _lakehouse(spark, lake_dir)
    return lh.publish(TABLES["evse_lake"], lh.evse_lake)


def ingest_station_locations(spark: SparkSession, lake_dir: str) -> DataFrame:
    lh = _lakehouse(spark, lake_dir)
    return lh.publish("charging_stations_location", lh.locations)


def ingest_postal_directory(spark: SparkSession, lake_dir: str) -> DataFrame:
    lh = _lakehouse(spark, lake_dir)
    return lh.publish(TABLES["postal_lake"], lh.postal_directory)


def ingest_vehicle_fleet(spark: SparkSession, lake_dir: str) -> DataFrame:
    lh = _lakehouse(spark, lake_dir)
    return lh.publish(TABLES["fleet_lake"], lh.fleet_lake)


def ingest_traffic_results(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the traffic results into the lake with every column.

    The row number keeps its source name ``line_no``: ``nr`` would differ from the
    site number ``Nr`` only in case, which one table can't hold.
    """
    lh = _lakehouse(spark, lake_dir)
    return lh.publish(TABLES["traffic_lake"], lh.traffic_results)


def extract_catalogue_link(spark: SparkSession, lake_dir: str) -> DataFrame:
    return text.catalogue_links(_lakehouse(spark, lake_dir).lake.table("catalogue_responses"))


# ====================================================================== streaming

def _stream_paths(lh: Lakehouse, name: str) -> tuple[str, str]:
    from chargewell.session import checkpoint_root
    label = lh.warehouse.root.rsplit("/", 1)[-1]
    return (lh.warehouse.path(f"streams/{name}"),
            f"{checkpoint_root(lh.spark)}/chargewell/{label}/{name}")


def stream_status_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream landed snapshot files into the status sink; return the sink's rows."""
    from chargewell.streaming import ingest
    lh = _lakehouse(spark, lake_dir)
    sink, checkpoint = _stream_paths(lh, "status_ingest")
    query = ingest.start_status_ingest(ingest.snapshot_stream(spark, *_landed(lh, "status_snapshots")),
                                       sink, checkpoint)
    query.awaitTermination()
    return ingest.read_status_sink(spark, sink)


def stream_daily_occupancy(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream status rows into daily occupied counts, late polls included."""
    from chargewell.streaming import occupancy as stream_occ
    lh = _lakehouse(spark, lake_dir)
    sink, checkpoint = _stream_paths(lh, "daily_occupancy")
    query = stream_occ.start_daily_occupancy(_history_stream(spark, lh), sink, checkpoint)
    query.awaitTermination()
    return stream_occ.read_daily_occupancy(spark, sink)


def stream_arrivals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream status rows through per-EVSE state into an arrivals sink."""
    from chargewell.streaming import arrivals as stream_arr
    lh = _lakehouse(spark, lake_dir)
    sink, checkpoint = _stream_paths(lh, "arrivals")
    query = stream_arr.start_arrivals(_history_stream(spark, lh), sink, checkpoint)
    query.awaitTermination()
    return stream_arr.read_arrivals(spark, sink)


def stream_station_availability(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream status rows into each station's number of free and occupied charge points."""
    from chargewell.streaming import availability
    lh = _lakehouse(spark, lake_dir)
    sink, checkpoint = _stream_paths(lh, "station_availability")
    availability.start_station_availability(_history_stream(spark, lh), lh.evse_lake, sink, checkpoint).awaitTermination()
    return availability.read_station_availability(spark, sink, lh.evse_lake)


def _landed(lh: Lakehouse, table: str) -> tuple[str, str | None]:
    """Where to stream a table from: its own folder, or the lake's folder and the
    file's name if the table is a single file."""
    path = lh.lake.path(table)
    return (path, None) if lh.warehouse.fs.is_folder(path) else (lh.lake.root, f"{table}.parquet")


def _history_stream(spark: SparkSession, lh: Lakehouse) -> DataFrame:
    from chargewell.streaming.occupancy import status_stream
    return status_stream(spark, *_landed(lh, "status_history"))


# ====================================================================== file ingest

def ingest_site_workbooks(spark: SparkSession, workbook_folder: str, warehouse_root: str) -> DataFrame:
    """Load the counting-site workbooks of a folder into the lake table (replaced
    on rerun) with English column names; return the table read back."""
    from chargewell.sources.binary import read_workbooks
    store = Warehouse(spark, warehouse_root)
    rows = wh.measuring_sites_lake(read_workbooks(spark, workbook_folder))
    return store.replace(TABLES["sites_lake"], rows)


def ingest_plant_archives(spark: SparkSession, archive_folder: str, warehouse_root: str) -> DataFrame:
    """Load the zipped plant register GeoPackages of a folder into the lake table
    (replaced on rerun) and check the row count read back after the load."""
    from chargewell.sources.binary import read_geopackage_archives
    store = Warehouse(spark, warehouse_root)
    rows = wh.power_plants_lake(read_geopackage_archives(spark, archive_folder))
    back = store.replace(TABLES["plants_lake"], rows)
    loaded, expected = back.count(), rows.count()
    if loaded != expected:
        raise RuntimeError(f"plant register load wrote {loaded} rows, expected {expected}")
    return back


def ingest_measuring_sites(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The counting sites of a lake table, with English column names."""
    return wh.measuring_sites_lake(_lakehouse(spark, lake_dir).sites)


def ingest_power_plants(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The plant register of a lake table with decoded categories and start year."""
    return _lakehouse(spark, lake_dir).plants_lake


def load_lake_files(spark: SparkSession, landing: str, warehouse_root: str) -> DataFrame:
    """Replace five lake tables by what publishers' files below ``landing`` hold, and
    profile every column: query_name (the ingest whose rows the table has), column_name,
    n_rows, n_values (not NULL) and n_distinct.

    The folders are ``status`` and ``master`` (a JSON document per file), ``stations``
    (GeoJSON collections), and ``fleet`` and ``traffic`` (a file each, with a header line
    and semicolons).
    """
    store = Warehouse(spark, warehouse_root)
    status = feeds.read_documents(spark, f"{landing}/status", feeds.STATUS_DOCUMENT_SCHEMA)
    master = feeds.read_documents(spark, f"{landing}/master", feeds.EVSE_DOCUMENT_SCHEMA)
    stations_read = feeds.read_documents(spark, f"{landing}/stations", feeds.STATION_COLLECTION_SCHEMA)
    fleet = read_delimited(spark, f"{landing}/fleet", text.VEHICLE_FLEET_SCHEMA, "row_no").withColumn("id", F.col("row_no") - 1)
    traffic = read_delimited(spark, f"{landing}/traffic", StructType(text.TRAFFIC_RESULTS_SCHEMA.fields[1:]), "line_no")
    loaded = {
        "ingest_status_snapshots": (TABLES["status_files"], feeds.flatten_status_snapshots(status).select(*feeds.STATUS_HISTORY_COLUMNS)),
        "ingest_evse_master": (TABLES["evse_lake"], feeds.latest_evse_listing(master)),
        "ingest_station_locations": ("charging_stations_location", feeds.station_positions(feeds.station_features_from_collections(stations_read))),
        "ingest_vehicle_fleet": (TABLES["fleet_lake"], text.fleet_columns(fleet)),
        "ingest_traffic_results": (TABLES["traffic_lake"], traffic),
    }
    profiles = [profile_columns(store.replace(table, df), query) for query, (table, df) in loaded.items()]
    return reduce(DataFrame.union, profiles).select(
        F.col("table_name").alias("query_name"), "column_name", F.col("row_count").alias("n_rows"),
        F.col("non_null_count").alias("n_values"), F.col("distinct_count").alias("n_distinct"))


# ====================================================================== usage patterns

def charging_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every charging session with its start, end, minutes and estimated energy."""
    lh = _lakehouse(spark, lake_dir)
    return patterns.charging_sessions(lh.samples, lh.power)


def weekly_load_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """When charge points are busy: occupancy and load per canton and hour of the week."""
    lh = _lakehouse(spark, lake_dir)
    return patterns.weekly_load_profile(lh.samples, lh.evse_canton, lh.power)


def charging_capacity_per_vehicle(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where chargers lag behind the electric fleet, by canton and region."""
    lh = _lakehouse(spark, lake_dir)
    return patterns.charging_capacity_per_vehicle(lh.evse, lh.evse_canton, lh.cars, lh.regions)


def station_full_times(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How often an arriving driver finds no free charge point, per station."""
    lh = _lakehouse(spark, lake_dir)
    return stations.full_times(lh.sample_days, lh.evse_lake)


def full_station_alternatives(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where else a driver could have gone, for every time a station was full."""
    lh = _lakehouse(spark, lake_dir)
    return crowding.full_station_alternatives(lh.station_polls, lh.locations)


def propose_charger_sites(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where new chargers would relieve the most full stations nearby, best first."""
    lh = _lakehouse(spark, lake_dir)
    return crowding.propose_charger_sites(lh.station_polls, lh.locations)


def forecast_station_occupancy(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How busy each station will be in each of the 48 hours after the history's last day."""
    lh = _lakehouse(spark, lake_dir)
    return forecast.forecast_station_occupancy(lh.samples, lh.evse_lake)


def operator_uptime(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Which operators keep their charge points working: uptime, outages, time to repair."""
    lh = _lakehouse(spark, lake_dir)
    return uptime.operator_uptime(lh.history, lh.evse_lake)


def road_peak_demand(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each road's busiest month against the charge points near its active counting sites."""
    lh = _lakehouse(spark, lake_dir)
    return coverage.road_peak_demand(lh.traffic_points, lh.sites, lh.traffic_results, lh.charger_pairs)


def road_charging_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Busy roads without chargers nearby: every measuring point's nearest station."""
    lh = _lakehouse(spark, lake_dir)
    return stations.road_charging_gaps(lh.traffic_points, lh.evse_points)


def evse_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Which operator, station, address and power each EVSE had, and when.

    New master files are merged into the stored listings of their dates only.
    """
    lh = _lakehouse(spark, lake_dir)
    listings = lh.warehouse.appended("evse_listings", lh.lake.path("evse_master"), feeds.dated_evse_listings,
                                     feeds.merge_evse_listings, partition_by="listed")
    return stations.evse_history(listings)


# ====================================================================== named views

def dashboard_views(lh: Lakehouse) -> dict[str, DataFrame]:
    """The dashboard's nine views by name, each named as the job whose rows it shows."""
    return {
        "daily_average_charging_stations_occupancy": lh.station_average_usage,
        "sum_charging_stations_occupancy": lh.station_usage,
        "daily_sum_charging_stations_occupancy": lh.station_day_usage,
        "canton_sum_charging_stations_occupancy": lh.canton_usage,
        "region_sum_charging_stations_occupancy": lh.region_usage,
        "regions_renewable_energy_sources_kw_capacity": energy.regions_renewable_energy_sources_kw_capacity(lh.plants, lh.regions),
        "regions_renewable_charging_shares": lh.region_shares,
        "cantons_renewable_charging_shares": lh.canton_shares,
        "cantons_used_renewable_power": lh.car_demand,
    }


def publish_views(lh: Lakehouse, views: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store the dashboard's views, check their totals against the daily fact, and only then
    make all of them current in one step; returns the stored rows.

    They are also registered in the session under their names, for use in SQL.  After a
    failed check the views published before stay current.
    """
    store = lh.warehouse
    versions = {name: store.write(f"views/{name}", df) for name, df in views.items()}
    written = {name: store.rows(f"views/{name}", version) for name, version in versions.items()}
    wrong = view_totals(lh.day, written).where("not ok").collect()
    if wrong:
        raise ValueError("views don't add up to the daily fact: " + ", ".join(f"{r.view_name}.{r.measure}" for r in wrong))
    store.point("views", CURRENT, versions)
    for name, rows in written.items():
        rows.createOrReplaceTempView(name)
    return written


def published_views(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    """The views that were published last, all of the same state."""
    store = Warehouse.for_lake(spark, lake_dir)
    return {name: store.rows(f"views/{name}", version) for name, version in (store.version("views") or {}).items()}


def publish_dashboard_views(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Publish the dashboard's views; returns each one's name, columns and row count."""
    lh = _lakehouse(spark, lake_dir)
    return reduce(DataFrame.union, [
        view.agg(F.lit(name).alias("view_name"), F.array(*map(F.lit, view.columns)).alias("column_names"), F.count("*").alias("n_rows"))
        for name, view in publish_views(lh, dashboard_views(lh)).items()])


def refresh_dashboard(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bring the dashboard up to date with the status files that landed, and show what
    changed: each canton's totals before (NULL if it had none) and after.

    New files go to the status lake, their days are merged into the daily fact, and the
    views of the new fact are published if their totals agree with it.  Running it again
    changes nothing.
    """
    ingest_status_snapshots(spark, lake_dir)
    before = _lakehouse(spark, lake_dir).canton_usage
    fresh = _lakehouse(spark, lake_dir)
    fresh.day = upsert_occupancy_days(spark, lake_dir)  # all views of this lakehouse follow from it
    after = publish_views(fresh, dashboard_views(fresh))["canton_sum_charging_stations_occupancy"]
    old = before.select(F.col("canton_abbreviation").alias("canton"), F.col("sum_occupancy").alias("old_occupancy"),
                        F.col("sum_kwh").alias("old_kwh"), F.col("sum_cars").alias("old_cars"))
    return (after.join(old, F.col("canton_abbreviation").eqNullSafe(F.col("canton")), "left")
            .select("canton_abbreviation", "old_occupancy", "sum_occupancy", "old_kwh", "sum_kwh", "old_cars", "sum_cars"))
