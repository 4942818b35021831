"""Charger coverage along national roads.

Traffic measuring points are placed on the map (LV95 -> WGS84), charge points
get their station's position, and the radius join finds every charger within
10 km of a point.  Counts are of EVSEs, and an EVSE near two points of one
road counts for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.functions.codes import ACTIVE_SITE_STATUS, DISTANCE_RINGS
from chargewell.functions.geo import lv95_to_wgs84
from chargewell.operators.ids import assign_ids
from chargewell.operators.radius import within_radius
from chargewell.sources.text import MONTHS

RING_COLUMNS = [f"charging_stations_{label}" for label, _, _ in DISTANCE_RINGS]


def traffic_points(traffic: DataFrame, points: DataFrame, coordinates: DataFrame) -> DataFrame:
    """One row per measuring point of the traffic fact (its lowest ``nr``),
    with road, canton and WGS84 position."""
    first = (traffic.groupBy("nr_measuring_point")
             .agg(F.min(F.struct("nr", "annual_average")).alias("f"))
             .select("nr_measuring_point", "f.nr", "f.annual_average"))
    lon, lat = lv95_to_wgs84(F.col("coordinate_east"), F.col("coordinate_nord"))
    return (first
            .join(points.select("nr_measuring_point", "road", "canton_abbreviation"),
                  "nr_measuring_point", "left")
            .join(coordinates.select("nr_measuring_point", "coordinate_east", "coordinate_nord"),
                  "nr_measuring_point", "left")
            .select("nr_measuring_point", "nr", "annual_average", "road", "canton_abbreviation",
                    "coordinate_east", "coordinate_nord",
                    lon.alias("longitude"), lat.alias("latitude")))


def evse_points(evse: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per EVSE with its station's position (NULL when unknown)."""
    pos = locations.select("charging_station_id", F.col("coordinate_east").alias("longitude"),
                           F.col("coordinate_nord").alias("latitude"))
    return (evse.select("evse_id", "charging_station_id")
            .join(pos, "charging_station_id", "left")
            .select("evse_id", "charging_station_id", "longitude", "latitude"))


def chargers_within_radius(points: DataFrame, chargers: DataFrame,
                           radius_km: float = 10.0) -> DataFrame:
    """Every (measuring point, EVSE) pair within ``radius_km`` and its distance."""
    small = points.select("nr_measuring_point", "longitude", "latitude")
    large = chargers.select("evse_id", "longitude", "latitude")
    return (within_radius(small, large, radius_km)
            .select(F.col("nr_measuring_point").cast("bigint").alias("nr_measuring_point"),
                    "evse_id", "distance_km"))


def _ring_condition(lower, upper):
    d = F.col("distance_km")
    cond = d <= F.lit(upper)
    if lower is not None:
        cond = cond & (d > F.lit(lower))
    return cond


def point_ring_counts(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """EVSE counts per point in the rings [0,1], (1,2], (2,5], (5,10] km."""
    counts = pairs.groupBy("nr_measuring_point").agg(
        *[F.count_if(_ring_condition(lo, hi)).alias(f"charging_stations_{label}")
          for label, lo, hi in DISTANCE_RINGS])
    return (points.select("nr_measuring_point", "road", "annual_average")
            .join(counts, "nr_measuring_point", "left")
            .select("nr_measuring_point", "road", "annual_average",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in RING_COLUMNS]))


def points_with_chargers_by_ring(ring_counts: DataFrame) -> DataFrame:
    """One row per point and non-empty ring: nr_measuring_point, ring, n_chargers."""
    cells = F.array(*[F.struct(F.lit(label).alias("ring"),
                               F.col(f"charging_stations_{label}").alias("n_chargers"))
                      for label, _, _ in DISTANCE_RINGS])
    return (ring_counts.select("nr_measuring_point", F.explode(cells).alias("c"))
            .select("nr_measuring_point", "c.ring", "c.n_chargers")
            .where(F.col("n_chargers") != 0))


def road_coverage(ring_counts: DataFrame) -> DataFrame:
    """Per road: summed traffic (a sum, as published) and summed ring counts.

    Points with zero traffic or no road are left out; NULL traffic is kept.
    """
    kept = ring_counts.where(F.col("road").isNotNull()
                             & (F.col("annual_average").isNull() | (F.col("annual_average") != 0)))
    return (kept.groupBy(F.col("road").alias("national_road"))
            .agg(F.coalesce(F.sum("annual_average"), F.lit(0)).cast("bigint")
                 .alias("monthly_traffic_average"),
                 *[F.sum(c).cast("bigint").alias(c) for c in RING_COLUMNS])
            .orderBy(F.desc("monthly_traffic_average"), "national_road"))


def with_surrogate_id(coverage: DataFrame) -> DataFrame:
    """Number road coverage rows by traffic (descending), then road."""
    return assign_ids(coverage, [F.desc("monthly_traffic_average"), F.asc("national_road")], "id")


def roads_with_chargers_2_to_5km(coverage: DataFrame) -> DataFrame:
    """Roads with at least one charge point 2 to 5 km from one of their points."""
    return (coverage.where(F.col("charging_stations_2_to_5km") != 0)
            .orderBy(F.desc("monthly_traffic_average"), "national_road"))


def road_peak_demand(points: DataFrame, sites: DataFrame, results: DataFrame, pairs: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Each road's busiest month at its active measuring points against the charge
    points within ``radius_km`` of any of them; one near several points counts once.

    ``results`` has the monthly averages, by the line that ``points`` name as nr.  Months
    without a value don't count; of equal months the earliest is the peak.
    """
    active = (points.where("road is not null")
              .join(sites.where(F.col("Status") == ACTIVE_SITE_STATUS).select(F.col("Nr").alias("nr_measuring_point")), "nr_measuring_point", "left_semi")
              .select("nr_measuring_point", "nr", "road"))
    months = F.array(*[F.sum(m) for m in MONTHS])
    traffic = (active.join(results.select(F.col("line_no").alias("nr"), *MONTHS), "nr", "left").groupBy("road")
               .agg(F.count(F.lit(1)).alias("n_points"), months.alias("months")))
    chargers = (active.join(pairs.where(F.col("distance_km") <= radius_km), "nr_measuring_point").groupBy("road")
                .agg(F.count_distinct("evse_id").alias("n_evses")))
    peak, n_evses = F.array_max("months"), F.coalesce("n_evses", F.lit(0))
    return (traffic.join(chargers, "road", "left")
            .select("road", "n_points", F.array_position("months", peak).cast("int").alias("peak_month"), peak.alias("peak_traffic"),
                    n_evses.alias("n_evses"), F.try_divide(peak, n_evses).alias("traffic_per_evse")))
