"""Coordinate conversion, distances, rings and the radius join."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chargewell.functions.geo import haversine_km, lv95_to_wgs84
from chargewell.operators.radius import within_radius
from chargewell.plans.coverage import point_ring_counts, points_with_chargers_by_ring, road_coverage


def test_lv95_conversion(spark):
    df = spark.createDataFrame([(2600000, 1200000), (2700000, 1100000), (2545269, 1158463)], "e int, n int")
    lon, lat = lv95_to_wgs84(F.col("e"), F.col("n"))
    got = [tuple(r) for r in df.select(lon, lat).collect()]
    assert got == [(7.438637, 46.951081), (8.730499, 46.044127), (6.724671, 46.575199)]


def test_haversine(spark):
    df = spark.createDataFrame([(8.0, 47.0, 8.0, 48.0), (8.0, 47.0, 9.0, 47.0)], "a double, b double, c double, d double")
    got = [round(r[0], 6) for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got == [111.194927, 75.834243]


def test_ring_boundaries(spark):
    points = spark.createDataFrame([(1, "A1", 100)], "nr_measuring_point bigint, road string, annual_average int")
    pairs = spark.createDataFrame([(1, f"E{i}", d) for i, d in enumerate([0.0, 1.0, 1.5, 2.0, 5.0, 10.0, 10.1])],
                                  "nr_measuring_point bigint, evse_id string, distance_km double")
    row = point_ring_counts(points, pairs.where("distance_km <= 10")).first()
    assert (row.charging_stations_1km, row.charging_stations_1_to_2km,
            row.charging_stations_2_to_5km, row.charging_stations_5_to_10km) == (2, 2, 1, 1)
    rings = {r.ring: r.n_chargers for r in points_with_chargers_by_ring(point_ring_counts(points, pairs.where("distance_km <= 10"))).collect()}
    assert rings == {"1km": 2, "1_to_2km": 2, "2_to_5km": 1, "5_to_10km": 1}


def test_road_coverage_rules(spark):
    counts = spark.createDataFrame(
        [(1, "A1", 100, 1, 0, 0, 0), (2, "A1", None, 0, 1, 0, 0), (3, "A1", 0, 5, 5, 5, 5),
         (4, None, 50, 1, 1, 1, 1), (5, "A2", None, 0, 0, 2, 0)],
        "nr_measuring_point bigint, road string, annual_average int, charging_stations_1km bigint, "
        "charging_stations_1_to_2km bigint, charging_stations_2_to_5km bigint, charging_stations_5_to_10km bigint")
    got = [tuple(r) for r in road_coverage(counts).collect()]
    assert got == [("A1", 100, 1, 1, 0, 0), ("A2", 0, 0, 0, 2, 0)]


def test_radius_join_equals_cross_product(spark):
    rnd = random.Random(3)
    pts = [(i, 7.5 + rnd.random() * 1.5, 46.5 + rnd.random() * 1.0) for i in range(60)]
    pts += [(60, None, 47.0), (61, 8.0, None), (62, 8.0, 47.0), (63, 8.0, 47.0)]  # odd rows: NULLs, a shared spot
    evs = [(f"E{i}", 7.5 + rnd.random() * 1.5, 46.5 + rnd.random() * 1.0) for i in range(400)]
    evs += [("E_dup_a", 8.0, 47.0), ("E_dup_b", 8.0, 47.0), ("E_null", None, None)]
    evs += [("E_pole", 8.0, 90.0), ("E_far", 200.0, 47.0), ("E_line", -179.99, 47.0)]
    pts += [(64, 179.99, 47.0), (65, 100.0, 89.97)]  # across the antimeridian, beside the pole
    small = spark.createDataFrame(pts, "nr_measuring_point long, longitude double, latitude double")
    large = spark.createDataFrame(evs, "evse_id string, longitude double, latitude double")
    fast = within_radius(small, large, 10.0)
    got = sorted((r.nr_measuring_point, r.evse_id, round(r.distance_km, 9)) for r in fast.collect())
    s = small.where("longitude is not null and latitude is not null").withColumnsRenamed({"longitude": "a", "latitude": "b"})
    l = large.where("longitude is not null and latitude is not null").withColumnsRenamed({"longitude": "c", "latitude": "d"})
    brute = (s.crossJoin(l).withColumn("distance_km", haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")))
             .where("distance_km <= 10"))
    want = sorted((r.nr_measuring_point, r.evse_id, round(r.distance_km, 9)) for r in brute.collect())
    assert got == want and len(got) > 100
    assert {(64, "E_line"), (65, "E_pole")} <= {g[:2] for g in got}


def test_radius_join_plan_has_no_cartesian_product(spark):
    small = spark.createDataFrame([(1, 8.0, 47.0)], "nr_measuring_point long, longitude double, latitude double")
    large = spark.createDataFrame([("E", 8.01, 47.0)], "evse_id string, longitude double, latitude double")
    plan = within_radius(small, large, 10.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
