"""Usage views and renewable shares on hand-computed cases."""

from __future__ import annotations

import datetime as dt

from chargewell.plans import energy, views

DAY_DDL = "evse_id string, date date, day_cars bigint, day_occupancy bigint, day_kwh double"


def test_canton_view_keeps_orphans_and_totals(spark):
    day = spark.createDataFrame([("E1", dt.date(2024, 4, 1), 2, 5, 10.0),
                                 ("E2", dt.date(2024, 4, 1), 0, 3, 2.5),
                                 ("E9", dt.date(2024, 4, 2), 1, 1, 1.0)], DAY_DDL)
    cantons = spark.createDataFrame([("E1", "VD"), ("E2", "VD")], "evse_id string, canton_abbreviation string")
    rows = {r.canton_abbreviation: r for r in views.canton_sum_charging_stations_occupancy(day, cantons).collect()}
    assert set(rows) == {"VD", None}
    vd = rows["VD"]
    assert (vd.sum_occupancy, vd.sum_kwh, vd.sum_cars) == (8, 12.0, 2)
    assert (vd.avg_occupancy_per_car, vd.avg_kwh_per_car) == (4.0, 6.0)
    assert rows[None].sum_occupancy == 1
    zero = spark.createDataFrame([("E2", dt.date(2024, 4, 1), 0, 3, 2.5)], DAY_DDL)
    z = views.canton_sum_charging_stations_occupancy(zero, cantons).first()
    assert z.avg_occupancy_per_car is None and z.avg_kwh_per_car is None
    assert z.sum_kwh == 2.0   # ties to even


def test_region_percentages(spark):
    shares = spark.createDataFrame([("VD", 10.0, 100.0, 10.0), ("GE", 10.0, 400.0, 2.5)],
                                   "canton_abbreviation string, sum_kwh_at_charging_stations double, "
                                   "renewable_power_kwh double, percentage_renewable_energy double")
    regions = spark.createDataFrame([("VD", "Lake Geneva region"), ("GE", "Lake Geneva region")],
                                    "canton_abbreviation string, region_name string")
    row = energy.regions_renewable_charging_shares(shares, regions).first()
    assert (row.percentage_renewable_energy, row.percentage_of_totals) == (12.5, 4.0)


def test_car_demand_shares(spark):
    shares = spark.createDataFrame([("VD", 1.0, 1_000_000.0, 0.0)],
                                   "canton_abbreviation string, sum_kwh_at_charging_stations double, "
                                   "renewable_power_kwh double, percentage_renewable_energy double")
    cars = spark.createDataFrame([("VD", 60), ("VD", 40), ("VD", None)], "canton_abbreviation string, count_2021 int")
    row = energy.cantons_used_renewable_power(shares, cars).first()
    assert (row.sum_ecars, row.percentage_2000_kwh_per_car_year, row.percentage_2500_kwh_per_car_year) == (100, 20.0, 25.0)
