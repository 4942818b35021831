"""Charging sessions, the weekly load and named views."""

from __future__ import annotations

import datetime as dt

from chargewell import jobs
from chargewell.operators.samples import status_samples
from chargewell.plans import patterns
from tests.compare import compare
from tests.conftest import lake
from tests.helpers import stamp, status_rows

MONDAY, TUESDAY = "2024-04-01", "2024-04-02"


def _samples(spark):
    return status_samples(status_rows(spark, [
        ("E1", "Occupied", stamp(MONDAY, "23:00")), ("E1", "Occupied", stamp(TUESDAY, "01:00")),
        ("E1", "Occupied", stamp(TUESDAY, "01:00")), ("E1", "Available", stamp(TUESDAY, "02:00")),
        ("E1", "Occupied", stamp(TUESDAY, "03:00")), ("E2", "Occupied", stamp(MONDAY, "23:00")),
        ("E2", "Unknown", stamp(MONDAY, "23:30")), (None, None, stamp(MONDAY, "23:45"))]))


def test_sessions_cross_midnight_and_missing_polls(spark):
    power = spark.createDataFrame([("E1", 30.0)], "evse_id string, power double")
    rows = patterns.charging_sessions(_samples(spark), power).orderBy("evse_id", "start_time").collect()
    at = lambda day, hour, minute=0: dt.datetime(2024, 4, day, hour, minute)
    assert [tuple(r) for r in rows] == [
        ("E1", at(1, 23), at(2, 1), at(2, 2), 2, 1.0),
        ("E1", at(2, 3), at(2, 3), None, 1, 0.5),
        ("E2", at(1, 23), at(1, 23), at(1, 23, 30), 1, None)]


def test_load_is_averaged_over_all_polls_of_the_hour(spark):
    cantons = spark.createDataFrame([("E1", "VD")], "evse_id string, canton_abbreviation string")
    power = spark.createDataFrame([("E1", 30.0)], "evse_id string, power double")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in patterns.weekly_load_profile(_samples(spark), cantons, power).collect()}
    assert rows == {("VD", 1, 23): (1, 1, 1.0, 15.0), (None, 1, 23): (2, 1, 0.5, 0.0), ("VD", 2, 1): (1, 1, 1.0, 30.0),
                    ("VD", 2, 2): (1, 0, 0.0, 0.0), ("VD", 2, 3): (1, 1, 1.0, 30.0)}


def test_dashboard_views_can_be_queried_and_stacked(spark):
    listed = {r.view_name: r for r in jobs.publish_dashboard_views(spark, lake("odd")).collect()}
    assert len(listed) == 9
    for job in (jobs.canton_sum_charging_stations_occupancy, jobs.regions_renewable_energy_sources_kw_capacity):
        rows, view = job(spark, lake("odd")), spark.table(job.__name__)
        assert rows.columns == view.columns == listed[job.__name__].column_names
        assert not compare([tuple(r) for r in view.collect()], [tuple(r) for r in rows.collect()])
    spark.sql("CREATE OR REPLACE TEMP VIEW busy AS SELECT * FROM canton_sum_charging_stations_occupancy WHERE sum_cars > 0")
    assert spark.table("busy").count() <= listed["canton_sum_charging_stations_occupancy"].n_rows
