"""Publishing the dashboard: its totals by hand, all views at once, and refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chargewell import jobs
from chargewell.lake import WAREHOUSE_CONF
from chargewell.operators.stats import describe_numeric, profile_columns
from chargewell.plans import quality
from chargewell.plans.uptime import operator_uptime
from tests.conftest import lake
from tests.helpers import stamp, status_rows


@pytest.fixture()
def own_warehouse(spark, scratch_dir):
    spark.conf.set(WAREHOUSE_CONF, scratch_dir)
    yield
    spark.conf.unset(WAREHOUSE_CONF)


def test_refresh_shows_what_new_files_add_and_repeats_itself(spark, own_warehouse):
    lake_dir = lake("odd")
    first = sorted(map(tuple, jobs.refresh_dashboard(spark, lake_dir).collect()), key=repr)
    assert sorted(map(tuple, jobs.refresh_dashboard(spark, lake_dir).collect()), key=repr) == first
    assert all(old is None or old <= new for _, old, new, *_ in first) and any(old != new for _, old, new, *_ in first)
    before = {r.canton_abbreviation: (r.sum_occupancy, r.sum_kwh, r.sum_cars)
              for r in jobs.canton_sum_charging_stations_occupancy(spark, lake_dir).collect()}
    assert {c: (o, k, n) for c, o, _, k, _, n, _ in first if o is not None} == before
    assert spark.table("canton_sum_charging_stations_occupancy").count() == len(first)


def test_views_that_dont_add_up_leave_the_old_ones(spark, own_warehouse):
    lh = jobs.Lakehouse(spark, lake("sf0.001"))
    views = jobs.dashboard_views(lh)
    jobs.publish_views(lh, views)
    name = "canton_sum_charging_stations_occupancy"
    with pytest.raises(ValueError, match=f"{name}.occupancy"):
        jobs.publish_views(lh, views | {name: views[name].withColumn("sum_occupancy", F.lit(1 << 40))})
    assert set(jobs.published_views(spark, lake("sf0.001"))[name].collect()) == set(views[name].collect())


def test_totals_of_a_small_fact(spark):
    day = spark.createDataFrame([("E1", 2, 30, 5.5), ("E2", 1, 10, 1.5)], "evse_id string, day_cars long, day_occupancy long, day_kwh double")
    view = spark.createDataFrame([("BE", 39, 7.4)], "canton string, occupancy long, kwh double")
    got = quality.reconcile_totals(day, {"v": (view, {"occupancy": "occupancy", "kwh": "kwh"})})
    assert {(r.measure, r.base_total, r.view_total, r.ok) for r in got.collect()} == {("occupancy", 40.0, 39.0, False), ("kwh", 7.0, 7.4, True)}


def test_profile_and_summary_of_known_values(spark):
    rows = spark.createDataFrame([(1, "a", 4.0), (2, "a", 1.0), (3, None, 1.0), (4, "b", 2.0)], "id int, name string, value double")
    assert [tuple(r) for r in profile_columns(rows, "t").collect()] == [
        ("t", "id", 4, 4, 4, True, False), ("t", "name", 4, 3, 2, False, True), ("t", "value", 4, 4, 3, False, False)]
    r = describe_numeric(rows, ["value"]).first()
    assert (r.n, r.mean, r.min, r.q25, r.q50, r.q75, r.max) == (4, 2.0, 1.0, 1.0, 1.5, 2.5, 4.0)
    assert r.stddev == pytest.approx(2 ** 0.5)


def test_outages_end_with_the_next_working_sample(spark):
    statuses = ["OutOfService", "Unknown", "OutOfService", "Available", "OutOfService", "Occupied", "OutOfService"]
    history = status_rows(spark, [("E1", s, stamp("2024-04-01", f"{i:02}:00")) for i, s in enumerate(statuses)]
                          + [("E2", "Available", stamp("2024-04-01", "01:00")), ("E3", "Unknown", stamp("2024-04-01", "01:00"))])
    master = spark.createDataFrame([("E1", "CH*A"), ("E3", "CH*B")], "EvseID string, OperatorID string")
    assert {tuple(r) for r in operator_uptime(history, master).collect()} == {("CH*A", 1, 2 / 6, 3, 1, 2.0), (None, 1, 1.0, 0, 0, None)}


def test_merging_one_late_poll_reads_its_day_alone(spark):
    from chargewell.plans.merge import recompute_days
    ts = lambda day, hour: dt.datetime(2024, 4, day, hour)
    both = "evse_id string, ts timestamp, occupied boolean, date date"
    # the samples of other days are left out: their pieces are enough
    samples = spark.createDataFrame([("E1", ts(1, 9), True, dt.date(2024, 4, 1))], both)
    late = spark.createDataFrame([("E1", ts(1, 10), False, dt.date(2024, 4, 1))], both)
    pieces = spark.createDataFrame([("E1", dt.date(2024, 4, d), 1, 0, True, True, ts(d, 9)) for d in (1, 2, 3)],
                                   "evse_id string, date date, day_occupancy long, inner_arrivals long, opens_occupied boolean, "
                                   "closes_occupied boolean, first_ts timestamp")
    power = spark.createDataFrame([("E1", 60.0)], "evse_id string, power double")
    days = recompute_days(samples, pieces, late, power, [dt.date(2024, 4, 1)]).collect()
    assert {(r.date.day, r.day_cars) for r in days} == {(1, 1), (2, 1), (3, 0)}  # the second day's session is new now
