"""Sessions, arrivals and the daily occupancy fact on hand-computed cases."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from chargewell.functions.time import POLL_STAMP_PATTERN, poll_time
from chargewell.operators.samples import arrivals, daily_activity, status_samples
from chargewell.plans.occupancy import (legacy_occupancy_day, occupancy_day,
                                        occupancy_period)
from tests.helpers import stamp, status_rows

CASE = [
    ("A", "Available", stamp("2022-11-01", "23:57")),
    ("A", "Occupied", stamp("2022-11-01", "23:58")),
    ("A", "Occupied", stamp("2022-11-01", "23:59")),
    ("A", "Occupied", stamp("2022-11-02", "00:00")),
    ("A", "Available", stamp("2022-11-02", "00:01")),
    ("A", "Occupied", stamp("2022-11-03", "08:00")),
    ("B", "Occupied", stamp("2022-11-01", "10:00")),
    ("B", None, stamp("2022-11-01", "10:01")),
    ("B", "Occupied", stamp("2022-11-01", "10:02")),
    ("B", "Available", stamp("2022-11-01", "10:03")),
    ("B", "Occupied", stamp("2022-11-01", "10:04")),
]


def _power(spark):
    return spark.createDataFrame([("A", 60.0), ("B", 30.0)], "evse_id string, power double")


def test_daily_fact_hand_case(spark):
    day = occupancy_day(daily_activity(status_samples(status_rows(spark, CASE))), _power(spark))
    got = sorted((r.evse_id, r.date.isoformat(), r.day_cars, r.day_occupancy, r.day_kwh)
                 for r in day.collect())
    assert got == [
        ("A", "2022-11-01", 1, 2, 2.0),
        ("A", "2022-11-02", 0, 1, 1.0),   # session carried over midnight
        ("A", "2022-11-03", 1, 1, 1.0),   # series ends occupied
        ("B", "2022-11-01", 2, 3, 1.5),   # first sample arrives; NULL does not split
    ]


def test_result_does_not_depend_on_row_order(spark):
    shuffled = CASE[:]
    random.Random(7).shuffle(shuffled)
    a = daily_activity(status_samples(status_rows(spark, CASE))).collect()
    b = daily_activity(status_samples(status_rows(spark, shuffled).repartition(5))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_copies_and_conflicting_statuses(spark):
    rows = [
        ("C", "Available", stamp("2024-04-01", "10:00")),
        ("C", "Occupied", stamp("2024-04-01", "11:00")),
        ("C", "Occupied", stamp("2024-04-01", "11:00")),   # the poll landed twice
        ("C", "Available", stamp("2024-04-01", "12:00")),
        ("C", "occupied", stamp("2024-04-01", "13:00")),   # case matters: not occupied
        ("C", "Available", stamp("2024-04-01", "14:00")),
        ("C", "Occupied", stamp("2024-04-01", "14:00")),   # two statuses: occupied wins
        ("C", "Occupied", "2024-04-01 15:00"),              # unreadable stamp: dropped
        (None, "Occupied", stamp("2024-04-01", "15:00")),
    ]
    got = [tuple(r) for r in daily_activity(status_samples(status_rows(spark, rows))).collect()]
    assert got == [("C", dt.date(2024, 4, 1), 2, 2)]


def test_arrivals_list_and_laws(spark):
    samples = status_samples(status_rows(spark, CASE))
    got = sorted((r.evse_id, r.arrival_time) for r in arrivals(samples).collect())
    assert got == [
        ("A", dt.datetime(2022, 11, 1, 23, 58)),
        ("A", dt.datetime(2022, 11, 3, 8, 0)),
        ("B", dt.datetime(2022, 11, 1, 10, 0)),
        ("B", dt.datetime(2022, 11, 1, 10, 4)),
    ]
    daily = daily_activity(samples)
    totals = daily.agg(F.sum("day_cars").alias("c"), F.sum("day_occupancy").alias("o")).first()
    occupied = samples.where("occupied").count()
    assert totals["o"] == occupied
    assert totals["c"] == len(got)
    assert daily.where(F.col("day_cars") > F.col("day_occupancy")).count() == 0


def test_period_and_legacy_join(spark):
    daily = daily_activity(status_samples(status_rows(spark, CASE)))
    period = {r.evse_id: r for r in occupancy_period(daily, _power(spark), days=28).collect()}
    assert period["A"].daily_cars == 2 / 28
    assert period["A"].daily_occupancy == 4 / 28
    assert abs(period["A"].daily_kwh - 4 / 28 / 60 * 60) < 1e-12
    legacy = legacy_occupancy_day(daily, _power(spark), excluded=[])
    per_evse = {r.evse_id: r["count"] for r in legacy.groupBy("evse_id").count().collect()}
    assert per_evse == {"A": 2 * 3, "B": 1 * 1}   # arrival days x occupied days


def test_excluded_evse_and_missing_power(spark):
    rows = [("+41*002*152*1", "Occupied", stamp("2024-04-01", "10:00")),
            ("X", "Occupied", stamp("2024-04-01", "10:00"))]
    power = spark.createDataFrame([("+41*002*152*1", 22.0)], "evse_id string, power double")
    day = occupancy_day(daily_activity(status_samples(status_rows(spark, rows))), power)
    assert day.count() == 0


def test_stamps_are_read_as_by_their_pattern(spark):
    """Also those that only look like stamps; all are made up for the test."""
    stamps = ["20240401-000029", "20240229-235959", "20230229-101010", "20240230-000000", "20240401-240000", "20240401-235960",
              "20241301-000000", "20240100-000000", "2024040a-000000", "20240401 000000", " 0240401-000000", "20240401-00005.",
              "20240401-00002 ", "-2024401-000000", "+20240401-000029", "00010101-000000", "09991231-235959", "99991231-235959",
              "20240401-0000291", "20240401", "", None]
    by_pattern = F.try_to_timestamp(F.concat("s", F.lit("+0000")), F.lit(POLL_STAMP_PATTERN + "xx"))
    rows = (spark.createDataFrame([(s,) for s in stamps], "s string")
            .select("s", F.unix_micros(poll_time(F.col("s"))).alias("got"), F.unix_micros(by_pattern).alias("expected")).collect())
    assert [(r.s, r.got) for r in rows] == [(r.s, r.expected) for r in rows]
    assert rows[0].got == 1711929629000000
