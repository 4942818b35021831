"""Alternatives to full stations, sites for new chargers, and the occupancy forecast."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from chargewell import jobs
from chargewell.lake import Lake
from chargewell.operators.samples import status_samples
from chargewell.sources import feeds
from tests.conftest import lake

POLLS = "charging_station_id string, ts timestamp, full boolean, n_free long"
LOCATIONS = "charging_station_id string, coordinate_east double, coordinate_nord double"
NOON = dt.datetime(2024, 4, 1, 12)


def km(a, b):
    (x, y), (u, v) = [[math.radians(c) for c in p] for p in (a, b)]
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def _greedy(polls, places, n_sites, radius_km):
    """The sites chosen one by one."""
    left, chosen = {s: n for s, n in polls.items() if s in places}, []
    near = {s: [t for t in left if km(places[s], places[t]) <= radius_km] for s in left}
    while left and len(chosen) < n_sites:
        gain = lambda s: sum(left.get(t, 0) for t in near[s])
        site = min(near, key=lambda s: (-gain(s), s))
        relieved = [t for t in near[site] if t in left]
        chosen.append((site, len(relieved), gain(site)))
        for t in relieved:
            del left[t]
    return chosen


def test_forecast_is_better_than_a_flat_one(spark):
    """Judged by the polls that landed after the history's end."""
    lh = jobs.Lakehouse(spark, lake("sf0.01"))
    later = status_samples(feeds.flatten_status_snapshots(Lake(spark, lake("sf0.01")).table("status_snapshots", feeds.STATUS_SNAPSHOT_SCHEMA)))
    stations = lh.evse_lake.selectExpr("EvseID evse_id", "ChargingStationId charging_station_id").dropna()
    share = F.avg(F.col("occupied").cast("double"))
    seen = (later.join(stations, "evse_id").groupBy("charging_station_id", F.date_trunc("hour", "ts").alias("forecast_hour"))
            .agg(share.alias("seen")))
    flat = lh.samples.join(stations, "evse_id").groupBy("charging_station_id").agg(share.alias("flat"))
    error = lambda column: F.avg(F.pow(F.col(column) - F.col("seen"), 2))
    row = (jobs.forecast_station_occupancy(spark, lake("sf0.01")).join(seen, ["charging_station_id", "forecast_hour"])
           .join(flat, "charging_station_id")
           .agg(error("expected_occupancy_rate").alias("ours"), error("flat").alias("flat"), F.count("*").alias("n")).first())
    assert row.n > 1000 and row.ours < 0.96 * row.flat
