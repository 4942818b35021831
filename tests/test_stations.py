"""Full spells, nearest stations, the master's history and live availability."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from chargewell.plans import stations
from chargewell.sources import feeds
from tests.helpers import stamp, status_rows

DAY = "2024-04-01"
MASTER = "EvseID string, ChargingStationId string"


def test_a_station_is_full_while_nothing_is_available(spark):
    history = status_rows(spark, [
        ("E1", "Occupied", stamp(DAY, "10:00")), ("E2", "Available", stamp(DAY, "10:00")),
        ("E1", "Occupied", stamp(DAY, "10:01")), ("E2", "Unknown", stamp(DAY, "10:01")),
        ("E1", "Available", stamp(DAY, "10:02")), ("E1", "Occupied", stamp(DAY, "10:02")),
        ("E2", "Unknown", stamp(DAY, "10:03")),
        ("E1", "Occupied", stamp(DAY, "10:04")), ("E2", "Occupied", stamp(DAY, "10:05")),
        ("E3", "Available", stamp(DAY, "10:00")), ("E4", "Occupied", stamp(DAY, "10:00")), (None, None, None)])
    master = spark.createDataFrame([("E1", "S"), ("E2", "S"), ("E3", "T"), ("E4", None)], MASTER)
    rows = {r[0]: tuple(r)[1:] for r in stations.station_full_times(history, master).collect()}
    assert rows == {"S": (2, 6, 4, 4 / 6, 2, dt.datetime(2024, 4, 1, 10, 1)), "T": (1, 1, 0, 0.0, 0, None)}


def _listing(spark, name, *records):
    """A master file with made-up charge points (EvseID, City)."""
    rows = [{"EvseID": evse, "ChargingStationId": "S", "Address": {"City": city}} for evse, city in records]
    return spark.createDataFrame([{"source_file": name, "EVSEData": [{"OperatorID": "OP", "EVSEDataRecord": rows}]}],
                                 feeds.EVSE_MASTER_SCHEMA)


def test_history_does_not_depend_on_the_order_of_files(spark):
    files = [_listing(spark, "evse_data_20240101.json", ("E1", "Bern"), ("E2", None)),
             _listing(spark, "evse_data_20240201.json", ("E1", "Basel"), ("E1", "Bern")),  # the last record counts
             _listing(spark, "evse_data_20240301.json", ("E1", "Chur"), ("E2", None)),
             _listing(spark, "evse_data_20240401.json", ("E1", "Bern")),
             _listing(spark, "evse_data_20249999.json", ("E1", "Sion"))]
    day = lambda month: dt.date(2024, month, 1)
    expected = [("E1", "Bern", day(1), day(3), False), ("E1", "Chur", day(3), day(4), False),
                ("E1", "Bern", day(4), None, True), ("E2", None, day(1), None, True)]
    for order in ([0, 1, 2, 3, 4], [3, 0, 4, 2, 1, 2]):
        listings = feeds.dated_evse_listings(files[order[0]])
        for i in order[1:]:
            listings = feeds.merge_evse_listings(listings, feeds.dated_evse_listings(files[i]))
        rows = stations.evse_history(listings).select("EvseID", "City", "valid_from", "valid_to", "is_current")
        assert [tuple(r) for r in rows.orderBy("EvseID", "valid_from").collect()] == expected
