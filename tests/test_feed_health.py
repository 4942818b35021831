"""Feed health checks and the station occupancy rate on hand-computed cases."""

from __future__ import annotations

import datetime as dt

from chargewell.operators.samples import day_sample_counts, poll_pairs, status_samples
from chargewell.plans.quality import flapping_evses, poll_gaps
from chargewell.plans.views import station_occupancy_rate
from tests.helpers import stamp, status_rows


def _hourly(evse: str, day: str, statuses: list[str | None]) -> list[tuple]:
    return [(evse, s, stamp(day, f"{h:02d}:00")) for h, s in enumerate(statuses)]


def test_flapping_days_hand_case(spark):
    flapping = ["Occupied", "Available"] * 4                      # 8 samples, 7 flips
    session = ["Available"] * 3 + ["Occupied"] * 3 + ["Available"] * 2   # 2 flips
    nearly = ["Occupied", "Available"] * 3 + ["Available", "Occupied"]   # 7 pairs, 6 flips
    short = ["Occupied", "Available", "Occupied"]                 # too few samples
    rows = (_hourly("F", "2024-04-01", flapping) + _hourly("S", "2024-04-01", session)
            + _hourly("N", "2024-04-02", nearly) + _hourly("T", "2024-04-02", short)
            # the poll landed twice and one record is incomplete
            + [("F", "Available", stamp("2024-04-01", "01:00")), ("F", None, stamp("2024-04-01", "02:00"))])
    got = [(r.evse_id, r.date.isoformat(), r.samples, r.flips, round(r.flip_share, 4))
           for r in flapping_evses(status_samples(status_rows(spark, rows))).collect()]
    assert got == [("F", "2024-04-01", 8, 7, 1.0), ("N", "2024-04-02", 8, 6, round(6 / 7, 4))]


def test_flips_do_not_cross_midnight(spark):
    rows = (_hourly("M", "2024-04-01", ["Occupied"] * 6)
            + _hourly("M", "2024-04-02", ["Available"] * 6))
    assert flapping_evses(status_samples(status_rows(spark, rows)), min_samples=2,
                          min_flip_share=0.1).count() == 0


def _poll_rows(times: list[tuple[str, str]]) -> list[tuple]:
    return [(e, "Available", stamp(d, t)) for d, t in times for e in ("A", "B")]


def test_poll_gaps_hand_case(spark):
    times = [("2024-04-01", f"{h:02d}:00") for h in (18, 19, 20, 23)] + [
        ("2024-04-02", "03:00"), ("2024-04-02", "04:00"), ("2024-04-02", "05:00")]
    # a late landing of the 19:00 poll must not hide or add a gap
    rows = _poll_rows(times) + [("A", "Occupied", stamp("2024-04-01", "19:00"))]
    got = [(r.gap_start, r.gap_end, r.gap_minutes, r.poll_interval_minutes, r.missing_polls)
           for r in poll_gaps(status_samples(status_rows(spark, rows))).collect()]
    assert got == [
        (dt.datetime(2024, 4, 1, 20), dt.datetime(2024, 4, 1, 23), 180.0, 60, 2),
        (dt.datetime(2024, 4, 1, 23), dt.datetime(2024, 4, 2, 3), 240.0, 60, 3),  # across midnight
    ]


def test_poll_pairs_match_a_brute_force_ordering(spark):
    times = [("2024-04-0" + str(d), f"{h:02d}:{m:02d}") for d in (1, 2, 3)
             for h in range(0, 24, 5) for m in (0, 30)]
    samples = status_samples(status_rows(spark, _poll_rows(times)))
    got = sorted((r.prev_ts, r.ts) for r in poll_pairs(samples).collect())
    polls = sorted({r.ts for r in samples.select("ts").collect()})
    assert got == list(zip(polls, polls[1:]))


def test_poll_gaps_of_a_single_poll_is_empty(spark):
    rows = _poll_rows([("2024-04-01", "10:00")])
    result = poll_gaps(status_samples(status_rows(spark, rows)))
    assert result.count() == 0
    assert result.columns == ["gap_start", "gap_end", "gap_minutes", "poll_interval_minutes",
                              "missing_polls"]


def test_station_occupancy_rate_hand_case(spark):
    rows = (_hourly("E1", "2024-04-01", ["Occupied", "Occupied", "Available", "Available"])
            + _hourly("E2", "2024-04-01", ["Occupied", "Available"])
            + _hourly("X", "2024-04-01", ["Available"]))             # not in the dimension
    evse = spark.createDataFrame([("E1", "S1"), ("E2", "S1")],
                                 "evse_id string, charging_station_id string")
    counts = day_sample_counts(status_samples(status_rows(spark, rows)))
    got = [tuple(r) for r in station_occupancy_rate(counts, evse).collect()]
    assert got == [(None, dt.date(2024, 4, 1), 1, 0, 0.0),
                   ("S1", dt.date(2024, 4, 1), 6, 3, 0.5)]
