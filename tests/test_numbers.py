"""Numbers in text, percentages that end in a tie, and CSV files that keep texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chargewell.functions.numeric import parse_decimal, parse_integer
from chargewell.jobs import DAY_SCHEMA
from chargewell.plans.energy import cantons_renewable_charging_shares
from chargewell.sources import sinks


def test_only_numbers_are_read_as_numbers(spark):
    texts = ["11d", "22f", " 22.5\t", "\t8000\n", "1e3", "", None, "NaN", "Infinity", "-3", ".5", "4."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(parse_decimal(F.col("t")), parse_integer(F.col("t"))).collect()]
    assert got == [(None, None), (None, None), (22.5, None), (8000.0, 8000), (1000.0, None), (None, None), (None, None),
                   (None, None), (None, None), (-3.0, -3), (0.5, None), (4.0, None)]


def test_percentages_round_half_away_from_zero(spark):
    usage = spark.createDataFrame([("ZH", 9.0)], "canton_abbreviation string, sum_kwh double")
    plants = spark.createDataFrame([("ZH", 1, 16000.0)], "canton_abbreviation string, id_sub_category int, avg_monthly_production_kwh double")
    assert cantons_renewable_charging_shares(usage, plants).first().percentage_renewable_energy == 0.0563


def test_csv_keeps_every_text(spark, scratch_dir):
    day = dt.date(2024, 4, 1)
    rows = [(" a ", day, 1, 2, 0.1), ("", day, 1, 2, None), (None, day, 1, 2, 3.0), ('x\n"y",\\z', day, None, 2, 1e-9), ("\t", None, 1, 2, 0.0)]
    sinks.csv_export(spark.createDataFrame(rows, DAY_SCHEMA), f"{scratch_dir}/csv")
    got = [tuple(r) for r in sinks.csv_import(spark, f"{scratch_dir}/csv", DAY_SCHEMA).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)
