"""Builders of small input tables for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATUS_DDL = "OperatorID string, OperatorName string, EvseID string, EVSEStatus string, datetime string"


def status_rows(spark: SparkSession, rows: list[tuple[str | None, str | None, str | None]]) -> DataFrame:
    """(EvseID, EVSEStatus, datetime) triples as status-history rows of one operator."""
    return spark.createDataFrame([("CH*TST", "Test operator", e, s, d) for e, s, d in rows], STATUS_DDL)


def stamp(day: str, time: str) -> str:
    """'2022-11-01', '23:57' -> '20221101-235700'."""
    return day.replace("-", "") + "-" + time.replace(":", "") + "00"
