"""Streaming arrivals: the moments at which charge points turn occupied.

Each EVSE's day is kept as one piece: the arrivals inside it, and how it opens and
closes.  Whether a day's first sample is an arrival depends on how the day before
closed, so pieces are linked when they are read.  A late sample changes its own day's
piece alone, and the arrivals of the day after follow from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargewell.operators.samples import link_days, packed_arrivals
from chargewell.streaming.days import read_days, start_days


def start_arrivals(rows: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the pieces of every day below the folder ``sink`` up to date."""
    return start_days(rows, sink, checkpoint, packed_arrivals)


def read_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    """All arrivals so far: (evse_id, arrival_time)."""
    pieces = read_days(spark, sink, packed_arrivals)
    opening = link_days(pieces).where("opens_arrival").select("evse_id", F.col("first_ts").alias("arrival_time"))
    return pieces.select("evse_id", F.explode("arrivals").alias("arrival_time")).unionByName(opening)
