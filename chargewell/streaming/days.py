"""Measures per UTC day over a stream of status rows.

Each micro-batch adds its samples to a log by day.  A day is summed up once a poll of
a later day shows that it is over, and once more whenever late polls touch it, so every
poll counts however late it lands, and the samples of a day are read once for its
result instead of once for each of its polls.  A batch that runs again after a stop
writes the same files again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargewell.operators.samples import PACKED_DAYS, repacked, sample_days

#: From packed samples (``sample_days``) of some days to rows with a ``date``.
Summary = Callable[[DataFrame], DataFrame]


def _samples(spark: SparkSession, sink: str, days: list[dt.date]) -> DataFrame:
    """The logged samples of the given days, from their folders alone."""
    if not days:
        return spark.createDataFrame([], PACKED_DAYS)
    return repacked(spark.read.schema(PACKED_DAYS).option("basePath", f"{sink}/packed_samples")
                    .parquet(*[f"{sink}/packed_samples/date={day}" for day in days]))


def start_days(rows: DataFrame, sink: str, checkpoint: str, summary: Summary) -> StreamingQuery:
    """Keep the results of all days that are over below the folder ``sink``."""
    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        (sample_days(batch).withColumn("batch", F.lit(number))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(f"{sink}/packed_samples"))
        # the folders just written tell the batch's days; its rows needn't be read again
        logged = spark.read.schema(f"{PACKED_DAYS}, batch int").parquet(f"{sink}/packed_samples")
        polled = {r.date for r in logged.where(F.col("batch") == number).select("date").distinct().collect()}
        before = spark.read.parquet(f"{sink}/progress/batch={number - 1}").first().latest if number else None
        latest = max(polled | {before} - {None}, default=None)
        over = sorted(day for day in polled | {before} - {None} if day < latest and (day in polled or day == before))
        summary(_samples(spark, sink, over)).write.mode("overwrite").parquet(f"{sink}/days/batch={number}")
        spark.createDataFrame([(latest,)], "latest date").write.mode("overwrite").parquet(f"{sink}/progress/batch={number}")

    return (rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_days(spark: SparkSession, sink: str, summary: Summary) -> DataFrame:
    """The latest result of every day; the day still open is summed up as it stands."""
    emitted = spark.read.parquet(f"{sink}/days")
    last = emitted.groupBy("date").agg(F.max("batch").alias("batch"))
    latest = spark.read.parquet(f"{sink}/progress").agg(F.max("latest").alias("latest")).first().latest
    now = summary(_samples(spark, sink, [latest] if latest else []))
    return emitted.join(last, ["date", "batch"], "left_semi").select(*now.columns).union(now)
