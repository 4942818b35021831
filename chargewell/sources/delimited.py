"""Delimited text files as their publishers deliver them.

Spark reads a file whose quoted fields hold line breaks in one task.  Here large files
are split between tasks by lines.  How many quotes and lines each split holds tells the
splits after it whether they begin inside a quoted field and how many records came
before, so lines join into records, and every record has its number in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: How texts are told from each other: ``\\N`` is NULL, an empty field an empty text,
#: white space counts, and a quote inside quotes is doubled.
OPTIONS = {"nullValue": "\\N", "emptyValue": "", "quote": '"', "escape": '"', "mode": "FAILFAST",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the files at ``path``: file, record_no (0 for a file's first) and record.

    A line break inside double quotes belongs to its record.  Lines end in LF or CRLF;
    empty lines outside quotes are no records.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place"))  # in the order of lines within each split
             .withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))))
    so_far = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # odd: whether a quoted field is open after the line, if none was at the split's start
    lines = lines.withColumn("odd", F.sum("quotes").over(so_far) % 2)
    splits = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("closed"), F.count_if(F.col("odd") == 1).alias("opened"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    ended = F.when(F.col("inside") == 0, F.col("closed")).otherwise(F.col("opened"))
    splits = splits.select("file", "block", "inside", F.coalesce(F.sum(ended).over(before), F.lit(0)).alias("first"))
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    records = (lines.join(splits, ["file", "block"])
               .withColumn("group", F.col("first") + F.count_if(F.col("odd") == F.col("inside")).over(earlier))
               .groupBy("file", "group").agg(F.array_sort(F.collect_list(F.struct("block", "place", "value"))).alias("lines"))
               .select("file", "group", F.regexp_replace(F.array_join("lines.value", "\n"), r"\r\z", "").alias("record"))
               .where("record <> ''"))
    # numbers without gaps: records before a stretch of the file, and within it
    records = records.withColumn("stretch", F.floor(F.col("group") / _STRETCH))
    stretches = records.groupBy("file", "stretch").agg(F.count("*").alias("n"))
    stretches = stretches.select("file", "stretch", F.coalesce(F.sum("n").over(
        Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("skipped"))
    within = F.row_number().over(Window.partitionBy("file", "stretch").orderBy("group")) - 1
    return records.withColumn("nth", within).join(stretches, ["file", "stretch"]).select("file", (F.col("skipped") + F.col("nth")).alias("record_no"), "record")


_STRETCH = 1 << 16


def read_delimited(spark: SparkSession, path: str, schema: StructType, row_no: str, sep: str = ";") -> DataFrame:
    """Files with a header line as the columns of ``schema``, in that order, after the
    column ``row_no``, which counts a file's data rows from 1.

    The number of a row doesn't depend on how the file is split.  A field that doesn't fit
    its type, or a row with too many or too few fields, raises an error.
    """
    fields = F.from_csv("record", schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), OPTIONS | {"sep": sep})
    return (numbered_records(spark, path).where("record_no > 0")
            .select(F.col("record_no").cast("long").alias(row_no), fields.alias("fields")).select(row_no, "fields.*"))
