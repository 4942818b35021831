"""Delimited text and JSON text sources: the postal directory, the vehicle
fleet and traffic statistics, and catalogue responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from chargewell.functions.numeric import parse_integer
from chargewell.operators.ids import assign_ids

QUOTED_FIELD = r'"[^"]*"'

VEHICLE_FLEET_SCHEMA = StructType([
    StructField("Canton", StringType()),
    StructField("VehicleGroup", StringType()),
    StructField("FirstRegistration", StringType()),
    StructField("Fuel", StringType()),
    StructField("Stock2021", IntegerType()),
])

MONTHS = ["Jan", "Feb", "Mrz", "Apr", "Mai", "Jun", "Jul", "Aug", "Sep", "Okt", "Nov", "Dez"]
TRAFFIC_RESULTS_SCHEMA = StructType(
    [StructField("line_no", LongType()), StructField("Nr", LongType()),
     StructField("Zaehlstelle", StringType()), StructField("Kanton", StringType()),
     StructField("Strasse", StringType()), StructField("Richtung", StringType())]
    + [StructField(m, IntegerType()) for m in MONTHS]
    + [StructField("DTV", IntegerType()), StructField("DWV", IntegerType()),
       StructField("SV_Anteil", DoubleType())])


def field_count(line) -> "F.Column":
    """Number of ';'-separated fields, separators inside double quotes ignored."""
    return F.size(F.split(F.regexp_replace(line, QUOTED_FIELD, ""), ";"))


def parse_delimited_lines(lines: DataFrame, wanted: list[str], header_line: int = 1,
                          sep: str = ";") -> DataFrame:
    """Parse numbered text lines with a header line into the ``wanted`` columns.

    Empty lines are ignored; a line with more fields than the header is
    dropped and one with fewer is padded with NULLs; fields are split on the
    separator except inside double quotes, whose enclosing quotes are removed.
    Only the header line is brought to the driver.
    """
    header_row = lines.where(F.col("line_no") == F.lit(header_line)).select("line").first()
    if header_row is None:
        raise ValueError("the text has no header line")
    names = header_row["line"].split(sep)
    missing = [w for w in wanted if w not in names]
    if missing:
        raise ValueError(f"header lacks columns {missing}")
    ddl = ", ".join(f"`f{i}` STRING" for i in range(len(names)))
    parsed = F.from_csv(F.col("line"), ddl, {"sep": sep, "quote": '"', "mode": "PERMISSIVE"})
    body = (lines.where((F.col("line_no") != F.lit(header_line)) & (F.col("line") != F.lit("")))
            .where(field_count(F.col("line")) <= F.lit(len(names)))
            .select("line_no", parsed.alias("_r")))
    return body.select("line_no", *[F.col(f"_r.f{names.index(w)}").alias(w) for w in wanted])


def postal_directory(lines: DataFrame) -> DataFrame:
    """Postal directory lines -> rows (postleitzahl int, kanton string)."""
    fields = parse_delimited_lines(lines, ["postleitzahl", "kanton"])
    return fields.select(parse_integer(F.col("postleitzahl")).alias("postleitzahl"),
                         F.col("kanton"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as numbered lines (line_no from 1), numbered in parallel."""
    raw = (spark.read.text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.monotonically_increasing_id().alias("_pos")))
    return assign_ids(raw, ["_file", "_pos"], "line_no", start=1).drop("_file", "_pos")


def with_row_position(df: DataFrame, id_col: str = "id", start: int = 0) -> DataFrame:
    """Number the rows of a stored Parquet table by file and row index."""
    located = (df.withColumn("_file", F.col("_metadata.file_path"))
               .withColumn("_row_index", F.col("_metadata.row_index")))
    return assign_ids(located, ["_file", "_row_index"], id_col, start=start) \
        .drop("_file", "_row_index")


def vehicle_fleet_lake(fleet: DataFrame) -> DataFrame:
    """Fleet statistics with a stored 0-based row id and English column names."""
    return fleet_columns(with_row_position(fleet, "id", start=0))


def fleet_columns(numbered: DataFrame) -> DataFrame:
    """Fleet statistics with a row ``id``, under English column names."""
    return numbered.select(
        F.col("id"), F.col("Canton").alias("canton"),
        F.col("VehicleGroup").alias("vehicle_group"),
        F.col("FirstRegistration").alias("year_of_first_registration"),
        F.col("Fuel").alias("fuel"), F.col("Stock2021").alias("count_2021"))


def download_link(body, marker: str = "gpkg", reach: int = 80) -> "F.Column":
    """The ``https ... .zip`` link near the first ``marker`` in a catalogue response.

    The search window runs from ``reach`` characters before the marker to
    ``reach`` characters after its start; the link runs from the window's
    first ``https`` to the end of its first ``.zip``.  NULL when there is no
    marker, no link, or the ``.zip`` comes first.
    """
    p0 = F.instr(body, marker) - 1
    start0 = F.greatest(p0 - F.lit(reach), F.lit(0))
    window = F.substring(body, start0 + 1, p0 + F.lit(reach) - start0)
    h = F.instr(window, "https")
    z = F.instr(window, ".zip")
    url = F.substring(window, h, z + F.lit(4) - h)
    return F.when((p0 >= 0) & (h > 0) & (z > 0) & (z > h), url)


def catalogue_links(responses: DataFrame) -> DataFrame:
    """One row per response: response_id, download_url."""
    return responses.select("response_id", download_link(F.col("body")).alias("download_url"))
