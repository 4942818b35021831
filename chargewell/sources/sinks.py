"""CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Options under which CSV files keep every text as it is: NULL is a marker of its
#: own, white space and line breaks stay, and quotes are doubled inside quotes.
CSV_OPTIONS = {
    "header": "true", "nullValue": "\\N", "emptyValue": "", "quoteAll": "true", "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_export(df: DataFrame, path: str) -> None:
    """Write CSV files with a header line to the new folder ``path``; doubles keep
    full precision."""
    df.write.options(**CSV_OPTIONS).csv(path)


def csv_import(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header line and a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(path)
