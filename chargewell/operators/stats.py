"""Profiling statistics: frequencies, ranks, exact quantiles, column profiles.

Exact quantiles and ranks are computed from a global sort (``assign_ids``),
never by gathering a column's values into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.operators.ids import assign_ids


def unpivot_values(df: DataFrame, columns: list[str], value_type: str = "string",
                   name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long form (column name, value) of the given columns, NULL values dropped."""
    cells = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col))
                      for c in columns])
    return (df.select(F.explode(cells).alias("_cell"))
            .select(f"_cell.{name_col}", f"_cell.{value_col}")
            .where(F.col(value_col).isNotNull()))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency table per column: column_name, value, n; most common first."""
    return (unpivot_values(df, columns)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("column_name", F.desc("n"), "value"))


def rank_within(df: DataFrame, group_col: str, order_col: str, rank_col: str,
                start: int = 1) -> DataFrame:
    """Number rows start, start+1, ... within each group in ``order_col`` order."""
    ranked = assign_ids(df, [group_col, order_col], "_global", start=0)
    firsts = ranked.groupBy(group_col).agg(F.min("_global").alias("_first"))
    return (ranked.join(firsts, group_col)
            .withColumn(rank_col, (F.col("_global") - F.col("_first") + F.lit(start)).cast("int"))
            .drop("_global", "_first"))


def sorted_domains(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL values per column with their 1-based ascending position."""
    distinct = unpivot_values(df, columns).distinct()
    return rank_within(distinct, "column_name", "value", "position")


def describe_numeric(df: DataFrame, columns: list[str],
                     quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample stddev, min, exact interpolated quantiles and max.

    Output: measure, n, mean, stddev, min, q25, q50, q75, max (one row per
    column).  The p-quantile lies at 0-based position (n - 1) * p of the sorted
    values, interpolated linearly.
    """
    long = unpivot_values(df, columns, "double", "measure", "value")
    basic = long.groupBy("measure").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    ranked = rank_within(long, "measure", "value", "rank", start=0)
    targets = (basic.select("measure", "n",
                            F.explode(F.array(*[F.lit(q) for q in quantiles])).alias("q"))
               .withColumn("pos", (F.col("n") - 1) * F.col("q"))
               .withColumn("lo", F.floor("pos").cast("int"))
               .withColumn("hi", F.ceil("pos").cast("int"))
               .withColumn("frac", F.col("pos") - F.col("lo")))
    # the sorted values needed: at most two per (measure, quantile), a bounded table
    positions = F.broadcast(targets.select("measure", F.explode(F.array("lo", "hi")).alias("rank"))
                            .distinct())
    picked = ranked.join(positions, ["measure", "rank"], "left_semi").select("measure", "rank", "value")
    lo_v = picked.select(F.col("measure").alias("m_lo"), F.col("rank").alias("r_lo"),
                         F.col("value").alias("v_lo"))
    hi_v = picked.select(F.col("measure").alias("m_hi"), F.col("rank").alias("r_hi"),
                         F.col("value").alias("v_hi"))
    picked = (targets
              .join(lo_v, (F.col("measure") == F.col("m_lo")) & (F.col("lo") == F.col("r_lo")))
              .join(hi_v, (F.col("measure") == F.col("m_hi")) & (F.col("hi") == F.col("r_hi")))
              .select("measure", "q",
                      (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("v")))
    pivoted = picked.groupBy("measure").agg(
        *[F.max(F.when(F.col("q") == F.lit(q), F.col("v"))).alias(f"q{int(round(q * 100))}")
          for q in quantiles])
    qcols = [f"q{int(round(q * 100))}" for q in quantiles]
    return (basic.join(pivoted, "measure", "left")
            .select("measure", "n", "mean", "stddev", "min", *qcols, "max"))


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: row, non-null and distinct counts, uniqueness and NULL presence."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.count_distinct(F.col(c)).alias(f"_nd{i}")]
    wide = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null_count"),
                               F.col(f"_nd{i}").alias("distinct_count"))
                      for i, c in enumerate(df.columns)])
    return (wide.select(F.col("_rows").alias("row_count"), F.explode(cells).alias("_c"))
            .select(F.lit(table_name).alias("table_name"), "_c.column_name", "row_count",
                    "_c.non_null_count", "_c.distinct_count")
            .withColumn("is_unique", F.col("distinct_count") == F.col("row_count"))
            .withColumn("has_null", F.col("non_null_count") < F.col("row_count")))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """``df`` without the columns that hold nothing but NULL; a table without rows loses none."""
    counts = df.agg(F.count(F.lit(1)), *[F.count(F.col(f"`{c}`")) for c in df.columns]).first()
    return df.select(*[F.col(f"`{c}`") for c, n in zip(df.columns, counts[1:]) if n or not counts[0]])
