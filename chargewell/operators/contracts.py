"""Table contracts: primary key, foreign key, not-null and length rules.

Parquet tables enforce none of these, so every warehouse table is checked
before it is written.  ``contract_findings`` returns one row per rule and
column with the number of violating rows; ``enforce`` raises when any is
non-zero.  All checks are aggregates, anti-joins or grouped counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    name: str
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnRule, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)


class ContractViolation(Exception):
    """Raised when a table breaks its contract; carries the findings."""

    def __init__(self, table: str, findings: list[dict]):
        self.table = table
        self.findings = findings
        detail = ", ".join(f"{f['rule']}({f['column_name']})={f['n_violations']}" for f in findings)
        super().__init__(f"table {table} breaks its contract: {detail}")


def contract_findings(df: DataFrame, contract: TableContract,
                      parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Columns: table_name, rule, column_name, n_violations, ok."""
    parents = parents or {}
    checks = []
    for rule in contract.columns:
        if not rule.nullable:
            checks.append(("not_null", rule.name, F.count_if(F.col(rule.name).isNull())))
        if rule.max_length is not None:
            checks.append(("max_length", rule.name,
                           F.count_if(F.length(F.col(rule.name)) > F.lit(rule.max_length))))
    parts = []
    if checks:
        wide = df.agg(*[expr.alias(f"_c{i}") for i, (_, _, expr) in enumerate(checks)])
        cells = F.array(*[F.struct(F.lit(kind).alias("rule"), F.lit(col).alias("column_name"),
                                   F.col(f"_c{i}").alias("n_violations"))
                          for i, (kind, col, _) in enumerate(checks)])
        parts.append(wide.select(F.explode(cells).alias("_f")).select("_f.*"))
    if contract.primary_key:
        key = list(contract.primary_key)
        dup = (df.groupBy(*key).count().where(F.col("count") > 1)
               .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_violations"))
               .select(F.lit("primary_key").alias("rule"),
                       F.lit(",".join(key)).alias("column_name"), "n_violations"))
        parts.append(dup)
    for fk in contract.foreign_keys:
        parent = parents[fk.parent].select(
            *[F.col(p).alias(c) for c, p in zip(fk.columns, fk.parent_columns)]).distinct()
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns])
        child = df.select(*fk.columns).where(present)
        orphans = (child.join(parent, list(fk.columns), "left_anti")
                   .agg(F.count(F.lit(1)).alias("n_violations"))
                   .select(F.lit("foreign_key").alias("rule"),
                           F.lit(",".join(fk.columns) + "->" + fk.parent).alias("column_name"),
                           "n_violations"))
        parts.append(orphans)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return (result.select(F.lit(contract.name).alias("table_name"), "rule", "column_name",
                          F.col("n_violations").cast("bigint").alias("n_violations"))
            .withColumn("ok", F.col("n_violations") == 0))


def enforce(df: DataFrame, contract: TableContract,
            parents: dict[str, DataFrame] | None = None) -> None:
    """Raise ContractViolation if ``df`` breaks ``contract``."""
    bad = [r.asDict() for r in contract_findings(df, contract, parents)
           .where(~F.col("ok")).collect()]
    if bad:
        raise ContractViolation(contract.name, bad)
