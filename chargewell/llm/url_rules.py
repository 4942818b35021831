"""Allow and block rules for URLs, by host suffix and path prefix.

Each URL is expanded into the host suffixes and path prefixes that a rule could
name.  Their digests' first four bytes are equi-joined with those of the rules,
full digests confirm a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewell.llm.storage import ROW, numbered

BROADCAST_RULES = 100_000
SALTS = 32


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules (rule, verdict) such as ("example.net/en/", "allow")."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules])))


def judged_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule and
    verdict, which is ``otherwise`` where no rule fits.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased; the path goes on to ``?``, ``#`` or the end.  Both are
    empty for NULL and for URLs without ``://``.  A rule names a host and a path
    that begins and ends with ``/``; it fits that host and its subdomains where
    the path begins with the rule's.  The longest rule wins; of the same rule
    with two verdicts, the alphabetically last does (block over allow).  Rules
    with a missing part are ignored, and so are other columns.
    """
    rules = (rules.where("rule like '%/' and verdict is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
             .withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, 8)))
    count, labels, depth = rules.agg(
        F.count("*"), F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))),
        F.max(F.length("rule") - F.length(F.replace("rule", F.lit("/"), F.lit(""))))).first()
    # translate() changes A-Z alone, lower() also other scripts
    host = F.translate(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    parts = numbered(pages).select(ROW, "page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    asked = (parts.withColumn("suffix", F.explode_outer(_ends("host", ".", labels or 1)))
             .withColumn("prefix", F.explode_outer(_starts("path", depth or 1)))
             .withColumn("asked", F.sha2(F.concat("suffix", "prefix"), 256)).withColumn("short", F.substring("asked", 1, 8)))
    if count <= BROADCAST_RULES:
        rules, on = F.broadcast(rules), ["short"]
    else:  # a host with very many pages would meet its rule in one task
        rules = rules.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        asked, on = asked.withColumn("salt", F.pmod(ROW, F.lit(SALTS)).cast("int")), ["short", "salt"]
    hit = asked.join(rules, on, "left")
    fits = F.when(F.col("digest") == F.col("asked"), F.struct(F.length("rule").alias("size"), "rule", "verdict"))
    return (hit.groupBy(ROW, "page_id", "host", "path").agg(F.max(fits).alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def _ends(column: str, mark: str, most: int) -> Column:
    """The last 1 to ``most`` parts of a host."""
    return F.expr(f"array_distinct(transform(sequence(1, {most}), n -> substring_index({column}, '{mark}', -n)))")


def _starts(column: str, most: int) -> Column:
    """The path's first 1 to ``most`` parts, each up to and with its ``/``."""
    return F.expr(f"""filter(transform(sequence(1, {most}), n -> concat(substring_index({column}, '/', n), '/')),
                             part -> startswith({column}, part))""")
