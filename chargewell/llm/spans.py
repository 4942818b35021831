"""Places of pattern matches in whole texts, by built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewell.llm.storage import ROW

CONTEXT = 60  # characters kept on either side of a match


def matches(text: str, patterns: dict[str, tuple[str | Column, int]]) -> Column:
    """An array of all leftmost, non-overlapping matches of each kind's pattern
    (Java syntax; a column gives each row its own): kind (its place in
    ``patterns``), nth, gap (characters since the match before), found, value (the
    given group), the gap's last and first characters as before and after.
    Each kind that matches ends with an entry without ``found`` for the rest."""
    def of_kind(kind: int, pattern: str | Column, group: int) -> Column:
        p = F.lit(pattern)
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(
            F.length(g).alias("gap"), F.right(g, F.lit(CONTEXT)).alias("before"), F.left(g, F.lit(CONTEXT)).alias("after")))
        found = F.arrays_zip(F.regexp_extract_all(text, p, F.lit(0)).alias("found"),
                             F.regexp_extract_all(text, p, F.lit(group)).alias("value"), gaps.alias("gaps"))
        return F.when(F.rlike(text, p), F.transform(found, lambda e, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), e["gaps"]["gap"].alias("gap"), e["found"].alias("found"), e["value"].alias("value"),
            e["gaps"]["before"].alias("before"), e["gaps"]["after"].alias("after"))))

    each = [of_kind(kind, *pattern) for kind, pattern in enumerate(patterns.values())]
    none = F.expr("cast(array() as array<struct<kind int, nth int, gap int, found string, value string, before string, after string>>)")
    return F.concat(*[F.coalesce(e, none) for e in each])


def placed(rows: DataFrame, hits: str, *keep: str) -> DataFrame:
    """One row per match in column ``hits`` of ``rows`` (with ROW): its fields,
    start and end (characters, end exclusive), and the texts before and after."""
    order = Window.partitionBy(ROW, "kind").orderBy("nth")
    size = F.length("found").cast("long")
    return (rows.select(ROW, *keep, F.inline(hits))
            .withColumn("end", F.sum(F.col("gap") + size).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("after", F.lead("after").over(order)).where("found is not null")
            .withColumn("start", F.col("end") - size))


def span_list(spans: str, kinds: list[str], order: list[str]) -> Column:
    """``kind:start:end`` of an array of (kind, start, end), in the given order,
    joined by commas."""
    names = F.array(*map(F.lit, kinds))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in order])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: str, spans: str) -> Column:
    """``text`` with each of its spans (start, end, label) replaced by the label.
    Of spans that overlap, the one that starts first counts."""
    return F.expr(f"""aggregate(array_sort({spans}), struct('' as done, 0L as at),
        (a, s) -> if(s.start < a.at, a, struct(concat(a.done, substring({text}, int(a.at) + 1, int(s.start - a.at)), s.label) as done, s.end as at)),
        a -> concat(a.done, substring({text}, int(a.at) + 1)))""")
