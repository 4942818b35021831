"""Credentials in documents, told from examples by who else has them.

Candidates are found by pattern.  Over the whole corpus, the hashes of their
values are counted by distinct repositories and owners: a value that many owners
or very many repositories have is an example from a manual, one that a few have
looks live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.llm.spans import matches, placed, redacted, span_list
from chargewell.llm.storage import ROW, numbered, stored, whole_rows

#: Pattern and group of the value.  Keywords count in either case.  The last kind
#: is a guess: long runs that mix digits, small and capital letters.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""", 1),
    "access": (r"AKIA[A-Z0-9]{16,}+", 0),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0),
    "mixed": (r"(?<![A-Za-z0-9])(?=[A-Z0-9]*+[a-z])(?=[a-z0-9]*+[A-Z])(?:[A-Za-z]*+[0-9]){3}[A-Za-z0-9]{21,}+", 0),
}


def secret_spans(docs: DataFrame, owner: str = "source", repository: str = "doc_id", live_owners: int = 2,
                 live_repositories: int = 100, by_row: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, and the columns ``owner`` and
    ``repository``): doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live
    and live, an array of (start, end, label) of the values that look live.

    ``assign`` needs a value of 6 characters.  Spans of the kind ``mixed`` count
    only if they look live and lie outside the others.  NULL is an empty text; a
    missing owner counts as one owner, and each row counts for itself, whatever
    its doc_id.  A value looks live if at most ``live_owners`` owners and
    ``live_repositories`` repositories have it.  Other columns are ignored; with ``by_row``,
    the row numbers that ``docs`` has are returned.
    """
    extra = [ROW] if by_row else []
    rows = stored(numbered(docs, by_row).select(
        ROW, "doc_id", F.xxhash64(owner).alias("owner"), F.xxhash64(repository).alias("repository"),
        matches("text", KINDS).alias("hits")), "secrets")
    spans = placed(rows, "hits", "owner", "repository").where("kind > 0 or length(value) >= 6").withColumn("value", F.xxhash64("value"))
    # copies within one repository or owner collapse before they are counted
    owned = spans.select("value", "owner", "repository").distinct()
    owners = owned.groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    base = F.expr("filter(spans, s -> s.kind < 3)")
    added = F.expr("filter(spans, s -> s.kind = 3 and s.live and not exists(base, b -> b.start < s.end and s.start < b.end))")
    count = lambda kind: F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
    looks_live = (F.col("owners") <= live_owners) & (F.col("repositories") <= live_repositories)
    judged = (spans.join(owners, "value")
              .groupBy(ROW).agg(F.collect_list(F.struct("kind", "start", "end", looks_live.alias("live"))).alias("spans"))
              .withColumn("base", base).withColumn("spans", F.concat("base", added)))
    names, order = list(KINDS), ["start", "kind", "end"]
    live = F.expr("transform(filter(spans, s -> s.live), s -> struct(s.start as start, s.end as end, '<secret>' as label))")
    return (rows.select(ROW, "doc_id").join(judged, ROW, "left")
            .withColumn("spans", F.coalesce("spans", F.expr("filter(array(struct(0 as kind, 0L as start, 0L as end, false as live)), s -> false)")))
            .withColumn("base", F.coalesce("base", "spans"))
            .select(*extra, "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                    F.sha2(span_list("base", names, order), 256).alias("base_sha256"), span_list("spans", names, order).alias("spans"),
                    F.size(live).cast("long").alias("n_live"), live.alias("live")))


def without_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", live_owners: int = 2,
                    live_repositories: int = 100) -> DataFrame:
    """``docs`` with every live-looking value replaced by ``<secret>``; all rows
    and columns stay, and texts without such values are unchanged.  Only rows
    with a candidate are stored, compared and rewritten; the others pass through."""
    suspect = F.coalesce(F.rlike("text", F.lit("|".join(pattern for pattern, _ in KINDS.values()))), F.lit(False))
    rows = whole_rows(docs.where(suspect))
    asked = rows.select(ROW, *(F.col("doc")[c].alias(c) for c in dict.fromkeys(["doc_id", "text", owner, repository])))
    found = secret_spans(asked, owner, repository, live_owners, live_repositories, by_row=True).where("n_live > 0").select(ROW, "live")
    text = F.when(F.isnull("live"), F.col("doc.text")).otherwise(redacted("doc.text", "live"))
    judged = rows.join(found, ROW, "left").select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
    return docs.where(~suspect).union(judged)
