"""Personal data in documents, and the words in them that give it away.

Addresses and numbers are found by pattern; each distinct one is a protected
entity.  Corpus-wide, the documents are counted in which a word occurs, an entity,
and both.  The information that a word gives about an entity,
log2(P(entity | word) / P(entity)), is held against the entity's own information,
-log2 P(entity).  A word that gives nearly all of it, such as its owner's name,
identifies the entity by itself and is marked for removal too, wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.llm.spans import matches, placed, redacted, span_list
from chargewell.llm.storage import ROW, stored, stored_rows, whole_rows

#: Pattern and group of the value.  Possessive quantifiers keep the search linear:
#: a match begins where its run of characters does, or at the end of the last match.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0),
    "card": (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+", 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", 0),
}
#: Addresses, so that their parts aren't taken for words, or a word of three letters or more as group 1.
_ADDRESSES = r"(?<![A-Za-z0-9._%+-])(?:[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)++"
TERM = _ADDRESSES + r"|(\p{L}[\p{L}'-]{2,}+)"
DISCLOSURE = 0.9
SURROUNDINGS = 3

_DIGITS = "regexp_replace(found, '[^0-9]', '')"
#: Whether a match of each kind holds: parts of an address up to 255, the card
#: number's check digit, a telephone number's length.
_HOLDS = f"""case kind when 0 then true
    when 1 then forall(split(found, '[.]'), p -> length(ltrim('0', p)) < 4 and int(right(p, 3)) <= 255)
    when 2 then length({_DIGITS}) between 16 and 19 and aggregate(
        transform(split(reverse({_DIGITS}), ''), (d, i) -> int(d) * (1 + i % 2) - if(i % 2 = 1 and int(d) > 4, 9, 0)), 0, (a, d) -> a + coalesce(d, 0)) % 10 = 0
    else length({_DIGITS}) between 8 and 15 end"""


def personal_spans(docs: DataFrame, disclosure: float = DISCLOSURE, surroundings: int = SURROUNDINGS, by_row: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_email, n_ip, n_card,
    n_phone, base_sha256, spans, and marked, an array of (start, end, label).

    ``spans`` has the found values and, as kind ``term``, words anywhere in the texts
    that give away at least the share ``disclosure`` of an entity's information.  They
    share documents with it in which it has at least ``surroundings`` different
    surroundings (copies of a passage count once).  NULL is an empty text; each row
    counts for itself, whatever its doc_id.  Other columns are ignored; with ``by_row``, the row
    numbers that ``docs`` has are returned.
    """
    extra = [ROW] if by_row else []
    texts = stored_rows(docs, "doc_id", "text", by_row=by_row)
    rows = stored(texts.select(ROW, "doc_id", matches("text", KINDS).alias("hits")), "personal")
    found = placed(rows, "hits").where(F.expr(_HOLDS))
    spans = found.select(ROW, "kind", "start", "end").union(_giveaways(texts, found, disclosure, surroundings))
    judged = spans.groupBy(ROW).agg(F.collect_list(F.struct("kind", "start", "end")).alias("spans"))
    names, order = [*KINDS, "term"], ["kind", "start", "end"]
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    marked = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, names)), s["kind"] + 1), F.lit(">")).alias("label")))
    none = F.expr("filter(array(struct(0 as kind, 0L as start, 0L as end)), s -> false)")
    return (rows.select(ROW, "doc_id").join(judged, ROW, "left").withColumn("spans", F.coalesce("spans", none)).withColumn("base", base)
            .select(*extra, "doc_id", *counts, F.sha2(span_list("base", names, order), 256).alias("base_sha256"),
                    span_list("spans", names, order).alias("spans"), marked.alias("marked")))


def without_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, surroundings: int = SURROUNDINGS) -> DataFrame:
    """``docs`` with what ``personal_spans`` marks generalised to its kind, such as
    ``<email>`` or, for a word that gives a person away, ``<term>``; all rows and columns
    stay, and texts without personal data are unchanged."""
    rows = whole_rows(docs)
    found = (personal_spans(rows.select(ROW, "doc.doc_id", "doc.text"), disclosure, surroundings, by_row=True)
             .where("size(marked) > 0").select(ROW, "marked"))
    text = F.when(F.isnull("marked"), F.col("doc.text")).otherwise(redacted("doc.text", "marked"))
    return rows.join(found, ROW, "left").select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def _giveaways(texts: DataFrame, found: DataFrame, disclosure: float, surroundings: int) -> DataFrame:
    """Spans (ROW, kind, start, end) of words in ``texts`` that identify an entity."""
    words = F.regexp_extract_all("text", F.lit(TERM), F.lit(1))
    terms = F.explode(F.array_distinct(F.transform(words, lambda w: F.xxhash64(F.lower(w))))).alias("term")
    held = found.groupBy(ROW, F.xxhash64("found").alias("entity")).agg(F.min(F.xxhash64("before", "after")).alias("place"))
    entities = stored(held.groupBy("entity", "place").agg(F.count("*").alias("n"))
                      .groupBy("entity").agg(F.sum("n").alias("with_entity"), F.count("*").alias("places"))
                      .where(F.col("places") >= surroundings).drop("places"), "entities")
    holders = held.join(entities, "entity").groupBy(ROW).agg(F.collect_list(F.struct("entity", "place")).alias("held"))
    pairs = (texts.join(holders, ROW).select("held", terms).select("term", F.inline("held"))
             .groupBy("entity", "term", "place").agg(F.count("*").alias("n"))
             .groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("places"))
             .where(F.col("places") >= surroundings))
    by_term = texts.select(terms).groupBy("term").agg(F.count("*").alias("with_term"))
    telling = stored(pairs.join(by_term, "term").join(entities, "entity").withColumn("total", F.lit(texts.count()))
                     .where(f"log2(both * total / (with_term * with_entity)) >= {disclosure} * log2(total / with_entity)")
                     .where("with_entity < total and term <> xxhash64('')").select("term").distinct(), "telling")
    # each text is searched for those of its own words that are telling, as they are written there
    own = (texts.select(ROW, F.explode(F.array_distinct(words)).alias("word"))
           .join(telling, F.xxhash64(F.lower("word")) == F.col("term")).groupBy(ROW).agg(F.array_join(F.collect_list("word"), "|").alias("own")))
    pattern = F.concat(F.lit(_ADDRESSES + r"|(?<!\p{L})(?<!\p{L}['-]{1,60})("), "own", F.lit(r")(?![\p{L}'-])"))
    return (placed(texts.join(own, ROW).select(ROW, matches("text", {"term": (pattern, 1)}).alias("hits")), "hits").where("value <> ''")
            .select(ROW, F.lit(len(KINDS)).alias("kind"), "start", "end"))
