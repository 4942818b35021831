"""Benchmark passages in training documents, found by winnowing.

Every window of 13 consecutive words is represented by the smallest hash of the
shorter runs inside it.  A passage shared by a document and a benchmark item is
cut into the same windows on both sides, so both pick the same fingerprints, and
no shared passage of a window's length or more is missed.  Benchmark
fingerprints go to all tasks as a bitmap of fixed size; where a document's
fingerprint may be among them, the hit is extended to its whole window.  Those
few windows are equi-joined with the benchmark's on fingerprint and window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewell.llm import words
from chargewell.llm.storage import ROW, KeyFilter, numbered, stored

WINDOW = 13
SPARE = 4  # a window of n words holds min(n, SPARE + 1) runs of n - SPARE words, at least one word each


def contamination(docs: DataFrame, benchmark: DataFrame, least_percent: int = 5, by_row: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit (words
    inside benchmark windows), n_items, items_sha256, item_ids, contaminated
    (hit words make up ``least_percent`` of the document, at least one).

    Words are runs of ASCII digits and letters, A-Z lower-cased, and anything
    beyond ASCII.  An item of fewer words than WINDOW is one window; items and
    documents without words (NULL, empty) match nothing.  Rows that repeat a
    doc_id are judged each for itself; item_ids that repeat count once, and a
    missing item_id is left out of the list, though its passages count.  Other columns
    are ignored; with ``by_row``, the row numbers that ``docs`` has are returned.
    """
    extra = [ROW] if by_row else []
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(
        _item_windows, "item string, size int, print long, window long"), "benchmark").distinct()
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())  # WINDOW of them at most
    known = KeyFilter(items, "print")
    seen = stored(numbered(docs, by_row).select(ROW, "doc_id", "text").mapInArrow(
        _document_windows(sizes, known),
        f"{ROW} long, doc_id long, n_words long, hits array<struct<size int, print long, window long, start long>>"), "fingerprints")
    hits = seen.select(ROW, F.inline("hits")).join(items, ["size", "print", "window"])
    found = hits.groupBy(ROW).agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    # words covered: each window adds what lies beyond all windows that begin earlier
    spans = hits.groupBy(ROW, "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    before = F.max("end").over(Window.partitionBy(ROW).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    covered = (spans.withColumn("from", F.greatest("start", before))
               .groupBy(ROW).agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.col("from"))).alias("n_hit")))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (seen.drop("hits").join(found.join(covered, ROW), ROW, "left")
            .select(*extra, "doc_id", "n_words", n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"), item_ids.alias("item_ids"),
                    ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated")))


def fingerprints(found: np.ndarray, size: int) -> np.ndarray:
    """For every window of ``size`` words, the smallest hash of the runs in it."""
    short = max(1, size - SPARE)
    each = words.runs(found, short) ^ np.uint64(size)
    count = max(0, len(found) - size + 1)
    least = each[:count].copy()
    for j in range(1, size - short + 1):
        np.minimum(least, each[j:j + count], out=least)
    return words.mix(least)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        found, first = words.hashed(batch.column("text"), words.ALNUM)
        for i, item in enumerate(batch.column("item").to_pylist()):
            own = found[first[i]:first[i + 1]]
            size = min(WINDOW, len(own))
            prints = fingerprints(own, size) if size else own
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(prints), pa.string()), pa.array(np.full(len(prints), size, np.int32)),
                 pa.array(prints.view(np.int64)), pa.array((words.runs(own, size) if size else own).view(np.int64))],
                ["item", "size", "print", "window"])


def _document_windows(sizes: list[int], known: KeyFilter) -> Callable:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", 1 << 22):
            found, first = words.hashed(batch.column("text"), words.ALNUM)
            hits = []
            for size in sizes:
                prints = fingerprints(found, size)
                at = np.flatnonzero(known.holds(prints))
                doc = np.searchsorted(first, at, "right") - 1
                whole = at + size <= first[doc + 1]  # not across the end of a text
                at, doc = at[whole], doc[whole]
                hits.append((doc, np.full(len(at), size, np.int32), prints[at], words.runs(found, size)[at], at - first[doc]))
            doc, size, prints, window, start = map(np.concatenate, zip(*hits)) if hits else [np.empty(0, np.int64)] * 5
            order = np.argsort(doc, kind="stable")
            fields = pa.StructArray.from_arrays(
                [pa.array(size[order].astype(np.int32)), pa.array(prints[order].view(np.int64)),
                 pa.array(window[order].view(np.int64)), pa.array(start[order])], ["size", "print", "window", "start"])
            bounds = np.searchsorted(doc[order], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(bounds), fields)],
                [ROW, "doc_id", "n_words", "hits"])
    return match
