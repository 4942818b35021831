"""Near-duplicate documents by word shingles, with compressed MinHash registers.

1. Every document becomes its set of word shingles and a row of HyperMinHash
   registers: per hash function the leading zeros and some mantissa bits of the
   smallest hash, 16 bits in all.  Documents with equal sets form one class and
   go on as one.
2. Bands of registers are equi-joined.  Within a band's bucket, classes whose
   estimated similarity may reach the threshold are tied by a spanning forest,
   not by all pairs.  The forests' components are the candidate groups.
3. Within a candidate group, links are confirmed on the full shingle sets, most
   similar first and only between parts that are not linked yet, so a group of
   m documents gives at most m - 1 links.  Components of the confirmed links
   are the result.

Buckets and groups of more than BLOCK classes are split into blocks, and pairs
of blocks go to different tasks.  Work within a group of distinct texts that
resemble each other grows with the square of their number, in numpy; rows moved
and written don't.

With 40 bands of 4 registers, a pair at the threshold of 0.75 shares a band with
a chance of all but 3e-7, and its estimate is off by no more than MARGIN with all
but 1e-5.  A document group loses a member only if all its links are missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.llm import words
from chargewell.llm.components import connected_components
from chargewell.llm.storage import ROW, KeyFilter, stored, stored_rows

BANDS, BAND_ROWS = 40, 4
REGISTERS = BANDS * BAND_ROWS
MANTISSA = 10
MARGIN = 0.15
BLOCK = 2048

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (2, REGISTERS), np.uint64) | np.uint64(1)


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 5, similarity: float = 0.75, by_row: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (smallest doc_id reachable over links), kept.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A text of
    fewer words than a shingle has its whole sequence as one; NULL and empty
    texts have none and are linked with nothing.  Rows may repeat a doc_id or
    have none: each counts as a document, and exactly one row of each component
    is kept, that with the smallest doc_id (NULL last).  Other columns are
    ignored; with ``by_row``, the row numbers that ``docs`` has are returned.
    """
    extra = [ROW] if by_row else []
    rows = stored_rows(docs, "doc_id", "text", by_row=by_row).select(ROW, "doc_id", "text")
    sketches = stored(rows.mapInArrow(
        _sketches(words_per_shingle),
        f"{ROW} long, doc_id long, n_shingles long, same long, registers binary"), "sketches")
    # documents with equal sets go on as the one of the smallest row number
    classes = sketches.where("n_shingles > 0").groupBy("same", "n_shingles").agg(F.min(ROW).alias("class"))
    member = sketches.join(classes, ["same", "n_shingles"]).select(ROW, "class")
    heads = sketches.join(classes.select(F.col("class").alias(ROW)), ROW, "left_semi")
    keys = heads.select(F.col(ROW).alias("node"), F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.substring("registers", b * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS))))).alias("grp"))
    shared = keys.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1")
    buckets = keys.join(shared, "grp").join(heads.select(F.col(ROW).alias("node"), "registers"), "node")
    estimated = similarity - MARGIN
    near = stored(_links(buckets.withColumn("shingles", F.lit(None).cast("binary")), estimated, None), "candidates").distinct()
    groups = connected_components(near)
    # full sets of the documents in candidate groups only
    needed = KeyFilter(groups.select(F.xxhash64("node").alias("key")), "key")
    sets = (rows.select(ROW, F.xxhash64(ROW).alias("key"), "text")
            .mapInArrow(_sets(words_per_shingle, needed), "node long, shingles binary"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    full = (groups.join(sizes, "component").withColumnRenamed("component", "grp").join(sets, "node")
            .join(heads.select(F.col(ROW).alias("node"), "registers"), "node"))
    links = stored(_links(full, estimated, similarity), "links")
    joined = connected_components(links).toDF("class", "component")
    whole = (member.join(joined, "class", "left")
             .select(ROW, F.coalesce("component", "class").alias("component")))
    placed = (sketches.select(ROW, "doc_id", "n_shingles").join(whole, ROW, "left")
              .withColumn("component", F.coalesce("component", F.col(ROW))))
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", ROW)
    leaders = placed.groupBy("component").agg(F.min(first).alias("first"))
    return (placed.join(leaders, "component")
            .select(*extra, "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                    (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept")))


def registers(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each set (uint16, sets x REGISTERS); every
    register sees the whole set under a hash function of its own."""
    least = np.empty((len(begin), REGISTERS), np.uint64)
    for i, (a, b) in enumerate(_FACTORS.T):
        least[:, i] = np.minimum.reduceat((hashes ^ b) * a, begin)
    zeros = 64 - np.frexp(least.astype(np.float64))[1]
    zeros = np.clip(zeros, 0, 63).astype(np.uint64)
    mantissa = ((least << zeros) << np.uint64(1)) >> np.uint64(64 - MANTISSA)
    return ((zeros << np.uint64(MANTISSA)) | mantissa).astype("<u2")


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one row of registers with many, corrected for
    registers that agree by chance (about ln 2 / 4 mantissa steps of 2**-MANTISSA)."""
    chance = 0.17 / (1 << MANTISSA)
    return ((many == one).mean(axis=1) - chance) / (1 - chance)


def _sketches(n: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", 1 << 20):
            found, first = words.hashed(batch.column("text"), words.SPACED)
            found, begin = words.shingles(found, first, n)
            sets = [np.unique(found[a:b]) for a, b in zip(begin, begin[1:])]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            same, rows = np.zeros(len(sets), np.uint64), [None] * len(sets)
            if len(full):
                hashes = np.concatenate([sets[i] for i in full])
                begin = np.cumsum(sizes[full]) - sizes[full]
                same[full] = np.add.reduceat(words.mix(hashes), begin)
                for i, r in zip(full, registers(hashes, begin)):
                    rows[i] = r.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes), pa.array(same.view(np.int64)), pa.array(rows, pa.binary())],
                [ROW, "doc_id", "n_shingles", "same", "registers"])
    return sketch


def _sets(n: int, needed: KeyFilter) -> Callable:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(needed.holds(batch.column("key").to_numpy())))
            for part in words.slices([batch], "text", 1 << 20):
                found, first = words.hashed(part.column("text"), words.SPACED)
                found, begin = words.shingles(found, first, n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([np.unique(found[a:b]).tobytes() for a, b in zip(begin, begin[1:])], pa.binary())],
                    ["node", "shingles"])
    return collect


def _links(rows: DataFrame, least: float, similarity: float | None) -> DataFrame:
    """Links (a, b) within each group of ``rows`` (grp, size, node, registers,
    shingles) that connect what is alike: by estimate alone if ``similarity`` is
    None, else confirmed on the shingle sets."""
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("node", F.lit(1)), blocks)
    dealt = (rows.select("grp", "node", "registers", "shingles", own.alias("own"),
                         F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
             .select(F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                     "node", "registers", "shingles"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in words.whole_groups(batches, "task"):
            nodes = table["node"].to_numpy()
            sketch = np.frombuffer(b"".join(table["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
            sets = table["shingles"]
            found = [pair for a, b in zip(bounds, bounds[1:]) if b - a > 1 for pair in _forest(
                nodes[a:b], sketch[a:b], None if similarity is None else [np.frombuffer(s, np.uint64) for s in sets[a:b].to_pylist()],
                least, similarity)]
            ends = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(link, "a long, b long")


def _forest(nodes: np.ndarray, sketch: np.ndarray, sets: list[np.ndarray] | None,
            least: float, similarity: float | None) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among ``nodes``."""
    part = np.arange(len(nodes))
    for x in range(1, len(nodes)):
        like = estimate(sketch[x], sketch[:x])
        for y in (near := np.flatnonzero(like >= least))[np.argsort(-like[near], kind="stable")]:
            if part[x] != part[y] and (sets is None or _alike(sets[x], sets[y], similarity)):
                part[part == part[y]] = part[x]
                yield nodes[x], nodes[y]


def _alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether |a & b| / |a | b| reaches ``similarity`` (to a millionth, in integers)."""
    per = round(similarity * 1_000_000)
    small, large = sorted((len(a), len(b)))
    if small * 1_000_000 < per * large:
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common * 1_000_000 >= per * (small + large - common)
