"""Hard negatives: vectors of another label that score almost as high as a true match.

Candidates are ordered by label and along a Hilbert curve and cut into blocks, so that
a block holds vectors that lie close together.  Each block's smallest and largest
value per dimension bound every score that an anchor can reach there.  An anchor
first reads the block of the highest bound.  What it finds there rules out all
blocks whose bounds miss its windows or stay below its last hit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewell.llm.storage import stored

SCALE = 256
_BLOCK_BITS = 12  # rows of a block
_PART = 1 << 10  # anchors, and blocks, that meet in one task
_AXES, _CURVE_BITS = 8, 7
_ANY = (1 << 63) - 1


def hilbert(axes: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points (rows) with whole coordinates below 2**bits."""
    x, dims = axes.astype(np.int64).T.copy(), axes.shape[1]
    for bit in range(bits - 1, 0, -1):  # undo the turns of each level of cells
        below = (1 << bit) - 1
        for i in range(dims):
            far = (x[i] >> bit & 1).astype(bool)
            swap = np.where(far, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(far, below, swap)
            if i:
                x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in x ^ turn:
            key = key << 1 | (axis >> bit & 1)
    return key


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _scores(asked: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products, in floats while they are exact."""
    most = float(np.abs(asked).max(initial=0)) * float(np.abs(points).max(initial=0)) * max(1, points.shape[1])
    if most >= 1 << 63:
        raise ValueError("vectors are too large: a score may not fit 64 bits")
    return (asked.astype(float) @ points.T.astype(float)).astype(np.int64) if most < 1 << 53 else asked @ points.T


def _on_curve(batches):
    """Adds each vector's place on the curve, by its direction along some fixed axes."""
    for batch in batches:
        keys = np.zeros(len(batch), np.int64)
        lengths = batch.column("length").to_numpy()
        for length in set(lengths.tolist()) - {0}:
            own = np.flatnonzero(lengths == length)
            points = _matrix(batch.column("vector").take(pa.array(own))).astype(float)
            axes = np.random.default_rng(length).choice([-1.0, 1.0], (length, _AXES))
            along = points @ axes / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
            keys[own] = hilbert(np.clip((along + 3) / 6 * (1 << _CURVE_BITS), 0, (1 << _CURVE_BITS) - 1), _CURVE_BITS)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], [*batch.schema.names, "curve"])


def _zone(block: pa.Table) -> pa.Table:
    """The smallest and largest value per dimension, and the labels, of one block."""
    points, labels = _matrix(block["vector"]), block["label"].to_numpy()
    return pa.table([block["block"][:1], block["length"][:1], pa.array([points.min(0).tolist()], pa.list_(pa.int64())),
                     pa.array([points.max(0).tolist()], pa.list_(pa.int64())), pa.array([labels.min()], pa.int64()), pa.array([labels.max()], pa.int64())],
                    ["block", "length", "low", "high", "least", "most"])


def _readable(same: bool, first: bool) -> Callable:
    """Which blocks each anchor must read: the one of the highest bound, or all others that can matter."""
    def readable(asked: pa.Table, zones: pa.Table) -> pa.Table:
        if not len(asked) or not len(zones):
            return pa.table([pa.array([], pa.int64())] * 3, ["vec_id", "part", "block"])
        low, high, anchors = _matrix(zones["low"]), _matrix(zones["high"]), _matrix(asked["vector"])
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        top, bottom = _scores(up, high) + _scores(down, low), _scores(up, low) + _scores(down, high)
        label, least, most, block = (t.to_numpy() for t in (asked["label"], zones["least"], zones["most"], zones["block"]))
        if same:
            fit = (least <= label[:, None]) & (label[:, None] <= most)
        else:
            fit = (least != label[:, None]) | (most != label[:, None])
        for i, (windows, read) in enumerate(zip(asked["windows"].to_pylist(), asked["read"].to_pylist())):
            fit[i] &= np.any([(top[i] >= w["low"]) & (bottom[i] <= w["high"]) for w in windows], axis=0) & ~np.isin(block, read)
        if first:
            fit &= np.arange(len(block)) == np.where(fit, top, -_ANY).argmax(1)[:, None]
        row, zone = np.nonzero(fit)
        return pa.table([asked["vec_id"].take(pa.array(row)), asked["part"].take(pa.array(row)), zones["block"].take(pa.array(zone))], ["vec_id", "part", "block"])
    return readable


def _found(same: bool, k: int) -> Callable:
    """Each anchor's ``k`` best rows of one block in each of its windows."""
    def found(asked: pa.Table, block: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.empty(0, np.int64)] * 4]
        if len(asked) and len(block):
            ids, labels, points = block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"])
            anchors, own, label = _matrix(asked["vector"]), asked["vec_id"].to_pylist(), asked["label"].to_pylist()
            for a in range(0, len(own), 256):
                for i, score in enumerate(_scores(anchors[a:a + 256], points), a):
                    fit = ((labels == label[i]) == same) & (ids != own[i])
                    for w in asked["windows"][i].as_py():
                        rows = np.flatnonzero(fit & (score >= w["low"]) & (score <= w["high"]))
                        if len(rows) > k:
                            rows = rows[score[rows] >= np.partition(score[rows], -k)[-k]]
                        rows = rows[np.lexsort((ids[rows], -score[rows]))[:k]]
                        out.append([np.full(len(rows), own[i]), np.full(len(rows), w["want"]), score[rows], ids[rows]])
        return pa.table([np.concatenate(c) for c in zip(*out)], ["vec_id", "want", "score", "id"])
    return found


def _first_in_windows(asked: DataFrame, blocks: DataFrame, zones: DataFrame, same: bool, k: int) -> DataFrame:
    """For each anchor and each of its windows (want, low, high), the ``k`` rows of the same or of
    another label with the highest scores in it: vec_id, want, score, id."""
    parts, chunks = (max(1, -(-df.count() // _PART)) for df in (asked, zones))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    zones = zones.withColumn("chunk", F.pmod(F.xxhash64("block"), F.lit(chunks)))
    last = Window.partitionBy("vec_id", "want").orderBy(F.desc("score"), "id")

    def read(asked: DataFrame, first: bool) -> tuple[DataFrame, DataFrame]:
        """The blocks that anchors read, and the best rows found there."""
        keys = ["length", "part", "chunk"]
        every = asked.withColumn("chunk", F.expr(f"explode(sequence(0L, {chunks - 1}L))"))
        meeting = zones.withColumn("part", F.expr(f"explode(sequence(0L, {parts - 1}L))"))
        reads = stored(every.groupBy(*keys).cogroup(meeting.groupBy(*keys))
                       .applyInArrow(_readable(same, first), "vec_id long, part long, block long"), "reads")
        keys = ["block", "part"]
        rows = blocks.join(reads.select(*(F.col(c).alias(c) for c in keys)).distinct(), "block")  # columns of their own, for the cogroup
        keys.append("length")  # a block can hold the last vectors of one length and the first of the next
        hits = (reads.join(asked.drop("part"), "vec_id").groupBy(*keys).cogroup(rows.groupBy(*keys))
                .applyInArrow(_found(same, k), "vec_id long, want long, score long, id long"))
        return reads, stored(hits, "hits")

    reads, hits = read(asked, first=True)
    # the k-th hit of a window is the least that another block has to offer
    floors = (hits.withColumn("rank", F.row_number().over(last)).where(F.col("rank") == k).groupBy("vec_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("want", "score"))).alias("floors")))
    raised = F.transform("windows", lambda w: F.struct(w.want, F.greatest(w.low, F.try_element_at("floors", w.want)).alias("low"), w.high))
    asked = (asked.drop("read").join(reads.groupBy("vec_id").agg(F.collect_list("block").alias("read")), "vec_id").join(floors, "vec_id", "left")
             .withColumn("windows", raised).drop("floors"))
    hits = hits.union(read(asked, first=False)[1])
    return hits.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``vectors`` (vec_id, label, embedding) with ``is_anchor`` and each of its
    ``positives`` best others of the same label, the ``negatives`` best rows of another label that
    score at most as high as the positive and at least ``percent`` of that: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Components count as floor(256 * x); the score is their integer inner product, and equal
    scores go to the smaller vec_id.  Rows without a vec_id or label, and vectors that are NULL,
    empty or hold NULL or non-finite components take no part; vectors of different lengths
    aren't compared.  Rows that repeat a vec_id count once, with the smallest label and vector.
    Other columns are ignored.  Scores that may not fit 64 bits raise an error.
    """
    usable = (vectors.where("size(embedding) > 0 and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))")
              .where("vec_id is not null and label is not null")
              .select(F.col("vec_id").cast("long").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col("label").cast("long").alias("label"),
                      F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
              .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
              .select("*", F.size("vector").alias("length")))
    order = ["length", "label", "curve", "id"]
    fields = "id long, label long, vector array<long>, anchor boolean, length int"
    placed = (usable.mapInArrow(_on_curve, f"{fields}, curve long").repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("block", F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)))
    blocks = stored(placed.drop("curve"), "blocks")
    zones = stored(blocks.groupBy("length", "block").applyInArrow(_zone, "block long, length int, low array<long>, high array<long>, least long, most long"), "zones")
    anchors = stored(blocks.where("anchor").select(F.col("id").alias("vec_id"), "label", "length", "vector", F.array().cast("array<long>").alias("read")), "anchors")
    window = "array(named_struct('want', vec_id, 'low', -{0}, 'high', {0}))".format(f"{_ANY}L")
    matches = stored(_first_in_windows(anchors.withColumn("windows", F.expr(window)), blocks, zones, True, positives)
                     .select("vec_id", F.col("id").alias("want"), F.col("score").alias("high")), "positives")
    least = F.expr(f"(high div 100) * {percent} + ((high % 100) * {percent} + 99) div 100")  # rounded up, without overflow
    wanted = matches.where("high >= 0").groupBy("vec_id").agg(F.collect_list(F.struct("want", least.alias("low"), "high")).alias("windows"))
    found = _first_in_windows(anchors.join(wanted, "vec_id"), blocks, zones, False, negatives)
    return found.join(matches, ["vec_id", "want"]).select(
        F.col("vec_id").alias("anchor_id"), F.col("want").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
