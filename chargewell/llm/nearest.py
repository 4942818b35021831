"""Exact top-k search by inner product, with a KD-tree in each shard.

Vectors are dealt into shards by a hash of their id.  Each query first searches
its own shard; the k-th score found there goes along to all other shards, whose
trees then skip every box that cannot hold a better vector.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewell.llm.storage import stored

LEAF = 256
SHARD_ROWS = 1 << 15
QUERY_ROWS = 1 << 13
SCALE = 64

_HIT = "array<struct<vec_id: long, score: long>>"


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding) with ``is_query``, the
    ``k`` others of the highest score: query_id, rank (from 1), vec_id, score.

    Components count as floor(64 * x); the score is their integer inner product.
    Equal scores go to the smaller vec_id.  Vectors that are NULL or hold NULL or
    non-finite components, and rows without a vec_id, take no part; vectors of
    different lengths aren't compared.  Of rows that repeat a vec_id, the one
    with the smallest vector counts.  Other columns are ignored.
    """
    usable = (vectors.where("embedding is not null and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))")
              .where("vec_id is not null").withColumn("query", F.coalesce(is_query, F.lit(False)))
              .select("vec_id", "embedding", "query", F.size("embedding").alias("length")))
    rows, queries = usable.agg(F.count("*"), F.count_if("query")).first()
    spread = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-rows // SHARD_ROWS), spread)
    blocks = max(1, -(-queries // QUERY_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    points = usable.select("length", shard.alias("shard"), "vec_id", "embedding")
    asked = usable.where("query").select("length", shard.alias("home"), block.alias("block"), "vec_id", "embedding")
    keys = ["length", "shard"]
    schema = f"length int, home int, block int, vec_id long, embedding array<float>, hits {_HIT}"
    first = stored(asked.withColumn("shard", F.col("home")).withColumn("hits", F.lit(None).cast(_HIT)).groupBy(*keys)
                   .cogroup(points.groupBy(*keys)).applyInArrow(_search(k), schema), "hits")
    # the k-th hit goes along as the floor
    every = first.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    floor = F.when(F.size("hits") >= k, F.slice("hits", k, 1))
    others = every.where("shard <> home").withColumn("hits", floor)
    keys.append("block")
    copies = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rest = others.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(_search(k), schema)
    found = (first.select(F.col("vec_id").alias("query_id"), F.inline("hits"))
             .union(rest.select(F.col("vec_id").alias("query_id"), F.inline("hits"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class Tree:
    """A KD-tree: median splits along the widest side, tight boxes, leaves of LEAF rows."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int]] = []  # first row, end, first child (0 for a leaf)
        low, high, todo = [], [], [(0, len(ids))]
        while len(self.nodes) < len(todo):
            a, b = todo[len(self.nodes)]
            own = points[order[a:b]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            child = 0
            if b - a > LEAF:
                side, middle = int(np.argmax(high[-1] - low[-1])), (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(own[:, side], middle)]
                child = len(todo)
                todo += [(a, a + middle), (a + middle, b)]
            self.nodes.append((a, b, child))
        self.ids, self.points, self.low, self.high = ids[order], points[order], np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each box (columns) can hold for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def best(self, own: int, query: np.ndarray, bounds: list[int], k: int, floor: tuple[int, int] | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``k`` rows but ``own`` that beat the hit
        ``floor`` (score, id), best first; boxes of the highest bound come first."""
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heappop(heap)
            if floor and -bound < floor[0]:
                break
            a, b, child = self.nodes[node]
            if child:
                for n in (child, child + 1):
                    heappush(heap, (-bounds[n], n))
                continue
            score = (self.points[a:b] @ query).astype(np.int64)
            keep = self.ids[a:b] != own
            if floor:
                keep &= (score > floor[0]) | ((score == floor[0]) & (self.ids[a:b] < floor[1]))
            if keep.any():
                ids, scores = np.concatenate([ids, self.ids[a:b][keep]]), np.concatenate([scores, score[keep]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                if len(ids) == k:
                    floor = int(scores[-1]), int(ids[-1])
        return ids, scores


def _scaled(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and floor(64 * x) of each distinct vec_id.  Floats add up exactly
    while scores stay below 2**53; larger components are held as integers."""
    ids = table["vec_id"].to_numpy()
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    points = np.floor(flat.astype(np.float64).reshape(len(ids), -1) * SCALE)
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*points.T[::-1], ids))
        order = order[np.concatenate([[True], ids[order][1:] != ids[order][:-1]])]
    ids, points = ids[order], points[order]
    most = np.abs(points).max(initial=0)
    return ids, points if most * most * max(1, points.shape[1]) < 1 << 53 else np.clip(points, -(1 << 62), 1 << 62).astype(np.int64)


def _search(k: int) -> Callable:
    def search(asked: pa.Table, points: pa.Table) -> pa.Table:
        if not len(asked) or not len(points):
            return asked.select(["length", "home", "block", "vec_id", "embedding", "hits"]).slice(0, 0)
        tree = Tree(*_scaled(points))
        own, queries = _scaled(asked)
        rows = {v: i for i, v in enumerate(asked["vec_id"].to_pylist())}
        asked = asked.take([rows[v] for v in own.tolist()])
        hits = []
        for a in range(0, len(own), 256):
            for one, query, bounds, floor in zip(own[a:a + 256].tolist(), queries[a:], tree.bounds(queries[a:a + 256]).tolist(),
                                                 asked["hits"][a:a + 256].to_pylist()):
                ids, scores = tree.best(one, query, bounds, k, (floor[0]["score"], floor[0]["vec_id"]) if floor else None)
                hits.append([{"vec_id": i, "score": s} for i, s in zip(ids.tolist(), scores.tolist())])
        kind = pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.int64())]))
        return pa.table([asked[c] for c in ("length", "home", "block", "vec_id", "embedding")] + [pa.array(hits, kind)],
                        ["length", "home", "block", "vec_id", "embedding", "hits"])
    return search
