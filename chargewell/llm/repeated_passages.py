"""Passages that occur in more than one document, also with small changes.

1. Winnowing picks seeds, some of a text's 8-word runs, so that any 23 words that
   two documents share hold a common seed.
2. Every seed is joined with its first occurrence in the corpus and with the one
   before it: a seed that many documents share gives two pairs for each, not all pairs.
3. Per pair of documents, seeds that follow each other in both are chained with a
   cost for gaps; a Fenwick tree finds the best chain to go on.
4. Chains are aligned word by word on the whole texts: both ends are extended,
   and words that differ within are counted.
5. Both partners of a passage's seeds may be documents that each hold only a part of
   it.  So where seeds occurred before but lie in no passage found, whole runs of the
   least length are joined with their first occurrence, which is a passage itself.
6. What is left then has changes.  Two seeds on either side of a change are joined with
   every earlier text that has both of them with other words between.  Lines that many
   documents share unchanged give no such pairs, and equal surroundings count once.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewell.llm import words
from chargewell.llm.storage import ROW, KeyFilter, stored, stored_rows

SEED, WINDOW = 8, 16
GAP_COST = 0.2  # a word without seeds, on either side
MISMATCH = 3  # words that must agree to make up for one that differs, at the ends
AROUND = 64  # words on either side of a chain within which its passage ends
RUN = 4  # words in a row that must agree within
SPACE = 24  # no more than this many words are skipped between two seeds' ends at a time
REACH = SEED + WINDOW + SPACE  # words from a seed to the next of its chain
SLICE = 1 << 12  # occurrences of a seed that are put in order together


def repeated_passages(docs: DataFrame, least_words: int = 51) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier row has too: doc_id,
    start and end (words, end exclusive), other_doc_id, other_start, other_end,
    and same_words, those that agree; at least ``least_words``.

    Earlier means a smaller doc_id (NULL last, rows that repeat one in stored
    order).  Words are runs of anything but ASCII white space, A-Z lower-cased.
    Copies of a passage are paired with an earlier one that has it, not all with
    each other.  NULL and empty texts have no passages.  Other columns are ignored.
    """
    rows = stored_rows(docs, "doc_id", "text").select(ROW, F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("rank"), "doc_id", "text")
    seeds = stored(rows.select(ROW, "rank", "text").mapInArrow(_seeds, f"{ROW} long, rank long, seed long, at int"), "seeds")
    first = stored(seeds.groupBy("seed").agg(F.min(F.struct("rank", ROW, "at")).alias("first"), F.max(F.struct("rank", ROW)).alias("last"), F.count("*").alias("n"))
                   .where((F.col("first.rank") < F.col("last.rank")) | (F.col(f"first.{ROW}") < F.col(f"last.{ROW}"))), "first")
    # the occurrences of very common seeds are dealt into slices, each with neighbours of its own
    slices = F.pmod(F.xxhash64(ROW), F.floor(F.col("n") / SLICE) + 1)
    last = F.lag(F.struct(ROW, "at")).over(Window.partitionBy("seed", "slice").orderBy("rank", ROW, "at"))
    common = stored(seeds.join(first, "seed").withColumn("slice", slices).repartition("seed", "slice").select(ROW, "rank", "at", "first", last.alias("last"))
                    .select(ROW, "rank", "at", F.struct(f"first.{ROW}", "first.at").alias("first"), "last"), "common")
    shared = (common.select(ROW, "at", F.explode(F.array_distinct(F.array("first", "last"))).alias("o"))
              .select(F.xxhash64(ROW, f"o.{ROW}").alias("pair"), ROW, F.col(f"o.{ROW}").alias("other"), "at", F.col("o.at").alias("there"))
              .where(F.col(ROW) != F.col("other")))
    chains = stored(_chained(shared, least_words), "chains")
    places = common.groupBy(ROW, "rank").agg(F.collect_list("at").alias("seeds"), F.collect_list(F.when(F.col(f"first.{ROW}") != F.col(ROW), F.col("at"))).alias("later"))
    places = stored(places.where(F.array_max("seeds") - F.array_min("seeds") >= _apart(least_words)), "places")
    texts = stored(rows.select(ROW, "rank", "doc_id", F.xxhash64(ROW).alias("key"), "text").mapInArrow(
        _words(KeyFilter(places.select(F.xxhash64(ROW).alias("key")), "key")), f"{ROW} long, rank long, doc_id long, words binary, seeds binary"), "texts")
    found = stored(_passages(chains, texts, least_words, AROUND), "passages")
    for search in (_whole_runs, _changed_runs):  # the second has less to do after the first
        open_seeds = stored(_open_seeds(places, found, least_words).join(texts.drop("seeds"), ROW), "open")
        chains, around = search(open_seeds, texts, least_words), AROUND
        while True:
            part = stored(_passages(chains, texts, least_words, around), "rest")
            found = found.union(part.where("more = 0").distinct())
            # the few that fill all words that were sent are extended on longer parts of the texts
            chains = part.where("more = 1").selectExpr(
                ROW, "other", "int(start) at", "int(end) until", "int(other_start) there", "int(other_end) ending").distinct()
            if chains.isEmpty():
                break
            around *= 16
    return _widest(found).drop(ROW, "other", "more")


def _chained(shared: DataFrame, least_words: int) -> DataFrame:
    """The chains of the seeds that pairs of rows share."""
    return (shared.repartition("pair").sortWithinPartitions("pair", "at", "there")
            .mapInArrow(_chains(least_words), f"{ROW} long, other long, at int, until int, there int, ending int"))


def _widest(passages: DataFrame) -> DataFrame:
    """Passages that lie in no other one of the same row; of equal ones that with the smallest other_doc_id."""
    before = (Window.partitionBy(ROW).orderBy("start", F.desc("end"), F.asc_nulls_last("other_doc_id"), "other", "other_start")
              .rowsBetween(Window.unboundedPreceding, -1))
    return passages.withColumn("reached", F.max("end").over(before)).where("reached is null or reached < end").drop("reached")


def _passages(chains: DataFrame, texts: DataFrame, least_words: int, around: int) -> DataFrame:
    """The passages of chains, with their rows; ends are sought within ``around``
    words, and ``more`` is 1 if a passage fills them."""
    texts = texts.select(ROW, "doc_id", "words")
    others = texts.toDF("other", "other_doc_id", "other_words")
    ends = ["at", "until", "there", "ending"]

    def near(w: str, a: str, b: str) -> Column:
        return F.expr(f"substring({w}, 4 * greatest(0, {a} - {around}) + 1, 4 * ({b} - greatest(0, {a} - {around}) + {around}))").alias(w)

    # cut before the next join, so that whole texts aren't moved for each chain
    own = chains.join(texts, ROW).select(ROW, "other", "doc_id", *ends, near("words", "at", "until"))
    both = own.join(others, "other").select(ROW, "other", "doc_id", "other_doc_id", *ends, "words", near("other_words", "there", "ending"))
    # of what is equal only the ends are sent, as most passages are copies
    equal = [F.expr(f"substring({w}, 4 * least({a}, {around}) + 1, 4 * ({b} - {a}))") for w, a, b in (("words", "at", "until"), ("other_words", "there", "ending"))]
    both = both.withColumn("skipped", F.when(equal[0] == equal[1], F.greatest(F.lit(0), F.expr(f"until - at - {2 * RUN}"))).otherwise(0))
    for w, a in (("words", "at"), ("other_words", "there")):
        begin = f"4 * (least({a}, {around}) + {RUN})"
        both = both.withColumn(w, F.expr(f"if(skipped = 0, {w}, concat(substring({w}, 1, {begin}), substring({w}, {begin} + 4 * skipped + 1)))"))
    return both.mapInArrow(_aligned(least_words, around), f"{ROW} long, other long, doc_id long, start long, end long, "
                           "other_doc_id long, other_start long, other_end long, same_words long, more long")


def _open_seeds(places: DataFrame, found: DataFrame, least_words: int) -> DataFrame:
    """Of each row the seeds that occurred before (``later``), and those of them that
    lie in no passage of ``found`` (``left``), if there are any."""
    covered = found.groupBy(ROW).agg(F.collect_list(F.struct("start", "end")).alias("covered"))
    left = F.expr(f"filter(later, s -> not coalesce(exists(covered, c -> c.start <= s and s + {SEED} <= c.end), false))")
    return (places.where(F.array_max("later") - F.array_min("later") >= _apart(least_words))
            .join(covered, ROW, "left").select(ROW, "later", left.alias("left")).where(F.size("left") > 0))


def _whole_runs(open_seeds: DataFrame, texts: DataFrame, least_words: int) -> DataFrame:
    """Chains of equal runs of ``least_words`` words, with the first occurrence of
    each, around seeds that occurred before but lie in no passage yet."""
    schema = f"{ROW} long, rank long, run long, at int"
    runs = stored(open_seeds.mapInArrow(_runs(least_words, None), schema), "runs")
    first = (texts.mapInArrow(_runs(least_words, KeyFilter(runs, "run")), schema)
             .groupBy("run").agg(F.min(F.struct("rank", ROW, "at")).alias("first")))
    equal = (runs.join(first, "run").where(F.col(ROW) != F.col(f"first.{ROW}"))
             .select(ROW, F.col(f"first.{ROW}").alias("other"), "at", F.col("first.at").alias("there")))
    # runs that begin at words in a row on both sides are one chain
    nth = F.row_number().over(Window.partitionBy(ROW, "other", F.col("at") - F.col("there")).orderBy("at"))
    return (equal.withColumn("row", F.col("at") - nth).groupBy(ROW, "other", F.col("at") - F.col("there"), "row")
            .agg(F.min("at").alias("at"), (F.max("at") + least_words).alias("until"),
                 F.min("there").alias("there"), (F.max("there") + least_words).alias("ending"))
            .select(ROW, "other", "at", "until", "there", "ending"))


def _changed_runs(open_seeds: DataFrame, texts: DataFrame, least_words: int) -> DataFrame:
    """Chains of seeds around changes: two seeds near each other that an earlier row has
    too, with other words between."""
    schema = f"{ROW} long, rank long, key long, between long, around long, at int, until int"
    asked = stored(open_seeds.mapInArrow(_seed_pairs(None), schema), "asked").drop("around")
    earlier = (texts.mapInArrow(_seed_pairs(KeyFilter(asked, "key")), schema)
               .groupBy("key", "between", "around").agg(F.min(F.struct("rank", ROW, "at", "until")).alias("o"))
               .select("key", F.col("between").alias("others"), "o"))
    both = (asked.join(earlier, "key").where(F.col("between") != F.col("others"))
            .where(F.struct("o.rank", f"o.{ROW}") < F.struct("rank", ROW)))
    ends = F.inline(F.array(F.struct("at", F.col("o.at").alias("there")), F.struct(F.col("until").alias("at"), F.col("o.until").alias("there"))))
    shared = both.select(F.xxhash64(ROW, f"o.{ROW}").alias("pair"), ROW, F.col(f"o.{ROW}").alias("other"), ends).distinct()
    return _chained(shared, least_words)


def _seed_pairs(known: KeyFilter | None) -> Callable:
    """Pairs of seeds with words between them, up to REACH words apart, and hashes of the
    words between and around: those in ``known``, or those of the column ``later`` of which
    one is in ``left``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "words", 1 << 21):
            first = np.append(0, np.cumsum(pc.binary_length(batch.column("words")).to_numpy() // 4))
            text = np.frombuffer(b"".join(batch.column("words").to_pylist()), np.uint32).astype(np.uint64)
            seed, doc = words.runs(text, SEED), np.repeat(np.arange(len(batch)), np.diff(first))
            if known is None:
                at, left = [_places(batch.column(c), first) for c in ("later", "left")]
                fresh = np.isin(at, left)
            else:
                at = np.frombuffer(b"".join(batch.column("seeds").to_pylist()), np.int32)
                at = at + np.repeat(first[:-1], pc.binary_length(batch.column("seeds")).to_numpy() // 4)
            # of one word many times over only the ends count
            edge = np.append(True, seed[1:] != seed[:-1])
            ends = (edge | np.append(edge[1:], True))[at]
            at, fresh = at[ends], fresh[ends] if known is None else None
            sums = np.append(np.uint64(0), np.cumsum(words.mix(text), dtype=np.uint64))
            found = []
            for step in range(1, REACH):
                i = np.flatnonzero((at[step:] - at[:-step] <= REACH) & (doc[at[step:]] == doc[at[:-step]]))
                if not len(i):
                    break
                a, b = at[i], at[i + step]
                key = words.mix(seed[a] * np.uint64(3) + seed[b])
                keep = (b - a > SEED) & (fresh[i] | fresh[i + step] if known is None else known.holds(key))
                found.append((a[keep], b[keep], key[keep]))
            if found:
                a, b, key = [np.concatenate(x) for x in zip(*found)]
                own = doc[a]
                around = sums[np.minimum(b + REACH + SEED, first[own + 1])] - sums[np.maximum(a - REACH, first[own])]
                # a text that repeats itself has each pair once
                once = np.unique(words.mix(around ^ words.mix(key + own.astype(np.uint64))), return_index=True)[1]
                a, b, key, own, around = a[once], b[once], key[once], own[once], around[once]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(ROW).take(pa.array(own)), batch.column("rank").take(pa.array(own)),
                     *[pa.array(x.view(np.int64)) for x in (key, sums[b] - sums[a], around)],
                     *[pa.array((x - first[own]).astype(np.int32)) for x in (a, b)]], [ROW, "rank", "key", "between", "around", "at", "until"])
    return find


def _places(lists: pa.Array, first: np.ndarray) -> np.ndarray:
    """Places within texts, as sorted places in all texts together."""
    return np.sort(lists.flatten().to_numpy() + np.repeat(first[:-1], pc.list_value_length(lists).to_numpy()))


def _runs(least_words: int, known: KeyFilter | None) -> Callable:
    """Runs between seeds of the column ``later`` that hold one of ``left``, or all in ``known``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys, begins = [], [], []
            for i in range(len(batch)):
                text = np.frombuffer(batch.column("words")[i].as_py(), np.uint32)
                if len(text) < least_words:
                    continue
                run = words.long_runs(text.astype(np.uint64), least_words)
                if known is None:
                    # a shared run has a seed in each WINDOW places, so also near both of its ends
                    seeds, inside = np.sort(batch.column("later")[i].values.to_numpy()), np.zeros(len(run), bool)
                    gaps = np.flatnonzero(np.diff(seeds) > WINDOW)
                    for a, b in zip(seeds[np.append(0, gaps + 1)], seeds[np.append(gaps, len(seeds) - 1)]):
                        inside[max(0, a - WINDOW + 1):max(0, b - least_words + SEED + WINDOW)] = True
                    left = np.bincount(batch.column("left")[i].values.to_numpy() + 1, minlength=len(text) + 1).cumsum()
                    inside &= left[least_words - SEED + 1:][:len(run)] > left[:len(run)]
                else:
                    inside = known.holds(run)
                at = np.flatnonzero(inside)
                docs.append(np.full(len(at), i))
                keys.append(run[at])
                begins.append(at)
            if docs:
                own = pa.array(np.concatenate(docs))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(ROW).take(own), batch.column("rank").take(own), pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.concatenate(begins).astype(np.int32))], [ROW, "rank", "run", "at"])
    return find


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text", 1 << 20):
        found, first = words.hashed(batch.column("text"), words.SPACED)
        each = words.runs(found, SEED)
        doc = np.repeat(np.arange(len(batch)), np.diff(first))
        at = picked(each, doc)
        own = doc[at]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(own)), batch.column(1).take(pa.array(own)), pa.array(each[at].view(np.int64)),
             pa.array((at - first[own]).astype(np.int32))], [ROW, "rank", "seed", "at"])


def picked(each: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Where the seeds are among the runs ``each`` of words of the documents ``doc``."""
    least = _over_window(np.minimum, np.append(each, np.full(WINDOW - 1, ~np.uint64(0))))
    least = each == _over_window(np.maximum, np.append(np.zeros(WINDOW - 1, np.uint64), least))
    return np.flatnonzero(least & (doc[:len(each)] == doc[SEED - 1:][:len(each)]))  # not across the end of a text


def _over_window(least: Callable, x: np.ndarray) -> np.ndarray:
    """Minima or maxima of every WINDOW values in a row (a power of two)."""
    step = 1
    while step < WINDOW:
        x, step = least(x[:-step], x[step:]), 2 * step
    return x


class Ends:
    """Where chains end among REACH places, and which one before a place is best.

    A Fenwick tree whose nodes each keep the maxima of what still lies within REACH
    words: an entry that is both older and worse than another can't be best again.
    """

    def __init__(self):
        self.nodes: defaultdict[int, deque] = defaultdict(deque)

    def add(self, place: int, value: float, at: int, seed: int) -> None:
        place += 1
        while place <= REACH:
            node = self.nodes[place]
            while node and node[-1][0] <= value:
                node.pop()
            node.append((value, at, seed))
            place += place & -place

    def best(self, place: int, since: int) -> tuple[float, int, int]:
        """The best end before ``place`` that was added at ``since`` or later."""
        top = (-inf, 0, 0)
        while place:
            node = self.nodes.get(place, ())
            while node and node[0][1] < since:
                node.popleft()
            if node:
                top = max(top, node[0])
            place -= place & -place
        return top


def chain(at: np.ndarray, there: np.ndarray) -> list[tuple[int, int]]:
    """The best chains of seeds, which are sorted by ``at``: first and last seed
    of each.  A chain gains SEED for each seed and pays for gaps.  Only seeds within REACH
    words on both sides can follow each other, so a chain far away hides none nearby:
    the other side is cut into cells of REACH words, and a seed looks at the part of its
    cell before it and at the part of the cell before that within reach."""
    places, others = at.tolist(), there.tolist()
    score, start, ends = [float(SEED)] * len(places), list(range(len(places))), {}
    cells: defaultdict[int, tuple[Ends, Ends]] = defaultdict(lambda: (Ends(), Ends()))  # from the front, from the back
    waiting = 0  # seeds at the same place don't follow each other
    for i, (a, b) in enumerate(zip(places, others)):
        while places[waiting] < a:
            cell, place = divmod(others[waiting], REACH)
            value = score[waiting] + GAP_COST * (places[waiting] + others[waiting])
            cells[cell][0].add(place, value, places[waiting], waiting)
            cells[cell][1].add(REACH - 1 - place, value, places[waiting], waiting)
            waiting += 1
        cell, place = divmod(b, REACH)
        value, _, before = max(cells[cell][0].best(place, a - REACH), cells[cell - 1][1].best(REACH - place, a - REACH))
        if value - GAP_COST * (a + b) > 0:
            score[i], start[i] = value - GAP_COST * (a + b) + SEED, start[before]
        if start[i] not in ends or score[ends[start[i]]] < score[i]:
            ends[start[i]] = i
    return list(ends.items())


def _apart(least_words: int) -> int:
    """Words between a passage's first and last seed at least, as it has one in its
    first and in its last WINDOW runs of words."""
    return max(0, least_words - SEED + 2 - 2 * WINDOW)


def _chains(least_words: int) -> Callable:
    apart = _apart(least_words)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in words.whole_groups(batches, "pair"):
            at, there = table["at"].to_numpy(), table["there"].to_numpy()
            found = [(a + i, a + j) for a, b in zip(bounds.tolist(), bounds[1:].tolist()) if at[b - 1] - at[a] >= apart
                     for i, j in chain(at[a:b], there[a:b]) if at[a + j] - at[a + i] >= apart]
            i, j = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [table[ROW].take(pa.array(i)).combine_chunks(), table["other"].take(pa.array(i)).combine_chunks(),
                 *[pa.array(x.astype(np.int32)) for x in (at[i], at[j] + SEED, there[i], there[j] + SEED)]],
                [ROW, "other", "at", "until", "there", "ending"])
    return link


def _words(needed: KeyFilter) -> Callable:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(needed.holds(batch.column("key").to_numpy())))
            for part in words.slices([batch], "text", 1 << 20):
                found, first = words.hashed(part.column("text"), words.SPACED)
                short = found.astype(np.uint32)
                doc = np.repeat(np.arange(len(part)), np.diff(first))
                at = picked(words.runs(found, SEED), doc)
                seeds = np.split((at - first[doc[at]]).astype(np.int32), np.searchsorted(doc[at], np.arange(1, len(part))))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array([short[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                     pa.array([x.tobytes() for x in seeds], pa.binary())], [ROW, "rank", "doc_id", "words", "seeds"])
    return collect


def reach(a: np.ndarray, b: np.ndarray) -> int:
    """How many words of two sequences agree from the start on, where MISMATCH
    equal words make up for each that differs."""
    n = min(len(a), len(b))
    score = np.cumsum(np.where(a[:n] == b[:n], 1, -MISMATCH))
    return int(score.argmax()) + 1 if n and score.max() > 0 else 0


def aligned(a: np.ndarray, b: np.ndarray, at: int, until: int, there: int, ending: int) -> tuple[int, int, int, int, int]:
    """The chain's passage in both sequences, with its ends extended, and how many
    words agree in order."""
    back, on = reach(a[:at][::-1], b[:there][::-1]), reach(a[until:], b[ending:])
    at, there, until, ending = at - back, there - back, until + on, ending + on
    return at, until, there, ending, agreeing(a[at:until], b[there:ending])


def agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """How many words of ``x`` stand in ``y`` too, in runs of RUN or more, where
    up to SPACE words more were added or left out than the lengths tell."""
    if len(x) == len(y) and (x == y).all():
        return len(x)
    same = np.zeros(len(x), bool)
    shift = len(y) - len(x)
    for d in range(min(0, shift) - SPACE, max(0, shift) + SPACE + 1):
        begin, end = max(0, -d), min(len(x), len(y) - d)
        if end - begin >= RUN:
            equal = x[begin:end] == y[begin + d:end + d]
            runs = equal[RUN - 1:].copy()
            for j in range(RUN - 1):
                runs &= equal[j:len(equal) - RUN + 1 + j]
            for j in range(RUN):
                same[begin + j:begin + j + len(runs)] |= runs
    return int(same.sum())


def _aligned(least_words: int, around: int) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [ROW, "other", "doc_id", "start", "end", "other_doc_id", "other_start", "other_end", "same_words", "more"]
        for batch in (b.slice(i, 256) for b in batches for i in range(0, len(b), 256)):
            rows = batch.to_pydict()
            found = []
            for a, b, row, other_row, doc, other, at, until, there, ending, skipped in zip(*[rows[c] for c in (
                    "words", "other_words", ROW, "other", "doc_id", "other_doc_id", "at", "until", "there", "ending", "skipped")]):
                until, ending = until - skipped, ending - skipped
                cut, far = max(0, at - around), max(0, there - around)  # words before what was sent
                *ends, same = aligned(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), at - cut, until - cut, there - far, ending - far)
                more = (ends[0] == 0 < cut or ends[2] == 0 < far
                        or ends[1] == until - cut + around or ends[3] == ending - far + around)
                if same + skipped >= least_words:
                    found.append((row, other_row, doc, cut + ends[0], cut + ends[1] + skipped, other, far + ends[2], far + ends[3] + skipped,
                                  same + skipped, int(more)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 10)], names)
    return align
