"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant in
turns, or nothing at all.  What a turn does to the place in that pattern is a small
table of costs from each state to each.  Two neighbours' tables join into one, and so
on for 2, 4, 8 ... turns, which also ranks the paths from each state by their edits.
From the whole downwards, the stored middles then give the states around every
turn.  Long conversations are joined in blocks, so that no task holds one whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.llm.storage import ROW, stored
from chargewell.llm.words import whole_groups

#: States, and roles by their initial: the last turn was none, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
#: Faults of a turn, the first that fits.
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
_CLOSE = 16  # the kind of a conversation's end; a turn's kind is 4 * role + fault
_NEVER = 1 << 40
_BLOCK_BITS = 16

#: How edits are written: u, a insert a turn, U, A give a turn that role, K keeps and D deletes it.
_LETTERS = str.maketrans("uaUA", "IIRR")


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per kind and states before and after: the least cost, the rank of its
    edits among those from the same state, and the edits."""
    cost, edits = np.full((17, 4, 4), _NEVER), np.full((17, 4, 4), "~", object)
    for kind in range(17):
        role, fault = divmod(kind, 4)
        for before in range(4):
            state, inserted = before, ""
            for _ in range(3):
                options = [(state, 3, "D")]
                if kind == _CLOSE:
                    options = [(NONE, 0, "")] if state in (NONE, ASSISTANT) else []
                elif fault not in (BLANK, DUPLICATE):
                    if role == _NEXT[state] or (role == SYSTEM and state == NONE):
                        options.append((role, int(fault == TRUNCATED), "K"))
                    options.append((_NEXT[state], 2 + int(fault == TRUNCATED), "  UA"[_NEXT[state]]))
                for after, price, letter in options:
                    new = 2 * len(inserted) + price, (inserted + letter).translate(_LETTERS)
                    if new < (cost[kind, before, after], edits[kind, before, after].translate(_LETTERS)):
                        cost[kind, before, after], edits[kind, before, after] = new[0], inserted + letter
                inserted += "  ua"[_NEXT[state]]
                state = _NEXT[state]
    letters = np.array([e.translate(_LETTERS) for e in edits.ravel()]).reshape(edits.shape)
    return cost, (letters[..., :, None] > letters[..., None, :]).sum(-1), edits


_COST, _RANK, _EDITS = _tables()
_SAME = np.where(np.eye(4, dtype=bool), 0, _NEVER)  # the table of no turn at all


def _joined(cost: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """One table for all of ``cost`` in a row, its ranks, and for each doubling the number
    of tables before it and the states in the middle of the least paths."""
    middles = []
    while len(cost) > 1:
        size = len(cost)
        if size % 2:
            cost, rank = np.concatenate([cost, [_SAME]]), np.concatenate([rank, rank[:1] * 0])
        total = cost[::2, :, :, None] + cost[1::2, None]  # before, middle, after
        middle = (total * 4 + rank[::2, :, :, None]).argmin(2)
        first = np.take_along_axis(rank[::2], middle, 2)
        then = np.take_along_axis(rank[1::2], middle, 1)
        order = first * 4 + then  # equal first edits end in the same state
        cost = np.minimum(np.take_along_axis(total, middle[:, :, None], 2)[:, :, 0], _NEVER)
        rank = (order[..., :, None] > order[..., None, :]).sum(-1)
        middles.append((size, middle))
    return cost, rank, middles


def _path(cost: np.ndarray, rank: np.ndarray, before: int, after: int) -> tuple[np.ndarray, np.ndarray]:
    """The states before and after each table on the least path between two states."""
    start, end = np.array([before]), np.array([after])
    for size, middle in reversed(_joined(cost, rank)[2]):
        between = middle[np.arange(len(start)), start, end]
        start, end = np.stack([start, between], 1).ravel()[:size], np.stack([between, end], 1).ravel()[:size]
    return start, end


def _first_turns(ids: pa.ChunkedArray) -> np.ndarray:
    """Where each conversation begins in a column of sorted ids, with the end."""
    ids = ids.combine_chunks()
    return np.concatenate([[0], np.flatnonzero(pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)) + 1, [len(ids)]])


def _outer_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The joined table of each block's first and last conversation, which may go on elsewhere."""
    for table, begins in whole_groups(batches, "block"):
        for a, b in zip(begins, begins[1:]):
            block = table.slice(a, b - a)
            kinds, first = block["kind"].to_numpy(), _first_turns(block["conv_id"])
            at = sorted({0, len(first) - 2})
            joined = [_joined(_COST[own], _RANK[own])[:2] for own in (kinds[first[i]:first[i + 1]] for i in at)]
            yield pa.RecordBatch.from_arrays(
                [block["conv_id"].take([first[i] for i in at]).combine_chunks(), block["block"][:len(at)].combine_chunks(),
                 pa.array([c[0].ravel().tolist() for c, _ in joined], pa.list_(pa.int64())),
                 pa.array([r[0].ravel().tolist() for _, r in joined], pa.list_(pa.int64())),
                 pa.array([kinds[first[i + 1] - 1] for i in at], pa.int32())], ["conv_id", "block", "cost", "rank", "last"])


def _states(parts: pa.Table) -> pa.Table:
    """The states around each part of one conversation, whether it is the last, and the kind before it."""
    parts = parts.sort_by("block")
    cost, rank = (np.array(parts[c].to_pylist()).reshape(-1, 4, 4) for c in ("cost", "rank"))
    start, end = _path(np.concatenate([cost, _COST[[_CLOSE]]]), np.concatenate([rank, _RANK[[_CLOSE]]]), NONE, NONE)
    final = np.arange(len(parts)) == len(parts) - 1
    return pa.table([parts["conv_id"], parts["block"], start[:-1].astype(np.int32), end[:-1].astype(np.int32), final,
                     np.concatenate([[-1], parts["last"].to_numpy()[:-1]]).astype(np.int32)],
                    ["conv_id", "block", "start", "end", "final", "before"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every turn, those at a conversation's end with its last one."""
    for table, begins in whole_groups(batches, "block"):
        for a, b in zip(begins, begins[1:]):
            block = table.slice(a, b - a)
            kinds, first = block["kind"].to_numpy(), _first_turns(block["conv_id"])
            closed = first[1:] if block["final"][-1].as_py() else first[1:-1]
            steps = np.insert(kinds, closed, _CLOSE)
            turns = np.arange(len(kinds)) + np.searchsorted(closed, np.arange(len(kinds)), "right")
            start, end = _path(_COST[steps], _RANK[steps], block["start"][0].as_py(), NONE if len(closed) == len(first) - 1 else block["end"][-1].as_py())
            cost, edits = _COST[steps, start, end], _EDITS[steps, start, end]
            ends = turns[closed - 1]
            cost[ends] += cost[ends + 1]
            edits[ends] += edits[ends + 1]
            role = kinds // 4
            before = np.concatenate([[-1], role[:-1]])
            before[first[:-1]] = -1
            before[0] = block["before"][0].as_py() // 4
            sound = (before < 0) | (np.isin(before, (SYSTEM, ASSISTANT)) & (role == USER)) | ((before == USER) & (role == ASSISTANT))
            yield pa.RecordBatch.from_arrays(
                [*(block[c].combine_chunks() for c in (ROW, "conv_id", "place", "block")), pa.array(kinds % 4, pa.int32()),
                 pa.array(~sound), pa.array(cost[turns]), pa.array(edits[turns], pa.string())],
                [ROW, "conv_id", "place", "block", "fault", "illegal", "cost", "edits"])


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns (conv_id, place, step, role, text), to be read by place
    and step, and a report with one row per conversation.

    ``turns`` has conv_id, turn, role and text; turns without a conv_id take no part and
    other columns are ignored.  Turns are read by number, missing numbers first; equal
    numbers by role and text.  Roles count by their initial.  A turn is blank without
    a visible character (as is NULL), else a duplicate if the conversation had its
    role and text before, else truncated if it doesn't end in ``.``, ``!`` or ``?``.

    Keeping a turn costs 0, making it a user's or assistant's 2, deleting it 3 and
    inserting an empty one 2; a truncated turn that stays adds 1.  Blank and duplicate
    turns must go.  The report has the missing turn numbers as gaps, the faults, the
    neighbours whose roles may not follow each other as illegal, the cost, and the edits
    as audit: K, R, D and I in order, of equal costs the first in the alphabet.
    """
    rows = stored(turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
                  .withColumn(ROW, F.monotonically_increasing_id()), "turns")
    seen = rows.select("*", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    first = (seen.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", ROW)).alias("first"))
             .select(F.col(f"first.{ROW}").alias(ROW), F.lit(True).alias("fresh")))
    fault = (F.when(~F.coalesce(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False)), BLANK).when(F.isnull("fresh"), DUPLICATE)
             .when(~F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")), TRUNCATED).otherwise(0))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    order = ["conv_id", "turn", "role", "opening", "digest", ROW]
    # texts stay out of the keys, of which Spark samples some to its driver
    kinds = (seen.join(first, ROW, "left")
             .select("conv_id", "turn", "role", F.left("text", F.lit(64)).alias("opening"), "digest", ROW, (role * 4 + fault).alias("kind")))
    place = F.monotonically_increasing_id()
    placed = stored(kinds.repartitionByRange(*order).sortWithinPartitions(*order).select(ROW, "conv_id", "kind", place.alias("place")), "places")
    placed = placed.withColumn("block", F.shiftright("place", _BLOCK_BITS))
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    states = (placed.repartition("block").sortWithinPartitions("place")
              .mapInArrow(_outer_parts, f"{key}, block long, cost array<long>, rank array<long>, last int")
              .groupBy("conv_id").applyInArrow(_states, f"{key}, block long, start int, end int, final boolean, before int"))
    edits = stored(placed.join(states, ["conv_id", "block"], "left").repartition("block").sortWithinPartitions("place")
                   .mapInArrow(_edits, f"{ROW} long, {key}, place long, block long, fault int, illegal boolean, cost long, edits string"), "edits")
    return _repaired(rows, edits), _report(rows, edits)


def _repaired(rows: DataFrame, edits: DataFrame) -> DataFrame:
    steps = edits.where("edits <> 'D'").select(ROW, "place", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit not in ('', 'D')")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    return (steps.join(rows, ROW)
            .select("conv_id", "place", "step", role.alias("role"), F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text")))


def _report(rows: DataFrame, edits: DataFrame) -> DataFrame:
    def joined(order: str) -> F.Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "audit"))), lambda x: x.audit), "").alias("audit")

    counts = {name: F.count_if(F.col("fault") == fault) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    counts |= {"illegal": F.count_if("illegal"), "cost": F.sum("cost")}
    # first by block, so that one list never holds all turns of a long conversation
    blocks = (edits.withColumn("audit", F.translate("edits", "uaUA", "IIRR")).groupBy("conv_id", "block")
              .agg(*(c.alias(n) for n, c in counts.items()), joined("place")))
    found = blocks.groupBy("conv_id").agg(*(F.sum(n).alias(n) for n in counts), joined("block"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    return rows.groupBy("conv_id").agg(gaps.alias("gaps")).join(found, "conv_id")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its turns as lines ``role:text``, hashed as they
    stream by, so that a conversation of any length takes no memory."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if conv != own:
                    if digest:
                        done.append((own, digest.hexdigest()))
                    own, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield _pairs(done, batch)
        if digest:
            yield _pairs([(own, digest.hexdigest())], batch)

    def _pairs(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], like.schema.field("conv_id").type),
                                           pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    return (repaired.select("conv_id", "place", "step", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .select("conv_id", "line").mapInArrow(digests, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string"))
