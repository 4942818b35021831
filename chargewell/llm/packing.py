"""Packing of tokenised documents into training sequences of one length.

Harmonic packing: class j takes the documents of which j, and no more, fit into a
sequence, so each of its sequences is closed after a fixed number of documents.  No
task needs to know what others pack, so it takes one pass and no shuffle.  The room
that closed sequences have left is filled by cutting few documents: first the ends
of those that are longer than a sequence, then such as fill over half of one.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chargewell.llm import words
from chargewell.llm.tokens import encoder

END = 2
_MOST_CLOSED = 64  # sequences that wait for a long document before any other is cut
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document of ``docs`` (doc_id, text): doc_id, start
    (its document's ids before it), length, ids_crc32, doc_tokens, sequence_id
    and offset, where it lies in its sequence; with ``with_ids`` also the ids.

    A document's ids are those of its whole text by the tokenizers file
    ``tokenizer`` and the end id 2; NULL is an empty text.  Sequences hold up to
    ``capacity`` ids without gaps; those that don't hold a power of two are to
    be padded to ``capacity``.  Each row counts as a document, whatever its
    doc_id.  Other columns are ignored.
    """
    schema = SCHEMA + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(_packed(tokenizer, capacity, with_ids), schema)


def _packed(tokenizer: str, capacity: int, with_ids: bool) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        waiting = defaultdict(list)  # by class: fewer than fit into a sequence
        closed: list[tuple[list, int]] = []  # sequences with room left, and how much
        room = 0
        out = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, total, ids in pieces:
                out.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset, *[ids.view(np.int32)] * with_ids))
                offset += len(ids)
            sequence += 1

        def fill(doc: int | None, at: int, total: int, ids: np.ndarray) -> None:
            nonlocal room
            room -= len(ids)
            while len(ids):
                pieces, free = closed.pop()
                pieces.append((doc, at, total, ids[:free]))
                if len(ids) < free:
                    closed.append((pieces, free - len(ids)))
                else:
                    close(pieces)
                at, ids = at + free, ids[free:]

        for batch in words.slices(batches, "text", 1 << 20):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, at = encoder(tokenizer).encode(text, END), 0
                total = len(ids)
                while total - at > capacity:
                    close([(doc, at, total, ids[at:at + capacity])])
                    at += capacity
                rest = (doc, at, total, ids[at:])
                size = total - at
                if room >= size and (at or 2 * size > capacity or len(closed) > _MOST_CLOSED):
                    fill(*rest)
                    continue
                own = waiting[capacity // size]
                own.append(rest)
                if len(own) == capacity // size:
                    free = capacity - sum(len(p[3]) for p in waiting.pop(capacity // size))
                    if free:
                        closed.append((own, free))
                        room += free
                    else:
                        close(own)
            if out:
                yield _batch(out, with_ids)
                out.clear()
        left = [p for pieces, _ in closed for p in pieces] + [p for c in sorted(waiting) for p in waiting[c]]
        for pieces in _joined(left, capacity):
            close(pieces)
        encoder(tokenizer).forget()
        if out:
            yield _batch(out, with_ids)
    return pack


def _joined(pieces: list[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Full sequences of the pieces in a row, and the rest in powers of two."""
    left = sum(len(p[3]) for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        left -= room
        taken = []
        while room:
            doc, start, total, ids = pieces.pop()
            taken.append((doc, start, total, ids[:room]))
            if len(ids) > room:
                pieces.append((doc, start + room, total, ids[room:]))
            room -= len(taken[-1][3])
        yield taken


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    columns = list(zip(*rows))
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
    if with_ids:
        arrays.append(pa.array(columns[7], pa.list_(pa.int32())))
    return pa.RecordBatch.from_arrays(arrays, names + ["ids"] * with_ids)
