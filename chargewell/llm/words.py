"""Words and word shingles of Arrow text columns as 64-bit hashes, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_random = np.random.default_rng(20240401)
_ODD = np.uint64(1)
#: One random odd value per place in a word or shingle.
_PLACE = _random.integers(1, 1 << 63, 32, np.uint64) | _ODD
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z to a-z
#: Masks that keep the first 0 to 8 bytes of a little-endian integer.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

#: Bytes that belong to words, of UTF-8 text with A-Z lower-cased.
SPACED = np.ones(256, bool)  # all but white space
SPACED[[32, *range(9, 14)]] = False
ALNUM = np.ones(256, bool)  # digits, letters and everything beyond ASCII
ALNUM[:128] = False
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True

_BLOCK = 1 << 13  # words, so that a block's arrays stay in the processor's cache


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    out = np.empty_like(x)
    for a in range(0, len(x), _BLOCK):
        y = x[a:a + _BLOCK]
        y = (y ^ (y >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        y = (y ^ (y >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        out[a:a + _BLOCK] = y ^ (y >> np.uint64(31))
    return out


def hashed(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one entry more
    than texts).  NULL has no words.  ``letters`` is SPACED or ALNUM."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = letters[data]
    fresh = np.ones(len(data) + 1, bool)  # a word can begin here: after a gap or at a text's start
    fresh[1:-1] = ~inside[:-1]
    fresh[offsets] = True
    begins = np.flatnonzero(inside & fresh[:-1])
    fresh[:-1] |= ~inside
    sizes = np.flatnonzero(inside & fresh[1:]) + 1 - begins
    padded = np.concatenate([_FOLD[data], np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data), "<u8", padded, strides=(1,))  # the eight bytes from each place on
    out, rest = sizes.astype(np.uint64), np.arange(len(begins))
    for step in range(8):
        left = sizes[rest] - 8 * step
        out[rest] += mix((eights[begins[rest] + 8 * step] & _FIRST[np.minimum(left, 8)]) + _PLACE[step])
        rest = rest[left > 8]
    for i in rest:  # the few words of over 64 bytes
        out[i] += np.uint64(xxh3_64_intdigest(padded[begins[i] + 64:begins[i] + sizes[i]]))
    return mix(out), np.searchsorted(begins, offsets)


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, texts' ends ignored."""
    count = max(0, len(words) - n + 1)
    total = np.full(count, n, np.uint64)
    for a in range(0, count, _BLOCK):
        part = total[a:a + _BLOCK]
        for j in range(n):
            part += words[a + j:a + j + len(part)] * _PLACE[j]
    return mix(total)


def long_runs(words: np.ndarray, n: int) -> np.ndarray:
    """As ``runs``, for any ``n`` up to the number of words: each run is hashed from
    two of half its length or more."""
    size = 1
    while 2 * size <= n:
        words, size = mix(words[:-size] * _PLACE[0] + words[size:] * _PLACE[1]), 2 * size
    return mix(words[:len(words) - n + size] * _PLACE[0] + words[n - size:] * _PLACE[1])


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's ``n``-word shingles and where they begin; a text of fewer
    words has its whole sequence as one, a text without words none."""
    size = np.diff(first)
    count = np.where(size >= n, size - n + 1, np.minimum(size, 1))
    begin = np.concatenate([[0], np.cumsum(count)])
    whole = np.concatenate([runs(words, n), np.zeros(n, np.uint64)])
    out = whole[np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)]
    for m in range(1, n):
        short = np.flatnonzero(size == m)
        if len(short):
            out[begin[short]] = runs(words, m)[first[short]]
    return out, begin


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text at most."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_binary()).fill_null(b"")
        sizes = np.cumsum(pc.binary_length(sizes).to_numpy(zero_copy_only=False)) if len(batch) else []
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + limit)))
            yield batch.slice(at, end - at)
            at = end


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From rows sorted by the integer column ``key``: tables of complete groups
    and the row at which each group begins, with the row count at the end."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            held.append(batch.slice(0, cut))
            yield _bounds(held, key)
            held = []
        elif cut:
            yield _bounds([batch.slice(0, cut)], key)
        held.append(batch.slice(cut))
    if held:
        yield _bounds(held, key)


def _bounds(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table[key].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
