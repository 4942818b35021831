"""Byte-pair encoding in linear time, and decoding from one table.

An Aho-Corasick automaton proposes the longest token at each place.  It may
follow the token before it only if ordinary merging of their joint text ends with
just these two.  Where it may not, a shorter token is tried, and where none is
left, the token before gives way.  A row of tokens whose neighbours all fit is the
row that merging the whole word gives, so no merge is ever carried out.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chargewell.llm.words import slices

_END = "\n"  # stands for the end of a word, as no byte is shown as a line's end
_NEVER = 1 << 40
_MOST_KNOWN = 1 << 19
_SLICE = 1 << 22  # bytes of text held at once
_LETTERS = [c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº"]
_SHAPE = dict.fromkeys(map(ord, _LETTERS), "a")
_PLAIN = re.compile(f"[{''.join(_LETTERS)}!-&(-/:-@\\[-`{{-~]+")  # no apostrophes, which can belong to words


def _room(known: dict) -> dict:
    """``known``, emptied if it is full."""
    if len(known) >= _MOST_KNOWN:
        known.clear()
    return known


class Codec:
    """Encodes and decodes as a tokenizers file without truncation, padding and
    decoder does: BPE over bytes, with or without word ends."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.ends = _END if end else ""
        text = {t: t for t in ids if len(t) == 1}
        if end:
            text |= {t: t[0] + _END for t in ids if len(t) == 1 + len(end) and t.endswith(end)}
        self.made: dict[int, tuple[int, int, int]] = {ids[t]: (-1, -1, -1) for t in text}  # rank, left, right
        self.rank: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair = ids[left], ids[right]
            token = ids[left + right]
            self.rank.setdefault(pair, rank)
            # a token that merging its own text never gives can't occur
            if token not in self.made and pair[0] in self.made and pair[1] in self.made and self._meet(*pair, rank):
                self.made[token], text[left + right] = (rank, *pair), text[left] + text[right]
        self.automaton = ahocorasick.Automaton()
        known = {text[t]: ids[t] for t in text}
        for t, i in known.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()
        self.size = {i: len(t) for t, i in known.items()}
        self.shorter: dict[int | None, int | None] = {None: None} | {
            i: next((known[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in known), None) for t, i in known.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.shapes: dict[str, list[tuple[int, int]]] = {}
        self.letters = {ord(c): "".join(self._split(c)) for c in _LETTERS}
        self.spaceless = self._split("a b") == ["a", "b"]  # spaces end words and leave no token
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.cut = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        shown = {i: t for t, i in (ids | self.added).items()}
        pieces = [f"{shown.get(i, '')} ".encode() for i in range(max(shown) + 1)]
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def _meet(self, left: int, right: int, limit: int = _NEVER) -> bool:
        """Whether merging the joint text of two tokens gives both, up to the merge
        of rank ``limit``: going back in time, no merge across their border may come
        before the one that took the border's tokens away."""
        while self.rank.get((left, right), _NEVER) >= limit:
            (a, _, inner), (b, outer, _) = self.made[left], self.made[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                left, limit = inner, a
            else:  # of equal merges the left one comes first
                right, limit = outer, b + 1
        return False

    def _fit(self, left: int, right: int) -> bool:
        pair = left, right
        if pair not in self.pairs:
            _room(self.pairs)[pair] = self._meet(left, right)
        return self.pairs[pair]

    def word(self, word: str) -> list[int]:
        """The tokens of one word, as its bytes are shown."""
        word += self.ends
        matches, sizes, pairs = self.automaton.iter_long, self.size, self.pairs
        ids, ends, dead, at = [], [], set(), 0
        token = next(matches(word), (0, None))[1]
        while True:
            end = at + sizes.get(token, 0)
            if token is not None and end not in dead and (not ids or pairs.get((ids[-1], token)) or self._fit(ids[-1], token)):
                ids.append(token)
                if end == len(word):
                    return ids
                ends.append(at)
                at = end
                token = next(matches(word, at), (0, None))[1]
                continue
            while self.shorter[token] is None:
                dead.add(at)
                token, at = ids.pop(), ends.pop()
            token = self.shorter[token]

    def _split(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _words(self, piece: str) -> list[str]:
        """As ``_split``.  All Latin letters are cut alike, so a piece of plain ones
        is cut as the same piece with an ``a`` for each letter."""
        if len(piece) >= 64 or not _PLAIN.fullmatch(piece):
            return self._split(piece)
        shape = piece.translate(_SHAPE)
        cuts = self.shapes.get(shape)
        if cuts is None:
            cuts = _room(self.shapes)[shape] = [cut for _, cut in self.tokenizer.pre_tokenizer.pre_tokenize_str(shape)]
        return [piece[a:b].translate(self.letters) for a, b in cuts]

    def _known(self, piece: str) -> bytes:
        """The ids of a piece of text that ends where a word must end."""
        ids = self.pieces.get(piece)
        if ids is None:
            ids = b""
            for word in self._words(piece):
                own = self.pieces.get(_END + word)
                if own is None:
                    own = array("i", self.word(word)).tobytes()
                    if len(word) < 64:
                        _room(self.pieces)[_END + word] = own
                ids += own
            if len(piece) < 64:
                _room(self.pieces)[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        out, at = [], 0
        for added in [*self.cut.finditer(text), None]:
            part = text[at:added.start() if added else len(text)]
            if self.spaceless:
                out += map(self._known, part.replace("\n", " ").split(" "))
            else:
                out += [self._known(part)]
            if added:
                out.append(np.int32(self.added[added[0]]).tobytes())
                at = added.end()
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of ``ids[bounds[i]:bounds[i + 1]]``: tokens with a space between."""
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(begins[-1]) + np.repeat(self.offsets[ids] - begins[:-1], sizes)
        keep = np.ones(len(places), bool)
        filled = bounds[1:] > bounds[:-1]
        keep[begins[bounds[1:][filled]] - 1] = False  # no space after the last token
        ends = begins[bounds] - np.concatenate([[0], np.cumsum(filled)])
        return pa.LargeStringArray.from_buffers(len(filled), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(self.bytes[places[keep]]))


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    return Codec(path)


def encoded_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of each row's whole ``text`` and the text that they decode to:
    doc_id, ids, decoded.

    NULL and empty texts have no ids and decode to an empty text.  Every row gives
    one, repeated and missing doc_ids included; other columns are ignored.  The
    file's added tokens, such as ``<|endoftext|>``, have their own ids in texts.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_file)
        for batch in slices(batches, "text", _SLICE):
            ids = [own.encode(t or "") for t in batch.column("text").to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
            flat = np.concatenate([np.empty(0, np.int32), *ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)),
                 own.decode(flat, bounds).cast(pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
