"""Token ids of whole texts, with the ids of repeated words looked up."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Unicode white space.  No token spans the start of a run of it.
_SPACE = "\t-\r \x85\xa0  -     　"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: A word followed by ASCII punctuation, or the rest.  Apostrophes stay, as they can belong to the word.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", "!-&(-/:-@\\[-`{-~"
_PARTS = re.compile(f"[{_SPACE}]*[{_LETTERS}]+(?=[{_MARKS}])|[{_MARKS}]+(?=[{_LETTERS}])|.+", re.DOTALL)
_WORD = re.compile(f"([{_LETTERS}]{{1,63}})([{_MARKS}]*)")
_LINES = re.compile(f"([{_LETTERS}]{{1,63}}[{_MARKS}]*)\n([{_LETTERS}]{{1,63}}[{_MARKS}]*)")  # two words around a line's end
_TANGLED = re.compile(f"[{_SPACE}] (?:[{_SPACE}]|\\Z)")  # a space that belongs to a longer run
_MOST_KNOWN = 1 << 19


class _Known(dict):
    """The ids of pieces that follow ``before``, each encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer, before: str, parts: _Known | None = None):
        super().__init__()
        self.tokenizer, self.before, self.parts = tokenizer, before, self if parts is None else parts
        # how the model sees each letter, so that it can be asked for plain words directly
        self.model, self.lead = tokenizer.model, self._seen(f"{before}a")[:-1]
        self.letters = {ord(c): self._seen(c) for c in map(chr, range(65, 256)) if _WORD.fullmatch(c)}

    def _seen(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[-1][0]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MOST_KNOWN:
            self.clear()
        if plain := _WORD.fullmatch(piece):
            word, marks = plain.groups()
            if marks:
                ids = self[word] + self.parts[marks]
            else:
                ids = array("I", [t.id for t in self.model.tokenize(self.lead + word.translate(self.letters))]).tobytes()
            if len(piece) < 64:
                self[piece] = ids
            return ids
        if lines := _LINES.fullmatch(piece):  # rarely seen again, so only its words are kept
            return self[lines[1]] + self.parts["\n"] + self.parts[lines[2]]
        whole = self.before + piece
        parts = [part for run in _PIECES.findall(whole) for part in _PARTS.findall(run)]
        if len(parts) > 1:
            ids = b"".join(map(self.parts.__getitem__, parts))
        else:
            ids = array("I", self.tokenizer.encode(whole, add_special_tokens=False).ids).tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes with a tokenizers file whose pre-tokenizer never joins text
    across the start of a run of white space and treats all Latin letters alike
    (byte-level and word-end BPE).

    A text is cut at those places and each distinct piece is encoded once per
    worker, which is several times faster and gives the same ids.  A text that
    holds one of the file's added tokens, such as ``<|endoftext|>``, is encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = _Known(self.tokenizer, "")
        self.after_space = _Known(self.tokenizer, " ", self.known)

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """Ids of ``text`` (NULL is empty) and the id ``end``, as 32-bit integers."""
        text = text or ""
        if any(token in text for token in self.added):
            return np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, end], "<u4")
        if _TANGLED.search(text):
            ids = map(self.known.__getitem__, _PIECES.findall(text))
        else:
            first, *rest = text.split(" ")
            ids = [self.known[first], *map(self.after_space.__getitem__, rest)]
        return np.frombuffer(b"".join(ids) + end.to_bytes(4, "little"), "<u4")

    def forget(self) -> None:
        """Free the memory of known pieces, for what the worker does next."""
        self.known.clear()
        self.after_space.clear()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)
