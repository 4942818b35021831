"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewell.llm import words

SLOTS = 1 << 16
SIZES = (1, 2, 3)
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_PIECE = 1 << 18  # characters looked up at once


class LanguageModel:
    """Log-probabilities of n-gram slots per language: 0.5 MB a language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.log_probability = np.log((counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its posterior probability;
        ``und`` and 0 for a text without a letter, or if nothing was learned."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total = sum((np.bincount(found, minlength=SLOTS) @ self.log_probability.T if len(found) > SLOTS
                     else self.log_probability[:, found].sum(axis=1)) for found in slots(text))
        odds = np.exp(total - total.max())
        return self.languages[int(total.argmax())], float(1 / odds.sum())


def slots(text: str) -> Iterator[np.ndarray]:
    """The slots of all n-grams of a text in lower case, piece by piece."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    for a in range(0, len(points), _PIECE):
        part = points[a:a + _PIECE + max(SIZES) - 1]
        for n in SIZES:
            count = min(_PIECE, len(part) - n + 1)
            if count > 0:
                total = np.full(count, n, np.uint32)
                for j in range(n):
                    total = (total ^ part[j:j + count]) * _FACTORS[j]
                    total ^= total >> np.uint32(15)
                yield total & np.uint32(SLOTS - 1)


def learn_languages(docs: DataFrame, rows_per_language: int = 4000) -> LanguageModel:
    """Learn from the whole texts of ``docs`` (doc_id, text, lang) with a lang.

    Of each language, about ``rows_per_language`` rows are used, picked by a hash
    of doc_id, or all if there are fewer.  NULL and empty texts teach nothing.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1, SLOTS)))
    languages = sorted(sizes)
    part = F.create_map(*[x for name in languages for x in (F.lit(name), F.lit(rows_per_language / sizes[name]))])[F.col("lang")]
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20))
    seen = sample.mapInArrow(_count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), SLOTS))
    row = {name: i for i, name in enumerate(languages)}
    counts[[row[name] for name in seen["lang"].to_pylist()], seen["slot"].to_numpy()] = seen["n"].to_numpy()
    return LanguageModel(languages, counts)


def language_of(spark: SparkSession, text: str | Column, model: LanguageModel) -> Column:
    """lang_pred and score (0 to 1) of a text column, as ``LanguageModel.predict`` gives them.

    Only texts go to Python and only the two fields come back; a row's other columns
    stay where they are, whatever their names."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(t.as_py()) for t in texts]  # one text at a time is a Python string
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             names=["lang_pred", "score"])

    return judged(text)


def identified(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, with lang_pred and score of its text."""
    judged = language_of(docs.sparkSession, "text", model)
    return docs.select(*keep, judged.lang_pred.alias("lang_pred"), judged.score.alias("score"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        counts: dict[str, np.ndarray] = {}
        for text, name in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            own = counts.setdefault(name, np.zeros(SLOTS, np.int64))
            for found in slots(text):
                own += np.bincount(found, minlength=SLOTS)
        for name, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(own[seen])],
                                             ["lang", "slot", "n"])
