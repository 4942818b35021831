"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewell.session import checkpoint_root

ROW = "_row"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the session's checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, the work above
    is done once however often the result is read, and Spark knows its size
    when it chooses joins.  The files stay until the checkpoint folder is
    cleaned, because the returned rows are read from them.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(docs: DataFrame, by_row: bool = False) -> DataFrame:
    """``docs`` with a row number in column ROW, which tells apart rows whose ids
    are missing or repeated; with ``by_row`` they have one.  It holds for one read: the
    next may split the same files otherwise, as when executors come or go, and number
    their rows anew."""
    return docs if by_row else docs.withColumn(ROW, F.monotonically_increasing_id())


def stored_rows(docs: DataFrame, *columns: str, by_row: bool = False) -> DataFrame:
    """``columns`` of ``docs`` with a row number in column ROW that is stored with
    them and so the same on every read; with ``by_row`` they have one."""
    return docs if by_row else stored(numbered(docs.select(*columns)), "rows")


def whole_rows(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as column ``doc`` with a stored row number in column
    ROW, so that columns of any name get along with those of operators."""
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias(ROW)), "rows")


class KeyFilter:
    """A fixed-size bitmap of 64-bit keys: may let a few others through, never
    loses one.  At most 2**(bits-6) words reach the driver, whatever the input.
    """

    def __init__(self, keys: DataFrame, column: str | Column, bits: int = 24):
        self.shift = 64 - bits
        slot = F.shiftrightunsigned(F.col(column) if isinstance(column, str) else column, self.shift)
        words = (keys.select(slot.alias("slot"))
                 .groupBy(F.shiftright("slot", 6).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("set")).toArrow())
        self.words = np.zeros(1 << (bits - 6), np.int64)
        self.words[words["word"].to_numpy()] = words["set"].to_numpy()
        self.words = self.words.view(np.uint64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.view(np.uint64) >> np.uint64(self.shift)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
