"""Token ids as flat binary files that training jobs map into memory.

A data set is a folder of numbered parts in ascending doc_id order, each with

* ``part-N.bin``: the ids of its documents in a row, unsigned little-endian
  integers of 16 bits if the vocabulary allows it, else of 32 bits;
* ``part-N.idx``: signed 64-bit little-endian integers: for n documents the
  n + 1 offsets into the part's ids, then the n doc_ids (-2**63 for a missing one).

``parts`` beside them is a Parquet table of part, documents, ids, kind (``<u2`` or
``<u4``) and base, the number of ids in all parts before it.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewell.llm import words
from chargewell.llm.tokens import encoder

END = 2
MISSING = -(1 << 63)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write it to the new
    folder ``folder``, which all executors must share.

    A document's ids are those of its whole text by the tokenizers file
    ``tokenizer`` and the end id 2; NULL is an empty text.  Rows that repeat a
    doc_id stay side by side, by a hash of their text; a missing doc_id comes first.  Other
    columns are ignored.  A task that runs again replaces its files in one step.
    """
    order = ["doc_id", F.xxhash64("text"), "text"]
    # Spark samples the range keys to the driver, so whole texts aren't among them
    ordered = docs.select("doc_id", "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    sizes = ordered.mapInArrow(_writer(tokenizer, folder), "part int, documents long, ids long, kind string")
    sizes.write.parquet(f"{folder}/sizes")
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    (docs.sparkSession.read.parquet(f"{folder}/sizes")  # one row per part
     .withColumn("base", F.coalesce(before, F.lit(0).cast("long"))).write.parquet(f"{folder}/parts"))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a data set: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32, and its ids with ``with_ids``."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    parts = spark.read.parquet(f"{folder}/parts").select("part", "base", "kind")
    # a number of partitions that is asked for stays, though the rows that name the parts are tiny
    return parts.repartitionByRange(max(1, parts.count()), "part").mapInArrow(_reader(folder, with_ids), schema)


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named as Spark names it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def _writer(tokenizer: str, folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = _place(folder)
        store.create_dir(root)
        part = f"{root}/part-{task.partitionId()}"
        draft = f"{part}.{task.taskAttemptId()}"
        offsets, docs = [0], []
        kind = "<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        with store.open_output_stream(f"{draft}.bin") as out:
            for batch in words.slices(batches, "text", 1 << 20):
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    ids = encoder(tokenizer).encode(text, END)
                    out.write(ids.astype(kind).tobytes())
                    offsets.append(offsets[-1] + len(ids))
                    docs.append(MISSING if doc is None else doc)
        encoder(tokenizer).forget()
        with store.open_output_stream(f"{draft}.idx") as out:
            out.write(np.array(offsets + docs, "<i8").tobytes())
        for end in ("bin", "idx"):
            store.move(f"{draft}.{end}", f"{part}.{end}")
        yield pa.RecordBatch.from_pydict({"part": pa.array([task.partitionId()], pa.int32()), "documents": [len(docs)], "ids": [offsets[-1]], "kind": [kind]})
    return write


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's integers: mapped into memory if it is mounted, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def _reader(folder: str, with_ids: bool) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _place(folder)
        for batch in batches:
            for part, base, kind in zip(*[column.to_pylist() for column in batch.columns]):
                index = _mapped(store, f"{root}/part-{part}.idx", "<i8")
                ids = _mapped(store, f"{root}/part-{part}.bin", kind)
                count = len(index) // 2
                for a in range(0, count, 1000):
                    at, docs = index[a:min(a + 1000, count) + 1], index[count + 1 + a:count + 1 + min(a + 1000, count)]
                    own = [ids[i:j].astype("<u4") for i, j in zip(at, at[1:])]
                    columns = [pa.array(docs, mask=docs == MISSING), pa.array(base + at[:-1]), pa.array(np.diff(at)),
                               pa.array([zlib.crc32(x) for x in own], pa.int64())]
                    if with_ids:
                        columns.append(pa.array([x.view(np.int32) for x in own], pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids)
    return read
