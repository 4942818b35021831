"""Where jobs read their inputs and write their tables.

A *lake* is a folder of Parquet tables named ``<table>.parquet``.  A
*warehouse* is the folder a job writes its tables to; by default it lies below
the session's SQL warehouse directory, in a sub-folder derived from the lake's
path so that two lakes never share output tables.

Written files are never changed.  A table is a folder ``<name>`` with a sub-folder
``run=<id>`` for each write, and small files in ``<name>/_versions`` that say
which run holds the table, or each of its partitions.  Such a file appears in one
step, after its data, so jobs can build the same table at the same time and a
result stays readable when a later job replaces the table.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


WAREHOUSE_CONF = "chargewell.warehouse.dir"

#: Raise it when what a stored table holds changes, so that warehouses rebuild theirs.
LOGIC_VERSION = 3
CURRENT = "current"
_APPEND = "append"
_RUN = StructField("run", StringType())


class Lake:
    """Named Parquet tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))


class Warehouse:
    """Folder receiving the tables written by jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _HadoopPaths(spark)
        self.used: dict[str, dict] = {}  # the version of each tracked table that this job reads

    @classmethod
    def for_lake(cls, spark: SparkSession, lake_root: str) -> "Warehouse":
        base = spark.conf.get(WAREHOUSE_CONF, None)
        if not base:
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/chargewell"
        lake_root = lake_root.rstrip("/")
        label = os.path.basename(lake_root) or "lake"
        digest = hashlib.sha1(lake_root.encode("utf-8")).hexdigest()[:10]
        return cls(spark, f"{base.rstrip('/')}/{label}-{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ versions
    def version(self, name: str, label: str = CURRENT) -> dict | None:
        """The version ``label`` of a table: its schema and the run that holds
        each partition folder ("" for a table without partitions).  Of several
        jobs that built a version the first counts, of the current ones the last."""
        folder = self.path(f"{name}/_versions")
        found = [n for n in self.fs.names(folder) if n.startswith(f"{label}.")]
        return json.loads(self.fs.read_text(f"{folder}/{(max if label == CURRENT else min)(found)}")) if found else None

    def point(self, name: str, label: str, version: dict) -> dict:
        """Make ``version`` known as ``label``, in one step."""
        self.fs.put_text(self.path(f"{name}/_versions/{label}.{time.time_ns():020d}.{uuid.uuid4().hex}"), json.dumps(version))
        return version

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> dict:
        """Write ``df`` as a new run of the table; no reader sees it yet."""
        run = uuid.uuid4().hex
        folder = self.path(f"{name}/run={run}")
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(folder)
        parts = [p for p in self.fs.names(folder) if "=" in p] if partition_by else [""]
        return {"schema": df.schema.jsonValue(), "parts": dict.fromkeys(parts, run)}

    def rows(self, name: str, version: dict, only: set[str] | None = None) -> DataFrame:
        """The rows of a version, or those in the partition folders ``only``."""
        schema = StructType.fromJson(version["schema"])
        folders = [f"{self.path(name)}/run={run}/{part}" for part, run in sorted(version["parts"].items())
                   if only is None or part in only]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if "" not in version["parts"]:
            reader = reader.option("basePath", self.path(name))
        return reader.parquet(*folders).select(*schema.names)

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Replace the table and return the rows as written."""
        return self.rows(name, self.point(name, CURRENT, self.write(name, df, partition_by)))

    def read(self, name: str) -> DataFrame:
        """The table's current rows."""
        version = self.version(name)
        if version is None:
            raise FileNotFoundError(f"no table {self.path(name)}")
        return self.rows(name, version)

    # ------------------------------------------------------------ growing tables
    def append_once(self, name: str, df: DataFrame, source: str, partition_by: str | None = None) -> DataFrame:
        """Append the rows of each source file that the table doesn't hold yet, and
        return the whole table.  The column ``source`` names a row's file.

        Every append is a run of its own with a ledger of its files, and becomes part of
        the table in one step.  Two appends at once may both write a file; readers take it
        from the run that comes first, so each file counts once whoever was faster.
        """
        if self._appends(name):
            df = df.join(self._ledger(name).select(source).distinct(), source, "left_anti")
        version = self.write(name, df, partition_by)
        for run in set(version["parts"].values()):
            files = self.rows(name, version).select(source).distinct()
            files.write.parquet(self.path(f"{name}/_ledger/run={run}"))
            self.point(name, _APPEND, version | {"run": run})
        return self.read_appended(name, source, df.schema)

    def read_appended(self, name: str, source: str, schema: StructType) -> DataFrame:
        """All rows that ``append_once`` has added to the table."""
        runs = self._appends(name)
        if not runs:
            return self.spark.createDataFrame([], schema)
        rows = (self.spark.read.schema(StructType(schema.fields + [_RUN])).option("basePath", self.path(name))
                .parquet(*[self.path(f"{name}/run={run}") for run in runs]))
        twice = self._ledger(name).groupBy(source).agg(F.min("run").alias("first"), F.count("*").alias("n")).where("n > 1")
        later = (rows[source] == twice[source]) & (rows["run"] != twice["first"])
        return rows.join(twice, later, "left_anti").select(*schema.names)

    def _appends(self, name: str) -> list[str]:
        folder = self.path(f"{name}/_versions")
        return [json.loads(self.fs.read_text(f"{folder}/{n}"))["run"] for n in self.fs.names(folder) if n.startswith(f"{_APPEND}.")]

    def _ledger(self, name: str) -> DataFrame:
        """The files of every append, with its run."""
        ledger = self.path(f"{name}/_ledger")
        files = [f"{ledger}/run={run}" for run in self._appends(name)]
        schema = StructType(self.spark.read.parquet(files[0]).schema.fields + [_RUN])
        return self.spark.read.schema(schema).option("basePath", ledger).parquet(*files)

    # ------------------------------------------------------------ derived tables
    def derived(self, name: str, inputs: list[str], build: Callable[[], DataFrame],
                partition_by: str | None = None) -> DataFrame:
        """A table derived from ``inputs``, written once per version of them.

        An input is a path, whose version is a digest of its files' names, sizes
        and times, or the name of a table that ``appended`` or ``partitionwise``
        returned to this job.  Jobs that build the same version at once each
        write it; any of the equal results may be read.
        """
        tracked = [_digest(self.used[i]["parts"]) for i in inputs if i in self.used]
        label = _digest([LOGIC_VERSION, tracked, _files_digest(self.spark, [i for i in inputs if i not in self.used])])
        version = self.version(name, label) or self.point(name, label, self.write(name, build(), partition_by))
        self.used[name] = version
        return self.rows(name, version)

    def appended(self, name: str, source: str, build: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame, DataFrame], DataFrame], partition_by: str) -> DataFrame:
        """A table derived row-wise from an append-only source folder, kept in
        step with it by folding in only the source files it has not seen.

        Each version keeps the listing of the source files it holds.  If the
        latest one lacks some files, ``build`` turns their rows into table rows,
        and ``merge(existing, new)`` recombines the ``partition_by`` partitions
        that those fall in; the others stay where they are.  If a file changed or
        vanished, the table is rebuilt from the whole source.
        """
        label = _digest([LOGIC_VERSION, _files_digest(self.spark, [source])])
        version = self.version(name, label)
        if version is None:
            listing = _files(self.spark, [source])
            files = self.path(f"{name}/_files/{uuid.uuid4().hex}")
            listing.write.parquet(files)
            listing, before = self.spark.read.parquet(files), self.version(name)
            held = before and before["logic"] == LOGIC_VERSION and self.spark.read.parquet(before["files"])
            if held and held.exceptAll(listing).isEmpty():
                # the new files' names go to the scan, which needs them on the driver
                paths = [r.path for r in listing.exceptAll(held).select("path").toLocalIterator()]
                new = self.write(name, build(self.spark.read.parquet(*paths)), partition_by)
                touched = set(new["parts"])
                version = self.write(name, merge(self.rows(name, before, touched), self.rows(name, new)), partition_by)
                version["parts"] = before["parts"] | version["parts"]
            else:
                version = self.write(name, build(self.spark.read.parquet(source)), partition_by)
            version |= {"files": files, "logic": LOGIC_VERSION}
            self.point(name, label, version)
            self.point(name, CURRENT, version)
        self.used[name] = version
        return self.rows(name, version)

    def partitionwise(self, name: str, source: str, partition_by: str,
                      build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """A table whose ``partition_by`` partitions each derive from the same
        partition of the tracked table ``source`` alone.

        Only partitions whose run in ``source`` is new are built.  ``build`` must
        keep rows in the partition they came from.
        """
        origin = self.used[source]
        label = _digest([LOGIC_VERSION, origin["parts"]])
        version = self.version(name, label)
        if version is None:
            before = self.version(name) or {"logic": None}
            known = before["origin"] if before["logic"] == LOGIC_VERSION else {}
            stale = {part for part, run in origin["parts"].items() if known.get(part) != run}
            version = self.write(name, build(self.rows(source, origin, stale)), partition_by)
            if known:
                version["parts"] = {part: run for part, run in before["parts"].items()
                                    if part in origin["parts"] and part not in stale} | version["parts"]
            version |= {"origin": origin["parts"], "logic": LOGIC_VERSION}
            self.point(name, label, version)
            self.point(name, CURRENT, version)
        self.used[name] = version
        return self.rows(name, version)


class _HadoopPaths:
    """Small files and folder names through the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def put_text(self, path: str, text: str) -> None:
        """Write a new file that appears under its name only when it is whole."""
        folder, _, name = path.rpartition("/")
        draft, fs = self._path(f"{folder}/.{name}")
        out = fs.create(draft, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(draft, self._path(path)[0]):
            raise OSError(f"could not write {path}")

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def is_folder(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.getFileStatus(p).isDirectory())

    def names(self, folder: str) -> list[str]:
        """Names of the entries of a folder; none if it doesn't exist."""
        p, fs = self._path(folder)
        return [] if not fs.exists(p) else [entry.getPath().getName() for entry in fs.listStatus(p)]


def _digest(value: object) -> str:
    return hashlib.sha1(json.dumps(value, sort_keys=True).encode("utf-8")).hexdigest()[:16]


def _files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Name, size and time of every data file below ``paths``, listed by Spark."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
            .select("path", "length", "modificationTime"))


def _files_digest(spark: SparkSession, paths: list[str]) -> list:
    """A digest of the files below ``paths``; one row reaches the driver."""
    if not paths:
        return []
    return list(_files(spark, paths).agg(
        F.count("*"), F.coalesce(F.expr("bit_xor(xxhash64(path, length, modificationTime))"), F.lit(0))).first())
