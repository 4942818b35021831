"""Catalogue links and snapshot flattening."""

from __future__ import annotations

from pyspark.sql import functions as F

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from chargewell.sources.delimited import read_delimited
from chargewell.sources import feeds, text


def test_download_link_window(spark):
    pad = "x" * 100
    bodies = [
        (1, 'see gpkg at https://a.example/x.zip now'),
        (2, pad + 'https://far.example/y.zip' + pad + ' gpkg'),          # link outside the window
        (3, 'no marker here https://a.example/z.zip'),
        (4, 'a.zip then https://b.example/ gpkg'),                       # .zip before https
        (5, 'gpkg ' + 'y' * 70 + ' https://c.example/d.zip'),           # link crosses the window end
    ]
    df = spark.createDataFrame(bodies, "response_id bigint, body string")
    got = {r.response_id: r.download_url for r in text.catalogue_links(df).collect()}
    assert got == {1: "https://a.example/x.zip", 2: None, 3: None, 4: None, 5: None}


def test_snapshot_flattening(spark):
    pages = spark.createDataFrame([
        ("status/2024/04/29/status_20240429-000010_p000000.json",
         [("OP", "Op", [("E1", "Occupied"), ("E2", None)]), ("OQ", "Oq", [])]),
        ("status/2024/04/29/status_20240429-000010_p000000.json",
         [("OP", "Op", [("E1", "Occupied"), ("E2", None)]), ("OQ", "Oq", [])]),   # landed twice
    ], feeds.STATUS_SNAPSHOT_SCHEMA)
    rows = sorted(tuple(r) for r in feeds.flatten_status_snapshots(pages)
                  .select(*feeds.STATUS_HISTORY_COLUMNS).collect())
    assert rows == sorted([("OP", "Op", "E1", "Occupied", "20240429-000010"),
                           ("OP", "Op", "E2", None, "20240429-000010"),
                           ("OQ", "Oq", None, None, "20240429-000010")])


def test_delimited_files_read_alike_however_they_are_split(spark, scratch_dir):
    rows = [(i, [None, "", " padded ", 'a "quoted" one', "two\nlines; and a separator", "x\n\n\"\n;", "plain"][i % 7], i % 5 or None) for i in range(400)]
    quote = lambda t: "\\N" if t is None else '"' + str(t).replace('"', '""') + '"'
    text = "number;text;count\n" + "".join(";".join([str(n), quote(t), quote(c)]) + ("\n" if n % 3 else "\r\n") for n, t, c in rows)
    with open(f"{scratch_dir}/data.csv", "w", newline="") as file:
        file.write(text)
    schema = StructType([StructField("number", LongType()), StructField("text", StringType()), StructField("count", IntegerType())])
    try:
        for size in ("97", "1000", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            got = sorted(tuple(r) for r in read_delimited(spark, f"{scratch_dir}/data.csv", schema, "line_no").collect())
            assert got == [(n + 1, n, t, c) for n, t, c in rows]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
