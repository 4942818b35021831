"""Nested feed documents: status snapshots, the EVSE master feed and station
GeoJSON.  Each comes with its declared schema and a flattening function that
works the same on a Parquet table of landed documents or on JSON files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, StringType, StructField,
                               StructType)

from chargewell.functions.numeric import parse_decimal
from chargewell.functions.time import stamp_in_file_name

STATUS_RECORD = StructType([
    StructField("EvseID", StringType()),
    StructField("EVSEStatus", StringType()),
])
STATUS_BLOCK = StructType([
    StructField("OperatorID", StringType()),
    StructField("OperatorName", StringType()),
    StructField("EVSEStatusRecord", ArrayType(STATUS_RECORD)),
])
STATUS_DOCUMENT_SCHEMA = StructType([StructField("EVSEStatuses", ArrayType(STATUS_BLOCK))])
STATUS_SNAPSHOT_SCHEMA = StructType([StructField("source_file", StringType())]
                                    + STATUS_DOCUMENT_SCHEMA.fields)

FACILITY = StructType([
    StructField("power", StringType()),
    StructField("powertype", StringType()),
    StructField("voltage", StringType()),
    StructField("amperage", StringType()),
    StructField("chargingmodes", ArrayType(StringType())),
])
ADDRESS = StructType([
    StructField("City", StringType()),
    StructField("PostalCode", StringType()),
    StructField("Street", StringType()),
])
EVSE_RECORD = StructType([
    StructField("ChargingStationId", StringType()),
    StructField("EvseID", StringType()),
    StructField("Address", ADDRESS),
    StructField("ChargingFacilities", ArrayType(FACILITY)),
])
EVSE_BLOCK = StructType([
    StructField("OperatorID", StringType()),
    StructField("OperatorName", StringType()),
    StructField("EVSEDataRecord", ArrayType(EVSE_RECORD)),
])
EVSE_DOCUMENT_SCHEMA = StructType([StructField("EVSEData", ArrayType(EVSE_BLOCK))])
EVSE_MASTER_SCHEMA = StructType([StructField("source_file", StringType())]
                                + EVSE_DOCUMENT_SCHEMA.fields)

GEOMETRY = StructType([
    StructField("type", StringType()),
    StructField("coordinates", ArrayType(DoubleType())),
])
STATION_FEATURE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("geometry", GEOMETRY),
])
STATION_COLLECTION_SCHEMA = StructType([
    StructField("features", ArrayType(STATION_FEATURE_SCHEMA)),
])

STATUS_HISTORY_COLUMNS = ["OperatorID", "OperatorName", "EvseID", "EVSEStatus", "datetime"]


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read whole-file JSON documents with a declared schema, adding source_file."""
    return (spark.read.schema(schema).option("multiLine", "true").json(path)
            .withColumn("source_file", F.col("_metadata.file_path")))


def flatten_status_snapshots(pages: DataFrame) -> DataFrame:
    """Snapshot pages -> status-history rows stamped with the poll time.

    A file landed more than once counts once.  A block with an empty or NULL
    record list yields one row with NULL EvseID and EVSEStatus.  ``datetime``
    is the ``yyyyMMdd-HHmmss`` stamp after ``status_`` in the file name.
    The source_file column is kept for lineage.
    """
    stamp = stamp_in_file_name(F.col("source_file"))
    return (pages.dropDuplicates(["source_file"])
            .select("source_file", F.explode("EVSEStatuses").alias("block"))
            .select("source_file", "block.OperatorID", "block.OperatorName",
                    F.explode_outer("block.EVSEStatusRecord").alias("rec"))
            .select(F.col("OperatorID"), F.col("OperatorName"),
                    F.col("rec.EvseID").alias("EvseID"),
                    F.col("rec.EVSEStatus").alias("EVSEStatus"),
                    F.when(stamp != F.lit(""), stamp).alias("datetime"),
                    F.col("source_file")))


def evse_master_records(pages: DataFrame) -> DataFrame:
    """Master feed pages -> one row per listed record with its listing position.

    Columns: source_file, block_pos, rec_pos, OperatorID, OperatorName,
    ChargingStationId, EvseID, City, PostalCode, Street, ChargingFacilities.
    """
    return (pages
            .select("source_file", F.posexplode("EVSEData").alias("block_pos", "block"))
            .select("source_file", "block_pos", "block.OperatorID", "block.OperatorName",
                    F.posexplode("block.EVSEDataRecord").alias("rec_pos", "rec"))
            .select("source_file", "block_pos", "rec_pos", "OperatorID", "OperatorName",
                    F.col("rec.ChargingStationId").alias("ChargingStationId"),
                    F.col("rec.EvseID").alias("EvseID"),
                    F.col("rec.Address.City").alias("City"),
                    F.col("rec.Address.PostalCode").alias("PostalCode"),
                    F.col("rec.Address.Street").alias("Street"),
                    F.col("rec.ChargingFacilities").alias("ChargingFacilities")))


def first_facility_power(facilities) -> "F.Column":
    """Power of the first charging facility as a number; NULL if absent or unreadable."""
    return parse_decimal(F.get(facilities, 0)["power"])


def latest_evse_listing(pages: DataFrame) -> DataFrame:
    """One row per EvseID from its latest listing (upsert semantics).

    The latest listing is the record in the greatest source_file, and within
    it the last block and record.  The choice is a partial aggregate, so
    re-listings and copies are merged map-side before the shuffle.
    """
    records = evse_master_records(pages).where(F.col("EvseID").isNotNull())
    payload = F.struct("OperatorID", "OperatorName", "ChargingStationId", "City",
                       "PostalCode", "Street", "ChargingFacilities")
    rank = F.struct("source_file", "block_pos", "rec_pos")
    return (records.groupBy("EvseID").agg(F.max_by(payload, rank).alias("r"))
            .select("r.OperatorID", "r.OperatorName", "r.ChargingStationId", "EvseID",
                    "r.City", "r.PostalCode", "r.Street",
                    first_facility_power(F.col("r.ChargingFacilities")).alias("power")))


def dated_evse_listings(pages: DataFrame) -> DataFrame:
    """One row per EvseID and listing date, which the file's name tells.

    Of several records of one date the one ``latest_evse_listing`` would keep
    counts; its ``place`` is kept so that later files can be merged in.
    """
    stamp = F.regexp_extract("source_file", "evse_data_([0-9]{8})", 1)
    records = (evse_master_records(pages)
               .withColumn("listed", F.try_to_timestamp(stamp, F.lit("yyyyMMdd")).cast("date"))
               .where(F.col("EvseID").isNotNull() & F.col("listed").isNotNull())
               .withColumn("power", first_facility_power(F.col("ChargingFacilities")))
               .withColumn("place", F.struct("source_file", "block_pos", "rec_pos")))
    return _last_listings(records)


def merge_evse_listings(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Listings of both sides; merging the same files again changes nothing."""
    return _last_listings(existing.unionByName(new))


def _last_listings(records: DataFrame) -> DataFrame:
    values = F.struct("OperatorID", "OperatorName", "ChargingStationId", "City", "PostalCode", "Street", "power", "place")
    return (records.groupBy("EvseID", "listed").agg(F.max_by(values, "place").alias("r"))
            .select("EvseID", "listed", "r.*"))


def station_positions(features: DataFrame) -> DataFrame:
    """GeoJSON features -> one position per charging station.

    Element 0 of the coordinates is the longitude, element 1 the latitude;
    features without two coordinates give none.  Of several positions of one
    id the smallest (longitude, latitude) is kept.
    """
    lon = F.get(F.col("geometry.coordinates"), 0)
    lat = F.get(F.col("geometry.coordinates"), 1)
    return (features.select(F.col("id"), lon.alias("lon"), lat.alias("lat"))
            .where(F.col("id").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
            .groupBy("id").agg(F.min(F.struct("lon", "lat")).alias("p"))
            .select(F.col("id").alias("charging_station_id"),
                    F.col("p.lon").alias("coordinate_east"),
                    F.col("p.lat").alias("coordinate_nord")))


def station_features_from_collections(collections: DataFrame) -> DataFrame:
    """GeoJSON FeatureCollection documents -> one row per feature."""
    return collections.select(F.explode("features").alias("f")).select("f.id", "f.geometry")
