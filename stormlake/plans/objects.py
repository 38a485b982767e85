"""Bucket listings and landing imagery objects in the raw zone."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions.text import basename
from stormlake.operators.rasters import IMAGERY_FOLDER
from stormlake.session import run_folder
from stormlake.sources import lake, tables
from stormlake.sources.landing import land_files

DEFAULT_PREFIX = "CMIP-FD/2023/240/12/"
DEFAULT_CAP = 10
LANDED_COLUMNS = "path string, modification_time timestamp, length bigint"
KEY_PATTERN = r"^([^/]+)/([0-9]{4})/([0-9]{3})/([0-9]{2})/([^/]+)$"


def latest_listing(listing: DataFrame) -> DataFrame:
    """Newest listed state of every key (greatest listed_at, then
    last_modified, then etag) and how often the key was listed."""
    g = listing.groupBy("object_key").agg(
        F.max(F.struct("listed_at", "last_modified", "etag", "size_bytes")).alias("_r"),
        F.count(F.lit(1)).alias("times_listed"),
    )
    return g.select(
        "object_key",
        F.col("_r.size_bytes").alias("size_bytes"),
        F.col("_r.last_modified").alias("last_modified"),
        F.col("_r.etag").alias("etag"),
        F.col("_r.listed_at").alias("listed_at"),
        "times_listed",
    )


def _objects(latest: DataFrame) -> DataFrame:
    return latest.where(~F.col("object_key").endswith("/"))


def inventory(latest: DataFrame) -> DataFrame:
    """Object count and bytes per product and scan hour."""
    k = F.col("object_key")
    parts = [F.regexp_extract(k, KEY_PATTERN, i) for i in range(1, 5)]
    o = _objects(latest).where(k.rlike(KEY_PATTERN))
    return o.groupBy(
        parts[0].alias("product"),
        parts[1].cast("int").alias("year"),
        parts[2].cast("int").alias("day_of_year"),
        parts[3].cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("object_count"), F.sum("size_bytes").alias("total_bytes"))


def _landed(files: DataFrame, folder: str = IMAGERY_FOLDER) -> DataFrame:
    prefix = folder.rstrip("/") + "/"
    return files.where(
        F.col("path").startswith(prefix)
        & ~F.substring(F.col("path"), len(prefix) + 1, 1 << 30).contains("/")
    )


def landing_gap(latest: DataFrame, files: DataFrame, product_prefix: str = "CMIP-FD/") -> DataFrame:
    """Bucket objects under ``product_prefix`` with no landed file of the
    same base name directly in the imagery folder."""
    keys = _objects(latest).where(F.col("object_key").startswith(product_prefix))
    landed = _landed(files).select(basename("path").alias("_name")).distinct()
    return keys.join(landed, basename("object_key") == F.col("_name"), "left_anti").select(
        "object_key", "size_bytes", "last_modified"
    )


def landed_size_check(latest: DataFrame, files: DataFrame) -> DataFrame:
    """Landed imagery files paired with the listed object of the same base
    name, and whether their sizes agree."""
    landed = _landed(files).select(basename("path").alias("filename"), F.col("length").alias("landed_bytes"))
    keys = latest.where(F.col("object_key").contains("/")).select(
        basename("object_key").alias("filename"), F.col("size_bytes").alias("listed_bytes")
    )
    return landed.join(keys, "filename").select(
        "filename", "landed_bytes", "listed_bytes", (F.col("landed_bytes") == F.col("listed_bytes")).alias("size_matches")
    )


def select_objects(latest: DataFrame, prefix: str = DEFAULT_PREFIX, cap: int = DEFAULT_CAP) -> DataFrame:
    """The ``cap`` smallest keys (binary order) under ``prefix``, folder
    markers excluded, from the whole listing; a top-k, not a sort."""
    cand = _objects(latest).where(F.col("object_key").startswith(prefix))
    top = cand.orderBy("object_key").limit(max(int(cap), 0))
    return top.select("object_key", basename("object_key").alias("filename"), "size_bytes")


def land_objects(
    spark: SparkSession, selected: DataFrame, bucket_root: str, raw_zone: str, folder: str = IMAGERY_FOLDER
) -> DataFrame:
    """Copy the selected objects' bytes unchanged into the raw-zone table at
    ``raw_zone`` (rows shaped like a binary-file scan, path
    ``<folder>/<base name>``). Executors read and write the bytes; only the
    selected keys, at most the selection cap, reach the driver.

    A path is landed once: objects that are there already stay as they are,
    and of selected keys with equal base names the last is taken. Returns the
    rows of the selected objects, read back without content."""
    prefix = folder.rstrip("/") + "/"
    keys = {prefix + r.object_key.rsplit("/", 1)[-1]: r.object_key for r in selected.select("object_key").collect()}
    if not keys:
        return spark.createDataFrame([], LANDED_COLUMNS)
    stored = lake.read_if_stored(spark, raw_zone, LANDED_COLUMNS)
    there = set() if stored is None else {r.path for r in stored.where(F.col("path").isin(list(keys))).select("path").collect()}
    root = bucket_root.rstrip("/")
    new = [f"{root}/{key}" for path, key in keys.items() if path not in there]
    if new:
        spark.read.format("binaryFile").load(new).select(
            F.concat(F.lit(prefix), basename("path")).alias("path"),
            F.col("modificationTime").alias("modification_time"),
            "length",
            "content",
        ).write.mode("append").parquet(raw_zone)
    return spark.read.schema(LANDED_COLUMNS).parquet(raw_zone).where(F.col("path").isin(list(keys)))


def download_outcomes(downloads: DataFrame, latest: DataFrame) -> DataFrame:
    """What the attempts to download each object came to, without their bytes.

    An attempt is whole if it has as many bytes as the newest listing says.
    Columns: object_key, filename, attempts, outcome ('landed', 'overwritten'
    when another key holds the name, 'incomplete'), and fetched_at and
    size_bytes of the newest whole attempt."""
    tried = downloads.select("object_key", "fetched_at", F.octet_length("content").alias("_bytes"))
    whole = F.when(F.col("_bytes") == F.col("size_bytes"), F.col("fetched_at"))
    per_key = (
        _objects(tried).join(latest.select("object_key", "size_bytes"), "object_key", "left")
        .groupBy("object_key")
        .agg(F.count(F.lit(1)).alias("attempts"), F.max(whole).alias("fetched_at"), F.max("size_bytes").alias("size_bytes"))
        .withColumn("filename", basename("object_key"))
    )
    holders = per_key.where("fetched_at IS NOT NULL").groupBy("filename").agg(F.max("object_key").alias("_holder"))
    outcome = (
        F.when(F.col("fetched_at").isNull(), "incomplete")
        .when(F.col("object_key") == F.col("_holder"), "landed")
        .otherwise("overwritten")
    )
    return per_key.join(holders, "filename", "left").select(
        "object_key", "filename", "attempts", outcome.alias("outcome"), "fetched_at", "size_bytes"
    )


def land_downloads(downloads: DataFrame, latest: DataFrame, raw_zone: str, folder: str = IMAGERY_FOLDER) -> DataFrame:
    """Write the newest whole bytes of every downloaded object to
    ``raw_zone``/``folder`` under its base name, and report each object.

    Broken downloads never get there. The work is keyed by object, so
    running it again, or a task twice, leaves the same files."""
    spark = downloads.sparkSession
    report = run_folder(spark, "landed")
    outcomes = download_outcomes(downloads, latest)
    chosen = outcomes.where("outcome = 'landed'").select("object_key", "filename", "fetched_at", F.col("size_bytes").alias("_size"))
    files = (
        downloads.withColumn("_size", F.octet_length("content").cast("long"))
        .join(chosen.withColumn("_size", F.col("_size").cast("long")), ["object_key", "fetched_at", "_size"])
        .dropDuplicates(["object_key"])
    )
    # The rows of the landing are written once; reading them doesn't land anything again.
    land_files(files, posixpath.join(raw_zone, folder)).write.parquet(report)
    landed = spark.read.schema("filename string, landed_bytes long, sha256 string").parquet(report)
    is_landed = F.col("outcome") == "landed"
    return outcomes.join(landed, "filename", "left").select(
        "object_key",
        "filename",
        "attempts",
        "outcome",
        F.when(is_landed, F.col("landed_bytes")).alias("landed_bytes"),
        F.when(is_landed, F.col("sha256")).alias("sha256"),
    )


# ---- entry points over a raw-zone folder -------------------------------------------


def _latest(spark, data_dir):
    return latest_listing(tables.object_listing(spark, data_dir))


def object_latest_listing_at(spark, data_dir):
    return _latest(spark, data_dir)


def object_inventory_at(spark, data_dir):
    return inventory(_latest(spark, data_dir))


def object_landing_gap_at(spark, data_dir):
    return landing_gap(_latest(spark, data_dir), tables.raster_files(spark, data_dir, "path"))


def landed_size_check_at(spark, data_dir):
    return landed_size_check(_latest(spark, data_dir), tables.raster_files(spark, data_dir, "path", "length"))


def imagery_landing_at(spark, data_dir):
    """The selection; those of its objects that were downloaded whole are landed in a folder of this run."""
    latest = _latest(spark, data_dir)
    selected = select_objects(latest).checkpoint()  # at most the selection cap
    downloads = tables.read_table(spark, data_dir, "object_downloads").join(F.broadcast(selected.select("object_key")), "object_key", "left_semi")
    land_downloads(downloads, latest, run_folder(spark, "landing"))
    return selected


def imagery_landing_bytes_at(spark, data_dir):
    downloads = tables.read_table(spark, data_dir, "object_downloads")
    return land_downloads(downloads, _latest(spark, data_dir), run_folder(spark, "landing"))
