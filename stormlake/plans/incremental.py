"""Incremental loads that survive stops and reruns.

Both loads keep their progress in the data they write: a run decides what is
new by an anti-join against what is already stored, so a run stopped after
its write but before anything else simply finds nothing left to do, and a
run stopped before its write commits nothing (Spark's file commit protocol).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stormlake import schemas as S
from stormlake import session as SS
from stormlake.functions.text import basename
from stormlake.operators import rasters as R
from stormlake.operators import tracks as T
from stormlake.sources import tables

PROGRESS_SCHEMA = "run_at timestamp, landed_until_micros bigint"


def _read_or_none(spark: SparkSession, schema, path: str) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def load_new_track_lines(lines: DataFrame, root: str, landed_until_micros: int | None = None) -> int | None:
    """Append to the keyed track table under ``root`` every observation
    whose line landed since the previous run (and, if given, no later than
    ``landed_until_micros``). A line is identified by (source_file,
    line_no); one already stored is never added again. Progress (the
    greatest landing time loaded) is recorded after the table write.
    Returns that landing time in microseconds, or None if nothing landed."""
    spark = lines.sparkSession
    table = posixpath.join(root, "tracks")
    progress = _read_or_none(spark, PROGRESS_SCHEMA, posixpath.join(root, "_progress"))
    since = progress.agg(F.max("landed_until_micros")).collect()[0][0] if progress is not None else None
    landed = F.unix_micros("landed_at")
    batch = lines
    if since is not None:
        # Lines can still arrive with the last landing time; those stored already are left out below.
        batch = batch.where(landed >= F.lit(since))
    if landed_until_micros is not None:
        batch = batch.where(landed <= F.lit(int(landed_until_micros)))
    upto = batch.agg(F.max(landed)).collect()[0][0]
    if upto is None:
        return None
    # One value per line identity, chosen deterministically.
    one = batch.groupBy("source_file", "line_no").agg(F.min("value").alias("value"))
    stored = _read_or_none(spark, S.KEYED_TRACK_TABLE, table)
    if stored is not None:
        one = one.join(stored.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    (
        T.track_observations(one, keep=["source_file", "line_no"])
        .select(*S.KEYED_TRACK_TABLE.fieldNames())
        .hint("rebalance", *S.TRACK_PARTITIONS)
        .write.mode("append")
        .option("compression", "snappy")
        .partitionBy(*S.TRACK_PARTITIONS)
        .parquet(table)
    )
    spark.createDataFrame([(None, upto)], PROGRESS_SCHEMA).withColumn(
        "run_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(posixpath.join(root, "_progress"))
    return upto


def read_keyed_tracks(spark: SparkSession, root: str) -> DataFrame:
    t = _read_or_none(spark, S.KEYED_TRACK_TABLE, posixpath.join(root, "tracks"))
    return t if t is not None else spark.createDataFrame([], S.KEYED_TRACK_TABLE)


def sample_observations(observations: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each observation with probability ``fraction``, decided by a hash
    of seed and (source_file, line_no) only: the same rows on any layout."""
    h = F.xxhash64(F.lit(seed), F.col("source_file"), F.col("line_no"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return observations.where(u < F.lit(fraction))


FEATURE_LOG_SCHEMA = (
    "path string, modification_time timestamp, filename string, "
    "mean_radiance float, max_radiance float, error string"
)


def update_raster_features(files: DataFrame, root: str, decoder: str = "npz") -> DataFrame:
    """Decode only input files that are new or modified since the last run
    and return the current feature table (one row per filename).

    Every decoded file, readable or not, is appended to a log keyed by
    (path, modification_time); unreadable files are therefore not retried
    until modified. The current table is the newest log entry per filename,
    kept when it is readable."""
    spark = files.sparkSession
    R.require_decoder(decoder)
    log_path = posixpath.join(root, "decode_log")
    log = _read_or_none(spark, FEATURE_LOG_SCHEMA, log_path)
    inp = R.input_files(files).select("path", "modification_time", "content")
    if log is not None:
        inp = inp.join(log.select("path", "modification_time"), ["path", "modification_time"], "left_anti")
    decoded = R.features(R.summarize(inp, decoder=decoder)).select(
        "path", "modification_time", basename("path").alias("filename"), "mean_radiance", "max_radiance", "error"
    )
    decoded.write.mode("append").option("compression", "snappy").parquet(log_path)
    return current_raster_features(spark, root)


def current_raster_features(spark: SparkSession, root: str) -> DataFrame:
    log = _read_or_none(spark, FEATURE_LOG_SCHEMA, posixpath.join(root, "decode_log"))
    if log is None:
        return spark.createDataFrame([], S.FEATURE_TABLE)
    latest = log.groupBy("filename").agg(
        F.max(F.struct("modification_time", "path", "error", "mean_radiance", "max_radiance")).alias("_r")
    )
    return latest.where(F.col("_r.error").isNull()).select(
        "filename", F.col("_r.mean_radiance").alias("mean_radiance"), F.col("_r.max_radiance").alias("max_radiance")
    )


# ---- entry points over a raw-zone folder -------------------------------------------


def incremental_track_load_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines in landing order over several runs (cut at the
    landing-time terciles), then once more to show a rerun adds nothing."""
    root = SS.run_folder(spark, "incremental-tracks")
    lines = tables.track_lines(spark, data_dir, "source_file", "line_no", "landed_at", "value")
    cuts = lines.select(F.unix_micros("landed_at").alias("t")).approxQuantile("t", [1 / 3, 2 / 3], 0.01)
    for c in cuts:
        load_new_track_lines(lines, root, landed_until_micros=int(c))
    load_new_track_lines(lines, root)
    load_new_track_lines(lines, root)
    return read_keyed_tracks(spark, root)


def track_observation_sample_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.track_lines(spark, data_dir, "source_file", "line_no", "value")
    one = lines.groupBy("source_file", "line_no").agg(F.min("value").alias("value"))
    obs = T.track_observations(one, keep=["source_file", "line_no"])
    return sample_observations(obs).select(*S.KEYED_TRACK_TABLE.fieldNames())


def raster_incremental_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs: files that landed by the median landing time, then all."""
    root = SS.run_folder(spark, "incremental-rasters")
    files = tables.raster_files(spark, data_dir)
    mid = files.select(F.unix_micros("modification_time").alias("t")).approxQuantile("t", [0.5], 0.01)
    if mid:
        update_raster_features(files.where(F.unix_micros("modification_time") <= F.lit(int(mid[0]))), root)
    update_raster_features(files, root)
    return update_raster_features(files, root)
