"""Queries joining satellite scenes with storm tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake import session as SS
from stormlake.functions.tracks import hours_between
from stormlake.operators import rasters as R
from stormlake.operators import storms as ST
from stormlake.operators.timejoin import window_join
from stormlake.plans import rasters as PR
from stormlake.plans.storms import storm_summary
from stormlake.sources import tables


def scenes(features: DataFrame) -> DataFrame:
    """Readable scenes with band and scan time parsed from the file name."""
    return features.select(
        "filename",
        R.band("filename").alias("band"),
        R.scan_time("filename").alias("scan_time"),
        "mean_radiance",
        "max_radiance",
    ).where(F.col("scan_time").isNotNull())


def scene_storm_match(scene_rows: DataFrame, fixes: DataFrame, max_hours: int = 6) -> DataFrame:
    """For every scene and storm, the storm's latest fix at or before the
    scan and at most ``max_hours`` earlier (an as-of join)."""
    s = scene_rows.select("filename", "scan_time")
    f = fixes.select("storm_id", "obs_time", "lat_deg", "lon_deg", "max_wind_knots")
    pairs = window_join(s, "scan_time", f, "obs_time", before_seconds=max_hours * 3600, after_seconds=0)
    best = pairs.groupBy("filename", "storm_id", "scan_time").agg(
        F.max(F.struct("obs_time", "lat_deg", "lon_deg", "max_wind_knots")).alias("_f")
    )
    return best.select(
        "filename",
        "storm_id",
        "scan_time",
        F.col("_f.obs_time").alias("fix_time"),
        (hours_between("scan_time", "_f.obs_time") * 60.0).alias("lag_minutes"),
        F.col("_f.lat_deg").alias("lat_deg"),
        F.col("_f.lon_deg").alias("lon_deg"),
        F.col("_f.max_wind_knots").alias("max_wind_knots"),
    )


def storm_scene_features(
    scene_rows: DataFrame, fixes: DataFrame, bands: DataFrame, minutes: int = 30
) -> DataFrame:
    """Per fix, statistics of infrared scenes scanned within ``minutes``.

    Scenes of one scan time are summed up first, so a busy hour meets its
    fixes as a few rows."""
    ir = (
        bands.where(F.col("quantity") == PR.BRIGHTNESS_TEMPERATURE).select(F.col("band").alias("_b"))
    )
    s = scene_rows.where(F.col("mean_radiance").isNotNull()).join(
        F.broadcast(ir), F.col("band") == F.col("_b"), "left_semi"
    ).groupBy("scan_time").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("mean_radiance").cast("double")).alias("_sum"),
        F.min("max_radiance").alias("_coldest"),
    )
    f = fixes.select("storm_id", "obs_time", "max_wind_knots")
    pairs = window_join(f, "obs_time", s, "scan_time", before_seconds=minutes * 60, after_seconds=minutes * 60)
    return pairs.groupBy("storm_id", "obs_time", "max_wind_knots").agg(
        F.sum("_n").alias("scene_count"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_of_means"),
        F.min("_coldest").alias("coldest_max"),
    )


def _day(c):
    return F.floor(F.unix_seconds(c) / F.lit(86400))


def storm_imagery_coverage(summary: DataFrame, scene_rows: DataFrame) -> DataFrame:
    """Scenes scanned during each storm's lifetime (both ends inclusive).

    Storm lifetimes are cut to the span of the imagery, then repeated per
    day they cover and joined to scenes on the day. The scenes are
    checkpointed, so imagery behind them is decoded once."""
    SS.checkpoint_root(scene_rows.sparkSession)
    s = scene_rows.select("filename", "band", "scan_time").checkpoint()
    span = s.agg(F.min(F.unix_micros("scan_time")).alias("lo"), F.max(F.unix_micros("scan_time")).alias("hi")).collect()[0]
    if span.lo is None:
        return summary.sparkSession.createDataFrame(
            [], "storm_id string, scene_count bigint, band_count bigint, first_scene timestamp, last_scene timestamp"
        )
    lo, hi = F.timestamp_micros(F.lit(span.lo)), F.timestamp_micros(F.lit(span.hi))
    live = summary.select("storm_id", "first_time", "last_time").where(
        (F.col("last_time") >= lo) & (F.col("first_time") <= hi)
    )
    days = live.withColumn(
        "_day", F.explode(F.sequence(_day(F.greatest("first_time", lo)), _day(F.least("last_time", hi))))
    )
    pairs = days.join(s.withColumn("_day", _day(F.col("scan_time"))), "_day").where(
        (F.col("scan_time") >= F.col("first_time")) & (F.col("scan_time") <= F.col("last_time"))
    )
    return pairs.groupBy("storm_id").agg(
        F.count(F.lit(1)).alias("scene_count"),
        F.count_distinct("band").alias("band_count"),
        F.min("scan_time").alias("first_scene"),
        F.max("scan_time").alias("last_scene"),
    )


# ---- entry points over a raw-zone folder -------------------------------------------


def _scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = PR.decode_results(tables.raster_files(spark, data_dir)).where(F.col("error").isNull())
    return scenes(feats)


def _fixes(spark, data_dir):
    return ST.storm_observations(tables.settled_track_lines(spark, data_dir))


def scene_storm_match_at(spark, data_dir):
    return scene_storm_match(_scenes(spark, data_dir), _fixes(spark, data_dir))


def storm_scene_features_at(spark, data_dir):
    return storm_scene_features(_scenes(spark, data_dir), _fixes(spark, data_dir), tables.band_catalog(spark, data_dir))


def storm_imagery_coverage_at(spark, data_dir):
    return storm_imagery_coverage(storm_summary(_fixes(spark, data_dir)), _scenes(spark, data_dir))
