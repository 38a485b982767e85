"""Jobs over landed raster files: the feature table and imagery statistics.

Every job first narrows the files by path, name, length and (where it
applies) band, so only files that matter are decoded. Decoding is one
``mapInArrow`` pass; everything after it works on a few rows per file.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake import session as SS
from stormlake.functions.text import basename
from stormlake.functions.tracks import utc_hour_start
from stormlake.operators import rasters as R
from stormlake.operators.joins import join_per_key
from stormlake.operators.sequence import time_bucket, with_previous
from stormlake.plans import objects
from stormlake.sources import lake, tables
from stormlake.sources.rasters import scan_raster_files

FEATURE_TABLE_NAME = "raster_features"
BRIGHTNESS_TEMPERATURE = "brightness_temperature"
REFLECTANCE = "reflectance"


def decode_results(files: DataFrame, decoder: str = "npz") -> DataFrame:
    """Outcome of every input file: statistics for readable ones, an error
    ('unreadable' or 'no_cmi') for the rest."""
    inp = R.input_files(files).select("path", "content")
    s = R.features(R.summarize(inp, decoder=decoder))
    return s.select(basename("path").alias("filename"), "mean_radiance", "max_radiance", "error")


def build_feature_table(files: DataFrame, output_path: str, decoder: str = "npz") -> DataFrame | None:
    """Reduce every input file to its CMI mean and max and store the table.

    With no input files at all the existing table is left as it is; with
    only unreadable files it is replaced by an empty one. Returns the stored
    table read back, or None when none exists."""
    spark = files.sparkSession
    R.require_decoder(decoder)
    inp = R.input_files(files)
    if inp.select("path").isEmpty():
        return lake.read_feature_table(spark, output_path)
    results = decode_results(files, decoder=decoder)
    lake.write_feature_table(results.where(F.col("error").isNull()), output_path)
    return lake.read_feature_table(spark, output_path)


def landed_netcdf_features(spark: SparkSession, raw_zone: str, output_path: str) -> DataFrame:
    """``decode_results`` of the classic NetCDF files landed in ``raw_zone``; readable ones are stored as the feature table."""
    SS.checkpoint_root(spark)
    results = decode_results(scan_raster_files(spark, raw_zone), decoder="classic").checkpoint()
    lake.write_feature_table(results.where(F.col("error").isNull()), output_path)
    return results


def error_summary(files: DataFrame, decoder: str = "npz") -> DataFrame:
    """File count and bytes per decode outcome: ok, all_missing, unreadable,
    no_cmi."""
    s = R.summarize(R.input_files(files).select("path", "length", "content"), decoder=decoder)
    outcome = F.coalesce(F.col("error"), F.when(F.col("valid_pixels") > 0, "ok").otherwise("all_missing"))
    return s.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes")
    )


def missing_fraction(files: DataFrame, decoder: str = "npz") -> DataFrame:
    s = R.summarize(R.input_files(files).select("path", "content"), decoder=decoder)
    ok = s.where(F.col("error").isNull())
    missing = F.col("total_pixels") - F.col("valid_pixels")
    return ok.select(
        basename("path").alias("filename"),
        "total_pixels",
        missing.alias("missing_pixels"),
        F.try_divide(missing.cast("double"), F.col("total_pixels").cast("double")).alias("missing_fraction"),
    )


def approx_quantiles(files: DataFrame, decoder: str = "npz") -> DataFrame:
    """5th, 50th and 95th percentile pixel of every readable file, computed
    exactly per file inside the decoding task (a file is never split)."""
    s = R.summarize(R.input_files(files).select("path", "content"), decoder=decoder, quantiles=(0.05, 0.5, 0.95))
    ok = s.where(F.col("error").isNull())
    return ok.select(
        basename("path").alias("filename"),
        "valid_pixels",
        F.col("quantiles")[0].alias("p05"),
        F.col("quantiles")[1].alias("p50"),
        F.col("quantiles")[2].alias("p95"),
    )


def _with_band(files: DataFrame, bands: DataFrame) -> DataFrame:
    """Attach band_catalog columns by the band in the file name. The catalog
    is a fixed lookup of the instrument's bands, so it is broadcast."""
    b = bands.select(F.col("band").alias("_band"), "quantity")
    return files.withColumn("band", R.band(basename("path"))).join(
        F.broadcast(b), F.col("band") == F.col("_band"), "left"
    ).drop("_band")


def threshold_fraction(files: DataFrame, bands: DataFrame, threshold: float = 220.0, decoder: str = "npz") -> DataFrame:
    """Share of valid pixels colder than ``threshold`` in each infrared
    (brightness temperature) scene; other bands are filtered out before
    decoding."""
    inp = _with_band(R.input_files(files).select("path", "content"), bands)
    ir = inp.where(F.col("quantity") == BRIGHTNESS_TEMPERATURE).select("path", "band", "content")
    s = R.summarize(ir, decoder=decoder, threshold=threshold).where(F.col("error").isNull())
    return s.select(
        basename("path").alias("filename"),
        F.col("band").cast("int").alias("band"),
        "valid_pixels",
        "cold_pixels",
        F.try_divide(F.col("cold_pixels").cast("double"), F.col("valid_pixels").cast("double")).alias("cold_fraction"),
    )


def tile_stats(files: DataFrame, grid: int = 4, decoder: str = "npz") -> DataFrame:
    t = R.tiles(R.input_files(files).select("path", "content"), grid=grid, decoder=decoder)
    return t.select(
        basename("path").alias("filename"), "tile_row", "tile_col", "valid_pixels", "mean_value", "max_value"
    )


def pixel_histogram(files: DataFrame, bands: DataFrame, decoder: str = "npz") -> DataFrame:
    """Valid pixel counts per band and value bin (width 0.05 for reflectance
    bands, 5.0 otherwise) over all readable imagery."""
    inp = _with_band(R.input_files(files).select("path", "content"), bands).where(F.col("band").isNotNull())
    widths = inp.select(
        "path",
        "band",
        F.when(F.col("quantity") == REFLECTANCE, F.lit(0.05)).otherwise(F.lit(5.0)).alias("bin_width"),
        "content",
    )
    h = R.histogram(widths, decoder=decoder)
    return h.groupBy("band", "bin_lower").agg(
        F.sum("pixel_count").alias("pixel_count"), F.count(F.lit(1)).alias("file_count")
    )


def _summary_with_scan(files: DataFrame, decoder: str) -> DataFrame:
    s = R.summarize(R.input_files(files).select("path", "content"), decoder=decoder)
    name = basename("path")
    return s.where(F.col("error").isNull()).select(
        "*", R.band(name).alias("band"), R.scan_time(name).alias("scan_time")
    )


def band_hour_stats(files: DataFrame, decoder: str = "npz") -> DataFrame:
    """Pooled pixel statistics per band and scan hour over readable files."""
    s = _summary_with_scan(files, decoder).where(F.col("band").isNotNull() & F.col("scan_time").isNotNull())
    g = s.groupBy("band", utc_hour_start("scan_time").alias("scan_hour")).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("valid_pixels").alias("valid_pixels"),
        F.sum(F.col("total_pixels") - F.col("valid_pixels")).alias("missing_pixels"),
        F.sum("sum_value").alias("_sum"),
        F.max("max_value").alias("max_value"),
    )
    return g.select(
        "band",
        "scan_hour",
        "file_count",
        "valid_pixels",
        "missing_pixels",
        F.try_divide(F.col("_sum"), F.col("valid_pixels").cast("double")).alias("mean_value"),
        "max_value",
    )


def quantity_summary(files: DataFrame, bands: DataFrame, decoder: str = "npz") -> DataFrame:
    """Pooled pixel statistics per physical quantity over readable files."""
    inp = _with_band(R.input_files(files).select("path", "content"), bands).where(F.col("quantity").isNotNull())
    s = R.summarize(inp.select("path", "quantity", "content"), decoder=decoder).where(F.col("error").isNull())
    g = s.groupBy("quantity").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("valid_pixels").alias("valid_pixels"),
        F.sum("sum_value").alias("_sum"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return g.select(
        "quantity",
        "file_count",
        "valid_pixels",
        F.try_divide(F.col("_sum"), F.col("valid_pixels").cast("double")).alias("mean_value"),
        "min_value",
        "max_value",
    )


def band_anomaly(features: DataFrame) -> DataFrame:
    """Standard score of each scene's mean within its band. Band statistics
    are one aggregate row per band (a two-digit number, so at most 100
    rows), broadcast back to the scenes. The means are checkpointed, so
    imagery behind ``features`` is decoded once."""
    SS.checkpoint_root(features.sparkSession)
    f = features.where(F.col("mean_radiance").isNotNull()).select(
        "filename", R.band("filename").alias("band"), "mean_radiance"
    ).where(F.col("band").isNotNull()).checkpoint()
    stats = f.groupBy("band").agg(
        F.avg(F.col("mean_radiance").cast("double")).alias("band_mean"),
        F.stddev_samp(F.col("mean_radiance").cast("double")).alias("band_std"),
    )
    j = f.join(F.broadcast(stats), "band")
    z = F.when(F.col("band_std").isNotNull() & (F.col("band_std") != 0),
               (F.col("mean_radiance").cast("double") - F.col("band_mean")) / F.col("band_std"))
    return j.select("filename", "band", "mean_radiance", "band_mean", "band_std", z.alias("z_score"))


def cadence_gaps(files: DataFrame, limit_minutes: float = 60.0, decoder: str = "npz") -> DataFrame:
    """Stretches longer than ``limit_minutes`` between consecutive readable
    scans of a band (skew-safe: the ordering runs in daily segments)."""
    s = _summary_with_scan(files, decoder).where(F.col("band").isNotNull() & F.col("scan_time").isNotNull())
    times = s.select("band", "scan_time").distinct()
    p = with_previous(times, keys=["band"], order="scan_time", values=[], segment=time_bucket("scan_time", 86_400))
    gap = (F.unix_micros("scan_time") - F.unix_micros("prev_scan_time")) / F.lit(6e7)
    return p.where(F.col("prev_scan_time").isNotNull()).select(
        "band",
        F.col("prev_scan_time").alias("gap_start"),
        F.col("scan_time").alias("gap_end"),
        gap.alias("gap_minutes"),
    ).where(F.col("gap_minutes") > limit_minutes)


def _digest() -> F.Column:
    return F.sha2(F.col("content"), 256)


def duplicate_content(files: DataFrame) -> DataFrame:
    """Non-empty files whose bytes equal another file's (compared by length
    and SHA-256). Groups are aggregates joined back by digest, so a large
    group of copies is never gathered into one task. The digests are
    checkpointed, so file bytes are read and hashed once."""
    SS.checkpoint_root(files.sparkSession)
    d = files.where(F.col("length") > 0).select("path", F.col("length"), _digest().alias("digest")).checkpoint()
    groups = d.groupBy("length", "digest").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("path").alias("group_first")
    ).where(F.col("group_size") >= 2)
    return join_per_key(d, groups, ["length", "digest"]).select("path", "group_first", "group_size")


def basename_collisions(files: DataFrame) -> DataFrame:
    d = files.select(basename("path").alias("basename"), "path", _digest().alias("digest"))
    return (
        d.groupBy("basename")
        .agg(F.count_distinct("path").alias("path_count"), F.count_distinct("digest").alias("distinct_contents"))
        .where(F.col("path_count") >= 2)
    )


# ---- entry points over a raw-zone folder -------------------------------------------


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.raster_files(spark, data_dir)


def raster_features_at(spark, data_dir):
    out = posixpath.join(SS.run_folder(spark, "lake"), FEATURE_TABLE_NAME)
    return build_feature_table(_files(spark, data_dir), out)


def netcdf_features_at(spark, data_dir):
    """Land the downloaded files of a folder's table ``object_downloads`` and reduce the NetCDF files among them."""
    raw_zone = SS.run_folder(spark, "landing")
    objects.land_downloads(
        tables.read_table(spark, data_dir, "object_downloads"), objects.latest_listing(tables.object_listing(spark, data_dir)), raw_zone
    )
    return landed_netcdf_features(spark, raw_zone, posixpath.join(SS.run_folder(spark, "lake"), FEATURE_TABLE_NAME))


def raster_decode_results_at(spark, data_dir):
    return decode_results(_files(spark, data_dir))


def raster_error_summary_at(spark, data_dir):
    return error_summary(_files(spark, data_dir))


def raster_missing_fraction_at(spark, data_dir):
    return missing_fraction(_files(spark, data_dir))


def raster_approx_quantiles_at(spark, data_dir):
    return approx_quantiles(_files(spark, data_dir))


def raster_threshold_fraction_at(spark, data_dir):
    return threshold_fraction(_files(spark, data_dir), tables.band_catalog(spark, data_dir))


def raster_tile_stats_at(spark, data_dir):
    return tile_stats(_files(spark, data_dir))


def raster_pixel_histogram_at(spark, data_dir):
    return pixel_histogram(_files(spark, data_dir), tables.band_catalog(spark, data_dir))


def raster_band_hour_stats_at(spark, data_dir):
    return band_hour_stats(_files(spark, data_dir))


def raster_quantity_summary_at(spark, data_dir):
    return quantity_summary(_files(spark, data_dir), tables.band_catalog(spark, data_dir))


def raster_band_anomaly_at(spark, data_dir):
    feats = decode_results(_files(spark, data_dir)).where(F.col("error").isNull())
    return band_anomaly(feats)


def raster_cadence_gaps_at(spark, data_dir):
    return cadence_gaps(_files(spark, data_dir))


def raster_duplicate_content_at(spark, data_dir):
    return duplicate_content(_files(spark, data_dir))


def raster_basename_collisions_at(spark, data_dir):
    return basename_collisions(_files(spark, data_dir))
