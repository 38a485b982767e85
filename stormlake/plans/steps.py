"""Each step of the track and raster jobs as a query of its own over the raw
zone, so a step's effect can be inspected on real input in isolation.

Every function takes (spark, data_dir) and reads the raw-zone tables there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake import schemas as S
from stormlake.functions.text import basename, field_at, lenient_int, split_fields, strip_spaces
from stormlake.functions.tracks import wind_category
from stormlake.operators import rasters as R
from stormlake.operators import tracks as T
from stormlake.plans.rasters import decode_results
from stormlake.sources import tables

PREVIEW_ROWS = 20


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.track_lines(spark, data_dir, "source_file", "line_no", "value")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.parse_fields(T.record_lines(_lines(spark, data_dir)), keep=["source_file", "line_no"])


def track_record_filter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines starting with eight ASCII digits; headers and junk are dropped."""
    return T.record_lines(_lines(spark, data_dir))


def required_fields_filter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lines whose date, latitude, longitude and wind are all present."""
    return _parsed(spark, data_dir).na.drop(subset=["date", "latitude", "longitude", "max_wind_knots"])


def wind_sentinel_filter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lines whose wind is above the -99 missing-data sentinel."""
    return _parsed(spark, data_dir).where(F.col("max_wind_knots") > S.WIND_SENTINEL)


def blank_status_filter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lines with a non-empty status."""
    return _parsed(spark, data_dir).where(F.col("status") != "")


def wind_category_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable wind of a record line with its Saffir-Simpson label."""
    p = _parsed(spark, data_dir).where(F.col("max_wind_knots").isNotNull())
    return p.select("source_file", "line_no", "max_wind_knots", wind_category("max_wind_knots").alias("category"))


def split_fields_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line split on every comma (no quoting), with its piece count."""
    f = split_fields("value")
    return _lines(spark, data_dir).select("source_file", "line_no", f.alias("fields"), F.size(f).alias("field_count"))


def field_at_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields 0 to 7 of each line, stripped; NULL past the end of the line."""
    f = split_fields("value")
    return _lines(spark, data_dir).select(
        "source_file", "line_no", *[field_at(f, i).alias(f"field_{i}") for i in range(8)]
    )


def trim_field_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw and space-stripped status field of each line (tabs and CR kept)."""
    raw = F.get(split_fields("value"), S.FIELD_STATUS)
    return _lines(spark, data_dir).select("source_file", "line_no", raw.alias("raw"), strip_spaces(raw).alias("stripped"))


def lenient_int_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wind and pressure text of each line and its lenient integer."""
    f = split_fields("value")
    return _lines(spark, data_dir).select(
        "source_file",
        "line_no",
        F.get(f, S.FIELD_WIND).alias("wind_text"),
        lenient_int(F.get(f, S.FIELD_WIND)).alias("wind"),
        F.get(f, S.FIELD_PRESSURE).alias("pressure_text"),
        lenient_int(F.get(f, S.FIELD_PRESSURE)).alias("pressure"),
    )


def status_record_count_at(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = T.track_observations(tables.track_lines(spark, data_dir, "value"))
    return obs.groupBy("status").agg(F.count(F.lit(1)).alias("record_count"))


def status_max_wind_at(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = T.track_observations(tables.track_lines(spark, data_dir, "value"))
    return obs.groupBy("status").agg(F.max("max_wind_knots").alias("max_wind"))


def file_basename_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raster path with its last segment, spaces kept."""
    return tables.raster_files(spark, data_dir, "path").select("path", basename("path").alias("filename"))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    files = tables.raster_files(spark, data_dir)
    return R.summarize(R.input_files(files).select("path", "content")).where(F.col("error").isNull())


def raster_mean_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over every dimension of each readable raster."""
    s = _summary(spark, data_dir)
    return s.select(
        basename("path").alias("filename"),
        F.try_divide(F.col("sum_value"), F.col("valid_pixels")).alias("mean_value"),
        "valid_pixels",
    )


def raster_max_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum over every dimension of each readable raster, NaN skipped."""
    return _summary(spark, data_dir).select(basename("path").alias("filename"), "max_value")


def valid_raster_filter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode results of readable files only, without the error column."""
    return decode_results(tables.raster_files(spark, data_dir)).where(F.col("error").isNull()).drop("error")


def raster_error_capture_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input files that could not be decoded, with the reason."""
    return decode_results(tables.raster_files(spark, data_dir)).where(F.col("error").isNotNull()).select(
        "filename", "error"
    )


def result_preview_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rows of the feature table in filename order (a top-k)."""
    feats = decode_results(tables.raster_files(spark, data_dir)).where(F.col("error").isNull()).drop("error")
    return feats.orderBy("filename").limit(PREVIEW_ROWS)
