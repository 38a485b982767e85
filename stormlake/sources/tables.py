"""Readers for the raw-zone tables of the lake.

Tables are Parquet with their schema in the footer; readers select only the
columns a job needs so the scan prunes the rest (notably raster ``content``).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from stormlake.session import table_path
from stormlake.sources.tracks import settle_lines


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for a stream reader, be the table one file or a folder
    of files. Spark streams a single file only when a pattern names it."""
    return posixpath.join(data_dir.rstrip("/"), f"{{{name}.parquet}}")


def track_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Best-track lines: source_file, line_no, landed_at, value."""
    return read_table(spark, data_dir, "track_lines", *columns)


def settled_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``track_lines`` with one value for each line: source_file, line_no, value."""
    return settle_lines(track_lines(spark, data_dir, "source_file", "line_no", "landed_at", "value"))


def raster_files(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Landed imagery files: path, modification_time, length, content."""
    return read_table(spark, data_dir, "raster_files", *columns)


def object_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_listing")


def status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_codes")


def band_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "band_catalog")


def storm_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infrared scenes cut out around storms: scene_id, storm_id, scan_time, pixels."""
    return read_table(spark, data_dir, "storm_scenes")
