"""Whole-lake jobs: rebuild both processed tables and answer SQL over them."""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from stormlake import schemas as S
from stormlake import session as SS
from stormlake.operators import tracks as T
from stormlake.plans import rasters as PR
from stormlake.plans import tracks as PT
from stormlake.sources import lake, tables

QUARANTINE_NAME = "track_rejects"

# Default statement over the stored tables: observations and peak wind per
# wind category of the track table, then scene count and warmest scene
# maximum of the feature table.
LAKE_OVERVIEW_SQL = """
SELECT 'tracks' AS table_name, category AS item, COUNT(*) AS row_count,
       CAST(MAX(max_wind_knots) AS DOUBLE) AS peak_value
FROM {tracks} GROUP BY category
UNION ALL
SELECT 'raster_features' AS table_name, 'all' AS item, COUNT(*) AS row_count,
       CAST(MAX(max_radiance) AS DOUBLE) AS peak_value
FROM {features}
"""


def refresh(
    spark: SparkSession, track_lines: DataFrame, raster_files: DataFrame, lake_dir: str, decoder: str = "npz"
) -> DataFrame:
    """Rebuild the track table and the raster feature table under
    ``lake_dir`` in one run, read both back and report their row counts.

    Any failure in either build raises, so stale tables are never reported
    as fresh. With no raster input files the previous feature table is kept
    and counted; with no feature table at all its count is NULL. Rerunning on
    the same raw zone rewrites the same tables."""
    track_path = posixpath.join(lake_dir, PT.TRACK_TABLE_NAME)
    feature_path = posixpath.join(lake_dir, PR.FEATURE_TABLE_NAME)
    # The two builds are independent Spark jobs; submit them together so their
    # stages share the cluster. Any failure is raised after both finish.
    with ThreadPoolExecutor(max_workers=2) as pool:
        tracks_done = pool.submit(PT.write_track_table_from, track_lines, track_path)
        features_done = pool.submit(PR.build_feature_table, raster_files, feature_path, decoder)
        tracks_done.result()
        features = features_done.result()
    n_tracks = lake.read_track_table(spark, track_path).count()
    n_features = features.count() if features is not None else None
    return spark.createDataFrame(
        [("tracks", n_tracks), (PR.FEATURE_TABLE_NAME, n_features)], "table_name string, row_count bigint"
    )


def build_with_quarantine(lines: DataFrame, lake_dir: str) -> DataFrame:
    """Store the track table and, beside it, the quarantine of every
    non-header line it drops with the first rule the line fails. Returns the
    quarantine read back."""
    spark = lines.sparkSession
    PT.write_track_table_from(lines.select("value"), posixpath.join(lake_dir, PT.TRACK_TABLE_NAME))
    path = posixpath.join(lake_dir, QUARANTINE_NAME)
    T.rejects(lines).write.mode("overwrite").option("compression", "snappy").parquet(path)
    return spark.read.schema("source_file string, line_no bigint, value string, reason string").parquet(path)


def sql_over_lake(
    spark: SparkSession,
    lake_dir: str,
    statement: str | None = None,
    tracks_view: str = "tracks",
    features_view: str = "raster_features",
) -> DataFrame:
    """Register the stored track and feature tables as session views and run
    ``statement`` unchanged, or an overview of both tables without one."""
    lake.read_track_table(spark, posixpath.join(lake_dir, PT.TRACK_TABLE_NAME)).createOrReplaceTempView(tracks_view)
    feats = lake.read_feature_table(spark, posixpath.join(lake_dir, PR.FEATURE_TABLE_NAME))
    if feats is None:
        feats = spark.createDataFrame([], S.FEATURE_TABLE)
    feats.createOrReplaceTempView(features_view)
    return spark.sql(statement or LAKE_OVERVIEW_SQL.format(tracks=tracks_view, features=features_view))


# ---- entry points over a raw-zone folder -------------------------------------------


def lake_refresh_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh(
        spark,
        tables.track_lines(spark, data_dir, "value"),
        tables.raster_files(spark, data_dir),
        SS.run_folder(spark, "lake"),
    )


def track_rejects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.track_lines(spark, data_dir, "source_file", "line_no", "value")
    return build_with_quarantine(lines, SS.run_folder(spark, "lake"))


def track_sql_view_at(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = SS.run_folder(spark, "lake")
    refresh(spark, tables.track_lines(spark, data_dir, "value"), tables.raster_files(spark, data_dir), folder)
    return sql_over_lake(spark, folder).orderBy("table_name", "item")
