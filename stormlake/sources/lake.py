"""The processed zone: stored track and feature tables.

Tables are plain Parquet folders. Reads always pass the declared schema, so
partition values such as a status '07' stay text and an empty table (a
folder with no data files) reads as zero rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from stormlake import schemas as S


def write_track_table(observations: DataFrame, path: str) -> None:
    """Replace the whole track table, partitioned by status then category.

    Rows are rebalanced on the partition columns first, so each folder gets
    few files while adaptive execution splits a hot status into several
    writers instead of one."""
    (
        observations.select(*[f.name for f in S.TRACK_TABLE.fields])
        .hint("rebalance", *S.TRACK_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", "snappy")
        .partitionBy(*S.TRACK_PARTITIONS)
        .parquet(path)
    )


def read_track_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.TRACK_TABLE).parquet(path)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Replace the (unpartitioned) raster feature table."""
    (
        features.select(*[f.name for f in S.FEATURE_TABLE.fields])
        .write.mode("overwrite")
        .option("compression", "snappy")
        .parquet(path)
    )


def read_feature_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored feature table, or None when it was never written."""
    return read_if_stored(spark, path, S.FEATURE_TABLE)


def read_if_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A Parquet table, or None when it was never written."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
