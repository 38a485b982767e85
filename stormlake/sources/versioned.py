"""Tables replaced one slice at a time, with an append-only commit log.

A slice (for example one basin of the fix table) is written to a fresh
folder; only then is a one-line commit record appended under ``_commits``.
Readers take, per slice, the folder of the highest committed version, so a
run stopped midway leaves the previous table readable and unchanged. All
reads and writes go through Spark, so the table can live on any shared
filesystem or object store.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "slice string, version bigint, tag string, path string"


def _commits_path(root: str) -> str:
    return posixpath.join(root, "_commits")


def commits(spark: SparkSession, root: str) -> DataFrame:
    """Latest commit per slice: slice, version, tag, path."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(_commits_path(root))
        log.limit(0).collect()
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)
    best = log.groupBy("slice").agg(F.max(F.struct("version", "tag", "path")).alias("_c"))
    return best.select("slice", "_c.version", "_c.tag", "_c.path")


def read(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current table: the latest committed folder of every slice."""
    paths = [r.path for r in commits(spark, root).collect() if r.path]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def commit_slices(df: DataFrame, root: str, slice_col: str, versions: dict[str, tuple[int, str]]) -> None:
    """Write the rows of ``df`` as the new content of every slice named in
    ``versions`` (slice -> (version, tag)) in one partitioned write, then
    record all of them in one commit file, so they become visible together.
    A slice without rows is recorded without a folder and reads as empty."""
    spark = df.sparkSession
    folder = posixpath.join(root, f"write-{uuid.uuid4().hex}")
    (
        df.where(F.col(slice_col).isin(list(versions)))
        .hint("rebalance", slice_col)
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .partitionBy(slice_col)
        .parquet(folder)
    )
    written = {str(r[0]) for r in spark.read.schema(df.schema).parquet(folder).select(slice_col).distinct().collect()}
    records = [
        (name, version, tag, posixpath.join(folder, f"{slice_col}={name}") if name in written else None)
        for name, (version, tag) in versions.items()
    ]
    spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(_commits_path(root))
