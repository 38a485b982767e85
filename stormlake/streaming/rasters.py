"""Streaming decode of raster files as they land.

Rows shaped like a binary-file scan (path, modification_time, length,
content) arrive as a stream; the input-file rules apply before decoding, the
decode is the same ``mapInArrow`` kernel as the batch job, and each
micro-batch writes its feature rows and its error rows to two separate
sinks. A batch writes into its own folder with overwrite, so a replayed
batch replaces, never duplicates, its output.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake import schemas as S
from stormlake import session as SS
from stormlake.functions.text import basename
from stormlake.operators import rasters as R
from stormlake.sources import tables

FEATURES = "features"
ERRORS = "errors"


def read_raster_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    r = spark.readStream.schema(S.RASTER_FILES).option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def decode_stream(files: DataFrame, root: str, decoder: str = "npz"):
    R.require_decoder(decoder)
    decoded = R.features(R.summarize(R.input_files(files).select("path", "content"), decoder=decoder)).select(
        basename("path").alias("filename"), "mean_radiance", "max_radiance", "error"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        part = f"batch-{batch_id:012d}"
        batch.persist()  # small result rows, so both writes share one decoding
        try:
            batch.where(F.col("error").isNull()).drop("error").write.mode("overwrite").parquet(
                posixpath.join(root, FEATURES, part)
            )
            batch.where(F.col("error").isNotNull()).select("filename", "error").write.mode("overwrite").parquet(
                posixpath.join(root, ERRORS, part)
            )
        finally:
            batch.unpersist()

    q = (
        decoded.writeStream.foreachBatch(sink)
        .option("checkpointLocation", posixpath.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows and error rows of all batches, as decode results."""
    feats = spark.read.schema(S.FEATURE_TABLE).parquet(posixpath.join(root, FEATURES, "batch-*"))
    errs = spark.read.schema("filename string, error string").parquet(posixpath.join(root, ERRORS, "batch-*"))
    return feats.withColumn("error", F.lit(None).cast("string")).unionByName(
        errs.select(
            "filename",
            F.lit(None).cast("float").alias("mean_radiance"),
            F.lit(None).cast("float").alias("max_radiance"),
            "error",
        )
    )


def raster_stream_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    root = SS.run_folder(spark, "stream-rasters")
    decode_stream(read_raster_stream(spark, tables.stream_path(data_dir, "raster_files"), glob="*"), root)
    return read_results(spark, root)
