"""Streaming jobs over arriving best-track lines.

Each job reads landed-line files as a stream, keeps its running state in a
checkpoint and publishes the current result after every micro-batch through
``foreachBatch``. Publishing writes a fresh folder and then appends a
commit record (see :mod:`stormlake.sources.versioned`), so readers never
see a half-written result and a replayed batch publishes the same content.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stormlake import schemas as S
from stormlake import session as SS
from stormlake.operators import storms as ST
from stormlake.operators import tracks as TR
from stormlake.sources import tables, versioned

PUBLISHED = "published"


def read_line_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Landed-line Parquet files in ``folder`` as a stream, oldest first."""
    r = spark.readStream.schema(S.TRACK_LINES).option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def publish(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the published result under ``root`` by ``df``."""
    versioned.commit_slices(
        df.withColumn("_slice", F.lit("all")), root, "_slice", {"all": (batch_id + 1, f"{batch_id:012d}")}
    )


def read_published(spark: SparkSession, root: str, schema) -> DataFrame:
    return versioned.read(spark, posixpath.join(root, PUBLISHED), schema)


def _run(query_writer, checkpoint: str) -> StreamingQuery:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def status_counts(lines: DataFrame, root: str) -> StreamingQuery:
    """Per status observation count and peak wind over every arrival (a
    re-delivered row counts again), maintained in streaming state."""
    counts = TR.track_observations(lines).groupBy("status").agg(
        F.count(F.lit(1)).alias("record_count"), F.max("max_wind_knots").alias("max_wind")
    )
    target = posixpath.join(root, PUBLISHED)
    w = counts.writeStream.outputMode("complete").foreachBatch(lambda df, i: publish(df, target, i))
    return _run(w, posixpath.join(root, "checkpoint"))


def landing_volume(lines: DataFrame, root: str, hours: int = 1) -> StreamingQuery:
    """Rows and distinct files per tumbling window of landing time. State is
    kept per (window, file), so late rows always count; each batch publishes
    the per-window totals."""
    per_file = lines.groupBy(F.window("landed_at", f"{hours} hours").alias("w"), "source_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    target = posixpath.join(root, PUBLISHED)

    def emit(df: DataFrame, batch_id: int) -> None:
        totals = df.groupBy("w").agg(F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("file_count"))
        publish(
            totals.select(
                F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "line_count", "file_count"
            ),
            target,
            batch_id,
        )

    w = per_file.writeStream.outputMode("complete").foreachBatch(emit)
    return _run(w, posixpath.join(root, "checkpoint"))


PAIR_SCHEMA = T.StructType(
    [
        T.StructField("storm_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField(
            "fix",
            T.StructType(
                [
                    T.StructField("obs_time", T.TimestampType()),
                    T.StructField("revision", T.StringType()),
                    T.StructField("source_file", T.StringType()),
                    T.StructField("neg_line_no", T.LongType()),
                    T.StructField("status", T.StringType()),
                    T.StructField("lat_deg", T.DoubleType()),
                    T.StructField("lon_deg", T.DoubleType()),
                    T.StructField("max_wind_knots", T.IntegerType()),
                ]
            ),
        ),
    ]
)

LIVE_STATE = T.StructType(
    [
        T.StructField("storm_id", T.StringType()),
        T.StructField("obs_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("lat_deg", T.DoubleType()),
        T.StructField("lon_deg", T.DoubleType()),
        T.StructField("max_wind_knots", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def _best_fix_per_pair(fixes: DataFrame) -> DataFrame:
    """Per (storm, file): its latest fix by the state order (time, revision,
    file name, then lowest line number)."""
    key = F.struct(
        "obs_time", "revision", "source_file", (-F.col("line_no")).alias("neg_line_no"),
        "status", "lat_deg", "lon_deg", "max_wind_knots",
    )
    return fixes.groupBy("storm_id", "source_file").agg(F.max(key).alias("fix"))


def live_state_from_pairs(pairs: DataFrame) -> DataFrame:
    best = pairs.groupBy("storm_id").agg(F.max("fix").alias("f"))
    return best.select(
        "storm_id",
        F.col("f.obs_time").alias("obs_time"),
        F.col("f.status").alias("status"),
        F.col("f.lat_deg").alias("lat_deg"),
        F.col("f.lon_deg").alias("lon_deg"),
        F.col("f.max_wind_knots").alias("max_wind_knots"),
        F.col("f.source_file").alias("source_file"),
    )


def _settled(typed: DataFrame) -> DataFrame:
    """The usable lines of ``typed``, where of several values of a line the one that landed first counts, of those the least.

    Such lines are found by ``mark``, so the text of the others isn't read."""
    line = ["source_file", "line_no"]
    kept = [c for c in typed.columns if c not in ("landed_at", "value", "mark")]
    marks = typed.groupBy(*line).agg(F.min("mark").alias("low"), F.max("mark").alias("high"))
    disputed = marks.where("low <> high").select(*line).checkpoint()
    plain = typed.select(*kept)
    if not disputed.isEmpty():
        first = F.min_by(F.struct(*kept), F.struct("landed_at", "value")).alias("first")
        chosen = typed.join(disputed, line, "left_semi").groupBy(*line).agg(first).select("first.*")
        plain = plain.join(disputed, line, "left_anti").unionByName(chosen)
    return plain.where("usable").drop("usable")


def live_storm_state(lines: DataFrame, root: str) -> StreamingQuery:
    """Latest known fix of every storm, upserted as lines arrive.

    A fix needs its file's header, which may arrive in another batch, and an
    earlier value of a line may arrive later. So each batch parses its own
    lines only, appends their typed fields to a store partitioned by file and
    takes the latest fix per (storm, file) anew for the files it touched. The
    storm state is the maximum over those pairs, so a late fix with an older
    time never replaces a newer one, and replays are harmless."""
    store = posixpath.join(root, "typed-lines")
    pairs_root = posixpath.join(root, "pairs")
    target = posixpath.join(root, PUBLISHED)
    SS.checkpoint_root(lines.sparkSession)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = ST.type_lines(batch.withColumn("mark", F.xxhash64("value")), carried=("landed_at", "value", "mark"))
        typed.write.mode("append").partitionBy("source_file").parquet(store)
        touched = [r.source_file for r in batch.select("source_file").distinct().collect()]
        if not touched:
            return
        landed = spark.read.schema(typed.schema).parquet(store).where(F.col("source_file").isin(touched))
        fresh = _best_fix_per_pair(ST.classified_fixes(_settled(landed).checkpoint()))
        old = versioned.read(spark, pairs_root, PAIR_SCHEMA).where(~F.col("source_file").isin(touched))
        pairs = old.unionByName(fresh.select(*PAIR_SCHEMA.fieldNames()))
        publish(pairs, pairs_root, batch_id)
        publish(live_state_from_pairs(versioned.read(spark, pairs_root, PAIR_SCHEMA)), target, batch_id)

    w = lines.writeStream.foreachBatch(upsert)
    return _run(w, posixpath.join(root, "checkpoint"))


# ---- entry points over a raw-zone folder -------------------------------------------


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_stream(spark, tables.stream_path(data_dir, "track_lines"), glob="*")


def track_stream_status_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    root = SS.run_folder(spark, "stream-status")
    status_counts(_stream(spark, data_dir), root)
    return read_published(spark, root, S.STATUS_SUMMARY)


def landing_volume_by_hour_at(spark: SparkSession, data_dir: str) -> DataFrame:
    root = SS.run_folder(spark, "stream-landing")
    landing_volume(_stream(spark, data_dir), root)
    return read_published(
        spark, root, "window_start timestamp, window_end timestamp, line_count bigint, file_count bigint"
    )


def live_storm_state_at(spark: SparkSession, data_dir: str) -> DataFrame:
    root = SS.run_folder(spark, "stream-live")
    live_storm_state(_stream(spark, data_dir), root)
    return read_published(spark, root, LIVE_STATE)
