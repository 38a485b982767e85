"""Best-track text as delivered: plain text files or a landed-lines table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.session import run_folder


def read_track_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``value`` plus
    ``source_file`` (a ``source_file=<name>`` folder level when the files
    are laid out that way, else the file's base name). Jobs that need the
    order of lines use ``read_ordered_track_text``."""
    df = spark.read.text(path)
    if "source_file" in df.columns:
        return df.select(F.col("source_file").cast("string"), "value")
    return df.select(F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("source_file"), "value")


def settle_lines(lines: DataFrame) -> DataFrame:
    """source_file, line_no and value of the delivered lines, each (source_file, line_no) having one value.

    Of several values the one that landed first counts, of those the least.
    Such lines are few: they are found by hashes and only they are compared,
    so the other lines' text is never shuffled. Equal deliveries stay."""
    spark, line = lines.sparkSession, ["source_file", "line_no"]
    mark = F.xxhash64("value")
    path = run_folder(spark, "disputed-lines")
    lines.groupBy(*line).agg(F.min(mark).alias("low"), F.max(mark).alias("high")).where("low <> high").select(*line).write.parquet(path)
    # Read back, so that Spark knows their size and can broadcast them.
    disputed = spark.read.schema(lines.select(*line).schema).parquet(path)
    plain = lines.select(*line, "value")
    if disputed.isEmpty():
        return plain
    first = F.min(F.struct("landed_at", "value"))["value"].alias("value")
    settled = lines.join(disputed, line, "left_semi").groupBy(*line).agg(first)
    return plain.join(disputed, line, "left_anti").unionByName(settled)


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace path and start (of the file block a line was read from) by line_no.

    A block read from byte s > 0 up to e holds only lines that begin after s
    and not after e, each at least one byte long, so s + 1 plus a line's place
    in its block never reaches the numbers of the next block."""
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, start = batch.column("path"), batch.column("start").to_numpy()
        path = paths.dictionary_encode().indices.to_numpy()
        first = np.flatnonzero(np.r_[True, (start[1:] != start[:-1]) | (path[1:] != path[:-1])])
        counts = np.diff(np.r_[first, len(start)])
        place = np.arange(len(start)) - np.repeat(first, counts)
        if (paths[0].as_py(), start[0]) == last:
            place[: counts[0]] += seen
        last, seen = (paths[-1].as_py(), start[-1]), place[-1] + 1
        line_no = start + place + (start > 0)
        yield pa.record_batch([batch.column("source_file"), pa.array(line_no, pa.int64()), batch.column("value")], names=["source_file", "line_no", "value"])


def read_ordered_track_text(spark: SparkSession, path: str) -> DataFrame:
    """``read_track_text`` with ``line_no``, which rises along each file and is
    unique in it but has gaps. Storm queries run on the result as they do on a
    landed-lines table. Files are split over tasks and read once."""
    df = spark.read.text(path)
    name = F.col("source_file").cast("string") if "source_file" in df.columns else F.substring_index(F.col("_metadata.file_path"), "/", -1)
    placed = df.select(
        name.alias("source_file"), "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")
    )
    return placed.mapInArrow(_number_lines, "source_file string, line_no long, value string")
