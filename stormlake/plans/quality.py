"""Data-quality reports over the delivered best-track lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions import tracks as TF
from stormlake.functions.names import name_key_udf
from stormlake.functions.text import field_at, lenient_int, split_fields
from stormlake.operators import storms as ST
from stormlake.operators.joins import join_per_key
from stormlake.operators.sequence import carry_forward
from stormlake.plans.storms import storm_summary
from stormlake.session import checkpoint_root
from stormlake.sources import tables


def header_count_check(lines: DataFrame) -> DataFrame:
    """Storm blocks whose header announces a different number of lines than
    follow it (non-blank lines up to the next header or the end of file)."""
    f = split_fields("value")
    field0 = field_at(f, 0)
    header = F.when(
        TF.is_storm_id(field0),
        F.struct(
            F.col("line_no").alias("header_line_no"),
            field0.alias("storm_id"),
            lenient_int(F.get(f, 2)).alias("declared"),
        ),
    )
    typed = lines.select(
        "source_file",
        "line_no",
        header.alias("header"),
        (F.regexp_replace("value", r"[ \t\r\n]", "") != "").alias("_filled"),
    )
    blocks = carry_forward(
        typed, ["source_file"], "line_no", "header", "block",
        F.floor(F.col("line_no") / F.lit(ST.LINE_SEGMENT)),
    ).where(F.col("block").isNotNull())
    counted = blocks.groupBy("source_file", "block").agg(
        F.count_distinct(F.when(F.col("header").isNull() & F.col("_filled"), F.col("line_no"))).alias("actual")
    )
    return counted.select(
        "source_file",
        F.col("block.header_line_no").alias("header_line_no"),
        F.col("block.storm_id").alias("storm_id"),
        F.col("block.declared").alias("declared"),
        "actual",
    ).where(F.col("declared").isNull() | (F.col("declared") != F.col("actual")))


def conflicting_fixes(lines: DataFrame) -> DataFrame:
    """Storm times given on two or more lines of one file, and whether the
    lines disagree on status, position, wind or pressure (NULLs equal)."""
    fixes = ST.file_fixes(lines)
    values = F.struct("status", "lat_deg", "lon_deg", "max_wind_knots", "pressure_mb")
    return (
        fixes.groupBy("source_file", "storm_id", "obs_time")
        .agg(
            F.count_distinct("line_no").alias("line_count"),
            (~F.min(values).eqNullSafe(F.max(values))).alias("values_differ"),
        )
        .where(F.col("line_count") >= 2)
    )


def late_line_report(lines: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per file: lines landing more than ``late_hours`` after the file began
    to land, the largest delay, and redelivered rows. Lines are reduced to
    one row each before the per-file start is joined back, and checkpointed
    for their two uses."""
    checkpoint_root(lines.sparkSession)
    per_line = lines.groupBy("source_file", "line_no").agg(
        F.min("landed_at").alias("line_landed"), F.count(F.lit(1)).alias("_rows")
    ).checkpoint()
    per_file = per_line.groupBy("source_file").agg(F.min("line_landed").alias("first_landed"))
    delay = TF.hours_between("line_landed", "first_landed")
    # One row per delivered file: broadcast after a size check, so no
    # file's lines gather in one task.
    return (
        join_per_key(per_line, per_file, ["source_file"])
        .groupBy("source_file", "first_landed")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count(F.when(delay > late_hours, 1)).alias("late_lines"),
            F.max(delay).alias("max_delay_hours"),
            F.sum(F.col("_rows") - 1).alias("redelivered_rows"),
        )
        .select("source_file", "first_landed", "total_lines", "late_lines", "max_delay_hours", "redelivered_rows")
    )


def storm_name_index(summary: DataFrame) -> DataFrame:
    """Storms grouped by normalized name; unnamed storms are left out."""
    named = summary.select(
        "storm_id", "storm_name", name_key_udf(F.col("storm_name")).alias("name_key")
    ).where(F.col("name_key").isNotNull() & (F.col("name_key") != "") & (F.col("name_key") != "UNNAMED"))
    season = TF.storm_season("storm_id")
    return named.groupBy("name_key").agg(
        F.count_distinct("storm_id").alias("storm_count"),
        F.min(season).alias("first_season"),
        F.max(season).alias("last_season"),
        F.count_distinct("storm_name").alias("spellings"),
    )


# ---- entry points over a raw-zone folder -------------------------------------------


def header_count_check_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_count_check(tables.settled_track_lines(spark, data_dir))


def conflicting_fixes_at(spark, data_dir):
    return conflicting_fixes(tables.settled_track_lines(spark, data_dir))


def late_line_report_at(spark, data_dir):
    return late_line_report(tables.track_lines(spark, data_dir, "source_file", "line_no", "landed_at"))


def storm_name_index_at(spark, data_dir):
    lines = tables.settled_track_lines(spark, data_dir)
    return storm_name_index(storm_summary(ST.storm_observations(lines)))
