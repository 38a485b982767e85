"""Jobs over the track table: build it from raw lines, query it back."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake import session as SS
from stormlake.operators import tracks as T
from stormlake.sources import lake, tables

TRACK_TABLE_NAME = "tracks"

# Per storm status: observation count and peak wind, strongest status first.
STATUS_SUMMARY_SQL = """
SELECT status, COUNT(*) AS record_count, MAX(max_wind_knots) AS max_wind
FROM {view}
WHERE status <> ''
GROUP BY status
ORDER BY max_wind DESC, status
"""


def build_track_table(lines: DataFrame, output_path: str) -> DataFrame:
    """Validate and classify raw lines and store them as the track table.

    Returns the stored table read back from ``output_path``. A malformed line
    never fails the job; an empty result still leaves a readable table."""
    write_track_table_from(lines, output_path)
    return lake.read_track_table(lines.sparkSession, output_path)


def write_track_table_from(lines: DataFrame, output_path: str) -> None:
    lake.write_track_table(T.track_observations(lines), output_path)


def status_summary(spark: SparkSession, table_path: str, view: str = TRACK_TABLE_NAME) -> DataFrame:
    """Observation count and peak wind per status of the stored track table,
    answered in SQL over a session view of it."""
    lake.read_track_table(spark, table_path).createOrReplaceTempView(view)
    return spark.sql(STATUS_SUMMARY_SQL.format(view=view))


def status_category_counts(observations: DataFrame) -> DataFrame:
    """Observation count and wind range per (status, category) partition."""
    return observations.groupBy("status", "category").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("max_wind_knots").alias("min_wind"),
        F.max("max_wind_knots").alias("max_wind"),
    )


def unknown_status_report(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Statuses not among the documented codes (exact comparison), with a
    flag for those that match a code once upper-cased.

    Observations are aggregated per status before the code list (a fixed,
    tiny lookup) is joined, so the join sees one row per status."""
    per_status = observations.groupBy("status").agg(F.count(F.lit(1)).alias("record_count"))
    code_list = codes.select(F.col("code")).distinct()
    upper_codes = codes.select(F.upper("code").alias("upper_code")).distinct()
    unknown = per_status.join(F.broadcast(code_list), per_status.status == code_list.code, "left_anti")
    return (
        unknown.join(
            F.broadcast(upper_codes), F.upper(unknown.status) == upper_codes.upper_code, "left"
        )
        .groupBy("status", "record_count")
        .agg(F.max(F.col("upper_code").isNotNull()).alias("case_variant"))
        .select("status", "record_count", "case_variant")
    )


def approx_wind_quantiles_by_status(
    observations: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """10th, 50th and 90th percentile wind per status, by Spark's mergeable
    quantile sketch (relative rank error 1/accuracy), with exact counts."""
    q = F.percentile_approx("max_wind_knots", [0.1, 0.5, 0.9], accuracy)
    return (
        observations.groupBy("status")
        .agg(F.count(F.lit(1)).alias("record_count"), q.alias("_q"))
        .select(
            "status",
            "record_count",
            F.col("_q")[0].alias("p10_wind"),
            F.col("_q")[1].alias("p50_wind"),
            F.col("_q")[2].alias("p90_wind"),
        )
    )


# ---- entry points over a raw-zone folder -------------------------------------------


def track_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    out = posixpath.join(SS.run_folder(spark, "lake"), TRACK_TABLE_NAME)
    return build_track_table(tables.track_lines(spark, data_dir, "value"), out)


def status_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    out = posixpath.join(SS.run_folder(spark, "lake"), TRACK_TABLE_NAME)
    write_track_table_from(tables.track_lines(spark, data_dir, "value"), out)
    return status_summary(spark, out)


def track_line_parse_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.line_parse(tables.track_lines(spark, data_dir, "source_file", "line_no", "value"))


def status_category_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_category_counts(T.track_observations(tables.track_lines(spark, data_dir, "value")))


def unknown_status_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = T.track_observations(tables.track_lines(spark, data_dir, "value"))
    return unknown_status_report(obs, tables.status_codes(spark, data_dir))


def approx_wind_quantiles_by_status_at(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = T.track_observations(tables.track_lines(spark, data_dir, "value"))
    return approx_wind_quantiles_by_status(obs)
