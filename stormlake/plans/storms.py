"""Storm-level analytics over the fix table.

Per-storm results are aggregations (partial on the map side, so a storm
with a huge track costs one small row per task before the shuffle) or
skew-safe sequence operators; nothing collects a storm's fixes in one task.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake import schemas as S
from stormlake import session as SS
from stormlake.functions import geo
from stormlake.functions import tracks as TF
from stormlake.operators import storms as ST
from stormlake.operators.sequence import time_bucket
from stormlake.sources import tables
from stormlake.sources.tracks import read_ordered_track_text


def storm_summary(fixes: DataFrame) -> DataFrame:
    """One row per storm: lifetime, fix count, peak wind, lowest pressure."""
    agg = fixes.groupBy("storm_id").agg(
        F.min_by("storm_name", "obs_time").alias("storm_name"),
        F.count(F.lit(1)).alias("fix_count"),
        F.min("obs_time").alias("first_time"),
        F.max("obs_time").alias("last_time"),
        F.max("max_wind_knots").alias("peak_wind"),
        F.min("pressure_mb").alias("min_pressure"),
    )
    return agg.select(
        "storm_id",
        "storm_name",
        TF.utc_year("first_time").alias("start_year"),
        "fix_count",
        "first_time",
        "last_time",
        TF.hours_between("last_time", "first_time").alias("duration_hours"),
        "peak_wind",
        "min_pressure",
        TF.wind_category("peak_wind").alias("peak_category"),
    )


ACE_STATUSES = ("TS", "SS", "HU")
ACE_MIN_WIND = 35


def storm_ace(fixes: DataFrame) -> DataFrame:
    """Accumulated cyclone energy: sum of wind^2 / 1e4 over synoptic fixes
    of tropical or subtropical storm strength or above."""
    q = (
        TF.is_synoptic("obs_time")
        & F.col("status").isin(*ACE_STATUSES)
        & (F.col("max_wind_knots") >= ACE_MIN_WIND)
    )
    w = F.col("max_wind_knots").cast("double")
    return fixes.groupBy("storm_id").agg(
        F.count(F.when(q, 1)).alias("qualifying_fixes"),
        F.coalesce(F.sum(F.when(q, w * w / 1e4)), F.lit(0.0)).alias("ace"),
    )


def season_summary(summary: DataFrame, ace: DataFrame) -> DataFrame:
    """Per basin and season: storms, hurricanes, majors and total ACE."""
    s = summary.select("storm_id", "peak_wind").join(ace.select("storm_id", "ace"), "storm_id", "left")
    return (
        s.groupBy(
            TF.storm_basin("storm_id").alias("basin"), TF.storm_season("storm_id").alias("season")
        )
        .agg(
            F.count(F.lit(1)).alias("storm_count"),
            F.count(F.when(F.col("peak_wind") >= 64, 1)).alias("hurricane_count"),
            F.count(F.when(F.col("peak_wind") >= 96, 1)).alias("major_count"),
            F.coalesce(F.sum("ace"), F.lit(0.0)).alias("ace"),
        )
    )


def rapid_intensification_events(fixes: DataFrame, rise: int = 30, hours: int = 24) -> DataFrame:
    """Fixes whose wind rose by at least ``rise`` knots over exactly
    ``hours`` hours. An equi-join on (storm, time), so no storm is a hot key."""
    now = fixes.select("storm_id", "obs_time", F.col("max_wind_knots").alias("wind_after"))
    before = fixes.select(
        "storm_id",
        (F.col("obs_time") + F.expr(f"INTERVAL {hours} HOURS")).alias("obs_time"),
        F.col("max_wind_knots").alias("wind_before"),
    )
    return (
        now.join(before, ["storm_id", "obs_time"])
        .withColumn("increase", F.col("wind_after") - F.col("wind_before"))
        .where(F.col("increase") >= rise)
        .select("storm_id", "obs_time", "wind_before", "wind_after", "increase")
    )


def storm_motion(fixes: DataFrame) -> DataFrame:
    """Distance, time, speed and heading of each step between consecutive
    fixes of a storm."""
    p = ST.with_previous_fix(fixes.select("storm_id", "obs_time", "lat_deg", "lon_deg"), ["lat_deg", "lon_deg"])
    steps = p.where(F.col("prev_obs_time").isNotNull())
    hours = TF.hours_between("obs_time", "prev_obs_time")
    dist = geo.great_circle_km("prev_lat_deg", "prev_lon_deg", "lat_deg", "lon_deg")
    head = geo.initial_bearing_deg("prev_lat_deg", "prev_lon_deg", "lat_deg", "lon_deg")
    return steps.select(
        "storm_id",
        "obs_time",
        F.col("prev_obs_time").alias("prev_time"),
        hours.alias("hours"),
        dist.alias("distance_km"),
        F.try_divide(dist, hours).alias("speed_kmh"),
        F.when(dist > 0, head).alias("heading_deg"),
    )


def storm_track_length(fixes: DataFrame, motion: DataFrame) -> DataFrame:
    """Path length (sum of steps) and first-to-last displacement per storm."""
    ends = fixes.groupBy("storm_id").agg(
        F.min(F.struct("obs_time", "lat_deg", "lon_deg")).alias("_a"),
        F.max(F.struct("obs_time", "lat_deg", "lon_deg")).alias("_b"),
    )
    paths = motion.groupBy("storm_id").agg(
        F.count(F.lit(1)).alias("steps"), F.sum("distance_km").alias("path_km")
    )
    return ends.join(paths, "storm_id", "left").select(
        "storm_id",
        F.coalesce("steps", F.lit(0)).cast("long").alias("steps"),
        F.coalesce("path_km", F.lit(0.0)).alias("path_km"),
        geo.great_circle_km("_a.lat_deg", "_a.lon_deg", "_b.lat_deg", "_b.lon_deg").alias("displacement_km"),
    )


def landfall_events(fixes: DataFrame) -> DataFrame:
    """Landfall fixes (record identifier 'L'), numbered per storm by time.

    The number is a running count made skew-safe: a row_number inside
    time segments plus the count of landfalls in earlier segments."""
    lf = fixes.where(F.col("record_id") == "L").withColumn(
        "_seg", time_bucket("obs_time", ST.TIME_SEGMENT)
    )
    local = lf.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("storm_id", "_seg").orderBy("obs_time"))
    )
    per_seg = lf.groupBy("storm_id", "_seg").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_seg.select(
        "storm_id",
        "_seg",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("storm_id").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    return local.join(offsets, ["storm_id", "_seg"]).select(
        "storm_id",
        "obs_time",
        (F.col("_rn") + F.col("_off")).cast("int").alias("landfall_no"),
        "lat_deg",
        "lon_deg",
        "max_wind_knots",
        "pressure_mb",
        "category",
    )


def status_transitions(fixes: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive fixes of a storm."""
    p = ST.with_previous_fix(fixes.select("storm_id", "obs_time", "status"), ["status"])
    changed = p.where(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status")))
    return changed.groupBy(
        F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")
    ).agg(
        F.count(F.lit(1)).alias("transition_count"),
        F.count_distinct("storm_id").alias("storm_count"),
    )


def category_duration(fixes: DataFrame) -> DataFrame:
    """Hours each storm spends in each wind category: a fix holds its
    category until the storm's next fix."""
    p = ST.with_previous_fix(fixes.select("storm_id", "obs_time", "category"), ["category"])
    steps = p.where(F.col("prev_obs_time").isNotNull())
    return (
        steps.groupBy("storm_id", F.col("prev_category").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("fixes"),
            F.sum(TF.hours_between("obs_time", "prev_obs_time")).alias("hours"),
        )
        .where(F.col("hours") > 0)
    )


def genesis_points(fixes: DataFrame, cell: float = 5.0) -> DataFrame:
    """Each storm's first fix, with its 5-degree cell."""
    g = fixes.groupBy("storm_id").agg(
        F.min(F.struct("obs_time", "lat_deg", "lon_deg", "status", "max_wind_knots")).alias("_g")
    )
    return g.select(
        "storm_id",
        F.col("_g.obs_time").alias("genesis_time"),
        F.col("_g.lat_deg").alias("lat_deg"),
        F.col("_g.lon_deg").alias("lon_deg"),
        F.col("_g.status").alias("status"),
        F.col("_g.max_wind_knots").alias("max_wind_knots"),
        geo.cell_floor("_g.lat_deg", cell).alias("cell_lat"),
        geo.cell_floor("_g.lon_deg", cell).alias("cell_lon"),
    )


def track_density_grid(fixes: DataFrame, cell: float = 5.0) -> DataFrame:
    located = fixes.where(F.col("lat_deg").isNotNull() & F.col("lon_deg").isNotNull())
    return located.groupBy(
        geo.cell_floor("lat_deg", cell).alias("cell_lat"),
        geo.cell_floor("lon_deg", cell).alias("cell_lon"),
        TF.utc_month("obs_time").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("fix_count"),
        F.count_distinct("storm_id").alias("storm_count"),
        F.max("max_wind_knots").alias("max_wind"),
    )


def approx_distinct_storms_per_cell(fixes: DataFrame, cell: float = 5.0, lg_k: int = 12) -> DataFrame:
    """Distinct storms per cell from mergeable HLL sketches (exact while a
    sketch is still a small coupon list), with exact fix counts."""
    located = fixes.where(F.col("lat_deg").isNotNull() & F.col("lon_deg").isNotNull())
    return located.groupBy(
        geo.cell_floor("lat_deg", cell).alias("cell_lat"),
        geo.cell_floor("lon_deg", cell).alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("fix_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("storm_id", lg_k)).alias("approx_storms"),
    )


def monthly_status_climatology(fixes: DataFrame) -> DataFrame:
    return fixes.groupBy(TF.utc_month("obs_time").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("fix_count"),
        F.count_distinct("storm_id").alias("storm_count"),
        F.avg(F.col("max_wind_knots").cast("double")).alias("mean_wind"),
    )


def off_synoptic_fixes(fixes: DataFrame) -> DataFrame:
    return fixes.where(~TF.is_synoptic("obs_time")).select(
        "storm_id", "obs_time", "record_id", "status", "max_wind_knots"
    )


def storm_wind_radii(fixes_with_radii: DataFrame) -> DataFrame:
    """Largest 34/50/64-knot wind extents per storm and when the 34-knot
    extent was first reached."""
    g = fixes_with_radii.groupBy("storm_id").agg(
        F.max(F.struct(F.col("r34"), (-F.unix_micros("obs_time")).alias("_t"))).alias("_m34"),
        F.max("r50").alias("max_r50_nm"),
        F.max("r64").alias("max_r64_nm"),
    )
    return g.where(F.col("_m34.r34").isNotNull()).select(
        "storm_id",
        F.col("_m34.r34").alias("max_r34_nm"),
        "max_r50_nm",
        "max_r64_nm",
        F.timestamp_micros(-F.col("_m34._t")).alias("r34_time"),
    )


def top_storms_by_peak_wind(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` strongest storms; a top-k, planned without a full sort."""
    order = [F.col("peak_wind").desc(), F.col("min_pressure").asc_nulls_last(), F.col("storm_id").asc()]
    top = summary.select("storm_id", "storm_name", "peak_wind", "min_pressure").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "storm_id",
        "storm_name",
        "peak_wind",
        "min_pressure",
    )


def strongest_storm_per_season(summary: DataFrame) -> DataFrame:
    """Per basin and season, the storm with the highest peak wind (ties: lower
    pressure, nulls last, then smaller storm id) as one aggregate."""
    key = F.struct(
        (-F.col("peak_wind")).alias("k1"),
        F.col("min_pressure").isNull().alias("k2"),
        F.col("min_pressure").alias("k3"),
        F.col("storm_id").alias("k4"),
        F.col("storm_name"),
        F.col("peak_wind"),
    )
    g = summary.groupBy(
        TF.storm_basin("storm_id").alias("basin"), TF.storm_season("storm_id").alias("season")
    ).agg(F.min(key).alias("_w"))
    return g.select(
        "basin",
        "season",
        F.col("_w.k4").alias("storm_id"),
        F.col("_w.storm_name").alias("storm_name"),
        F.col("_w.peak_wind").alias("peak_wind"),
        F.col("_w.k3").alias("min_pressure"),
    )


def peak_category_by_decade(summary: DataFrame) -> DataFrame:
    return summary.groupBy(
        (F.floor(F.col("start_year") / 10) * 10).cast("int").alias("decade"), "peak_category"
    ).agg(F.count(F.lit(1)).alias("storm_count"))


def season_category_rollup(summary: DataFrame) -> DataFrame:
    """Storm counts per basin, season and peak category with subtotals per
    basin-season, per basin and overall (a ROLLUP)."""
    s = summary.select(
        TF.storm_basin("storm_id").alias("basin"),
        TF.storm_season("storm_id").alias("season"),
        "peak_category",
    )
    r = s.rollup("basin", "season", "peak_category").agg(
        F.count(F.lit(1)).alias("storm_count"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return r.select("basin", "season", "peak_category", level.cast("int").alias("level"), "storm_count")


def fixes_from_files(spark: SparkSession, text_folder: str, table_path: str) -> DataFrame:
    """Storm fixes of the best-track text files in ``text_folder``, stored at ``table_path`` by basin and season.

    Files are split over tasks and read once; how they are split, or in which
    order they are read, makes no difference."""
    write_fix_table(ST.storm_observations(read_ordered_track_text(spark, text_folder)), table_path)
    return read_fix_table(spark, table_path).select(*ST.FIX_COLUMNS)


# ---- entry points over a raw-zone folder -------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.settled_track_lines(spark, data_dir)


def load_fixes(spark: SparkSession, data_dir: str, with_radii: bool = False) -> DataFrame:
    return ST.storm_observations(_lines(spark, data_dir), with_radii=with_radii)


def storm_observations_at(spark, data_dir):
    return load_fixes(spark, data_dir)


def storm_summary_at(spark, data_dir):
    return storm_summary(load_fixes(spark, data_dir))


def storm_ace_at(spark, data_dir):
    return storm_ace(load_fixes(spark, data_dir))


def season_summary_at(spark, data_dir):
    fixes = load_fixes(spark, data_dir)
    return season_summary(storm_summary(fixes), storm_ace(fixes))


def rapid_intensification_events_at(spark, data_dir):
    return rapid_intensification_events(load_fixes(spark, data_dir))


def storm_motion_at(spark, data_dir):
    return storm_motion(load_fixes(spark, data_dir))


def storm_track_length_at(spark, data_dir):
    fixes = load_fixes(spark, data_dir)
    return storm_track_length(fixes, storm_motion(fixes))


def landfall_events_at(spark, data_dir):
    return landfall_events(load_fixes(spark, data_dir))


def status_transitions_at(spark, data_dir):
    return status_transitions(load_fixes(spark, data_dir))


def category_duration_at(spark, data_dir):
    return category_duration(load_fixes(spark, data_dir))


def genesis_points_at(spark, data_dir):
    return genesis_points(load_fixes(spark, data_dir))


def track_density_grid_at(spark, data_dir):
    return track_density_grid(load_fixes(spark, data_dir))


def approx_distinct_storms_per_cell_at(spark, data_dir):
    return approx_distinct_storms_per_cell(load_fixes(spark, data_dir))


def monthly_status_climatology_at(spark, data_dir):
    return monthly_status_climatology(load_fixes(spark, data_dir))


def off_synoptic_fixes_at(spark, data_dir):
    return off_synoptic_fixes(load_fixes(spark, data_dir))


def storm_wind_radii_at(spark, data_dir):
    return storm_wind_radii(load_fixes(spark, data_dir, with_radii=True))


def top_storms_by_peak_wind_at(spark, data_dir):
    return top_storms_by_peak_wind(storm_summary(load_fixes(spark, data_dir)))


def strongest_storm_per_season_at(spark, data_dir):
    return strongest_storm_per_season(storm_summary(load_fixes(spark, data_dir)))


def peak_category_by_decade_at(spark, data_dir):
    return peak_category_by_decade(storm_summary(load_fixes(spark, data_dir)))


def season_category_rollup_at(spark, data_dir):
    return season_category_rollup(storm_summary(load_fixes(spark, data_dir)))


# ---- stored fix table ----------------------------------------------------------------

FIX_PARTITIONS = ["basin", "season"]


def write_fix_table(fixes: DataFrame, path: str) -> None:
    """Store the fix table partitioned by basin and season (both from the
    storm id), replacing any previous table. Rows are rebalanced on the
    partition columns so each folder gets few files and a hot storm's
    season is split across writers."""
    (
        fixes.select(
            *ST.FIX_COLUMNS,
            TF.storm_basin("storm_id").alias("basin"),
            TF.storm_season("storm_id").alias("season"),
        )
        .hint("rebalance", *FIX_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", "snappy")
        .partitionBy(*FIX_PARTITIONS)
        .parquet(path)
    )


def read_fix_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored fix table with its declared schema, including the basin
    and season partition columns (filters on them prune folders)."""
    schema = T.StructType(
        [*S.STORM_FIXES.fields, T.StructField("basin", T.StringType()), T.StructField("season", T.IntegerType())]
    )
    return spark.read.schema(schema).parquet(path)


def storm_fix_table_at(spark: SparkSession, data_dir: str) -> DataFrame:
    path = posixpath.join(SS.run_folder(spark, "lake"), "storm_fixes")
    write_fix_table(load_fixes(spark, data_dir), path)
    return read_fix_table(spark, path).select(*ST.FIX_COLUMNS)
