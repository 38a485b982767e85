"""Best-track revisions: compare them and merge the newest into a stored
fix table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake import schemas as S
from stormlake import session as SS
from stormlake.functions.tracks import file_basin
from stormlake.operators import storms as ST
from stormlake.sources import tables, versioned

FIX_COLUMNS = ST.FIX_COLUMNS
COMPARED = ["status", "lat_deg", "lon_deg", "max_wind_knots", "pressure_mb"]


def per_file_fixes(lines: DataFrame) -> DataFrame:
    """Fixes of each file on its own: one row per (file, storm, time), the
    lowest line_no winning, plus basin and revision."""
    fixes = ST.file_fixes(lines)
    rest = [c for c in FIX_COLUMNS if c not in ("storm_id", "obs_time", "source_file")] + ["revision"]
    picked = fixes.groupBy("source_file", "storm_id", "obs_time").agg(
        F.min(F.struct("line_no", *rest)).alias("_r")
    )
    return picked.select(
        "source_file", "storm_id", "obs_time", *[F.col("_r")[c].alias(c) for c in rest]
    ).withColumn("basin", file_basin("source_file"))


def file_ranks(lines: DataFrame) -> DataFrame:
    """Every file with its basin, revision and rank within the basin (1 =
    newest; ties broken by the greater file name). One row per file."""
    files = lines.select("source_file").distinct().select(
        "source_file",
        file_basin("source_file").alias("basin"),
        F.regexp_extract("source_file", r"_r([0-9]{8})", 1).alias("revision"),
    ).where(F.col("basin").isNotNull() & (F.col("revision") != ""))
    w = Window.partitionBy("basin").orderBy(F.col("revision").desc(), F.col("source_file").desc())
    return files.withColumn("rank", F.row_number().over(w))


def revision_diff(lines: DataFrame) -> DataFrame:
    """Fixes added, removed or changed between each basin's newest file and
    the one before it.

    The two files per basin are named up front (at most two per basin), so
    only their lines are read, and one aggregate by storm time compares them.
    A join on a file or basin key would send a whole file to one task."""
    ranked = file_ranks(lines).where(F.col("rank") <= 2).collect()
    with_prev = {r.basin for r in ranked if r.rank == 2}
    newest = [r.source_file for r in ranked if r.rank == 1 and r.basin in with_prev]
    previous = [r.source_file for r in ranked if r.rank == 2]
    is_new = F.col("source_file").isin(newest)
    values = F.struct(*COMPARED)
    fixes = per_file_fixes(lines.where(F.col("source_file").isin(newest + previous)))
    both = fixes.groupBy("basin", "storm_id", "obs_time").agg(
        F.max(F.when(is_new, values)).alias("_n"), F.max(F.when(~is_new, values)).alias("_o")
    )
    change = (
        F.when(F.col("_o").isNull(), "added")
        .when(F.col("_n").isNull(), "removed")
        .when(~F.col("_n").eqNullSafe(F.col("_o")), "changed")
    )
    return both.select(
        "basin",
        "storm_id",
        "obs_time",
        change.alias("change"),
        F.col("_o.max_wind_knots").alias("old_wind"),
        F.col("_n.max_wind_knots").alias("new_wind"),
    ).where(F.col("change").isNotNull())


MERGED_SCHEMA = T.StructType([*S.STORM_FIXES.fields, T.StructField("revision", T.StringType())])


def merge_newest_revisions(lines: DataFrame, table_root: str) -> DataFrame:
    """Merge each basin's newest revision in ``lines`` into the fix table at
    ``table_root`` and return the table after the merge.

    A revision is a basin's complete state, so the basin's slice is replaced:
    new and corrected fixes are upserted and withdrawn storms disappear. A
    revision not newer than the stored one for its basin is skipped, so
    reruns change nothing and older files never undo newer ones."""
    spark = lines.sparkSession
    newest = file_ranks(lines).where(F.col("rank") == 1).select("basin", "source_file", "revision")
    stored = {r.slice: (r.version, r.tag) for r in versioned.commits(spark, table_root).collect()}
    updates, files = {}, []
    for row in newest.collect():
        tag = f"{row.revision}|{row.source_file}"
        version, old_tag = stored.get(row.basin, (0, ""))
        if tag > old_tag:
            updates[row.basin] = (version + 1, tag)
            files.append(row.source_file)
    if updates:
        fixes = per_file_fixes(lines).where(F.col("source_file").isin(files))
        versioned.commit_slices(fixes.select(*MERGED_SCHEMA.fieldNames(), "basin"), table_root, "basin", updates)
    return read_fix_table(spark, table_root)


def read_fix_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The merged fix table; a storm present in several basins' files is
    taken from the newest (ties: greatest file name)."""
    t = versioned.read(spark, table_root, MERGED_SCHEMA)
    return ST.newest_revision_only(t).select(*FIX_COLUMNS)


# ---- entry points over a raw-zone folder -------------------------------------------


def _lines(spark, data_dir):
    return tables.settled_track_lines(spark, data_dir)


def revision_diff_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_diff(_lines(spark, data_dir))


def track_revision_merge_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the revisions in delivery order (older files first), then the
    full raw zone, into a fresh fix table."""
    root = SS.run_folder(spark, "fix-table")
    lines = _lines(spark, data_dir)
    older_files = [r.source_file for r in file_ranks(lines).where(F.col("rank") > 1).collect()]
    if older_files:
        merge_newest_revisions(lines.where(F.col("source_file").isin(older_files)), root)
    return merge_newest_revisions(lines, root)
