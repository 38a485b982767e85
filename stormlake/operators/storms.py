"""Storm fixes: observations attached to their storm, typed and deduplicated.

Best-track files are blocks of a storm header followed by its fix lines, so a
fix belongs to the nearest earlier header of its file. Files can be huge (a
revision of a whole basin), so the header is carried forward with a
segmented scan over line numbers rather than a window over the whole file.
Only header lines and valid fixes, already reduced to their typed fields,
cross the shuffle; the long raw text (remarks can run to thousands of
characters) never does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake import schemas as S
from stormlake.functions import tracks as TF
from stormlake.functions.text import empty_to_null, field_at, lenient_int, split_fields
from stormlake.operators.joins import join_per_key
from stormlake.operators.sequence import carry_forward, time_bucket, with_previous
from stormlake.operators.tracks import valid_observation
from stormlake.session import checkpoint_root

# Lines per segment of the header scan, and seconds per segment of the fix
# sequence scan: both bound the rows one window task sorts.
LINE_SEGMENT = 1 << 16
TIME_SEGMENT = 7 * 24 * 3600

# Largest extents of winds, and those of two speeds by quadrant.
RADII = ["r34", "r50", "r64", "quadrants34", "quadrants64"]
FIX_COLUMNS = [f.name for f in S.STORM_FIXES.fields]


def _radius_max(f: Column, idx: tuple[int, ...]) -> Column:
    vals = [lenient_int(F.get(f, i)) for i in idx]
    vals = [F.when(v >= 0, v) for v in vals]
    return F.greatest(*vals)


def _quadrants(f: Column, idx: tuple[int, ...]) -> Column:
    """The radii of one wind speed by quadrant (NE, SE, SW, NW); NULL where missing."""
    vals = [lenient_int(F.get(f, i)) for i in idx]
    return F.array(*(F.when(v >= 0, v) for v in vals))


def classify_lines(lines: DataFrame, with_radii: bool = False) -> DataFrame:
    """Typed view of every header line and every valid fix line.

    Output: source_file, line_no, header (struct of header_line_no, storm_id,
    storm_name, declared; NULL on fix lines) and the fix fields (NULL on
    header lines)."""
    return type_lines(lines, with_radii).where("usable").drop("usable")


def type_lines(lines: DataFrame, with_radii: bool = False, carried: tuple[str, ...] = ()) -> DataFrame:
    """The fields of every line as in ``classify_lines``, whether it is
    ``usable`` as a header or fix, and the columns ``carried`` along."""
    pieces = max(S.RADII_FIELDS[64]) + 2 if with_radii else S.FIELD_PRESSURE + 2
    f = split_fields("value", pieces)
    parsed = lines.select(
        "source_file",
        "line_no",
        "value",
        *(c for c in carried if c != "value"),
        f.alias("_f"),
    )
    g = F.col("_f")
    field0 = field_at(g, 0)
    is_header = TF.is_storm_id(field0)
    header = F.when(
        is_header,
        F.struct(
            F.col("line_no").alias("header_line_no"),
            field0.alias("storm_id"),
            field_at(g, 1).alias("storm_name"),
            lenient_int(F.get(g, 2)).alias("declared"),
        ),
    )
    typed = parsed.select(
        "source_file",
        "line_no",
        header.alias("header"),
        TF.is_record_line("value").alias("_record"),
        field_at(g, S.FIELD_DATE).alias("date"),
        field_at(g, S.FIELD_TIME).alias("time"),
        field_at(g, S.FIELD_RECORD_ID).alias("record_id"),
        field_at(g, S.FIELD_STATUS).alias("status"),
        field_at(g, S.FIELD_LATITUDE).alias("latitude"),
        field_at(g, S.FIELD_LONGITUDE).alias("longitude"),
        lenient_int(F.get(g, S.FIELD_WIND)).alias("max_wind_knots"),
        lenient_int(F.get(g, S.FIELD_PRESSURE)).alias("_pressure"),
        *(
            [_radius_max(g, S.RADII_FIELDS[k]).alias(f"r{k}") for k in (34, 50, 64)]
            + [_quadrants(g, S.RADII_FIELDS[k]).alias(f"quadrants{k}") for k in (34, 64)]
            if with_radii
            else []
        ),
        *carried,
    )
    usable = F.col("header").isNotNull() | (F.col("_record") & valid_observation())
    return typed.withColumn("usable", F.coalesce(usable, F.lit(False))).drop("_record")


def attach_headers(classified: DataFrame, segment_lines: int | None = None) -> DataFrame:
    """Give every line the nearest header at or before it in its file."""
    segment_lines = segment_lines or LINE_SEGMENT
    return carry_forward(
        classified,
        keys=["source_file"],
        order="line_no",
        value="header",
        out="block",
        segment=F.floor(F.col("line_no") / F.lit(segment_lines)),
    )


def file_fixes(lines: DataFrame, with_radii: bool = False) -> DataFrame:
    """Fixes of every file, before choosing revisions or deduplicating.

    One row per input row of a valid fix line that follows a header and has
    a valid calendar time; repeated deliveries of a line stay repeated.
    Columns: the fix columns plus line_no and revision (yyyymmdd text).

    Finding a line's header uses the typed lines twice, so they are
    checkpointed and the raw text is read and parsed once."""
    checkpoint_root(lines.sparkSession)
    return classified_fixes(classify_lines(lines, with_radii=with_radii).checkpoint(), with_radii)


def classified_fixes(classified: DataFrame, with_radii: bool = False) -> DataFrame:
    """``file_fixes`` of lines that ``classify_lines`` has typed."""
    blocks = attach_headers(classified)
    fixes = blocks.where(F.col("header").isNull() & F.col("block").isNotNull())
    radii = [F.col(c) for c in RADII] if with_radii else []
    out = fixes.select(
        F.col("block.storm_id").alias("storm_id"),
        F.col("block.storm_name").alias("storm_name"),
        "source_file",
        TF.fix_time("date", "time").alias("obs_time"),
        empty_to_null("record_id").alias("record_id"),
        "status",
        TF.latitude_degrees("latitude").alias("lat_deg"),
        TF.longitude_degrees("longitude").alias("lon_deg"),
        "max_wind_knots",
        F.when(F.col("_pressure") != S.MISSING_VALUE, F.col("_pressure")).alias("pressure_mb"),
        TF.wind_category("max_wind_knots").alias("category"),
        "line_no",
        TF.revision_date("source_file").alias("revision"),
        *radii,
    )
    return out.where(F.col("obs_time").isNotNull())


def newest_revision_only(fixes: DataFrame) -> DataFrame:
    """Keep each storm's fixes from the file with the greatest revision date
    (ties: greatest file name).

    The per-storm choice is an aggregate (one row per storm), joined back on
    (storm_id, source_file): broadcast after a size check, so a storm's
    fixes never gather in one task."""
    best = (
        fixes.groupBy("storm_id")
        .agg(F.max(F.struct("revision", "source_file")).alias("_best"))
        .select("storm_id", F.col("_best.source_file").alias("source_file"))
    )
    return join_per_key(fixes, best, ["storm_id", "source_file"], "left_semi")


def one_fix_per_time(fixes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (storm_id, obs_time): the lowest line_no wins."""
    extra = list(extra or [])
    rest = [c for c in FIX_COLUMNS if c not in ("storm_id", "obs_time")] + extra
    picked = fixes.groupBy("storm_id", "obs_time").agg(
        F.min(F.struct("line_no", *rest)).alias("_row")
    )
    return picked.select(
        "storm_id", "obs_time", *[F.col("_row")[c].alias(c) for c in rest]
    ).select(*FIX_COLUMNS, *extra)


def storm_observations(lines: DataFrame, with_radii: bool = False) -> DataFrame:
    """The fix table: newest revision per storm, one row per storm time.

    The fix candidates feed both the per-storm revision choice and the rows
    kept, so they are checkpointed once (compact typed rows, written to the
    shared checkpoint folder) instead of re-reading and re-parsing the raw
    text for each use."""
    extra = RADII if with_radii else []
    checkpoint_root(lines.sparkSession)
    fixes = file_fixes(lines, with_radii).checkpoint(eager=True)
    return one_fix_per_time(newest_revision_only(fixes), extra)


def with_previous_fix(fixes: DataFrame, values: list[str]) -> DataFrame:
    """Add prev_obs_time and prev_<c> for each of ``values`` from the storm's
    previous fix by obs_time (NULL on a storm's first fix)."""
    return with_previous(
        fixes,
        keys=["storm_id"],
        order="obs_time",
        values=values,
        segment=time_bucket("obs_time", TIME_SEGMENT),
    )
