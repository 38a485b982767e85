"""Best-track line parsing, validation and classification.

All steps are narrow transformations built from native expressions: no
Python runs on executors and nothing shuffles. The line is split once and
the needed fields are projected from the array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake import schemas as S
from stormlake.functions.text import field_at, field_count, lenient_int, split_fields
from stormlake.functions.tracks import is_record_line, is_storm_id, wind_category

TRACK_COLUMNS = [f.name for f in S.TRACK_TABLE.fields]
# Pieces needed to read fields 0 to 7 exactly (the ninth holds the rest).
HEAD_PIECES = S.FIELD_PRESSURE + 2


def record_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that start with eight ASCII digits (headers and junk go)."""
    return lines.where(is_record_line("value"))


def parse_fields(lines: DataFrame, keep: list[str] | None = None, count_fields: bool = True) -> DataFrame:
    """Name the fields of each line without validating them.

    Adds date, time, record_id, status, latitude, longitude (text, NULL past
    the end of the line), max_wind_knots (lenient integer) and field_count.
    Columns in ``keep`` are carried through.
    """
    keep = list(keep or [])
    split = lines.select(
        *keep,
        split_fields("value", HEAD_PIECES).alias("_f"),
        *([field_count("value").alias("field_count")] if count_fields else []),
    )
    f = F.col("_f")
    return split.select(
        *keep,
        field_at(f, S.FIELD_DATE).alias("date"),
        field_at(f, S.FIELD_TIME).alias("time"),
        field_at(f, S.FIELD_RECORD_ID).alias("record_id"),
        field_at(f, S.FIELD_STATUS).alias("status"),
        field_at(f, S.FIELD_LATITUDE).alias("latitude"),
        field_at(f, S.FIELD_LONGITUDE).alias("longitude"),
        lenient_int(F.get(f, S.FIELD_WIND)).alias("max_wind_knots"),
        *(["field_count"] if count_fields else []),
    )


def valid_observation() -> F.Column:
    """The track table's row rules over parsed fields."""
    return (
        F.col("date").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("max_wind_knots").isNotNull()
        & (F.col("max_wind_knots") > S.WIND_SENTINEL)
        & F.col("status").isNotNull()
        & (F.col("status") != "")
    )


def track_observations(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Validated, classified observations; every input row counts, repeats
    included. Output columns follow the track table (plus ``keep``)."""
    keep = list(keep or [])
    parsed = parse_fields(record_lines(lines), keep=keep, count_fields=False)
    return parsed.where(valid_observation()).select(
        *keep,
        "date",
        "time",
        "latitude",
        "longitude",
        "max_wind_knots",
        "status",
        wind_category("max_wind_knots").alias("category"),
    )


def line_parse(lines: DataFrame) -> DataFrame:
    """Every record line with named, unvalidated fields and its identity."""
    return parse_fields(record_lines(lines), keep=["source_file", "line_no"])


def header_line() -> F.Column:
    """True when the line is a storm header (first field is a storm id)."""
    return is_storm_id(field_at(split_fields("value", 2), 0))


def rejects(lines: DataFrame) -> DataFrame:
    """Every non-header line the track table drops, with the first rule it
    fails: not_record, short_line, bad_wind, wind_sentinel, blank_status."""
    # A capped split: fewer than seven pieces still means a short line.
    f = split_fields("value", HEAD_PIECES)
    wind = lenient_int(F.get(f, S.FIELD_WIND))
    status = field_at(f, S.FIELD_STATUS)
    reason = (
        F.when(~is_record_line("value"), "not_record")
        .when(F.size(f) < S.FIELD_WIND + 1, "short_line")
        .when(wind.isNull(), "bad_wind")
        .when(wind <= S.WIND_SENTINEL, "wind_sentinel")
        .when(status == "", "blank_status")
    )
    return (
        lines.where(~header_line())
        .select("source_file", "line_no", "value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
