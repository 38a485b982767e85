"""Column expressions specific to best-track lines and fixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlake.schemas import BELOW_HURRICANE, CATEGORY_THRESHOLDS, SYNOPTIC_HOURS
from stormlake.functions.text import _col

# A fix line starts with an eight-digit date (a ninth digit still passes).
RECORD_PATTERN = r"^[0-9]{8}"
# A storm header's first field: basin letters, storm number, year.
STORM_ID_PATTERN = r"^[A-Za-z]{2}[0-9]{6}$"
# Revision date inside a best-track file name: besttrack_<basin>_r<yyyymmdd>.txt
REVISION_PATTERN = r"_r([0-9]{8})"
BASIN_PATTERN = r"^besttrack_(.+)_r[0-9]{8}"


def is_record_line(value: Column | str) -> Column:
    """True for observation lines; NULL-safe (NULL text gives false)."""
    return F.coalesce(_col(value).rlike(RECORD_PATTERN), F.lit(False))


def is_storm_id(stripped_field0: Column | str) -> Column:
    return F.coalesce(_col(stripped_field0).rlike(STORM_ID_PATTERN), F.lit(False))


def wind_category(wind: Column | str) -> Column:
    """Saffir-Simpson label of a wind in knots; status plays no part."""
    wind = _col(wind)
    expr = F.when(wind.isNull(), F.lit(None).cast("string"))
    for lower, label in CATEGORY_THRESHOLDS:
        expr = expr.when(wind >= lower, F.lit(label))
    return expr.otherwise(F.lit(BELOW_HURRICANE))


def fix_time(date: Column | str, time: Column | str) -> Column:
    """UTC timestamp from yyyyMMdd and HHmm text; NULL unless both are a valid
    calendar date and clock time. Independent of the session time zone."""
    date, time = _col(date), _col(time)
    valid = date.rlike(r"^[0-9]{8}$") & time.rlike(r"^[0-9]{4}$")
    ts = F.try_make_timestamp(
        F.substring(date, 1, 4).try_cast("int"),
        F.substring(date, 5, 2).try_cast("int"),
        F.substring(date, 7, 2).try_cast("int"),
        F.substring(time, 1, 2).try_cast("int"),
        F.substring(time, 3, 2).try_cast("int"),
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when(valid, ts)


def signed_degrees(c: Column | str, positive: str, negative: str) -> Column:
    """'26.3N' -> 26.3, '82.2W' -> -82.2 given the hemisphere letters; NULL
    for anything else."""
    c = _col(c)
    pattern = rf"^([0-9]+(\.[0-9]+)?)([{positive}{negative}])$"
    number = F.regexp_extract(c, pattern, 1)
    hemi = F.regexp_extract(c, pattern, 3)
    value = F.when(number != "", number).try_cast("double")
    return F.when(hemi == positive, value).when(hemi == negative, -value)


def latitude_degrees(c: Column | str) -> Column:
    return signed_degrees(c, "N", "S")


def longitude_degrees(c: Column | str) -> Column:
    return signed_degrees(c, "E", "W")


def revision_date(source_file: Column | str) -> Column:
    """The yyyymmdd revision date of a best-track file name, as text."""
    d = F.regexp_extract(_col(source_file), REVISION_PATTERN, 1)
    return F.when(d != "", d)


def file_basin(source_file: Column | str) -> Column:
    b = F.regexp_extract(_col(source_file), BASIN_PATTERN, 1)
    return F.when(b != "", b)


def storm_basin(storm_id: Column | str) -> Column:
    return F.substring(_col(storm_id), 1, 2)


def storm_season(storm_id: Column | str) -> Column:
    return F.substring(_col(storm_id), 5, 4).try_cast("int")


# Calendar fields in UTC from epoch arithmetic, so results do not depend on
# the session time zone.


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def utc_hour(ts: Column | str) -> Column:
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its whole UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def is_synoptic(ts: Column | str) -> Column:
    """Exactly on one of the synoptic hours (00, 06, 12, 18 UTC)."""
    on_the_hour = F.pmod(F.unix_micros(_col(ts)), F.lit(3_600_000_000)) == 0
    return on_the_hour & utc_hour(ts).isin(*SYNOPTIC_HOURS)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed time in hours as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3.6e9)
