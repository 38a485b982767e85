"""Table schemas, the track-line field layout and the wind category scale."""

from __future__ import annotations

from pyspark.sql import types as T

# Saffir-Simpson scale on sustained wind in knots: lower bound of each label,
# strongest first; anything below 64 knots is Non_Hurricane.
CATEGORY_THRESHOLDS: list[tuple[int, str]] = [
    (137, "Cat_5"),
    (113, "Cat_4"),
    (96, "Cat_3"),
    (83, "Cat_2"),
    (64, "Cat_1"),
]
BELOW_HURRICANE = "Non_Hurricane"
CATEGORY_ORDER = [BELOW_HURRICANE, "Cat_1", "Cat_2", "Cat_3", "Cat_4", "Cat_5"]

# Wind of this value or less is a missing-data sentinel.
WIND_SENTINEL = -99
# Pressure and radius value meaning "missing".
MISSING_VALUE = -999

# 0-based positions of the fields of a best-track fix line.
FIELD_DATE = 0
FIELD_TIME = 1
FIELD_RECORD_ID = 2
FIELD_STATUS = 3
FIELD_LATITUDE = 4
FIELD_LONGITUDE = 5
FIELD_WIND = 6
FIELD_PRESSURE = 7
# Quadrant radii (NE, SE, SW, NW) of 34, 50 and 64 knot winds.
RADII_FIELDS = {34: (8, 9, 10, 11), 50: (12, 13, 14, 15), 64: (16, 17, 18, 19)}

# Synoptic hours of best-track fixes (UTC).
SYNOPTIC_HOURS = (0, 6, 12, 18)

TRACK_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The stored track table, in read-back order (partition columns last).
TRACK_TABLE = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("max_wind_knots", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
TRACK_PARTITIONS = ["status", "category"]

# Incrementally loaded track table: the track table plus line identity.
KEYED_TRACK_TABLE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *TRACK_TABLE.fields,
    ]
)

RASTER_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FEATURE_TABLE = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("mean_radiance", T.FloatType()),
        T.StructField("max_radiance", T.FloatType()),
    ]
)

DECODE_RESULTS = T.StructType(
    [*FEATURE_TABLE.fields, T.StructField("error", T.StringType())]
)

STATUS_SUMMARY = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("max_wind", T.IntegerType()),
    ]
)

STORM_FIXES = T.StructType(
    [
        T.StructField("storm_id", T.StringType()),
        T.StructField("storm_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("obs_time", T.TimestampType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("lat_deg", T.DoubleType()),
        T.StructField("lon_deg", T.DoubleType()),
        T.StructField("max_wind_knots", T.IntegerType()),
        T.StructField("pressure_mb", T.IntegerType()),
        T.StructField("category", T.StringType()),
    ]
)

OBJECT_LISTING = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("etag", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)
