"""Raster files to per-file features on Spark.

Files are filtered on path, name and length before any decoding (the
predicates are pushed to the scan), then reduced by ``mapInArrow`` with a
kernel from :mod:`raster_kernels`: one pass, no shuffle, a few numbers out per
file. Aggregations over bands and hours then run on those small rows.
"""

from __future__ import annotations

import functools
import importlib
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.functions.text import basename
from stormlake.functions.tracks import utc_year
from stormlake.operators import raster_kernels as K

# Ship the kernels by value: workers need NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[K.__name__])

IMAGERY_FOLDER = "raw/imagery"
RASTER_SUFFIX = ".nc"
VARIABLE = "CMI"

# Scan start inside an imagery file name: _s<yyyy><ddd><HH><mm><ss><tenth>
SCAN_PATTERN = r"_s([0-9]{4})([0-9]{3})([0-9]{2})([0-9]{2})([0-9]{2})([0-9])"
BAND_PATTERN = r"_C([0-9]{2})"


def input_files(files: DataFrame, folder: str = IMAGERY_FOLDER, suffix: str = RASTER_SUFFIX) -> DataFrame:
    """Files lying directly in ``folder`` whose name ends in ``suffix``
    (case-sensitive), does not start with '_' or '.', and that are not empty."""
    name = basename("path")
    prefix = folder.rstrip("/") + "/"
    return files.where(
        F.col("path").startswith(prefix)
        & ~F.substring(F.col("path"), len(prefix) + 1, 1 << 30).contains("/")
        & name.endswith(suffix)
        & ~name.startswith("_")
        & ~name.startswith(".")
        & (F.col("length") > 0)
    )


def require_decoder(decoder: str) -> None:
    """Fail the job up front when the decoding library is missing, instead of
    letting every file look unreadable."""
    if decoder not in K.DECODERS:
        raise ValueError(f"unknown decoder {decoder!r}")
    if decoder == "netcdf":
        importlib.import_module("netCDF4")


def _out_schema(files: DataFrame, extra: list[T.StructField]) -> T.StructType:
    return T.StructType([f for f in files.schema.fields if f.name != "content"] + extra)


SUMMARY_FIELDS = [
    T.StructField("error", T.StringType()),
    T.StructField("total_pixels", T.LongType()),
    T.StructField("valid_pixels", T.LongType()),
    T.StructField("sum_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("cold_pixels", T.LongType()),
    T.StructField("quantiles", T.ArrayType(T.DoubleType())),
]


def summarize(
    files: DataFrame,
    decoder: str = "npz",
    variable: str = VARIABLE,
    threshold: float | None = None,
    quantiles: tuple[float, ...] = (),
) -> DataFrame:
    """One row per file with its decode outcome and pixel statistics;
    all columns of ``files`` except ``content`` are carried through."""
    require_decoder(decoder)
    fn = functools.partial(
        K.summary_batches, decoder=decoder, variable=variable, threshold=threshold, quantiles=tuple(quantiles)
    )
    return files.mapInArrow(fn, _out_schema(files, SUMMARY_FIELDS))


def tiles(files: DataFrame, grid: int = 4, decoder: str = "npz", variable: str = VARIABLE) -> DataFrame:
    require_decoder(decoder)
    fn = functools.partial(K.tile_batches, decoder=decoder, variable=variable, grid=grid)
    extra = [
        T.StructField("tile_row", T.IntegerType()),
        T.StructField("tile_col", T.IntegerType()),
        T.StructField("valid_pixels", T.LongType()),
        T.StructField("mean_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
    ]
    return files.mapInArrow(fn, _out_schema(files, extra))


def histogram(files: DataFrame, decoder: str = "npz", variable: str = VARIABLE) -> DataFrame:
    """Per file and bin, valid pixel counts; ``files`` carries ``bin_width``."""
    require_decoder(decoder)
    fn = functools.partial(K.histogram_batches, decoder=decoder, variable=variable)
    extra = [T.StructField("bin_lower", T.DoubleType()), T.StructField("pixel_count", T.LongType())]
    return files.mapInArrow(fn, _out_schema(files, extra))


def features(summary: DataFrame) -> DataFrame:
    """Feature columns from a summary: mean (summed in double, narrowed to
    float once) and max; NULL when no pixel is valid."""
    return summary.select(
        "*",
        F.try_divide(F.col("sum_value"), F.col("valid_pixels")).cast("float").alias("mean_radiance"),
        F.col("max_value").cast("float").alias("max_radiance"),
    )


def band(name: Column | str) -> Column:
    b = F.regexp_extract(F.col(name) if isinstance(name, str) else name, BAND_PATTERN, 1)
    return F.when(b != "", b).try_cast("int")


def scan_time(name: Column | str) -> Column:
    """UTC scan start from an imagery file name; NULL when it doesn't match."""
    c = F.col(name) if isinstance(name, str) else name
    parts = [F.regexp_extract(c, SCAN_PATTERN, i) for i in range(1, 7)]
    year, doy, hh, mm, ss, tenth = [p.try_cast("bigint") for p in parts]
    jan1 = F.try_make_timestamp(year.cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    micros = (
        (doy - 1) * F.lit(86_400_000_000)
        + hh * F.lit(3_600_000_000)
        + mm * F.lit(60_000_000)
        + ss * F.lit(1_000_000)
        + tenth * F.lit(100_000)
    )
    ts = F.timestamp_micros(F.unix_micros(jan1) + micros)
    valid = (
        (parts[0] != "")
        & doy.between(1, 366)
        & hh.between(0, 23)
        & mm.between(0, 59)
        & ss.between(0, 59)
        # Day 366 exists only in leap years.
        & (utc_year(F.timestamp_micros(F.unix_micros(jan1) + (doy - 1) * F.lit(86_400_000_000))) == year)
    )
    return F.when(valid, ts)
