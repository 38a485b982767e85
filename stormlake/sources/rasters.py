"""Raster files read straight from a raw-zone folder with Spark's
binary-file source.

Rows come out in the same shape as the landed-files table (path relative to
the raw-zone root, modification_time, length, content), so every raster job
runs unchanged on either. The listing is Spark's: hidden names (leading '_'
or '.') are skipped, and bytes are read by executors, never by the driver.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stormlake import schemas as S


def scan_raster_files(
    spark: SparkSession, raw_root: str, folder: str = "raw/imagery", suffix_glob: str = "*.nc"
) -> DataFrame:
    """Files matching ``suffix_glob`` (case-sensitive) directly in
    ``raw_root/folder``. A missing folder gives an empty result."""
    where = posixpath.join(raw_root.rstrip("/"), folder)
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", suffix_glob)
            .option("recursiveFileLookup", "false")
            .load(where)
        )
        files.limit(0).collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], S.RASTER_FILES)
        raise
    name = F.substring_index("path", "/", -1)
    return files.select(
        F.concat(F.lit(folder.rstrip("/") + "/"), name).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
