"""Command line: rebuild the lake, show the status summary, or run a query.

    python -m stormlake refresh RAW_DIR LAKE_DIR
    python -m stormlake summary LAKE_DIR
    python -m stormlake query NAME RAW_DIR [--rows N]

RAW_DIR holds the raw-zone tables (track_lines.parquet, raster_files.parquet,
...). The session comes from the usual Spark configuration (spark-submit or
spark-defaults); the recommended settings in ``stormlake.session`` are
applied where the configuration leaves them unset.
"""

from __future__ import annotations

import argparse
import posixpath

from pyspark.sql import SparkSession

from stormlake.plans import hazards, incremental, lake, models, objects, quality, rasters, revisions, scenes, steps, storms, tracks
from stormlake.session import RECOMMENDED_CONF
from stormlake.sources import tables
from stormlake.streaming import rasters as stream_rasters
from stormlake.streaming import tracks as stream_tracks

MODULES = [
    tracks, storms, quality, rasters, objects, scenes, revisions, incremental, lake, models, steps,
    hazards, stream_tracks, stream_rasters,
]


def _queries() -> dict:
    found = {}
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_at") and not name.startswith("_"):
                found[name[: -len("_at")]] = getattr(m, name)
    return found


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("stormlake")
    spark = builder.getOrCreate()
    for k, v in RECOMMENDED_CONF.items():
        if k != "spark.ui.enabled" and spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="stormlake", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("refresh", help="rebuild the track and raster feature tables")
    r.add_argument("raw_dir")
    r.add_argument("lake_dir")
    s = sub.add_parser("summary", help="observation count and peak wind per status")
    s.add_argument("lake_dir")
    q = sub.add_parser("query", help="run a named query over a raw zone")
    q.add_argument("name", choices=sorted(_queries()))
    q.add_argument("raw_dir")
    q.add_argument("--rows", type=int, default=20)
    args = p.parse_args(argv)

    spark = _session()
    if args.cmd == "refresh":
        lake.refresh(
            spark,
            tables.track_lines(spark, args.raw_dir, "value"),
            tables.raster_files(spark, args.raw_dir),
            args.lake_dir,
        ).show(truncate=False)
    elif args.cmd == "summary":
        tracks.status_summary(spark, posixpath.join(args.lake_dir, tracks.TRACK_TABLE_NAME)).show(truncate=False)
    else:
        _queries()[args.name](spark, args.raw_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
