"""Streaming jobs: state kept in checkpoints, results equal to the batch
answer after a stop and restart with more files landing in between."""

import io
import os
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from stormlake import schemas as S
from stormlake.operators import storms as ST
from stormlake.plans import duckdb as D
from stormlake.plans import rasters as PR
from stormlake.sources import tables
from stormlake.streaming import rasters as SR
from stormlake.streaming import tracks as STR


def _land_in_parts(spark, df, order_col, folder, parts=3):
    """Write ``df`` as ``parts`` Parquet files in landing order."""
    os.makedirs(folder, exist_ok=True)
    cuts = df.select(F.unix_micros(order_col).alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    paths = []
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.where(F.unix_micros(order_col) > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.unix_micros(order_col) <= bounds[i + 1])
        tmp = os.path.join(folder, f"_tmp{i}")
        part.coalesce(1).write.parquet(tmp)
        paths.append([os.path.join(tmp, f) for f in os.listdir(tmp) if f.endswith(".parquet")][0])
    return paths


def _stream_twice(spark, scratch, name, rows, order_col, reader, job):
    staging = os.path.join(scratch, "staging")
    files = _land_in_parts(spark, rows, order_col, staging)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    root = os.path.join(scratch, name)
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(landing, f"part{i}.parquet"))
    job(reader(spark, landing, files_per_batch=1), root)
    os.link(files[2], os.path.join(landing, "part2.parquet"))
    job(reader(spark, landing, files_per_batch=1), root)
    return root


def test_landing_volume_restart(spark, scratch):
    folder = data_dir("odd")
    lines = tables.track_lines(spark, folder)
    root = _stream_twice(spark, scratch, "v", lines, "landed_at", STR.read_line_stream, STR.landing_volume)
    got = STR.read_published(spark, root, "window_start timestamp, window_end timestamp, line_count bigint, file_count bigint")
    assert_same(got, D.statement("landing_volume_by_hour"), folder)


def test_live_state_restart(spark, scratch):
    folder = data_dir("sf0.01")
    lines = tables.track_lines(spark, folder)
    root = _stream_twice(spark, scratch, "l", lines, "landed_at", STR.read_line_stream, STR.live_storm_state)
    got = STR.read_published(spark, root, STR.LIVE_STATE).toPandas()
    fixes = ST.file_fixes(lines.select("source_file", "line_no", "value")).toPandas()
    fixes["rev"] = fixes.revision.fillna("")
    fixes = fixes.sort_values(["obs_time", "rev", "source_file", "line_no"], ascending=[True, True, True, False])
    want = fixes.groupby("storm_id").tail(1).set_index("storm_id")
    got = got.set_index("storm_id").loc[want.index]
    assert len(got) == len(want)
    assert (got.obs_time == want.obs_time).all() and (got.source_file == want.source_file).all()
    assert (got.max_wind_knots == want.max_wind_knots).all()


def test_live_state_of_small_batches(spark, scratch):
    # Made-up lines: a header after its fixes, and lines delivered with other values later or earlier.
    fix = lambda hour, wind: f"20200801, {hour:02}00, , TS, 20.0N, 60.0W, {wind}, 1000,"
    rows = [
        ("a", 2, 1, fix(0, 40)), ("a", 3, 1, fix(6, 45)), ("a", 1, 2, "AL012020, ONE, 2,"), ("a", 3, 3, fix(12, 99)),
        ("a", 5, 3, fix(18, 50)), ("a", 4, 4, "AL022020, TWO, 1,"), ("a", 6, 4, ""), ("a", 6, 5, fix(23, 77)),
        ("b", 1, 5, "AL012020, ONE, 1,"), ("b", 2, 6, fix(3, 60)), ("b", 3, 7, fix(9, 65)), ("b", 3, 7, fix(9, 64)),
    ]
    schema = "source_file string, line_no long, landed_at timestamp, value string"
    landing = os.path.join(scratch, "landing")
    for n in range(1, 8):
        part = [(f, i, datetime(2020, 8, 2, t), v) for f, i, t, v in rows if t == n]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        if n in (3, 7):
            STR.live_storm_state(STR.read_line_stream(spark, landing, files_per_batch=1), os.path.join(scratch, "live"))
    got = {r.storm_id: (r.obs_time.hour, r.max_wind_knots, r.source_file) for r in STR.read_published(spark, os.path.join(scratch, "live"), STR.LIVE_STATE).collect()}
    assert got == {"AL012020": (9, 64, "b"), "AL022020": (18, 50, "a")}


def test_raster_stream_restart(spark, scratch):
    folder = data_dir("sf0.01")
    files = tables.raster_files(spark, folder)
    root = _stream_twice(spark, scratch, "r", files, "modification_time", SR.read_raster_stream, SR.decode_stream)
    got = sorted(map(tuple, SR.read_results(spark, root).collect()), key=str)
    want = sorted(map(tuple, PR.decode_results(files).collect()), key=str)
    assert got == want
    assert len(os.listdir(os.path.join(root, SR.FEATURES))) >= 3


def test_streams_of_tables_in_several_files(spark, scratch):
    # Made-up rasters and lines: each table is a folder of one or of several files.
    at = datetime(2020, 8, 2, 3)
    content = io.BytesIO()
    np.savez(content, CMI=np.array([[1.0, 2.0], [3.0, 6.0]], dtype=np.float32))
    rasters = [(f"raw/imagery/r{i}.nc", at, 9, b"broken" if i == 3 else content.getvalue()) for i in range(4)]
    lines = [("a", i, at, "x") for i in range(1, 5)]
    for files in (1, 3):
        folder = os.path.join(scratch, f"zone{files}")
        spark.createDataFrame(rasters, S.RASTER_FILES).repartition(files).write.parquet(f"{folder}/raster_files.parquet")
        spark.createDataFrame(lines, "source_file string, line_no long, landed_at timestamp, value string").repartition(files).write.parquet(f"{folder}/track_lines.parquet")
        got = sorted(map(tuple, SR.raster_stream_features_at(spark, folder).collect()))
        assert got == [*((f"r{i}.nc", 3.0, 6.0, None) for i in range(3)), ("r3.nc", None, None, "unreadable")]
        assert [(r.line_count, r.file_count) for r in STR.landing_volume_by_hour_at(spark, folder).collect()] == [(4, 1)]
