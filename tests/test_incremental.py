"""Incremental loads: same final table as a one-shot load, no doubling on
reruns or restarts, reproducible sampling."""

import math
import os

from pyspark.sql import functions as F

from compare import assert_same, data_dir
from stormlake.operators import tracks as T
from stormlake.plans import duckdb as D
from stormlake.plans import incremental as INC
from stormlake.plans import rasters as PR
from stormlake.sources import tables


def test_incremental_track_load_matches_sql(spark):
    folder = data_dir("odd")
    assert_same(INC.incremental_track_load_at(spark, folder), D.statement("incremental_track_load"), folder)


def test_restart_after_write_before_progress(spark, scratch):
    lines = tables.track_lines(spark, data_dir("sf0.01"), "source_file", "line_no", "landed_at", "value")
    mid = lines.select(F.unix_micros("landed_at").alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    INC.load_new_track_lines(lines, scratch, landed_until_micros=int(mid))
    # Simulate a stop after the table write: a second root shares the table
    # but has no progress record, so the same lines are offered again.
    other = os.path.join(scratch, "other")
    os.makedirs(other)
    os.symlink(os.path.join(scratch, "tracks"), os.path.join(other, "tracks"))
    INC.load_new_track_lines(lines, other)
    INC.load_new_track_lines(lines, other)
    got = INC.read_keyed_tracks(spark, other)
    assert got.count() == got.select("source_file", "line_no").distinct().count()
    one = lines.groupBy("source_file", "line_no").agg(F.min("value").alias("value"))
    assert got.count() == T.track_observations(one, keep=["source_file", "line_no"]).count()


def test_sample_is_reproducible_and_binomial(spark):
    folder = data_dir("sf0.1")
    a = INC.track_observation_sample_at(spark, folder)
    rows = sorted(map(tuple, a.collect()))
    assert rows == sorted(map(tuple, INC.track_observation_sample_at(spark, folder).repartition(3).collect()))
    lines = tables.track_lines(spark, folder, "source_file", "line_no", "value")
    n = T.track_observations(lines.groupBy("source_file", "line_no").agg(F.min("value").alias("value"))).count()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_incremental_raster_features_equal_full_build(spark, scratch):
    folder = data_dir("sf0.01")
    files = tables.raster_files(spark, folder)
    first = files.where("path < 'raw/imagery/CMIP_FD_C08'")
    INC.update_raster_features(first, scratch)
    got = INC.update_raster_features(files, scratch)
    want = PR.decode_results(files).where("error IS NULL").drop("error")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    log = spark.read.parquet(os.path.join(scratch, "decode_log"))
    assert log.count() == log.select("path", "modification_time").distinct().count()
    INC.update_raster_features(files, scratch)
    assert spark.read.parquet(os.path.join(scratch, "decode_log")).count() == log.count()
