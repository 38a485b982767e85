"""Revision merges: order independence, idempotent reruns, and a stopped
run leaving the previous table readable."""

import os

from compare import data_dir
from stormlake.plans import revisions as RV
from stormlake.sources import tables, versioned


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_order_and_rerun(spark, scratch):
    lines = tables.track_lines(spark, data_dir("sf0.01"), "source_file", "line_no", "value")
    ranks = RV.file_ranks(lines)
    older = lines.join(ranks.where("rank > 1").select("source_file"), "source_file", "left_semi")
    only_new = _rows(RV.merge_newest_revisions(lines, os.path.join(scratch, "a")))
    RV.merge_newest_revisions(older, os.path.join(scratch, "b"))
    assert _rows(RV.merge_newest_revisions(lines, os.path.join(scratch, "b"))) == only_new
    commits = versioned.commits(spark, os.path.join(scratch, "b")).count()
    assert _rows(RV.merge_newest_revisions(lines, os.path.join(scratch, "b"))) == only_new
    assert versioned.commits(spark, os.path.join(scratch, "b")).count() == commits
    # An older revision applied after a newer one changes nothing.
    assert _rows(RV.merge_newest_revisions(older, os.path.join(scratch, "b"))) == only_new


def test_stopped_write_keeps_previous_table(spark, scratch):
    root = os.path.join(scratch, "t")
    df = spark.createDataFrame([("x", 1)], "s string, v int")
    versioned.commit_slices(df, root, "s", {"x": (1, "a")})
    # A write that never reaches its commit record leaves stray files only.
    df.selectExpr("s", "2 AS v").write.partitionBy("s").parquet(os.path.join(root, "write-unfinished"))
    assert [r.v for r in versioned.read(spark, root, "v int").collect()] == [1]
