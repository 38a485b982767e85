"""File-based sources: text track files and a raw-zone folder of rasters."""

import io
import os

import numpy as np

from stormlake.operators import tracks as T
from stormlake.operators.storms import storm_observations
from stormlake.plans import rasters as PR
from stormlake.sources import tables
from stormlake.sources.rasters import scan_raster_files
from stormlake.sources.tracks import read_ordered_track_text, read_track_text


def _npz(a):
    buf = io.BytesIO()
    np.savez(buf, CMI=np.asarray(a, np.float32))
    return buf.getvalue()


def test_text_files_feed_the_track_table(spark, scratch):
    # Made-up best-track file with CRLF endings and a header-only file.
    with open(os.path.join(scratch, "besttrack_al_r20240101.txt"), "wb") as fh:
        fh.write(b"AL012001, SAMPLE, 2,\r\n20010801, 0000, , HU, 20.0N, 60.0W, 70,\r\n20010801, 0600, , TS, 21.0N, 61.0W, 50\r\n")
    with open(os.path.join(scratch, "besttrack_ep_r20240101.txt"), "wb") as fh:
        fh.write(b"EP012001, EMPTY, 0,\n")
    lines = read_track_text(spark, scratch)
    assert {r.source_file for r in lines.collect()} == {"besttrack_al_r20240101.txt", "besttrack_ep_r20240101.txt"}
    obs = sorted((r.status, r.category) for r in T.track_observations(lines).collect())
    assert obs == [("HU", "Cat_1"), ("TS", "Non_Hurricane")]


def test_binary_file_scan_applies_the_input_rules(spark, scratch):
    folder = os.path.join(scratch, "raw", "imagery")
    os.makedirs(os.path.join(folder, "reprocessed"))
    content = {
        "a.nc": _npz([[1, 2], [3, 6]]),
        "b c.nc": _npz([4.0]),
        "upper.NC": _npz([1.0]),
        "_hidden.nc": _npz([1.0]),
        ".dot.nc": _npz([1.0]),
        "reprocessed/a.nc": _npz([9.0]),
        "manifest.txt": b"made-up manifest",
    }
    for name, data in content.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    files = scan_raster_files(spark, scratch)
    assert sorted(r.path for r in files.collect()) == ["raw/imagery/a.nc", "raw/imagery/b c.nc"]
    got = {r.filename: r.mean_radiance for r in PR.decode_results(files).collect()}
    assert got == {"a.nc": 3.0, "b c.nc": 4.0}
    assert scan_raster_files(spark, os.path.join(scratch, "missing")).count() == 0


def test_storm_fixes_from_text_equal_those_from_the_table(spark, scratch):
    table = tables.track_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "source_file", "line_no", "value")
    lines = table.dropDuplicates(["source_file", "line_no"]).orderBy("source_file", "line_no").toPandas()
    for name, rows in lines.groupby("source_file"):
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.writelines(f"{value}\n" for value in rows["value"].fillna(""))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        text = read_ordered_track_text(spark, scratch)
        assert text.rdd.getNumPartitions() > lines["source_file"].nunique()
        got = text.toPandas().sort_values(["source_file", "line_no"])
        fixes = storm_observations(text)
        # A carriage return before the line's end belongs to the ending.
        assert got["value"].tolist() == lines["value"].fillna("").str.removesuffix("\r").tolist()
        assert not got.duplicated(["source_file", "line_no"]).any()
        expected = storm_observations(table)
        assert fixes.count() == expected.count() > 0
        assert fixes.exceptAll(expected).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_lines_of_one_byte_keep_their_order_across_blocks(spark, scratch):
    # Made-up file of empty lines, the most lines that a block can hold.
    with open(os.path.join(scratch, "empty_lines.txt"), "w") as fh:
        fh.write("\n" * 1000 + "end")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        rows = sorted((r.line_no, r.value) for r in read_ordered_track_text(spark, scratch).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert len({n for n, _ in rows}) == 1001
    assert rows[-1][1] == "end"
