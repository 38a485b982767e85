"""Storage behaviour of the processed zone: layout, overwrite, empty tables,
declared partition types, plans, and the whole-lake refresh."""

import os

from compare import data_dir
from stormlake.operators import tracks as T
from stormlake.plans import lake as PL
from stormlake.plans import rasters as PR
from stormlake.plans import tracks as PT
from stormlake.sources import lake, tables

# Made-up best-track lines covering the parsing rules.
EDGE_LINES = [
    ("AL012001, SAMPLE, 3,", None),
    ("2001080, 0000, , HU, 20.0N, 60.0W, 70", None),
    ("999999999, 0000, , HU, 20.0N, 60.0W, 70", "Cat_1"),
    ("20010801, 0600, L, HU, 20.0N, 60.0W, 140, 920, 0,", "Cat_5"),
    ("20010801, 0000, , HU, 20.0N", None),
    ("20010801, 0000, , HU, 20.0N, 60.0W, N/A", None),
    ("20010801, 0000, , HU, 20.0N, 60.0W,", None),
    ("20010801, , , TS, , , 40", "Non_Hurricane"),
    ("20010801, 0000, , TD, 20.0N, 60.0W, -99", None),
    ("20010801, 0000, , TD, 20.0N, 60.0W, -999", None),
    ("20010801, 0000, , TD, 20.0N, 60.0W, -98", "Non_Hurricane"),
    ("20010801, 0000, , , 20.0N, 60.0W, 70", None),
    ("20010801, 0000, , ZZ, 20.0N, 60.0W, 100", "Cat_3"),
    ("20010801, 0000, , EX, 20.0N, 60.0W, 70", "Cat_1"),
    ("20010801, 0000, , TS, 20.0N, 60.0W, 63.9", "Non_Hurricane"),
    ("20010801, 0000, , HU, 20.0N, 60.0W, 2147483648", None),
    ("", None),
    (" 20010801, 0000, , HU, 20.0N, 60.0W, 70", None),
    ("20010801, 0000, , 07, 20.0N, 60.0W, 64\r", "Cat_1"),
] + [(f"20010801, 0000, , HU, 1N, 1W, {w}", c) for w, c in [
    (63, "Non_Hurricane"), (64, "Cat_1"), (82, "Cat_1"), (83, "Cat_2"), (95, "Cat_2"), (96, "Cat_3"),
    (112, "Cat_3"), (113, "Cat_4"), (136, "Cat_4"), (137, "Cat_5")]]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_edge_lines(spark, scratch):
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            got = T.track_observations(_lines(spark, [v for v, _ in EDGE_LINES])).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
        assert sorted(r.category for r in got) == sorted(c for _, c in EDGE_LINES if c)


def test_track_table_layout_and_overwrite(spark, scratch):
    out = os.path.join(scratch, "tracks")
    t = PT.build_track_table(_lines(spark, [v for v, _ in EDGE_LINES] * 2), out)
    assert t.count() == 2 * sum(1 for _, c in EDGE_LINES if c)
    assert "status=07" in os.listdir(out)
    assert {r.status for r in t.collect()} >= {"07", "ZZ", "EX"}
    assert dict(t.dtypes)["status"] == "string"
    assert any(f.endswith(".snappy.parquet") for _, _, fs in os.walk(out) for f in fs)
    # A rewrite replaces the whole table, stale partitions included.
    PT.build_track_table(_lines(spark, ["20010801, 0000, , TS, 20.0N, 60.0W, 40"]), out)
    assert sorted(d for d in os.listdir(out) if d.startswith("status=")) == ["status=TS"]
    # Header-only input still leaves a readable, empty table.
    assert PT.build_track_table(_lines(spark, ["AL012001, SAMPLE, 0,"]), out).count() == 0


def test_status_filter_prunes_partitions(spark, scratch):
    out = os.path.join(scratch, "tracks")
    PT.write_track_table_from(tables.track_lines(spark, data_dir("sf0.001"), "value"), out)
    plan = PT.status_summary(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(status" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_refresh_counts_and_rerun(spark, scratch):
    folder = data_dir("sf0.001")
    lines = tables.track_lines(spark, folder, "value")
    files = tables.raster_files(spark, folder)
    first = {r.table_name: r.row_count for r in PL.refresh(spark, lines, files, scratch).collect()}
    assert first["tracks"] == T.track_observations(lines).count()
    assert first["raster_features"] == PR.decode_results(files).where("error IS NULL").count()
    again = {r.table_name: r.row_count for r in PL.refresh(spark, lines, files, scratch).collect()}
    assert again == first
    view = PL.sql_over_lake(spark, scratch, "SELECT COUNT(*) AS n FROM tracks WHERE status RLIKE '^[A-Z]{2}$' OR TRUE").collect()[0].n
    assert view == first["tracks"]


def test_refresh_without_feature_table(spark, scratch):
    folder = data_dir("sf0.001")
    lines = tables.track_lines(spark, folder, "value")
    no_files = tables.raster_files(spark, folder).where("length < 0")
    got = {r.table_name: r.row_count for r in PL.refresh(spark, lines, no_files, scratch).collect()}
    assert got["raster_features"] is None
    assert lake.read_feature_table(spark, os.path.join(scratch, "raster_features")) is None


def test_quarantine_accounts_for_every_line(spark, scratch):
    folder = data_dir("odd")
    lines = tables.track_lines(spark, folder, "source_file", "line_no", "value")
    rejected = PL.build_with_quarantine(lines, scratch).count()
    kept = lake.read_track_table(spark, os.path.join(scratch, "tracks")).count()
    headers = lines.where(T.header_line()).count()
    assert kept + rejected + headers == lines.count()
