"""Listing, inventory and landing queries checked against DuckDB, plus an
actual landing of bytes from a bucket folder."""

import os

import pytest

from compare import assert_same, data_dir
from stormlake.plans import duckdb as D
from stormlake.plans import objects, rasters

QUERIES = {
    "object_latest_listing": objects.object_latest_listing_at,
    "object_inventory": objects.object_inventory_at,
    "object_landing_gap": objects.object_landing_gap_at,
    "landed_size_check": objects.landed_size_check_at,
    "imagery_landing": objects.imagery_landing_at,
    "raster_duplicate_content": rasters.raster_duplicate_content_at,
    "raster_basename_collisions": rasters.raster_basename_collisions_at,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_duckdb(spark, name, sf):
    folder = data_dir(sf)
    assert_same(QUERIES[name](spark, folder), D.statement(name), folder)


def _listing(spark, keys):
    # Made-up listing rows for the test.
    rows = [(k, s, None, "e", None) for k, s in keys]
    return spark.createDataFrame(rows, "object_key string, size_bytes bigint, last_modified timestamp, etag string, listed_at timestamp")


def test_select_objects_edges(spark):
    latest = objects.latest_listing(_listing(spark, [("P/a/3", 3), ("P/a/1", 1), ("P/a/", 0), ("P/b/2", 2), ("p/a/0", 9)]))
    assert [r.object_key for r in objects.select_objects(latest, "P/a/", 10).collect()] == ["P/a/1", "P/a/3"]
    assert objects.select_objects(latest, "P/a/", 0).count() == 0
    assert objects.select_objects(latest, "Q/", 5).count() == 0
    assert [r.filename for r in objects.select_objects(latest, "P/", 2).collect()] == ["1", "3"]


def test_land_objects_copies_bytes(spark, scratch):
    bucket = os.path.join(scratch, "bucket")
    # Made-up object bytes for the test.
    payload = {"P/a/x.nc": os.urandom(1000), "P/a/y.nc": b"\x00\x01 made-up bytes"}
    for key, data in payload.items():
        os.makedirs(os.path.dirname(os.path.join(bucket, key)), exist_ok=True)
        with open(os.path.join(bucket, key), "wb") as fh:
            fh.write(data)
    latest = objects.latest_listing(_listing(spark, [(k, len(v)) for k, v in payload.items()]))
    raw = os.path.join(scratch, "raw")
    objects.land_objects(spark, objects.select_objects(latest, "P/a/", 10), bucket, raw)
    got = {r.path: bytes(r.content) for r in spark.read.parquet(raw).collect()}
    assert got == {f"raw/imagery/{k.rsplit('/', 1)[1]}": v for k, v in payload.items()}
    again = objects.land_objects(spark, objects.select_objects(latest, "P/a/", 10), bucket, raw)
    assert sorted(r.path for r in again.collect()) == sorted(got)
    assert spark.read.parquet(raw).count() == 2
    empty = objects.land_objects(spark, objects.select_objects(latest, "none/", 10), bucket, raw)
    assert empty.count() == 0
    assert spark.read.parquet(raw).count() == 2
