"""Nothing is lost: equal landing times, empty slices, damaged files. All rows are made up for the tests."""

import io
import zlib
from datetime import datetime

import numpy as np
import pytest

from stormlake.operators import raster_kernels as K
from stormlake.plans import incremental as INC
from stormlake.sources import versioned

FIX = "20200901, {:02d}00,  , HU, 20.0N, 60.0W,  70,  980,"


def test_lines_with_the_last_landing_time_are_loaded(spark, scratch):
    when = datetime(2024, 5, 1)
    schema = "source_file string, line_no long, landed_at timestamp, value string"
    first = [("a.txt", 1, when, FIX.format(0))]
    INC.load_new_track_lines(spark.createDataFrame(first, schema), scratch)
    INC.load_new_track_lines(spark.createDataFrame([*first, ("a.txt", 2, when, FIX.format(6))], schema), scratch)
    stored = spark.read.parquet(f"{scratch}/tracks")
    assert sorted(r.line_no for r in stored.collect()) == [1, 2]


def test_a_slice_without_rows_reads_as_empty(spark, scratch):
    rows = spark.createDataFrame([("AB", 1)], "basin string, n int")
    versioned.commit_slices(rows, scratch, "basin", {"AB": (1, "x"), "CD": (1, "x")})
    assert versioned.read(spark, scratch, "n int").count() == 1
    versioned.commit_slices(rows.where("n > 1"), scratch, "basin", {"AB": (2, "y")})
    assert versioned.read(spark, scratch, "n int").count() == 0


def test_damaged_compressed_archive_is_unreadable_but_a_missing_decoder_fails(monkeypatch):
    out = io.BytesIO()
    np.savez_compressed(out, CMI=np.arange(4000, dtype=np.float32).reshape(40, 100))
    damaged = bytearray(out.getvalue())
    damaged[200:400] = b"\xff" * 200
    assert K.decode(bytes(damaged), "npz", "CMI") == (None, K.UNREADABLE)

    def fails(error):
        def decoder(content, variable):
            raise error
        return decoder

    monkeypatch.setitem(K.DECODERS, "made up", fails(zlib.error("bad block")))
    assert K.decode(b"x", "made up", "CMI") == (None, K.UNREADABLE)
    monkeypatch.setitem(K.DECODERS, "made up", fails(ImportError("no such library")))
    with pytest.raises(ImportError):
        K.decode(b"x", "made up", "CMI")
