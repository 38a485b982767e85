"""Downloads landed as files, and classic NetCDF files read from them. All objects are made up for the tests."""

import hashlib
import os
import struct
from datetime import datetime

import numpy as np
import pytest

from compare import assert_same, data_dir
from stormlake.operators.raster_kernels import MissingVariable, classic_netcdf_pixels, decode
from stormlake.plans import duckdb as sql
from stormlake.plans import objects
from stormlake.plans.rasters import landed_netcdf_features

CODES = {"i1": 1, "S1": 2, "i2": 3, "i4": 4, "f4": 5, "f8": 6}


def padded(data):
    return data + b"\0" * (-len(data) % 4)


def netcdf(variables, version=1):
    """A classic NetCDF file; variables are (name, array, attributes)."""
    count = lambda n: struct.pack(">Q" if version == 5 else ">I", n)
    name = lambda text: count(len(text)) + padded(text.encode())
    dims = [(f"{v}{i}", n) for v, array, _ in variables for i, n in enumerate(array.shape)]
    number = {d: i for i, (d, _) in enumerate(dims)}
    kind = lambda n, found: struct.pack(">I", found if n else 0) + count(n)

    def attributes(given):
        out = kind(len(given), 12)
        for key, value in given.items():
            value = np.atleast_1d(value)
            code = value.dtype.str[1:]
            out += name(key) + struct.pack(">I", CODES[code]) + count(value.size) + padded(value.astype(">" + code).tobytes())
        return out

    def build(begins):
        head = b"CDF" + bytes([version]) + count(0) + kind(len(dims), 10) + b"".join(name(d) + count(n) for d, n in dims) + attributes({}) + kind(len(variables), 11)
        for (v, array, given), begin in zip(variables, begins):
            code = array.dtype.str[1:]
            head += name(v) + count(array.ndim) + b"".join(count(number[f"{v}{i}"]) for i in range(array.ndim)) + attributes(given)
            head += struct.pack(">I", CODES[code]) + count(-(-array.nbytes // 4) * 4) + struct.pack(">I" if version == 1 else ">Q", begin)
        return head

    at, begins = len(build([0] * len(variables))), []
    for _, array, _ in variables:
        begins.append(at)
        at += -(-array.nbytes // 4) * 4
    return build(begins) + b"".join(padded(array.astype(array.dtype.newbyteorder(">")).tobytes()) for _, array, _ in variables)


PACKED = ("CMI", np.array([[1, 2, -1], [4, 5, 6]], dtype="i2"), {"scale_factor": np.float32(0.5), "add_offset": np.float32(10), "_FillValue": np.int16(-1)})
PLAIN = ("CMI", np.array([[[1.5, np.nan], [3.0, 4.0]]], dtype="f4"), {})
OTHER = ("t", np.arange(3, dtype="f8"), {"units": np.array([b"s"])})


@pytest.mark.parametrize("version", [1, 2, 5])
@pytest.mark.parametrize("order", [1, -1])
def test_classic_files_are_decoded(version, order):
    packed = classic_netcdf_pixels(netcdf([PACKED, OTHER][::order], version) + b"more bytes")
    np.testing.assert_array_equal(packed, [[10.5, 11, np.nan], [12, 12.5, 13]])
    np.testing.assert_array_equal(classic_netcdf_pixels(netcdf([PLAIN, OTHER][::order], version)), PLAIN[1])


def test_records_take_turns():
    """Two variables of two records each, made by hand: the first dimension has length 0 in the header."""
    data = netcdf([("CMI", np.zeros((0, 2), dtype="i4"), {}), ("t", np.zeros((0, 1), dtype="i4"), {})])
    data = data[:4] + struct.pack(">I", 2) + data[8:]
    begin, data = len(data), bytearray(data)
    # Type, size of a record and place of each variable.
    blank = struct.pack(">III", 4, 0, begin)
    first, second = data.index(blank), data.rindex(blank)
    data[first : first + 12], data[second : second + 12] = struct.pack(">III", 4, 8, begin), struct.pack(">III", 4, 4, begin + 8)
    np.testing.assert_array_equal(classic_netcdf_pixels(bytes(data) + struct.pack(">6i", 1, 2, 90, 3, 4, 91)), [[1, 2], [3, 4]])


def test_damaged_files_are_unreadable():
    whole = netcdf([OTHER, PACKED])
    for end in range(len(whole)):
        assert decode(whole[:end], "classic", "CMI") == (None, "unreadable"), end
    # Bytes that are missing after CMI do no harm.
    assert decode(netcdf([PACKED, OTHER])[:-8], "classic", "CMI")[1] is None
    assert decode(b"<html>" + bytes(500), "classic", "CMI")[1] == "unreadable"
    assert decode(netcdf([("CMI", np.array([b"a", b"b"]), {})]), "classic", "CMI")[1] == "unreadable"
    with pytest.raises(MissingVariable):
        classic_netcdf_pixels(netcdf([OTHER]))


def test_landing_twice_changes_nothing(spark, scratch):
    day = [datetime(2024, 1, d) for d in range(1, 5)]
    whole = netcdf([PACKED])
    attempts = [
        ("P/a.nc", day[0], whole), ("P/a.nc", day[2], whole[:9]), ("P/a.nc", day[1], whole),
        ("Q/b.nc", day[0], b"Q" * 4), ("R/b.nc", day[0], b"R" * 4), ("S/b.nc", day[0], b"S"), ("T/c.nc", day[0], b"unlisted"), ("P/", day[0], b""),
    ]
    listing = [("P/a.nc", len(whole)), ("Q/b.nc", 4), ("R/b.nc", 4), ("S/b.nc", 4), ("P/", 0)]
    downloads = spark.createDataFrame(attempts, "object_key string, fetched_at timestamp, content binary")
    latest = spark.createDataFrame(listing, "object_key string, size_bytes long")
    folder = f"{scratch}/raw/imagery"
    expected = [
        ("P/a.nc", "a.nc", 3, "landed", len(whole), hashlib.sha256(whole).hexdigest()),
        ("Q/b.nc", "b.nc", 1, "overwritten", None, None),
        ("R/b.nc", "b.nc", 1, "landed", 4, hashlib.sha256(b"RRRR").hexdigest()),
        ("S/b.nc", "b.nc", 1, "incomplete", None, None),
        ("T/c.nc", "c.nc", 1, "incomplete", None, None),
    ]
    written = None
    for _ in range(2):
        assert sorted(tuple(r) for r in objects.land_downloads(downloads, latest, scratch).collect()) == expected
        assert sorted(os.listdir(folder)) == ["a.nc", "b.nc"]
        times = [os.stat(f"{folder}/{f}").st_mtime_ns for f in ("a.nc", "b.nc")]
        assert written in (None, times)
        written = times
    with open(f"{folder}/a.nc", "rb") as f:
        assert f.read() == whole
    got = landed_netcdf_features(spark, scratch, f"{scratch}/features")
    assert sorted(tuple(r) for r in got.collect()) == [("a.nc", pytest.approx(11.8), 13.0, None), ("b.nc", None, None, "unreadable")]
    assert spark.read.parquet(f"{scratch}/features").count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_bytes_match_sql(spark, folder):
    folder = data_dir(folder)
    assert_same(objects.imagery_landing_bytes_at(spark, folder), sql.statement("imagery_landing_bytes"), folder)
