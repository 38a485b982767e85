"""Raster decoding, statistics and the feature table's storage rules."""

import io
import math
import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from stormlake import schemas as S
from stormlake.plans import rasters as PR
from stormlake.sources import lake


def npz(**arrays) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def files_frame(spark, items):
    rows = [(p, datetime(2023, 8, 28, 12), len(b), bytearray(b)) for p, b in items]
    return spark.createDataFrame(rows, S.RASTER_FILES)


F32 = np.float32
# Made-up rasters for the test, including an archive cut short (h.nc) and
# one without a CMI array (g.nc).
EDGE = [
    ("raw/imagery/a.nc", npz(CMI=np.array([[1, 2], [3, 6]], F32))),
    ("raw/imagery/b.nc", npz(CMI=np.array([[1, np.nan], [3, np.nan]], F32))),
    ("raw/imagery/c.nc", npz(CMI=np.array([[-4, -2]], F32))),
    ("raw/imagery/d.nc", npz(CMI=np.arange(1, 9, dtype=F32).reshape(2, 2, 2))),
    (
        "raw/imagery/e.nc",
        npz(
            CMI=np.array([0, 10, -1], np.int16),
            CMI__FillValue=np.int16(-1),
            CMI_scale_factor=F32(0.5),
            CMI_add_offset=F32(100),
        ),
    ),
    ("raw/imagery/f.nc", npz(CMI=np.full((2, 2), np.nan, F32))),
    ("raw/imagery/g.nc", npz(DQF=np.zeros(3))),
    ("raw/imagery/h.nc", npz(CMI=np.ones((4, 4), F32))[:40]),
    ("raw/imagery/with space.nc", npz(CMI=np.array([5.0], F32))),
    # Inputs outside the rules: never scanned.
    ("raw/imagery/empty.nc", b""),
    ("raw/imagery/upper.NC", npz(CMI=np.ones(2, F32))),
    ("raw/imagery/_hidden.nc", npz(CMI=np.ones(2, F32))),
    ("raw/imagery/.dot.nc", npz(CMI=np.ones(2, F32))),
    ("raw/imagery/sub/inner.nc", npz(CMI=np.ones(2, F32))),
    ("raw/imagery/x.nc.tmp", npz(CMI=np.ones(2, F32))),
]


def test_decode_edge_cases(spark):
    got = {r.filename: r for r in PR.decode_results(files_frame(spark, EDGE)).collect()}
    assert set(got) == {"a.nc", "b.nc", "c.nc", "d.nc", "e.nc", "f.nc", "g.nc", "h.nc", "with space.nc"}
    assert (got["a.nc"].mean_radiance, got["a.nc"].max_radiance) == (3.0, 6.0)
    assert (got["b.nc"].mean_radiance, got["b.nc"].max_radiance) == (2.0, 3.0)
    assert (got["c.nc"].mean_radiance, got["c.nc"].max_radiance) == (-3.0, -2.0)
    assert (got["d.nc"].mean_radiance, got["d.nc"].max_radiance) == (4.5, 8.0)
    assert (got["e.nc"].mean_radiance, got["e.nc"].max_radiance) == (102.5, 105.0)
    assert got["f.nc"].mean_radiance is None and got["f.nc"].error is None
    assert got["g.nc"].error == "no_cmi"
    assert got["h.nc"].error == "unreadable"
    assert got["with space.nc"].mean_radiance == 5.0


def test_feature_table_storage_rules(spark, scratch):
    out = os.path.join(scratch, "features")
    t = PR.build_feature_table(files_frame(spark, EDGE), out)
    assert t.count() == 7
    # No input files at all: the table stays as it is.
    t = PR.build_feature_table(files_frame(spark, [("raw/imagery/_x.nc", b"1")]), out)
    assert t.count() == 7
    # A missing decoding library fails the job and leaves the table alone.
    with pytest.raises(ImportError):
        PR.build_feature_table(files_frame(spark, EDGE), out, decoder="netcdf")
    assert lake.read_feature_table(spark, out).count() == 7
    # Only unreadable files (made-up junk bytes): replaced by an empty table.
    t = PR.build_feature_table(files_frame(spark, [("raw/imagery/j.nc", b"junk")]), out)
    assert t.count() == 0
    assert lake.read_feature_table(spark, os.path.join(scratch, "never")) is None


def _brute_force(folder):
    """Decode the files of a raw zone with plain NumPy, outside Spark."""
    df = pd.read_parquet(os.path.join(folder, "raster_files.parquet"))
    out = {}
    for path, length, content in zip(df["path"], df["length"], df["content"]):
        name = path.rsplit("/", 1)[-1]
        if not path.startswith("raw/imagery/") or "/" in path[len("raw/imagery/"):]:
            continue
        if not name.endswith(".nc") or name[:1] in ("_", ".") or length <= 0:
            continue
        try:
            z = np.load(io.BytesIO(content), allow_pickle=False)
            files = z.files
        except Exception:
            out[name] = ("unreadable", None)
            continue
        if "CMI" not in files:
            out[name] = ("no_cmi", None)
            continue
        try:
            raw = z["CMI"]
        except Exception:
            out[name] = ("unreadable", None)
            continue
        if raw.dtype.kind in "iu":
            v = raw.astype(float) * float(z["CMI_scale_factor"]) + float(z["CMI_add_offset"])
            v[raw == z["CMI__FillValue"]] = np.nan
        else:
            v = raw.astype(float)
        out[name] = (None, v[~np.isnan(v)])
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_decode_results_brute_force(spark, sf):
    folder = data_dir(sf)
    want = _brute_force(folder)
    got = {r.filename: r for r in PR.raster_decode_results_at(spark, folder).collect()}
    assert set(got) == set(want)
    for name, (err, v) in want.items():
        r = got[name]
        assert r.error == err, name
        if err is None and v.size:
            assert r.mean_radiance == float(np.float32(v.sum() / v.size)), name
            assert r.max_radiance == float(np.float32(v.max())), name
        else:
            assert r.mean_radiance is None and r.max_radiance is None


def test_statistics_brute_force(spark):
    folder = data_dir("sf0.01")
    want = {k: v for k, (e, v) in _brute_force(folder).items() if e is None}
    q = {r.filename: r for r in PR.raster_approx_quantiles_at(spark, folder).collect()}
    m = {r.filename: r for r in PR.raster_missing_fraction_at(spark, folder).collect()}
    assert set(q) == set(want) == set(m)
    for name, v in want.items():
        n = v.size
        assert q[name].valid_pixels == n
        if n:
            s = np.sort(v)
            for qq, got in ((0.05, q[name].p05), (0.5, q[name].p50), (0.95, q[name].p95)):
                rank = math.ceil(qq * n)
                lo, hi = np.searchsorted(s, got, "left") + 1, np.searchsorted(s, got, "right")
                assert lo <= rank + 0.01 * n and hi >= rank - 0.01 * n
    summary = {r.outcome: r.file_count for r in PR.raster_error_summary_at(spark, folder).collect()}
    assert sum(summary.values()) == len(_brute_force(folder))
    tiles = PR.raster_tile_stats_at(spark, folder).groupBy("filename").sum("valid_pixels").collect()
    assert {r.filename: r[1] for r in tiles} == {k: v.size for k, v in want.items()}
    hist = PR.raster_pixel_histogram_at(spark, folder).groupBy().sum("pixel_count").collect()[0][0]
    assert hist == sum(v.size for v in want.values())


def test_band_hour_stats_pool_pixels(spark):
    folder = data_dir("sf0.01")
    rows = PR.raster_band_hour_stats_at(spark, folder).collect()
    want = {k: v for k, (e, v) in _brute_force(folder).items() if e is None}
    assert sum(r.file_count for r in rows) == len(want)
    assert sum(r.valid_pixels for r in rows) == sum(v.size for v in want.values())


def _pixels_with_shape(folder):
    """Decoded pixel arrays (NaN for missing) of readable input files."""
    df = pd.read_parquet(os.path.join(folder, "raster_files.parquet"))
    out = {}
    for path, length, content in zip(df["path"], df["length"], df["content"]):
        name = path.rsplit("/", 1)[-1]
        rest = path[len("raw/imagery/"):]
        if not path.startswith("raw/imagery/") or "/" in rest or not name.endswith(".nc"):
            continue
        if name[:1] in ("_", ".") or length <= 0:
            continue
        try:
            z = np.load(io.BytesIO(content), allow_pickle=False)
            raw = z["CMI"]
        except Exception:
            continue
        if raw.dtype.kind in "iu":
            v = raw.astype(float) * float(z["CMI_scale_factor"]) + float(z["CMI_add_offset"])
            v[raw == z["CMI__FillValue"]] = np.nan
        else:
            v = raw.astype(float)
        out[name] = v
    return out


def test_tile_stats_exact(spark):
    folder = data_dir("sf0.01")
    got = {(r.filename, r.tile_row, r.tile_col): r for r in PR.raster_tile_stats_at(spark, folder).collect()}
    arrays = _pixels_with_shape(folder)
    assert len(got) == 16 * len(arrays)
    for name, a in arrays.items():
        a = a.reshape(-1, *a.shape[-2:])
        h, w = a.shape[-2:]
        for i in range(4):
            for j in range(4):
                block = a[:, i * h // 4:(i + 1) * h // 4, j * w // 4:(j + 1) * w // 4].reshape(-1)
                v = block[~np.isnan(block)]
                r = got[(name, i, j)]
                assert r.valid_pixels == v.size
                if v.size:
                    assert math.isclose(r.mean_value, v.mean(), rel_tol=1e-12) and r.max_value == v.max()
                else:
                    assert r.mean_value is None and r.max_value is None
