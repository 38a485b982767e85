"""Queries without a SQL statement, checked against brute-force pandas and
hand-built inputs."""

import math
import re

import numpy as np
import pandas as pd

from compare import data_dir
from stormlake.functions.names import name_key
from stormlake.operators import storms as ST
from stormlake.plans import quality as Q
from stormlake.plans import rasters as PR
from stormlake.plans import storms as PS
from stormlake.plans import tracks as PT
from stormlake.sources import tables
from test_rasters import _brute_force


def _lines(spark, rows):
    return spark.createDataFrame(
        [("besttrack_al_r20240101.txt", i + 1, v) for i, v in enumerate(rows)], "source_file string, line_no bigint, value string"
    )


def test_storm_wind_radii(spark):
    # Made-up best-track block with quadrant radii.
    pad = ", -999" * 12
    rows = [
        "AL012004, TESTA, 3,",
        "20040801, 0000,  , HU, 20.0N, 60.0W, 70, 990" + pad + ",",
        "20040801, 0600,  , HU, 20.0N, 60.0W, 80, 985, 100, 90, -999, 120, 50, 40, 30, -5, 20, -999, 10, 15,",
        "20040801, 1200,  , HU, 20.0N, 60.0W, 90, 980, 120, 0, 0, 0, 60, 40, 30, 20, N/A, -999, 10, 15,",
    ]
    got = PS.storm_wind_radii(ST.storm_observations(_lines(spark, rows), with_radii=True)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.max_r34_nm, r.max_r50_nm, r.max_r64_nm) == (120, 60, 20)
    assert str(r.r34_time).startswith("2004-08-01 06:00")


def test_name_key_laws():
    assert name_key("  Ána   María ") == name_key("ana maria") == "ANA MARIA"
    assert name_key("ＫＡＴＲＩＮＡ") == "KATRINA"
    assert name_key("\tunnamed\n") == "UNNAMED"


def test_storm_name_index(spark):
    # Made-up headers: one name in three spellings, one unnamed storm.
    rows = []
    for i, name in enumerate(["Ána", "ANA", " ana  ", "UNNAMED"]):
        rows += [f"AL{i + 1:02d}{2001 + i}, {name}, 1,", f"{2001 + i}0801, 0000,  , TS, 20.0N, 60.0W, 40,"]
    got = Q.storm_name_index(PS.storm_summary(ST.storm_observations(_lines(spark, rows)))).collect()
    assert [(r.name_key, r.storm_count, r.first_season, r.last_season, r.spellings) for r in got] == [
        ("ANA", 3, 2001, 2003, 3)
    ]


def test_approx_distinct_storms_per_cell(spark):
    folder = data_dir("sf0.1")
    fixes = PS.load_fixes(spark, folder).toPandas().dropna(subset=["lat_deg", "lon_deg"])
    fixes["cl"] = np.floor(fixes.lat_deg / 5) * 5.0
    fixes["cn"] = np.floor(fixes.lon_deg / 5) * 5.0
    exact = fixes.groupby(["cl", "cn"]).storm_id.nunique()
    got = PS.approx_distinct_storms_per_cell_at(spark, folder).toPandas().set_index(["cell_lat", "cell_lon"])
    assert len(got) == len(exact)
    for key, n in exact.items():
        a = got.loc[key, "approx_storms"]
        assert a == n if n < 100 else abs(a - n) <= 0.05 * n


def test_approx_wind_quantiles_rank_window(spark):
    folder = data_dir("sf0.1")
    obs = PT.T.track_observations(tables.track_lines(spark, folder, "value")).toPandas()
    got = PT.approx_wind_quantiles_by_status_at(spark, folder).toPandas().set_index("status")
    for status, grp in obs.groupby("status"):
        s = np.sort(grp.max_wind_knots.values)
        n = len(s)
        assert got.loc[status, "record_count"] == n
        for q, col in ((0.1, "p10_wind"), (0.5, "p50_wind"), (0.9, "p90_wind")):
            v = got.loc[status, col]
            lo, hi = np.searchsorted(s, v, "left") + 1, np.searchsorted(s, v, "right")
            rank = math.ceil(q * n)
            assert hi >= lo and lo <= rank + 0.01 * n and hi >= rank - 0.01 * n


def _band(name):
    m = re.search(r"_C([0-9]{2})", name)
    return int(m.group(1)) if m else None


def test_imagery_aggregates_brute_force(spark):
    folder = data_dir("sf0.01")
    readable = {k: v for k, (e, v) in _brute_force(folder).items() if e is None}
    cat = tables.band_catalog(spark, folder).toPandas().set_index("band")
    files = tables.raster_files(spark, folder)
    # Threshold fraction over infrared bands.
    thr = {r.filename: r for r in PR.threshold_fraction(files, tables.band_catalog(spark, folder)).collect()}
    ir = {k: v for k, v in readable.items() if _band(k) in cat.index and cat.loc[_band(k), "quantity"] == "brightness_temperature"}
    assert set(thr) == set(ir)
    for k, v in ir.items():
        assert thr[k].cold_pixels == int((v < 220.0).sum())
    # Quantity summary.
    q = {r.quantity: r for r in PR.raster_quantity_summary_at(spark, folder).collect()}
    for quantity in ("reflectance", "brightness_temperature"):
        vs = [v for k, v in readable.items() if _band(k) in cat.index and cat.loc[_band(k), "quantity"] == quantity]
        allv = np.concatenate(vs)
        assert q[quantity].file_count == len(vs) and q[quantity].valid_pixels == allv.size
        assert math.isclose(q[quantity].mean_value, allv.mean(), rel_tol=1e-9)
    # Histogram per band and bin.
    h = PR.raster_pixel_histogram_at(spark, folder).toPandas()
    rows = []
    for k, v in readable.items():
        b = _band(k)
        if b is None or not v.size:
            continue
        w = 0.05 if b in cat.index and cat.loc[b, "quantity"] == "reflectance" else 5.0
        bins, n = np.unique(np.floor(v / w) * w, return_counts=True)
        rows += [(b, x, c, k) for x, c in zip(bins, n)]
    want = pd.DataFrame(rows, columns=["band", "bin_lower", "n", "f"]).groupby(["band", "bin_lower"]).agg(
        n=("n", "sum"), f=("f", "nunique"))
    got = h.set_index(["band", "bin_lower"]).sort_index()
    assert len(got) == len(want)
    assert (got.pixel_count.values == want.sort_index().n.values).all()


def test_band_anomaly_and_cadence(spark):
    folder = data_dir("sf0.01")
    feats = PR.decode_results(tables.raster_files(spark, folder)).where("error IS NULL")
    a = PR.band_anomaly(feats).toPandas()
    f = feats.toPandas().dropna(subset=["mean_radiance"])
    f["band"] = f.filename.map(_band)
    f = f.dropna(subset=["band"])
    stats = f.groupby("band").mean_radiance.agg(["mean", "std"])
    m = a.merge(stats, left_on="band", right_index=True)
    assert len(a) == len(f)
    assert np.allclose(m.band_mean, m["mean"]) and np.allclose(m.band_std.fillna(-1), m["std"].fillna(-1))
    gaps = PR.raster_cadence_gaps_at(spark, folder).toPandas()
    s = PR._summary_with_scan(tables.raster_files(spark, folder), "npz").select("band", "scan_time").toPandas()
    want = 0
    for _, g in s.dropna().drop_duplicates().groupby("band"):
        t = g.scan_time.sort_values()
        want += int(((t.diff().dt.total_seconds() / 60) > 60).sum())
    assert len(gaps) == want


def test_split_fields_and_preview(spark):
    from stormlake.plans import steps

    folder = data_dir("odd")
    lines = pd.read_parquet(f"{folder}/track_lines.parquet")
    want = sorted((f, n, v.split(",")) for f, n, v in zip(lines.source_file, lines.line_no, lines.value))
    got = sorted((r.source_file, r.line_no, list(r.fields)) for r in steps.split_fields_at(spark, folder).collect())
    assert got == want
    preview = [r.filename for r in steps.result_preview_at(spark, folder).collect()]
    feats = sorted(r.filename for r in PR.decode_results(tables.raster_files(spark, folder)).where("error IS NULL").collect())
    assert preview == feats[:20]
