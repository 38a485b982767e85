"""Scene-to-track joins checked against a brute-force pandas version that
pairs every scene with every fix."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from stormlake.operators.storm_scenes import SIDE, ring_temperatures
from stormlake.plans import scenes as PS
from stormlake.plans.storms import storm_summary
from stormlake.sources import tables


@pytest.fixture(scope="module")
def inputs(spark):
    folder = data_dir("sf0.01")
    sc = PS._scenes(spark, folder).toPandas()
    fx = PS._fixes(spark, folder).toPandas()
    return folder, sc, fx


def _pairs(sc, fx):
    return sc.assign(_k=1).merge(fx.assign(_k=1), on="_k").drop(columns="_k")


def test_scene_storm_match(spark, inputs):
    folder, sc, fx = inputs
    p = _pairs(sc[["filename", "scan_time"]], fx)
    lag = p.scan_time - p.obs_time
    p = p[(lag >= pd.Timedelta(0)) & (lag <= pd.Timedelta(hours=6))]
    want = p.sort_values("obs_time").groupby(["filename", "storm_id"]).tail(1)
    got = PS.scene_storm_match_at(spark, folder).toPandas()
    assert len(got) == len(want)
    m = got.merge(want, on=["filename", "storm_id"])
    assert len(m) == len(want)
    assert (m.fix_time == m.obs_time).all()
    assert ((m.scan_time_x - m.fix_time).dt.total_seconds() / 60 - m.lag_minutes).abs().max() < 1e-6


def test_storm_scene_features(spark, inputs):
    folder, sc, fx = inputs
    bands = tables.band_catalog(spark, folder).toPandas()
    ir = set(bands[bands.quantity == "brightness_temperature"].band)
    s = sc[sc.band.isin(ir) & sc.mean_radiance.notna()]
    p = _pairs(s, fx[["storm_id", "obs_time", "max_wind_knots"]])
    p = p[(p.scan_time - p.obs_time).abs() <= pd.Timedelta(minutes=30)]
    want = p.groupby(["storm_id", "obs_time"]).agg(n=("filename", "size"), m=("mean_radiance", "mean")).reset_index()
    got = PS.storm_scene_features_at(spark, folder).toPandas()
    m = got.merge(want, on=["storm_id", "obs_time"])
    assert len(got) == len(want) == len(m)
    assert (m.scene_count == m.n).all()
    assert (m.mean_of_means - m.m).abs().max() < 1e-3


def test_storm_imagery_coverage(spark, inputs):
    folder, sc, fx = inputs
    life = fx.groupby("storm_id").obs_time.agg(["min", "max"]).reset_index()
    p = _pairs(sc, life)
    p = p[(p.scan_time >= p["min"]) & (p.scan_time <= p["max"])]
    want = p.groupby("storm_id").agg(n=("filename", "size"), b=("band", "nunique")).reset_index()
    got = PS.storm_imagery_coverage(storm_summary(PS._fixes(spark, folder)), PS._scenes(spark, folder)).toPandas()
    m = got.merge(want, on="storm_id")
    assert len(got) == len(want) == len(m)
    assert (m.scene_count == m.n).all() and (m.band_count == m.b).all()


def test_ring_temperatures_of_many_scenes_need_little_memory():
    pixels = pd.Series([np.full(SIDE * SIDE, 200.0 + i % 7) for i in range(8_000)])
    tracemalloc.start()
    rings = ring_temperatures.func(pixels)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(np.allclose(ring, 200.0 + i % 7) for i, ring in enumerate(rings))
    assert peak < 20 << 20
