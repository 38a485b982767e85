"""Learning queries: k-means against a NumPy version, forecast and
classifier quality on later seasons, and features that never look ahead."""

import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from stormlake.operators import kmeans
from stormlake.operators.storm_scenes import RINGS, fix_scenes


def _lloyd_numpy(ids, pts, k, rounds=100):
    order = np.argsort(ids, kind="stable")
    centers, seen = [], set()
    for i in order:
        p = tuple(pts[i])
        if p not in seen:
            seen.add(p)
            centers.append(pts[i].astype(float))
        if len(centers) == k:
            break
    centers = np.array(centers)
    prev = None
    for _ in range(rounds):
        d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        for j in range(len(centers)):
            if (a == j).any():
                centers[j] = pts[a == j].mean(0)
        if prev is not None and (a == prev).all():
            break
        prev = a
    return a, centers


def test_kmeans_ties_and_duplicate_positions(spark):
    # Made-up points: two share a position, one sits exactly between centers.
    pts = spark.createDataFrame(
        [("a", 0.0, 0.0), ("b", 0.0, 0.0), ("c", 2.0, 0.0), ("d", 1.0, 0.0)], "id string, x double, y double"
    )
    out, centers, _ = kmeans.lloyd(pts, 3, key="id")
    got = {r.id: r.cluster for r in out.collect()}
    assert len(centers) == 3 and got["a"] == got["b"] == 0


def test_later_scenes_do_not_change_a_feature(spark):
    # Made-up scenes of one storm: missing pixels, an off-centre storm, none valid, and one after the allowed time.
    start = datetime(2021, 8, 1)
    y, x = np.mgrid[:16, :16]
    storm = lambda cy, cx: (290 - 80 * np.exp(-np.hypot(y - cy, x - cx) / 3)).ravel().tolist()
    holed = [None if i % 7 == 0 else p for i, p in enumerate(storm(7.5, 7.5))]
    fixes = spark.createDataFrame([("AL012021", start + timedelta(hours=6 * i), 50) for i in range(4)], "storm_id string, obs_time timestamp, max_wind_knots int")

    def rings(*late):
        rows = [(0, 10, storm(7.5, 7.5)), (6, -20, storm(9.0, 6.0)), (12, 0, holed), (18, 5, [None] * 256), (18, 6, [250.0]), *late]
        given = [(i, "AL012021", start + timedelta(hours=h, minutes=m), p) for i, (h, m, p) in enumerate(rows)]
        return {r.obs_time: r for r in fix_scenes(spark.createDataFrame(given, "scene_id long, storm_id string, scan_time timestamp, pixels array<float>"), fixes).collect()}

    got = rings()
    assert list(sorted(got)) == [start + timedelta(hours=h) for h in (0, 6, 12)]
    assert got == rings((12, 31, storm(7.5, 7.5)), (0, 90, [200.0] * 256))
    for r in got.values():
        temperatures = [r[c] for c in RINGS]
        assert temperatures == sorted(temperatures) and temperatures == pytest.approx([got[start][c] for c in RINGS], abs=6)


def _track(storm, points):
    t0 = datetime(2001, 8, 1)
    return [(storm, "X", "f", t0 + timedelta(hours=6 * i), None, "TS", la, lo, 40, None, "Non_Hurricane")
            for i, (la, lo) in enumerate(points)]
