"""What an infrared scene cut out around a storm says about it: how cold its clouds are from the centre outwards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.operators.timejoin import window_join

SIDE = 16  # pixels
# Limits of the rings around the cloud centre, in pixels.
RING_EDGES = (0, 1.2, 2.2, 3.2, 4.5, 6, 8, 11)
RINGS = [f"ring{i}" for i in range(len(RING_EDGES) - 1)]
# Warmer pixels (K) are clear sky.
CLEAR = 285.0
# The storm's own clouds lie within this distance (pixels) of its centre; others may be in view.
REACH = 4
# Scenes whose rings are computed together; bounds the working memory of a task.
SCENES_AT_ONCE = 256


def ring_means(scenes: np.ndarray) -> np.ndarray:
    """Mean temperature of each ring around the cloud centre, for scenes of SIDE x SIDE pixels; NaN marks missing ones.

    The centre starts in the middle and moves to where the cold is, so a storm
    need not be exactly in the middle. A ring without valid pixels takes the
    value of the next one inwards, or else outwards; only a scene without any
    valid pixel near the storm has no values."""
    valid = ~np.isnan(scenes)
    kelvin = np.where(valid, scenes, 0.0)
    cold = np.where(valid, np.clip(CLEAR - scenes, 0, None), 0.0) ** 2
    y, x = np.mgrid[:SIDE, :SIDE]
    cy = cx = np.full((len(scenes), 1, 1), (SIDE - 1) / 2)
    for _ in range(6):
        weight = cold * (np.hypot(y - cy, x - cx) <= REACH)
        total = weight.sum(axis=(1, 2), keepdims=True)
        cy, cx = (np.where(total > 0, (weight * c).sum(axis=(1, 2), keepdims=True) / np.where(total > 0, total, 1), old) for c, old in ((y, cy), (x, cx)))
    away = np.hypot(y - cy, x - cx)
    rings = []
    for inner, outer in zip(RING_EDGES, RING_EDGES[1:]):
        within = valid & (away >= inner) & (away < outer)
        count = within.sum(axis=(1, 2))
        rings.append(np.where(count > 0, (kelvin * within).sum(axis=(1, 2)) / np.maximum(count, 1), np.nan))
    return pd.DataFrame(np.stack(rings, axis=1)).ffill(axis=1).bfill(axis=1).to_numpy()


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def ring_temperatures(pixels: pd.Series) -> pd.Series:
    """``ring_means`` of a column of pixel arrays; NULL for a scene without valid pixels or of another size."""
    blank = np.full(SIDE * SIDE, np.nan)
    rings = []
    for at in range(0, len(pixels), SCENES_AT_ONCE):
        scenes = [p if p is not None and len(p) == SIDE * SIDE else blank for p in pixels.iloc[at : at + SCENES_AT_ONCE]]
        means = ring_means(np.array(scenes, dtype=np.float64).reshape(-1, SIDE, SIDE))
        rings += [None if np.isnan(m).any() else m for m in means]
    return pd.Series(rings, index=pixels.index, dtype=object)


def fix_scenes(scenes: DataFrame, fixes: DataFrame, minutes: int = 30) -> DataFrame:
    """Every fix that has usable scenes of its storm scanned within ``minutes`` of it, with their number and mean ring temperatures."""
    once = ring_temperatures.asNondeterministic()  # else the filter and the columns compute the rings each for themselves
    seen = scenes.select("storm_id", "scan_time", once("pixels").alias("_rings")).where("_rings IS NOT NULL")
    seen = seen.select("storm_id", "scan_time", *(F.col("_rings")[i].alias(r) for i, r in enumerate(RINGS)))
    near = window_join(
        fixes.select("storm_id", "obs_time", "max_wind_knots"), "obs_time", seen, "scan_time",
        before_seconds=minutes * 60, after_seconds=minutes * 60, on=["storm_id"],
    )
    return near.groupBy("storm_id", "obs_time", "max_wind_knots").agg(F.count(F.lit(1)).alias("scene_count"), *(F.avg(r).alias(r) for r in RINGS))
