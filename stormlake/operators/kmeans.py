"""Lloyd's k-means on two coordinates, with deterministic initial centers.

The k centers are the only state carried between rounds; they travel to
the executors inside the assignment expression, so each round is one
aggregation pass over the points with no join and no shuffle of points.
The points are checkpointed once so every round reads them, not their
lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.session import checkpoint_root, parallelism


def assign(centers: list[tuple[float, float]], x: str = "x", y: str = "y") -> Column:
    """Index of the nearest center by squared Euclidean distance; ties go to
    the lower index."""
    if not centers:
        return F.lit(None).cast("int")
    # The centers are one array value, not numbers in the expression, so every
    # round runs the same compiled code.
    points = F.array(*[F.struct(F.lit(float(cx)).alias("x"), F.lit(float(cy)).alias("y")) for cx, cy in centers])
    arr = F.transform(points, lambda p: (F.col(x) - p["x"]) * (F.col(x) - p["x"]) + (F.col(y) - p["y"]) * (F.col(y) - p["y"]))
    # array_position finds the first minimum, so ties go to the lower index.
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def initial_centers(points: DataFrame, k: int, key: str = "id", x: str = "x", y: str = "y") -> list[tuple[float, float]]:
    """Positions of the points with the k smallest keys, skipping a point
    whose position was already taken."""
    first = points.groupBy(x, y).agg(F.min(key).alias("_first"))
    rows = first.orderBy("_first").limit(k).collect()
    return [(r[x], r[y]) for r in rows]


def lloyd(
    points: DataFrame, k: int, key: str = "id", x: str = "x", y: str = "y", max_rounds: int = 100,
    start: list[tuple[float, float]] | None = None,
) -> tuple[DataFrame, list[tuple[float, float]], int]:
    """Run k-means until no assignment changes or ``max_rounds`` rounds, from
    the centers ``start`` or else from ``initial_centers``.

    Returns the points with ``cluster``, the final centers and the number of
    rounds. A center that loses all its points stays where it is."""
    checkpoint_root(points.sparkSession)
    pts = points.select(key, x, y).coalesce(parallelism(points.sparkSession)).checkpoint(eager=True)
    centers = start or initial_centers(pts, k, key, x, y)
    prev_centers = None
    rounds = 0
    while centers and rounds < max_rounds:
        rounds += 1
        now = assign(centers, x, y)
        changed = F.lit(1) if prev_centers is None else (now != assign(prev_centers, x, y)).cast("int")
        # One global aggregate per round: per-cluster sums and counts as
        # 3k conditional columns, plus the number of changed assignments.
        c = F.col("c")
        aggs = []
        for j in range(len(centers)):
            aggs += [
                F.sum(F.when(c == j, F.col(x))).alias(f"sx{j}"),
                F.sum(F.when(c == j, F.col(y))).alias(f"sy{j}"),
                F.count(F.when(c == j, 1)).alias(f"n{j}"),
            ]
        row = pts.select(now.alias("c"), x, y, changed.alias("ch")).agg(*aggs, F.sum("ch").alias("ch")).collect()[0]
        moved = [
            (row[f"sx{j}"] / row[f"n{j}"], row[f"sy{j}"] / row[f"n{j}"]) if row[f"n{j}"] else centers[j]
            for j in range(len(centers))
        ]
        n_changed = row["ch"] or 0
        prev_centers, centers = centers, moved
        if n_changed == 0:
            break
    out = pts.select(key, assign(prev_centers or centers, x, y).alias("cluster"))
    return out, centers, rounds
