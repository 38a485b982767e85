"""Time-window joins as bucketed equi-joins.

Spark has no as-of or range join. Both sides get a time bucket; the side
whose window can cross a bucket boundary is repeated into the neighbouring
buckets it can reach (a fixed, small number), the join runs on
(bucket[, key]) and an exact time predicate finishes the match. Every pair
the query needs is found once, and no pair outside the window is formed
except within one bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_of(ts: str | Column, seconds: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(seconds))


def window_join(
    left: DataFrame,
    left_ts: str,
    right: DataFrame,
    right_ts: str,
    before_seconds: int,
    after_seconds: int,
    on: list[str] | None = None,
) -> DataFrame:
    """Pairs with ``left_ts - before <= right_ts <= left_ts + after`` and
    equal values in the columns ``on``.

    The right side is repeated into the left buckets its window reaches:
    two, as a bucket is as wide as the window."""
    width = max(before_seconds + after_seconds, 1)
    lb = left.withColumn("_bucket", bucket_of(left_ts, width))
    seconds = F.unix_seconds(F.col(right_ts))
    first, last = (F.floor((seconds + F.lit(shift)) / F.lit(width)) for shift in (-after_seconds, before_seconds))
    rb = right.withColumn("_bucket", F.explode(F.sequence(first, last)))
    lt, rt = F.unix_micros(F.col(left_ts)), F.unix_micros(F.col(right_ts))
    cond = (rt >= lt - F.lit(before_seconds * 1_000_000)) & (rt <= lt + F.lit(after_seconds * 1_000_000))
    return lb.join(rb, ["_bucket", *(on or [])]).where(cond).drop("_bucket")
