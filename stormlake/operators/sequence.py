"""Ordered-sequence operators that stay balanced under hot keys.

A window partitioned only by a low-cardinality key (one file, one storm)
sends the whole key to a single task; the data promise allows one key to
hold a third of all rows. These helpers run the window inside bounded
segments of the ordering key instead, then stitch segments together with a
second, tiny window over per-segment summaries (one row per segment) and an
equi-join on (key, segment), which shuffles evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols):
    return [c for c in cols]


def carry_forward(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    segment: Column,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row (by
    ``order``) among rows with the same ``keys``.

    ``segment`` must be a non-decreasing function of ``order`` within a key
    (for example ``floor(line_no / 65536)``); each window then holds at most
    one segment of one key.
    """
    seg = "_seg"
    d = df.withColumn(seg, segment)
    w = (
        Window.partitionBy(*keys, seg)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = d.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    # One row per (key, segment): the running value at the segment's last
    # row. The window output is already partitioned by (key, segment), so
    # this aggregate needs no further exchange and no second scan.
    last_in_seg = local.groupBy(*keys, seg).agg(F.max_by(F.col("_local"), F.col(order)).alias("_last"))
    carry = last_in_seg.select(
        *keys,
        seg,
        F.last("_last", ignorenulls=True)
        .over(Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return (
        local.join(carry, [*keys, seg], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop(seg, "_local", "_carry")
    )


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    segment: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each of ``values``: the row just
    before this one by ``order`` among rows with the same ``keys`` (NULL for
    the first row). ``order`` must be unique within a key; ``segment`` must
    be non-decreasing in ``order`` (for example a time bucket)."""
    seg = "_seg"
    cols = [order, *values]
    d = df.withColumn(seg, segment)
    row = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy(*keys, seg).orderBy(order)
    local = d.withColumn("_local", F.lag(row).over(w))
    last_in_seg = d.groupBy(*keys, seg).agg(F.max_by(row, F.col(order)).alias("_last"))
    carry = last_in_seg.select(
        *keys,
        seg,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(seg)).alias("_carry"),
    )
    joined = local.join(carry, [*keys, seg], "left").withColumn(
        "_prev", F.coalesce(F.col("_local"), F.col("_carry"))
    )
    return joined.select(
        *[c for c in df.columns],
        *[F.col("_prev")[c].alias(prefix + c) for c in cols],
    )


def time_bucket(ts: str, seconds: int) -> Column:
    """Non-decreasing segment number of a timestamp column."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds))
