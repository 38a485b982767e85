"""Joining detail rows to a per-key table (one row per storm, file or
content digest).

A shuffle join on such a key sends all detail rows of a hot key to one
task. When the per-key table is small it is broadcast instead, so the
detail rows never move; the size is checked by counting it first. Above
the bound the join shuffles on the key and adaptive execution's skew-join
handling splits hot partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-key rows broadcast at most; a few dozen bytes each, so tens of MB.
MAX_BROADCAST_ROWS = 1_000_000


def join_per_key(
    detail: DataFrame, per_key: DataFrame, on: list[str], how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    if per_key.count() <= max_rows:
        return detail.join(F.broadcast(per_key), on, how)
    return detail.join(per_key, on, how)
