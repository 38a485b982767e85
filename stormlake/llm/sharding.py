"""Shards of near equal size by histogram sort.

Every document gets a 64-bit sort key: the hash of its text above, the hash of
its doc_id below. Equal texts are therefore neighbours, and a text that a third
of all documents share can still be cut. The shards are ranges of this key.
Their limits are found by counting: each pass takes the exact bytes below 2^12
evenly spaced probes inside every range that still holds a limit, until each
limit is met within the tolerance. Only then are the rows exchanged, once, and
numbered. All of it is DataFrame expressions.

A null text has no bytes. Rows without a doc_id are left out; rows that repeat
a doc_id count each. With fewer rows than shards some shards stay empty. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.llm.tables import documents, partitions

#: Bits of the key that one pass refines.
PROBE_BITS = 12
#: Bytes that every row takes besides its text.
ROW_BYTES = 8


def _low(bits: int) -> int:
    return (1 << bits) - 1


def find_splitters(sizes: DataFrame, parts: int, tolerance: float) -> list[int]:
    """Keys that cut the rows (key, size) into parts of near equal size; a part begins at its key.

    tolerance is the share of a part's size by which a limit may miss its place. Keys are at least 0.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / parts
    goals = {i: total * i / parts for i in range(1, parts)}
    found: dict[int, int] = {}
    #: Ranges that hold limits: the prefix of the key, the bytes before it and the limits within.
    open_ranges, width = {0: (0, dict(goals))}, 63
    while open_ranges:
        step = min(PROBE_BITS, width)
        width -= step
        within = sizes if width + step == 63 else sizes.where(F.shiftright("key", width + step).isin(list(open_ranges)))
        counted = within.groupBy(F.shiftright("key", width).alias("probe")).agg(F.sum("size").alias("size")).collect()
        below: dict[int, list[tuple[int, int]]] = {}
        for probe, size in sorted(map(tuple, counted)):
            below.setdefault(probe >> step, []).append((probe, size))
        narrowed: dict[int, tuple[int, dict[int, float]]] = {}
        for prefix, (before, inside) in open_ranges.items():
            waiting = sorted(inside.items())
            for probe, size in below.get(prefix, []):
                while waiting and before + size >= waiting[0][1]:
                    part, goal = waiting.pop(0)
                    if goal - before <= slack or width == 0 and goal - before <= size / 2:
                        found[part] = probe << width
                    elif before + size - goal <= slack or width == 0:
                        found[part] = (probe + 1) << width
                    else:
                        narrowed.setdefault(probe, (before, {}))[1][part] = goal
                before += size
        open_ranges = narrowed
    return [min(found[i], _low(63)) for i in sorted(found)]


def part_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """How many splitters are at most key, as a balanced tree of comparisons."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], part_of(key, splitters[:middle], first)).otherwise(part_of(key, splitters[middle + 1 :], first + middle + 1))


def shard_documents(docs: DataFrame, shards: int = 24, tolerance: float = 0.002) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every document.

    The shards hold near equal bytes (law `bytes`), so they change with their number and grown_shard is null.
    slot numbers the rows of a shard from 0 without gaps, in key order.
    """
    high = F.shiftright(F.xxhash64("text"), 1).bitwiseAND(_low(63) - _low(31))
    sized = (
        documents(docs)
        .select(
            "doc_id",
            (F.octet_length("text") + ROW_BYTES).cast("long").alias("size"),
            F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
            high.bitwiseOR(F.xxhash64("doc_id").bitwiseAND(_low(31))).alias("key"),
        )
        .checkpoint()
    )
    # Each shard is sorted in several parts, so that no task has to sort a whole shard.
    per_shard = max(1, min(16, -(-partitions(docs) // shards)))
    part = part_of(F.col("key"), find_splitters(sized, shards * per_shard, tolerance))
    placed = sized.withColumn("part", part.cast("int")).withColumn("shard", F.floor(F.col("part") / per_shard).cast("int"))
    before = (
        placed.groupBy("shard", "part")
        .agg(F.count("*").alias("rows"))
        .select("part", (F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")).alias("earlier"))
    )
    return (
        placed.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("key", "doc_id")))
        .join(F.broadcast(before), "part")  # one row for each part, at most 16 a shard
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("earlier") + F.col("place") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    )


def shard_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """shard_documents over the table `documents` of a folder, in 24 shards."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
