"""Exact deduplication of texts through a cuckoo filter over their digests.

Texts count as equal when they are identical after every run of ASCII white
space is replaced by one space. Each text becomes a SHA-256 digest inside
Spark; equal digests of an Arrow batch are merged before anything is shuffled,
so a text that makes up a third of the corpus sends a few rows per task.
Digests then meet in hash buckets. Each bucket holds the live digests and a
cuckoo filter over them: a digest the filter doesn't know is new, one it may
know is compared with the stored digests.

Nulls count as empty texts. Rows that repeat a doc_id with an equal text are
one document. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.tables import documents, keep_rows, partitions

SLOTS = 4
MAX_KICKS = 200


class CuckooIndex:
    """A set of live digests with insertion and deletion.

    The filter keeps a 16-bit fingerprint of each digest in one of two buckets of four slots. The digests
    themselves are stored beside it: they settle whether a hit is real, and the filter is rebuilt from them
    at twice the size when an insertion finds no free slot.
    """

    def __init__(self, buckets: int = 64) -> None:
        self.stored: dict[bytes, list[int]] = {}
        self._resize(buckets)

    def _resize(self, buckets: int) -> None:
        while True:
            self.mask = buckets - 1
            self.table: list[list[int]] = [[] for _ in range(buckets)]
            if all(self._place(digest) for digest in self.stored):
                return
            buckets *= 2

    def _home(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2], "little"), int.from_bytes(digest[2:8], "little") & self.mask

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995 + 1)) & self.mask

    def _place(self, digest: bytes) -> bool:
        mark, bucket = self._home(digest)
        for at in (bucket, self._other(bucket, mark)):
            if len(self.table[at]) < SLOTS:
                self.table[at].append(mark)
                return True
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            mark, self.table[at][slot] = self.table[at][slot], mark
            at = self._other(at, mark)
            if len(self.table[at]) < SLOTS:
                self.table[at].append(mark)
                return True
        return False

    def may_hold(self, digest: bytes) -> bool:
        mark, bucket = self._home(digest)
        return mark in self.table[bucket] or mark in self.table[self._other(bucket, mark)]

    def __contains__(self, digest: bytes) -> bool:
        return self.may_hold(digest) and digest in self.stored

    def insert(self, digest: bytes, doc_id: int, count: int = 1) -> None:
        """Count a digest and remember the smallest document that has it."""
        if self.may_hold(digest) and (entry := self.stored.get(digest)) is not None:
            entry[0] = min(entry[0], doc_id)
            entry[1] += count
            return
        placed = self._place(digest)
        self.stored[digest] = [doc_id, count]
        if not placed:
            self._resize(2 * len(self.table))

    def delete(self, digest: bytes) -> bool:
        """Forget a live digest; False if it isn't one."""
        if digest not in self:
            return False
        del self.stored[digest]
        mark, bucket = self._home(digest)
        at = bucket if mark in self.table[bucket] else self._other(bucket, mark)
        self.table[at].remove(mark)
        return True


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of the normalised text."""
    text = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    return documents(docs).select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "min"), ("doc_id", "count")])
        yield from merged.select(["digest", "doc_id_min", "doc_id_count"]).rename_columns(["digest", "doc_id", "n"]).to_batches()


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = CuckooIndex()
    for batch in batches:
        for digest, doc_id, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            index.insert(digest, doc_id, n)
    # Most texts have no copy; only groups need to travel back to the documents.
    rows = [(d, i, n) for d, (i, n) in index.stored.items() if n > 1]
    for at in range(0, len(rows), 10_000):
        digests, ids, counts = zip(*rows[at : at + 10_000], strict=True)
        yield pa.record_batch({"digest": pa.array(digests, pa.binary()), "keep_id": pa.array(ids, pa.int64()), "group_size": pa.array(counts, pa.int64())})


def text_groups(docs: DataFrame) -> DataFrame:
    """For each document the one that stays for its text: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = text_digests(docs).distinct().checkpoint()
    merged = digests.mapInArrow(_merge_equal, "digest binary, doc_id long, n long")
    groups = merged.repartition(partitions(docs), "digest").mapInArrow(_repeated, "digest binary, keep_id long, group_size long")
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without those whose text another document with a smaller doc_id has; all columns stay."""
    return keep_rows(docs, text_groups(docs).where("kept"))


def text_groups_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """text_groups over the table `documents` of a folder."""
    return text_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
