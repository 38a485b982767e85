"""Removal of passages that an earlier document has, with a count-min sketch as prefilter.

A passage is a window of consecutive words. Its anchor is the smallest hash of
the short word runs within it, so equal windows have equal anchors, and about
twenty neighbouring windows share one. Every task sketches how many of its
documents have each anchor. The sketches are merged, block by block of the hash
range, and then estimate how many documents have an anchor: never too few. Only
windows with an anchor estimated to be in two documents are grouped exactly, so
none is lost.

Words are runs of anything but ASCII white space, unchanged. Texts with fewer
words than a window stay whole, nulls have no words. Rows without a doc_id are
left out; rows that repeat one with an equal text count once. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.tables import documents, partitions, stored
from stormlake.llm.words import PLAIN, Words, mix, runs, scan

#: Words of the runs that anchors are chosen from.
ANCHOR_WORDS = 8
#: Counters in each of the two rows of a block's sketch.
SKETCH_WIDTH = 1 << 21


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window and the document it lies in, or -1 for one that crosses into the next."""
    run = min(ANCHOR_WORDS, window)
    smallest, width, wanted = runs(words.hashes, run, seed=11), 1, window - run + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[: max(0, len(smallest) - step)], smallest[step:])
        width += step
    count = np.diff(words.first)
    document = np.repeat(np.arange(len(count)), count)[: len(smallest)]
    return smallest, np.where(np.arange(len(smallest)) + window <= words.first[document + 1], document, -1)


def outlines(docs: DataFrame, window: int) -> DataFrame:
    """For each document: number of words, SHA-256 of its words joined by spaces, and its distinct anchors."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in scan(batches, PLAIN):
            anchor, document = window_anchors(words, window)
            new = np.flatnonzero((document >= 0) & np.r_[True, (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])][: len(anchor)])
            order = new[np.lexsort((anchor[new], document[new]))]
            anchor, document = anchor[order], document[order]
            once = np.r_[True, (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])][: len(anchor)]
            ends = np.cumsum([0, *np.bincount(document[once], minlength=part.num_rows)], dtype=np.int32)
            yield pa.record_batch({
                "doc_id": part["doc_id"],
                "n_words": np.diff(words.first).astype(np.int64),
                "sha256": pa.array([hashlib.sha256(b" ".join(t.as_buffer().to_pybytes().split())).digest() for t in part["text"]], pa.binary()),
                "anchors": pa.ListArray.from_arrays(ends, anchor[once].view(np.int64)),
            })

    return docs.mapInArrow(outline, "doc_id long, n_words long, sha256 binary, anchors array<long>")


def _cells(anchor: np.ndarray) -> np.ndarray:
    """The counters of each anchor, one in either row of a sketch."""
    return np.stack([(mix(anchor, seed) % np.uint64(SKETCH_WIDTH)).astype(np.int64) + row * SKETCH_WIDTH for row, seed in enumerate((21, 22))])


def _sketch(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """For each block of anchors a part of its sketch (step 0), as counters with a count, and the anchors with their documents (step 1)."""
    for batch in batches:
        anchor = batch["anchors"].flatten().to_numpy().view(np.uint64)
        doc = np.repeat(batch["doc_id"].to_numpy(), batch["anchors"].value_lengths().to_numpy())
        block = (mix(anchor, 20) % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(blocks + 1))
        rows = []
        for b in np.flatnonzero(np.diff(cuts)):
            of = order[cuts[b] : cuts[b + 1]]
            cell, n = np.unique(_cells(anchor[of]), return_counts=True)
            # From two on, more doesn't matter.
            rows += [(int(b), 0, cell.astype(np.int32).tobytes(), np.minimum(n, 2).astype(np.uint8).tobytes()), (int(b), 1, anchor[of].tobytes(), doc[of].tobytes())]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], names=["block", "step", "left", "right"])


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sketches of a block, which come first, then pass on the anchors that they put in two documents or more."""
    counters, current = np.zeros(2 * SKETCH_WIDTH, dtype=np.uint8), None
    for batch in batches:
        for row in range(batch.num_rows):
            block, step = batch["block"][row].as_py(), batch["step"][row].as_py()
            left, right = batch["left"][row].as_buffer(), batch["right"][row].as_buffer()
            if block != current:
                counters[:], current = 0, block
            if step == 0:
                cell = np.frombuffer(left, dtype=np.int32)
                counters[cell] = np.minimum(counters[cell] + np.frombuffer(right, dtype=np.uint8), 2)
            else:
                anchor = np.frombuffer(left, dtype=np.uint64)
                often = counters[_cells(anchor)].min(axis=0) > 1
                if often.any():
                    yield pa.record_batch({"doc_id": np.frombuffer(right, dtype=np.int64)[often], "anchor": anchor[often].view(np.int64)})


def _windows(part: pa.RecordBatch, words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of each window whose anchor is listed for its document, its first word, and the document."""
    anchor, document = window_anchors(words, window)
    listed = part["anchors"]
    owner = np.repeat(np.arange(part.num_rows), listed.value_lengths().to_numpy())
    # One number for an anchor in a document.
    known = np.sort(mix(listed.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64))
    own = mix(anchor) + np.maximum(document, 0).astype(np.uint64)
    at = np.flatnonzero((document >= 0) & (known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own)) if len(known) else np.zeros(0, dtype=np.int64)
    return runs(words.hashes, window, seed=31)[at], (runs(words.hashes, window, seed=33)[at] >> np.uint64(32)), at, document[at]


def _emit_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part, words in scan(batches, PLAIN):
        key, check, _, document = _windows(part, words, window)
        order = np.lexsort((key, document))
        key, check, document = key[order], check[order], document[order]
        once = np.r_[True, (key[1:] != key[:-1]) | (document[1:] != document[:-1])][: len(key)]
        yield pa.record_batch({"key": key[once].view(np.int64), "check": check[once].astype(np.int32, casting="unsafe"), "doc_id": part["doc_id"].to_numpy()[document[once]]})


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Remove the words that a window in `taken` covers."""
    for part, words in scan(batches, PLAIN):
        key, _, start, document = _windows(part, words, window)
        taken = part["taken"]
        owner = np.repeat(np.arange(part.num_rows), taken.value_lengths().to_numpy())
        known = np.sort(mix(taken.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64))
        own = mix(key) + document.astype(np.uint64)
        gone = start[known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own]
        change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(change, gone, 1)
        np.add.at(change, gone + window, -1)
        kept = np.cumsum(change[:-1]) == 0
        texts = []
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            texts.append(b" ".join([words.text(w) for w in a + np.flatnonzero(kept[a:b])]))
        n = np.diff(words.first)
        removed = n - np.diff(np.concatenate(([0], np.cumsum(kept)))[words.first])
        yield pa.record_batch({"doc_id": part["doc_id"], "n_removed": removed.astype(np.int64), "kept": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_passages(docs: DataFrame, window: int = 50) -> tuple[DataFrame, DataFrame]:
    """Cut every word that lies in a window which a document with a smaller doc_id has too.

    Returns the documents that lose words (doc_id, n_removed, kept: the remaining words joined by spaces), and for all
    documents doc_id, n_words and sha256 of the whole.
    """
    docs = documents(docs)
    blocks = partitions(docs)
    outline = stored(outlines(docs, window), "outlines").dropDuplicates(["doc_id"])
    # A whole copy loses all its words; it needn't be compared window by window.
    copied = outline.where(F.col("n_words") >= window).groupBy("sha256").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = stored(outline.join(copied, "sha256").where("doc_id > first").select("doc_id", F.col("n_words").alias("n_removed")), "copies")
    firsts = outline.select("doc_id", "anchors").join(copies, "doc_id", "left_anti")

    sketched = firsts.mapInArrow(lambda batches: _sketch(batches, blocks), "block int, step int, left binary, right binary")
    repeated = sketched.repartition(blocks, "block").sortWithinPartitions("block", "step").mapInArrow(_estimate, "doc_id long, anchor long")
    anchors = repeated.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    texts = stored(docs.dropDuplicates(["doc_id"]).join(anchors, "doc_id"), "texts")

    windows = texts.mapInArrow(lambda batches: _emit_windows(batches, window), "key long, check int, doc_id long")
    earliest = windows.groupBy("key", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    taken = windows.join(earliest, ["key", "check"]).where("doc_id > first").groupBy("doc_id").agg(F.collect_list("key").alias("taken"))
    cut = texts.join(taken, "doc_id").mapInArrow(lambda batches: _cut(batches, window), "doc_id long, n_removed long, kept string")
    return cut.unionByName(copies.withColumn("kept", F.lit(""))), outline.select("doc_id", "n_words", "sha256")


def passage_report(docs: DataFrame, window: int = 50) -> DataFrame:
    """For each document the number of its words, of those removed, and the digest of what is left."""
    cut, whole = remove_passages(docs, window)
    return whole.join(cut.select("doc_id", "n_removed", F.sha2("kept", 256).alias("kept_sha256")), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("kept_sha256", F.lower(F.hex("sha256"))).alias("kept_sha256")
    )


def passage_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """passage_report over the table `documents` of a folder, by windows of 50 words."""
    return passage_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
