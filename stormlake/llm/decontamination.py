"""Benchmark decontamination through a distributed positional inverted index.

The index holds, for each group of documents, the positions of every word that
some benchmark item uses, ordered by word and position. A phrase is looked up
from its rarest word: the positions of that word, less the word's offset in the
phrase, are where the phrase could start; each further word, the next rarest
first, keeps the starts at which its own list has a position. With a slack, a
word may also stand that many places beside its own (proximity). The index is
stored once and searched in place, so texts are read once and never shuffled.

Benchmark items are searched in blocks of bounded size, each over all
documents. Null texts have no words and match nothing, nor does an item without
words. Rows without an id are left out, repeated rows are taken once. Empty
tables give no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.tables import documents, keep_rows
from stormlake.llm.words import ALPHANUMERIC, scan, text_buffers, words_of

#: Benchmark text searched at a time; what every task gets grows no further.
BLOCK_BYTES = 4 << 20
#: Positions that one step of a search looks at.
STEP = 1 << 20


@dataclass(frozen=True)
class Phrases:
    """Distinct word sequences; words are numbers in `vocabulary`."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    #: Pairs of a phrase and the position in `items` of an item that has it.
    uses: np.ndarray
    items: list


def phrases_of(items: list[tuple[object, str]], window: int) -> Phrases:
    """All runs of `window` words of the items; an item with fewer words is one phrase."""
    words = words_of(*text_buffers(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    rows, of = [], []
    for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        for start in range(a, max(a + 1, b - window + 1)) if b > a else ():
            row = np.full(window, -1, dtype=np.int64)
            row[: min(b, start + window) - start] = numbers[start : min(b, start + window)]
            rows.append(row)
            of.append(item)
    distinct, which = np.unique(np.array(rows).reshape(-1, window), axis=0, return_inverse=True)
    uses = np.unique(np.stack([which.ravel(), np.array(of, dtype=np.int64)], axis=1), axis=0)
    return Phrases(vocabulary, distinct, (distinct >= 0).sum(axis=1), uses, [i for i, _ in items])


def build_index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """A row for each group of documents: their ids, where each begins, and the positions of the vocabulary's words.

    Positions count all words of the group; each document is followed by a gap, so no phrase runs into the next one.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in scan(batches, ALPHANUMERIC):
            number = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            at = np.flatnonzero(vocabulary[number] == words.hashes)
            order = np.argsort(number[at], kind="stable")
            counts = np.bincount(number[at], minlength=len(vocabulary))
            used = np.flatnonzero(counts)
            yield pa.record_batch({
                "doc_ids": pa.array([part["doc_id"].to_numpy().tobytes()], pa.binary()),
                "first": pa.array([words.first.astype(np.int64).tobytes()], pa.binary()),
                "terms": pa.array([used.astype(np.int32).tobytes()], pa.binary()),
                "counts": pa.array([counts[used].astype(np.int32).tobytes()], pa.binary()),
                "positions": pa.array([at[order].astype(np.int32).tobytes()], pa.binary()),
            })

    return documents(docs).mapInArrow(index, "doc_ids binary, first binary, terms binary, counts binary, positions binary")


def _search(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, first: np.ndarray, phrases: Phrases, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases and the words at which they start, for one group of documents."""
    frequency = np.zeros(len(phrases.vocabulary) + 1, dtype=np.int64)
    frequency[terms] = counts
    begin = np.zeros(len(phrases.vocabulary) + 1, dtype=np.int64)
    begin[terms] = np.cumsum(counts) - counts
    span = int(first[-1]) + 2 * phrases.words.shape[1] + 2 * slack + 2
    # One sorted array holds all lists: word number times span, plus position.
    lists = np.repeat(terms.astype(np.int64), counts) * span + positions
    present = np.where(phrases.words >= 0, frequency[phrases.words], np.iinfo(np.int64).max)
    order = np.argsort(present, axis=1, kind="stable")
    possible = np.flatnonzero(present.min(axis=1) > 0)
    rarest = phrases.words[possible, order[possible, 0]]
    sizes = frequency[rarest]
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(STEP, sizes.sum() + STEP, STEP), side="left") + 1
    for part in np.split(np.arange(len(possible)), np.unique(cuts[cuts < len(possible)])):
        if not len(part):
            continue
        which = np.repeat(possible[part], sizes[part])
        within = np.arange(len(which)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        start = positions[np.repeat(begin[rarest[part]], sizes[part]) + within] - order[which, 0]
        for rank in range(1, phrases.words.shape[1]):
            offset = order[which, rank]
            term = phrases.words[which, offset]
            wanted = term * span + start + offset
            near = np.searchsorted(lists, wanted - slack)
            holds = (term < 0) | (near < len(lists)) & (start + offset >= 0) & (lists[np.minimum(near, len(lists) - 1)] <= wanted + slack)
            which, start = which[holds], start[holds]
        document = np.searchsorted(first, start, side="right") - 1
        inside = (start >= 0) & (start + phrases.lengths[which] <= first[np.minimum(document + 1, len(first) - 1)])
        yield which[inside], start[inside]


def find_phrases(index: DataFrame, phrases: Phrases, slack: int = 0) -> DataFrame:
    """Where the phrases occur: doc_id, item (its position in phrases.items), start (word of the document) and length."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        by_phrase = np.searchsorted(phrases.uses[:, 0], np.arange(len(phrases.words) + 1))
        for batch in batches:
            for row in range(batch.num_rows):
                ids, first, terms, counts, positions = (np.frombuffer(batch[c][row].as_buffer(), dtype=t) for c, t in (("doc_ids", np.int64), ("first", np.int64), ("terms", np.int32), ("counts", np.int32), ("positions", np.int32)))
                if not len(positions):
                    continue
                for which, start in _search(terms, counts, positions.astype(np.int64), first, phrases, slack):
                    items = by_phrase[which + 1] - by_phrase[which]
                    each = np.repeat(np.arange(len(which)), items)
                    use = np.repeat(by_phrase[which], items) + np.arange(len(each)) - np.repeat(np.cumsum(items) - items, items)
                    document = np.searchsorted(first, start, side="right") - 1
                    yield pa.record_batch({
                        "doc_id": ids[document][each],
                        "item": phrases.uses[use, 1],
                        "start": (start - first[document])[each],
                        "length": phrases.lengths[which][each].astype(np.int64),
                    })

    return index.mapInArrow(search, "doc_id long, item long, start long, length long")


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items (item_id, text) in blocks of about BLOCK_BYTES of text."""
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0) -> tuple[DataFrame, DataFrame]:
    """Occurrences of benchmark passages (doc_id, item_id, start, length), and the number of words of each document.

    A passage is `window` consecutive words of an item, or a whole item of fewer.
    With a slack these are proximity matches: the words stand at most that many places from where the passage has them.
    """
    spark = docs.sparkSession
    matches, lengths = [], None
    for items in benchmark_blocks(benchmark):
        phrases = phrases_of(items, window)
        # Without any phrase the index still gives the documents' lengths.
        index = build_index(docs, phrases.vocabulary if len(phrases.vocabulary) else np.zeros(1, dtype=np.uint64)).checkpoint()
        lengths = lengths or document_lengths(index)
        if len(phrases.words):
            ids = spark.createDataFrame([(n, i) for n, i in enumerate(phrases.items)], "item long, item_id long")
            matches.append(find_phrases(index, phrases, slack).join(F.broadcast(ids), "item").drop("item"))
    found = matches[0] if matches else spark.createDataFrame([], "doc_id long, start long, length long, item_id long")
    for more in matches[1:]:
        found = found.unionByName(more)
    return found, lengths


def document_lengths(index: DataFrame) -> DataFrame:
    """doc_id and n_words of the indexed documents."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, first in zip(batch["doc_ids"], batch["first"], strict=True):
                yield pa.record_batch({"doc_id": np.frombuffer(ids.as_buffer(), dtype=np.int64), "n_words": np.diff(np.frombuffer(first.as_buffer(), dtype=np.int64))})

    return index.select("doc_ids", "first").mapInArrow(lengths, "doc_id long, n_words long")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """For each document how much of it stands in a benchmark: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    matches, lengths = benchmark_matches(docs, benchmark, window)
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("to")),
        lambda done, s: F.struct(
            (done["hit"] + F.greatest(s["end"] - F.greatest(s["start"], done["to"]), F.lit(0).cast("long"))).alias("hit"),
            F.greatest(done["to"], s["end"]).alias("to"),
        ),
    )["hit"]
    hits = matches.groupBy("doc_id").agg(spans.alias("spans"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    counted = hits.select("doc_id", covered.alias("n_hit"), "items")
    none = F.array().cast("array<string>")
    return lengths.distinct().join(counted, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size(F.coalesce("items", none)), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.coalesce("items", none)), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without those that contamination calls contaminated, by short items too; all columns stay."""
    matches, lengths = benchmark_matches(docs, benchmark, window)
    return keep_rows(docs, lengths.join(matches, "doc_id", "left_anti"))


def contamination_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """contamination of the table `documents` of a folder by its table `benchmark`."""
    return contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
