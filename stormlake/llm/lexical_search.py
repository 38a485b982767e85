"""Ranked lexical search: the best documents for each of many queries, scoring equal documents once.

What a document scores depends only on how often it has the queries' words and
on how long it is. So documents are reduced to bags: the numbers of the words
that any query uses, how often each occurs, and a length measure. Documents
with equal bags form a class. Each class is scored once, and only classes that
reach a query's best are expanded into their documents, lowest doc_id first.
Classes are told apart by a hash; that no two of them share one is verified on
the bags themselves, and with another hash if they do.

Weights are those of BM25 in whole numbers (k1 1.2 and b 0.5 scaled by the
constants below), so results don't depend on the order of additions.

Queries are searched in blocks of bounded size, each over all documents. Words
are runs of ASCII letters and digits and of everything outside ASCII, A-Z
lower-cased. A null or empty text has no words: it isn't counted and never
found, and a query without words finds nothing. Rows that share an item_id are
one query with the words of all of them; rows without one are left out, as are
documents without a doc_id. Rows that repeat another count in the corpus's
statistics and are found once. Empty tables give no results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.llm.tables import documents, stored
from stormlake.llm.words import ALPHANUMERIC, scan, text_buffers, words_of

#: Query text searched at a time; what every task gets grows no further.
BLOCK_BYTES = 4 << 20
#: Places that a query's result has.
PLACES = 50
#: Percent of the length measure that follows the document's length.
LENGTH_PERCENT = 50
#: Additions that one step of scoring makes.
STEP = 1 << 21


@dataclass(frozen=True)
class Queries:
    """Queries by place in `items`; words are places in `vocabulary`, hashes in ascending order."""

    items: list
    vocabulary: np.ndarray
    #: Queries that use word w: users[first[w] : first[w + 1]].
    users: np.ndarray
    first: np.ndarray


def index_queries(rows: list[tuple[object, str]]) -> Queries:
    """The queries (item_id, text), rows of one item being taken together."""
    items = sorted({item for item, _ in rows})
    place = {item: n for n, item in enumerate(items)}
    words = words_of(*text_buffers(pa.array([text for _, text in rows], pa.string())), ALPHANUMERIC)
    query = np.repeat(np.array([place[item] for item, _ in rows], dtype=np.int64), np.diff(words.first))
    vocabulary, number = np.unique(words.hashes, return_inverse=True)
    pairs = np.unique(np.stack([number, query], axis=1), axis=0)
    return Queries(items, vocabulary, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(vocabulary) + 1)))


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of about BLOCK_BYTES of text."""
    rows = queries.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    for block in range(blocks):
        yield index_queries([tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()])


def pack_bag(words: np.ndarray, times: np.ndarray) -> bytes:
    """Word numbers, ascending, and how often each occurs; equal bags give equal bytes."""
    width = int(times.max(initial=0)).bit_length() > 8
    return bytes([width]) + words.astype("<u4").tobytes() + times.astype("<u4" if width else "<u1").tobytes()


def unpack_bag(bag: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = (len(bag) - 1) // (8 if bag[0] else 5)
    return np.frombuffer(bag, "<u4", n, 1), np.frombuffer(bag, "<u4" if bag[0] else "<u1", n, 1 + 4 * n)


def bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of words and bag: doc_id, n and bag (null without a word of the vocabulary)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for part, words in scan(batches, ALPHANUMERIC):
            number = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            used = np.flatnonzero(vocabulary[number] == words.hashes) if len(vocabulary) else np.zeros(0, np.int64)
            document = np.searchsorted(words.first, used, side="right") - 1
            pairs, times = np.unique(document * len(vocabulary) + number[used], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(vocabulary))
            pairs %= max(1, len(vocabulary))
            held = [pack_bag(pairs[a:b], times[a:b]) if b > a else None for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch({"doc_id": part["doc_id"], "n": np.diff(words.first).astype(np.int64), "bag": pa.array(held, pa.binary())})

    return docs.mapInArrow(gather, "doc_id long, n long, bag binary")


def holders(found: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents have each word of the vocabulary."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for bag in batch["bag"]:
                total[unpack_bag(bag.as_py())[0]] += 1
        used = np.flatnonzero(total)
        yield pa.record_batch({"word": used, "n": total[used]})

    total = np.zeros(len(vocabulary), dtype=np.int64)
    for word, n in found.where("bag IS NOT NULL").select("bag").mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n")).collect():  # bounded by the block's vocabulary
        total[word] = n
    return total


def classes_of(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents (doc_id, m, bag) by class, and the classes with their first document and bag; key and m name a class."""
    for seed in count():
        keyed = found.withColumn("key", F.xxhash64("bag", F.lit(seed)))
        classes = stored(keyed.groupBy("key", "m", "bag").agg(F.min("doc_id").alias("doc_id")), "bag-classes")
        if classes.groupBy("key", "m").count().where("count > 1").isEmpty():
            return keyed.select("doc_id", "key", "m"), classes


def _best(query: np.ndarray, score: np.ndarray, doc_id: np.ndarray, places: int) -> np.ndarray:
    """Which rows are among the first places of their query, by score and then doc_id."""
    order = np.lexsort((doc_id, -score, query))
    begin = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - begin < places]


def score_classes(classes: DataFrame, queries: Queries, weights: np.ndarray, places: int) -> DataFrame:
    """The best classes for each query that every task has seen: query, score, doc_id (the class's first), key and m."""
    shared = classes.sparkSession.sparkContext.broadcast((queries, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        users = np.diff(queries.first)
        best = np.zeros((0, 5), dtype=np.int64)

        def add(rows: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
            """best and what the classes in rows (doc_id, key, m) with the bags in held score."""
            of = np.repeat(np.arange(len(held)), [len(w) for w, _ in held])
            word = np.concatenate([w for w, _ in held]).astype(np.int64)
            times = np.concatenate([t for _, t in held]).astype(np.int64)
            gain = weights[word] * (1_000_000_000 * times // (1000 * times + 20 * rows[of, 2]))
            each = np.repeat(np.arange(len(word)), users[word])
            user = queries.users[np.arange(len(each)) - np.repeat(np.cumsum(users[word]) - users[word], users[word]) + queries.first[word][each]]
            total = np.zeros(len(held) * len(queries.items), dtype=np.int64)
            np.add.at(total, of[each] * len(queries.items) + user, gain[each])
            hit = np.flatnonzero(total)
            row, query = hit // len(queries.items), hit % len(queries.items)
            merged = np.concatenate((best, np.column_stack((query, total[hit], rows[row]))))
            return merged[_best(merged[:, 0], merged[:, 1], merged[:, 2], places)]

        for batch in batches:
            rows = np.column_stack([batch[c].to_numpy() for c in ("doc_id", "key", "m")])
            held, size, begin = [], 0, 0
            for at, bag in enumerate(batch["bag"]):
                held.append(unpack_bag(bag.as_py()))
                size += len(queries.items) + int(users[held[-1][0]].sum())
                if size >= STEP or at == len(rows) - 1:
                    best = add(rows[begin : at + 1], held)
                    held, size, begin = [], 0, at + 1
        yield pa.record_batch([*best.T], names=["query", "score", "doc_id", "key", "m"])

    return classes.mapInArrow(score, "query long, score long, doc_id long, key long, m long")


def first_members(members: DataFrame, classes: DataFrame, places: int) -> DataFrame:
    """Of each of the classes, as many documents with the lowest doc_ids as a result has places."""
    chosen = members.join(classes.select("key", "m").distinct(), ["key", "m"], "left_semi")
    place = F.dense_rank().over(Window.partitionBy("key", "m").orderBy("doc_id"))
    return chosen.withColumn("place", place).where(F.col("place") <= places).drop("place").distinct()


def search(docs: DataFrame, queries: DataFrame, places: int = PLACES) -> DataFrame:
    """The best documents for each query (item_id, text): item_id, rank from 1, doc_id and score.

    Equal scores rank by ascending doc_id; documents that score 0 aren't found.
    """
    spark = docs.sparkSession
    docs = documents(docs)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    result = None
    for block in query_blocks(queries):
        found = stored(bags(docs, block.vocabulary), "bags")
        documents_with_words, length = found.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        weights = np.array([int(1000 * log((2 * documents_with_words + 2) / (2 * n + 1))) for n in holders(found, block.vocabulary).tolist()], dtype=np.int64)
        relative = F.expr(f"({LENGTH_PERCENT} * n * {documents_with_words}L) div {length or 1}L")
        members, classes = classes_of(found.where("bag IS NOT NULL").select("doc_id", (100 - LENGTH_PERCENT + relative).alias("m"), "bag"))
        scored = score_classes(classes, block, weights, places).withColumn("place", place).where(F.col("place") <= places)
        scored = stored(scored.select("query", "score", "key", "m"), "best-classes")
        expanded = first_members(members, scored, places).join(scored, ["key", "m"]).withColumn("rank", place).where(F.col("rank") <= places)
        items = spark.createDataFrame(list(enumerate(block.items)), queries.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
        named = expanded.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")  # a block has a bounded number of items
        result = named if result is None else result.unionByName(named)
    return result


def search_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """search of the table `documents` of a folder for each item of its table `benchmark`."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
