"""Toxicity scores from gradient-boosted trees over dense features of a text.

The features are rates: how dense words of a toxic lexicon are and how near
they stand to a second person, capitals, punctuation, and words written with
digits or symbols for letters. The lexicon is learnt from labelled documents as
word beginnings, so inflected forms count. A document used for training is
described by a lexicon learnt from the others. Isotonic regression on documents
the trees haven't seen turns their output into a probability.

Nulls count as empty texts; those get a score too. Labels that are null are
ignored, as are rows without a doc_id; repeated rows are scored each. With
fewer than two labelled documents of either kind, every score is the share of
toxic ones. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.llm.tables import documents, stored
from stormlake.llm.words import ALPHANUMERIC, SPACES, WordRule, Words, beginnings, scan, words_of

#: Labelled documents that a model is fitted on at most.
TRAINING_ROWS = 20_000
#: Entries of a lexicon at most.
LEXICON_SIZE = 20_000
#: Lengths in bytes of the word beginnings a lexicon can hold.
LENGTHS = (4, 5, 6, 8, 12)
FOLDS = 4
#: Documents of either kind whose beginnings count; fewer say nothing about a word.
LEAST_DOCUMENTS = 3
#: Text bytes described at a time; the features take many times as much memory.
GROUP_BYTES = 1 << 20
#: A probability from which a text is toxic.
THRESHOLD = 0.3

SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "ton", "ta", "vous", "votre", "te", "ti", "usted", "ustedes", "vosotros"]
#: Words from a second person within which a lexicon word counts as addressed.
NEAR = 5
NAMES = ["words", "hits", "density", "strongest", "second_person", "addressed", "capitals", "exclaimed", "punctuation", "disguised", "disguised_hits"]

#: Digits and symbols that stand for letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}


def _undisguised() -> WordRule:
    rule = WordRule.of(SPACES, lower=True)
    for sign, letter in DISGUISES.items():
        rule.fold[ord(sign)] = ord(letter)
    return rule


UNDISGUISED = _undisguised()


@dataclass(frozen=True)
class Lexicon:
    """Hashes of word beginnings, ascending, and how much likelier each is in a toxic text (log odds)."""

    keys: np.ndarray
    weights: np.ndarray

    def weigh(self, words: Words, rule: WordRule) -> np.ndarray:
        """For each word the largest weight among its beginnings, 0 without any."""
        best = np.zeros(len(words.hashes))
        if len(self.keys):
            for hashes in beginnings(words, rule, LENGTHS):
                at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
                best = np.maximum(best, np.where(self.keys[at] == hashes, self.weights[at], 0.0))
        return best


def _per_document(values: np.ndarray, first: np.ndarray, of: np.ufunc = np.add) -> np.ndarray:
    """Sum, or another reduction, of the values of each document; 0 without any."""
    out = np.zeros(len(first) - 1)
    filled = first[1:] > first[:-1]
    if filled.any():
        out[filled] = of.reduceat(values.astype(np.float64), first[:-1][filled])
    return out


def describe(words: Words, offsets: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """The features NAMES of each document, one row each."""
    data = words.data
    count = np.diff(words.first)
    weight = lexicon.weigh(words, ALPHANUMERIC)
    hit = weight > 0
    person = np.isin(words.hashes, _second_person())
    before = np.concatenate(([0], np.cumsum(person)))
    at = np.arange(len(hit))
    document = np.repeat(np.arange(len(count)), count)
    low, high = np.maximum(at - NEAR, words.first[document]), np.minimum(at + NEAR + 1, words.first[document + 1])
    addressed = hit & (before[high] > before[low])

    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    capital = letter & (data < 97)
    sign = (data > 32) & (data < 127) & ~letter & ~((data >= 48) & (data <= 57))
    # A digit or symbol between two letters.
    disguised = np.zeros(len(data), dtype=bool)
    disguised[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & np.isin(data[1:-1], [ord(c) for c in [*DISGUISES, "*"]])
    other = words_of(data, offsets, UNDISGUISED)
    changed = np.concatenate(([0], np.cumsum(disguised)))
    uncovered = (changed[other.ends] > changed[other.starts]) & (lexicon.weigh(other, UNDISGUISED) > 0)

    letters = np.maximum(_per_document(letter, offsets), 1)
    size = np.maximum(np.diff(offsets), 1)
    n = np.maximum(count, 1)
    return np.stack([
        np.log1p(count),
        np.log1p(_per_document(hit, words.first)),
        _per_document(weight, words.first) / n,
        _per_document(weight, words.first, np.maximum),
        _per_document(person, words.first) / n,
        _per_document(addressed, words.first) / n,
        _per_document(capital, offsets) / letters,
        _per_document(data == ord("!"), offsets) / size,
        _per_document(sign, offsets) / size,
        _per_document(disguised, offsets) / n,
        np.log1p(_per_document(uncovered, other.first)),
    ], axis=1)


def _second_person() -> np.ndarray:
    joined = " ".join(SECOND_PERSON).encode()
    return words_of(np.frombuffer(joined, dtype=np.uint8), np.array([0, len(joined)]), ALPHANUMERIC).hashes


def features(docs: DataFrame, lexicon: Lexicon, *kept: str) -> DataFrame:
    """doc_id, the columns named in kept and the features of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in scan(batches, ALPHANUMERIC, size=GROUP_BYTES):
            lengths = pc.binary_length(part["text"]).to_numpy()
            table = describe(words, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))), shared.value)
            yield pa.record_batch([part[c] for c in ("doc_id", *kept)] + [pa.array(column) for column in table.T], names=["doc_id", *kept, *NAMES])

    fields = T.StructType([*(docs.schema[c] for c in ("doc_id", *kept)), *(T.StructField(name, T.DoubleType()) for name in NAMES)])
    return docs.select("doc_id", *kept, "text").mapInArrow(run, fields)


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents of each fold have each word beginning."""
    for part, words in scan(batches, ALPHANUMERIC):
        document = np.repeat(np.arange(part.num_rows), np.diff(words.first))
        group = (part["fold"].to_numpy() * 2 + part["toxic"].to_numpy())[document]
        keys, groups = [], []
        for hashes in beginnings(words, ALPHANUMERIC, LENGTHS):
            order = np.lexsort((document, hashes))
            h, d = hashes[order], document[order]
            new = np.r_[True, (h[1:] != h[:-1]) | (d[1:] != d[:-1])][: len(h)]
            keys.append(h[new])
            groups.append(group[order][new])
        key, of = np.concatenate(keys), np.concatenate(groups)
        order = np.lexsort((of, key))
        key, of = key[order], of[order]
        new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (of[1:] != of[:-1])][: len(key)])
        yield pa.record_batch({"key": key[new].view(np.int64), "of": of[new].astype(np.int32), "n": np.diff(np.r_[new, len(key)])})


def learn_lexicon(labelled: DataFrame) -> Callable[[int | None], Lexicon]:
    """From the rows (text, toxic, fold) a lexicon for each fold, learnt without it; for None, from all folds."""
    totals = np.zeros((FOLDS, 2))
    for fold, toxic, n in labelled.groupBy("fold", "toxic").count().collect():
        totals[fold, toxic] = n
    counts = labelled.select("text", "toxic", "fold").mapInArrow(_count_beginnings, "key long, of int, n long")
    sums = [F.sum(F.when(F.col("of") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(2 * FOLDS)]
    toxic, clean = (sum((F.col(f"n{2 * f + kind}") for f in range(FOLDS)), F.lit(0)) for kind in (1, 0))
    ratio = toxic * float(max(totals[:, 0].sum(), 1)) / (clean + 1) / float(max(totals[:, 1].sum(), 1))
    rows = counts.groupBy("key").agg(*sums).where((toxic >= LEAST_DOCUMENTS) & (ratio > 2)).orderBy(toxic.desc(), "key").limit(LEXICON_SIZE).collect()
    table = np.array([tuple(r) for r in rows], dtype=np.int64).reshape(-1, 1 + 2 * FOLDS)
    keys = table[:, 0].view(np.uint64) if len(table) else np.zeros(0, dtype=np.uint64)
    seen = table[:, 1:].reshape(-1, FOLDS, 2)

    def without(fold: int | None) -> Lexicon:
        used = [f for f in range(FOLDS) if f != fold]
        clean, toxic = seen[:, used].sum(axis=1).T
        all_clean, all_toxic = totals[used].sum(axis=0)
        weight = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
        good = np.flatnonzero((toxic >= LEAST_DOCUMENTS) & (weight > 1))
        good = good[np.argsort(keys[good])]
        return Lexicon(keys[good], weight[good])

    return without


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted of every document, learnt from labels (doc_id, toxic)."""
    return _score(documents(docs), documents(docs), labels, training_rows)


def _score(rows: DataFrame, docs: DataFrame, labels: DataFrame, training_rows: int) -> DataFrame:
    """The scores of rows, learnt from those of docs that have labels."""
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold")
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & ~is_held_out())
        .groupBy(F.col("doc_id").cast("long"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(training_rows)
    )
    labelled = docs.join(F.broadcast(chosen), "doc_id").select("*", fold).checkpoint()
    kinds = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if min(kinds.get(0, 0), kinds.get(1, 0)) < 2:
        share = kinds.get(1, 0) / max(1, sum(kinds.values()))
        scored = rows.select("doc_id", F.lit(share).alias("score"))
    else:
        lexicon = learn_lexicon(labelled)
        parts = [features(labelled.where(F.col("fold") == f), lexicon(f), "toxic") for f in range(FOLDS)]
        described = parts[0]
        for part in parts[1:]:
            described = described.unionByName(part)
        vectors = VectorAssembler(inputCols=NAMES, outputCol="features")
        examples = vectors.transform(described.coalesce(4)).select("doc_id", F.col("toxic").cast("double").alias("label"), "features").checkpoint()
        calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
        trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.2, seed=7).fit(examples.where(~calibrates))
        raised = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
        isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raised(examples.where(calibrates)))
        scored = isotonic.transform(raised(vectors.transform(features(rows, lexicon(None)))))
    return scored.select("doc_id", is_held_out().alias("held_out"), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The rows without those predicted to be toxic; all columns stay.

    Rows that share a doc_id go together, and rows without one stay. labels are of the doc_ids in labelled, or in docs.
    """
    scored = _score(documents(docs), documents(docs if labelled is None else labelled), labels, TRAINING_ROWS)
    # Stored, so that Spark knows how many there are before it chooses how to join.
    toxic = stored(scored.where("predicted = 1").select("doc_id"), "toxic")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def score_toxicity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_toxicity of the table `documents` of a folder, learnt from its table `labels`."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
