"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept: toxic documents go,
then exact copies, near copies and documents with benchmark passages, and what
is left is encoded as byte-level BPE tokens. Every row is judged for itself, so
rows that share a doc_id or have none are neither lost nor let through. All
stages but the last return the columns they were given.

Null and empty texts are copies of each other, so one of them stays and becomes
an empty list of tokens. Other columns may have any names. An empty table gives
an empty result.

run() writes every stage as a Parquet table in the session's shared folder, so
that a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.byte_bpe import encode_documents
from stormlake.llm.decontamination import drop_contaminated
from stormlake.llm.exact_dedup import drop_copies
from stormlake.llm.near_dedup import drop_near_copies
from stormlake.llm.tables import stored
from stormlake.llm.toxicity import drop_toxic


def by_row(drop: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """What drop leaves of docs when each row has a doc_id of its own.

    Where some rows share a doc_id or have none, drop sees rows numbered anew, their other columns packed into one.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return drop(docs)
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    left = drop(stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", others), "rows"))
    return left.select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return by_row(lambda rows: drop_toxic(rows, labels, docs), docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return by_row(drop_copies, docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return by_row(drop_near_copies, docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return by_row(lambda rows: drop_contaminated(rows, benchmark), docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and tokens, by the multilingual ranks in TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), keep_pieces=False)


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the documents that pass all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
