"""What the corpus operators share in reading and keeping documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.session import checkpoint_root, run_folder


def texts(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id, text and the columns in more of every row, a null text being empty."""
    checkpoint_root(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *more)


def documents(docs: DataFrame) -> DataFrame:
    """doc_id and text only, a null text being empty. Rows without a doc_id can't be named in a result and are left out."""
    return texts(docs).where("doc_id IS NOT NULL")


def partitions(df: DataFrame) -> int:
    """How many partitions the session gives a shuffle; every per-partition structure is sized by it."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is in kept, once each and with all their columns; rows without a doc_id stay."""
    named = docs.where("doc_id IS NOT NULL").join(kept.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df, computed once and written as a table to the session's shared folder."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
