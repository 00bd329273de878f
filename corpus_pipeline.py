"""Corpus preparation: from raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written before the next stage reads it.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import decontamination, near_dedup, packing, repeated_passages, toxicity
from ledgerwise.session import work_dir
from ledgerwise.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the learnt lexicon does not reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.learn_lexicon(docs, labels, F.lit(True)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every near-duplicate class."""
    return near_dedup.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those with nothing left go."""
    cut = repeated_passages.remove_repeated_passages(docs)
    left = cut.where("n_removed = 0 OR n_removed < n_bytes").select("document.*")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 1024 token ids, with the documents in each."""
    return packing.packed_sequences(packing.pack(packing.token_pieces(docs), packing.LOT_PIECES // 5))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared checkpoint folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
