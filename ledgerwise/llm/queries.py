"""Each operator over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import (
    decontamination, language_id, license_notices, near_dedup, packing, quality_net, quality_rules, repeated_passages, sharding, toxicity,
    url_reputation,
)
from ledgerwise.sources.tables import table_path

SHARDS = 24
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, table))


def fold_of(doc_id: str, folds: int) -> Column:
    """A document's fold, by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))
    models = language_id.learn_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality_rules.judge_quality(_read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 1024 tokens."""
    pieces = packing.token_pieces(_read(spark, tables_dir, "documents"), with_ids=False)
    return packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def repeated_passage_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and the hash of the rest."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL.

    The last number of a page's path names its document, whose labels tell
    whether the page was bad.
    """
    pages = _read(spark, tables_dir, "pages")
    number = F.regexp_extract(url_reputation.url_path(F.col("url")), r"/(\d{1,18})[^/]*/?$", 1)
    linked = pages.select(url_reputation.url_host(F.col("url")).alias("host"),
                          F.when(number != "", number).cast("bigint").alias("doc_id"))
    labels = _read(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_reputation.judge_urls(pages, linked.join(labels, "doc_id").select("host", "bad"), URL_RULES)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out from learning."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    lexicon = toxicity.learn_lexicon(docs, _read(spark, tables_dir, "labels"), ~held_out)
    return toxicity.toxicity_scores(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(_read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a quarter of them is held out from learning."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))
    network = quality_net.learn_quality(docs, _read(spark, tables_dir, "labels"), ~held_out)
    return quality_net.quality_scores(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and slot for every document; shards have near-equal bytes."""
    return sharding.shard_documents(_read(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.contained_items(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return license_notices.scan_licenses(docs).select(
        "document.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
