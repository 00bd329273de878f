"""Benchmark items inside documents, by MinHash containment search.

Similarity hides a short item in a long document, containment does not: a
document that holds an item holds the item's smallest shingle hashes.  Items are
partitioned by size, and each partition has a sketch size of its own.  Documents
with enough of an item's sketch are candidates, and the exact share of the item's
shingles in the document decides.  Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.operators.joins import broadcast_if_small
from ledgerwise.session import checkpoint_root

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
SKETCH_HASHES = 8  # of the smallest items; a sketch has an eighth of a larger item's shingles
SKETCH_SHARE = 0.25  # of the sketch in a document makes a candidate; an item contained to
# 0.8 misses that with probability below 0.0001
BENCHMARK_MAX_SHINGLES = 2_000_000  # 16 bytes each; a larger benchmark is joined by shuffle

_WHITE = " \t\n\v\f\r"


def _with_shingles(df: DataFrame, key: str) -> DataFrame:
    """``key, shingle``: hashes of all five-word shingles of the lower-cased texts.

    A text with fewer words has one shingle of them all.
    """
    words = F.split(F.btrim(F.lower("text"), F.lit(_WHITE)), r"[ \t\n\x0B\f\r]+")
    hashed = df.where(F.btrim("text", F.lit(_WHITE)) != "").select(
        key, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    last = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(1))

    def shingle(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *(F.get("words", i + k) for k in range(1, SHINGLE_WORDS)))

    return hashed.select(key, F.explode(F.transform(F.slice("words", 1, last), shingle)).alias("shingle"))


def item_sketches(items: DataFrame) -> DataFrame:
    """``item_id, shingle, n_shingles, sketch_size, sketched`` for the distinct shingles of all items."""
    own = _with_shingles(items.where("item_id IS NOT NULL"), "item_id").distinct()
    by_item = Window.partitionBy("item_id")
    sized = own.withColumn("n_shingles", F.count("*").over(by_item)).withColumn(
        "place", F.row_number().over(by_item.orderBy("shingle")))
    upper = F.pow(2, F.ceil(F.log2("n_shingles")))  # the size partition's bound
    size = F.least("n_shingles", F.greatest(F.lit(SKETCH_HASHES), upper / 8)).cast("int")
    return sized.withColumn("sketch_size", size).select(
        "item_id", "shingle", "n_shingles", "sketch_size", (F.col("place") <= F.col("sketch_size")).alias("sketched"))


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, containment`` for each document that holds an item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  An item is
    contained if the document has 80 % of its five-word shingles, in lower case.
    Null and blank texts and null ids hold nothing and are held by nothing; rows
    that repeat an id count as one text.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    shingles = item_sketches(items).checkpoint()
    sketches = broadcast_if_small(shingles.where("sketched").select("item_id", "shingle", "sketch_size"), BENCHMARK_MAX_SHINGLES)
    candidates = broadcast_if_small(
        _with_shingles(docs, "doc_id").join(sketches, "shingle").groupBy("doc_id", "item_id", "sketch_size")
        .agg(F.countDistinct("shingle").alias("found")).where(F.col("found") >= F.col("sketch_size") * SKETCH_SHARE)
        .select("doc_id", "item_id"))
    # Only candidates' texts are read again, and each is compared with its own items alone.
    own = _with_shingles(docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id").distinct()
    wanted = broadcast_if_small(shingles.select("item_id", "shingle", "n_shingles"), BENCHMARK_MAX_SHINGLES, written=True)
    return (
        own.join(candidates, "doc_id").join(wanted, ["item_id", "shingle"]).groupBy("doc_id", "item_id")
        .agg((F.count("*") / F.first("n_shingles")).alias("containment")).where(F.col("containment") >= CONTAINMENT)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents that hold a benchmark item."""
    return docs.join(contained_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*[f"`{name}`" for name in docs.columns])
