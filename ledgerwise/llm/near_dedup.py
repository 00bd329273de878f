"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is the weighted set of its five-word shingles (weight: occurrences).
ProbMinHash lets every shingle arrive at random registers at the times of a
Poisson process whose rate is its weight; each register keeps the shingle that
came first.  A document's process stops as soon as no later arrival could win a
register.  Two documents agree in a register with the probability that is their
probability Jaccard similarity, so documents that agree in a band of registers
become candidates, and their exact similarity decides.

Buckets of near copies may be huge, so their texts are first compared with two of them
only, which joins most copies at a cost linear in the bucket.  Texts that are still in
different classes are then compared with each other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from ledgerwise.llm.components import components
from ledgerwise.llm.text_arrays import mix, shingles, slices
from ledgerwise.operators.joins import broadcast_if_small
from ledgerwise.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_REGISTERS = 4  # a pair at 0.8 shares no band with probability (1 - 0.8**4)**20 < 0.00003
SKETCH_REGISTERS = 256
SKETCH_MATCHES = 176  # a pair at 0.8 has fewer equal registers with probability below 0.00001
BLOCK_BYTES = 4 << 20  # of the texts of a bucket that one task compares with as many others
TEXT_COST = 4096  # bytes that a text counts for in a block beside its own


def prob_min_hash(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int, registers: int) -> np.ndarray:
    """The shingle that arrives first at each register, one row per document.

    ``doc`` must be ascending.  Rows of documents without shingles stay 0.
    """
    first = np.full(n_docs * registers, np.inf)
    winner = np.zeros(n_docs * registers, np.uint64)
    time = np.zeros(len(doc))
    step = 0
    while len(doc):
        step += 1
        random = mix(shingle + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52) / weight
        cell = doc * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, cell, time)
        won = first[cell] == time
        winner[cell[won]] = shingle[won]
        latest = first.reshape(n_docs, registers).max(axis=1)
        alive = time < latest[doc]
        doc, shingle, weight, time = doc[alive], shingle[alive], weight[alive], time[alive]
    return winner.reshape(n_docs, registers)


def band_keys(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """The bucket of each document in each band, one row per document."""
    winner = prob_min_hash(doc, shingle, weight, n_docs, BANDS * BAND_REGISTERS).reshape(n_docs, BANDS, BAND_REGISTERS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(n_docs, axis=0)
    for i in range(BAND_REGISTERS):
        keys = mix(keys + winner[:, :, i])
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            doc, shingle, weight = shingles(part["text"], SHINGLE_WORDS)
            n = part.num_rows
            keys = band_keys(doc, shingle, weight, n)
            filled = np.bincount(doc, minlength=n) > 0
            offsets = np.concatenate(([0], np.cumsum(filled * BANDS))).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].ravel()))
            yield pa.record_batch([part["doc_id"], part["digest"], bands], ["doc_id", "digest", "bands"])


def probability_jaccard(a: np.ndarray, a_weight: np.ndarray, b: np.ndarray, b_weight: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two weighted sets with ascending elements.

    It is the sum, over the common elements x, of
    1 / sum over all y of max(a(y) / a(x), b(y) / b(x)).
    """
    common, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    x, y = a_weight[in_a].astype(float), b_weight[in_b].astype(float)
    only_a, only_b = a_weight.sum() - x.sum(), b_weight.sum() - y.sum()
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # Elements with a larger a/b ratio than x count by a, the others by b.
    above, below = x.sum() - np.cumsum(x), np.cumsum(y)
    return float((1 / ((above + only_a) / x + (below + only_b) / y)).sum())


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a"):
            sides, n = [], part.num_rows
            for name in ("text_a", "text_b"):
                doc, shingle, weight = shingles(part[name], SHINGLE_WORDS)
                sides.append((np.searchsorted(doc, np.arange(n + 1)), shingle, weight))
            (at_a, a, wa), (at_b, b, wb) = sides
            similar = [
                probability_jaccard(a[i:j], wa[i:j], b[k:l], wb[k:l]) >= SIMILARITY
                for i, j, k, l in zip(at_a, at_a[1:], at_b, at_b[1:])
            ]
            yield pa.record_batch([part["a"], part["b"]], ["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to every text its buckets and its sketch: one byte of each of many registers."""
    for batch in batches:
        for part in slices(batch):
            doc, shingle, weight = shingles(part["text"], SHINGLE_WORDS)
            sketch = (prob_min_hash(doc, shingle, weight, part.num_rows, SKETCH_REGISTERS) & np.uint64(255)).astype(np.uint8)
            column = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(SKETCH_REGISTERS), part.num_rows, [None, pa.py_buffer(sketch.tobytes())])
            keys = band_keys(doc, shingle, weight, part.num_rows)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
            yield pa.record_batch([part["node"], part["text"], column.cast(pa.binary()), bands], ["node", "text", "sketch", "bands"])


def _links_between_classes(key: tuple, texts: pa.Table) -> pa.Table:
    """Similar pairs of different classes within one block of a bucket, or between two.

    Two texts that share several buckets are compared in the one of their first
    common band only.  Once a pair links two classes, their other pairs are left out.
    """
    bucket, low, high = (k.as_py() for k in key)
    n = texts.num_rows
    sketches = np.frombuffer(b"".join(texts["sketch"].to_pylist()), np.uint8).reshape(n, SKETCH_REGISTERS)
    bands = texts["bands"].combine_chunks().flatten().to_numpy().reshape(n, BANDS)
    block = texts["own"].to_numpy()
    label = np.unique(texts["component"].to_numpy(), return_inverse=True)[1]

    @functools.cache
    def weighted_set(i: int) -> tuple[np.ndarray, np.ndarray]:
        return shingles(texts["text"].slice(i, 1).combine_chunks(), SHINGLE_WORDS)[1:]

    a, b = [], []
    for i in np.flatnonzero(block == low):
        others = np.flatnonzero((block == high) & (label != label[i]) & ((low != high) | (np.arange(n) > i)))
        others = others[(sketches[others] == sketches[i]).sum(axis=1) >= SKETCH_MATCHES]
        common = bands[others] == bands[i]
        for j in others[bands[i][common.argmax(axis=1)] == bucket]:
            if label[i] != label[j] and probability_jaccard(*weighted_set(int(i)), *weighted_set(int(j))) >= SIMILARITY:
                a.append(i)
                b.append(j)
                label[label == label[j]] = label[i]
    nodes = texts["node"].combine_chunks()
    return pa.table({"a": nodes.take(pa.array(a, pa.int64())), "b": nodes.take(pa.array(b, pa.int64()))})


def _remaining_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b``: links between texts of one bucket whose classes still differ.

    ``members`` has key, node, component and cost, ``texts`` node and text.  The texts
    of a bucket are dealt into blocks of bounded size.  Blocks of its largest class are
    compared with those of the other classes only, so one huge class costs no more
    than its size times the number of strangers in its bucket.
    """
    shares = members.groupBy("key", "component").agg(F.sum("cost").alias("cost"), F.count("*").alias("texts"))
    buckets = shares.groupBy("key").agg(
        F.max_by("component", F.struct("cost", "component")).alias("largest"), F.max("cost").alias("main"),
        F.sum("cost").alias("total"), F.sum("texts").alias("texts"), F.count("*").alias("classes"),
    ).where("classes > 1 AND texts > 3")  # all pairs of up to three were compared before
    one = F.col("total") <= BLOCK_BYTES
    buckets = buckets.select(
        "key", "largest", F.when(one, 1).otherwise(F.ceil((F.col("total") - F.col("main")) / BLOCK_BYTES)).cast("int").alias("others"),
        F.when(one, 0).otherwise(F.ceil(F.col("main") / BLOCK_BYTES)).cast("int").alias("mains"))
    deal = lambda blocks: F.pmod(F.xxhash64("node"), F.greatest(blocks, F.lit(1))).cast("int")
    in_main = (F.col("component") == F.col("largest")) & (F.col("mains") > 0)
    own = F.when(in_main, F.col("others") + deal(F.col("mains"))).otherwise(deal(F.col("others")))
    dealt = members.join(buckets, "key").withColumn("own", own).checkpoint()
    sketched = texts.join(dealt.select("node").distinct(), "node", "left_semi").mapInArrow(
        _sketches, StructType([*texts.schema, StructField("sketch", BinaryType()), StructField("bands", ArrayType(LongType()))]))
    blocks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") + F.col("mains") - 1)))
    blocks = blocks.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).where("low < others")
    return (
        blocks.select("key", "low", "high", "own", F.col("component.digest").alias("component"), "node").join(sketched, "node")
        .groupBy("key", "low", "high").applyInArrow(_links_between_classes, _links_schema(texts))
    )


def _links_schema(texts: DataFrame) -> StructType:
    return StructType([StructField(side, texts.schema["node"].dataType) for side in ("a", "b")])


def _text_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, class_id, first``: the class of every row of ``docs`` (doc_id, text) with a doc_id.

    ``first`` tells whether the row holds the text that leads its class, under the class id.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text", _digest(docs).alias("digest"))
    signed = docs.mapInArrow(
        _signatures, StructType([docs.schema["doc_id"], docs.schema["digest"], StructField("bands", ArrayType(LongType()))])).checkpoint()
    with_words = signed.where(F.size("bands") > 0)
    copies = with_words.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
    # A node is one text.  Nodes sort by their smallest doc_id, so the smallest of a class has the class id.
    node = F.struct("doc_id", "digest").alias("node")
    buckets = copies.select(node, F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = buckets.join(shared, "key").checkpoint()
    texts = docs.select(node, "text").join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]).checkpoint()

    pairs = members.select(F.explode(F.array(
        F.struct(F.col("low").alias("a"), F.col("node").alias("b")),
        F.struct(F.col("node").alias("a"), F.col("high").alias("b")))).alias("pair")).select("pair.*").where("a < b").distinct()
    classes = components(
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_similar_pairs, _links_schema(texts)))
    class_of = broadcast_if_small(classes, written=True)

    # Links found from here on join whole classes, each taken as its leading node.
    costs = texts.select("node", (F.octet_length("text") + TEXT_COST).alias("cost"))
    found = _remaining_links(members.join(costs, "node").join(class_of, "node", "left").select(
        "key", "node", "cost", F.coalesce("component", "node").alias("component")), texts)
    for side in ("a", "b"):
        found = found.join(class_of.withColumnRenamed("node", side), side, "left").withColumn(
            side, F.coalesce("component", side)).drop("component")
    merged = components(found).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    classed = classes.join(broadcast_if_small(merged, written=True), "component", "full_outer").select(
        F.coalesce("node", "component").alias("node"), F.coalesce("merged", "component").alias("component"))

    linked = broadcast_if_small(classed.select(F.col("node.digest").alias("digest"), "component").distinct())
    leads = copies.select("digest", node).join(linked, "digest", "left").select("digest", F.coalesce("component", "node").alias("lead"))
    alone = signed.where("size(bands) = 0")
    return with_words.join(leads, "digest").select(
        "doc_id", "digest", F.col("lead.doc_id").alias("class_id"), (F.struct("doc_id", "digest") == F.col("lead")).alias("first"),
    ).union(alone.select("doc_id", "digest", F.col("doc_id").alias("class_id"), F.lit(True)))


def _digest(docs: DataFrame) -> Column:
    return F.md5(F.coalesce(docs["text"], F.lit("")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id``: one row per row of ``docs`` (doc_id, text).

    Documents belong together when a chain of links of probability Jaccard
    similarity 0.8 or more joins them; the class id is the smallest doc_id of
    the class.  Equal texts always share a class.  A text that is null or has no
    word is a class of its own.  A null doc_id gets a null class.  Rows may repeat,
    and one doc_id may have several texts, each with its own class.  Very long texts
    are compared whole.

    Equal texts are folded into one node first.  In every bucket of a band, each text
    is compared with the first and the last one, which joins most near copies.  Texts
    of one bucket that are then in different classes are compared one by one.
    """
    checkpoint_root(docs.sparkSession)
    unnamed = docs.where("doc_id IS NULL").select("doc_id", F.col("doc_id").alias("class_id"))
    return _text_classes(docs).select("doc_id", "class_id").union(unnamed)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one row of every near-duplicate class: its first text, under the class id.

    A row delivered several times stays once.  Rows without a doc_id all stay, and so
    does every null or blank text.
    """
    checkpoint_root(docs.sparkSession)
    rows = _text_classes(docs).groupBy(F.col("doc_id").alias("row_id"), F.col("digest").alias("row_digest")).agg(
        F.bool_or("first").alias("first"), F.count("*").alias("copies"))
    listed = rows.where("NOT first OR copies > 1").checkpoint()
    at = lambda some: (docs["doc_id"] == some["row_id"]) & (_digest(docs) == some["row_digest"])
    others, repeated = broadcast_if_small(listed, written=True), broadcast_if_small(listed.where("first"), written=True)
    again = docs.join(repeated, at(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(others, at(others), "left_anti").union(again)
