"""Even shards of whole groups by longest-processing-time scheduling.

Rows with equal texts form a group and stay together.  The schedule needs the
sizes of large groups only one by one; all other groups are dealt by hash into
bundles.  So the heap handles a bounded number of entries, whatever the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.ordering import number_rows

ROW_BYTES = 8
BUNDLES_PER_SHARD = 256


def longest_first(sizes: dict, shards: int) -> dict:
    """A shard for each key: by falling size, always to the least loaded shard."""
    loads = [(0, s) for s in range(shards)]
    chosen = {}
    for key, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        chosen[key] = shard
        heapq.heappush(loads, (load + size, shard))
    return chosen


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (doc_id, text).

    Size is the text's UTF-8 bytes plus 8; a null text counts as empty.  Shards
    get near-equal sizes, equal texts share a shard, and slots number a shard's
    rows gaplessly from 0 by doc_id.

    A group larger than 1/256 of a shard is scheduled alone: there are at most
    256 of them for each shard.  So both tables that reach the driver are bounded.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text).alias("group"))
    bundles = shards * BUNDLES_PER_SHARD
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("string")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    own = F.col("size") > total / bundles
    units = groups.groupBy(F.when(own, F.col("group")).otherwise(bundle).alias("unit")).agg(F.sum("size").alias("size"))
    chosen = longest_first({r["unit"]: r["size"] for r in units.collect()}, shards)
    schedule = docs.sparkSession.createDataFrame(list(chosen.items()), "unit string, shard int")
    alone = F.broadcast(schedule.select(F.col("unit").alias("group"), F.col("shard").alias("own")))
    bundled = F.broadcast(schedule.withColumnRenamed("unit", "bundle"))
    placed = (
        rows.withColumn("bundle", bundle).join(alone, "group", "left").join(bundled, "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shard").alias("shard"))
    )
    numbered = number_rows(placed, [F.col("shard"), F.col("doc_id")], "slot", start=0)
    firsts = F.broadcast(numbered.groupBy("shard").agg(F.min("slot").alias("first")))
    return numbered.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") - F.col("first")).alias("slot"))
