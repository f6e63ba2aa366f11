"""Dealing documents into shards of nearly equal size, equal texts together.

Groups of equal texts are dealt by longest-processing-time scheduling: in
order of size, each goes to the shard with the least so far. A group is dealt
by itself if it is large; small ones are dealt in parcels by hash, so that the
schedule has a bounded length however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.checkpoints import cut_lineage


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: the largest first, each to the least-loaded shard (the lowest of several)."""
    loads = [(0, s) for s in range(shards)]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = loads[0]
        out[i] = shard
        heapq.heapreplace(loads, (load + sizes[i], shard))
    return out


def shard_documents(docs: DataFrame, shards: int = 8, parcels: int = 16384, cells: int = 1024,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes.

    A document's size is its text's bytes in UTF-8 plus one; null counts as
    empty. Equal texts share a shard. Returns one row per input row: the id
    column, ``size``, ``text_crc32``, ``shard`` and ``slot``, the row's place in
    its shard, from 0 without gaps. The schedule has at most twice ``parcels``
    items; it is the only thing that reaches the driver. Null and repeated ids
    are dealt like others. ``cells`` is the number of parts in which each
    shard's places are counted.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * parcels > total
    parcel = F.pmod(F.col("group"), F.lit(parcels))
    items = (groups.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(parcel).alias("item"))
             .agg(F.sum("size").alias("size")).orderBy("large", "item").collect())
    placed = [(r["large"], r["item"], s) for r, s in zip(items, longest_first([r["size"] for r in items], shards))]
    spark = docs.sparkSession
    own = spark.createDataFrame([(g, s) for big, g, s in placed if big], "group long, own int")
    shared = spark.createDataFrame([(p, s) for big, p, s in placed if not big], "parcel long, shared int")
    dealt = (rows.withColumn("parcel", parcel).join(F.broadcast(own), "group", "left")
             .join(F.broadcast(shared), "parcel", "left")
             .withColumn("shard", F.coalesce("own", "shared")).withColumn("cell", F.pmod(F.xxhash64("id", "group"), F.lit(cells))))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "cell").count()
               .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "group")) - 1
    # One row per shard and cell, so this side is small.
    return (dealt.withColumn("place", place).join(F.broadcast(offsets), ["shard", "cell"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))
