"""Finding documents whose texts are equal, whatever the size of a group.

Texts are compared in full, after white space is normalised; digests only
deal them out. Copies are combined where they are read, then by digest. The
digests of very large groups are salted, so that many tasks share their
copies, and the winners of the salts are combined at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.checkpoints import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256, hot_groups: int = 1000,
                     salts: int = 64) -> DataFrame:
    """Group the documents with equal texts; the smallest id of each group stays.

    Texts are equal when they are identical after each run of white space is
    replaced by one space; null counts as empty. Returns one row per input row:
    the id column, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (of the
    normalised text). Null ids lose to others. Rows that repeat both text and
    id count in ``group_size`` and are kept or dropped together. A digest with
    more than a ``hot_groups``-th of all rows is dealt over ``salts`` tasks.
    """
    texts = docs.select(F.col(id_col).alias("id"),
                        F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ").alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    ids = cut_lineage(texts.select("id", "digest"))

    # At most ``hot_groups`` digests can have that share of the rows, so this side is small.
    hot = F.broadcast(cut_lineage(ids.groupBy("digest").agg(F.count("*").alias("n"))
                                  .where(F.col("n") > max(ids.count() // hot_groups, salts)).select("digest")))
    salt = F.pmod(F.xxhash64("id"), F.lit(salts))
    salted = texts.join(hot.withColumn("hot", F.lit(True)), "digest", "left").withColumn("salt", F.when(F.col("hot"), salt))
    merged = salted.groupBy("digest", "salt", "text").agg(F.min("id").alias("keep_id"), F.count("*").alias("n"))
    found = cut_lineage(merged.withColumn("text", F.when(F.col("salt").isNotNull(), F.col("text"))))

    def combined(groups: DataFrame) -> DataFrame:
        return groups.groupBy("digest", "text").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))

    common = combined(found.where("salt is not null")).drop("text")
    others = found.where("salt is null").select("digest", "keep_id", F.col("n").alias("group_size"))
    if common.union(others).groupBy("digest").count().where("count > 1").isEmpty():
        grouped = (ids.join(F.broadcast(common), "digest")
                   .unionByName(ids.join(hot, "digest", "left_anti").join(others, "digest")))
    else:  # different texts share a digest: tell them apart by the text itself
        grouped = texts.join(combined(merged), ["digest", "text"])
    return grouped.select(F.col("id").alias(id_col), "keep_id", "group_size",
                          F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
