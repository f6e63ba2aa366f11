"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words. Whole passes over the source fill it as
far as they go; the rest is filled by the documents whose hash lies under a
threshold. Thresholds come from histograms of words by source and hash range:
the range in which the budget runs out is split again until one hash is left.
Nothing is sorted, and the same input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.checkpoints import cut_lineage
from .joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
#: Hash bits that one histogram tells apart, so it has 4096 ranges per source.
LEVEL_BITS = 12


def _per_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join a stored table of one row per source."""
    sources = broadcast_if_small(sources.withColumnRenamed("source", "_source"))
    return rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words to take per source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the words of all sources. No target exceeds ``max_repeats`` times its
    source; what is cut off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    shares = (totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
              .withColumn("level", F.col("most") / F.col("weight")))
    # Words per unit of weight if this source and those with a higher limit stay below their limits.
    rising = Window.orderBy("level", F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    shares = (shares.withColumn("unit", (F.sum("source_size").over(every) - spent) / open_weight)
              .withColumn("unit", F.min(F.when(F.col("unit") <= F.col("level"),
                                               F.struct("level", "unit"))).over(every)["unit"]))
    target = F.least("most", F.col("unit") * F.col("weight"))
    return shares.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the highest hash whose documents belong to its budget (``source``, ``cut``).

    ``before`` counts the words under the open range, which is the one where
    the budget runs out. Documents of one hash go in together if that comes
    nearer to the budget than leaving them out.
    """
    within = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shift, done = 64 - LEVEL_BITS, None
    level = (_per_source(sizes, budgets).withColumn("before", F.lit(0)))
    while True:
        ranges = (level.groupBy("source", "rest", "before", F.shiftright("hash", shift).alias("range"))
                  .agg(F.sum("size").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high"))
                  .withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))))
        edges = cut_lineage(ranges.where("before <= rest and before + n > rest"))
        take = F.col("before") + F.col("n") - F.col("rest") < F.col("rest") - F.col("before")
        final = edges.where("low = high").select("source", F.when(take, F.col("low")).otherwise(F.col("low") - 1).alias("cut"))
        done = final if done is None else done.unionByName(final)
        open_edges = edges.where("low < high").select("source", "rest", "before", "range")
        if open_edges.isEmpty():
            return done
        level = _per_source(sizes, open_edges).where(F.shiftright("hash", shift) == F.col("range")).drop("range")
        shift = max(0, shift - LEVEL_BITS)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.withColumns({
        "source": F.col(source_col).cast("string"),
        "size": F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long"),
        "hash": F.xxhash64(F.col(id_col), F.col(text_col))})


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What to take of each source: ``source``, ``source_size``, ``target`` (both in words), whole ``passes``,
    and ``cut``, the hash up to which documents are taken once more."""
    sizes = cut_lineage(_sized(docs, id_col, text_col, source_col).select("source", "size", "hash"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = cut_lineage(source_targets(sizes, weights, max_repeats).withColumn("passes", passes)
                          .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    cuts = _thresholds(sizes, targets.where("rest > 0").select("source", "rest")).withColumnRenamed("source", "_source")
    return cut_lineage(targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "rest"))


def copies_to_take(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """The id column and ``document``, a struct of all columns, with ``copies``, ``source``, ``size``, ``source_size`` and ``target``."""
    rows = _sized(docs.select(F.struct("*").alias("document"), F.col(id_col), F.col(text_col), F.col(source_col)),
                  id_col, text_col, source_col)
    copies = F.col("passes") + F.coalesce(F.col("hash") <= F.col("cut"), F.lit(False)).cast("long")
    return _per_source(rows, plan).select(id_col, "document", copies.alias("copies"), "source", "size", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often each document enters a mix with the given source weights.

    Returns one row per input row: the id column, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted of its source), ``copies`` and
    ``taken`` (words it gives). A source misses its target by half of its
    longest document at most. Documents without words are taken as often as
    their hash says and add nothing. Null is a source of its own. Rows equal in
    id and text share their hash and so enter the mix together.
    """
    docs = docs.select(id_col, text_col, source_col)
    plan = plan_mix(docs, weights, max_repeats, id_col, text_col, source_col)
    return (copies_to_take(docs, plan, id_col, text_col, source_col).drop("document")
            .withColumn("taken", F.col("copies") * F.col("size")))
