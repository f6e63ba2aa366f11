"""Ordering helpers: top-k lists and 1-based positions over a whole result.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k merged on one task (``TakeOrderedAndProject``): only k rows per
partition move. Positions over an unbounded result avoid a single-partition
window: the result is range-partitioned on the sort keys,
numbered within each partition, and offset by the sizes of the partitions
before them (one small row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.checkpoints import cut_lineage


def top(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Rows in ``order``; the first ``k`` when ``k`` is not None."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(int(k))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based rank of each row in ``order`` (a total order),
    without moving the whole result to one task."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once, as dealing the rows out again could choose other boundaries.
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.withColumn("_rn", F.row_number().over(local))
    sizes = numbered.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a proven small side, so it is broadcast.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_pid", "_rn", "_off"))


def rank_of(value: Column, ordered: Sequence[str]) -> Column:
    """Index of ``value`` in ``ordered`` (0-based); unknown values sort last."""
    expr = F.lit(len(ordered))
    for i, v in reversed(list(enumerate(ordered))):
        expr = F.when(value == v, F.lit(i)).otherwise(expr)
    return expr
