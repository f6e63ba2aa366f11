"""Ordinals and running counts within groups that may be very large.

A plain ``Window.partitionBy(group).orderBy(...)`` sends a whole group to one
task, so a single huge session (or a file read thousands of times) becomes a
straggler. These helpers split each group into ordered buckets: a small
aggregate gives every bucket the total of the buckets before it, and the
window only ever spans one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
                  flag: Column, name: str) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true from the start of the
    group up to and including this row, in ``order``.

    ``bucket`` must be non-null and increase with ``order`` (for example
    ``line_no div 4096``); rows of one bucket are numbered by a window and
    earlier buckets contribute their totals.
    """
    keys = list(keys)
    staged = df.withColumn("_bucket", bucket).withColumn("_flag", F.when(flag, 1).otherwise(0).cast("long"))
    per_bucket = staged.groupBy(*keys, "_bucket").agg(F.sum("_flag").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (staged.join(offsets, on=[*keys, "_bucket"], how="inner")
            .withColumn(name, (F.col("_offset") + F.sum("_flag").over(within)).cast("long"))
            .drop("_bucket", "_flag", "_offset"))


def ordinal(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
            name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, in
    ``order`` (which must be a total order). ``bucket`` as in
    :func:`running_count`."""
    return running_count(df, keys, bucket, order, F.lit(True), name)
