"""Whether the captured lines hold what the file listing promises."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collection_gaps(listing: DataFrame, *line_tables: DataFrame) -> DataFrame:
    """One row per listed or collected log file with what is missing of it.

    ``state`` is the first that holds: ``unlisted``, ``missing`` (nothing of it
    arrived), ``gaps`` (line numbers are missing), ``short`` or ``grown`` (fewer or
    more bytes than listed), else ``complete``. Lines shipped again count once, and a file
    listed more than once counts as listed last. Statistics documents aren't collected by line and are left out.
    """
    size = (F.octet_length("line") + 1).cast("long").alias("size")
    lines = reduce(DataFrame.unionByName, [t.select("file_path", "line_no", size) for t in line_tables])
    # Only sizes are shuffled, never the lines.
    received = lines.groupBy("file_path", "line_no").agg(F.max("size").alias("size")).groupBy("file_path").agg(
        F.sum("size").alias("bytes"), (F.max("line_no") + 1 - F.count("*")).alias("missing"))
    listed = listing.where(~F.col("file_path").endswith("/stats-cache.json")).groupBy("file_path").agg(
        F.max(F.struct("modified_at", "size_bytes"))["size_bytes"].alias("listed_bytes"), F.lit(True).alias("listed"))
    both = listed.join(received, "file_path", "full")
    got = F.coalesce("bytes", F.lit(0))
    state = (F.when(F.col("listed").isNull(), "unlisted").when((F.col("listed_bytes") > 0) & F.col("bytes").isNull(), "missing")
             .when(F.col("missing") > 0, "gaps").when(got < F.col("listed_bytes"), "short")
             .when(got > F.col("listed_bytes"), "grown").otherwise("complete"))
    return both.select("file_path", "listed_bytes", got.alias("received_bytes"),
                       F.coalesce("missing", F.lit(0)).alias("missing_lines"), state.alias("state"))
