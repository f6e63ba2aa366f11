"""Approximate reports for very large pooled logs: sketches instead of exact
distinct counts and sorts, each merged map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.window import Period, windowed

QUANTILES = [0.5, 0.9, 0.99]
SKETCH_BITS = 14


def daily_reads(file_access: DataFrame) -> DataFrame:
    """Reads of each file and day, with a sketch of the sessions they came from.

    Sketches of any days can be merged, so a report on a window reads these few
    rows and not the accesses. A sketch of few sessions takes some bytes, one of many
    2 ** :data:`SKETCH_BITS`; its standard error is 0.8 %.
    """
    r = file_access.where("access_type = 'read' and timestamp is not null")
    return r.groupBy("file_path", F.col("timestamp").cast("date").alias("day")).agg(
        F.count("*").alias("reads"), F.hll_sketch_agg("session_id", SKETCH_BITS).alias("sessions"))


def approx_hotspot_files(daily: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per read file: exact read count and an estimate of the distinct
    sessions, merged from :func:`daily_reads`."""
    return daily.where(F.col("day") >= F.lit(Period.of(as_of, days).start)).groupBy("file_path").agg(
        F.sum("reads").alias("total_reads"),
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).cast("double").alias("sessions_approx"),
    ).orderBy(F.desc("total_reads"), F.asc("file_path"))


def tool_result_size_quantiles(tool_calls: DataFrame, as_of, days: int = 7,
                               accuracy: int = 10_000) -> DataFrame:
    """Per tool: exact call count and approximate median, 90th and 99th
    percentile of result sizes (rank error at most ``1/accuracy`` of n)."""
    t = windowed(tool_calls, "timestamp", as_of, days)
    g = t.groupBy("tool_name").agg(
        F.count("*").cast("long").alias("calls"),
        F.percentile_approx("result_length", QUANTILES, accuracy).alias("q"))
    return g.select("tool_name", "calls",
                    *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]) \
        .orderBy(F.desc("calls"), F.asc("tool_name"))
