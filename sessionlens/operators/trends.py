"""Period-over-period trends and daily series.

With ``half = days div 2`` the current period is ``[as_of - half, as_of)`` and
the previous one ``[as_of - days, as_of - half)``; the ``as_of`` day is in
neither. Both periods come from one scan with conditional aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import model_label, truncate_int
from ..functions.window import Period, between, windowed

PERIOD_METRICS = ["sessions", "messages", "tool_calls", "tool_errors", "tokens", "avg_turns", "projects",
                  "subagents"]
SERIES_METRICS = ["sessions", "messages", "tools", "tokens"]


def _period_col(period: Period, time_col: str):
    cur, prev = period.halves()
    return (F.when(between(time_col, *cur), F.lit("current"))
            .when(between(time_col, *prev), F.lit("previous")))


def period_stats(sessions: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Usage totals of the current and previous half of the window; two rows,
    zeros when a period is empty."""
    period = Period.of(as_of, days)
    s = sessions.withColumn("period", _period_col(period, "first_message_at")) \
        .filter(F.col("period").isNotNull())
    g = s.groupBy("period").agg(
        F.count("*").cast("long").alias("sessions"),
        F.sum("message_count").cast("long").alias("messages"),
        F.sum("tool_call_count").cast("long").alias("tool_calls"),
        F.sum("tool_error_count").cast("long").alias("tool_errors"),
        F.sum(F.col("total_input_tokens") + F.col("total_output_tokens")).cast("long").alias("tokens"),
        F.avg("user_message_count").alias("avg_turns"),
        F.count_distinct("project_name").cast("long").alias("projects"),
        F.sum("subagent_count").cast("long").alias("subagents"))
    spark = sessions.sparkSession
    both = spark.createDataFrame([("current", 0), ("previous", 1)], "period string, _ord int")
    j = both.join(g, "period", "left")
    zero = {m: (F.lit(0.0) if m == "avg_turns" else F.lit(0).cast("long")) for m in PERIOD_METRICS}
    return j.select(
        "period", F.lit(days // 2).cast("long").alias("period_days"),
        *[F.coalesce(F.col(m), zero[m]).alias(m) for m in PERIOD_METRICS],
        "_ord").orderBy("_ord").drop("_ord")


def _delta(cur, prev):
    is_new = F.coalesce(prev, F.lit(0.0)) == 0
    change = F.when(~is_new, (cur - prev) / prev * 100)
    return change, is_new


def period_deltas(sessions: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Current versus previous period for eight metrics, with percent change;
    ``is_new`` when the previous value is 0."""
    stats = period_stats(sessions, as_of, days)
    row = stats.groupBy().pivot("period", ["current", "previous"]).agg(
        *[F.first(F.col(m).cast("double")).alias(m) for m in PERIOD_METRICS])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"current_{m}").alias("current"),
                 F.col(f"previous_{m}").alias("previous"), F.lit(i).alias("_ord"))
        for i, m in enumerate(PERIOD_METRICS)])).alias("x")).select("x.*")
    change, is_new = _delta(F.col("current"), F.col("previous"))
    return stacked.select("metric", "current", "previous", change.alias("change_pct"), is_new.alias("is_new"),
                          "_ord").orderBy("_ord").drop("_ord")


def daily_activity(sessions: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Per start date: sessions, messages, tool calls and tokens."""
    s = windowed(sessions, "first_message_at", as_of, days)
    g = s.groupBy(F.to_date("first_message_at").alias("day")).agg(
        F.count("*").cast("long").alias("sessions"),
        F.sum("message_count").cast("long").alias("messages"),
        F.sum("tool_call_count").cast("long").alias("tools"),
        F.sum(F.col("total_input_tokens") + F.col("total_output_tokens")).cast("long").alias("tokens"))
    return g.orderBy("day")


def model_shift(messages: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Message counts per model label in the previous and current period,
    with the change. Models sharing a label are summed."""
    period = Period.of(as_of, days)
    cur, prev = period.halves()
    m = messages.filter((F.col("model") != "") & between("timestamp", prev[0], cur[1]))
    g = m.groupBy(model_label(F.col("model")).alias("label")).agg(
        F.count_if(between("timestamp", *cur)).cast("long").alias("current"),
        F.count_if(between("timestamp", *prev)).cast("long").alias("previous"))
    change, is_new = _delta(F.col("current").cast("double"), F.col("previous").cast("double"))
    return g.select("label", "current", "previous", change.alias("change_pct"), is_new.alias("is_new")) \
        .orderBy(F.desc("current"), F.asc("label"))


def daily_series_profile(daily: DataFrame) -> DataFrame:
    """For each daily series: min, max and each day's level 0-8, the data
    behind sparklines. A flat series has range 1."""
    long = daily.select("day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("value"))
        for m in SERIES_METRICS])).alias("x")).select("x.metric", "day", "x.value")
    bounds = long.groupBy("metric").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    j = long.join(bounds, "metric")
    rng = F.when(F.col("max") == F.col("min"), F.lit(1.0)).otherwise((F.col("max") - F.col("min")).cast("double"))
    level = F.least(F.lit(8), truncate_int((F.col("value") - F.col("min")).cast("double") / rng * 8))
    return j.select("metric", "day", "value", F.col("min").cast("long").alias("min"),
                    F.col("max").cast("long").alias("max"), level.cast("int").alias("level")) \
        .orderBy("metric", "day")
