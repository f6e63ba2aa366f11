"""Usage analyses: context and cache efficiency, tools, prompts and the
report overview.

Every function takes warehouse tables and a window ``(as_of, days)`` and
returns a DataFrame; nothing is collected. Read statistics share one
two-level aggregate (per session and path, then per path), so distinct
session counts never need a distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import pct, round1
from ..functions.window import windowed
from .ranking import top


# --------------------------------------------------------------------------- shared read aggregates

def reads(file_access: DataFrame, as_of, days: int) -> DataFrame:
    """Windowed file reads."""
    return windowed(file_access.filter(F.col("access_type") == "read"), "timestamp", as_of, days)


def reads_per_session_path(file_access: DataFrame, as_of, days: int) -> DataFrame:
    """Per ``(session_id, file_path)``: windowed ``reads`` and ``repeat_reads``."""
    return reads(file_access, as_of, days).groupBy("session_id", "file_path").agg(
        F.count("*").cast("long").alias("reads"),
        F.count_if("is_repeat").cast("long").alias("repeat_reads"))


def reads_per_path(file_access: DataFrame, as_of, days: int) -> DataFrame:
    """Per ``file_path``: ``total_reads``, ``repeat_reads`` and distinct ``sessions``."""
    return reads_per_session_path(file_access, as_of, days).groupBy("file_path").agg(
        F.sum("reads").cast("long").alias("total_reads"),
        F.sum("repeat_reads").cast("long").alias("repeat_reads"),
        F.count("*").cast("long").alias("sessions"))


# --------------------------------------------------------------------------- context

def repeat_reads(file_access: DataFrame, as_of, days: int = 7, k: int | None = 20) -> DataFrame:
    """Files re-read most within sessions: distinct sessions, repeated reads
    and total reads per path, for paths with at least one repeated read."""
    p = reads_per_path(file_access, as_of, days).filter(F.col("repeat_reads") > 0)
    out = p.select("file_path", "sessions", F.col("repeat_reads").alias("repeat_count"), "total_reads")
    return top(out, [F.desc("repeat_count"), F.asc("file_path")], k)


def heavy_sessions(sessions: DataFrame, as_of, days: int = 7, k: int | None = 10) -> DataFrame:
    """The sessions with most messages, with tokens, cache reads, tool calls
    and duration in minutes."""
    s = windowed(sessions, "first_message_at", as_of, days).select(
        "session_id", "project_name", "summary", "message_count", "tool_call_count",
        (F.col("total_input_tokens") + F.col("total_output_tokens")).alias("total_tokens"),
        "total_cache_read",
        (F.col("duration_seconds") / 60.0).alias("duration_minutes"))
    return top(s, [F.desc("message_count"), F.asc("session_id")], k)


def cache_efficiency(messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Prompt-cache use per model: cache reads, direct input, cache creation
    and the cached share of input in percent."""
    m = windowed(messages.filter(F.col("model") != ""), "timestamp", as_of, days)
    g = m.groupBy("model").agg(
        F.sum("cache_read_tokens").cast("long").alias("cache_reads"),
        F.sum("input_tokens").cast("long").alias("direct_input"),
        F.sum("cache_create_tokens").cast("long").alias("cache_creates"))
    share = F.coalesce(round1(pct(F.col("cache_reads"), F.col("cache_reads") + F.col("direct_input"))),
                       F.lit(0.0))
    return g.withColumn("cache_pct", share).orderBy(F.desc("cache_reads"), F.asc("model"))


def hotspot_files(file_access: DataFrame, as_of, days: int = 7, k: int | None = 20) -> DataFrame:
    """Most-read files: reads, distinct sessions and reads per session."""
    p = reads_per_path(file_access, as_of, days).select(
        "file_path", "total_reads", "sessions",
        (F.col("total_reads") / F.col("sessions")).alias("reads_per_session"))
    return top(p, [F.desc("total_reads"), F.asc("file_path")], k)


# --------------------------------------------------------------------------- tools

def tool_stats(tool_calls: DataFrame, as_of, days: int) -> DataFrame:
    """Per tool name (case-sensitive): windowed ``calls`` and ``errors``."""
    return windowed(tool_calls, "timestamp", as_of, days).groupBy("tool_name").agg(
        F.count("*").cast("long").alias("calls"),
        F.count_if("result_error").cast("long").alias("errors"))


def tool_frequency(tool_calls: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Calls, failures and failure rate (percent, one decimal) per tool."""
    t = tool_stats(tool_calls, as_of, days)
    return t.select("tool_name", F.col("calls").alias("count"), "errors",
                    round1(pct(F.col("errors"), F.col("calls"))).alias("error_rate")) \
        .orderBy(F.desc("count"), F.asc("tool_name"))


def recent_failures(tool_calls: DataFrame, as_of, days: int = 7, k: int | None = 20) -> DataFrame:
    """The latest failed tool calls with their input summaries."""
    f = windowed(tool_calls.filter("result_error"), "timestamp", as_of, days).select(
        "tool_use_id", "tool_name", "input_summary", "session_id", "timestamp")
    return top(f, [F.desc("timestamp"), F.asc("tool_use_id")], k)


def subagent_stats(subagents: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Launches per agent type and model (nulls are their own groups), with
    average messages, average duration and total tokens."""
    s = windowed(subagents, "started_at", as_of, days).groupBy("agent_type", "model").agg(
        F.count("*").cast("long").alias("launches"),
        F.avg("message_count").alias("avg_messages"),
        F.avg("duration_seconds").alias("avg_duration_sec"),
        F.sum("total_tokens").cast("long").alias("total_tokens"))
    return s.orderBy(F.desc("launches"), F.asc_nulls_last("agent_type"), F.asc_nulls_last("model"))


# --------------------------------------------------------------------------- prompts

def prompt_patterns(prompts: DataFrame, as_of, days: int = 7) -> DataFrame:
    """How often each intent label occurs, with average words."""
    p = windowed(prompts.filter(F.col("pattern").isNotNull()), "timestamp", as_of, days)
    return p.groupBy("pattern").agg(F.count("*").cast("long").alias("count"),
                                    F.avg("word_count").alias("avg_words")) \
        .orderBy(F.desc("count"), F.asc("pattern"))


def verbose_prompts(prompts: DataFrame, as_of, days: int = 7, k: int | None = 10,
                    min_words: int = 50) -> DataFrame:
    """The wordiest prompts (over ``min_words`` words)."""
    p = windowed(prompts.filter(F.col("word_count") > min_words), "timestamp", as_of, days).select(
        "root", "uuid", "text", "word_count", "project_path", "timestamp")
    return top(p, [F.desc("word_count"), F.asc("root"), F.asc("uuid")], k)


def prompts_by_project(prompts: DataFrame, as_of, days: int = 7, k: int | None = 15) -> DataFrame:
    """Prompt volume and average length per project folder."""
    p = windowed(prompts, "timestamp", as_of, days).groupBy("project_path").agg(
        F.count("*").cast("long").alias("prompts"), F.avg("word_count").alias("avg_words"))
    return top(p, [F.desc("prompts"), F.asc_nulls_last("project_path")], k)


# --------------------------------------------------------------------------- overview

_OVERVIEW_SUMS = [
    ("message_count", "messages"), ("tool_call_count", "tool_calls"), ("tool_error_count", "tool_errors"),
    ("total_cache_read", "cache_reads"), ("total_input_tokens", "_input"), ("total_output_tokens", "_output"),
]


def _overview_aggs():
    return [
        F.count("*").cast("long").alias("sessions"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(a) for c, a in _OVERVIEW_SUMS],
        F.coalesce(F.avg("user_message_count"), F.lit(0.0)).alias("avg_turns"),
        F.count_distinct("project_name").cast("long").alias("projects"),
    ]


def _overview_select(df: DataFrame, *keys: str) -> DataFrame:
    tokens = F.col("_input") + F.col("_output")
    denom = F.col("cache_reads") + F.col("_input") + F.col("_output")
    return df.select(
        *keys, "sessions", "messages", "tool_calls", "tool_errors", tokens.alias("tokens"), "cache_reads",
        "avg_turns", "projects",
        F.coalesce(F.floor(pct(F.col("tool_errors"), F.col("tool_calls"))), F.lit(0)).cast("long")
        .alias("error_pct"),
        F.coalesce(F.try_divide(F.col("cache_reads").cast("double"), denom.cast("double")), F.lit(0.0))
        .alias("cache_share"))


def overview(sessions: DataFrame, as_of, days: int = 7) -> DataFrame:
    """One row of usage totals (zeros when empty) with the error percentage
    (floored) and the cache share of all tokens."""
    s = windowed(sessions, "first_message_at", as_of, days)
    return _overview_select(s.agg(*_overview_aggs()))


def overview_by_user(sessions: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The overview per developer root (roots with a windowed session)."""
    s = windowed(sessions, "first_message_at", as_of, days) \
        .withColumn("root", F.regexp_extract("file_path", r"^([^/]*)", 1))
    return _overview_select(s.groupBy("root").agg(*_overview_aggs()), "root")


def top_projects(sessions: DataFrame, as_of, days: int = 7, k: int | None = 10) -> DataFrame:
    """Most active projects by sessions, with messages and tool calls."""
    s = windowed(sessions.filter(F.col("project_name").isNotNull()), "first_message_at", as_of, days)
    g = s.groupBy("project_name").agg(F.count("*").cast("long").alias("sessions"),
                                      F.sum("message_count").cast("long").alias("msgs"),
                                      F.sum("tool_call_count").cast("long").alias("tools"))
    return top(g, [F.desc("sessions"), F.asc("project_name")], k)


def subagent_model_usage(subagents: DataFrame, sessions: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Subagent launches, messages, tokens and tools per model, for subagents
    whose parent session started in the window."""
    parents = windowed(sessions, "first_message_at", as_of, days).select("session_id")
    s = subagents.filter(F.col("model").isNotNull()).join(parents, "session_id", "left_semi")
    g = s.groupBy("model").agg(
        F.count("*").cast("long").alias("launches"),
        F.sum("message_count").cast("long").alias("msgs"),
        F.sum("total_tokens").cast("long").alias("tokens"),
        F.sum("tool_call_count").cast("long").alias("tools"),
        F.avg("message_count").alias("avg_msgs"))
    return g.orderBy(F.desc("launches"), F.asc("model"))


def model_usage(messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Messages, tokens (input + output) and cache reads per model."""
    m = windowed(messages.filter(F.col("model") != ""), "timestamp", as_of, days)
    g = m.groupBy("model").agg(
        F.count("*").cast("long").alias("messages"),
        F.sum(F.col("input_tokens") + F.col("output_tokens")).cast("long").alias("tokens"),
        F.sum("cache_read_tokens").cast("long").alias("cache_reads"))
    return g.orderBy(F.desc("messages"), F.asc("model"))
