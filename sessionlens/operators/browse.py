"""Session lookup: recent sessions, one session's detail, a searchable and
pageable session list, and per-session and per-file summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import round1

SEARCH_COLUMNS = ["session_id", "project_name", "summary", "first_message_at", "message_count",
                  "tool_call_count", "duration_seconds"]


def recent_sessions(sessions: DataFrame, limit: int | None = 20) -> DataFrame:
    """The latest sessions by start time with project, summary, turns, tool
    calls, models, minutes and tokens."""
    s = sessions.select(
        "session_id", "project_name", "summary", "user_message_count", "tool_call_count",
        F.array_join("models_used", ", ").alias("models"), "first_message_at",
        round1(F.col("duration_seconds") / 60.0).alias("minutes"),
        (F.col("total_input_tokens") + F.col("total_output_tokens")).alias("total_tokens"))
    s = s.orderBy(F.desc_nulls_last("first_message_at"), F.asc("session_id"))
    return s if limit is None else s.limit(int(limit))


def session_detail(sessions: DataFrame, tool_calls: DataFrame, id_prefix: str) -> DataFrame:
    """The session with the smallest id starting with ``id_prefix`` (taken
    literally) and its calls and errors per tool, most used first. A session
    without calls gives one row with a null tool."""
    match = sessions.filter(F.col("session_id").startswith(F.lit(id_prefix)))
    chosen = match.agg(F.min("session_id").alias("session_id")).filter(F.col("session_id").isNotNull())
    s = sessions.join(chosen, "session_id", "left_semi").select(
        "session_id", "project_name", "summary",
        (F.col("duration_seconds") / 60.0).alias("duration_minutes"),
        "message_count", "tool_error_count",
        (F.col("total_input_tokens") + F.col("total_output_tokens")).alias("total_tokens"),
        "total_cache_read")
    calls = (tool_calls.join(chosen, "session_id", "left_semi")
             .groupBy("session_id", "tool_name")
             .agg(F.count("*").cast("long").alias("calls"), F.count_if("result_error").cast("long").alias("errors")))
    j = s.join(calls, "session_id", "left")
    return j.select(*s.columns, "tool_name", F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
                    F.coalesce("errors", F.lit(0)).cast("long").alias("errors")) \
        .orderBy(F.desc("calls"), F.asc_nulls_last("tool_name"))


def search_sessions(sessions: DataFrame, text: str | None = None, project: str | None = None,
                    sort: str = "first_message_at", descending: bool = True, page: int = 1,
                    page_size: int = 25) -> DataFrame:
    """Filter, sort and page the whole sessions table.

    ``text`` matches summary, project name or id ignoring case; ``project``
    is an exact project name. Rows sort on ``sort`` with nulls last either
    way, ties by id; ``position`` ranks all matches and one page is returned.
    Only ``page * page_size`` rows ever leave the per-partition top-k.
    """
    if sort not in sessions.columns:
        raise ValueError(f"unknown sort column {sort!r}")
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    s = sessions
    if project is not None:
        s = s.filter(F.col("project_name") == project)
    if text is not None:
        needle = F.lower(F.lit(text))
        hit = None
        for c in ("summary", "project_name", "session_id"):
            h = F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
            hit = h if hit is None else hit | h
        s = s.filter(hit)
    key = F.col("_key").desc_nulls_last() if descending else F.col("_key").asc_nulls_last()
    order = [key, F.asc("session_id")]
    head = s.select(*SEARCH_COLUMNS, F.col(sort).alias("_key")).orderBy(*order).limit(page * page_size)
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.filter(F.col("position") > (page - 1) * page_size) \
        .select("position", *SEARCH_COLUMNS).orderBy("position")


def session_projects(sessions: DataFrame) -> DataFrame:
    """Distinct project names for a filter list; null shows as ``unknown``."""
    return sessions.select(F.coalesce("project_name", F.lit("unknown")).alias("project_name")) \
        .distinct().orderBy("project_name")


def session_efficiency(sessions: DataFrame, messages: DataFrame, tool_calls: DataFrame,
                       file_access: DataFrame) -> DataFrame:
    """Per session over all time: turns, duration, calls, failed calls,
    repeated accesses and token sums. Each child table is aggregated by
    session before the joins, so no sum is multiplied by another child's rows."""
    # tool_use_id is the key of tool_calls, so plain counts are distinct counts.
    calls = tool_calls.groupBy("session_id").agg(
        F.count("*").cast("long").alias("tool_calls"),
        F.count_if("result_error").cast("long").alias("failed_tool_calls"))
    dup = file_access.groupBy("session_id").agg(F.count_if("is_repeat").cast("long").alias("duplicate_reads"))
    tok = messages.groupBy("session_id").agg(
        F.sum("input_tokens").cast("long").alias("total_input_tokens"),
        F.sum("output_tokens").cast("long").alias("total_output_tokens"),
        F.sum("cache_read_tokens").cast("long").alias("total_cache_reads"))
    s = sessions.select("session_id", "project_name", F.col("user_message_count").alias("turns"),
                        "compaction_count", "duration_seconds")
    j = s.join(calls, "session_id", "left").join(dup, "session_id", "left").join(tok, "session_id", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
         ("tool_calls", "failed_tool_calls", "duplicate_reads", "total_input_tokens", "total_output_tokens",
          "total_cache_reads")]
    return j.select("session_id", "project_name", "turns", "compaction_count", "duration_seconds", *z)


def file_hotspots(file_access: DataFrame) -> DataFrame:
    """Per file over all time: sessions, accesses, reads, edits and repeated
    accesses, most accessed first."""
    per_pair = file_access.groupBy("file_path", "session_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("access_type") == "read").alias("r"),
        F.count_if(F.col("access_type") == "edit").alias("e"),
        F.count_if("is_repeat").alias("d"))
    g = per_pair.groupBy("file_path").agg(
        F.count("*").cast("long").alias("sessions_accessed"),
        F.sum("n").cast("long").alias("total_accesses"),
        F.sum("r").cast("long").alias("reads"),
        F.sum("e").cast("long").alias("edits"),
        F.sum("d").cast("long").alias("duplicate_reads"))
    return g.orderBy(F.desc("total_accesses"), F.asc("file_path"))
