"""Anti-pattern detectors.

Each detector returns findings: ``type``, ``severity``, ``session_id``,
``file_path``, ``description`` and ``suggestion``, followed by the numbers that
triggered it. :func:`findings` ranks the union of all detectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.window import windowed
from .ordering import ordinal
from .ranking import rank_of, top, with_position
from .usage import reads_per_session_path

SEVERITIES = ["critical", "warning", "info"]
DETECTORS = ["repeat_read", "long_session", "sensitive_access", "tool_failure_rate", "edit_retry_cycle",
             "stale_session", "tool_retry_no_change", "model_waste"]
FINDING_COLUMNS = ["type", "severity", "session_id", "file_path", "description", "suggestion"]

# Path fragments that mark a file as holding secrets (case-sensitive).
SENSITIVE_SUFFIXES = [".env", ".pem"]
SENSITIVE_PARTS = [".env.", "credentials", "secret", "apikey"]

CALL_BUCKET_MICROS = 3_600_000_000
LONG_MAX = (1 << 63) - 1


def _finding(df: DataFrame, type_: str, severity: str, session: Column | None, path: Column | None,
             description: Column, suggestion: Column, *extra: str) -> DataFrame:
    none = F.lit(None).cast("string")
    return df.select(
        F.lit(type_).alias("type"), F.lit(severity).alias("severity"),
        (session if session is not None else none).alias("session_id"),
        (path if path is not None else none).alias("file_path"),
        description.alias("description"), suggestion.alias("suggestion"), *extra)


def ap_repeat_read(file_access: DataFrame, as_of, days: int = 7, k: int | None = 20,
                   min_reads: int = 3) -> DataFrame:
    """A file read ``min_reads`` or more times in one session."""
    p = reads_per_session_path(file_access, as_of, days).filter(F.col("reads") >= min_reads)
    p = top(p, [F.desc("reads"), F.asc("session_id"), F.asc("file_path")], k)
    return _finding(
        p, "repeat_read", "warning", F.col("session_id"), F.col("file_path"),
        F.format_string("%s was read %d times in session %s", F.col("file_path"), F.col("reads"),
                        F.substring("session_id", 1, 8)),
        F.lit("Keep the facts you need from this file in the conversation or the project memory file "
              "instead of reading it again."),
        "reads")


def ap_long_session(sessions: DataFrame, as_of, days: int = 7, k: int | None = 10,
                    max_turns: int = 30) -> DataFrame:
    """Sessions with more than ``max_turns`` user messages."""
    s = windowed(sessions, "first_message_at", as_of, days).filter(F.col("user_message_count") > max_turns)
    s = top(s, [F.desc("user_message_count"), F.asc("session_id")], k)
    return _finding(
        s, "long_session", "info", F.col("session_id"), None,
        F.format_string("Session %s in %s ran %d user turns", F.substring("session_id", 1, 8),
                        F.coalesce(F.col("project_name"), F.lit("unknown")), F.col("user_message_count")),
        F.lit("Split long work into focused sessions; start fresh once a task is done."),
        "user_message_count")


def is_sensitive_path(path: Column) -> Column:
    cond = None
    for s in SENSITIVE_SUFFIXES:
        c = path.endswith(s)
        cond = c if cond is None else cond | c
    for s in SENSITIVE_PARTS:
        cond = cond | path.contains(s)
    return cond


def ap_sensitive_access(file_access: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Any access to a secret-looking file, counted per session and path."""
    a = windowed(file_access.filter(is_sensitive_path(F.col("file_path"))), "timestamp", as_of, days)
    g = a.groupBy("session_id", "file_path").agg(F.count("*").cast("long").alias("accesses"))
    g = g.orderBy(F.desc("accesses"), F.asc("session_id"), F.asc("file_path"))
    return _finding(
        g, "sensitive_access", "critical", F.col("session_id"), F.col("file_path"),
        F.format_string("%s, which may hold secrets, was accessed %d times in session %s", F.col("file_path"),
                        F.col("accesses"), F.substring("session_id", 1, 8)),
        F.lit("Keep secrets out of the assistant's reach: add the file to the ignore list and use "
              "environment variables or a secret manager."),
        "accesses")


def ap_tool_failure_rate(tool_calls: DataFrame, as_of, days: int = 7, min_errors: int = 3,
                         min_rate: float = 0.2) -> DataFrame:
    """Tools with more than ``min_errors`` errors and an error share above
    ``min_rate``."""
    from .usage import tool_stats
    t = tool_stats(tool_calls, as_of, days)
    t = t.filter((F.col("errors") > min_errors)
                 & (F.col("errors").cast("double") / F.col("calls").cast("double") > min_rate))
    t = t.withColumn("error_pct", F.floor(F.lit(100.0) * F.col("errors") / F.col("calls")).cast("long"))
    t = t.orderBy(F.desc("errors"), F.asc("tool_name"))
    return _finding(
        t, "tool_failure_rate", "warning", None, None,
        F.format_string("%s failed %d of %d calls (%d%%)", F.col("tool_name"), F.col("errors"), F.col("calls"),
                        F.col("error_pct")),
        F.lit("Look at the failing calls' inputs; give the assistant the exact paths, commands or patterns "
              "it keeps getting wrong."),
        "tool_name", "calls", "errors", "error_pct")


def edit_failures(tool_calls: DataFrame, as_of, days: int) -> DataFrame:
    """Per ``(session_id, file_path)`` of edit calls: ``attempts`` and ``errors``."""
    e = windowed(tool_calls.filter(F.col("tool_name").isin("Edit", "edit") & F.col("file_path").isNotNull()),
                 "timestamp", as_of, days)
    return e.groupBy("session_id", "file_path").agg(
        F.count("*").cast("long").alias("attempts"),
        F.count_if("result_error").cast("long").alias("errors"))


def ap_edit_retry_cycle(tool_calls: DataFrame, as_of, days: int = 7, k: int | None = 10,
                        min_errors: int = 2) -> DataFrame:
    """A file whose edits failed at least ``min_errors`` times in one session
    (call order is not considered)."""
    e = edit_failures(tool_calls, as_of, days).filter(F.col("errors") >= min_errors)
    e = top(e, [F.desc("errors"), F.asc("session_id"), F.asc("file_path")], k)
    return _finding(
        e, "edit_retry_cycle", "warning", F.col("session_id"), F.col("file_path"),
        F.format_string("Edits of %s failed %d of %d times in session %s", F.col("file_path"), F.col("errors"),
                        F.col("attempts"), F.substring("session_id", 1, 8)),
        F.lit("Have the assistant read the file again before editing so the text it replaces matches."),
        "attempts", "errors")


def ap_stale_session(sessions: DataFrame, as_of, days: int = 7, k: int | None = 10,
                     max_seconds: float = 7200) -> DataFrame:
    """Sessions lasting more than ``max_seconds``."""
    s = windowed(sessions, "first_message_at", as_of, days).filter(F.col("duration_seconds") > max_seconds)
    s = top(s, [F.desc("duration_seconds"), F.asc("session_id")], k)
    s = s.withColumn("hours", F.col("duration_seconds") / 3600.0).withColumn("turns", F.col("user_message_count"))
    return _finding(
        s, "stale_session", "info", F.col("session_id"), None,
        F.format_string("Session %s stayed open %.1f hours over %d turns", F.substring("session_id", 1, 8),
                        F.col("hours"), F.col("turns")),
        F.lit("Close sessions when a task ends; long-lived context grows stale and expensive."),
        "hours", "turns")


def tool_retries(tool_calls: DataFrame, as_of, days: int) -> DataFrame:
    """Windowed calls whose tool and input equal the previous call of the same
    session (ordered by time, then id). Read calls take part in the
    comparison; they are dropped by the caller."""
    c = windowed(tool_calls, "timestamp", as_of, days).select(
        "session_id", "tool_use_id", "timestamp", "tool_name", "input_summary")
    bucket = F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                      F.col("timestamp")) / CALL_BUCKET_MICROS)
    # The previous call is found by position, not with a lag window over the
    # whole session, so a very long session is spread over many tasks.
    numbered = ordinal(c, ["session_id"], F.coalesce(bucket, F.lit(LONG_MAX)),
                       [F.col("timestamp"), F.col("tool_use_id")], "_n")
    prev = numbered.select("session_id", (F.col("_n") + 1).alias("_n"),
                           F.col("tool_name").alias("_prev_tool"), F.col("input_summary").alias("_prev_input"))
    return (numbered.join(prev, ["session_id", "_n"])
            .filter((F.col("tool_name") == F.col("_prev_tool"))
                    & F.col("input_summary").eqNullSafe(F.col("_prev_input")))
            .drop("_n", "_prev_tool", "_prev_input"))


def ap_tool_retry_no_change(tool_calls: DataFrame, as_of, days: int = 7, k: int | None = 10,
                            min_retries: int = 2) -> DataFrame:
    """A tool called again with identical input right after itself, at least
    ``min_retries`` times in a session (Read calls excluded)."""
    r = tool_retries(tool_calls, as_of, days).filter(~F.col("tool_name").isin("Read", "read"))
    g = r.groupBy("session_id", "tool_name").agg(F.count("*").cast("long").alias("retries")) \
        .filter(F.col("retries") >= min_retries)
    g = top(g, [F.desc("retries"), F.asc("session_id"), F.asc("tool_name")], k)
    return _finding(
        g, "tool_retry_no_change", "warning", F.col("session_id"), None,
        F.format_string("%s was re-run %d times with unchanged input in session %s", F.col("tool_name"),
                        F.col("retries"), F.substring("session_id", 1, 8)),
        F.lit("When a call fails, change the input or the approach instead of repeating it."),
        "tool_name", "retries")


def ap_model_waste(subagents: DataFrame, as_of, days: int = 7, max_messages: int = 5,
                   min_launches: int = 2) -> DataFrame:
    """Subagents on the largest model that finish in under ``max_messages``
    messages, at least ``min_launches`` times per agent type and model."""
    s = windowed(subagents, "started_at", as_of, days).filter(
        F.col("model").contains("opus") & (F.col("message_count") < max_messages))
    g = s.groupBy("agent_type", "model").agg(F.count("*").cast("long").alias("launches"),
                                             F.avg("message_count").alias("avg_messages")) \
        .filter(F.col("launches") >= min_launches)
    g = g.orderBy(F.desc("launches"), F.asc_nulls_last("agent_type"), F.asc("model"))
    return _finding(
        g, "model_waste", "info", None, None,
        F.format_string("%d %s subagents on %s finished in %.1f messages on average", F.col("launches"),
                        F.coalesce(F.col("agent_type"), F.lit("untyped")), F.col("model"), F.col("avg_messages")),
        F.lit("Run short subagent tasks on a smaller, cheaper model."),
        "agent_type", "model", "launches", "avg_messages")


def _detector_frames(tables, as_of, days: int, unlimited: bool = False) -> list[tuple[str, DataFrame, list]]:
    """``(type, findings, own order)`` for every detector."""
    lim = (lambda k: None) if unlimited else (lambda k: k)
    return [
        ("repeat_read", ap_repeat_read(tables.file_access, as_of, days, lim(20)),
         [F.desc("reads"), F.asc("session_id"), F.asc("file_path")]),
        ("long_session", ap_long_session(tables.sessions, as_of, days, lim(10)),
         [F.desc("user_message_count"), F.asc("session_id")]),
        ("sensitive_access", ap_sensitive_access(tables.file_access, as_of, days),
         [F.desc("accesses"), F.asc("session_id"), F.asc("file_path")]),
        ("tool_failure_rate", ap_tool_failure_rate(tables.tool_calls, as_of, days),
         [F.desc("errors"), F.asc("tool_name")]),
        ("edit_retry_cycle", ap_edit_retry_cycle(tables.tool_calls, as_of, days, lim(10)),
         [F.desc("errors"), F.asc("session_id"), F.asc("file_path")]),
        ("stale_session", ap_stale_session(tables.sessions, as_of, days, lim(10)),
         [F.desc("hours"), F.asc("session_id")]),
        ("tool_retry_no_change", ap_tool_retry_no_change(tables.tool_calls, as_of, days, lim(10)),
         [F.desc("retries"), F.asc("session_id"), F.asc("tool_name")]),
        ("model_waste", ap_model_waste(tables.subagents, as_of, days),
         [F.desc("launches"), F.asc_nulls_last("agent_type"), F.asc("model")]),
    ]


def findings(tables, as_of, days: int = 7, severity: str | None = None) -> DataFrame:
    """All findings ranked by severity (critical, warning, info), then
    detector, then each detector's own order; ``position`` is 1-based.

    Each detector's own order is turned into a double sort key (its main
    number, negated) plus two text keys, so the union sorts once.
    """
    parts = []
    for i, (_, df, _) in enumerate(_detector_frames(tables, as_of, days)):
        parts.append(_with_sort_keys(df, i))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    if severity is not None:
        u = u.filter(F.col("severity") == severity)
    u = u.withColumn("_sev", rank_of(F.col("severity"), SEVERITIES))
    ranked = with_position(u, [F.asc("_sev"), F.asc("_det"), F.asc("_k1"), F.asc_nulls_last("_k2"),
                               F.asc_nulls_last("_k3"), F.asc_nulls_last("_k4")])
    return ranked.select("position", *FINDING_COLUMNS).orderBy("position")


_SORT_KEYS = {
    "repeat_read": ("reads", "session_id", "file_path", None),
    "long_session": ("user_message_count", "session_id", None, None),
    "sensitive_access": ("accesses", "session_id", "file_path", None),
    "tool_failure_rate": ("errors", "tool_name", None, None),
    "edit_retry_cycle": ("errors", "session_id", "file_path", None),
    "stale_session": ("hours", "session_id", None, None),
    "tool_retry_no_change": ("retries", "session_id", "tool_name", None),
    "model_waste": ("launches", "agent_type", "model", None),
}


def _text_key(c: str | None) -> Column:
    return F.col(c).cast("string") if c else F.lit(None).cast("string")


def _with_sort_keys(df: DataFrame, det_index: int) -> DataFrame:
    metric, k2, k3, k4 = _SORT_KEYS[DETECTORS[det_index]]
    key = _text_key
    return df.select(*FINDING_COLUMNS,
                     F.lit(det_index).alias("_det"),
                     (-F.col(metric).cast("double")).alias("_k1"),
                     key(k2).alias("_k2"), key(k3).alias("_k3"), key(k4).alias("_k4"))


def findings_summary(findings_df: DataFrame) -> DataFrame:
    """Per finding type: severity, count and the description of its
    best-ranked finding, cut to 60 characters."""
    g = findings_df.groupBy("type").agg(
        F.min_by("severity", "position").alias("severity"),
        F.count("*").cast("long").alias("count"),
        F.substring(F.min_by("description", "position"), 1, 60).alias("first_description"),
        F.min("position").alias("_first"))
    return g.orderBy("_first").drop("_first")


def findings_by_project(tables, as_of, days: int = 7) -> DataFrame:
    """Findings per project folder and type, every qualifying row counted (no
    top-k limits). Findings are attributed to their session's project;
    findings without a known session are dropped."""
    keep = {"repeat_read", "long_session", "sensitive_access", "edit_retry_cycle", "stale_session",
            "tool_retry_no_change"}
    parts = [df.select("type", "severity", "session_id")
             for name, df, _ in _detector_frames(tables, as_of, days, unlimited=True) if name in keep]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    per_session = u.groupBy("session_id", "type", "severity").agg(F.count("*").alias("n"))
    projects = tables.sessions.select("session_id", "project_path")
    j = per_session.join(projects, "session_id")
    return (j.groupBy("project_path", "type", "severity").agg(F.sum("n").cast("long").alias("findings"))
            .select("project_path", "type", "severity", "findings")
            .orderBy("project_path", "type"))
