"""Builders of the seven warehouse tables.

Each builder is a DataFrame-to-DataFrame job over parsed records (see
:mod:`sessionlens.operators.records`). Joins and groupings key on the file, the
tool-use id or the message uuid; every aggregate here can be combined
map-side, so a very large session does not pin one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (epoch_micros, file_stem, from_epoch_millis, parent_dir, parse_whole_json,
                                     project_name, prompt_pattern, seconds_between,
                                     word_count)
from .ordering import ordinal, running_count
from .records import MAX_LINE_CHARS, message_rows, once, parse_transcript_lines, spread, stage_lines

_S = F.try_variant_get

TURN_BUCKET_LINES = 4096
ACCESS_BUCKET_MICROS = 3_600_000_000
LONG_MAX = (1 << 63) - 1

# The fields of parsed records that each table is built from.
_MESSAGE = ("file_path", "line_no", "shipped_at", "status", "rec_type", "msg_kind", "role", "ts")
_TOKENS = ("input_tokens", "output_tokens", "cache_read_tokens", "cache_create_tokens")
SESSION_FIELDS = (*_MESSAGE, *_TOKENS, "big_ts", "summary", "big_summary", "model", "agent_id", "n_tool_use", "results")
MESSAGE_FIELDS = (*_MESSAGE, *_TOKENS, "session_id", "uuid", "parent_uuid", "model", "agent_id", "is_sidechain", "text", "cwd")
CALL_FIELDS = (*_MESSAGE, "session_id", "uuid", "agent_id", "uses", "results")


# --------------------------------------------------------------------------- messages

def build_messages(records: DataFrame) -> DataFrame:
    """One row per message record, keyed by uuid.

    Summary and progress records and records whose ``message`` is not an
    object are dropped; a record without ``message`` is kept with role ''.
    ``turn_number`` counts the file's non-sidechain user records up to and
    including this one, in line order. A uuid found in several files keeps its
    first-shipped copy.
    """
    rows = records.filter(message_rows(records)).select(
        "file_path", "line_no", "shipped_at", "session_id",
        F.coalesce("uuid", F.concat_ws("-", "session_id", F.col("line_no").cast("string"))).alias("uuid"),
        "parent_uuid",
        F.coalesce(F.nullif("rec_type", F.lit("")), F.col("role")).alias("type"),
        "role", "model", "agent_id", "is_sidechain",
        F.col("ts").alias("timestamp"),
        "input_tokens", "output_tokens", "cache_read_tokens", "cache_create_tokens",
        F.nullif("text", F.lit("")).alias("content_text"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("content_length"),
        "cwd",
    )
    # Copies are found and turns numbered on short rows; the text joins the chosen ones at the end.
    places = once(rows.select("file_path", "line_no", "shipped_at", "uuid",
                              ((F.col("role") == "user") & ~F.col("is_sidechain")).alias("turn")))
    numbered = running_count(places, ["file_path"], F.floor(F.col("line_no") / TURN_BUCKET_LINES), [F.col("line_no")],
                             F.col("turn"), "turn_number")
    first = F.min(F.struct("shipped_at", "file_path", "line_no", "turn_number")).alias("m")
    chosen = numbered.groupBy("uuid").agg(first).select("m.file_path", "m.line_no", "m.turn_number")
    cols = ["uuid", "session_id", "parent_uuid", "type", "role", "model", "agent_id", "is_sidechain", "timestamp",
            "input_tokens", "output_tokens", "cache_read_tokens", "cache_create_tokens", "content_text",
            "content_length", "turn_number", "cwd"]
    return rows.join(chosen, ["file_path", "line_no"]).dropDuplicates(["file_path", "line_no"]).select(*cols)


# --------------------------------------------------------------------------- tool calls

def tool_uses(records: DataFrame) -> DataFrame:
    """Every ``tool_use`` block of an assistant message, with its location.

    ``src_file`` is the transcript the record came from; ``file_path`` is the
    path named in the tool's input.
    """
    a = records.filter(message_rows(records) & (F.col("role") == "assistant"))
    return a.select(
        F.col("file_path").alias("src_file"), "line_no", "shipped_at", "session_id",
        F.coalesce("uuid", F.concat_ws("-", "session_id", F.col("line_no").cast("string"))).alias("message_uuid"),
        "agent_id", F.col("ts").alias("timestamp"),
        F.explode("uses").alias("u"),
    ).select("src_file", "line_no", "shipped_at", "session_id", "message_uuid", "agent_id", "timestamp", "u.*")


def last_results(records: DataFrame, *more: str) -> DataFrame:
    """Per ``(file_path, tool_use_id)`` the last ``tool_result`` of a user
    message in line order: its error flag, body length and the fields ``more``."""
    u = records.filter(message_rows(records) & (F.col("role") == "user"))
    r = u.select("file_path", "line_no", F.explode("results").alias("r")).select("file_path", "line_no", "r.*")
    # A parsed line has fewer blocks than characters, so one number orders all blocks of a file.
    # Plain numbers and flags are aggregated without a sort.
    place = F.col("line_no") * MAX_LINE_CHARS + F.col("pos")
    return r.groupBy("file_path", "tool_use_id").agg(
        F.max_by("is_error", place).alias("result_error"), F.max_by("result_length", place).alias("result_length"),
        *[F.max_by(c, place).alias(c) for c in more])


def first_uses(records: DataFrame, *cols: str) -> DataFrame:
    """Per ``tool_use_id`` the columns ``cols`` of the copy that was shipped first."""
    first = F.min_by(F.struct(*cols), F.struct("shipped_at", "src_file", "line_no", "pos")).alias("c")
    return tool_uses(records).groupBy("tool_use_id").agg(first).select("tool_use_id", "c.*")


def build_tool_calls(records: DataFrame) -> DataFrame:
    """One row per tool call, keyed by ``tool_use_id``, with its result.

    An id seen twice keeps the copy shipped first; the result is the last one
    for that id in the same transcript. Calls without a result get false and
    0; results without a call make no row.
    """
    calls = first_uses(records, "src_file", "session_id", "message_uuid", "agent_id", "tool_name", "input_summary",
                       "timestamp", "file_path")
    res = last_results(records).withColumnRenamed("file_path", "src_file")
    joined = calls.join(res, ["src_file", "tool_use_id"], "left")
    return joined.select(
        "tool_use_id", "session_id", "message_uuid", "agent_id", "tool_name", "input_summary", "timestamp",
        F.coalesce("result_error", F.lit(False)).alias("result_error"),
        F.coalesce("result_length", F.lit(0)).cast("long").alias("result_length"),
        "file_path",
        F.lit(None).cast("long").alias("duration_ms"),
    )


# --------------------------------------------------------------------------- sessions

def build_sessions(records: DataFrame) -> DataFrame:
    """One row per transcript with at least one record time.

    Time bounds span every record (summary and progress included, and the
    first timestamp of an oversized line). Message, call and token counts come
    from message records; ``tool_error_count`` counts distinct tool-use ids
    whose last result failed; ``subagent_count`` counts distinct agent ids of
    non-summary, non-progress records; ``summary`` is the last one in line
    order; ``primary_model`` is the most used model, ties to the one seen first.
    """
    r = records
    lines = once(r.select("file_path", "line_no", "shipped_at", "status", "rec_type", "ts", "big_ts", "msg_kind", "role",
                          "n_tool_use", *_TOKENS))
    is_msg = message_rows(lines)
    role = F.col("role")
    t = F.coalesce("ts", "big_ts")
    main = lines.groupBy("file_path").agg(
        F.min(t).alias("first_message_at"),
        F.max(t).alias("last_message_at"),
        F.count_if(is_msg & (role == "user")).cast("long").alias("user_message_count"),
        F.count_if(is_msg & (role == "assistant")).cast("long").alias("assistant_msg_count"),
        F.sum(F.when(is_msg & (role == "assistant"), F.col("n_tool_use")).otherwise(0)).cast("long")
        .alias("tool_call_count"),
        *[F.sum(F.when(is_msg, F.col(c)).otherwise(0)).cast("long").alias(a) for c, a in [
            ("input_tokens", "total_input_tokens"), ("output_tokens", "total_output_tokens"),
            ("cache_read_tokens", "total_cache_read"), ("cache_create_tokens", "total_cache_create")]],
    ).filter(F.col("first_message_at").isNotNull())

    # Texts are aggregated with a sort, so only the few lines that have a summary take part.
    summary_text = (F.when((F.col("status") == "ok") & (F.col("rec_type") == "summary"), F.col("summary"))
                    .when(F.col("status") == "oversized", F.col("big_summary")))
    summaries = (r.select("file_path", "line_no", summary_text.alias("summary")).where("summary is not null")
                 .groupBy("file_path").agg(F.max_by("summary", "line_no").alias("summary")))
    models = session_models(r)
    errors = session_error_counts(r)
    agents = (r.filter((F.col("status") == "ok")
                       & ~F.coalesce(F.col("rec_type"), F.lit("")).isin("summary", "progress")
                       & F.col("agent_id").isNotNull())
              .groupBy("file_path", "agent_id").agg(F.lit(1).alias("_one"))
              .groupBy("file_path").agg(F.count("*").cast("long").alias("subagent_count")))

    s = (main.join(summaries, "file_path", "left")
         .join(models, "file_path", "left")
         .join(errors, "file_path", "left")
         .join(agents, "file_path", "left"))
    path = F.col("file_path")
    return s.select(
        file_stem(path).alias("session_id"),
        parent_dir(path).alias("project_path"),
        project_name(parent_dir(path)).alias("project_name"),
        "first_message_at", "last_message_at",
        seconds_between(F.col("first_message_at"), F.col("last_message_at")).alias("duration_seconds"),
        (F.col("user_message_count") + F.col("assistant_msg_count")).alias("message_count"),
        "user_message_count", "assistant_msg_count", "tool_call_count",
        F.coalesce("tool_error_count", F.lit(0)).cast("long").alias("tool_error_count"),
        F.lit(0).cast("long").alias("compaction_count"),
        F.coalesce("models_used", F.array().cast("array<string>")).alias("models_used"),
        "primary_model",
        "total_input_tokens", "total_output_tokens", "total_cache_read", "total_cache_create",
        F.coalesce("subagent_count", F.lit(0)).cast("long").alias("subagent_count"),
        "summary", "file_path",
    )


def session_models(records: DataFrame) -> DataFrame:
    """Per file: sorted distinct models and the most frequent one (ties go to
    the model seen first)."""
    m = once(records.filter(message_rows(records) & (F.col("model") != ""))
             .select("file_path", "line_no", "shipped_at", "model"))
    per_model = m.groupBy("file_path", "model").agg(F.count("*").alias("n"), F.min("line_no").alias("first"))
    return per_model.groupBy("file_path").agg(
        F.array_sort(F.collect_list("model")).alias("models_used"),
        F.max_by("model", F.struct(F.col("n"), -F.col("first"))).alias("primary_model"),
    )


def session_error_counts(records: DataFrame) -> DataFrame:
    """Per file: distinct tool-use ids whose last result failed."""
    return (last_results(records)
            .groupBy("file_path")
            .agg(F.count_if("result_error").cast("long").alias("tool_error_count")))


def build_sessions_lite(lines: DataFrame, listing: DataFrame, min_bytes: int = 20_000_000,
                        max_line_chars: int = 500_000) -> DataFrame:
    """Totals-only session rows for transcripts larger than ``min_bytes``.

    The opt-in path for very large files: only those files' lines are parsed;
    lines over ``max_line_chars`` are ignored, summary and progress records
    give no times, ``tool_use`` blocks count in any role, and error and
    subagent counts are 0.
    """
    big = listing.filter(F.col("size_bytes") > min_bytes).select("file_path")
    r = parse_transcript_lines(lines.join(big, "file_path", "left_semi"), max_line_chars)
    r = once(r.select("file_path", "line_no", "shipped_at", "status", "rec_type", "ts", "summary", "msg_kind",
                      "role", "model", "n_tool_use", "input_tokens", "output_tokens", "cache_read_tokens",
                      "cache_create_tokens"))
    ok = F.col("status") == "ok"
    not_meta = ~F.coalesce(F.col("rec_type"), F.lit("")).isin("summary", "progress")
    is_msg = ok & not_meta & F.col("msg_kind").isin("object", "absent")
    role = F.col("role")
    t = F.when(ok & not_meta, F.col("ts"))
    summary_text = F.when(ok & (F.col("rec_type") == "summary"), F.col("summary"))
    main = r.groupBy("file_path").agg(
        F.min(t).alias("first_message_at"),
        F.max(t).alias("last_message_at"),
        F.count_if(is_msg & (role == "user")).cast("long").alias("user_message_count"),
        F.count_if(is_msg & (role == "assistant")).cast("long").alias("assistant_msg_count"),
        F.sum(F.when(is_msg, F.col("n_tool_use")).otherwise(0)).cast("long").alias("tool_call_count"),
        *[F.sum(F.when(is_msg, F.col(c)).otherwise(0)).cast("long").alias(a) for c, a in [
            ("input_tokens", "total_input_tokens"), ("output_tokens", "total_output_tokens"),
            ("cache_read_tokens", "total_cache_read"), ("cache_create_tokens", "total_cache_create")]],
        F.max_by(summary_text, F.when(summary_text.isNotNull(), F.col("line_no"))).alias("summary"),
    ).filter(F.col("first_message_at").isNotNull())
    models = session_models(r.filter(is_msg))
    s = main.join(models, "file_path", "left")
    path = F.col("file_path")
    return s.select(
        file_stem(path).alias("session_id"),
        parent_dir(path).alias("project_path"),
        project_name(parent_dir(path)).alias("project_name"),
        "first_message_at", "last_message_at",
        seconds_between(F.col("first_message_at"), F.col("last_message_at")).alias("duration_seconds"),
        (F.col("user_message_count") + F.col("assistant_msg_count")).alias("message_count"),
        "user_message_count", "assistant_msg_count", "tool_call_count",
        F.lit(0).cast("long").alias("tool_error_count"),
        "total_input_tokens", "total_output_tokens", "total_cache_read", "total_cache_create",
        F.lit(0).cast("long").alias("subagent_count"),
        "primary_model", "summary",
    )


# --------------------------------------------------------------------------- subagents

def build_subagents(records: DataFrame, tool_calls: DataFrame, tolerance_s: float = 5.0) -> DataFrame:
    """One row per subagent transcript with at least one record time.

    ``agent_type`` comes from the parent session's nearest ``Task`` call
    (see :func:`match_subagent_types`).
    """
    r = once(records.filter(F.col("status") == "ok").select(
        "file_path", "line_no", "shipped_at", "msg_kind", "role", "text", "model", "n_tool_use", "input_tokens",
        "output_tokens", "ts"))
    is_obj = F.col("msg_kind").isin("object", "absent")
    role = F.col("role")
    first_prompt = F.when(is_obj & (role == "user") & (F.col("text") != ""), F.substring("text", 1, 500))
    model = F.when(is_obj & (F.col("model") != ""), F.col("model"))
    agg = r.groupBy("file_path").agg(
        F.count_if(is_obj & role.isin("user", "assistant")).cast("long").alias("message_count"),
        F.sum(F.when(is_obj, F.col("n_tool_use")).otherwise(0)).cast("long").alias("tool_call_count"),
        F.sum(F.when(is_obj, F.col("input_tokens") + F.col("output_tokens")).otherwise(0)).cast("long")
        .alias("total_tokens"),
        F.min_by(model, F.when(model.isNotNull(), F.col("line_no"))).alias("model"),
        F.min_by(first_prompt, F.when(first_prompt.isNotNull(), F.col("line_no"))).alias("prompt_summary"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
    ).filter(F.col("started_at").isNotNull())
    path = F.col("file_path")
    subs = agg.select(
        F.replace(file_stem(path), F.lit("agent-"), F.lit("")).alias("agent_id"),
        F.regexp_extract(path, r"([^/]*)/subagents/[^/]*$", 1).alias("session_id"),
        "model", "prompt_summary", "message_count", "tool_call_count", "total_tokens",
        "started_at", "ended_at",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_seconds"),
    )
    typed = match_subagent_types(subs, tool_calls, tolerance_s)
    return subs.join(typed, "agent_id", "left").select(
        "agent_id", "session_id", "agent_type", "model", "prompt_summary", "message_count",
        "tool_call_count", "total_tokens", "started_at", "ended_at", "duration_seconds")


def match_subagent_types(subagents: DataFrame, tool_calls: DataFrame, tolerance_s: float = 5.0) -> DataFrame:
    """Nearest as-of join of subagents to their session's ``Task`` calls.

    A call matches when its time differs from the subagent's start by strictly
    less than ``tolerance_s``; the nearest wins, then the earlier call, then
    the smaller id. The type is the text before the first ``:`` of the call's
    summary; calls without one take no part. Time is cut into buckets of ``tolerance_s`` and
    each subagent probes its own and the two neighbouring buckets, so the join
    is an equi-join on ``(session_id, bucket)`` and never pairs a subagent with
    all calls of a long session.
    """
    width = int(tolerance_s * 1_000_000)
    summary = F.col("input_summary")
    calls = (tool_calls.filter((F.col("tool_name") == "Task") & F.col("timestamp").isNotNull())
             .select("session_id",
                     epoch_micros(F.col("timestamp")).alias("call_us"),
                     F.col("tool_use_id").alias("call_id"),
                     F.nullif(F.when(F.instr(summary, ":") > 0, F.substring_index(summary, ":", 1)), F.lit(""))
                     .alias("call_type"))
             .where("call_type is not null")
             .withColumn("bucket", F.floor(F.col("call_us") / width)))
    subs = (subagents.filter(F.col("started_at").isNotNull())
            .select("agent_id", "session_id", epoch_micros(F.col("started_at")).alias("start_us"))
            .withColumn("bucket", F.explode(F.sequence(F.floor(F.col("start_us") / width) - 1,
                                                       F.floor(F.col("start_us") / width) + 1))))
    pairs = (subs.join(calls, ["session_id", "bucket"])
             .withColumn("gap", F.abs(F.col("start_us") - F.col("call_us")))
             .filter(F.col("gap") < width))
    best = F.min_by("call_type", F.struct("gap", "call_us", "call_id"))
    return pairs.groupBy("agent_id").agg(best.alias("agent_type"))


# --------------------------------------------------------------------------- file access

ACCESS_TYPES = {"Read": "read", "read": "read", "Edit": "edit", "edit": "edit",
                "Write": "write", "write": "write", "Grep": "grep", "grep": "grep",
                "Glob": "glob", "glob": "glob"}


def build_file_access(tool_calls: DataFrame) -> DataFrame:
    """One row per tool call with a file path, typed and numbered.

    ``repeat_count`` is the call's 1-based position among all calls on the
    same path in the same session (any access type, all time), ordered by time
    (nulls last) then id; ``is_repeat`` is position > 1.
    """
    name = F.col("tool_name")
    access = F.lit("other")
    for tool, kind in reversed(list(ACCESS_TYPES.items())):
        access = F.when(name == tool, F.lit(kind)).otherwise(access)
    fa = tool_calls.filter(F.col("file_path").isNotNull()).select(
        "session_id", "file_path", access.alias("access_type"), "timestamp", "tool_use_id")
    bucket = F.coalesce(F.floor(epoch_micros(F.col("timestamp")) / ACCESS_BUCKET_MICROS), F.lit(LONG_MAX))
    fa = ordinal(fa, ["session_id", "file_path"], bucket,
                 [F.col("timestamp").asc_nulls_last(), F.col("tool_use_id")], "repeat_count")
    return fa.select(
        F.xxhash64("tool_use_id").alias("id"),
        "session_id", "file_path", "access_type", "timestamp",
        (F.col("repeat_count") > 1).alias("is_repeat"),
        "repeat_count", "tool_use_id",
    )


# --------------------------------------------------------------------------- prompts

def typed_prompts(history_lines: DataFrame) -> DataFrame:
    """Prompts with their full text: ``root``, ``uuid``, ``full_text``, ``timestamp``, ``project_path``.

    ``uuid`` is ``prompt-<timestamp as written>`` (``prompt-None`` without
    one); the earliest line of a ``(root, uuid)`` wins. A zero or missing
    timestamp is null.
    """
    staged = stage_lines(spread(history_lines.select("file_path", "line_no", "shipped_at", "line")), None)
    staged = staged.filter(F.col("_reason").isNull())
    v = F.col("v")
    ts_raw = _S(v, "$.timestamp", "string")
    ms = _S(v, "$.timestamp", "bigint")
    display = F.coalesce(_S(v, "$.display", "string"), F.lit(""))
    project = F.when(F.variant_get(v, "$.project", "variant").isNull(), F.lit("")).otherwise(
        _S(v, "$.project", "string"))
    rows = staged.select(
        "file_path", "line_no",
        F.regexp_extract(F.col("file_path"), r"^(.*)/history\.jsonl$", 1).alias("root"),
        F.concat(F.lit("prompt-"), F.coalesce(ts_raw, F.lit("None"))).alias("uuid"),
        display.alias("full_text"),
        F.when(F.coalesce(ms, F.lit(0)) != 0, from_epoch_millis(ms)).alias("timestamp"),
        project.alias("project_path"),
    )
    # Copies of one line (same file and line number) are identical; the
    # earliest line of a (root, uuid) wins.
    cols = ["full_text", "timestamp", "project_path"]
    first = F.min_by(F.struct(*cols), F.struct("line_no", "file_path")).alias("p")
    return rows.groupBy("root", "uuid").agg(first).select("root", "uuid", "p.*")


def build_prompts(history_lines: DataFrame) -> DataFrame:
    """One row per ``(root, uuid)`` of the prompt histories (see :func:`typed_prompts`).

    Word count and label use the full text; the stored text is cut to 2000.
    """
    return typed_prompts(history_lines).select(
        "root", "uuid",
        F.lit(None).cast("string").alias("session_id"),
        F.substring("full_text", 1, 2000).alias("text"),
        word_count(F.col("full_text")).alias("word_count"),
        "timestamp", "project_path",
        F.lit(None).cast("long").alias("turns_to_complete"),
        F.lit(False).alias("clarification_needed"),
        F.lit(0).cast("long").alias("tool_calls_triggered"),
        prompt_pattern(F.col("full_text")).alias("pattern"),
    )


# --------------------------------------------------------------------------- daily stats

def build_daily_stats(stats_files: DataFrame) -> DataFrame:
    """One row per ``(root, date)`` of each statistics document's daily
    activity, with that day's tokens by model (last entry of a date wins).
    Invalid documents are skipped; token-only dates give no row."""
    docs = (stats_files
            .select(F.regexp_extract("file_path", r"^(.*)/stats-cache\.json$", 1).alias("root"),
                    parse_whole_json(F.col("doc")).alias("v"))
            .filter(F.col("v").isNotNull()))
    act = docs.select("root", F.posexplode(_S("v", "$.dailyActivity", "array<variant>")).alias("pos", "d"))
    act = act.select(
        "root", "pos",
        _S("d", "$.date", "string").try_cast("date").alias("date"),
        *[F.coalesce(_S("d", f"$.{k}", "bigint"), F.lit(0)).cast("long").alias(c) for k, c in [
            ("messageCount", "message_count"), ("sessionCount", "session_count"),
            ("toolCallCount", "tool_call_count")]],
    )
    act = (act.groupBy("root", "date")
           .agg(F.max_by(F.struct("message_count", "session_count", "tool_call_count"), "pos").alias("a"))
           .select("root", "date", "a.*"))
    tok = docs.select("root", F.posexplode(_S("v", "$.dailyModelTokens", "array<variant>")).alias("pos", "d"))
    tok = tok.select("root", "pos", _S("d", "$.date", "string").try_cast("date").alias("date"),
                     _S("d", "$.tokensByModel", "map<string,bigint>").alias("m"))
    tok = tok.groupBy("root", "date").agg(F.max_by("m", "pos").alias("tokens_by_model"))
    j = act.join(tok, ["root", "date"], "left")
    m = F.coalesce(F.col("tokens_by_model"), F.create_map().cast("map<string,bigint>"))
    return j.select(
        "root",
        "date",
        "message_count", "session_count", "tool_call_count",
        m.alias("tokens_by_model"),
        F.aggregate(F.map_values(m), F.lit(0).cast("long"),
                    lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("long")).alias("total_tokens"),
        F.lit(None).cast("double").alias("cache_efficiency"),
        F.lit(None).cast("double").alias("avg_turns_per_session"),
        F.lit(None).cast("double").alias("avg_tokens_per_turn"),
    )


# --------------------------------------------------------------------------- bad lines

def quarantine(session_lines: DataFrame, subagent_lines: DataFrame, history_lines: DataFrame,
               max_chars: int = MAX_LINE_CHARS) -> DataFrame:
    """Lines that ingest skips, once per ``(file_path, line_no)``, with the
    reason and the original text, for a side table.

    Reasons, first match wins: ``blank``, ``oversized`` (transcripts only),
    ``malformed`` (not JSON, or an object with a repeated key) and
    ``not_object``. ``length`` is the character length of the line as shipped.
    """
    def one(lines: DataFrame, source: str, limit: int | None) -> DataFrame:
        st = stage_lines(lines.select("file_path", "line_no", "shipped_at", "line",
                                      F.col("line").alias("_orig")), limit)
        return st.filter(F.col("_reason").isNotNull()).select(
            F.lit(source).alias("source"), "file_path", "line_no", F.col("_reason").alias("reason"),
            F.length("_orig").cast("long").alias("length"), F.col("_orig").alias("line"))

    skipped = (one(session_lines, "session", max_chars)
               .unionByName(one(subagent_lines, "subagent", max_chars))
               .unionByName(one(history_lines, "history", None)))
    first = F.min_by(F.struct("source", "reason", "length", "line"), F.col("source")).alias("q")
    return (skipped.groupBy("file_path", "line_no").agg(first)
            .select("q.source", "file_path", "line_no", "q.reason", "q.length", "q.line"))


def bad_line_report(session_lines: DataFrame, subagent_lines: DataFrame, history_lines: DataFrame,
                    max_chars: int = MAX_LINE_CHARS) -> DataFrame:
    """One row per distinct skipped line: source, location, reason and the
    character length of the line as shipped."""
    return quarantine(session_lines, subagent_lines, history_lines, max_chars).drop("line")


__all__ = [
    "build_messages", "build_tool_calls", "build_sessions", "build_sessions_lite", "build_subagents",
    "build_file_access", "build_prompts", "build_daily_stats", "bad_line_report", "quarantine",
    "match_subagent_types", "tool_uses", "last_results", "session_models", "parse_transcript_lines",
    "typed_prompts",
]
