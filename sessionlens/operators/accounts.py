"""Reports that need to know which transcript a message came from.

The messages table keeps one copy of each message and no file name. These
reports go back to the parsed records: to charge tokens to developers, to join
sessions that resume one another, and to compare each developer's statistics
document with the transcripts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import parse_whole_json, root_of, strip_ws
from ..functions.window import windowed
from ..plans.checkpoints import cut_lineage
from .components import connected_components
from .records import message_rows
from .tables import build_daily_stats, tool_uses

TOKENS = ["input_tokens", "output_tokens", "cache_read_tokens", "cache_create_tokens"]


def _sum(value: str | Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def _first_copies(records: DataFrame, own_id: Column, *columns: str) -> DataFrame:
    """``columns`` of each message once, from the copy shipped first; messages of sessions go before those of subagents."""
    order = F.struct("of_subagent", "shipped_at", "file_path", "line_no")
    return (records.where(message_rows(records)).groupBy(F.coalesce("uuid", own_id).alias("id"))
            .agg(F.min_by(F.struct("file_path", "of_subagent", *columns), order).alias("m")).select("m.*"))


def _built_id() -> Column:
    return F.concat_ws("-", "session_id", F.col("line_no").cast("string"))


def token_ledger(session_records: DataFrame, subagent_records: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Tokens per project, developer root and model, with subtotals per project
    and root, per project, and over all.

    A null in these columns means all. ``subagent_tokens`` is the part of input
    and output that subagents used. A message found in several transcripts
    counts once, for a session rather than a subagent.
    """
    records = (session_records.withColumn("of_subagent", F.lit(False))
               .unionByName(subagent_records.withColumn("of_subagent", F.lit(True))))
    # Subagents of different sessions can share a name, so their records without an id go by their whole path.
    own_id = F.when(F.col("of_subagent"), F.concat_ws(":", "file_path", F.col("line_no").cast("string"))).otherwise(_built_id())
    used = windowed(_first_copies(records, own_id, "ts", "model", *TOKENS), "ts", as_of, days).select(
        F.split_part("file_path", F.lit("/"), F.lit(3)).alias("project_path"), root_of(F.col("file_path")).alias("root"),
        "model", "of_subagent", *TOKENS)
    # A row without tokens makes the grand total appear when there are no messages.
    nothing = used.sparkSession.range(1).select(F.lit(None).cast("boolean").alias("of_subagent"))
    return (used.unionByName(nothing, allowMissingColumns=True)
            .rollup("project_path", "root", "model")
            .agg(*[_sum(c).alias(c) for c in TOKENS],
                 _sum(F.when(F.col("of_subagent"), F.col("input_tokens") + F.col("output_tokens"))).alias("subagent_tokens"),
                 F.count("of_subagent").alias("_messages"), F.grouping_id().alias("_level"))
            .where("_messages > 0 or _level = 7").drop("_messages", "_level"))


# The fields of parsed records that resumed sessions are found by.
RESUMED_FIELDS = ("session_id", "uuid", "status", "rec_type", "msg_kind")


def resumed_conversations(session_records: DataFrame, messages: DataFrame) -> DataFrame:
    """Sessions that resume one another, joined into conversations.

    A resumed session starts with copies of an earlier one's messages, so two
    sessions that hold the same message id belong together, at any distance.
    Totals come from ``messages``, which has every message once.
    """
    held = cut_lineage(session_records.where(message_rows(session_records)).select("session_id", F.nullif("uuid", F.lit("")).alias("uuid")))
    shared = (held.where("uuid is not null").groupBy("uuid")
              .agg(F.min("session_id").alias("first"), F.max("session_id").alias("last")).where("first < last"))
    links = held.join(shared, "uuid").select("session_id", "first").distinct()
    totals = messages.groupBy("session_id").agg(
        F.count_if(F.col("role").isin("user", "assistant")).alias("messages"), F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"), F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"))
    parts = connected_components(links).toDF("session_id", "component")
    return (held.select("session_id").distinct().join(parts, "session_id", "left").join(totals, "session_id", "left")
            .groupBy(F.coalesce("component", "session_id").alias("conversation_id"))
            .agg(F.sort_array(F.collect_set("session_id")).alias("session_ids"),
                 *[_sum(c).alias(c) for c in ("messages", "input_tokens", "output_tokens")],
                 F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")))


def daily_stats_reconciliation(stats_files: DataFrame, session_records: DataFrame) -> DataFrame:
    """Messages and tool calls per root and day, by the statistics document and by the transcripts.

    ``state`` says how far to trust the document: ``missing``, ``broken`` (not
    one JSON object), ``stale`` (ends before that day), ``differs`` or
    ``equal``. A document without any day to compare gives a row with a null day.
    """
    messages = _first_copies(session_records.withColumn("of_subagent", F.lit(False)), _built_id(), "ts", "role")
    calls = tool_uses(session_records).groupBy("tool_use_id").agg(
        F.min_by(F.struct("src_file", "timestamp"), F.struct("shipped_at", "src_file", "line_no", "pos")).alias("c"))

    def daily(rows: DataFrame, path: str, time: str, name: str) -> DataFrame:
        return rows.groupBy(root_of(F.col(path)).alias("root"), F.col(time).cast("date").alias("day")).agg(F.count("*").alias(name))

    by_document = build_daily_stats(stats_files).select("root", F.col("date").alias("day"), F.col("message_count").alias("stats_messages"),
                                                        F.col("tool_call_count").alias("stats_tool_calls"))
    counts = (by_document
              .unionByName(daily(messages.where(F.col("role").isin("user", "assistant")), "file_path", "ts", "transcript_messages"), True)
              .unionByName(daily(calls, "c.src_file", "c.timestamp", "transcript_tool_calls"), True)
              .where("day is not null").groupBy("root", "day")
              .agg(F.max("stats_messages").alias("stats_messages"), _sum("transcript_messages").alias("transcript_messages"),
                   F.max("stats_tool_calls").alias("stats_tool_calls"), _sum("transcript_tool_calls").alias("transcript_tool_calls")))
    ends = by_document.groupBy("root").agg(F.max("day").alias("last_day"))
    valid = parse_whole_json(F.col("doc")).isNotNull() & F.startswith(strip_ws(F.col("doc")), F.lit("{"))
    documents = (stats_files.groupBy(F.regexp_extract("file_path", r"^(.*)/stats-cache\.json$", 1).alias("root"))
                 .agg(F.max(valid).alias("valid")).join(ends, "root", "left"))
    same = (F.col("stats_messages").eqNullSafe(F.col("transcript_messages"))
            & F.col("stats_tool_calls").eqNullSafe(F.col("transcript_tool_calls")))
    state = (F.when(F.col("valid").isNull(), "missing").when(~F.col("valid"), "broken")
             .when(F.col("last_day").isNull() | (F.col("day") > F.col("last_day")), "stale")
             .when(~same, "differs").otherwise("equal"))
    return counts.join(documents, "root", "full").select(
        "root", "day", "stats_messages", F.coalesce("transcript_messages", F.lit(0)).alias("transcript_messages"),
        "stats_tool_calls", F.coalesce("transcript_tool_calls", F.lit(0)).alias("transcript_tool_calls"), state.alias("state"))
