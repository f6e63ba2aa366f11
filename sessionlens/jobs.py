"""Runnable jobs over a captured-log folder.

Each job takes a ``SparkSession`` and the folder holding the captured tables
(``session_lines``, ``subagent_lines``, ``history_lines``, ``stats_files`` and
``log_files`` as Parquet) and returns the report as a DataFrame. The warehouse
tables a report needs are built once and stored; later reports read them. Nothing is collected to the driver except where a
job writes files and reports what it wrote.

The reporting date is ``as_of``: taken from the session setting
``sessionlens.as_of`` (an ISO date) when present, else :data:`DEFAULT_AS_OF`.
Windowed jobs use the analysis defaults for ``days`` and ``k``.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.expressions import root_of
from .operators import (accounts, approx, browse, causes, findings, health, outcomes, pace, recommend, scores, sequences, templates,
                        threads, trends, usage)
from .operators import tables as build
from .plans import report as report_plan
from .plans.anonymize import export_anonymized
from .plans.checkpoints import checkpoint_dir, cut_lineage
from .plans.stored import StoredTables
from .plans.tables import LineInputs
from .plans.warehouse import Warehouse, export_frame, read_only_sql
from .sources.completeness import collection_gaps as _gaps
from .sources.selection import count_skipped_by_age
from .sources.selection import select_log_files as _select

logger = logging.getLogger(__name__)

AS_OF_SETTING = "sessionlens.as_of"
# The first midnight after the collection period the bundled runs report on.
DEFAULT_AS_OF = dt.date(2026, 12, 1)


def as_of(spark: SparkSession) -> dt.date:
    value = spark.conf.get(AS_OF_SETTING, None)
    return dt.date.fromisoformat(value) if value else DEFAULT_AS_OF


def _tables(spark: SparkSession, folder: str, *together: str) -> StoredTables:
    """Stored tables of the folder, shared by all reports of a session. Tables made
    from transcripts that a report needs ``together`` are built from one parse."""
    return StoredTables.from_captured(spark, folder).build(*together)


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run's written tables, under the shared
    checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "sessionlens", f"{name}-{uuid.uuid4().hex}")


def _new_tables(spark: SparkSession, folder: str) -> StoredTables:
    """Tables in a new warehouse, built and written when used."""
    return StoredTables(LineInputs.captured(spark, folder), Warehouse(spark, scratch(spark, "warehouse")))


# ----------------------------------------------------------------------------- ingest

def ingest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the sessions table."""
    return _new_tables(spark, folder).sessions


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the messages table."""
    return _new_tables(spark, folder).messages


def ingest_tool_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the tool_calls table."""
    return _new_tables(spark, folder).tool_calls


def ingest_subagents(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the subagents table (types from the nearest Task call)."""
    return _new_tables(spark, folder).subagents


def ingest_file_access(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the file_access table."""
    return _new_tables(spark, folder).file_access


def ingest_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the prompts table."""
    return _new_tables(spark, folder).prompts


def ingest_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the daily_stats table."""
    return _new_tables(spark, folder).daily_stats


def ingest_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Full ingest of every root into a new warehouse; returns run counts."""
    wh = Warehouse(spark, scratch(spark, "warehouse"))
    return wh.ingest(LineInputs.captured(spark, folder), reset=True)


def erase_developer(spark: SparkSession, folder: str, roots: list[str] | None = None) -> DataFrame:
    """Ingest every root into a new warehouse and erase ``roots`` from it, by default
    the first root with a session transcript; counts what went from each table."""
    inputs = LineInputs.captured(spark, folder)
    wh = Warehouse(spark, scratch(spark, "warehouse"))
    wh.ingest(inputs, reset=True)
    if roots is None:
        first = inputs.session_lines.agg(F.min(root_of(F.col("file_path")))).first()[0]
        roots = [] if first is None else [first]
    return wh.erase(inputs, roots)


def ingest_large_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Totals-only session rows for transcripts over 20,000,000 bytes."""
    inputs = LineInputs.captured(spark, folder)
    return build.build_sessions_lite(inputs.session_lines, inputs.log_files)


def select_log_files(spark: SparkSession, folder: str, since_days: float | None = None, project: str | None = None,
                     now: dt.datetime | None = None) -> DataFrame:
    """Session transcripts of the listing, by default all; logs how many were
    skipped by age."""
    listing = LineInputs.captured(spark, folder).log_files
    skipped = count_skipped_by_age(listing, since_days, project, now).first()["skipped"]
    logger.info("%d transcripts skipped by age", skipped)
    return _select(listing, since_days, project, now)


def prompt_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The session of each typed prompt and the work it set off."""
    inputs = LineInputs.captured(spark, folder)
    return outcomes.prompt_outcomes(inputs.history_lines, inputs.session_lines)


def prompt_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Structures of prompts in use more than once, with the work they set off."""
    return templates.prompt_templates(LineInputs.captured(spark, folder).history_lines, prompt_outcomes(spark, folder))


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Log files that arrived incomplete or not at all, and those that did."""
    i = LineInputs.captured(spark, folder)
    return _gaps(i.log_files, i.session_lines, i.subagent_lines, i.history_lines)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The skipped lines with their reason and text, stored as a side table."""
    i = LineInputs.captured(spark, folder)
    q = build.quarantine(i.session_lines, i.subagent_lines, i.history_lines)
    target = scratch(spark, "quarantine")
    q.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def bad_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that ingest skips, with the reason; the quarantine with the
    lines' text is stored as a side table."""
    return quarantine(spark, folder).drop("line")


# ----------------------------------------------------------------------------- context, tools, prompts

def repeat_reads(spark, folder):
    return usage.repeat_reads(_tables(spark, folder).file_access, as_of(spark))


def heavy_sessions(spark, folder):
    return usage.heavy_sessions(_tables(spark, folder).sessions, as_of(spark))


def cache_efficiency(spark, folder):
    return usage.cache_efficiency(_tables(spark, folder).messages, as_of(spark))


def hotspot_files(spark, folder):
    return usage.hotspot_files(_tables(spark, folder).file_access, as_of(spark))


def tool_frequency(spark, folder):
    return usage.tool_frequency(_tables(spark, folder).tool_calls, as_of(spark))


def recent_failures(spark, folder):
    return usage.recent_failures(_tables(spark, folder).tool_calls, as_of(spark))


def tool_chains(spark, folder):
    return sequences.tool_chains(_tables(spark, folder).tool_calls, as_of(spark))


def tool_error_streaks(spark, folder):
    return sequences.tool_error_streaks(_tables(spark, folder).tool_calls)


def _parsed(spark, folder):
    """Parsed records of session and of subagent transcripts, for reports that need the transcript of a message."""
    inputs = LineInputs.captured(spark, folder)
    return tuple(build.parse_transcript_lines(lines) for lines in (inputs.session_lines, inputs.subagent_lines))


def _detailed(spark, folder):
    """Records of session transcripts with details of calls that the stored tables leave out.

    They are used several times, so lines are parsed once and the records stored without their text."""
    return cut_lineage(build.parse_transcript_lines(LineInputs.captured(spark, folder).session_lines, detail=True)
                       .drop("text", "summary", "big_summary", "cwd"))


def failure_kinds(spark, folder):
    return causes.failure_kinds(_detailed(spark, folder))


def reread_causes(spark, folder):
    return causes.reread_causes(_detailed(spark, folder))


def memory_file_drift(spark, folder):
    return causes.memory_file_drift(_detailed(spark, folder), _tables(spark, folder).file_access)


def time_breakdown(spark, folder):
    t = _tables(spark, folder)
    return pace.time_breakdown(t.records(pace.RECORD_FIELDS, "tool_calls"), t.tool_calls)


def token_ledger(spark, folder):
    return accounts.token_ledger(*_parsed(spark, folder), as_of(spark))


def resumed_conversations(spark, folder):
    t = _tables(spark, folder)
    return accounts.resumed_conversations(t.records(accounts.RESUMED_FIELDS, "messages"), t.messages)


def daily_stats_reconciliation(spark, folder):
    return accounts.daily_stats_reconciliation(LineInputs.captured(spark, folder).stats_files, _parsed(spark, folder)[0])


def subagent_stats(spark, folder):
    return usage.subagent_stats(_tables(spark, folder).subagents, as_of(spark))


def prompt_patterns(spark, folder):
    return usage.prompt_patterns(_tables(spark, folder).prompts, as_of(spark))


def verbose_prompts(spark, folder):
    return usage.verbose_prompts(_tables(spark, folder).prompts, as_of(spark))


def prompts_by_project(spark, folder):
    return usage.prompts_by_project(_tables(spark, folder).prompts, as_of(spark))


def overview(spark, folder):
    return usage.overview(_tables(spark, folder).sessions, as_of(spark))


def overview_by_user(spark, folder):
    return usage.overview_by_user(_tables(spark, folder).sessions, as_of(spark))


def top_projects(spark, folder):
    return usage.top_projects(_tables(spark, folder).sessions, as_of(spark))


def subagent_model_usage(spark, folder):
    t = _tables(spark, folder, "sessions", "tool_calls")
    return usage.subagent_model_usage(t.subagents, t.sessions, as_of(spark))


def model_usage(spark, folder):
    return usage.model_usage(_tables(spark, folder).messages, as_of(spark))


# ----------------------------------------------------------------------------- findings

def ap_repeat_read(spark, folder):
    return findings.ap_repeat_read(_tables(spark, folder).file_access, as_of(spark))


def ap_long_session(spark, folder):
    return findings.ap_long_session(_tables(spark, folder).sessions, as_of(spark))


def ap_sensitive_access(spark, folder):
    return findings.ap_sensitive_access(_tables(spark, folder).file_access, as_of(spark))


def ap_tool_failure_rate(spark, folder):
    return findings.ap_tool_failure_rate(_tables(spark, folder).tool_calls, as_of(spark))


def ap_edit_retry_cycle(spark, folder):
    return findings.ap_edit_retry_cycle(_tables(spark, folder).tool_calls, as_of(spark))


def ap_stale_session(spark, folder):
    return findings.ap_stale_session(_tables(spark, folder).sessions, as_of(spark))


def ap_tool_retry_no_change(spark, folder):
    return findings.ap_tool_retry_no_change(_tables(spark, folder).tool_calls, as_of(spark))


def ap_model_waste(spark, folder):
    return findings.ap_model_waste(_tables(spark, folder).subagents, as_of(spark))


def all_findings(spark, folder):
    return findings.findings(_tables(spark, folder, "sessions", "tool_calls"), as_of(spark))


def findings_summary(spark, folder):
    return findings.findings_summary(findings.findings(_tables(spark, folder, "sessions", "tool_calls"), as_of(spark)))


def findings_by_project(spark, folder):
    return findings.findings_by_project(_tables(spark, folder, "sessions", "tool_calls"), as_of(spark))


# ----------------------------------------------------------------------------- health

def high_access_projects(spark, folder):
    t = _tables(spark, folder, "sessions", "tool_calls")
    return health.high_access_projects(t.file_access, t.sessions, as_of(spark))


def memory_file_candidates(spark, folder):
    return health.memory_file_candidates(_tables(spark, folder).file_access, as_of(spark))


def context_fragmenters(spark, folder):
    return health.context_fragmenters(_tables(spark, folder).file_access, as_of(spark))


def error_prone_projects(spark, folder):
    return health.error_prone_projects(_tables(spark, folder).sessions, as_of(spark))


def memory_file_suggestions(spark, folder):
    return health.memory_file_suggestions(_tables(spark, folder).file_access, as_of(spark))


def documentation_gaps(spark, folder):
    return health.documentation_gaps(_tables(spark, folder).file_access, as_of(spark))


# ----------------------------------------------------------------------------- scores

def context_score(spark, folder):
    t = _tables(spark, folder, "messages", "tool_calls")
    return scores.context_score(t.messages, t.file_access, as_of(spark))


def tool_score(spark, folder):
    return scores.tool_score(_tables(spark, folder).tool_calls, as_of(spark))


def prompt_score(spark, folder):
    return scores.prompt_score(_tables(spark, folder).prompts, as_of(spark))


def health_score(spark, folder):
    return scores.health_score(_tables(spark, folder).file_access, as_of(spark))


def all_scores(spark, folder):
    return scores.scores(_tables(spark, folder, "messages", "tool_calls"), as_of(spark))


def scores_by_user(spark, folder):
    return scores.scores_by_user(_tables(spark, folder, "sessions", "messages", "tool_calls"), as_of(spark))


# ----------------------------------------------------------------------------- recommendations

def rec_memory_file(spark, folder):
    return recommend.rec_memory_file(_tables(spark, folder).file_access, as_of(spark))


def rec_reduce_rereads(spark, folder):
    return recommend.rec_reduce_rereads(_tables(spark, folder).file_access, as_of(spark))


def rec_session_hygiene(spark, folder):
    return recommend.rec_session_hygiene(_tables(spark, folder).sessions, as_of(spark))


def rec_edit_retry(spark, folder):
    return recommend.rec_edit_retry(_tables(spark, folder).tool_calls, as_of(spark))


def rec_model_downgrade(spark, folder):
    return recommend.rec_model_downgrade(_tables(spark, folder).subagents, as_of(spark))


def rec_model_upgrade(spark, folder):
    return recommend.rec_model_upgrade(_tables(spark, folder).subagents, as_of(spark))


def rec_action_verbs(spark, folder):
    return recommend.rec_action_verbs(_tables(spark, folder).prompts, as_of(spark))


def rec_short_prompts(spark, folder):
    return recommend.rec_short_prompts(_tables(spark, folder).prompts, as_of(spark))


def rec_tool_errors(spark, folder):
    return recommend.rec_tool_errors(_tables(spark, folder).tool_calls, as_of(spark))


def all_recommendations(spark, folder):
    return recommend.recommendations(_tables(spark, folder, "sessions", "tool_calls"), as_of(spark))


def recommendation_counts(spark, folder):
    return recommend.recommendation_counts(recommend.recommendations(_tables(spark, folder, "sessions", "tool_calls"), as_of(spark)))


# ----------------------------------------------------------------------------- trends

def period_stats(spark, folder):
    return trends.period_stats(_tables(spark, folder).sessions, as_of(spark))


def period_deltas(spark, folder):
    return trends.period_deltas(_tables(spark, folder).sessions, as_of(spark))


def daily_activity(spark, folder):
    return trends.daily_activity(_tables(spark, folder).sessions, as_of(spark))


def model_shift(spark, folder):
    return trends.model_shift(_tables(spark, folder).messages, as_of(spark))


def daily_series_profile(spark, folder):
    return trends.daily_series_profile(trends.daily_activity(_tables(spark, folder).sessions, as_of(spark)))


# ----------------------------------------------------------------------------- browsing

def recent_sessions(spark, folder):
    return browse.recent_sessions(_tables(spark, folder).sessions)


def session_detail(spark, folder, id_prefix: str = "a"):
    """Detail of the first session whose id starts with ``id_prefix``."""
    t = _tables(spark, folder, "sessions", "tool_calls")
    return browse.session_detail(t.sessions, t.tool_calls, id_prefix)


def search_sessions(spark, folder):
    return browse.search_sessions(_tables(spark, folder).sessions)


def session_projects(spark, folder):
    """Project names for the session browser's filter list."""
    return browse.session_projects(_tables(spark, folder).sessions)


def session_efficiency(spark, folder):
    t = _tables(spark, folder, "sessions", "messages", "tool_calls")
    return browse.session_efficiency(t.sessions, t.messages, t.tool_calls, t.file_access)


def file_hotspots(spark, folder):
    return browse.file_hotspots(_tables(spark, folder).file_access)


def message_threads(spark, folder):
    return threads.message_threads(_tables(spark, folder).messages)


def approx_hotspot_files(spark, folder):
    return approx.approx_hotspot_files(_tables(spark, folder).daily_reads, as_of(spark))


def tool_result_size_quantiles(spark, folder):
    return approx.tool_result_size_quantiles(_tables(spark, folder).tool_calls, as_of(spark))


# ----------------------------------------------------------------------------- warehouse access

def table_status(spark, folder):
    """Ingest into a new warehouse, then report its tables."""
    wh = Warehouse(spark, scratch(spark, "warehouse"))
    wh.ingest(LineInputs.captured(spark, folder), reset=True)
    return wh.table_status()


def export_table(spark, folder, table: str = "sessions", fmt: str = "csv", days: int | None = None):
    """Export a warehouse table in ``fmt``, whole or of the last ``days``, and
    report the rows read back from the written files."""
    t = _tables(spark, folder)
    out = scratch(spark, "export")
    target = export_frame(getattr(t, table), table, fmt, out, as_of(spark), days)
    reader = spark.read.options(header="true", escape='"', multiLine="true").csv if fmt == "csv" else (
        spark.read.json if fmt == "json" else spark.read.parquet)
    back = reader(target)
    return back.agg(F.lit(table).alias("table_name"), F.lit(fmt).alias("format"),
                    F.lit(target).alias("path"), F.count("*").cast("long").alias("rows"))


def anonymized_export(spark, folder, secret: bytes | None = None):
    """Write a shareable copy of all tables and profile its text columns. Without
    a ``secret`` a new one is drawn, so that nobody can compute the pseudonyms again."""
    return export_anonymized(_tables(spark, folder, "sessions", "messages", "tool_calls"), scratch(spark, "anonymized"), secret or secrets.token_bytes(32))


# An example of the ad-hoc questions users ask: sessions and errors per project.
EXAMPLE_SQL = """
SELECT project_name, count(*) AS sessions, sum(tool_error_count) AS tool_errors
FROM sessions
GROUP BY project_name
ORDER BY sessions DESC, project_name
"""


def sql_query(spark, folder, text: str = EXAMPLE_SQL):
    """Run a read-only SQL query over the tables registered as views."""
    t = _tables(spark, folder, "sessions", "messages", "tool_calls")
    for name in ("sessions", "messages", "tool_calls", "subagents", "file_access", "prompts", "daily_stats"):
        t.table(name).createOrReplaceTempView(name)
    return read_only_sql(spark, text)


def report(spark, folder, days: int = 7):
    """Write every report section as JSON lines and list the sections."""
    out = scratch(spark, "report")
    return report_plan.write_report(_tables(spark, folder, "sessions", "messages", "tool_calls"), as_of(spark), days, out)
