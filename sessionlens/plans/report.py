"""The periodic report: every analysis on one window, written per section.

Sections share the warehouse tables of one bundle; each section is its own
small Spark job and is written as JSON lines, so nothing passes through the
driver except the section names and row counts that are returned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import findings, health, recommend, scores, usage


def sections(tables, as_of, days: int = 7) -> dict[str, DataFrame]:
    """The report's sections, all on the window ``(as_of, days)`` (health
    uses the report's ``days`` too)."""
    t = tables
    return {
        "overview": usage.overview(t.sessions, as_of, days),
        "top_projects": usage.top_projects(t.sessions, as_of, days),
        "subagent_model_usage": usage.subagent_model_usage(t.subagents, t.sessions, as_of, days),
        "model_usage": usage.model_usage(t.messages, as_of, days),
        "repeat_reads": usage.repeat_reads(t.file_access, as_of, days),
        "heavy_sessions": usage.heavy_sessions(t.sessions, as_of, days),
        "cache_efficiency": usage.cache_efficiency(t.messages, as_of, days),
        "hotspot_files": usage.hotspot_files(t.file_access, as_of, days),
        "tool_frequency": usage.tool_frequency(t.tool_calls, as_of, days),
        "recent_failures": usage.recent_failures(t.tool_calls, as_of, days),
        "subagent_stats": usage.subagent_stats(t.subagents, as_of, days),
        "prompt_patterns": usage.prompt_patterns(t.prompts, as_of, days),
        "verbose_prompts": usage.verbose_prompts(t.prompts, as_of, days),
        "prompts_by_project": usage.prompts_by_project(t.prompts, as_of, days),
        "findings": findings.findings(t, as_of, days),
        "scores": scores.scores(t, as_of, days),
        "high_access_projects": health.high_access_projects(t.file_access, t.sessions, as_of, days),
        "memory_file_candidates": health.memory_file_candidates(t.file_access, as_of, days),
        "context_fragmenters": health.context_fragmenters(t.file_access, as_of, days),
        "error_prone_projects": health.error_prone_projects(t.sessions, as_of, days),
        "recommendations": recommend.recommendations(t, as_of, days),
    }


def write_report(tables, as_of, days: int, path: str) -> DataFrame:
    """Write each section to ``path/<section>`` as JSON lines; returns one
    row per section with its row count, read back from the written files."""
    spark = tables.sessions.sparkSession
    rows = []
    for name, df in sections(tables, as_of, days).items():
        target = os.path.join(path, name)
        df.write.mode("errorifexists").json(target)
        rows.append(spark.read.schema(df.schema).json(target)
                    .agg(F.lit(name).alias("section"), F.lit(target).alias("path"),
                         F.count("*").cast("long").alias("rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
