"""Project health: where context is spent re-reading files, and which
projects see the most tool errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import pct, round1
from ..functions.window import windowed
from .ranking import top, with_position
from .usage import reads_per_path, reads_per_session_path

# Paths that are already project memory (case-sensitive).
MEMORY_FILE_NAME = "CLAUDE.md"
MEMORY_DIR_PART = ".claude/"

# Hint for a memory-file entry, by file suffix.
HINTS = [((".tsx", ".ts", ".jsx", ".js"), "component API"), ((".py",), "module purpose"),
         ((".md",), "inline or link")]


def high_access_projects(file_access: DataFrame, sessions: DataFrame, as_of, days: int = 30,
                         k: int | None = 15, min_reads: int = 10) -> DataFrame:
    """Projects whose sessions read the most: sessions, reads and distinct
    files per project name. Reads are windowed on their own time and joined
    to their session; reads of unknown sessions drop out."""
    per_pair = reads_per_session_path(file_access, as_of, days)
    names = sessions.select("session_id", "project_name")
    j = per_pair.join(names, "session_id")
    per_file = j.groupBy("project_name", "file_path").agg(F.sum("reads").alias("reads"))
    per_session = j.groupBy("project_name", "session_id").agg(F.lit(1).alias("_one"))
    files = per_file.groupBy("project_name").agg(F.sum("reads").cast("long").alias("total_reads"),
                                                 F.count("*").cast("long").alias("unique_files"))
    sess = per_session.groupBy("project_name").agg(F.count("*").cast("long").alias("sessions"))
    g = files.join(sess, "project_name", "left").filter(F.col("total_reads") >= min_reads) \
        .select("project_name", "sessions", "total_reads", "unique_files")
    return top(g, [F.desc("total_reads"), F.asc_nulls_last("project_name")], k)


def _memory_candidates(file_access: DataFrame, as_of, days: int, min_ratio: float) -> DataFrame:
    fa = file_access.filter(~F.col("file_path").endswith(MEMORY_FILE_NAME)
                            & ~F.col("file_path").contains(MEMORY_DIR_PART))
    p = reads_per_path(fa, as_of, days).select(
        "file_path", "sessions", "total_reads",
        round1(F.col("total_reads") / F.col("sessions")).alias("reads_per_session"))
    return p.filter((F.col("sessions") >= 3) & (F.col("reads_per_session") > min_ratio))


def memory_file_candidates(file_access: DataFrame, as_of, days: int = 30, k: int | None = 15,
                           min_ratio: float = 3.0) -> DataFrame:
    """Files re-read across at least three sessions, more than ``min_ratio``
    times per session (compared after rounding to one decimal)."""
    c = _memory_candidates(file_access, as_of, days, min_ratio)
    return top(c, [F.desc("reads_per_session"), F.asc("file_path")], k)


def context_fragmenters(file_access: DataFrame, as_of, days: int = 30, k: int | None = 15,
                        min_repeats: int = 3) -> DataFrame:
    """Files that keep being re-read: total reads, repeat reads and sessions."""
    p = reads_per_path(file_access, as_of, days).filter(F.col("repeat_reads") >= min_repeats) \
        .select("file_path", "total_reads", "repeat_reads", "sessions")
    return top(p, [F.desc("repeat_reads"), F.asc("file_path")], k)


def error_prone_projects(sessions: DataFrame, as_of, days: int = 30, k: int | None = 10,
                         min_errors: int = 5) -> DataFrame:
    """Projects with many tool errors: sessions, calls, errors and error rate."""
    s = windowed(sessions.filter(F.col("tool_call_count") > 0), "first_message_at", as_of, days)
    g = s.groupBy("project_name").agg(F.count("*").cast("long").alias("sessions"),
                                      F.sum("tool_call_count").cast("long").alias("total_tools"),
                                      F.sum("tool_error_count").cast("long").alias("total_errors"))
    g = g.filter(F.col("total_errors") > min_errors) \
        .withColumn("error_rate", round1(pct(F.col("total_errors"), F.col("total_tools"))))
    return top(g, [F.desc("error_rate"), F.asc_nulls_last("project_name")], k)


def hint_for(path) -> F.Column:
    expr = F.lit(None).cast("string")
    for suffixes, hint in reversed(HINTS):
        cond = None
        for s in suffixes:
            c = path.endswith(s)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(hint)).otherwise(expr)
    return expr


def memory_file_suggestions(file_access: DataFrame, as_of, days: int = 30, n: int = 10) -> DataFrame:
    """The first ``n`` memory-file candidates with a hint by file type, then
    the first ``n`` context fragmenters; ``position`` numbers them all."""
    cand = memory_file_candidates(file_access, as_of, days, k=n).select(
        F.lit("candidate").alias("kind"), F.lit(0).alias("_part"), "file_path",
        hint_for(F.col("file_path")).alias("hint"), "sessions", "total_reads", "reads_per_session",
        F.lit(None).cast("long").alias("repeat_reads"),
        (-F.col("reads_per_session")).alias("_key"))
    frag = context_fragmenters(file_access, as_of, days, k=n).select(
        F.lit("fragmenter").alias("kind"), F.lit(1).alias("_part"), "file_path",
        F.lit(None).cast("string").alias("hint"), "sessions", "total_reads",
        F.lit(None).cast("double").alias("reads_per_session"), "repeat_reads",
        (-F.col("repeat_reads").cast("double")).alias("_key"))
    u = cand.unionByName(frag)
    ranked = with_position(u, [F.asc("_part"), F.asc("_key"), F.asc("file_path")], partitions=1)
    return ranked.select("position", "kind", "file_path", "hint", "sessions", "total_reads",
                         "reads_per_session", "repeat_reads").orderBy("position")


__all__ = ["high_access_projects", "memory_file_candidates", "context_fragmenters", "error_prone_projects",
           "memory_file_suggestions"]


def documentation_gaps(file_access: DataFrame, as_of, days: int = 30, min_reads: int = 10) -> DataFrame:
    """Folders whose own files were read at least ``min_reads`` times although
    no project memory file of that very folder was ever touched."""
    def directory():
        return F.regexp_replace("file_path", "/[^/]*$", "").alias("directory")

    read = reads_per_session_path(file_access, as_of, days).filter(F.col("file_path").contains("/"))
    folders = read.select("*", directory()).groupBy("directory").agg(
        F.sum("reads").alias("total_reads"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("file_path").alias("unique_files")).filter(F.col("total_reads") >= min_reads)
    documented = file_access.filter(F.col("file_path").endswith("/CLAUDE.md")).select(directory()).distinct()
    return folders.join(documented, "directory", "left_anti")
