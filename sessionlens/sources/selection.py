"""Choose which session transcripts an ingest run reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import ntz

_TRANSCRIPT = r"^(.*)/projects/([^/]*)/([^/]*)\.jsonl$"


def transcript_files(listing: DataFrame) -> DataFrame:
    """Session transcripts of a file listing: ``<root>/projects/<dir>/<stem>.jsonl``
    (subagent transcripts, histories and statistics excluded)."""
    p = F.col("file_path")
    return listing.filter(p.rlike(_TRANSCRIPT)).select(
        "file_path",
        F.regexp_extract(p, _TRANSCRIPT, 1).alias("root"),
        F.regexp_extract(p, _TRANSCRIPT, 2).alias("project_path"),
        F.regexp_extract(p, _TRANSCRIPT, 3).alias("session_id"),
        "size_bytes", "modified_at",
    )


def _age_ok(since_days: float | None, now: dt.datetime | None):
    if not since_days:
        return None
    if now is None:
        raise ValueError("now is required when since_days is set")
    cutoff = now - dt.timedelta(days=since_days)
    return F.col("modified_at") >= ntz(cutoff)


def select_log_files(listing: DataFrame, since_days: float | None = None, project: str | None = None,
                     now: dt.datetime | None = None) -> DataFrame:
    """Transcripts modified at or after ``now - since_days`` (exact time; 0 or
    None disables the age test) whose project folder contains ``project``
    (case-sensitive; None disables it). Empty files are kept."""
    files = transcript_files(listing)
    if project is not None:
        files = files.filter(F.col("project_path").contains(project))
    age = _age_ok(since_days, now)
    if age is not None:
        files = files.filter(age)
    return files


def count_skipped_by_age(listing: DataFrame, since_days: float | None = None, project: str | None = None,
                         now: dt.datetime | None = None) -> DataFrame:
    """One row, ``skipped``: transcripts passing the project test that the age
    test excludes."""
    files = transcript_files(listing)
    if project is not None:
        files = files.filter(F.col("project_path").contains(project))
    age = _age_ok(since_days, now)
    cond = ~age if age is not None else F.lit(False)
    return files.agg(F.count_if(cond).cast("long").alias("skipped"))
