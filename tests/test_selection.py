"""Choosing the transcripts an ingest run reads (file listing made up for the test)."""

import datetime as dt

from sessionlens.sources.selection import count_skipped_by_age, select_log_files

NOW = dt.datetime(2026, 12, 1, 12, 0, 0)


def listing(spark):
    rows = [("r1/projects/-home-dev-api/a.jsonl", 10, dt.datetime(2026, 11, 30, 12, 0, 0)),
            ("r1/projects/-home-dev-api/b.jsonl", 0, dt.datetime(2026, 11, 29, 11, 59, 59)),
            ("r1/projects/-home-dev-API/c.jsonl", 5, dt.datetime(2026, 12, 1, 0, 0, 0)),
            ("r1/projects/-home-dev-api/a/subagents/agent-x.jsonl", 5, dt.datetime(2026, 12, 1)),
            ("r1/history.jsonl", 5, dt.datetime(2026, 12, 1)),
            ("r1/stats-cache.json", 5, dt.datetime(2026, 12, 1))]
    return spark.createDataFrame(rows, "file_path string, size_bytes bigint, modified_at timestamp_ntz")


def test_age_and_project_filters(spark):
    files = listing(spark)
    every = [r["session_id"] for r in select_log_files(files).orderBy("session_id").collect()]
    assert every == ["a", "b", "c"]           # only session transcripts; empty files kept
    recent = [r["session_id"] for r in select_log_files(files, since_days=2, now=NOW).orderBy("session_id").collect()]
    assert recent == ["a", "c"]               # exactly 2 days back is kept; a second earlier is not
    assert count_skipped_by_age(files, since_days=2, now=NOW).collect()[0]["skipped"] == 1
    api = [r["session_id"] for r in select_log_files(files, project="api").orderBy("session_id").collect()]
    assert api == ["a", "b"]                  # case-sensitive
    assert [r["project_path"] for r in select_log_files(files, since_days=0, now=NOW).collect()].count(
        "-home-dev-api") == 2                 # 0 disables the age test
