"""Session lookup and search on small hand-made tables (made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from sessionlens.operators.browse import search_sessions, session_detail, session_projects


def sessions_df(spark):
    rows = [("a_1", "Alpha", "Fix Parser", dt.datetime(2026, 11, 1), 10, 2, 60.0, 100, 10, 5),
            ("a%2", "alpha", "docs", dt.datetime(2026, 11, 2), 4, 0, 30.0, 50, 5, 0),
            ("ab3", None, None, None, 1, 0, 0.0, 0, 0, 0),
            ("b4", "beta", "parser again", dt.datetime(2026, 11, 3), 7, 1, 120.0, 70, 7, 1)]
    return spark.createDataFrame(rows, "session_id string, project_name string, summary string, "
                                 "first_message_at timestamp_ntz, message_count bigint, tool_error_count bigint, "
                                 "duration_seconds double, total_input_tokens bigint, total_output_tokens bigint, "
                                 "total_cache_read bigint").withColumn("tool_call_count", F.lit(3).cast("long"))


def calls_df(spark):
    rows = [("t1", "a_1", "Read", False), ("t2", "a_1", "Read", True), ("t3", "a_1", "Bash", False)]
    return spark.createDataFrame(rows, "tool_use_id string, session_id string, tool_name string, result_error boolean")


def test_prefix_is_literal_and_smallest_id_wins(spark):
    s, c = sessions_df(spark), calls_df(spark)
    got = [(r["session_id"], r["tool_name"], r["calls"], r["errors"]) for r in session_detail(s, c, "a_").collect()]
    assert got == [("a_1", "Read", 2, 1), ("a_1", "Bash", 1, 0)]
    got = [(r["session_id"], r["tool_name"], r["calls"]) for r in session_detail(s, c, "a%").collect()]
    assert got == [("a%2", None, 0)]          # '%' is not a wildcard; no calls gives one row
    assert session_detail(s, c, "zz").count() == 0


def test_search_filters_sorts_and_pages(spark):
    s = sessions_df(spark)
    hits = [(r["position"], r["session_id"]) for r in search_sessions(s, text="PARSER").collect()]
    assert hits == [(1, "b4"), (2, "a_1")]
    page2 = [(r["position"], r["session_id"]) for r in search_sessions(s, page=2, page_size=2).collect()]
    assert page2 == [(3, "a_1"), (4, "ab3")]    # nulls sort last in either direction
    up = [r["session_id"] for r in search_sessions(s, sort="message_count", descending=False).collect()]
    assert up == ["ab3", "a%2", "b4", "a_1"]
    assert [r["session_id"] for r in search_sessions(s, project="alpha").collect()] == ["a%2"]
    assert [r[0] for r in session_projects(s).collect()] == ["Alpha", "alpha", "beta", "unknown"]
