"""Ingest, refresh, export and read-only SQL over a Parquet warehouse."""

import datetime as dt
import os

import pytest
from conftest import lines_df
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sessionlens.functions.expressions import root_of
from sessionlens.plans.tables import TABLE_NAMES, LineInputs, Tables
from sessionlens.plans.warehouse import Warehouse, export_frame, read_only_sql


def frozen(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def as_set(df):
    return set(tuple(frozen(x) for x in r) for r in df.collect())


def test_ingest_twice_changes_nothing(spark, odd, tmp_folder):
    inputs = LineInputs.captured(spark, odd)
    wh = Warehouse(spark, tmp_folder)
    first = wh.ingest(inputs, reset=True).collect()[0]
    before = {n: as_set(wh.table(n)) for n in TABLE_NAMES}
    second = wh.ingest(inputs).collect()[0]
    assert second["messages"] == 0 and second["tool_calls"] == 0
    assert second["sessions"] == first["sessions"]
    assert {n: as_set(wh.table(n)) for n in TABLE_NAMES} == before
    built = Tables.from_captured(spark, odd)
    assert before["sessions"] == as_set(built.sessions)
    assert first["files_processed"] == inputs.log_files.filter(
        F.col("file_path").rlike(r"/projects/[^/]*/[^/]*\.jsonl$")).count()
    assert wh.meta()["schema_version"] == "1" and "last_ingest" in wh.meta()


def test_refresh_equals_full_ingest(spark, odd, tmp_folder):
    inputs = LineInputs.captured(spark, odd)
    cut = dt.datetime(2026, 11, 1)
    bound = F.lit("2026-11-01 00:00:00").cast("timestamp_ntz")
    early = LineInputs(inputs.session_lines.filter(F.col("shipped_at") < bound),
                       inputs.subagent_lines.filter(F.col("shipped_at") < bound),
                       inputs.history_lines.filter(F.col("shipped_at") < bound),
                       inputs.stats_files.filter(F.col("modified_at") < bound),
                       inputs.log_files.filter(F.col("modified_at") < bound))
    wh = Warehouse(spark, os.path.join(tmp_folder, "inc"))
    wh.ingest(early, reset=True, now=cut)
    stored = {f for n in ("messages", "tool_calls") for f in wh.table(n).inputFiles()}
    now = dt.datetime(2027, 1, 1)
    wh.ingest(inputs, since_days=(now - cut).days + 1, now=now)
    # Only months in which transcripts were read again are rewritten.
    kept = stored & {f for n in ("messages", "tool_calls") for f in wh.table(n).inputFiles()}
    assert any("part=2026-09" in f for f in kept) and not any("part=2026-11" in f for f in kept)
    full = Warehouse(spark, os.path.join(tmp_folder, "full"))
    full.ingest(inputs, reset=True)
    for name in ("sessions", "tool_calls", "subagents", "daily_stats", "prompts"):
        assert as_set(wh.table(name)) == as_set(full.table(name)), name
    # messages: same keys; a uuid stored first by the earlier run keeps its first session
    assert as_set(wh.table("messages").select("uuid")) == as_set(full.table("messages").select("uuid"))


def same_tables(one, other):
    return [n for n in TABLE_NAMES if as_set(one.table(n)) != as_set(other.table(n))] == []


def test_erased_developers_leave_no_trace(spark, odd, tmp_folder):
    inputs = LineInputs.captured(spark, odd)
    wh, rest = (Warehouse(spark, os.path.join(tmp_folder, n)) for n in ("all", "rest"))
    wh.ingest(inputs, reset=True)
    roots = sorted(r[0] for r in inputs.session_lines.select(root_of(F.col("file_path"))).distinct().collect())[:2]
    rest.ingest(inputs.where(~root_of(F.col("file_path")).isin(roots)), reset=True)
    first = wh.erase(inputs, roots).collect()
    assert same_tables(wh, rest)
    assert {r["table_name"]: r["remaining"] for r in first} == {n: rest.table(n).count() for n in TABLE_NAMES}
    assert all(r["removed"] > 0 for r in first)
    assert all(len(os.listdir(os.path.join(tmp_folder, "all", n))) == 1 for n in TABLE_NAMES) and wh.to_delete() == []
    again = Warehouse(spark, wh.location).erase(inputs, roots + ["nobody"]).collect()
    assert [r["removed"] for r in again] == [0] * 7


def test_copies_in_other_transcripts_survive_an_erased_developer(spark, tmp_folder):
    call = {"type": "assistant", "uuid": "u", "timestamp": "2026-11-02T10:00:00Z", "message": {"role": "assistant", "content": [
        {"type": "tool_use", "id": "t", "name": "Task", "input": {"subagent_type": "tester", "description": "x"}}]}}
    own = {"type": "user", "uuid": "w", "timestamp": "2026-11-02T11:00:00Z", "message": {"role": "user", "content": "hi"}}
    agent = {"type": "user", "uuid": "x", "timestamp": "2026-11-02T10:00:01Z", "message": {"role": "user", "content": "test it"}}
    late = dt.datetime(2026, 11, 21)
    sessions = lines_df(spark, [("a/projects/p/one.jsonl", 0, call), ("b/projects/p/two.jsonl", 0, own, late),
                                ("b/projects/p/two.jsonl", 1, call, late), ("c/projects/p/three.jsonl", 0, own, dt.datetime(2026, 11, 22))])
    agents = lines_df(spark, [("b/projects/p/two/subagents/agent-z.jsonl", 0, agent)])
    files = sessions.select("file_path").union(agents.select("file_path")).distinct().selectExpr(
        "file_path", "10L size_bytes", "timestamp_ntz'2026-11-22' modified_at")
    inputs = LineInputs(sessions, agents, lines_df(spark, [("a/history.jsonl", 0, {"display": "x", "timestamp": 1})]),
                        spark.createDataFrame([], "file_path string, modified_at timestamp_ntz, doc string"), files)
    wh = Warehouse(spark, tmp_folder)
    wh.ingest(inputs, reset=True)
    assert wh.table("subagents").first()["agent_type"] is None
    # Someone else's object: what it can't delete stays on the list.
    other = Warehouse(spark, tmp_folder)
    counts = {r["table_name"]: (r["removed"], r["remaining"]) for r in other.erase(inputs, ["a"]).collect()}
    assert counts == {"sessions": (1, 2), "messages": (0, 2), "tool_calls": (0, 1), "subagents": (0, 1), "file_access": (0, 0),
                      "prompts": (1, 0), "daily_stats": (0, 0)}
    assert other.table("tool_calls").first()["session_id"] == "two"
    assert {r["uuid"]: r["session_id"] for r in other.table("messages").collect()} == {"u": "two", "w": "two"}
    assert other.table("subagents").first()["agent_type"] == "tester"
    assert len(other.to_delete()) == 5
    wh = Warehouse(spark, tmp_folder)
    assert len(wh.to_delete()) == 5 and wh.erase(inputs, ["a"]).agg(F.sum("removed")).first()[0] == 0


def test_status_counts_rows(spark, sf001, tmp_folder):
    wh = Warehouse(spark, tmp_folder)
    wh.ingest(LineInputs.captured(spark, sf001), reset=True)
    status = {r["table_name"]: r for r in wh.table_status().collect()}
    built = Tables.from_captured(spark, sf001)
    for name in TABLE_NAMES:
        assert status[name]["rows"] == built.table(name).count()
        assert status[name]["stored_bytes"] > 0


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_export_round_trip(spark, sf001, tmp_folder, fmt):
    sessions = Tables.from_captured(spark, sf001).sessions
    target = export_frame(sessions, "sessions", fmt, tmp_folder)
    if fmt == "csv":
        back = spark.read.option("header", "true").csv(target)
    elif fmt == "json":
        back = spark.read.json(target)
    else:
        back = spark.read.parquet(target)
    assert back.count() == sessions.count()
    assert set(back.columns) == set(sessions.columns)
    ids = set(r[0] for r in back.select("session_id").collect())
    assert ids == set(r[0] for r in sessions.select("session_id").collect())


def test_sql_is_read_only(spark, sf001):
    t = Tables.from_captured(spark, sf001)
    t.sessions.createOrReplaceTempView("sessions")
    assert read_only_sql(spark, "SELECT count(*) FROM sessions WHERE message_count > 1").collect()[0][0] >= 0
    for text in ["DROP VIEW sessions", "CREATE TABLE t AS SELECT 1", "INSERT INTO sessions SELECT * FROM sessions",
                 "SET spark.sql.shuffle.partitions=3", "CACHE TABLE sessions"]:
        with pytest.raises(PermissionError):
            read_only_sql(spark, text)


def test_sql_never_calls_java(spark):
    call = "java_method{}('java.lang.Math', 'abs', -1)"
    for text in ["SELECT " + call.format(""), "SELECT " + call.format("--\r"), "SELECT " + call.format("/* ( */ "), "SELECT `reflect`('java.lang.Math', 'abs', -1)",
                 "SELECT try_reflect('java.lang.Math', 'abs', -1)", "SELECT identifier('reflect')('java.lang.Math', 'abs', -1)",
                 f"SELECT (SELECT max(x) FROM (SELECT {call.format('')} x))", f"WITH a AS (SELECT {call.format('')} x) SELECT * FROM a",
                 f"SELECT 1 WHERE EXISTS (SELECT 1 WHERE {call.format('')} = '1')", f"SELECT sum(1) OVER w FROM range(3) WINDOW w AS (ORDER BY {call.format('')})"]:
        with pytest.raises((PermissionError, AnalysisException)):
            read_only_sql(spark, text)
    assert read_only_sql(spark, "SELECT 'java_method(1) -- reflect(' AS text").first()[0].startswith("java_method")
