"""Warehouse table builders on small hand-made transcripts.

All transcript content below is made up for the tests.
"""

import datetime as dt

import pytest

from conftest import lines_df
from sessionlens.operators import tables as build
from sessionlens.operators.records import parse_transcript_lines

P = "rig7/projects/-srv-beacon"
LONG = f"{P}/night-shift.jsonl"
QUIET = f"{P}/quiet.jsonl"


def record(kind, minute, uuid, content, tokens=None, **more):
    """A record of a made-up transcript; ``tokens`` are input, output, cache reads and cache creation."""
    message = {"role": kind, "content": content}
    if tokens:
        names = ("input_tokens", "output_tokens", "cache_read_input_tokens", "cache_creation_input_tokens")
        message |= {"model": more.pop("model"), "usage": dict(zip(names, tokens))}
    return {"type": kind, "uuid": uuid, "timestamp": f"2026-10-09T23:{minute:02d}:00+00:00", "message": message, **more}


def use(i, name, **given):
    return {"type": "tool_use", "id": i, "name": name, "input": given}


def result(i, content, failed=None):
    return {"type": "tool_result", "tool_use_id": i, "content": content} | ({} if failed is None else {"is_error": failed})


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        record("assistant", 3, "n1", [use("q1", "Grep", pattern="lamp", path="deck"), use("q2", "Write", file_path="log.txt", content="on")],
               (7, 11, 0, 90), model="m-small"),
        record("user", 4, "n2", [result("q1", "", True), result("q2", "ok"), result("q1", "deck/a: lamp", False)]),
        record("user", 9, "n3", "switch it off"),
        record("assistant", 10, "n4", [{"type": "text", "text": "Reading"}, use("q3", "Read", file_path="log.txt"), use("q4", "Read", file_path="log.txt")],
               (5, 2, 90, 0), model="m-large"),
        record("assistant", 12, "n5", "Off.", (1, 1, 0, 0), model="m-large"),
        record("user", 40, "n6", [result("q4", "gone", True)]),
    ]
    lines = [(LONG, i, r) for i, r in enumerate(rows)] + [(QUIET, 5, {"type": "summary", "summary": "Nothing", "timestamp": "2026-10-10T01:00:00Z"})]
    return parse_transcript_lines(lines_df(spark, lines)).cache()


def test_sessions(spark, records):
    night, quiet = build.build_sessions(records).orderBy("first_message_at").collect()
    assert night["session_id"] == "night-shift" and night["duration_seconds"] == 37 * 60
    assert (night["message_count"], night["user_message_count"], night["assistant_msg_count"], night["tool_call_count"]) == (6, 3, 3, 4)
    assert (night["total_input_tokens"], night["total_output_tokens"], night["total_cache_read"], night["total_cache_create"]) == (13, 14, 90, 90)
    assert night["models_used"] == ["m-large", "m-small"] and night["primary_model"] == "m-large"
    assert night["tool_error_count"] == 1  # q4; q1 failed and then succeeded
    assert (quiet["summary"], quiet["message_count"], quiet["duration_seconds"]) == ("Nothing", 0, 0)


def test_messages_and_turns(spark, records):
    found = build.build_messages(records).orderBy("timestamp").collect()
    assert [r["uuid"] for r in found] == ["n1", "n2", "n3", "n4", "n5", "n6"]
    assert [r["turn_number"] for r in found] == [0, 1, 2, 2, 2, 3]
    assert (found[2]["content_text"], found[3]["content_text"]) == ("switch it off", "Reading")


def test_calls_take_their_last_result(spark, records):
    calls = build.build_tool_calls(records)
    by_id = {r["tool_use_id"]: r for r in calls.collect()}
    assert {i: (r["result_error"], r["result_length"]) for i, r in by_id.items()} == {
        "q1": (False, 12), "q2": (False, 2), "q3": (False, 0), "q4": (True, 4)}
    files = build.build_file_access(calls).where("file_path = 'log.txt'").orderBy("repeat_count").collect()
    assert [(r["access_type"], r["is_repeat"]) for r in files] == [("write", False), ("read", True), ("read", True)]


def test_only_whole_json_lines_count(spark):
    # Corrupted on purpose: two records on one line, text after a record, and an array cut in two.
    good = '{"type": "user", "timestamp": "2026-10-09T20:00:00Z"}'
    lines = lines_df(spark, [(QUIET, i, t) for i, t in enumerate([good, good + good, good + " xyz", f"{good},{good}", "1],[2", "null"])])
    assert [r["status"] for r in parse_transcript_lines(lines).orderBy("line_no").collect()] == ["ok"] + ["malformed"] * 4 + ["not_object"]


def test_one_row_per_day_of_a_statistics_document(spark):
    doc = """{"dailyActivity": [{"date": "2026-10-05", "messageCount": 1}, {"date": "2026-10-5", "messageCount": 4}]}"""
    stats = spark.createDataFrame([("r1/stats-cache.json", doc), ("r2/stats-cache.json", doc + "{}")], "file_path string, doc string")
    assert [(r["root"], r["message_count"]) for r in build.build_daily_stats(stats).collect()] == [("r1", 4)]


def test_dirty_lines(spark):
    f = f"{P}/dirty.jsonl"
    base = {"type": "user", "timestamp": "2026-11-02T10:00:00Z"}
    rows = [
        (f, 0, ""), (f, 1, "   "), (f, 2, '{"type": "user", "truncated'), (f, 3, "[1]"), (f, 4, "null"),
        (f, 5, '"a string"'), (f, 6, '{"type": "user", "type": "assistant"}'),
        (f, 7, {**base, "message": "just text"}), (f, 8, {**base, "message": None}),
        (f, 9, {**base}),
        (f, 10, {**base, "uuid": "d1", "message": {"role": "user", "usage": None, "content": "[1, 2]"}}),
        (f, 11, {"type": "assistant", "uuid": "d2", "timestamp": "2026",
                 "message": {"role": "assistant", "content": [None, "bare text",
                                                              {"type": "tool_use", "id": "z1", "name": "Grep"}]}}),
        (f, 12, {**base, "uuid": "d3", "message": {"role": "user", "content": [
            {"type": "tool_result", "tool_use_id": "z1", "content": [{"type": "text", "text": "x"}]},
            {"type": "tool_result", "tool_use_id": "orphan", "content": "zzz", "is_error": True}]}}),
        (f, 12, {**base, "uuid": "d3", "message": {"role": "user", "content": [
            {"type": "tool_result", "tool_use_id": "z1", "content": [{"type": "text", "text": "x"}]},
            {"type": "tool_result", "tool_use_id": "orphan", "content": "zzz", "is_error": True}]}}),
    ]
    recs = parse_transcript_lines(lines_df(spark, rows))
    status = {r["line_no"]: r["status"] for r in recs.collect()}
    assert [status[i] for i in range(7)] == ["blank", "blank", "malformed", "not_object", "not_object",
                                             "not_object", "malformed"]
    msgs = {r["uuid"]: r for r in build.build_messages(recs).collect()}
    # line 9 has no message: kept with role ''; lines 7 and 8 are dropped
    assert msgs["dirty-9"]["role"] == "" and "dirty-7" not in msgs and "dirty-8" not in msgs
    assert msgs["d1"]["content_text"] == "[1, 2]" and msgs["d1"]["input_tokens"] == 0
    assert msgs["d2"]["content_text"] == "bare text" and msgs["d2"]["timestamp"] is None
    calls = {r["tool_use_id"]: r for r in build.build_tool_calls(recs).collect()}
    assert list(calls) == ["z1"]
    assert calls["z1"]["input_summary"] == " in ." and calls["z1"]["result_length"] == 0
    s = build.build_sessions(recs).collect()[0]
    # the orphan failed result still counts as a failed result id
    assert s["tool_error_count"] == 1 and s["tool_call_count"] == 1
    report = {r["line_no"]: r["reason"] for r in
              build.bad_line_report(lines_df(spark, rows), lines_df(spark, []), lines_df(spark, [])).collect()}
    assert report == {0: "blank", 1: "blank", 2: "malformed", 3: "not_object", 4: "not_object", 5: "not_object",
                      6: "malformed"}


def test_oversized_lines_only_give_time_and_summary(spark):
    f = f"{P}/big.jsonl"
    big = '{"type":"summary","timestamp":"2026-11-03T08:00:00.123+00:00","pad":"' + "x" * 300 + '"}'
    rows = [(f, 0, {"type": "user", "uuid": "b1", "timestamp": "2026-11-03T09:00:00Z",
                    "message": {"role": "user", "content": "hi"}}), (f, 1, big)]
    recs = parse_transcript_lines(lines_df(spark, rows), max_chars=200)
    s = build.build_sessions(recs).collect()[0]
    assert s["first_message_at"] == dt.datetime(2026, 11, 3, 8, 0, 0, 123000) and s["summary"] == "(large message)"
    assert s["message_count"] == 1


def test_subagent_types_come_from_the_nearest_launch(spark):
    start = dt.datetime(2026, 9, 30, 6, 0, 0)

    def at(seconds):
        return (start + dt.timedelta(seconds=seconds)).isoformat()

    launches = [(0, "scout"), (60, "cook"), (63, "smith"), (120, "")]
    calls = build.build_tool_calls(parse_transcript_lines(lines_df(spark, [
        (LONG, i, {"type": "assistant", "uuid": f"w{i}", "timestamp": at(s), "message": {
            "role": "assistant", "content": [use(f"w{i}", "Task", subagent_type=kind)]}}) for i, (s, kind) in enumerate(launches)])))
    seconds = {"early": -4, "late": 5, "between": 62, "untyped": 121}
    lines = [(f"{P}/night-shift/subagents/agent-{name}.jsonl", 0, {"type": "user", "agentId": name, "timestamp": at(s),
              "message": {"role": "user", "content": "go"}}) for name, s in seconds.items()]
    found = build.build_subagents(parse_transcript_lines(lines_df(spark, lines)), calls).collect()
    assert {r["agent_id"]: r["agent_type"] for r in found} == {"early": "scout", "late": None, "between": "smith", "untyped": None}
    assert {r["session_id"] for r in found} == {"night-shift"}


def test_calls_without_a_type_do_not_type_subagents(spark):
    at = "timestamp_ntz'2026-11-02 10:00:00'"
    agents = spark.sql(f"SELECT 'z' agent_id, 's' session_id, {at} started_at")
    calls = spark.sql(f"""SELECT * FROM VALUES ('s', 'Task', {at}, 'a', ':untyped'), ('s', 'Task', {at} + interval 2 seconds, 'b', 'tester:x'),
                          ('s', 'Task', {at} + interval 1 seconds, 'c', 'no colon') t(session_id, tool_name, timestamp, tool_use_id, input_summary)""")
    assert [tuple(r) for r in build.match_subagent_types(agents, calls).collect()] == [("z", "tester")]
