"""Causes of failures and repeated reads on small transcripts made up for the test."""

import datetime as dt

from conftest import lines_df

from sessionlens.operators.causes import failure_kinds, memory_file_drift, reread_causes
from sessionlens.operators.records import parse_transcript_lines
from sessionlens.operators.tables import build_file_access, build_tool_calls
from sessionlens.sources.completeness import collection_gaps


def call(name, use_id, path="/p/a", at="2026-11-01T10:00:00Z", **more):
    return {"type": "assistant", "timestamp": at, "message": {
        "role": "assistant", "content": [{"type": "tool_use", "id": use_id, "name": name, "input": {"file_path": path, **more}}]}}


def answer(use_id, content="text", failed=False):
    return {"type": "user", "message": {"role": "user", "content": [
        {"type": "tool_result", "tool_use_id": use_id, "content": content, "is_error": failed}]}}


def typed(text):
    return {"type": "user", "message": {"role": "user", "content": text}}


def parsed(spark, *transcripts):
    rows = [(f"r/projects/p/s{n}.jsonl", i, x, dt.datetime(2026, 11, 20 + n)) for n, t in enumerate(transcripts) for i, x in enumerate(t)]
    return parse_transcript_lines(lines_df(spark, rows + rows[:3]), detail=True)


def test_cause_is_what_happened_since_the_last_good_read(spark):
    story = [call("Read", "r1"), call("Edit", "e1"), answer("e1", failed=True), call("Read", "r2", offset=None), answer("r2", "12345"),
             call("Read", "r3", offset=5), call("MultiEdit", "e2"), typed("go /clear"), call("Read", "r4", offset=5),
             typed(" /Compact now"), call("Write", "w1"), call("read", "r5"), call("Read", "bad"), answer("bad", failed=True),
             call("Write", "w2", "/p/b"), call("Read", "r6"), call("Read", "other", "/p/b")]
    rows = reread_causes(parsed(spark, story, [*story, call("Read", "r7")])).collect()
    assert {(r["tool_use_id"], r["session_id"], r["previous_id"], r["cause"], r["characters"]) for r in rows} == {
        ("r2", "s0", "r1", "avoidable", 5), ("r3", "s0", "r2", "other_part", 0), ("r4", "s0", "r3", "changed", 0),
        ("r5", "s0", "r4", "cleared", 0), ("r6", "s0", "r5", "avoidable", 0), ("r7", "s1", "r6", "avoidable", 0)}


def test_kind_is_the_first_line_without_paths(spark):
    blocks = [{"type": "text", "text": " \n File  /x/y not\tfound \nmore"}, {"type": "image"}]
    messages = {"a": blocks, "b": "File /z/longer/path not found", "c": "<tool_use_error>\nFile a/b not found</tool_use_error>tail",
                "d": " \n ", "e": None, "f": "x" * 200_000}
    story = [x for i, m in messages.items() for x in (call("Read", i), answer(i, m, failed=True))]
    got = {(r["tool_name"], r["kind"]): (r["failures"], r["sessions"]) for r in failure_kinds(parsed(spark, story)).collect()}
    assert got == {("Read", "File * not found"): (3, 1), ("Read", ""): (2, 1), ("Read", "x" * 200_000): (1, 1)}


def test_accesses_belong_to_the_nearest_memory_file(spark):
    story = [call("Read", "m1", "/a/CLAUDE.md"), call("Write", "m2", "/a/b/CLAUDE.md", "2026-11-02T10:00:00Z"),
             call("Edit", "m3", "/a/b/CLAUDE.md", "2026-11-09T10:00:00Z"), answer("m3", failed=True),
             call("Read", "1", "/a/b/x", "2026-11-02T10:00:00Z"), call("Read", "2", "/a/b/c/x", "2026-11-03T10:00:00Z"),
             call("Read", "3", "/a/bc/x"), call("Read", "4", "/ab/x")]
    records = parsed(spark, story)
    got = {tuple(r) for r in memory_file_drift(records, build_file_access(build_tool_calls(records))).collect()}
    day = [dt.datetime(2026, 11, d, 10) for d in range(1, 4)]
    assert got == {("/a/CLAUDE.md", None, 1, 1, day[0]), ("/a/b/CLAUDE.md", day[1], 1, 1, day[2])}


def test_collection_states(spark):
    lines = lines_df(spark, [("whole", 0, "é"), ("whole", 0, "é"), ("whole", 1, ""), ("gaps", 2, "a"), ("short", 0, "a"), ("grown", 0, "abc"),
                             ("new", 0, "a")])
    sizes = {"whole": 4, "gaps": 2, "short": 9, "grown": 2, "missing": 1, "empty": 0, "r/stats-cache.json": 7}
    listing = spark.createDataFrame([(p, n, dt.datetime(2026, 11, 1)) for p, n in sizes.items()],
                                    "file_path string, size_bytes long, modified_at timestamp_ntz")
    assert {tuple(r) for r in collection_gaps(listing, lines, lines.limit(0)).collect()} == {
        ("whole", 4, 4, 0, "complete"), ("gaps", 2, 2, 2, "gaps"), ("short", 9, 2, 0, "short"), ("grown", 2, 4, 0, "grown"),
        ("missing", 1, 0, 0, "missing"), ("empty", 0, 0, 0, "complete"), ("new", None, 2, 0, "unlisted")}
