"""Reading a raw folder of developer roots gives the same line rows as a
collector would capture, whatever the file splits.

The log files written here are made up for the test.
"""

import json
import os

from pyspark.sql import functions as F

from sessionlens.plans.tables import LineInputs, Tables
from sessionlens.sources.logs import scan_listed
from sessionlens.sources.selection import select_log_files


def write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")


def test_scan_folder_numbers_lines_across_splits(spark, tmp_folder):
    root = os.path.join(tmp_folder, "devA")
    proj = os.path.join(root, "projects", "-home-dev-my app+x")
    session = [json.dumps({"type": "user", "uuid": f"u{i}", "timestamp": f"2026-11-0{1 + i % 5}T10:00:00Z",
                           "message": {"role": "user", "content": "word " * (i % 40)}}) if i % 7 else ""
               for i in range(3000)]
    write_lines(os.path.join(proj, "s1.jsonl"), session)
    write_lines(os.path.join(proj, "s1", "subagents", "agent-ab.jsonl"),
                [json.dumps({"type": "user", "timestamp": "2026-11-01T10:00:00Z",
                             "message": {"role": "user", "content": "look"}})])
    write_lines(os.path.join(root, "history.jsonl"),
                [json.dumps({"display": "fix the build", "timestamp": 1793000000000, "project": "/p"}), ""])
    with open(os.path.join(root, "stats-cache.json"), "w") as f:
        json.dump({"dailyActivity": [{"date": "2026-11-01", "messageCount": 3}], "dailyModelTokens": []}, f,
                  indent=2)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        inputs = LineInputs.scanned(spark, tmp_folder)
        got = {r["line_no"]: r["line"] for r in inputs.session_lines.collect()}
        paths = {r["file_path"] for r in inputs.session_lines.select("file_path").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert paths == {"devA/projects/-home-dev-my app+x/s1.jsonl"}
    assert got == dict(enumerate(session))
    t = Tables.from_lines(inputs)
    s = t.sessions.collect()[0]
    assert s["session_id"] == "s1" and s["project_name"] == "my app+x"
    assert s["user_message_count"] == sum(1 for x in session if x)
    assert t.subagents.collect()[0]["session_id"] == "s1"
    assert t.prompts.collect()[0]["pattern"] == "fix"
    assert t.daily_stats.collect()[0]["message_count"] == 3
    listing = select_log_files(inputs.log_files)
    assert [r["session_id"] for r in listing.collect()] == ["s1"]
    assert listing.filter(F.col("size_bytes") > 0).count() == 1


def test_scan_survives_missing_and_broken_files(spark, tmp_folder):
    project = os.path.join(tmp_folder, "devA", "projects", "-p q+r")
    write_lines(os.path.join(project, "empty.jsonl"), [])
    write_lines(os.path.join(project, "lines.jsonl"), ["a", "", " b\r", "c"])
    with open(os.path.join(project, "bytes.jsonl"), "wb") as f:
        f.write(b"x\xffy\rz")
    names = ["empty", "lines", "bytes", "gone", "gone"]
    listing = spark.createDataFrame([(f"devA/projects/-p q+r/{n}.jsonl", 1, None) for n in names],
                                    "file_path string, size_bytes long, modified_at timestamp_ntz")
    got = {(r["file_path"].rsplit("/")[-1], r["line_no"], r["line"]) for r in scan_listed(spark, listing, tmp_folder).collect()}
    assert got == {("lines.jsonl", 0, "a"), ("lines.jsonl", 1, ""), ("lines.jsonl", 2, " b"), ("lines.jsonl", 3, "c"),
                   ("bytes.jsonl", 0, "x\ufffdy"), ("bytes.jsonl", 1, "z"),
                   ("gone.jsonl", None, None), ("empty.jsonl", None, None)}


def test_kept_lines_are_read_once_and_planned_without_jobs(spark, tmp_folder):
    base, keep = os.path.join(tmp_folder, "roots"), os.path.join(tmp_folder, "kept")
    path = os.path.join(base, "devA", "projects", "p", "s1.jsonl")
    write_lines(path, [json.dumps({"type": "user", "timestamp": "2026-11-01T10:00:00Z", "message": {"role": "user", "content": str(i)}})
                       for i in range(2000)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        inputs = LineInputs.scanned(spark, base, keep)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    write_lines(path, ["changed later"])
    spark.sparkContext.setJobGroup("planning", "planning")
    sessions = Tables.from_lines(inputs).sessions
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not jobs
    assert sessions.first()["user_message_count"] == 2000
    numbers = inputs.session_lines.selectExpr("count(distinct line_no) n", "max(line_no) last").first()
    assert tuple(numbers) == (2000, 1999)
