"""The stream-maintained tables equal the batch tables, whatever the batching."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionlens.operators import tables as build
from sessionlens.operators.records import parse_transcript_lines
from sessionlens.sources.logs import LINES_SCHEMA, CapturedLogs
from sessionlens.streaming import hourly
from sessionlens.streaming import current_hourly_tool_errors, current_sessions, hourly_tool_errors, maintain, maintain_hourly_tool_errors
from sessionlens.streaming.sessions import SESSION_COLUMNS


def land(spark, lines, landing, chunks):
    ranked = lines.withColumn("_c", F.ntile(chunks).over(Window.orderBy("shipped_at", "file_path", "line_no")))
    for i in range(1, chunks + 1):
        ranked.filter(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(landing)


def run_stream(spark, folder, chunks, start):
    lines = CapturedLogs.in_folder(folder).sessions(spark)
    landing = os.path.join(folder_tmp(), "landing")
    land(spark, lines, landing, chunks)
    base = folder_tmp()
    stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    q = start(stream, os.path.join(base, "store"), os.path.join(base, "ckpt"))
    q.awaitTermination()
    return os.path.join(base, "store"), lines


def folder_tmp():
    import tempfile
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def frozen(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def as_set(df):
    return set(tuple(frozen(x) for x in r) for r in df.collect())


def test_stream_sessions_equal_batch(spark, odd):
    store, lines = run_stream(spark, odd, 4, maintain)
    batch = build.build_sessions(parse_transcript_lines(lines)).select(*SESSION_COLUMNS)
    assert as_set(current_sessions(spark, store)) == as_set(batch)


def test_stream_hourly_errors_equal_batch(spark, odd, monkeypatch):
    monkeypatch.setattr(hourly, "MERGE_EVERY", 3)
    store, lines = run_stream(spark, odd, 5, maintain_hourly_tool_errors)
    batch = hourly_tool_errors(build.build_tool_calls(parse_transcript_lines(lines)))
    assert as_set(current_hourly_tool_errors(spark, store)) == as_set(batch)


def test_replayed_batch_counts_once(spark, odd):
    from sessionlens.streaming.sessions import StreamStore
    lines = CapturedLogs.in_folder(odd).sessions(spark)
    store = StreamStore(spark, os.path.join(folder_tmp(), "store"))
    half = lines.filter(F.col("line_no") % 2 == 0)
    store.apply(half, 0)
    store.apply(lines, 1)
    store.apply(lines, 1)      # the same batch again after a restart
    store.apply(half, 2)       # lines shipped again
    batch = build.build_sessions(parse_transcript_lines(lines)).select(*SESSION_COLUMNS)
    assert as_set(store.table("sessions").select(*SESSION_COLUMNS)) == as_set(batch)


def test_hourly_changes_need_no_python_workers(spark):
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(folder_tmp())
    plan = hourly.count_changes(hourly.call_events(lines))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan
