"""Physical plans: no Python evaluation, filters and column pruning reach the
Parquet scan of stored tables, and line parsing happens once per job."""

import contextlib
import io
import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sessionlens import jobs
from sessionlens.functions.expressions import file_stem, parent_dir, root_of
from sessionlens.operators import findings, usage
from sessionlens.operators.records import message_rows, parse_transcript_lines
from sessionlens.operators.tables import build_messages, session_error_counts
from sessionlens.plans import report
from sessionlens.plans import stored as stored_tables
from sessionlens.plans.stored import StoredTables
from sessionlens.plans.tables import LineInputs, Tables
from sessionlens.plans.warehouse import Warehouse
from sessionlens.sources.logs import LINES_SCHEMA

AS_OF = "2026-12-01"


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def stored(spark, sf001):
    import tempfile
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh.ingest(LineInputs.captured(spark, sf001), reset=True)
    return Tables.from_warehouse(spark, wh.location)


def test_no_python_in_plans(spark, sf001):
    t = Tables.from_captured(spark, sf001)
    for df in (t.sessions, t.messages, t.tool_calls, t.subagents, t.file_access, t.prompts, t.daily_stats,
               findings.ap_tool_retry_no_change(t.tool_calls, AS_OF)):
        p = plan_of(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert node not in p


def test_window_filter_and_pruning_reach_the_scan(spark, stored):
    p = plan_of(usage.tool_frequency(stored.tool_calls, AS_OF))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in p
    read = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "tool_name" in read and "result_error" in read and "input_summary" not in read

    p = plan_of(usage.overview(stored.sessions, AS_OF))
    assert "GreaterThanOrEqual(first_message_at," in p
    read = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "summary" not in read and "models_used" not in read


def test_lines_parsed_once_per_job(spark, sf001):
    t = Tables.from_captured(spark, sf001)
    p = plan_of(usage.tool_frequency(t.tool_calls, AS_OF))
    scans = [line for line in p.splitlines() if line.strip().startswith("(") and "Scan parquet" in line]
    assert len(scans) <= 2      # one scan of session_lines, possibly reused through an exchange


def test_reports_read_only_the_stored_columns_they_need(spark, sf001):
    jobs.overview(spark, sf001)
    for report, unused in ((jobs.overview, "models_used"), (jobs.tool_frequency, "input_summary")):
        p = plan_of(report(spark, sf001))
        reads = [line for line in p.splitlines() if "ReadSchema" in line]
        assert len(reads) == 1 and unused not in reads[0] and "line:" not in reads[0]
        assert "Scan ExistingRDD" not in p and "InMemoryTableScan" not in p


def test_tables_are_built_once_until_a_file_changes(spark, sf001, tmp_folder):
    import os
    import shutil
    for name in ("session_lines", "subagent_lines", "history_lines", "stats_files", "log_files"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), os.path.join(tmp_folder, f"{name}.parquet"))
    first = jobs.prompt_patterns(spark, tmp_folder).inputFiles()
    assert jobs.prompt_patterns(spark, tmp_folder).inputFiles() == first
    os.utime(f"{tmp_folder}/history_lines.parquet", (1, 1))
    assert jobs.prompt_patterns(spark, tmp_folder).inputFiles() != first


def test_report_sections_are_written_by_many_tasks(spark, tmp_folder, monkeypatch):
    rows = spark.range(100).repartition(4)
    monkeypatch.setattr(report, "sections", lambda *args: {"findings": rows})
    written = report.write_report(SimpleNamespace(sessions=rows), None, 7, tmp_folder).collect()
    assert [(r["section"], r["rows"]) for r in written] == [("findings", 100)]
    assert len(list(Path(tmp_folder, "findings").glob("part-*"))) == 4


def test_message_text_moves_at_most_twice(spark, sf001):
    records = parse_transcript_lines(spark.read.parquet(f"{sf001}/session_lines.parquet")).checkpoint()
    plan = build_messages(records)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(moved) > 2 and sum("text#" in columns for columns in moved) <= 2


def test_parts_of_paths_need_no_regular_expression(spark):
    paths = spark.createDataFrame([("r/p/a.b.jsonl",), ("a",), ("r/.x",), ("r/",), (None,)], "path string")
    parts = paths.select(*(f(F.col("path")) for f in (root_of, parent_dir, file_stem)))
    assert [tuple(r) for r in parts.collect()] == [("r", "p", "a.b"), ("a", "", "a"), ("r", "r", ""), ("r", "r", ""), (None, None, None)]
    assert "regexp" not in plan_of(parts)


def test_results_of_calls_are_aggregated_without_a_sort(spark, sf001):
    records = parse_transcript_lines(spark.read.parquet(f"{sf001}/session_lines.parquet"))
    assert "SortAggregate" not in plan_of(session_error_counts(records))


def test_a_table_stores_only_the_fields_it_is_built_from(spark, sf001, tmp_folder, monkeypatch):
    kept = []
    monkeypatch.setattr(stored_tables, "cut_lineage", lambda df: kept.append(df.columns) or df)
    StoredTables(LineInputs.captured(spark, sf001), Warehouse(spark, tmp_folder)).sessions
    assert len(kept) == 1 and not {"text", "uses", "cwd"} & set(kept[0])


def test_conversations_parse_transcripts_once(spark, sf001):
    assert not any("session_lines" in f for f in jobs.resumed_conversations(spark, sf001).inputFiles())


def test_prompt_outcomes_parse_transcripts_once(spark, sf001):
    assert not any("session_lines" in f for f in jobs.prompt_outcomes(spark, sf001).inputFiles())


def test_ingest_holds_no_records_in_memory(spark, sf001, tmp_folder, monkeypatch):
    def refuse(*_):
        raise AssertionError("records are held in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    Warehouse(spark, tmp_folder).ingest(LineInputs.captured(spark, sf001), reset=True)


def test_filters_on_records_do_not_parse_lines_again(spark):
    lines = spark.createDataFrame([("root/projects/p/s.jsonl", 0, "{}", datetime(2026, 11, 1))], LINES_SCHEMA)
    records = parse_transcript_lines(lines)
    used = records.where(message_rows(records) & (F.col("role") == "user")).select("line_no", "ts")
    assert used._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


@pytest.mark.parametrize("job", ["scores_by_user", "report"])
def test_reports_on_several_tables_parse_transcripts_once(spark, sf001, tmp_folder, monkeypatch, job):
    parsed, tables = [], StoredTables(LineInputs.captured(spark, sf001), Warehouse(spark, tmp_folder))
    monkeypatch.setattr(stored_tables, "parse_transcript_lines", lambda lines: parsed.append(lines) or parse_transcript_lines(lines))
    monkeypatch.setattr(StoredTables, "from_captured", lambda *_: tables)
    getattr(jobs, job)(spark, sf001)
    assert len(parsed) == 1
    assert all(tables.warehouse.has(name) for name in ("sessions", "messages", "tool_calls"))


@pytest.mark.parametrize("job", [jobs.time_breakdown, jobs.resumed_conversations])
def test_records_and_tables_of_a_report_share_one_parse(spark, sf001, tmp_folder, monkeypatch, job):
    parsed, tables = [], StoredTables(LineInputs.captured(spark, sf001), Warehouse(spark, tmp_folder))
    for module in (stored_tables, jobs.build):
        monkeypatch.setattr(module, "parse_transcript_lines", lambda lines: parsed.append(lines) or parse_transcript_lines(lines))
    monkeypatch.setattr(StoredTables, "from_captured", lambda *_: tables)
    assert job(spark, sf001).count() > 0
    assert len(parsed) == 1
