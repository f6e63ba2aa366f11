"""Each job that has a DuckDB restatement returns the same rows over the
sf0.01 collection and the collection with odd rows."""

import decimal
import math

import duckdb
import pytest

from sessionlens import jobs
from sessionlens.checks_sql import load_all

TABLES = ["session_lines", "subagent_lines", "history_lines", "stats_files", "log_files"]
ALIASES = {"findings": "all_findings", "scores": "all_scores", "recommendations": "all_recommendations"}
SQL = load_all()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder_name):
    import os
    from conftest import DATA
    folder = os.path.join(DATA, folder_name)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(SQL[name]).fetchall()
    columns = [d[0] for d in con.description]
    df = getattr(jobs, ALIASES.get(name, name))(spark, folder)
    assert df.columns == columns
    assert rows(df.collect()) == rows(expected)
