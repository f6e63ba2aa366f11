"""Ranked findings and recommendations: filters and positions."""

import pytest

from sessionlens.operators import findings, recommend
from sessionlens.plans.tables import Tables

AS_OF = "2026-12-01"


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables.from_captured(spark, sf001, materialize=True)


def test_findings_severity_filter(tables):
    every = findings.findings(tables, AS_OF, 30).collect()
    assert [r["position"] for r in every] == list(range(1, len(every) + 1))
    ranks = {"critical": 0, "warning": 1, "info": 2}
    assert [ranks[r["severity"]] for r in every] == sorted(ranks[r["severity"]] for r in every)
    warn = findings.findings(tables, AS_OF, 30, severity="warning").collect()
    assert [r["position"] for r in warn] == list(range(1, len(warn) + 1))
    assert [r["description"] for r in warn] == [r["description"] for r in every if r["severity"] == "warning"]


def test_recommendation_categories(tables):
    every = recommend.recommendations(tables, AS_OF, 30).collect()
    assert [r["position"] for r in every] == list(range(1, len(every) + 1))
    context = recommend.recommendations(tables, AS_OF, 30, category="context").collect()
    assert {r["rule"] for r in context} <= {"memory_file", "reduce_rereads"}
    assert len(context) == sum(1 for r in every if r["category"] == "context")
    assert recommend.recommendations(tables, AS_OF, 30, category="bogus").count() == 0
    medium = recommend.recommendations(tables, AS_OF, 30, priority="medium").collect()
    assert all(r["priority"] == "medium" for r in medium)
    counts = recommend.recommendation_counts(recommend.recommendations(tables, AS_OF, 30)).collect()[0]
    assert counts["total"] == len(every) == counts["high"] + counts["medium"] + counts["low"]


def test_positions_of_many_rows_are_a_permutation(spark):
    from pyspark.sql import functions as F

    from sessionlens.operators.ranking import with_position
    rows = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("payload"), 5).alias("text"))
    found = with_position(rows, [F.col("k")]).agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(found) == (1, 300_000, 300_000)
