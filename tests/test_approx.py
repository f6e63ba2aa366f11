"""Sketch-based reports stay within their stated error on a real collection."""

from sessionlens.functions.window import windowed
from sessionlens.operators import approx, usage
from sessionlens.plans.tables import Tables

AS_OF = "2026-12-01"


def test_distinct_sessions_within_five_percent(spark, sf001):
    t = Tables.from_captured(spark, sf001)
    est = {r["file_path"]: r for r in approx.approx_hotspot_files(t.daily_reads, AS_OF, 30).collect()}
    exact = {r["file_path"]: r for r in usage.hotspot_files(t.file_access, AS_OF, 30, k=None).collect()}
    assert set(est) == set(exact)
    for p, r in est.items():
        assert r["total_reads"] == exact[p]["total_reads"]
        assert abs(r["sessions_approx"] - exact[p]["sessions"]) <= 0.05 * exact[p]["sessions"]


def test_days_merge_and_rare_paths_take_little_room(spark):
    days = spark.range(40_000).selectExpr("cast(id % 20000 as string) session_id", "if(id = 0, 'rare', 'hot') file_path", "'read' access_type",
                                          "timestamp_ntz '2026-11-28 12:00:00' + make_dt_interval(cast(id div 20000 as int)) timestamp")
    daily = approx.daily_reads(days)
    sizes = {(r["file_path"], r["day"].day): len(r["sessions"]) for r in daily.collect()}
    assert set(sizes) == {("rare", 28), ("hot", 28), ("hot", 29)} and sizes["rare", 28] < 100
    got = {r["file_path"]: r for r in approx.approx_hotspot_files(daily, AS_OF, 3).collect()}
    assert got["rare"]["sessions_approx"] == 1 and got["hot"]["total_reads"] == 39_999
    assert abs(got["hot"]["sessions_approx"] - 20_000) < 1_000
    assert [r["total_reads"] for r in approx.approx_hotspot_files(daily, AS_OF, 2).collect()] == [20_000]


def test_quantiles_are_values_of_near_rank(spark, sf001):
    t = Tables.from_captured(spark, sf001)
    q = {r["tool_name"]: r for r in approx.tool_result_size_quantiles(t.tool_calls, AS_OF, 30).collect()}
    calls = windowed(t.tool_calls, "timestamp", AS_OF, 30)
    sizes = {}
    for r in calls.select("tool_name", "result_length").collect():
        sizes.setdefault(r["tool_name"], []).append(r["result_length"])
    assert set(q) == set(sizes)
    for tool, values in sizes.items():
        values.sort()
        n = len(values)
        assert q[tool]["calls"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[tool][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            # Ranks are whole numbers, so one rank of rounding is allowed on top of 1% of n.
            assert ranks and any(abs(rk - p * n) <= 0.01 * n + 1 for rk in ranks), (tool, col)
