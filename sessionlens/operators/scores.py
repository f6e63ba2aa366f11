"""0-100 scores of context efficiency, tool reliability, prompt quality and
project health, and their weighted composite.

Each score is computed from a handful of totals, so the same formulas serve
one pooled result (``scores``) and one row per developer root
(``scores_by_user``): the totals are aggregated by an optional key and the
formulas are column expressions evaluated in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import clamp, truncate_int
from ..functions.window import windowed

WEIGHTS = {"context": 0.30, "tools": 0.25, "prompts": 0.20, "health": 0.25}


def _agg(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


# --------------------------------------------------------------------------- totals

def context_totals(messages: DataFrame, file_access: DataFrame, as_of, days: int,
                   keys: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    keys = list(keys)
    m = _agg(windowed(messages, "timestamp", as_of, days), keys,
             F.coalesce(F.sum("cache_read_tokens"), F.lit(0)).cast("double").alias("cache_reads"),
             F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("double").alias("input_tokens"))
    r = _agg(windowed(file_access.filter(F.col("access_type") == "read"), "timestamp", as_of, days), keys,
             F.count("*").cast("double").alias("reads"),
             F.count_if("is_repeat").cast("double").alias("repeats"))
    return m, r


def context_formula(cache_reads: Column, input_tokens: Column, reads: Column, repeats: Column) -> Column:
    total = cache_reads + input_tokens
    cache = F.when(total == 0, F.lit(100.0)).otherwise(cache_reads / total * 100)
    n = F.when(reads == 0, F.lit(1.0)).otherwise(reads)
    rep = repeats / n * 100
    return F.least(F.lit(100), truncate_int(cache * 0.6 + F.greatest(F.lit(0.0), 100 - rep * 5) * 0.4))


def tool_totals(tool_calls: DataFrame, as_of, days: int, keys: list[str] = ()) -> DataFrame:
    return _agg(windowed(tool_calls, "timestamp", as_of, days), list(keys),
                F.count("*").cast("double").alias("calls"),
                F.count_if("result_error").cast("double").alias("errors"))


def tool_formula(calls: Column, errors: Column) -> Column:
    n = F.when(calls == 0, F.lit(1.0)).otherwise(calls)
    err = 100 * errors / n
    return clamp(truncate_int(100 - err * 3), 0, 100)


def prompt_totals(prompts: DataFrame, as_of, days: int, keys: list[str] = ()) -> DataFrame:
    return _agg(windowed(prompts, "timestamp", as_of, days), list(keys),
                F.count("*").cast("double").alias("prompts"),
                F.count_if(F.col("pattern") == "other").cast("double").alias("other"),
                F.coalesce(F.avg("word_count"), F.lit(0.0)).alias("avg_words"))


def prompt_formula(prompts: Column, other: Column, avg_words: Column) -> Column:
    n = F.when(prompts == 0, F.lit(1.0)).otherwise(prompts)
    other_pct = 100 * other / n
    return clamp(truncate_int(100 - other_pct * 0.5 - F.greatest(F.lit(0.0), 10 - avg_words) * 3), 0, 100)


def health_totals(file_access: DataFrame, as_of, days: int, keys: list[str] = (),
                  min_reads: int = 5) -> DataFrame:
    keys = list(keys)
    r = windowed(file_access.filter(F.col("access_type") == "read"), "timestamp", as_of, days)
    pairs = r.groupBy(*keys, "session_id", "file_path").agg(F.count("*").alias("n"))
    return _agg(pairs, keys, F.count_if(F.col("n") >= min_reads).cast("double").alias("heavy_pairs"))


def health_formula(heavy_pairs: Column) -> Column:
    return F.greatest(F.lit(20), F.least(F.lit(100), truncate_int(100 - heavy_pairs * 1.5)))


def composite(context: Column, tools: Column, prompts: Column, health: Column) -> Column:
    x = (context.cast("double") * WEIGHTS["context"] + tools.cast("double") * WEIGHTS["tools"]
         + prompts.cast("double") * WEIGHTS["prompts"] + health.cast("double") * WEIGHTS["health"])
    return truncate_int(x)


def band(score: Column) -> Column:
    return F.when(score >= 80, "good").when(score >= 60, "fair").otherwise("poor")


# --------------------------------------------------------------------------- single scores

def context_score(messages: DataFrame, file_access: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Cache share of input and the repeated-read share, combined."""
    m, r = context_totals(messages, file_access, as_of, days)
    return m.crossJoin(r).select(
        context_formula(F.col("cache_reads"), F.col("input_tokens"), F.col("reads"), F.col("repeats"))
        .alias("context_score"))


def tool_score(tool_calls: DataFrame, as_of, days: int = 7) -> DataFrame:
    """100 minus three points per percent of failed calls."""
    t = tool_totals(tool_calls, as_of, days)
    return t.select(tool_formula(F.col("calls"), F.col("errors")).alias("tool_score"))


def prompt_score(prompts: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Penalises unclassified prompts and very short ones."""
    p = prompt_totals(prompts, as_of, days)
    return p.select(prompt_formula(F.col("prompts"), F.col("other"), F.col("avg_words")).alias("prompt_score"))


def health_score(file_access: DataFrame, as_of, days: int = 7) -> DataFrame:
    """100 minus 1.5 points per session-file pair read five or more times,
    floored at 20."""
    h = health_totals(file_access, as_of, days)
    return h.select(health_formula(F.col("heavy_pairs")).alias("health_score"))


def scores(tables, as_of, days: int = 7) -> DataFrame:
    """The four scores, the composite and its band, in one row.

    Each input is reduced to a one-row total first, so the cross joins here
    only ever pair single rows.
    """
    m, r = context_totals(tables.messages, tables.file_access, as_of, days)
    t = tool_totals(tables.tool_calls, as_of, days)
    p = prompt_totals(tables.prompts, as_of, days)
    h = health_totals(tables.file_access, as_of, days)
    row = m.crossJoin(r).crossJoin(t).crossJoin(p).crossJoin(h)
    out = row.select(
        context_formula(F.col("cache_reads"), F.col("input_tokens"), F.col("reads"), F.col("repeats"))
        .alias("context"),
        tool_formula(F.col("calls"), F.col("errors")).alias("tools"),
        prompt_formula(F.col("prompts"), F.col("other"), F.col("avg_words")).alias("prompts"),
        health_formula(F.col("heavy_pairs")).alias("health"))
    return _finish(out)


def _finish(df: DataFrame, *keys: str) -> DataFrame:
    c = composite(F.col("context"), F.col("tools"), F.col("prompts"), F.col("health"))
    return df.select(*keys, *[F.col(n).cast("int").alias(n) for n in ("context", "tools", "prompts", "health")],
                     c.alias("composite")).withColumn("band", band(F.col("composite")))


def scores_by_user(tables, as_of, days: int = 7) -> DataFrame:
    """The scores per developer root, so absolute-count rules do not saturate
    on pooled logs. A root with no windowed rows scores 100, 100, 70, 100.

    Messages, calls and file accesses are first reduced to per-session totals;
    only those small rows are joined to the session's root and summed.
    """
    roots = tables.session_roots()
    m, r = context_totals(tables.messages, tables.file_access, as_of, days, ["session_id"])
    t = tool_totals(tables.tool_calls, as_of, days, ["session_id"])
    reads = windowed(tables.file_access.filter(F.col("access_type") == "read"), "timestamp", as_of, days)
    heavy = (reads.groupBy("session_id", "file_path").agg(F.count("*").alias("n"))
             .groupBy("session_id").agg(F.count_if(F.col("n") >= 5).cast("double").alias("heavy_pairs")))

    def by_root(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.join(roots, "session_id").groupBy("root").agg(*[F.sum(c).alias(c) for c in cols])

    parts = [by_root(m, ["cache_reads", "input_tokens"]), by_root(r, ["reads", "repeats"]),
             by_root(t, ["calls", "errors"]), by_root(heavy, ["heavy_pairs"]),
             prompt_totals(tables.prompts, as_of, days, ["root"])]
    j = tables.log_roots()
    for part in parts:
        j = j.join(part, "root", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    out = j.select(
        "root",
        context_formula(z("cache_reads"), z("input_tokens"), z("reads"), z("repeats")).alias("context"),
        tool_formula(z("calls"), z("errors")).alias("tools"),
        prompt_formula(z("prompts"), z("other"), z("avg_words")).alias("prompts"),
        health_formula(z("heavy_pairs")).alias("health"))
    return _finish(out, "root").orderBy("root")
