"""Column expressions: names, labels, timestamps and word counts."""

import datetime as dt

from pyspark.sql import functions as F

from sessionlens.functions.expressions import (model_label, project_name, prompt_pattern, wall_clock,
                                               word_count)
from sessionlens.operators.scores import context_formula


def one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_context_score_multiplies_last(spark):
    cache, tokens, one = (F.lit(float(x)) for x in (1, 2, 1))
    assert spark.range(1).select(context_formula(cache, tokens, one, one)).first()[0] == 19


def test_project_names(spark):
    got = one(spark, project_name, ["-home-testuser-apps-dt", "-Users-alice-code-backend-src-core", "myproject",
                                     "", "-home-dev", "-Users-bob", "Users-bob-x", "-home-dev-src-my-app"])
    assert got == ["dt", "core", "myproject", "", "~", "~", "x", "app"]


def test_model_labels(spark):
    got = one(spark, model_label, ["claude-sonnet-4-20250514", "haiku", "claude-opus-9-20261002", "<synthetic>"])
    assert got == ["sonnet-4", "haiku", "opus-9", "<synthetic>"]


def test_wall_clock_drops_zone_suffixes(spark):
    got = one(spark, wall_clock, ["2026-10-12T19:36:55Z", "2026-10-12T19:36:55.123Z", "2026-10-12T19:36:55+00:00",
                                  "2026-10-12T19:36:55", "2026-10-12T12:36:55-07:00", "2026", "yesterday", "",
                                  None, "2026-13-45T99:00:00"])
    assert got[:5] == [dt.datetime(2026, 10, 12, 19, 36, 55), dt.datetime(2026, 10, 12, 19, 36, 55, 123000),
                       dt.datetime(2026, 10, 12, 19, 36, 55), dt.datetime(2026, 10, 12, 19, 36, 55),
                       dt.datetime(2026, 10, 12, 12, 36, 55)]
    assert got[5:] == [None] * 5


def test_prompt_labels(spark):
    texts = ["go", "/clear", "why is this broken", "add a test", "FIX THE BUG", "", "   ", "fix", "check out main",
             "push it", "where is the config", "describe the api", "[Pasted text #1] look", "  Continue  ",
             "refactor", "commit this", "list files", "hello there"]
    got = one(spark, prompt_pattern, texts)
    assert got == ["continue", "command", "fix", "create", "fix", None, "other", "other", "execute", "execute",
                   "question", "question", "paste", "continue", "refactor", "git", "analyze", "other"]


def test_word_counts_use_unicode_space(spark):
    got = one(spark, word_count, ["one two  three", "", "a　b c", "\tx\n", None])
    assert got == [3, 0, 3, 1, 0]
