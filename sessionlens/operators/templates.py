"""Prompt structures that developers keep reusing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import WHITESPACE, strip_ws
from .tables import typed_prompts


def prompt_templates(history_lines: DataFrame, outcomes: DataFrame, per_mille: int = 5) -> DataFrame:
    """Templates that at least two prompts share, with the work those prompts set off.

    A template keeps the words found in at least ``per_mille`` of 1,000 prompts; each
    run of other words becomes one ``*``. Case and white space don't matter. ``outcomes``
    is the result of :func:`~sessionlens.operators.outcomes.prompt_outcomes`.
    """
    text = strip_ws(F.lower("full_text"))
    prompts = typed_prompts(history_lines).where(text != "").select("root", "uuid", F.split(text, f"[{WHITESPACE}]+").alias("words"))
    words = prompts.select("root", "uuid", F.posexplode("words").alias("pos", "word"))
    # Few words can be this common: 1000 / per_mille times the mean number of different words in a prompt.
    found = prompts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    total = prompts.agg(F.count("*").alias("prompts"))
    common = found.join(F.broadcast(total), 1000 * F.col("n") >= per_mille * F.col("prompts")).select("word", F.lit(True).alias("common"))
    marked = words.join(common, "word", "left").groupBy("root", "uuid").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.when(F.col("common"), F.col("word")).alias("word")))).alias("w"))
    first_of_run = F.filter("w", lambda x, i: x["word"].isNotNull() | (i == 0) | F.get("w", i - 1)["word"].isNotNull())
    template = F.array_join(F.transform(first_of_run, lambda x: F.coalesce(x["word"], F.lit("*"))), " ")

    work = outcomes.where("session_id is not null").select("root", "uuid", "session_id", "tool_calls_triggered", "failed_calls", "output_tokens")
    by_root = marked.select("root", "uuid", template.alias("template")).join(work, ["root", "uuid"], "left").groupBy("template", "root").agg(
        F.count("*").alias("prompts"), F.count("session_id").alias("matched"), F.sum("tool_calls_triggered").alias("tool_calls"),
        F.sum("failed_calls").alias("failed_calls"), F.sum("output_tokens").alias("output_tokens"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("matched", "tool_calls", "failed_calls", "output_tokens")]
    return by_root.groupBy("template").agg(F.sum("prompts").alias("prompts"), F.count("*").alias("roots"), *sums).where("prompts >= 2")
