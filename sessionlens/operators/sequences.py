"""What follows what within a session: chains of tools and runs of failures.

Sessions can hold very many calls, so neighbours are found by position or by a
running count (see :mod:`sessionlens.operators.ordering`), never with a window
over a whole session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import epoch_micros
from ..functions.window import windowed
from .ordering import ordinal, running_count

HOUR_MICROS = 3_600_000_000


def _hour():
    return F.floor(epoch_micros(F.col("timestamp")) / HOUR_MICROS)


def tool_chains(tool_calls: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Which tools follow which within a session (by time, then id).

    Per pair: ``steps``, distinct ``sessions``, the share of all steps from
    ``tool_name`` in percent, and how often the following call failed.
    """
    calls = ordinal(windowed(tool_calls, "timestamp", as_of, days)
                    .select("session_id", "timestamp", "tool_use_id", "tool_name", "result_error"),
                    ["session_id"], _hour(), [F.col("timestamp"), F.col("tool_use_id")], "n")
    following = calls.select("session_id", (F.col("n") - 1).alias("n"), F.col("tool_name").alias("next_tool"),
                             F.col("result_error").alias("next_error"))
    in_session = calls.join(following, ["session_id", "n"]).groupBy("tool_name", "next_tool", "session_id").agg(
        F.count("*").alias("steps"), F.count_if("next_error").alias("next_errors"))
    pairs = in_session.groupBy("tool_name", "next_tool").agg(
        F.sum("steps").alias("steps"), F.count("*").alias("sessions"), F.sum("next_errors").alias("next_errors"))
    totals = pairs.groupBy("tool_name").agg(F.sum("steps").alias("all_steps"))
    return pairs.join(totals, "tool_name").select(
        "tool_name", "next_tool", "steps", "sessions", (100 * F.col("steps") / F.col("all_steps")).alias("share_pct"),
        "next_errors")


def tool_error_streaks(tool_calls: DataFrame, min_failures: int = 2) -> DataFrame:
    """Runs of at least ``min_failures`` failed calls of one tool in a session,
    whatever other tools did in between, and the call that ended each run.

    ``success_input`` and ``succeeded_at`` are null for a run that nothing ended.
    Calls without a time are left out.
    """
    keys = ["session_id", "tool_name"]
    calls = running_count(tool_calls.filter(F.col("timestamp").isNotNull())
                          .select(*keys, "timestamp", "tool_use_id", "input_summary", "result_error"),
                          keys, _hour(), [F.col("timestamp"), F.col("tool_use_id")], ~F.col("result_error"), "successes")
    # Failures with the same number of successes before them form a run; the next success ends it.
    runs = calls.filter("result_error").groupBy(*keys, "successes").agg(
        F.min_by("tool_use_id", F.struct("timestamp", "tool_use_id")).alias("first_tool_use_id"),
        F.count("*").alias("failures"), F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("last_failed_at")).filter(F.col("failures") >= min_failures)
    ends = calls.filter("not result_error").select(
        *keys, (F.col("successes") - 1).alias("successes"), F.col("input_summary").alias("success_input"),
        F.col("timestamp").alias("succeeded_at"))
    return runs.join(ends, [*keys, "successes"], "left").select(
        *keys, "first_tool_use_id", "failures", "started_at", "last_failed_at", "success_input", "succeeded_at")
