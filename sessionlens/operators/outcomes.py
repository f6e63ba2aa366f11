"""What typed prompts set off: the replies, calls and tokens that followed each of them.

Prompt histories and transcripts are written apart from each other, so a prompt
finds its record by equal text and nearly equal time. The work of a record is
everything in its file up to the next typed one, which a running count tells
apart without a window over a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import epoch_micros, prompt_pattern, strip_ws, word_count
from ..plans.checkpoints import cut_lineage
from .ordering import running_count
from .records import message_rows, once, parse_transcript_lines, text_key
from .tables import TURN_BUCKET_LINES, last_results, typed_prompts


def typed_work(session_lines: DataFrame) -> DataFrame:
    """One row per typed record of the transcripts with the work up to the next one.

    Typed are records of the user outside side chains with a text and without
    tool results. ``calls``, ``failed_calls`` (whose last result in the file is
    an error), ``replies`` and ``output_tokens`` count assistant records.
    """
    records = parse_transcript_lines(session_lines, typed=True)
    # Used several times, so lines are parsed once and the few fields stored.
    records = cut_lineage(records.where(message_rows(records)).select(
        "file_path", "line_no", "shipped_at", "root", "session_id", "status", "rec_type", "msg_kind", "role", "is_sidechain", "ts",
        "typed_key", "output_tokens", "uses.tool_use_id", "results").withColumnRenamed("tool_use_id", "calls"))
    typed = F.when((F.col("role") == "user") & ~F.col("is_sidechain"), F.col("typed_key"))
    replied = F.col("role") == "assistant"
    rows = once(records.select(
        "file_path", "line_no", "shipped_at", "root", "session_id", "ts", typed.alias("typed_key"), replied.alias("reply"),
        F.when(replied, F.col("output_tokens")).otherwise(0).alias("output_tokens"),
        F.when(replied, F.col("calls")).alias("calls"))).drop("shipped_at")
    rows = running_count(rows, ["file_path"], F.floor(F.col("line_no") / TURN_BUCKET_LINES), [F.col("line_no")],
                         F.col("typed_key").isNotNull(), "entry").where("entry > 0")
    errors = last_results(records).where("result_error").select("file_path", "tool_use_id")
    failed = (rows.select("file_path", "entry", F.explode("calls").alias("tool_use_id"))
              .join(errors, ["file_path", "tool_use_id"]).groupBy("file_path", "entry").agg(F.count("*").alias("failed_calls")))
    begun = F.max(F.when(F.col("typed_key").isNotNull(), F.struct("root", "session_id", "line_no", "ts", "typed_key"))).alias("begun")
    work = rows.groupBy("file_path", "entry").agg(
        begun, F.sum(F.coalesce(F.size("calls"), F.lit(0))).alias("calls"), F.count_if("reply").alias("replies"),
        F.sum("output_tokens").alias("output_tokens"))
    return work.join(failed, ["file_path", "entry"], "left").select(
        "begun.*", "calls", F.coalesce("failed_calls", F.lit(0)).alias("failed_calls"), "replies", "output_tokens")


def prompt_outcomes(history_lines: DataFrame, session_lines: DataFrame, tolerance_s: float = 5.0) -> DataFrame:
    """One row per prompt of the histories, with the session it went to and the work it set off.

    A prompt belongs to a typed record of the same root with the same text,
    outer white space aside, strictly less than ``tolerance_s`` away: the
    nearest, then the one with most tool calls, then the smaller session id and
    line number. Without one, the session and the counts are null.
    """
    width = int(tolerance_s * 1_000_000)
    prompts = typed_prompts(history_lines).select(
        "root", "uuid", prompt_pattern(F.col("full_text")).alias("pattern"), word_count(F.col("full_text")).alias("word_count"),
        text_key(strip_ws(F.col("full_text"))).alias("typed_key"), epoch_micros(F.col("timestamp")).alias("at"))
    bucket = F.floor(F.col("at") / width)
    asked = prompts.select("root", "uuid", "typed_key", "at", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("bucket"))
    work = typed_work(session_lines).withColumn("work_at", epoch_micros(F.col("ts")))
    work = work.withColumn("bucket", F.floor(F.col("work_at") / width)).withColumn("fewer", -F.col("calls"))
    gap = F.abs(F.col("at") - F.col("work_at"))
    pairs = asked.join(work, ["root", "typed_key", "bucket"]).withColumn("gap", gap).where(F.col("gap") < width)
    found = pairs.groupBy("root", "uuid").agg(F.min(F.struct(
        "gap", "fewer", "session_id", "line_no", "calls", "failed_calls", "replies", "output_tokens")).alias("w"))
    return prompts.join(found, ["root", "uuid"], "left").select(
        "root", "uuid", "w.session_id", "pattern", "word_count", F.col("w.calls").alias("tool_calls_triggered"),
        "w.failed_calls", "w.replies", "w.output_tokens")
