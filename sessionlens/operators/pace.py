"""Where the time of a session goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import epoch_micros
from .records import message_rows

HOUR_MICROS = 3_600_000_000

# The fields of parsed records that a breakdown is made from.
RECORD_FIELDS = ("file_path", "line_no", "shipped_at", "session_id", "uuid", "status", "rec_type", "msg_kind", "role", "is_sidechain", "ts",
                 "results")


def time_breakdown(records: DataFrame, tool_calls: DataFrame) -> DataFrame:
    """Seconds and steps of each session by what it waited for.

    The time before a message belongs to what the message ends: ``model`` (a
    reply), ``tool`` (a result, with the tool's name), ``person`` (a typed
    message) or ``other``. The seconds of a session add up to its length from
    the first to the last message.
    """
    user = F.col("role") == "user"
    activity = (F.when(F.col("role") == "assistant", "model").when(user & (F.size("results") > 0), "tool")
                .when(user & ~F.col("is_sidechain"), "person").otherwise("other"))
    rows = records.where(message_rows(records)).select(
        F.coalesce("uuid", F.concat_ws("-", "session_id", F.col("line_no").cast("string"))).alias("uuid"),
        F.struct("shipped_at", "file_path", "line_no", "session_id", epoch_micros(F.col("ts")).alias("at"), activity.alias("activity"),
                 F.when(activity == "tool", F.get("results", F.lit(0))["tool_use_id"]).alias("tool_use_id")).alias("m"))
    kept = rows.groupBy("uuid").agg(F.min("m").alias("m")).select("m.*").where("at is not null")

    # A message follows the one before it in the same hour, or else the last one of an earlier hour.
    kept = kept.withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))
    hours = kept.groupBy("session_id", "hour").agg(F.max("at").alias("last"))
    hours = hours.select("session_id", "hour", F.lag("last").over(Window.partitionBy("session_id").orderBy("hour")).alias("earlier"))
    in_hour = Window.partitionBy("session_id", "hour").orderBy("at", "file_path", "line_no")
    steps = kept.join(hours, ["session_id", "hour"]).withColumn("before", F.coalesce(F.lag("at").over(in_hour), "earlier"))
    # Summed by call first, so results without an id don't meet in one task.
    per_call = steps.where("before is not null").groupBy("session_id", "activity", "tool_use_id").agg(
        F.count("*").alias("steps"), F.sum(F.col("at") - F.col("before")).alias("micros"))
    named = per_call.join(tool_calls.select("tool_use_id", "tool_name"), "tool_use_id", "left")
    return named.groupBy("session_id", "activity", "tool_name").agg(
        F.sum("steps").alias("steps"), (F.sum("micros") / 1e6).alias("seconds"))
