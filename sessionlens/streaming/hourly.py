"""Hourly tool errors, kept current by what each micro-batch changes.

A result may arrive days after its call and turn it into a failure, and a call
may turn up in a transcript that was shipped earlier. So the stream keeps what was seen
of each call, and every batch writes only the changes to the hourly counts.
Lines that are shipped again change no count.

The state holds every call ever seen. For large streams let RocksDB hold it, with
``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.expressions import EPOCH, epoch_micros, ntz
from ..operators.records import message_rows, parse_transcript_lines
from .sessions import StreamStore, new_attempt, started

HOUR_MICROS = 3_600_000_000
CHANGES = "hour bigint, tool_name string, calls bigint, errors bigint"
#: After so many batches their changes are merged, so few folders are read.
MERGE_EVERY = 50


def _hour(ts):
    # Counted from the epoch, as truncating would pass through the session's time zone.
    return F.floor(epoch_micros(ts) / HOUR_MICROS)


def _with_times(counts: DataFrame) -> DataFrame:
    return counts.withColumn("hour", F.timestamp_add("HOUR", "hour", ntz(EPOCH)))


def hourly_tool_errors(tool_calls: DataFrame) -> DataFrame:
    """Calls and failures per hour (timestamp truncated) and tool name."""
    c = tool_calls.filter(F.col("timestamp").isNotNull())
    return _with_times(c.groupBy(_hour(F.col("timestamp")).alias("hour"), "tool_name").agg(
        F.count("*").alias("calls"), F.count_if("result_error").alias("errors")))


def call_events(lines: DataFrame) -> DataFrame:
    """Calls and results in the lines, by ``tool_use_id``. Results have no ``tool_name``."""
    records = parse_transcript_lines(lines)
    calls = F.transform("uses", lambda u: F.struct(u["tool_use_id"].alias("tool_use_id"), u["pos"].alias("pos"),
                                                   u["tool_name"].alias("tool_name"), F.lit(False).alias("is_error")))
    results = F.transform("results", lambda r: F.struct(r["tool_use_id"].alias("tool_use_id"), r["pos"].alias("pos"),
                                                        F.lit(None).cast("string").alias("tool_name"), r["is_error"].alias("is_error")))
    events = F.when(F.col("role") == "assistant", calls).when(F.col("role") == "user", results)
    return records.where(message_rows(records)).select(
        "file_path", "line_no", epoch_micros(F.col("shipped_at")).alias("shipped"), _hour(F.col("ts")).alias("hour"),
        F.explode(events).alias("e")).select("file_path", "line_no", "shipped", "hour", "e.*")


def count_changes(events: DataFrame) -> DataFrame:
    """What a micro-batch of a stream of :func:`call_events` changes in the hourly counts.

    Each event is kept with the time of its batch. So a call touched by a batch is
    counted twice: off as it was before, and on as it is now.
    """
    now = F.current_timestamp()  # the same for a whole batch, also when it is run again
    event = F.struct("shipped", "file_path", "line_no", "pos", "hour", "tool_name", "is_error", "seen")
    calls = events.withColumn("seen", now).groupBy("tool_use_id").agg(F.collect_set(event).alias("all")).withColumn("now", now)
    before = F.filter("all", lambda e: e["seen"] != F.col("now"))
    states = calls.select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("all").alias("events")),
                                            F.struct(F.lit(-1).alias("sign"), before.alias("events")))).alias("s")).select("s.*")
    # The copy shipped first counts, with its transcript's last result.
    used = states.withColumn("use", F.array_min(F.filter("events", lambda e: e["tool_name"].isNotNull()))).where("use.hour is not null")
    results = F.filter("events", lambda e: e["tool_name"].isNull() & (e["file_path"] == F.col("use.file_path")))
    last = F.array_max(F.transform(results, lambda e: F.struct(e["line_no"], e["pos"], e["is_error"].alias("is_error"))))
    return used.select("use.hour", "use.tool_name", F.col("sign").cast("long").alias("calls"),
                       F.when(last["is_error"], F.col("sign")).otherwise(0).cast("long").alias("errors"))


def _total(changes: DataFrame) -> DataFrame:
    return changes.groupBy("hour", "tool_name").agg(F.sum("calls").alias("calls"), F.sum("errors").alias("errors")).where("calls != 0 or errors != 0")


class HourlyStore(StreamStore):
    """Changes to the hourly counts by batch, merged now and then."""

    def changes(self, before_batch: int | None = None) -> DataFrame | None:
        """The last merged counts and all changes since."""
        merged, single = (self._committed(key, before_batch) for key in ("merged", "changes"))
        if merged is None:
            return None
        last = merged.orderBy(F.desc("batch")).limit(1).collect()
        since = single.where(F.col("batch") > (last[0]["batch"] if last else -1)).collect()
        return self.spark.read.schema(CHANGES).parquet(*(r["value"] for r in [*last, *since]))

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Store the changes of one micro-batch."""
        attempt, key = new_attempt(), "changes"
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            earlier, key = self.changes(before_batch=batch_id), "merged"
            changes = changes if earlier is None else changes.unionByName(earlier)
        out = os.path.join(self.location, key, f"batch={batch_id}", f"attempt={attempt}")
        _total(changes).write.parquet(out)
        self.commit({key: out}, batch_id, attempt)


def maintain_hourly_tool_errors(lines: DataFrame, location: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a streaming query that keeps the hourly counts of ``lines`` (a streaming
    DataFrame of captured transcript lines) at ``location``."""
    return started(count_changes(call_events(lines)), HourlyStore(lines.sparkSession, location).apply, checkpoint, available_now, "update")


def current_hourly_tool_errors(spark: SparkSession, location: str) -> DataFrame:
    """The maintained hourly tool-error table."""
    changes = HourlyStore(spark, location).changes()
    if changes is None:
        raise ValueError("the stream has not produced an hourly table yet")
    return _with_times(_total(changes))
