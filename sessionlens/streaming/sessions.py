"""Keep session tables current from transcript lines arriving as a stream.

Lines may arrive late (days after their record time), in any batch sizes,
and re-shipped more than once. Each micro-batch is handled by
``foreachBatch``:

1. the new lines are parsed into records (the same parser as batch ingest)
   and de-duplicated on ``(file_path, line_no)`` against the records already
   stored, looking only at the hash buckets the batch touches;
2. the new records are written to a new attempt folder of the batch; the
   batch counts once its meta rows name that folder, so a restart after a
   stop writes a fresh attempt and neither loses nor double-counts lines;
3. sessions are rebuilt from the stored records with the batch builders, only
   for the transcripts the batch touched, and merged into the previous version;
4. a small ``meta`` version naming the live tables is written last.

Hourly tool errors are kept by :mod:`sessionlens.streaming.hourly`.
Progress is tracked by Spark's streaming checkpoint.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from ..operators import tables as build
from ..operators.records import once, parse_transcript_lines

BUCKETS = 64
SESSION_COLUMNS = ["session_id", "project_path", "first_message_at", "last_message_at", "message_count",
                   "tool_call_count", "tool_error_count", "total_input_tokens", "total_output_tokens",
                   "primary_model", "summary"]


def _bucket(col: str = "file_path"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


class StreamStore:
    """Stored records and derived tables of one stream, under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _path(self, *parts: str) -> str:
        return os.path.join(self.location, *parts)

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def _committed(self, key: str, before_batch: int | None = None) -> DataFrame | None:
        """Meta rows of ``key``: the latest committed attempt of each batch."""
        m = self._read(self._path("meta"))
        if m is None:
            return None
        m = m.filter(F.col("key") == key)
        if before_batch is not None:
            m = m.filter(F.col("batch") < before_batch)
        return m.groupBy("batch").agg(F.max_by("value", "attempt").alias("value"))

    def records(self, before_batch: int | None = None) -> DataFrame | None:
        """Stored records of committed batches (before ``before_batch`` if given)."""
        committed = self._committed("records", before_batch)
        paths = [r["value"] for r in committed.collect()] if committed is not None else []
        if not paths:
            return None
        return (self.spark.read.option("basePath", self._path("records")).parquet(*paths)
                .drop("batch", "attempt"))

    def table(self, name: str, before_batch: int | None = None) -> DataFrame | None:
        """The latest version of a derived table (of a batch before
        ``before_batch`` when given)."""
        committed = self._committed(name, before_batch)
        if committed is None:
            return None
        row = committed.orderBy(F.desc("batch")).limit(1).collect()
        return self.spark.read.parquet(row[0]["value"]) if row else None

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of captured lines into the store.

        Every attempt writes new folders; the batch counts once its meta rows
        are written, and a replay after a stop simply writes another attempt
        whose meta supersedes the earlier one.
        """
        attempt = new_attempt()
        parsed = once(parse_transcript_lines(lines)).withColumn("bucket", _bucket())
        old = self.records(before_batch=batch_id)
        if old is not None:
            touched = parsed.select("bucket").distinct()
            seen = old.join(touched, "bucket", "left_semi").select("file_path", "line_no")
            parsed = parsed.join(seen, ["file_path", "line_no"], "left_anti")
        target = self._path("records", f"batch={batch_id}", f"attempt={attempt}")
        parsed.write.partitionBy("bucket").parquet(target)
        outputs = {"records": target}

        # A batch of nothing but re-shipped lines writes no data files.
        new = self.spark.read.schema(parsed.schema).parquet(target)
        earlier = [old] if old is not None else []
        stored = earlier[0].unionByName(new, allowMissingColumns=True) if earlier else new
        files = new.select("file_path").distinct()
        rebuilt = build.build_sessions(stored.join(files, "file_path", "left_semi").drop("batch", "bucket"))
        previous = self.table("sessions", before_batch=batch_id)
        if previous is not None:
            rebuilt = previous.join(files, "file_path", "left_anti").unionByName(rebuilt)
        out = self._path("sessions", f"batch={batch_id}", f"attempt={attempt}")
        rebuilt.write.parquet(out)
        self.commit(outputs | {"sessions": out}, batch_id, attempt)

    def commit(self, outputs: dict[str, str], batch_id: int, attempt: str) -> None:
        """Make the folders that an attempt wrote count, by the name of what they hold."""
        meta = self.spark.createDataFrame([(k, v) for k, v in outputs.items()], "key string, value string") \
            .withColumn("batch", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
        meta.coalesce(1).write.parquet(self._path("meta", f"b={batch_id}-{attempt}"))


def new_attempt() -> str:
    """A name that sorts after those of earlier attempts."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def started(batches: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    """Start a query that hands every micro-batch to ``each``, on what is there now or every minute."""
    writer = batches.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def maintain(lines: DataFrame, location: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a streaming query folding ``lines`` (a streaming DataFrame of
    captured transcript lines) into the store at ``location``."""
    return started(lines, StreamStore(lines.sparkSession, location).apply, checkpoint, available_now)


def current_sessions(spark: SparkSession, location: str) -> DataFrame:
    """The maintained sessions table."""
    t = StreamStore(spark, location).table("sessions")
    if t is None:
        raise ValueError("the stream has not produced a sessions table yet")
    return t.select(*SESSION_COLUMNS)
