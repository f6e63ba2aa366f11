"""Readers for raw session logs.

Logs reach the warehouse in one of two shapes:

* **captured lines** - a log collector ships every line of every transcript,
  prompt history and statistics document as a row (``file_path``, ``line_no``,
  ``line``, ``shipped_at``), plus a listing of the files it saw;
* **raw files** - the assistant's own folder tree of JSON-lines files.

Both are turned into the same line-level DataFrames, so every builder works on
either. Schemas are declared, never inferred.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import EPOCH, ntz
from .selection import transcript_files

LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("shipped_at", T.TimestampNTZType(), False),
])

STATS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("modified_at", T.TimestampNTZType(), False),
    T.StructField("doc", T.StringType(), False),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("modified_at", T.TimestampNTZType(), False),
])


def utc_wall_clock(ts):
    """An instant (``timestamp``) as its UTC wall-clock ``timestamp_ntz``.

    Independent of the session time zone.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), ntz(EPOCH))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType == T.TimestampNTZType():
            # Captured tables may store microsecond timestamps with or without a
            # zone flag; compare them as wall-clock UTC either way.
            src = df.schema[f.name].dataType
            if src == T.TimestampType():
                c = utc_wall_clock(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass(frozen=True)
class CapturedLogs:
    """Locations of the captured-line tables of one collection."""

    session_lines: str
    subagent_lines: str
    history_lines: str
    stats_files: str
    log_files: str

    @classmethod
    def in_folder(cls, folder: str) -> "CapturedLogs":
        """The five tables stored as ``<folder>/<name>.parquet``."""
        names = ("session_lines", "subagent_lines", "history_lines", "stats_files", "log_files")
        return cls(*(os.path.join(folder, f"{n}.parquet") for n in names))

    def sessions(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.session_lines, LINES_SCHEMA)

    def subagents(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.subagent_lines, LINES_SCHEMA)

    def history(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.history_lines, LINES_SCHEMA)

    def stats(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.stats_files, STATS_SCHEMA)

    def listing(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.log_files, LISTING_SCHEMA)


def scan_jsonl(spark: SparkSession, pattern: str, base: str | None = None, keep: str | None = None) -> DataFrame:
    """Read JSON-lines files into captured-line rows.

    ``line_no`` is the 0-based position of the line in its file, blank lines
    included, numbered per file split (see below), so a very large file is
    spread over many tasks. ``base`` is removed from the front of each
    path so file paths read ``<root>/projects/...``. A pattern with no match
    gives no rows, and neither does a file that vanished or can't be read (see
    :func:`scan_listed`). Invalid bytes are replaced. ``shipped_at`` is the
    file's modification time.

    Lines are numbered from sizes of splits, so each use of the result reads
    the files twice. With ``keep``, a new folder, they are read once, now, and
    their lines kept there; files that grow later change nothing.
    """
    try:
        raw = spark.read.options(ignoreMissingFiles="true", ignoreCorruptFiles="true").text(pattern)
    except Exception as exc:  # a glob with no match raises PATH_NOT_FOUND
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LINES_SCHEMA)
        raise
    path = _decoded_path(F.col("_metadata.file_path"))
    if base is not None:
        prefix = base.rstrip("/") + "/"
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    df = raw.select(
        path.alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.make_valid_utf8("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    if keep is not None:
        df.write.mode("errorifexists").parquet(keep)
        df = spark.read.schema(df.schema).parquet(keep)
    # A split is read by one task in order, so its rows carry consecutive ids.
    # Each split's first id and size come from a small aggregate (one row per
    # split); the lines before a split are the sizes of the file's earlier
    # splits. No window ever spans a whole file.
    splits = df.groupBy("file_path", "_block").agg(F.min("_seq").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return df.join(splits, ["file_path", "_block"]).select(
        "file_path",
        (F.col("_offset") + F.col("_seq") - F.col("_first")).cast("long").alias("line_no"),
        "line",
        utc_wall_clock(F.col("_mtime")).alias("shipped_at"),
    )


def scan_listed(spark: SparkSession, listing: DataFrame, base: str) -> DataFrame:
    """The lines (``file_path``, ``line_no``, ``line``) of the session transcripts in ``listing``.

    ``base`` is the folder that holds the developer roots. A listed file that
    is gone, empty or can't be read gives one row with null ``line_no`` and ``line``.
    """
    listed = transcript_files(listing).select("file_path").distinct()
    lines = scan_jsonl(spark, f"{base.rstrip('/')}/*/projects/*/*.jsonl", base).drop("shipped_at")
    return listed.join(lines, "file_path", "left")


def _decoded_path(col):
    """``_metadata.file_path`` is a URI; decode it, keeping a literal ``+``."""
    p = F.regexp_replace(col, r"^file:(//)?", "")
    return F.url_decode(F.replace(p, F.lit("+"), F.lit("%2B")))


def scan_stats_documents(spark: SparkSession, pattern: str, base: str | None = None) -> DataFrame:
    """Read whole statistics documents, one row per file."""
    try:
        raw = spark.read.text(pattern, wholetext=True)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], STATS_SCHEMA)
        raise
    path = _decoded_path(F.col("_metadata.file_path"))
    if base is not None:
        prefix = base.rstrip("/") + "/"
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return raw.select(
        path.alias("file_path"),
        utc_wall_clock(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.col("value").alias("doc"),
    )


def list_log_files(spark: SparkSession, base: str) -> DataFrame:
    """File listing of a log folder tree (paths relative to ``base``).

    Uses the binary-file source for its metadata only; file contents are never
    selected, so they are not read.
    """
    pattern = os.path.join(base, "*")
    try:
        raw = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "true")
               .load(pattern))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise
    prefix = base.rstrip("/") + "/"
    path = _decoded_path(F.col("path"))
    return raw.select(
        F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path).alias("file_path"),
        F.col("length").cast("long").alias("size_bytes"),
        utc_wall_clock(F.col("modificationTime")).alias("modified_at"),
    )


def scan_log_folder(spark: SparkSession, base: str, keep: str | None = None) -> dict[str, DataFrame]:
    """All five line-level inputs of a folder holding developer roots.

    Layout under each root: ``projects/<project>/<session>.jsonl``,
    ``projects/<project>/<session>/subagents/agent-<id>.jsonl``,
    ``history.jsonl`` and ``stats-cache.json``. ``keep`` as in :func:`scan_jsonl`.
    """
    b = base.rstrip("/")

    def lines(name: str, pattern: str) -> DataFrame:
        return scan_jsonl(spark, f"{b}/{pattern}", b, keep and os.path.join(keep, name))

    return {
        "session_lines": lines("session_lines", "*/projects/*/*.jsonl"),
        "subagent_lines": lines("subagent_lines", "*/projects/*/*/subagents/*.jsonl"),
        "history_lines": lines("history_lines", "*/history.jsonl"),
        "stats_files": scan_stats_documents(spark, f"{b}/*/stats-cache.json", b),
        "log_files": list_log_files(spark, b),
    }
