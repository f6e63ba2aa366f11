"""Why calls fail, why files are read again, and which memory files went stale.

All of these look at details of tool calls that the warehouse tables leave out,
so they take records parsed with ``detail`` (see :mod:`sessionlens.operators.records`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import ordinal, running_count
from .records import message_rows
from .tables import TURN_BUCKET_LINES, first_uses, last_results, tool_uses

READING = ["Read", "read"]
CHANGING = ["Edit", "edit", "MultiEdit", "Write", "write"]
MEMORY_FILE = "/CLAUDE.md"


def failure_kinds(records: DataFrame) -> DataFrame:
    """Failed calls by tool and kind of message (see :func:`~sessionlens.operators.records.failure_kind`),
    with the sessions they occurred in and the times of the first and the last."""
    calls = first_uses(records, "src_file", "session_id", "tool_name", "timestamp")
    errors = last_results(records, "kind").where("result_error").withColumnRenamed("file_path", "src_file")
    # Sessions are counted from one row for each, so no distinct count is needed.
    in_session = calls.join(errors, ["src_file", "tool_use_id"]).groupBy("tool_name", "kind", "session_id").agg(
        F.count("*").alias("failures"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    return in_session.groupBy("tool_name", "kind").agg(
        F.sum("failures").alias("failures"), F.count("*").alias("sessions"),
        F.min("first").alias("first_failed_at"), F.max("last").alias("last_failed_at"))


def reread_causes(records: DataFrame) -> DataFrame:
    """Reads of a file that the same transcript had read before, with what made them needed.

    Failed reads and failed changes don't count. ``cause`` is the first that
    holds since the previous read: ``cleared`` (the context was cleared or
    compacted), ``changed`` (the file was), ``other_part`` (another part was
    read), else ``avoidable``. A call copied into several transcripts gives one row,
    from the copy shipped first.
    """
    file, path, place = ["src_file"], ["src_file", "input_path"], [F.col("line_no"), F.col("pos")]
    bucket = F.floor(F.col("line_no") / TURN_BUCKET_LINES)
    uses = tool_uses(records).where(F.col("tool_name").isin(READING + CHANGING) & F.col("input_path").isNotNull()).select(
        *path, "line_no", "pos", "session_id", "tool_use_id", F.col("tool_name").isin(CHANGING).alias("change"), "part").distinct()
    results = last_results(records).withColumnRenamed("file_path", "src_file")
    good = uses.join(results, ["src_file", "tool_use_id"], "left").where("not coalesce(result_error, false)")
    reads = running_count(good, path, bucket, place, F.col("change"), "changes").where("not change")
    clears = records.where(message_rows(records) & (F.col("role") == "user") & ~F.col("is_sidechain") & F.col("clears")).select(
        F.col("file_path").alias("src_file"), "line_no", F.lit(-1).cast("long").alias("pos")).distinct()
    marked = reads.withColumn("clear", F.lit(False)).unionByName(clears.withColumn("clear", F.lit(True)), allowMissingColumns=True)
    reads = running_count(marked, file, bucket, place, F.col("clear"), "clears").where("not clear")
    reads = ordinal(reads, path, bucket, place, "n")

    before = reads.select(*path, (F.col("n") + 1).alias("n"), F.col("tool_use_id").alias("previous_id"),
                          F.struct("clears", "changes", "part").alias("before"))
    cause = (F.when(F.col("clears") > F.col("before.clears"), "cleared").when(F.col("changes") > F.col("before.changes"), "changed")
             .when(F.col("part") != F.col("before.part"), "other_part").otherwise("avoidable"))
    kept = first_uses(records, "src_file", "line_no", "pos")
    return reads.join(before, [*path, "n"]).join(kept, ["tool_use_id", "src_file", "line_no", "pos"], "left_semi").select(
        "tool_use_id", "session_id", F.col("input_path").alias("file_path"), "previous_id", cause.alias("cause"),
        F.coalesce("result_length", F.lit(0)).cast("long").alias("characters"))


def memory_file_drift(records: DataFrame, file_access: DataFrame) -> DataFrame:
    """Project memory files with their last update and the use of their folder since.

    Each access belongs to the memory file of the nearest folder above it.
    Accesses to memory files themselves, and those without a time, are left out.
    """
    used = file_access.where("timestamp is not null").select("file_path", "session_id", "timestamp")
    is_memory = F.col("file_path").endswith(MEMORY_FILE)
    folder = F.expr(f"left(file_path, length(file_path) - {len(MEMORY_FILE)})")
    memory = used.where(is_memory).select(F.col("file_path").alias("memory_file"), folder.alias("folder")).distinct()
    calls = first_uses(records, "src_file", "tool_name", "input_path", "timestamp").where(
        F.col("tool_name").isin(CHANGING) & F.col("input_path").endswith(MEMORY_FILE))
    results = last_results(records).withColumnRenamed("file_path", "src_file")
    updates = (calls.join(results, ["src_file", "tool_use_id"], "left").where("not coalesce(result_error, false)")
               .groupBy(F.col("input_path").alias("memory_file")).agg(F.max("timestamp").alias("last_updated_at")))
    memory = memory.join(updates, "memory_file", "left")

    # Folders are looked up once for each path, by the path itself and everything above it.
    parts = F.split("file_path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    paths = used.where(~is_memory).select("file_path").distinct().select("file_path", F.explode(above).alias("folder"))
    owner = F.max_by(F.struct("memory_file", "last_updated_at"), F.length("folder")).alias("owner")
    owned = paths.join(memory, "folder").groupBy("file_path").agg(owner).select("file_path", "owner.*")
    since = used.join(owned, "file_path").where("last_updated_at is null or timestamp > last_updated_at")
    use = since.groupBy("memory_file", "session_id").agg(F.count("*").alias("n"), F.max("timestamp").alias("last")).groupBy(
        "memory_file").agg(F.sum("n").alias("accesses"), F.count("*").alias("sessions"), F.max("last").alias("last_used_at"))
    return memory.join(use, "memory_file", "left").select(
        "memory_file", "last_updated_at", F.coalesce("accesses", F.lit(0)).alias("accesses_since"),
        F.coalesce("sessions", F.lit(0)).alias("sessions_since"), "last_used_at")
