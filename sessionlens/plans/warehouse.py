"""The Parquet warehouse: ingest, incremental refresh, export, status and
read-only SQL.

Layout under the warehouse folder::

    <table>/v=<run id>/part=<month>/    what one run wrote of each month
    meta/v=<run id>/                    key/value rows; ``current_<table>``
                                        names the live versions of each month

A run writes new version folders and publishes the
new ``meta`` version last, so readers see either the old or the new set of
tables, never a mix, and a stopped run leaves the published tables untouched.
Re-running is safe: unpublished versions are simply never read. A refresh adds
files to the months of new rows and rewrites only months in which rows go.

Erasing a developer also deletes the versions that still hold their rows. The
``meta`` version that takes those out of use lists them as ``to_delete``, so a
stopped deletion is finished by the next run.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid as _uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expressions import file_stem, root_of
from ..operators import tables as build
from ..operators.records import spread
from ..sources.selection import count_skipped_by_age, select_log_files
from .checkpoints import cut_lineage, temporary_states
from .tables import TABLE_NAMES, LineInputs, Tables

SCHEMA_VERSION = "1"

KEEP_FIRST = {"messages": ["uuid"], "tool_calls": ["tool_use_id"], "prompts": ["root", "uuid"]}
KEEP_LAST = {"sessions": ["session_id"], "subagents": ["agent_id"], "daily_stats": ["root", "date"]}


TIME_COLUMNS = {"daily_reads": "day", "sessions": "first_message_at", "subagents": "started_at", "daily_stats": "date",
                "messages": "timestamp", "tool_calls": "timestamp", "file_access": "timestamp",
                "prompts": "timestamp"}


def merge_keep_first(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-if-absent: incoming rows whose key is not stored yet are added;
    stored rows win."""
    return existing.unionByName(not_stored(existing, incoming, keys))


def not_stored(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose key no existing row has."""
    return incoming.join(existing.select(*keys), keys, "left_anti")


def changed(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows that no existing row equals."""
    columns = incoming.columns
    row = F.to_json(F.struct(*columns))
    known = existing.select(*(F.col(k).alias(f"_{k}") for k in keys), row.alias("_row"))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return incoming.withColumn("_new", row).join(known, same & (F.col("_new") == F.col("_row")), "left_anti").select(columns)


def replace_rows(existing: DataFrame, gone: DataFrame, added: DataFrame, keys: list[str]) -> DataFrame:
    """``added`` instead of the existing rows whose ``keys`` are in ``gone``; null equals null."""
    gone = gone.select([F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return existing.join(gone, same, "left_anti").unionByName(added)


def merge_keep_last(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: incoming rows replace stored rows with the same key."""
    return replace_rows(existing, incoming, incoming, keys)


def _month(name: str) -> Column:
    """The part of table ``name`` that a row is stored in."""
    return F.coalesce(F.date_format(TIME_COLUMNS[name], "yyyy-MM"), F.lit("none"))


def _run_id(now: dt.datetime) -> str:
    return now.strftime("%Y%m%d%H%M%S%f") + "-" + _uuid.uuid4().hex[:8]


class Warehouse:
    """A warehouse folder. ``location`` may be any path Spark can write."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._meta: dict[str, str] | None = None
        self._written: set[str] = set()

    # ------------------------------------------------------------------ storage

    def meta(self) -> dict[str, str]:
        """The published key/value rows (empty for a new warehouse)."""
        if self._meta is None:
            self._meta = self._read_meta()
        return self._meta

    def _read_meta(self) -> dict[str, str]:
        path = os.path.join(self.location, "meta")
        try:
            df = self.spark.read.schema("key string, value string, v string").parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        latest = df.agg(F.max("v").alias("v")).collect()[0]["v"]
        if latest is None:
            return {}
        return {r["key"]: r["value"] for r in df.filter(F.col("v") == latest).collect()}

    def has(self, name: str) -> bool:
        return f"current_{name}" in self.meta()

    def table(self, name: str) -> DataFrame:
        """The published version of a table."""
        return self._read(name, self._layout(name))

    def _layout(self, name: str) -> dict[str, list[str]]:
        """The versions that hold a table's rows, by month."""
        return json.loads(self.meta().get(f"current_{name}", "{}"))

    def _folders(self, name: str, layout: dict[str, list[str]]) -> list[str]:
        return [os.path.join(self._version_path(name, v), f"part={part}") for part, versions in sorted(layout.items()) for v in versions]

    def _read(self, name: str, layout: dict[str, list[str]]) -> DataFrame:
        folders = self._folders(name, layout)
        if not folders:
            return self.spark.createDataFrame([], schemas.TABLES[name])
        return self.spark.read.schema(schemas.TABLES[name]).parquet(*folders)

    def last_ingest(self) -> str | None:
        return self.meta().get("last_ingest")

    def _version_path(self, name: str, version: str) -> str:
        return os.path.join(self.location, name, f"v={version}")

    def _write(self, name: str, df: DataFrame, version: str) -> dict[str, list[str]]:
        """Write rows as a new version and return its layout."""
        target = self._version_path(name, version)
        self._written.add(target)
        rows = df.select(*schemas.columns(schemas.TABLES[name])).withColumn("part", _month(name))
        rows.write.mode("errorifexists").partitionBy("part").parquet(target)
        folder, system = self._storage(target)
        names = [f.getPath().getName() for f in system.listStatus(folder)]
        return {n.removeprefix("part="): [version] for n in names if n.startswith("part=")}

    def _storage(self, path: str):
        """``path`` and its file system."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _replace(self, name: str, keys: list[str], gone: DataFrame, added: DataFrame, version: str) -> dict[str, list[str]]:
        """Store ``added`` instead of the rows whose ``keys`` are in ``gone``, and return the new layout.

        Only months with such rows are rewritten; to others, files are added.
        """
        layout = self._layout(name)
        same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
        named = gone.select(*(F.col(k).alias(f"_{k}") for k in keys))
        months = [r[0] for r in self.table(name).join(named, same, "left_semi").select(_month(name)).distinct().collect()]
        rewritten = self._read(name, {m: layout[m] for m in months})
        written = self._write(name, replace_rows(rewritten, gone, added.select(rewritten.columns), keys), version)
        merged = {m: [*(layout.get(m, []) if m not in months else []), *written.get(m, [])] for m in {*layout, *written}}
        return {m: versions for m, versions in merged.items() if versions}

    def _publish(self, layouts: dict[str, dict[str, list[str]]], run: str, now: dt.datetime, to_delete: list[str] | None = None) -> None:
        current = self.meta()
        rows = dict(current)
        if "file_access" in layouts:  # made from it when next used
            rows.pop("current_daily_reads", None)
        rows.update({f"current_{n}": json.dumps(v, sort_keys=True) for n, v in layouts.items()})
        if to_delete is not None:
            rows["to_delete"] = json.dumps(to_delete)
        rows["schema_version"] = SCHEMA_VERSION
        rows["last_ingest"] = now.isoformat(sep=" ")
        df = self.spark.createDataFrame(sorted(rows.items()), "key string, value string")
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(self.location, "meta", f"v={run}"))
        self._meta = None

    def write_table(self, name: str, df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
        """Store one table as a new version, publish it, and return the
        stored table."""
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        run = _run_id(now)
        self._publish({name: self._write(name, df, run)}, run, now)
        return self.table(name)

    # ------------------------------------------------------------------ ingest

    def ingest(self, inputs: LineInputs, since_days: float | None = None, project: str | None = None,
               now: dt.datetime | None = None, reset: bool = False) -> DataFrame:
        """Build the seven tables from line-level inputs and publish them.

        ``since_days`` and ``project`` select session transcripts (and their
        subagents) as in :func:`select_log_files`; histories and statistics
        are always read whole. With ``reset`` false, rows merge into the
        published tables: re-read transcripts replace their earlier rows,
        messages, calls and prompts keep existing keys, and sessions, subagents
        and daily stats are replaced by key. Months without such rows keep
        their files.
        Returns one row of run counts.
        """
        with temporary_states(self.spark):
            return self._ingest(inputs, since_days, project, now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), reset)

    def _ingest(self, inputs: LineInputs, since_days: float | None, project: str | None, now: dt.datetime, reset: bool) -> DataFrame:
        run = _run_id(now)
        files = select_log_files(inputs.log_files, since_days, project, now)
        chosen = files.select("file_path")
        # Spread first: the file filter below may run as a broadcast join at
        # runtime, which keeps the input's few splits.
        lines = spread(inputs.session_lines).join(chosen, "file_path", "left_semi")
        # Subagent transcripts live in a folder named after their session's file.
        sub_parent = F.regexp_replace("file_path", r"/([^/]*)/subagents/[^/]*$", "/$1.jsonl")
        sub_lines = spread(inputs.subagent_lines).withColumn("_parent", sub_parent) \
            .join(chosen.withColumnRenamed("file_path", "_parent"), "_parent", "left_semi").drop("_parent")
        fresh = Tables.from_lines(LineInputs(lines, sub_lines, inputs.history_lines, inputs.stats_files,
                                             inputs.log_files), persist=True)
        incoming = {n: fresh.table(n) for n in TABLE_NAMES}
        before = {"messages": 0, "tool_calls": 0}
        order = ["tool_calls", "sessions", "messages", "file_access", "subagents", "prompts", "daily_stats"]
        if reset or not self.has("sessions"):
            layouts = {name: self._write(name, incoming[name], run) for name in order}
        else:
            old = {n: self.table(n) for n in TABLE_NAMES}
            before = {n: old[n].count() for n in before}
            # Rows of re-read transcripts are replaced by their new copies.
            reread = files.select("session_id")
            for name in ("messages", "tool_calls"):
                incoming[name] = not_stored(old[name].join(reread, "session_id", "left_anti"), incoming[name], KEEP_FIRST[name])
            incoming["file_access"] = build.build_file_access(incoming["tool_calls"])
            incoming["prompts"] = not_stored(old["prompts"], incoming["prompts"], KEEP_FIRST["prompts"])
            layouts = {name: self._replace(name, ["session_id"], reread, incoming[name], run)
                       for name in ("tool_calls", "messages", "file_access")}
            for name, keys in {**KEEP_LAST, "prompts": KEEP_FIRST["prompts"]}.items():
                rows = incoming[name] if name == "prompts" else changed(old[name], incoming[name], keys)
                layouts[name] = self._replace(name, keys, rows, rows, run)
        counts = {n: self._read(n, layouts[n]).count() - before[n] for n in before}
        result = (fresh.sessions.count(), counts["messages"], counts["tool_calls"], files.count(),
                  count_skipped_by_age(inputs.log_files, since_days, project, now).collect()[0]["skipped"])
        self._publish(layouts, run, now)
        return self.spark.createDataFrame([result], schemas.RUN_COUNTS)

    # ------------------------------------------------------------------ erasing

    def erase(self, inputs: LineInputs, roots: list[str]) -> DataFrame:
        """Erase developers from all tables, as if their files had never been ingested.

        ``inputs`` are the lines the warehouse was built from. Rows of the
        given ``roots`` go; a message or call that another root's transcript
        also holds is read from there, so only such transcripts are parsed in
        full again. Readers see the tables as they were until all are written.
        Returns rows ``removed`` and ``remaining`` per table.

        Versions that hold erased rows are deleted if this object wrote them.
        Those of earlier runs are left to whoever manages the storage: they
        are returned by :meth:`to_delete` until they are gone.
        """
        old = {n: self.table(n) for n in TABLE_NAMES}
        before = {n: df.count() for n, df in old.items()}
        erased = root_of(F.col("file_path")).isin(roots)
        theirs = inputs.where(erased)
        session_of = F.regexp_extract("file_path", r"([^/]*)/subagents/[^/]*$", 1)
        with temporary_states(self.spark):
            gone = cut_lineage(theirs.session_lines.select(file_stem(F.col("file_path")).alias("session_id"))
                               .union(theirs.subagent_lines.select(session_of))
                               .union(old["sessions"].where(erased).select("session_id")).distinct())
            held = ([old[n].join(gone, "session_id", "left_semi") for n in ("sessions", "messages", "tool_calls", "subagents")]
                    + [old[n].where(F.col("root").isin(roots)) for n in ("prompts", "daily_stats")])
            if not all(df.isEmpty() for df in held):
                run = _run_id(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                in_use = {self._version_path(n, v) for n in schemas.TABLES for versions in self._layout(n).values() for v in versions}
                stale = in_use | self._written
                left = self._without(old, inputs.where(~erased), gone, roots)
                self._publish({name: self._write(name, df, run) for name, df in left.items()}, run, dt.datetime.fromisoformat(self.last_ingest()),
                              sorted(stale.union(self.to_delete())))
        self._delete_stale()
        after = {n: self.table(n).count() for n in TABLE_NAMES}
        return self.spark.createDataFrame([(n, before[n] - after[n], after[n]) for n in TABLE_NAMES],
                                          "table_name string, removed bigint, remaining bigint")

    def _without(self, old: dict[str, DataFrame], rest: LineInputs, gone: DataFrame, roots: list[str]) -> dict[str, DataFrame]:
        """The tables without the sessions ``gone`` and the rows of ``roots``."""
        lost = (old["messages"].join(gone, "session_id", "left_semi").select(F.col("uuid").alias("id"))
                .union(old["tool_calls"].join(gone, "session_id", "left_semi").select("tool_use_id")))
        records = build.parse_transcript_lines(rest.session_lines)
        calls = F.coalesce(F.transform("uses", lambda u: u["tool_use_id"]), F.array().cast("array<string>"))
        held = records.select("file_path", F.explode(F.array_append(calls, F.col("uuid"))).alias("id"))
        # Transcripts with copies of what goes; their own rows are built anew.
        shared = cut_lineage(held.join(lost, "id", "left_semi").select("file_path").union(
            rest.session_lines.select("file_path", file_stem(F.col("file_path")).alias("session_id"))
            .join(gone, "session_id", "left_semi").select("file_path")).distinct())
        fresh = Tables.from_lines(LineInputs(rest.session_lines.join(shared, "file_path", "left_semi"),
                                             rest.subagent_lines, rest.history_lines, rest.stats_files, rest.log_files))
        replaced = gone.union(shared.select(file_stem(F.col("file_path")))).distinct()
        out = {name: merge_keep_first(old[name].join(replaced, "session_id", "left_anti"), fresh.table(name), KEEP_FIRST[name])
               for name in ("messages", "tool_calls")}
        calls = out["tool_calls"] = cut_lineage(out["tool_calls"])
        agents = old["subagents"].join(gone, "session_id", "left_anti").drop("agent_type")
        out["subagents"] = agents.join(build.match_subagent_types(agents, calls), "agent_id", "left")
        out["file_access"] = build.build_file_access(calls)
        out["sessions"] = old["sessions"].where(~root_of(F.col("file_path")).isin(roots))
        return out | {n: old[n].where(~F.col("root").isin(roots)) for n in ("prompts", "daily_stats")}

    def to_delete(self) -> list[str]:
        """Folders that hold erased rows and are no longer in use."""
        return json.loads(self.meta().get("to_delete", "[]"))

    def _delete_stale(self) -> None:
        """Delete the stale versions that this object wrote, and keep the others on the list."""
        stale = self.to_delete()
        for path in self._written.intersection(stale):
            folder, system = self._storage(path)
            system.delete(folder, True)
            self._written.remove(path)
            stale.remove(path)
        if stale != self.to_delete():
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            self._publish({}, _run_id(now), dt.datetime.fromisoformat(self.last_ingest()), stale)

    # ------------------------------------------------------------------ reading out

    def export_table(self, name: str, fmt: str, path: str, as_of=None, days: int | None = None) -> str:
        """Write one table, optionally windowed on its time column, as CSV
        with a header, JSON lines or Parquet under ``path``."""
        if name not in TABLE_NAMES:
            raise ValueError(f"unknown table {name!r}")
        return export_frame(self.table(name), name, fmt, path, as_of, days)

    def table_status(self) -> DataFrame:
        """Rows, stored bytes and last ingest time per table."""
        meta = self.meta()
        rows = []
        frames = []
        for name in TABLE_NAMES:
            df = self.table(name)
            frames.append(df.agg(F.lit(name).alias("table_name"), F.count("*").cast("long").alias("rows")))
            rows.append((name, self._stored_bytes(name)))
        sizes = self.spark.createDataFrame(rows, "table_name string, stored_bytes bigint")
        u = frames[0]
        for f in frames[1:]:
            u = u.unionByName(f)
        last = meta.get("last_ingest")
        return u.join(sizes, "table_name").select(
            "table_name", "rows", "stored_bytes",
            F.lit(last).cast("timestamp_ntz").alias("last_ingest"))

    def _stored_bytes(self, name: str) -> int:
        folders = self._folders(name, self._layout(name))
        if not folders:
            return 0
        listing = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
            .load(folders).select("length")
        return int(listing.agg(F.coalesce(F.sum("length"), F.lit(0))).collect()[0][0])

    def register_views(self) -> None:
        for name in TABLE_NAMES:
            self.table(name).createOrReplaceTempView(name)

    def sql(self, text: str) -> DataFrame:
        """Run a read-only query over the tables (see :func:`read_only_sql`)."""
        self.register_views()
        return read_only_sql(self.spark, text)


def export_frame(df: DataFrame, name: str, fmt: str, path: str, as_of=None, days: int | None = None) -> str:
    """Write ``df`` (the table ``name``) as ``csv``, ``json`` or ``parquet``.

    CSV has a header and cannot hold arrays or maps, so those columns are
    written as JSON text.
    """
    from ..functions.window import Period
    if days is not None:
        df = df.filter(Period.of(as_of, days).contains(F.col(TIME_COLUMNS[name]).cast("timestamp_ntz")))
    target = os.path.join(path, name)
    if fmt == "csv":
        cols = [F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "map", "struct")
                else F.col(f.name) for f in df.schema.fields]
        df.select(*cols).write.mode("errorifexists").options(header="true", escape='"').csv(target)
    elif fmt == "json":
        df.write.mode("errorifexists").json(target)
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(target)
    else:
        raise ValueError(f"unknown format {fmt!r}; expected csv, json or parquet")
    return target


# Statements that may run: queries only.
_READ_ONLY_PLANS = ("Project", "Filter", "Aggregate", "Sort", "GlobalLimit", "LocalLimit", "Join", "Union",
                    "Window", "Distinct", "SubqueryAlias", "UnresolvedRelation", "With", "CTERelationDef",
                    "Deduplicate", "Expand", "Generate", "Offset", "Tail", "Pivot", "Unpivot", "Intersect",
                    "Except", "OneRowRelation", "LocalRelation", "UnresolvedInlineTable", "Sample",
                    "RepartitionByExpression", "Repartition", "UnresolvedHint", "ResolvedHint",
                    "UnresolvedSubqueryColumnAliases", "UnresolvedTableValuedFunction", "WithCTE",
                    "UnresolvedWith", "Range", "LateralJoin", "View", "InlineCTE", "UnresolvedHaving",
                    "WithWindowDefinition", "ExceptAll", "IntersectAll", "Except All", "Intersect All")


def read_only_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run ``text`` if it is a query; refuse anything that writes or changes
    state (DDL, DML, SET, cache commands...).

    The text is parsed by the session's own parser and its logical plan is
    inspected before anything runs, since ``spark.sql`` executes commands
    eagerly. A query is only resolved there, and refused if any expression of
    the resolved plan calls Java methods, however it was written.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    if not _is_query(parser.parsePlan(text)):
        raise PermissionError("only read-only queries are allowed")
    query = spark.sql(text)
    if _calls_java(query._jdf.queryExecution().analyzed()):
        raise PermissionError("queries may not call Java methods")
    return query


def _is_query(plan) -> bool:
    name = plan.nodeName()
    if name not in _READ_ONLY_PLANS:
        return False
    children = plan.children()
    for i in range(children.size()):
        if not _is_query(children.apply(i)):
            return False
    return True


def _each(items) -> Iterator:
    return (items.apply(i) for i in range(items.size()))


def _calls_java(plan) -> bool:
    """Whether an expression of ``plan``, its inputs or its subqueries is a call of a Java method."""
    def calls(expression) -> bool:
        return expression.nodeName() == "CallMethodViaReflection" or any(map(calls, _each(expression.children())))

    return (any(map(calls, _each(plan.expressions()))) or any(map(_calls_java, _each(plan.children())))
            or any(map(_calls_java, _each(plan.innerChildren()))))
