"""The seven warehouse tables as one lazily built bundle.

``Tables.from_lines`` wires the builders over line-level inputs; a table is
only planned when first used, and transcripts are parsed once per bundle.
``Tables.from_warehouse`` reads tables an ingest run already wrote.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import root_of
from ..operators import approx
from ..operators import tables as build
from ..operators.records import parse_transcript_lines
from ..sources.logs import CapturedLogs
from .checkpoints import cut_lineage

TABLE_NAMES = ("sessions", "messages", "tool_calls", "subagents", "file_access", "prompts", "daily_stats")


@dataclass
class LineInputs:
    """Line-level inputs of the builders (captured or scanned from files)."""

    session_lines: DataFrame
    subagent_lines: DataFrame
    history_lines: DataFrame
    stats_files: DataFrame
    log_files: DataFrame

    @classmethod
    def scanned(cls, spark: SparkSession, base: str, keep: str | None = None) -> "LineInputs":
        """Inputs read straight from a folder of developer roots. With ``keep``, a new
        folder, files are read once and their lines kept there."""
        from ..sources.logs import scan_log_folder
        return cls(**scan_log_folder(spark, base, keep))

    @classmethod
    def captured(cls, spark: SparkSession, folder: str) -> "LineInputs":
        src = CapturedLogs.in_folder(folder)
        return cls(src.sessions(spark), src.subagents(spark), src.history(spark), src.stats(spark),
                   src.listing(spark))

    def where(self, condition: Column) -> "LineInputs":
        """The inputs' rows whose ``file_path`` meets ``condition``."""
        return LineInputs(*(getattr(self, f.name).where(condition) for f in fields(self)))


@dataclass
class Tables:
    """The warehouse tables. Attributes are built on first access."""

    inputs: LineInputs | None = None
    persist: bool = False
    materialize: bool = False
    _given: dict = field(default_factory=dict)

    @classmethod
    def from_lines(cls, inputs: LineInputs, persist: bool = False, materialize: bool = False) -> "Tables":
        """Tables over line-level inputs. ``persist`` stores the parsed records
        and the most reused tables once, for a run that writes several tables;
        ``materialize`` checkpoints the parsed records once, so a report that
        combines several tables parses every line only once."""
        return cls(inputs=inputs, persist=persist, materialize=materialize)

    @classmethod
    def from_captured(cls, spark: SparkSession, folder: str, persist: bool = False,
                      materialize: bool = False) -> "Tables":
        return cls.from_lines(LineInputs.captured(spark, folder), persist, materialize)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Tables":
        """Tables given directly, e.g. read back from storage."""
        return cls(_given=dict(frames))

    @classmethod
    def from_warehouse(cls, spark: SparkSession, location: str) -> "Tables":
        """Tables written by :func:`sessionlens.plans.warehouse.ingest`."""
        from .warehouse import Warehouse
        wh = Warehouse(spark, location)
        return cls(_given={n: wh.table(n) for n in TABLE_NAMES if wh.has(n)})

    def _keep(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self.persist else df

    def _get(self, name: str, make) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self.inputs is None:
            raise ValueError(f"table {name} is not available")
        return make()

    def _records(self, lines: DataFrame) -> DataFrame:
        parsed = parse_transcript_lines(lines)
        if self.materialize:
            return cut_lineage(parsed, cache=True)
        return self._keep(parsed)

    def _session_fields(self, fields: tuple[str, ...]) -> DataFrame:
        """Parsed session records with at least ``fields``."""
        return self.session_records

    @cached_property
    def session_records(self) -> DataFrame:
        return self._records(self.inputs.session_lines)

    @cached_property
    def subagent_records(self) -> DataFrame:
        return self._records(self.inputs.subagent_lines)

    @cached_property
    def sessions(self) -> DataFrame:
        return self._get("sessions", lambda: self._keep(build.build_sessions(self._session_fields(build.SESSION_FIELDS))))

    @cached_property
    def messages(self) -> DataFrame:
        return self._get("messages", lambda: build.build_messages(self._session_fields(build.MESSAGE_FIELDS)))

    @cached_property
    def tool_calls(self) -> DataFrame:
        return self._get("tool_calls", lambda: self._keep(build.build_tool_calls(self._session_fields(build.CALL_FIELDS))))

    @cached_property
    def subagents(self) -> DataFrame:
        return self._get("subagents", lambda: build.build_subagents(self.subagent_records, self.tool_calls))

    @cached_property
    def file_access(self) -> DataFrame:
        return self._get("file_access", lambda: self._keep(build.build_file_access(self.tool_calls)))

    @cached_property
    def prompts(self) -> DataFrame:
        return self._get("prompts", lambda: build.build_prompts(self.inputs.history_lines))

    @cached_property
    def daily_stats(self) -> DataFrame:
        return self._get("daily_stats", lambda: build.build_daily_stats(self.inputs.stats_files))

    @cached_property
    def daily_reads(self) -> DataFrame:
        return self._get("daily_reads", lambda: approx.daily_reads(self.file_access))

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLE_NAMES)}")
        return getattr(self, name)

    def session_roots(self) -> DataFrame:
        """``(session_id, root)`` of every session."""
        return self.sessions.select("session_id", root_of(F.col("file_path")).alias("root"))

    def log_roots(self) -> DataFrame:
        """Developer roots that have a session transcript or a prompt history."""
        if self.inputs is None:
            return self.session_roots().select("root").distinct()
        return (self.inputs.session_lines.select(root_of(F.col("file_path")).alias("root"))
                .unionByName(self.inputs.history_lines.select(root_of(F.col("file_path")).alias("root")))
                .distinct())
