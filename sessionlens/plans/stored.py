"""Warehouse tables that are built once and then read from storage.

Reports need a few small columns, while the raw lines hold whole messages. So
each table is written when a report first asks for it, and that report and all
later ones scan only the stored columns they use.
"""

from __future__ import annotations

import os
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tables as build
from ..operators.records import parse_transcript_lines
from ..sources.logs import CapturedLogs
from .checkpoints import checkpoint_dir, cut_lineage, temporary_states
from .tables import LineInputs, Tables
from .warehouse import Warehouse

_FIELDS = {"sessions": build.SESSION_FIELDS, "messages": build.MESSAGE_FIELDS, "tool_calls": build.CALL_FIELDS}


class StoredTables(Tables):
    """The tables of ``warehouse``; those it lacks are built from ``inputs`` on first use."""

    def __init__(self, inputs: LineInputs, warehouse: Warehouse):
        super().__init__(inputs=inputs)
        self.warehouse = warehouse
        self._parsed: DataFrame | None = None

    @classmethod
    def from_captured(cls, spark: SparkSession, folder: str) -> "StoredTables":
        """Tables of the captured logs in ``folder``. They are kept in the
        session's checkpoint folder and built anew when a captured file changes."""
        kept = os.path.join(checkpoint_dir(spark), "sessionlens", f"tables-{_state_of(spark, folder)}")
        return cls(LineInputs.captured(spark, folder), Warehouse(spark, kept))

    def build(self, *names: str) -> "StoredTables":
        """Build those of the tables ``names`` that are not stored yet, parsing transcripts
        once for all of them. Other tables are still built on first use."""
        missing = [n for n in names if not self.warehouse.has(n)]
        if len(missing) > 1:
            with temporary_states(self.warehouse.spark):
                self._from_one_parse(missing)
        return self

    def records(self, columns: tuple[str, ...], *names: str) -> DataFrame:
        """Parsed session records with ``columns``, stored. Those of the tables ``names``
        that are not stored yet are built from the same parse."""
        missing = [n for n in names if not self.warehouse.has(n)]
        if not missing:
            return self._session_fields(columns)
        # The tables need wider records than the caller, which are deleted when the tables are stored.
        with temporary_states(self.warehouse.spark) as keep:
            return keep(self._from_one_parse(missing, columns).select(*columns))

    def _from_one_parse(self, names: list[str], columns: tuple[str, ...] = ()) -> DataFrame:
        """Build the tables ``names`` and return the records they were built from, which have ``columns`` too."""
        fields = dict.fromkeys([*columns, *(f for n in names for f in _FIELDS[n])])
        self._parsed = parsed = self._session_fields(tuple(fields))
        try:
            for name in names:
                self.table(name)
        finally:
            self._parsed = None
        return parsed

    def _session_fields(self, fields: tuple[str, ...]) -> DataFrame:
        # A table's build uses the parsed records several times, but few of their fields.
        if self._parsed is not None:
            return self._parsed
        return cut_lineage(parse_transcript_lines(self.inputs.session_lines).select(*fields))

    def _get(self, name: str, make) -> DataFrame:
        if not self.warehouse.has(name):
            with temporary_states(self.warehouse.spark):
                self.warehouse.write_table(name, make())
        return self.warehouse.table(name)


def _state_of(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of the captured files; their contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(list(astuple(CapturedLogs.in_folder(folder)))))
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(digest).alias("state")).first()["state"].lower()
