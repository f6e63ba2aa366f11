"""Joining large tables with tables that are small most of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that are broadcast at most, some tens of MB.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it has at most ``max_rows`` rows; else Spark shuffles it."""
    return F.broadcast(df) if df.count() <= max_rows else df
