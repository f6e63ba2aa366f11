"""Cutting long lineage with tables in the shared checkpoint folder.

Iterative jobs store their state between steps, so each plan stays short and a
lost executor only recomputes one step. States are Parquet tables in the folder
the cluster configures as ``spark.checkpoint.dir``; nothing is kept on
executor-local disks. A job that stores many states deletes them when its
result is stored (:func:`temporary_states`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Paths of the states that the innermost open block of ``temporary_states`` deletes.
_open_states: ContextVar[list[str] | None] = ContextVar("open_states", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``
    when the context has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of each query inside the block as soon as it ends."""
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def cut_lineage(df: DataFrame, cache: bool = False) -> DataFrame:
    """Store ``df`` in the checkpoint folder, computing it once, and return the stored table.

    Rows may come back in another order and in other partitions. With
    ``cache`` the table is also held in the executors' storage for as long as
    they have room.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/state-{uuid.uuid4().hex}"
    states = _open_states.get()
    if states is not None:
        states.append(path)
    with _shuffles_dropped(spark):
        df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    return stored.persist(StorageLevel.MEMORY_AND_DISK) if cache else stored


@contextmanager
def temporary_states(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the states stored inside the block when it ends.

    The block's value works like :func:`cut_lineage` for results that outlive it.
    """
    outside, states = _open_states.get(), []
    here = _open_states.set(states)

    def keep(df: DataFrame) -> DataFrame:
        inner = _open_states.set(outside)
        try:
            return cut_lineage(df)
        finally:
            _open_states.reset(inner)

    try:
        yield keep
    finally:
        _open_states.reset(here)
        for path in states:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
