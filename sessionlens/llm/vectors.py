"""Finding vectors that point in nearly the same direction.

Spherical k-means cuts space into cells. A vector lives in the cell of its
nearest centre and also visits the next nearest ones, and within each cell all
residents are compared with all visitors by matrix products. Cells of any size
are compared in blocks, so no task holds more than two blocks. Vectors found in
one group are then compared with each other once more, which counts each one's
links exactly; the smallest id of a group represents it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..plans.checkpoints import cut_lineage, temporary_states

#: Cells at most; with more vectors they grow.
MAX_CELLS = 2000
#: Vectors per cell that the centres are fitted on.
SAMPLE_PER_CELL = 40
#: Vectors of a block.
BLOCK = 2048


def directed(vector: Column) -> Column:
    """Whether a vector has a direction: all its components are finite numbers, and some are not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centres(nodes: DataFrame, size: int, cell_size: int) -> np.ndarray:
    """Centres of cells for the vectors with ``size`` components, fitted on a bounded sample."""
    own = nodes.where(F.size("vector") == size)
    count = own.count()
    cells = min(max(count // cell_size, 1), MAX_CELLS)
    if cells == 1:
        return np.eye(1, size)
    longest = F.array_max(F.transform("vector", F.abs))
    share = cells * SAMPLE_PER_CELL / count
    sample = (own.where(F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int(share * (1 << 40)))
              .select(array_to_vector(F.transform("vector", lambda x: x / longest)).alias("features")))
    model = KMeans(k=cells, distanceMeasure="cosine", seed=5, maxIter=5, initMode="random").fit(sample)
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def _placed(nodes: DataFrame, centres: np.ndarray, size: int, visits: int) -> DataFrame:
    """Each vector of ``size`` components with ``cells``, its nearest ones in order."""
    visits = min(visits, len(centres))

    def place(batches):
        for batch in batches:
            near = unit_rows(batch.column("vector")) @ centres.T
            order = np.argsort(-near, axis=1, kind="stable")[:, :visits].astype(np.int32)
            cells = pa.ListArray.from_arrays(np.arange(len(order) + 1, dtype=np.int32) * visits, order.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cells"])

    kind = nodes.schema["vector"].dataType.simpleString()
    return nodes.where(F.size("vector") == size).select("node", "copies", "vector").mapInArrow(
        place, f"node long, copies long, vector {kind}, cells array<int>")


def _by_blocks(members: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Compare the residents of each cell with its visitors, a block of each at a time.

    ``members`` has ``cell``, ``resident`` (else a visitor), ``node``, ``copies`` and ``vector``.
    """
    counts = members.groupBy("cell").agg(
        F.ceil(F.count_if("resident") / BLOCK).alias("rows"), F.ceil(F.count_if(~F.col("resident")) / BLOCK).alias("columns"))
    blocks = cut_lineage(counts.where("rows > 0 and columns > 0"))
    part = F.pmod(F.xxhash64("node"), F.when(F.col("resident"), F.col("rows")).otherwise(F.col("columns")))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("resident"), F.col("columns")).otherwise(F.col("rows")) - 1)
    dealt = members.join(blocks, "cell").withColumn("part", part).withColumn("other", F.explode(others))
    row, column = (F.when(F.col("resident") == first, F.col("part")).otherwise(F.col("other")) for first in (True, False))

    def both(table: pa.Table) -> pa.Table:
        resident = table.column("resident")
        return compare(table.filter(resident), table.filter(pa.compute.invert(resident)))

    return (dealt.select("cell", row.alias("row"), column.alias("column"), "resident", "node", "copies", "vector")
            .groupBy("cell", "row", "column").applyInArrow(both, schema))


def _rows(table: pa.Table) -> np.ndarray:
    return unit_rows(table.column("vector").combine_chunks())


def _joined(similarity: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds links that hold together all vectors of two blocks that are similar enough, directly or over others."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        links = [np.zeros((2, 0), np.int64)]
        if len(left) and len(right):
            ids, others = (t.column("node").to_numpy() for t in (left, right))
            row, column = np.nonzero(_rows(left) @ _rows(right).T >= similarity)
            group = ids.copy()
            while True:  # spread the smallest id over the links
                of_other = others.copy()
                np.minimum.at(of_other, column, group[row])
                spread = group.copy()
                np.minimum.at(spread, row, of_other[column])
                if (spread == group).all():
                    break
                group = spread
            links += [np.stack([ids, group]), np.stack([others, of_other])]
        a, b = np.concatenate(links, axis=1)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return compare


def _counted(similarity: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Counts the copies of all vectors of the right block that are similar enough to each one of the left."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        n = np.zeros(len(left), np.int64)
        if len(left) and len(right):
            n += (_rows(left) @ _rows(right).T >= similarity) @ right.column("copies").to_numpy()
        return pa.table({"node": left.column("node"), "n": n})

    return compare


def near_vectors(vectors: DataFrame, similarity: float = 0.9, cell_size: int = 500, visits: int = 12,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Group vectors linked by a cosine of at least ``similarity``.

    Returns one row per input row: the id column, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id reachable over links)
    and ``kept``, true for that id. Vectors that are null, empty or zero or
    have null or non-finite components are linked with nothing, nor are
    vectors of different lengths. Equal vectors are compared once and count as
    links of each other. Null ids lose to others. No link is below
    ``similarity``; a link is missed only if neither vector visits the other's
    cell and no other vectors connect the two. Cells have ``cell_size`` vectors
    on average, and each vector visits its ``visits`` nearest ones.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.when(directed(F.col(vector_col)), F.col(vector_col)).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.struct(
        F.xxhash64(F.lit(1), "vector").alias("x"), F.xxhash64(F.lit(2), "vector").alias("y"))))
    with temporary_states(spark) as keep:
        nodes = cut_lineage(rows.where("key is not null").groupBy("key")
                            .agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.first("vector").alias("vector"))
                            .withColumn("node", F.monotonically_increasing_id()))
        links = None
        for size, in nodes.select(F.size("vector").alias("size")).distinct().orderBy("size").collect():
            placed = cut_lineage(_placed(nodes, _centres(nodes, size, cell_size), size, visits))
            members = placed.select(F.posexplode("cells").alias("place", "cell"), "node", "copies", "vector")
            # A resident is compared with its cell's visitors, and residents visit their own cell too.
            members = members.where("place = 0").withColumn("resident", F.lit(True)).unionByName(
                members.withColumn("resident", F.lit(False)))
            found = cut_lineage(_by_blocks(members.drop("place"), _joined(similarity), "a long, b long").distinct())
            links = found if links is None else links.unionByName(found)
        if links is None:
            links = spark.createDataFrame([], "a long, b long")
        groups = cut_lineage(connected_components(links))
        grouped = nodes.join(groups, "node").select(F.col("component").alias("cell"), "node", "copies", "vector")
        pairs = grouped.withColumn("resident", F.lit(True)).unionByName(grouped.withColumn("resident", F.lit(False)))
        counts = _by_blocks(pairs, _counted(similarity), "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
        firsts = (nodes.join(groups, "node").groupBy("component").agg(F.min("least").alias("component_id")))
        members = groups.join(firsts, "component").join(counts, "node").select("node", "component_id", "n")
        described = cut_lineage(nodes.select("node", "key", "least", "copies").join(members, "node", "left").select(
            "key", F.coalesce("component_id", "least").alias("component_id"), (F.coalesce("n", "copies") - 1).alias("n_links")))
        out = keep(rows.select("id", "key").join(described, "key", "left").drop("key"))
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
