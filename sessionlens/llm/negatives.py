"""Mining hard negatives: items of another class that score nearly as high as true matches.

Scores are inner products of whole numbers, computed exactly without
multiplying. Candidates are stored as bit planes, eight dimensions to a byte.
For each anchor and each eight dimensions a table holds the sums of all 256
subsets of the anchor's components, so a byte looks up what its dimensions add,
and planes are combined by shifting and adding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.checkpoints import cut_lineage, temporary_states

#: Anchors that are searched for in one pass over the candidates.
ANCHORS_PER_PASS = 8192
#: Anchors and candidates whose scores are computed at once.
ANCHORS, CANDIDATES = 64, 2048


def whole_numbers(vectors: pa.Array, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of all components, a row for each vector; shorter vectors are filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), max(8, -(-int(sizes.max(initial=0)) // 8) * 8)), np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.floor(values * scale).astype(np.int64)
    return rows


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bits of whole numbers in two's complement, lowest first: bytes by plane, eight dimensions and row."""
    planes = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((rows >> p & 1).astype(bool), axis=1, bitorder="little").T for p in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions and each of their 256 subsets, the sum of each anchor's components in it."""
    eights = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(eights), 1, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums = np.concatenate([sums, sums + eights[:, bit:bit + 1]], axis=1)
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all candidates with all anchors."""
    total = 0
    for p in reversed(range(len(planes))):
        of_plane = sum(np.take(table, subsets, axis=0) for table, subsets in zip(sums, planes[p]))
        # The highest plane holds the sign.
        total = -of_plane if p == len(planes) - 1 else (total << 1) + of_plane
    return total


def _packed(rows: DataFrame, scale: float) -> DataFrame:
    """Blocks of candidates: ``ids``, ``labels``, the number of ``planes`` and their ``bits``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, CANDIDATES) for i in range(0, batch.num_rows, CANDIDATES)):
                planes = bit_planes(whole_numbers(part.column("vector"), scale))
                ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
                yield pa.RecordBatch.from_pydict({"ids": [ids], "labels": [labels], "planes": pa.array([len(planes)], pa.int32()),
                                                  "bits": [planes.tobytes()]})

    return rows.mapInArrow(pack, "ids array<long>, labels array<long>, planes int, bits binary")


def _scored(blocks: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of candidates and each group of anchors: the first anchor, the candidates' ids, labels and scores."""
    for row in (r for b in blocks for r in b.to_pylist()):
        ids, labels = np.array(row["ids"], np.int64), np.array(row["labels"], np.int64)
        planes = np.frombuffer(row["bits"], np.uint8).reshape(row["planes"], -1, len(ids))
        groups = max(planes.shape[1], anchors.shape[1] // 8)
        own = np.pad(anchors, ((0, 0), (0, groups * 8 - anchors.shape[1])))
        # Small scores fit 32 bits, which halves the work.
        small = int(np.abs(own).sum(axis=1).max(initial=0)) << row["planes"] < 1 << 31
        for first in range(0, len(own), ANCHORS):
            sums = subset_sums(own[first:first + ANCHORS].astype(np.int32 if small else np.int64))
            yield first, ids, labels, scores(planes, sums).T


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` columns of ``found`` (ids and scores) by falling score, then rising id."""
    if found.shape[1] > k:
        kth = np.partition(found[1], -k)[-k]
        found = found[:, found[1] >= kth]
    return found[:, np.lexsort((found[0], -found[1]))[:k]]


def _positives(anchors: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> Callable:
    """Finds the best ``k`` candidates of each anchor's own label."""
    own_ids, own_labels, components = anchors

    def search(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((2, 0), np.int64)] * len(own_ids)
        for first, ids, labels, found in _scored(blocks, components):
            for a, of_anchor in enumerate(found, first):
                same = (labels == own_labels[a]) & (ids != own_ids[a])
                best[a] = _best(np.concatenate([best[a], np.stack([ids[same], of_anchor[same]])], axis=1), k)
        found = np.concatenate([np.zeros((2, 0), np.int64), *best], axis=1)
        yield pa.RecordBatch.from_pydict({"anchor_id": np.repeat(own_ids, [b.shape[1] for b in best]),
                                          "found_id": found[0], "score": found[1]})

    return search


def _negatives(anchors: tuple[np.ndarray, np.ndarray, np.ndarray], positives: list[np.ndarray], k: int, low: int, high: int) -> Callable:
    """Finds the best ``k`` candidates of other labels whose scores lie ``low`` to ``high`` percent of each positive's."""
    own_ids, own_labels, components = anchors

    def search(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[np.zeros((2, 0), np.int64)] * len(p[0]) for p in positives]
        for first, ids, labels, found in _scored(blocks, components):
            for a, of_anchor in enumerate(found.astype(np.int64), first):
                if not best[a]:
                    continue
                other = np.flatnonzero((labels != own_labels[a]) & (100 * of_anchor >= low * positives[a][1].min())
                                       & (100 * of_anchor <= high * positives[a][1].max()))
                other = other[np.lexsort((ids[other], -of_anchor[other]))]
                falling = -100 * of_anchor[other]
                for p, score in enumerate(positives[a][1].tolist()):
                    start, end = np.searchsorted(falling, -high * score, "left"), np.searchsorted(falling, -low * score, "right")
                    chosen = other[start:min(end, start + k)]
                    best[a][p] = _best(np.concatenate([best[a][p], np.stack([ids[chosen], of_anchor[chosen]])], axis=1), k)
        for a, of_anchor in enumerate(best):
            sizes = [b.shape[1] for b in of_anchor]
            if sum(sizes):
                found = np.concatenate(of_anchor, axis=1)
                yield pa.RecordBatch.from_pydict({
                    "anchor_id": np.full(sum(sizes), own_ids[a]), "positive_id": np.repeat(positives[a][0], sizes),
                    "positive_score": np.repeat(positives[a][1], sizes), "found_id": found[0], "score": found[1]})

    return search


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best ``k`` of what the tasks found for each of ``keys``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels that are clearly no match.

    ``anchors`` is a condition on the columns of ``vectors``. Components become
    whole numbers, ``floor(scale * x)``, and a row's score is its inner product
    with the anchor; ties go to the smaller id. An anchor's positives are its
    best ``positives`` other rows of the same label. Its negatives for a positive
    are the best rows of other labels with a score of ``low`` to ``high`` percent
    of the positive's. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector and those with a null or non-finite
    component take no part. Of rows with one id, the one with the smallest label
    and vector counts. Missing components of shorter vectors are zero. Every
    anchor is scored against every row, in passes of a bounded number of anchors.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.struct(
            F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"))
    with temporary_states(vectors.sparkSession) as keep:
        rows = cut_lineage(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
        blocks = cut_lineage(_packed(rows.select("id", "label", "vector"), scale))
        asked = rows.where("anchor").select("id", "label", "vector")
        passes = max(1, -(-asked.count() // ANCHORS_PER_PASS))
        mined = None
        for n in range(passes):
            table = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == n).orderBy("id").toArrow().combine_chunks()
            own = (*(table.column(c).to_numpy() for c in ("id", "label")), whole_numbers(pa.array(
                table.column("vector").to_pylist(), pa.list_(pa.float64())), scale))
            matches = _first(blocks.mapInArrow(_positives(own, positives), "anchor_id long, found_id long, score long"),
                             ["anchor_id"], positives).orderBy("anchor_id", "rank").toArrow()
            pairs = np.stack([matches.column(c).to_numpy() for c in ("found_id", "score")])
            of_anchor = np.split(pairs, np.searchsorted(matches.column("anchor_id").to_numpy(), own[0][1:]), axis=1)
            found = blocks.mapInArrow(_negatives(own, of_anchor, negatives, low, high),
                                      "anchor_id long, positive_id long, positive_score long, found_id long, score long")
            found = keep(_first(found, ["anchor_id", "positive_id"], negatives))
            mined = found if mined is None else mined.unionByName(found)
    return mined.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
