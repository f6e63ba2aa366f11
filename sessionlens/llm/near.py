"""Finding near-duplicate documents by the words they share.

Documents become sets of word shingles. A MinHash signature of truncated
hashes stands for each set, and signatures close to each other are found by a
multi-index join: cut into chunks, two signatures with few differing positions
have a chunk with at most one, so they agree on that chunk with one position
left out. Every such remainder is a key. Documents that share a key are
candidates, and links are confirmed on the full sets.

Documents with equal sets are one node, so copies are never paired. In each
key's bucket all nodes are first compared with one of them, the hub. Only nodes
that are still in different components after that are compared with each other:
in pairs if the bucket is small, else by searching packs of sets for those that
stand apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..plans.checkpoints import cut_lineage, temporary_states
from .batches import mix, shingles_of, slices, texts_of
from .joins import broadcast_if_small

#: Chunks of a signature, and the positions of each. Signatures that differ in fewer than twice as many
#: positions as there are chunks share a key for certain.
CHUNKS, CHUNK = 8, 5
#: Nodes of a bucket up to which they are paired; larger buckets are searched in packs.
MAX_PAIRED = 100
#: Shingles that a pack of sets holds on average at most.
PACK_SHINGLES = 200_000


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of minimum hashes, one per position, for each of the non-empty ``sets``."""
    random = np.random.default_rng(3)
    flips, factors = random.integers(0, 2**32, (2, CHUNKS * CHUNK), dtype=np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((values ^ flips[k]) * (factors[k] | np.uint32(1)), starts)
                     for k in range(CHUNKS * CHUNK)], axis=1)


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """For each chunk and each position left out of it, a key of the positions that remain."""
    short = (signature & np.uint32(0xFFFF)).astype(np.uint64)
    keys = []
    for c in range(CHUNKS):
        for left_out in range(CHUNK):
            rest = [c * CHUNK + p for p in range(CHUNK) if p != left_out]
            packed = sum(short[:, p] << np.uint64(16 * i) for i, p in enumerate(rest))
            keys.append(mix(mix(packed) + np.uint64(len(keys))))
    return np.stack(keys, axis=1).view(np.int64)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """Per row: ``n_shingles``, the ``node`` (hash of its set) and ``keys``; null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            sets = shingles_of(texts_of(part.column("text")), width)
            full = np.array([i for i, s in enumerate(sets) if len(s)], dtype=np.int64)
            place = np.full(len(sets), -1)
            place[full] = np.arange(len(full))
            at = pa.array(place, mask=place < 0)
            signature = signatures([sets[i] for i in full]) if len(full) else np.zeros((0, CHUNKS * CHUNK), np.uint32)
            keys = chunk_keys(signature)
            lists = pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
            nodes = np.array([int(mix(np.bitwise_xor.reduce(mix(s + np.uint64(len(s)))) + s.sum(keepdims=True))[0])
                              for s in (sets[i] for i in full)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(nodes).take(at), lists.take(at)],
                names=["id", "text_hash", "n_shingles", "node", "keys"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {id_type}, text_hash long, n_shingles long, node long, keys array<long>")


def _sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The shingle sets (``node``, ``shingles``) of ``nodes``, one row each, found by the hash of a text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            sets = shingles_of(texts_of(part.column("text")), width)
            offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(offsets, values)],
                                             names=["node", "shingles"])

    chosen = texts.join(broadcast_if_small(cut_lineage(nodes)), "text_hash").select("node", "text")
    return cut_lineage(chosen.mapInArrow(cut, "node long, shingles array<long>").dropDuplicates(["node"]))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the sizes of the intersection and the union of their full sets."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    return cut_lineage(pairs.join(right, "b").join(left, "a")
                       .withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
                       .select("a", "b", "common", (F.size("of_a") + F.size("of_b") - F.col("common")).alias("all")))


def _across(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``groups`` (``hub``, ``node``, ``component``, ``of_hub``) with their sets, in packs of bounded size by ``hub`` and ``block``."""
    sizes = groups.join(sets.select("node", F.size("shingles").alias("size")), "node")
    blocks = cut_lineage(sizes.groupBy("hub").agg(F.ceil(F.sum("size") / PACK_SHINGLES).alias("blocks")))
    return (groups.join(broadcast_if_small(blocks), "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
            .join(sets, "node")
            .groupBy("hub", "block", "of_hub").agg(F.collect_list(F.struct("node", "component", "shingles")).alias("pack")))


def _search(packs: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between the nodes outside their hub's component and all others of the group.

    A pack of the former is searched against each pack of the group at once;
    a link to each component is enough.
    """
    percent = round(similarity * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            outer, inner = ([x.to_numpy(zero_copy_only=False) for x in row.column(c).flatten().flatten()[:2]]
                            + [row.column(c).flatten().flatten()[2]] for c in ("outer", "pack"))
            values, sizes = inner[2].flatten().to_numpy(), np.diff(inner[2].offsets.to_numpy())
            order = np.argsort(values)
            values, owners = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            links = []
            for node, component, shingles in zip(outer[0], outer[1], outer[2]):
                own = shingles.values.to_numpy()
                first, last = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
                found = np.repeat(first - np.cumsum(last - first) + (last - first), last - first) + np.arange((last - first).sum())
                common = np.bincount(owners[found], minlength=len(sizes))
                alike = np.flatnonzero((common * 100 >= (sizes + len(own) - common) * percent) & (inner[1] != component))
                _, one_each = np.unique(inner[1][alike], return_index=True)
                links += [(node, other) for other in inner[0][alike[one_each]]]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    outer = packs.where("not of_hub").select("hub", F.col("pack").alias("outer"))
    return outer.join(packs, "hub").select("outer", "pack").mapInArrow(compare, "a long, b long")


def _links(texts: DataFrame, nodes: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes whose sets are similar enough, directly or over others."""
    alike = F.col("common") * 100 >= F.col("all") * round(similarity * 100)
    members = nodes.select("node", F.explode("keys").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(members.join(sizes, "key"))
    # The node that shares most keys is nearest to the middle of its group, and most others link to it.
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    shared = shared.join(weight, "node")
    hubs = shared.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub")).select("key", F.col("hub.node").alias("hub"))
    shared = cut_lineage(shared.drop("weight").join(hubs, "key"))
    hashes = nodes.select("node", "text_hash")

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs)
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        return _compared(pairs, _sets(texts, hashes.join(ends, "node"), width)).where(alike).select("a", "b")

    links = compared(shared.where(F.col("node") != F.col("hub"))
                     .select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct())

    # What is left are buckets whose nodes are in several components.
    found = connected_components(links)
    of_hub = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    parts = (shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
             .join(of_hub, "hub", "left").withColumn("of_hub", F.col("component") == F.coalesce("hub_component", "hub")))
    mixed = parts.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    parts = cut_lineage(parts.join(mixed.select("key"), "key").select("key", "n", "hub", "node", "component", "of_hub"))
    small = parts.where(F.col("n") <= MAX_PAIRED).select("key", "node", "component")
    one, two = (small.toDF("key", *[f"{c}_{k}" for c in small.columns[1:]]) for k in "ab")
    pairs = (one.join(two, (one["key"] == two["key"]) & (F.col("component_a") != F.col("component_b"))
                      & (F.col("node_a") < F.col("node_b")))
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    groups = cut_lineage(parts.where(F.col("n") > MAX_PAIRED).select("hub", "node", "component", "of_hub").distinct())
    sets = _sets(texts, hashes.join(groups.select("node").distinct(), "node"), width)
    return links.union(compared(pairs)).union(cut_lineage(_search(_across(groups, sets), similarity)))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by shingle sets with a Jaccard similarity of at least ``similarity``.

    Words are runs without white space, A-Z in lower case; a set holds the
    distinct runs of ``width`` words, or the whole sequence if it is shorter.
    Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``, true
    for that id. Null texts and those without words are linked with nothing.
    A null id never stands for a component that has others, and rows with one
    id are kept or dropped together. ``similarity`` is taken in whole percent
    and should be 0.7 or more, as candidates are complete for such pairs only.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    with temporary_states(docs.sparkSession) as keep:
        signed = cut_lineage(_signed(texts, width))
        nodes = cut_lineage(signed.where(F.col("node").isNotNull()).dropDuplicates(["node"]).drop("id"))
        found = connected_components(_links(texts.drop("id"), nodes, width, similarity))
        rows = signed.select("id", "n_shingles", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        rows = keep(rows.drop("node"))
    firsts = rows.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("id").alias("component_id"))
    full = rows.where(F.col("component").isNotNull()).join(firsts, "component")
    empty = rows.where(F.col("component").isNull()).withColumn("component_id", F.col("id"))
    return full.unionByName(empty).select(F.col("id").alias(id_col), "n_shingles", "component_id",
                                          F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
