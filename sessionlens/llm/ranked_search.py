"""Exact ranked search over texts, in ball trees of sparse vectors.

A document is a vector of term weights that depend on how often each term
occurs in it and how long it is, and an item's score is its inner product with
that vector, weighted by how rare the terms are. Only the terms of the items
matter, so documents are stored as short lists of them. Each task puts its
documents into ball trees, which have a centre and a radius at every node: an
inner product in a ball is at most that with the centre plus the radius times
the length of the item's vector. Balls are visited from the highest bound down
until no bound exceeds the scores already found, and documents in the last
balls are scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.checkpoints import cut_lineage, temporary_states
from .batches import hash_spans, slices, texts_of, words_of

#: Bytes between terms: ASCII but digits and letters.
NON_TERMS = np.zeros(256, dtype=bool)
NON_TERMS[:0x80] = True
NON_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
#: Distinct terms of the items that are searched for in one pass, on average.
TERMS_PER_PASS = 10_000
#: Documents of a ball that is not divided.
LEAF = 64
#: Entries (terms of documents) of a tree, in which a document itself counts as ``PER_DOCUMENT``.
TREE, PER_DOCUMENT = 2_000_000, 128


class Documents(NamedTuple):
    """Sparse rows: the terms of document ``i`` are at ``offsets[i]`` to ``offsets[i + 1]``."""
    ids: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _term_counts(rows: DataFrame, vocabulary: np.ndarray | None) -> DataFrame:
    """Per row of ``id`` and ``text``: ``n`` terms with repeats, and ``terms`` with their ``counts``.

    Terms are hashes, or places in the sorted ``vocabulary``, to which they are then limited.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            texts = texts_of(part.column("text"))
            words = words_of(texts, NON_TERMS)
            terms, n = hash_spans(texts, words.starts, words.ends).view(np.int64), np.diff(words.first)
            owners = np.repeat(np.arange(len(n)), n)
            if vocabulary is not None:
                at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                known = vocabulary[at] == terms
                terms, owners = at[known], owners[known]
            order = np.lexsort((terms, owners))
            terms, owners = terms[order], owners[order]
            first = np.flatnonzero(np.diff(terms, prepend=-1) | np.diff(owners, prepend=-1)) if len(terms) else np.zeros(0, np.int64)
            counts = np.diff(np.append(first, len(terms)))
            offsets = np.searchsorted(owners[first], np.arange(len(n) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "n": n.astype(np.int64),
                "terms": pa.ListArray.from_arrays(offsets, terms[first].astype(np.int64)),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int64))})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n long, terms array<long>, counts array<long>")


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Documents]:
    """Documents in groups of a bounded number of entries."""
    held, entries = [], 0
    for batch in batches:
        sizes = pa.compute.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False) + PER_DOCUMENT
        start = 0
        for end in [*(np.flatnonzero(np.diff(np.cumsum(sizes) // TREE)) + 1).tolist(), len(sizes)]:
            held.append(batch.slice(start, end - start))
            entries, start = entries + int(sizes[start:end].sum()), end
            if entries >= TREE:
                yield _documents(held)
                held, entries = [], 0
    if held:
        yield _documents(held)


def _documents(batches: list[pa.RecordBatch]) -> Documents:
    table = pa.Table.from_batches(batches).combine_chunks()
    terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
    sizes = pa.compute.list_value_length(terms).to_numpy()
    return Documents(table.column("id").to_numpy(), table.column("n").to_numpy(), np.append(0, np.cumsum(sizes)),
                     terms.flatten().to_numpy(), counts.flatten().to_numpy())


def _ordered(docs: Documents, order: np.ndarray) -> Documents:
    sizes = np.diff(docs.offsets)[order]
    offsets = np.append(0, np.cumsum(sizes))
    at = np.repeat(docs.offsets[order] - offsets[:-1], sizes) + np.arange(offsets[-1])
    return Documents(docs.ids[order], docs.lengths[order], offsets, docs.terms[at], docs.counts[at])


def _split(points: np.ndarray, depth: int) -> np.ndarray:
    """An order of ``points`` in which halves, quarters and so on lie apart."""
    order = np.arange(len(points))
    for level in range(depth):
        edges = [len(points) * j >> level for j in range((1 << level) + 1)]
        for start, end in zip(edges, edges[1:]):
            own = points[order[start:end]]
            one = own[((own - own.mean(axis=0)) ** 2).sum(axis=1).argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            order[start:end] = order[start:end][np.argsort(own @ (one - other), kind="stable")]
    return order


class BallTree:
    """A balanced tree over documents. Node ``2**level - 1 + j`` holds the ``j``-th part of ``2**level``."""

    def __init__(self, docs: Documents, values: np.ndarray, rarity: np.ndarray):
        """``values`` are the whole-number weights of the documents' terms, and ``rarity`` those of all terms."""
        self.depth = max(0, math.ceil(math.log2(max(1, len(docs.ids)) / LEAF)))
        owners = np.repeat(np.arange(len(docs.ids)), np.diff(docs.offsets))
        # The documents are dealt by a few random directions; centres and radii are those of the full vectors.
        directions = np.random.default_rng(13).standard_normal((len(rarity), 8))
        weighted = values * rarity[docs.terms].astype(np.float64)
        points = np.stack([np.bincount(owners, weighted * d[docs.terms], len(docs.ids)) for d in directions.T], axis=1)
        order = _split(points, self.depth)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.docs = _ordered(docs._replace(counts=values), order)
        weighted = self.docs.counts * rarity[self.docs.terms].astype(np.float64)
        owners = np.repeat(np.arange(len(order)), np.diff(self.docs.offsets))
        squares = np.bincount(owners, weighted ** 2, len(order))
        centres, radii = [], []
        for level in range(self.depth + 1):
            edges = self.edges(level)
            node = np.searchsorted(edges, np.arange(len(order)), "right") - 1
            sizes = np.maximum(np.diff(edges), 1)
            centre = np.bincount(node[owners] * len(rarity) + self.docs.terms, weighted, (len(edges) - 1) * len(rarity))
            centre = centre.reshape(-1, len(rarity)) / sizes[:, None]
            with_centre = np.bincount(owners, weighted * centre[node[owners], self.docs.terms], len(order))
            apart = squares - 2 * with_centre + (centre ** 2).sum(axis=1)[node]
            # Rounding errors are far below a millionth of the squares.
            radii.append(np.sqrt(np.maximum.reduceat(np.maximum(apart, 0) + squares * 1e-6, edges[:-1])))
            centres.append(centre)
        self.centres, self.radii = np.concatenate(centres), np.concatenate(radii)

    def edges(self, level: int) -> np.ndarray:
        return np.array([len(self.docs.ids) * j >> level for j in range((1 << level) + 1)])

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """For each row of term counts and each node, a number that no score in the node exceeds."""
        lengths = np.sqrt((items ** 2).sum(axis=1))
        return (items @ self.centres.T + lengths[:, None] * self.radii) * (1 + 1e-6) + 1

    def search(self, weights: np.ndarray, bounds: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Add to the heap ``best`` (scores and negated ids, at most ``k``) the documents that belong there."""
        last, edges = (1 << self.depth) - 1, self.edges(self.depth)
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if len(best) == k and -bound < best[0][0]:
                return
            if node < last:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            start, end = edges[node - last], edges[node - last + 1]
            low, high = self.docs.offsets[start], self.docs.offsets[end]
            sums = np.append(0, np.cumsum(weights[self.docs.terms[low:high]] * self.docs.counts[low:high]))
            found = np.diff(sums[self.docs.offsets[start:end + 1] - low])
            least = best[0][0] if len(best) == k else 1
            for i in np.flatnonzero(found >= max(least, 1)).tolist():
                entry = (int(found[i]), -int(self.docs.ids[start + i]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _search(vectors: DataFrame, items: list[dict[int, int]], rarity: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each of ``items``, which are terms with their counts."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros((len(items), len(rarity)))
        for row, item in zip(wanted, items):
            row[list(item)] = list(item.values())
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for docs in _trees(batches):
            length = 25 + 75 * docs.lengths * documents // words
            values = 1_000_000_000 * docs.counts // (1000 * docs.counts + 8 * np.repeat(length, np.diff(docs.offsets)))
            tree = BallTree(docs, values, rarity)
            for row, bounds, found in zip(wanted, tree.bounds(wanted), best):
                tree.search(row.astype(np.int64) * rarity, bounds, found, k)
        rows = [(i, -doc, score) for i, found in enumerate(best) for score, doc in found]
        item, doc, score = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_pydict({"item": item, "doc_id": doc, "score": score})

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match the text of each item best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Rare terms weigh more, repeats in a document add less and less,
    and terms of long documents count less; all in whole numbers, so that
    results are the same everywhere. Documents with score 0 are left out, and
    ties go to the smaller id. Null texts have no terms. Rows without id are
    left out, though their terms count in the statistics; repeated documents are
    ranked each, and the texts of items with one id are taken together.
    """
    item_rows = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("id is not null")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with temporary_states(docs.sparkSession) as keep:
        asked = _term_counts(item_rows, None).select("id", F.explode(F.arrays_zip("terms", "counts")).alias("x"))
        asked = cut_lineage(asked.groupBy("id", F.col("x.terms").alias("term")).agg(F.sum("x.counts").alias("count")))
        passes = max(1, -(-asked.count() // TERMS_PER_PASS))
        ranked = None
        for n in range(passes):
            own = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == n).orderBy("id", "term").collect()
            names = sorted({r["id"] for r in own})
            vocabulary = np.array(sorted({r["term"] for r in own}) or [0])
            numbers = {name: i for i, name in enumerate(names)}
            counted: list[dict[int, int]] = [{} for _ in names]
            for r, at in zip(own, np.searchsorted(vocabulary, [r["term"] for r in own]).tolist()):
                counted[numbers[r["id"]]][at] = r["count"]
            vectors = cut_lineage(_term_counts(texts, vocabulary))
            documents, words = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
            holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
            rarity = np.array([int(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))])
            found = _search(vectors.where("id is not null"), counted, rarity, documents, words, k)
            order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            labels = docs.sparkSession.createDataFrame(list(enumerate(names)), f"item long, item_id {item_rows.schema['id'].dataType.simpleString()}")
            found = keep(found.join(F.broadcast(labels), "item").select("item_id", "rank", "doc_id", "score"))
            ranked = found if ranked is None else ranked.unionByName(found)
    return ranked
