"""Packing documents into training sequences without padding or crossings.

Every document's tokens, closed by an end token, are cut into pieces whose
lengths are powers of two: as many of the longest length as fit, then the
binary digits of what is left. Each piece is a sequence of its own, so no
sequence holds text of two documents, and batches are drawn from buckets of
equal length, so none is padded.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices

#: Words whose tokens a worker keeps: so many of those seen last, and up to as many seen before them.
KEPT_WORDS = 200_000


class WordTokens:
    """Token ids of texts, encoding each distinct word once.

    It serves tokenizers that split at white space and drop it, so that the
    ids of a text are those of its words in order. Texts with an added token,
    such as an end mark, are encoded whole, as it may start or end within a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers."""
        if len(self.recent) > KEPT_WORDS:
            self.recent, self.older = {}, self.recent
        self.recent.update((w, self.older[w]) for w in words if w in self.older)
        new = [w for w in words if w not in self.recent]
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            for word, encoded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.recent[word] = array("I", encoded.ids).tobytes()
        return [self.recent[w] for w in words]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, ``end_id`` after each, and the offset of each text's ids."""
        texts = pc.fill_null(texts, "")
        lower = pc.ascii_lower(texts)
        with_added = np.zeros(len(texts), dtype=bool)
        for token in self.added:
            with_added |= pc.match_substring(lower, token).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(with_added)
        whole = [array("I", self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids).tobytes() for i in rows.tolist()]
        if whole:
            lower = pc.if_else(pa.array(with_added), "", lower)
        # A mark after a letter or digit starts a token anyway; apart, words repeat more often. This does not
        # hold for letters that the tokenizer takes apart, so only small Latin ones are told from the mark.
        apart = pc.replace_substring_regex(lower, r"([0-9a-z\x{DF}-\x{F6}\x{F8}-\x{FF}])([.,])", r"\1 \2")
        words = pc.ascii_split_whitespace(apart)
        coded = words.flatten().dictionary_encode()
        each = self.word_ids(coded.dictionary.to_pylist())
        first_whole = len(each)
        each += whole
        lengths = np.array([len(x) // 4 for x in each] + [1], dtype=np.int64)
        begins = np.cumsum(lengths) - lengths
        pool = np.frombuffer(b"".join(each) + array("I", [end_id]).tobytes(), np.uint32)
        bounds = words.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        order = np.insert(coded.indices.to_numpy().astype(np.int64), np.concatenate([bounds[1:][rows], bounds[1:]]),
                          np.concatenate([first_whole + np.arange(len(rows)), np.full(len(texts), len(each))]))
        sizes = lengths[order]
        tops = np.cumsum(sizes)
        ids = pool[np.arange(tops[-1]) - np.repeat(tops - sizes - begins[order], sizes)]
        ends = tops[bounds[1:] + np.arange(len(texts)) + np.cumsum(with_added)]
        return ids, np.concatenate([[0], ends])


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def piece_lengths(total: int, longest: int) -> list[int]:
    """Powers of two that sum to ``total``, none over ``longest`` (itself a power of two), longest first."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer_path: str, longest: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    Returns one row per sequence: the id column, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens`` (end token included),
    ``sequence_id`` (unique) and ``tokens``, the ids as little-endian unsigned
    32-bit integers. Null and empty texts give one sequence with the end token
    alone. Repeated ids and rows are packed each by itself. Other columns are
    ignored. ``tokenizer_path`` must be readable on every executor.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer_path)
        for part in (s for b in batches for s in slices(b, "text", 2 << 20)):
            ids, offsets = words.encode(part.column("text"), end_id)
            totals = np.diff(offsets)
            cuts = [piece_lengths(n, longest) for n in totals.tolist()]
            owner = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
            lengths = np.array([n for c in cuts for n in c], dtype=np.int64)
            ends = np.cumsum(lengths)
            data = pa.py_buffer(ids.astype("<u4", copy=False))
            tokens = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(lengths), [None, pa.py_buffer(np.concatenate([[0], ends]) * 4), data])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(owner)), pa.array(ends - lengths - offsets[owner]), pa.array(lengths),
                 pa.array(totals[owner]), tokens.cast(pa.binary())],
                names=["id", "start", "length", "doc_tokens", "tokens"])

    pieces = rows.mapInArrow(cut, f"id {id_type}, start long, length long, doc_tokens long, tokens binary")
    return pieces.select(F.col("id").alias(id_col), "start", "length", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), "tokens")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to ``path`` with one folder per length, from which batches of equal length are read."""
    sequences.write.partitionBy("length").parquet(path)
