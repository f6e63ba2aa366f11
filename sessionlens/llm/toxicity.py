"""Finding toxic passages and scoring texts by them.

Every word gets the log-odds of its stem between toxic and clean texts, with a
Dirichlet prior from the whole corpus, less a small cost. A linear scan finds
all maximal segments of a text with a positive sum. How high such a sum gets
by chance follows an extreme-value law, which turns each segment's sum into
evidence; a text's evidence is that of all its significant segments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import NON_LETTERS, hash_spans, slices, texts_of, words_of
from .calibration import fit_logistic, probability
from .labelled import sample_labels

#: Numbers that stems are hashed to.
STEMS = 1 << 18
#: By a word's first byte, the bytes that make its stem: six letters, or two characters of scripts without spaces.
STEM_BYTES = np.full(256, 6)
STEM_BYTES[0xCD:0xE0] = 12
STEM_BYTES[0xF0:0xF5] = 8
#: First bytes of characters in scripts that write no spaces (and of some that do). Each of these characters
#: counts as a word whose stem is it and the next one, so nothing of a clause is passed over.
UNSPACED = np.zeros(256, dtype=bool)
UNSPACED[[0xE0, *range(0xE3, 0xEE), *range(0xF0, 0xF5)]] = True
#: What each word costs, so that segments end where toxic words stop.
WORD_COST = 0.25


class Passage(NamedTuple):
    """Words ``first`` to ``last`` of a text, counted from 0 by runs of letters (by characters in scripts without spaces), and their sum."""
    first: int
    last: int
    total: float


def maximal_segments(scores: np.ndarray) -> list[Passage]:
    """All maximal segments with a positive sum, by one scan over the positive scores.

    Each candidate keeps the sums before and after it. A new one joins the
    nearest earlier candidate that starts lower, if that one ends lower as well.
    Each also keeps where that candidate is, so none is passed over twice.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, before, after = i, sums[i], sums[i + 1]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((first, i, before, after, j))
                break
            first, _, before, _, lower = found[j]
            del found[j:]
            j = lower
    return [Passage(a, b, float(after - before)) for a, b, before, after, _ in found]


def stems_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Stem numbers of all words of the texts, and the index of each text's first word."""
    texts = texts_of(column)
    starts, ends, first = words_of(texts, NON_LETTERS)
    unspaced = np.flatnonzero(UNSPACED[texts.data])
    if len(unspaced):
        run_starts, run_ends = starts, ends
        starts = np.union1d(starts, unspaced)
        ends = run_ends[np.searchsorted(run_starts, starts, "right") - 1]
        first = np.searchsorted(starts, texts.offsets)
    hashes = hash_spans(texts, starts, np.minimum(ends, starts + STEM_BYTES[texts.data[starts]]))
    return (hashes % np.uint64(STEMS)).astype(np.int64), first


def chance_rate(scores: np.ndarray, counts: np.ndarray) -> float:
    """The rate at which sums of random words of a clean text get rarer: a text of n words reaches
    the sum s by chance with a probability of at most n * exp(-rate * s)."""
    share = counts / max(1, counts.sum())
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (low, rate) if share @ np.exp(np.minimum(rate * scores, 700)) > 1 else (rate, high)
    return max(low, 1e-3)


class ToxicityModel(NamedTuple):
    scores: np.ndarray
    rate: float
    slope: float
    offset: float

    def passages(self, column: pa.Array) -> Iterator[tuple[list[Passage], float]]:
        """For each text its significant passages and their common evidence."""
        stems, first = stems_of(column)
        scores = self.scores[stems]
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            least = np.log(max(1, end - start)) / self.rate
            found = [p for p in maximal_segments(scores[start:end]) if p.total > least]
            yield found, float(np.log1p(sum(p.total - least for p in found) * self.rate))


def log_odds(everywhere: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of each stem between toxic and clean texts, drawn towards zero by their uncertainty.

    The prior spreads as many words as the smaller class has, by their share in the corpus.
    """
    prior = min(toxic.sum(), clean.sum()) * (everywhere + 0.01) / (everywhere + 0.01).sum()
    a, b = toxic + prior, clean + prior
    odds = np.log(a / np.maximum(a.sum() - a, 1e-9)) - np.log(b / np.maximum(b.sum() - b, 1e-9))
    return np.sign(odds) * np.maximum(0, np.abs(odds) - 2 * np.sqrt(1 / a + 1 / b))


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Count stems over the whole corpus and, for at most ``max_rows`` labelled documents, by class.

    Null texts count as empty. Without toxic or without clean labels, no word scores and all texts get the base rate.
    """
    sample = F.broadcast(sample_labels(labels, label_col, max_rows, id_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id", "left").drop("id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, STEMS), dtype=np.int64)
        for part in (s for b in batches for s in slices(b, "text")):
            stems, first = stems_of(part.column("text"))
            label = np.repeat(part.column("label").fill_null(-1).to_numpy(), np.diff(first))
            for i, chosen in enumerate((stems, stems[label == 1], stems[label == 0])):
                totals[i] += np.bincount(chosen, minlength=STEMS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)],
                                         names=["stem", "everywhere", "toxic", "clean"])

    # One row per stem number at most, so the driver can hold them.
    found = (rows.mapInArrow(count, "stem long, everywhere long, toxic long, clean long").groupBy("stem")
             .agg(*(F.sum(c).alias(c) for c in ("everywhere", "toxic", "clean"))).toPandas())
    counts = np.zeros((3, STEMS))
    counts[:, found["stem"].to_numpy(dtype=np.int64)] = found[["everywhere", "toxic", "clean"]].to_numpy(dtype=float).T
    known = counts[1].sum() > 0 and counts[2].sum() > 0
    scores = (log_odds(*counts) if known else np.zeros(STEMS)) - WORD_COST
    model = ToxicityModel(scores.astype(np.float32), chance_rate(scores, counts[2]), 1.0, 0.0)
    seen = rows.where("label is not null").select("label", toxic_passages(F.col("text"), model)["evidence"].alias("evidence")).toPandas()
    return model._replace(**dict(zip(("slope", "offset"), fit_logistic(
        seen["evidence"].to_numpy(dtype=float), seen["label"].to_numpy(dtype=int)))))


def toxic_passages(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (chance that the text is toxic, 0 to 1), ``evidence`` and ``passages``
    (``first``, ``last``, ``total``). Null and empty texts have no passages and the lowest score."""
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.float64()), ("passages", pa.list_(pa.struct(
        [("first", pa.int64()), ("last", pa.int64()), ("total", pa.float64())])))])

    @F.arrow_udf("score double, evidence double, passages array<struct<first:bigint,last:bigint,total:double>>")
    def find(texts: pa.Array) -> pa.Array:
        parts: Sequence = list(slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"))
        found = [x for p in parts for x in model.passages(p.column(0))]
        scores = probability(np.array([e for _, e in found], dtype=float), model.slope, model.offset)
        return pa.array([{"score": s, "evidence": e, "passages": [p._asdict() for p in passages]}
                         for s, (passages, e) in zip(scores.tolist(), found)], kind)

    return find(text)
