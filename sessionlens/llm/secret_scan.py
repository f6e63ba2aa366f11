"""Finding secrets such as passwords and access keys in texts.

Each rule's regular expression is turned into a Boolean query of three-letter
strings that every match must contain. One pass over a batch of texts lists for
each of these strings the texts that hold it; the lists are combined, and only
the texts that remain are searched with the expression. A rule without such strings searches every
text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices, texts_of


class Rule(NamedTuple):
    """``pattern``'s matches whose ``group`` has at least ``least`` characters; those that fail use up their text."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: Strings a part of an expression can stand for, up to which they are listed.
MAX_STRINGS = 64

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# A query is None (no condition), a string of three characters, or ("and" | "or", queries).


def _join(kind: str, queries: Iterable) -> object:
    queries = list(dict.fromkeys(queries))
    if kind == "and":
        queries = [q for q in queries if q is not None]
    elif None in queries:
        return None
    if len(queries) < 2:
        return queries[0] if queries else None
    return kind, tuple(queries)


def _needs(strings: Iterable[str]) -> object:
    """The query for texts that hold one of ``strings``; a string around another adds nothing."""
    strings = [s for s in strings if not any(t in s for t in strings if t != s)]
    return _join("or", (_join("and", (s[i:i + 3] for i in range(len(s) - 2))) for s in sorted(strings)))


def _strings(items: Sequence, queries: list) -> set[str] | None:
    """All strings that ``items`` match, or None if they are too many; then what they need is added to ``queries``."""
    whole, run = True, {""}
    for code, value in items:
        if code is op.LITERAL:
            part = {chr(value).translate(_LOWER)}
        elif code is op.SUBPATTERN:
            part = _strings(value[3], queries)
        elif code is op.BRANCH:
            inner = [[] for _ in value[1]]
            parts = [_strings(x, q) for x, q in zip(value[1], inner)]
            part = set().union(*parts) if None not in parts else None
            if part is None:
                queries.append(_join("or", (_join("and", [*q, *([_needs(p)] if p is not None else [])]) for p, q in zip(parts, inner))))
        elif code is op.IN and all(c is op.LITERAL for c, _ in value):
            part = {chr(v).translate(_LOWER) for _, v in value}
        elif code is op.MAX_REPEAT and value[1] == 1:
            part = _strings(value[2], [])
            part = part and part | ({""} if value[0] == 0 else set())
        else:
            if code is op.MAX_REPEAT and value[0]:
                inner = []
                once = _strings(value[2], inner)
                queries += inner + ([_needs(once)] if once is not None else [])
            part = None
        if part is not None and len(run) * len(part) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, part)}
        else:
            whole = False
            queries.append(_needs(run))
            run = part if part is not None and len(part) <= MAX_STRINGS else {""}
    if whole:
        return run
    queries.append(_needs(run))
    return None


def trigram_query(pattern: str) -> object:
    """What every match of ``pattern`` contains, with A-Z in lower case; None if nothing is certain."""
    queries: list = []
    strings = _strings(list(parser.parse(pattern)), queries)
    return _join("and", queries if strings is None else [_needs(strings)])


def _trigrams(query: object) -> set[str]:
    """All strings that a query asks for."""
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(_trigrams, query[1]))


def _code(trigram: str) -> int:
    """The first three bytes of a string as a number. Longer characters are not told apart beyond them."""
    return int.from_bytes(trigram.encode()[:3], "little")


class TrigramIndex:
    """Postings of the strings in ``queries`` over a batch of texts: for each, the rows that can contain it."""

    def __init__(self, texts: pa.Array, queries: Iterable[object]):
        self.size = len(texts)
        data, offsets = texts_of(pc.ascii_lower(texts))
        wanted = np.array(sorted({_code(t) for q in queries for t in _trigrams(q)}), np.int64)
        marks = np.zeros(1 << 24, dtype=bool)
        marks[wanted] = True
        codes = data[:-2] | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
        at = np.flatnonzero(marks[codes])
        # A string across the border of two texts only adds a row to verify.
        places = np.unique(codes[at].astype(np.int64) << 32 | np.searchsorted(offsets, at, "right") - 1)
        edges = np.searchsorted(places >> 32, wanted), np.searchsorted(places >> 32, wanted, "right")
        self.postings = {code: places[a:b] & 0xFFFFFFFF for code, a, b in zip(wanted.tolist(), *edges)}

    def rows(self, query: object) -> np.ndarray:
        """Sorted rows that fulfil a query."""
        if query is None:
            return np.arange(self.size)
        if isinstance(query, str):
            return self.postings[_code(query)]
        kind, parts = query
        found = self.rows(parts[0])
        for part in parts[1:]:
            if kind == "or":
                found = np.union1d(found, self.rows(part))
            elif len(found):
                found = np.intersect1d(found, self.rows(part), assume_unique=True)
        return found


def _matcher(rule: Rule) -> re.Pattern:
    """A rule over one character class can only match whole runs of it, so short runs are skipped at once."""
    plain = re.fullmatch(r"(\[[^\]^]+\])\+", rule.pattern)
    return re.compile(f"{plain[1]}{{{rule.least},}}" if plain else rule.pattern, re.ASCII)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the matches of ``rules`` in every whole text.

    Returns one row per input row: the id column and ``spans``, an array of
    (``kind``, ``start``, ``end``) in code points, end exclusive, ordered by start
    and then by the order of ``rules``. Matches of one rule do not overlap. Null
    and empty texts have none. Other columns are ignored, and repeated rows are
    searched each by itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    plans = [(rule, trigram_query(rule.pattern)) for rule in rules]
    order = {rule.kind: i for i, rule in enumerate(rules)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [(rule, _matcher(rule), query) for rule, query in plans]
        for part in (s for b in batches for s in slices(b, "text")):
            texts = part.column("text")
            index = TrigramIndex(texts, [query for _, query in plans])
            spans: dict[int, list] = {}
            for rule, matcher, query in matchers:
                for row in index.rows(query).tolist():
                    for m in matcher.finditer(texts[row].as_py()):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            spans.setdefault(row, []).append({"kind": rule.kind, "start": m.start(), "end": m.end()})
            found = [sorted(spans.get(i, []), key=lambda s: (s["start"], order[s["kind"]])) for i in range(part.num_rows)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, kind)], names=["id", "spans"])

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(search, f"id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")
            .withColumnRenamed("id", id_col))
