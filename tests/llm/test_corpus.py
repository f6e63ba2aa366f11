"""Operators that compare or deal out whole corpora."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from sessionlens.llm.exact import exact_duplicates
from sessionlens.llm.fingerprints import distance, fingerprints, search_fingerprints
from sessionlens.llm.mixing import mix_sources
from sessionlens.llm.near import near_duplicates
from sessionlens.llm.sharding import longest_first, shard_documents
from sessionlens.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, node int, n int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, 2) for i, t, s in rows], SCHEMA)


def found_near(asked, stored, *radius):
    """Pairs of near fingerprints, one a row."""
    return search_fingerprints(asked, stored, *radius).select("fingerprint", F.inline("near"))


def corpus():
    """Random texts with chains and large groups of near copies, exact copies and odd rows."""
    rng = random.Random(4)
    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "  ", "one", "ONE", "two words", "Two\n words", "x " * 50]
    for size, copies in ((60, 150), (12, 30), (200, 10)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.randrange(size // 7 + 1)):
                edited[rng.randrange(size)] = word()
            texts.append(" ".join(edited))
            base = edited if size == 12 else base
    texts += [" ".join(word() for _ in range(rng.randrange(1, 80))) for _ in range(60)] + texts[20:60]
    return texts


def reachable(n, links):
    parent = list(range(n))
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(i) for i in range(n)]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    texts = corpus()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = near_duplicates(docs(spark, [(i, t, "s") for i, t in enumerate(texts)]), width).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == reachable(len(texts), links)
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 200), rng.randrange(50, 200)) for _ in range(90)]
    wanted = reachable(200, links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found}) and all(r["component"] == wanted[r["node"]] for r in found)
    assert {r["node"] for r in found} == {x for a, b in links if a != b for x in (a, b)}


@pytest.mark.parametrize("digest", [lambda t: F.sha2(t, 256), lambda t: F.length(t).cast("string")])
def test_exact_duplicates(spark, digest):
    texts = corpus() + ["hot  text"] * 300 + ["hot\ttext"] * 300 + ["cold text"]
    same = [" ".join(("|" + (t or "") + "|").replace("\n", " ").replace("\t", " ").split()) for t in texts]
    found = exact_duplicates(docs(spark, [(i, t, "s") for i, t in enumerate(texts)]), digest=digest, salts=4).orderBy("doc_id").collect()
    assert [r["keep_id"] for r in found] == [same.index(s) for s in same]
    assert [r["group_size"] for r in found] == [same.count(s) for s in same]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(0, 30), rng.choice(["a", "b", "big", "big", "big", None])) for i in range(3000)]
    rows += [(5000, "few", "tiny"), (5001, None, "empty")]
    found = mix_sources(docs(spark, rows)).toPandas()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), source_size=("source_size", "max"), target=("target", "max"), taken=("taken", "sum"))
    assert (by["size"] == by.source_size).all() and abs(by.target.sum() - by["size"].sum()) < 1e-6 * by["size"].sum()
    assert ((by.taken - by.target).abs() <= 15).all() and by.target["tiny"] == 3 and by.target["empty"] == 0
    again = mix_sources(docs(spark, rows).repartition(5)).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_shards(spark):
    texts = corpus() * 3
    found = shard_documents(docs(spark, [(i, t, "s") for i, t in enumerate(texts)]), shards=4, parcels=64).toPandas()
    assert len(found) == len(texts) and found["size"].sum() == sum(len((t or "").encode()) + 1 for t in texts)
    loads = found.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= 0.02 * loads.sum()
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    shard_of = dict(zip(found.doc_id, found.shard))
    assert all(shard_of[i] == shard_of[texts.index(t)] for i, t in enumerate(texts))
    assert longest_first([5, 9, 4, 4], 2) == [1, 0, 1, 0]


def test_fingerprints_and_their_search(spark):
    texts = corpus()
    found = fingerprints(docs(spark, [(i, t, "s") for i, t in enumerate(texts)]), ["doc_id"]).orderBy("doc_id").collect()
    prints = [tuple(r["fingerprint"]) for r in found]
    assert prints[0] == prints[1] == prints[2] == (0, 0) and all(prints[i] == prints[texts.index(t)] for i, t in enumerate(texts))
    rng = random.Random(3)
    changed = [[p[0] ^ 1 << rng.randrange(63), p[1] ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63)] for p in prints[8:60]]
    stored = spark.createDataFrame([(list(p),) for p in prints] + [(c,) for c in changed], "fingerprint array<long>")
    asked = stored.limit(100)
    near = {(tuple(r[0]), tuple(r[1])) for r in found_near(asked, stored, 3).collect()}
    pairs = asked.distinct().crossJoin(stored.distinct().toDF("found")).where(distance(F.col("fingerprint"), F.col("found")) <= 3)
    assert near == {(tuple(r[0]), tuple(r[1])) for r in pairs.collect()} and len(near) > 100


def test_search_finds_edited_texts(spark):
    rng = random.Random(8)
    texts = [[str(rng.randrange(5000)) for _ in range(300)] for _ in range(40)]
    edited = [list(t) for t in texts]
    for t in edited:
        for _ in range(12):
            t[rng.randrange(300)] = "edited"
    both = docs(spark, [(i, " ".join(t), "s") for i, t in enumerate(texts + edited)])
    found = fingerprints(both, ["doc_id"]).checkpoint()
    prints = {r["doc_id"]: tuple(r["fingerprint"]) for r in found.collect()}
    near = [(tuple(r["fingerprint"]), tuple(r["found"])) for r in found_near(found.where("doc_id < 40"), found).collect()]
    assert sorted(near) == sorted((prints[i], prints[j]) for i in range(40) for j in (i, i + 40))


def test_search_finds_all_of_a_large_group(spark):
    rng = random.Random(9)
    values = {0} | {sum(1 << k for k in rng.sample(range(128), rng.randrange(1, 16))) for _ in range(3000)}
    rows = [([x - (1 << 64) if x >> 63 else x for x in (v & (1 << 64) - 1, v >> 64)],) for v in values]
    stored = spark.createDataFrame(rows, "fingerprint array<long>")
    lists = search_fingerprints(spark.createDataFrame([([0, 0],)], "fingerprint array<long>"), stored)
    assert lists.select(F.explode("near.found")).distinct().count() == lists.agg(F.sum(F.size("near"))).first()[0] == len(values)
    assert lists.count() < len(values) / 3


@pytest.mark.parametrize("radius", [0, 12, 26, 30])
def test_search_equals_comparing_all(spark, radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(128) for _ in range(20)]
    values = base + [b ^ sum(1 << k for k in rng.sample(range(128), n)) for b in base for n in range(0, 36, 2)]
    def signed(v):
        return [x - (1 << 64) if x >> 63 else x for x in (v & (1 << 64) - 1, v >> 64)]
    stored = spark.createDataFrame([(signed(v),) for v in values], "fingerprint array<long>")
    asked = spark.createDataFrame([(signed(v),) for v in base], "fingerprint array<long>")
    found = [(tuple(r["fingerprint"]), tuple(r["found"]), r["distance"]) for r in found_near(asked, stored, radius).collect()]
    wanted = {(tuple(signed(a)), tuple(signed(b)), (a ^ b).bit_count()) for a in base for b in values if (a ^ b).bit_count() <= radius}
    assert sorted(found) == sorted(wanted)


def test_empty_tables(spark):
    none = docs(spark, [])
    for result in (near_duplicates(none), exact_duplicates(none), mix_sources(none), shard_documents(none), fingerprints(none, ["doc_id"])):
        assert result.count() == 0


def test_null_and_repeated_ids(spark):
    rows = docs(spark, [(None, "a b c", None), (None, "a b c", None), (3, "a b c", "x"), (3, "a b c", "x"), (2, "d e f", None)])
    for result, kept in ((near_duplicates(rows), 3), (exact_duplicates(rows), 3)):
        assert result.count() == 5 and result.where("kept").count() == kept
    assert mix_sources(rows).count() == shard_documents(rows).count() == 5
