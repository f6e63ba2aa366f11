"""Fingerprints that differ in few bits for texts that differ in few words.

Every pair of neighbouring words votes for or against each of 128 bits by its
hash, as often as it occurs (SimHash). Fingerprints within a Hamming distance
are found through their blocks: the bits that differ are spread over all
blocks, so some block has few of them, and flipping up to so many bits of the
query's block gives the other's.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.checkpoints import cut_lineage
from .joins import broadcast_if_small

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Votes for two bits are summed in one number, each in 32 bits of it.
LANES = 0x0000000100000001
BITS = 128
#: Blocks that a search looks up, and the bits of each.
BLOCKS = 9
WIDTH = BITS // BLOCKS
#: Fingerprints that are compared or listed together, on average half as many.
PACK = 1024
#: Texts that share four in five of their word pairs were measured to differ in 5 to 24 bits, unrelated ones in 40 or more.
NEAR = 26


def _terms(text: Column) -> Column:
    """Neighbouring words as texts; a single word is a term of its own."""
    words = F.filter(F.split(F.lower(text), WHITE_SPACE), lambda w: w != "")
    following = F.concat(F.slice(words, 2, 1 << 30), F.array(F.lit("")))
    return F.when(F.size(words) > 1, F.slice(F.zip_with(words, following, lambda a, b: F.xxhash64(a, b)), F.lit(1), F.size(words) - 1)
                  ).otherwise(F.transform(words, lambda w: F.xxhash64(w)))


def fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The fingerprint of each text: the columns ``keys`` and ``fingerprint``, an array of two longs.

    One row per distinct ``keys``, which should tell the texts apart: texts with
    equal keys are taken together. Equal texts have equal fingerprints. Null and
    empty texts have one without any bit set. Null keys are a key like others.
    """
    terms = docs.select(*keys, F.explode_outer(_terms(F.coalesce(F.col(text_col), F.lit("")))).alias("term"))
    terms = terms.withColumn("other", F.when(F.col("term").isNotNull(), F.xxhash64("term")))
    lanes = [(source, k) for source in ("term", "other") for k in range(32)]
    votes = terms.groupBy(*keys).agg(F.count("term").alias("n"), *(
        F.sum(F.shiftrightunsigned(source, k).bitwiseAND(F.lit(LANES))).alias(f"{source}_{k}") for source, k in lanes))

    def word(source: str) -> Column:
        bits = []
        for k in range(32):
            lane = F.col(f"{source}_{k}")
            bits.append((lane.bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("n"), k))
            bits.append((F.shiftrightunsigned(lane, 32) * 2 > F.col("n"), k + 32))
        return reduce(Column.bitwiseOR, (F.when(bit, F.lit((1 << k) - (1 << 64 if k == 63 else 0))).otherwise(F.lit(0)) for bit, k in bits))

    return votes.select(*keys, F.array(word("term"), word("other")).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about one half for unrelated texts."""
    return 1 - distance(a, b) / BITS


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[i]), 16, "0") for i in (0, 1))))


def _blocks(fingerprint: Column) -> list[Column]:
    """The fingerprint's blocks as numbers; the bits that no block takes up are left out."""
    parts = []
    for low in range(0, BLOCKS * WIDTH, WIDTH):
        part = F.shiftrightunsigned(fingerprint[low // 64], low % 64)
        if low % 64 + WIDTH > 64:
            part = part.bitwiseOR(F.shiftleft(fingerprint[low // 64 + 1], 64 - low % 64))
        parts.append(part.bitwiseAND(F.lit((1 << WIDTH) - 1)))
    return parts


def search_fingerprints(queries: DataFrame, corpus: DataFrame, radius: int = NEAR) -> DataFrame:
    """All fingerprints of ``corpus`` within ``radius`` bits of each of ``queries``.

    Both have a column ``fingerprint``; repeated ones count once. Returns rows of
    ``fingerprint`` and ``near``, a list of structs ``found``
    and ``distance``; a fingerprint has as many rows as it takes, and is in one
    of its own lists. Each query is looked up under every key that differs from
    its own in up to ``radius // BLOCKS`` bits, so a larger radius costs many
    more keys. Keys that far more fingerprints share than others, as in large
    groups of near copies, are compared in packs instead of pair by pair.
    """
    def keyed(df: DataFrame, name: str) -> DataFrame:
        prints = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return prints.select(name, F.explode(F.array(*(part + (n << WIDTH) for n, part in enumerate(_blocks(F.col(name)))))).alias("key"))

    flips = radius // BLOCKS
    masks = [sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(range(WIDTH), n)]
    asked = keyed(queries, "fingerprint").select("fingerprint", "key", F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask"))
    asked = asked.select("fingerprint", F.col("key").bitwiseXOR(F.col("mask")).alias("key"))
    stored = cut_lineage(keyed(corpus, "found"))
    common = PACK // 16 + 8 * stored.count() // (BLOCKS << WIDTH)
    # At most one key in eight times the mean can be so common, and each is a number and a count.
    hot = broadcast_if_small(cut_lineage(stored.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > common)))

    def meets(found: Column) -> Column:
        # A pair meets in every block that differs little; only the first counts.
        differing = F.array(*(F.col("fingerprint")[i].bitwiseXOR(found[i]) for i in (0, 1)))
        first = F.coalesce(*(F.when(F.bit_count(part) <= flips, F.lit(n)) for n, part in enumerate(_blocks(differing))))
        return (distance(F.col("fingerprint"), found) <= radius) & (first == F.shiftright("key", WIDTH))

    def near(found: Column) -> Column:
        return F.struct(found.alias("found"), distance(F.col("fingerprint"), found).alias("distance"))

    packs = (stored.join(hot, "key").groupBy("key", F.pmod(F.xxhash64("found"), F.ceil(2 * F.col("n") / PACK)).alias("pack"))
             .agg(F.collect_list("found").alias("all")).drop("pack"))
    # Spark takes the keys for as few as the queries and would broadcast them.
    lists = (asked.join(packs.hint("merge"), "key").select("fingerprint", F.transform(F.filter("all", meets), near).alias("near")).where(F.size("near") > 0))
    others = stored.join(hot, "key", "left_anti").withColumnRenamed("key", "found_key").hint("merge")
    pairs = asked.join(others, (F.col("key") == F.col("found_key")) & meets(F.col("found")))
    return pairs.select("fingerprint", F.array(near(F.col("found"))).alias("near")).unionByName(lists)
