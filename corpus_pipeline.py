"""From raw documents to training sequences.

``run(spark, folder)`` takes the documents of a folder through all stages:
documents of bad quality go, then copies, then near copies; the sources are
mixed to their weights, and the result is cut into sequences. Each stage is
written as Parquet and read again by the next, so a lost executor never costs
more than a part of one stage. Ids should tell documents apart: a document
goes when no row with its id stays, and rows with a null id stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.corpus_jobs import GOOD_FROM, read, tokenizer_path
from sessionlens.llm.exact import exact_duplicates
from sessionlens.llm.joins import broadcast_if_small
from sessionlens.llm.mixing import copies_to_take, plan_mix
from sessionlens.llm.near import near_duplicates
from sessionlens.llm.packing import pack
from sessionlens.llm.quality import quality_score, train_quality
from sessionlens.plans.checkpoints import checkpoint_dir, cut_lineage


def _without_dropped(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    dropped = cut_lineage(decisions.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id"))
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, read(spark, folder, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= GOOD_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _without_dropped(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four in five runs of five words."""
    return _without_dropped(docs, near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their sources' weights ask for, repeated or left out."""
    taken = copies_to_take(docs, plan_mix(docs)).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with their tokens."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed sequences."""
    stored = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
