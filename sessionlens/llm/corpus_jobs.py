"""The operators applied to the tables of a folder.

Each job takes the session and a folder with ``documents.parquet``,
``labels.parquet``, ``pages.parquet``, ``embeddings.parquet`` and
``benchmark.parquet``, and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .exact import exact_duplicates
from .mixing import mix_sources
from .near import near_duplicates
from .packing import pack
from .quality import quality_score, train_quality
from .ranked_search import ranked_documents
from .secret_scan import find_secrets
from .sharding import shard_documents
from .toxicity import toxic_passages, train_toxicity
from .vectors import near_vectors
from .web_pages import extract_main_text, train_page_weights

#: Scores from which a document counts as good, and as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(folds: int) -> Column:
    """A document's fold, the same in every table that has its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of password assignments, access keys and long hexadecimal strings, the
    digest of their places, and the places of all findings."""
    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def n(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return find_secrets(read(spark, folder, "documents")).select(
        "doc_id", n("assign").alias("n_assign"), n("access").alias("n_access"), n("hex").alias("n_hex"),
        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix whose sources weigh 1, 2 and 3 in turn."""
    return mix_sources(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, with a checksum of each one's tokens."""
    return pack(read(spark, folder, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four in five folds."""
    docs = read(spark, folder, "documents")
    model = train_quality(docs, read(spark, folder, "labels").where(fold(5) != 0))
    return (docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its toxic passages, learnt from the labels of two in three folds."""
    docs = read(spark, folder, "documents")
    model = train_toxicity(docs, read(spark, folder, "labels").where(fold(3) != 1))
    return (docs.select("doc_id", (fold(3) == 1).alias("held_out"), toxic_passages(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.passages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes. Shards are dealt by size, so they do not grow by moving rows to a new one."""
    return shard_documents(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, folder, "pages")
    text = extract_main_text(F.col("html"), train_page_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four in five pairs of neighbouring words, directly or over others."""
    return near_duplicates(read(spark, folder, "documents"), width=2)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts but for white space."""
    return exact_duplicates(read(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings that point in nearly the same direction, directly or over others."""
    return near_vectors(read(spark, folder, "embeddings"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
