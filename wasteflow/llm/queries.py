"""The operators of this package over whole tables, as functions of a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.llm import quality
from wasteflow.llm.embedding_dedup import link_vectors
from wasteflow.llm.graph_search import nearest
from wasteflow.llm.lexical_search import rank_documents
from wasteflow.llm.line_dedup import remove_repeated_chunks
from wasteflow.llm.mixing import choose_documents
from wasteflow.llm.packing import pack_examples
from wasteflow.llm.passage_dedup import remove_repeated_passages
from wasteflow.llm.secret_scan import find_secrets
from wasteflow.llm.shingle_join import link_alike
from wasteflow.llm.substring_dedup import remove_repeated_strings
from wasteflow.llm.token_counts import count_tokens

CONTEXT_TOKENS = 2048
CLEAN_SHARE = 0.75  # of a spotless document's chance of the top grade, from which a document is kept


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ratings(labels: DataFrame) -> DataFrame:
    """Graded ratings from two marks: 0 for poor text, 1 for good but toxic text, 2 for good and clean text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every vector whose id is divisible by 50."""
    embeddings = _table(spark, sf_dir, "embeddings")
    return nearest(embeddings, embeddings.filter("vec_id % 50 = 0"), 5)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2 and 1 in turn takes from every document."""
    return choose_documents(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    kept = remove_repeated_passages(_table(spark, sf_dir, "documents"), 13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return link_vectors(_table(spark, sf_dir, "embeddings"), 0.93)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    kept = remove_repeated_strings(_table(spark, sf_dir, "documents"), 200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context."""
    return (count_tokens(_table(spark, sf_dir, "documents"), tokenizer("word_bpe_49k.json"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    pieces = pack_examples(_table(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that are most likely good and clean, with their expected grade."""
    documents = _table(spark, sf_dir, "documents")
    model = quality.train(documents, ratings(_table(spark, sf_dir, "labels")))
    return (quality.graded(documents.select("doc_id", "text"), model).filter(F.col("top_chance") >= CLEAN_SHARE * quality.spotless_chance(model))
            .select("doc_id", "expected_grade", "top_chance"))


def alike_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return link_alike(_table(spark, sf_dir, "documents"), 5, 75)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without groups of lines that an earlier one has."""
    return remove_repeated_chunks(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item, rare terms counting most."""
    return rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), 10)


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a fingerprint of passwords, access keys and long hexadecimal numbers."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return find_secrets(_table(spark, sf_dir, "documents")).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
