"""From raw documents to packed training sequences.

Poor and toxic documents go, then groups of lines that repeat, then all but one of each group of near copies; what is
left is mixed to source weights and packed into sequences.  Every stage writes Parquet, which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.llm import quality
from wasteflow.llm.line_dedup import remove_repeated_chunks
from wasteflow.llm.mixing import mixed
from wasteflow.llm.packing import pack_examples
from wasteflow.llm.queries import CLEAN_SHARE, ratings, tokenizer
from wasteflow.llm.shingle_join import link_alike
from wasteflow.llm.tables import numbered, saved


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model rates good and clean."""
    model = quality.train(docs, ratings(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    frame, names = numbered(docs)
    graded = quality.graded(frame.withColumn("text", F.col(names["text"])), model)
    return graded.filter(F.col("top_chance") >= CLEAN_SHARE * quality.spotless_chance(model)).select(*[F.col(n).alias(c) for c, n in names.items()])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without groups of lines that an earlier document has."""
    return remove_repeated_chunks(docs)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents without an id come last.  Rows are told apart by id and text, so different texts with the same id (or none) are
    documents of their own; of rows with equal id and text, one stays.
    """
    frame, names = numbered(docs)
    doc_id, text = names["doc_id"], names["text"]
    rows = saved(frame.withColumn("key", F.xxhash64(doc_id, text)).dropDuplicates(["key"]))
    groups = link_alike(rows.select(F.col("key").alias("doc_id"), F.col(text).alias("text")))
    first = (groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", doc_id), "key")
             .groupBy("component_id").agg(F.min(F.struct(F.col(doc_id).isNull().alias("last"), doc_id, "key"))["key"].alias("key")))
    return rows.join(first, "key", "left_semi").select(*[F.col(n).alias(c) for c, n in names.items()])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return pack_examples(docs, tokenizer("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality", keep_clean),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_alike),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
