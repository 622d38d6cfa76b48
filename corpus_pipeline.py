"""Corpus preparation in stages, from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table, which is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.exact import exact_groups
from quantfold.llm.leaks import benchmark_leaks
from quantfold.llm.packing import default_vocabulary, packed_sequences
from quantfold.llm.similar import similar_documents
from quantfold.llm.store import saved
from quantfold.llm.toxicity import labelled_texts, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold."""
    scores = toxicity_scores(docs, labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scores.where("predicted = 0").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group with equal texts, that of the smallest doc_id; of rows that share it too, any."""
    return exact_groups(docs).where("kept").dropDuplicates(["text_sha256"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that similar texts connect, that of the smallest doc_id.

    No two texts are equal here. So a row whose doc_id is missing, or used by other rows
    too, goes by a hash of its text, which comes after all ids.
    """
    shared = saved(docs.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("_shared")), "shared-ids")
    by_text = F.xxhash64("text").bitwiseAND((1 << 61) - 1) + (1 << 62)
    keyed = docs.join(shared, "doc_id", "left").withColumn("_key", F.when(F.col("doc_id").isNull() | F.col("_shared").isNotNull(), by_text).otherwise(F.col("doc_id")))
    copies = similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text")).where("doc_id != component_id")
    return keyed.join(copies.select(F.col("doc_id").alias("_key")), "_key", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    found = benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 ids, as pieces of documents with their ids."""
    return packed_sequences(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
