"""Jobs over whole corpus tables: each reads a folder of Parquet tables and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.archives import archived_pages
from quantfold.llm.exact import exact_groups
from quantfold.llm.language import predicted_languages
from quantfold.llm.leaks import benchmark_leaks
from quantfold.llm.packing import default_vocabulary, packed_sequences
from quantfold.llm.passages import without_repeated_units
from quantfold.llm.personal import KINDS, personal_data
from quantfold.llm.repeats import without_repeated_strings
from quantfold.llm.resample import importance_ranks
from quantfold.llm.similar import similar_documents
from quantfold.llm.toxicity import labelled_texts, toxicity_scores


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are the same but for small changes: shingle count and group of every document."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which copy of each stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"), default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain passages of the benchmark, with the passages and their edits."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") > 0).select("doc_id", "leaks")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learnt from three quarters of the labels; the others are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scores = toxicity_scores(docs, labelled_texts(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones; the others are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = predicted_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that repeat lines or sentences of others, with the places cut out and the text that stays."""
    return without_repeated_units(spark.read.parquet(f"{folder}/documents.parquet"), least_words=20)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages in web archives, equal ones once, and list what the archives then hold."""
    records = archived_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in earlier ones too, and a digest of what is left."""
    cut = without_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to draw so that they resemble the benchmark's texts: every document's weight, and the rank of those drawn."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return importance_ranks(spark.read.parquet(f"{folder}/documents.parquet"), benchmark)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind the fixed patterns find, a digest of those places, and all places."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    fixed = F.filter("personal", lambda s: ~s["learnt"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    places = [F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for spans in (fixed, F.col("personal"))]
    return found.select("doc_id", *counts, F.sha2(places[0], 256).alias("base_sha256"), places[1].alias("spans"))
