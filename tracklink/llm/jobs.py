"""Corpus preparation jobs over a folder of tables.

Every job takes ``(spark, tables_dir)``, applies one operator of this package
to a whole table and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.llm.decontamination import find_leaks
from tracklink.llm.divergence import source_divergence
from tracklink.llm.embedding_dedup import near_duplicate_vectors
from tracklink.llm.filter_audit import audit_filters
from tracklink.llm.language_id import identify_language, train
from tracklink.llm.line_dedup import remove_widespread_lines
from tracklink.llm.ngram_join import similar_groups
from tracklink.llm.packing import pack, tokenize
from tracklink.llm.page_text import extract_pages
from tracklink.llm.personal_data import personal_data_digests
from tracklink.llm.secret_scan import secret_digests
from tracklink.llm.storage import in_small_batches
from tracklink.llm.substring_dedup import remove_repeated_passages


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Documents never trained on: a fixed quarter, chosen by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = tokenize(_table(spark, tables_dir, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that saw no held-out one."""
    documents = _table(spark, tables_dir, "documents")
    model = train(documents.where(~held_out(F.col("doc_id"))))
    predicted = identify_language(documents.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), model)
    return predicted.drop("text")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document."""
    return secret_digests(_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data_digests(_table(spark, tables_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that are spread over many sites."""
    return remove_widespread_lines(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return similar_groups(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, edits included."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the words that are left."""
    cleaned = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each source is from that of its language's other sources, and by which terms."""
    return source_divergence(in_small_batches(_table(spark, tables_dir, "documents")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_pages(in_small_batches(_table(spark, tables_dir, "pages")))


def filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, at every step of each of their orders."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
