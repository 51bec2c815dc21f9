"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps with the columns they came with; the last one returns their tokens and
where these lie in the training sequences.  ``run`` stores every stage's result before the
next one reads it.  Extra columns pass through whatever their names, and an
empty table gives empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.llm.decontamination import find_leaks
from tracklink.llm.language_id import language, train
from tracklink.llm.line_dedup import remove_widespread_lines
from tracklink.llm.ngram_join import similar_groups
from tracklink.llm.packing import pack, tokenize
from tracklink.llm.storage import in_small_batches, stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, such as null texts and texts without letters.

    The model learns from the documents with a ``lang``; without any, no language can be told.
    """
    return in_small_batches(docs).where(~language(F.col("text"), train(docs))["rejected"])


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that are spread over many sites out of the texts, and count ``n_chars`` anew.

    Every document stays; the first one with such a line keeps it.  Null and empty texts stay as they are.
    """
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("others")
    cleaned = remove_widespread_lines(docs.select("doc_id", "text", "source", others))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*(changed.get(name, F.col(f"others.`{name}`")).alias(name) for name in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates.

    Texts without words are no duplicates of each other; repeated rows of a ``doc_id`` stay together.
    """
    copies = stored(similar_groups(in_small_batches(docs)).where("doc_id <> component_id").select("doc_id"), "near-duplicates")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, edited copies included; null texts contain none."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    leaks = stored(find_leaks(in_small_batches(docs), benchmark).select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences; a null or empty text is one end mark.

    Each piece of a document carries its token ``ids``, so the pieces of a sequence in order of their offset are its content.
    """
    return pack(tokenize(in_small_batches(docs)))


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
