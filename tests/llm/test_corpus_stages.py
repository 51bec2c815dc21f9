"""The stages of the corpus pipeline on small documents made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from tracklink.llm.packing import assemble, tokenize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_lines int, others int"
ITEM = "which of these seven made up questions was asked by nobody at all until today"


def documents():
    draw = random.Random(4)
    vocabulary = {"en": "the and of that with from this have not are".split(), "de": "der und die das nicht mit ist ein auf sich".split()}
    rows = []
    for k in range(60):
        lang = ("en", "de")[k % 2]
        text = " ".join(draw.choice(vocabulary[lang]) + draw.choice(["", "ing", "ung", str(k)]) for _ in range(60))
        rows.append((k, f"{text}\nAccept all made up cookies", lang, f"site{k % 20}"))
    rows += [(100, rows[0][1], "en", "copy"), (101, f"{rows[3][1]} {ITEM}", None, None), (102, None, "en", "x"), (103, "", None, "x")]
    rows += [(104, "123 456", "en", "x"), (105, "word", "de", "x"), rows[7]]
    return [(*row, None if row[1] is None else len(row[1]), "kept", -3, 9) for row in rows]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(documents(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_and_their_columns(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ids = {}
    for name, stage in P.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir).checkpoint()
        rows = docs.collect()
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
        assert all((r["score"], r["n_lines"], r["others"]) == ("kept", -3, 9) for r in rows)
        assert all(r["n_chars"] == len(r["text"]) for r in rows)
        ids[name] = sorted(r["doc_id"] for r in rows)
    clean = sorted([*range(60), 7])
    assert ids["language"] == ids["lines"] == sorted([*clean, 100, 101, 105])
    assert ids["near_duplicates"] == sorted([*clean, 101, 105])
    assert ids["benchmark"] == sorted([*clean, 105])
    assert docs.where(F.col("text").contains("Accept all")).count() == 1
    placed = P.STAGES[-1][1](spark, docs, tables_dir)
    assert placed.select("doc_id").distinct().count() == 61


def test_stages_take_empty_tables(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").limit(0)
    for _, stage in P.STAGES:
        assert stage(spark, docs, tables_dir).count() == 0


def test_sequences_hold_every_token(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    placed = P.packed(spark, docs, tables_dir).checkpoint()
    expected = sorted(bytes(r["ids"]) for r in tokenize(docs).collect())
    sequences = {r["sequence_id"]: bytes(r["ids"]) for r in assemble(placed).collect()}
    found = [sequences[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])] for r in placed.drop("ids").collect()]
    assert sorted(found) == expected
    assert sum(map(len, sequences.values())) == sum(map(len, expected))
