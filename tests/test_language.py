"""Language classifier: held-out accuracy on the labelled files and coverage of
every unlabelled file that has a line, including odd rows."""

import pytest
from pyspark.sql import functions as F

from tallyho.plans import language
from tests.conftest import data_dir


def test_held_out_accuracy_is_at_least_ninety_percent(spark):
    for folder in ("sf0.01", "sf0.1"):
        row = language.doc_language_accuracy(spark, data_dir(folder)).first()
        assert row.n_held_out > 0
        assert row.accuracy >= 0.9, (folder, row)


def test_one_prediction_per_unlabelled_file_with_a_line(spark):
    for folder in ("sf0.01", "odd"):
        d = data_dir(folder)
        predicted = language.doc_language_classifier(spark, d)
        docs = spark.read.parquet(f"{d}/text_docs.parquet")
        lines = spark.read.parquet(f"{d}/text_lines.parquet")
        expected = docs.where(F.col("lang").isNull()).join(
            lines.where(F.col("line").isNotNull()), "doc_id", "left_semi").select("doc_id")
        got = predicted.collect()
        assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in expected.collect())
        assert {r.lang for r in got} <= {"en", "fr", "de", "el", "tr"}


def test_hand_built_corpus(spark):
    # Made-up sentences for the test; file 4 has only an empty line, file 5 only a null.
    docs = spark.createDataFrame(
        [(1, "en"), (2, "fr"), (3, None), (4, None), (5, None), (6, None)],
        "doc_id bigint, lang string")
    lines = spark.createDataFrame(
        [(1, 1, "the cat and the dog are with the other animals"),
         (1, 1, "the cat and the dog are with the other animals"),
         (2, 1, "le chat et le chien sont avec les autres animaux"),
         (3, 1, "the dog and the other cat"),
         (4, 1, ""),
         (5, 1, None),
         (6, 1, "LES CHIENS ET LES CHATS")],
        "doc_id bigint, line_no bigint, line string")
    got = {r.doc_id: r.lang for r in language.classify_languages(docs, lines).collect()}
    assert set(got) == {3, 4, 6}
    assert got[3] == "en" and got[6] == "fr"
    assert got[4] in {"en", "fr"}


def test_no_labelled_file_is_an_error(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id bigint, lang string")
    lines = spark.createDataFrame([(1, 1, "made-up text for the test")], "doc_id bigint, line_no bigint, line string")
    with pytest.raises(ValueError):
        language.classify_languages(docs, lines)
