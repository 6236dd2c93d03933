import re

from tallyho.llm import licenses
from tests.llm.rows import SCHEMA, documents

TEXTS = [
    None, "", "mit", "Mit License", "mit-license; MIT LICENSE mit license license", "admit license", "cc by cc by-nc CC--BY",
    "GNU General\nPublic ... License v3, Apache License", "É cc by É", "the gnu genral public licence applies",
    "Apache Licence 2.0", "cc bye", "licensed under apache  licens now", "mit lichen", "gnu general public " * 50, "mit license " * 2000,
]


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_query_matches_brute_force(spark, scratch):
    documents(spark, TEXTS).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in licenses.licenses_query(spark, scratch).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i])[1:6] == brute(text), text
        assert set(rows[i].base_labels.split(",")) - {""} <= set(rows[i].labels.split(","))
        assert 0 <= rows[i].score <= 1
    assert [rows[i].labels for i in (9, 10, 11, 12, 13)] == ["gpl", "apache", "", "apache", ""]
    assert [(s.word, s.words, s.edits) for s in rows[9].spans] == [(1, 4, 2)]
    assert rows[3].score == 1 > rows[10].score > 0 == rows[1].score


def test_every_single_edit_is_found():
    notice = licenses.Notice("apache license", "apache")
    for i in range(1, 13):
        for changed in ("apache license"[:i] + "apache license"[i + 1 :], "apache license"[:i] + "q" + "apache license"[i:]):
            assert notice.find(licenses.spaced_words(f"before {changed} after".encode())), changed


def test_a_text_full_of_notices_takes_time_in_proportion(spark):
    text = "gnu generol public license, " * 100_000
    spans = licenses.license_notices(documents(spark, [text])).select("fuzzy").first()[0]
    assert [s.word for s in spans if s.label == "gpl"] == list(range(0, 400_000, 4))


def test_no_documents(spark):
    assert licenses.license_notices(spark.createDataFrame([], SCHEMA)).count() == 0
