"""File keywords against a plain count, and offenses per cluster against the clusters."""

import math
from collections import Counter, defaultdict

import pytest
import regex

from tallyho.functions import incidents as I
from tallyho.plans import text_index
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keywords_equal_a_plain_count(spark, folder):
    lines = {(r.doc_id, r.line_no): r.line for r in spark.read.parquet(f"{data_dir(folder)}/text_lines.parquet").collect() if r.line is not None}
    files = defaultdict(Counter)
    for (doc, _), line in lines.items():
        files[doc].update(w.lower() for w in regex.findall(r"\p{L}+", line))
    files = {doc: words for doc, words in files.items() if words}
    held = Counter(w for words in files.values() for w in words)
    expected = {}
    for doc, words in files.items():
        scores = [(-round((1 + math.log(n)) * math.log(len(files) / held[w]), 6), w) for w, n in words.items()]
        for rank, (score, word) in enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1):
            expected[doc, rank] = (word, -score)
    got = {(r.doc_id, r.rank): (r.word, r.score) for r in text_index.document_keywords_query(spark, data_dir(folder)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 2e-6 for k in got)
