"""Collocations and ranked search against plain loops over the same lines."""

import math
from collections import Counter

import pytest
import regex

from tallyho.plans.collocations import word_collocations, word_collocations_query
from tallyho.plans.ranked_search import ranked_search_job, relevance_index, search_index
from tallyho.sources.tables import read_table
from tests.conftest import data_dir


def words_by_line(spark, tables):
    lines = {(r.doc_id, r.line_no): r.line for r in read_table(spark, tables, "text_lines").collect() if r.line is not None}
    return {key: [w.lower() for w in regex.findall(r"\p{L}+", line)] for key, line in lines.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collocations(spark, folder):
    tables = data_dir(folder)
    pairs = Counter(p for words in words_by_line(spark, tables).values() for p in zip(words, words[1:]))
    firsts, seconds, total = Counter(), Counter(), sum(pairs.values())
    for (first, second), n in pairs.items():
        firsts[first] += n
        seconds[second] += n
    expected = {}
    for (first, second), n in pairs.items():
        a, b = firsts[first], seconds[second]
        if n * total > a * b:
            cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
            expected[first, second] = n, 2 * sum(c * math.log(c * total / e) for c, e in cells if c)
    got = {(r["first"], r["second"]): (r.n, r.score) for r in word_collocations_query(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for pair, (n, score) in expected.items():
        assert got[pair] == (n, pytest.approx(score, abs=1e-6))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranked_search(spark, folder):
    tables = data_dir(folder)
    files = {}
    for (doc_id, _), words in words_by_line(spark, tables).items():
        files.setdefault(doc_id, Counter()).update(words)
    files = {d: c for d, c in files.items() if c}
    held = Counter(w for c in files.values() for w in c)
    mean = sum(c.total() for c in files.values()) / len(files)
    expected = {}
    for term in read_table(spark, tables, "search_terms").collect():
        scores = Counter()
        for word in {w.lower() for w in regex.findall(r"\p{L}+", term.needle or "")}:
            for d, c in files.items():
                if c[word]:
                    rarity = math.log(1 + (len(files) - held[word] + 0.5) / (held[word] + 0.5))
                    scores[d] += rarity * 2.2 * c[word] / (c[word] + 1.2 * (0.25 + 0.75 * c.total() / mean))
        best = sorted((-round(s, 6), d) for d, s in scores.items())[:10]
        expected |= {(term.term_id, i): (d, -s) for i, (s, d) in enumerate(best, 1)}
    got = {(r.term_id, r.rank): (r.doc_id, r.score) for r in ranked_search_job(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for key, (doc_id, score) in expected.items():
        assert got[key] == (doc_id, pytest.approx(score, abs=2e-6))


def test_no_words(spark):
    lines = spark.createDataFrame([(1, 1, "12 !"), (1, 2, None), (1, 3, "")], "doc_id long, line_no long, line string")
    terms = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "term_id long, needle string")
    assert word_collocations(lines).collect() == []
    assert search_index(relevance_index(lines), terms).collect() == []
