"""The fuzzy word search against the edit distance of every pair of word and needle."""

import random

import regex

from tallyho.operators.edit_distance import within_two_edits
from tallyho.plans.search import fuzzy_word_search, fuzzy_word_search_query
from tests.conftest import data_dir


def edits(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def test_all_pairs_of_short_and_long_strings(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 13))) for _ in range(300)}
    words |= {w + "abcabcabcabcabc" for w in sorted(words)[:60]} | {"x" * 20_000, "x" * 19_998 + "y", "𝒳𝒳", "𝒳"}
    needles = rng.sample(sorted(w for w in words if len(w) < 99), 60) + ["", " ", "a b", "x" * 20_001, "𝒳b"]
    left = spark.createDataFrame([(w,) for w in words] + [(None,)], "word string")
    right = spark.createDataFrame([(n,) for n in needles] + [(None,)], "needle string").distinct()
    got = {tuple(r) for r in within_two_edits(left, "word", right, "needle").collect()}
    near = {(w, n, d) for w in words for n in needles if len(w) < 99 and abs(len(w) - len(n)) <= 2 and (d := edits(w, n)) <= 2}
    assert got == near | {("x" * 20_000, "x" * 20_001, 1)}


def test_terms_are_lower_cased_but_not_cut(spark):
    lines = spark.createDataFrame([("Hello WORLD, it's ok",), ("hello hello",), (None,)], "line string")
    terms = spark.createDataFrame([(1, "HELO"), (2, "helo"), (3, None), (4, ""), (5, "wor ld"), (6, "zzzzz")], "term_id long, needle string")
    got = sorted(tuple(r) for r in fuzzy_word_search(lines, terms).collect())
    assert got == [(1, "hello", 1), (2, "hello", 1), (4, "it", 2), (4, "ok", 2), (4, "s", 1), (5, "world", 1)]


def test_every_submitted_term(spark):
    folder = data_dir("odd")
    texts = [r[0] for r in spark.read.parquet(f"{folder}/text_lines.parquet").select("line").distinct().collect() if r[0]]
    words = {w.lower() for t in texts for w in regex.findall(r"\p{L}+", t)}
    terms = [(r[0], r[1].lower()) for r in spark.read.parquet(f"{folder}/search_terms.parquet").select("term_id", "needle").collect() if r[1] is not None]
    expected = {(i, w, d) for i, n in terms for w in words if abs(len(w) - len(n)) <= 2 and (d := edits(w, n)) <= 2}
    got = [tuple(r) for r in fuzzy_word_search_query(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
