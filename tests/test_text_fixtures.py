"""Small hand-made text fixtures with edge cases the generated tables may lack."""

from pyspark.sql import functions as F

from tallyho.plans import text

# Made-up lines for the tests.
LINES = ["The fun, the Fun", "", "refund\tfun,  it's", "École 42 "]


def lines_df(spark, lines):
    return spark.createDataFrame(
        [(1, i + 1, s) for i, s in enumerate(lines)], "doc_id long, line_no long, line string"
    )


def as_dict(df, key, value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count(spark):
    got = as_dict(text.word_count(lines_df(spark, LINES)), "word")
    assert got == {"fun,": 2, "42": 1, "Fun": 1, "The": 1, "it's": 1, "refund": 1, "the": 1, "École": 1}


def test_letter_frequency_order(spark):
    got = [(r.letter, r.n) for r in text.letter_frequency(lines_df(spark, LINES)).collect()]
    assert got[:4] == [("e", 4), ("f", 4), ("n", 4), ("u", 4)]
    assert got[4:6] == [("t", 3), ("h", 2)]
    assert [x for x, _ in got[6:]] == ["c", "d", "i", "l", "o", "r", "s", "é"]


def test_find_tokens(spark):
    got = sorted(r.word for r in text.find_tokens(lines_df(spark, LINES), "fun").collect())
    assert got == ["Fun", "fun,", "refund"]
    upper = sorted(r.word for r in text.find_tokens(lines_df(spark, LINES), "FUN").collect())
    assert upper == got


def test_corpus_profile(spark):
    row = text.corpus_profile(lines_df(spark, LINES)).collect()[0]
    assert tuple(row) == (4, 9, 8, 43, 23, 15)


def test_corpus_profile_empty_input(spark):
    row = text.corpus_profile(lines_df(spark, [])).collect()[0]
    assert tuple(row) == (0, 0, 0, 0, 0, 0)


def test_line_search(spark):
    df = lines_df(spark, LINES)
    assert [r.line_no for r in text.line_search(df, "fun").orderBy("line_no").collect()] == [1, 3]
    assert [r.line_no for r in text.line_search(df, "Fun").collect()] == [1]
    assert text.line_search(df, "FUN").count() == 0
    assert text.line_search(df, "").count() == 4


def test_space_token_count(spark):
    got = as_dict(text.space_token_count(lines_df(spark, LINES)), "word")
    assert got == {"": 2, "The": 1, "fun,": 1, "the": 1, "Fun": 1, "refund\tfun,": 1, "it's": 1, "École": 1, "42": 1}


def test_single_line_edge_cases(spark):
    vt = lines_df(spark, ["b\x0bc\xa0d"])
    assert as_dict(text.word_count(vt), "word") == {"b\x0bc\xa0d": 1}
    greek = lines_df(spark, ["İΟΣ"])
    assert as_dict(text.letter_frequency(greek), "letter") == {"i": 1, "ο": 1, "σ": 1}
    non_bmp = lines_df(spark, ["\U0001d400"])
    assert text.letter_frequency(non_bmp).count() == 0
    assert text.corpus_profile(non_bmp).collect()[0].n_symbols == 1
    spaces = lines_df(spark, ["  "])
    assert text.word_count(spaces).count() == 0
    assert text.space_token_count(spaces).count() == 0
    assert text.corpus_profile(spaces).collect()[0].n_symbols == 2


def test_symbol_frequency_laws(spark):
    df = lines_df(spark, LINES + ["a\U0001d400b", "tab\there\r"])
    symbols = text.symbol_frequency(df)
    profile = text.corpus_profile(df).collect()[0]
    assert symbols.agg(F.sum("n")).collect()[0][0] == profile.n_symbols
    assert symbols.count() == profile.n_distinct_symbols
    words = text.alpha_word_frequency(df)
    assert words.agg(F.sum("n")).collect()[0][0] == profile.n_words
    assert words.count() == profile.n_distinct_words


def test_case_insensitive_word_count_matches_python(spark):
    lines = ["İSTANBUL istanbul", "ΟΔΟΣ οδος Οδός", "Fun FUN fun"]
    got = as_dict(text.case_insensitive_word_count(lines_df(spark, lines)), "word")
    expected = {}
    for line in lines:
        for token in line.split():
            expected[token.lower()] = expected.get(token.lower(), 0) + 1
    assert got == expected


def test_per_doc_queries_count_copies_once(spark):
    rows = [(1, 1, "a b a"), (1, 1, "a b a"), (1, 2, ""), (2, 1, "b"), (2, 2, None)]
    df = spark.createDataFrame(rows, "doc_id long, line_no long, line string")
    counts = {(r.doc_id, r.word): r.n for r in text.word_count_by_doc(df).collect()}
    assert counts == {(1, "a"): 2, (1, "b"): 1, (2, "b"): 1}
    top = [(r.doc_id, r.rank, r.word) for r in text.top_words_by_doc(df, k=1).collect()]
    assert sorted(top) == [(1, 1, "a"), (2, 1, "b")]
    report = {r.doc_id: r for r in text.text_line_quality_report(df).collect()}
    assert report[1].n_rows == 3 and report[1].n_repeated == 1 and report[1].n_empty == 1
    assert report[2].n_null == 1


def test_approx_estimates_within_bounds(spark):
    from tests.conftest import data_dir

    lines = spark.read.parquet(data_dir("sf0.01") + "/text_lines.parquet")
    exact = text.vocabulary(lines).count()
    est = text.approx_distinct_words(lines).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact
    counts = {r.word: r.n for r in text.word_count(lines).collect()}
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c = ranked[99]
    top = {r.word: r.n_est for r in text.approx_top_words(lines, k=100).collect()}
    assert len(top) <= 100
    for word, n_est in top.items():
        assert abs(n_est - counts[word]) <= 0.001 * total
        assert counts[word] >= c - 0.002 * total
    for word, n in counts.items():
        if n > c + 0.002 * total:
            assert word in top
