"""Matching needles as literal substrings, against Python's own search."""

from tallyho.operators.substring_index import match_needles

# Made-up texts with signs that regular expressions treat in a special way, other scripts, and empty ones.
TEXTS = ["", " ", "the then", "a^b]c", "[a-z]&&[b]", "x\\\\d\\n", "two\nlines\r", "naïve Σοφία", "ß ss", "😀😁 smile", "𝔘𝔫𝔦", "tab\tend", "the then", None]
NEEDLES = ["", "t", "the", "then ", "^b", "]", "-z]&", "&&", "\\", "\\d", "\n", "ï", "Σοφ", "οφία", "ß", "😁", "😀😁 s", "𝔫", "\te", "zzz", "THE", "the", None]


def pairs(spark, texts, needles):
    lines, terms = spark.createDataFrame(list(enumerate(texts)), "id int, line string"), spark.createDataFrame(list(enumerate(needles)), "term_id int, needle string")
    found = match_needles(lines, "line", terms)
    return found, sorted((r.id, r.term_id) for r in found.collect())


def test_matches_are_those_of_a_plain_search(spark):
    expected = [(i, j) for i, t in enumerate(TEXTS) for j, n in enumerate(NEEDLES) if t is not None and n is not None and n in t]
    assert pairs(spark, TEXTS, NEEDLES)[1] == expected
    assert pairs(spark, TEXTS, [None])[1] == pairs(spark, TEXTS, [])[1] == []
    assert pairs(spark, ["", "a", None], [""])[1] == [(0, 0), (1, 0)]


def generated_rows(node):
    """Rows made by the explode steps of a plan that has run."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return generated_rows(node.executedPlan())
    if "QueryStage" in node.nodeName():
        return generated_rows(node.plan())
    own = node.metrics().apply("numOutputRows").value() if node.nodeName() == "Generate" else 0
    return own + sum(generated_rows(node.children().apply(i)) for i in range(node.children().size()))


def test_substrings_that_start_no_needle_are_not_looked_up(spark):
    found, got = pairs(spark, ["the quick brown fox jumps over the lazy dog"] * 20, ["dog", "lazy", "Q"])
    assert len(got) == 40
    assert 40 <= generated_rows(found._jdf.queryExecution().executedPlan()) <= 100
