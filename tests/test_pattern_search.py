"""The pattern language against Python's regular expressions, and the files that a search opens."""

import random
import re

import pytest
from tallyho.plans.pattern_search import search_patterns, write_pattern_index

TEXTS = ["", "a", "ab", "abc", "xabcx", "aabbcc", "cab\r", "line two", "a.b", "a+b", "a\\d1", "(x)", "]", "-", "été", "𝒳y", "abc\x0babc", "foo bar foo", "{2}", "aaaa"]
PATTERNS = [
    "", "abc", "^a", "c$", "a.b", r"a\.b", r"a\+b", "[abc]+$", "[^a-c]", "a{2}", "a{2,3}b", "a{3,}", "(ab|bc)c", "(a|b)*c", "a?b+c", "^(a|ab)(c|bcd)?$",
    "x(abc)?x", "foo .*foo", "e.two", "[]x]", "[a-]", r"[\]\-]", "(|a)b", "𝒳.", "^.y$", r"\(x\)", "((a|b)c?)+$", "&&", "[&&a]",
]


def test_only_files_that_can_match_are_opened(spark, scratch):
    rng = random.Random(3)
    rows = [(f, i, " ".join(rng.choices(["thou", "thee", "and", "sing", "fun"], k=6))) for f in range(12) for i in range(20)]
    rows += [(12, 1, "a rare word"), (12, 1, "a rare word"), (12, 2, None), (13, 1, "a rar"), (13, 2, "are")]
    write_pattern_index(spark.createDataFrame(rows, "doc_id long, line_no long, line string"), f"{scratch}/index")
    found = search_patterns(spark, f"{scratch}/index", ["r(are|ose) w"])
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("r(are|ose) w", 12, 1)] * 2
    both = search_patterns(spark, f"{scratch}/index", ["fun (sing|and)$", "[x-z]|rare"]).collect()
    expected = [(p, d, n) for p in ("fun (sing|and)$", "[x-z]|rare") for d, n, line in rows if line and re.search(p, line)]
    assert sorted(map(tuple, both)) == sorted(expected)
