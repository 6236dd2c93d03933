"""Matching many needles against many strings with an equi-join.

Every needle has an anchor, its first characters, four at most. Each string is
cut into its distinct substrings of the anchors' lengths, those are joined with
the anchors, and ``contains`` confirms the matches. That takes at most five
cuts of a string, however many needles and needle lengths there are. The anchor
of an empty needle is the empty string, which every string has.

Most substrings of a text are no anchor. Those with a character that no anchor
has in that position are passed over while the text is scanned.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANCHOR_CHARS = 4
# Characters from this one on are not told apart while scanning; long lists of them would be slow to match.
BEYOND_LATIN = 0x100


def _substrings(text: Column, allowed: list[set[int]]) -> Column:
    """Substrings of ``text`` with an allowed character in each position (one empty string for no positions).

    One regular-expression pass: each match consumes one code point and a
    look-ahead captures the code points starting there, so the cost is
    linear in the text. (Positional ``substring`` on UTF-8 text rescans from the
    start and would make long lines quadratic.)
    """
    if not allowed:
        return F.array(F.lit(""))
    codes = ("".join(f"\\x{{{c:x}}}" if c < BEYOND_LATIN else f"\\x{{{c:x}}}-\\x{{10ffff}}" for c in sorted(position)) for position in allowed)
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=({''.join(f'[{c}]' for c in codes)}))."), 1)


def _anchor_characters(anchors: DataFrame) -> dict[int, list[set[int]]]:
    """For each length of ``_anchor``, the codes of the characters that occur in each of its positions."""
    found = defaultdict(lambda: defaultdict(set))
    characters = F.posexplode_outer(F.regexp_extract_all("_anchor", F.lit("(?s)(.)"), 1)).alias("place", "character")
    code = F.least(F.ascii("character"), F.lit(BEYOND_LATIN))
    for length, place, c in anchors.select(F.length("_anchor").alias("n"), characters).select("n", "place", code).distinct().collect():
        if length:
            found[length][place].add(c)
        else:
            found[0] = {}
    return {n: [found[n][i] for i in sorted(found[n])] for n in sorted(found)}


def match_needles(texts: DataFrame, text_col: str, needles: DataFrame, needle_col: str = "needle") -> DataFrame:
    """Rows of ``texts`` joined with every row of ``needles`` whose needle occurs
    in ``text_col`` as a literal substring; null needles and texts never match.

    Each (text row, needle row) pair appears once however often the needle
    occurs. The characters in each position of the anchors are collected on the
    driver, some 2,600 values at most, so that few strings are cut in vain.
    """
    anchored = needles.where(F.col(needle_col).isNotNull()).withColumn("_anchor", F.substring(needle_col, 1, ANCHOR_CHARS))
    text = F.col(text_col)
    cuts = F.array_distinct(F.concat(*[_substrings(text, allowed) for allowed in (_anchor_characters(anchored) or {0: []}).values()]))
    cut = texts.where(text.isNotNull()).select("*", F.explode(cuts).alias("_anchor"))
    return cut.join(anchored, "_anchor").where(text.contains(F.col(needle_col))).drop("_anchor")
