"""Joining strings that are at most two typing errors apart, with an equi-join.

Two strings that differ by two edits or fewer become equal when at most two
characters are deleted from each, and so do their first few characters. Every
string is therefore filed under its beginning with up to two characters left
out, and the two sides meet where they are filed alike. Looking at beginnings
only keeps the entries at a few dozen for a string of any length.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Characters of the beginning. More mean fewer chance meetings and more entries.
BEGINNING = 8


def _entries(text: Column) -> Column:
    """The beginning of ``text`` with up to two characters left out, in all ways."""
    def without(places: tuple[int, ...]) -> Column:
        edges = [0, *(p for place in places for p in (place, place + 1)), BEGINNING]
        return F.concat(*(F.substring(text, a + 1, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True)))

    ways = [places for n in range(MAX_EDITS + 1) for places in combinations(range(BEGINNING), n)]
    return F.array_distinct(F.array(*(without(places) for places in ways)))


def within_two_edits(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """All pairs of rows whose texts are at most two edits apart, with ``edits``.

    An edit inserts, deletes or replaces one code point. The rows of either side
    should be distinct, since each pair of rows is confirmed once. Null texts
    have no pairs.
    """
    a, b = F.col(left_col), F.col(right_col)
    filed = left.select("*", F.explode(_entries(a)).alias("_entry"))
    meetings = filed.join(right.select("*", F.explode(_entries(b)).alias("_entry")), "_entry")
    near = meetings.where(F.abs(F.length(a) - F.length(b)) <= MAX_EDITS).drop("_entry").distinct()
    return near.withColumn("edits", F.levenshtein(a, b, MAX_EDITS)).where("edits >= 0")
