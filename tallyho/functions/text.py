"""Tokenizers for raw text lines.

Five ways of cutting a line are used by the text queries and they are not
interchangeable:

* ``whitespace_tokens``: maximal runs of characters other than space, tab, line
  feed, carriage return and form feed. Vertical tab and no-break space belong to
  the token.
* ``ascii_words``: maximal runs of ASCII letters; everything else separates.
* ``symbols``: every code point, and one empty string for an empty line.
* ``letters``: every letter of the Basic Multilingual Plane, lower-cased alone.
* ``space_pieces``: pieces between single spaces after trailing spaces are cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions (Java syntax) behind the tokenizers.
WHITESPACE_TOKEN_RE = r"[^ \t\n\r\f]+"
ASCII_WORD_RE = r"[a-zA-Z]+"
ASCII_LETTER_RE = r"\A[a-zA-Z]\z"
# A letter (general category L) with a code point of at most U+FFFF.
BMP_LETTER_RE = r"[\p{L}&&[\x{0}-\x{FFFF}]]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(line: Column | str) -> Column:
    """Array of the non-empty runs between space, tab, LF, CR and FF."""
    return F.regexp_extract_all(_col(line), F.lit(WHITESPACE_TOKEN_RE), 0)


def ascii_words(line: Column | str) -> Column:
    """Array of the maximal runs of ASCII letters, so ``it's`` gives ``it`` and ``s``."""
    return F.regexp_extract_all(_col(line), F.lit(ASCII_WORD_RE), 0)


def letter_words(line: Column | str) -> Column:
    """Array of the maximal runs of letters of any script, in lower case."""
    return F.transform(F.regexp_extract_all(_col(line), F.lit(r"\p{L}+"), 0), F.lower)


def symbols(line: Column | str) -> Column:
    """Array of the code points of a line; an empty line gives one empty string."""
    return F.split(_col(line), "")


def bmp_letters(line: Column | str) -> Column:
    """Array of the letters of a line that lie in the BMP, as they are written."""
    return F.regexp_extract_all(_col(line), F.lit(BMP_LETTER_RE), 0)


def lower_letter(letter: Column | str) -> Column:
    """One letter lower-cased alone, keeping the first code point of the result.

    This gives the simple one-to-one case mapping: ``İ`` becomes ``i`` (not
    ``i`` plus a combining dot) and a lone ``Σ`` becomes ``σ``, never the
    final form.
    """
    return F.substring(F.lower(_col(letter)), 1, 1)


def letters(line: Column | str) -> Column:
    """Array of the BMP letters of a line, each lower-cased on its own."""
    return F.transform(bmp_letters(line), lower_letter)


def space_pieces(line: Column | str) -> Column:
    """Array of the pieces between single U+0020 spaces.

    Trailing spaces are removed first. Leading and doubled spaces give empty
    pieces, an empty line gives one empty piece and a line of only spaces none.
    Tabs and other white space stay inside the pieces.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def contains_ignore_case(value: Column | str, needle: Column | str) -> Column:
    """Literal substring test on the lower-cased value and needle."""
    needle = F.lit(needle) if isinstance(needle, str) else needle
    return F.lower(_col(value)).contains(F.lower(needle))
