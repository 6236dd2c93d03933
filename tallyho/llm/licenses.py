"""Search for short license notices, with typing errors allowed.

A notice of m characters that occurs with at most k edits keeps at least one of
k + 1 pieces intact. Texts are therefore searched for the exact pieces first,
which is a plain substring search, and only the surroundings of a piece are
matched with the edits allowed, by the ``regex`` library. Notices too short to
bear an edit are found exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tallyho.llm.texts import WORD_TABLE, map_texts, read_documents

# The words of a notice, and the label of the license that it names.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission to use copy modify and or distribute this software": "isc",
    "boost software license": "bsl",
    "eclipse public license": "epl",
}
CHARS_PER_EDIT = 9


class Notice:
    """One notice with its pieces and its pattern. ``edits`` is the most it may differ by."""

    def __init__(self, phrase: str, label: str):
        self.phrase, self.label = phrase.encode(), label
        self.edits = len(phrase) // CHARS_PER_EDIT
        size, parts = len(phrase), self.edits + 1
        cuts = [size * i // parts for i in range(parts + 1)]
        self.pieces = [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.pattern = regex.compile(
            rb"(?b)(?<= )(?:%s){i<=%d,d<=%d,s<=%d,e<=%d}(?= )" % (regex.escape(self.phrase), *[self.edits] * 4)
        )

    def find(self, words: bytes) -> set[tuple[int, int, int]]:
        """Spans (start, end, edits) in words that are each enclosed by one space."""
        found = set()
        for offset, piece in self.pieces:
            at, done = words.find(piece), -1
            while at >= 0:
                start, end = max(0, at - offset - self.edits - 1), at - offset + len(self.phrase) + self.edits + 1
                if match := self.pattern.search(words, start, min(len(words), end)):
                    found.add((match.start(), match.end(), sum(match.fuzzy_counts)))
                    done = match.end() - 1
                at = words.find(piece, max(at + 1, done))
        return found


def spaced_words(text: bytes) -> bytes:
    """The lower-cased words (runs of ASCII letters, digits and other characters), each enclosed by one space."""
    words = text.translate(WORD_TABLE).split()
    return b" %s " % b" ".join(words) if words else b" "


def exact_places(words: bytes, phrase: str) -> list[int]:
    """Indexes of the words at which the words of ``phrase`` stand one after the other."""
    needle, found, at, word, last = b" %s " % phrase.encode(), [], -1, 0, 0
    while (at := words.find(needle, at + 1)) >= 0:
        word += words.count(b" ", last, at)
        last = at
        found.append(word)
    return found


def numbered(words: bytes, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Ascending spans, each after the index of its first word; counted on from one span to the next."""
    word, last = -1, 0
    for start, end, edits in spans:
        word += words.count(b" ", last, start)
        last = start
        yield word, start, end, edits


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, more: dict[str, str] = MORE_NOTICES) -> DataFrame:
    """Notices in every document.

    ``phrases`` are looked up exactly: ``exact`` has the word index of each place
    and the label. All notices are also searched with edits: ``fuzzy`` has the
    index of the first word, the number of words, the edits and the label. A
    null text is empty and has neither. Repeated rows give equal results, and an
    empty table gives no rows.
    """
    notices = [(p, label) for p, label in {**phrases, **more}.items()]
    place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    span = pa.list_(pa.struct([("word", pa.int64()), ("words", pa.int64()), ("edits", pa.int32()), ("label", pa.string())]))

    def compute(texts: list[bytes]) -> list[pa.Array]:
        search = _notices(tuple(notices))
        counts, exact, fuzzy = [], [], []
        for text in texts:
            words = spaced_words(text)
            counts.append(words.count(b" ") - 1)
            exact.append([{"word": i, "label": label} for phrase, label in phrases.items() for i in exact_places(words, phrase)])
            fuzzy.append([
                {"word": word, "words": words.count(b" ", a, b) + 1, "edits": edits, "label": n.label}
                for n in search for word, a, b, edits in numbered(words, sorted(n.find(words)))
            ])
        return [pa.array(counts, pa.int64()), pa.array(exact, place), pa.array(fuzzy, span)]

    return map_texts(
        docs, ["doc_id"], compute,
        "n_words long, exact array<struct<word: long, label: string>>, "
        "fuzzy array<struct<word: long, words: long, edits: int, label: string>>",
    )


_READY: dict[tuple[tuple[str, str], ...], list[Notice]] = {}


def _notices(phrases: tuple[tuple[str, str], ...]) -> list[Notice]:
    """The compiled notices, kept for the next batch of the same worker."""
    if phrases not in _READY:
        _READY[phrases] = [Notice(p, label) for p, label in phrases]
    return _READY[phrases]


def licenses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of all documents: exact places, labels, and a score.

    The score is 1 for an exact notice, less for one with edits, and 0 for none.
    """
    return license_notices(read_documents(spark, tables_dir)).selectExpr(
        "doc_id", "n_words", "cast(size(exact) as long) n_base",
        "array_min(exact.word) first_word", "array_max(exact.word) last_word",
        "array_join(array_sort(array_distinct(exact.label)), ',') base_labels",
        "array_join(array_sort(array_distinct(concat(exact.label, fuzzy.label))), ',') labels",
        "case when size(exact) > 0 then 1D when size(fuzzy) > 0 then 1D / (1 + array_min(fuzzy.edits)) else 0D end score",
        "fuzzy spans",
    )
