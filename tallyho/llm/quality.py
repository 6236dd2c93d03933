"""Quality rules, run as a cascade that stops at a document's first rejection.

A document is kept if no rule rejects it, so the order of the rules changes the
cost and never the result. Before the main pass each rule is timed on a sample
of the documents, inside the tasks; the rules then run in the order of
rejections per second, and a document that one rule rejects costs no other rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.texts import as_bytes, map_texts, read_documents, text_slices

SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
# Mean number of documents that the rules are timed on.
SAMPLE_DOCUMENTS = 1000


class Text:
    """One text with the measures that rules share, each computed when first asked for.

    Words are runs of characters other than ASCII white space.
    """

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).translate(None, _CONTINUATION))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_ids(self) -> np.ndarray:
        seen: dict[bytes, int] = {}
        return np.fromiter((seen.setdefault(w, len(seen)) for w in self.words), np.int64, len(self.words))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 3-word windows that the text holds more than once."""
        ids = self.word_ids
        if len(ids) < 4:
            return 0
        size = int(ids.max()) + 1
        pairs = ids[:-1] * size + ids[1:]
        if size > 2_000_000:  # size ** 3 would not fit 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * size + ids[2:]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        found = np.concatenate([order[1:][same], order[:-1][same]])
        inside = np.zeros(len(ids), bool)
        for i in range(3):
            inside[found + i] = True
        return int(inside.sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


def _few_words(t: Text) -> bool:
    return len(t.words) < 50


def _repeated_windows(t: Text) -> bool:
    return 100 * t.n_repeat_words > 50 * len(t.words)


def _symbols(t: Text) -> bool:
    return 10 * t.n_symbols > len(t.words)


def _repeated_lines(t: Text) -> bool:
    return 2 * t.n_dup_lines > len(t.lines)


def _shouting(t: Text) -> bool:
    lower = len(t.text) - len(t.text.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    upper = len(t.text) - len(t.text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    # Beside another script, a few Latin capitals are no shouting.
    return upper > lower and 3 * upper > sum(map(str.isalpha, t.text.decode()))


def _stutter(t: Text) -> bool:
    return 10 * int((t.word_ids[1:] == t.word_ids[:-1]).sum()) > len(t.words)


def _word_length(t: Text) -> bool:
    return not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)


BASE_RULES = (Rule("few words", _few_words), Rule("repeated windows", _repeated_windows))
RULES = (
    *BASE_RULES,
    Rule("symbols", _symbols),
    Rule("repeated lines", _repeated_lines),
    Rule("shouting", _shouting),
    Rule("stutter", _stutter),
    Rule("word length", _word_length),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> tuple[Rule, ...]:
    """The rules by rejections per second on a random sample, the best first."""
    total = docs.count()
    texts = docs.select("text").sample(min(1.0, sample / max(total, 1)), seed=1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                for i, rule in enumerate(rules):
                    fresh, began = Text(text), time.perf_counter()
                    rejected[i] += rule.rejects(fresh)
                    spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rules)), pa.int32()), pa.array(spent), pa.array(rejected)], names=["rule", "seconds", "rejected"]
        )

    costs = texts.mapInArrow(measure, "rule int, seconds double, rejected long").groupBy("rule").agg(
        (F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("worth")
    )
    worth = {r.rule: r.worth for r in costs.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0)))


def passes(text: Text, rules: tuple[Rule, ...]) -> bool:
    return not any(rule.rejects(text) for rule in rules)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A null text has no words and is rejected like an empty one. Repeated rows
    are judged alike. An empty table gives no rows.
    """
    ordered = order_rules(docs, rules)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, at):
                yield part.filter(pa.array([passes(Text(t), ordered) for t in as_bytes(part.column(at))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document (doc_id first).

    ``base_failed`` tells whether the length or the repetition rule rejects it;
    ``kept`` is the verdict of all rules. The base rules read measures that the
    report needs anyway; the others run as a cascade on what those let pass.
    """
    ordered = order_rules(docs, tuple(r for r in rules if r not in BASE_RULES))

    def compute(texts: list[bytes]) -> list[pa.Array]:
        rows = []
        for text in map(Text, texts):
            failed = not passes(text, BASE_RULES)
            rows.append((
                len(text.words), text.word_chars, text.n_symbols, text.n_dup_lines, text.n_repeat_words,
                failed, not failed and passes(text, ordered),
            ))
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        return [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]

    return map_texts(
        docs, ["doc_id"], compute,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean",
    )


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of all documents."""
    return quality_report(read_documents(spark, tables_dir))
