"""Toxic text by non-negative positive-unlabelled learning.

People confirm toxic texts, but nobody confirms that all others are clean. The
classifier is therefore trained on confirmed toxic texts and on unlabelled
text, of which a known share (the class prior) is toxic too. The risk of
calling text toxic is measured on the unlabelled texts, and what their toxic
share adds to it is taken off again:

    prior * R(toxic as toxic) + max(0, R(unlabelled as clean) - prior * R(toxic as clean))

The second term estimates a risk, which can't be below zero. Where it falls
below, the model has begun to learn the toxic texts by heart, and the step goes
the other way (Kiryo et al., 2017).

A text is the set of its words and of their first four and five letters, which
hold the stem in languages that inflect words. The model is linear.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.texts import map_texts, read_documents
from tallyho.sources.tables import table_path

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
FEATURE_BITS = 20
# Most confirmed toxic texts, and most unlabelled texts, that a model is fitted on.
MOST_TOXIC, MOST_UNLABELLED = 3000, 9000
# A feature counts if at least this share of the confirmed toxic texts, and three of them, have it.
LEAST_SHARE = 0.005
# How many times the usual share, and standard deviations above it, a telling feature must reach.
LIFT = 3
STEPS, STEP_SIZE, SHRINK = 1000, 0.05, 1e-3
KNOWN_WORDS = 500_000


class Model(NamedTuple):
    """Features in ascending order, their weights, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(word: str) -> list[int]:
    """Hashes of a lower-case word and its first letters."""
    parts = [" " + word, *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [xxhash.xxh32_intdigest(p) >> (32 - FEATURE_BITS) for p in parts]


def text_features(text: str) -> list[int]:
    return sorted({f for w in set(WORD.findall(text.lower())) for f in word_features(w)})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """Minimizes the non-negative risk of a linear model over the features of the texts."""
    def counts(texts: list[np.ndarray]) -> np.ndarray:
        return np.bincount(np.concatenate([np.empty(0, np.int64), *texts]), minlength=1 << FEATURE_BITS)

    if not toxic or not unlabelled:
        return Model(np.empty(0, np.int64), np.empty(0), -30.0)
    confirmed, rest = counts(toxic), counts(unlabelled)
    often = confirmed >= max(3, LEAST_SHARE * len(toxic))
    # Toxic texts have their part in what is usual in unlabelled text; without it, clean texts are left.
    share = confirmed / len(toxic)
    usual = np.maximum(0, rest / len(unlabelled) - prior * share) / max(1 - prior, 1e-9)
    # Only features that toxic texts have far more often than others, and not by chance, tell them apart.
    chance = np.sqrt((share + usual) / 2 / len(toxic))
    features = np.flatnonzero(often & (share > LIFT * usual) & (share - usual > LIFT * chance))
    place = np.full(1 << FEATURE_BITS, -1)
    place[features] = np.arange(len(features))
    rows = np.repeat(np.arange(len(toxic) + len(unlabelled)), [len(t) for t in (*toxic, *unlabelled)])
    columns = place[np.concatenate([*toxic, *unlabelled])]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    n, p = len(toxic) + len(unlabelled), len(toxic)
    w, step = np.zeros(len(features) + 1), np.zeros((2, len(features) + 1))
    for i in range(1, STEPS + 1):
        score = np.bincount(rows, w[columns], n) + w[-1]
        wrong = _sigmoid(score)  # slope of the loss of calling a text clean
        clean_risk = np.logaddexp(0, score[p:]).mean() - prior * np.logaddexp(0, score[:p]).mean()
        slope = np.concatenate([-prior * wrong[:p] / p, wrong[p:] / (n - p)])
        if clean_risk >= 0:
            slope[:p] += prior * (wrong[:p] - 1) / p
        else:
            slope = -slope
        gradient = np.append(np.bincount(columns, slope[rows], len(features)) + SHRINK * w[:-1], slope.sum())
        step = np.array([0.9 * step[0] + 0.1 * gradient, 0.99 * step[1] + 0.01 * gradient**2])
        w -= STEP_SIZE * step[0] / (1 - 0.9**i) / (np.sqrt(step[1] / (1 - 0.99**i)) + 1e-8)
    return Model(features, w[:-1], float(w[-1]))


def _sample(docs: DataFrame, ids: DataFrame, most: int) -> list[np.ndarray]:
    """Features of the documents with the ``most`` ids that a hash puts first."""
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def compute(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array([np.array(text_features(t.decode()), "<i4").tobytes() for t in texts], pa.binary())]

    rows = map_texts(docs.join(chosen, "doc_id", "left_semi"), ["doc_id"], compute, "features binary").toPandas()
    return [np.frombuffer(x, "<i4").astype(np.int64) for x in rows.sort_values(["doc_id", "features"])["features"]]


def train(
    docs: DataFrame, toxic: DataFrame, prior: float, held_out: Column, most_toxic: int = MOST_TOXIC, most_unlabelled: int = MOST_UNLABELLED
) -> Model:
    """A model from the documents whose doc_id ``toxic`` lists, and from all documents as unlabelled text.

    The risk formula needs unlabelled text with its full share of toxic texts,
    so the confirmed ones are drawn for it like any other. Documents for which
    ``held_out`` is true are not looked at. At most ``most_toxic`` and
    ``most_unlabelled`` texts are used. Without a toxic or an unlabelled text the
    model calls everything clean.
    """
    seen = docs.select("doc_id").where("doc_id is not null").where(~held_out)
    return fit(
        _sample(docs, seen.join(toxic, "doc_id", "left_semi"), most_toxic),
        _sample(docs, seen, most_unlabelled), prior,
    )


_KNOWN: dict[bytes, dict[str, tuple[int, ...]]] = {}


def score_texts(docs: DataFrame, keep: list[str], model: Model) -> DataFrame:
    """The columns named in ``keep``, then ``score``: how likely each text is toxic, from 0 to 1.

    Null and empty texts have the score of a text without any telling word.
    Equal texts have equal scores. An empty table gives no rows.
    """
    weight = dict(zip(model.features.tolist(), model.weights.tolist(), strict=True))
    name = model.weights.tobytes()

    def compute(texts: list[bytes]) -> list[pa.Array]:
        known = _KNOWN.setdefault(name, {})
        if len(known) > KNOWN_WORDS:
            known.clear()
        totals = []
        for text in texts:
            found: set[int] = set()
            for word in set(WORD.findall(text.decode().lower())):
                telling = known.get(word)
                if telling is None:
                    telling = known[word] = tuple(f for f in word_features(word) if f in weight)
                if telling:
                    found.update(telling)
            totals.append(model.bias + sum(weight[f] for f in sorted(found)))
        return [pa.array(_sigmoid(np.array(totals, np.float64)))]

    return map_texts(docs, keep, compute, "score double")


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that saw no held-out document (one in five)."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = train(docs, labels.where("toxic = 1").select("doc_id"), float(prior), held_out)
    return score_texts(docs, ["doc_id"], model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
