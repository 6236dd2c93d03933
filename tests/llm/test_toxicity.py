import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tallyho.llm import toxicity
from tests.conftest import data_dir
from tests.llm.rows import SCHEMA, documents, prose


def made_up_rows(n=1500):
    """Every fifth text has made-up insults: words that share the stem ``grump``."""
    rng = random.Random(3)
    texts = []
    for i in range(n):
        words = prose(rng, rng.randint(20, 150)).split()
        if i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = "Grump" + rng.choice(["y", "ig", "eur", "ona"])
        texts.append(" ".join(words))
    return texts


def test_toxic_texts_are_found_though_few_are_confirmed(spark):
    texts = made_up_rows()
    docs = documents(spark, texts)
    confirmed = docs.where("doc_id % 10 = 0").select("doc_id")
    held_out = F.col("doc_id") % 3 == 0
    model = toxicity.train(docs, confirmed, 0.2, held_out)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, ["doc_id"], model).collect()}
    wrong = [i for i, s in scores.items() if i % 3 == 0 and (s >= 0.5) != (i % 5 == 0)]
    assert len(scores) == len(texts) and len(wrong) <= 5


def test_risk_of_unlabelled_text_is_not_driven_below_zero():
    rng = np.random.default_rng(1)
    toxic = [np.unique(rng.integers(0, 60, 12)) for _ in range(60)]
    rest = [np.unique(rng.integers(0, 3000, 12)) for _ in range(90)]
    model = toxicity.fit(toxic, rest, 0.5)
    weight = dict(zip(model.features, model.weights, strict=True))
    risk = lambda texts: np.mean([np.logaddexp(0, model.bias + sum(weight.get(f, 0) for f in t)) for t in texts])
    assert len(model.features) > 20
    assert risk(rest) - 0.5 * risk(toxic) > -0.05


def test_fit_is_at_the_least_of_the_plain_risk():
    rng = np.random.default_rng(2)
    # Some clean texts have a telling word too, so the clean risk stays above zero, where the formula has no kink.
    telling = lambda toxic: rng.integers(300, 306, 2 if toxic else int(rng.random() < 0.2))
    text = lambda toxic: np.unique(np.append(rng.integers(0, 300, 15), telling(toxic)).astype(int))
    toxic, pool, prior = [text(True) for _ in range(200)], [text(i % 5 == 0) for i in range(600)], 0.2
    model = toxicity.fit(toxic, pool, prior)

    def risk(weights, bias):
        weight = dict(zip(model.features, weights, strict=True))
        mean = lambda texts, sign: np.mean([np.logaddexp(0, sign * (bias + sum(weight.get(f, 0) for f in t))) for t in texts])
        clean = mean(pool, 1) - prior * mean(toxic, 1)
        return prior * mean(toxic, -1) + max(0, clean) + toxicity.SHRINK / 2 * np.sum(np.square(weights))

    least = risk(model.weights, model.bias)
    assert set(range(300, 306)) <= set(model.features)
    for i in range(len(model.weights)):
        for change in (-1, 1):
            assert risk(model.weights + change * (np.arange(len(model.weights)) == i), model.bias) > least
    assert min(risk(model.weights, model.bias - 1), risk(model.weights, model.bias + 1)) > least


def test_query_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = toxicity.toxicity_query(spark, folder).join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    share = lambda toxic: np.mean([r.predicted for r in rows if r.held_out and r.toxic == toxic])
    assert share(1) > 0.9 and share(0) < 0.06


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark, [None, "", "text", "text"]).withColumn("score", F.lit("own"))
    model = toxicity.train(docs, docs.select("doc_id").limit(0), 0.1, F.lit(False))
    scores = [r.score for r in toxicity.score_texts(docs, ["doc_id"], model).collect()]
    assert len(set(scores)) == 1 and scores[0] < 0.01 and len(scores) == 4
    assert toxicity.score_texts(spark.createDataFrame([], SCHEMA), ["doc_id"], model).count() == 0
