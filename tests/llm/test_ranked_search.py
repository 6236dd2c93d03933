import math
import random
import re

from tallyho.llm import ranked_search
from tallyho.llm.ranked_search import Node, rank_documents

from .rows import documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    docs = {i: terms_of(t) for i, t in docs if terms_of(t)}
    n_docs, n_terms, found = len(docs), sum(map(len, docs.values())), []
    for item, text in items:
        scored = []
        for doc_id, terms in docs.items():
            m, score = 100 - 90 + (90 * len(terms) * n_docs) // n_terms, 0
            for term in set(terms_of(text)) & set(terms):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in d for d in docs.values()) + 1)))
                score += weight * ((1_000_000_000 * terms.count(term)) // (1000 * terms.count(term) + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_as_scoring_every_document(spark, monkeypatch):
    """With copies, nulls, empty and long texts, several trees and several blocks of items."""
    monkeypatch.setattr(ranked_search, "TREE_DOCUMENTS", 37)
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 400)
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(1, 90), 150) for _ in range(250)]
    texts += [texts[0]] * 40 + [None, "", " .,", "ÉTÉ Été w1x-W1X\x7fé", prose(rng, 20_000, 150)]
    rng.shuffle(texts)
    asked = [(i, prose(rng, 12, 150)) for i in range(20)] + [(20, None), (21, "nowhere"), (22, texts[5] or "w2x"), (23, "été w1x É")]
    got = rows(rank_documents(documents(spark, texts), spark.createDataFrame(asked, "item_id long, text string"), 10))
    assert got == brute_force(list(enumerate(texts)), asked, 10)


def test_branches_below_the_best_are_not_entered(monkeypatch):
    rng = random.Random(4)
    docs = [(i, 100, {t: 1 + rng.randrange(3) for t in sorted(rng.sample(range(40), 8))}) for i in range(2000)]
    docs += [(5000 + i, 100, {38: 9, 39: 9}) for i in range(20)]
    tree, seen, bound = ranked_search.build_tree(docs, 5), [], Node.bound
    monkeypatch.setattr(Node, "bound", lambda node, terms: seen.append(1) or bound(node, terms))
    best = []
    ranked_search.search_tree(tree, [(38, 500), (39, 500)], best, 5)
    assert [i for _, i in best] == [5000, 5001, 5002, 5003, 5004]
    assert len(seen) < 1000


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "alpha"), (1, "beta"), (None, "alpha")], "item_id long, text string").selectExpr("*", "1 rank", "2 doc_id")
    docs = spark.createDataFrame(
        [(7, "alpha"), (7, "alpha"), (None, "alpha beta"), (8, "beta gamma"), (9, "gamma"), (10, "delta")], "doc_id long, text string"
    ).selectExpr("*", "'x' score", "3 item_id", "'y' terms")
    # beta is the rarer term: alpha also stands in the document without a doc_id and twice in document 7.
    assert [r[:3] for r in rows(rank_documents(docs, items, 10))] == [(1, 1, 8), (1, 2, 7), (1, 3, 7)]
    assert rows(rank_documents(docs.limit(0), items, 10)) == []
    assert rows(rank_documents(docs, items.limit(0), 10)) == []
