import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tallyho.llm import simhash
from tests.llm.rows import SCHEMA, documents, prose


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, radius):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one", "two words", "É É É É É", "a b c d e " * 300]
    for _ in range(12):
        base = prose(rng, rng.randint(60, 400)).split()
        texts.append(" ".join(base))
        for _ in range(4):
            base = list(base)
            base[rng.randrange(len(base))] = "Changed"
            texts.append("\t".join(base))
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = [brute_fingerprint(t) for t in texts]
    label = brute_components(set(prints), 4)
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(prints))
    expected = {i: min(j for j, q in enumerate(prints) if label[q] == label[p]) for i, p in enumerate(prints)}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - 20


def test_links_find_every_distance_up_to_the_radius(spark, monkeypatch):
    rng = random.Random(9)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        p = rng.getrandbits(64)
        prints.add(p)
        for flips in range(1, 7):
            p ^= sum(1 << b for b in rng.sample(range(64), flips))
            prints.add(p)
    centre = rng.getrandbits(64)
    prints |= {centre ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)}
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    dealt = [(r.src % 2**64, r.dst % 2**64) for r in simhash.fingerprint_links(df).collect()]
    monkeypatch.setattr(simhash, "BRANCH_VARIANTS", 5000)
    whole = np.array(sorted(prints), np.uint64)
    branches = simhash._links(whole, np.full(len(whole), 2), 64, 4)
    for links in (dealt, [(a, b) for x, y in branches for a, b in zip(x.tolist(), y.tolist(), strict=True)]):
        label = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        assert label == brute_components(prints, 4)


def test_one_document_of_each_component_stays(spark):
    text = prose(random.Random(1), 200)
    docs = documents(spark, [text, "other words here entirely now", text, None, None]).withColumn("component_id", F.lit("x"))
    extra = spark.createDataFrame([(None, text, None, None, None)], SCHEMA).withColumn("component_id", F.lit("y"))
    kept = simhash.drop_near_duplicates(docs.unionByName(extra))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 1, 3]


def test_rows_that_share_or_lack_an_id_stay_once(spark):
    same, other, third = (prose(random.Random(i), 200) for i in (1, 2, 3))
    rows = [(1, same), (1, same), (2, same), (2, other), (None, third), (None, third), (None, same)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, same), (2, other), (None, third)], key=str)


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
