import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyho.llm import substrings
from tests.llm.rows import SCHEMA, documents, prose


def brute(texts, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((len(w), [x for i, x in enumerate(w) if i not in gone]))
    return out


def made_up_texts():
    rng = random.Random(3)
    shared = [prose(rng, n).split() for n in (34, 35, 36, 60, 200)]
    texts = [None, "", "\n\t ", "short text", "same " * 36, "loop it " * 40, "na " * 34]
    for i in range(60):
        words = prose(rng, rng.randint(10, 300)).split()
        for _ in range(i % 4):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(shared)
        texts.append(rng.choice([" ", "\n", " \x0b"]).join(words))
    return [*texts, texts[10], texts[10], texts[30] + "\x85tail word", texts[30]]


def test_removes_what_brute_force_removes(spark, monkeypatch):
    texts = made_up_texts()
    for partitions, buckets in ((1, 1024), (40, 5)):
        monkeypatch.setattr(substrings, "LEAST_BUCKETS", buckets)
        docs = documents(spark, texts).repartition(partitions).withColumn("spans", F.lit("own column"))
        cleaned = substrings._cleaned(docs, 35)
        assert cleaned.select("doc.*").schema.names == docs.columns
        got = {r.doc.doc_id: r for r in cleaned.collect()}
        for i, (n, kept) in enumerate(brute(texts, 35)):
            row = got[i]
            assert (row.n_words, row.n_removed) == (n, n - len(kept)), texts[i]
            assert re.findall(r"[^\x20\x09-\x0D]+", row.doc.text or "") == kept
            assert (row.doc.text is None) == (texts[i] is None)
            assert row.n_removed or row.doc.text == texts[i]
            assert row.doc.spans == "own column"


def test_only_windows_around_anchors_found_twice_are_compared(spark):
    texts = made_up_texts()
    twice = substrings._anchors_found_twice(documents(spark, texts), 35)
    as_bytes = [(t or "").encode() for t in texts]
    count = lambda *args: sum(len(h) // 8 for _, h, _ in substrings._windows(as_bytes, 35, 64, *args)[2])
    assert 0 < count(twice) < count() / 3
    assert substrings._windows(as_bytes, 35, 64, twice)[1].tolist() == substrings._windows(as_bytes, 35, 64)[1].tolist()


def test_other_lengths(spark):
    texts = made_up_texts()[5:30]
    for length in (1, 2, 5):
        got = {r.doc.doc_id: r.n_removed for r in substrings._cleaned(documents(spark, texts), length).collect()}
        assert got == {i: n - len(kept) for i, (n, kept) in enumerate(brute(texts, length))}


def test_rows_that_share_or_lack_an_id(spark):
    texts = [prose(random.Random(7), 80), prose(random.Random(8), 50)]
    rows = [(1, texts[0], None, None, 1), (1, texts[1], None, None, 1), (None, texts[0], None, None, 1), (None, None, None, None, None)]
    got = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text) for r in got if r.text is not None) == [("1", ""), ("1", texts[1]), ("None", "")]
    assert len(got) == 4


def test_windows_whose_hashes_are_half_alike_are_told_apart(spark):
    # Made-up words; the hashes of each two texts agree in their upper 32 bits.
    shared = " ".join(f"shared{i}" for i in range(34))
    texts = [f"own{i} {shared}" for i in (7519, 175080, 75237, 193787, 22302, 155564)]
    assert sorted(r.text for r in substrings.remove_repeats(documents(spark, texts)).collect()) == sorted(texts)


def test_copies_of_a_passage_spread_over_all_buckets():
    rng = random.Random(4)
    shared = prose(rng, 60)
    own = lambda: " ".join(f"own{rng.getrandbits(60)}" for _ in range(40))
    slices = [[f"{own()} {shared} {own()}".encode() for _ in range(200)] for _ in range(2)]
    rows = [row for texts in slices for row in substrings._windows(texts, 35, 64)[2]]
    sizes = Counter()
    for bucket, hashes, _ in rows:
        sizes[bucket] += len(hashes) // 8
    assert len(sizes) == 64 and max(sizes.values()) < 1.3 * sum(sizes.values()) / 64
    hashes = Counter(h[i : i + 8] for _, h, _ in rows for i in range(0, len(h), 8))
    assert sorted(n for n in hashes.values() if n > 1) == [2] * 26


def test_query_digest_and_empty_table(spark, scratch):
    texts = made_up_texts()
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in substrings.repeated_passages_query(spark, scratch).collect()}
    assert got == {i: hashlib.sha256(" ".join(k).encode()).hexdigest() for i, (_, k) in enumerate(brute(texts, 35))}
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
