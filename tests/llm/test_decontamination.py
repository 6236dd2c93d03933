import hashlib
import random
import re

from pyspark.sql import functions as F

from tallyho.llm import decontamination
from tests.llm.rows import SCHEMA, documents, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(13, len(item))
        for window in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ():
            for i in range(len(doc) - size + 1):
                if tuple(doc[i : i + size]) == window:
                    hit.update(range(i, i + size))
                    names |= {str(name)} - {"None"}
    digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    return len(doc), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(doc)


def made_up_items():
    rng = random.Random(2)
    long = [(i, prose(rng, n)) for i, n in enumerate((13, 14, 40, 60, 25, 12))]
    return [*long, (10, "É two"), (11, "solitary"), (12, None), (13, " .,"), (2, long[0][1]), (None, long[1][1]), (20, "The the The " * 9)]


def made_up_texts(items):
    rng = random.Random(4)
    texts = [None, "", "é TWO", "solitary", "É-two! solitary", "the " * 300, "the " * 12, items[0][1].upper(), items[0][1][:-3]]
    for i in range(60):
        doc = prose(rng, rng.randint(5, 400)).split()
        for _ in range(i % 3):
            part = (rng.choice(items)[1] or "").split()
            a = rng.randint(0, max(0, len(part) - 13))
            at = rng.randint(0, len(doc))
            doc[at:at] = part[a : a + rng.randint(11, 30)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(doc))
    return [*texts, texts[12], texts[20]]


def test_query_matches_brute_force(spark, scratch):
    items = made_up_items()
    texts = made_up_texts(items)
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = decontamination.decontamination_query(spark, scratch)
    assert "Python" not in result._jdf.queryExecution().toString()
    rows = {r.doc_id: tuple(r)[1:] for r in result.collect()}
    assert rows == {i: brute(t, items) for i, t in enumerate(texts)}


def test_clean_documents_stay_as_they_are(spark):
    items = made_up_items()
    frame = spark.createDataFrame(items, "item_id long, text string")
    texts = made_up_texts(items)
    docs = documents(spark, texts).withColumn("hits", F.lit("own")).withColumn("n_words", F.lit(7))
    docs = docs.unionByName(docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long")))
    kept = decontamination.drop_contaminated(docs, frame)
    assert kept.schema == docs.schema
    want = [i for i, t in enumerate(texts) if not brute(t, items)[-1]] + [None]
    assert sorted((r.doc_id for r in kept.where("hits = 'own'").collect()), key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    items = spark.createDataFrame(made_up_items(), "item_id long, text string")
    docs = documents(spark, ["some text", None])
    assert decontamination.benchmark_hits(docs, items.limit(0)).where("size(hits) = 0").count() == 2
    assert decontamination.benchmark_hits(spark.createDataFrame([], SCHEMA), items).count() == 0


def test_long_text_with_a_window_at_every_word(spark, scratch):
    items = spark.createDataFrame([(1, "the " * 13), (2, "the end of the text")], "item_id long, text string")
    spark.createDataFrame([(1, "the " * 300_000 + "end of the text")], "doc_id long, text string").write.parquet(f"{scratch}/long")
    found = decontamination.benchmark_hits(spark.read.parquet(f"{scratch}/long"), items)
    row = found.select("n_words", decontamination.n_hit_words().alias("n_hit"), F.size("hits").alias("n_windows")).first()
    assert tuple(row) == (300_004, 300_004, 2)
