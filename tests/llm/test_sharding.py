import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tallyho.llm import sharding
from tests.llm.rows import SCHEMA, documents


def made_up(spark, n=3000):
    """A third of the rows share one source and one text; lengths differ a lot."""
    rng = random.Random(6)
    rows = [
        (i, "copied text " * 20, "en", "hot", 240) if i % 3 == 0 else
        (i, "é" * int(20 * rng.paretovariate(1.5)), rng.choice(["en", "de", None]), f"https://site{rng.randrange(40)}", rng.randrange(9999))
        for i in range(n)
    ]
    return spark.createDataFrame([*rows, (n, None, None, None, None)], SCHEMA).repartition(7)


def test_sizes_are_near_equal_and_slots_gapless(spark, scratch):
    docs = made_up(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    result = sharding.sharding_query(spark, scratch)
    assert "Python" not in result._jdf.queryExecution().toString()
    rows = result.collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    held, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        held[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(held) == list(range(40))
    mean, largest = sum(held.values()) / 40, max(r["size"] for r in rows)
    assert max(abs(x - mean) for x in held.values()) <= 0.01 * mean + 3 * largest
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_copies_mostly_stay_together(spark):
    rows = sharding.assign_shards(made_up(spark), 8)
    total = rows.agg(F.sum("size")).first()[0]
    copies = rows.groupBy("text_crc32").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.count_distinct("shard").alias("shards")
    ).where("n = 1000").first()
    assert copies.shards <= 8 * copies["size"] / total + 2


def test_written_shards_hold_every_document(spark, scratch):
    docs = made_up(spark, 300)
    sharding.write_shards(docs, f"{scratch}/shards", 5, ("source", "n_chars"))
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.select("shard").distinct().count() == 5
    assert back.drop("shard").exceptAll(docs).count() == 0 and back.count() == 301


def test_few_odd_or_no_rows(spark):
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
    same = documents(spark, ["x"]).unionByName(documents(spark, ["x"])).unionByName(spark.createDataFrame([(None,) * 5] * 3, SCHEMA))
    rows = sharding.assign_shards(same).collect()
    assert len(rows) == 5
    assert len({(r.shard, r.slot) for r in rows}) == 5
