import os
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyho.llm import quality
from tests.conftest import data_dir
from tests.llm.rows import SCHEMA, documents


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, inside, lines, dup = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside.update((i, i + 1, i + 2))
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in lines
            lines.add(line)
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside), failed


ODD = [None, "", " \n\x0b", "a b c", "a b c a b c", "é\x85ü　 ñ 😀", "x\ny\nx\n\n \n \nx ", "a a a a", "| " * 60, "word " * 5000,
       "LOUD WORDS " + " ".join(f"SHOUT{i}" for i in range(80)), " ".join(f"plain{i}" for i in range(80))]


def test_measures_match_brute_force(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(documents(spark, ODD, first=-99).select("doc_id", "text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality.quality_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == brute(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_cascade_order_changes_no_verdict(spark):
    docs = documents(spark, ODD).withColumn("kept", F.lit(1))
    for rules in (quality.RULES, quality.RULES[::-1]):
        kept = quality.keep_good(docs, rules)
        assert kept.schema == docs.schema
        assert [r.text for r in kept.collect()] == [ODD[-1]]
    assert set(quality.order_rules(docs)) == set(quality.RULES)
    assert quality.keep_good(spark.createDataFrame([], SCHEMA)).count() == 0


def test_an_acronym_in_another_script_is_no_shouting(spark):
    texts = [" ".join(f"{word}{i}" for i in range(60)) + " NATO" for word in ("слово", "λέξη", "단어")]
    loud = " ".join(f"ÉTÉ LOUD{i}" for i in range(60))
    assert sorted(r.text for r in quality.keep_good(documents(spark, [*texts, loud])).collect()) == sorted(texts)


def test_labelled_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = quality.quality_report(docs).join(labels, "doc_id").where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    share = {r.quality: r.share for r in rows.collect()}
    assert share[1] > 0.999
    assert share[0] < 0.1
