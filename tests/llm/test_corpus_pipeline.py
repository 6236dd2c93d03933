import random

import corpus_pipeline
from tallyho.llm import pieces
from tests.llm.rows import SCHEMA, documents


def made_up_corpus():
    rng = random.Random(11)

    def prose(n):
        return " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))

    clean = [prose(120) for _ in range(6)]
    passage, item = prose(60), prose(40)
    return item, [
        *clean,
        "too short", None,
        clean[0].replace("word", "Word", 5),
        prose(100) + " " + passage, passage + "\n" + prose(100),
        prose(100) + " " + item,
    ]


def test_every_stage_decides(spark, scratch):
    item, texts = made_up_corpus()
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "pieces"]
    rows = {r.doc_id: r.text for r in pieces.decode_pieces(result, pieces.default_model()).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5, 9, 10]
    assert all(rows[i] == texts[i] for i in range(6))
    assert [len(rows[i].split()) for i in (9, 10)] == [100, 100]


def test_stages_keep_the_columns_and_take_empty_tables(spark, scratch):
    spark.createDataFrame([(1, "some benchmark text")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    for _, function in corpus_pipeline.STAGES:
        result = function(spark, docs, scratch)
        assert result.count() == 0
        if function is not corpus_pipeline.STAGES[-1][1]:
            assert result.columns == docs.columns
