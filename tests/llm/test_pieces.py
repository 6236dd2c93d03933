import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyho.llm import pieces
from tests.conftest import data_dir
from tests.llm.rows import SCHEMA, documents, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   ", "a", " a  b   c ", "\n\n\tx\r\n y", "é ﬁ Ａ 😀 中文字符 \x00\x85", "x" * 500, "中" * 300 + "the thing" * 40, "the" * 60, " " * 100 + "z"]


def ids_of(encoded):
    return [np.frombuffer(x, "<i4").tolist() for x in encoded]


def made_up_texts(n=60):
    rng = random.Random(8)
    words = "the theory of international understanding requires considerable simplification notwithstanding Größe l'été señor".split()
    return [" ".join(rng.choice(words) + rng.choice(["", ".", "s", ",\n"]) for _ in range(rng.randrange(1, 80))) for _ in range(n)]


def test_without_dropout_it_equals_the_library():
    library = SentencePieceProcessor(model_file=MODEL)
    texts = [*ODD, *made_up_texts(), prose(random.Random(1), 500)]
    assert ids_of(pieces.Pieces(MODEL, 0.0).encode(texts)) == library.encode(texts)


def test_dropout_varies_the_cuts_and_loses_nothing():
    texts = [*ODD, pieces.SPACE, f"a{pieces.SPACE} b", f" {pieces.SPACE}{pieces.SPACE}", *made_up_texts()]
    plain, mild, strong = (ids_of(pieces.Pieces(MODEL, p, 5).encode(texts)) for p in (0.0, 0.1, 0.6))
    reader = pieces.Pieces(MODEL)
    for found in (plain, mild, strong):
        assert reader.decode(pa.array(found, pa.list_(pa.int32()))).to_pylist() == texts
    assert sum(map(len, plain)) < sum(map(len, mild)) < sum(map(len, strong))
    many = " understanding" * 500
    one_word = ids_of(pieces.Pieces(MODEL, 0.3, 5).encode([many]))[0]
    assert one_word != ids_of(pieces.Pieces(MODEL, 0.3, 6).encode([many]))[0]
    assert one_word == ids_of(pieces.Pieces(MODEL, 0.3, 5).encode(["other", many]))[1]
    assert len({tuple(one_word[i : i + 4]) for i in range(0, len(one_word) - 4)}) > 8
    assert ids_of(pieces.Pieces(MODEL, 1.0).encode(["abc"]))[0] == [reader.chars[ord(c)] for c in pieces.SPACE + "abc"]


def test_both_agendas_agree():
    merges = pieces.Pieces(MODEL, 0.3, 2)
    words = list({w for t in made_up_texts() for w in pieces.UNIT.findall(t.replace(" ", pieces.SPACE)) if len(w) < pieces.ROW_CHARS})
    for key in range(3):
        assert merges._merge_rows(words, np.full(len(words), key, np.uint64))[0] == [merges._merge_long(w, key) for w in words]


def test_every_occurrence_draws_for_itself():
    merges = pieces.Pieces(MODEL, 0.1, 5)
    text = " understanding" * 4000
    ids = np.frombuffer(merges.encode([text[1:]])[0], "<i4")
    cuts, word = Counter(), []
    for i in ids.tolist():
        if merges.output[i].as_py().startswith(b" ") and word:
            cuts[tuple(word)] += 1
            word = []
        word.append(i)
    cuts[tuple(word)] += 1
    assert sum(cuts.values()) == 4000 and len(cuts) > 50
    plain = tuple(ids_of(pieces.Pieces(MODEL, 0.0).encode(["understanding"]))[0])
    assert 0.2 < cuts[plain] / 4000 < 0.9


def test_remembered_cuts_equal_new_ones(monkeypatch):
    texts = made_up_texts(200)
    merges = pieces.Pieces(MODEL, 0.2, 3)
    once = merges.encode(texts)
    assert merges.encode(texts) == once
    monkeypatch.setattr(pieces, "ROW_CHARS", 0)
    assert pieces.Pieces(MODEL, 0.2, 3).encode(texts) == once


def test_query_restores_every_document(spark):
    folder = data_dir("sf0.001")
    rows = pieces.pieces_query(spark, folder, MODEL).collect()
    assert len(rows) == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    assert all(r.restored and len(r.ids) == r.n_pieces for r in rows)


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "x y", "x y"]).withColumn("pieces", F.lit("own")).withColumn("ids", F.lit(1))
    encoded = pieces.encode_pieces(docs, ["doc_id"], MODEL)
    rows = {r.doc_id: r.pieces for r in encoded.collect()}
    assert rows[0] == rows[1] == [] and rows[2] == rows[3]
    assert [r.text for r in pieces.decode_pieces(encoded, MODEL).orderBy("doc_id").collect()] == ["", "", "x y", "x y"]
    assert pieces.encode_pieces(spark.createDataFrame([], SCHEMA), ["doc_id"], MODEL).count() == 0


def test_kept_columns_with_the_names_of_results_are_replaced(spark):
    docs = documents(spark, ["one two", None, ""]).selectExpr("*", "'x' pieces", "'y' restored")
    rows = pieces.encode_pieces(docs, [c for c in docs.columns if c != "text"], MODEL, check=True).orderBy("doc_id").collect()
    assert [r.restored for r in rows] == [True] * 3 and [len(r.pieces) > 0 for r in rows] == [True, False, False]
    assert list(rows[0].asDict()) == ["doc_id", "lang", "source", "n_chars", "pieces", "restored"]
