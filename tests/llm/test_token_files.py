import os
import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyho.llm import token_files
from tests.conftest import data_dir
from tests.llm.rows import SCHEMA, documents, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [1, 255, 256, 257, 70_000, 200_001])
def test_blocks_round_trip_from_any_checkpoint(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 49_000).astype(np.uint32)
    seen, counts = np.unique(ids, return_counts=True)
    table = token_files.Shares.of_counts(seen.astype(np.int64), counts)
    words, marks = token_files.encode_block(ids, table)
    for start in (0, n // 2, n - 1, n):
        assert np.array_equal(token_files.decode_block(words.tobytes(), marks, n, table, start), ids[start:])
    if n > 100_000:
        entropy = -(counts / n * np.log2(counts / n)).sum() * n / 8
        assert 4 * len(words) < 1.02 * entropy + 8 * token_files.LANES


def test_known_words_are_not_encoded_again_with_other_capitals_or_punctuation(monkeypatch):
    words = token_files.WordIds(TOKENIZER)
    word, été, comma, end = words.of(["word", "été", ",", ".)"])
    monkeypatch.setattr(words, "_encode", lambda texts: [] if not texts else pytest.fail(f"encoded again: {texts}"))
    assert words.of(["Word,", "WORD.)", "Été", "word", ""]) == [word + comma, word + end, été, word, b""]


def test_odd_words_equal_the_tokenizer():
    tokenizer, rng = Tokenizer.from_file(TOKENIZER), random.Random(4)
    letters = [chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0x100), *range(0x400, 0x460)]]
    signs = [*string.punctuation, *"0123456789''sStTrReÉªµİΣς中😀ﬁẞ", "\u0331", "\u0308", "\x0b", "\x1c", "\x85", "\xa0"]
    texts = [a + b for a in letters for b in ("", ",", "'", "<|", a)]
    texts += ["".join(rng.choices(letters + 2 * signs, k=rng.randrange(1, 12))) for _ in range(5000)]
    for text, ids in zip(texts, token_files.token_ids([t.encode() for t in texts], TOKENIZER), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_query_equals_the_tokenizer(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 2000)
    rng = random.Random(1)
    texts = [None, "", " \n ", "Can't STOP é é ́x ΑΣ İ ﬁ 😀! a\x01b\x1cc\x85 \x1f d​d", "<|endoftext|> </w> <|startoftext|>", "end <|endoftext|> next", "a<|endoftext|>b'<|startoftext|><|endoftext|>s <|ENDOFTEXT|> é<|endoftext|>́x", "x\x1c<|endoftext|>", "x" * 3000, "y " * 4000]
    docs = documents(spark, [*texts, *(prose(rng, rng.randrange(300)) for _ in range(40))], first=5)
    docs = docs.unionByName(spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).withColumn("doc_id", F.col("doc_id") + 1000).select(docs.columns))
    docs.repartition(5, F.rand(3)).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in token_files.token_files_query(spark, scratch, TOKENIZER).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert rows.pop(r.doc_id) == (start, len(ids), zlib.crc32(ids.tobytes())), r.text
        start += len(ids)
    assert not rows


def test_damage_is_found_and_odd_rows_are_kept(spark, scratch):
    docs = documents(spark, ["same words", "other"]).unionByName(documents(spark, ["same words"])).unionByName(spark.createDataFrame([(None,) * 5], SCHEMA))
    token_files.write_token_file(docs, f"{scratch}/file", TOKENIZER)
    back = token_files.read_token_file(spark, f"{scratch}/file").orderBy("start").collect()
    assert [r.doc_id for r in back] == [None, 0, 0, 1]
    spark.read.parquet(f"{scratch}/file/frequencies").write.parquet(f"{scratch}/damaged/frequencies")
    spark.read.parquet(f"{scratch}/file/blocks").withColumn("crc32", F.col("crc32") + 1).write.parquet(f"{scratch}/damaged/blocks")
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_file(spark, f"{scratch}/damaged").collect()


def test_no_documents(spark, scratch):
    token_files.write_token_file(spark.createDataFrame([], SCHEMA), f"{scratch}/file", TOKENIZER)
    assert token_files.read_token_file(spark, f"{scratch}/file").count() == 0
