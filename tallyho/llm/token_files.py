"""Token ids in files compressed by a range asymmetric numeral system (rANS).

A token file is a folder with two Parquet tables. ``frequencies`` is the one
static table that all blocks share: every id with its share of 2**20. ``blocks``
has one row for each block of whole documents, in ascending order of doc_id:

* ``part``, ``block``: the order of the blocks; ``start``: ids before it in its part
* ``doc_ids``, ``lengths``: the documents and their numbers of ids
* ``data``: the coded ids, as little-endian 32-bit words
* ``checkpoints``: for every 256 rounds, the words read before it, and the coder's states
* ``crc32``: of all ids of the block as little-endian unsigned 32-bit integers

A block is coded by 512 interleaved coders, id i by coder i mod 512, so numpy
codes 512 ids at a time. A decoder can start at any checkpoint, and any block
can be decoded alone.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyho.llm.texts import map_texts, read_documents, text_key
from tallyho.session import new_state_dir, stage

END_ID = 2
SHARE_BITS = np.uint64(20)
LANES = 512
CHECKPOINT_ROUNDS = 256
# A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 17
# Words whose ids a Python worker remembers.
KNOWN_WORDS = 1_200_000

# Runs of letters and of punctuation that are encoded as one text.
JOINED_RUNS = 100

# Latin or Cyrillic letters whose small forms are single letters too, then ASCII punctuation.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿЀ-џ]*)([!-/:-@[-`{-~]*)")

_U32, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_LEAST = np.uint64(1 << 31)


class Shares:
    """The coder's static table: ids and their shares of 2**20, each at least one."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids = ids.astype(np.uint32)
        self.share = shares.astype(np.uint64)
        self.first = np.cumsum(self.share) - self.share
        self.place = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.int64)
        self.place[ids] = np.arange(len(ids))
        self.owner = np.repeat(np.arange(len(ids)), shares)

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray) -> Shares:
        spare = (1 << int(SHARE_BITS)) - len(ids)
        shares = 1 + (counts.astype(np.float64) / counts.sum() * spare).astype(np.int64)
        shares[np.argmax(shares)] += (1 << int(SHARE_BITS)) - shares.sum()
        return cls(ids, shares)


def encode_block(ids: np.ndarray, table: Shares) -> tuple[np.ndarray, list[tuple[int, bytes]]]:
    """The coded words, and (words read before, states) at every checkpoint."""
    places = table.place[ids]
    share, first = table.share[places], table.first[places]
    rounds = -(-len(ids) // LANES)
    state = np.full(LANES, _LEAST)
    words: list[np.ndarray] = []
    marks = []
    for r in range(rounds - 1, -1, -1):
        f, c = share[r * LANES : (r + 1) * LANES], first[r * LANES : (r + 1) * LANES]
        x = state[: len(f)]
        full = x >= f << (np.uint64(63) - SHARE_BITS)
        words.append((x[full] & _LOW).astype(np.uint32))
        x = np.where(full, x >> _U32, x)
        whole = x // f
        state[: len(f)] = (whole << SHARE_BITS) + (x - whole * f) + c
        if r % CHECKPOINT_ROUNDS == 0:
            marks.append((len(words), state.tobytes()))
    words.reverse()
    read = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    return np.concatenate([np.empty(0, np.uint32), *words]), [(int(read[rounds - n]), s) for n, s in reversed(marks)]


def decode_block(data: bytes, checkpoints: list[tuple[int, bytes]], count: int, table: Shares, start: int = 0) -> np.ndarray:
    """Ids ``start`` to ``count`` of a block, read from the last checkpoint before ``start``."""
    step = LANES * CHECKPOINT_ROUNDS
    if start >= count:
        return np.empty(0, np.uint32)
    at, state = checkpoints[start // step]
    begin = start // step * step
    words = np.frombuffer(data, "<u4").astype(np.uint64)
    x = np.frombuffer(state, "<u8").copy()
    out = np.empty(count - begin, np.int64)
    mask = (np.uint64(1) << SHARE_BITS) - np.uint64(1)
    for i in range(0, count - begin, LANES):
        y = x[: min(LANES, count - begin - i)]
        slot = y & mask
        place = table.owner[slot]
        out[i : i + len(y)] = place
        y = table.share[place] * (y >> SHARE_BITS) + slot - table.first[place]
        low = np.flatnonzero(y < _LEAST)
        y[low] = y[low] << _U32 | words[at : at + len(low)]
        at += len(low)
        x[: len(y)] = y
    return table.ids[out[start - begin :]]


class WordIds:
    """The ids of words, which a Python worker remembers.

    The tokenizer must never join text across white space, nor letters with punctuation.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known: dict[str, bytes] = {}
        # Ids that end a run of letters or punctuation. Without them, or with special tokens that are
        # such runs themselves, words are encoded one by one.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.joins = bool(self.last.any()) and not any(PLAIN_WORD.fullmatch(token.content) for token in added)
        self.lowers = self._encode(["A"]) == self._encode(["a"])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_runs(self, runs: list[str]) -> None:
        """Encodes runs of letters and of punctuation, many in one text."""
        for i in range(0, len(runs), JOINED_RUNS):
            part = runs[i : i + JOINED_RUNS]
            ids = np.array(self._encode([" ".join(part)])[0], "<u4")
            data, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            self.known.update(zip(part, [data[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))

    def of(self, words: list[str]) -> list[bytes]:
        """The ids of every word as little-endian 32-bit integers."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        known = self.known
        out = [known.get(w) for w in words]
        new = [i for i, ids in enumerate(out) if ids is None]
        # Most new words are a known run of letters with other capitals or punctuation.
        found = [PLAIN_WORD.fullmatch(words[i]) if self.joins else None for i in new]
        halves = [m and (m[1].lower() if self.lowers else m[1], m[2]) for m in found]
        self._learn_runs(list({run for pair in halves if pair for run in pair if run and run not in known}))
        known[""] = b""
        other = [words[i] for i, pair in zip(new, halves, strict=True) if not pair]
        known.update(zip(other, [np.array(ids, "<u4").tobytes() for ids in self._encode(other)], strict=True))
        for i, pair in zip(new, halves, strict=True):
            if pair:
                known[words[i]] = known[pair[0]] + known[pair[1]]
            out[i] = known[words[i]]
        return out


_WORD_IDS: dict[str, WordIds] = {}


def token_ids(texts: list[bytes], tokenizer_path: str) -> list[bytes]:
    """Ids of every text as little-endian 32-bit integers, with no special tokens added.

    A special token that a text spells out gets its own id, as the tokenizer does by default.
    Each different word is looked up once, and encoded if the worker has not met it.
    """
    if tokenizer_path not in _WORD_IDS:
        _WORD_IDS[tokenizer_path] = WordIds(tokenizer_path)
    words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
    coded = words.values.dictionary_encode()
    ids = _WORD_IDS[tokenizer_path].of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    placed = pa.array(ids, pa.large_binary()).take(coded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, placed), pa.scalar(b"", pa.large_binary())).to_pylist()


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, text_key and ids (16-bit integers where all fit, else 32-bit) of every document."""
    end = np.array([end_id], "<u4").tobytes()

    def compute(texts: list[bytes]) -> list[pa.Array]:
        found = token_ids(texts, tokenizer_path)
        return [pa.array([narrow(x + end) for x in found], pa.binary())]

    keyed = docs.select("doc_id", text_key().alias("text_key"), "text")
    return map_texts(keyed, ["doc_id", "text_key"], compute, "ids binary")


def narrow(ids: bytes) -> bytes:
    """The ids with their width in bytes in front: two if all are below 2**16, else four."""
    wide = np.frombuffer(ids, "<u4")
    return b"\2" + wide.astype("<u2").tobytes() if wide.max(initial=0) < 1 << 16 else b"\4" + ids


def widen(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.uint32)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of one task with their counts."""
    total = np.zeros(1, np.int64)
    for batch in batches:
        rows = batch.column(0).to_pylist()
        for i in range(0, len(rows), 256):
            found = np.bincount(np.concatenate([widen(data) for data in rows[i : i + 256]]))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[: len(found)] += found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])


def _shares(frequencies: DataFrame) -> Shares:
    """The shared table on the driver; it has one row for each id of the vocabulary in use."""
    rows = frequencies.orderBy("id").toPandas()
    return Shares(rows["id"].to_numpy(np.int64), rows["share"].to_numpy(np.int64))


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Tokenizes all documents, ends each with ``end_id`` and writes the token file.

    A null text is empty and has the end id alone. Documents are in ascending
    order of doc_id, nulls first; rows that share an id are ordered by their text's hash.
    """
    spark = docs.sparkSession
    tokens = stage(tokenize(docs, tokenizer_path, end_id), "token-ids")
    counted = tokens.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    ids = counted["id"].to_numpy(np.int64)
    table = Shares.of_counts(ids, counted["n"].to_numpy(np.int64)) if len(ids) else Shares(ids, ids)
    rows = list(zip(table.ids.tolist(), table.share.tolist(), strict=True))
    spark.createDataFrame(rows, "id long, share long").coalesce(1).write.parquet(f"{path}/frequencies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, np.ndarray]] = []
        size, start, block, part = 0, 0, 0, 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in held])
            words, marks = encode_block(ids, table)
            values = {
                "part": part, "block": block, "start": start, "doc_ids": [d for d, _ in held], "lengths": [len(x) for _, x in held],
                "data": words.astype("<u4").tobytes(), "checkpoints": [{"word": a, "states": s} for a, s in marks],
                "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
            }
            return pa.RecordBatch.from_pylist([values], schema=layout)

        for batch in batches:
            for doc, data, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append((doc, widen(data)))
                size += len(held[-1][1])
                if size >= BLOCK_IDS:
                    yield row()
                    held, size, start, block = [], 0, start + size, block + 1
        if held:
            yield row()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"part long, block long, start long, doc_ids array<{id_type}>, lengths array<long>, data binary, "
        "checkpoints array<struct<word: long, states: binary>>, crc32 long"
    )
    whole = pa.int32() if id_type == "int" else pa.int64()
    layout = pa.schema([
        ("part", pa.int64()), ("block", pa.int64()), ("start", pa.int64()), ("doc_ids", pa.list_(whole)), ("lengths", pa.list_(pa.int64())),
        ("data", pa.binary()), ("checkpoints", pa.list_(pa.struct([("word", pa.int64()), ("states", pa.binary())]))), ("crc32", pa.int64()),
    ])
    ordered = tokens.repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")
    ordered.select("doc_id", "ids", F.spark_partition_id().alias("part")).mapInArrow(encode, schema).write.parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document.

    Each block's checksum is verified; a block that fails it raises an error.
    """
    table = _shares(spark.read.parquet(f"{path}/frequencies"))
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    doc_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                marks = [(m["word"], m["states"]) for m in row["checkpoints"]]
                ids = decode_block(row["data"], marks, sum(row["lengths"]), table).astype("<u4")
                if zlib.crc32(ids.tobytes()) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends)), pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(row["start"] + starts), pa.array(row["lengths"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    names=["part", "doc_id", "start", "n_tokens", "ids"],
                )

    found = blocks.select("part", "start", "block", "doc_ids", "lengths", "data", "checkpoints", "crc32")
    decoded = found.mapInArrow(decode, f"part long, doc_id {doc_type}, start long, n_tokens long, ids binary")
    moved = parts.select("part", before.alias("before"))
    return decoded.join(F.broadcast(moved), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def token_files_query(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from a token file."""
    path = new_state_dir(spark, "token-file")
    write_token_file(read_documents(spark, tables_dir), path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
