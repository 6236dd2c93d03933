"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A text starts as single characters. An agenda holds the pairs of neighbours
that form a piece of the model; the best is merged, its new neighbours join the
agenda, and so on until it is empty. With merge-dropout a candidate is passed
over for good with some probability, so a model trained on the ids sees one
word cut in different ways. Chance is a hash of the seed, the text, the word's
place in it and the candidate's number: the same input always gives the same
ids, also when a lost task runs again, and every occurrence of a word draws for
itself. Whatever the cut, the ids decode to exactly the text.

Pieces never reach from one word into the next, so words are cut one by one. A
worker remembers the cut of a short word without dropped merges, which serves all
occurrences that pass over none of its candidates. The agendas of the others are
worked off side by side in numpy, those of long words each with a heap.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyho.llm.texts import map_texts, read_documents

SPACE = "▁"
# Runs of spaces with the word after them; a line feed is in no piece with other characters.
UNIT = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
DROPOUT = 0.1
# Longest word whose agenda is a row of the common table.
ROW_CHARS = 48
ROWS = 6000
# Words that a worker remembers, words looked up together, and bytes of text cut at a time.
KNOWN_WORDS = 200_000
LOOKUP_WORDS = 1 << 17
SLICE_BYTES = 1 << 20

_NEVER = np.uint64(2**64 - 1)
_WORD = 1 << 21
_FAR = 1 << 40


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Pieces:
    """The merges of one model, for one seed and share of dropped merges."""

    def __init__(self, model_path: str, dropout: float = DROPOUT, seed: int = 0):
        model = SentencePieceProcessor(model_file=model_path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.bytes = {int(names[i][1:-1], 16): i for i in range(n) if model.is_byte(i)}
        if len(self.bytes) < 256 or any(SPACE in names[i].lstrip(SPACE) or ("\n" in names[i] and len(names[i]) > 1) for i in plain):
            raise ValueError("the model needs all byte pieces, and none that reach across words or lines")
        self.seed, self.dropout = seed, dropout
        ids = {names[i]: i for i in plain}
        self.chars = np.arange(n, n + 0x110000)
        for name, i in ids.items():
            if len(name) == 1:
                self.chars[ord(name)] = i
        self.size = n
        self.rank = np.unique([-model.get_score(i) for i in range(n)], return_inverse=True)[1].astype(np.uint64)
        # Neighbours that form a piece; characters without a piece of their own count from ``size`` on.
        symbol = lambda s: ids.get(s) if len(s) > 1 else int(self.chars[ord(s)])
        pairs = {(symbol(s[:i]), symbol(s[i:])): ids[s] for s in ids for i in range(1, len(s))}
        self.pairs = {a * _WORD + b: merged for (a, b), merged in pairs.items() if a is not None and b is not None}
        # The same pairs as a hash table for numpy; a pair whose slot is taken has the next free one.
        self.slots = 2 << len(self.pairs).bit_length()
        self.slot_pair, self.slot_piece = np.full(self.slots, -1), np.zeros(self.slots, np.int64)
        for pair, slot in zip(self.pairs, self._slot(np.array([*self.pairs], np.int64)).tolist(), strict=True):
            while self.slot_pair[slot] >= 0:
                slot = (slot + 1) % self.slots
            self.slot_pair[slot], self.slot_piece[slot] = pair, self.pairs[pair]
        single, plain = {i: bytes([b]) for b, i in self.bytes.items()}, set(plain)
        self.output = pa.array([names[i].replace(SPACE, " ").encode() if i in plain else single.get(i, b"") for i in range(n)], pa.binary())
        # Ids of short words when no candidate is passed over, and how many candidates there are.
        self.known: dict[str, tuple[bytes, int]] = {}

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return ((pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - self.slots.bit_length())).view(np.int64)

    def _merged(self, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols forms, and where there is one."""
        slot = self._slot(pair)
        there = self.slot_pair[slot]
        other = np.flatnonzero((there != pair) & (there >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) % self.slots
            there[other] = self.slot_pair[slot[other]]
            other = other[(there[other] != pair[other]) & (there[other] >= 0)]
        return self.slot_piece[slot], np.flatnonzero(there == pair)

    def _next_dropped(self, key: np.ndarray, turn: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The number of the candidate that an occurrence passes over next after ``last``."""
        if not self.dropout:
            return np.full(len(key), _FAR)
        if self.dropout >= 1:
            return last + 1
        chance = ((_mix(key + _mix(turn.astype(np.uint64) + np.uint64(1))) >> np.uint64(11)) + np.uint64(1)) / 2.0**53
        return last + 1 + (np.log(chance) / np.log1p(-self.dropout)).astype(np.int64)

    def _dropped(self, key: np.ndarray, width: int) -> np.ndarray:
        """Which of the first ``width`` candidates each occurrence passes over."""
        out = np.zeros((len(key), width), bool)
        rows, last, turn = np.arange(len(key)), np.full(len(key), -1), np.zeros(1, np.int64)
        while len(rows):
            last = self._next_dropped(key[rows], turn, last)
            inside = last < width
            rows, last, turn = rows[inside], last[inside], turn + 1
            out[rows, last] = True
        return out

    def _merge_rows(self, units: list[str], key: np.ndarray | None) -> tuple[list[bytes], list[int]]:
        """The ids of short words, and how many candidates each had; without a key none is passed over.

        Row i of each table belongs to word i; a merge leaves its symbol at the left place.
        """
        lengths = np.array([len(u) for u in units])
        width = int(lengths.max()) + 1
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), "<u4")
        inside = np.arange(width) < lengths[:, None]
        symbols = np.full((len(units), width), _WORD - 1)
        symbols[inside] = self.chars[codes]
        after = np.tile(np.minimum(np.arange(1, width + 1), width - 1), (len(units), 1))
        before = np.tile(np.arange(-1, width - 1), (len(units), 1))
        found = np.full((len(units), width), 0)
        reach = np.zeros(len(units), np.int64)
        dropped = None if key is None else self._dropped(key, 3 * width)

        def candidates(row: np.ndarray, place: np.ndarray, several: bool = False) -> np.ndarray:
            """The agenda's entries for the symbols at these places and the next: rank, then place.

            Rows ascend, and repeat only if there are ``several`` places of a row.
            """
            piece, fits = self._merged(symbols[row, place] * _WORD + symbols[row, after[row, place]])
            found[row, place] = piece
            order = self.rank[piece] << np.uint64(8) | place.astype(np.uint64)
            owner = row[fits]
            number = np.arange(len(owner)) - np.searchsorted(owner, owner) if several else reach[owner]
            reach[owner] = number + 1
            out = np.full(len(row), _NEVER)
            if dropped is not None:
                fits = fits[~dropped[owner, number]]
            out[fits] = order[fits]
            return out

        agenda = np.full((len(units), width), _NEVER)
        row, place = np.nonzero(inside)
        agenda[row, place] = candidates(row, place, several=True)
        rows = np.arange(len(units))
        while len(rows):
            best = agenda[rows].argmin(axis=1)
            going = agenda[rows, best] != _NEVER
            rows, left = rows[going], best[going]
            right = after[rows, left]
            symbols[rows, left] = found[rows, left]
            inside[rows, right] = False
            agenda[rows, right] = _NEVER
            after[rows, left] = after[rows, right]
            before[rows, after[rows, right]] = left
            agenda[rows, left] = candidates(rows, left)
            prior = before[rows, left]
            some = prior >= 0
            agenda[rows[some], prior[some]] = candidates(rows[some], prior[some])
        return self._ids(symbols[inside], inside.sum(axis=1)), reach.tolist()

    def _ids(self, symbols: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Ids of consecutive words; characters without a piece become their bytes."""
        ends = np.cumsum(counts)
        data, odd = symbols.astype("<i4").tobytes(), set(np.searchsorted(ends, np.flatnonzero(symbols >= self.size), "right").tolist())
        out = [data[4 * a : 4 * b] for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
        for i in odd:
            ids = [j for s in symbols[ends[i] - counts[i] : ends[i]].tolist() for j in ([s] if s < self.size else self._byte_ids(chr(s - self.size)))]
            out[i] = np.array(ids, "<i4").tobytes()
        return out

    def _byte_ids(self, text: str) -> list[int]:
        return [self.bytes[b] for b in text.encode()]

    def _merge_long(self, unit: str, key: int) -> bytes:
        """The ids of one long word."""
        codes = np.frombuffer(unit.encode("utf-32-le"), "<u4")
        symbols = self.chars[codes].tolist()
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, int]] = []
        rank = self.rank
        dropped, number = self._dropped(np.array([key], np.uint64), 3 * n)[0].tolist(), 0

        def offer(places: list[int]) -> None:
            nonlocal number
            for p in places:
                if p >= 0 and after[p] < n and (pair := symbols[p] * _WORD + symbols[after[p]]) in self.pairs:
                    piece = self.pairs[pair]
                    if not dropped[number]:
                        heapq.heappush(agenda, (int(rank[piece]), p, pair, piece))
                    number += 1

        offer(list(range(n)))
        while agenda:
            _, left, pair, piece = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] < 0 or right >= n or symbols[left] * _WORD + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = piece, -1
            after[left] = after[right]
            if after[right] < n:
                before[after[right]] = left
            offer([left, before[left]])
        kept = np.array([s for s in symbols if s >= 0])
        return self._ids(kept, np.array([len(kept)]))[0]

    def _cut(self, units: list[str], key: np.ndarray) -> list[bytes]:
        """The ids of every occurrence of a short word."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = sorted(set(units) - self.known.keys(), key=len)
        for i in range(0, len(new), ROWS):
            part = new[i : i + ROWS]
            self.known |= zip(part, zip(*self._merge_rows(part, None), strict=True), strict=True)
        found = [self.known[u] for u in units]
        out, reach = [ids for ids, _ in found], np.fromiter((n for _, n in found), np.int64, len(found))
        own = np.flatnonzero(self._next_dropped(key, np.zeros(1, np.int64), np.full(len(units), -1)) < reach)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        own = own[np.argsort(lengths[own], kind="stable")]
        for i in range(0, len(own), ROWS):
            places = own[i : i + ROWS].tolist()
            for j, ids in zip(places, self._merge_rows([units[j] for j in places], key[places])[0], strict=True):
                out[j] = ids
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers."""
        units: list[str] = []
        counts, keys = [], []
        for text in texts:
            # The sign that stands for a space is itself written as bytes.
            parts = (" " + text).split(SPACE) if text else []
            found = [u for i, part in enumerate(parts) for u in ([""] if i else []) + UNIT.findall(part.replace(" ", SPACE))]
            units += found
            counts.append(len(found))
            keys.append(xxhash.xxh64_intdigest(text.encode(), self.seed % 2**64))
        place = np.arange(len(units)) - np.repeat(np.cumsum([0, *counts])[:-1], counts)
        key = _mix(np.repeat(np.array(keys, np.uint64), counts) + _mix(place.astype(np.uint64) + np.uint64(1)))
        sign = np.array(self._byte_ids(SPACE), "<i4").tobytes()
        special = {i: self._merge_long(u, int(key[i])) if u else sign for i, u in enumerate(units) if not 0 < len(u) <= ROW_CHARS}
        out: list[bytes] = []
        for i in range(0, len(units), LOOKUP_WORDS):
            part = [SPACE if j in special else u for j, u in enumerate(units[i : i + LOOKUP_WORDS], i)] if special else units[i : i + LOOKUP_WORDS]
            out += self._cut(part, key[i : i + LOOKUP_WORDS])
        for i, ids in special.items():
            out[i] = ids
        ends = np.cumsum([0, *counts]).tolist()
        return [b"".join(out[a:b]) for a, b in zip(ends, ends[1:], strict=False)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of every row's ids."""
        parts = pa.ListArray.from_arrays(ids.offsets, self.output.take(ids.values))
        return pa.array([text[1:] for text in pc.binary_join(parts, b"").to_pylist()], pa.binary()).cast(pa.string())


_MODELS: dict[tuple[str, float, int], Pieces] = {}


def _pieces(model_path: str, dropout: float, seed: int) -> Pieces:
    """The model, kept for the next batch of the same worker."""
    if (model_path, dropout, seed) not in _MODELS:
        _MODELS[model_path, dropout, seed] = Pieces(model_path, dropout, seed)
    return _MODELS[model_path, dropout, seed]


def encode_pieces(
    docs: DataFrame, keep: list[str], model_path: str, dropout: float = DROPOUT, seed: int = 0, check: bool = False
) -> DataFrame:
    """The columns named in ``keep``, then ``pieces``: the ids of every text.

    With ``check``, a column ``restored`` tells whether the ids decode to the very
    text. Kept columns that have these names are replaced. A null text is empty
    and has no ids. Equal texts get equal ids, so repeated rows do too. An empty
    table gives no rows. A text is cut whole, in about sixty times its size of memory.
    """
    def compute(texts: list[bytes]) -> list[pa.Array]:
        model = _pieces(model_path, dropout, seed)
        found = model.encode([t.decode() for t in texts])
        ends = np.cumsum([0, *(len(x) // 4 for x in found)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        return [ids, pc.equal(model.decode(ids), pa.array(texts, pa.binary()).cast(pa.string()))] if check else [ids]

    added = "pieces array<int>" + ", restored boolean" * check
    keep = [c for c in keep if c not in ("pieces", "restored")[: 1 + check]]
    return map_texts(docs.select(*keep, "text"), keep, compute, added, SLICE_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """All columns of ``encoded``, with ``pieces`` decoded to ``text`` in its place."""
    rest = [c for c in encoded.columns if c != "pieces"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = _pieces(model_path, 0.0, 0)
        for batch in batches:
            column = batch.column(len(rest))
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = output.decode(column.slice(i, 500))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], names=[*rest, "text"])

    source = encoded.select(*rest, "pieces")
    schema = source.drop("pieces").withColumn("text", F.lit("")).schema
    return source.mapInArrow(run, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pieces_query(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of all documents, and whether they decode to the very text."""
    path = model_path or default_model()
    encoded = encode_pieces(read_documents(spark, tables_dir), ["doc_id"], path, check=True)
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), F.col("pieces").alias("ids"), "restored")
