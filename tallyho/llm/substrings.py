"""Removal of passages that occur more than once, by seed and extend.

A passage counts as repeated if ``length`` consecutive words of it also start
anywhere else, in the same document or another.

1. Seeds: of the short word runs in every such window, the one with the lowest
   hash is its anchor (winnowing). Equal windows have equal anchors, and about
   one run in twelve is one. Anchors are counted over all documents.
2. Extension: around each anchor that occurs twice, the windows that have it are
   compared, up to ``length`` words to both sides. A window is dealt to a bucket
   by all its words, so the surroundings of a passage that a third of all
   documents share spread over all buckets. Texts are read in slices of a few
   megabytes; each sends a window once, however many copies it holds.
3. Neighbouring windows that occur elsewhere are joined to maximal repeats.

The anchors that occur twice are known to all tasks as bits of a table of fixed
size. A bit that two anchors share, as happens more often in a larger corpus,
costs a comparison and changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.texts import as_bytes, read_documents, text_key, text_slices

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Mean bytes of text whose windows meet in one bucket, and the fewest buckets.
BUCKET_BYTES = 32 << 20
LEAST_BUCKETS = 1024
# Share of a window's words in its seeds, and the bits that tell which anchors occur twice (16 MB).
SEED_SHARE = 3
ANCHOR_BITS = 27
# Bits in one value of Spark's bitmap functions.
_BITMAP = 1 << 15

# One base for the hash that is compared, one for the hash that picks the bucket.
_BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_U32 = np.uint64(32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U32)


def _window_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, from the hashes of the words."""
    powers = np.cumprod(np.full(len(words), base, np.uint64))
    inverse = np.cumprod(np.full(len(words) - length + 1, pow(base, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    return _mix((sums[length:] - sums[:-length]) * inverse)


def _pack(places: np.ndarray) -> bytes:
    """Ascending places as steps of two bytes, or four where one is too long."""
    steps = np.diff(places, prepend=0)
    return b"\2" + steps.astype("<u2").tobytes() if steps.max(initial=0) < 1 << 16 else b"\4" + steps.astype("<u4").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, f"<u{data[0]}", offset=1), dtype=np.int64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :])


def _hashed(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's words end, the hashes of all words, and the places where a window lies within one text."""
    words = [t.split() for t in texts]
    ends = np.cumsum([len(w) for w in words])
    n = int(ends[-1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(w) for text in words for w in text), np.uint64, n)
    starts = max(0, n - length + 1)
    left = np.repeat(ends, np.diff(ends, prepend=0))[:starts] - np.arange(starts)
    return ends, hashes, np.flatnonzero(left >= length)


def _anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all seeds, and the anchor of every window."""
    size = -(-length // SEED_SHARE)
    seeds = _window_hashes(words, size, _BASES[0])
    return seeds, _lowest(seeds, length - size + 1)


def _count_anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor of some texts, and how often they have it."""
    _, words, places = _hashed(texts, length)
    if not len(places):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    seeds, anchors = _anchors(words, length)
    anchors, seeds = np.unique(anchors[places]), np.sort(seeds)
    # Anchors are low numbers; the mixed ones are spread evenly.
    return _mix(anchors), np.searchsorted(seeds, anchors, "right") - np.searchsorted(seeds, anchors, "left")


def _windows(texts: list[bytes], length: int, buckets: int, twice: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, list[tuple[int, bytes, bytes]]]:
    """Where each text's words end, the places of windows that repeat within the texts, and (bucket, hashes, places) of all distinct ones.

    Only windows whose anchor has its bit set in ``twice`` are looked at.
    """
    ends, hashed, places = _hashed(texts, length)
    if len(places) and twice is not None:
        bit = _mix(_anchors(hashed, length)[1][places]) >> np.uint64(64 - ANCHOR_BITS)
        places = places[(twice[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    if not len(places):
        return ends, places, []
    values = _window_hashes(hashed, length, _BASES[0])[places]
    bucket = (_window_hashes(_mix(hashed), length, _BASES[1])[places] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(values, kind="stable")
    same = (values[order[1:]] == values[order[:-1]]) & (bucket[order[1:]] == bucket[order[:-1]])
    later, repeated = np.zeros(len(places), bool), np.zeros(len(places), bool)
    later[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    sent = np.flatnonzero(~later)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    first = np.flatnonzero(np.diff(bucket[sent], prepend=-1))
    rows = [
        (int(bucket[sent[a]]), values[sent[a:b]].tobytes(), _pack(places[sent[a:b]]))
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(sent)], strict=True)
    ]
    return ends, places[later | repeated], rows


def _meet(table: pa.Table) -> pa.Table:
    """The rows of one bucket with the places of those windows alone that several rows hold."""
    hashes = table.column("hashes").to_pylist()
    values = np.frombuffer(b"".join(h or b"" for h in hashes), np.uint64)
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    at = np.minimum(np.searchsorted(twice, values), max(0, len(twice) - 1))
    found = twice[at] == values if len(twice) else np.zeros(len(values), bool)
    ends = np.cumsum([len(h or b"") // 8 for h in hashes])
    kept, places = [], []
    for i, (h, data, end) in enumerate(zip(hashes, table.column("places").to_pylist(), ends.tolist(), strict=True)):
        if h is None:
            kept.append(i)
            places.append(data)
        elif (mask := found[end - len(h) // 8 : end]).any():
            kept.append(i)
            places.append(_pack(_unpack(data)[mask]))
    rest = table.select(["slice", "doc_ids", "text_keys", "ends"]).take(pa.array(kept, pa.int64()))
    return rest.add_column(1, "places", pa.array(places, pa.binary()))


def _runs(table: pa.Table, length: int) -> pa.Table:
    """Runs of repeated words in the documents of one slice."""
    docs = table.filter(table.column("ends").is_valid()).slice(0, 1)
    if not docs.num_rows:
        raise RuntimeError("the documents came in another order when a lost task ran again; write them to a table first")
    ends = np.array(docs.column("ends")[0].as_py(), np.int64)
    places = np.unique(np.concatenate([_unpack(data) for data in table.column("places").to_pylist()]))
    doc = np.searchsorted(ends, places, "right")
    first = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(doc, prepend=-1) != 0))
    last = np.append(first[1:], len(places))[: len(first)] - 1
    owner = doc[first]
    origin = np.concatenate([[0], ends])[owner]
    span = (places[first] - origin) << 32 | (places[last] - origin + length)
    at = pa.array(owner)
    ids, keys = (docs.column(c).combine_chunks().flatten().take(at) for c in ("doc_ids", "text_keys"))
    return pa.table({"doc_id": ids, "text_key": keys, "span": pa.array(span, pa.int64())})


def _anchors_found_twice(docs: DataFrame, length: int) -> np.ndarray:
    """A bit for every anchor that occurs more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0):
                anchors, n = _count_anchors(as_bytes(part.column(0)), length)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], names=["anchor", "n"])

    counts = docs.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    bit = F.shiftrightunsigned("anchor", 64 - ANCHOR_BITS) + 1
    maps = counts.where("n > 1").groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(((1 << ANCHOR_BITS) // _BITMAP, _BITMAP // 8), np.uint8)
    for row in maps.toLocalIterator():
        out[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def repeated_spans(docs: DataFrame, length: int = 35) -> DataFrame:
    """Spans of words that lie in repeated windows of ``length`` words.

    One row (doc_id, text_key, span) for each run; span is the first word's
    index times 2**32 plus the index after the last word. Runs may overlap.
    """
    if length < 1:
        raise ValueError("length must be at least one word")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    twice = docs.sparkSession.sparkContext.broadcast(_anchors_found_twice(docs, length))
    names = ["bucket", "slice", "hashes", "places", "doc_ids", "text_keys", "ends"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2):
                ends, repeated, rows = _windows(as_bytes(part.column(2)), length, buckets, twice.value)
                if not rows:
                    continue
                # Slices of equal documents may share a name, as they repeat in equal places.
                name = xxhash.xxh64_intdigest(repr((part.column(0).to_pylist(), part.column(1).to_pylist()))) - (1 << 63)
                own = [pa.array([x], pa.list_(kind)) for x, kind in (
                    (part.column(0).to_pylist(), part.schema.field(0).type), (part.column(1).to_pylist(), pa.int64()), (ends.tolist(), pa.int64())
                )]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name % buckets]), pa.array([name]), pa.array([None], pa.binary()), pa.array([_pack(repeated)]), *own], names=names
                )
                bucket, hashes, places = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket), pa.array([name] * len(rows)), pa.array(hashes), pa.array(places), *(pa.nulls(len(rows), x.type) for x in own)],
                    names=names,
                )

    keyed = docs.select("doc_id", text_key().alias("text_key"), "text")
    lists = f"doc_ids array<{id_type}>, text_keys array<long>, ends array<long>"
    dealt = keyed.mapInArrow(deal, f"bucket long, slice long, hashes binary, places binary, {lists}")
    met = dealt.groupBy("bucket").applyInArrow(_meet, f"slice long, places binary, {lists}")
    return met.groupBy("slice").applyInArrow(lambda table: _runs(table, length), f"doc_id {id_type}, text_key long, span long")


def _cut(text: bytes, spans: list[int]) -> tuple[bytes, int]:
    """The text without the words in the spans, and how many words that were."""
    words = [m.span() for m in WORD.finditer(text)]
    gone = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        gone[span >> 32] += 1
        gone[span & 0xFFFFFFFF] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    edge = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
    kept, at = [], 0
    for a, b in zip(edge[::2], edge[1::2], strict=True):
        kept.append(text[at : words[a][0]])
        at = words[b][0] if b < len(words) else len(text)
    return b"".join([*kept, text[at:]]), int(gone.sum())


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """All documents with the repeated passages cut out of ``text``.

    Words are runs of characters other than ASCII white space, compared as they
    are. A word goes if a window of ``length`` words that covers it occurs
    anywhere else, so every copy of a passage goes, the first included; a text
    that exists twice is left empty if it has that many words. The text between
    kept words stays as it was. Null texts stay null, and all other columns,
    ``n_chars`` too, are passed on unchanged. An empty table gives no rows.
    """
    return _cleaned(docs, length).select("doc.*")


def _cleaned(docs: DataFrame, length: int) -> DataFrame:
    """doc (the row with its text cleaned), n_words and n_removed for every document."""
    spans = (
        repeated_spans(docs, length).groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("spans"))
        .select(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"), "spans")
    )
    rest = [c for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*rest).alias("rest"), "doc_id", text_key().alias("text_key"), "text")
    joined = keyed.join(
        spans, F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key")), "left"
    ).select("rest", "spans", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2):
                texts, valid = as_bytes(part.column(2)), part.column(2).is_valid().to_pylist()
                done = [_cut(t, s) if s else (t, 0) for t, s in zip(texts, part.column(1).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([t if v else None for (t, _), v in zip(done, valid, strict=True)], pa.binary()).cast(pa.string()),
                     pa.array([len(t.split()) for t in texts], pa.int64()), pa.array([n for _, n in done], pa.int64())],
                    names=["rest", "text", "n_words", "n_removed"],
                )

    rest_type = joined.schema["rest"].dataType.simpleString()
    out = joined.mapInArrow(cut, f"rest {rest_type}, text string, n_words long, n_removed long")
    row = [F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns]
    return out.select(F.struct(*row).alias("doc"), "n_words", "n_removed")


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses, and a digest of those that stay."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("doc.text", F.lit("")), "[ \t-\r]+", " "))
    return _cleaned(docs, 35).select("doc.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
