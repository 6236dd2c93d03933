"""SimHash near-duplicates by meet-in-the-middle ball hashing.

A text's fingerprint has 64 bits; bit i is set if more than half of the hashes
of its word shingles have bit i set. Two fingerprints that differ in at most r
bits share at least one variant that lies within r/2 bits of both, so every
fingerprint emits all variants within half the radius and meets its neighbours
on equal variants. With r = 4 that is 2,081 variants per fingerprint.

Writing every variant to the shuffle would move kilobytes per document. The
variants are therefore dealt by their leading bits: a fingerprint is sent once
to each prefix that its variants have (a few dozen), and the task that owns the
prefix lists the variants below it. It goes down bit by bit until the variants
of one branch fit a small buffer, so memory is bounded however many similar
fingerprints there are.

Any two fingerprints on one variant are within the radius of each other by the
triangle inequality; each link is still checked by its bit distance. Equal
fingerprints are collapsed before, and a branch reports a spanning forest
instead of all its pairs, so groups of thousands of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.texts import LOWER_TABLE, map_texts, read_documents
from tallyho.operators.components import connected_components
from tallyho.session import stage

HASH_SEED = 42
BITS = 64
# Variants listed at once in a task.
BRANCH_VARIANTS = 1 << 21
# Mean number of fingerprints sent to one prefix.
PREFIX_FINGERPRINTS = 200_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text; 0 for a text without words."""
    words = text.translate(LOWER_TABLE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - shingle + 1].tolist()
    ends = (ends[shingle - 1 :] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=True)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(rows), 1 << 16):
        ones += np.unpackbits(rows[i : i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns named in ``keep`` and fingerprint (its 64 bits as a long) of every document."""

    def compute(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

    return map_texts(docs, [*keep], compute, "fingerprint long")


def _flips(bits: int, most: int) -> np.ndarray:
    """All numbers of ``bits`` bits with at most ``most`` bits set."""
    return np.array(
        [sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(bits), n)], np.uint64
    )


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each node 0..n-1 to the smallest node that its links lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            nodes = np.flatnonzero(label != np.arange(n))
            return nodes, label[nodes]
        label = new


def _links(prints: np.ndarray, left: np.ndarray, bits: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints whose variants agree in all but the last ``bits`` bits.

    ``left`` says how many more bits each fingerprint may flip.
    """
    if len(prints) < 2:
        return
    count = sum(int((left == r).sum()) * len(_flips_cached(bits, r)) for r in set(left.tolist()))
    fits = len(prints) <= 1 << (BITS - bits) if bits < BITS else False
    if bits and (count > BRANCH_VARIANTS or not fits):
        bit = (prints >> np.uint64(bits - 1)) & np.uint64(1)
        for side in (0, 1):
            rest = left - (bit != side)
            yield from _links(prints[rest >= 0], rest[rest >= 0], bits - 1, radius)
        return
    index = np.uint64(max(1, (len(prints) - 1).bit_length()))
    low = prints & np.uint64((1 << bits) - 1)
    ids = np.arange(len(prints), dtype=np.uint64)
    packed = np.concatenate([
        (((low[left == r][:, None] ^ _flips_cached(bits, r)) << index) | ids[left == r][:, None]).ravel()
        for r in set(left.tolist())
    ]) if bits else ids
    packed.sort()
    variant = packed >> index
    same = np.flatnonzero(variant[1:] == variant[:-1])
    if not len(same):
        return
    mask = (np.uint64(1) << index) - np.uint64(1)
    pairs = np.unique((packed[same] & mask) << np.uint64(32) | (packed[same + 1] & mask))
    a, b = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    near = np.bitwise_count(prints[a] ^ prints[b]) <= radius
    nodes, roots = _forest(a[near], b[near], len(prints))
    yield prints[nodes], prints[roots]


_FLIPS: dict[tuple[int, int], np.ndarray] = {}


def _flips_cached(bits: int, most: int) -> np.ndarray:
    if (bits, most) not in _FLIPS:
        _FLIPS[bits, most] = _flips(bits, most)
    return _FLIPS[bits, most]


def fingerprint_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``radius`` bits.

    Two fingerprints are in one component of the links exactly if a chain of
    fingerprints joins them in which neighbours differ in at most ``radius`` bits.
    """
    half = (radius + 1) // 2
    n = distinct.count()
    top = next(b for b in range(8, 40) if n * len(_flips(b, half)) <= PREFIX_FINGERPRINTS << b)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = _flips(top, half)
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for part in np.array_split(prints, len(prints) // 20_000 + 1):
                keys = (part.view(np.uint64) >> np.uint64(BITS - top))[:, None] ^ flips
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(part, len(flips)))],
                    names=["prefix", "fingerprint"],
                )

    def meet(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        prints = np.sort(table.column("fingerprint").to_numpy()).view(np.uint64)
        used = np.bitwise_count((prints >> np.uint64(BITS - top)) ^ np.uint64(key[0].as_py())).astype(np.int64)
        found = list(_links(prints, half - used, BITS - top, radius))
        src, dst = (np.concatenate([np.empty(0, np.uint64), *x]).view(np.int64) for x in zip(*found, strict=True)) if found else ([], [])
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "prefix long, fingerprint long")
    return dealt.groupBy("prefix").applyInArrow(meet, "src long, dst long").distinct()


def _components(prints: DataFrame, radius: int) -> DataFrame:
    """fingerprint, component (one of its fingerprints) and component_id (its smallest doc_id) of every distinct fingerprint."""
    classes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash-classes")
    links = stage(fingerprint_links(classes, radius), "simhash-links")
    linked = connected_components(links).withColumnRenamed("node", "fingerprint")
    smallest = (
        classes.join(linked, "fingerprint").groupBy("component").agg(F.min("first_doc").alias("component_doc"))
    )
    moved = linked.join(smallest, "component").select("fingerprint", "component", "component_doc")
    return classes.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), F.coalesce("component_doc", "first_doc").alias("component_id")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    component_id is the smallest doc_id that a chain of fingerprints, each at
    most ``radius`` bits from the next, leads to. Texts that are null or hold no
    words have fingerprint 0 and are linked like any other. A text of fewer
    words than ``shingle`` is one shingle. Rows without a doc_id get the
    component of their fingerprint, but never name one; it is null if no row of
    the component has a doc_id. An empty table gives no rows.
    """
    prints = stage(fingerprints(docs, shingle), "simhash-fingerprints")
    return prints.join(_components(prints, radius), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each component: that with the smallest doc_id, then the smallest hash of its text.

    Rows without a doc_id come last. Rows may share a doc_id or be repeated
    whole; each is numbered once, in a table that all steps read.
    """
    rows = stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "simhash-rows")
    texts = rows.select("row", "doc.doc_id", F.xxhash64("doc.text").alias("text_key"), "doc.text")
    prints = stage(fingerprints(texts, shingle, ("row", "doc_id", "text_key")), "simhash-fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "row")
    firsts = prints.join(_components(prints, radius), "fingerprint").groupBy("component").agg(F.min(order).alias("first"))
    return rows.join(firsts.select("first.row"), "row", "left_semi").select("doc.*")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, fingerprints as 16 hex digits."""
    found = near_duplicates(read_documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
