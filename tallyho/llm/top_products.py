"""Exact search for the vectors with the highest inner products.

Every query meets every vector, in blocks, but most products are never worked
out. Vectors are processed from the longest to the shortest. All are turned by
the singular vectors of the table, so that the first components carry most of
their length: the product of these is a partial sum, and by the Cauchy-Schwarz
inequality the rest adds at most the product of the lengths left over. Where
that bound is below the lowest score a query has kept so far, the pair is
dropped. What remains is multiplied exactly, as whole numbers.

A query's neighbours are sought in several slices of the table at once, whose
number grows with the square root of the table: each task has more to do as the
table grows, and there are more tasks, and few results to merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.sources.tables import table_path

# Components of the queries that one task holds, and the sides of the tiles it multiplies.
QUERY_NUMBERS = 1 << 22
TILE_QUERIES, TILE_VECTORS = 2048, 1024
# A slice has this many vectors for each unit of the square root of their number.
SLICE_PER_ROOT = 64
# Shares of the turned components after which pairs are dropped.
STEPS = (0.25, 0.5)
UNFILLED = np.iinfo(np.int64).min
EXACT = float(1 << 53)
SLACK = 1e-9


def whole_components(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that is null or has a null or infinite component or NaN."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), np.max(sizes, initial=width)), np.int64)
    out[rows, places] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def singular_vectors(vectors: DataFrame) -> np.ndarray:
    """The right singular vectors of all rows of ``vector``, the strongest first, as columns.

    They come from the sums of products of each two components. Only those are
    gathered: as many numbers as the square of a vector's length.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            rows = _matrix(batch.column(0), len(total)).astype(float)
            total = np.pad(total, (0, rows.shape[1] - len(total))) + rows.T @ rows
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], names=["i", "j", "total"])

    found = vectors.select("vector").mapInArrow(products, "i long, j long, total double")
    cells = found.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    width = 1 + max((c.i for c in cells), default=-1)
    sums = np.zeros((width, width))
    for c in cells:
        sums[c.i, c.j] = c.total
    return np.linalg.svd(sums)[0]


class _Turned:
    """Vectors as they are and turned, with the lengths left over after each step."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.whole, self.turned = vectors, vectors @ turn
        self.cuts = [0, *(round(share * len(turn)) for share in STEPS)]
        squares = np.cumsum(self.turned[:, ::-1] ** 2, axis=1)[:, ::-1]
        self.rest = [np.sqrt(squares[:, c]) if c < len(turn) else np.zeros(len(vectors)) for c in self.cuts]


class Best:
    """The ``k`` best vectors so far of each of some queries, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int):
        self.query, self.k = ids, k
        self.vectors = _Turned(vectors, turn)
        self.score = np.full((len(ids), k), UNFILLED)
        self.id = np.full((len(ids), k), np.iinfo(np.int64).max)

    def offer(self, ids: np.ndarray, items: _Turned) -> None:
        """Takes in further vectors; shorter ones than before are mostly dropped unseen."""
        for first in range(0, len(self.query), TILE_QUERIES):
            self._tile(np.arange(first, min(first + TILE_QUERIES, len(self.query))), ids, items)

    def _tile(self, q: np.ndarray, ids: np.ndarray, items: _Turned) -> None:
        mine, c = self.vectors, np.arange(len(ids))
        partial = np.zeros((len(q), len(c)))
        for i, at in enumerate(mine.cuts):
            if i:
                done = mine.cuts[i - 1]
                partial = partial + mine.turned[q, done:at] @ items.turned[c, done:at].T
            slack = SLACK * np.outer(mine.rest[0][q], items.rest[0][c])
            open_pairs = partial + np.outer(mine.rest[i][q], items.rest[i][c]) + slack >= self.score[q, -1:]
            rows, columns = open_pairs.any(axis=1), open_pairs.any(axis=0)
            q, c, partial = q[rows], c[columns], partial[np.ix_(rows, columns)]
            if not len(q):
                return
        whole = mine.whole[q], items.whole[c].T
        if mine.rest[0][q].max() * items.rest[0][c].max() < EXACT:
            scores = (whole[0].astype(float) @ whole[1].astype(float)).astype(np.int64)
        else:
            scores = whole[0] @ whole[1]
        self._keep(q, ids[c], scores)

    def _keep(self, q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merges the scores of all pairs of some queries and vectors into the best."""
        own = self.query[q][:, None] == ids
        scores[own] = UNFILLED
        lowest, last = self.score[q, -1:], self.id[q, -1:]
        if len(ids) > self.k:
            # No more than k of these vectors can be among the best, but for ties.
            lowest = np.maximum(lowest, np.partition(scores, -self.k, axis=1)[:, -self.k, None])
        row, column = np.nonzero((scores >= lowest) & ~own & ((scores > self.score[q, -1:]) | (ids < last)))
        if not len(row):
            return
        hit, row_of = np.unique(row, return_inverse=True)
        kept = q[hit]
        query = np.concatenate([row_of, np.repeat(np.arange(len(kept)), self.k)])
        score = np.concatenate([scores[row, column], self.score[kept].ravel()])
        name = np.concatenate([ids[column], self.id[kept].ravel()])
        order = np.lexsort([name, ~score, query])
        starts = np.searchsorted(query[order], np.arange(len(kept)))
        best = order[starts[:, None] + np.arange(self.k)]
        self.score[kept], self.id[kept] = score[best], name[best]

    def rows(self) -> pa.RecordBatch:
        filled = self.score.ravel() != UNFILLED
        columns = [np.repeat(self.query, self.k), self.id.ravel(), self.score.ravel()]
        return pa.RecordBatch.from_arrays([pa.array(c[filled]) for c in columns], names=["query_id", "vec_id", "score"])


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` highest inner products of each query.

    Both tables have vec_id and vector, an array of whole numbers. Equal scores
    go to the smaller vec_id. Vectors with the query's vec_id are never its
    results. Rows without a vec_id or vector take no part; a shorter vector ends
    in zeros. If several queries share a vec_id, the least of their vectors
    counts; repeated vectors are each a result. With fewer than ``k`` vectors
    there are fewer results. Scores must fit a long. Either table may be empty.
    """
    given = "vec_id is not null and vector is not null"
    vectors = vectors.where(given).select("vec_id", "vector")
    queries = queries.where(given).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    turn = singular_vectors(vectors.union(queries))
    blocks = queries.count() * len(turn) // QUERY_NUMBERS + 1
    slices = int(vectors.count() ** 0.5) // SLICE_PER_ROOT + 1

    def share(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n).cast("long"))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, best = None, [], None
        for key, is_item, run in _runs(batches):
            if key != task:
                if best:
                    yield best.rows()
                task, held, best = key, [], None
            ids, rows = run.column("vec_id").to_numpy(), _matrix(run.column("vector"), len(turn))
            if not is_item:
                held.append((ids, rows))
                continue
            if held:
                best, held = Best(*map(np.concatenate, zip(*held, strict=True)), turn, k), []
            for i in range(0, len(ids) if best else 0, TILE_VECTORS):
                best.offer(ids[i : i + TILE_VECTORS], _Turned(rows[i : i + TILE_VECTORS], turn))
        if best:
            yield best.rows()

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    dealt = queries.select(share(blocks).alias("block"), every(slices).alias("slice"), F.lit(False).alias("is_item"), "*").union(
        vectors.select(every(blocks), share(slices), F.lit(True), "*")
    )
    found = (
        dealt.repartition(blocks * slices, "block", "slice")
        .sortWithinPartitions("block", "slice", "is_item", length.desc(), "vec_id")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Stretches of rows of one block, slice and kind."""
    for batch in batches:
        keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1)).tolist()
        for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield (int(keys[a, 0]), int(keys[a, 1])), bool(keys[a, 2]), batch.slice(a, b - a)


def top_products_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products, in 64ths, of every 20th vector with all others."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = embeddings.select("vec_id", whole_components(F.col("embedding"), 64).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, 20)
