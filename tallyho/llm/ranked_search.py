"""Ranked lexical search over documents kept in FP-trees.

A document is reduced to the terms that some item asks for, with the most
frequent first. Documents that begin with the same terms share a path of a
tree, as in frequent pattern mining. Each node knows the highest count of every
term below it and the least length weight, so no document below can score more
than the node's own score by these. An item walks down the tree depth first,
the most promising branch first, and leaves out branches whose bound is below
the k-th score found. Documents with equal terms and length are one leaf.

Every task builds trees of the documents it reads and searches them for all
items; only the best of each task are merged. Items are taken in blocks of
bounded size, since each task holds those of a block.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyho.llm.texts import WORD_TABLE, map_texts, read_documents
from tallyho.session import stage
from tallyho.sources.tables import table_path

# Mean bytes of item texts in a block, and documents in a tree.
ITEM_BYTES = 4 << 20
TREE_DOCUMENTS = 4096


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_weight(length: int, documents: int, terms: int) -> int:
    """How much a document's ``length`` counts against it; 100 for the mean length."""
    return 10 + 90 * length * documents // terms


class Node:
    """A branch with its children, or a leaf with the ids of its documents."""

    __slots__ = ("counts", "length", "children", "ids")

    def __init__(self, counts: dict[int, int], length: int, children: list[Node], ids: list[int]):
        self.counts, self.length, self.children, self.ids = counts, length, children, ids

    def bound(self, terms: list[tuple[int, int]]) -> int:
        """The most that a document here can score for terms with these weights; a leaf's score."""
        total, length, counts = 0, 8 * self.length, self.counts
        for term, weight in terms:
            if term in counts:
                count = counts[term]
                total += weight * (1_000_000_000 * count // (1000 * count + length))
        return total


def _branch(children: list[Node]) -> Node:
    if len(children) == 1:
        return children[0]
    largest = max(children, key=lambda c: len(c.counts))
    counts = dict(largest.counts)
    for child in children:
        if child is not largest:
            for term, count in child.counts.items():
                if count > counts.get(term, 0):
                    counts[term] = count
    return Node(counts, min(c.length for c in children), children, [])


def build_tree(documents: list[tuple[int, int, dict[int, int]]], k: int) -> Node:
    """The tree of documents (id, length weight, count of each term), terms numbered from the most frequent.

    A leaf keeps the ``k`` smallest ids of its documents; the others can't be among the best.
    """
    leaves: dict[tuple, list[int]] = {}
    for doc_id, length, counts in documents:
        path = tuple(sorted(counts))
        leaves.setdefault((path, length, tuple(map(counts.get, path))), []).append(doc_id)
    ordered = sorted(leaves)
    open_branches: list[tuple[int, list[Node]]] = [(0, [])]
    before: tuple = ()
    for key in ordered:
        path, length, counts = key
        shared = next((i for i, (a, b) in enumerate(zip(before, path, strict=False)) if a != b), min(len(before), len(path)))
        while open_branches[-1][0] > shared:
            node = _branch(open_branches.pop()[1])
            if open_branches[-1][0] < shared:
                open_branches.append((shared, [node]))
                break
            open_branches[-1][1].append(node)
        if open_branches[-1][0] < shared:
            open_branches.append((shared, [open_branches[-1][1].pop()]))
        open_branches[-1][1].append(Node(dict(zip(path, counts, strict=True)), length, [], sorted(leaves[key])[:k]))
        before = path
    while len(open_branches) > 1:
        node = _branch(open_branches.pop()[1])
        open_branches[-1][1].append(node)
    return _branch(open_branches[0][1])


def search_tree(root: Node, terms: list[tuple[int, int]], best: list[tuple[int, int]], k: int) -> None:
    """Merges the documents below ``root`` into the ``k`` best so far: (minus score, id), in order."""
    waiting = [(root.bound(terms), root)]
    while waiting:
        bound, node = waiting.pop()
        if bound < (-best[-1][0] if len(best) == k else 1):
            continue
        for doc_id in node.ids:
            insort(best, (-bound, doc_id))
        del best[k:]
        found = [(child.bound(terms), child) for child in node.children]
        waiting += sorted(found, key=lambda f: f[0])


def _item_terms(items: list[Row]) -> dict:
    """The distinct terms of every item."""
    terms: dict = {}
    for item_id, text in items:
        terms.setdefault(item_id, set()).update((text or "").encode().translate(WORD_TABLE).split())
    return terms


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, length in terms, and numbers and counts of the given terms of every document that has any term."""

    def compute(texts: list[bytes]) -> list[pa.Array]:
        lengths, terms, counts = [], [], []
        for text in texts:
            words = text.translate(WORD_TABLE).split()
            found = [(numbers[w], n) for w, n in Counter(words).items() if w in numbers]
            lengths.append(len(words))
            terms.append([t for t, _ in found])
            counts.append([n for _, n in found])
        return [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]

    return map_texts(docs, ["doc_id"], compute, "length long, terms array<int>, counts array<long>").where("length > 0")


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    asked = _item_terms(items.select("item_id", "text").collect())
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    rows = stage(_term_counts(docs, numbers), "document-terms")
    documents, all_terms = rows.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    place = np.empty(len(numbers), np.int64)
    place[np.argsort(-holding, kind="stable")] = np.arange(len(numbers))
    place = place.tolist()
    wanted = {
        item: [(place[i], term_weight(documents, int(holding[i]))) for i in sorted(map(numbers.get, terms)) if holding[i]]
        for item, terms in asked.items()
    }
    schema = StructType([items.schema["item_id"], *StructType.fromDDL("doc_id long, score long")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {item: [] for item in wanted}
        for batch in batches:
            for first in range(0, batch.num_rows, TREE_DOCUMENTS):
                columns = (c.to_pylist() for c in batch.slice(first, TREE_DOCUMENTS).columns)
                tree = build_tree([
                    (doc_id, length_weight(length, documents, all_terms), {place[t]: n for t, n in zip(terms, counts, strict=True)})
                    for doc_id, length, terms, counts in zip(*columns, strict=True)
                ], k)
                for item, terms in wanted.items():
                    search_tree(tree, terms, best[item], k)
        found = [(item, doc_id, -score) for item, docs_of in best.items() for score, doc_id in docs_of]
        if found:
            arrow = to_arrow_schema(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), arrow.types, strict=True)], schema=arrow)

    return rows.where("doc_id is not null and size(terms) > 0").mapInArrow(search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` documents most relevant to each item.

    Terms are runs of ASCII letters, digits and all other characters, with A-Z
    lower-cased. Rare terms count more, repeats count less each time, and long
    documents need more of them. Only scores above 0 are results; equal scores
    go to the smaller doc_id. Null and empty texts have no terms. Documents
    without a doc_id count as part of the corpus, but are no results; repeated
    ones are each a result. Items without an item_id are left out; rows that
    share one are one item. Either table may be empty.
    """
    items = items.where("item_id is not null").select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // ITEM_BYTES + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.union, [_rank_block(docs, items.where(block == i), k) for i in range(blocks)])
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents most relevant to each benchmark item."""
    return rank_documents(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")), 10)
