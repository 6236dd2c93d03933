"""Connected components of a graph held as a DataFrame of edges.

The alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). Every round is a handful of
aggregations and equi-joins on a node id; no node's neighbours are ever
gathered into one row, so a node with millions of neighbours costs no more
than its share of the shuffle (its join rows meet one row of the other side,
which adaptive execution splits when skewed). The graph becomes a forest of
stars, each centred on the smallest node of its component, in O(log² n)
rounds when nodes are ordered at random; nodes are therefore compared by
(xxhash64 of the node, node), which breaks runs of consecutive ids such as
cells along a street and stays exact when two hashes collide. Each round's edges are written as a table under the shared checkpoint
folder and read back, so lineage stays short, every round is computed once,
and a lost executor costs at most the round in progress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rounds after which the computation stops with an error instead of a partial answer.
MAX_ROUNDS = 200


def _both_ways(edges: DataFrame) -> DataFrame:
    """Edges (u, v) in both directions without self loops, from one pass over ``edges``. Repeats may remain;
    they change no minimum and the round's final ``distinct`` removes them."""
    ways = F.array(F.struct(F.col("src").alias("u"), F.col("dst").alias("v")), F.struct(F.col("dst").alias("u"), F.col("src").alias("v")))
    return edges.where(F.col("src") != F.col("dst")).select(F.inline(ways))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node around u."""
    nb = _both_ways(edges)
    low = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        nb.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    nb = edges.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    low = nb.groupBy("u").agg(F.min("v").alias("m"))
    moved = nb.join(low, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    own = low.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge runs from a child to the smallest node of its
    component: one parent per child and no parent that is itself a child.

    ``edges`` holds no repeats. One aggregation over the nodes decides it.
    """
    roles = edges.select(
        F.explode(F.array(
            F.struct(F.greatest("src", "dst").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("parent")),
            F.struct(F.least("src", "dst").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("parent")),
        )).alias("r")
    ).select("r.*")
    per_node = roles.groupBy("node").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
    bad = per_node.where((F.col("c") > 1) | ((F.col("c") > 0) & (F.col("p") > 0)))
    return bad.limit(1).count() == 0


def _keyed(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("n")).alias(node)


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Component label of every node that has an edge (node, component).

    ``edges`` has columns src and dst of one type; the direction of an edge
    does not matter. The label is one node of the component, the same for all
    of its nodes. Nodes without edges are not in the result.
    """
    from tallyho.session import new_state_dir

    spark = edges.sparkSession
    folder = new_state_dir(spark, "components")

    def saved(df: DataFrame, i: int) -> DataFrame:
        path = f"{folder}/round-{i}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    plain = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    # A round reads its edges several times, so the given ones are written first.
    current = saved(plain.select(_keyed("src"), _keyed("dst")), 0)
    for i in range(1, max_rounds + 1):
        current = saved(_small_star(_large_star(current)), i)
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    children = current.select(
        F.greatest("src", "dst")["n"].alias("node"), F.least("src", "dst")["n"].alias("component")
    )
    centres = children.select(F.col("component").alias("node"), F.col("component")).distinct()
    return children.unionByName(centres).distinct()
