"""Hot spots of incident locations by k-means.

The distinct record locations, each weighted by its number of records, are
clustered with Spark ML's k-means (k-means|| start, Lloyd iterations run as
distributed aggregations). Collapsing repeated locations first means an
address that holds a large share of all records is one weighted row, and the
input each iteration scans is bounded by the number of places, not records.
"""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyho.functions import incidents as I
from tallyho.session import stage
from tallyho.sources.tables import read_table

DEFAULT_K = 8
DEFAULT_SEED = 7
DEFAULT_MAX_ITER = 100
# Centres moving less than this many feet in an iteration count as converged.
DEFAULT_TOL_FT = 0.5

RESULT_SCHEMA = ("rank int, centre_x double, centre_y double, n_incidents long, n_locations long, "
                 "mean_distance_ft double")


def weighted_locations(lines: DataFrame) -> DataFrame:
    """Distinct finite (x, y) record locations with their record count as weight."""
    recs = I.records(lines).where(~F.isnan("x") & ~F.isnan("y")
                                  & (F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))
    return recs.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def hotspot_kmeans(lines: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                   max_iter: int = DEFAULT_MAX_ITER, tol_ft: float = DEFAULT_TOL_FT) -> DataFrame:
    """k hot-spot centres, busiest first.

    Columns: rank (1 = most records), centre_x, centre_y, n_incidents (records
    nearest to the centre), n_locations (distinct locations nearest to it) and
    mean_distance_ft (record-weighted mean distance of its records from it).
    Fewer rows come back when there are fewer distinct locations than ``k``,
    none when there is no record. Centres that still move after ``max_iter``
    iterations are returned with a warning.
    """
    places = stage(weighted_locations(lines), "incident_hotspots")
    points = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(places)
    spark = lines.sparkSession
    if points.limit(1).count() == 0:
        return spark.createDataFrame([], RESULT_SCHEMA)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol_ft, weightCol="weight",
                   featuresCol="features", predictionCol="cluster").fit(points)
    if model.summary.numIter >= max_iter:
        warnings.warn(f"the hot-spot centres were still moving after {max_iter} iterations", stacklevel=2)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre_x double, centre_y double",
    )
    assigned = model.transform(points).join(F.broadcast(centres), "cluster")
    dx, dy = F.col("x") - F.col("centre_x"), F.col("y") - F.col("centre_y")
    per_centre = assigned.groupBy("cluster", "centre_x", "centre_y").agg(
        F.sum("weight").cast("long").alias("n_incidents"),
        F.count(F.lit(1)).alias("n_locations"),
        (F.sum(F.sqrt(dx * dx + dy * dy) * F.col("weight")) / F.sum("weight")).alias("mean_distance_ft"),
    )
    order = Window.orderBy(F.col("n_incidents").desc(), "centre_x", "centre_y")
    return per_centre.select(
        F.row_number().over(order).alias("rank"), "centre_x", "centre_y", "n_incidents", "n_locations",
        "mean_distance_ft",
    )


def incident_hotspot_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspot_kmeans(read_table(spark, tables_dir, "incident_lines"))
