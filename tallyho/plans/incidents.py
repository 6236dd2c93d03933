"""Queries over tab-separated incident export lines: offense counts, radius
counts, distances, grid densities, nearest sites, KML exports, de-duplicated
loads and data-quality reports.

Input: ``incident_lines`` (file, line, received_at) and the places of interest
``sites`` (site_id, label, x, y, radius_m). Field positions are in
:mod:`tallyho.functions.incidents`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import incidents as I
from tallyho.functions.kml import location_placemark, planar_placemark
from tallyho.operators.dedup import first_arrival
from tallyho.operators.spatial import nearest_centre, proximity_clusters, radius_pairs
from tallyho.sources.tables import read_table

DEFAULT_OFFENSES = ("aggravated assault", "robbery")
DEFAULT_LABEL = "aggravated assaults within 350 m"
DEFAULT_GRID_FT = 1000.0
# Link distance of the proximity clusters, in feet.
DEFAULT_LINK_FT = 100.0

# DuckDB SQL for the statements the tests compare with: the fields of every line, and the records.
FIELDS_SQL = r"""
f AS (SELECT file, line, received_at, string_split(line, chr(9)) AS fs FROM incident_lines),
g AS (SELECT *, len(fs) AS nf,
             coalesce(lower(fs[1]) = 'x', false) OR coalesce(lower(fs[2]) = 'y', false) AS header,
             coalesce(regexp_full_match(fs[1], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'), false)
             AND coalesce(regexp_full_match(fs[2], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'), false) AS numeric_xy
      FROM f),
rec AS (SELECT file, line, received_at, CAST(trim(fs[1]) AS DOUBLE) AS x, CAST(trim(fs[2]) AS DOUBLE) AS y,
               fs[3] AS reported, fs[5] AS offense,
               regexp_replace(trim(lower(fs[5])), ' +', ' ', 'g') AS offense_key, fs[8] AS lat, fs[9] AS lon
        FROM g WHERE nf >= 9 AND NOT header AND numeric_xy)
"""


def _f(i: int) -> Column:
    return I.field(F.col("_f"), i)


def _with_fields(lines: DataFrame, *keep: str) -> DataFrame:
    return lines.select(*keep, I.fields("line").alias("_f"))


def offense_counts(lines: DataFrame, offenses: Sequence[str] = DEFAULT_OFFENSES) -> DataFrame:
    """Lines whose field 4 equals one of ``offenses`` in any case, counted by spelling."""
    wanted = [o.lower() for o in offenses]
    rows = I.offense_lines(lines)
    return (
        rows.where(F.lower("offense").isin(wanted))
        .groupBy("offense")
        .agg(F.count(F.lit(1)).alias("n"))
    )


OFFENSE_COUNTS_SQL = f"""WITH {FIELDS_SQL}
SELECT fs[5] AS offense, count(*) AS n FROM g
WHERE nf >= 5 AND lower(fs[5]) IN ('aggravated assault', 'robbery') GROUP BY fs[5]"""


def offense_counts_all(lines: DataFrame) -> DataFrame:
    """Lines per offense text exactly as written, headers and short lines skipped."""
    return I.offense_lines(lines).groupBy("offense").agg(F.count(F.lit(1)).alias("n"))


OFFENSE_COUNTS_ALL_SQL = f"""WITH {FIELDS_SQL}
SELECT fs[5] AS offense, count(*) AS n FROM g WHERE nf >= 5 AND NOT header GROUP BY fs[5]"""


def offense_counts_normalized(lines: DataFrame) -> DataFrame:
    """Lines per offense key (lower case, trimmed, single inner spaces)."""
    rows = I.offense_lines(lines)
    return rows.groupBy(I.normalized_offense(F.col("offense")).alias("offense")).agg(
        F.count(F.lit(1)).alias("n")
    )


OFFENSE_COUNTS_NORMALIZED_SQL = f"""WITH {FIELDS_SQL}
SELECT regexp_replace(trim(lower(fs[5])), ' +', ' ', 'g') AS offense, count(*) AS n
FROM g WHERE nf >= 5 AND NOT header GROUP BY 1"""


def offense_count_near(lines: DataFrame, label: str = DEFAULT_LABEL,
                       offense: str = I.DEFAULT_OFFENSE, centre=I.DEFAULT_CENTRE,
                       radius_m: float = I.DEFAULT_RADIUS_M) -> DataFrame:
    """Lines of ``offense`` at most ``radius_m`` metres from ``centre``, under one label.

    Lines need five fields and numeric x and y; headers are skipped. No row at
    all when nothing counts.
    """
    rows = _with_fields(lines).where(
        (F.size("_f") >= I.OFFENSE_FIELDS) & ~I.is_header(F.col("_f"))
        & I.is_decimal(_f(0)) & I.is_decimal(_f(1))
    )
    cx, cy = centre
    d = I.distance_m(I.to_double(_f(0)), I.to_double(_f(1)), F.lit(cx), F.lit(cy))
    near = rows.where((F.lower(_f(4)) == offense.lower()) & (d <= radius_m))
    return near.groupBy(F.lit(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))


ASSAULT_COUNT_NEAR_SQL = rf"""WITH {FIELDS_SQL}
SELECT '{DEFAULT_LABEL}' AS label, count(*) AS n FROM g
WHERE nf >= 5 AND NOT header AND numeric_xy AND lower(fs[5]) = 'aggravated assault'
  AND sqrt(power(0.3048 * (CAST(trim(fs[1]) AS DOUBLE) - 1354326.897), 2)
         + power(0.3048 * (CAST(trim(fs[2]) AS DOUBLE) - 411447.7828), 2)) <= 350
HAVING count(*) > 0"""


def float_radius_ft(radius_m: float) -> float:
    """The 32-bit product of a radius and 3.28084 feet per metre."""
    return float(np.float32(radius_m) * np.float32(3.28084))


def float_distance_ft(x: Column, y: Column, centre: tuple[float, float]) -> Column:
    """Distance in feet of printed coordinates from ``centre``, rounded to 32 bits as the coordinates are."""
    dx, dy = (F.trim(v).try_cast("float").cast("double") - F.lit(c) for v, c in zip((x, y), centre, strict=True))
    return F.sqrt(dx * dx + dy * dy).cast("float").cast("double")


def placemarks_near(lines: DataFrame, phrase: str = I.DEFAULT_OFFENSE, centre=I.DEFAULT_CENTRE,
                    radius_m: float = I.DEFAULT_RADIUS_M) -> DataFrame:
    """Distinct (lon, lat) of lines mentioning ``phrase`` anywhere, near ``centre``.

    Distances follow single-precision rules: x and y are rounded to 32-bit
    floats, the distance in feet is computed in double precision and rounded to
    a 32-bit float, and it must be strictly below the 32-bit product of the
    radius and 3.28084 feet per metre.
    """
    rows = _with_fields(lines.where(F.lower("line").contains(phrase.lower()))).where(
        (F.size("_f") >= I.RECORD_FIELDS) & I.is_decimal(_f(0)) & I.is_decimal(_f(1))
    )
    dist = float_distance_ft(_f(0), _f(1), centre)
    near = rows.where(dist < F.lit(float_radius_ft(radius_m))).select(_f(8).alias("lon"), _f(7).alias("lat")).distinct()
    return near.withColumn("placemark", location_placemark(F.col("lon"), F.col("lat")))


def placemarks_all(lines: DataFrame) -> DataFrame:
    """One planar placemark per record-like line, repeats kept (x, y, placemark).

    Trailing empty fields are dropped before counting fields; a line needs two
    fields, must not be a header and needs numeric x and y.
    """
    f = F.split(F.regexp_replace("line", r"\t+\z", ""), "\t", -1)
    rows = lines.select(f.alias("_f")).where(
        (F.size("_f") >= 2) & ~I.is_header(F.col("_f")) & I.is_decimal(_f(0)) & I.is_decimal(_f(1))
    )
    xy = rows.select(I.to_double(_f(0)).alias("x"), I.to_double(_f(1)).alias("y"))
    return xy.withColumn("placemark", planar_placemark(F.col("x"), F.col("y")))


def incident_distances(lines: DataFrame, centre=I.DEFAULT_CENTRE) -> DataFrame:
    """Every record with its distance in metres from ``centre`` (line, x, y, distance_m)."""
    cx, cy = centre
    recs = I.records(lines, "line")
    return recs.select("line", "x", "y", I.distance_m(F.col("x"), F.col("y"), F.lit(cx), F.lit(cy)).alias("distance_m"))


INCIDENT_DISTANCES_SQL = f"""WITH {FIELDS_SQL}
SELECT line, x, y, sqrt(power(0.3048 * (x - 1354326.897), 2) + power(0.3048 * (y - 411447.7828), 2)) AS distance_m
FROM rec"""


def incident_grid_counts(lines: DataFrame, cell_ft: float = DEFAULT_GRID_FT) -> DataFrame:
    """Records per square grid cell of side ``cell_ft`` feet (cell_x, cell_y, n)."""
    recs = I.records(lines)
    return recs.groupBy(
        F.floor(F.col("x") / cell_ft).cast("long").alias("cell_x"),
        F.floor(F.col("y") / cell_ft).cast("long").alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("n"))


INCIDENT_GRID_COUNTS_SQL = f"""WITH {FIELDS_SQL}
SELECT CAST(floor(x / 1000.0) AS BIGINT) AS cell_x, CAST(floor(y / 1000.0) AS BIGINT) AS cell_y, count(*) AS n
FROM rec GROUP BY 1, 2"""


def site_offense_counts(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Records by offense key within each site's radius (site_id, offense, n).

    Records are first counted per (location, offense key), so the spatial join
    handles one row per distinct location instead of one per record.
    """
    recs = I.records(lines)
    per_location = recs.groupBy(
        "x", "y", I.normalized_offense(F.col("offense")).alias("offense")
    ).agg(F.count(F.lit(1)).alias("k"))
    centres = sites.select(
        F.col("site_id").alias("centre_id"), F.col("x").alias("cx"), F.col("y").alias("cy"), "radius_m"
    )
    pairs = radius_pairs(per_location, centres)
    return pairs.groupBy(F.col("centre_id").alias("site_id"), "offense").agg(F.sum("k").alias("n"))


SITE_OFFENSE_COUNTS_SQL = f"""WITH {FIELDS_SQL}
SELECT s.site_id, offense_key AS offense, count(*) AS n
FROM rec JOIN sites s
  ON sqrt(power(0.3048 * (rec.x - s.x), 2) + power(0.3048 * (rec.y - s.y), 2)) <= s.radius_m
GROUP BY 1, 2"""


def nearest_site(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Every record with its nearest site, radius ignored (line, site_id, distance_m)."""
    recs = I.records(lines, "line").select("line", "x", "y")
    centres = sites.select(F.col("site_id").alias("centre_id"), F.col("x").alias("cx"), F.col("y").alias("cy"))
    return nearest_centre(recs, centres).select("line", F.col("centre_id").alias("site_id"), "distance_m")


NEAREST_SITE_SQL = f"""WITH {FIELDS_SQL},
r AS (SELECT row_number() OVER () AS rid, line, x, y FROM rec),
d AS (SELECT rid, line, s.site_id,
             sqrt(power(0.3048 * (r.x - s.x), 2) + power(0.3048 * (r.y - s.y), 2)) AS distance_m
      FROM r, sites s)
SELECT line, site_id, distance_m
FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_m, site_id) AS rn FROM d)
WHERE rn = 1"""


def placemarks_by_offense(lines: DataFrame) -> DataFrame:
    """Distinct (offense key, lon, lat) of records with real coordinates, as placemarks."""
    recs = I.records(lines)
    ok = (
        I.is_decimal(F.col("lat")) & I.is_decimal(F.col("lon"))
        & (I.to_double(F.col("lat")) != 0) & (I.to_double(F.col("lon")) != 0)
    )
    triples = recs.where(ok).select(
        I.normalized_offense(F.col("offense")).alias("offense"), "lon", "lat"
    ).distinct()
    return triples.withColumn("placemark", location_placemark(F.col("lon"), F.col("lat")))


def offense_monthly_counts(lines: DataFrame) -> DataFrame:
    """Records per offense key and report month ``yyyy-MM``; unreadable times form a null month."""
    recs = I.records(lines)
    return recs.groupBy(
        I.normalized_offense(F.col("offense")).alias("offense"),
        I.utc_month(F.col("reported_at")).alias("month"),
    ).agg(F.count(F.lit(1)).alias("n"))


def incident_quality_report(lines: DataFrame) -> DataFrame:
    """Per export file: lines by class and how many record lines repeat within the file."""
    cls = lines.select("file", "line", I.line_class("line").alias("cls"))

    def n(name: str) -> Column:
        return F.count_if(F.col("cls") == name).cast("long")

    per_line = cls.groupBy("file", "line", "cls").agg(F.count(F.lit(1)).alias("k"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("cls") == name, F.col("k"))), F.lit(0)).cast("long")

    return per_line.groupBy("file").agg(
        F.sum("k").cast("long").alias("n_lines"),
        total("blank").alias("n_blank"),
        total("header").alias("n_header"),
        total("short").alias("n_short"),
        total("bad_xy").alias("n_bad_xy"),
        total("record").alias("n_records"),
        (total("record") - F.count_if(F.col("cls") == "record")).cast("long").alias("n_repeated"),
    )


INCIDENT_QUALITY_REPORT_SQL = f"""WITH {FIELDS_SQL},
c AS (SELECT file, line, CASE WHEN line = '' THEN 'blank' WHEN header THEN 'header'
                              WHEN nf < 9 THEN 'short' WHEN NOT numeric_xy THEN 'bad_xy'
                              ELSE 'record' END AS cls FROM g)
SELECT file, count(*) AS n_lines,
       count(*) FILTER (WHERE cls = 'blank') AS n_blank,
       count(*) FILTER (WHERE cls = 'header') AS n_header,
       count(*) FILTER (WHERE cls = 'short') AS n_short,
       count(*) FILTER (WHERE cls = 'bad_xy') AS n_bad_xy,
       count(*) FILTER (WHERE cls = 'record') AS n_records,
       count(*) FILTER (WHERE cls = 'record') - count(DISTINCT line) FILTER (WHERE cls = 'record') AS n_repeated
FROM c GROUP BY file"""


def parse_incidents(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records and the quarantined non-header lines that are not records
    (file, line, reason), reason being blank, short or bad_xy."""
    recs = I.records(lines, "file", "received_at").select(
        "file", "x", "y", "reported_at", "address", "offense", "zone", "case_no", "lat", "lon", "received_at"
    )
    cls = I.line_class("line")
    quarantine = lines.select("file", "line", cls.alias("reason")).where(
        ~F.col("reason").isin("record", "header")
    )
    return recs, quarantine


PARSE_INCIDENTS_SQL = f"""WITH {FIELDS_SQL}
SELECT file, CAST(trim(fs[1]) AS DOUBLE) AS x, CAST(trim(fs[2]) AS DOUBLE) AS y,
       coalesce(try_strptime(fs[3], '%Y-%m-%dT%H:%M:%S'), try_strptime(fs[3], '%m/%d/%Y %H:%M')) AS reported_at,
       fs[4] AS address, fs[5] AS offense, fs[6] AS zone, fs[7] AS case_no, fs[8] AS lat, fs[9] AS lon,
       received_at
FROM g WHERE nf >= 9 AND NOT header AND numeric_xy"""


def dedup_incident_load(lines: DataFrame) -> DataFrame:
    """Each distinct record line once, with its first arrival and copy count."""
    recs = _with_fields(lines, "file", "line", "received_at").where(I.is_record(F.col("_f")))
    return first_arrival(recs, "line", "received_at", "file")


DEDUP_INCIDENT_LOAD_SQL = f"""WITH {FIELDS_SQL}
SELECT line, min(file) FILTER (WHERE rk = 1) AS file, min(received_at) AS received_at, count(*) AS n_copies
FROM (SELECT line, file, received_at, rank() OVER (PARTITION BY line ORDER BY received_at) AS rk FROM rec)
GROUP BY line"""


def approx_distinct_locations(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (x, y) per offense key, by HyperLogLog++ with relative
    standard deviation ``rsd``."""
    recs = I.records(lines)
    return recs.groupBy(I.normalized_offense(F.col("offense")).alias("offense")).agg(
        F.approx_count_distinct(F.struct("x", "y"), rsd).cast("double").alias("n_locations_est")
    )


def incident_proximity_clusters(lines: DataFrame, link_ft: float = DEFAULT_LINK_FT) -> DataFrame:
    """Distinct record locations grouped into single-linkage clusters: points at
    most ``link_ft`` feet apart belong together, transitively.

    Columns: x, y, cluster_x, cluster_y (the cluster's smallest point by x, then
    y) and n_points.
    """
    return proximity_clusters(I.records(lines), link_ft)


# --- queries over a folder of tables ---------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_lines")


def _sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sites")


def offense_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offense_counts(_lines(spark, tables_dir))


def assault_count_near_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offense_count_near(_lines(spark, tables_dir))


def nearby_assault_kml_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placemarks_near(_lines(spark, tables_dir))


def incident_placemarks_kml_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placemarks_all(_lines(spark, tables_dir))


def parse_incidents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_incidents(_lines(spark, tables_dir))[0]


def incident_distances_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_distances(_lines(spark, tables_dir))


def offense_counts_all_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offense_counts_all(_lines(spark, tables_dir))


def offense_counts_normalized_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offense_counts_normalized(_lines(spark, tables_dir))


def site_offense_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_offense_counts(_lines(spark, tables_dir), _sites(spark, tables_dir))


def incident_grid_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_grid_counts(_lines(spark, tables_dir))


def nearest_site_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_site(_lines(spark, tables_dir), _sites(spark, tables_dir))


def placemarks_by_offense_kml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placemarks_by_offense(_lines(spark, tables_dir))


def offense_monthly_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offense_monthly_counts(_lines(spark, tables_dir))


def dedup_incident_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_incident_load(_lines(spark, tables_dir))


def approx_distinct_locations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_locations(_lines(spark, tables_dir))


def incident_quality_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_quality_report(_lines(spark, tables_dir))


NEARBY_ASSAULT_ALERTS_SQL = f"""WITH {FIELDS_SQL}
SELECT line, min(received_at) AS received_at FROM rec
WHERE offense_key = 'aggravated assault'
  AND sqrt(power(0.3048 * (x - 1354326.897), 2) + power(0.3048 * (y - 411447.7828), 2)) <= 350
GROUP BY line"""


def incident_proximity_clusters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_proximity_clusters(_lines(spark, tables_dir))
