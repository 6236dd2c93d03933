"""Search for lines that match a pattern, reading only files that can hold a match.

Input: ``text_lines`` (doc_id, line_no, line). The corpus is stored once, with
its lines in one folder for each file and an index from every three characters
in a row to the files that hold them. A search first finds the files that hold
what its patterns need. The folders of all others are never opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.patterns import GRAM, read_pattern
from tallyho.session import new_state_dir, stage
from tallyho.sources.tables import read_table

DEFAULT_PATTERNS = ["[Ff]un(nel|ny)?[,.!?]", "^(And|To) .*ing$", "th(ou|ee) [a-z]+ th(ou|ee)"]


def write_pattern_index(lines: DataFrame, path: str, files_per_folder: int = 1) -> None:
    """Store the lines and their index in the new folder ``path``.

    Null lines are left out. Raise ``files_per_folder`` for a corpus of very many
    small files: fewer folders are written, and a search opens those where one of
    the files can match. Files of any size are written by several tasks.
    """
    known = lines.where("line is not null").select(F.floor(F.col("doc_id") / files_per_folder).alias("folder"), "doc_id", "line_no", "line")
    known.repartitionByRange("doc_id", "line_no").write.partitionBy("folder").parquet(f"{path}/lines")
    grams = F.regexp_extract_all("line", F.lit(f"(?s)(?=(.{{{GRAM}}}))."), 1)
    held = known.select("folder", "doc_id", F.explode(F.array_distinct(grams)).alias("gram")).distinct()
    held.repartitionByRange("gram", "doc_id").sortWithinPartitions("gram", "doc_id").write.parquet(f"{path}/grams")


def _files_to_read(spark: SparkSession, path: str, clauses: dict[str, tuple[frozenset[str], ...]]) -> DataFrame:
    """The files that hold one string of every clause of a pattern, as far as the index can tell (folder, doc_id, pattern)."""
    needed = [
        (pattern, i, option, text[j : j + GRAM])
        for pattern, found in clauses.items() for i, options in enumerate(found) for option, text in enumerate(sorted(options))
        for j in range(len(text) - GRAM + 1)
    ]
    wanted = spark.createDataFrame(needed, "pattern string, clause int, option int, gram string").distinct()
    size = wanted.groupBy("pattern", "clause", "option").agg(F.count("*").alias("size"))
    grams = spark.read.parquet(f"{path}/grams").where(F.col("gram").isin(sorted({n[3] for n in needed})))
    options = (
        grams.join(F.broadcast(wanted), "gram").groupBy("pattern", "clause", "option", "folder", "doc_id").agg(F.count("*").alias("held"))
        .join(F.broadcast(size), ["pattern", "clause", "option"]).where("held = size")
    )
    n_clauses = F.create_map(*(F.lit(x) for pattern, found in clauses.items() for x in (pattern, len(found))))
    return (
        options.groupBy("pattern", "folder", "doc_id").agg(F.countDistinct("clause").alias("met"))
        .where(F.col("met") == n_clauses[F.col("pattern")]).select("folder", "doc_id", "pattern")
    )


def search_patterns(spark: SparkSession, path: str, patterns: list[str]) -> DataFrame:
    """The stored lines that match each pattern (pattern, doc_id, line_no); repeated rows are kept.

    A pattern of which no part is three characters long and certain, such as
    ``[a-z]+``, has nothing to look up and reads every file.
    """
    read = {p: read_pattern(p) for p in patterns}
    lines = spark.read.parquet(f"{path}/lines")

    def matching(found: DataFrame, tried: list[str], may_match) -> DataFrame:
        matches = [F.when(may_match(p) & F.col("line").rlike(read[p].regex), F.lit(p)) for p in tried]
        return found.select(F.explode(F.array_compact(F.array(*matches))).alias("pattern"), "doc_id", "line_no")

    indexed = {p: part.needs() for p, part in read.items() if part.needs()}
    everywhere = [p for p in read if p not in indexed]
    found = []
    if indexed:
        files = stage(_files_to_read(spark, path, indexed), "files-to-read").groupBy("folder", "doc_id").agg(F.collect_set("pattern").alias("patterns"))
        # The comparison marks the files as a selection, so that Spark prunes the folders by it.
        selected = lines.join(files.where(F.size("patterns") > 0), ["folder", "doc_id"])
        found.append(matching(selected, list(indexed), lambda p: F.array_contains("patterns", p)))
    if everywhere:
        found.append(matching(lines, everywhere, lambda p: F.lit(True)))
    return found[0].union(found[-1]) if len(found) == 2 else found[0]


PATTERN_SEARCH_SQL = r"""
SELECT p.pattern, doc_id, line_no
FROM text_lines, (VALUES ('[Ff]un(nel|ny)?[,.!?]'), ('^(And|To) .*ing$'), ('th(ou|ee) [a-z]+ th(ou|ee)')) p(pattern)
WHERE regexp_matches(line, p.pattern, 's')
"""


def pattern_search_job(spark: SparkSession, tables_dir: str, patterns: list[str] = DEFAULT_PATTERNS) -> DataFrame:
    """Stores and indexes the corpus in a new folder under the checkpoint root, then searches it."""
    path = new_state_dir(spark, "pattern_search")
    write_pattern_index(read_table(spark, tables_dir, "text_lines"), path)
    return search_patterns(spark, path, patterns)
