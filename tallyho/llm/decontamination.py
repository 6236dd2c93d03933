"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item occurs in a document where one of its windows does: ``window``
consecutive words, or the whole item if it is shorter. A window is seen as the
set of its word shingles, ordered from the rarest in the corpus to the most
frequent. To hold the window a document must hold all of its shingles, so the
necessary prefix is the rarest one alone: documents meet windows on that
shingle only, common phrases are never joined on, and windows with a shingle
that no document has are dropped at once.

A meeting fixes where the window would have to start. It is discarded if the
window would not fit between the first and last word of the document; the rest
is verified word by word. All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.texts import read_documents, text_key
from tallyho.session import stage
from tallyho.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words in a shingle.
SHINGLE = 3
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words with A-Z lower-cased: runs of ASCII letters, digits and all other characters. None for null."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster than translate(), and equal to it where all characters are ASCII.
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lower, WORD_BREAKS), "")


def _shingles(words: Column, sizes: list[int]) -> Column:
    """Structs (place, token) of all runs of words of the given sizes; places count from 1."""
    def of(size: int) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
        # Single words are read in place; slice() would copy the whole text for each shingle.
        return F.transform(starts, lambda i: F.struct(
            i.alias("place"), F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(size)]).alias("token")
        ))

    return reduce(F.concat, [of(size) for size in sizes])


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """words and items (sorted ids as strings) of every distinct window of the items."""
    words = items.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))))
    return (
        words.select("item_id", "all", starts.alias("start"))
        .groupBy(F.slice("all", F.col("start"), window).alias("words"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 13, shingle: int = SHINGLE) -> DataFrame:
    """All rows of ``docs`` with ``n_words`` and ``hits``: starts (from 1), length and items of each window found.

    A null text has no words and no hits. Items without words are never found;
    an item without an id is found but named nowhere. Repeated documents each
    get their hits. An empty table on either side is no special case. A very long
    text costs time and memory in proportion to its words, also where a window
    begins at every one of them. Columns of
    ``docs`` other than doc_id and text are passed on, but for ones called
    n_words or hits, which are replaced.
    """
    candidates = _candidates(docs, items, window, shingle)
    if candidates is None:
        none = F.array().cast("array<struct<starts: array<int>, length: int, items: array<string>>>")
        return docs.withColumns({"n_words": F.size(words_of(F.col("text"))), "hits": none})
    return _verified(docs, candidates)


def _candidates(docs: DataFrame, items: DataFrame, window: int, shingle: int) -> DataFrame | None:
    """The windows that documents may hold (found_id, found_key, candidates); None if no item has a word."""
    windows = stage(
        item_windows(items, window).withColumn("window", F.monotonically_increasing_id()), "benchmark-windows"
    )
    sizes = [r.size for r in windows.select(F.least(F.size("words"), F.lit(shingle)).alias("size")).distinct().collect()]
    if not sizes:
        return None
    own_size = [F.when(F.least(F.size("words"), F.lit(shingle)) == s, _shingles(F.col("words"), [s])) for s in sizes]
    tokens = windows.select("window", F.size("words").alias("length"), F.inline(F.coalesce(*own_size)))
    known = stage(tokens.select("token").distinct(), "benchmark-tokens")
    keyed = docs.select("doc_id", text_key().alias("text_key"), words_of(F.col("text")).alias("words"))
    # The size is taken first: taken beside the shingles, it would make each of them carry all words of its document.
    found = keyed.withColumn("n", F.size("words")).select("doc_id", "text_key", "n", F.inline(_shingles(F.col("words"), sorted(sizes))))

    frequency = stage(
        found.select("token").join(known, "token", "left_semi").groupBy("token").agg(F.count("*").alias("n")),
        "benchmark-frequency",
    )
    rarest = (
        tokens.join(frequency, "token", "left").groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "place")).alias("rarest"))
        .where("rarest.n > 0").select("window", "length", "rarest.token", F.col("rarest.place").alias("at"))
    )
    start = F.col("place") - F.col("at") + 1
    candidates = (
        found.join(stage(rarest, "benchmark-prefixes"), "token")
        .where((start >= 1) & (start + F.col("length") - 1 <= F.col("n")))
        .groupBy("doc_id", "text_key", "window").agg(F.collect_set(start).alias("starts"))
        .join(windows, "window")
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("starts", "words", "items")).alias("candidates"))
        .select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "candidates")
    )
    return stage(candidates, "benchmark-candidates")


def _verified(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """All rows of ``docs`` with the candidates that they hold word by word."""
    joined = docs.join(
        candidates,
        F.col("doc_id").eqNullSafe(F.col("found_id")) & (text_key() == F.col("found_key")), "left",
    ).withColumn("found_words", words_of(F.col("text")))

    def holds(words: Column, start: Column) -> Column:
        return F.forall(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get("found_words", start - 1 + i) == F.get(words, i))

    held = F.transform(F.coalesce("candidates", F.array()), lambda c: F.struct(
        F.filter(c["starts"], lambda start: holds(c["words"], start)).alias("starts"),
        F.size(c["words"]).alias("length"), c["items"].alias("items"),
    ))
    hits = F.filter(held, lambda h: F.size(h["starts"]) > 0)
    return joined.withColumns({"n_words": F.size("found_words"), "hits": hits}).drop("found_id", "found_key", "candidates", "found_words")


def n_hit_words() -> Column:
    """Number of distinct words that the hits cover, counted from the first to the last."""
    places = F.array_sort(F.flatten(F.transform("hits", lambda h: F.transform(
        h["starts"], lambda start: F.struct(start.alias("start"), (start + h["length"]).alias("end"))
    ))))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(places, none, lambda so_far, place: F.struct(
        F.greatest(so_far["end"], place["end"]).alias("end"),
        (so_far["n"] + F.greatest(place["end"] - F.greatest(so_far["end"], place["start"]), F.lit(0))).alias("n"),
    ), lambda total: total["n"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up a twentieth of the words or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """The documents of which less than a twentieth is benchmark text, with all their columns.

    Only the few documents with a candidate are verified, and only the names of
    contaminated ones are joined with the rest, so that texts stay where they are.
    """
    candidates = _candidates(docs.select("doc_id", "text"), items, window, SHINGLE)
    if candidates is None:
        return docs
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (text_key() == F.col("found_key"))
    suspects = docs.select("doc_id", "text").join(candidates.select("found_id", "found_key"), same, "left_semi")
    contaminated = _verified(suspects, candidates).where(is_contaminated(n_hit_words(), F.col("n_words")))
    names = stage(contaminated.select(F.col("doc_id").alias("found_id"), text_key().alias("found_key")).distinct(), "contaminated")
    row = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return row.join(names, same, "left_anti").select("row.*")


def decontamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = benchmark_hits(read_documents(spark, tables_dir).select("doc_id", "text"), items)
    names = F.array_sort(F.array_distinct(F.flatten("hits.items")))
    counted = found.select(
        "doc_id", F.col("n_words").cast("long"), n_hit_words().cast("long").alias("n_hit"), names.alias("names")
    )
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("names").cast("long").alias("n_items"),
        F.sha2(F.array_join("names", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
