"""Language of text files without a catalogue language, learnt from the files
that have one.

A multinomial Naive Bayes model over character trigrams, built with Spark
aggregations and joins only:

* each file's distinct lines are lower-cased, padded with a space at both ends
  and cut into overlapping three-character grams, counted per (file, gram);
* training sums the counts per (language, gram); a gram's log-probability for a
  language is log((count + alpha) / (total + alpha * V)), V the training
  vocabulary, plus a log prior from the share of training files;
* scoring joins a file's gram counts with the model on the gram and sums per
  (file, language); grams never seen in training are ignored.

Only the files' lines are used, never titles or paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.plans.text import distinct_lines, non_null_lines
from tallyho.session import stage
from tallyho.sources.tables import read_table

GRAM = 3
ALPHA = 0.5
# Files whose doc_id is divisible by this are held out to measure accuracy.
HOLD_OUT_DIVISOR = 5


def gram_counts(lines: DataFrame, n: int = GRAM) -> DataFrame:
    """Character n-gram counts per file (doc_id, gram, n)."""
    padded = F.concat(F.lit(" "), F.lower("line"), F.lit(" "))
    grams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
    return (
        distinct_lines(lines)
        .select("doc_id", F.explode(grams).alias("gram"))
        .groupBy("doc_id", "gram")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def predict(targets: DataFrame, grams: DataFrame, model: DataFrame, consts: list,
            vocab_grams: DataFrame) -> DataFrame:
    """The most likely language of each file in ``targets`` (doc_id, lang).

    A file without any known gram (only empty lines, say) gets the language
    with the highest prior.
    """
    known = grams.join(targets, "doc_id", "left_semi").join(vocab_grams, "gram", "left_semi")
    sizes = known.groupBy("doc_id").agg(F.sum("n").alias("n_known"))
    partial = (
        known.join(model, "gram")
        .groupBy("doc_id", "lang")
        .agg(F.sum(F.col("n") * F.col("delta")).alias("s"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("lang", "s"))).alias("s"))
    )
    scored = targets.join(sizes, "doc_id", "left").join(partial, "doc_id", "left")
    n_known = F.coalesce(F.col("n_known"), F.lit(0))

    def score(c) -> Column:
        part = F.coalesce(F.col("s")[F.lit(c.lang)], F.lit(0.0))
        return F.struct((-(part + n_known * F.lit(c.floor) + F.lit(c.prior))).alias("neg"),
                        F.lit(c.lang).alias("lang"))

    options = [score(c) for c in consts]
    best = F.least(*options) if len(options) > 1 else options[0]
    return scored.select("doc_id", best["lang"].alias("lang"))


def fit(grams: DataFrame, labels: DataFrame, alpha: float = ALPHA):
    """Model rows (gram, lang, delta), per-language constants and the training vocabulary.

    ``delta`` is a gram's log-probability above the language's floor, the
    log-probability of a training gram the language never saw. The constants
    (floor and log prior, one row per language, a handful) go to the driver.
    """
    labelled = grams.join(labels.select("doc_id"), "doc_id", "left_semi")
    vocab_grams = labelled.select("gram").distinct()
    per_gram = labelled.join(labels, "doc_id").groupBy("lang", "gram").agg(F.sum("n").alias("c"))
    vocab = vocab_grams.count()
    totals = per_gram.groupBy("lang").agg(F.sum("c").alias("total"))
    docs = labels.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    n_docs = labels.count()
    consts = totals.join(docs, "lang").select(
        "lang",
        F.log(F.lit(alpha) / (F.col("total") + F.lit(alpha * vocab))).alias("floor"),
        F.log(F.col("docs") / F.lit(n_docs)).alias("prior"),
    ).collect()
    if not consts:
        raise ValueError("no labelled file with a non-empty line to learn languages from")
    model = per_gram.select("gram", "lang", F.log((F.col("c") + F.lit(alpha)) / F.lit(alpha)).alias("delta"))
    return model, consts, vocab_grams


def _labels(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("lang").isNotNull()).select("doc_id", "lang")


def classify_languages(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Predicted language of every catalogued file without one that has a line (doc_id, lang)."""
    grams = stage(gram_counts(lines), "language_grams")
    model, consts, vocab_grams = fit(grams, _labels(docs))
    unknown = docs.where(F.col("lang").isNull()).select("doc_id")
    targets = unknown.join(non_null_lines(lines).select("doc_id"), "doc_id", "left_semi")
    return predict(targets, grams, model, consts, vocab_grams)


def held_out_accuracy(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Accuracy on labelled files with doc_id divisible by five, training on the
    other labelled files (n_held_out, n_correct, accuracy)."""
    grams = stage(gram_counts(lines), "language_grams")
    labels = _labels(docs)
    held = F.col("doc_id") % HOLD_OUT_DIVISOR == 0
    model, consts, vocab_grams = fit(grams, labels.where(~held))
    truth = labels.where(held).join(non_null_lines(lines).select("doc_id"), "doc_id", "left_semi")
    predicted = predict(truth.select("doc_id"), grams, model, consts, vocab_grams)
    joined = truth.join(predicted.withColumnRenamed("lang", "predicted"), "doc_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("n_held_out"),
        F.count_if(F.col("lang") == F.col("predicted")).cast("long").alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.greatest(F.col("n_held_out"), F.lit(1)))


def doc_language_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of the uncatalogued files (doc_id, lang)."""
    return classify_languages(read_table(spark, tables_dir, "text_docs"),
                              read_table(spark, tables_dir, "text_lines"))


def doc_language_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the language model (n_held_out, n_correct, accuracy)."""
    return held_out_accuracy(read_table(spark, tables_dir, "text_docs"),
                             read_table(spark, tables_dir, "text_lines"))
