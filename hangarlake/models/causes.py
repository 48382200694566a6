"""Predict the cause of damage from PDF body text."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarlake.functions.paths import extract_report_id
from hangarlake.operators.documents import VERSION_KEY
from hangarlake.operators.joins import lookup
from hangarlake.sources.scratch import materialize

# A word is discriminative if its chi-square statistic is this many standard deviations above its expected value.
_MIN_Z_SCORE = 3


def predict_cause(
    documents: DataFrame, reports: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on PDF bodies modified before ``cutoff`` whose report has a cause, and predict the cause for the rest.

    The model is naive Bayes over the discriminative words of the full body, limited to causes seen with one
    of those words. It is a count table applied by a join, so it scales to any number of words and causes.
    Documents with no discriminative word fall back to the most frequent cause.
    """
    tokenized_docs = documents.filter(F.col("pdf_body") != "").select(
        *VERSION_KEY,
        extract_report_id("relative_path").alias("report_id"),
        F.array_remove(F.split(F.lower("pdf_body"), r"\P{L}+"), "").alias("words"),
    )
    examples = materialize(
        lookup(tokenized_docs, reports.select("report_id", "cause"), ["report_id"])
    )
    is_train = F.isnotnull("cause") & (F.col("last_modified") < cutoff)
    term_freqs = (
        examples.withColumn("word", F.explode("words"))
        .groupBy(*VERSION_KEY, "cause", "word")
        .count()
    )

    cause_counts = (
        examples.filter(is_train)
        .groupBy("cause")
        .agg(F.count("*").alias("cause_bodies"))
    )
    agg_exprs = F.count("*").alias("bodies"), F.sum("count").alias("uses")
    word_counts = term_freqs.filter(is_train).groupBy("cause", "word").agg(*agg_exprs)
    word_counts = materialize(lookup(word_counts, cause_counts, ["cause"], "inner"))
    model = materialize(
        lookup(
            word_counts,
            _select_discriminative_words(word_counts, cause_counts),
            ["word"],
            "left_semi",
        )
    )

    top_causes = _predict_most_likely_causes(
        term_freqs.filter(~is_train).drop("cause"), model
    )
    fallback_cause = cause_counts.agg(
        F.max_by("cause", F.struct("cause_bodies", "cause"))
    ).scalar()
    predictions = examples.filter(~is_train).join(top_causes, list(VERSION_KEY), "left")
    return predictions.select(
        *VERSION_KEY,
        "cause",
        F.coalesce("likeliest", fallback_cause).alias("predicted_cause"),
    )


def _select_discriminative_words(
    word_counts: DataFrame, cause_counts: DataFrame
) -> DataFrame:
    """Select the words whose presence depends on the cause, using Pearson's chi-square test.

    Most body text is boilerplate shared by all causes, and its noise dominates on small training sets.
    A word that perfectly predicts the cause is always selected, regardless of sample size.
    """
    n_causes, n_docs = cause_counts.agg(
        F.count("*"), F.coalesce(F.sum("cause_bodies"), F.lit(1))
    ).first()
    doc_fraction = F.sum("bodies") / n_docs
    dispersion = (
        F.sum(F.pow("bodies", 2) / F.col("cause_bodies"))
        - n_docs * doc_fraction * doc_fraction
    )
    scores = word_counts.groupBy("word").agg(
        F.try_divide(dispersion, doc_fraction * (1 - doc_fraction)).alias("chi_square")
    )
    degrees_of_freedom = max(n_causes - 1, 1)
    threshold = min(
        degrees_of_freedom + _MIN_Z_SCORE * (2 * degrees_of_freedom) ** 0.5,
        0.999 * n_docs,
    )
    return scores.filter(F.col("chi_square") > threshold).select("word")


def _predict_most_likely_causes(term_freqs: DataFrame, model: DataFrame) -> DataFrame:
    """Return the highest-scoring cause for each document version.

    With Laplace smoothing, the log-likelihood is a sum over the words seen with a cause, minus a
    normalization term for each occurrence of a discriminative word.
    """
    vocabulary = model.select("word").distinct()
    cause_params = model.groupBy("cause").agg(
        F.ln(F.max("cause_bodies")).alias("prior"),
        F.ln(F.sum("uses") + vocabulary.count()).alias("word_cost"),
    )
    features = materialize(lookup(term_freqs, vocabulary, ["word"], "left_semi"))
    doc_lengths = features.groupBy(*VERSION_KEY).agg(F.sum("count").alias("length"))
    # Decimal sums are order-independent, so identical documents get identical predictions.
    weight = (F.col("count") * F.log1p("uses")).cast("decimal(18, 6)")
    evidence = (
        lookup(features, model, ["word"], "inner")
        .groupBy(*VERSION_KEY, "cause")
        .agg(F.sum(weight).alias("evidence"))
    )
    candidates = lookup(evidence, cause_params, ["cause"], "inner").join(
        doc_lengths, list(VERSION_KEY)
    )
    score = F.col("prior") + F.col("evidence") - F.col("length") * F.col("word_cost")
    return candidates.groupBy(*VERSION_KEY).agg(
        F.max_by("cause", F.struct(score, "cause")).alias("likeliest")
    )
