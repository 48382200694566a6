"""Predict assessed severity and approved cost from damage report features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.functions.json_members import list_size
from hangarlake.models.learning import one_hot_encode, predict_amount, predict_label
from hangarlake.operators.joins import lookup
from hangarlake.sources.scratch import materialize

# Report columns used to build the model features.
REPORT_INPUTS = ("cause", "finding_extents")
_N_FINDING_FEATURES = 7


def predict_severity(cases: DataFrame, reports: DataFrame, cutoff: date) -> DataFrame:
    """Train on cases opened before ``cutoff`` and predict the severity of those opened on or after it."""
    train_df, test_df = _build_train_test_sets(cases, reports, cutoff)
    classifier = LogisticRegression(
        family="multinomial", regParam=0.002, maxIter=20, tol=1e-4
    )
    predictions = predict_label(
        train_df.filter(F.isnotnull("severity")), test_df, "severity", classifier
    )
    return predictions.select("case_id", "report_id", "severity", "predicted_severity")


def predict_approved_cost(
    cases: DataFrame, reports: DataFrame, cutoff: date
) -> DataFrame:
    """Train on cases opened before ``cutoff`` and predict the approved cost of those opened on or after it."""
    train_df, test_df = _build_train_test_sets(cases, reports, cutoff)
    predictions = predict_amount(
        train_df.filter(F.col("approved_cents") > 0),
        test_df,
        "approved_cents",
        "predicted_cents",
    )
    return predictions.select(
        "case_id", "report_id", "approved_cents", "predicted_cents"
    )


def extract_report_features(reports: DataFrame) -> DataFrame:
    """Return each report's lowercased ``cause`` and ``measures``, the count and size features of its findings."""
    log_sizes = {
        axis: _log_sizes(F.col(f"finding_extents.{axis}_mm"))
        for axis in ("length", "depth")
    }
    sizes_df = reports.withColumns(log_sizes)
    features = [F.log1p(list_size("finding_extents"))]
    for axis in log_sizes:
        mean = F.try_divide(
            F.aggregate(axis, F.lit(0.0), lambda total, size: total + size),
            F.size(axis),
        )
        features += [
            F.zeroifnull(mean),
            F.zeroifnull(F.array_max(axis)),
            (list_size(axis) == 0).cast("double"),
        ]
    return sizes_df.select(
        "report_id",
        F.lower("cause").alias("cause"),
        F.array(*features).alias("measures"),
    )


def _log_sizes(sizes_mm: Column) -> Column:
    return F.transform(
        F.filter(sizes_mm, lambda size: (size >= 0) & (size < float("inf"))), F.log1p
    )


def _build_train_test_sets(
    cases: DataFrame, reports: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate cases, add ``features`` from their reports only, and split into train and test at ``cutoff``."""
    dated_cases = cases.select(
        "case_id", "report_id", "opened_on", "severity", "approved_cents"
    ).dropna(subset="opened_on")
    # Materialize so the JSON is parsed once rather than on every training pass.
    examples = materialize(
        lookup(
            dated_cases.distinct(),
            extract_report_features(reports),
            ["report_id"],
            "inner",
        )
    )
    is_train = F.col("opened_on") < cutoff
    examples = one_hot_encode(examples, examples.filter(is_train), "cause", "causes")
    examples = examples.withColumn("measures", array_to_vector(F.col("measures")))
    examples = VectorSizeHint(inputCol="measures", size=_N_FINDING_FEATURES).transform(
        examples
    )
    examples = VectorAssembler(
        inputCols=["measures", "causes"], outputCol="features"
    ).transform(examples)
    return examples.filter(is_train), examples.filter(~is_train)
