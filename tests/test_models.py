import math
from collections import Counter
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from hangarlake.models.assessments import (
    REPORT_INPUTS,
    predict_approved_cost,
    predict_severity,
)
from hangarlake.models.causes import predict_cause
from hangarlake.plans import predictions
from hangarlake.plans import sql_terms as sql
from hangarlake.plans.feeds import read_reports
from hangarlake.sources.tables import read_table
from tests.comparison import assert_matches_sql, run_sql
from tests.lakes import at, create_df, rows_of

CASES_CTE = f"with {sql.REPORTS}, cases as (select distinct * from damage_cases semi join reports using (report_id))"
BODIES_CTE = f"""with {sql.REPORTS}, {sql.DOCUMENTS}, bodies as (
    select relative_path, last_modified, cause, cause is not null and last_modified < '2019-07-01' as is_known
    from documents left join reports on report_id = {sql.path_report_id("relative_path")} where line_count > 10)"""


def query_non_null_values(statement: str, data_dir: str) -> list:
    return run_sql(statement, data_dir).column(0).drop_null().to_pylist()


def accuracy_gain_over_baseline(
    labeled_predictions: list[tuple], training_labels: list[str]
) -> float:
    assert {predicted for _, predicted in labeled_predictions} <= set(training_labels)
    ((majority_class, _),) = Counter(training_labels).most_common(1)
    return fmean(
        (label == predicted) - (label == majority_class)
        for label, predicted in labeled_predictions
        if label is not None
    )


def test_severity_classifier_beats_majority_baseline_on_holdout(spark, sample_lake):
    result_df = predictions.severity_classifier(spark, sample_lake)
    holdout_sql = f"{CASES_CTE} select case_id, report_id, severity from cases where opened_on >= '2019-07-01'"
    assert_matches_sql(result_df.drop("predicted_severity"), holdout_sql, sample_lake)
    training_labels = query_non_null_values(
        f"{CASES_CTE} select severity from cases where opened_on < '2019-07-01'",
        sample_lake,
    )
    assert (
        accuracy_gain_over_baseline(
            rows_of(result_df, "severity", "predicted_severity"), training_labels
        )
        >= 0.10
    )


def test_cost_model_beats_geometric_mean_baseline_on_holdout(spark, sample_lake):
    result_df = predictions.approved_cost_model(spark, sample_lake)
    holdout_sql = f"{CASES_CTE} select case_id, report_id, approved_cents from cases where opened_on >= '2019-07-01'"
    assert_matches_sql(result_df.drop("predicted_cents"), holdout_sql, sample_lake)
    training_amounts = query_non_null_values(
        f"{CASES_CTE} select approved_cents from cases where opened_on < '2019-07-01'",
        sample_lake,
    )
    geometric_mean = math.exp(
        fmean(math.log(amount) for amount in training_amounts if amount > 0)
    )
    labeled_predictions = rows_of(
        result_df.filter("approved_cents > 0"), "approved_cents", "predicted_cents"
    )
    log_rmse = math.sqrt(
        fmean(
            math.log(predicted / amount) ** 2
            for amount, predicted in labeled_predictions
        )
    )
    assert log_rmse <= 0.8 * math.sqrt(
        fmean(
            math.log(geometric_mean / amount) ** 2 for amount, _ in labeled_predictions
        )
    )


def test_cause_classifier_beats_majority_baseline_on_holdout(spark, sample_lake):
    result_df = predictions.pdf_cause_classifier(spark, sample_lake)
    holdout_sql = (
        f"{BODIES_CTE} select * exclude (is_known) from bodies where not is_known"
    )
    assert_matches_sql(result_df.drop("predicted_cause"), holdout_sql, sample_lake)
    training_labels = query_non_null_values(
        f"{BODIES_CTE} select cause from bodies where is_known", sample_lake
    )
    assert (
        accuracy_gain_over_baseline(
            rows_of(result_df, "cause", "predicted_cause"), training_labels
        )
        >= 0.25
    )


@pytest.mark.parametrize("predict", [predict_severity, predict_approved_cost])
def test_holdout_labels_do_not_leak_into_predictions(spark, sample_lake, predict):
    cutoff = date(2019, 7, 1)
    cases_df = read_table(spark, sample_lake, "damage_cases")
    reports_df = read_reports(spark, sample_lake, *REPORT_INPUTS)
    masked_labels = {
        name: F.when(F.col("opened_on") < cutoff, F.col(name))
        for name in ("severity", "approved_cents")
    }
    unmasked, masked = (
        rows_of(predict(df, reports_df, cutoff))
        for df in (cases_df, cases_df.withColumns(masked_labels))
    )
    assert [row[-1] for row in masked] == pytest.approx([row[-1] for row in unmasked])


@pytest.mark.parametrize(
    "query, learnt",
    [
        (predictions.severity_classifier, ["minor"]),
        (predictions.approved_cost_model, [pytest.approx(100)]),
        (predictions.pdf_cause_classifier, ["hail", "grêle"]),
    ],
)
def test_models_handle_tiny_and_empty_training_sets(
    spark, odd_lake, empty_lake, query, learnt
):
    (row,) = rows_of(query(spark, odd_lake))
    assert row[-1] in learnt
    assert {
        row[-1] for row in rows_of(query(spark, odd_lake, cutoff=date(2000, 1, 1)))
    } == {None}
    assert query(spark, empty_lake).isEmpty()


def digits_to_letters(number: int) -> str:
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def predict_causes(spark, training: list[tuple], holdout: list[tuple]) -> list[tuple]:
    """Fit on ``training`` and return the actual and predicted cause for each (cause, body) pair in ``holdout``."""
    timestamped = [(*pair, at("2018-01-01")) for pair in training] + [
        (*pair, at("2020-01-01")) for pair in holdout
    ]
    rows = [(f"R{n}", f"R{n}_a.pdf", *row) for n, row in enumerate(timestamped)]
    schema = "report_id string, relative_path string, cause string, pdf_body string, last_modified timestamp"
    df = create_df(spark, rows, schema)
    return rows_of(predict_cause(df, df, at("2019-01-01")), "cause", "predicted_cause")


def test_cause_classifier_distinguishes_100_classes(spark):
    examples = [
        (f"c{n:03d}", f"damage seen {digits_to_letters(n)}") for n in range(100)
    ]
    assert predict_causes(spark, examples, examples) == [
        (cause, cause) for cause, _ in examples
    ]


def test_cause_classifier_uses_every_predictive_word_in_large_vocabulary(spark):
    labeled_words = [
        ("even" if n % 2 == 0 else "odd", digits_to_letters(n)) for n in range(6000)
    ]
    training = [
        (cause, " ".join(word for label, word in labeled_words if label == cause))
        for cause in ("even", "odd")
    ] * 5
    assert predict_causes(spark, training, labeled_words) == sorted(
        (cause, cause) for cause, _ in labeled_words
    )


def test_severity_and_cost_models_learn_from_high_cardinality_cause(spark):
    df = spark.range(600).selectExpr(
        "id as case_id",
        "'R' || id as report_id",
        "if(id < 500, date '2018-01-01', date '2020-01-01') as opened_on",
        "'verdict ' || id % 100 as severity",
        "1000 + 100 * (id % 100) as approved_cents",
        "'cause ' || id % 100 as cause",
        "array(named_struct('length_mm', 1d, 'depth_mm', 1d)) as finding_extents",
    )
    cutoff = date(2019, 1, 1)
    severity_rows, cost_rows = (
        rows_of(predict(df, df, cutoff))
        for predict in (predict_severity, predict_approved_cost)
    )
    assert [row[-1] for row in severity_rows] == [f"verdict {n}" for n in range(100)]
    assert [row[-1] for row in cost_rows] == pytest.approx(
        [1000 + 100 * n for n in range(100)], rel=0.05
    )
