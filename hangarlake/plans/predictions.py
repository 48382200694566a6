"""Model training and scoring with a time-based train/test split."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from hangarlake.models.assessments import (
    REPORT_INPUTS,
    predict_approved_cost,
    predict_severity,
)
from hangarlake.models.causes import predict_cause
from hangarlake.models.delays import fit_arrival_delay
from hangarlake.plans.documents import read_documents
from hangarlake.plans.feeds import read_reports
from hangarlake.sources.tables import read_table

# By default, models are trained on records from before this date.
DEFAULT_CUTOFF = date(2019, 7, 1)


def severity_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a classifier on report features and predict the assessed severity of newer cases."""
    reports = read_reports(spark, data_dir, *REPORT_INPUTS)
    return predict_severity(
        read_table(spark, data_dir, "damage_cases"), reports, cutoff
    )


def approved_cost_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a regression model on report features and predict the approved cost of newer cases."""
    reports = read_reports(spark, data_dir, *REPORT_INPUTS)
    return predict_approved_cost(
        read_table(spark, data_dir, "damage_cases"), reports, cutoff
    )


def pdf_cause_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a classifier on PDF body text and predict the damage cause for newer PDFs and those without a report."""
    cutoff_ts = datetime.combine(cutoff, time(), timezone.utc)
    return predict_cause(
        read_documents(spark, data_dir),
        read_reports(spark, data_dir, "cause"),
        cutoff_ts,
    )


def arrival_delay_model(
    spark: SparkSession,
    data_dir: str,
    train_year: int = 2018,
    test_year: int = 2019,
    min_train_rows: int = 30,
) -> DataFrame:
    """Regress arrival delay on departure delay and distance per carrier, and evaluate on ``test_year``."""
    return fit_arrival_delay(
        read_table(spark, data_dir, "flights"), train_year, test_year, min_train_rows
    )


ARRIVAL_DELAY_MODEL_SQL = """
with complete as (
    select carrier, fl_year, dep_delay::hugeint as x, distance::hugeint as d, arr_delay::hugeint as y from flights
    where carrier is not null and x + d + y is not null),
sums as (
    select carrier, count(*) as n, avg(x) as mean_x, avg(d) as mean_d, avg(y) as mean_y,
        n * sum(x * x) - sum(x) * sum(x) as xx, n * sum(d * d) - sum(d) * sum(d) as dd,
        n * sum(x * d) - sum(x) * sum(d) as xd, n * sum(x * y) - sum(x) * sum(y) as xy,
        n * sum(d * y) - sum(d) * sum(y) as dy
    from complete where fl_year = 2018 group by carrier having n >= 30),
fits as (
    select carrier, n as train_rows,
        (dd * xy - xd * dy) / nullif(xx * dd - xd * xd, 0) as dep_delay_coef,
        (xx * dy - xd * xy) / nullif(xx * dd - xd * xd, 0) as distance_coef,
        mean_y - dep_delay_coef * mean_x - distance_coef * mean_d as intercept
    from sums)
select carrier, train_rows, count(y) as test_rows, intercept, dep_delay_coef, distance_coef,
    sqrt(avg(pow(y - intercept - dep_delay_coef * x - distance_coef * d, 2))) as test_rmse
from fits left join (from complete where fl_year = 2019) using (carrier) group by all"""
