"""Per-carrier linear regression of arrival delay on departure delay and distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FEATURE_COLUMNS = ("dep_delay", "distance")
_VARIABLES = (*_FEATURE_COLUMNS, "arr_delay")

# Features are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_arrival_delay(
    flights: DataFrame, train_year: int, test_year: int, min_train_rows: int
) -> DataFrame:
    """Fit a least-squares model per carrier on ``train_year`` and compute its RMSE on ``test_year``.

    Years are selected by ``fl_year``. Coefficients and RMSE are derived from means and covariances, which are
    partially aggregated in each task. The flights are scanned once, and large carriers cause no skew.
    """
    valid_df = flights.filter(F.col("fl_year").isin(train_year, test_year)).dropna(
        subset=["carrier", *_VARIABLES]
    )
    moments = F.struct(
        F.count("*").alias("rows"),
        *[F.avg(name).alias(name) for name in _VARIABLES],
        *[
            F.covar_pop(a, b).alias(f"{a}_{b}")
            for index, a in enumerate(_VARIABLES)
            for b in _VARIABLES[index:]
        ],
    )
    yearly_stats = valid_df.groupBy("carrier", "fl_year").agg(moments.alias("moments"))
    train, test = (
        F.max(F.when(F.col("fl_year") == year, F.col("moments")))
        for year in (train_year, test_year)
    )
    carrier_stats = yearly_stats.groupBy("carrier").agg(
        train.alias("train"), test.alias("test")
    )
    return _with_test_error(
        _with_coefficients(carrier_stats.filter(F.col("train.rows") >= min_train_rows))
    ).select(
        "carrier",
        F.col("train.rows").alias("train_rows"),
        F.zeroifnull("test.rows").alias("test_rows"),
        "intercept",
        "dep_delay_coef",
        "distance_coef",
        "test_rmse",
    )


def _with_coefficients(carrier_stats: DataFrame) -> DataFrame:
    """Solve the two centred normal equations by Cramer's rule. Coefficients are null if the system is singular."""
    m = F.col("train")
    variance_product = m.dep_delay_dep_delay * m.distance_distance
    determinant = variance_product - m.dep_delay_distance * m.dep_delay_distance
    divisor = F.when(
        determinant > _COLLINEARITY_TOLERANCE * variance_product, determinant
    )
    numerators = {
        "dep_delay_coef": m.distance_distance * m.dep_delay_arr_delay
        - m.dep_delay_distance * m.distance_arr_delay,
        "distance_coef": m.dep_delay_dep_delay * m.distance_arr_delay
        - m.dep_delay_distance * m.dep_delay_arr_delay,
    }
    intercept = (
        m.arr_delay
        - F.col("dep_delay_coef") * m.dep_delay
        - F.col("distance_coef") * m.distance
    )
    fitted_df = carrier_stats.withColumns(
        {name: numerator / divisor for name, numerator in numerators.items()}
    )
    return fitted_df.withColumn("intercept", intercept)


def _with_test_error(carrier_stats: DataFrame) -> DataFrame:
    """Add ``test_rmse``, computing the mean squared error as residual variance plus squared bias."""
    m = F.col("test")
    a = F.col("dep_delay_coef")
    b = F.col("distance_coef")
    bias = m.arr_delay - F.col("intercept") - a * m.dep_delay - b * m.distance
    variance = (
        m.arr_delay_arr_delay
        + a * (a * m.dep_delay_dep_delay - 2 * m.dep_delay_arr_delay)
        + b * (b * m.distance_distance - 2 * m.distance_arr_delay)
        + 2 * a * b * m.dep_delay_distance
    )
    # For a perfect fit, floating-point error can leave the variance just below zero.
    return carrier_stats.withColumn(
        "test_rmse", F.sqrt(F.greatest(variance, F.lit(0.0)) + bias * bias)
    )
