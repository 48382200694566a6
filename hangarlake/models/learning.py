"""Helpers for fitting MLlib estimators to arbitrary class labels and numeric targets."""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_hot_encode(
    df: DataFrame, train_df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """One-hot encode ``input_col`` as a sparse vector. Values not seen in ``train_df`` share one extra category."""
    indexer = StringIndexer(
        inputCol=input_col, outputCol="_index", handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCol="_index", outputCol=output_col, handleInvalid="keep", dropLast=False
    )
    return (
        Pipeline(stages=[indexer, encoder]).fit(train_df).transform(df).drop("_index")
    )


def predict_label(
    train_df: DataFrame, test_df: DataFrame, label_col: str, classifier: Estimator
) -> DataFrame:
    """Fit ``classifier`` on ``train_df`` and add ``predicted_<label_col>`` to ``test_df``, using their ``features``.

    Every label seen in training is a class. Predictions are null if the training set is empty.
    """
    output_col = f"predicted_{label_col}"
    label_indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train_df)
    labels = label_indexer.labels
    if len(labels) < 2:
        return test_df.withColumn(
            output_col, F.lit(labels[0] if labels else None).cast("string")
        )
    model = classifier.fit(
        label_indexer.transform(train_df.select("features", label_col))
    )
    predictions = IndexToString(
        inputCol="prediction", outputCol=output_col, labels=labels
    ).transform(model.transform(test_df))
    return predictions.select(*test_df.columns, output_col)


def predict_amount(
    train_df: DataFrame, test_df: DataFrame, target_col: str, output_col: str
) -> DataFrame:
    """Predict a positive ``target_col`` for ``test_df`` using ridge regression on the log-transformed target.

    Predictions are clamped to the range of the training targets, and are null if the training set is empty.
    """
    examples = train_df.select("features", F.ln(target_col).alias("label"))
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return test_df.withColumn(output_col, F.exp(F.lit(min_label).cast("double")))
    model = LinearRegression(regParam=0.01).fit(examples)
    prediction = F.exp(
        F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    )
    return model.transform(test_df).select(
        *test_df.columns, prediction.alias(output_col)
    )
