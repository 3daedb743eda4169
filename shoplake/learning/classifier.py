"""Logistic regression on features defined as column expressions."""

from collections.abc import Callable, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

_NUM_HASHED_FEATURES = 2**12
_L2_PENALTY = 10.0
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4


def _vectorize_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    input_columns = {f"_{name}": feature for name, feature in features.items()}
    features_df = df.withColumns(input_columns)
    numeric_columns = {
        name: col(name).cast("double")
        for name, dtype in features_df.dtypes
        if name in input_columns and dtype != "string"
    }
    imputed_columns = {
        name: when(F.abs(column) < float("inf"), column).otherwise(0)
        for name, column in numeric_columns.items()
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(input_columns),
        outputCol="features",
    )
    return hasher.transform(features_df.withColumns(imputed_columns))


def fit_classifier(
    examples: DataFrame, label: Column, features: Mapping[str, Column]
) -> Callable[[DataFrame, str], DataFrame]:
    """Fit a classifier for the boolean ``label``; return a function that adds its probability as a named column.

    String features are categorical. They are hashed, so no vocabulary is collected and unseen values
    are safe. Null and non-finite numbers are imputed with 0. The L2 penalty has a fixed total weight,
    so its effect shrinks as the training set grows. If either class is missing, the smoothed base rate is predicted.
    """
    num_examples, num_positives = examples.agg(count("*"), count_if(label)).first()
    if num_positives in (0, num_examples):
        return lambda df, output_column: df.withColumn(
            output_column, lit((num_positives + 1) / (num_examples + 2))
        )

    train_df = _vectorize_features(examples, features).select(
        "features", label.cast("double").alias("label")
    )
    model = LogisticRegression(
        regParam=_L2_PENALTY / num_examples, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(train_df)

    def predict(df: DataFrame, output_column: str) -> DataFrame:
        probability = vector_to_array("probability")[1]
        return model.transform(_vectorize_features(df, features)).select(
            *df.columns, probability.alias(output_column)
        )

    return predict
