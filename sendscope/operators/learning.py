"""Reproducible Spark ML models. Feature hashing lets a fixed-size model use every term."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendscope.functions.texts import category
from sendscope.sources.workspace import materialize

# Distributed floating-point sums vary slightly between runs; rounding makes results reproducible.
PREDICTION_DECIMALS = 6
NUM_HASH_FEATURES = 2**16


def is_held_out(key: str, modulus: int = 5) -> Column:
    """Return whether a row is in the holdout set, excluded from training for model evaluation."""
    return F.col(key) % modulus == 0


def categorical_terms(*columns: str) -> Column:
    """Encode categorical columns as an array of ``column=value`` terms."""
    return F.array(*(F.concat(F.lit(f"{name}="), category(name)) for name in columns))


def predict_chance(
    training: DataFrame, rows: DataFrame, numbers: Sequence[str] = ()
) -> DataFrame:
    """Add ``prediction``, the probability that ``label`` is 1, using L2 logistic regression.

    Both DataFrames need ``terms`` and the non-null numeric feature columns listed in ``numbers``.
    If either class is missing from the training data, every row gets the smoothed positive rate.
    """
    count, positive_count = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < positive_count < count:
        return rows.withColumn("prediction", F.lit((positive_count + 1) / (count + 2)))
    estimator = LogisticRegression(regParam=25 / count, standardization=False, tol=1e-3)
    return _fit_and_predict(
        estimator, training, rows, numbers, vector_to_array("probability")[1]
    )


def predict_amount(
    training: DataFrame, rows: DataFrame, numbers: Sequence[str] = ()
) -> DataFrame:
    """Add a ridge regression ``prediction`` of ``label``, clipped to the training label range.

    The prediction is null if there are no training labels.
    """
    count, min_label, max_label = training.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return rows.withColumn("prediction", F.lit(min_label).cast("double"))
    estimator = LinearRegression(
        solver="l-bfgs", regParam=0.5 / count, standardization=False, tol=1e-3
    )
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
    )
    return _fit_and_predict(estimator, training, rows, numbers, clipped_prediction)


def _fit_and_predict(
    estimator: Estimator,
    training: DataFrame,
    rows: DataFrame,
    numbers: Sequence[str],
    prediction_expr: Column,
) -> DataFrame:
    examples = _with_features(training, numbers).select("label", "features")
    if numbers:
        # Truncate lineage so VectorAssembler's per-feature metadata isn't sent with every task.
        examples = materialize(examples)
    predictions = estimator.fit(examples).transform(_with_features(rows, numbers))
    return predictions.select(
        *rows.columns, F.round(prediction_expr, PREDICTION_DECIMALS).alias("prediction")
    )


def _with_features(rows: DataFrame, numbers: Sequence[str]) -> DataFrame:
    rows = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="terms", outputCol="hashed"
    ).transform(rows)
    if not numbers:
        return rows.withColumnRenamed("hashed", "features")
    assembler = VectorAssembler(inputCols=["hashed", *numbers], outputCol="features")
    return assembler.transform(rows).withMetadata("features", {})
