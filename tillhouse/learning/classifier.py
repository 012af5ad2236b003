"""Logistic regression shared by the order failure and repeat purchase models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from tillhouse.operators.stages import materialize_and_measure


def fit_probability(
    train_df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    ``label_col`` must be boolean and ``features`` must be numeric and non-null. The expression can score any
    DataFrame with the feature columns. If the training data lacks either class, no model is fitted and the
    expression is the Laplace-smoothed positive rate.
    """
    values = [feature.cast("double") for feature in features]
    examples, metrics = materialize_and_measure(
        train_df.select(
            col(label_col).cast("double").alias("label"),
            array(*values).alias("features"),
        ),
        rows=count("*"),
        positives=count_if(col("label") > 0),
    )
    if metrics["positives"] in (0, metrics["rows"]):
        return lit((metrics["positives"] + 1) / (metrics["rows"] + 2))
    regression = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4)
    model = regression.fit(examples.withColumn("features", array_to_vector("features")))
    terms = (
        value * float(weight)
        for value, weight in zip(values, model.coefficients.toArray(), strict=True)
    )
    return 1 / (1 + exp(-sum(terms, start=lit(model.intercept))))
