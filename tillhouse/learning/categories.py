"""Category prediction for unlabelled products."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tillhouse.models.gold import UNKNOWN
from tillhouse.operators.stages import materialize_and_measure

_WORD = r"[\p{L}\p{M}\p{N}]+"


def suggest_categories(
    products: DataFrame, holdout_modulus: int = 5, num_features: int = 1 << 16
) -> DataFrame:
    """Return a ``predicted_category`` for unlabelled (split ``fill``) and held-out (split ``test``) products.

    Labelled products whose ID is divisible by ``holdout_modulus`` are held out to evaluate accuracy. The rest
    train a naive Bayes model on binary bag-of-words features from the full title and description. Feature
    hashing keeps the model size independent of the vocabulary.
    """
    label = when(~col("category").isin("", UNKNOWN), col("category"))
    split = (
        when(label.isNull(), "fill")
        .when(col("product_id") % holdout_modulus == 0, "test")
        .otherwise("train")
    )
    words = regexp_extract_all(
        lower(concat_ws(" ", "title", "description")), lit(_WORD), 0
    )
    examples, metrics = materialize_and_measure(
        products.select(
            "product_id",
            split.alias("split"),
            label.alias("known_category"),
            array_distinct(words).alias("words"),
        ),
        training_rows=count_if(col("split") == "train"),
    )
    inference_df = examples.filter("split <> 'train'")
    pred = lit(None).cast("string")
    if metrics["training_rows"]:
        stages = [
            StringIndexer(
                inputCol="known_category", outputCol="label", handleInvalid="keep"
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            NaiveBayes(modelType="complement", smoothing=0.3),
        ]
        model = Pipeline(stages=stages).fit(examples.filter("split = 'train'"))
        inference_df = model.transform(inference_df)
        pred = lit(model.stages[0].labels)[col("prediction").cast("int")]
    return inference_df.select(
        "product_id", "split", "known_category", pred.alias("predicted_category")
    )
