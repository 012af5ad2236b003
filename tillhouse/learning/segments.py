"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillhouse.operators.stages import materialize_and_measure

MEASURES = ("recency_days", "frequency", "monetary")

# Number of k-means|| initialisation steps for the first attempt and each retry.
_SAMPLING_PASSES = (2, 6, 18)


def segment_buyers(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers by their RFM measures and add a zero-based ``segment`` column.

    The measures are heavily skewed, so they are log-transformed and standardised before clustering.
    """
    logs = {
        name: log1p(greatest(col(name).cast("double"), lit(0.0))) for name in MEASURES
    }
    rfm_df, stats = materialize_and_measure(
        rfm_df,
        **{f"mean_{name}": avg(log) for name, log in logs.items()},
        **{
            f"spread_{name}": when(F.min(log) < F.max(log), stddev_pop(log))
            for name, log in logs.items()
        },
    )
    scaled_features: list[Column] = [
        (log - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name, log in logs.items()
        if stats[f"spread_{name}"]
    ]
    if not scaled_features:
        return rfm_df.withColumn("segment", lit(0).cast("long"))
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    predictions = _fit(features_df, num_segments, seed).transform(features_df)
    return predictions.select(
        *rfm_df.columns, col("prediction").cast("long").alias("segment")
    )


def _fit(df: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with more initialisation steps if a cluster is empty.

    Empty clusters can occur when most buyers have similar features.
    """
    for attempt, init_steps in enumerate(_SAMPLING_PASSES):
        model = KMeans(
            k=num_segments,
            initSteps=init_steps,
            maxIter=60,
            tol=0.01,
            seed=seed + attempt,
        ).fit(df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_segments
            or num_nonempty == df.select("features").distinct().count()
        ):
            break
    return model
