"""Language identification by lowest cross-entropy (bits per character) across per-language character models.

A fifth of the training sample is first held out for calibration. It determines each language's baseline
cross-entropy, the rejection threshold above that baseline, and the inverse temperature for confidence scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    create_map,
    desc,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.llm.arrays import as_lists, as_structs, pack_matrix, unpack_matrix
from tillhouse.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
)
from tillhouse.llm.workers import prepare
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.stages import materialize

UNDETERMINED = "und"

# Text length at which the variance of bits per character is twice that of a very long text.
_SHORT_TEXT_LENGTH = 200

_INVERSE_TEMPERATURE_GRID = np.geomspace(0.01, 1.0, 41)


@dataclass(frozen=True)
class TrainingConfig:
    """Training and calibration settings.

    Each language's n-gram model of the given ``order`` is trained on at most ``sample_texts`` distinct, full texts.
    ``max_grams`` caps the total n-grams across all models, which bounds the data collected and broadcast.
    ``false_rejections`` is the target false rejection rate for known languages. Estimating the rejection threshold
    requires at least ``1 / false_rejections`` calibration texts. With fewer, the threshold falls back to the largest
    observed excess over the baseline, with a minimum of ``tolerated_bits`` per character.
    """

    order: int = 4
    sample_texts: int = 3000
    max_grams: int = 2_000_000
    max_languages: int = 500
    calibration_texts: int = 10_000
    false_rejections: float = 0.001
    tolerated_bits: float = 2.5


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and baseline cross-entropies, with the rejection threshold and inverse temperature."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    usual_bits: np.ndarray
    max_excess: float
    sharpness: float


def train_language_models(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModels:
    """Train and calibrate models on ``text`` and ``lang``, ignoring duplicates and rows where either is null."""
    spark = prepare(documents.sparkSession)
    sample_df = _sample_training_texts(
        documents.select("lang", "text").dropna(), config
    )
    counts = _count_ngrams_by_language(sample_df, config)
    full_models, split_models = (
        _estimate_models(counts, column, config.order) for column in ("n", "n_fitted")
    )
    languages = sorted(full_models)
    models = [full_models[lang] for lang in languages]
    if not split_models:
        return LanguageModels(
            languages, models, config.order, np.full(len(models), np.inf), 0.0, 1.0
        )
    broadcast_models = spark.sparkContext.broadcast(
        [split_models.get(lang, full_models[lang]) for lang in languages]
    )

    @arrow_udf("bits array<double>, length long")
    def score_texts(texts: pa.Array) -> pa.Array:
        bits, lengths = compute_cross_entropies(
            broadcast_models.value, texts, config.order
        )
        return as_structs(bits=as_lists(bits), length=lengths)

    holdout = sample_df.filter(col("aside") & col("lang").isin(list(split_models)))
    holdout = holdout.select(
        "lang", "lot", score_texts("text").alias("measured")
    ).select("lang", "lot", "measured.*")
    holdout = (
        materialize(holdout)
        .filter("length > 0")
        .orderBy("lot")
        .limit(config.calibration_texts)
        .toArrow()
    )
    labels = pc.index_in(holdout["lang"], pa.array(languages)).to_numpy()
    bits = pc.list_flatten(holdout["bits"]).to_numpy().reshape(-1, len(languages))
    return LanguageModels(
        languages,
        models,
        config.order,
        *_calibrate(bits, holdout["length"].to_numpy(), labels, config),
    )


def identify_language(spark: SparkSession, models: LanguageModels) -> Column:
    """Classify each full ``text``, returning a struct of ``lang``, ``score``, ``bits`` per character and ``rejected``.

    ``score`` is the calibrated probability of the predicted language among the known languages. A text is
    ``rejected`` if even the best model fits it poorly. A text with no letters is ``und``, scores 0 and is rejected.
    If no models were trained, all texts are ``und`` and those with letters are not rejected. Ties are broken by
    language name in ascending order.
    """
    broadcast_models = prepare(spark).sparkContext.broadcast(models)

    @arrow_udf("lang string, score double, bits double, rejected boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        return _identify_batch(broadcast_models.value, texts)

    return predict_language("text")


def filter_known_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop rows whose text is rejected, leaving other rows unchanged. Does not shuffle."""
    return documents.filter(~identify_language(documents.sparkSession, models).rejected)


def _identify_batch(classifier: LanguageModels, texts: pa.Array) -> pa.Array:
    bits, lengths = compute_cross_entropies(classifier.models, texts, classifier.order)
    scorable = (lengths > 0) & bool(classifier.models)
    labels = np.full(len(texts), len(classifier.models))
    scores = np.zeros(len(texts))
    min_bits = np.zeros(len(texts))
    rejected = lengths == 0
    if scorable.any():
        bits, lengths = bits[scorable], lengths[scorable]
        labels[scorable], min_bits[scorable] = bits.argmin(axis=1), bits.min(axis=1)
        scores[scorable] = _compute_posteriors(bits, lengths, classifier.sharpness).max(
            axis=1
        )
        rejected[scorable] = (
            _compute_excess_bits(bits, lengths, classifier.usual_bits)
            > classifier.max_excess
        )
    languages = pa.array([*classifier.languages, UNDETERMINED]).take(labels)
    return as_structs(
        lang=languages,
        score=scores,
        bits=pa.array(min_bits, mask=~scorable),
        rejected=rejected,
    )


def _sample_training_texts(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample distinct texts per language by hash, and flag every fifth one for the holdout set.

    Duplicate texts share a hash, so each language's sampling rate is based on its distinct text count.
    """
    counts = (
        labelled_df.groupBy("lang")
        .agg(count_distinct(xxhash64("text")))
        .take(config.max_languages + 1)
    )
    if len(counts) > config.max_languages:
        raise ValueError(f"There are more than {config.max_languages} languages.")
    rates = create_map(
        *(lit(value) for lang, n in counts for value in (lang, config.sample_texts / n))
    )
    sample_df = labelled_df.withColumn(
        "lot", pmod(xxhash64("text"), lit(2**40)) / 2**40
    )
    sample_df = sample_df.filter(
        col("lot") < rates.cast("map<string, double>")[col("lang")]
    ).distinct()
    ranked_df = top_per_group(
        sample_df, ["lang"], ["lot"], config.sample_texts, "place"
    )
    return materialize(
        ranked_df.select("lang", "text", "lot", (col("place") % 5 == 0).alias("aside"))
    )


def _count_ngrams_by_language(sample_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect each language's top n-grams with their total count ``n`` and non-holdout count ``n_fitted``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["lang", "aside"], use_threads=False)
                .aggregate([("text", "list")])
            )
            for lang, is_holdout, texts in zip(
                groups["lang"], groups["aside"], groups["text_list"]
            ):
                for ngrams, n in count_ngrams(texts.values, config.order):
                    columns = (
                        pa.repeat(lang, len(n)),
                        pack_matrix(ngrams),
                        n,
                        n * (not is_holdout.as_py()),
                    )
                    yield pa.record_batch(
                        dict(zip(("lang", "gram", "n", "n_fitted"), columns))
                    )

    counts_df = (
        sample_df.mapInArrow(
            count_partition, "lang string, gram binary, n long, n_fitted long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.sum("n_fitted").alias("n_fitted"))
    )
    limit_per_lang = config.max_grams // max(
        sample_df.select("lang").distinct().count(), 1
    )
    return (
        top_per_group(counts_df, ["lang"], [desc("n"), "gram"], limit_per_lang, "place")
        .drop("place")
        .toArrow()
    )


def _estimate_models(
    counts: pa.Table, count_column: str, order: int
) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.greater(counts[count_column], 0))
    models = {}
    for lang in counts["lang"].unique():
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        ngrams = unpack_matrix(lang_counts["gram"], np.uint32, order)
        models[lang.as_py()] = CharacterModel.estimate(
            ngrams, lang_counts[count_column].to_numpy()
        )
    return models


def _calibrate(
    bits: np.ndarray, lengths: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float, float]:
    """Estimate the baseline cross-entropies, rejection threshold and inverse temperature from the holdout set.

    A language with no calibration texts gets an infinite baseline, so texts assigned to it are never rejected.
    """
    bits_by_lang = (bits[labels == label, label] for label in range(bits.shape[1]))
    baseline_bits = np.array(
        [np.median(values) if len(values) else np.inf for values in bits_by_lang]
    )
    excess = _compute_excess_bits(bits, lengths, baseline_bits)
    if len(excess) * config.false_rejections >= 1:
        threshold = np.quantile(excess, 1 - config.false_rejections, method="higher")
    else:
        threshold = excess.max(initial=config.tolerated_bits)

    def brier_score(inverse_temperature: float) -> float:
        return (
            (
                _compute_posteriors(bits, lengths, inverse_temperature)
                - np.eye(bits.shape[1])[labels]
            )
            ** 2
        ).sum()

    return (
        baseline_bits,
        float(threshold),
        float(min(reversed(_INVERSE_TEMPERATURE_GRID), key=brier_score)),
    )


def _compute_excess_bits(
    bits: np.ndarray, lengths: np.ndarray, baseline_bits: np.ndarray
) -> np.ndarray:
    """Return the bits per character above the predicted language's baseline, scaled down for short texts."""
    return (bits.min(axis=1) - baseline_bits[bits.argmin(axis=1)]) / np.sqrt(
        1 + _SHORT_TEXT_LENGTH / lengths
    )


def _compute_posteriors(
    bits: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    odds = np.exp2(
        (bits.min(axis=1, keepdims=True) - bits)
        * inverse_temperature
        * np.sqrt(lengths)[:, None]
    )
    return odds / odds.sum(axis=1, keepdims=True)
