"""Predefined queries that run the LLM operators on a directory with ``documents.parquet`` and ``embeddings.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    expr,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
)

from tillhouse.llm import languages, quality
from tillhouse.llm.license_rules import PLAIN_NAME_RULE_INDICES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import MixConfig, plan_mix
from tillhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.ppm import train_ppm
from tillhouse.llm.scoring import score_documents, train_unigram
from tillhouse.llm.tokens import count_tokens
from tillhouse.llm.vector_duplicates import find_vector_duplicate_groups
from tillhouse.llm.vocabularies import Vocabulary
from tillhouse.operators.stages import with_pushdown_barrier, repartition_if_small
from tillhouse.session import configure_session

VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 4096
END_ID = 1
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning small inputs so that even a single file uses all cores."""
    return repartition_if_small(
        configure_session(spark).read.parquet(
            f"{str(data_dir).rstrip('/')}/{name}.parquet"
        )
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's log10 probability under PPM and add-one unigram models trained on 6/7 of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    is_holdout = _is_holdout(7)
    unigram, train_tokens = train_unigram(documents.filter(~is_holdout))
    return score_documents(
        documents, {"words": unigram, "bytes": train_ppm(documents.filter(~is_holdout))}
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("words.events").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("bytes.log10").alias("score"),
        expr("-bytes.log10 / log10(2) / bytes.events").alias("bits_per_byte"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), Vocabulary.read(VOCABULARY_FILE)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix the same size as the corpus."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate group at a cosine similarity threshold of 0.9."""
    return find_vector_duplicate_groups(read_table(spark, sf_dir, "embeddings"))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each text's licenses, beside the places where it plainly names the MIT, Apache or General Public License."""
    name_matches = F.filter(
        "detections", lambda match: match.rule.isin(*PLAIN_NAME_RULE_INDICES)
    )
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches.start).alias("first_word"),
        array_max(name_matches.start).alias("last_word"),
        _join_distinct_labels(name_matches.label).alias("base_labels"),
        _join_distinct_labels(concat(name_matches.label, "licenses")).alias("labels"),
        col("confidence").alias("score"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, sf_dir, "documents")
    is_holdout = _is_holdout(4)
    prediction = languages.identify_language(
        spark, languages.train_language_models(documents.filter(~is_holdout))
    )
    return documents.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.bits AS bits_per_char",
        "found.rejected",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    documents = read_table(spark, sf_dir, "documents")
    pieces = split_into_pieces(
        documents, Vocabulary.read(VOCABULARY_FILE), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality measures, whether it fails a base rule and whether it passes all rules."""
    documents = read_table(spark, sf_dir, "documents")
    verdict = quality.assess_quality(
        quality.plan_cascade(documents), list(quality.MEASURES)
    )
    assessed = with_pushdown_barrier(
        documents.select("doc_id", verdict.alias("verdict"))
    ).select("doc_id", "verdict.*")
    features = quality.TextFeatures(
        lit(None), lit(None), {name: col(name) for name in quality.MEASURES}
    )
    base_failed = greatest(*(rule.rejects(features) for rule in quality.BASE_RULES))
    return assessed.select(
        "doc_id",
        *quality.MEASURES,
        base_failed.alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def _is_holdout(n_folds: int) -> Column:
    """Flag one of ``n_folds`` deterministic hash folds as the holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
