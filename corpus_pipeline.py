"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. Null and empty texts are dropped in the first stage and
duplicate rows in the third. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.languages import filter_known_languages, train_language_models
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import (
    END_ID,
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    VOCABULARY_FILE,
    read_table,
)
from tillhouse.llm.vocabularies import Vocabulary
from tillhouse.operators.stages import CheckpointChain


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the labelled rows."""
    return filter_known_languages(docs, train_language_models(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short snippets, repetitive text, navigation menus and spam."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, using a similarity threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to approximate the configured source weights."""
    return mix_documents(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document copy, split its token ids into pieces, and assign each piece to a training sequence."""
    return pack_pieces(
        split_into_pieces(
            docs, Vocabulary.read(VOCABULARY_FILE), SEQUENCE_TOKENS, END_ID
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared checkpoint directory, read back, and released once the next completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = CheckpointChain()
    for _, stage in STAGES:
        docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs
