"""Tests for the pipeline stages end to end, and for every report on empty input."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import apply_random_edits
from tests.llm.test_packing import count_gapless_sequences
from tillhouse.llm import queries
from tillhouse.operators.stages import materialize

REPORTS = [
    queries.language_model_scores,
    queries.token_counts,
    queries.near_duplicate_documents,
    queries.source_mix,
    queries.license_findings,
    queries.document_languages,
    queries.packed_sequences,
    queries.quality_verdicts,
    corpus_pipeline.run,
]


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [
        (i, generate_text(i, 150), "ka", "big" if i % 5 else "Small")
        for i in range(100)
    ]
    clean_rows += [
        (100, generate_text(100, 6000), None, None),
        (None, generate_text(101, 150), "ka", "big"),
    ]
    unknown_language_rows = [
        (200, generate_text(1, 150, "αβ γδ εζ ηθ"), None, "big"),
        (201, None, None, None),
    ]
    low_quality_rows = [
        (300, generate_text(300, 150).upper(), "ka", "big"),
        *((301 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    duplicate_rows = [
        clean_rows[1],
        (400, *clean_rows[2][1:]),
        (401, apply_random_edits(clean_rows[3][1], 1, 1), "ka", "big"),
    ]
    df = input_df = with_conflicting_columns(
        documents(
            spark,
            clean_rows + unknown_language_rows + low_quality_rows + duplicate_rows,
        )
    )
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, ""))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in df.select("doc_id").collect())
        )
    after_language, after_quality, after_dedup, after_mixing, _ = id_counts_by_stage
    assert 300 in after_language and not {200, 201} & set(after_language)
    assert after_quality == Counter(row[0] for row in clean_rows + duplicate_rows)
    assert after_dedup == Counter(row[0] for row in clean_rows)
    assert set(after_mixing) < set(after_dedup) and {
        after_mixing[doc_id] for doc_id in range(0, 100, 5)
    } == {3}
    assert (
        Counter(row.doc_id for row in df.filter("piece = 0").collect()) == after_mixing
    )
    assert count_gapless_sequences(df.collect(), 4096) < after_mixing.total() / 4
    assert all(len(row.ids) == 4 * row.length for row in df.collect())


@pytest.mark.parametrize("report", REPORTS)
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert report(spark, str(tmp_path)).collect() == []
