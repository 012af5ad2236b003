"""Test batched token IDs against the tokenizer libraries' output for unsegmented text."""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tillhouse.llm.tokens import BatchTokenizer, count_tokens
from tillhouse.llm.vocabularies import Vocabulary

VOCABULARY_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
    "byte_bpe_multi_50k.tiktoken",
]
CHARACTERS = "aZé×÷Àÿß ,.'!-/\n\t\x0b\xa0\x85\u0301\u0338Σİ1<|▁😀"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "'LL", "<|endoftext|>", "<s>", "word"]


@cache
def whole_text_encoder(name):
    vocabulary = Vocabulary.read(name)
    if vocabulary.suffix == ".json":
        tokenizer = Tokenizer.from_buffer(vocabulary.content)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if vocabulary.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.content
        ).encode
    return vocabulary.encoder().encoding.encode_ordinary


@cache
def batch_tokenizer(name, batch_bytes):
    return BatchTokenizer(Vocabulary.read(name), batch_bytes)


def assert_same_ids(name, texts, batch_bytes):
    tokenizer = batch_tokenizer(name, batch_bytes)
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [whole_text_encoder(name)(text or "") for text in texts]
    ids, offsets = tokenizer.ids(batch)
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
    assert tokenizer.lengths(batch).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@pytest.mark.parametrize("batch_bytes", [7, 4096])
def test_token_ids_match_library_on_edge_case_texts(name, batch_bytes):
    latin_text = " ".join(
        f"a{chr(code)}{chr(code)}, {chr(code)}" for code in range(0x20, 0x180)
    )
    assert_same_ids(
        name,
        [*EDGE_CASE_TEXTS, latin_text, generate_text(1, 500).title(), None],
        batch_bytes,
    )


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_segmentation_preserves_token_ids(name, texts):
    assert_same_ids(name, texts, 7)


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_long_texts_are_tokenized_in_segments(name):
    tokenizer = BatchTokenizer(Vocabulary.read(name))
    tokenizer.lengths(pa.array([generate_text(1, 5000)]))
    assert max(map(len, tokenizer.known)) < 30


def test_count_tokens_handles_edge_case_and_long_rows(spark):
    rows = with_edge_case_rows([generate_text(1, 50), generate_text(2, 100_000)])
    encode = whole_text_encoder(VOCABULARY_FILES[0])
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        Vocabulary.read(VOCABULARY_FILES[0]),
        batch_bytes=50_000,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")), "extra")
        for doc_id, text in rows
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "size").collect(), expected
    )


def test_unsupported_vocabulary_format_raises():
    with pytest.raises(ValueError, match="README"):
        Vocabulary.read("README.md")
