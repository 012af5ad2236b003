"""A common interface to public tokenizers for finding safe split boundaries and encoding the resulting segments.

A boundary is safe if encoding both sides separately gives the same ids as encoding the whole text.
Tokenizers with no known safe boundaries receive whole texts.
"""

from __future__ import annotations

import json
import os
import re
import string
from base64 import b64decode
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level BPE. Rank files do not include it.
_TIKTOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pipeline steps of a tokenizer that drops whitespace and applies merges within lowercased words.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE_BYTE_MAP = {
    byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class Encoder(Protocol):
    """Interface to a tokenizer backend. Callers must prepend ``prefix`` to every non-empty text."""

    prefix: str

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over ``data[2:]`` that is true where the text can safely be split before the byte."""

    def encode(self, segments: list[str]) -> list[list[int]]:
        """Return the token ids of each segment, without BOS or EOS tokens."""


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``.json`` (tokenizers), ``.model`` (sentencepiece) or ``.tiktoken`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Read a vocabulary file on the driver. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model", ".tiktoken"):
            raise ValueError(f"{name} is no .json, .model or .tiktoken file.")
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Encoder:
        """Load the tokenizer. It uses one thread, since Spark runs one task per core."""
        if self.suffix == ".model":
            return _SentencePieceEncoder(self.content)
        if self.suffix == ".tiktoken":
            return _TiktokenEncoder(self.content)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _TokenizersEncoder(self.content)


class _TokenizersEncoder:
    prefix = ""

    def __init__(self, content: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Disable the library's word cache: it outlives the tokenizer, so a reused worker would leak memory per task.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        config = json.loads(content)
        normalizer = config["normalizer"] or {}
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens_safe = all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            and not any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
        self.by_bytes = (
            added_tokens_safe
            and not normalizer
            and pre_tokenizer == _BYTE_PRE_TOKENIZER
        )
        steps = normalizer.get("normalizers"), pre_tokenizer.get("pretokenizers")
        self.by_words = added_tokens_safe and steps == (
            _WORD_NORMALIZERS,
            _WORD_PRE_TOKENIZERS,
        )

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        return (
            _find_word_boundaries(data)
            if self.by_words
            else _find_space_boundaries(data) & self.by_bytes
        )

    def encode(self, segments: list[str]) -> list[list[int]]:
        fast_path_ids = (
            self._merge_plain_words(segments)
            if self.by_words
            else [None] * len(segments)
        )
        remaining = [
            segment for segment, ids in zip(segments, fast_path_ids) if ids is None
        ]
        encodings = iter(
            self.tokenizer.encode_batch_fast(remaining, add_special_tokens=False)
        )
        return [next(encodings).ids if ids is None else ids for ids in fast_path_ids]

    def _merge_plain_words(self, segments: list[str]) -> list[list[int] | None]:
        """Encode words of Latin-1 letters directly with the model, returning ``None`` for other segments.

        These words can skip the normaliser and pre-tokenizer, which account for most of the library's runtime.
        """
        tokenize = self.tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            byte_chars = (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(_UNPRINTABLE_BYTE_MAP)
            )
            return [token.id for token in tokenize(byte_chars)]

        words = (segment.lstrip(string.whitespace) for segment in segments)
        return [
            encode_word(word.lower()) if _LATIN_WORD.fullmatch(word) else None
            for word in words
        ]


class _TiktokenEncoder:
    prefix = ""

    def __init__(self, content: bytes) -> None:
        lines = (line.rpartition(b" ") for line in content.splitlines() if line)
        ranks = {b64decode(token): int(rank) for token, _, rank in lines}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=_TIKTOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        return _find_space_boundaries(data)

    def encode(self, segments: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(segment) for segment in segments]


class _SentencePieceEncoder:
    """SentencePiece backend. Splitting is safe if the model preserves spaces and pieces have only leading spaces.

    Every segment then starts with a space, which is stripped because the model prepends its own.
    """

    def __init__(self, content: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self.model.id_to_piece(list(range(len(self.model))))
        preserves_spaces = self.model.normalize(" a  b ") == "▁▁a▁▁b▁"
        self.prefix = (
            " "
            if preserves_spaces
            and not any("▁" in piece.lstrip("▁") for piece in pieces)
            else ""
        )

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        return _find_space_boundaries(data) & bool(self.prefix)

    def encode(self, segments: list[str]) -> list[list[int]]:
        encoded = self.model.encode(
            [segment.removeprefix(self.prefix) for segment in segments], num_threads=1
        )
        return [
            [self.model["▁"]] if segment == self.prefix else ids
            for segment, ids in zip(segments, encoded)
        ]


def _find_space_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag spaces that follow a non-whitespace character: printable ASCII, or U+00C0 to U+07FF."""
    lead_byte, prev_byte = data[:-2], data[1:-1]
    return (data[2:] == 0x20) & (
        _in_byte_range(prev_byte, 0x21, 0x7E) | _in_byte_range(lead_byte, 0xC3, 0xDF)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag all ASCII whitespace, and punctuation from ``!`` to ``/`` that follows a Latin-1 letter."""
    lead_byte = data[:-2]
    prev_byte = data[1:-1] | 0x20
    byte = data[2:]
    after_letter = _in_byte_range(prev_byte, ord("a"), ord("z")) | (
        (lead_byte == 0xC3) & (prev_byte != 0xB7)
    )
    return (
        (byte == 0x20)
        | _in_byte_range(byte, 0x09, 0x0D)
        | (_in_byte_range(byte, ord("!"), ord("/")) & after_letter)
    )


def _in_byte_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low
