"""Finds licenses and rights statements in whole texts with ordered signature rules.

One Aho-Corasick pass finds the keywords in a text, and only the rules of those keywords run. Overlapping matches
are then resolved: the ``General Public License`` inside ``Lesser General Public License`` is no license of its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
)

from tillhouse.llm.arrays import as_structs
from tillhouse.llm.license_rules import CONFIDENCE, SIGNATURES, Signature
from tillhouse.llm.workers import prepare

_DETECTIONS_SCHEMA = "array<struct<rule int, label string, start long, end long, confidence double, suppressed boolean>>"
_FIELD_TYPES = (
    pa.int32(),
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.float64(),
    pa.bool_(),
)

# Lowers A-Z and turns all ASCII but letters and digits into spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass
class Detection:
    """A match of the signature at index ``rule``, from word ``start`` up to but not including word ``end``."""

    rule: int
    label: str
    start: int
    end: int
    confidence: float
    suppressed: bool = False


class LicenseScanner:
    """Applies signatures to the texts of one task."""

    def __init__(self, signatures: Sequence[Signature] = SIGNATURES) -> None:
        self.signatures = signatures
        self.patterns: dict[int, re.Pattern[str]] = {}
        gated = defaultdict(list)
        for rule, signature in enumerate(signatures):
            gated[signature.keyword].append(rule)
        self.keywords = ahocorasick.Automaton()
        for keyword, rules in gated.items():
            self.keywords.add_word(keyword, tuple(rules))
        self.keywords.make_automaton()

    def scan(self, words: str) -> list[Detection]:
        """All matches in :func:`spaced_words` by position, with those that lose to another one marked."""
        opened = {
            rule
            for rules in {rules for _, rules in self.keywords.iter(words)}
            for rule in rules
        }
        found = [
            detection for rule in opened for detection in self._matches(rule, words)
        ]
        found.sort(key=lambda match: (match.start, -match.end, self._rank(match)))
        self._suppress(found)
        return found

    def _matches(self, rule: int, words: str) -> Iterator[Detection]:
        signature = self.signatures[rule]
        word = 0
        counted = 0
        if rule not in self.patterns:
            self.patterns[rule] = re.compile(f" (?:{signature.pattern})(?= )", re.ASCII)
        for match in self.patterns[rule].finditer(words):
            word = word + words.count(" ", counted, match.start())
            counted = match.start()
            yield Detection(
                rule,
                signature.label,
                word,
                word + match[0].count(" "),
                CONFIDENCE[signature.evidence],
            )

    def _suppress(self, by_position: list[Detection]) -> None:
        """A match loses to one that contains it. Among the rest, it loses to an overlapping one of higher rank."""
        reach = 0
        for match in by_position:
            match.suppressed, reach = match.end <= reach, max(reach, match.end)
        claimed: set[int] = set()
        for match in sorted(
            (match for match in by_position if not match.suppressed), key=self._rank
        ):
            match.suppressed = not claimed.isdisjoint(range(match.start, match.end))
            if not match.suppressed:
                claimed.update(range(match.start, match.end))

    def _rank(self, match: Detection) -> tuple[int, int, int]:
        return (
            -self.signatures[match.rule].evidence,
            match.start - match.end,
            match.rule,
        )


def normalise_text(text: bytes) -> str:
    """The words of a text as the signatures see them, with one space before, between and after them."""
    folded = np.frombuffer(b" %b " % text.translate(_NORMALISATION_TABLE), np.uint8)
    inside = folded != 0x20
    return " " + str(folded[1:][inside[1:] | inside[:-1]], "utf-8", "replace")


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add or replace ``n_words``, ``detections``, and the ``licenses`` and best ``confidence`` of those that stand.

    A text without a match, as a null one, has two empty arrays and the confidence 0. Where two rules match the
    same words, the higher evidence wins and then the earlier rule. Nothing is shuffled and all other columns stay.
    """
    prepare(documents.sparkSession)

    @arrow_udf(f"n_words long, found {_DETECTIONS_SCHEMA}")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(signatures)
        arrow_type = pa.list_(
            pa.struct(zip((field.name for field in fields(Detection)), _FIELD_TYPES))
        )
        for texts in batches:
            spaced = [normalise_text(text or b"") for text in texts.to_pylist()]
            yield as_structs(
                n_words=pa.array(
                    [words.count(" ") - 1 for words in spaced], pa.int64()
                ),
                found=pa.array(
                    [list(map(vars, scanner.scan(words))) for words in spaced],
                    arrow_type,
                ),
            )

    standing = F.filter("detections.found", lambda match: ~match.suppressed)
    return documents.withColumn(
        "detections", detect(col("text").cast("binary"))
    ).withColumns(
        {
            "n_words": col("detections.n_words"),
            "detections": col("detections.found"),
            "licenses": sort_array(array_distinct(standing.label)),
            "confidence": coalesce(array_max(standing.confidence), lit(0.0)),
        }
    )
