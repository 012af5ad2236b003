"""Render canonical turns as training text with a loss mask, and parse it back, using built-in Spark functions.

Escaping prevents marker injection. Existing backslashes are doubled and a backslash is inserted after the first
character of every control string, so removing the leading backslash of each escape sequence restores the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    get,
    ifnull,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from tillhouse.llm.expressions import bind_once

_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class Template:
    """Chat template that defines the role markers and the loss mask.

    ``markers`` maps each role to its opening and closing marker. Unlisted roles use ``other``, with the role name
    between its first two markers. The loss mask covers the text of ``trained_roles``, plus their closing markers
    if ``train_on_close`` is set. Each control string must have at least two characters, and its first character
    must not appear at a later position in any control string.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_roles: Sequence[str] = ("assistant",)
    train_on_close: bool = False

    def __post_init__(self) -> None:
        heads = {control[0] for control in self.controls}
        tails = [control[1:] for control in self.controls]
        openers = [self.other[0], *(opener for opener, _ in self.markers.values())]
        ambiguous = sum(
            opener.startswith(prefix) for opener in openers for prefix in openers
        ) > len(openers)
        if (
            ambiguous
            or not all(tails)
            or heads & set("".join(tails))
            or "\\" in "".join(self.controls)
        ):
            raise ValueError("These control strings cannot be escaped and read back.")

    @property
    def controls(self) -> list[str]:
        """The template's distinct, non-empty control strings, sorted."""
        return sorted(
            {
                self.begin,
                *self.other,
                *(marker for pair in self.markers.values() for marker in pair),
            }
            - {""}
        )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        escapes = [
            ("\\", "\\\\"),
            *((control, f"{control[0]}\\{control[1:]}") for control in self.controls),
        ]
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)),
            escapes,
            ifnull(text, lit("")),
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turns: Column) -> Column:
        """Render a conversation as an array of consecutive segments, each with ``text`` and a ``loss`` flag."""

        def render_turn(turn: Column) -> Column:
            role_header = concat(
                lit(self.other[0]), self.escape(turn.role), lit(self.other[1])
            )
            opener, closer = (
                coalesce(
                    *(
                        when(turn.role == role, pair[side])
                        for role, pair in self.markers.items()
                    ),
                    fallback,
                )
                for side, fallback in enumerate((role_header, lit(self.other[2])))
            )
            is_trained = turn.role.isin(*self.trained_roles).eqNullSafe(True)
            return array(
                _segment(opener, lit(False)),
                _segment(self.escape(turn.text), is_trained),
                _segment(closer, is_trained & self.train_on_close),
            )

        return array_prepend(
            flatten(transform(turns, render_turn)),
            _segment(lit(self.begin), lit(False)),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of turns."""
        prefix, separator, suffix = self.other

        def parse_turn(raw: Column) -> Column:
            known_role_cases = (
                when(
                    raw.startswith(opener),
                    self._turn(lit(role), _strip_markers(raw, opener, closer)),
                )
                for role, (opener, closer) in self.markers.items()
            )
            role, text = (
                substring_index(_strip_markers(raw, prefix, suffix), separator, side)
                for side in (1, -1)
            )
            return coalesce(*known_role_cases, self._turn(self.unescape(role), text))

        opener_regex = "|".join(
            rf"\Q{opener}\E"
            for opener in (prefix, *(pair[0] for pair in self.markers.values()))
        )
        raw_turns = split(
            _strip_markers(formatted, self.begin, ""), f"(?={opener_regex})"
        )
        return transform(array_remove(raw_turns, ""), parse_turn)

    def trained_text(self, segments: Column) -> Column:
        """Concatenate the segments covered by the loss mask, without a separator, and unescape the result."""
        return self.unescape(
            array_join(F.filter(segments, lambda segment: segment.loss).text, "")
        )

    def _turn(self, role: Column, escaped_text: Column) -> Column:
        return struct(role.alias("role"), self.unescape(escaped_text).alias("text"))


def format_chats(
    conversations: DataFrame, template: Template = Template()
) -> DataFrame:
    """Render ``turns``, adding or replacing ``segments``, their concatenation ``formatted``, and ``loss_spans``.

    Each span has a zero-based ``start`` and an ``end`` in code points. Null turns produce nulls, and an empty array
    produces only the template's ``begin`` string. Rows are rendered independently and other columns are preserved.
    """
    return conversations.withColumn(
        "segments", template.segments(col("turns"))
    ).withColumns(
        {
            "formatted": array_join("segments.text", ""),
            "loss_spans": _loss_spans(col("segments")),
        }
    )


def audit_chats(
    chats: DataFrame, keep_columns: Sequence[str], template: Template = Template()
) -> DataFrame:
    """Parse and checksum the output of :func:`format_chats`, for comparison with its source or another run.

    Returns ``keep_columns``, ``n_turns``, ``turns_sha256`` (over every role and text, each followed by a newline),
    ``loss_chars`` and ``loss_sha256`` (of the text covered by the loss mask), and ``formatted_chars``.
    """
    parsed_df = chats.select(
        struct(*keep_columns).alias("kept"),
        template.parse(col("formatted")).alias("turns"),
        template.trained_text(col("segments")).alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed_df.select(
        "kept.*",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _loss_spans(segments: Column) -> Column:
    def build_spans(end_offsets: Column) -> Column:
        def build_span(segment: Column, i: Column) -> Column:
            return when(
                segment.loss,
                struct(end_offsets[i - 1].alias("start"), end_offsets[i].alias("end")),
            )

        return array_compact(transform(segments, build_span))

    return bind_once(
        _prefix_sums(transform(segments, lambda segment: length(segment.text))),
        build_spans,
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums, doubling the stride each pass. Appending one sum at a time would copy the array n times."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )


def _segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))


def _strip_markers(text: Column, opener: str, closer: str) -> Column:
    return substring(text, len(opener) + 1, length(text) - len(opener) - len(closer))
