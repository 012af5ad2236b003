"""Normalisation of JSON records in various prompt, instruction and message layouts into canonical turns.

A record's schema fingerprint is a hash of its nested field paths, restricted to those declared by any layout. The
fingerprint selects a layout, which maps fields to roles and texts. The conversion is a single projection of
built-in Spark functions, so it needs no schema inference and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    inline,
    isnull,
    lit,
    map_entries,
    nullif,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tillhouse.llm.expressions import bind_once

_FINGERPRINT_DIGITS = 16


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn whose text is read from ``path``. Any text at ``extra`` is appended after a blank line."""

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each field path this part reads to whether it is required."""
        return {self.path: not self.optional} | (
            {self.extra: False} if self.extra else {}
        )

    def read(self, record: Column) -> Column:
        """Extract an array of turns from a record."""
        text = _get_string(record, self.path)
        if self.extra:
            text = concat_ws(
                "\n\n", text, nullif(_get_string(record, self.extra), lit(""))
            )
        turns = array(_turn(lit(self.role), text))
        return (
            when(text.isNotNull(), turns).otherwise(array()) if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """A message array with one turn per element.

    ``aliases`` maps source roles to canonical roles, and ``parts`` names the text field of multipart content.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    parts: str | None = None

    def paths(self) -> dict[str, bool]:
        """Map each field path this part reads to whether it is required."""
        text_path = f"{self.text}[].{self.parts}" if self.parts else self.text
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{text_path}": True}

    def read(self, record: Column) -> Column:
        """Extract an array of turns from a record."""
        return transform(
            _get_array(record, self.path),
            lambda entry: _turn(self._role(entry), self._text(entry)),
        )

    def _role(self, message: Column) -> Column:
        raw_role = _get_string(message, self.role)
        return coalesce(
            *(when(raw_role == alias, role) for alias, role in self.aliases.items()),
            raw_role,
        )

    def _text(self, message: Column) -> Column:
        if not self.parts:
            return _get_string(message, self.text)
        return concat_ws(
            "",
            transform(
                _get_array(message, self.text),
                lambda part: _get_string(part, self.parts),
            ),
        )


@dataclass(frozen=True)
class Exchanges:
    """An array in which each element contains a fixed sequence of turns, such as a query and a reply."""

    path: str
    turns: Sequence[Turn]

    def paths(self) -> dict[str, bool]:
        """Map each field path this part reads to whether it is required."""
        return {
            f"{self.path}[].{path}": required
            for turn in self.turns
            for path, required in turn.paths().items()
        }

    def read(self, record: Column) -> Column:
        """Extract an array of turns from a record."""
        exchanges = _get_array(record, self.path)
        return flatten(
            transform(
                exchanges,
                lambda entry: concat(*(turn.read(entry) for turn in self.turns)),
            )
        )


@dataclass(frozen=True)
class Layout:
    """A record layout with ``parts`` in turn order. Paths in ``ignores`` are allowed but not read."""

    name: str
    parts: Sequence[Turn | Messages | Exchanges]
    ignores: Sequence[str] = ()

    def paths(self) -> dict[str, bool]:
        """Map each field path this layout allows to whether it is required."""
        part_paths = {
            path: required
            for part in self.parts
            for path, required in part.paths().items()
        }
        return dict.fromkeys(self.ignores, False) | part_paths

    def fingerprints(self) -> Iterator[str]:
        """Yield one fingerprint for each subset of the optional paths."""
        required = [path for path, is_required in self.paths().items() if is_required]
        optional = [
            path for path, is_required in self.paths().items() if not is_required
        ]
        for count in range(len(optional) + 1):
            for subset in combinations(optional, count):
                yield sha256(
                    "\n".join(sorted([*required, *subset])).encode()
                ).hexdigest()[:_FINGERPRINT_DIGITS]


_SYSTEM = Turn("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Layouts commonly used by public fine-tuning datasets.
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM, Messages("messages", "role", "content")],
        ignores=["prompt"],
    ),
    Layout(
        "content_blocks",
        [_SYSTEM, Messages("messages", "role", "content", parts="text")],
    ),
    Layout(
        "content_parts",
        [Messages("contents", "role", "parts", _ROLE_ALIASES, parts="text")],
    ),
    Layout(
        "speakers", [_SYSTEM, Messages("conversations", "from", "value", _ROLE_ALIASES)]
    ),
    Layout("nested_dialog", [Messages("dialog.turns", "author.role", "text")]),
    Layout(
        "exchanges",
        [
            _SYSTEM,
            Exchanges("history", [Turn("user", "query"), Turn("assistant", "reply")]),
        ],
    ),
    Layout(
        "instruction",
        [_SYSTEM, Turn("user", "instruction", "input"), Turn("assistant", "output")],
    ),
    Layout(
        "instruction_in_context",
        [
            _SYSTEM,
            Turn("user", "instruction", "context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "completion", [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")]
    ),
    Layout(
        "response", [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")]
    ),
    Layout(
        "question",
        [_SYSTEM, Turn("user", "question", "context"), Turn("assistant", "answer")],
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``record`` and add or replace ``fingerprint``, ``paths``, ``layout`` and ``turns``.

    ``turns`` is an array of ``role`` and ``text`` structs, with null fields replaced by empty strings. Fields not
    declared by any layout do not affect matching. Null, malformed and unmatched records are kept, with null
    ``layout`` and ``turns``. Group those rows by ``paths`` to identify missing layouts.
    """
    fingerprint_pairs = [
        (fingerprint, layout.name)
        for layout in layouts
        for fingerprint in layout.fingerprints()
    ]
    if len(dict(fingerprint_pairs)) < len(fingerprint_pairs):
        raise ValueError("Two layouts accept the same fields.")
    layout_by_fingerprint = create_map(
        *(lit(value) for pair in fingerprint_pairs for value in pair)
    )
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    max_depth = max(path.count(".") for path in known_paths) + 1

    def match_layout(record: Column, paths: Column) -> Column:
        joined_paths = array_join(
            sort_array(array_intersect(paths, lit(known_paths))), "\n"
        )

        def build_result(fingerprint: Column) -> Column:
            name = layout_by_fingerprint[fingerprint]
            branches = (
                when(name == spec.name, concat(*(p.read(record) for p in spec.parts)))
                for spec in layouts
            )
            columns = {
                "fingerprint": fingerprint,
                "paths": paths,
                "layout": name,
                "turns": coalesce(*branches),
            }
            return struct(*(column.alias(alias) for alias, column in columns.items()))

        return bind_once(
            substring(sha2(joined_paths, 256), 1, _FINGERPRINT_DIGITS), build_result
        )

    def normalize_record(record: Column) -> Column:
        paths = sort_array(
            array_distinct(_field_paths(record, lit(None).cast("string"), max_depth))
        )
        return bind_once(paths, lambda bound_paths: match_layout(record, bound_paths))

    passthrough_cols = records.drop("fingerprint", "paths", "layout", "turns").columns
    quoted_cols = (f"`{name.replace('`', '``')}`" for name in passthrough_cols)
    return records.select(
        *quoted_cols,
        inline(array(bind_once(try_parse_json("record"), normalize_record))),
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a sorted ``turns`` array per ``conv_id``.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and text, and
    duplicates are kept. Rows with a null ID form one conversation. Each conversation is one training example, so
    it is collected into a single value.
    """
    turn = _turn(col("role"), col("text")).alias("content")
    entry = struct(isnull("turn").alias("unnumbered"), "turn", turn)
    return df.groupBy("conv_id").agg(
        sort_array(collect_list(entry)).content.alias("turns")
    )


def _field_paths(value: Column, path: Column, depth: int) -> Column:
    """Return the leaf paths under ``value``, up to ``depth`` levels deep. Array elements share the ``[]`` suffix."""
    leaf = array_compact(array(path))
    if not depth:
        return leaf

    def get_entry_paths(entry: Column) -> Column:
        def get_child_paths(elements: Column) -> Column:
            prefix = concat(
                concat_ws(".", path, entry.key),
                when(elements.isNull(), "").otherwise("[]"),
            )
            children = coalesce(elements, array(entry.value))
            return flatten(
                transform(
                    children, lambda child: _field_paths(child, prefix, depth - 1)
                )
            )

        return bind_once(
            try_variant_get(entry.value, "$", "array<variant>"), get_child_paths
        )

    fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    return coalesce(flatten(transform(fields, get_entry_paths)), leaf)


def _turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _get_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _get_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")
