"""Lossless parsing of untrusted JSON with ``from_json``.

Producers quote numbers inconsistently, so fields are read as strings and cast later. ``from_json`` then
has three limitations. These helpers handle them, doing extra work only for the rare documents that need it:

- It ignores any text after the first value (:func:`parse_strict`).
- It reads the array ``[1]`` and the string ``"[1]"`` as the same text (:class:`JsonField`, :func:`extract_objects`).
- It reformats decimals, so that ``1.50`` becomes ``1.5`` (:func:`quote_numbers`, :func:`protect_number_literals`).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from secrets import token_hex

from tillhouse.functions.sql_text import identifier, literal

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread')"

# Matches the start of a string that could be mistaken for an object or array.
_JSON_LIKE_STRING = literal(r'"(?:[\[{]|\\u00[57][bB])')

# Matches ambiguous from_json output: possibly a serialized non-string value or a reformatted number.
_MAYBE_REWRITTEN = literal(r'\A(?:[\[{"]|(?:true|false|0|-?\d+\.\d+(?:E-?\d+)?)\z)')

# Each match is anchored to the end of the previous one and skips whole strings, so digits inside strings are
# untouched. Possessive quantifiers keep matching linear and avoid stack overflows on long documents.
STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER = literal(
    rf'\G([^"\d-]*+(?:{STRING_PATTERN}[^"\d-]*+)*+)({_NUMBER})(?=\s*+[,\]}}])'
)

# As above, but only for numbers from_json may reformat. Integers and short decimals with no trailing zero are safe.
_SAFE_NUMBER = (
    r"(?:-?[1-9]\d{0,6}+\.(?:\d{1,8}+(?<!0)|0)|-?[1-9]\d*+|0(?:\.0)?+)(?![.\deE])"
)
_NEXT_FRACTION = literal(
    rf'\G([^"\d-]*+(?:(?:{STRING_PATTERN}|{_SAFE_NUMBER})[^"\d-]*+)*+)({_NUMBER})(?=\s*+[,\]}}])'
)

# Delimits a protected number. It is random and never persisted, so producers cannot predict it.
_NUMBER_MARKER = f"~{token_hex(8)}~"

# Input can only escape the parse_strict envelope by closing an array and starting another key.
_ENVELOPE_ESCAPE_PATTERN = literal(r'\]\s*+,\s*+"')


def parse_strict(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one valid JSON value matching the type.

    The input is wrapped in an envelope, so trailing content either invalidates the envelope or appears
    as a second value. Input that may have escaped the envelope must also parse inside a second
    envelope, which has no array to close.
    """
    envelope = f"""concat('{{"found":[', {text}, '],"closed":true}}')"""
    schema = literal(f"found array<{data_type}>, closed boolean, unread string")
    reparsed = f"""from_json(concat('{{"found":', {text}, ',"closed":true}}'), 'closed boolean', {_STRICT_OPTIONS})"""
    is_enclosed = f"({text} NOT RLIKE {_ENVELOPE_ESCAPE_PATTERN} OR {reparsed}.closed)"
    is_valid = f"parsed -> parsed.closed AND parsed.unread IS NULL AND size(parsed.found) = 1 AND {is_enclosed}"
    return f"get(filter(array(from_json({envelope}, {schema}, {_STRICT_OPTIONS})), {is_valid}), 0).found[0]"


def string_struct_type(keys: Iterable[str]) -> str:
    """Return a DDL struct type with one string field per key."""
    return f"struct<{', '.join(f'{identifier(key)}: string' for key in keys)}>"


def unwrap_json_string(text: str) -> str:
    """Undo double encoding by decoding ``text`` if it is a JSON string; otherwise return it unchanged."""
    starts_with_quote = literal(r'\A\s*"')
    return (
        f"if({text} RLIKE {starts_with_quote}, {parse_strict(text, 'string')}, {text})"
    )


def quote_numbers(document: str) -> str:
    """Quote every number in ``document``, preserving its formatting. Invalid JSON stays invalid."""
    return f"""regexp_replace({document}, {_NEXT_NUMBER}, '$1"$2"')"""


def protect_number_literals(document: str) -> str:
    """Replace the numbers in ``document`` that parsing may reformat with marker-delimited strings."""
    return f"""regexp_replace({document}, {_NEXT_FRACTION}, '$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"')"""


def restore_number_literals(text: str) -> str:
    """Restore the original number literals in text parsed from :func:`protect_number_literals` output."""
    return f"""replace(replace(replace({text}, '"{_NUMBER_MARKER}'), '{_NUMBER_MARKER}"'), '{_NUMBER_MARKER}')"""


def extract_objects(document: str, key: str | None = None) -> str:
    """Extract the elements of an array as single-line JSON strings, with null for non-object elements.

    The array is ``document`` itself, or its value under ``key``. Returns null for any other input.
    """
    template, path = (
        (f"struct<{identifier(key)}: array<{{}}>>", f".{identifier(key)}")
        if key
        else ("array<{}>", "")
    )
    elements = parse_strict(document, template.format("string")) + path
    variants = f"from_json({document}, {literal(template.format('variant'))}){path}"
    typed_elements = f"coalesce(CASE WHEN {document} RLIKE {_JSON_LIKE_STRING} THEN {variants} END, array())"
    is_object = f"startswith(element, '{{') AND NOT {_is_string('exact')}"
    return f"zip_with({elements}, {typed_elements}, (element, exact) -> CASE WHEN {is_object} THEN element END)"


def type_name(variant: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    return f"""
        CASE WHEN try_cast({variant} AS ARRAY<VARIANT>) IS NOT NULL THEN 'array'
             ELSE decode(left(coalesce(schema_of_variant({variant}), 'VOID'), 4),
                         'VOID', 'null', 'STRI', 'string', 'BOOL', 'boolean', 'OBJE', 'object', 'number') END
    """


@dataclass(frozen=True)
class JsonField:
    """Accessor for ``key`` in the JSON object ``document``, already parsed into ``fields``, a struct of strings.

    The parsed string is used when it is unambiguous. Otherwise the field is reparsed as a
    variant to determine its type.
    """

    document: str
    fields: str
    key: str

    @property
    def text(self) -> str:
        """The unquoted content of a string, or the JSON text of any other value."""
        return f"{self.fields}.{identifier(self.key)}"

    def scalar(self) -> str:
        """Return the text of a string, number or boolean, or null for an object or array."""
        is_scalar = f"left({self.text}, 1) NOT IN ('{{', '[') OR {_is_string(self._variant(self.document))}"
        return f"CASE WHEN {is_scalar} THEN {self.text} END"

    def string_or_number(self) -> str:
        """Return a string's content or a number's original literal, or null for any other type."""
        variant = self._variant(quote_numbers(self.document))
        return (
            f"CASE WHEN {self.text} IS NULL OR {self.text} NOT RLIKE {_MAYBE_REWRITTEN} THEN {self.text} "
            f"WHEN {_is_string(variant)} THEN string({variant}) END"
        )

    def json(self) -> str:
        """Return the value serialized as JSON. Optimized for arrays."""
        may_be_string = f"NOT startswith({self.text}, '[') OR {self.document} RLIKE {_JSON_LIKE_STRING}"
        quoted = f"btrim(to_json(array({self.text})), '[]')"
        return f"if(({may_be_string}) AND {_is_string(self._variant(self.document))}, {quoted}, {self.text})"

    def _variant(self, document: str) -> str:
        key = identifier(self.key)
        return f"from_json({document}, {literal(f'{key} variant')}).{key}"


def _is_string(variant: str) -> str:
    return f"(schema_of_variant({variant}) <=> 'STRING')"
