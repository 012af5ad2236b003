"""Unicode-aware text cleaning. Spark's ``trim`` and ``initcap`` only treat the ASCII space as whitespace."""

from __future__ import annotations

import re

from tillhouse.functions.sql_text import literal

# The characters with the Unicode property White_Space, as a SQL literal.
WHITE_SPACE = (
    r"'\u0009\u000A\u000B\u000C\u000D\u0020\u0085\u00A0\u1680\u2000\u2001\u2002\u2003"
    r"\u2004\u2005\u2006\u2007\u2008\u2009\u200A\u2028\u2029\u202F\u205F\u3000'"
)

# Characters that separate words in a name, in addition to whitespace. The apostrophe is excluded.
WORD_DELIMITERS = r'[](){}/|\<>!?@"^#$&~_,.:;*%+-'

_WORD_END = rf"\p{{IsWhite_Space}}{re.escape(WORD_DELIMITERS)}"
_WORD = rf"[^{_WORD_END}]*+[{_WORD_END}]?"
_PLAIN_WORDS = r"\A\s*+[A-Za-z0-9' À-ÖØ-Þà-öø-þА-я]*+\s*+\z"
_NO_WHITE_SPACE = r"\P{IsWhite_Space}"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``."""
    return f"btrim({text}, {WHITE_SPACE})"


def normalize_code(text: str) -> str:
    """Trim and lowercase ``text`` so that codes such as statuses can be compared."""
    return f"lower({trim_whitespace(text)})"


def to_title_case(text: str) -> str:
    """Trim ``text``, uppercase the first letter of each word and lowercase the rest.

    Most names are simple space-separated words, for which the much faster ``initcap`` gives the same result.
    """
    words = f"regexp_extract_all({trim_whitespace(text)}, {literal(_WORD)}, 0)"
    fallback = f"array_join(transform({words}, word -> upper(substr(word, 1, 1)) || lower(substr(word, 2))), '')"
    return f"if({text} IS NULL OR {text} RLIKE {literal(_PLAIN_WORDS)}, initcap({trim_whitespace(text)}), {fallback})"


def is_blank(text: str) -> str:
    """Check whether ``text`` is empty or contains only whitespace."""
    return f"{text} NOT RLIKE {literal(_NO_WHITE_SPACE)}"


def is_padded(text: str) -> str:
    """Check whether ``text`` has leading or trailing whitespace."""
    return f"({text} <> '' AND (contains({WHITE_SPACE}, left({text}, 1)) OR contains({WHITE_SPACE}, right({text}, 1))))"
