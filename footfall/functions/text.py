"""String building and matching, case-insensitive for ASCII letters only.

Spark's ``lower`` and ``ilike`` apply Unicode case folding, so the Kelvin sign would match a ``k``.
Such false matches are not acceptable for paths and host names.
"""

import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_WILDCARDS = {"%": ".*", "_": "."}


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none.

    Builds a balanced expression tree, because a long chain overflows the stack in Spark's planner.
    """
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def build_alternation_regex(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literals, or never matches if there are none."""
    escaped = [re.escape(literal) for literal in literals]
    return f"(?:{'|'.join(escaped)})" if escaped else "(?!)"


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Fill in a template's ``{name}`` placeholders using ``concat``, not ``format_string``."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts += [F.lit(literal), values[name]] if name else [F.lit(literal)]
    return F.concat(*parts)


def char_ngrams(text: Column, length: int) -> Column:
    """Extract all overlapping character n-grams of the given length in a single pass."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"))


def ascii_lower(text: Column) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    # `translate` is exact but slow, so use `lower` as a fast path for pure ASCII strings.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def starts_with_nocase(text: Column, prefixes: Iterable[str]) -> Column:
    """Return whether the text starts with any of the literal prefixes."""
    return text.rlike(rf"(?i)\A{build_alternation_regex(prefixes)}")


def ends_with_nocase(text: Column, suffixes: Iterable[str]) -> Column:
    """Return whether the text ends with any of the literal suffixes."""
    suffixes = list(suffixes)
    tail = F.right(text, F.lit(max(map(len, suffixes), default=0)))
    return tail.rlike(rf"(?i){build_alternation_regex(suffixes)}\z")


def contains_nocase(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal substrings."""
    return text.rlike(f"(?i){build_alternation_regex(substrings)}")


def like_nocase(text: Column, pattern: str) -> Column:
    """Match a LIKE pattern with no escape character: ``_`` is one character, ``%`` zero or more."""
    regex = "".join(
        _WILDCARDS.get(char) or re.escape(char) for char in re.sub("%+", "%", pattern)
    )
    return text.rlike(rf"(?is)\A{regex}\z")
