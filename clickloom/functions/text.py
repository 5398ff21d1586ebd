"""Column expressions for compound codes, tag lists and free text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more letters, numbers or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def code_level(code: Column | str, level: int) -> Column:
    """Return segment ``level`` (0-based) of a code such as ``102_10204``, or null if out of range."""
    return F.get(F.split(code, "_"), level)


def field_count(tags: Column | str) -> Column:
    """Count comma-separated fields, including empty and duplicate ones. Null counts as 1."""
    comma_count = F.octet_length(tags) - F.octet_length(F.replace(tags, F.lit(",")))
    return F.coalesce(comma_count, F.lit(0)) + 1


def tokens(text: Column | str) -> Column:
    """Lowercase and tokenize the text, keeping order and duplicates. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def first_matching_rule(text: Column | str, rules: Iterable[tuple[str, str]]) -> Column:
    """Return the result of the first ``(substring, result)`` rule that matches the text.

    Matching is case-sensitive. Unmatched text and nulls are returned unchanged.
    """
    matches = [
        F.when(F.contains(text, F.lit(substring)), result)
        for substring, result in rules
    ]
    return F.coalesce(*matches, text)
