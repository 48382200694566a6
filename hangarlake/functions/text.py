"""Trimming, line splitting and header parsing for text extracted from documents."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A regex matching any line terminator, and a string of all whitespace characters.
LINE_BREAK = r"[\v\x1c-\x1e]"
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def leading_space(text: Column) -> Column:
    """Count the leading whitespace characters in ``text``."""
    return F.length(text) - F.length(F.ltrim(text, F.lit(WHITE_SPACE)))


def trailing_space(text: Column) -> Column:
    """Count the trailing whitespace characters in ``text``."""
    return F.length(text) - F.length(F.rtrim(text, F.lit(WHITE_SPACE)))


def lines(text: Column | str) -> Column:
    """Split ``text`` into trimmed, non-empty lines."""
    return F.array_remove(F.transform(F.split(text, LINE_BREAK), trim), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_phrase(text: Column, phrase: str) -> Column:
    """Check whether ``text`` contains the literal ``phrase``, ignoring ASCII case."""
    return text.rlike(f"(?i){re.escape(phrase)}")


def extract_header_value(header_lines: Column, name: str) -> Column:
    """Return the value of the first ``Name: value`` line matching the lowercase ``name``; null if absent or empty."""
    fields = F.transform(header_lines, lambda line: F.split(line, ":", 2))
    matches = F.filter(
        fields,
        lambda field: (F.size(field) == 2) & (ascii_lower(trim(field[0])) == name),
    )
    return F.nullif(trim(F.get(matches, 0)[1]), F.lit(""))
