"""Column expressions for splitting text into words and lines."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    split,
    translate,
    when,
)

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of the word pattern, or an empty array for null text."""
    return regexp_extract_all(text_or_empty(text), lit(pattern), 0)


def word_count(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the words returned by `extract_words`."""
    return size(extract_words(text, pattern)).cast("bigint")


def split_lines(text: Column | str) -> Column:
    """Split the text on line feeds."""
    return split(text_or_empty(text), "\n")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
