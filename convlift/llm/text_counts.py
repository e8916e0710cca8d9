"""Column expressions for per-document counts and histograms, computed in near-linear time in the text length."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from convlift.llm.frames import bind
from convlift.llm.text import WORD_PATTERN, split_lines

SYMBOLS = "#*$%&|<>"
# Most characters are whitespace or non-uppercase letters, so these are stripped before counting the other classes.
PLAIN_CHARACTERS = r"a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}"
MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:", "!?", SYMBOLS)
CHARACTER_CLASSES = (
    "space",
    "plain letter",
    "capital",
    "digit",
    "pause",
    "exclamation",
    "symbol",
    "other",
)


def character_counts(text: Column, word_chars: Column) -> Column:
    """Count the code points in each of the `CHARACTER_CLASSES`, given the non-whitespace count ``word_chars``."""

    def count_by_class(rest: Column) -> Column:
        marked = [
            length(regexp_replace(rest, f"[^{char_class}]+", ""))
            for char_class in MARKED_CLASSES
        ]
        plain = array(length(text) - word_chars, word_chars - length(rest))
        return bind(
            array(*marked),
            lambda counts: concat(plain, counts, array(length(rest) - total(counts))),
        )

    return bind(
        regexp_replace(text, f"[{PLAIN_CHARACTERS}]+", ""), count_by_class
    ).cast("array<bigint>")


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("bigint")


def count_repeated_words(word_hashes: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once in the text."""

    def combine_hashes(step: int, hashes: Column) -> Column:
        count = greatest(size(hashes) - step, lit(0))
        return zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, step + 1, count),
            lambda a, b: xxhash64(a, b),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size)),
            )
        )

    def count_words_in_duplicates(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        n_repeated = bind(
            bind(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    # Each pass combines pairs of hashes, doubling the n-gram width until it reaches ngram_size.
    ngram_hashes, width = word_hashes, 1
    while step := min(width, ngram_size - width):
        ngram_hashes = bind(ngram_hashes, partial(combine_hashes, step))
        width = width + step
    return bind(ngram_hashes, count_words_in_duplicates).cast("bigint")


def total(numbers: Column) -> Column:
    """Return the sum of an array."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def normalize_histogram(counts: Column) -> Column:
    """Scale a histogram to sum to 1. If all counts are zero, every bin is null."""

    def normalize(bins: Column) -> Column:
        return bind(
            total(bins),
            lambda total_count: transform(
                bins, lambda count: try_divide(count, total_count)
            ),
        )

    return bind(counts, normalize)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two distributions, from 0 (identical) to 1 (disjoint). Nulls propagate."""

    def compute_divergence(a: Column, b: Column) -> Column:
        terms = [
            when(prob == 0, 0.0).otherwise(prob * log2(2 * prob / (a + b)))
            for prob in (a, b)
        ]
        return (terms[0] + terms[1]) / 2

    return sqrt(F.abs(total(zip_with(left, right, compute_divergence))))
