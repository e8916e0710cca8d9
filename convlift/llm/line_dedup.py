"""Deduplicate repeated line sequences, such as menus, footers and quoted passages, across a corpus."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    count,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from convlift.llm.frames import (
    bind,
    document_key,
    own_column,
    restore_input_columns,
    alias_input_columns,
)
from convlift.llm.spans import (
    total_span_length,
    merge_spans,
    spans_or_empty,
    without_spans,
)
from convlift.llm.text import split_lines
from convlift.operators.joins import lookup
from convlift.sources.store import stored

# Two independent 64-bit hashes identify a window. With one, a trillion windows would collide thousands of times.
WINDOW_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(
    documents: DataFrame,
    *,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate line windows from the text, and add ``removed_spans`` and ``n_removed_lines``.

    A window is ``window_lines`` consecutive lines, compared after trimming whitespace and skipping blank lines.
    Its first occurrence is the one with the lowest id (nulls last) and line number. Every line covered by a later
    occurrence is removed, even within the same document or where it overlaps a first occurrence.

    All rows are kept, though their text may become empty. Null texts and texts shorter than a window are unchanged.
    Rows with the same id and text count as one document and are not deduplicated against each other.

    Finding duplicates shuffles only hashes: first occurrences use a minimum with map-side partial aggregation,
    and skewed windows are salted in the lookup. Texts are shuffled once and never sorted.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    rows = alias_input_columns(documents, document=document_key(id_column, text_column))
    text = own_column(documents, text_column)
    occurrences = stored(
        rows.select("document", inline(_hash_windows(text, window_lines)))
    )

    position = struct("document", "start")
    counts = occurrences.groupBy(*WINDOW_HASH_COLUMNS).agg(
        F.min(position).alias("first"), count("*").alias("times")
    )
    repeated = stored(counts.filter("times > 1").drop("times"))
    duplicates = (
        lookup(occurrences, repeated, WINDOW_HASH_COLUMNS)
        .filter(position > col("first"))
        .select("document", "start", "stop")
    )
    duplicate_spans = (
        merge_spans(duplicates.distinct())
        .groupBy("document")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )

    spans = col("spans")
    deduplicated = when(spans.isNull(), text).otherwise(
        array_join(without_spans(split_lines(text), spans), "\n")
    )
    removal_stats = {
        "removed_spans": spans_or_empty(spans),
        "n_removed_lines": total_span_length(spans_or_empty(spans)),
    }
    # The spans grow with the corpus, so they are not broadcast. Each partition is small enough for a hash join.
    with_spans = rows.join(
        stored(duplicate_spans).hint("shuffle_hash"), "document", "left"
    )
    return restore_input_columns(
        with_spans, documents, **{text_column: deduplicated}, **removal_stats
    )


def _hash_windows(text: Column, window_lines: int) -> Column:
    """Return the `WINDOW_HASH_COLUMNS` and the ``start`` and ``stop`` line offsets of every window in a text."""

    def index_line(line: Column, position: Column) -> Column:
        return struct(
            position.alias("place"), btrim(line, lit(string.whitespace)).alias("line")
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            entries = [lines[start + offset] for offset in range(window_lines)]
            texts = [entry["line"] for entry in entries]
            hashes = [
                xxhash64(lit(name), *texts).alias(name) for name in WINDOW_HASH_COLUMNS
            ]
            return struct(
                *hashes,
                entries[0]["place"].alias("start"),
                (entries[-1]["place"] + 1).alias("stop"),
            )

        last_start = size(lines) - window_lines
        return when(
            last_start >= 0, transform(sequence(lit(0), last_start), hash_window)
        )

    return bind(
        F.filter(
            transform(split_lines(text), index_line), lambda entry: entry["line"] != ""
        ),
        build_windows,
    )
