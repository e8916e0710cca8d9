"""Finding and removing benchmark text in a training corpus, in SQL functions alone.

Every word window of every document is probed in a broadcast set of the benchmark's window hashes. Only the hits
are kept, compared word for word, and merged into spans. Case in A to Z, and ASCII punctuation, do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    nullif,
    regexp_extract,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from convlift.llm.frames import (
    document_key,
    array_literal,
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
from convlift.llm.text import ascii_lower, word_count, extract_words
from convlift.operators.joins import lookup
from convlift.sources.store import stored

# The ASCII characters that are neither letters nor digits. Java tests a list of them faster than their ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"


@dataclass(frozen=True, eq=False)
class Decontaminator:
    """A ``benchmark`` of ``item_id`` and ``text``, and how to look for it.

    A window is ``window_words`` consecutive words of an item. A shorter item is one window, and one without
    words has none. An item with a null id marks words but is not listed. The hash set is broadcast if it has at
    most ``max_broadcast_windows`` entries, about 30 bytes each; beyond that, all windows meet in a salted join.
    """

    benchmark: DataFrame
    window_words: int = 10
    max_broadcast_windows: int = 10_000_000
    id_column: str = "doc_id"
    text_column: str = "text"

    def annotate(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words``, the ``hit_spans`` of words, their total ``n_hit``, ``item_ids`` and ``contaminated``.

        A null or empty text has no words and is clean, as is every text if the benchmark is empty. Overlapping
        hits count each word once, items that share a window are all listed, and repeated rows get equal results.
        """
        marked = self._marked(
            documents, n_words=word_count(self.text_column, WORD_PATTERN)
        )
        spans = spans_or_empty("spans")
        items = coalesce("items", array())
        found = {
            "hit_spans": spans,
            "n_hit": total_span_length(spans),
            "item_ids": items,
            "contaminated": isnotnull("spans"),
        }
        return restore_input_columns(marked, documents, "n_words", **found)

    def drop_documents(self, documents: DataFrame) -> DataFrame:
        """The rows without any hit, with their own columns."""
        return restore_input_columns(
            self._marked(documents, how="left_anti"), documents
        )

    def remove_spans(self, documents: DataFrame) -> DataFrame:
        """All rows, each hit word cut out of the text with the separators after it. The rest keeps its spelling.

        The words on either side of a cut become neighbours and are not searched again.
        """
        text = own_column(documents, self.text_column)
        spans = col("spans")
        kept = without_spans(
            extract_words(text, f"{WORD_PATTERN}[{SEPARATORS}]*"), spans
        )
        rewritten = concat(
            regexp_extract(text, f"^[{SEPARATORS}]*", 0), array_join(kept, "")
        )
        cleaned = when(spans.isNull(), text).otherwise(rewritten)
        return restore_input_columns(
            self._marked(documents), documents, **{self.text_column: cleaned}
        )

    def _marked(
        self, documents: DataFrame, how: str = "left", **working: Column
    ) -> DataFrame:
        """The rows, joined with the ``spans`` and ``items`` of the contaminated documents."""
        key = document_key(self.id_column, self.text_column)
        hits = self._hits(
            documents.select(
                key.alias("document"), _tokenize(self.text_column).alias("words")
            )
        )
        items = sort_array(array_distinct(flatten(collect_set("items")))).alias("items")
        spans = sort_array(collect_list("span")).alias("spans")
        findings = stored(
            merge_spans(hits, items).groupBy("document").agg(spans, items)
        )
        return alias_input_columns(documents, document=key, **working).join(
            findings, "document", how
        )

    def _hits(self, texts: DataFrame) -> DataFrame:
        """Every verified occurrence of a window: its ``document``, ``start``, ``stop`` and ``items``."""
        items = self.benchmark.select("item_id", _tokenize("text").alias("words"))
        length = nullif(least(size("words"), lit(self.window_words)), lit(0))
        by_window = _explode_ngrams(items.withColumn("length", length)).groupBy(
            "window"
        )
        known = stored(by_window.agg(sort_array(collect_set("item_id")).alias("items")))
        counts = dict(known.groupBy(size("window")).count().collect())

        probes = _explode_ngrams(
            texts.withColumn(
                "length", explode(array_literal(list(counts), "array<int>"))
            )
        )
        if sum(counts.values()) <= self.max_broadcast_windows:
            hashes = broadcast(known.select(xxhash64("window").alias("hash")))
            probes = stored(
                probes.join(hashes, xxhash64("window") == col("hash"), "left_semi")
            )
        verified = lookup(
            probes, known, ["window"], deal_by=["document", "start"]
        ).filter("items IS NOT NULL")
        return verified.selectExpr(
            "document", "start", "start + size(window) AS stop", "items"
        ).distinct()


def _tokenize(text: str) -> Column:
    return extract_words(ascii_lower(text), WORD_PATTERN)


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    """Replace ``words`` and ``length`` by the ``start`` and the words of every ``window`` of that length."""
    last = size("words") - col("length")
    starts = rows.withColumn("start", explode(when(last >= 0, sequence(lit(0), last))))
    return starts.withColumn(
        "window", F.slice("words", col("start") + 1, col("length"))
    ).drop("words", "length")
