"""Document quality rules based on distribution divergence, using only Spark SQL functions.

Prose in a given language has a typical distribution of character classes and common words. Navigation menus,
all-caps text, symbol noise and keyword stuffing deviate from it. Each document's character and word histograms
are compared with the reference distributions for its language using Jensen-Shannon distance.

Only `QualityRules.common_words` and `QualityRules.measure` read the text column, and neither shuffles it. Fitting
references and evaluating rules need only the metrics, so a corpus used as its own reference is measured once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    percentile,
    posexplode,
    rint,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from convlift.llm import text_counts
from convlift.llm.frames import (
    with_columns_computed_once,
    array_literal,
    own_column,
    restore_input_columns,
    alias_input_columns,
)
from convlift.llm.text import text_or_empty, extract_words
from convlift.llm.text_counts import (
    CHARACTER_CLASSES,
    normalize_histogram,
    jensen_shannon_distance,
)
from convlift.operators.joins import lookup
from convlift.sources.store import stored

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = ("base_failed", "kept", "character_distance", "word_distance")


@dataclass(frozen=True, eq=False)
class ReferenceDistributions:
    """Reference histograms that documents are compared against.

    ``languages`` has one row per ``language`` with its ``word_shares`` and ``character_shares``. ``any_language``
    is the fallback character distribution for all other documents.
    """

    languages: DataFrame
    any_language: list[float | None]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for the character and word distances.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them fall in repeated n-grams of ``repeat_window`` words. Below its minimum text length, a distance is null
    and the check passes. Otherwise the threshold allows for sampling noise, which adds about
    ``bins / (5.5 * length)`` to the squared distance; ``noise_allowance`` is the multiplier on ``bins / length``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    word_bins: int = 16
    max_character_distance: float = 0.17
    min_characters_for_distance: int = 100
    max_word_distance: float = 0.25
    min_words_for_distance: int = 50
    noise_allowance: float = 0.4
    id_column: str = "doc_id"
    language_column: str = "lang"
    text_column: str = "text"

    def common_words(self, documents: DataFrame) -> DataFrame:
        """Return hashes of the ``word_bins`` most frequent words per ``language``, skipping null or empty languages."""
        words = documents.select(
            self._language(), explode(extract_words(self.text_column))
        ).toDF("language", "word")
        counts = (
            words.filter("language != ''")
            .groupBy("language", xxhash64("word").alias("hash"))
            .count()
        )
        # Spark applies the top-k limit in each task before the shuffle, so no task receives a full vocabulary.
        rank = row_number().over(
            Window.partitionBy("language").orderBy(desc("count"), "hash")
        )
        top_words = (
            counts.withColumn("rank", rank)
            .filter(col("rank") <= self.word_bins)
            .groupBy("language")
        )
        return stored(
            top_words.agg(sort_array(collect_list("hash")).alias("common_words"))
        )

    def measure(self, documents: DataFrame, common_words: DataFrame) -> DataFrame:
        """Add `COUNT_COLUMNS`, ``n_characters``, and the normalized ``character_histogram`` and ``word_histogram``.

        The word histogram has one bin per common word plus one for all other words. It is null for languages
        with no common words.
        """
        text = text_or_empty(own_column(documents, self.text_column))
        hashed = with_columns_computed_once(
            self._by_language(documents, common_words).withColumn(
                "words", extract_words(text)
            ),
            hashes=transform("words", lambda word: xxhash64(word)),
            word_chars=F.length(concat_ws("", "words")).cast("bigint"),
        )
        n_words = size("hashes")
        other_counts = [
            array_size(array_remove("hashes", get("common_words", i)))
            for i in range(self.word_bins)
        ]
        word_counts = concat(
            "common_counts", array(n_words - text_counts.total(col("common_counts")))
        )
        metrics = with_columns_computed_once(
            hashed.withColumn(
                "common_counts",
                array(*(n_words - coalesce(n, n_words) for n in other_counts)),
            ),
            n_words=n_words.cast("bigint"),
            n_characters=F.length(text),
            n_dup_lines=text_counts.count_duplicate_lines(text),
            n_repeat_words=text_counts.count_repeated_words(
                col("hashes"), self.repeat_window
            ),
            character_counts=text_counts.character_counts(text, col("word_chars")),
            word_histogram=when(
                isnotnull("common_words"), normalize_histogram(word_counts)
            ),
        )
        char_counts = col("character_counts")
        metrics = metrics.withColumn(
            "n_symbols", char_counts[CHARACTER_CLASSES.index("symbol")]
        )
        return restore_input_columns(
            metrics,
            documents,
            *COUNT_COLUMNS,
            "n_characters",
            "word_histogram",
            character_histogram=normalize_histogram(char_counts),
        )

    def fit_references(
        self, metrics: DataFrame, *, min_words: int = 200, min_documents: int = 5
    ) -> ReferenceDistributions:
        """Fit reference distributions per language from the median proportion of each bin.

        Medians need no labels: they are robust to junk and duplicates that make up less than half of a language.
        Proportions are rounded to four decimals and counted in parallel, so each median reads at most 10,001
        counts regardless of how many documents the language has.

        Most bins are empty in short documents, which would bias the median, so it requires ``min_documents``
        documents of at least ``min_words`` words. A language with fewer falls back to the pooled counts of all its
        documents that pass the base rules. The fallback also requires ``min_documents`` documents, so that a
        document is not compared only against itself.
        """
        n_words = col("n_words")
        n_classes = len(CHARACTER_CLASSES)
        is_long = n_words >= min_words
        passes_base = ~self._fails_base_rules(n_words, col("n_repeat_words"))
        bins = posexplode(
            concat("character_histogram", coalesce("word_histogram", array()))
        )
        proportions = metrics.filter(is_long | passes_base).select(
            self._language().alias("language"),
            "n_words",
            "n_repeat_words",
            "n_characters",
            bins.alias("bin", "share"),
        )
        count = rint(
            col("share")
            * when(col("bin") < n_classes, col("n_characters")).otherwise(n_words)
        )
        counts = proportions.groupBy(
            "language", "bin", when(is_long, F.round("share", 4)).alias("long_share")
        ).agg(
            count_if(is_long).alias("long_texts"),
            count_if(passes_base).alias("passing_texts"),
            F.sum(when(passes_base, count)).alias("pooled"),
        )
        has_median = F.sum("long_texts") >= min_documents
        median = percentile("long_share", 0.5, col("long_texts"))
        bin_values = counts.groupBy("language", "bin").agg(
            when(has_median, median).otherwise(F.sum("pooled")).alias("height"),
            when(has_median, F.sum("long_texts"))
            .otherwise(F.sum("passing_texts"))
            .alias("documents"),
        )

        ordered_bins = sort_array(collect_list(struct("bin", "height")))["height"]
        distributions = bin_values.groupBy("language").agg(
            normalize_histogram(
                F.slice(ordered_bins, n_classes + 1, self.word_bins + 1)
            ).alias("word_shares"),
            normalize_histogram(F.slice(ordered_bins, 1, n_classes)).alias(
                "character_shares"
            ),
            F.max("documents").alias("documents"),
        )
        languages = stored(distributions.filter(col("documents") >= min_documents))
        weighted_sums = [
            F.sum(col("character_shares")[i] * col("documents"))
            for i in range(n_classes)
        ]
        return ReferenceDistributions(
            languages,
            languages.agg(normalize_histogram(array(*weighted_sums))).first()[0],
        )

    def judge(
        self, metrics: DataFrame, references: ReferenceDistributions
    ) -> DataFrame:
        """Evaluate the quality rules and add `RESULT_COLUMNS`.

        ``metrics`` must have been computed with the same common words as the references. Null text has no words
        and fails the base rules. A document whose language is null or has no reference is compared on characters
        only. If there are no references at all, only the base rules apply.
        """
        metric_col = partial(own_column, metrics)
        n_chars = metric_col("n_characters")
        n_words = metric_col("n_words")
        char_reference = coalesce(
            "character_shares", array_literal(references.any_language, "array<double>")
        )
        char_distance = jensen_shannon_distance(
            metric_col("character_histogram"), char_reference
        )
        word_distance = jensen_shannon_distance(
            metric_col("word_histogram"), col("word_shares")
        )
        with_distances = with_columns_computed_once(
            self._by_language(metrics, references.languages),
            character_distance=when(
                n_chars >= self.min_characters_for_distance, char_distance
            ),
            word_distance=when(n_words >= self.min_words_for_distance, word_distance),
        )

        def is_outlier(
            distance_column: str, threshold: float, n_bins: int, length: Column
        ) -> Column:
            max_squared_distance = threshold**2 + try_divide(
                lit(self.noise_allowance * n_bins), length
            )
            return coalesce(
                col(distance_column) ** 2 > max_squared_distance, lit(False)
            )

        failed = self._fails_base_rules(n_words, metric_col("n_repeat_words"))
        char_outlier = is_outlier(
            "character_distance",
            self.max_character_distance,
            len(CHARACTER_CLASSES),
            n_chars,
        )
        word_outlier = is_outlier(
            "word_distance", self.max_word_distance, self.word_bins + 1, n_words
        )
        return restore_input_columns(
            with_distances.withColumns(
                {"base_failed": failed, "kept": ~(failed | char_outlier | word_outlier)}
            ),
            metrics,
            *RESULT_COLUMNS,
        )

    def _fails_base_rules(self, n_words: Column, n_repeat_words: Column) -> Column:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )

    def _language(self) -> Column:
        return text_or_empty(self.language_column)

    def _by_language(self, documents: DataFrame, lookup_table: DataFrame) -> DataFrame:
        aliased = alias_input_columns(
            documents, id=self.id_column, language=self._language()
        )
        return lookup(aliased, lookup_table, ["language"], deal_by=["id"])
