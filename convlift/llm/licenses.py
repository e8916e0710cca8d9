"""Detect the licence of each file in a collection of repositories, using only Spark SQL functions.

Licence files, and notices anywhere in other files, are matched against templates by the cosine similarity of sparse
TF-IDF vectors. A file without its own notice inherits the licence of the nearest ancestor directory that has one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    create_map,
    exists,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    map_values,
    map_zip_with,
    max_by,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from convlift.llm.frames import (
    bind,
    with_columns_computed_once,
    array_literal,
    literal_frame,
    restore_input_columns,
    alias_input_columns,
)
from convlift.llm.license_templates import (
    STOP_WORDS,
    NAME_CONTEXT_PATTERN,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from convlift.llm.text import text_or_empty, extract_words
from convlift.operators.joins import lookup
from convlift.runtime import get_shuffle_partitions
from convlift.sources.store import stored

# SPDX value for licence terms that were found but not recognised.
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)(^|/)(licen[cs]e|unlicense|copying)(-[a-z0-9]+(\.\d)?)*(\.(txt|md|rst|lesser))?$"
# Matches words and version numbers, ignoring any trailing ".0".
TERM_PATTERN = r"\p{L}+|(?<![\d.])\d+(\.[1-9]\d*)*|(?<=\p{L}\.)\d+(\.[1-9]\d*)*"
SENTENCE_END = r"(?<=[.!?;])\s+(?!\d)|\n"
# Matches a line that is blank or contains only punctuation, such as comment markers.
PARAGRAPH_END = r"\n[^\p{L}\d]*\n"


@dataclass(frozen=True)
class LicenseScanner:
    """Detect licences using templates, a context pattern for single-word names, and a cosine similarity threshold."""

    templates: Mapping[str, Sequence[str]] = field(default_factory=TEMPLATES.copy)
    name_cue: str = NAME_CONTEXT_PATTERN
    min_similarity: float = 0.65
    repository_column: str = "repository"
    path_column: str = "path"
    text_column: str = "text"

    def scan(self, files: DataFrame) -> DataFrame:
        """Add ``license``, ``license_similarity``, ``license_path`` (the declaring file) and ``license_inherited``.

        All four are null if no licence applies. If a file has several notices, the one sharing the most terms
        with its template is used. Multiple licence files in a directory are combined with ``AND``. An unmatched
        licence file is `UNRECOGNISED` and overrides the licences of ancestor directories. A null repository is
        treated as a separate repository, and a file with a null path inherits nothing.

        A notice is a line, a sentence, a paragraph or a run of paragraphs. Texts that cannot reach the similarity
        threshold for any template are filtered out before the shuffle. Ancestors are looked up once per directory.
        """
        repository = col(self.repository_column)
        path = col(self.path_column)
        file = struct(
            repository.alias("repository"),
            path.alias("path"),
            xxhash64(self.text_column).alias("hash"),
        )
        declared = self._own_findings(
            files.select(
                file.alias("file"), text_or_empty(self.text_column).alias("text")
            )
        )
        rows = alias_input_columns(files, file=file).withColumn(
            "place", _file_location(col("file"))
        )
        inherited = _resolve_inherited_licenses(
            rows.select("place"), declared.filter(_is_license_file(col("file")))
        )

        joined = lookup(rows, inherited, ["place"], deal_by=["file"]).join(
            declared, "file", "left"
        )
        finding = coalesce("own", "inherited")
        return restore_input_columns(
            joined,
            files,
            license=finding["license"],
            license_similarity=finding["similarity"],
            license_path=finding["path"],
            license_inherited=when(finding.isNotNull(), isnull("own")),
        )

    def _own_findings(self, files: DataFrame) -> DataFrame:
        """Return each ``file`` that declares a licence, with its best match in the ``own`` column."""
        is_license_file = _is_license_file(col("file"))
        index, default_idf = self._inverted_index(files.sparkSession)
        may_match = self._match_filter(index)
        lowercased = with_columns_computed_once(files, lowered=lower("text")).select(
            "file", col("lowered").alias("text")
        )
        candidates = stored(
            lowercased.filter(is_license_file | may_match(col("text"))).dropDuplicates(
                ["file"]
            )
        )

        num_partitions = get_shuffle_partitions(files.sparkSession)
        # The file key is never null, but a join would infer this filter on one branch and prevent shuffle reuse.
        partitioned = candidates.filter("file IS NOT NULL").repartition(
            num_partitions, "file"
        )
        segments = concat(split("text", SENTENCE_END), split("text", PARAGRAPH_END))
        license_segments = array_append(segments, col("text"))
        notice_segments = F.filter(segments, may_match)
        candidate_segments = array_distinct(
            when(is_license_file, license_segments).otherwise(notice_segments)
        )
        exploded = partitioned.select(
            "file", posexplode(candidate_segments).alias("passage", "text")
        )
        passages = exploded.withColumn("passage", array("passage")).unionByName(
            self._paragraph_runs(partitioned, index)
        )
        # All later grouping keys start with the file, so the many term rows need no further shuffle.
        matches = self._matches(
            passages.repartition(num_partitions, "file"), index, default_idf
        )

        rank_key = struct(
            col("license") != ALL_RIGHTS_RESERVED,
            "shared_terms",
            "similarity",
            "license",
        )
        best = matches.groupBy("file").agg(F.max(rank_key).alias("best"))
        findings = (
            candidates.select("file")
            .join(best, "file", "left")
            .filter(is_license_file | isnotnull("best"))
        )
        license_id = coalesce("best.license", lit(UNRECOGNISED)).alias("license")
        return stored(
            findings.select(
                "file", struct(license_id, "best.similarity", "file.path").alias("own")
            )
        )

    def _paragraph_runs(self, files: DataFrame, index: DataFrame) -> DataFrame:
        """Return the ``text`` of each multi-paragraph ``passage`` that may be a notice, anywhere in its ``file``.

        A candidate run covers enough of a template to match it, and its first and last paragraphs each contribute a
        term of that template. Runs may be any length. A paragraph starts at most one run per term, rather than one
        per later paragraph.
        """
        paragraphs = files.select(
            "file", split("text", PARAGRAPH_END).alias("paragraphs")
        )
        terms = _paragraph_terms(paragraphs).join(broadcast(index), "term")
        postings = terms.select(
            "file", col("paragraph").alias("last"), "term", inline("postings")
        )
        first = col("first")
        last = col("last")
        squared_weight = col("weight") ** 2

        by_term = Window.partitionBy("file", "template", "term").orderBy(last)
        neighbours = {
            "previous": lag(last, 1, -1).over(by_term),
            "next": lead(last, 1, 2**31 - 1).over(by_term),
        }
        coverage = F.sum(when(col("previous") < 0, squared_weight)).over(
            Window.partitionBy("file", "template")
        )
        candidates = (
            postings.withColumns(neighbours)
            .withColumn("held", coverage)
            .filter(col("held") >= self._least_share)
        )

        # A term adds coverage to every run that starts after its previous occurrence.
        new_terms = candidates.withColumn(
            "first", explode(sequence(col("previous") + 1, last))
        )
        by_run = Window.partitionBy("file", "template", "first").orderBy(last)
        first_repeated_by = F.max(when(first == last, col("next"))).over(by_run)
        cumulative = new_terms.withColumns(
            {
                "held": F.sum(squared_weight).over(by_run),
                "first_repeated_by": first_repeated_by,
            }
        )
        runs = cumulative.filter(
            (first < last)
            & (last < col("first_repeated_by"))
            & (col("held") >= self._least_share)
        )

        text = array_join(
            F.slice("paragraphs", first + 1, last - first + 1), "\n"
        ).alias("text")
        spans = runs.select("file", "first", "last").distinct()
        return spans.join(paragraphs.hint("merge"), "file").select(
            "file", array(first, last).alias("passage"), text
        )

    def _matches(
        self, passages: DataFrame, index: DataFrame, default_idf: float
    ) -> DataFrame:
        """Return the best-matching ``license`` for each ``file`` and ``passage`` that meets ``min_similarity``."""
        keys = ["file", "passage"]
        terms = _term_frequencies(passages, keys).join(broadcast(index), "term", "left")
        weighted = _normalize_weights(terms.fillna(default_idf, ["rarity"]), keys)
        weight_pairs = weighted.select(
            *keys, col("weight").alias("own_weight"), inline("postings")
        )
        cosine = F.round(F.sum(col("own_weight") * col("weight")), 9).alias(
            "similarity"
        )
        scores = weight_pairs.groupBy(*keys, "template", "license").agg(
            cosine, count("*").alias("shared_terms")
        )
        matches = scores.filter(col("similarity") >= self.min_similarity).groupBy(*keys)
        return matches.agg(
            F.max(struct("similarity", "shared_terms", "license")).alias("top")
        ).select("file", "top.*")

    def _inverted_index(self, spark: SparkSession) -> tuple[DataFrame, float]:
        """Return an index of each template ``term``, its ``rarity`` (IDF) and ``postings``, plus the unseen-term IDF.

        IDF is computed over the templates only, so they bound the index size and each file is scored independently.
        """
        texts = [
            (name, text)
            for name, variants in self.templates.items()
            for text in variants
        ]
        rows = [
            (template_id, name, text.lower())
            for template_id, (name, text) in enumerate(texts)
        ]
        templates = literal_frame(
            spark, rows, "template int, license string, text string"
        )
        idf = 1 + F.log(
            (1 + len(texts)) / (1 + count("*").over(Window.partitionBy("term")))
        )
        terms = _term_frequencies(templates, ["template", "license"]).withColumn(
            "rarity", idf
        )
        postings = collect_list(struct("template", "license", "weight")).alias(
            "postings"
        )
        index = (
            _normalize_weights(terms, ["template"])
            .groupBy("term", "rarity")
            .agg(postings)
        )
        return stored(index), 1 + log(1 + len(texts))

    @property
    def _least_share(self) -> float:
        """Minimum fraction of a template's squared weights that a match must cover, with a rounding tolerance.

        By the Cauchy-Schwarz inequality, cosine similarity is at most the square root of the passage's coverage.
        """
        return max(self.min_similarity - 1e-9, 0) ** 2

    def _match_filter(self, index: DataFrame) -> Callable[[Column], Column]:
        """Build a prefilter requiring minimum template coverage, or a single-word name and its context pattern.

        It has no false negatives. Coverage needs no term counts or vector norm, so it is computed within each row.
        """
        # Lookups in a map literal are linear scans, so put short, common terms first.
        entries = sorted(
            index.select("term", "postings").collect(),
            key=lambda row: (len(row.term), row.term),
        )
        term_counts = Counter(
            posting.template for _, postings in entries for posting in postings
        )
        names = [
            term
            for term, postings in entries
            if any(term_counts[posting.template] == 1 for posting in postings)
        ]
        coverage_by_term = {
            term: {
                posting.template: posting.weight**2
                for posting in postings
                if term_counts[posting.template] > 1
            }
            for term, postings in entries
        }
        coverage_map = array_literal(
            [coverage_by_term], "array<map<string, map<string, double>>>"
        )[0]
        # Terms contain only letters, digits, dots and spaces. Inlining them in one SQL string takes a single JVM call.
        vocabulary = ", ".join(f"'{term}'" for term in coverage_by_term)
        in_vocabulary = expr(f"term -> term IN ({vocabulary})")

        def add_coverage(acc: Column, term: Column) -> Column:
            return map_zip_with(
                acc,
                coverage_map[term],
                lambda _, left, right: coalesce(left + right, left, right),
            )

        def may_match(text: Column) -> Column:
            def has_required_terms(terms: Column) -> Column:
                totals = aggregate(
                    terms, create_map().cast("map<string, double>"), add_coverage
                )
                has_license_name = exists(
                    terms, lambda term: term.isin(names)
                ) & text.rlike(self.name_cue)
                return (
                    exists(
                        map_values(totals),
                        lambda coverage: coverage >= self._least_share,
                    )
                    | has_license_name
                )

            known_terms = call_function(
                "filter", bind(_tokenize(text), _with_bigrams), in_vocabulary
            )
            return bind(array_distinct(known_terms), has_required_terms)

        return may_match


def _tokenize(text: Column | str) -> Column:
    return F.filter(
        extract_words(text, TERM_PATTERN), lambda word: ~word.isin(STOP_WORDS)
    )


def _with_bigrams(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return concat(words, array_compact(bigrams))


def _paragraph_terms(files: DataFrame) -> DataFrame:
    """Return the distinct terms per ``file`` and ``paragraph``. A bigram across paragraphs belongs to the later one."""
    paragraphs = files.select(
        "file", posexplode("paragraphs").alias("paragraph", "text")
    )
    tokenized = paragraphs.select("file", "paragraph", _tokenize("text").alias("words"))
    preceding_rows = (
        Window.partitionBy("file")
        .orderBy("paragraph")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_word = F.last(try_element_at("words", lit(-1)), ignorenulls=True).over(
        preceding_rows
    )
    with_boundary_bigram = tokenized.withColumn(
        "bridge", concat(previous_word, lit(" "), get("words", 0))
    )
    terms = array_distinct(array_append(_with_bigrams(col("words")), col("bridge")))
    return with_boundary_bigram.select(
        "file", "paragraph", explode(terms).alias("term")
    )


def _term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the log-scaled ``frequency`` of each unigram and bigram per key. ``text`` must be lowercase."""
    terms = texts.select(
        *keys, explode(bind(_tokenize("text"), _with_bigrams)).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(count("*"))).alias("frequency"))


def _normalize_weights(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    weight = col("frequency") * col("rarity")
    return terms.withColumn(
        "weight", weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
    )


def _is_license_file(file: Column) -> Column:
    return text_or_empty(file["path"]).rlike(LICENSE_FILE_PATTERN)


def _file_location(file: Column) -> Column:
    """Return a struct of the file's repository and the components of its directory path."""
    parts = F.filter(
        split(regexp_replace(file["path"], "[^/]*$", ""), "/"),
        lambda part: ~part.isin("", "."),
    )
    return struct(file["repository"].alias("repository"), parts.alias("directories"))


def _resolve_inherited_licenses(
    locations: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return each directory (``place``) at or below a licence file, with the nearest licence as ``inherited``."""
    license_expr = array_join(sort_array(collect_set("own.license")), " AND ").alias(
        "license"
    )
    finding = struct(
        license_expr,
        F.min("own.similarity").alias("similarity"),
        F.min("own.path").alias("path"),
    )
    declared = license_files.groupBy(_file_location(col("file")).alias("ancestor")).agg(
        finding.alias("inherited")
    )

    directories = col("place.directories")
    depths = explode(sequence(lit(0), array_size(directories))).alias("depth")
    ancestor = struct(
        "place.repository", F.slice(directories, 1, col("depth")).alias("directories")
    )
    ancestors = (
        stored(locations.distinct())
        .select("place", depths)
        .withColumn("ancestor", ancestor)
    )
    licensed = lookup(ancestors, stored(declared), ["ancestor"]).filter(
        "inherited IS NOT NULL"
    )
    return stored(
        licensed.groupBy("place").agg(max_by("inherited", "depth").alias("inherited"))
    )
