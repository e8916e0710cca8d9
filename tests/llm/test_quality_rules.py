import random
from collections import Counter
from math import log2, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from convlift.llm import jobs
from convlift.llm.quality_rules import COUNT_COLUMNS, QualityRules
from convlift.llm.text_counts import character_counts, jensen_shannon_distance
from convlift.runtime import create_small_dataframe
from convlift.sources.store import stored
from tests.llm.corpora import (
    RARE_WORDS,
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, get_test_data_dir


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def judge(spark):
    """Return a rule evaluator fitted on a corpus where a third of the English texts are identical synthetic spam."""
    rows = [
        (seed, generate_text(seed, 400, language), language)
        for seed in range(40)
        for language in ("en", "de")
    ]
    rules = QualityRules()
    corpus_df = documents(spark, rows + [(0, "BUY NOW $$$ " * 200)] * 20)
    common_words = rules.common_words(corpus_df)
    references = rules.fit_references(rules.measure(corpus_df, common_words))
    return lambda docs_df: rules.judge(rules.measure(docs_df, common_words), references)


def test_counts_match_brute_force(spark, as_if_large, judge):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<|>\r\n"], [9, 5, 2, 1], k=size))
        for size in range(120)
    ]
    rows = [
        *enumerate(random_texts),
        (200, generate_text(1, 500) * 200),
        *edge_case_documents(),
    ]
    results = judge(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert tuple(
            row[name] for name in (*COUNT_COLUMNS, "base_failed")
        ) == reference_quality_counts(row.text)
        assert row.kept in (False, not row.base_failed)
    assert_conflicting_columns_preserved(results[0])


def test_rejects_divergent_texts_unless_short(spark, judge):
    words = generate_text(100, 400).split()
    cases = [
        (generate_text(100, 400), "en", True),
        (generate_text(101, 9000, "de"), "de", True),
        (generate_text(102, 400, "de"), "en", False),
        (generate_text(102, 30, "de"), "en", True),
        (generate_text(102, 400, "de"), None, True),
        (generate_text(102, 400, "de"), "xx", True),
        (" ".join(RARE_WORDS[:400]), "en", False),
        (" | ".join(words), "en", False),
        (" ".join(words).upper(), None, False),
        (" ".join(f"{word} {i}" for i, word in enumerate(words)), "xx", False),
    ]
    result_df = judge(
        documents(spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)])
    )
    assert collect_sorted_rows(result_df, "doc_id", "base_failed", "kept") == [
        (doc_id, False, case[2]) for doc_id, case in enumerate(cases)
    ]
    plan = get_physical_plan(result_df.filter("kept"))
    assert (
        "Python" not in plan
        and "hashpartitioning" not in plan
        and plan.count("regexp_extract_all") == 1
    )


def test_reference_distributions_are_per_language_medians(spark):
    rows = [
        (seed, generate_text(seed, 300, language), language)
        for seed in range(12)
        for language in ("en", "de")
    ]
    rows += [(20, generate_text(20, 300), "en")] * 6 + [
        (seed, generate_text(seed, 300), None) for seed in range(5)
    ]
    rules = QualityRules()
    corpus_df = documents(
        spark, [*rows, (30, generate_text(30, 300), "rare"), (31, "TOO SHORT", "en")]
    )
    metrics_df = rules.measure(corpus_df, rules.common_words(corpus_df))
    long_texts = metrics_df.filter("n_words >= 200").collect()
    references_df = rules.fit_references(metrics_df).languages
    assert collect_sorted_rows(references_df, "language", "documents") == [
        ("", 5),
        ("de", 12),
        ("en", 18),
    ]
    for reference in references_df.collect():
        for kind in ("character", "word") if reference.language else ("character",):
            histograms = [
                row[f"{kind}_histogram"]
                for row in long_texts
                if (row.lang or "") == reference.language
            ]
            medians = np.median(np.round(histograms, 4), axis=0)
            assert reference[f"{kind}_shares"] == pytest.approx(medians / medians.sum())


def test_language_with_few_long_texts_pools_texts_passing_base_rules(spark):
    clean_texts = [generate_text(seed, 60 + 3 * seed) for seed in range(40)] + [
        generate_text(40, 300),
        generate_text(41, 30),
    ]
    # Synthetic low-quality texts: keyword stuffing, which passes the base rules, and two texts that fail them.
    texts = [
        *clean_texts,
        " ".join(RARE_WORDS[:150]),
        "BUY NOW $$$ " * 200,
        "TOO SHORT",
    ]
    rules = QualityRules()
    corpus_df = documents(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    metrics_df = stored(rules.measure(corpus_df, rules.common_words(corpus_df)))
    references = rules.fit_references(metrics_df)
    results = rules.judge(metrics_df, references).collect()
    assert {row.text for row in results if row.kept} == set(clean_texts)
    assert all(
        (row.word_distance is not None) == (row.n_words >= 50) for row in results
    )

    passing_rows, (reference,) = [
        row for row in results if not row.base_failed
    ], references.languages.collect()
    assert reference.documents == len(passing_rows) == len(clean_texts) + 1
    for kind in ("character", "word"):
        histograms, lengths = zip(
            *((row[f"{kind}_histogram"], row[f"n_{kind}s"]) for row in passing_rows)
        )
        assert reference[f"{kind}_shares"] == pytest.approx(
            np.average(histograms, axis=0, weights=lengths)
        )


def test_counts_characters_by_class(spark):
    counts = character_counts(lit("aé中 ÉZ\n12.!?#-\U0001f600"), lit(13))
    assert spark.range(1).select(counts).first()[0] == [2, 3, 2, 2, 1, 2, 1, 2]


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
        ([1.0, 0.0], [None, None]),
    ]
    pairs_df = create_small_dataframe(spark, pairs, "p array<double>, q array<double>")
    partial_overlap_distance = sqrt(-0.75 * log2(0.75) - 0.25 * log2(0.25) - 0.5)
    distances = [
        row[0]
        for row in pairs_df.select(
            jensen_shannon_distance(col("p"), col("q"))
        ).collect()
    ]
    assert distances == [
        0,
        pytest.approx(1),
        pytest.approx(partial_overlap_distance),
        None,
    ]


def test_rule_results_match_sample_labels(spark):
    data_dir = get_test_data_dir("sf0.01")
    labelled_df = jobs.rule_verdicts(spark, data_dir).join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = labelled_df.filter("NOT base_failed").collect()
    assert sum(row.kept == row.quality for row in rows) > 0.98 * len(rows)
