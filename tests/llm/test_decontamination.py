import pytest

from convlift.llm import jobs, jobs_sql
from convlift.llm.decontamination import Decontaminator
from convlift.runtime import create_small_dataframe
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    run_statement,
    with_conflicting_columns,
)
from tests.support import assert_same_table, get_physical_plan, collect_sorted_rows

BENCHMARK_ITEMS = [
    (10, "One two three four"),
    (9, "three FOUR five"),
    (2, "Écho"),
    (None, "no id"),
    (3, None),
    (4, "?!"),
]
TEXTS = [
    (1, "«Keep» ONE, two-three\nfour five! This too."),
    (2, "one two four three, écho, onetwo three"),
    (3, "... Écho; Écho and no_id"),
    (4, None),
    (None, "one two three"),
]


def make_decontaminator(spark, **options):
    return Decontaminator(
        create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id bigint, text string"),
        window_words=3,
        **options,
    )


def assert_job_matches_sql(spark, data_dir):
    overlap_df = jobs.benchmark_overlap(spark, data_dir)
    assert "Python" not in get_physical_plan(overlap_df)
    assert_same_table(
        overlap_df,
        run_statement(jobs_sql.BENCHMARK_OVERLAP, data_dir, "documents", "benchmark"),
    )


@pytest.mark.parametrize("max_broadcast_windows", [100, 0])
def test_merges_matching_spans_and_reports_item_ids(
    spark, as_if_large, max_broadcast_windows
):
    docs_df = with_conflicting_columns(documents(spark, TEXTS + TEXTS[:1]), "n_words")
    rows = (
        make_decontaminator(spark, max_broadcast_windows=max_broadcast_windows)
        .annotate(docs_df)
        .collect()
    )
    assert sorted(
        (row.doc_id or 5, row.n_words, row.hit_spans, row.item_ids) for row in rows
    ) == [
        *[(1, 8, [(1, 6)], [9, 10])] * 2,
        (2, 7, [], []),
        (3, 5, [(0, 2), (3, 5)], [2]),
        (4, 0, [], []),
        (5, 3, [(0, 3)], [10]),
    ]
    assert_conflicting_columns_preserved(rows[0])


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = documents(spark, TEXTS)
    cleaned = dict(
        collect_sorted_rows(
            make_decontaminator(spark).remove_spans(docs_df), "doc_id", "text"
        )
    )
    assert cleaned == {
        1: "«Keep» This too.",
        2: TEXTS[1][1],
        3: "... and ",
        4: None,
        None: "",
    }
    assert collect_sorted_rows(
        make_decontaminator(spark).drop_documents(docs_df)
    ) == collect_sorted_rows(docs_df.filter("doc_id IN (2, 4)"))


def test_finds_match_at_end_of_very_long_text(spark):
    docs_df = documents(spark, [(1, "word " * 500_000 + "one two three")])
    assert collect_sorted_rows(
        make_decontaminator(spark).annotate(docs_df), "hit_spans"
    ) == [([(500_000, 500_003)],)]


def test_matches_sql_on_sample_data(spark, small_data):
    assert_job_matches_sql(spark, small_data)


def test_matches_sql_on_edge_cases(spark, as_if_large, corpus_folder):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (11, generate_text(9007)[50:300].upper()),
        (100, generate_text(9007)[:200]),
        (12, "école"),
        (13, "one"),
    ]
    assert_job_matches_sql(
        spark,
        corpus_folder(
            [row for row in edge_case_documents() if row[0] != 9008] + TEXTS, items
        ),
    )
