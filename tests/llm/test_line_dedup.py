import random

from convlift.llm import jobs, jobs_sql
from convlift.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    run_statement,
    with_conflicting_columns,
)
from tests.support import assert_same_table


def assert_job_matches_sql(spark, data_dir):
    expected = run_statement(jobs_sql.DEDUPLICATED_LINES, data_dir, "documents")
    assert_same_table(jobs.deduplicated_lines(spark, data_dir), expected)


def test_keeps_first_occurrence_and_merges_removed_spans(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (2, "x\n a\r\n\nb\nc\nd\ny\nb\nc\nd", "x\ny", [(1, 6), (7, 10)]),
        (3, "a\nb\nz", "a\nb\nz", []),
        (4, "p\nq\nr\ns\np\nq\nr\n", "p\nq\nr\ns\n", [(4, 7)]),
        (5, None, None, []),
        (6, "", "", []),
        (None, "a\nb\nc", "", [(0, 3)]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "removed_spans"
    )
    rows = sorted(
        remove_repeated_lines(docs_df).collect(), key=lambda row: row.doc_id or 9
    )
    assert [(row.text, row.removed_spans) for row in rows] == [
        case[2:] for case in cases
    ]
    assert_conflicting_columns_preserved(rows[0])


def test_matches_sql_on_sample_data(spark, small_data):
    assert_job_matches_sql(spark, small_data)


def test_matches_sql_on_edge_cases_and_high_frequency_windows(
    spark, as_if_large, corpus_folder
):
    rng = random.Random(0)
    rows = [
        (doc_id, "\n".join(rng.choices(["", *"abcdefghijkl"], k=9)) + "\nx\ny\nz")
        for doc_id in range(600)
    ]
    long_doc = (700, "\n".join(f"{line}\nx\ny\nz" for line in range(20_000)))
    assert_job_matches_sql(
        spark, corpus_folder([*rows, long_doc, *edge_case_documents()])
    )
