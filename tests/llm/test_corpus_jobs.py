from collections import Counter

import pytest

import corpus_pipeline
from convlift.llm import jobs
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table
from tests.test_lost_executors import simulate_executor_loss

JOBS = [
    jobs.document_shards,
    jobs.source_mix,
    jobs.document_quality,
    jobs.near_duplicate_classes,
    jobs.deduplicated_lines,
    jobs.archived_pages,
    jobs.benchmark_overlap,
    jobs.rule_verdicts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(spark, corpus_folder, job):
    assert job(spark, corpus_folder()).collect() == []


@pytest.mark.parametrize("job", [jobs.document_shards, jobs.source_mix])
def test_recomputes_same_result_after_executor_loss(spark, small_data, job):
    result_df = job(spark, small_data)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result_df, expected)


def test_each_stage_transforms_previous_stage_output(spark, corpus_folder, store):
    clean = [
        (doc_id, generate_text(doc_id), "en", "abc"[doc_id % 3]) for doc_id in range(90)
    ]
    low_quality = [
        (doc_id, generate_text(doc_id).upper().replace(" ", "!! "))
        for doc_id in range(100, 130)
    ]
    duplicates = [
        (200, generate_text(0)),
        (201, generate_text(300, 4000)),
        (202, generate_text(300, 4000) + " more"),
    ]
    contaminated = (300, generate_text(301) + " " + generate_text(302, 30))
    labels = [(doc_id, int(doc_id < 100), 0) for doc_id in range(0, 130, 2)]
    data_dir = corpus_folder(
        [*clean, *low_quality, *duplicates, contaminated, *edge_case_documents()],
        [(1, generate_text(302, 30))],
        labels,
    )

    input_df = docs_df = with_conflicting_columns(
        jobs.read_corpus_table(spark, data_dir, "documents"), "kept", "size"
    )
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = store.write_table(name, stage(spark, docs_df, data_dir))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    tracked_ids = set(range(1000))
    dropped_ids = [
        (before.keys() - after.keys()) & tracked_ids
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids[:3] == [set(range(100, 130)), {200, 202}, {300}]
    assert (id_counts[1][9007], id_counts[2][9007]) == (3, 1)
    assert max(id_counts[4][doc_id] for doc_id in tracked_ids) == 3
    assert id_counts[5] == id_counts[4] and docs_df.columns == [
        *input_df.columns,
        "shard",
        "slot",
    ]
    assert_conflicting_columns_preserved(docs_df.first())
