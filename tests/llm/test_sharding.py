import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest

from convlift.llm import jobs, sharding
from convlift.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import (
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
)


def make_documents(spark, count, text_expr="string(id)"):
    return spark.range(count).selectExpr("id AS doc_id", f"{text_expr} AS text")


def reference_shard_assignment(df, ring):
    """Assign rows sequentially using consistent hashing with bounded loads, skipping the nodes of full shards."""
    hashed_rows = df.selectExpr(
        "xxhash64(text)", "xxhash64(doc_id)", "doc_id"
    ).collect()
    group_sizes = Counter(row[0] for row in hashed_rows)
    capacities = ring.capacities(len(hashed_rows))
    loads = Counter()
    for text_hash, _, doc_id in sorted(
        hashed_rows, key=lambda row: (group_sizes[row[0]] == 1, row)
    ):
        start = bisect_left(ring.nodes, (text_hash, 0))
        shard = next(
            shard
            for _, shard in ring.nodes[start:] + ring.nodes
            if loads[shard] < capacities[shard]
        )
        yield doc_id, shard, loads[shard]
        loads[shard] += 1


def assert_balanced_and_contiguous(rows, num_shards):
    loads = Counter(row.shard for row in rows)
    assert {loads[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        -(-len(rows) // num_shards),
    }
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in loads for slot in range(loads[shard])
    }


@pytest.mark.parametrize("ring", [HashRing(8), HashRing(5, virtual_nodes=3, slack=0.1)])
def test_matches_sequential_assignment_with_hot_key(spark, as_if_large, ring):
    docs_df = make_documents(
        spark, 3001, "if(id % 3 = 0, 'same', if(id < 400, string(id % 50), 'x' || id))"
    )
    sharded_df = assign_shards(docs_df, ring)
    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot") == sorted(
        reference_shard_assignment(docs_df, ring)
    )
    assert get_max_partition_fraction(sharded_df) < 0.2
    assert "Python" not in get_physical_plan(sharded_df)


def test_colocates_duplicates_and_moves_few_rows_when_adding_shard(spark):
    docs_df = make_documents(spark, 9000, "string(if(id < 900, id % 100, id))")
    before, after = (
        collect_sorted_rows(
            assign_shards(docs_df, HashRing(num_shards)), "doc_id", "text", "shard"
        )
        for num_shards in (8, 9)
    )
    assert len({(text, shard) for _, text, shard in before}) == len(
        {text for _, text, _ in before}
    )
    assert 1 / 9 <= sum(old != new for old, new in zip(before, after)) / 9000 < 0.2


def test_spreads_slot_assignment_for_duplicate_rows_across_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_REPEATS_PER_TASK", 100)
    docs_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, null, id) AS doc_id", "string(doc_id) AS text", "id AS place"
    )
    sharded_df = assign_shards(
        with_conflicting_columns(docs_df, "row", "repeats"), HashRing(8)
    )
    assignments = sharded_df.select("place", "shard", "slot").collect()
    assert sorted(row.place for row in assignments) == list(range(3000))
    assert_balanced_and_contiguous(assignments, 8)
    assert get_max_partition_fraction(sharded_df) < 0.2


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = assign_shards(
        with_conflicting_columns(documents(spark, edge_case_documents()), "Shard"),
        HashRing(3),
    ).collect()
    assert len(rows) == len(edge_case_documents())
    assert_balanced_and_contiguous(rows, 3)
    assert_conflicting_columns_preserved(rows[0])


def test_job_reports_sizes_and_checksums(spark, corpus_folder):
    rows = jobs.document_shards(
        spark, corpus_folder([(1, "é"), (2, None), (3, "")])
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (1, 3, zlib.crc32("é".encode())),
        (2, 1, 0),
        (3, 1, 0),
    ]
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
    assert_balanced_and_contiguous(rows, 8)


def test_writes_part_files_in_slot_order(spark, as_if_large, tmp_path):
    write_shards(
        spark.range(500).selectExpr("int(id % 2) AS shard", "249 - id div 2 AS slot"),
        str(tmp_path / "out"),
    )
    part_files = sorted((tmp_path / "out/shard=1").glob("part-*"))
    assert len(part_files) > 1
    assert [
        slot
        for path in part_files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ] == list(range(250))
