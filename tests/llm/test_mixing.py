from collections import Counter, defaultdict
from functools import partial
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from convlift.llm import jobs
from convlift.llm.mixing import Mixture, mix_corpus, plan_mix
from convlift.runtime import run_concurrently, create_small_dataframe
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    split_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

MIXTURE = Mixture({"0": 1, "1": 3, "2": 9, None: 0.01})


def make_skewed_documents(spark, num_partitions=4):
    """Create documents of 1 to 199 words. Source 0 has over half of them; source 2 has too few for its weight."""
    source_expr = "CASE WHEN id % 20 < 12 THEN '0' WHEN id % 20 < 17 THEN '1' WHEN id % 20 = 17 THEN '2' END AS source"
    df = spark.range(2000, numPartitions=num_partitions)
    return df.selectExpr(
        "id AS doc_id", "repeat('w ', int(1 + id * 37 % 199)) AS text", source_expr
    )


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.collect():
        groups[row.source].append(row)
    return groups


def redistribute_targets(sources):
    sizes = [size for size, _ in sources]
    targets, uncapped = [3.0 * size for size in sizes], set(range(len(sizes)))
    while uncapped:
        remaining = sum(sizes) - sum(
            3 * sizes[i] for i in range(len(sizes)) if i not in uncapped
        )
        allocations = {
            i: remaining * sources[i][1] / sum(sources[j][1] for j in uncapped)
            for i in uncapped
        }
        if not (over_cap := {i for i in uncapped if allocations[i] > 3 * sizes[i]}):
            return [allocations.get(i, target) for i, target in enumerate(targets)]
        uncapped -= over_cap
    return targets


# Ten examples, each a batch of ten cases that run concurrently.
@settings(deadline=None, max_examples=10)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), max_size=8),
        min_size=10,
        max_size=10,
    )
)
def test_targets_match_iterative_redistribution(spark, cases):
    def assert_targets_match(sources):
        targets_df = MIXTURE.with_targets(
            create_small_dataframe(
                spark, sources, "source_size bigint, weight int"
            ).coalesce(1)
        )
        assert [row.target for row in targets_df.collect()] == pytest.approx(
            redistribute_targets(sources), abs=1e-9
        )

    run_concurrently(
        spark, [partial(assert_targets_match, sources) for sources in cases], len(cases)
    )


def test_length_weighted_rates_and_copy_counts_approximate_targets(spark):
    plan_df = plan_mix(make_skewed_documents(spark), MIXTURE)
    assert "hashpartitioning" not in get_physical_plan(plan_df)
    groups = group_by_source(plan_df)
    assert {row.copies for row in groups.pop("2")} == {3}
    for rows in groups.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-6
        )
        multipliers = [log(row.rate) / row.size for row in rows if row.rate < 3]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in rows)
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= 5


def test_zero_length_power_gives_uniform_rate_per_source(spark):
    groups = group_by_source(
        plan_mix(
            make_skewed_documents(spark),
            Mixture({"0": 1, "1": 1}, budget=0.5, length_power=0),
        )
    )
    assert all(
        row.rate == pytest.approx(row.target / row.source_size)
        for row in groups["0"] + groups["1"]
    )
    assert {(row.copies, row.target) for row in groups["2"] + groups[None]} == {
        (0, None)
    }


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, as_if_large):
    planned_copies = Counter(
        dict(
            collect_sorted_rows(
                plan_mix(make_skewed_documents(spark, 1), MIXTURE), "doc_id", "copies"
            )
        )
    )
    mixed_df = mix_corpus(make_skewed_documents(spark, 7), MIXTURE)
    assert mixed_df.columns == ["doc_id", "text", "source"]
    assert Counter(row.doc_id for row in mixed_df.collect()) == +planned_copies


def test_skewed_high_cardinality_sources_meet_targets_without_broadcast(
    spark, as_if_large
):
    source_expr = "IF(id % 3 = 0, 'hot', string(id % 3001)) AS source"
    docs_df = spark.range(18_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(1 + id * 37 % 199)) AS text", source_expr
    )
    plan_df = plan_mix(docs_df, jobs.build_round_robin_mixture(docs_df))
    assert "Broadcast" not in get_physical_plan(plan_df)
    groups = group_by_source(plan_df.drop("text")).values()
    assert len(groups) == 3002
    assert sum(rows[0].target for rows in groups) == pytest.approx(
        sum(rows[0].source_size for rows in groups)
    )
    for rows in groups:
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-6
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )


def test_weights_table_sums_duplicates_and_treats_null_as_zero(spark):
    rows = [("0", 1.0), ("0", 2.0), ("1", 1.0), ("2", None), ("absent", 7.0)]
    groups = group_by_source(
        plan_mix(
            make_skewed_documents(spark),
            Mixture(
                create_small_dataframe(spark, rows, "source string, weight double")
            ),
        )
    )
    total_words = sum(groups[source][0].source_size for source in "012")
    assert [groups[source][0].target for source in "012"] == pytest.approx(
        [0.75 * total_words, 0.25 * total_words, 0]
    )
    assert {row.copies for row in groups["2"]} == {0}


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_skewed_documents(spark), Mixture({"0": -1}))


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()), "size", "rate"
    )
    mixture = jobs.build_round_robin_mixture(docs_df)
    assert dict(mixture.weights.collect()) == {"": 5, "a": 2, "b": 1, "é": 5, None: 2}
    groups = group_by_source(plan_mix(docs_df, mixture))
    assert sum(map(len, groups.values())) == len(edge_case_documents())
    for rows in groups.values():
        assert [row.size for row in rows] == [
            len(split_words(row.text)) for row in rows
        ]
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert all(0 <= row.copies <= 3 * bool(row.size) for row in rows)
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
    assert_conflicting_columns_preserved(groups["a"][0])
