"""Lookup joins: skew-tolerant left joins that preserve the row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from convlift.runtime import (
    repartition_by_keys,
    can_broadcast,
    get_shuffle_partitions,
    estimate_num_partitions,
)

# Fraction of rows sampled to detect hot keys. Affects only partitioning, never the join result.
KEY_SAMPLE_FRACTION = 0.02
# A key outside the 1,000 most frequent cannot account for more than 0.1% of the rows.
MAX_SALTED_KEYS = 1000
# Salt buckets for hot keys are sized so that an average task holds this many of them.
SALT_BUCKETS_PER_TASK = 16
# Lets a join skip the shuffle when both sides are co-partitioned on a subset of the join keys.
SHUFFLE_REUSE_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    keys_from: DataFrame | None = None,
    deal_by: Sequence[str] = (),
    finer: tuple[DataFrame, Sequence[str]] | None = None,
) -> DataFrame:
    """Left join ``df`` to ``table``, which must have one row per key. Null keys never match.

    A table within the broadcast threshold is broadcast. Otherwise both sides are shuffled, each hot key
    (including null) is salted in proportion to its frequency, and its lookup row is replicated to every
    salt bucket. ``deal_by`` lists the columns hashed into the salt, which should distinguish rows with
    the same key. It defaults to ``row_id`` if present, otherwise all columns.

    Detecting hot keys requires a scan of the key columns. When chaining lookups, pass the first
    DataFrame in the chain as ``keys_from`` so this scan does not recompute the earlier joins.

    ``finer`` is a second, finer-grained table and its join keys, which must include ``keys``. It is joined
    first. If both tables are too large to broadcast, the two lookups share one shuffle of ``df``.
    """
    keys, finer_columns = list(keys), []
    if finer and (can_broadcast(table) or can_broadcast(finer[0])):
        df, finer = lookup(df, *finer, keys_from=keys_from, deal_by=deal_by), None
    elif finer:
        finer_columns = finer[0].drop(*finer[1]).columns
    columns = [
        *df.columns,
        *finer_columns,
        *(column for column in table.columns if column not in keys),
    ]
    if can_broadcast(table):
        return df.join(broadcast(table), keys, "left").selectExpr(
            *_quote_columns(columns)
        )

    sample_size, key_counts = _sample_key_counts(
        df if keys_from is None else keys_from, keys
    )
    num_partitions = estimate_num_partitions(df, sample_size / KEY_SAMPLE_FRACTION)
    num_buckets = _salt_bucket_count(
        keys,
        key_counts,
        sample_size / (num_partitions or get_shuffle_partitions(df.sparkSession)),
    )
    # The salt is deterministic, so a retried task sends each row to the same partition.
    row_hash = xxhash64(
        *(deal_by or (["row_id"] if "row_id" in df.columns else df.columns))
    )
    salted = df.withColumn("_salt", pmod(row_hash, num_buckets).cast("int"))
    join_keys = [*keys, "_salt"]

    def replicate_per_salt(
        lookup_df: DataFrame, lookup_keys: Sequence[str]
    ) -> DataFrame:
        target_types = dict(df.dtypes)
        source_types = dict(lookup_df.dtypes)
        typed = lookup_df.withColumns(
            {
                key: col(key).cast(target_types[key])
                for key in lookup_keys
                if source_types[key] != target_types[key]
            }
        )
        return typed.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))

    if finer:
        # A join would reshuffle on all its keys, whereas a window can reuse partitioning on a subset of them.
        finer_df = (
            replicate_per_salt(*finer)
            .dropna(subset=list(finer[1]))
            .withColumn("_entry", lit(True))
        )
        unioned = salted.unionByName(finer_df, allowMissingColumns=True)
        unioned = unioned.repartition(
            num_partitions or get_shuffle_partitions(df.sparkSession), *join_keys
        )
        key_window = Window.partitionBy(*dict.fromkeys([*join_keys, *finer[1]]))
        enriched = unioned.withColumns(
            {
                column: first(column, ignorenulls=True).over(key_window)
                for column in finer_columns
            }
        )
        partitioned = enriched.filter("_entry IS NULL")
    else:
        partitioned = repartition_by_keys(salted, num_partitions, *join_keys)
    return partitioned.join(
        repartition_by_keys(
            replicate_per_salt(table, keys), num_partitions, *join_keys
        ),
        join_keys,
        "left",
    ).selectExpr(*_quote_columns(columns))


def lookup_each(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    shared_key: str,
    *,
    keys_from: DataFrame,
) -> DataFrame:
    """Run `lookup` against several tables, joining each on its key in ``tables`` plus ``shared_key``.

    Large inputs are partitioned by ``shared_key`` alone, unless it is too skewed. With `SHUFFLE_REUSE_CONF`,
    all joins reuse that partitioning instead of reshuffling the widening rows for each table.
    """
    sample_size, key_counts = (
        _sample_key_counts(keys_from, [shared_key]) if len(tables) > 1 else (0, {})
    )
    num_partitions = (
        estimate_num_partitions(
            max(df, *tables.values(), key=_column_count),
            sample_size / KEY_SAMPLE_FRACTION,
        )
        if sample_size
        else None
    )
    if (
        not num_partitions
        or max(key_counts.values()) > 2 * sample_size / num_partitions
    ):
        for key, table in tables.items():
            df = lookup(df, table, [key, shared_key], keys_from=keys_from)
        return df
    joined = repartition_by_keys(df, num_partitions, shared_key)
    columns = list(df.columns)
    for key, table in tables.items():
        joined = joined.join(
            repartition_by_keys(table, num_partitions, shared_key).hint("shuffle_hash"),
            [shared_key, key],
            "left",
        )
        columns += table.drop(shared_key, key).columns
    return joined.selectExpr(*_quote_columns(columns))


def lookup_or_zero(
    df: DataFrame, features: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join numeric features by exact key. Unmatched rows get zeros and ``matched`` set to false."""
    feature_columns = [column for column in features.columns if column not in keys]
    joined = lookup(
        df, features.select(*keys, lit(True).alias("matched"), *feature_columns), keys
    )
    return joined.fillna(False, ["matched"]).fillna(0, feature_columns)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that match ``keys_df`` on all of its columns, using a skew-tolerant semi-join."""
    keys_df = keys_df.distinct()
    if can_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi").selectExpr(
            *_quote_columns(df.columns)
        )
    flagged_keys = keys_df.withColumn("_wanted", lit(True))
    return lookup(df, flagged_keys, keys_df.columns).filter("_wanted").drop("_wanted")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that `semi_join` would drop, using a skew-tolerant anti-join. Null keys never match."""
    keys_df = keys_df.distinct()
    if can_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti").selectExpr(
            *_quote_columns(df.columns)
        )
    flagged_keys = keys_df.withColumn("_unwanted", lit(True))
    return (
        lookup(df, flagged_keys, keys_df.columns)
        .filter("_unwanted IS NULL")
        .drop("_unwanted")
    )


def _sample_key_counts(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, dict[int, int]]:
    """Sample the rows and return the sample size and the counts of the most frequent keys, by key hash."""
    counts_df = (
        df.select(xxhash64(*keys).alias("key_hash"))
        .sample(KEY_SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
    )
    key_counts = dict(
        counts_df.orderBy(desc("count"), "key_hash").take(MAX_SALTED_KEYS + 1)
    )
    return key_counts.pop(None, 0), key_counts


def _salt_bucket_count(
    keys: Sequence[str], key_counts: Mapping[int, int], rows_per_task: float
) -> Column:
    """Return the number of salt buckets for each row's key. Only hot keys get more than one."""
    key_hash = xxhash64(*keys)
    bucket_size = max(rows_per_task / SALT_BUCKETS_PER_TASK, 1)
    hot_key_buckets = {
        key: ceil(count / bucket_size)
        for key, count in key_counts.items()
        if count > bucket_size
    }
    if not hot_key_buckets:
        return lit(1)
    bucket_map = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_key_buckets.items())})"
    )
    return when(key_hash.isin(list(hot_key_buckets)), bucket_map[key_hash]).otherwise(1)


def _column_count(frame: DataFrame) -> int:
    return len(frame.columns)


def _quote_columns(columns: Sequence[str]) -> list[str]:
    return [f"`{column}`" for column in columns]
