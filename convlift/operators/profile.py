"""Data profiling: value frequencies, summary statistics, feature ranges and lookup coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    stddev_samp,
    struct,
    when,
)

from convlift.operators.ordering import (
    values_at_ranks,
    with_position,
    with_running_totals,
)
from convlift.operators.vectors import to_dense_vectors
from convlift.runtime import coalesce_for_sketches, create_small_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
LARGEST_EXACT_DOUBLE = 2**53
# Spark's whole-stage codegen compiles the aggregates of this many columns into a single loop.
COLUMNS_PER_SCAN = 16


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per non-null value combination, with ``sort_position`` ranking the most frequent first."""
    counts = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )
    return with_position(counts, [desc("row_count"), *columns], "sort_position")


def describe_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles of integer columns.

    Quartiles are derived from cumulative counts of the distinct values, so no task holds an entire column.
    """
    summary = _aggregate_per_column(
        df, {column: _summary_stats(column) for column in columns}
    )
    counts = (
        _unpivot_columns(df, columns).dropna().groupBy("column_name", "value").count()
    )
    ranked = with_running_totals(
        counts, "value", {"rank_after": "count"}, by=["column_name"]
    )

    quartiles = []
    for name, level in QUARTILES.items():
        position = (col("value_count") - 1) * level
        lower, upper = (
            F.min(when(col("rank_after") > rank, col("value"))).cast("double")
            for rank in (floor(position), ceil(position))
        )
        quartiles.append(
            (lower + (upper - lower) * (position - floor(position))).alias(name)
        )
    joined = _pad_empty_groups(ranked, "column_name", columns).join(
        broadcast(summary), "column_name"
    )
    return joined.groupBy(*summary.columns).agg(*quartiles)


def describe_approx(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Approximate `describe_exact` in a single pass. Each quartile's relative rank error is at most ``rank_error``.

    Spark's sketch stores doubles, so columns with IDs too large to represent exactly fall back to `values_at_ranks`.
    """
    quantile_levels = list(QUARTILES.values())
    accuracy = round(1 / rank_error)
    agg_exprs = {
        column: [
            *_summary_stats(column),
            percentile_approx(
                col(column).cast("bigint"), quantile_levels, accuracy
            ).alias("found"),
        ]
        for column in columns
    }
    quartiles = {name: col("found")[index] for index, name in enumerate(QUARTILES)}
    summary = (
        _aggregate_per_column(coalesce_for_sketches(df), agg_exprs)
        .withColumns(quartiles)
        .drop("found")
    )

    column_stats = [row.asDict() for row in summary.collect()]
    for column in column_stats:
        if (
            column["value_count"]
            and max(-column["min_value"], column["max_value"]) > LARGEST_EXACT_DOUBLE
        ):
            ranks = [int(level * column["value_count"]) for level in quantile_levels]
            column.update(
                zip(QUARTILES, values_at_ranks(df, column["column_name"], ranks))
            )
    return create_small_dataframe(
        df.sparkSession,
        (list(column.values()) for column in column_stats),
        summary.schema,
    )


def feature_statistics(
    encoded: DataFrame, names: Sequence[str], *, columnar: bool = False
) -> DataFrame:
    """Return one row per feature with its index, row count, non-zero count, sum, min and max, reading each value once.

    Set ``columnar`` for tables in columnar storage to scan a few columns at a time without materializing wide rows.
    """
    stats = (_columnwise_statistics if columnar else _rowwise_statistics)(
        encoded, names
    )
    joined = build_feature_manifest(encoded.sparkSession, names).join(
        broadcast(stats), "feature_index", "left"
    )
    return joined.fillna(0, ["row_count", "nonzero_count", "value_sum"])


def _columnwise_statistics(encoded: DataFrame, names: Sequence[str]) -> DataFrame:
    agg_exprs = [
        f"struct({index} AS feature_index, count(*) AS row_count, count_if(`{name}` != 0) AS nonzero_count, "
        f"sum(`{name}`) AS value_sum, min(`{name}`) AS min_value, max(`{name}`) AS max_value)"
        for index, name in enumerate(names)
    ]
    scans = [
        encoded.selectExpr(f"array({', '.join(batch)}) AS figures")
        for batch in batched(agg_exprs, COLUMNS_PER_SCAN)
    ]
    return reduce(DataFrame.union, scans).select(inline("figures"))


def _rowwise_statistics(encoded: DataFrame, names: Sequence[str]) -> DataFrame:
    summary = Summarizer.metrics("count", "numNonZeros", "sum", "min", "max").summary(
        col("features")
    )
    vectors = to_dense_vectors(encoded, names, keep=[]).withColumn(
        "task", spark_partition_id()
    )
    per_partition = (
        vectors.groupBy("task").agg(summary.alias("summary")).select("summary.*")
    )
    per_feature = arrays_zip(
        *(vector_to_array(col(name)).alias(name) for name in per_partition.columns[1:])
    )
    return (
        per_partition.select(
            "count", posexplode(per_feature).alias("feature_index", "part")
        )
        .groupBy("feature_index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum("part.numNonZeros").cast("bigint").alias("nonzero_count"),
            F.sum("part.sum").alias("value_sum"),
            F.min("part.min").alias("min_value"),
            F.max("part.max").alias("max_value"),
        )
    )


def build_feature_manifest(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a DataFrame of feature names and their vector indexes."""
    return create_small_dataframe(
        spark, zip(names, range(len(names))), "feature_name string, feature_index int"
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Count the non-null values of integer columns that occur in at least a ``min_support`` fraction of the rows.

    A frequent-items sketch finds a bounded set of candidates, and a second pass counts only those.
    """
    sketch = (
        coalesce_for_sketches(df)
        .stat.freqItems(list(columns), support=min_support / 2)
        .first()
    )
    candidates = [
        when(
            col(column).isin([value for value in values if value is not None]),
            col(column),
        ).alias(column)
        for column, values in zip(columns, sketch)
    ]
    counts = (
        _unpivot_columns(df.select(*candidates), columns)
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    return counts.filter(col("count") >= min_support * df.count())


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row count, null count, exact distinct count, min and max for each column of an all-integer table."""
    counts = _unpivot_columns(df, df.columns).groupBy("column_name", "value").count()
    grouped = _pad_empty_groups(counts, "column_name", df.columns).groupBy(
        "column_name"
    )
    return grouped.agg(
        _sum_or_zero("count").alias("row_count"),
        _sum_or_zero(when(col("value").isNull(), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def lookup_coverage(clicks: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count clicks by how many lookup rows their key matches. ``tables`` maps each join key to its lookup table.

    Both sides are aggregated by key before the join, so a hot key is reduced to a single row.
    """
    click_counts = (
        _unpivot_columns(clicks, list(tables))
        .groupBy("column_name", "value")
        .agg(count("*").alias("clicks"))
    )
    lookup_keys = reduce(
        DataFrame.union,
        (_unpivot_columns(table, [key]) for key, table in tables.items()),
    )
    lookup_counts = lookup_keys.groupBy("column_name", "value").agg(
        count("*").alias("hits")
    )
    is_unmatched = col("value").isNotNull() & col("hits").isNull()
    match_conditions = {
        "null_key": col("value").isNull(),
        "unmatched": is_unmatched,
        "matched_once": col("hits") == 1,
        "matched_many": col("hits") > 1,
    }
    joined = _pad_empty_groups(
        click_counts.join(lookup_counts, ["column_name", "value"], "left"),
        "column_name",
        list(tables),
    )
    return joined.groupBy("column_name").agg(
        _sum_or_zero("clicks").alias("click_count"),
        *(
            _sum_or_zero(when(condition, col("clicks"))).alias(name)
            for name, condition in match_conditions.items()
        ),
        count_if(is_unmatched).alias("unmatched_keys"),
    )


def _pad_empty_groups(df: DataFrame, column: str, groups: Sequence[str]) -> DataFrame:
    """Add a null placeholder row per group, so empty groups still appear after aggregation."""
    return df.unionByName(
        create_small_dataframe(df.sparkSession, zip(groups), f"{column} string"),
        allowMissingColumns=True,
    )


def _sum_or_zero(counts: str | Column) -> Column:
    return coalesce(F.sum(counts), lit(0))


def _summary_stats(column: str) -> list[Column]:
    value = col(column).cast("bigint")
    return [
        count(value).alias("value_count"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("stddev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def _aggregate_per_column(
    df: DataFrame, agg_exprs: dict[str, list[Column]]
) -> DataFrame:
    """Aggregate all columns in one pass, then explode the single result row into one row per column."""
    structs = [
        struct(lit(column).alias("column_name"), *exprs)
        for column, exprs in agg_exprs.items()
    ]
    return df.agg(array(*structs).alias("described")).select(inline("described"))


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to long format, with one ``(column_name, value)`` row per cell."""
    wide_df = df.select(*(col(column).cast("bigint") for column in columns))
    return wide_df.unpivot([], list(columns), "column_name", "value")
