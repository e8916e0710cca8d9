"""Trailing-window statistics over the click log.

Clicks are pre-aggregated by series and click time. Regardless of skew, each series then has at most one row
per valid time, which bounds the work per task. Trailing sums are derived from cumulative sums, which Spark
updates incrementally, whereas it recomputes a sliding frame for every row. A wide window therefore costs no
more than a narrow one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit, when

from convlift.functions.clock import elapsed_minutes, is_valid_time
from convlift.functions.scores import ratio_or_zero

# Widths of the traffic windows. They are subtracted from the packed DDHHMM integer, not from elapsed time.
PACKED_WIDTHS = (100, 200, 600, 1200, 2400, 4800, 9600, 16800, 28800, 48000, 60000)
SHORT_PACKED_WIDTHS = PACKED_WIDTHS[:8]

# Widths of the history windows in minutes: 1, 2, 6 and 12 hours, then 1, 2, 4, 7, 12, 20 and 25 days.
MINUTE_WIDTHS = (60, 120, 360, 720, 1440, 2880, 5760, 10080, 17280, 28800, 36000)

# Traffic measure columns, keyed by the alias used in feature names.
MEASURES = {"click": "click_count", "buy": "label_sum"}


def aggregate_by_minute(clicks_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``click_count`` and ``label_sum`` per key and click time, dropping clicks where either is null."""
    non_null_df = clicks_df.dropna(subset=[*keys, "clickTime"])
    return non_null_df.groupBy(*keys, "clickTime").agg(
        count("*").alias("click_count"), F.sum("label").alias("label_sum")
    )


def aggregate_distinct_traffic(rollup_df: DataFrame) -> DataFrame:
    """Aggregate `aggregate_by_minute` output by click time, counting each distinct key as one click."""
    return rollup_df.groupBy("clickTime").agg(
        count("*").alias("click_count"), F.sum("label_sum").alias("label_sum")
    )


def compute_trailing_volume(
    traffic_df: DataFrame, widths: Sequence[int] = PACKED_WIDTHS
) -> DataFrame:
    """Sum both measures over ``(t - width, t]``, with one row per ``width`` and valid time ``t`` in the input."""
    sums_df = _compute_trailing_sums(
        traffic_df.withColumn("observed", lit(True)), widths
    )
    return sums_df.filter("observed").select("clickTime", "width", *MEASURES.values())


def min_max_scale(
    series_df: DataFrame, partition_cols: Sequence[str], column_mapping: dict[str, str]
) -> DataFrame:
    """Add ``(x - min) / (max - min)`` per series, each bounded in size by the calendar. A constant series gives 0.

    ``column_mapping`` maps each output column to its input column.
    """
    series_window = Window.partitionBy(*partition_cols)
    columns = {}
    for output_col, input_col in column_mapping.items():
        min_value = F.min(input_col).over(series_window)
        max_value = F.max(input_col).over(series_window)
        columns[output_col] = ratio_or_zero(
            col(input_col) - min_value, max_value - min_value
        )
    return series_df.withColumns(columns)


def compute_traffic_ratios(
    traffic_df: DataFrame,
    widths: Sequence[int],
    *,
    at: DataFrame | None = None,
    tag: str = "",
) -> DataFrame:
    """Compute the traffic in each trailing window ``(t - width, t]`` relative to the peak for that width.

    The result has one row per valid click time in ``traffic_df``, or in ``at`` if provided, and the
    columns ``ratio_click<tag>_<i>`` and ``ratio_buy<tag>_<i>`` for the i-th width. A window that starts
    before time 0 keeps its raw sum.
    """
    series_df = traffic_df.withColumns(
        {"observed": lit(True), "wanted": lit(at is None)}
    )
    if at is not None:
        query_times_df = (
            at.select("clickTime").distinct().withColumn("wanted", lit(True))
        )
        series_df = series_df.unionByName(query_times_df, allowMissingColumns=True)

    ratio_exprs, pivot_exprs = [], []
    for alias, measure in MEASURES.items():
        peak = F.max(when(col("observed"), col(measure))).over(
            Window.partitionBy("width")
        )
        raw_sum = when(col("clickTime") < col("width"), col(measure))
        ratio_exprs.append(
            raw_sum.otherwise(ratio_or_zero(col(measure), peak)).alias(alias)
        )
        pivot_exprs += [
            expr(
                f"max(if(width = {width}, {alias}, NULL)) AS ratio_{alias}{tag}_{index}"
            )
            for index, width in enumerate(widths)
        ]
    scaled_df = _compute_trailing_sums(series_df, widths).select(
        "clickTime", "width", "wanted", *ratio_exprs
    )
    return scaled_df.filter("wanted").groupBy("clickTime").agg(*pivot_exprs)


def join_ratios_by_time(
    df: DataFrame, ratios_df: DataFrame, *, only_where: Column | None = None
) -> DataFrame:
    """Left-join traffic ratios on click time. They are null for invalid times and rows not matching ``only_where``.

    `compute_traffic_ratios` returns at most one row per valid time regardless of log size, so it is broadcast.
    """
    join_key = (
        col("clickTime") if only_where is None else when(only_where, col("clickTime"))
    )
    lookup_df = broadcast(ratios_df.withColumnRenamed("clickTime", "_time"))
    return df.join(lookup_df, join_key == col("_time"), "left").drop("_time")


def with_entity_history(
    rollup_df: DataFrame, keys: Sequence[str], widths: Sequence[int] = MINUTE_WIDTHS
) -> DataFrame:
    """Add each key's prior clicks, conversions and conversion rate to the output of `aggregate_by_minute`.

    Each window covers the preceding ``width`` elapsed minutes and excludes the current minute, so a
    click's label never leaks into its own features. Rows with an invalid click time are dropped.
    """
    sum_exprs, feature_exprs = [], []
    for width in _validate_widths(widths):
        clicks_col, conversions_col, rate_col = history_column_names([width])
        sum_exprs.append(
            f"{_preceding_sum_sql('click_count', keys, width)} AS {clicks_col}"
        )
        sum_exprs.append(
            f"{_preceding_sum_sql('label_sum', keys, width)} AS {conversions_col}"
        )
        feature_exprs += [
            clicks_col,
            conversions_col,
            f"{_conversion_rate_sql(conversions_col, clicks_col)} AS {rate_col}",
        ]
    valid_df = rollup_df.filter(is_valid_time()).withColumn("minute", elapsed_minutes())
    return valid_df.selectExpr(*rollup_df.columns, *sum_exprs).selectExpr(
        *rollup_df.columns, *feature_exprs
    )


def compute_history_as_of(
    history_df: DataFrame,
    query_df: DataFrame,
    keys: Sequence[str],
    widths: Sequence[int] = MINUTE_WIDTHS,
) -> DataFrame:
    """Compute `with_entity_history` features from ``history_df`` as of each distinct key and time in ``query_df``.

    The query rows are unioned into the series with zero counts, which avoids a range join.
    """
    counts_df = history_df.selectExpr(
        *keys, "clickTime", "1 AS click_count", "label AS label_sum", "false AS wanted"
    )
    placeholders_df = query_df.selectExpr(
        *keys, "clickTime", "0 AS click_count", "0 AS label_sum", "true AS wanted"
    )
    grouped = (
        counts_df.unionByName(placeholders_df)
        .filter(is_valid_time())
        .dropna(subset=list(keys))
        .groupBy(*keys, "clickTime")
    )
    rollup_df = grouped.agg(
        *(F.sum(name).alias(name) for name in MEASURES.values()),
        F.max("wanted").alias("wanted"),
    )
    filtered_df = rollup_df.withColumn(
        "asked", F.max("wanted").over(Window.partitionBy(*keys))
    ).filter("asked")
    return (
        with_entity_history(filtered_df, keys, widths)
        .filter("wanted")
        .drop("asked", "wanted", *MEASURES.values())
    )


def history_column_names(widths: Sequence[int] = MINUTE_WIDTHS) -> list[str]:
    """Return the names of the columns added by `with_entity_history`."""
    return [
        f"{measure}_{width}"
        for width in widths
        for measure in ("clicks", "conversions", "rate")
    ]


def history_rate_columns(prefix: str, widths: Sequence[int]) -> dict[str, Column]:
    """Return expressions that derive the `with_entity_history` rates from its counts. All columns use ``prefix``."""
    names = (
        [prefix + name for name in history_column_names([width])] for width in widths
    )
    return {
        rate_col: expr(_conversion_rate_sql(conversions_col, clicks_col))
        for clicks_col, conversions_col, rate_col in names
    }


def _conversion_rate_sql(conversions_col: str, clicks_col: str) -> str:
    return f"coalesce(try_divide({conversions_col}, {clicks_col}), 0d)"


def _compute_trailing_sums(series_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode rows with a valid time by ``width`` and sum each measure over ``(t - width, t]``.

    Each row adds its measures to a cumulative sum, and an offsetting row subtracts them one width later.
    The offsetting rows remain in the result, with nulls in all passthrough columns.
    """
    exploded_widths = explode(lit(sorted(set(_validate_widths(widths)))))
    exploded_df = (
        series_df.filter(is_valid_time())
        .fillna(0, list(MEASURES.values()))
        .withColumn("width", exploded_widths)
    )
    passthrough_cols = [
        column
        for column in series_df.columns
        if column not in ("clickTime", *MEASURES.values())
    ]
    deltas_df = exploded_df.withColumn(
        "leaves", explode(lit([False, True]))
    ).selectExpr(
        "width",
        "if(leaves, clickTime + width, clickTime) AS clickTime",
        *(
            f"if(leaves, -{measure}, {measure}) AS {measure}"
            for measure in MEASURES.values()
        ),
        *(f"if(leaves, NULL, {column}) AS {column}" for column in passthrough_cols),
    )
    cumulative_window = (
        Window.partitionBy("width")
        .orderBy("clickTime")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return deltas_df.withColumns(
        {
            measure: F.sum(measure).over(cumulative_window)
            for measure in MEASURES.values()
        }
    )


def _preceding_sum_sql(measure: str, keys: Sequence[str], width: int) -> str:
    """Build SQL for a per-key sum over the ``width`` minutes before the current one. All widths share one sort."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY minute"
    sum_through_end, sum_before_start = (
        f"coalesce(sum({measure}) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING), 0)"
        for offset in (1, width + 1)
    )
    return f"{sum_through_end} - {sum_before_start}"


def _validate_widths(widths: Sequence[int]) -> Sequence[int]:
    if not widths or min(widths) < 1:
        raise ValueError(f"Windows need widths of at least 1, not {list(widths)}.")
    return widths
