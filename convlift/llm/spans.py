"""Spans over a document's words or lines, as zero-based, half-open intervals ``[start, stop)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from convlift.llm.frames import bind

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_spans(intervals: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent intervals, returning one row per ``document`` and merged ``span``.

    A task holds one document's intervals at a time. ``aggregates`` are computed over the intervals in each span.
    """
    window = Window.partitionBy("document").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    grouped = flagged.withColumn("run", count_if("opens").over(window)).groupBy(
        "document", "run"
    )
    span = struct(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return grouped.agg(span.alias("span"), *aggregates).drop("run")


def spans_or_empty(spans: Column | str) -> Column:
    """Return the spans, replacing null with an empty array."""
    return coalesce(spans, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column | str) -> Column:
    """Return the number of positions covered by an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def without_spans(array: Column, spans: Column) -> Column:
    """Remove the array elements covered by sorted, disjoint spans. Runs in time linear in both inputs."""

    def remove_spans(elements: Column) -> Column:
        def slice_range(start: Column, stop: Column) -> Column:
            sliced = transform(sequence(start, stop - 1), lambda i: elements[i])
            return when(start < stop, sliced).otherwise(F.array())

        starts = concat(F.array(lit(0)), spans["stop"])
        stops = concat(spans["start"], F.array(size(elements)))
        return flatten(zip_with(starts, stops, slice_range))

    return bind(array, remove_spans)
