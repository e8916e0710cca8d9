"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only Spark SQL functions.

Among all sampling rates that give each source its target word count, those that minimise the relative entropy
to a uniform rate of 1 are ``min(max_copies, exp(multiplier * size))``. Newton's method solves the convex dual
for each source's multiplier, with one aggregation per iteration. The rates are then rounded to copy counts.

Weights, targets and multipliers are materialised in a table with one row per source, so any number of sources
is supported. The documents are read twice, and are shuffled only if that table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import inf, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    exp,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    shiftrightunsigned,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from convlift.llm.frames import (
    with_columns_computed_once,
    literal_frame,
    restore_input_columns,
    alias_input_columns,
)
from convlift.llm.text import word_count
from convlift.operators.joins import lookup
from convlift.operators.ordering import with_running_totals
from convlift.sources.store import stored

TOLERANCE = 1e-7
MAX_ITERATIONS = 100


@dataclass(frozen=True, eq=False)
class Mixture:
    """Source weights and sampling settings for a corpus mix.

    ``weights`` is a mapping, or a DataFrame of ``source`` and ``weight`` in which duplicate sources are summed and a
    null weight is 0. Null is a valid source; unlisted sources are not sampled. ``budget`` is the output size as a
    multiple of the weighted sources' word count. ``length_power`` is the exponent of document size in the
    exponential tilt: at 1 entropy is measured over documents, so long ones absorb most of the adjustment, and at 0
    it is measured over words, so all documents in a source get the same rate.
    """

    weights: Mapping[str | None, float] | DataFrame
    budget: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "The budget must not be negative, and max_copies must be at least 1."
            )

    def with_targets(self, sources: DataFrame) -> DataFrame:
        """Add ``target``, each source's weighted share of the budget, to rows of ``source_size`` and ``weight``.

        Any excess over a source's capacity at ``max_copies`` is redistributed until every target is feasible.
        """
        capacity = self.max_copies * col("source_size")
        words_per_weight = 0.0
        while True:
            requested = words_per_weight * col("weight")
            is_capped = requested >= capacity
            totals = sources.agg(
                F.sum("source_size"),
                F.sum(when(is_capped, capacity)),
                F.sum(when(~is_capped, col("weight"))),
            )
            total_words, capped_words, uncapped_weight = (
                value or 0 for value in totals.first()
            )
            next_ratio = (
                (self.budget * total_words - capped_words) / float(uncapped_weight)
                if uncapped_weight
                else 0.0
            )
            if next_ratio <= words_per_weight:
                return sources.withColumn(
                    "target", least(requested, capacity.cast("double"))
                )
            words_per_weight = next_ratio

    def tilt(self) -> Column:
        """Return ``size ** length_power``, the term scaled by a source's multiplier."""
        return F.pow("size", float(self.length_power))

    def rate(self) -> Column:
        """Return a document's expected copy count, or 0 if it has no words or its source has no ``multiplier``."""
        uncapped_rate = when(col("size") > 0, exp(col("multiplier") * self.tilt()))
        return least(coalesce(uncapped_rate, lit(0.0)), lit(float(self.max_copies)))


def plan_mix(
    documents: DataFrame,
    mixture: Mixture,
    *,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``size`` (word count), the source's ``source_size`` and ``target``, the sampling ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down so that a source's word count differs from its target by at most half
    of its longest document. Rounding uses a hash of seed, id and text, so it is deterministic, and duplicate rows
    are rounded together as if they were one long document. Null and empty texts get no copies, nor do documents
    from a source without a weight, whose ``source_size`` and ``target`` are null. Empty input gives an empty result,
    and the added columns replace existing columns with the same names.
    """
    plan = _build_sampling_plan(
        documents, mixture, source_column, id_column, text_column
    )
    return restore_input_columns(
        plan, documents, "size", "source_size", "target", "rate", "copies"
    )


def mix_corpus(
    documents: DataFrame,
    mixture: Mixture,
    *,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the mixed corpus with the input columns, repeating each row by its copy count from `plan_mix`."""
    plan = _build_sampling_plan(
        documents, mixture, source_column, id_column, text_column
    )
    return restore_input_columns(
        plan.select("*", explode(array_repeat(lit(True), col("copies")))), documents
    )


def _build_sampling_plan(
    documents: DataFrame,
    mixture: Mixture,
    source_column: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    weights = _weights(documents.sparkSession, mixture)
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(mixture.seed), id_column, text_column), 12)
        + 0.5
    ) / 2.0**52
    keyed = alias_input_columns(
        documents,
        source=_source_key(source_column),
        text=text_column,
        draw=uniform_draw,
    )
    rows = with_columns_computed_once(keyed, size=word_count("text")).drop("text")

    doc_sizes = stored(rows.select("source", "size", "draw").filter("size > 0"))
    histogram = stored(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources = mixture.with_targets(_with_source_sizes(weights, histogram, mixture))
    multipliers = _solve_dual(sources, histogram, mixture)
    sources = stored(
        sources.select("source", "source_size", "target").join(
            multipliers, "source", "left"
        )
    )
    sources = _with_rounding(sources, doc_sizes, histogram, mixture)

    with_rates = lookup(
        rows, sources, ["source"], keys_from=keyed, deal_by=["draw"]
    ).withColumn("rate", mixture.rate())
    priority = _sampling_priority(col("rate"))
    rounds_up = (priority < coalesce("first_left", lit(inf))) | (
        priority == col("filler")
    )
    return with_rates.withColumn(
        "copies", floor("rate").cast("int") + when(rounds_up, 1).otherwise(0)
    )


def _source_key(column: str) -> Column:
    """Encode the source column as a null-safe join key."""
    return coalesce(concat(lit("="), col(column).cast("string")), lit("null")).alias(
        "source"
    )


def _weights(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """Return the total ``weight`` per ``source`` key, summed as decimals so that task order cannot affect it."""
    raw_weights = mixture.weights
    if isinstance(raw_weights, Mapping):
        raw_weights = literal_frame(
            spark, raw_weights.items(), "source string, weight double"
        )
    weight = zeroifnull(F.sum(col("weight").cast("decimal(38, 18)")))
    weights = stored(
        raw_weights.groupBy(_source_key("source")).agg(weight.alias("weight"))
    )
    if not weights.filter("weight < 0").isEmpty():
        raise ValueError("Weights must not be negative.")
    return weights


def _with_source_sizes(
    weights: DataFrame, histogram: DataFrame, mixture: Mixture
) -> DataFrame:
    tilt = mixture.tilt()
    totals = histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.min(tilt).alias("least_tilt"),
        (F.sum(tilt * col("words")) / F.sum("words")).alias("mean_tilt"),
        F.max(tilt).alias("greatest_tilt"),
    )
    return stored(weights.join(totals, "source", "left").fillna(0, ["source_size"]))


def _solve_dual(
    sources: DataFrame, histogram: DataFrame, mixture: Mixture
) -> DataFrame:
    """Solve for the ``multiplier`` at which the dual's gradient is zero, for each ``source`` with a positive target.

    The gradient is the expected word count minus the target. Each iteration is materialised, so losing an executor
    costs at most one iteration.
    """
    log_ratio = F.log(col("target") / col("source_size"))
    bracket = log_ratio / col("least_tilt"), log_ratio / col("greatest_tilt")
    is_capped = log_ratio >= log(mixture.max_copies) - TOLERANCE / 2
    initial = when(
        is_capped, 2 * log(mixture.max_copies) / col("least_tilt")
    ).otherwise(log_ratio / col("mean_tilt"))
    initial_state = {
        "multiplier": initial,
        "low": least(*bracket),
        "high": greatest(*bracket),
        "solved": is_capped,
    }
    estimates = (
        sources.filter("target > 0")
        .withColumns(initial_state)
        .select("source", "target", *initial_state)
    )
    for _ in range(MAX_ITERATIONS):
        estimates = stored(_newton_step(estimates, histogram, mixture))
        if estimates.filter("NOT solved").isEmpty():
            # Floating-point sums vary slightly with task order, so round to keep the rates deterministic.
            return estimates.select(
                "source",
                format_string("%.8e", "multiplier").cast("double").alias("multiplier"),
            )
    raise RuntimeError(f"Entropy balancing did not converge in {MAX_ITERATIONS} steps.")


def _newton_step(
    estimates: DataFrame, histogram: DataFrame, mixture: Mixture
) -> DataFrame:
    """Mark converged estimates as ``solved`` and apply one Newton step to the rest.

    Each document belongs to one source, so the Hessian is diagonal. Capped rates add no curvature, which can
    make a step overshoot, so each multiplier is kept within a shrinking bracket from ``low`` to ``high``.
    """
    rate = mixture.rate()
    unsolved = lookup(histogram, estimates, ["source"]).filter("NOT solved")
    moments = unsolved.groupBy(*estimates.columns).agg(
        F.sum(rate * col("words")).alias("expected"),
        F.sum(
            when(rate < mixture.max_copies, rate * col("words") * mixture.tilt())
        ).alias("curvature"),
    )
    multiplier, expected, target = map(col, ("multiplier", "expected", "target"))
    converged = F.abs(expected - target) <= TOLERANCE * target
    low = when(expected <= target, multiplier).otherwise(col("low"))
    high = when(expected > target, multiplier).otherwise(col("high"))
    # Take the Newton step on the logarithm of the constraint, which is nearly linear in the multiplier.
    candidate = multiplier - try_divide(
        F.log(expected / target) * expected, col("curvature")
    )
    midpoint = signum(high) * sqrt(low * high)
    next_multiplier = (
        when(converged, multiplier)
        .when((low < candidate) & (candidate < high), candidate)
        .otherwise(midpoint)
    )
    updated = moments.withColumns(
        {"multiplier": next_multiplier, "low": low, "high": high, "solved": converged}
    )
    return updated.select(*estimates.columns).union(estimates.filter("solved"))


def _sampling_priority(rate: Column) -> Column:
    """Return the Pareto sampling sort key, or null for an integer rate. Larger fractional parts tend to sort first."""
    fraction = rate - floor(rate)
    return F.log("draw") - log1p(-col("draw")) - F.log(fraction) + log1p(-fraction)


def _with_rounding(
    sources: DataFrame, doc_sizes: DataFrame, histogram: DataFrame, mixture: Mixture
) -> DataFrame:
    """Add the per-source cutoffs for rounding rates up, using Pareto order sampling (Rosén, 1997).

    Documents are ordered by `_sampling_priority` and rounded up while they fit within their source's target: those
    with a priority below ``first_left``, or all of them if it is null. ``filler`` is the priority of the remaining
    document that best closes the residual gap.
    """
    prioritised = lookup(doc_sizes, sources, ["source"]).withColumn(
        "priority", _sampling_priority(mixture.rate())
    )
    by_priority = prioritised.filter("priority IS NOT NULL").groupBy(
        struct("source", "priority").alias("place")
    )
    # Ordering by (source, priority) lets one global running total handle any number of sources of any size.
    cumulative = with_running_totals(
        by_priority.agg(F.sum("size").alias("words")), "place", {"reached": "words"}
    )
    cumulative = stored(cumulative.select("place.*", "words", "reached"))

    words, limit = col("words"), col("goal")
    offset = col("reached") - words
    over_limit = col("reached") > limit
    error = F.abs(words - col("gap"))
    shortfall = greatest(
        F.max("target") - F.sum(floor(mixture.rate()) * words), lit(0.0)
    )
    sources = _with_aggregates(sources, histogram, short=shortfall)
    sources = _with_aggregates(sources, cumulative, goal=F.min(offset + col("short")))
    cutoff = F.min(when(over_limit, col("priority")))
    gap = F.max(when(over_limit, limit - offset))
    sources = _with_aggregates(sources, cumulative, first_left=cutoff, gap=gap)
    rank_key = when(over_limit & (error < col("gap")), struct(error, "priority"))
    return _with_aggregates(sources, cumulative, filler=min_by("priority", rank_key))


def _with_aggregates(
    sources: DataFrame, rows: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate ``rows`` by source and join the results to ``sources``, whose columns the aggregates may reference."""
    by_source = lookup(rows, sources, ["source"]).groupBy("source")
    aggregated = by_source.agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return stored(sources.join(aggregated, "source", "left"))
