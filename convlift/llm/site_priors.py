"""Empirical Bayes priors for documents, estimated from other documents with the same host and path.

Host rates are modeled as varying around the corpus mean, and path rates around their host's rate. The variances
are estimated from the corpus by nested analysis of variance (ANOVA). Each posterior mean weights a site's own
documents against its parent's rate, so sparse paths shrink toward their host and sparse hosts toward the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
)

from convlift.operators.joins import lookup
from convlift.sources.store import stored

SITE_KEYS = ["host", "path"]
# Bounds on prior strength, in documents. At the upper bound, sites do not differ and only the parent's rate matters.
LEAST_STRENGTH, GREATEST_STRENGTH = 1.0, 1e12


@dataclass(frozen=True)
class Shrinkage:
    """A score's corpus mean and its host- and path-level prior strengths, expressed as document pseudo-counts."""

    mean: float = 0.5
    host_strength: float = GREATEST_STRENGTH
    path_strength: float = GREATEST_STRENGTH


@dataclass(frozen=True)
class SitePriors:
    """Fitted priors. ``sites`` has one row per `SITE_KEYS` value, with path- and host-level counts and score sums."""

    sites: DataFrame
    shrinkage: Mapping[str, Shrinkage]

    def prior(self, score: str) -> Column:
        """Return the posterior mean for a document's path. Requires the ``score`` column and the ``sites`` columns.

        The estimate is leave-one-out, so the document's own score is not counted twice.
        """
        params = self.shrinkage[score]

        def shrink(level: str, prior_mean: Column, strength: float) -> Column:
            leave_one_out_sum = col(f"{level}_{score}") - col(score)
            return (leave_one_out_sum + strength * prior_mean) / (
                col(f"{level}_documents") - 1 + strength
            )

        return shrink(
            "path",
            shrink("host", lit(params.mean), params.host_strength),
            params.path_strength,
        )


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if the URL is malformed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def fit_site_priors(scored: DataFrame, scores: Sequence[str]) -> SitePriors:
    """Fit priors for the given probability columns. `SITE_KEYS` must be non-null; rows with null scores are ignored.

    Every step is a sum with map-side partial aggregation, so the corpus can be arbitrarily skewed by host.
    """
    path_sums = [
        F.count(scores[0]).alias("path_documents"),
        *(F.sum(name).alias(f"path_{name}") for name in scores),
    ]
    sums_of_squares = [
        F.sum(col(name) ** 2).alias(f"squared_{name}") for name in scores
    ]
    paths = stored(
        scored.groupBy(*SITE_KEYS)
        .agg(*path_sums, *sums_of_squares)
        .filter("path_documents > 0")
    )
    host_sums = [
        F.sum(f"path_{name}").alias(f"host_{name}") for name in ("documents", *scores)
    ]
    sites = stored(
        lookup(paths, stored(paths.groupBy("host").agg(*host_sums)), ["host"])
    )
    moments = sites.agg(*map(_anova_sums, scores)).first()
    return SitePriors(sites, dict(zip(scores, map(_estimate_shrinkage, moments))))


def _anova_sums(score: str) -> Column:
    """Build the sums for a nested ANOVA. Each host's terms are split proportionally across its paths."""
    size = col("path_documents").cast("double")
    host_size = col("host_documents")
    total = col(f"path_{score}")
    terms = {
        "documents": size,
        "paths": lit(1.0),
        "hosts": size / host_size,
        "total": total,
        "document_squares": col(f"squared_{score}"),
        "path_squares": total * total / size,
        "host_squares": total * col(f"host_{score}") / host_size,
        "path_pairs": size * size,
        "path_pairs_per_host": size * size / host_size,
        "host_pairs": size * host_size,
    }
    return struct(*(F.sum(term).alias(name) for name, term in terms.items()))


def _estimate_shrinkage(sums: Row) -> Shrinkage:
    """Estimate shrinkage by equating each level's sum of squares with its expectation and solving for the variances."""
    if not sums.documents:
        return Shrinkage()

    def estimate_variance(
        sum_of_squares: float, dof: float, default: float = 0.0
    ) -> float:
        return max(sum_of_squares / dof, 0.0) if dof > 0.5 else default

    count = sums.documents
    mean = sums.total / sums.documents
    within_var = estimate_variance(
        sums.document_squares - sums.path_squares, count - sums.paths, mean * (1 - mean)
    )
    path_excess = (
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * within_var
    )
    path_var = estimate_variance(path_excess, count - sums.path_pairs_per_host)
    host_excess = sums.host_squares - sums.total * mean - (sums.hosts - 1) * within_var
    host_excess -= (sums.path_pairs_per_host - sums.path_pairs / count) * path_var
    host_var = estimate_variance(host_excess, count - sums.host_pairs / count)

    def compute_prior_strength(group_var: float) -> float:
        return (
            min(max(within_var / group_var, LEAST_STRENGTH), GREATEST_STRENGTH)
            if group_var
            else GREATEST_STRENGTH
        )

    return Shrinkage(
        mean, compute_prior_strength(host_var), compute_prior_strength(path_var)
    )
