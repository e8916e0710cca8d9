"""Classify document quality with hierarchical empirical Bayes, combining text scores with site priors.

The text model's log odds minus the base log odds of its training set give a log-likelihood ratio. Bayes' rule
combines it with the posterior for the document's host and path. Confident text scores dominate, while ambiguous
ones follow the site prior. The documents are read once for site aggregates and once for classification, and are
shuffled only if the site table is too large to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log

from convlift.llm.frames import (
    with_columns_computed_once,
    restore_input_columns,
    alias_input_columns,
)
from convlift.llm.site_priors import SITE_KEYS, fit_site_priors
from convlift.llm.text import text_or_empty
from convlift.llm.text_model import LABELS, TextModel, extract_text_features
from convlift.operators.joins import lookup

# Site priors are clipped to [MIN_PRIOR, 1 - MIN_PRIOR] so that strong text evidence can still override them.
MIN_PRIOR = 0.001


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """Classify documents using a fitted text model, site columns and acceptance thresholds.

    For crawled pages, pass `url_host` and `url_section` as ``host`` and ``path``. A null host or path is treated
    as a separate site. Texts without words are rejected with null scores and do not contribute to site priors.
    """

    model: TextModel
    host: Column | str = "source"
    path: Column | str = "lang"
    min_quality: float = 0.5
    max_toxicity: float = 0.5
    id_column: str = "doc_id"
    text_column: str = "text"

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add ``text_quality``, ``site_quality``, ``quality`` and ``toxicity`` probabilities and a ``kept`` flag."""
        output_columns = ("text_quality", "site_quality", "quality", "toxicity", "kept")
        return restore_input_columns(
            self._judged(documents), documents, *output_columns
        )

    def keep_accepted(self, documents: DataFrame) -> DataFrame:
        """Return the rows that `classify` marks as ``kept``, with only the input columns."""
        return restore_input_columns(self._judged(documents).filter("kept"), documents)

    def _judged(self, documents: DataFrame) -> DataFrame:
        rows = alias_input_columns(
            documents,
            id=self.id_column,
            text=self.text_column,
            host=self.host,
            path=self.path,
        )
        rows = rows.withColumns(
            {key: text_or_empty(col(key).cast("string")) for key in SITE_KEYS}
        )
        features = rows.withColumn(
            "measures", extract_text_features(col("text"), self.model.lexicon)
        ).drop("text")
        log_odds = {
            f"{label}_odds": self.model.heads[label].log_odds(col("measures"))
            for label in LABELS
        }
        scored = with_columns_computed_once(features, **log_odds).drop("measures")
        scored = scored.withColumns(
            {f"text_{label}": _sigmoid(col(f"{label}_odds")) for label in LABELS}
        )
        priors = fit_site_priors(scored, [f"text_{label}" for label in LABELS])

        def compute_posterior(label: str) -> Column:
            prior = least(
                greatest(priors.prior(f"text_{label}"), lit(MIN_PRIOR)),
                lit(1 - MIN_PRIOR),
            )
            log_likelihood_ratio = (
                col(f"{label}_odds") - self.model.heads[label].base_odds
            )
            return _sigmoid(log_likelihood_ratio + log(prior / (1 - prior)))

        with_priors = lookup(
            scored,
            priors.sites,
            SITE_KEYS,
            keys_from=rows,
            deal_by=["id", "quality_odds"],
        )
        scores = {"site_quality": priors.prior("text_quality")}
        scores |= {
            "quality": compute_posterior("quality"),
            "toxicity": compute_posterior("toxic"),
        }
        is_accepted = (col("quality") >= self.min_quality) & (
            col("toxicity") <= self.max_toxicity
        )
        return with_priors.withColumns(scores).withColumn(
            "kept", coalesce(is_accepted, lit(False))
        )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
