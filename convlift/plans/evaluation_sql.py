"""DuckDB reference queries for `convlift.plans.evaluation`."""

from convlift.plans.build_sql import POSITIONS

# The score log with label ``y`` and probability ``p``, both null for rows that cannot be evaluated.
SCORES = """(
SELECT *, if(usable, label, NULL) AS y, if(usable, prob, NULL) AS p
FROM (SELECT *, coalesce(label IN (0, 1) AND isfinite(prob), false) AS usable FROM scored_clicks))"""


def _clip_score(score: str) -> str:
    return f"least(greatest({score}, 1e-15::DOUBLE), 1 - 1e-15::DOUBLE)"


_LOG_LOSS = f"avg(-(y * ln({_clip_score('p')}) + (1 - y) * ln(1 - {_clip_score('p')}))) AS log_loss"

STANDARD_METRICS = f"""count(y) AS row_count, count(*) - count(y) AS skipped_rows, count(*) FILTER (y = 1) AS positives,
    count(*) FILTER (p <> 0) AS nonzero_scores, {_LOG_LOSS}"""


def ranking_metrics_by(group_keys: str) -> str:
    """Build a subquery that computes counts, mean score, log loss and rank-sum AUC per group."""
    return f"""(
    SELECT {group_keys}, count(y) AS row_count, count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
           avg(p) AS mean_prob, {_LOG_LOSS},
           (sum(mid_rank * y) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY p NULLS LAST)
                    + (count(*) OVER (PARTITION BY {group_keys}, p) - 1) / 2 AS mid_rank
          FROM (SELECT *, floor(clickTime / 10000)::INT AS click_day FROM {SCORES}))
    GROUP BY {group_keys})"""


PREDICTION_REPORT = (
    f"SELECT model_name, {STANDARD_METRICS} FROM {SCORES} GROUP BY model_name"
)

THRESHOLD_REPORT = f"""
SELECT model_name, count(y) AS row_count,
       count(*) FILTER (p >= 0.6) AS at_or_above, count(*) FILTER (p < 0.6) AS below,
       count(*) FILTER (p >= 0.6 AND y = 1) AS positives_at_or_above,
       count(*) FILTER (p < 0.6 AND y = 1) AS positives_below, {_LOG_LOSS}
FROM {SCORES} GROUP BY model_name"""

ERROR_METRICS = f"""
SELECT model_name, count(y) AS row_count, avg((y - p) ** 2) AS mse, avg(abs(y - p)) AS mae,
       avg(((p > 0.5) = (y = 1))::INT) AS accuracy
FROM {SCORES} GROUP BY model_name"""

ROC_AUC = f"SELECT model_name, positives, negatives, auc FROM {ranking_metrics_by('model_name')}"

EXACT_DAILY_AUC = f"""
SELECT model_name, click_day, positives, negatives, auc
FROM {ranking_metrics_by("model_name, click_day")} WHERE row_count > 0"""

PLACEMENT_SCORE_REPORT = f"""
SELECT model_name, positionID, sitesetID, positionType, row_count, positives, mean_prob, log_loss, auc
FROM {ranking_metrics_by("model_name, positionID")} LEFT JOIN {POSITIONS} USING (positionID) WHERE row_count > 0"""

POSITIVE_CLASS_SCORE = f"""
SELECT *, if(prob IS NULL, NULL, {_clip_score("prob")}) AS clipped_prob
FROM (SELECT row_id, instanceID, if(isnan(class_scores[2]), NULL, class_scores[2]) AS prob
      FROM scored_clicks WHERE class_scores IS NOT NULL)"""

ROW_ALIGNED_JOIN = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY row_id) - 1 AS row_position FROM scored_clicks)
SELECT a.row_position, a.row_id, a.instanceID, a.label, if(isnan(b.prob), NULL, b.prob) AS prob,
       a.instanceID = b.instanceID AS same_instance
FROM (FROM numbered WHERE model_name = 'squared_trees') a
LEFT JOIN (FROM numbered WHERE model_name = 'network') b USING (row_position)"""

PREDICTION_EXPORT = """
SELECT model_name, instanceID, first(prob ORDER BY row_id) FILTER (NOT isnan(prob)) AS prob,
       row_number() OVER (PARTITION BY model_name ORDER BY instanceID) - 1 AS line_no
FROM scored_clicks GROUP BY model_name, instanceID"""
