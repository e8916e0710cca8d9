"""DuckDB SQL equivalents of the jobs in `convlift.plans.insights`."""

from convlift.plans import build_sql as sql
from convlift.plans.build_sql import MATURE_CLICKS

CONVERSION_BY_INSTALL_AND_SITESET = f"""
SELECT installed, sitesetID, count(*) AS click_count, sum(label)::BIGINT AS conversions, avg(label) AS conversion_rate
FROM (SELECT {sql.is_installed()} AS installed, p.sitesetID, c.label FROM {sql.star_join(MATURE_CLICKS)}) GROUP BY ALL"""

CONVERSION_BY_AUDIENCE = f"""
SELECT trunc(g.appCategory / 100)::INT AS appCategory_lv1, u.gender, (10 * floor(u.age / 10))::INT AS age_band,
       count(*) AS click_count, count(DISTINCT c.userID) AS user_count, sum(label)::BIGINT AS conversions,
       avg(label) AS conversion_rate
FROM {sql.star_join("train_clicks")} WHERE clickTime < 270000 GROUP BY ALL"""

LABEL_MATURITY = f"""
SELECT clickTime // 10000 AS click_day, count(*) AS click_count, count(*) FILTER (label = 1) AS conversions,
       conversions / click_count AS conversion_rate,
       count(*) FILTER (clickTime >= 270000 AND label <= 0) AS immature_negatives,
       conversions - count(*) FILTER (delay >= 0) AS undated,
       count(*) FILTER (delay BETWEEN 0 AND 60) AS within_hour,
       count(*) FILTER (delay BETWEEN 0 AND 1440) AS within_day,
       count(*) FILTER (delay BETWEEN 0 AND 5760) AS within_4_days,
       avg(delay) FILTER (delay >= 0) AS mean_delay
FROM (SELECT *, if(label = 1 AND conversionTime BETWEEN 1 AND 312399,
                   {sql.elapsed_minutes("conversionTime")} - {sql.elapsed_minutes()}, NULL) AS delay
      FROM train_clicks WHERE {sql.ON_CALENDAR})
GROUP BY click_day"""

DATASET_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS row_count, count(*) FILTER (label >= 0.9) AS positives,
           count(*) FILTER (label <= 0.1) AS negatives, negatives / nullif(positives, 0) AS scale_pos_weight
    FROM {clicks}"""
    for stage, clicks in (("raw", "train_clicks"), ("cleaned", MATURE_CLICKS))
)

_LOOKUP_JOIN_KEYS = {
    "user_profiles": "userID",
    "ad_creatives": "creativeID",
    "ad_positions": "positionID",
    "app_categories": "appID",
}

JOIN_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{set_name}' AS set_name, '{table}' AS lookup_table, count(*) AS click_count,
           count(*) - count(id) AS null_key, count(id) FILTER (hits = 0) AS unmatched,
           count(*) FILTER (hits = 1) AS matched_once, count(*) FILTER (hits > 1) AS matched_many,
           count(DISTINCT id) FILTER (hits = 0) AS unmatched_keys
    FROM (SELECT c.{join_key} AS id, (SELECT count(*) FROM {table} t WHERE t.{join_key} = c.{join_key}) AS hits
          FROM {sql.with_app(f"{set_name}_clicks")} c)"""
    for set_name in ("train", "test")
    for table, join_key in _LOOKUP_JOIN_KEYS.items()
)

VALUE_DISTRIBUTION = """
SELECT hometown, count(*)::DOUBLE AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, hometown) - 1 AS sort_position
FROM user_profiles WHERE hometown IS NOT NULL GROUP BY hometown"""

DESCRIBE_TABLE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_value, max(x) AS max_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
    FROM (SELECT {column}::BIGINT AS x FROM user_profiles)"""
    for column in (
        "userID",
        "age",
        "gender",
        "education",
        "marriageStatus",
        "haveBaby",
        "hometown",
        "residence",
    )
)

EXACT_DAILY_USERS = f"""
SELECT appID, floor(clickTime / 10000)::INT AS click_day, count(*) AS click_count, count(DISTINCT userID) AS users
FROM {sql.with_app("train_clicks")} GROUP BY ALL"""

FEATURE_EXTREMA = f"""
SELECT *, min_value = max_value AS is_constant,
       min(min_value) OVER () AS matrix_min, max(max_value) OVER () AS matrix_max
FROM (SELECT feature_name, min(value) AS min_value, max(value) AS max_value
      FROM {sql.feature_values(sql.TRAINING_CLICKS)} GROUP BY feature_name)"""
