"""DuckDB reference queries for the results of `convlift.streaming.jobs` once all input has been processed."""

from convlift.plans import build_sql, evaluation_sql, history_sql

MINUTE_COUNTS = """
SELECT clickTime, count(*) AS click_count, count(DISTINCT userID) AS user_count, sum(label)::BIGINT AS label_sum
FROM train_clicks GROUP BY clickTime"""

EARLIEST_INSTALLS = (
    f"SELECT userID, appID, installTime FROM ({history_sql.EARLIEST_INSTALL})"
)

HOURLY_REPORT = f"""
SELECT model_name, floor(clickTime / 100)::INT AS click_hour, {evaluation_sql.STANDARD_METRICS}
FROM {evaluation_sql.SCORES} GROUP BY model_name, click_hour"""

USER_HISTORY = build_sql.entity_history(history_sql.USER_CLICKS, "userID", (60, 1440))

INSTALLED_FLAGS = f"""
SELECT row_id, userID, appID, {build_sql.is_installed()}::DOUBLE AS installed
FROM {build_sql.with_app("train_clicks")} c"""
