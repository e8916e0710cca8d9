"""DuckDB reference queries for `convlift.plans.history`."""

from convlift.plans import build_sql as sql
from convlift.plans.build_sql import MATURE_CLICKS, ON_CALENDAR, with_app

_ENTITY_KEYS = {
    "user": "userID",
    "position": "positionID",
    "creative": "creativeID",
    "app": "appID",
}


def _union_across_entities(
    clicks: str, entities: tuple[str, ...], extra_columns: str
) -> str:
    selects = (
        f"SELECT '{entity}' AS entity, {_ENTITY_KEYS[entity]} AS entity_id, {extra_columns} FROM {clicks}"
        for entity in entities
    )
    return f"({' UNION ALL '.join(selects)})"


def _distinct_key_minutes(clicks: str, key: str) -> str:
    return f"(SELECT DISTINCT {key}, clickTime FROM {with_app(clicks)} WHERE {key} IS NOT NULL AND {ON_CALENDAR})"


EARLIEST_INSTALL = """
SELECT userID, appID, min(installTime) AS installTime, count(*) AS install_rows
FROM user_app_actions WHERE userID IS NOT NULL AND appID IS NOT NULL GROUP BY ALL"""

ENTITY_MINUTE_ROLLUP = f"""
SELECT userID, clickTime, count(*) AS click_count, sum(label)::BIGINT AS label_sum
FROM {MATURE_CLICKS} WHERE userID IS NOT NULL GROUP BY ALL"""

CUMULATIVE_COUNTS = """
SELECT *, (sum(click_count) OVER so_far)::BIGINT AS running_clicks,
       (sum(label_sum) OVER so_far)::BIGINT AS running_label_sum
FROM (SELECT clickTime, count(*) AS click_count, sum(label)::BIGINT AS label_sum FROM train_clicks GROUP BY ALL)
WINDOW so_far AS (ORDER BY clickTime)"""

_VOLUMES = " UNION ALL ".join(
    f"""(
    SELECT DISTINCT clickTime, {width} AS width, count(*) OVER recent AS click_count,
           (sum(label) OVER recent)::BIGINT AS label_sum
    FROM train_clicks WHERE {ON_CALENDAR} WINDOW recent AS (ORDER BY clickTime RANGE {width - 1} PRECEDING))"""
    for width in sql.PACKED_WIDTHS
)

TRAILING_COUNTS = f"""
SELECT *,
    coalesce((click_count - min(click_count) OVER w) / nullif(max(click_count) OVER w - min(click_count) OVER w, 0), 0)
        AS click_scaled,
    coalesce((label_sum - min(label_sum) OVER w) / nullif(max(label_sum) OVER w - min(label_sum) OVER w, 0), 0)
        AS label_scaled
FROM ({_VOLUMES}) WINDOW w AS (PARTITION BY width)"""

SLIDE_FEATURES_GLOBAL = f"""
SELECT * FROM {_distinct_key_minutes(MATURE_CLICKS, "userID")}
JOIN {sql.ratios(sql.traffic("userID"), 11, "_user_slide")} USING (clickTime)"""

SLIDE_FEATURES_ALL_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, {key} AS entity_id, w.*
    FROM {_distinct_key_minutes(MATURE_CLICKS, key)} JOIN {sql.ratios(sql.traffic(key), 8)} w USING (clickTime)"""
    for entity, key in _ENTITY_KEYS.items()
)

SLIDE_FEATURES_SCORING = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, {key} AS entity_id, w.*
    FROM {_distinct_key_minutes("test_clicks", key)}
    JOIN {sql.ratios(sql.traffic(None), 8, "", "test_clicks")} w USING (clickTime)"""
    for entity, key in _ENTITY_KEYS.items()
)

ENTITY_TIME_JOIN = f"""
SELECT c.row_id, c.userID, c.clickTime, w.userID IS NOT NULL AS matched, coalesce(COLUMNS('^ratio_'), 0)
FROM test_clicks c LEFT JOIN ({SLIDE_FEATURES_GLOBAL}) w ON w.userID = c.userID AND w.clickTime = c.clickTime"""

USER_CLICKS = "(SELECT *, 1 AS weight FROM train_clicks WHERE userID IS NOT NULL)"

USER_HISTORY_WINDOWS = sql.entity_history(USER_CLICKS, "userID")

_AD_CLICKS = _union_across_entities(
    with_app("train_clicks"),
    ("position", "creative", "app"),
    "clickTime, label, 1 AS weight",
)

AD_HISTORY_WINDOWS = sql.entity_history(
    f"(FROM {_AD_CLICKS} WHERE entity_id IS NOT NULL)", "entity, entity_id"
)


def _lookup_click_history(clicks: str) -> str:
    entities = ("user", "position", "app")
    weighted_clicks = f"""(
        FROM {_union_across_entities(with_app("train_clicks"), entities, "clickTime, label, 1 AS weight")}
        UNION ALL FROM {_union_across_entities(with_app(clicks), entities, "clickTime, 0 AS label, 0 AS weight")})"""
    return f"""
    SELECT row_id, entity, entity_id, coalesce(COLUMNS('^(clicks|conversions|rate)_'), 0)
    FROM {_union_across_entities(with_app(clicks), entities, "row_id, clickTime")}
    LEFT JOIN ({sql.entity_history(weighted_clicks, "entity, entity_id")}) USING (entity, entity_id, clickTime)"""


SCORING_HISTORY_WINDOWS = _lookup_click_history("test_clicks")

TRAINING_HISTORY_WINDOWS = _lookup_click_history(MATURE_CLICKS)
