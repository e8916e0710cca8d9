"""DuckDB reference queries for `convlift.plans.features`."""

from convlift.plans import build_sql as sql
from convlift.plans.build_sql import (
    APP_BLOCKS,
    CLICK_KEYS,
    CONTEXT_BLOCKS,
    CREATIVE_BLOCKS,
    MATURE_CLICKS,
    POSITION_BLOCKS,
    USER_BLOCKS,
    select_as_arrays,
    binary_encode,
    columns,
)

USER_FEATURES = f"""
SELECT userID, k.age::DOUBLE AS age, {columns(*USER_BLOCKS)}
FROM {sql.USERS} u LEFT JOIN {sql.KNOWN_AGES} k USING (userID)"""

CREATIVE_FEATURES = (
    f"SELECT creativeID, {columns(*CREATIVE_BLOCKS)} FROM {sql.CREATIVES} a"
)

POSITION_FEATURES = (
    f"SELECT positionID, {columns(*POSITION_BLOCKS)} FROM {sql.POSITIONS} p"
)

APP_CATEGORY_FEATURES = f"SELECT appID, {columns(*APP_BLOCKS)} FROM {sql.APPS} g"

CLICK_ACTIONS = f"""
SELECT set_name, row_id, instanceID, label, clickTime, conversionTime, creativeID, userID, positionID,
       connectionType, telecomsOperator, appID
FROM (SELECT 'train' AS set_name, * FROM {sql.with_app(MATURE_CLICKS)}
      UNION ALL BY NAME
      SELECT 'test' AS set_name, * FROM {sql.with_app("test_clicks")})"""

_NULL_WITHOUT_MATCH = [
    {name: f"if({join_key} IS NULL, NULL, {expr})" for name, expr in block.items()}
    for join_key, blocks in (
        ("u.userID", USER_BLOCKS),
        ("a.creativeID", CREATIVE_BLOCKS),
        ("p.positionID", POSITION_BLOCKS),
        ("g.appID", APP_BLOCKS),
    )
    for block in blocks
]

CLICK_FEATURES = f"""
SELECT {CLICK_KEYS}, {select_as_arrays(*sql.sort_blocks_by_name({"age": "k.age::DOUBLE"}, *_NULL_WITHOUT_MATCH, *CONTEXT_BLOCKS))}
FROM {sql.star_join(MATURE_CLICKS)}"""

INSTALLED_FEATURE = f"""
SELECT row_id, userID, appID, {sql.is_installed()}::DOUBLE AS installed, {sql.is_installed("<")}::DOUBLE AS installed_strict
FROM {sql.with_app(MATURE_CLICKS)} c"""

TRAINING_SET = f"SELECT {CLICK_KEYS}, {select_as_arrays(*sql.STANDARD_BLOCKS)} FROM {sql.TRAINING_CLICKS}"

SCORING_SET = f"SELECT {CLICK_KEYS}, c.instanceID, {select_as_arrays(*sql.STANDARD_BLOCKS)} FROM {sql.SCORING_CLICKS}"

_CATEGORY_BITS = binary_encode("appCategory", "g.appCategory", 9)
_ONE_HOT_AGE = [
    sql.one_hot("age", "u.age", range(81)),
    *USER_BLOCKS,
    *CREATIVE_BLOCKS,
    *POSITION_BLOCKS,
]

LAYOUT_ONE_HOT_AGE = f"""
SELECT c.row_id, c.label, {select_as_arrays(*sql.sort_blocks_by_name(*_ONE_HOT_AGE, _CATEGORY_BITS, *CONTEXT_BLOCKS))},
       {sql.is_installed()}::DOUBLE AS installed
FROM {sql.star_join(MATURE_CLICKS)}"""

LAYOUT_ID_BITS = f"""
SELECT c.row_id, c.label,
       {select_as_arrays(binary_encode("userID", "u.userID", 22), binary_encode("age", "u.age", 7), *USER_BLOCKS)},
       {select_as_arrays(binary_encode("creativeID", "a.creativeID", 13), *CREATIVE_BLOCKS)},
       {select_as_arrays(binary_encode("positionID", "p.positionID", 13), *POSITION_BLOCKS, _CATEGORY_BITS)}
FROM {sql.star_join(MATURE_CLICKS)}"""

_FEATURE_AGGREGATES = """feature_name, feature_index, count(value) AS row_count, count(*) FILTER (value <> 0) AS nonzero_count,
    coalesce(sum(value), 0) AS value_sum"""

CSV_SINK = f"SELECT {_FEATURE_AGGREGATES} FROM {sql.feature_values(sql.TRAINING_CLICKS)} GROUP BY ALL"

FEATURE_TABLE_REFRESH = " UNION ALL ".join(
    f"SELECT '{set_name}' AS set_name, {_FEATURE_AGGREGATES} FROM {sql.feature_values(from_clause)} GROUP BY ALL"
    for set_name, from_clause in (
        ("train", sql.TRAINING_CLICKS),
        ("test", sql.SCORING_CLICKS),
    )
)

FEATURE_TABLE_MATERIALIZE = " UNION ALL ".join(
    f"""
    SELECT {request_no} AS request_no, {cutoff} AS cutoff, '{version}' AS input_version, {request_no == 3} AS reused,
           count(*) AS row_count, count(*) FILTER (label >= 1) AS positives, count(appID) AS with_app
    FROM {sql.with_app("train_clicks")} WHERE NOT (clickTime >= {cutoff} AND label <= 0)"""
    for request_no, cutoff, version in (
        (1, 270000, "a"),
        (2, 280000, "a"),
        (3, 270000, "a"),
        (4, 270000, "b"),
    )
)
