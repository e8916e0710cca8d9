"""DuckDB SQL equivalents of the jobs in `convlift.plans.preparation`."""

from convlift.plans.build_sql import MATURE_CLICKS, star_join

_PROFILE_COLUMNS = (
    "age",
    "gender",
    "education",
    "marriageStatus",
    "haveBaby",
    "hometown",
    "residence",
)

FIRST_PER_KEY = f"""
SELECT userID, {", ".join(f"first({name} ORDER BY row_id) FILTER ({name} IS NOT NULL) AS {name}" for name in _PROFILE_COLUMNS)}
FROM user_profiles WHERE userID IS NOT NULL GROUP BY userID"""

STAR_JOIN = f"""
SELECT c.* EXCLUDE (appID), u.* EXCLUDE (userID), a.* EXCLUDE (creativeID), p.* EXCLUDE (positionID), g.appCategory
FROM {star_join("train_clicks")}"""

DROP_IMMATURE_NEGATIVES = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_position, label, clickTime FROM {MATURE_CLICKS}"""

EXCEPT_ROWS = """
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_position, * EXCLUDE (row_id)
FROM test_clicks c WHERE NOT EXISTS (FROM libsvm_samples s WHERE s.instanceID = c.instanceID)"""

SORT_ROWS = """
SELECT row_number() OVER (ORDER BY installTime NULLS LAST, userID NULLS LAST, appID NULLS LAST) - 1 AS sort_position, *
FROM user_app_actions"""

ORDERED_SPLIT = f"""
SELECT row_id, label, if(row_position < floor(0.8::DOUBLE * count(*) OVER ()), 'train', 'test') AS split_name
FROM ({DROP_IMMATURE_NEGATIVES})"""

TRAIN_EVAL_TEST_SPLIT = f"""
SELECT row_id, label, row_position,
       CASE WHEN row_position < floor(0.85::DOUBLE * before_test) THEN 'train'
            WHEN row_position < before_test THEN 'eval' ELSE 'test' END AS split_name
FROM (SELECT *, floor(0.85::DOUBLE * count(*) OVER ()) AS before_test FROM ({DROP_IMMATURE_NEGATIVES}))"""

CLASS_WEIGHTS = f"""
SELECT row_id, label,
       if(label >= 0.9, count(*) FILTER (label <= 0.1) OVER () / count(*) FILTER (label >= 0.9) OVER (), 1) AS weight
FROM {MATURE_CLICKS}"""
