"""DuckDB SQL equivalents of the jobs in `convlift.plans.ingest`."""

from convlift.plans import build_sql as sql

_CLICK_TYPES = {
    "label": "INT",
    "clickTime": "INT",
    "conversionTime": "INT",
    "creativeID": "BIGINT",
    "userID": "BIGINT",
    "positionID": "BIGINT",
    "connectionType": "INT",
    "telecomsOperator": "INT",
}


def is_number(expr: str) -> str:
    """Return a SQL predicate that checks whether ``expr`` is an ASCII decimal that casts to a finite double."""
    return rf"""(regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(try_cast({expr} AS DOUBLE)), false))"""


def _split_fields(suffix: str, separator: str) -> str:
    return f"""(
    SELECT *, [trim(field, ' ' || chr(13)) FOR field IN string_split(line, {separator})] AS fields
    FROM delimited_lines WHERE ends_with(file_name, '{suffix}'))"""


def _field_by_name(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


_ANY_BAD_VALUE = " OR ".join(
    f"{_field_by_name(name)} <> '' AND NOT (regexp_full_match({_field_by_name(name)}, '[+-]?[0-9]+') "
    f"AND try_cast({_field_by_name(name)} AS {sql_type}) IS NOT NULL)"
    for name, sql_type in _CLICK_TYPES.items()
)
_CLICK_VALUES = ", ".join(
    f"if(status = 'ok', try_cast({_field_by_name(name)} AS {sql_type}), NULL) AS {name}"
    for name, sql_type in _CLICK_TYPES.items()
)

CLICK_CSV_INGEST = f"""
SELECT row_id, file_name, status, {_CLICK_VALUES}, if(status = 'ok', NULL, line) AS bad_line
FROM (
    SELECT *, CASE WHEN len(fields) <> len(header) THEN 'field_count'
                   WHEN {_ANY_BAD_VALUE} THEN 'bad_value' ELSE 'ok' END AS status
    FROM (SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file AS place
          FROM {_split_fields(".csv", "','")} WINDOW in_file AS (PARTITION BY file_name ORDER BY row_id))
    WHERE place > 1 AND fields <> [''])"""

_SAMPLE_VALUES = ", ".join(
    f"if(status = 'ok', try_cast(fields[{position}] AS DOUBLE), NULL) AS {name}"
    for position, name in enumerate(
        ["label", *(f"feature_{index}" for index in range(12))], start=1
    )
)

TSV_SCAN_LABELED = f"""
SELECT row_id, status, {_SAMPLE_VALUES}
FROM (
    SELECT *, CASE WHEN len(fields) <> 13 THEN 'field_count'
                   WHEN fields[1] <> '' AND list_bool_and([field = '' OR {is_number("field")} FOR field IN fields])
                   THEN 'ok' ELSE 'bad_value' END AS status
    FROM {_split_fields(".tsv", "chr(9)")} WHERE fields <> [''])"""

TRAINING_SET_UPDATE = f"""
WITH all_clicks AS MATERIALIZED (
    SELECT 'log' AS origin, * FROM train_clicks
    UNION ALL BY NAME
    SELECT 'delivery' AS origin, row_id, {", ".join(_CLICK_TYPES)} FROM ({CLICK_CSV_INGEST})
    WHERE status = 'ok' AND label IS NOT NULL AND clickTime IS NOT NULL)
SELECT origin, row_id, label, clickTime, [{", ".join(sql.FEATURE_NAMES)}] AS features
FROM (SELECT c.origin, c.row_id, c.label, c.clickTime, {sql.columns(*sql.STANDARD_BLOCKS)}
      FROM {sql.TRAINING_CLICKS.replace("train_clicks", "all_clicks")})"""
