"""DuckDB building blocks for the ``*_sql`` modules.

These reference queries favor simple SQL and share no code or constants with the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

PACKED_WIDTHS = (100, 200, 600, 1200, 2400, 4800, 9600, 16800, 28800, 48000, 60000)
MINUTE_WIDTHS = (60, 120, 360, 720, 1440, 2880, 5760, 10080, 17280, 28800, 36000)

ON_CALENDAR = "clickTime BETWEEN 1 AND 312399"
MATURE_CLICKS = (
    "(SELECT * FROM train_clicks WHERE NOT (clickTime >= 270000 AND label <= 0))"
)


def deduplicate_by_key(table: str, key: str) -> str:
    """Build a subquery that keeps the first row, by ``row_id``, for each non-null key."""
    return (
        f"(SELECT * EXCLUDE (row_id) FROM {table} WHERE {key} IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_id) = 1)"
    )


USERS = deduplicate_by_key("user_profiles", "userID")
CREATIVES = deduplicate_by_key("ad_creatives", "creativeID")
POSITIONS = deduplicate_by_key("ad_positions", "positionID")
APPS = deduplicate_by_key("app_categories", "appID")
KNOWN_AGES = deduplicate_by_key(
    "(SELECT row_id, userID, age FROM user_profiles WHERE age IS NOT NULL)", "userID"
)


def with_app(clicks: str) -> str:
    """Build a subquery that left-joins clicks to creatives to add ``appID``."""
    return f"(SELECT c.*, a.appID FROM {clicks} c LEFT JOIN {CREATIVES} a ON a.creativeID = c.creativeID)"


def star_join(clicks: str) -> str:
    """Build a FROM clause that left-joins clicks to their dimension tables.

    Aliases: clicks ``c``, user ``u``, known age ``k``, creative ``a``, placement ``p`` and app ``g``.
    """
    return f"""{with_app(clicks)} c
        LEFT JOIN {USERS} u ON u.userID = c.userID
        LEFT JOIN {KNOWN_AGES} k ON k.userID = c.userID
        LEFT JOIN {CREATIVES} a ON a.creativeID = c.creativeID
        LEFT JOIN {POSITIONS} p ON p.positionID = c.positionID
        LEFT JOIN {APPS} g ON g.appID = c.appID"""


def elapsed_minutes(time_col: str = "clickTime") -> str:
    """Build an expression that converts a packed DDHHMM time to elapsed minutes."""
    return f"({time_col} // 10000 * 1440 + {time_col} // 100 % 100 * 60 + {time_col} % 100)"


def is_installed(comparison: str = "<=") -> str:
    """Build a 0/1 flag for whether the user of click ``c`` had already installed the advertised app."""
    join_condition = "i.userID = c.userID AND i.appID = c.appID"
    return f"""(EXISTS (FROM user_installedapps i WHERE {join_condition})
        OR EXISTS (FROM user_app_actions i WHERE {join_condition} AND i.installTime {comparison} c.clickTime))::INT"""


def one_hot(prefix: str, expr: str, categories: Iterable[int]) -> dict[str, str]:
    """Return one-hot encoding expressions keyed by feature name."""
    return {
        f"{prefix}_{code}": f"coalesce({expr} = {code}, false)::INT::DOUBLE"
        for code in categories
    }


def binary_encode(prefix: str, expr: str, num_bits: int) -> dict[str, str]:
    """Return binary encoding expressions, one per bit, keyed by feature name."""
    return {
        f"{prefix}_{bit}": f"coalesce(({expr}::BIGINT >> {bit}) & 1, 0)::DOUBLE"
        for bit in range(num_bits)
    }


def columns(*blocks: dict[str, str]) -> str:
    """Build a select list with one column per feature."""
    return ", ".join(
        f"{expr} AS {name}" for block in blocks for name, expr in block.items()
    )


def select_as_arrays(*blocks: dict[str, str]) -> str:
    """Build a select list with one array column per zero-indexed block and scalar columns for the rest."""
    return ", ".join(
        (
            f"[{', '.join(block.values())}] AS {first}_to_{len(block) - 1}"
            if first.endswith("_0")
            else columns(block)
        )
        for block in blocks
        for first in [next(iter(block))]
    )


def sort_blocks_by_name(*blocks: dict[str, str]) -> list[dict[str, str]]:
    """Sort blocks by their lexicographically smallest feature name."""
    return sorted(blocks, key=min)


USER_BLOCKS = [
    one_hot("gender", "u.gender", range(3)),
    one_hot("education", "u.education", range(8)),
    one_hot("marriageStatus", "u.marriageStatus", range(4)),
    one_hot("haveBaby", "u.haveBaby", range(7)),
    binary_encode("home_town", "u.hometown", 12),
    binary_encode("residence", "u.residence", 12),
]
CREATIVE_BLOCKS = [
    binary_encode("adID", "a.adID", 12),
    binary_encode("camgaignID", "a.camgaignID", 10),
    binary_encode("advertiserID", "a.advertiserID", 7),
    binary_encode("appID", "a.appID", 19),
    one_hot("appPlatform", "a.appPlatform", (1, 2)),
]
POSITION_BLOCKS = [
    one_hot("sitesetID", "p.sitesetID", range(3)),
    one_hot("positionType", "p.positionType", range(6)),
]
APP_BLOCKS = [
    one_hot("appCategory_lv1", "trunc(g.appCategory / 100)", range(6)),
    one_hot(
        "appCategory_lv2", "g.appCategory - 100 * trunc(g.appCategory / 100)", range(12)
    ),
]
CONTEXT_BLOCKS = [
    one_hot("connectionType", "c.connectionType", range(5)),
    one_hot("telecomsOperator", "c.telecomsOperator", range(4)),
]


def traffic(key: str | None) -> str:
    """Build a subquery that aggregates mature training clicks into ``click`` and ``buy`` per click time.

    ``click`` counts distinct values of ``key``, or all rows if no key is given. ``buy`` sums the labels.
    """
    count_expr, key_filter = (
        (f"DISTINCT {key}", f"{key} IS NOT NULL") if key else ("*", "true")
    )
    return f"""(SELECT clickTime, count({count_expr}) AS click, sum(label) AS buy
        FROM {with_app(MATURE_CLICKS)} WHERE {ON_CALENDAR} AND {key_filter} GROUP BY clickTime)"""


def ratios(
    history: str, num_windows: int, tag: str = "", also_at: str = "train_clicks"
) -> str:
    """Build a subquery of traffic ratios at every valid click time in ``history`` or the ``also_at`` table."""
    windows = [
        (metric, *window)
        for metric in ("click", "buy")
        for window in enumerate(PACKED_WIDTHS[:num_windows])
    ]
    window_sums = ", ".join(
        f"coalesce(sum({metric}) OVER (ORDER BY clickTime RANGE {width - 1} PRECEDING), 0)::DOUBLE AS {metric}_{index}"
        for metric, index, width in windows
    )
    ratio_exprs = ", ".join(f"""CASE WHEN clickTime < {width} THEN {metric}_{index}
            ELSE coalesce({metric}_{index} / nullif(max({metric}_{index}) FILTER (click IS NOT NULL) OVER (), 0), 0)
            END AS ratio_{metric}{tag}_{index}""" for metric, index, width in windows)
    return f"""(SELECT clickTime, {ratio_exprs} FROM (
        SELECT clickTime, click, {window_sums}
        FROM {history} FULL JOIN (SELECT DISTINCT clickTime FROM {also_at} WHERE {ON_CALENDAR}) USING (clickTime)))"""


def entity_history(
    clicks: str, keys: str, widths: Sequence[int] = MINUTE_WIDTHS
) -> str:
    """Build a query for prior clicks, conversions and conversion rate per key and click time.

    ``clicks`` must have ``weight`` and ``label`` columns.
    """
    features = []
    for width in widths:
        window = f"(PARTITION BY {keys} ORDER BY {elapsed_minutes()} RANGE BETWEEN {width} PRECEDING AND 1 PRECEDING)"
        features += [
            f"coalesce(sum(weight) OVER {window}, 0)::BIGINT AS clicks_{width}",
            f"coalesce(sum(label) OVER {window}, 0)::BIGINT AS conversions_{width}",
            f"coalesce(conversions_{width} / nullif(clicks_{width}, 0), 0) AS rate_{width}",
        ]
    return f"SELECT DISTINCT {keys}, clickTime, {', '.join(features)} FROM {clicks} WHERE {ON_CALENDAR}"


STANDARD_BLOCKS = sort_blocks_by_name(
    {"age": "coalesce(k.age, 0)::DOUBLE"},
    {"installed": f"{is_installed()}::DOUBLE"},
    *USER_BLOCKS,
    *CREATIVE_BLOCKS,
    *POSITION_BLOCKS,
    *APP_BLOCKS,
    *CONTEXT_BLOCKS,
    *(
        {
            f"ratio_{metric}_user_slide_{index}": f"coalesce(w.ratio_{metric}_{index}, 0)"
            for index in range(11)
        }
        for metric in ("click", "buy")
    ),
)
FEATURE_NAMES = sorted(name for block in STANDARD_BLOCKS for name in block)

CLICK_KEYS = (
    "c.row_id, c.label, c.creativeID, c.userID, c.positionID, c.appID, c.clickTime"
)

# FROM clauses that provide the table aliases referenced by `STANDARD_BLOCKS`.
TRAINING_CLICKS = f"""{star_join(MATURE_CLICKS)}
    LEFT JOIN {ratios(traffic("userID"), 11)} w ON w.clickTime = if(c.userID IS NULL, NULL, c.clickTime)"""
SCORING_CLICKS = f"""{star_join("test_clicks")}
    LEFT JOIN {ratios(traffic("userID"), 11, also_at="test_clicks")} w ON w.clickTime = c.clickTime"""


def select_feature_vectors(from_clause: str) -> str:
    """Select ``row_id``, ``label`` and name-ordered ``features`` from `TRAINING_CLICKS` or `SCORING_CLICKS`."""
    return f"""(SELECT row_id, label, [{", ".join(FEATURE_NAMES)}] AS features
        FROM (SELECT c.row_id, c.label, {columns(*STANDARD_BLOCKS)} FROM {from_clause}))"""


def feature_values(from_clause: str) -> str:
    """Build a FROM clause that unpivots feature vectors into rows of feature name, index and ``value``.

    If there are no clicks, each feature gets a single row with a null value.
    """
    return f"""(SELECT unnest({FEATURE_NAMES}) AS feature_name, unnest(range(156))::INT AS feature_index)
        LEFT JOIN (SELECT unnest(features) AS value, unnest(range(156)) AS place FROM {select_feature_vectors(from_clause)})
        ON place = feature_index"""
