"""Feature layouts: the features of a click, their encodings and their order in the feature vector."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    format_string,
    lit,
    raise_error,
    when,
)

from convlift.functions.encoders import (
    BinaryEncoder,
    Encoder,
    MultiColumnEncoder,
    OneHotEncoder,
    PassthroughEncoder,
)
from convlift.operators.windows import (
    MEASURES,
    MINUTE_WIDTHS,
    PACKED_WIDTHS,
    history_column_names,
)

# Maximum value declared by the platform for each ID and category code.
DECLARED_MAXIMA = {
    "userID": 2805118,
    "age": 80,
    "gender": 2,
    "education": 7,
    "marriageStatus": 3,
    "haveBaby": 6,
    "hometown": 3401,
    "residence": 3401,
    "creativeID": 6582,
    "adID": 3616,
    "camgaignID": 720,
    "advertiserID": 91,
    "appID": 433269,
    "appPlatform": 2,
    "positionID": 7654,
    "sitesetID": 2,
    "positionType": 5,
    "appCategory": 503,
    "appCategory_lv1": 5,
    "appCategory_lv2": 11,
    "connectionType": 4,
    "telecomsOperator": 3,
}


class FeatureLayout:
    """An ordered set of encoders. The vector sorts features by name in code-point order, with ``last`` at the end."""

    def __init__(
        self, name: str, encoders: Iterable[Encoder], last: Sequence[str] = ()
    ):
        self.name = name
        self.encoders = list(encoders)
        self.features = {
            name: sql
            for encoder in self.encoders
            for name, sql in encoder.features().items()
        }
        self.names = [*sorted(self.features.keys() - set(last)), *last]

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns followed by one column per feature, in vector order."""
        return df.selectExpr(
            *keep, *(f"{self.features[name]} AS `{name}`" for name in self.names)
        )

    def grouped(self, encoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Narrow an encoded table by packing features ``X_0`` to ``X_k`` into an array column ``X_0_to_k``.

        ``keep`` lists the non-feature columns to retain. By default, all are retained.
        """
        columns = list(keep) or [
            column for column in encoded.columns if column not in self.features
        ]
        for encoder in self.encoders:
            names = [f"`{name}`" for name in encoder.features()]
            columns += (
                [f"array({', '.join(names)}) AS {encoder.array_name}"]
                if encoder.array_name
                else names
            )
        return encoded.selectExpr(*columns)

    def flag_groups(self) -> list[list[str]]:
        """Return the binary feature names grouped by dimension table, since a table's features vary together."""
        table_by_prefix = {
            encoder.prefix: table
            for table, encoders in DIMENSION_ENCODERS.items()
            for encoder in encoders
        }
        groups = {}
        for encoder in self.encoders:
            if isinstance(encoder, BinaryEncoder | OneHotEncoder):
                groups.setdefault(table_by_prefix.get(encoder.prefix), []).extend(
                    encoder.features()
                )
        return list(groups.values())

    def with_codes(
        self, name: str, codes: Mapping[str, Sequence[int]]
    ) -> FeatureLayout:
        """Return a copy with new codes for the given one-hot columns, e.g. from `collect_distinct_codes`."""
        overrides = {
            column: OneHotEncoder(column, values) for column, values in codes.items()
        }
        return FeatureLayout(
            name, (overrides.get(encoder.prefix, encoder) for encoder in self.encoders)
        )


def one_hot(column: str, first: int = 0) -> OneHotEncoder:
    """Build a one-hot encoder over a column's declared range, including codes absent from the data."""
    return OneHotEncoder(column, range(first, DECLARED_MAXIMA[column] + 1))


def binary_encoder(column: str, prefix: str | None = None) -> BinaryEncoder:
    """Build a binary encoder with enough bits for a column's declared maximum."""
    return BinaryEncoder(column, DECLARED_MAXIMA[column], prefix)


def matched_key_column(key: str) -> str:
    """Return the name of the column that holds a click's join key if the lookup matched, and null otherwise."""
    return f"found_{key}"


def one_hot_columns(encoders: Iterable[Encoder]) -> list[str]:
    """Return the input columns of the one-hot encoders in ``encoders``."""
    return [
        encoder.column for encoder in encoders if isinstance(encoder, OneHotEncoder)
    ]


def encoded_columns(
    encoders: Iterable[Encoder], only_with: str | None = None
) -> list[str]:
    """Build select expressions for the encoders' features, null wherever the optional ``only_with`` column is null."""
    features = {
        name: sql for encoder in encoders for name, sql in encoder.features().items()
    }
    if only_with:
        features = {
            name: f"if({only_with} IS NULL, NULL, {sql})"
            for name, sql in features.items()
        }
    return [f"{sql} AS `{name}`" for name, sql in features.items()]


def collect_distinct_codes(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[int]]:
    """Return each column's distinct non-null codes in one pass. Each names a feature, so all are collected."""
    pairs = (
        df.unpivot([], list(columns), "column", "code").dropna().distinct().collect()
    )
    return {
        column: sorted(code for name, code in pairs if name == column)
        for column in columns
    }


def with_fixed_one_hot(
    df: DataFrame, column: str, maximum: int, *, strict: bool = False
) -> DataFrame:
    """Add a ``status`` column and the one-hot array column ``<column>_0_to_<maximum>``.

    Nulls are marked 'missing' and encoded as zeros. Values outside the range are marked 'out_of_range'
    and encoded as nulls, or fail the job if ``strict`` is set.
    """
    value, size = col(column), maximum + 1
    out_of_range = ~value.between(0, maximum)
    status = (
        when(value.isNull(), "missing")
        .when(out_of_range, "out_of_range")
        .otherwise("ok")
    )
    invalid_result = array_repeat(lit(None).cast("double"), size)
    if strict:
        invalid_result = raise_error(
            format_string(f"{column} %d is outside 0..{maximum}", value)
        )
        status = when(out_of_range, invalid_result).otherwise(status)
    zeros_before, zeros_after = (
        array_repeat(lit(0.0), count.cast("int")) for count in (value, maximum - value)
    )
    encoded = (
        when(value.isNull(), array_repeat(lit(0.0), size))
        .when(out_of_range, invalid_result)
        .otherwise(concat(zeros_before, array(lit(1.0)), zeros_after))
    )
    return df.withColumns({"status": status, f"{column}_0_to_{maximum}": encoded})


def _sort_by_prefix(encoders: Iterable[Encoder]) -> list[Encoder]:
    return sorted(encoders, key=lambda encoder: encoder.prefix)


def _key_binary_encoder(key: str) -> BinaryEncoder:
    return BinaryEncoder(matched_key_column(key), DECLARED_MAXIMA[key], prefix=key)


AGE = PassthroughEncoder("known_age", "age")
USER = (
    one_hot("gender"),
    one_hot("education"),
    one_hot("marriageStatus"),
    one_hot("haveBaby"),
    binary_encoder("hometown", "home_town"),
    binary_encoder("residence"),
)
CREATIVE = (
    binary_encoder("adID"),
    binary_encoder("camgaignID"),
    binary_encoder("advertiserID"),
    binary_encoder("appID"),
    one_hot("appPlatform", first=1),
)
POSITION = (one_hot("sitesetID"), one_hot("positionType"))
APP = (one_hot("appCategory_lv1"), one_hot("appCategory_lv2"))
CONTEXT = (one_hot("connectionType"), one_hot("telecomsOperator"))
INSTALLED = PassthroughEncoder("installed")

# Encoders for each dimension table. Age is handled separately because it can be null for a known user.
DIMENSION_ENCODERS = {
    "user_profiles": USER,
    "ad_creatives": CREATIVE,
    "ad_positions": POSITION,
    "app_categories": APP,
}

# The 133 features that do not depend on click time.
STATIC = FeatureLayout(
    "static", _sort_by_prefix([AGE, *USER, *CREATIVE, *POSITION, *APP, *CONTEXT])
)


def window_tag(entity: str) -> str:
    """Return the infix between measure and window width in an entity's traffic ratio feature names."""
    return f"_{entity}_slide"


def standard_layout(
    window_count: int = len(PACKED_WIDTHS),
    ratio_entities: Sequence[str] = ("user",),
    history_entities: Sequence[str] = (),
    history_widths: Sequence[int] = MINUTE_WIDTHS,
) -> FeatureLayout:
    """Build a layout of static, install flag, and per-entity traffic ratio and history features (156 by default)."""
    ratio_encoders = [
        MultiColumnEncoder(f"ratio_{measure}{window_tag(entity)}", window_count)
        for entity in ratio_entities
        for measure in MEASURES
    ]
    history_encoders = [
        PassthroughEncoder(f"{entity}_{name}")
        for entity in history_entities
        for name in history_column_names(history_widths)
    ]
    return FeatureLayout(
        "standard",
        _sort_by_prefix(
            [*STATIC.encoders, INSTALLED, *ratio_encoders, *history_encoders]
        ),
    )


# 205 features: one-hot age in years, binary-encoded app category, and no window features.
ONE_HOT_AGE = FeatureLayout(
    "one_hot_age",
    [
        *_sort_by_prefix(
            [
                one_hot("age"),
                *USER,
                *CREATIVE,
                *POSITION,
                binary_encoder("appCategory"),
                *CONTEXT,
            ]
        ),
        INSTALLED,
    ],
    last=["installed"],
)

# Dimension features only, including binary-encoded user, creative and placement IDs.
ID_BITS = FeatureLayout(
    "id_bits",
    [
        *(_key_binary_encoder("userID"), binary_encoder("age"), *USER),
        *(_key_binary_encoder("creativeID"), *CREATIVE),
        *(_key_binary_encoder("positionID"), *POSITION),
        binary_encoder("appCategory"),
    ],
)
