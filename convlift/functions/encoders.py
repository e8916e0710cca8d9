"""Encoders that turn one column into a group of numeric features, and helpers for feature arrays.

Features are defined as SQL strings because a layout has hundreds of them, and Spark accepts a list of
SQL expressions in a single call.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright, when

PADDING_PREFIX = "full256"


class Encoder(ABC):
    """Base class for encoders of double features named ``<prefix>_<suffix>``. Null inputs encode as 0."""

    def __init__(self, prefix: str, suffixes: Iterable[int]):
        self.prefix = prefix
        self.suffixes = list(suffixes)

    @abstractmethod
    def feature(self, suffix: int) -> str:
        """Return the SQL expression for one feature."""

    def features(self) -> dict[str, str]:
        """Map each feature name to its SQL expression, in suffix order."""
        return {
            f"{self.prefix}_{suffix}": self.feature(suffix) for suffix in self.suffixes
        }

    def array(self) -> Column:
        """Return all features as one array column, in suffix order."""
        return expr(f"array({', '.join(self.features().values())})")

    @property
    def array_name(self) -> str | None:
        """Return ``<prefix>_0_to_<k>`` if the suffixes match the array indices, otherwise None."""
        if self.suffixes and self.suffixes == list(range(len(self.suffixes))):
            return f"{self.prefix}_0_to_{self.suffixes[-1]}"
        return None


class OneHotEncoder(Encoder):
    """One-hot encode a column over the given codes. Unknown codes encode as all zeros."""

    def __init__(self, column: str, codes: Iterable[int]):
        super().__init__(column, codes)
        self.column = column

    def feature(self, suffix: int) -> str:
        return f"if(`{self.column}` <=> {suffix}, 1d, 0d)"


class BinaryEncoder(Encoder):
    """Binary-encode an integer, least significant bit first, using the bit width of ``max_value``.

    Negative values use two's complement, and higher bits are truncated.
    """

    def __init__(self, column: str, max_value: int, prefix: str | None = None):
        super().__init__(prefix or column, range(max_value.bit_length()))
        self.column = column

    def feature(self, suffix: int) -> str:
        return f"double(shiftright(coalesce(`{self.column}`, 0L), {suffix}) & 1)"

    def loses_bits(self) -> Column:
        """Check whether the value is outside the range that encodes losslessly. False for null."""
        return (
            shiftright(coalesce(self.column, lit(0)).cast("bigint"), len(self.suffixes))
            != 0
        )


class MultiColumnEncoder(Encoder):
    """Pass through the numeric columns ``<prefix>_0`` to ``<prefix>_<num_columns - 1>``."""

    def __init__(self, prefix: str, num_columns: int):
        super().__init__(prefix, range(num_columns))

    def feature(self, suffix: int) -> str:
        return zero_if_missing(f"{self.prefix}_{suffix}")


class PassthroughEncoder(Encoder):
    """Pass through a single numeric column."""

    def __init__(self, column: str, name: str | None = None):
        super().__init__(name or column, ())
        self.column = column

    def feature(self, suffix: int = 0) -> str:
        return zero_if_missing(self.column)

    def features(self) -> dict[str, str]:
        return {self.prefix: self.feature()}


class ExpressionEncoder(PassthroughEncoder):
    """Compute a single feature from a SQL expression, as recorded in a saved model card."""

    def __init__(self, name: str, expression: str):
        super().__init__(name)
        self.expression = expression

    def feature(self, suffix: int = 0) -> str:
        return self.expression


def zero_if_missing(column: str) -> str:
    """Return a SQL expression that casts a column to double and replaces null and NaN with 0."""
    return f"nanvl(coalesce(double(`{column}`), 0d), 0d)"


def split_category_levels(column: str = "appCategory") -> dict[str, Column]:
    """Split a code of the form ``100 * first + second`` into its levels: 503 is (5, 3), 2 is (0, 2)."""
    return {
        f"{column}_lv1": expr(f"int(`{column}` div 100)"),
        f"{column}_lv2": col(column) % 100,
    }


def indicator(condition: Column) -> Column:
    """Return 1.0 if the condition is true and 0.0 if it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def padded_names(names: Sequence[str], size: int) -> list[str]:
    """Pad a list of feature names to length ``size`` with placeholder names."""
    return [*names, *(f"{PADDING_PREFIX}_{index}" for index in range(len(names), size))]


def feature_array(names: Sequence[str], size: int = 0) -> Column:
    """Assemble columns into an array, zero-padded to ``size``. Longer arrays are not truncated."""
    expressions = [f"`{name}`" for name in names] + ["0d"] * (size - len(names))
    return expr(f"array({', '.join(expressions)})")


def square_grid(names: Sequence[str], side: int) -> Column:
    """Reshape columns into a zero-padded ``side`` x ``side`` matrix in row-major order."""
    if len(names) > side * side:
        raise ValueError(f"{len(names)} features do not fit a {side} x {side} grid.")
    return F.array(
        *(
            feature_array(names[row * side : (row + 1) * side], side)
            for row in range(side)
        )
    )
