"""Column expressions for conversion labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Clicks at or after this packed timestamp may have conversions that have not been reported yet.
LABEL_CUTOFF = 270000

# Labels can be stored as floats, so classes are defined by thresholds rather than equality.
NEGATIVE_THRESHOLD = 0.1
POSITIVE_THRESHOLD = 0.9


def is_positive(label_column: str = "label") -> Column:
    """Check whether the click converted."""
    return col(label_column) >= POSITIVE_THRESHOLD


def is_negative(label_column: str = "label") -> Column:
    """Check whether the click did not convert."""
    return col(label_column) <= NEGATIVE_THRESHOLD


def binarize_label(label_column: str = "label") -> Column:
    """Return 1 for positives, 0 for negatives, and null for labels between the thresholds."""
    return when(is_positive(label_column), 1).when(is_negative(label_column), 0)


def is_immature(cutoff: int = LABEL_CUTOFF) -> Column:
    """Check whether a click has a negative label that is too recent to rule out a delayed conversion."""
    return (col("clickTime") >= cutoff) & (col("label") <= 0)
