"""Strict integer parsing and exactly rounded ratios.

Ratios use integer arithmetic to avoid floating-point error. With doubles, 100 * (23 / 160) evaluates to just
below 14.375 and would be rounded down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER_TYPE = "decimal(20, 0)"
# Adding two values up to this limit cannot overflow a bigint.
MAX_SAFE_BIGINT = 2**61
SHARE_DECIMALS = 4


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, ignoring surrounding spaces; null if invalid."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def rounded_ratio(
    numerator: Column, denominator: Column, decimals: int, factor: int = 1
) -> Column:
    """Compute `factor * numerator / denominator` for integer columns, rounded half up; null on division by zero."""
    scale = 2 * factor * 10**decimals

    def scaled_divide(dividend: Column, divisor: Column) -> Column:
        return F.call_function("div", dividend * scale + divisor, divisor * 2)

    abs_num = F.abs(numerator.cast("bigint"))
    abs_den = F.abs(denominator.cast("bigint"))
    magnitude = F.when(
        (abs_num <= MAX_SAFE_BIGINT // scale) & (abs_den <= MAX_SAFE_BIGINT),
        scaled_divide(abs_num, abs_den),
    ).otherwise(
        scaled_divide(abs_num.cast(WIDE_INTEGER_TYPE), abs_den.cast(WIDE_INTEGER_TYPE))
    )
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return F.when(denominator != 0, sign * magnitude / 10**decimals)


def percent(part: Column, whole: Column, decimals: int = SHARE_DECIMALS) -> Column:
    """Return `part` as a percentage of `whole`."""
    return rounded_ratio(part, whole, decimals, factor=100)


def per_million(count_col: str) -> Column:
    """Return `count_col` per million of the `population` column, rounded to two decimals."""
    return rounded_ratio(F.col(count_col), F.col("population"), 2, factor=1_000_000)


def to_share_units(share: Column) -> Column:
    """Convert a share from `percent` to a fixed-point integer, so that sums are exact."""
    return F.rint(share * 10**SHARE_DECIMALS).cast("bigint")


def mean_share(total_units: Column, share_count: Column) -> Column:
    """Return the rounded mean of `share_count` shares whose `to_share_units` values sum to `total_units`."""
    return rounded_ratio(total_units, share_count * 10**SHARE_DECIMALS, SHARE_DECIMALS)


def sum_where(condition: Column, value_col: str) -> Column:
    """Aggregate function: sum `value_col` over the rows matching `condition`, or return 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, F.col(value_col))), F.lit(0))
