"""General-purpose column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def null_as_false(condition: Column | str) -> Column:
    """Replace nulls in ``condition`` with false."""
    return F.coalesce(condition, F.lit(False))


def null_as_zero(column: Column | str) -> Column:
    """Replace nulls in ``column`` with 0."""
    return F.coalesce(column, F.lit(0))


def row_sum(col_names: Iterable[str]) -> Column:
    """Return the row-wise sum of the named columns."""
    return reduce(operator.add, map(F.col, col_names))


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over rows matching ``condition``; null if none has a non-null value."""
    return F.sum(F.when(condition, F.col(col_name)))


def has_multiple_values(col_name: str) -> Column:
    """Check whether a group has multiple distinct non-null values, avoiding a distinct count."""
    return null_as_false(F.min(col_name) != F.max(col_name))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
