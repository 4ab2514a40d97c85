"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | date


def as_column(value: ColumnLike) -> Column:
    """Convert an expression, column name or date literal to a Column."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def zero_if_null(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def is_true(condition: ColumnLike) -> Column:
    """Check whether the condition is true, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def isin_integers(column_name: str, values: Iterable[int]) -> Column:
    """Build an IN predicate over integer values. Unlike `isin`, this passes a long list to Spark in one call."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return F.expr(f"{column_name} IN ({in_list})") if in_list else F.lit(False)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching condition, or `otherwise` if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all matching conditions, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
