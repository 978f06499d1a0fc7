"""Null-safe predicates and ordered rule evaluation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def holds(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_blank(column: str) -> Column:
    """Check whether the column is null, empty or contains only spaces."""
    return ~holds(F.trim(column) != "")


def first_matching_rule(rules: Rules, default: Column | str | None = None) -> Column:
    """Return the name of the first rule whose condition is true, or ``default`` if none match."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(default)
