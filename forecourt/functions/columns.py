"""Column expression helpers for rule evaluation, bucketing and lookups."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def _tree_reduce(
    combine: Callable[[Column, Column], Column], exprs: Sequence[Column]
) -> Column:
    """Reduce as a balanced tree; chaining hundreds of operands overflows the analyzer's stack."""
    if len(exprs) == 1:
        return exprs[0]
    mid = len(exprs) // 2
    return combine(
        _tree_reduce(combine, exprs[:mid]), _tree_reduce(combine, exprs[mid:])
    )


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return _tree_reduce(operator.add, list(columns) or [F.lit(0)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def is_in(value: ColumnLike, choices: Iterable[Any]) -> Column:
    """Check membership like ``isin``, but generate one loop instead of a comparison per choice."""
    return F.array_contains(F.lit(list(choices)), column(value))


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return total(holds(condition).cast("int") for condition in conditions)


def labels(rules: Mapping[str, Column]) -> Column:
    """Return a non-null array of the matching rule names, in the order given."""
    names = [F.when(condition, name).otherwise("") for name, condition in rules.items()]
    return F.array_remove(F.array(*names), "")


def first_match(rules: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the key of the first matching rule, or ``default`` if none match."""
    case_expr = None
    for key, condition in rules.items():
        case_expr = (
            F.when(condition, key)
            if case_expr is None
            else case_expr.when(condition, key)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def lookup(key: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), column(key))


def bisect_array(values: ColumnLike, predicate: Callable[[Column], Column]) -> Column:
    """Count matching elements by binary search. The matches must form a prefix of the array."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(predicate(F.get(values, candidate - 1)), candidate).otherwise(
            count
        )

    highest_bit = F.ceil(F.log2(F.size(values) + 1)).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
