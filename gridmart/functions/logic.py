"""Boolean, conditional and code lookup expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def null_to_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    first, *rest = cases
    expr = F.when(*first)
    for condition, value in rest:
        expr = expr.when(condition, value)
    return expr.otherwise(otherwise)


def map_code(
    code: ColumnOrName, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up a code in a small mapping, returning `default` for unknown or null codes."""
    lookup = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    value = F.try_element_at(lookup, as_column(code))
    return value if default is None else F.coalesce(value, F.lit(default))
