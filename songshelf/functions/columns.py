"""General helpers for writing column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, count
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots and backticks that CSV headers can contain."""
    return F.col("`" + name.replace("`", "``") + "`")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression in every branch and lambda that references it. That is expensive for parsing and
    sorting, and makes the cost quadratic inside a lambda over a large array.
    """
    return F.transform(F.array(value), func)[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def mapped(key: ColumnOrName, mapping: Mapping[str, str | int]) -> Column:
    """Look up each row's key in a small literal map, returning null for missing keys."""
    lookup = F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))
    return F.try_element_at(lookup, key)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array from a single literal; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def record(**fields: Column | str | int | bool) -> Column:
    """Build a struct from the given fields, treating non-column values as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Return unique column names, resolving case-insensitive collisions with the first unused suffix from ``_2``."""
    used = {name.lower() for name in reserved}
    result = []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        result.append(
            next(
                candidate
                for candidate in candidates
                if candidate and candidate.lower() not in used
            )
        )
        used.add(result[-1].lower())
    return result
