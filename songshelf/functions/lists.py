"""Column expressions for arrays and for sheet cells that hold ``|``-delimited values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from songshelf.functions.columns import ColumnOrName, bind, record

SEPARATOR = "|"


def split_cell(cell: ColumnOrName) -> Column:
    """Split a cell on the separator without trimming, keeping empty values."""
    return F.split(cell, "\\" + SEPARATOR)


def split_non_empty(cell: ColumnOrName) -> Column:
    """Split a cell on the separator without trimming, dropping empty values."""
    return F.array_remove(split_cell(cell), "")


def join_cell(values: ColumnOrName) -> Column:
    """Join the non-null values with the separator. Return ``''`` if there are none, or null for a null array."""
    return F.array_join(values, SEPARATOR)


def join_or_null(values: ColumnOrName) -> Column:
    """Join the non-null values with the separator, or return null if there are none."""
    return bind(
        F.array_compact(values),
        lambda non_null: F.when(F.size(non_null) > 0, join_cell(non_null)),
    )


def null_to_empty_array(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def last_element(values: Column) -> Column:
    """Return the last element, or null for an empty array."""
    return F.try_element_at(values, F.lit(-1))


def matching_condition_names(**conditions: Column) -> Column:
    """Return the names of the conditions that evaluate to true, in argument order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def collect_in_order(value: Column, order_by: ColumnOrName) -> Column:
    """Collect a group's non-null values into an array sorted by ``order_by``, deduplicating on both columns."""
    return F.sort_array(
        F.collect_set(
            F.when(value.isNotNull(), F.struct(order_by, value.alias("value")))
        )
    )["value"]


def first_occurrences(values: Column) -> Column:
    """Return ``(pos, value)`` for the first occurrence of each distinct non-null value, in array order.

    Sorting avoids scanning the array once per value, which keeps this efficient for very large arrays.
    """

    def first_per_value(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["value"].eqNullSafe(F.get(entries, i - 1)["value"]),
        )

    sorted_entries = F.sort_array(
        F.transform(values, lambda value, pos: record(value=value, pos=pos))
    )
    first_entries = bind(sorted_entries, first_per_value)
    return F.sort_array(
        F.transform(
            first_entries, lambda entry: record(pos=entry["pos"], value=entry["value"])
        )
    )
