"""Column expressions for an item's link fields and publication year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from songshelf.functions.lists import null_to_empty_array
from songshelf.site import CHILD_LISTS, MISSING, TERM_LISTS

# Years outside this range are placeholders or data entry errors, such as 0, 19 and 9999.
EARLIEST_YEAR = 1500
LATEST_YEAR = 2100


def link_ids(field: str) -> Column:
    """Return the ids in an item's link field, preserving order, duplicates and nulls."""
    return F.col(field)["id"] if field in CHILD_LISTS else F.col(field)


def distinct_ids(ids: Column) -> Column:
    """Return the distinct non-null ids in first-seen order. The result is never null."""
    return F.array_except(null_to_empty_array(ids), F.array(F.lit(None)))


def non_deleted_ids(ids: Column) -> Column:
    """Return ``distinct_ids`` without the placeholder for deleted targets."""
    return F.array_remove(distinct_ids(ids), MISSING)


def item_term_ids() -> Column:
    """Return the distinct ids across all of an item's term fields."""
    return distinct_ids(
        F.concat(
            F.array("field_publisher"),
            *(null_to_empty_array(field) for field in TERM_LISTS)
        )
    )


def valid_year_or_null(column: str = "field_publish_date_year") -> Column:
    """Return the publication year, or null if it is outside the valid range."""
    return F.when(F.col(column).between(EARLIEST_YEAR, LATEST_YEAR), F.col(column))
