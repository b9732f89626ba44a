"""Apply bulk corrections to catalog items from an edited spreadsheet, using the shelf mark as the join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions import payloads
from songshelf.functions.columns import quoted, record
from songshelf.functions.lists import join_cell, matching_condition_names
from songshelf.functions.text import is_blank, trim, typed, zero_pad
from songshelf.operators.changes import change_set, of_kind
from songshelf.operators.reshape import update
from songshelf.operators.skew import last_per_key, lookup_join
from songshelf.site import DEFAULT_SITE, Site

YEAR_FIELD = "field_publish_date_year"
CORRECTABLE_FIELDS = (
    "title",
    "field_full_title",
    "field_first_line",
    "field_first_line_of_chorus",
    "field_instrumentation",
    "field_publish_date_text",
    YEAR_FIELD,
)
SHELF_MARK_COLUMNS = ("field_box", "field_item_id")

_SHELF_MARK_KEY = ["_box", "_number"]


def plan_corrections(
    sheet: DataFrame,
    items: DataFrame,
    attributes: Sequence[str] = CORRECTABLE_FIELDS,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return each matched item's ``status``, ``changed_fields``, ``old`` and ``new`` values, and PATCH request.

    The sheet is deduplicated by shelf mark, keeping the last row, and blank cells are ignored. The status is patched,
    unchanged, or ambiguous if several items share the shelf mark. Ambiguous items are not modified.
    """
    dtypes = dict(items.dtypes)
    parsed_cells = record(
        **{name: _parse_cell(name, dtypes[name]) for name in attributes}
    )
    keyed_rows = sheet.select(
        *_sheet_join_key(), "row_id", parsed_cells.alias("cells")
    ).dropna(subset=_SHELF_MARK_KEY)
    latest_edits = last_per_key(keyed_rows, _SHELF_MARK_KEY, "row_id").join(
        _holders(items), _SHELF_MARK_KEY
    )
    stored_items = items.select(
        *_item_join_key(),
        F.col("id").alias("item_id"),
        F.struct(*attributes).alias("old")
    )

    changes = {
        name: F.nullif(F.col("cells")[name], F.col("old")[name]) for name in attributes
    }
    changed_fields = join_cell(
        matching_condition_names(
            **{name: value.isNotNull() for name, value in changes.items()}
        )
    )
    status = (
        F.when(F.col("holders") > 1, "ambiguous")
        .when(changed_fields == "", "unchanged")
        .otherwise("patched")
    )
    new_values = {
        name: F.coalesce(F.when(_is_patched(), value), F.col("old")[name])
        for name, value in changes.items()
    }
    changed_attrs = record(**changes)
    patch_cols = payloads.patch_request(
        site,
        site.item_type,
        F.col("item_id"),
        keep_nulls=False,
        attributes=changed_attrs,
    )
    matched_df = lookup_join(
        stored_items, latest_edits, _SHELF_MARK_KEY, "inner"
    ).withColumns({"status": status, "changed_fields": changed_fields})
    output_cols = (
        "item_id",
        "row_id",
        "status",
        "changed_fields",
        "old",
        record(**new_values).alias("new"),
    )
    return matched_df.select(*output_cols, *patch_cols).withColumn(
        "body", F.when(_is_patched(), F.col("body"))
    )


def build_correction_changes(plan: DataFrame) -> DataFrame:
    """Build one PATCH request per patched item, containing only the changed attributes."""
    return change_set(of_kind(plan.filter(_is_patched()), "item_edit"))


def get_corrected_items(plan: DataFrame) -> DataFrame:
    """Return the ``id`` and new attribute values of each patched item."""
    return plan.filter(_is_patched()).select(F.col("item_id").alias("id"), "new.*")


def apply_corrections(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the item table with the planned corrections applied."""
    return update(items, get_corrected_items(plan))


def build_correction_log(plan: DataFrame) -> DataFrame:
    """Return one row per item and changed ``field``, with its ``old_value`` and ``new_value``."""

    def build_field_diff(name: str) -> Column:
        old_value, new_value = (
            F.col(version)[name].cast("string") for version in ("old", "new")
        )
        return record(field=name, old_value=old_value, new_value=new_value)

    field_diffs = plan.select(
        "row_id",
        "item_id",
        F.inline(F.array(*map(build_field_diff, plan.schema["old"].dataType.names))),
    )
    return field_diffs.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def find_unmatched_rows(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Return sheet rows whose shelf mark matches zero or multiple items, with the count in ``matching_items``."""
    joined_df = lookup_join(
        sheet.select("*", *_sheet_join_key()),
        _holders(items).withColumnRenamed("holders", "_holders"),
        _SHELF_MARK_KEY,
    )
    with_match_counts = joined_df.withColumn(
        "matching_items", F.coalesce("_holders", F.lit(0))
    ).drop(*_SHELF_MARK_KEY, "_holders")
    return with_match_counts.filter(F.col("matching_items") != 1)


def _is_patched() -> Column:
    return F.col("status") == "patched"


def _sheet_join_key() -> list[Column]:
    return [
        F.when(~is_blank(source_col), zero_pad(trim(source_col))).alias(key_col)
        for source_col, key_col in zip(SHELF_MARK_COLUMNS, _SHELF_MARK_KEY)
    ]


def _item_join_key() -> list[Column]:
    return [
        F.col(source_col).alias(key_col)
        for source_col, key_col in zip(SHELF_MARK_COLUMNS, _SHELF_MARK_KEY)
    ]


def _holders(items: DataFrame) -> DataFrame:
    return items.groupBy(*_item_join_key()).agg(F.count("*").alias("holders"))


def _parse_cell(name: str, data_type: str) -> Column:
    cell = quoted(name).cast("string")
    is_valid = (
        cell.rlike(r"\A[0-9]{1,4}(\.0)?\z") if name == YEAR_FIELD else ~is_blank(cell)
    )
    return F.when(is_valid, typed(cell, data_type))
