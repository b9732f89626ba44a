"""Plan item requests from a cleaned sheet: map columns to attributes and determine which rows are ready to send."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.functions.lists import join_cell
from songshelf.functions.text import is_blank
from songshelf.operators.load import pending, requests, sheet_ids
from songshelf.operators.load.reconciling import TERM_KEY
from songshelf.operators.skew import lookup_join
from songshelf.site import DEFAULT_SITE, TERM_FIELDS, Site
from songshelf.sources.schemas import ITEM_ATTRIBUTES
from songshelf.sources.sheets import MissingColumnsError

READY, NO_TITLE = "ready", "no_title"


def map_attributes(
    sheet: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a string column for each item attribute. ``mapping`` maps attribute names to source columns.

    Unmapped attributes use the column of the same name, or null if there is none. The title is required: it falls
    back to a raw sheet's ``dc_title``, and ``MissingColumnsError`` is raised if it has no source column.
    """
    source_columns = {name: name for name in ITEM_ATTRIBUTES if name in sheet.columns}
    source_columns = {"title": "dc_title", **source_columns, **(mapping or {})}
    if unknown := sorted(source_columns.keys() - set(ITEM_ATTRIBUTES)):
        raise ValueError(
            f"{unknown} are not among the item attributes {ITEM_ATTRIBUTES}."
        )
    if missing := {
        name: column
        for name, column in source_columns.items()
        if column not in sheet.columns
    }:
        raise MissingColumnsError(
            f"No column feeds {list(missing)}: the sheet lacks {list(missing.values())}."
        )
    values = {
        name: quoted(source_columns[name]) if name in source_columns else F.lit(None)
        for name in ITEM_ATTRIBUTES
    }
    return sheet.withColumns(
        {name: value.cast("string") for name, value in values.items()}
    )


def plan_items(
    sheet: DataFrame, terms: DataFrame, log: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the term ids, ``open_terms`` count, ``status`` and request for each mapped sheet row with a non-null key.

    The status is created, no_title, waiting (for terms) or ready. Only ready rows have a ``body``, and
    ``attribute_names`` lists the attributes it contains.
    """
    rows = sheet.select("row_id", "file_identifier", *ITEM_ATTRIBUTES, *TERM_FIELDS)
    pending_by_item = pending.get_term_mentions(sheet, terms, log).groupBy(
        "file_identifier"
    )
    pending_counts = pending_by_item.agg(
        F.count_distinct(*TERM_KEY).alias("open_terms")
    )
    with_counts = lookup_join(
        sheet_ids.with_linked_ids(rows, terms, log), pending_counts, "file_identifier"
    ).fillna(0, "open_terms")
    status = (
        F.when(F.col("created"), "created")
        .when(is_blank("title"), NO_TITLE)
        .when(F.col("open_terms") > 0, "waiting")
        .otherwise(READY)
    )
    with_status = with_counts.withColumn("status", status)
    item_requests = requests.build_item_requests(
        with_status, site, keep=["status", "title", "field_full_title", "open_terms"]
    )
    attribute_names = F.json_object_keys(F.get_json_object("body", "$.data.attributes"))
    return item_requests.withColumn(
        "body", F.when(F.col("status") == READY, F.col("body"))
    ).select(
        "row_id",
        "file_identifier",
        "status",
        "title",
        "field_full_title",
        *(f"{field}_id" for field in TERM_FIELDS),
        "open_terms",
        join_cell(F.sort_array(attribute_names)).alias("attribute_names"),
        "method",
        "path",
        "body",
    )
