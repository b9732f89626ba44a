"""Build flat sheets and authority lists from the latest exported copy of each resource."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import deduplicate_column_names, quoted
from songshelf.functions.json_values import members
from songshelf.functions.lists import join_or_null
from songshelf.operators.export.documents import (
    attribute,
    get_latest_resources,
    extract_primary_resources,
)
from songshelf.operators.export.relationships import relationship_links
from songshelf.site import DEFAULT_SITE, TERM_TYPE_PREFIX, VOCABULARIES, Site

ITEM_COLUMNS = {
    "nid": "bigint",
    "langcode": "string",
    "status": "boolean",
    "title": "string",
    "created": "bigint",
    "changed": "bigint",
    "field_box": "string",
    "field_item_id": "string",
    "field_full_title": "string",
    "field_first_line": "string",
    "field_first_line_of_chorus": "string",
    "field_instrumentation": "string",
    "field_publish_date_text": "string",
    "field_publish_date_year": "int",
    "field_publish_location": "string",
    "field_force_public_domain": "boolean",
}

# Relationships included in the item sheet: three to-one, then six to-many.
ITEM_LINKS = (
    "node_type",
    "field_pdf",
    "field_publisher",
    "field_subjects",
    "field_people",
    "field_instrumentation_metadata",
    "field_images",
    "field_duplicates",
    "field_composition_metadata",
)

# Site-internal attributes that catalogers do not need.
HOUSEKEEPING_ATTRIBUTES = (
    "body",
    "path",
    "vid",
    "promote",
    "sticky",
    "default_langcode",
    "revision_timestamp",
    "revision_log",
    "revision_translation_affected",
)

LINK_SEPARATOR = ":::"


def build_item_sheet(
    documents: DataFrame,
    attribute_types: dict[str, str] = ITEM_COLUMNS,
    without: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return one row per item with the given typed attributes and its links formatted as ``type:::id|type:::id``.

    If ``without`` names an attribute or relationship, keep only the items whose latest copy has no value for it.
    An attribute whose name collides with another column (case-insensitive) gets a suffix such as ``_2``.
    """
    aliases = deduplicate_column_names(
        attribute_types, ["id", "resource_type", *ITEM_LINKS, "_wanted", "_fetched"]
    )
    attribute_columns = (
        attribute(name, data_type).alias(alias)
        for (name, data_type), alias in zip(attribute_types.items(), aliases)
    )
    columns = [*attribute_columns, *map(_typed_links, ITEM_LINKS)]
    if without is None:
        predicate = F.lit(True)
    else:
        predicate = attribute(without).isNull() & _typed_links(without).isNull()
    items = get_latest_resources(
        extract_primary_resources(documents, site.item_type),
        *columns,
        predicate.alias("_wanted")
    )
    return items.filter("_wanted").select(
        "id", "resource_type", *map(quoted, aliases), *ITEM_LINKS
    )


def discover_attributes(
    documents: DataFrame, site: Site = DEFAULT_SITE
) -> dict[str, str]:
    """Map every attribute found on exported items to the string type, excluding housekeeping attributes."""
    all_attributes = extract_primary_resources(documents, site.item_type).select(
        F.explode(F.map_keys(members("attributes"))).alias("name")
    )
    catalog_attributes = all_attributes.filter(
        ~F.col("name").isin(*map(site.attribute_for, HOUSEKEEPING_ATTRIBUTES))
    ).distinct()
    names = [row.name for row in catalog_attributes.collect()]
    standard_names = [name for name in ITEM_COLUMNS if name in names]
    return dict.fromkeys([*standard_names, *sorted(names)], "string")


def extract_vocabularies(
    documents: DataFrame, vocabularies: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Return the term authority list: ``taxonomy``, ``id`` and ``name`` of every term in the given vocabularies."""
    terms = get_latest_resources(
        extract_primary_resources(
            documents, *(TERM_TYPE_PREFIX + name for name in vocabularies)
        ),
        attribute("name"),
    )
    return terms.select(
        F.substr("resource_type", F.lit(len(TERM_TYPE_PREFIX) + 1)).alias("taxonomy"),
        "id",
        "name",
    )


def people(documents: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the name authority list: ``id`` and ``title`` of every person."""
    return get_latest_resources(
        extract_primary_resources(documents, site.person_type), attribute("title")
    ).drop("resource_type")


def credits(documents: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each credit record's ``id`` and ``parent_id``, the numeric id of its parent item."""
    return get_latest_resources(
        extract_primary_resources(documents, site.credit_type), attribute("parent_id")
    ).drop("resource_type")


def restricted_images(documents: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the image records whose latest copy is marked restricted, each with the numeric id of its parent item."""
    columns = attribute("field_restricted", "boolean").alias("restricted"), attribute(
        "parent_id"
    )
    return (
        get_latest_resources(
            extract_primary_resources(documents, site.image_type), *columns
        )
        .filter("restricted")
        .drop("resource_type")
    )


def _typed_links(name: str) -> Column:
    labels = F.transform(
        relationship_links(name),
        lambda link: F.concat(link["type"], F.lit(LINK_SEPARATOR), link["id"]),
    )
    return join_or_null(labels).alias(name)
