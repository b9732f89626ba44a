"""Build the site's typed tables from exported documents, for use by searches, edits and audits.

A record is a resource tagged with the ``table_name`` for its type. Attributes that are not in the table's schema
are stored as one JSON object in ``other_attributes``.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import deduplicate_column_names, mapped, record
from songshelf.functions.json_values import members, value_at
from songshelf.functions.lists import SEPARATOR, join_cell, null_to_empty_array
from songshelf.operators.export.documents import (
    FETCH_ORDER,
    extract_all_resources,
    attribute,
    get_latest_resources,
    extract_primary_resources,
)
from songshelf.operators.export.relationships import relationship_links
from songshelf.operators.skew import last_per_key
from songshelf.site import (
    CHILD_LISTS,
    DEFAULT_SITE,
    FILE_TYPE,
    TERM_LISTS,
    TERM_TYPE_PREFIX,
    Site,
)
from songshelf.sources.schemas import TABLES

OTHER_ATTRIBUTES = "other_attributes"
RECORD_KEY = ["id", "table_name"]

_SINGLE_LINKS = ("field_pdf", "field_publisher", "field_name", "field_content_type")
_ID_LISTS = (*TERM_LISTS, "field_roles", "parent")
LINK_COLUMNS = (*_SINGLE_LINKS, *_ID_LISTS, *CHILD_LISTS, "field_item_image")


class SummaryColumns(NamedTuple):
    """Names of a table's numeric id, label and link columns."""

    number: str
    label: str
    links: tuple[str, ...] = ()


SUMMARY_COLUMNS_BY_TABLE = {
    "site_items": SummaryColumns(
        "nid", "title", ("field_pdf", "field_publisher", *TERM_LISTS, *CHILD_LISTS)
    ),
    "site_credits": SummaryColumns(
        "revision_id", "parent_id", ("field_name", "field_roles")
    ),
    "site_images": SummaryColumns(
        "revision_id", "parent_id", ("field_content_type", "field_item_image")
    ),
    "site_files": SummaryColumns("fid", "filename"),
    "site_people": SummaryColumns("nid", "title"),
    "site_terms": SummaryColumns("tid", "name", ("parent",)),
}


def table_name(site: Site = DEFAULT_SITE) -> Column:
    """Map each row's ``resource_type`` to its table name; null for unmapped types."""
    name = F.when(F.col("resource_type").startswith(TERM_TYPE_PREFIX), "site_terms")
    for table, resource_type in _get_resource_types_by_table(site).items():
        name = name.when(F.col("resource_type") == resource_type, table)
    return name.alias("table_name")


def get_latest_records(documents: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the most recently fetched copy of each record, whether primary or included. Each body is parsed once."""
    columns = (
        table_name(site),
        "id",
        *FETCH_ORDER,
        "resource_type",
        "attributes",
        "relationships",
    )
    records = (
        extract_all_resources(documents)
        .select(*columns)
        .filter(F.col("table_name").isNotNull())
    )
    return last_per_key(records, RECORD_KEY, *FETCH_ORDER).drop(*FETCH_ORDER)


def build_typed_table(
    records: DataFrame, name: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Build the named table with its declared schema plus ``other_attributes``."""
    columns = site_columns({**TABLES[name], OTHER_ATTRIBUTES: "string"}, site)
    return records.filter(F.col("table_name") == name).select("id", *columns.values())


def describe_records(records: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each record's ``number``, ``label`` and ``links``, and the keys of its ``other_attributes``."""

    def format_other_attribute_names(table: str, _: SummaryColumns) -> Column:
        return join_cell(
            F.sort_array(
                null_to_empty_array(F.map_keys(other_attributes(TABLES[table], site)))
            )
        )

    return records.select(
        "table_name",
        "id",
        dispatch_by_table(
            lambda _, summary: site_column(summary.number, "bigint", site)
        ).alias("number"),
        dispatch_by_table(
            lambda _, summary: site_column(summary.label, "string", site)
        ).alias("label"),
        dispatch_by_table(
            lambda _, summary: format_link_cell(
                summary.links, lambda field: relationship_links(field)["id"]
            )
        ).alias("links"),
        dispatch_by_table(format_other_attribute_names).alias(OTHER_ATTRIBUTES),
    )


def build_site_table(
    documents: DataFrame, name: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Build a table with its declared schema from the latest primary resources. The term table is not supported."""
    resources = extract_primary_resources(
        documents, _get_resource_types_by_table(site)[name]
    )
    return get_latest_resources(
        resources, *site_columns(TABLES[name], site).values()
    ).drop("resource_type")


def expand_other_attributes(df: DataFrame, source_table: DataFrame) -> DataFrame:
    """Expand ``other_attributes`` in ``df`` into one string column per key found in that column of ``source_table``."""
    if OTHER_ATTRIBUTES not in df.columns:
        return df
    names = sorted(
        row[0]
        for row in source_table.select(F.explode(F.json_object_keys(OTHER_ATTRIBUTES)))
        .distinct()
        .collect()
    )
    parsed = df.withColumn(
        OTHER_ATTRIBUTES, F.from_json(OTHER_ATTRIBUTES, "map<string, string>")
    )
    aliases = deduplicate_column_names(names, df.columns)
    attribute_columns = (
        F.col(OTHER_ATTRIBUTES)[name].alias(alias)
        for name, alias in zip(names, aliases)
    )
    return parsed.select("*", *attribute_columns).drop(OTHER_ATTRIBUTES)


def site_columns(
    schema: Mapping[str, str], site: Site = DEFAULT_SITE
) -> dict[str, Column]:
    """Build the expressions that extract each column in ``schema``, except ``id``, from a resource."""
    columns = {
        name: site_column(name, data_type, site)
        for name, data_type in schema.items()
        if name != "id"
    }
    if OTHER_ATTRIBUTES in schema:
        columns[OTHER_ATTRIBUTES] = F.to_json(other_attributes(schema, site)).alias(
            OTHER_ATTRIBUTES
        )
    return columns


def site_column(name: str, data_type: str, site: Site = DEFAULT_SITE) -> Column:
    """Extract a site table column from the resource attribute or relationship of the same name."""
    if name == "taxonomy":
        return F.substr("resource_type", F.lit(len(TERM_TYPE_PREFIX) + 1)).alias(name)
    if name in LINK_COLUMNS:
        return _stored_links(name).alias(name)
    return attribute(site.attribute_for(name), data_type).alias(name)


def other_attributes(columns: Iterable[str], site: Site = DEFAULT_SITE) -> Column:
    """Return a map of the attributes not covered by ``columns``. The site's version attribute is keyed as ``vid``."""
    declared_attributes = [
        site.attribute_for(name) for name in columns if name != OTHER_ATTRIBUTES
    ]
    extra_attributes = F.map_filter(
        members("attributes"), lambda name, _: ~name.isin(declared_attributes)
    )
    return F.transform_keys(
        extra_attributes, lambda name, _: translate_attribute_name(name, site)
    )


def translate_attribute_name(name: Column, site: Site = DEFAULT_SITE) -> Column:
    """Translate a site attribute name to its key in ``other_attributes``, or vice versa."""
    return F.coalesce(
        mapped(name, {site.version_attribute: "vid", "vid": site.version_attribute}),
        name,
    )


def stored_ids(field: str) -> Column:
    """Return the ids in a site table's link column as an array."""
    if field in _ID_LISTS:
        return F.col(field)
    if field in CHILD_LISTS:
        return F.col(field)["id"]
    return F.array(F.col(field) if field in _SINGLE_LINKS else F.col(field)["id"])


def format_link_cell(fields: Iterable[str], get_ids: Callable[[str], Column]) -> Column:
    """Format the non-null ids in ``fields`` as delimited ``field=id`` pairs, ordered by field name, then position."""

    def format_links(field: str) -> Column:
        return F.transform(
            get_ids(field), lambda target_id: F.concat(F.lit(f"{field}="), target_id)
        )

    return F.concat_ws(SEPARATOR, *map(format_links, sorted(fields)))


def dispatch_by_table(build_column: Callable[[str, SummaryColumns], Column]) -> Column:
    """Select the expression that ``build_column`` returns for each row's ``table_name``."""
    return F.coalesce(
        *(
            F.when(F.col("table_name") == name, build_column(name, summary))
            for name, summary in SUMMARY_COLUMNS_BY_TABLE.items()
        )
    )


def _get_resource_types_by_table(site: Site) -> dict[str, str]:
    return {
        "site_items": site.item_type,
        "site_credits": site.credit_type,
        "site_images": site.image_type,
        "site_files": FILE_TYPE,
        "site_people": site.person_type,
    }


def _stored_links(name: str) -> Column:
    links = relationship_links(name)
    if name in CHILD_LISTS:
        return F.transform(
            links,
            lambda link: record(
                id=link["id"], target_revision_id=link.meta.target_revision_id
            ),
        )
    if name in _ID_LISTS:
        return links["id"]
    target_id = F.get(links["id"], 0)
    if name in _SINGLE_LINKS:
        return target_id
    meta_schema = {"alt": "string", "title": "string", "width": "int", "height": "int"}
    meta = {
        key: value_at("relationships", f"$.{name}.data.meta.{key}", data_type)
        for key, data_type in meta_schema.items()
    }
    return F.when(target_id.isNotNull(), record(id=target_id, **meta))
