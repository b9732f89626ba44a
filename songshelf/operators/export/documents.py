"""Extract resources from JSON:API documents of any envelope type.

A document is a page (``data`` is an array), a single record (``data`` is an object) or a bare resource (no ``data``).
These entries are its primary resources; more may be side-loaded in ``included``. Each body is parsed once, in the
stage that reads it, and only the values that a job needs are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import ColumnOrName, quoted
from songshelf.functions.json_values import (
    array_length,
    has_key,
    is_object,
    key_count,
    json_type,
    members,
    parse_object,
    value_at,
)
from songshelf.functions.lists import join_cell, null_to_empty_array
from songshelf.functions.text import contains_any, is_blank
from songshelf.operators.skew import last_per_key

RESOURCE_KEY = ("resource_type", "id")
FETCH_ORDER = ("fetched_at", "doc_id", "pos")

_USABLE_SHAPES = ("page", "single", "no_data", "bare")
_IDENTIFIER_SCHEMA = "struct<type: string, id: string>"
_RESOURCE_SCHEMA = (
    "struct<type: string, id: string, links: struct<self: struct<href: string>>,"
    " attributes: variant, relationships: variant>"
)
_ESCAPED_ASCII_PATTERN = r"\\u00[2-7]"


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and its ``shape``: blank, not_json, error, page, single, no_data, bare or unknown."""
    shape = (
        F.when(
            F.col("document").isNull(),
            F.when(is_blank("body"), "blank").otherwise("not_json"),
        )
        .when(array_length("document", "$.errors").isNotNull(), "error")
        .when(F.col("envelope").isin("page", "single"), F.col("envelope"))
        .when(F.is_variant_null(value_at("document", "$.data", "variant")), "no_data")
        .when(
            (F.col("envelope") == "bare") & value_at("document", "$.type").isNotNull(),
            "bare",
        )
        .otherwise("unknown")
    )
    return _with_envelope(documents).withColumn("shape", shape)


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return each document's shape, its counts of entries with and without a type and id, and whether it is accepted."""
    return (
        _parse_and_validate(documents)
        .select("doc_id", "shape", "good_entries", "bad_entries", "accepted")
        .distinct()
    )


def get_rejected_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that fail validation, with their URL, shape and raw body."""
    # Predicate pushdown would inline the parse expression many times. Spark cannot push this filter past a generator.
    validation_result = F.inline_outer(
        F.array(F.struct("shape", "bad_entries", "accepted"))
    )
    validated = _parse_and_validate(documents).select(
        "doc_id", "fetched_at", "url", validation_result, "body"
    )
    return validated.filter(~F.col("accepted")).drop("accepted").distinct()


def extract_primary_resources(documents: DataFrame, *resource_types: str) -> DataFrame:
    """Return all copies of primary resources with their position ``pos`` in the document, optionally filtered by type."""
    if resource_types:
        documents = documents.filter(_may_contain(resource_types))
    resources = _explode_resources(
        _with_envelope(documents), _entries(_RESOURCE_SCHEMA), "envelope"
    )
    return (
        resources.filter(F.col("resource_type").isin(*resource_types))
        if resource_types
        else resources
    )


def extract_included_resources(documents: DataFrame) -> DataFrame:
    """Return all copies of included resources, each with the ``primary_id`` of the record it was fetched for."""
    compound_documents = documents.filter(_may_contain(['"included"'])).withColumn(
        "document", parse_object("body")
    )
    compound_documents = compound_documents.withColumn(
        "primary_id", value_at("document", "$.data.id")
    )
    return _explode_resources(
        compound_documents,
        value_at("document", "$.included", f"array<{_RESOURCE_SCHEMA}>"),
        "primary_id",
    )


def extract_all_resources(documents: DataFrame) -> DataFrame:
    """Return all copies of all resources. ``pos`` orders a document's included resources after its primary ones."""
    included = value_at("document", "$.included", f"array<{_RESOURCE_SCHEMA}>")
    entries = F.concat(
        null_to_empty_array(_entries(_RESOURCE_SCHEMA)), null_to_empty_array(included)
    )
    return _explode_resources(_with_envelope(documents), entries)


def get_latest_resources(resources: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the type, id and given columns of the most recently fetched copy of each resource."""
    projected = resources.select(
        *RESOURCE_KEY, F.struct(*FETCH_ORDER).alias("_fetched"), *columns
    )
    # Put id first: Spark sorts on a prefix of the first key, which distinguishes ids but not types.
    latest = last_per_key(projected, ["id", "resource_type"], "_fetched")
    return latest.select(*map(quoted, projected.columns)).drop("_fetched")


def attribute(name: str, data_type: str = "string") -> Column:
    """Extract a resource attribute as a column of the same name; null if it is missing or cannot be cast."""
    if "'" in name:
        return value_at(
            F.try_element_at(members("attributes"), F.lit(name)), "$", data_type
        ).alias(name)
    return value_at("attributes", f"$['{name}']", data_type).alias(name)


def build_resource_table(documents: DataFrame) -> DataFrame:
    """Return one row per document and primary resource, with its attributes as a JSON string."""
    return (
        extract_primary_resources(documents)
        .select(
            "doc_id",
            "pos",
            "envelope",
            *RESOURCE_KEY,
            "self_link",
            key_count("attributes").alias("attribute_count"),
            key_count("relationships").alias("relationship_count"),
            F.to_json("attributes").alias("attributes"),
        )
        .distinct()
    )


def build_included_table(documents: DataFrame) -> DataFrame:
    """Return one row per document and included resource. ``is_latest`` flags each resource's last fetched copy."""
    included = (
        extract_included_resources(documents)
        .select(*FETCH_ORDER, "primary_id", *RESOURCE_KEY)
        .distinct()
    )
    latest = get_latest_resources(included, "doc_id", "pos").select(
        "doc_id", "pos", F.lit(True).alias("is_latest")
    )
    return (
        included.join(latest, ["doc_id", "pos"], "left")
        .fillna(False, "is_latest")
        .drop("fetched_at")
    )


def profile_attributes(documents: DataFrame) -> DataFrame:
    """Return presence counts, null counts and JSON types (``kinds``) per resource type and attribute, over all copies."""
    entry_schema = "struct<type: string, id: string, attributes: variant>"
    included = value_at("document", "$.included", f"array<{entry_schema}>")
    entries = F.concat(
        null_to_empty_array(_entries(entry_schema)), null_to_empty_array(included)
    )
    attribute_schema = F.map_entries(
        F.transform_values(
            members("entry.attributes"), lambda _, value: json_type(value)
        )
    )
    # Each resource type has few distinct attribute schemas, so aggregate by schema before exploding.
    schema_counts = (
        _with_envelope(documents)
        .select("doc_id", F.posexplode_outer(entries).alias("pos", "entry"))
        .filter(_has_type_and_id(F.col("entry")))
        .select(
            "doc_id",
            "pos",
            F.col("entry.type").alias("resource_type"),
            attribute_schema.alias("layout"),
        )
        .distinct()
        .groupBy("resource_type", "layout")
        .count()
    )
    attribute_counts = schema_counts.select(
        "resource_type", "count", F.inline("layout").alias("attribute", "kind")
    )
    is_null = F.col("kind") == "null"
    return attribute_counts.groupBy("resource_type", "attribute").agg(
        F.sum("count").alias("present_count"),
        F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
        join_cell(F.sort_array(F.collect_set(F.when(~is_null, F.col("kind"))))).alias(
            "kinds"
        ),
    )


def _parse_and_validate(documents: DataFrame) -> DataFrame:
    is_usable = F.col("shape").isin(*_USABLE_SHAPES)
    return (
        parse_documents(documents)
        .withColumn(
            "entries",
            null_to_empty_array(F.when(is_usable, _entries(_IDENTIFIER_SCHEMA))),
        )
        .withColumn(
            "good_entries", F.size(F.filter("entries", _has_type_and_id)).cast("bigint")
        )
        .withColumn("bad_entries", F.size("entries") - F.col("good_entries"))
        .withColumn("accepted", is_usable & (F.col("bad_entries") == 0))
    )


def _may_contain(names) -> Column:
    """Build a prefilter to skip parsing bodies that cannot contain any of these ASCII names, literal or escaped."""
    return contains_any(F.col("body"), names) | F.col("body").rlike(
        _ESCAPED_ASCII_PATTERN
    )


def _with_envelope(documents: DataFrame) -> DataFrame:
    envelope = (
        F.when(array_length("document", "$.data").isNotNull(), "page")
        .when(is_object("document", "$.data"), "single")
        .when(F.col("document").isNotNull() & ~has_key("document", "$.data"), "bare")
    )
    return documents.withColumn("document", parse_object("body")).withColumn(
        "envelope", envelope
    )


def _entries(entry_schema: str) -> Column:
    return (
        F.when(
            F.col("envelope") == "page",
            value_at("document", "$.data", f"array<{entry_schema}>"),
        )
        .when(
            F.col("envelope") == "single",
            F.array(value_at("document", "$.data", entry_schema)),
        )
        .when(
            F.col("envelope") == "bare",
            F.array(value_at("document", "$", entry_schema)),
        )
    )


def _has_type_and_id(entry: Column) -> Column:
    return entry["type"].isNotNull() & entry["id"].isNotNull()


def _explode_resources(
    parsed: DataFrame, entries: Column, *passthrough_columns: str
) -> DataFrame:
    # With an inner explode, Spark would infer a non-empty filter on the array and parse each body again to evaluate it.
    exploded = parsed.select(
        "doc_id",
        "fetched_at",
        *passthrough_columns,
        F.posexplode_outer(entries).alias("pos", "entry"),
    )
    return exploded.filter(_has_type_and_id(F.col("entry"))).select(
        *FETCH_ORDER,
        *passthrough_columns,
        F.col("entry.type").alias("resource_type"),
        "entry.id",
        F.col("entry.links.self.href").alias("self_link"),
        "entry.attributes",
        "entry.relationships",
    )
