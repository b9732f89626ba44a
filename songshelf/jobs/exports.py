"""Jobs that process a directory of exported JSON:API ``documents``.

``layout`` is ``files`` for one document per file, ``lines`` for one per line, or ``table``. Every job also writes
fully or partially rejected documents to ``rejects.parquet``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.operators.catalog.searching import limit_results
from songshelf.operators.export import flattening, paging, snapshot, versions
from songshelf.operators.export.documents import (
    extract_included_resources,
    get_latest_resources,
    extract_primary_resources,
    get_rejected_documents,
    build_resource_table,
    validate_documents,
)
from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources.documents import read_documents
from songshelf.sources.outputs import OutputVersion, publishing
from songshelf.sources.scratch import materialize
from songshelf.sources.tables import open_input


def validate_api_documents(
    spark: SparkSession, documents: str, output: str, layout: str = "files"
) -> None:
    """Write the shape of every document, and whether it is accepted, as ``shapes.parquet``."""
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        out.table("shapes.parquet", validate_documents(docs_df))


def check_export_pagination(
    spark: SparkSession, documents: str, output: str, layout: str = "files"
) -> None:
    """Write each paginated export's completion status, and its resume point if incomplete, to ``exports.csv``."""
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        out.sheet("exports.csv", paging.follow_pages(paging.latest_pages(docs_df)))


def read_api_resources(
    spark: SparkSession, documents: str, output: str, layout: str = "files"
) -> None:
    """Write the primary resources of all documents to ``resources.parquet``, partitioned by resource type."""
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        out.table(
            "resources.parquet",
            build_resource_table(docs_df),
            partition_by=["resource_type"],
        )


def read_included_resources(
    spark: SparkSession, documents: str, output: str, layout: str = "files"
) -> None:
    """Write the latest copy of each side-loaded resource as ``included.parquet``, with its members as JSON."""
    json_cols = [
        F.to_json(name).alias(name) for name in ("attributes", "relationships")
    ]
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        out.table(
            "included.parquet",
            get_latest_resources(
                extract_included_resources(docs_df), "doc_id", "primary_id", *json_cols
            ),
        )


def build_catalog_snapshot(
    spark: SparkSession,
    documents: str,
    output: str,
    layout: str = "files",
    site: Site = DEFAULT_SITE,
) -> None:
    """Write the six typed ``site_*.parquet`` tables that the search, edit and audit jobs read.

    Covers both primary and included resources. Attributes without a dedicated column go in ``other_attributes``.
    """
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        records_df = materialize(
            snapshot.get_latest_records(docs_df, site), partition_by=["table_name"]
        )
        for name in snapshot.SUMMARY_COLUMNS_BY_TABLE:
            out.table(
                f"{name}.parquet", snapshot.build_typed_table(records_df, name, site)
            )


def export_items(
    spark: SparkSession,
    documents: str,
    output: str,
    layout: str = "files",
    without: str | None = None,
    cap: int | None = None,
    site: Site = DEFAULT_SITE,
) -> None:
    """Write the items to ``items.csv``, with one column per discovered attribute.

    ``without`` keeps only items that have no value for the given attribute or relationship. ``cap`` limits the output
    to the first N items by id.
    """
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        items_df = flattening.build_item_sheet(
            docs_df, flattening.discover_attributes(docs_df, site), without, site
        )
        out.sheet("items.csv", limit_results(items_df, cap, ["id"]))


def export_items_without_year(
    spark: SparkSession,
    documents: str,
    output: str,
    layout: str = "files",
    field: str = "field_publish_date_year",
    site: Site = DEFAULT_SITE,
) -> None:
    """Write items missing a year, or another ``field``, to ``items.csv`` for catalogers to complete."""
    export_items(spark, documents, output, layout, without=field, site=site)


def export_vocabularies(
    spark: SparkSession,
    documents: str,
    output: str,
    run_date: date,
    layout: str = "files",
) -> None:
    """Write all terms to ``terms_<run_date>.csv``, and each vocabulary to ``<vocabulary>.csv`` without empty columns."""
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        terms_df = materialize(flattening.extract_vocabularies(docs_df))
        out.sheet(f"terms_{run_date}.csv", terms_df)
        out.sheet_per_value(terms_df, "taxonomy", terms_df.columns)


def export_people(
    spark: SparkSession,
    documents: str,
    output: str,
    layout: str = "files",
    site: Site = DEFAULT_SITE,
) -> None:
    """Write the name authority to ``people.csv``."""
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        out.sheet("people.csv", flattening.people(docs_df, site))


def export_credits(
    spark: SparkSession,
    documents: str,
    output: str,
    layout: str = "files",
    site: Site = DEFAULT_SITE,
) -> None:
    """Write the credit records and their item numbers to ``credits.csv``."""
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        out.sheet("credits.csv", flattening.credits(docs_df, site))


def export_restricted_images(
    spark: SparkSession,
    documents: str,
    output: str,
    layout: str = "files",
    site: Site = DEFAULT_SITE,
) -> None:
    """Write the restricted image records with their items' numbers as ``restricted_images.csv``."""
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        out.sheet("restricted_images.csv", flattening.restricted_images(docs_df, site))


def merge_export_into_catalog(
    spark: SparkSession,
    items: str,
    documents: str,
    output: str,
    layout: str = "files",
    site: Site = DEFAULT_SITE,
) -> None:
    """Upsert the exported items into the stored ``site_items.parquet``, which starts as a copy of ``items``."""
    with _export_context(spark, documents, layout, output) as (docs_df, out):
        name = "site_items.parquet"
        exported_df = extract_primary_resources(docs_df, site.item_type)
        item_table = open_input(
            spark, out.earlier_path(spark, name) or items, "site_items"
        )
        out.edited(
            name,
            item_table,
            exported_df,
            lambda df: versions.merge_items(df, docs_df, site).drop("action"),
        )


@contextmanager
def _export_context(
    spark: SparkSession, documents: str, layout: str, output: str
) -> Iterator[tuple[DataFrame, OutputVersion]]:
    docs_df = read_documents(spark, documents, layout)
    with publishing(spark, output) as out:
        out.table("rejects.parquet", get_rejected_documents(docs_df))
        yield docs_df, out
