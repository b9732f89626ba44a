"""Build the requests that load a batch into the site. Each builder takes pending work from the ``pending`` module."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions import payloads
from songshelf.functions.columns import mapped, record
from songshelf.functions.lists import split_non_empty, join_cell
from songshelf.functions.text import empty_to_null, null_to_empty, trim, zero_pad
from songshelf.operators.load.reconciling import TERM_KEY
from songshelf.operators.reshape import union_by_name
from songshelf.site import (
    CONTENT_VOCABULARY,
    DEFAULT_SITE,
    FILE_TYPE,
    ROLE_VOCABULARY,
    TERM_FIELDS,
    TERM_TYPE_PREFIX,
    Site,
)
from songshelf.sources.schemas import ITEM_ATTRIBUTES

# Resource types of the relationships that specify a new resource's node type or paragraph type.
_NODE_TYPE = "node_type--node_type"
_CHILD_TYPE = "paragraphs_type--paragraphs_type"


def build_term_requests(
    mentions: DataFrame, site: Site = DEFAULT_SITE, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one create request per distinct combination of ``taxonomy``, ``name`` and the ``keep`` columns."""
    body = payloads.document(
        type=F.concat(F.lit(TERM_TYPE_PREFIX), "taxonomy"),
        attributes=record(name=F.col("name"), status=True),
    )
    path = F.concat(F.lit(site.endpoint(TERM_TYPE_PREFIX)), "taxonomy")
    return (
        mentions.select(*keep, *TERM_KEY)
        .distinct()
        .select("*", *payloads.request("POST", path, body))
    )


def build_person_requests(
    mentions: DataFrame, site: Site = DEFAULT_SITE, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one create request per distinct combination of ``title`` and the ``keep`` columns."""
    request = payloads.create_request(
        site, site.person_type, attributes=record(title=F.col("title"), status=True)
    )
    return mentions.select(*keep, "title").distinct().select("*", *request)


def build_credit_requests(credits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build one request per credit to create a child record that references its ``person_id`` and ``role_id``."""
    request = payloads.create_request(
        site,
        site.credit_type,
        attributes=record(
            langcode="en",
            status=True,
            parent_type="node",
            parent_field_name="field_people",
        ),
        relationships=record(
            paragraph_type=payloads.to_one_relationship(
                _CHILD_TYPE, site.credit_type_id
            ),
            field_name=payloads.to_one_relationship(
                site.person_type, F.col("person_id")
            ),
            field_roles=payloads.to_one_relationship(
                TERM_TYPE_PREFIX + ROLE_VOCABULARY, F.col("role_id")
            ),
        ),
    )
    return credits.select("*", *request)


def build_upload_requests(uploads: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build one upload request per PDF or scan."""
    path = mapped("kind", {"pdf": site.pdf_upload_path, "scan": site.scan_upload_path})
    return uploads.select("*", *payloads.upload_request(path, F.col("asset_path")))


def build_image_requests(scans: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build one request per scan to create an unrestricted image record that references its ``file_id``."""
    null_string = F.lit(None).cast("string")
    body = payloads.document(
        type=site.image_type,
        attributes=record(
            parent_type="node", parent_field_name="field_images", field_restricted=False
        ),
        relationships=record(
            field_item_image=payloads.to_one_relationship(
                FILE_TYPE,
                F.col("file_id"),
                meta=record(alt=null_string, title=null_string),
            ),
            field_content_type=payloads.to_one_relationship(
                TERM_TYPE_PREFIX + CONTENT_VOCABULARY, site.default_content_id
            ),
            paragraph_type=payloads.to_one_relationship(
                _CHILD_TYPE, site.image_type_id
            ),
        ),
    )
    return scans.select(
        "*", *payloads.request("POST", site.endpoint(site.image_type), body)
    )


def build_item_requests(
    ready_rows: DataFrame, site: Site = DEFAULT_SITE, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one create request per row of a sheet with term and PDF ids, retaining those ids and the ``keep`` columns.

    Empty cells and relationships without ids are omitted. Credits and images are attached later by the item patch.
    """
    shelf_mark = {
        name: zero_pad(trim(empty_to_null(name)))
        for name in ("field_box", "field_item_id")
    }
    attributes = {name: empty_to_null(name) for name in ITEM_ATTRIBUTES}
    attributes["field_publish_date_year"] = _json_number(
        F.col("field_publish_date_year")
    )
    term_relationships = {
        field: payloads.to_one_or_many_relationship(
            TERM_TYPE_PREFIX + taxonomy, split_non_empty(f"{field}_id")
        )
        for field, taxonomy in TERM_FIELDS.items()
    }
    request = payloads.create_request(
        site,
        site.item_type,
        keep_nulls=False,
        attributes=record(langcode="en", status=True, **attributes),
        relationships=record(
            node_type=payloads.to_one_relationship(_NODE_TYPE, site.item_type_id),
            field_pdf=payloads.to_one_or_many_relationship(
                FILE_TYPE, split_non_empty("pdf_id")
            ),
            **term_relationships,
        ),
    )
    id_columns = [*(f"{field}_id" for field in TERM_FIELDS), "pdf_id"]
    padded = ready_rows.withColumns(shelf_mark)
    return padded.select(
        "row_id", "file_identifier", *keep, *shelf_mark, *id_columns, *request
    )


def build_child_patches(children: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build one patch per credit or image record that sets its ``parent_id`` to the item's node id."""
    resource_types = {"credit": site.credit_type, "image": site.image_type}
    endpoints = {
        kind: site.endpoint(resource_type)
        for kind, resource_type in resource_types.items()
    }
    body = payloads.document(
        type=mapped("kind", resource_types),
        id=F.col("child_id"),
        attributes=record(parent_id=F.col("parent_id")),
    )
    path = F.concat(mapped("kind", endpoints), F.lit("/"), "child_id")
    parent_refs = children.select(
        "seq",
        "file_identifier",
        "kind",
        F.col("new_id").alias("child_id"),
        F.col("item_nid").alias("parent_id"),
    )
    return parent_refs.select("*", *payloads.request("PATCH", path, body))


def build_item_patches(
    items: DataFrame, children: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Build one patch per item that lists any credits in creation order and any images in page order."""

    def filter_children(kind: str) -> Column:
        return F.filter("children", lambda child: child["kind"] == kind)

    def format_label(child: Column) -> Column:
        return F.concat(
            child["id"],
            F.lit(":"),
            null_to_empty(child["target_revision_id"].cast("string")),
        )

    child = F.struct(
        "place",
        "kind",
        F.col("new_id").alias("id"),
        F.col("revision_id").alias("target_revision_id"),
    )
    children_by_item = (
        union_by_name([items, children])
        .groupBy("file_identifier", "item_id")
        .agg(F.sort_array(F.collect_list(child)).alias("children"))
        .withColumns(
            {"credits": filter_children("credit"), "images": filter_children("image")}
        )
    )
    return children_by_item.select(
        "file_identifier",
        "item_id",
        join_cell(F.transform("credits", format_label)).alias("field_people"),
        join_cell(F.transform("images", format_label)).alias("field_images"),
        *payloads.patch_request(
            site,
            site.item_type,
            F.col("item_id"),
            attributes=record(revision_translation_affected=True),
            relationships=record(
                field_people=payloads.child_relationship(site.credit_type, "credits"),
                field_images=payloads.child_relationship(site.image_type, "images"),
            ),
        ),
    )


def _json_number(cell: Column) -> Column:
    """Convert a cell to a JSON number or null, dropping a zero fraction because spreadsheets turn 1897 into 1897.0."""
    numeric_text = F.regexp_extract(trim(cell.cast("string")), r"\A[-+.eE0-9]+\z", 0)
    return F.when(numeric_text != "", numeric_text.try_cast("decimal(38, 18)")).cast(
        "variant"
    )
