"""Explicit schemas for all input tables. Types are never inferred, so values like ``007`` and ``NA`` stay strings."""

# Sheet columns that map to item attributes.
ITEM_ATTRIBUTES = (
    "title",
    "field_full_title",
    "field_box",
    "field_item_id",
    "field_item_author",
    "field_instrumentation",
    "field_advertisement",
    "field_artist",
    "field_dedicatee",
    "field_first_line",
    "field_first_line_of_chorus",
    "field_form_of_composition",
    "field_plate_number",
    "field_publish_date_text",
    "field_publish_date_year",
)

_ID_ARRAY_TYPE = "array<string>"
_CHILD_ARRAY_TYPE = "array<struct<id: string, target_revision_id: bigint>>"
_SHEET_LINE_COLUMNS = {
    "row_id": "bigint",
    "received_at": "timestamp",
    "file_identifier": "string",
}
_CHILD_RECORD_COLUMNS = {
    "id": "string",
    "revision_id": "bigint",
    "parent_id": "string",
    "created": "bigint",
}
_REPLY_COLUMNS = {
    "seq": "bigint",
    "logged_at": "timestamp",
    "http_status": "int",
    "reply": "string",
}
_NODE_COLUMNS = {
    "id": "string",
    "nid": "bigint",
    "title": "string",
    "status": "boolean",
    "created": "bigint",
    "changed": "bigint",
}


def _text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


TABLES: dict[str, dict[str, str]] = {
    "raw_sheet": {
        **_SHEET_LINE_COLUMNS,
        **_text(
            "dc_title",
            "field_item_author",
            "dc_description",
            "field_dedicatee",
            "dc_title_alternative",
        ),
        **_text("field_publish_date_text", "field_publisher", "field_subjects"),
    },
    "load_sheet": {
        **_SHEET_LINE_COLUMNS,
        **_text(*ITEM_ATTRIBUTES),
        **_text("composer", "lyricist", "arranger"),
        **_text("field_publisher", "field_subjects", "field_instrumentation_metadata"),
        **_text("image", "image_directory", "copyright", "pdf", "pdf_directory"),
    },
    "staged_assets": {
        "asset_path": "string",
        "modified_at": "timestamp",
        "content": "binary",
    },
    "load_log": {
        "seq": "bigint",
        "logged_at": "timestamp",
        **_text(
            "kind",
            "file_identifier",
            "taxonomy",
            "name",
            "person_id",
            "role_id",
            "filename",
            "file_id",
        ),
        "new_id": "string",
        "nid": "bigint",
        "revision_id": "bigint",
        "http_status": "int",
        "reply": "string",
    },
    "run_logs": {
        "entry_id": "bigint",
        "logged_at": "timestamp",
        "run_id": "bigint",
        "line": "bigint",
        **_text(
            "kind",
            "file_identifier",
            "taxonomy",
            "name",
            "person_id",
            "role_id",
            "filename",
            "file_id",
        ),
        **_text("target_id", "new_id"),
        "nid": "bigint",
        "revision_id": "bigint",
        "http_status": "int",
        "reply": "string",
    },
    "change_set": {
        "request_id": "bigint",
        "phase": "int",
        **_text("kind", "method", "path", "resource_type", "target_id", "body"),
        **_text(
            "file_identifier",
            "taxonomy",
            "name",
            "person_id",
            "role_id",
            "filename",
            "file_id",
        ),
    },
    "replies": {"request_id": "bigint", **_REPLY_COLUMNS},
    # Responses to requests generated by this library, whose request IDs are hashes.
    "sender_replies": {"request_id": "string", **_REPLY_COLUMNS},
    "homonym_choices": _text("file_identifier", "role", "title", "person_id", "status"),
    "subject_model": {"word": "string", "subject_id": "string", "weight": "bigint"},
    "work_lists": {
        "row_id": "bigint",
        "requested_at": "timestamp",
        **_text(
            "kind",
            "subjects",
            "link",
            "item_id",
            "paragraph_id",
            "file_id",
            "filename",
            "file_identifier",
        ),
        "filesize": "bigint",
    },
    "api_documents": {
        "doc_id": "bigint",
        "fetched_at": "timestamp",
        "url": "string",
        "http_status": "int",
        "body": "string",
    },
    "site_items": {
        **_NODE_COLUMNS,
        "path": "struct<alias: string, pid: bigint, langcode: string>",
        **_text(
            "field_box",
            "field_item_id",
            "field_full_title",
            "field_first_line",
            "field_first_line_of_chorus",
        ),
        **_text("field_instrumentation", "field_publish_date_text"),
        "field_publish_date_year": "int",
        "field_publish_location": "string",
        "field_force_public_domain": "boolean",
        **_text("field_pdf", "field_publisher"),
        "field_subjects": _ID_ARRAY_TYPE,
        "field_instrumentation_metadata": _ID_ARRAY_TYPE,
        "field_composition_metadata": _ID_ARRAY_TYPE,
        "field_duplicates": _ID_ARRAY_TYPE,
        "field_people": _CHILD_ARRAY_TYPE,
        "field_images": _CHILD_ARRAY_TYPE,
    },
    "site_credits": {
        **_CHILD_RECORD_COLUMNS,
        "field_name": "string",
        "field_roles": _ID_ARRAY_TYPE,
    },
    "site_images": {
        **_CHILD_RECORD_COLUMNS,
        "field_page": "string",
        "field_restricted": "boolean",
        "field_content_type": "string",
        "field_item_image": "struct<id: string, alt: string, title: string, width: int, height: int>",
    },
    "site_files": {
        "id": "string",
        "fid": "bigint",
        "filename": "string",
        "uri": "struct<value: string, url: string>",
        "filemime": "string",
        "filesize": "bigint",
        "status": "boolean",
        "created": "bigint",
        "changed": "bigint",
    },
    "site_people": _NODE_COLUMNS,
    "site_terms": {
        "id": "string",
        "tid": "bigint",
        **_text("taxonomy", "name"),
        "weight": "bigint",
        "changed": "bigint",
        "parent": _ID_ARRAY_TYPE,
    },
}

# Secondary lookup keys that work lists use, in addition to the ID, to reference a table's rows.
INDEXED_COLUMNS = {
    "site_items": [("field_box", "field_item_id")],
    "site_files": [("filename",)],
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
