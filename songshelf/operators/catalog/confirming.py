"""Incrementally update the catalog tables with changes confirmed by the site, without a new export.

Responses are applied in request order. A delete removes the row. A returned record is upserted: its row is inserted
if missing, and only the attributes and relationships present in the response are updated.

Response batches may be duplicated, late or out of order, so each affected record has a watermark: ``seq`` is its latest
response, ``deleted_at`` its latest delete (kept as a tombstone), and ``set_at`` maps each member to the response that
set its value. Only changes newer than the watermark are applied, so the result does not depend on arrival order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import bind, quoted, record
from songshelf.functions.json_values import members, value_at
from songshelf.functions.lists import null_to_empty_array
from songshelf.operators.export import snapshot
from songshelf.operators.export.relationships import relationship_links
from songshelf.operators.export.snapshot import (
    OTHER_ATTRIBUTES,
    SUMMARY_COLUMNS_BY_TABLE,
    RECORD_KEY,
)
from songshelf.operators.load.replies import answers
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import prefilter_by_keys
from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources.schemas import to_ddl

WATERMARK_COLUMNS = {
    "id": "string",
    "table_name": "string",
    "seq": "bigint",
    "deleted_at": "bigint",
    "set_at": "map<string, bigint>",
}

_RESOURCE_SECTIONS = ("attributes", "relationships")


def aggregate_responses(
    changes: DataFrame, responses: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the latest response ``seq``, ``deleted_at`` and ``members`` values for each affected record.

    Responses are aggregated per member, so a record with many responses is never sorted in a single task.
    """

    def extract_members(section: str) -> Column:
        entries = null_to_empty_array(
            F.map_entries(members(value_at("record", f"$.{section}", "variant")))
        )
        return F.transform(
            entries,
            lambda entry: record(
                part=section, key=entry.key, json=F.to_json(entry.value)
            ),
        )

    is_delete = F.col("method") == "DELETE"
    requests = changes.select(
        "request_id", "method", "target_id", "resource_type", snapshot.table_name(site)
    )
    response_cols = value_at("record", "$.id").alias("record_id"), F.concat(
        *map(extract_members, _RESOURCE_SECTIONS)
    ).alias("members")
    events = answers(requests, responses, *response_cols).select(
        "table_name",
        F.when(
            F.col("ok"),
            F.when(is_delete, F.col("target_id")).otherwise(F.col("record_id")),
        ).alias("id"),
        record(
            seq=F.col("seq"), gone=is_delete, resource_type=F.col("resource_type")
        ).alias("step"),
        F.inline_outer(F.when(~is_delete, F.col("members"))),
    )
    events_by_member = events.dropna(subset=RECORD_KEY).groupBy(
        *RECORD_KEY, "part", "key"
    )
    latest_per_member = events_by_member.agg(
        F.max("step").alias("step"),
        F.max_by("json", "step.seq").alias("json"),
        F.max(F.when(F.col("step.gone"), F.col("step.seq"))).alias("deleted_at"),
    )
    latest_per_record = latest_per_member.groupBy(*RECORD_KEY).agg(
        F.max("step").alias("step"),
        F.max("deleted_at").alias("deleted_at"),
        F.collect_list(F.struct("part", "key", "json", "step.seq")).alias("members"),
    )
    return latest_per_record.select(
        *RECORD_KEY, "step.seq", "step.resource_type", "deleted_at", "members"
    )


def get_confirmed_changes(
    aggregated_responses: DataFrame, marks: DataFrame | None = None
) -> DataFrame:
    """Return the changes and updated watermark for each record with response data newer than its watermark.

    ``gone`` is true if the latest response is a delete. ``reset`` is true if a new delete clears the stored row, except
    for the members in ``outlast``, which were set after it. ``attributes`` and ``relationships`` hold the new values.
    """
    if marks is None:
        with_watermarks = aggregated_responses.withColumn(
            "mark", F.lit(None).cast(f"struct<{to_ddl(WATERMARK_COLUMNS)}>")
        )
    else:
        with_watermarks = aggregated_responses.join(
            marks.select(*RECORD_KEY, F.struct(*WATERMARK_COLUMNS).alias("mark")),
            RECORD_KEY,
            "left",
        )
    watermark = F.col("mark")
    deleted_at = F.greatest("deleted_at", watermark["deleted_at"])
    latest_seq = F.greatest("seq", watermark["seq"])
    previous_set_at = F.coalesce(
        watermark["set_at"], F.create_map().cast(WATERMARK_COLUMNS["set_at"])
    )

    def is_newer(seq: Column, other_seq: Column) -> Column:
        return F.coalesce(seq > other_seq, seq.isNotNull())

    def is_member_updated(member: Column) -> Column:
        return member.key.isNotNull() & is_newer(
            member.seq,
            F.greatest(
                deleted_at, previous_set_at[_member_path(member.part, member.key)]
            ),
        )

    def get_updated_values(section: str) -> Column:
        updates = F.filter("fresh", lambda member: member.part == section)
        return F.to_variant_object(
            F.map_from_arrays(
                updates["key"], F.transform(updates["json"], F.parse_json)
            )
        )

    diff_df = with_watermarks.select(
        *RECORD_KEY,
        latest_seq.alias("seq"),
        deleted_at.alias("deleted_at"),
        F.when(is_newer(F.col("seq"), watermark["seq"]), F.col("resource_type")).alias(
            "resource_type"
        ),
        latest_seq.eqNullSafe(deleted_at).alias("gone"),
        is_newer(F.col("deleted_at"), watermark["deleted_at"]).alias("reset"),
        F.map_filter(previous_set_at, lambda _, seq: is_newer(seq, deleted_at)).alias(
            "outlast"
        ),
        F.filter("members", is_member_updated).alias("fresh"),
    )
    changed_df = diff_df.filter(
        F.col("resource_type").isNotNull() | F.col("reset") | (F.size("fresh") > 0)
    )
    new_set_at = F.map_from_entries(
        F.transform(
            "fresh",
            lambda member: F.struct(_member_path(member.part, member.key), member.seq),
        )
    )
    added_cols = {
        "set_at": _merge_members(F.col("outlast"), new_set_at),
        **{section: get_updated_values(section) for section in _RESOURCE_SECTIONS},
    }
    return changed_df.withColumns(added_cols).drop("fresh")


def advance_marks(marks: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Upsert the watermarks from ``get_confirmed_changes``. They must be persisted together with the tables."""
    return marks.join(confirmed, RECORD_KEY, "left_anti").unionByName(
        confirmed.select(*WATERMARK_COLUMNS)
    )


def apply_changes(
    table: DataFrame, name: str, confirmed: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Merge the output of ``get_confirmed_changes`` into the named table, preserving all its columns."""
    stored_df = table.select(
        "id", F.struct(*map(quoted, table.columns)).alias("stored")
    )
    joined_df = stored_df.join(
        confirmed.filter(F.col("table_name") == name), "id", "full"
    )
    response_cols = snapshot.site_columns(dict(table.dtypes), site)
    resolved_cols = {
        col_name: _resolve_column_value(
            col_name, value, F.col("stored")[col_name], site
        )
        for col_name, value in response_cols.items()
    }
    if OTHER_ATTRIBUTES in resolved_cols:
        stored_json = F.col("stored")[OTHER_ATTRIBUTES]
        stored_attrs = members(F.try_parse_json(F.coalesce(stored_json, F.lit("{}"))))
        valid_attrs = F.map_filter(
            stored_attrs,
            lambda key, _: _is_stored_value_valid(
                "attributes", snapshot.translate_attribute_name(key, site)
            ),
        )
        merged_attrs = _merge_members(
            valid_attrs, snapshot.other_attributes(table.columns, site)
        )
        resolved_cols[OTHER_ATTRIBUTES] = F.coalesce(
            F.to_json(F.to_variant_object(merged_attrs)), stored_json
        )
    active_df = joined_df.filter(~F.col("gone").eqNullSafe(True))
    return active_df.select(
        *(
            resolved_cols.get(col_name, F.col("id")).alias(col_name)
            for col_name in table.columns
        )
    )


def describe_changes(
    tables: Mapping[str, DataFrame], confirmed: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each affected record's ``action``, its final ``number``, ``label`` and ``links``, and its ``old_links``.

    ``confirmed`` should be materialized. If it is small, the tables are prefiltered by its ids before any shuffle.
    """

    def resolve_summary_field(field: str, data_type: str) -> Column:
        def resolve_for_table(_: str, summary_cols: snapshot.SummaryColumns) -> Column:
            col_name = getattr(summary_cols, field)
            return _resolve_column_value(
                col_name,
                snapshot.site_column(col_name, data_type, site),
                F.col("stored")[field],
                site,
            )

        return snapshot.dispatch_by_table(resolve_for_table)

    def resolve_link_ids(field: str) -> Column:
        return _resolve_column_value(
            field, relationship_links(field)["id"], F.col("stored.ids")[field], site
        )

    is_deleted = F.col("gone")
    is_stored = F.col("stored").isNotNull()
    action = (
        F.when(is_deleted & is_stored, "deleted")
        .when(is_deleted, "absent")
        .when(is_stored, "updated")
        .otherwise("inserted")
    )
    summary_exprs = {
        "number": resolve_summary_field("number", "bigint"),
        "label": resolve_summary_field("label", "string"),
        "links": snapshot.dispatch_by_table(
            lambda _, summary_cols: snapshot.format_link_cell(
                summary_cols.links, resolve_link_ids
            )
        ),
    }
    stored_summaries = prefilter_by_keys(
        union_by_name(_summarize_stored_rows(*entry) for entry in tables.items()),
        confirmed,
        "id",
    )
    return confirmed.join(stored_summaries, RECORD_KEY, "left").select(
        "table_name",
        "id",
        "seq",
        action.alias("action"),
        *(
            F.when(~is_deleted, value).alias(name)
            for name, value in summary_exprs.items()
        ),
        F.col("stored.links").alias("old_links"),
    )


def _summarize_stored_rows(name: str, table: DataFrame) -> DataFrame:
    number_col, label_col, link_fields = SUMMARY_COLUMNS_BY_TABLE[name]
    ids_by_field = F.create_map(
        *(
            expr
            for field in link_fields
            for expr in (F.lit(field), snapshot.stored_ids(field))
        )
    )
    links = snapshot.format_link_cell(link_fields, snapshot.stored_ids)
    summary = record(
        number=F.col(number_col),
        label=F.col(label_col),
        ids=ids_by_field.cast("map<string, array<string>>"),
        links=links,
    )
    return table.select(F.lit(name).alias("table_name"), "id", summary.alias("stored"))


def _member_path(section: Column | str, key: Column | str) -> Column:
    return F.concat_ws(".", F.lit(section), F.lit(key))


def _is_stored_value_valid(section: str, key: Column | str) -> Column:
    """Check that no new delete has invalidated a member's stored value since it was set."""
    return ~F.col("reset").eqNullSafe(True) | F.map_contains_key(
        "outlast", _member_path(section, key)
    )


def _merge_members(existing: Column, updates: Column) -> Column:
    def merge(bound_updates: Column) -> Column:
        return F.map_concat(
            F.map_filter(
                existing, lambda key, _: ~F.map_contains_key(bound_updates, key)
            ),
            bound_updates,
        )

    return bind(updates, merge)


def _resolve_column_value(
    col_name: str, response_value: Column, stored_value: Column, site: Site
) -> Column:
    """Return the response value if present (even an explicit null), otherwise the stored value if still valid."""
    if col_name == "taxonomy":
        return F.coalesce(response_value, stored_value)
    section = "relationships" if col_name in snapshot.LINK_COLUMNS else "attributes"
    key = site.attribute_for(col_name)
    return F.when(F.map_contains_key(members(section), key), response_value).when(
        _is_stored_value_valid(section, key), stored_value
    )
