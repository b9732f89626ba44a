"""Roll back records created for rows since removed from the sheet. An empty sheet rolls back the entire load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import mapped
from songshelf.operators.changes import COLUMNS, of_kind, build_change_set
from songshelf.operators.load.log import UNDO_SUFFIX, is_record_created
from songshelf.operators.load.reconciling import TERM_KEY
from songshelf.operators.reshape import union_by_name
from songshelf.operators.sheet.indexing import (
    build_person_postings,
    build_term_postings,
)
from songshelf.operators.skew import flag_matches
from songshelf.site import DEFAULT_SITE, FILE_TYPE, TERM_TYPE_PREFIX, Site

_ITEM_KINDS = ("item", "credit", "image", "pdf", "scan")
# In a stored log, ``new_id`` for these kinds identifies a record that they updated but did not create.
_EDIT_KINDS = ("child_patch", "item_edit", "image_edit")
# Delete each record before the records it references. All other kinds are deleted last.
_EARLY_PHASES = {"item": 1, "credit": 2, "image": 2}
_LAST_PHASE = 3


def delete_phase(suffix: str = "") -> Column:
    """Return the delete phase for each row's ``kind``, which is expected to end in ``suffix`` if one is given."""
    early_phases = {kind + suffix: phase for kind, phase in _EARLY_PHASES.items()}
    return F.coalesce(mapped("kind", early_phases), F.lit(_LAST_PHASE))


def plan_rollback(
    sheet: DataFrame, log: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Plan a delete, with its ``phase``, for each record that the load created and the sheet no longer references.

    A person is kept while the sheet credits them or a retained credit references them. A record is also kept if its
    log entry lacks the key needed to match it to the sheet.
    """

    def flag_unreferenced(entries: DataFrame, sheet_keys: DataFrame) -> DataFrame:
        flagged = flag_matches(entries, sheet_keys.distinct(), "needed")
        return flagged.withColumn(
            "left_over", ~F.col("needed") & F.concat(*sheet_keys.columns).isNotNull()
        ).drop("needed")

    kind = F.col("kind")
    create_entries = log.filter(is_record_created() & ~kind.isin(*_EDIT_KINDS))
    created = create_entries.select(
        "seq", "kind", "file_identifier", *TERM_KEY, "person_id", "new_id"
    )
    item_entries = flag_unreferenced(
        created.filter(kind.isin(*_ITEM_KINDS)), sheet.select("file_identifier")
    )
    terms = flag_unreferenced(
        created.filter(kind == "term"), build_term_postings(sheet).select(*TERM_KEY)
    )
    people = flag_unreferenced(
        created.filter(kind == "person"),
        build_person_postings(sheet).select(F.col("title").alias("name")),
    )
    credited_person_ids = item_entries.filter(
        (kind == "credit") & ~F.col("left_over")
    ).select(F.col("person_id").alias("new_id"))
    people = flag_matches(people, credited_person_ids.distinct(), "named")
    people = people.withColumn("left_over", F.col("left_over") & ~F.col("named"))
    other_entries = created.filter(
        ~kind.isin(*_ITEM_KINDS, "term", "person")
    ).withColumn("left_over", F.lit(False))

    by_record = union_by_name([item_entries, terms, people, other_entries]).groupBy(
        F.col("new_id").alias("record_id")
    )
    first_entry = F.min(
        F.struct("seq", "kind", "file_identifier", "name", "taxonomy")
    ).alias("first")
    records = by_record.agg(
        first_entry, F.bool_and("left_over").alias("left_over")
    ).filter("left_over")
    resource_types = {
        "item": site.item_type,
        "credit": site.credit_type,
        "image": site.image_type,
        "person": site.person_type,
    }
    endpoints = {
        name: site.endpoint(resource_type)
        for name, resource_type in (
            resource_types | {"pdf": FILE_TYPE, "scan": FILE_TYPE}
        ).items()
    }
    endpoint = F.coalesce(
        mapped("kind", endpoints),
        F.concat(F.lit(site.endpoint(TERM_TYPE_PREFIX)), "taxonomy"),
    )
    request = {
        "phase": delete_phase(),
        "method": F.lit("DELETE"),
        "path": F.concat_ws("/", endpoint, "record_id"),
    }
    return records.select("record_id", "first.*").withColumns(request).drop("taxonomy")


def build_rollback_changes(deletes: DataFrame, suffix: str = UNDO_SUFFIX) -> DataFrame:
    """Convert deletes to a change set. Kinds are suffixed (e.g. ``item_undo``) so responses do not count as creates."""
    changes = build_change_set(
        of_kind(deletes.withColumn("kind", F.concat("kind", F.lit(suffix))))
    )
    return changes.withColumns(
        {"phase": delete_phase(suffix), "step": F.lit(1)}
    ).select(*COLUMNS)
