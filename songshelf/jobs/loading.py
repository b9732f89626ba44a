"""Jobs that run the steps of a batch load.

Alternating ``resume_batch_load`` and ``log_sender_replies`` runs a full load. The other jobs run individual steps.
Jobs that write ``requests`` skip work already completed in the ``log``, which is optional for a new load.

Jobs that create items accept ``columns``, a mapping of attributes to sheet columns such as ``title=dc.title``. By
default, each attribute uses the column of the same name, and a cleaned raw sheet's title uses ``dc.title``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.functions.text import is_blank
from songshelf.operators.changes import change_set, of_kind
from songshelf.operators.curation.homonyms import filter_disambiguated_credits
from songshelf.operators.load import (
    assets,
    pending,
    planning,
    requests,
    resuming,
    sheet_ids,
    undoing,
)
from songshelf.operators.load.log import build_item_report, outcomes
from songshelf.operators.reshape import union_by_name
from songshelf.operators.sheet import cleaning, notes
from songshelf.site import DEFAULT_SITE, ROLE_FIELDS, TERM_FIELDS, Site
from songshelf.sources.assets import read_assets
from songshelf.sources.outputs import publishing
from songshelf.sources.scratch import materialize
from songshelf.sources.sheets import header_to_column
from songshelf.sources.tables import (
    read_full_log,
    read_input,
    read_log,
    read_people,
    read_terms,
)


def resume_batch_load(
    spark: SparkSession,
    sheet: str,
    terms: str,
    people: str,
    output: str,
    log: str | None = None,
    site: Site = DEFAULT_SITE,
    columns: Sequence[str] = (),
) -> None:
    """Start or continue a load: write each item's ``progress.csv``, and the ``requests`` of its next phase."""
    sheet_df = _apply_column_mapping(
        _read_sheet(spark, sheet, *TERM_FIELDS, *assets.NEEDED_COLUMNS), columns
    )
    terms_df = read_terms(spark, terms)
    completed_work = resuming.get_completed_work(read_log(spark, log))
    pending_work = materialize(
        resuming.get_pending_work(
            sheet_df, terms_df, read_people(spark, people), completed_work
        )
    )
    with publishing(spark, output) as out:
        out.sheet(
            "progress.csv", resuming.summarize_load_progress(sheet_df, pending_work)
        )
        out.requests(
            resuming.build_next_changes(
                sheet_df, terms_df, completed_work, pending_work, site
            )
        )


def plan_raw_sheet_load(
    spark: SparkSession,
    sheet: str,
    terms: str,
    output: str,
    log: str | None = None,
    site: Site = DEFAULT_SITE,
    columns: Sequence[str] = (),
    collection_name: str = notes.COLLECTION_NAME,
) -> None:
    """Clean a raw sheet and write ``requests`` for its pending terms and for items whose terms are all resolved.

    ``mapped.csv`` is the input sheet for the other load jobs, and ``plan.csv`` has each row's status. Rows missing a
    key or title go to ``quarantine.csv`` instead.
    """
    required_columns = [
        "row_id",
        *cleaning.NEEDED_COLUMNS,
        "field_publisher",
        "field_subjects",
    ]
    raw_df = read_input(spark, sheet, "raw_sheet", required_columns)
    mapped_df = materialize(
        _apply_column_mapping(
            cleaning.clean_sheet(raw_df, rules=notes.note_rules(collection_name)),
            columns,
        )
    )
    terms_df = read_terms(spark, terms)
    log_df = read_log(spark, log)
    plan_df = materialize(planning.plan_items(mapped_df, terms_df, log_df, site))
    term_requests_df = requests.build_term_requests(
        pending.get_term_mentions(mapped_df, terms_df, log_df), site
    )
    item_requests_df = plan_df.filter(F.col("status") == planning.READY).drop("title")
    is_invalid = F.col("file_identifier").isNull() | is_blank("title")
    with publishing(spark, output) as out:
        out.lines("mapped.csv", mapped_df.filter(~is_invalid))
        out.lines("quarantine.csv", mapped_df.filter(is_invalid))
        out.lines("plan.csv", plan_df.drop("method", "path", "body"))
        out.requests(
            change_set(
                of_kind(term_requests_df, "term"), of_kind(item_requests_df, "item")
            )
        )


def roll_back_dropped_rows(
    spark: SparkSession, sheet: str, log: str, output: str, site: Site = DEFAULT_SITE
) -> None:
    """Write ``requests`` to delete records created for rows since removed from the sheet. The sheet may be empty."""
    rollback_df = undoing.plan_rollback(
        _read_sheet(spark, sheet, *TERM_FIELDS), read_log(spark, log), site
    )
    with publishing(spark, output) as out:
        out.requests(undoing.build_rollback_changes(rollback_df))


def add_term_ids_to_sheet(
    spark: SparkSession, sheet: str, terms: str, output: str, log: str | None = None
) -> None:
    """Add term ids to the sheet and write it to ``sheet.csv``.

    Each item's ids are also written separately: per field to ``<field>_id.csv``, and combined to ``ids_by_item.csv``.
    """
    sheet_df = read_input(spark, sheet, "load_sheet", ["file_identifier", *TERM_FIELDS])
    ids_df = materialize(
        sheet_ids.get_term_ids_by_item(
            sheet_df, read_terms(spark, terms), read_log(spark, log)
        )
    )
    with publishing(spark, output) as out:
        for id_column in (f"{field}_id" for field in TERM_FIELDS):
            out.sheet(
                f"{id_column}.csv",
                ids_df.select("file_identifier", id_column).filter(
                    F.col(id_column).isNotNull()
                ),
            )
        out.sheet("ids_by_item.csv", ids_df)
        out.lines("sheet.csv", sheet_ids.add_ids(sheet_df, ids_df))


def sheet_add_credit_ids(
    spark: SparkSession, sheet: str, log: str, output: str
) -> None:
    """Add credit ids to the sheet and write ``sheet.csv``. Conflicting column names get suffixes ``_1`` and ``_2``."""
    sheet_df = read_input(spark, sheet, "load_sheet", ["file_identifier"])
    ids_df = sheet_ids.get_credit_ids_by_item(read_log(spark, log))
    with publishing(spark, output) as out:
        out.lines("sheet.csv", sheet_ids.add_ids(sheet_df, ids_df))


def sheet_add_asset_ids(spark: SparkSession, sheet: str, log: str, output: str) -> None:
    """Add PDF and image record ids to the sheet and write ``sheet.csv``. Logs without PDFs are supported."""
    sheet_df = read_input(spark, sheet, "load_sheet", ["file_identifier"])
    ids_df = sheet_ids.get_asset_ids_by_item(read_log(spark, log))
    with publishing(spark, output) as out:
        out.lines("sheet.csv", sheet_ids.add_ids(sheet_df, ids_df))


def create_term_requests(
    spark: SparkSession,
    sheet: str,
    terms: str,
    output: str,
    log: str | None = None,
    site: Site = DEFAULT_SITE,
) -> None:
    """Write ``requests`` to create the sheet's new terms."""
    sheet_df = _read_sheet(spark, sheet, *TERM_FIELDS)
    mentions_df = pending.get_term_mentions(
        sheet_df, read_terms(spark, terms), read_log(spark, log)
    )
    _publish_requests(requests.build_term_requests(mentions_df, site), "term", output)


def create_person_requests(
    spark: SparkSession,
    sheet: str,
    people: str,
    output: str,
    log: str | None = None,
    site: Site = DEFAULT_SITE,
) -> None:
    """Write ``requests`` to create the sheet's new people."""
    mentions_df = pending.get_name_mentions(
        _read_sheet(spark, sheet), read_people(spark, people), read_log(spark, log)
    )
    _publish_requests(
        requests.build_person_requests(mentions_df, site), "person", output
    )


def create_credit_requests(
    spark: SparkSession,
    sheet: str,
    people: str,
    terms: str,
    output: str,
    log: str | None = None,
    choices: str | None = None,
    site: Site = DEFAULT_SITE,
) -> None:
    """Write the open credits as ``credits_to_add.csv``, sorted by item, and the ``requests`` that create them.

    A name that several people have credits them all, unless the ``choices`` of ``split_homonym_credits`` decide it.
    """
    sheet_df = _read_sheet(spark, sheet)
    credits_df = pending.credits(
        sheet_df,
        read_people(spark, people),
        read_terms(spark, terms),
        read_log(spark, log),
    )
    if choices:
        credits_df = filter_disambiguated_credits(
            credits_df, read_input(spark, choices, "homonym_choices")
        )
    new_credits_df = materialize(credits_df)
    with publishing(spark, output) as out:
        out.sheet("credits_to_add.csv", new_credits_df.orderBy(new_credits_df.columns))
        out.requests(
            change_set(
                of_kind(requests.build_credit_requests(new_credits_df, site), "credit")
            )
        )


def create_asset_upload_requests(
    spark: SparkSession,
    sheet: str,
    staged: str,
    output: str,
    log: str | None = None,
    staged_as: str | None = None,
    site: Site = DEFAULT_SITE,
) -> None:
    """Write ``requests`` to upload the sheet's scans and PDFs, and list files missing from staging in ``absent.csv``.

    ``staged`` is a table or a directory of files. ``staged_as`` is that directory's path as it appears in the sheet.
    """
    uploads_df = materialize(
        pending.get_uploads(
            _read_sheet(spark, sheet, *assets.NEEDED_COLUMNS), read_log(spark, log)
        )
    )
    with_sizes_df = assets.with_staged_sizes(
        uploads_df, read_assets(uploads_df, staged, staged_as, sizes_only=True)
    )
    with publishing(spark, output) as out:
        out.requests(
            change_set(of_kind(requests.build_upload_requests(uploads_df, site)))
        )
        out.sheet(
            "absent.csv",
            with_sizes_df.filter(F.col("byte_count").isNull()).drop("byte_count"),
        )


def read_staged_assets(
    spark: SparkSession,
    sheet: str,
    staged: str,
    output: str,
    staged_as: str | None = None,
) -> None:
    """Write the size, checksum and status of every file referenced by the sheet to ``assets.csv``.

    ``staged`` is a table or a directory of files. ``staged_as`` is that directory's path as it appears in the sheet.
    """
    manifest_df = assets.build_asset_manifest(
        _read_sheet(spark, sheet, *assets.NEEDED_COLUMNS)
    )
    with publishing(spark, output) as out:
        out.sheet(
            "assets.csv",
            assets.check_assets(
                manifest_df, read_assets(manifest_df, staged, staged_as)
            ),
        )


def create_image_requests(
    spark: SparkSession, log: str, output: str, site: Site = DEFAULT_SITE
) -> None:
    """Write ``requests`` to create an image record for each uploaded scan, with pages ordered by ``seq``."""
    _publish_requests(
        requests.build_image_requests(pending.scans(read_log(spark, log)), site),
        "image",
        output,
    )


def create_item_requests(
    spark: SparkSession,
    sheet: str,
    terms: str,
    output: str,
    log: str | None = None,
    site: Site = DEFAULT_SITE,
    columns: Sequence[str] = (),
) -> None:
    """Write the sheet with all its ids as ``load_ready.csv``, and the ``requests`` that create its open items."""
    sheet_df = _apply_column_mapping(_read_sheet(spark, sheet, *TERM_FIELDS), columns)
    log_df = read_log(spark, log)
    ready_df = materialize(
        sheet_ids.build_load_ready_sheet(sheet_df, read_terms(spark, terms), log_df)
    )
    with publishing(spark, output) as out:
        out.lines("load_ready.csv", ready_df)
        out.requests(
            change_set(
                of_kind(
                    requests.build_item_requests(
                        pending.get_sheet_rows(ready_df, log_df), site
                    ),
                    "item",
                )
            )
        )


def patch_child_parents(
    spark: SparkSession, log: str, output: str, site: Site = DEFAULT_SITE
) -> None:
    """Write ``requests`` to set the parent reference on children of unpatched items and retry failed child patches."""
    log_df = read_log(spark, log)
    unpatched_df = pending.get_unpatched_children(
        pending.get_unattached_children(log_df), log_df
    )
    children_df = union_by_name(
        [unpatched_df, pending.get_children_with_failed_patches(log_df)]
    )
    _publish_requests(
        requests.build_child_patches(children_df, site), "child_patch", output
    )


def patch_item_children(
    spark: SparkSession, log: str, output: str, site: Site = DEFAULT_SITE
) -> None:
    """Write ``requests`` to attach credits and images to unpatched items."""
    log_df = read_log(spark, log)
    patches_df = requests.build_item_patches(
        pending.get_unpatched_items(log_df),
        pending.get_unattached_children(log_df),
        site,
    )
    _publish_requests(patches_df, "item_patch", output)


def write_item_load_report(
    spark: SparkSession, log: str, output: str, run_date: date
) -> None:
    """Report whether each item was created with all its children in ``item_report_<run_date>.csv``."""
    with publishing(spark, output) as out:
        out.sheet(
            f"item_report_{run_date}.csv", build_item_report(read_log(spark, log))
        )


def load_outcome_log(spark: SparkSession, log: str, output: str) -> None:
    """Write all outcomes as ``outcomes.csv``, one folder per kind, and the failed ones as ``failures.parquet``."""
    outcomes_df = materialize(outcomes(read_full_log(spark, log)))
    with publishing(spark, output) as out:
        out.sheet("outcomes.csv", outcomes_df, partition_by=["kind"])
        out.table("failures.parquet", outcomes_df.filter(F.col("outcome") != "ok"))


def _read_sheet(spark: SparkSession, path: str, *needed: str) -> DataFrame:
    """Read a load sheet. Role columns are optional because a batch may not use every role."""
    return read_input(
        spark, path, "load_sheet", ["row_id", "file_identifier", *needed], ROLE_FIELDS
    )


def _apply_column_mapping(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    mappings = (mapping.partition("=") for mapping in columns)
    return planning.map_attributes(
        df, {attribute: header_to_column(header) for attribute, _, header in mappings}
    )


def _publish_requests(requests_df: DataFrame, kind: str, output: str) -> None:
    with publishing(requests_df.sparkSession, output) as out:
        out.requests(change_set(of_kind(requests_df, kind)))
