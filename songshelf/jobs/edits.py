"""Jobs that edit the catalog in bulk.

Each job writes the ``requests`` that apply the change to the site, the updated site tables, and a ``log.csv``. Jobs
are idempotent: rerunning one on its output tables is a no-op. For tables written by ``store_catalog``, a job reads
only the buckets relevant to its input list and rewrites only those that change.

Every row of an input list is processed. If one table holds several lists, ``kind`` selects which one to use.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from songshelf.functions.text import trim
from songshelf.operators.catalog import (
    correcting,
    deleting,
    releasing,
    repairing,
    replacing,
    tagging,
)
from songshelf.operators.catalog.searching import (
    YEARS_LEAVING_COPYRIGHT,
    get_item_assets,
)
from songshelf.operators.reshape import enrich
from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources.outputs import publishing
from songshelf.sources.scratch import materialize
from songshelf.sources.tables import (
    open_input,
    open_site,
    prefilter_item_assets,
    read_input,
    read_list,
    read_log,
    read_terms,
)

ITEMS, CREDITS, IMAGES, FILES = (
    f"site_{name}.parquet" for name in ("items", "credits", "images", "files")
)


def add_subjects(
    spark: SparkSession,
    additions: str,
    items: str,
    terms: str,
    output: str,
    site: Site = DEFAULT_SITE,
    kind: str | None = None,
) -> None:
    """Tag each listed ``item_id`` with its ``subjects``, patching only items that get a new subject."""
    input_df = read_list(spark, additions, kind, ["item_id", "subjects"])
    [item_table] = open_site(spark, items=items)
    plan = materialize(
        tagging.plan_tagging(
            input_df, item_table.named_in(input_df, "item_id"), read_terms(spark, terms)
        )
    )
    with publishing(spark, output) as out:
        out.requests(tagging.build_tagging_changes(plan, site))
        out.edited(
            ITEMS,
            item_table,
            tagging.get_tagged_items(plan),
            partial(tagging.apply_tagging, plan=plan),
        )
        out.sheet("log.csv", tagging.build_tagging_log(plan))


def replace_images(
    spark: SparkSession,
    replacements: str,
    files: str,
    images: str,
    output: str,
    log: str | None = None,
    directory: str = "",
    site: Site = DEFAULT_SITE,
    kind: str | None = None,
) -> None:
    """Replace the old ``file_id`` with the rescanned ``filename`` in each listed image record (``paragraph_id``).

    Requires two runs. The first generates upload requests for the files in ``directory``. Once ``log`` records those
    uploads, the second updates the image references and deletes the old files.
    """
    input_df = read_list(
        spark, replacements, kind, ["paragraph_id", "file_id", "filename"], ["filesize"]
    )
    file_table, image_table = open_site(spark, files=files, images=images)
    referenced_dfs = file_table.named_in(input_df, "file_id"), image_table.named_in(
        input_df, "paragraph_id"
    )
    plan = materialize(
        replacing.plan_replacements(input_df, *referenced_dfs, read_log(spark, log))
    )
    with publishing(spark, output) as out:
        out.requests(
            replacing.build_replacement_changes(input_df, plan, directory, site)
        )
        out.edited(
            IMAGES,
            image_table,
            replacing.get_relinked_images(plan),
            partial(replacing.repoint_images, plan=plan),
        )
        out.edited(
            FILES,
            file_table,
            replacing.get_changed_file_ids(plan),
            partial(replacing.swap_files, plan=plan),
        )
        out.lines("log.csv", enrich(input_df, plan.drop("paragraph_id"), "row_id"))


def audit_image_replacements(
    spark: SparkSession,
    replacements: str,
    images: str,
    files: str,
    output: str,
    kind: str | None = None,
) -> None:
    """Verify that the listed old files were deleted and their images relinked. ``audit.csv`` keeps all input columns."""
    input_df = read_list(spark, replacements, kind, ["paragraph_id", "file_id"])
    image_table, file_table = open_site(spark, images=images, files=files)
    images_df = image_table.named_in(input_df, "paragraph_id")
    file_ids = input_df.select("file_id").union(images_df.select("field_item_image.id"))
    audit_df = replacing.audit_replacements(
        input_df, images_df, file_table.named_in(file_ids, "file_id")
    )
    with publishing(spark, output) as out:
        out.lines(
            "audit.csv",
            enrich(input_df, audit_df.drop("paragraph_id", "old_id"), "row_id"),
        )


def delete_files(
    spark: SparkSession,
    doomed: str,
    files: str,
    output: str,
    site: Site = DEFAULT_SITE,
    kind: str | None = None,
) -> None:
    """Delete each listed ``file_id``, and log every input row with all its columns and its outcome."""
    input_df = read_list(spark, doomed, kind, ["file_id"], ["filename"])
    [file_table] = open_site(spark, files=files)
    plan = materialize(
        deleting.plan_file_deletes(
            input_df, file_table.named_in(input_df, trim("file_id"))
        )
    )
    with publishing(spark, output) as out:
        out.requests(deleting.build_file_delete_changes(plan, site))
        out.edited(
            FILES,
            file_table,
            deleting.get_deleted_files(plan),
            partial(deleting.remove_files, plan=plan),
        )
        out.lines(
            "log.csv", enrich(input_df, plan.select("row_id", "http_status"), "row_id")
        )


def take_down_item_assets(
    spark: SparkSession,
    doomed: str,
    items: str,
    images: str,
    files: str,
    output: str,
    site: Site = DEFAULT_SITE,
    kind: str | None = None,
) -> None:
    """Delete the scans and PDF of each listed ``item_id``, except for files referenced by other items.

    ``assets.csv`` lists all of the items' original assets, in the input format of the other edit jobs.
    """
    input_df = read_list(spark, doomed, kind, ["item_id"], ["file_identifier"])
    tables = open_site(spark, items=items, images=images, files=files)
    plan = materialize(
        deleting.plan_takedown(input_df, *(table.rows for table in tables))
    )
    deletes = deleting.get_takedown_deletes(plan)
    with publishing(spark, output) as out:
        out.lines(
            "assets.csv",
            get_item_assets(input_df, *prefilter_item_assets(input_df, *tables)),
        )
        out.requests(deleting.build_file_delete_changes(deletes, site))
        out.edited(
            FILES,
            tables[-1],
            deleting.get_deleted_files(deletes),
            partial(deleting.remove_files, plan=deletes),
        )
        out.lines(
            "log.csv",
            enrich(input_df, plan.drop("item_id", "file_identifier"), "row_id"),
        )


def update_items_from_sheet(
    spark: SparkSession,
    sheet: str,
    items: str,
    output: str,
    attributes: Sequence[str] = correcting.CORRECTABLE_FIELDS,
    site: Site = DEFAULT_SITE,
) -> None:
    """Join an edited sheet to the catalog items on shelf mark and patch the ``attributes`` that differ.

    The log records each change's old and new value. Rows that match zero or multiple items go to ``unmatched.csv``.
    """
    sheet_df = read_input(
        spark,
        sheet,
        "load_sheet",
        ["row_id", *correcting.SHELF_MARK_COLUMNS, *attributes],
    )
    item_table = open_input(
        spark, items, "site_items", ["id", *correcting.SHELF_MARK_COLUMNS, *attributes]
    )
    plan = materialize(
        correcting.plan_corrections(sheet_df, item_table.rows, attributes, site)
    )
    with publishing(spark, output) as out:
        out.requests(correcting.build_correction_changes(plan))
        out.edited(
            ITEMS,
            item_table,
            correcting.get_corrected_items(plan),
            partial(correcting.apply_corrections, plan=plan),
        )
        out.lines("log.csv", correcting.build_correction_log(plan))
        out.lines(
            "unmatched.csv", correcting.find_unmatched_rows(sheet_df, item_table.rows)
        )


def delete_item_images(
    spark: SparkSession,
    doomed: str,
    items: str,
    images: str,
    output: str,
    site: Site = DEFAULT_SITE,
    kind: str | None = None,
) -> None:
    """Unlink the image records in each row's ``paragraph_id`` from its ``item_id``, then delete them."""
    input_df = read_list(spark, doomed, kind, ["item_id", "paragraph_id"])
    item_table, image_table = open_site(spark, items=items, images=images)
    plan = materialize(
        deleting.plan_image_deletes(input_df, item_table.named_in(input_df, "item_id"))
    )
    with publishing(spark, output) as out:
        out.requests(deleting.build_image_delete_changes(plan, site))
        out.edited(
            ITEMS,
            item_table,
            deleting.get_updated_image_lists(plan),
            partial(deleting.shorten_page_lists, plan=plan),
        )
        out.edited(
            IMAGES,
            image_table,
            deleting.get_deleted_images(plan),
            partial(deleting.remove_images, plan=plan),
        )
        out.sheet("log.csv", deleting.build_image_delete_log(plan))


def release_public_domain(
    spark: SparkSession,
    items: str,
    images: str,
    files: str,
    output: str,
    years: Sequence[str] = YEARS_LEAVING_COPYRIGHT,
    site: Site = DEFAULT_SITE,
) -> None:
    """Remove the restriction on page images of items from ``years``. The log also lists items that need a PDF."""
    item_table, image_table, file_table = open_site(
        spark, items=items, images=images, files=files
    )
    plan = materialize(
        releasing.find_items_to_release(
            item_table.rows, image_table.rows, file_table.rows, years
        )
    )
    with publishing(spark, output) as out:
        out.requests(releasing.build_release_changes(plan, site))
        out.edited(
            IMAGES,
            image_table,
            releasing.get_restricted_images(plan),
            partial(releasing.lift_restrictions, due=plan),
        )
        out.sheet("log.csv", plan)


def repair_item_children(
    spark: SparkSession,
    items: str,
    credits: str,
    images: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> None:
    """Drop dangling and duplicate links from all items, update stale revisions, and fix incorrect parent references."""
    item_table, *child_tables = open_site(
        spark, items=items, credits=credits, images=images
    )
    plan = materialize(
        repairing.plan_repairs(item_table.rows, *(table.rows for table in child_tables))
    )
    with publishing(spark, output) as out:
        out.requests(repairing.build_repair_changes(plan, site))
        out.edited(
            ITEMS,
            item_table,
            repairing.get_relinked_items(plan),
            partial(repairing.mend_lists, plan=plan),
        )
        for name, kind, table in zip(
            (CREDITS, IMAGES), ("credit", "image"), child_tables
        ):
            reparented_df = repairing.reparented(plan).filter(F.col("kind") == kind)
            out.edited(
                name,
                table,
                reparented_df,
                partial(repairing.mend_parents, moved=reparented_df),
            )
        out.sheet_file("log.csv", repairing.build_repair_log(plan).orderBy("item_id"))
