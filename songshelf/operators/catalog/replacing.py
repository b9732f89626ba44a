"""Replace the files of image records with rescans, and audit the result.

Each input row identifies the image record in ``paragraph_id``, its old file in ``file_id`` and the rescan in
``filename``. The order is always upload, relink, delete, so an interrupted run never leaves a page without a file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions import payloads
from songshelf.functions.columns import record
from songshelf.functions.json_values import parse_object, value_at
from songshelf.functions.text import typed
from songshelf.operators.catalog.links import select_file_details
from songshelf.operators.changes import change_set, of_kind
from songshelf.operators.load.assets import asset_path
from songshelf.operators.load.log import get_first_created
from songshelf.operators.reshape import union_by_name, update
from songshelf.operators.skew import flag_matches, lookup_join
from songshelf.site import DEFAULT_SITE, FILE_TYPE, Site
from songshelf.sources.scratch import materialize

_UPLOADED_FILE_SCHEMA = (
    "struct<filename: string, uri: struct<url: string>, filesize: bigint>"
)


def plan_replacements(
    replacements: DataFrame, files: DataFrame, images: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the ``status`` and the old and new file details for each input row.

    The status is old_file_not_found, image_not_found, not_uploaded, replaced, or repeated if an earlier valid row
    references the same old file or image.
    """
    uploads = get_first_created(log, "replacement", ["filename"], "reply").select(
        "filename",
        "new_id",
        value_at(
            parse_object("reply"), "$.data.attributes", _UPLOADED_FILE_SCHEMA
        ).alias("upload"),
    )
    input_filesize = typed(F.col("filesize"), "bigint").alias("filesize")
    requested = replacements.select(
        "row_id",
        "paragraph_id",
        F.col("file_id").alias("old_id"),
        "filename",
        input_filesize,
    )
    with_old_file = lookup_join(
        requested,
        select_file_details(files, "old_").withColumn("old_found", F.lit(True)),
        "old_id",
    )
    with_image = flag_matches(
        with_old_file, images.select(F.col("id").alias("paragraph_id")), "image_found"
    )
    skip_reason = (
        F.when(F.col("old_found").isNull(), "old_file_not_found")
        .when(~F.col("image_found"), "image_not_found")
        .when(F.col("new_id").isNull(), "not_uploaded")
    )
    checked_rows = materialize(
        lookup_join(with_image, uploads, "filename").withColumn("obstacle", skip_reason)
    )

    valid_rows = checked_rows.filter(F.col("obstacle").isNull())
    for dedup_key in ("old_id", "paragraph_id"):
        first_row_ids = (
            valid_rows.groupBy(dedup_key)
            .agg(F.min("row_id").alias("row_id"))
            .select("row_id")
        )
        checked_rows = checked_rows.join(
            first_row_ids.withColumn(f"first_for_{dedup_key}", F.lit(True)),
            "row_id",
            "left",
        )
    is_replaced = F.col("first_for_old_id") & F.col("first_for_paragraph_id")
    return checked_rows.select(
        "row_id",
        "paragraph_id",
        "old_id",
        F.coalesce(
            "obstacle", F.when(is_replaced, "replaced").otherwise("repeated")
        ).alias("status"),
        "old_filename",
        "old_uri",
        F.when(F.col("old_found"), F.col("old_filesize"))
        .otherwise(F.col("filesize"))
        .alias("old_filesize"),
        F.when(is_replaced, F.col("new_id")).alias("new_id"),
        F.when(is_replaced, F.col("upload.filename")).alias("new_filename"),
        F.when(is_replaced, F.col("upload.uri.url")).alias("new_uri"),
        F.when(is_replaced, F.col("upload.filesize")).alias("new_filesize"),
    )


def build_replacement_changes(
    replacements: DataFrame,
    plan: DataFrame,
    directory: str = "",
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Build uploads from ``directory`` for rescans not yet on the site, and a relink then a delete for uploaded ones."""
    rescan_path = asset_path(F.lit(directory), F.col("filename"))
    pending_rows = replacements.join(
        plan.filter(F.col("status") == "not_uploaded"), "row_id", "left_semi"
    )
    uploads = pending_rows.filter(F.col("filename").isNotNull()).select(
        "row_id",
        "filename",
        *payloads.upload_request(site.scan_upload_path, rescan_path),
    )
    new_link = record(
        field_item_image=payloads.to_one_relationship(FILE_TYPE, F.col("new_id"))
    )
    patch = payloads.patch_request(
        site, site.image_type, F.col("paragraph_id"), relationships=new_link
    )
    delete = payloads.delete_request(site, FILE_TYPE, F.col("old_id"))
    return change_set(
        of_kind(uploads, "replacement"),
        of_kind(_filter_replaced(plan).select("row_id", *patch), "image_edit"),
        of_kind(_filter_replaced(plan).select("row_id", *delete), "file_delete"),
    )


def get_relinked_images(plan: DataFrame) -> DataFrame:
    """Return each image's ``id`` and new link. Alt text, title and size are cleared, as they described the old scan."""
    null_string = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    link = record(
        id=F.col("new_id"),
        alt=null_string,
        title=null_string,
        width=null_int,
        height=null_int,
    )
    return _filter_replaced(plan).select(
        F.col("paragraph_id").alias("id"), link.alias("field_item_image")
    )


def repoint_images(images: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the image table with links updated to the new files."""
    return update(images, get_relinked_images(plan))


def get_changed_file_ids(plan: DataFrame) -> DataFrame:
    """Return the ``id`` of each deleted or added file."""
    return _filter_replaced(plan).select(
        F.explode(F.array("old_id", "new_id")).alias("id")
    )


def swap_files(files: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the file table with old files replaced by new ones. Fields missing from the upload response are null."""
    uploaded_files = _filter_replaced(plan).select(
        F.col("new_id").alias("id"),
        F.col("new_filename").alias("filename"),
        record(value=F.lit(None).cast("string"), url=F.col("new_uri")).alias("uri"),
        F.col("new_filesize").alias("filesize"),
    )
    retained_files = files.join(
        _filter_replaced(plan).select(F.col("old_id").alias("id")), "id", "left_anti"
    )
    return union_by_name(
        [
            retained_files,
            uploaded_files.distinct().join(retained_files, "id", "left_anti"),
        ]
    )


def audit_replacements(
    replacements: DataFrame, images: DataFrame, files: DataFrame
) -> DataFrame:
    """Report, per input row, whether the old file was ``deleted``, whether the image was relinked, and to which file."""
    requested = replacements.select(
        "row_id", "paragraph_id", F.col("file_id").alias("old_id")
    )
    current_links = images.select(
        F.col("id").alias("paragraph_id"),
        F.col("field_item_image.id").alias("new_id"),
        F.lit(True).alias("found"),
    )
    with_old_file = flag_matches(
        requested, files.select(F.col("id").alias("old_id")), "still_stored"
    )
    with_new_file = lookup_join(
        lookup_join(with_old_file, current_links, "paragraph_id"),
        select_file_details(files, "new_"),
        "new_id",
    )
    is_relinked = F.when(F.col("found"), ~F.col("new_id").eqNullSafe(F.col("old_id")))
    return with_new_file.select(
        *requested.columns,
        F.when(F.col("old_id").isNotNull(), ~F.col("still_stored")).alias("deleted"),
        is_relinked.alias("patch_posted"),
        "new_id",
        *(
            F.when(is_relinked, F.col(name)).alias(name)
            for name in ("new_filename", "new_uri", "new_filesize")
        ),
    )


def _filter_replaced(plan: DataFrame) -> DataFrame:
    return plan.filter(F.col("status") == "replaced")
