"""Catalog integrity checks, and validation of edit lists before they are applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.functions.links import link_ids
from songshelf.functions.lists import collect_in_order, matching_condition_names
from songshelf.functions.text import trim
from songshelf.operators.catalog.links import (
    select_image_files,
    choose_item_key,
    listed,
    explode_item_list,
)
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import lookup_join
from songshelf.site import MISSING, TERM_LISTS, VIRTUAL


def find_broken_links(
    items: DataFrame,
    credits: DataFrame,
    images: DataFrame,
    files: DataFrame,
    people: DataFrame,
    terms: DataFrame,
) -> DataFrame:
    """Return one row per source record, field and ``deleted`` or ``unknown`` target id, with its ``link_count``."""
    term_links = [
        _explode_links(
            items,
            "item",
            field_publisher=F.array("field_publisher"),
            **{name: F.col(name) for name in TERM_LISTS},
        ),
        _explode_links(credits, "credit", field_roles=F.col("field_roles")),
        _explode_links(
            images, "image", field_content_type=F.array("field_content_type")
        ),
        _explode_links(terms, "term", parent=F.array_remove("parent", VIRTUAL)),
    ]
    file_links = [
        _explode_links(items, "item", field_pdf=F.array("field_pdf")),
        _explode_links(
            images, "image", field_item_image=F.array("field_item_image.id")
        ),
    ]
    checks = [
        (union_by_name(term_links), terms),
        (union_by_name(file_links), files),
        (_explode_links(items, "item", field_people=link_ids("field_people")), credits),
        (_explode_links(items, "item", field_images=link_ids("field_images")), images),
        (_explode_links(credits, "credit", field_name=F.array("field_name")), people),
    ]
    broken_links = union_by_name(
        lookup_join(
            links,
            targets.select(F.col("id").alias("target_id")),
            "target_id",
            "left_anti",
        )
        for links, targets in checks
    )
    problem = (
        F.when(F.col("target_id") == MISSING, "deleted")
        .otherwise("unknown")
        .alias("problem")
    )
    return broken_links.groupBy(
        "source", "source_id", "field", "target_id", problem
    ).agg(F.count("*").alias("link_count"))


def audit_parent_child_links(
    items: DataFrame, credits: DataFrame, images: DataFrame
) -> DataFrame:
    """Find credit and image records with inconsistent parent-child links.

    ``problem`` is the first that applies of unlisted, shared, no_parent, wrong_parent and stale_revision.
    If ``nid`` is a unique item key, links carry only ``nid``, and the owner's id is looked up only for problem rows.
    """
    problem = (
        F.when(F.col("owner_count").isNull(), "unlisted")
        .when(F.col("owner_count") > 1, "shared")
        .when(F.col("parent_id").isNull(), "no_parent")
        .when(F.col("parent_id") != F.col("owner.nid").cast("string"), "wrong_parent")
        .when(
            ~F.array_contains("owner.revisions", F.col("revision_id")), "stale_revision"
        )
    )
    sole_owner = F.when(F.col("owner_count") == 1, F.col("owner"))
    is_nid_unique = choose_item_key(items) == "nid"
    owner_cols = ["nid"] if is_nid_unique else ["id", "nid"]
    children_with_owners = union_by_name(
        children.select(F.col("id").alias("child_id"), "parent_id", "revision_id")
        .join(
            _get_parents_by_child(items, field, owner_cols, is_nid_unique),
            "child_id",
            "left",
        )
        .withColumn("kind", F.lit(kind))
        for kind, children, field in [
            ("credit", credits, "field_people"),
            ("image", images, "field_images"),
        ]
    )
    problems = children_with_owners.select(
        "kind",
        "child_id",
        problem.alias("problem"),
        "parent_id",
        F.coalesce("owner_count", F.lit(0)).alias("owner_count"),
        *(sole_owner[name].alias(f"owner_{name}") for name in owner_cols),
    ).filter(F.col("problem").isNotNull())
    if is_nid_unique:
        # Force a sort-merge join to prevent a broadcast: this lookup grows with the catalog, and Spark
        # underestimates the size of a two-column projection of a wide table.
        owner_ids = items.selectExpr("id AS owner_id", "nid AS owner_nid").hint("merge")
        problems = lookup_join(problems, owner_ids, "owner_nid")
    return problems.select(
        "kind",
        "child_id",
        "problem",
        "parent_id",
        "owner_count",
        "owner_id",
        "owner_nid",
    )


def orphan_files(files: DataFrame, images: DataFrame, items: DataFrame) -> DataFrame:
    """Find files that no item references, directly or through an image.

    ``reason`` is unlinked if nothing references the file, or unlisted_image if only orphaned images do.
    """
    referenced_images = (
        listed(items, "field_images", "image_id")
        .select("image_id", F.lit(True).alias("in_use"))
        .distinct()
    )
    image_files = (
        select_image_files(images)
        .join(referenced_images, "image_id", "left")
        .fillna(False, "in_use")
    )
    pdfs = items.select(
        F.col("field_pdf").alias("file_id"), F.lit(True).alias("in_use")
    )
    file_usage = (
        union_by_name([image_files, pdfs])
        .groupBy("file_id")
        .agg(F.bool_or("in_use").alias("in_use"))
    )
    reason = F.when(F.col("in_use").isNull(), "unlinked").when(
        ~F.col("in_use"), "unlisted_image"
    )
    files_with_usage = files.select(
        F.col("id").alias("file_id"), "filename", "filesize"
    ).join(file_usage, "file_id", "left")
    return (
        files_with_usage.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("in_use")
    )


def page_order_problems(items: DataFrame, images: DataFrame) -> DataFrame:
    """Find items with unnumbered, duplicate, skipped or out-of-order pages, with a count of each problem."""
    page_number = F.when(
        F.col("field_page").rlike(r"\A[0-9]{1,9}\z"),
        F.col("field_page").try_cast("int"),
    )
    page_numbers = images.select(
        F.col("id").alias("image_id"), page_number.alias("page")
    )
    pages_by_item = (
        lookup_join(
            explode_item_list(items, "field_images", "image_id"),
            page_numbers,
            "image_id",
        )
        .groupBy("item_id")
        .agg(
            F.count("*").alias("image_count"),
            collect_in_order(F.col("page"), "pos").alias("pages"),
        )
    )
    distinct_count = F.size(F.array_distinct("pages"))
    count_exprs = {
        "unnumbered": F.col("image_count") - F.size("pages"),
        "repeated_pages": F.size("pages") - distinct_count,
        "skipped_pages": F.coalesce(
            F.array_max("pages") + 1 - distinct_count, F.lit(0)
        ),
        "backward_steps": F.size(
            F.filter("pages", lambda page, i: page < F.get("pages", i - 1))
        ),
    }
    problem_counts = pages_by_item.select(
        "item_id",
        "image_count",
        *(expr.cast("bigint").alias(name) for name, expr in count_exprs.items()),
    )
    return problem_counts.filter(F.greatest(*count_exprs) > 0)


def audit_edit_lists(
    edits: DataFrame, items: DataFrame, images: DataFrame, files: DataFrame
) -> DataFrame:
    """Validate the unioned edit lists, returning one row per edit and problem (unknown target or data conflict)."""
    is_item_edit = F.col("kind").isin("add_subjects", "delete_images")
    is_replace = F.col("kind") == "replace_image"
    is_delete = F.col("kind") == "delete_file"
    item_ids = items.select(F.col("id").alias("item_id"))
    unknown_items = lookup_join(
        edits.filter(is_item_edit), item_ids, "item_id", "left_anti"
    )

    file_edits = edits.filter(is_replace | is_delete).select(
        "row_id",
        "kind",
        "paragraph_id",
        F.when(is_delete, trim("file_id")).otherwise(F.col("file_id")).alias("file_id"),
    )
    flag_dfs = [
        files.select(F.col("id").alias("file_id"), F.lit(True).alias("stored")),
        items.select(F.col("field_pdf").alias("file_id"), F.lit(True).alias("in_use")),
        select_image_files(images).select("file_id", F.lit(True).alias("in_use")),
        file_edits.filter(is_delete).select("file_id", F.lit(True).alias("doomed")),
    ]
    file_flags = (
        union_by_name(flag_dfs)
        .groupBy("file_id")
        .agg(*(F.bool_or(flag).alias(flag) for flag in ("stored", "in_use", "doomed")))
    )
    image_files = (
        select_image_files(images)
        .toDF("paragraph_id", "shown_file")
        .withColumn("image_found", F.lit(True))
    )
    problems = matching_condition_names(
        unknown_file=F.col("stored").isNull(),
        unknown_image=is_replace & F.col("image_found").isNull(),
        wrong_file=is_replace
        & F.col("image_found")
        & ~(F.col("shown_file") == F.col("file_id")).eqNullSafe(True),
        also_deleted=is_replace & F.col("doomed"),
        file_in_use=is_delete & F.col("stored") & F.col("in_use"),
    )
    enriched_edits = lookup_join(
        lookup_join(file_edits, file_flags, "file_id"), image_files, "paragraph_id"
    )
    return unknown_items.select(
        "row_id", F.lit("unknown_item").alias("problem"), "kind"
    ).unionByName(
        enriched_edits.select("row_id", F.explode(problems).alias("problem"), "kind")
    )


def _explode_links(table: DataFrame, source: str, **ids_by_field: Column) -> DataFrame:
    fields = F.array(
        *(record(field=name, ids=ids) for name, ids in ids_by_field.items())
    )
    return (
        table.select(
            F.lit(source).alias("source"),
            F.col("id").alias("source_id"),
            F.inline(fields),
        )
        .select("source", "source_id", "field", F.explode("ids").alias("target_id"))
        .filter(F.col("target_id").isNotNull())
    )


def _get_parents_by_child(
    items: DataFrame, field: str, owner_cols: list[str], is_nid_unique: bool
) -> DataFrame:
    """Return each referenced child's parent count, plus the ``owner_cols`` and linked revisions of one parent.

    Duplicate links from an item to the same child count once. If ``is_nid_unique``, only arrays that contain
    duplicates need aggregating, so the rest skip that shuffle.
    """
    link_cols = [*owner_cols, F.inline(field).alias("child_id", "revision")]
    needs_dedup = (
        F.size(F.array_distinct(link_ids(field))) < F.size(field)
        if is_nid_unique
        else F.lit(True)
    )
    unique_links = (
        items.filter(~needs_dedup)
        .select(*link_cols)
        .withColumn("revisions", F.array_compact(F.array("revision")))
    )
    deduped_links = (
        items.filter(needs_dedup)
        .select(*link_cols)
        .groupBy("child_id", *owner_cols)
        .agg(F.collect_set("revision").alias("revisions"))
    )
    return (
        union_by_name([unique_links, deduped_links])
        .groupBy("child_id")
        .agg(
            F.count("*").alias("owner_count"),
            F.min(F.struct(*owner_cols, "revisions")).alias("owner"),
        )
    )
