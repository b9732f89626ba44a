"""Run batches of searches with a fixed number of joins. Results are only limited on request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import deduplicate_column_names, quoted, record
from songshelf.functions.links import link_ids
from songshelf.functions.lists import join_or_null
from songshelf.functions.text import contains_any, trim
from songshelf.operators.catalog.links import (
    select_image_files,
    get_item_subjects,
    listed,
    select_subject_terms,
)
from songshelf.operators.containment import find_phrases
from songshelf.operators.reshape import enrich, union_by_name
from songshelf.operators.skew import lookup_join, match_all, top_n_per_key
from songshelf.site import CHILD_LISTS, TERM_LISTS

# Publication years whose copyright is expiring.
YEARS_LEAVING_COPYRIGHT = ("1924", "1925", "1926", "1927", "1928")
ITEM_LISTS = (*TERM_LISTS, *CHILD_LISTS)
PAGE_SIZE = 50


def flatten_items(items: DataFrame) -> DataFrame:
    """Format items as search results: rename ``id`` to ``item_id`` and flatten each list to a delimited id string."""
    flattened_columns = {field: join_or_null(link_ids(field)) for field in ITEM_LISTS}
    return items.withColumns(flattened_columns).withColumnRenamed("id", "item_id")


def items_by_subject(
    queries: DataFrame, terms: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per distinct name in ``queries.subjects`` and item tagged with a subject of exactly that name."""
    name_counts = queries.groupBy(F.col("subjects").alias("name")).agg(
        F.count("*").alias("times_listed")
    )
    matched_subjects = select_subject_terms(terms).join(name_counts, "name")
    matches = (
        lookup_join(
            listed(items, "field_subjects", "subject_id"),
            matched_subjects,
            "subject_id",
            "inner",
        )
        .select(
            F.col("name").alias("subject_searched"),
            F.col("item_id").alias("id"),
            "times_listed",
        )
        .distinct()
    )
    attributes = [name for name in items.columns if name != "id"]
    return flatten_items(
        matches.join(items, "id").select(*matches.columns, *attributes)
    )


def items_by_year(
    items: DataFrame, years: Sequence[str] = YEARS_LEAVING_COPYRIGHT
) -> DataFrame:
    """Return one row per year and item whose free-text date contains that year, using a single scan and no join."""
    date_text = F.col("field_publish_date_text")
    years = list(dict.fromkeys(map(str, years)))
    matched_years = F.filter(
        F.lit(years).cast("array<string>"), lambda year: date_text.contains(year)
    )
    matches = items.filter(contains_any(date_text, years))
    return flatten_items(
        matches.select(F.explode(matched_years).alias("year_searched"), "*")
    )


def find_items_by_year_table(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Search like ``items_by_year``, using a table of any size whose ``year`` holds years or other date substrings."""
    matches = find_phrases(
        items, ["field_publish_date_text"], queries.selectExpr("string(year) AS phrase")
    )
    return flatten_items(
        matches.select(F.col("phrase").alias("year_searched"), *items.columns)
    )


def parse_shelf_marks(queries: DataFrame) -> DataFrame:
    """Parse the last two segments of each ``link`` into ``field_box`` and ``field_item_id``, keeping ``row_id``."""
    segments = F.split(F.rtrim("link", F.lit("/")), "/")
    return queries.select(
        "row_id",
        F.try_element_at(segments, F.lit(-2)).alias("field_box"),
        F.try_element_at(segments, F.lit(-1)).alias("field_item_id"),
    )


def items_by_url(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per query and item whose box and number match the last two segments of the query's ``link``."""
    matches = match_all(
        parse_shelf_marks(queries),
        items,
        ["field_box", "field_item_id"],
        spread_by="id",
    )
    return flatten_items(matches.select("row_id", *items.columns))


def files_by_name(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Return all files matching each distinct trimmed ``filename``, plus a ``not found`` row per unmatched name."""
    name_counts = (
        queries.filter(F.col("filename").isNotNull())
        .groupBy(trim("filename").alias("filename"))
        .agg(F.count("*").alias("times_listed"))
    )
    matches = lookup_join(
        files.select("filename", F.col("id").alias("file_id"), "uri.url"),
        name_counts,
        "filename",
        "inner",
    )
    # Use a separate anti join: a left join from the names could not split partitions skewed by a very common filename.
    unmatched = name_counts.join(
        files.select("filename").distinct(), "filename", "left_anti"
    )
    results = union_by_name(
        [
            matches.withColumn("status", F.lit("found")),
            unmatched.withColumn("status", F.lit("not found")),
        ]
    )
    return results.select("filename", "file_id", "url", "status", "times_listed")


def get_item_assets(
    queries: DataFrame, items: DataFrame, images: DataFrame, files: DataFrame
) -> DataFrame:
    """Join each input row, with all its columns, to its item's image records, scan files and PDF file.

    ``kind`` is ``image`` or ``file``, so a scan appears under both. Rows with an unknown ``item_id`` are dropped. Input
    columns that collide with an added column are prefixed with ``listed_``, so the result is valid edit job input.
    """
    requested_items = items.join(
        queries.select(F.col("item_id").alias("id")).distinct(), "id", "left_semi"
    )
    scans = lookup_join(
        listed(requested_items, "field_images", "image_id"),
        select_image_files(images),
        "image_id",
        "inner",
    )
    pdfs = requested_items.select(
        F.col("id").alias("item_id"), F.col("field_pdf").alias("file_id")
    )
    file_details = files.select(
        F.col("id").alias("file_id"),
        "filename",
        "filesize",
        F.lit(True).alias("stored"),
    )
    image_entry = record(
        kind="image", paragraph_id=F.col("image_id"), filesize=F.col("filesize")
    )
    file_entry = record(
        kind="file",
        paragraph_id=F.lit(None).cast("string"),
        filesize=F.lit(None).cast("bigint"),
    )
    asset_entries = F.array(
        F.when(F.col("image_id").isNotNull(), image_entry),
        F.when(F.col("stored"), file_entry),
    )
    asset = F.struct("kind", "paragraph_id", "file_id", "filename", "filesize")
    assets_by_item = (
        lookup_join(union_by_name([scans, pdfs]), file_details, "file_id")
        .select(
            "item_id", "file_id", "filename", F.inline(F.array_compact(asset_entries))
        )
        .groupBy("item_id")
        .agg(F.collect_set(asset).alias("_assets"))
    )
    asset_columns = assets_by_item.schema["_assets"].dataType.elementType.names
    input_columns = deduplicate_column_names(
        (
            f"listed_{name}" if name.lower() in asset_columns else name
            for name in queries.columns
        ),
        asset_columns,
    )
    return lookup_join(
        queries.toDF(*input_columns), assets_by_item, "item_id", "inner"
    ).select(*map(quoted, input_columns), F.inline("_assets"))


def limit_results(
    results: DataFrame,
    limit: int | None,
    order_by: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` results by ``order_by``, overall or within each ``per`` group. ``None`` keeps all."""
    if limit is None:
        return results
    return (
        top_n_per_key(results, per, order_by, limit).drop("place")
        if per
        else results.orderBy(*order_by).limit(limit)
    )


def get_first_items_per_subject(
    items: DataFrame, terms: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return each subject's first ``limit`` items by ``nid``, with their rank as ``place`` and its ``total_items``."""
    item_subjects = get_item_subjects(items, terms, "nid")
    totals = item_subjects.groupBy("subject_id").agg(F.count("*").alias("total_items"))
    top_items = top_n_per_key(item_subjects, "subject_id", ["nid", "item_id"], limit)
    return (
        top_items.join(totals, "subject_id")
        .join(select_subject_terms(terms), "subject_id")
        .select(
            F.col("subject_id").alias("term_id"),
            "place",
            "name",
            "item_id",
            "nid",
            "total_items",
        )
    )


def look_up_records(
    queries: DataFrame, records: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Enrich each row with the current ``columns`` of the record referenced by ``id_column`` and a ``found`` flag."""
    details = records.select(
        F.col("id").alias(id_column), *columns, F.lit(True).alias("_found")
    )
    enriched = enrich(queries, details, id_column)
    return enriched.select(
        *map(quoted, enriched.columns[:-1]), F.col("_found").isNotNull().alias("found")
    )
