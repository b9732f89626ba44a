"""Summary counts and storage statistics for the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.functions.links import (
    distinct_ids,
    item_term_ids,
    non_deleted_ids,
    valid_year_or_null,
)
from songshelf.functions.lists import join_cell
from songshelf.operators.catalog.links import (
    select_image_files,
    get_item_credits,
    get_item_subjects,
    listed,
)
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import flag_matches, lookup_join
from songshelf.site import MISSING

TOTAL_LABEL = "all"
QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%. Quantile rank error is at most 1/10,000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def term_usage(
    terms: DataFrame, items: DataFrame, credits: DataFrame, images: DataFrame
) -> DataFrame:
    """Count the items, credits, images and child terms that reference each term, and flag ``unused`` terms."""
    sources = {
        "item_count": (items, item_term_ids()),
        "credit_count": (credits, distinct_ids(F.col("field_roles"))),
        "image_count": (images, F.array("field_content_type")),
        "child_count": (terms, distinct_ids(F.col("parent"))),
    }
    references = union_by_name(
        table.select(F.explode(ids).alias("term_id"), F.lit(1).alias(name))
        for name, (table, ids) in sources.items()
    )
    totals = references.groupBy("term_id").agg(
        *(F.count(name).alias(name) for name in sources)
    )
    usage = terms.select(F.col("id").alias("term_id"), "taxonomy", "name").join(
        totals, "term_id", "left"
    )
    return usage.fillna(0, list(sources)).withColumn(
        "unused", F.greatest(*sources) == 0
    )


def count_facets(items: DataFrame, terms: DataFrame) -> DataFrame:
    """Count published items by subject and decade, with totals labeled ``all`` that count each item once."""
    decade = F.coalesce(
        (F.floor(valid_year_or_null() / 10) * 10).cast("string"), F.lit("unknown")
    ).alias("decade")
    published = items.filter("status")
    subjects_by_item = (
        union_by_name(
            [
                published.select(F.col("id").alias("item_id"), decade),
                get_item_subjects(published, terms, decade),
            ]
        )
        .groupBy("item_id", "decade")
        .agg(F.collect_list("subject_id").alias("subjects"))
    )
    facets = F.array_append(
        F.when(F.size("subjects") > 0, F.col("subjects")).otherwise(
            F.array(F.lit("none"))
        ),
        TOTAL_LABEL,
    )
    facet_counts = (
        subjects_by_item.select(F.explode(facets).alias("subject_id"), "decade")
        .groupBy("subject_id", "decade")
        .count()
    )
    # Each item has exactly one decade, so summing across decades does not double count.
    with_totals = facet_counts.withColumn(
        "decade", F.explode(F.array("decade", F.lit(TOTAL_LABEL)))
    )
    return with_totals.groupBy("subject_id", "decade").agg(
        F.sum("count").alias("item_count")
    )


def summarize_people(
    people: DataFrame, credits: DataFrame, items: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return each person's item count, roles, first and last year, and most frequent publisher."""
    item_credits = get_item_credits(
        items, credits, valid_year_or_null().alias("year"), "field_publisher"
    )
    by_publisher = item_credits.groupBy("person_id", "field_publisher").agg(
        F.count_distinct("item_id").alias("items"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    publisher_sort_key = F.when(
        F.col("is_term"), record(fewer=-F.col("items"), id=F.col("field_publisher"))
    )
    person_stats = (
        flag_matches(
            by_publisher, terms.select(F.col("id").alias("field_publisher")), "is_term"
        )
        .groupBy("person_id")
        .agg(
            F.sum("items").alias("item_count"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.min(publisher_sort_key)["id"].alias("main_publisher_id"),
        )
    )
    role_links = item_credits.select("person_id", F.explode("field_roles").alias("id"))
    roles_by_person = (
        lookup_join(role_links, terms.select("id", "name"), "id", "inner")
        .groupBy("person_id")
        .agg(join_cell(F.sort_array(F.collect_set("name"))).alias("roles"))
    )
    return (
        people.select(F.col("id").alias("person_id"), "title")
        .join(person_stats, "person_id", "left")
        .join(roles_by_person, "person_id", "left")
        .fillna(0, "item_count")
        .select(
            "person_id",
            "title",
            "item_count",
            "roles",
            "first_year",
            "last_year",
            "main_publisher_id",
        )
    )


def storage_by_box(items: DataFrame, images: DataFrame, files: DataFrame) -> DataFrame:
    """Return each archive box's item count, distinct file count, total bytes and number of items without files."""
    scans = lookup_join(
        listed(items, "field_images", "image_id", "field_box"),
        select_image_files(images),
        "image_id",
        "inner",
    )
    pdfs = items.select(
        F.col("id").alias("item_id"), "field_box", F.col("field_pdf").alias("file_id")
    )
    file_sizes = files.select(
        F.col("id").alias("file_id"), F.coalesce("filesize", F.lit(0)).alias("bytes")
    )
    # Every item has a row for its PDF, so the left join keeps the items without files.
    item_files = lookup_join(union_by_name([pdfs, scans]), file_sizes, "file_id")
    entity_keys = F.array(
        record(is_item=True, id=F.col("item_id")),
        record(is_item=False, id=F.col("file_id")),
    )
    distinct_entities = (
        item_files.select("field_box", "bytes", F.inline(entity_keys))
        .groupBy("field_box", "is_item", "id")
        .agg(F.max("bytes").alias("bytes"))
    )
    file_bytes = F.when(~F.col("is_item"), F.col("bytes"))
    return distinct_entities.groupBy("field_box").agg(
        F.count_if("is_item").alias("item_count"),
        F.count(file_bytes).alias("file_count"),
        F.coalesce(F.sum(file_bytes), F.lit(0)).alias("total_bytes"),
        F.count_if(F.col("is_item") & F.col("bytes").isNull()).alias(
            "items_without_files"
        ),
    )


def summarize_publishers(items: DataFrame, credits: DataFrame) -> DataFrame:
    """Count each publisher's items, and estimate its distinct subjects and people with fixed-size HLL sketches."""

    def estimate_distinct_count(column: str) -> Column:
        hashed_id = F.when(F.col(column) != MISSING, F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed_id, _SKETCH_BITS))

    items_with_publisher = items.filter(
        F.col("field_publisher") != MISSING
    ).withColumnRenamed("field_publisher", "publisher_id")
    subjects = items_with_publisher.select(
        "publisher_id",
        F.posexplode_outer(non_deleted_ids(F.col("field_subjects"))).alias(
            "pos", "subject_id"
        ),
    ).withColumn("opens_item", F.coalesce("pos", F.lit(0)) == 0)
    return (
        union_by_name(
            [subjects, get_item_credits(items_with_publisher, credits, "publisher_id")]
        )
        .groupBy("publisher_id")
        .agg(
            F.count_if("opens_item").alias("item_count"),
            estimate_distinct_count("subject_id").alias("approx_subjects"),
            estimate_distinct_count("person_id").alias("approx_people"),
        )
    )


def estimate_file_size_quantiles(files: DataFrame) -> DataFrame:
    """Compute the file count, min and max size, and approximate quantiles per MIME type, ignoring null sizes."""
    files_with_size = files.filter(F.col("filesize").isNotNull()).fillna(
        "unknown", "filemime"
    )
    summary = files_with_size.groupBy("filemime").agg(
        F.count("*").alias("file_count"),
        F.min("filesize").alias("min_bytes"),
        F.max("filesize").alias("max_bytes"),
        F.percentile_approx(
            "filesize", list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("sizes"),
    )
    return summary.withColumns(
        {name: F.col("sizes")[index] for index, name in enumerate(QUANTILES)}
    ).drop("sizes")
