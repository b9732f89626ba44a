"""Follow the next links of paginated exports to detect truncation, which would make the missing terms look new.

Links are traversed by pointer jumping. Each page stores a summary of the segment of pages that starts at it, and
each pass concatenates four segments. A chain of n pages takes about log4(n) passes over one row per page, regardless
of how many exports converge on the same chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import bind, record
from songshelf.functions.json_values import array_length, parse_object, value_at
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import last_per_key, lookup_join
from songshelf.sources.scratch import materialize

# Present in the URL of every page of an export except the first.
PAGE_OFFSET_PARAM = "page[offset]"
_SEGMENTS_PER_PASS = 4


def latest_pages(documents: DataFrame) -> DataFrame:
    """Return the ``entry_count`` and ``next_url`` of the most recently fetched page for each URL."""

    def extract_page_metadata(document):
        return F.array(
            record(
                entry_count=array_length(document, "$.data"),
                next_url=value_at(document, "$.links.next.href"),
            )
        )

    parsed = documents.select(
        "url",
        "fetched_at",
        "doc_id",
        F.inline_outer(bind(parse_object("body"), extract_page_metadata)),
    )
    pages = parsed.filter(F.col("entry_count").isNotNull())
    return last_per_key(pages, "url", "fetched_at", "doc_id").select(
        "url", "entry_count", "next_url"
    )


def follow_pages(pages: DataFrame) -> DataFrame:
    """Return the export status (complete, broken or loop) and progress for each first page in ``latest_pages``."""
    pages = materialize(pages)
    segments, has_cycles = _extend_segments(pages)
    paths = segments.filter("ended").withColumn(
        "status", F.when(F.col("next_url").isNull(), "complete").otherwise("broken")
    )
    if has_cycles:
        paths = union_by_name(
            [
                paths,
                _resolve_cycles(pages, segments.filter("NOT ended")).withColumn(
                    "status", F.lit("loop")
                ),
            ]
        )
    return paths.filter(~F.col("url").contains(PAGE_OFFSET_PARAM)).select(
        F.col("url").alias("start_url"),
        "status",
        F.col("page_count").cast("bigint"),
        F.col("entry_count").cast("bigint"),
        "last_url",
        F.col("next_url").alias("resume_url"),
    )


def _extend_segments(pages: DataFrame) -> tuple[DataFrame, bool]:
    """Extend each page's segment until it has ``ended`` or is in a cycle, and also return whether any cycle exists.

    At convergence, the ``next_url`` values of the unterminated segments are exactly the pages on cycles, and all
    pages on a cycle share the same ``least_url``.
    """
    segments = pages.select(
        "url",
        "next_url",
        F.lit(1).cast("decimal(38, 0)").alias("page_count"),
        F.col("entry_count").cast("decimal(38, 0)"),
        F.col("url").alias("last_url"),
        F.col("url").alias("least_url"),
        F.col("next_url").isNull().alias("ended"),
    )
    previous_target_count = None
    while True:
        successors = segments.select(
            F.col("url").alias("next_url"), F.struct("*").alias("onward")
        )
        extended = segments.withColumn("least_before", F.col("least_url"))
        for _ in range(_SEGMENTS_PER_PASS - 1):
            extended = _append_segments(extended, successors)
        segments = materialize(extended)
        convergence_stats = segments.filter("NOT ended").agg(
            F.count_distinct("next_url").alias("targets"),
            F.count_if(F.col("least_url") != F.col("least_before")).alias("unsettled"),
        )
        stats = convergence_stats.first()
        if stats.targets == 0 or (
            stats.targets == previous_target_count and stats.unsettled == 0
        ):
            return segments, stats.targets > 0
        previous_target_count = stats.targets


def _append_segments(segments: DataFrame, successors: DataFrame) -> DataFrame:
    """Extend each segment with the one that starts at its ``next_url``, or mark it as ended if there is none."""
    extended = lookup_join(segments, successors, "next_url").withColumns(
        {
            "next_url": F.when(F.col("onward").isNull(), F.col("next_url")).otherwise(
                F.col("onward.next_url")
            ),
            "page_count": F.col("page_count")
            + F.coalesce("onward.page_count", F.lit(0)),
            "entry_count": F.col("entry_count")
            + F.coalesce("onward.entry_count", F.lit(0)),
            "last_url": F.coalesce("onward.last_url", "last_url"),
            "least_url": F.least("onward.least_url", "least_url"),
            "ended": F.coalesce("onward.ended", F.lit(True)),
        }
    )
    return extended.drop("onward")


def _resolve_cycles(pages: DataFrame, unterminated_segments: DataFrame) -> DataFrame:
    """For each page that leads to a cycle, summarize the path to the cycle plus one full traversal of it."""
    cycle_urls = unterminated_segments.select(F.col("next_url").alias("url")).distinct()
    affected_pages = pages.join(
        unterminated_segments.select("url", F.col("least_url").alias("loop")), "url"
    )
    cycle_pages = materialize(affected_pages.join(cycle_urls, "url", "left_semi"))
    cycle_totals = cycle_pages.groupBy("loop").agg(
        F.count("*").alias("loop_pages"), F.sum("entry_count").alias("loop_entries")
    )
    # A traversal ends at the page on the cycle that links back to its entry point.
    cycle_traversals = lookup_join(cycle_pages, cycle_totals, "loop").select(
        F.col("next_url").alias("entrance"),
        F.col("url").alias("last_url"),
        "loop_pages",
        "loop_entries",
    )
    prefix_segments, _ = _extend_segments(
        materialize(affected_pages.join(cycle_pages, "url", "left_anti"))
    )
    paths_to_cycle = union_by_name(
        [
            prefix_segments.select(
                "url", F.col("next_url").alias("entrance"), "page_count", "entry_count"
            ),
            cycle_pages.select("url", F.col("url").alias("entrance")),
        ]
    ).fillna(0, ["page_count", "entry_count"])
    return lookup_join(paths_to_cycle, cycle_traversals, "entrance", "inner").select(
        "url",
        (F.col("page_count") + F.col("loop_pages")).alias("page_count"),
        (F.col("entry_count") + F.col("loop_entries")).alias("entry_count"),
        "last_url",
    )
