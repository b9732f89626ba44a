"""Track terms that appear in incoming sheets but are missing from the term authority."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from songshelf.operators.changes import of_kind, build_change_set
from songshelf.operators.load.reconciling import TERM_KEY
from songshelf.operators.load.requests import build_term_requests
from songshelf.operators.sheet.indexing import build_term_postings
from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources import files
from songshelf.sources.stored import KeyedTable
from songshelf.streaming.running import with_checkpoint, upsert_into_table

NEW_TERM_USES = KeyedTable(
    name="new_term_uses",
    columns="taxonomy string, name string, file_identifier string, first_seen timestamp, last_seen timestamp,"
    " batch_id bigint",
    key=["file_identifier", *TERM_KEY],
    order=["batch_id"],
)
REQUESTS_FOLDER = "requests"
_NUM_SALT_BUCKETS = 256


def writers(
    sheets: DataFrame, terms: DataFrame, store: str, site: Site = DEFAULT_SITE
) -> list[DataStreamWriter]:
    """Build two queries: one tracks new term usage per item, the other writes one JSON create request per term."""
    postings = build_term_postings(sheets, keep=["row_id", "received_at"])
    unmatched = postings.join(terms.select(*TERM_KEY), list(TERM_KEY), "left_anti")
    term_uses = unmatched.groupBy(*NEW_TERM_USES.key).agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    # Streaming deduplication runs only after the shuffle, so deduplicate on a salted key first to spread hot terms.
    salted = unmatched.select(
        *TERM_KEY, F.pmod(F.xxhash64("row_id"), F.lit(_NUM_SALT_BUCKETS)).alias("lane")
    ).distinct()
    requests = build_change_set(of_kind(build_term_requests(salted, site), "term"))
    request_writer = requests.writeStream.format("json").option(
        "path", files.child(store, REQUESTS_FOLDER)
    )
    return [
        upsert_into_table(term_uses, NEW_TERM_USES, store),
        with_checkpoint(request_writer, store, REQUESTS_FOLDER),
    ]


def terms_to_create(spark: SparkSession, store: str) -> DataFrame:
    """Return each new term with its distinct item count and its first and last seen timestamps."""
    uses_by_term = NEW_TERM_USES.read(spark, store).groupBy(*TERM_KEY)
    return uses_by_term.agg(
        F.count("*").alias("item_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
