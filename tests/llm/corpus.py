"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import sort_nulls_first

COLUMNS = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept KEPT_ score lang_pred shard slot size copies identity version n_shingles component_id license matches"
    " fingerprint start length offset ids host verdict row weight lane _record _lane _before _rank _identity a.b"
).split()


def random_text(
    num_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = random_text(60_000, seed=1)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\v\f", "en", ""),
    (4, "12 34 ?!", "en", "a"),
    (5, LONG_TEXT, "en", "a"),
    (6, random_text(80, seed=6), "en", "b"),
    (6, random_text(80, seed=6), "en", "b"),
    (7, random_text(80, seed=6), None, None),
    (None, random_text(70, seed=8), "en", "b"),
    (-9, "𝄞 É\xa0é 漢字 \x00\x1c  x", "en", "𝄞"),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from row tuples, or from texts that get their 0-based index as ``doc_id``."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row, "en", "a")
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, COLUMNS).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return sort_nulls_first(connection.sql(sql).fetchall())
