"""Tests for the DataFrame helpers shared by the corpus operators."""

from pyspark.sql import functions as F

from songshelf.llm.frames import (
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    bounded_sample,
    deterministic_uniform,
)
from tests.helpers import rows


def test_bounded_sample_includes_heavily_duplicated_row_once(spark):
    distinct_df = spark.range(2_000)
    first_sampled_id = distinct_df.orderBy(deterministic_uniform("id")).first().id
    duplicates_df = spark.range(1_000).select(F.lit(first_sampled_id).cast("long"))
    sample = rows(bounded_sample(distinct_df.union(duplicates_df), 50))
    assert len(set(sample)) == len(sample) == 50 and (first_sampled_id,) in sample


def test_preserves_user_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "8m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "8m"
