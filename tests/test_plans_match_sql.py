"""Tests that each registered query with DuckDB reference SQL returns identical rows and has a scalable plan."""

import pytest

from songshelf.plans.registry import QUERIES, get_query_sql
from tests.comparing import assert_matches_sql
from tests.helpers import physical_plan, settings

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "Exchange SinglePartition",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, data_dir, written_plans, name):
    result_df = QUERIES[name](spark, data_dir)
    plan = "\n".join([*written_plans, physical_plan(result_df)])
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    assert assert_matches_sql(result_df, get_query_sql(name), data_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, odd_dir, name):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        assert (
            assert_matches_sql(
                QUERIES[name](spark, odd_dir), get_query_sql(name), odd_dir
            )
            > 0
        )
