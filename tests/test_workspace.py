"""Tests for cleanup and retention of intermediate tables."""

import pytest

from duewatch.scale.components import connected_components
from duewatch.sources.workspace import materialize, materialized
from tests.support import assert_same_rows, new_intermediate_tables


@materialized
def doubled_in_two_steps(rows):
    return materialize(materialize(rows).selectExpr("2 * id AS id"))


def test_retains_only_input_and_result_tables(spark):
    with new_intermediate_tables(spark) as remaining_tables:
        input_df = materialize(spark.range(3))
        result_df = doubled_in_two_steps(input_df)
    assert len(remaining_tables) == 2
    assert_same_rows(input_df, [(0,), (1,), (2,)])
    assert_same_rows(result_df, [(0,), (2,), (4,)])


def test_retains_inner_result_until_outer_result_is_materialized(spark):
    @materialized
    def union_doubled_and_quadrupled(rows):
        doubled_df = doubled_in_two_steps(rows)
        return doubled_df.union(doubled_in_two_steps(doubled_df))

    with new_intermediate_tables(spark) as remaining_tables:
        result_df = union_doubled_and_quadrupled(spark.range(1, 2))
    assert len(remaining_tables) == 1
    assert_same_rows(result_df, [(2,), (4,)])


def test_failed_call_skips_cleanup_and_does_not_track_later_tables(spark):
    @materialized
    def materialize_then_fail(rows):
        materialize(rows)
        raise RuntimeError("stopped by the test")

    with new_intermediate_tables(spark) as remaining_tables:
        with pytest.raises(RuntimeError, match="stopped by the test"):
            materialize_then_fail(spark.range(1))
        post_failure_df = materialize(spark.range(1))
        doubled_in_two_steps(post_failure_df)
    assert len(remaining_tables) == 3
    assert post_failure_df.count() == 1


def test_connected_components_cleans_up_iteration_tables(spark):
    with new_intermediate_tables(spark) as remaining_tables:
        labels_df = connected_components(
            spark.range(12).selectExpr("id AS node", "id + 1 AS other")
        )
    assert len(remaining_tables) == 1
    assert_same_rows(labels_df.groupBy("component").count().select("count"), [(13,)])
