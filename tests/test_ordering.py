"""Tests that the partitioned ordering operators match Spark's built-in window and aggregate functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators import ordering
from tests.support import assert_same_rows, collect_tuples


def make_group_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture
def rows(spark):
    """Return skewed data: half the rows share one key, and sort values are unique, sparse and of both signs."""
    return spark.range(1500, numPartitions=5).selectExpr(
        "if(id % 2 = 0, 20, id % 41) AS key",
        "(id * 7919 % 1500 - 700) * 3001 AS at",
        "if(id % 5 = 0, NULL, hash(id) % 100000) AS value",
    )


def test_assigned_ids_are_consecutive(rows, any_scale):
    expected_df = rows.select(41 + F.row_number().over(Window.orderBy("at")), "*")
    assert_same_rows(
        collect_tuples(ordering.assign_ids(rows, ["at"], after=41)),
        collect_tuples(expected_df),
    )


def test_sequence_columns_match_window_functions_across_partitions(rows, any_scale):
    sequenced_df = ordering.follow(rows, "key", ["at"], ["value"])
    window_functions = (F.row_number(), F.first("value"), F.lag("value"), F.lag("at"))
    assert_same_rows(
        collect_tuples(
            sequenced_df,
            "at",
            "step_no",
            "first.value",
            "previous.value",
            "previous.at",
        ),
        collect_tuples(
            rows,
            "at",
            *(function.over(make_group_window()) for function in window_functions)
        ),
    )


def test_running_aggregates_match_window_functions_across_buckets(rows):
    preceding_window = make_group_window().rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        collect_tuples(
            ordering.with_preceding_max(rows, "value", "at", "result", within=["key"])
        ),
        collect_tuples(rows, "*", F.max("value").over(preceding_window)),
    )
    assert_same_rows(
        collect_tuples(
            ordering.with_preceding_sum(rows, "value", "at", "result", within=["key"])
        ),
        collect_tuples(
            rows, "*", F.coalesce(F.sum("value").over(preceding_window), F.lit(0))
        ),
    )


@pytest.mark.parametrize("value", ["value", "value % 3"])
def test_exact_median_matches_builtin_median(rows, value):
    rows = rows.withColumn("value", F.expr(value))
    assert_same_rows(
        collect_tuples(ordering.exact_median(rows, "value", "median", within=["key"])),
        collect_tuples(rows.groupBy("key").agg(F.median("value"))),
    )
