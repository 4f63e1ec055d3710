"""Test that operators over sliced groups match window functions over each full group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups, with_rank
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def rows(spark, configure):
    """Return a DataFrame with half its rows in the null group and a long run of null values."""
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return spark.range(1200).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, id % 37) AS owner",
        "IF(id BETWEEN 100 AND 900 OR id % 5 = 0, NULL, pmod(hash(id), 19) - 9) AS value",
    )


@pytest.mark.parametrize("groups", [["owner"], []], ids=["grouped", "whole table"])
def test_running_aggregates_propagate_across_slices(rows, groups):
    value = F.col("value")
    result = OrderedGroups.of(rows, groups, F.desc("id")).with_earlier(
        count=PrecedingAggregate.count(),
        total=PrecedingAggregate.total(value),
        maximum=PrecedingAggregate.maximum(value),
        latest=PrecedingAggregate.latest(value),
    )
    window = Window.partitionBy(groups).orderBy(F.desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.count("*").over(preceding_window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        F.last(value, ignorenulls=True).over(preceding_window),
    )
    assert collect_sorted_rows(result.rows) == collect_sorted_rows(expected_df)


def test_running_count_is_correct_when_filter_empties_slices(rows):
    filtered = OrderedGroups.of(rows, ["owner"], "id").where(F.isnotnull("value"))
    row_number = F.row_number().over(Window.partitionBy("owner").orderBy("id"))
    expected_df = rows.where(F.isnotnull("value")).select("*", row_number - 1)
    assert collect_sorted_rows(
        filtered.with_earlier(ahead=PrecedingAggregate.count()).rows
    ) == collect_sorted_rows(expected_df)


def test_large_group_is_split_across_partitions(rows):
    counted_df = (
        OrderedGroups.of(rows, ["owner"], "id")
        .with_earlier(ahead=PrecedingAggregate.count())
        .rows
    )
    with_partition_df = counted_df.withColumn("task", F.spark_partition_id())
    sizes = (
        with_partition_df.groupBy("task")
        .agg(F.count("*").alias("rows"), F.max("ahead"))
        .collect()
    )
    assert max(size["rows"] for size in sizes) <= 200


def test_result_is_unchanged_after_shuffle_output_loss(spark, rows):
    ordered = OrderedGroups.of(rows, ["owner"], "value")
    counted_df = ordered.with_earlier(ahead=PrecedingAggregate.count()).rows
    expected = collect_sorted_rows(counted_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(counted_df) == expected


def test_ties_spanning_slices_share_a_rank(rows):
    ranked_df = with_rank(rows, "rank", ["owner"], F.col("value"), "id")
    expected_df = rows.select(
        "*", F.rank().over(Window.partitionBy("owner").orderBy("value"))
    )
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(expected_df)
