import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import as_pandas, assert_same_rows
from tillwatch.operators.skew import (
    group_totals,
    salted_join,
    with_exclusive_prefix_sum,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data where a third of the rows have key 0. AQE is disabled so it cannot mitigate the skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session.range(15_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500 + 1) AS key", "id % 7 AS weight"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(rows, how):
    totals_df = group_totals(rows, "key", first=F.min("id")).filter("key != 7")
    joined_df = salted_join(rows, totals_df, "key", ["id"], how)
    assert_same_rows(joined_df, rows.join(totals_df, "key", how))
    partition_ids = (
        as_pandas(joined_df.withColumn("task", spark_partition_id()))
        .query("key == 0")
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.3


def test_exclusive_prefix_sum_is_contiguous_priority_ordered_and_partition_independent(
    rows,
):
    def add_prefix_sum(df):
        return with_exclusive_prefix_sum(
            df, col("weight") + 1, ["id"], ["key"], priority=col("weight")
        )

    result_df = as_pandas(add_prefix_sum(rows)).sort_values("ahead")
    assert (
        (result_df.weight + 1).groupby(result_df.key).cumsum()
        == result_df.ahead + result_df.weight + 1
    ).all()
    assert result_df.groupby("key").weight.is_monotonic_decreasing.all()
    assert_same_rows(add_prefix_sum(rows.repartition(3)), add_prefix_sum(rows))
