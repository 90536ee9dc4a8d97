import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, xxhash64

from tests.support import as_pandas
from tillwatch.functions.values import distinct_estimate
from tillwatch.operators import quantiles as quantile_search
from tillwatch.operators.moments import Moments, compute_moments
from tillwatch.operators.profiling import approximate_profile, exact_profile
from tillwatch.operators.quantiles import ValueRange, compute_quantiles
from tillwatch.operators.ranking import with_position
from tillwatch.runtime import create_local_df

RNG = np.random.default_rng(0)
QUANTILES = [0.0, 0.25, 0.5, 0.95, 1.0]
EDGE_CASE_COLUMNS = {
    "bell": RNG.normal(size=2001),
    "long_tail": np.exp(RNG.normal(scale=20, size=2001)),
    "one_hot_value": np.where(
        RNG.random(2001) < 0.6, 7.0, RNG.normal(7, 1e-9, size=2001)
    ),
    "widest_range": np.append(RNG.random(1999), [-1.7e308, 1.7e308]),
    "constant": np.full(2001, 0.1),
}


def test_quantiles_are_exact_on_edge_case_distributions(spark):
    df = create_local_df(
        spark,
        zip(*EDGE_CASE_COLUMNS.values()),
        ", ".join(f"{name} double" for name in EDGE_CASE_COLUMNS),
    )
    ranges = [
        ValueRange(name, float(v.min()), float(v.max()), len(v))
        for name, v in EDGE_CASE_COLUMNS.items()
    ]
    expected = {
        name: list(np.sort(v)[[0, 500, 1000, 1900, 2000]])
        for name, v in EDGE_CASE_COLUMNS.items()
    }
    assert compute_quantiles(df, ranges, QUANTILES) == expected


def test_quantiles_interpolate_and_skip_nulls(spark):
    df = create_local_df(spark, [(1,), (None,), (2,), (4,), (10,)], "v int")
    assert compute_quantiles(df, [ValueRange("v", 0.0, 100.0, 4)], [0.25, 0.5]) == {
        "v": [1.75, 3.0]
    }


def test_approximate_quantile_is_within_rank_error(spark, monkeypatch):
    monkeypatch.setattr(quantile_search, "BINS_PER_RANGE", 16)
    (estimate,) = compute_quantiles(
        spark.range(10_001),
        [ValueRange("id", 0.0, 1e4, 10_001)],
        [0.95],
        rank_error=0.01,
    )["id"]
    assert 9500 <= estimate <= 9600


def test_constant_column_has_zero_stddev(spark):
    df = spark.range(0, 1000, 1, 7).select(
        lit(0.1).alias("v"), lit(None).cast("int").alias("absent")
    )
    moments = compute_moments(df, ["v", "absent"])
    assert moments["v"].std == 0.0
    assert moments["absent"] == Moments(0, None, None, None, None)


@pytest.mark.parametrize(("schema", "value"), [("v int", 3), ("v string", "three")])
def test_exact_profile_supports_numeric_only_and_string_only_schemas(
    spark, schema, value
):
    (row,) = exact_profile(
        create_local_df(spark, [(value,), (value,), (None,)], schema)
    ).collect()
    assert (row.value_count, row.median or row.top_value) == (2, value)


def test_sketches_are_accurate_at_high_cardinality(spark):
    profile = approximate_profile(spark.range(0, 300_000, 1, 5)).first()
    assert profile.distinct_estimate == pytest.approx(300_000, rel=0.03)
    assert [profile.q1, profile.median, profile.q3] == pytest.approx(
        [75_000, 150_000, 225_000], abs=300
    )


def test_distinct_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    unique_df = spark.range(0, 60_000, 1, 1)
    duplicated_df = unique_df.union(spark.range(20_000)).repartition(7)
    assert (
        unique_df.agg(distinct_estimate("id")).first()[0]
        == duplicated_df.agg(distinct_estimate("id")).first()[0]
    )


@pytest.mark.parametrize("rows_per_task", [1000, 40])
def test_group_positions_are_contiguous_regardless_of_partitioning(
    spark, rows_per_task
):
    df = spark.range(300).select(
        (col("id") % 10 == 0).alias("group"), xxhash64("id").alias("key")
    )
    ranked_df = as_pandas(with_position(df, "group", [desc("key")], 300, rows_per_task))
    assert len(ranked_df) == 300
    assert (
        ranked_df.position == ranked_df.groupby("group").key.rank(ascending=False) - 1
    ).all()
