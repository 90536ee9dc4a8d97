"""Physical plan assertions for the optimizations that keep queries efficient on very large tables."""

import re

import pytest

from tests.support import physical_plan
from tillwatch.models.detector import AnomalyDetector, is_anomalous
from tillwatch.models.forest import ForestSettings
from tillwatch.operators.cleaning import filter_valid_rows
from tillwatch.operators.cluster_reports import top_rows_per_cluster
from tillwatch.operators.messages import decode_records
from tillwatch.plans.catalog import discover_queries
from tillwatch.plans.inputs import export_location, message_topic
from tillwatch.sources.exports import read_export
from tillwatch.sources.tables import read_customers


@pytest.fixture
def plan_of(spark, shop_dir, capsys):
    return lambda name: physical_plan(discover_queries()[name](spark, shop_dir), capsys)


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_churn_predicate_is_pushed_down(plan_of):
    plan = plan_of("at_risk_customers")
    assert (
        "GreaterThan(days_since_last_purchase,30), EqualTo(satisfaction_level,Unsatisfied)"
        in plan
    )
    assert "Exchange" not in operators(plan)


def test_unused_columns_are_pruned(plan_of):
    assert (
        "ReadSchema: struct<city:string,total_spend:double,items_purchased:int>"
        in plan_of("city_segments")
    )


@pytest.mark.parametrize(
    "name", ["customer_segments", "distinct_values", "null_counts"]
)
def test_aggregates_use_partial_aggregation_with_single_scan_and_shuffle(plan_of, name):
    plan = plan_of(name)
    assert operators(plan).count("Scan") == operators(plan).count("Exchange") == 1
    assert "partial_" in plan and "Python" not in plan


def test_sketches_use_single_scan_and_two_stage_merge(plan_of):
    plan = plan_of("column_profile_approx")
    assert (
        operators(plan).count("Scan") == 1
        and "partial_" in plan
        and "Python" not in plan
    )
    shuffles = re.findall(r"hashpartitioning\(_group|SinglePartition", plan)
    assert shuffles == ["hashpartitioning(_group", "SinglePartition"]


def test_top_rows_per_cluster_applies_limit_before_shuffle(spark, capsys):
    assigned_df = spark.range(100).selectExpr("id % 4 AS cluster", "id")
    plan_operators = operators(
        physical_plan(top_rows_per_cluster(assigned_df, ["id"]), capsys)
    )
    assert plan_operators.index("WindowGroupLimit") < plan_operators.index("Exchange")


def test_filtering_on_parsed_fields_parses_once(spark, shop_dir, capsys):
    valid_df = filter_valid_rows(read_export(spark, export_location(shop_dir)))
    assert physical_plan(valid_df, capsys).count("from_csv") == 1


def test_messages_are_parsed_and_scored_once_without_a_shuffle(spark, shop_dir, capsys):
    detector = AnomalyDetector.fit(
        read_customers(spark, shop_dir), ForestSettings(trees=4, rows_per_tree=16)
    )
    anomalies_df = detector.score(
        decode_records(message_topic(spark, shop_dir).read())
    ).filter(is_anomalous())
    plan = physical_plan(anomalies_df, capsys)
    assert plan.count("from_json") == operators(plan).count("ArrowEvalPython") == 1
    assert "Exchange" not in operators(plan)


@pytest.mark.parametrize(
    "name", ["anomaly_threshold", "anomaly_map", "anomaly_backfill"]
)
def test_queries_reuse_materialized_scores_and_decoded_messages(plan_of, name):
    plan = plan_of(name)
    assert "Python" not in plan and "from_json" not in plan
