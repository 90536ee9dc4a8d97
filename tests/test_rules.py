import math

import pytest

from tests.made_up import make_customer, make_at_risk_customer
from tests.support import column, make_dataframe
from tillwatch.functions.rules import (
    ChurnRule,
    age_group,
    level_from_rating,
    membership_rank,
)
from tillwatch.operators import cleaning, segments
from tillwatch.operators.risk import filter_at_risk, risk_by_tier


def evaluate(spark, expression, column_name, values):
    return column(
        make_dataframe(
            spark, [make_customer(**{column_name: value}) for value in values]
        ).select(expression.alias("v")),
        "v",
    )


def test_middle_age_group_bounds_are_inclusive(spark):
    age_groups = evaluate(spark, age_group(), "age", [34, 35, 50, 51, None])
    assert age_groups == [
        "Under 35",
        "Between 35-50",
        "Between 35-50",
        "Over 50",
        "Over 50",
    ]


def test_null_age_uses_unknown_label_when_provided(spark):
    assert evaluate(spark, age_group(unknown="Unknown"), "age", [51, None]) == [
        "Over 50",
        "Unknown",
    ]


def test_membership_rank_requires_exact_tier_match(spark):
    tiers = ["Bronze", "Silver", "Gold", "gold", "Gold ", "Platinum", None]
    assert evaluate(spark, membership_rank(), "membership_type", tiers) == [
        0,
        1,
        2,
        None,
        None,
        None,
        None,
    ]


def test_rating_of_exactly_four_is_neutral(spark):
    levels = evaluate(
        spark,
        level_from_rating(),
        "average_rating",
        [3.9, 4.0, 4.01, math.inf, math.nan, None],
    )
    assert levels == ["Unsatisfied", "Neutral", "Satisfied", "Satisfied", None, None]


@pytest.mark.parametrize(
    ("rule", "expected"), [(ChurnRule(), [2]), (ChurnRule(10, "Neutral"), [6])]
)
def test_churn_rule_uses_exclusive_day_threshold_and_exact_level_match(
    spark, rule, expected
):
    cases = [
        (30, "Unsatisfied"),
        (31, "Unsatisfied"),
        (None, "Unsatisfied"),
        (31, "unsatisfied"),
        (31, None),
    ]
    rows = [
        make_customer(
            customer_id=customer_id,
            days_since_last_purchase=days,
            satisfaction_level=level,
        )
        for customer_id, (days, level) in enumerate([*cases, (11, "Neutral")], start=1)
    ]
    assert (
        column(filter_at_risk(make_dataframe(spark, rows), rule), "customer_id")
        == expected
    )


def test_risk_shares_are_null_without_at_risk_customers(spark):
    assert tuple(risk_by_tier(make_dataframe(spark, [make_customer()])).first()) == (
        "Gold",
        1,
        0,
        0.0,
        None,
        None,
        None,
    )


def test_measures_round_half_to_even(spark):
    spends = [10.125, 10.375, -10.125, math.inf, 1e300, None]
    df = make_dataframe(
        spark,
        [make_customer(total_spend=spend, average_rating=4.25) for spend in spends],
    )
    rounded_df = cleaning.with_rounded_measures(df)
    assert column(rounded_df, "total_spend") == [
        10.12,
        10.38,
        -10.12,
        math.inf,
        1e300,
        None,
    ]
    assert set(column(rounded_df, "average_rating")) == {4.2}


def test_row_with_infinite_value_is_complete_but_invalid(spark):
    cases = [
        dict(customer_id=None),
        dict(total_spend=math.inf),
        dict(total_spend=math.nan),
        dict(city=None),
    ]
    df = make_dataframe(
        spark,
        [make_customer(age=age, **overrides) for age, overrides in enumerate(cases)],
    )
    assert column(cleaning.drop_id_and_incomplete_rows(df), "age") == [0, 1]
    assert column(cleaning.filter_valid_rows(df), "age") == [0]


def test_spend_ties_are_broken_by_age_group_and_city(spark):
    ties = [
        ("B", 40, 50.0000001),
        ("A", 40, 50.0),
        (None, 40, 50.0),
        ("A", 20, 50.0),
        ("Z", 20, math.nan),
    ]
    df = make_dataframe(
        spark,
        [
            make_at_risk_customer(city=city, age=age, total_spend=spend)
            for city, age, spend in ties
        ],
    )
    assert column(segments.top_segments_by_spend(df).orderBy("spend_rank"), "city") == [
        "A",
        "B",
        None,
    ]


def test_roll_up_weights_cities_by_row_count(spark):
    df = make_dataframe(
        spark,
        [make_customer(total_spend=10.0)] * 3
        + [make_customer(city="Brill", total_spend=50.0)],
    )
    city_totals_df = segments.aggregate_totals(df, ["membership_type", "city"])
    assert tuple(segments.roll_up(city_totals_df, ["membership_type"]).first()) == (
        "Gold",
        20.0,
        20,
        80.0,
        4,
    )
