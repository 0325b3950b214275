"""Tests for budget planning against small hand-computed examples."""

import pytest

from spendcurve.modelling.models import explode_coefficients
from spendcurve.operators import allocation, reports
from spendcurve.operators.planning import explode_plans, plan_budgets
from tests.support.compare import assert_rows


def _make_model_df(spark, coefs, budget):
    entries = ", ".join(f"'{channel}', {coef}D" for channel, coef in zip("abc", coefs))
    return spark.sql(f"SELECT map({entries}) AS coefs, {budget}D AS budget")


@pytest.mark.parametrize(
    ("coefs", "budget", "spends", "revenues"),
    [
        ((3, 1), 10, (8, 2), (7.690286, 7.167038, 0.523248)),
        ((10, 1), 5, (5, 0), (17.917595, 13.780393, 4.137202)),
        ((2, 2, 0), 100, (50, 50, 0), (15.727303, 14.144467, 1.582836)),
        ((0, 0), 10, (5, 5), (0, 0, 0)),
        ((3, 1), 0, (0, 0), (0, 0, 0)),
    ],
    ids=["all funded", "one unfunded", "tie and zero", "flat", "no budget"],
)
def test_both_planners_find_optimal_allocation(spark, coefs, budget, spends, revenues):
    model_df = _make_model_df(spark, coefs, budget)
    assert_rows(
        reports.plan_gain(plan_budgets(model_df)), [revenues], 0, tolerance=1e-6
    )
    for plan_df in (
        explode_plans(plan_budgets(model_df)),
        allocation.allocate(explode_coefficients(model_df), []),
    ):
        assert_rows(plan_df.select("channel", "optimal_spend"), zip("abc", spends))


def test_report_tables(spark):
    plan_df = plan_budgets(_make_model_df(spark, (1, 3), 10))
    assert_rows(
        reports.recommendation_table(plan_df),
        [("a", 1 / 101, "0.010", 2, 5), ("b", 3 / 101, "0.030", 8, 5)],
    )
    assert_rows(
        reports.mroi_ranking(plan_df, base_spend=9),
        [("b", 1, 0.3, "0.300"), ("a", 2, 0.1, "0.100")],
    )
    shares_df = (
        reports.allocation_shares(plan_df).filter("channel = 'b'").drop("channel")
    )
    assert_rows(shares_df, [("optimal", 80, "80.0%"), ("even_split", 50, "50.0%")])
    assert_rows(
        reports.financial_summary(plan_df),
        [
            (1, "Projected Incremental Revenue", "$7.69", "$7.17"),
            (2, "Total Budget Invested", "$10.00", "$10.00"),
            (3, "Incremental ROI", "0.77", "0.72"),
            (4, "Optimization Value Add", "", "+$0.52"),
        ],
    )


def test_allocates_trillion_lots_without_enumerating_them(spark):
    channels_df = explode_coefficients(_make_model_df(spark, (1, 1, 0), 1e12 + 1))
    plan_df = allocation.allocate_lots(channels_df, [], lot_size=1)
    assert_rows(
        plan_df.drop("coef"), [("a", 500_000_000_001), ("b", 500_000_000_000), ("c", 0)]
    )
