from datetime import date, timedelta

from spendcurve.operators.lift import market_lift
from spendcurve.plans import history
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row
from tests.support.traffic import measure_data_transfer


def test_lift_matches_naive_window_sums(spark, data):
    expected = []
    facts_with_market = [fact for fact in data.facts if fact.market is not None]
    for key, facts in naive.group(facts_with_market, "advertiser_id").items():
        for (campaign_id, market), campaign_facts in naive.group(
            facts, "campaign_id", "market"
        ).items():
            start, end = min(map(naive.day, campaign_facts)), max(
                map(naive.day, campaign_facts)
            )
            windows = naive.group(
                facts,
                lambda fact: fact.market == market,
                lambda fact: (naive.day(fact) - start) // (end - start + timedelta(1)),
            )
            window_keys = [
                (is_treated, offset)
                for is_treated in (True, False)
                for offset in (-1, 0)
            ]
            sums = [
                naive.total(windows.get(window_key, []), "revenue")
                for window_key in window_keys
            ]
            lift = (
                sums[1] - sums[0] * sums[3] / sums[2]
                if min(sums[0], sums[2]) > 1e-6
                else None
            )
            totals = naive.total(campaign_facts, "cost"), naive.total(
                campaign_facts, "revenue"
            )
            if campaign_id is not None:
                expected.append(
                    (key, campaign_id, market, start, end, *totals, *sums, lift)
                )
    assert_rows(history.campaign_market_lift(spark, data.dir), expected, 3)


def test_lift_when_treated_market_triples_and_control_doubles(spark, tmp_path):
    facts = [
        (1, "north", 99, None),
        (2, "north", 10, None),
        (4, "north", 20, 7),
        (5, "north", 10, 7),
    ]
    facts += [
        (3, "south", 50, None),
        (4, "east", 100, None),
        (6, "east", 1, None),
        (4, None, 9, 7),
    ]
    rows = [
        make_campaign_row(
            f"2024-01-0{day}",
            "A",
            f"{revenue}",
            "0",
            market=market,
            campaign_id=campaign_id,
        )
        for day, market, revenue, campaign_id in facts
    ]
    result = history.campaign_market_lift(
        spark, Dataset.write(tmp_path, campaigns=rows).dir
    )
    date_range = date(2024, 1, 4), date(2024, 1, 5)
    assert_rows(result, [(1, 7, "north", *date_range, 30, 30, 10, 30, 50, 100, 10)])


def test_campaign_is_shuffled_as_one_row_regardless_of_duration(spark, many_tasks):
    facts_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "1L AS advertiser_id",
        "id DIV 10 AS campaign_id",
        "string(id DIV 10 % 2) AS market",
        "timestamp_ntz'2024-01-01' + make_dt_interval(id % 10 + id DIV 10000 * 10) AS period",
        "1d AS cost",
        "2d AS revenue",
    )
    expected = [(n, 0, 10_000, None) for n in range(1000)]
    expected += [(n, 10_000, 10_000, 0) for n in range(1000, 2000)]
    columns = ["campaign_id", "market_before", "control_during", "lift"]
    metrics = measure_data_transfer(
        spark, lambda: assert_rows(market_lift(facts_df).select(columns), expected)
    )
    assert 0 < metrics.shuffled_rows < 4 * len(expected)
