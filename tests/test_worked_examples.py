"""Tests on small synthetic datasets with hand-computed results. Each row exercises one job rule."""

from datetime import date, datetime

import pytest

from spendcurve.plans import history, portfolio, quality, requests, revisions
from spendcurve.streaming.advertisers import stream_budget_pacing
from spendcurve.streaming.totals import stream_feed_health
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row

SUBMITTED_AT = datetime(2023, 12, 1)


def jan(day, hour=None):
    return date(2024, 1, day) if hour is None else datetime(2024, 1, day, hour)


def _make_row(record_id, when, channel, cost, roi, received_day, **fields):
    return make_campaign_row(
        when,
        channel,
        cost,
        roi,
        record_id=record_id,
        received_at=jan(received_day, 9),
        **fields,
    )


def _make_request(request_id, budget, start_day=None, end_day=None, advertiser=1):
    dates = {
        "start_date": start_day and jan(start_day),
        "end_date": end_day and jan(end_day),
        "submitted_at": SUBMITTED_AT,
    }
    return {
        "request_id": request_id,
        "advertiser_id": advertiser,
        "budget": budget,
    } | dates


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write the example tables and return their directory.

    Advertiser 1 has spend 100 + 100 + 50 + 20 - 70 + 10 and revenue 300 + 300 + 0 + 40 - 70 + 40.
    """
    shared_fields = {
        "campaign_id": 7,
        "audience": "young",
        "impressions": 1000,
        "conversions": 4,
    }
    campaigns = [
        _make_row(1, "2024-01-01", "Email", "$100", "2", 2, **shared_fields),
        _make_row(1, "2024-01-01T00:00:00", "Email", "100.0", "2", 5, **shared_fields),
        _make_row(
            2,
            "2024-01-01 06:00:00",
            "Email",
            "50",
            "-3",
            4,
            audience="young",
            conversions=0,
        ),
        _make_row(
            3, "2024-01-01", "email ", "20", "1", 2, campaign_id=7, impressions=-1
        ),
        _make_row(4, "2024-01-28", "Email", "-70", "0", 2, campaign_id=6),
        _make_row(5, "2024-01-29", "Email", "10", "3", 30, campaign_id=8),
        _make_row(6, "2024-01-10", "Video", "5%", "1", 2),
        _make_row(
            7, "2024-01-01", "Search", "0", "1", 2, advertiser_id=2, campaign_id=7
        ),
        _make_row(8, "2024-01-03", "Émail", "0", "1", 4, advertiser_id=2),
        _make_row(9, "never", "Video", "1", "1", 4, advertiser_id=3),
    ]
    budget_requests = [
        _make_request(1, 250.0, 1, 28),
        _make_request(2, None, 28, 29),
        _make_request(3, 269.996, 1, 1),
        _make_request(4, -1.0, 1, 1, advertiser=2),
        _make_request(5, 10.0, 29, 1),
        _make_request(6, 10.0, 1),
        _make_request(7, 0.125, 2, 27),
    ]
    plan_lines = [
        (1, "Email", 150.0),
        (1, "Email", 100.0),
        (1, "Video", 0.0),
        (2, None, 5.0),
    ]
    plan_lines += [
        (2, "Radio", None),
        (5, "Email", 12.0),
        (5, "Email", -4.0),
        (6, "A", 6.0),
    ]
    plan_lines += [(6, "B", 6.0), (99, "Email", 1.0)]
    fields = ("line_id", "request_id", "channel", "planned_spend")
    channel_groups = {"Email": "direct", "EMAIL": "loud", "Search": "intent"}
    return Dataset.write(
        tmp_path_factory.mktemp("worked"),
        campaigns=campaigns,
        budget_requests=budget_requests,
        plan_lines=[dict(zip(fields, (n, *line))) for n, line in enumerate(plan_lines)],
        advertisers=[{"advertiser_id": 1, "industry": "retail"}],
        channel_catalog=[
            {"channel": c, "channel_group": g} for c, g in channel_groups.items()
        ],
    ).dir


def test_period_channel_totals(spark, tables):
    expected = [
        (1, jan(1, 0), "Email", 2, 200, 600),
        (1, jan(1, 6), "Email", 1, 50, 0),
        (1, jan(1, 0), "email ", 1, 20, 40),
        (1, jan(28, 0), "Email", 1, -70, -70),
        (1, jan(29, 0), "Email", 1, 10, 40),
        (2, jan(1, 0), "Search", 1, 0, 0),
        (2, jan(3, 0), "Émail", 1, 0, 0),
    ]
    assert_rows(history.period_channel_totals(spark, tables), expected)


def test_spend_pivot(spark, tables):
    expected = [
        (1, jan(1, 0), 0, 0, 200, 0, 0, 0, 20, 640),
        (1, jan(1, 6), 0, 0, 50, 0, 0, 0, 0, 0),
        (1, jan(28, 0), 0, 0, -70, 0, 0, 0, 0, -70),
        (1, jan(29, 0), 0, 0, 10, 0, 0, 0, 0, 40),
        (2, jan(1, 0), 0, 0, 0, 0, 0, 0, 0, 0),
        (2, jan(3, 0), 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(history.spend_pivot(spark, tables), expected)


def test_spend_revenue_trend(spark, tables):
    expected = [(jan(1, 0), 1, 220, 640), (jan(1, 6), 2, 50, 0), (jan(3, 0), 3, 0, 0)]
    expected += [(jan(28, 0), 4, -70, -70), (jan(29, 0), 5, 10, 40)]
    assert_rows(portfolio.spend_revenue_trend(spark, tables), expected)


def test_channel_list(spark, tables):
    expected = [
        (1, "Email", 1, 4, jan(1, 0), jan(29, 0), 4),
        (1, "email ", 2, 1, jan(1, 0), jan(1, 0), 4),
        (2, "Search", 1, 1, jan(1, 0), jan(1, 0), 2),
        (2, "Émail", 2, 1, jan(3, 0), jan(3, 0), 2),
    ]
    assert_rows(history.channel_list(spark, tables), expected)


def test_historical_performance(spark, tables):
    expected = [
        (1, 7, 6, 4, 210, 610, 400 / 210),
        (2, 2, 2, 2, 0, 0, None),
        (3, 1, 0, 0, 0, 0, None),
    ]
    assert_rows(history.historical_performance(spark, tables), expected, 1)


def test_reporting_gaps(spark, tables):
    expected = [(1, jan(2), jan(27), 26), (2, jan(2), jan(2), 1)]
    assert_rows(quality.reporting_gaps(spark, tables), expected)


def test_trailing_roi(spark, tables):
    expected = [
        (1, "Email", jan(1), 1, 250, 600, 1.4),
        (1, "Email", jan(28), 2, 180, 530, 350 / 180),
        (1, "Email", jan(29), 2, -60, -30, None),
        (1, "email ", jan(1), 1, 20, 40, 1),
        (2, "Search", jan(1), 1, 0, 0, None),
        (2, "Émail", jan(3), 1, 0, 0, None),
    ]
    assert_rows(history.trailing_roi(spark, tables), expected, 3)


def test_top_campaigns(spark, tmp_path):
    def make_row_with_profit(profit, advertiser, campaign_id, day="2024-03-31"):
        return make_campaign_row(
            day,
            "A",
            "10",
            f"{profit / 10}",
            advertiser_id=advertiser,
            campaign_id=campaign_id,
        )

    rows = [make_row_with_profit(5, 2, campaign_id) for campaign_id in range(12)] + [
        make_row_with_profit(5, 1, 99),
        make_row_with_profit(90, 1, None),
    ]
    rows += [
        make_row_with_profit(3, 3, 0),
        make_row_with_profit(3, 3, 0, "2024-01-01"),
        make_row_with_profit(-4, 3, 0, "2024-04-01"),
    ]
    expected = [("A", jan(1), 1, 3, 0, 20, 26), ("A", jan(1), 2, 1, 99, 10, 15)]
    expected += [
        ("A", jan(1), 3 + campaign_id, 2, campaign_id, 10, 15)
        for campaign_id in range(8)
    ]
    expected += [("A", date(2024, 4, 1), 1, 3, 0, 10, 6)]
    assert_rows(
        history.top_campaigns(spark, Dataset.write(tmp_path, campaigns=rows).dir),
        expected,
    )


def test_plan_feasibility(spark, tables):
    expected = [
        (1, 250, 3, 250, 0, 0, True),
        (2, 1e6, 2, 5, 999_995, 1, False),
        (3, 269.996, 0, 0, 270, 0, True),
        (4, -1, 0, 0, -1, 0, False),
        (5, 10, 2, 8, 2, 2, False),
        (6, 10, 2, 12, -2, 0, False),
        (7, 0.125, 0, 0, 0.12, 0, True),
    ]
    assert_rows(requests.plan_feasibility(spark, tables), expected)


def test_plan_vs_actual(spark, tables):
    expected = [
        (1, "Email", 250, 180, 530, "both"),
        (1, "Video", 0, 0, 0, "planned_only"),
        (1, "email ", 0, 20, 40, "actual_only"),
        (2, "Email", 0, -60, -30, "actual_only"),
        (2, "Radio", 0, 0, 0, "planned_only"),
        (3, "Email", 0, 250, 600, "actual_only"),
        (3, "email ", 0, 20, 40, "actual_only"),
        (4, "Search", 0, 0, 0, "actual_only"),
    ]
    assert_rows(requests.plan_vs_actual(spark, tables), expected)


def test_stream_budget_pacing(spark, tables):
    expected = [(1, 250, 5, 200, jan(1)), (2, 1e6, 2, -60, None)]
    expected += [(3, 269.996, 4, 270, None), (7, 0.125, 0, 0, None)]
    assert_rows(stream_budget_pacing(spark, tables), expected)


def test_channel_name_audit(spark, tables):
    expected = [
        ("Email", "exact", "Email", 5, 1, 190),
        ("email ", "variant", "EMAIL", 1, 1, 20),
    ]
    expected += [
        ("Search", "exact", "Search", 1, 1, 0),
        ("Émail", "unknown", None, 1, 1, 0),
    ]
    assert_rows(quality.channel_name_audit(spark, tables), expected)


def test_performance_rollup(spark, tables):
    groups = [
        ("retail", "direct", 5, 190, 570, 2),
        ("retail", "unknown", 1, 20, 40, 1),
        ("unknown", "intent", 1, 0, 0, None),
        ("unknown", "unknown", 1, 0, 0, None),
    ]
    expected = [
        (level, *g[:2], month, *g[2:])
        for g in groups
        for level, month in [(3, "2024-01"), (2, "all")]
    ]
    expected += [
        (1, "retail", "all", "all", 6, 210, 610, 400 / 210),
        (1, "unknown", "all", "all", 2, 0, 0, None),
        (0, "all", "all", "all", 8, 210, 610, 400 / 210),
    ]
    assert_rows(history.performance_rollup(spark, tables), expected, 4)


def test_channel_efficiency(spark, tables):
    expected = [("Email", "young", 250, 2000, 8, 100, 31.25)]
    unknown_audience_spend = {"Email": -60, "email ": 20, "Search": 0, "Émail": 0}
    expected += [
        (channel, "unknown", spend, 0, 0, None, None)
        for channel, spend in unknown_audience_spend.items()
    ]
    assert_rows(history.channel_efficiency(spark, tables), expected)


def test_arrival_completeness(spark, tables):
    expected = [
        ("Email", 0, 1, 0, 0.2, 0),
        ("Email", 1, 2, 110, 0.6, 110 / 260),
        ("Email", 3, 1, 50, 0.8, 160 / 260),
        ("Email", 4, 1, 100, 1, 1),
        ("email ", 1, 1, 20, 1, 1),
        ("Search", 1, 1, 0, 1, None),
        ("Émail", 1, 1, 0, 1, None),
    ]
    assert_rows(quality.arrival_completeness(spark, tables), expected, 2)


def test_resent_record_impact(spark, tables):
    expected = [(1, 6, 1, 100, 300, 400 / 210, 200 / 110), (2, 2, 0, 0, 0, None, None)]
    assert_rows(quality.resent_record_impact(spark, tables), expected, 1)


def test_stream_feed_health(spark, tables):
    expected = [(jan(2), 5, 4, 1, 0, 0, 0), (jan(4), 3, 2, 0, 1, 0, 0)]
    expected += [(jan(5), 1, 1, 0, 0, 1, 100), (jan(30), 1, 1, 0, 0, 0, 0)]
    assert_rows(stream_feed_health(spark, tables), expected)


def test_merge_campaign_revisions(spark, tmp_path):
    def make_revision(revision_id, record_id, day, cost):
        change_type = "upsert" if cost else "delete"
        ids = {"revision_id": revision_id, "record_id": record_id, "advertiser_id": 5}
        return ids | {
            "change_type": change_type,
            "acquisition_cost": cost,
            "revised_at": jan(day, 0),
        }

    rows = [
        make_campaign_row("day", "A", "old", "1", record_id=record_id)
        for record_id in (1, 1, 2, 2, 3, 4)
    ]
    change_feed = [
        make_revision(1, 2, 9, "$new"),
        make_revision(2, 3, 9, None),
        make_revision(4, 4, 9, "back"),
    ]
    change_feed += [
        make_revision(5, 5, 1, "added"),
        make_revision(3, 4, 9, None),
        make_revision(1, 2, 9, "$new"),
    ]
    change_feed += [
        make_revision(8, 2, 1, "stale"),
        make_revision(9, 3, 1, "stale"),
        make_revision(7, 6, 1, None),
    ]
    expected = [(1, 1, "day", "A", "old", "1", None)] * 2
    latest_upserts = [(2, "$new", 1), (4, "back", 4), (5, "added", 5)]
    expected += [
        (record_id, 5, None, None, cost, None, revision_id)
        for record_id, cost, revision_id in latest_upserts
    ]
    Dataset.write(tmp_path, campaigns=rows, campaign_revisions=change_feed)
    assert_rows(revisions.merge_campaign_revisions(spark, str(tmp_path)), expected)
