import pytest

from spendcurve.plans import revisions
from spendcurve.plans.inputs import read_records
from spendcurve.sources.tables import read_table
from spendcurve.sources.versioned import VersionedTable
from tests.support import naive
from tests.support.compare import assert_rows

CELL_KEYS = ("advertiser_id", "period", "channel")


def _apply_revisions(data):
    sorted_revisions = sorted(
        data.campaign_revisions, key=lambda row: (row.revised_at, row.revision_id)
    )
    latest_revisions = {row.record_id: row for row in sorted_revisions}
    unchanged = [row for row in data.campaigns if row.record_id not in latest_revisions]
    return unchanged + [
        row for row in latest_revisions.values() if row.change_type != "delete"
    ]


def _expected_totals(facts):
    return len(facts), naive.total(facts, "cost"), naive.total(facts, "revenue")


def _expected_plans(facts):
    return {
        (key, channel): (coef, spend)
        for key, model in naive.fit_per_group(
            naive.group(facts, "advertiser_id")
        ).items()
        for channel, coef, spend in zip(
            model.channels, model.coefs, naive.split(model.coefs)
        )
    }


def _assert_matches_full_rebuild(store, data):
    facts = naive.clean(_apply_revisions(data))
    cells = naive.group(facts, *CELL_KEYS).items()
    assert_rows(
        store.totals.read(), [(*key, *_expected_totals(group)) for key, group in cells]
    )
    plans = _expected_plans(facts)
    assert_rows(
        store.plans.read(), [(*key, *values) for key, values in plans.items()], 2
    )
    coefs_df = store.models.read().selectExpr("advertiser_id", "explode(coefs)")
    assert_rows(coefs_df, [(*key, coef) for key, (coef, _) in plans.items()], 2)


def test_restated_totals(spark, data, tmp_path):
    revised_ids = {row.record_id for row in data.campaign_revisions}
    facts = naive.clean(_apply_revisions(data))
    old = naive.group(data.facts, *CELL_KEYS)
    new = naive.group(facts, *CELL_KEYS)
    affected = naive.group(
        (f for f in data.facts + facts if f.record_id in revised_ids), *CELL_KEYS
    )
    expected = [
        (*key, *_expected_totals(old.get(key, [])), *_expected_totals(new.get(key, [])))
        for key in affected
    ]
    for _ in range(2):
        assert_rows(revisions.restated_totals(spark, data.dir, str(tmp_path)), expected)


def test_replan_after_revisions(spark, data, tmp_path):
    revised_ids = {row.record_id for row in data.campaign_revisions}
    rows = data.campaigns + data.campaign_revisions
    affected = {row.advertiser_id for row in rows if row.record_id in revised_ids}
    old = _expected_plans(data.facts)
    new = _expected_plans(naive.clean(_apply_revisions(data)))
    expected = [
        (*key, *old.get(key, (None, None)), *new.get(key, (None, None)))
        for key in old | new
        if key[0] in affected
    ]
    assert_rows(
        revisions.replan_after_revisions(spark, data.dir, str(tmp_path)), expected, 2
    )
    _assert_matches_full_rebuild(revisions.CampaignStore(spark, str(tmp_path)), data)


def test_store_recovers_from_late_batches_and_interruption(
    spark, data, tmp_path, monkeypatch
):
    store = revisions.CampaignStore(spark, str(tmp_path))
    revisions_df = read_table(spark, data.dir, "campaign_revisions")
    store.load(read_records(spark, data.dir))
    store.restate()
    store.replan()
    store.apply(revisions_df.filter("day(revised_at) >= 5"))
    store.restate()

    def fail_on_plans_write(table, *args, original_replace=VersionedTable.replace):
        if table is store.plans:
            raise InterruptedError
        return original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace", fail_on_plans_write)
        store.replan()

    store.apply(revisions_df.filter("day(revised_at) < 5"))
    store.apply(revisions_df)
    assert store.records.changed_keys(since=2).isEmpty()
    store.restate()
    store.replan()
    _assert_matches_full_rebuild(store, data)
