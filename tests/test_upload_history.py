"""Tests for merging and scoring uploads. The CSV data in this file is synthetic."""

from datetime import datetime

import numpy as np

from spendcurve import fit_models
from spendcurve.operators.uploads import keep_latest_upload_cells, screen_uploads
from spendcurve.plans import advertisers, uploads
from spendcurve.sources.tables import read_table
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row


def _file(file_id, upload_day, *records, advertiser=1):
    text = "\n".join(
        ["Date,Channel_Used,Acquisition_Cost,ROI", *(f"2024-01-0{r}" for r in records)]
    )
    ids = {"file_id": file_id, "advertiser_id": advertiser}
    return ids | {"csv_text": text, "uploaded_at": datetime(2024, 2, upload_day)}


def test_history_uses_latest_upload_for_each_day(spark, data, tmp_path):
    expected = []
    for key, files in naive.group(
        [u for u in data.uploads if u.facts], "advertiser_id"
    ).items():
        days = {file.file_id: sorted(map(naive.day, file.facts)) for file in files}
        for file in files:
            for (period, channel), facts in naive.group(
                file.facts, "period", "channel"
            ).items():
                covering_files = [
                    f
                    for f in files
                    if days[f.file_id][0] <= period.date() <= days[f.file_id][-1]
                ]
                if file is max(
                    covering_files, key=lambda f: (f.uploaded_at, f.file_id)
                ):
                    totals = (
                        len(facts),
                        naive.total(facts, "cost"),
                        naive.total(facts, "revenue"),
                    )
                    expected.append(
                        (
                            key,
                            period,
                            channel,
                            file.file_id,
                            *totals,
                            len(covering_files) - 1,
                        )
                    )
    assert_rows(
        uploads.consolidate_upload_history(spark, data.dir, str(tmp_path)), expected, 3
    )
    rejected = [
        (u.file_id, u.advertiser_id, u.verdict[0])
        for u in data.uploads
        if u.verdict[0] != "ok"
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/rejected"), rejected)


def test_newer_upload_overwrites_its_date_range_including_gaps(spark, tmp_path):
    newer_records = ("2,A,20,1", "4,A,40,1", "4,A,40,1")
    files = [
        _file(9, 1, "1,A,1,1", "2,B,2,1", "3,A,3,1"),
        _file(1, 2, *newer_records),
        _file(2, 2, *newer_records),
    ]
    Dataset.write(tmp_path, campaign_files=[*files, _file(3, 3, "1,A,NA,1")])
    expected_by_day = {1: (9, 1, 1, 2, 0), 2: (2, 1, 20, 40, 2), 4: (2, 2, 80, 160, 1)}
    for _ in range(2):
        result_df = uploads.consolidate_upload_history(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert_rows(
            result_df,
            [
                (1, datetime(2024, 1, day), "A", *row)
                for day, row in expected_by_day.items()
            ],
        )
    models_df = fit_models(
        spark.read.parquet(f"{tmp_path}/out/history"), ["advertiser_id"]
    )
    assert_rows(models_df.select("n_periods"), [(3,)])


def test_keep_latest_upload_cells_avoids_broadcast_even_for_small_inputs(
    spark, tmp_path
):
    files = [_file(1, 1, "1,A,1,1", "3,A,3,1"), _file(2, 2, "2,A,2,1", "4,A,4,1")]
    files_df = read_table(
        spark, Dataset.write(tmp_path, campaign_files=files).dir, "campaign_files"
    )
    cells_df = screen_uploads(files_df, ["advertiser_id", "uploaded_at"]).cells
    latest_df = keep_latest_upload_cells(cells_df).select("file_id", "spend")
    assert_rows(latest_df, [(1, 1), (2, 2), (2, 4)])
    assert "Broadcast" not in latest_df._jdf.queryExecution().executedPlan().toString()


def _expected_score(facts, model):
    table = naive.pivot_facts(facts)
    coefs = dict(zip(model.channels, model.coefs)) if model else {}
    known_mask = np.isin(table.channels, list(coefs))
    if not model or (table.spend[:, known_mask] <= -1).any():
        return (
            len(table.y),
            table.y.sum(),
            "bad_spend" if model else "no_model",
            *[None] * 5,
        )
    aligned_coefs = [coefs[channel] for channel in table.channels if channel in coefs]
    predicted = model.intercept + np.log1p(table.spend[:, known_mask]) @ aligned_coefs
    r2 = naive.r_squared(table.y, predicted) if np.ptp(table.y) >= 1e-6 else None
    metrics = naive.rmse(table.y - predicted), r2, model.r2
    return (
        len(table.y),
        table.y.sum(),
        "ok",
        table.spend[:, ~known_mask].sum(),
        predicted.sum(),
        *metrics,
    )


def _check_monitoring(spark, dataset, out_dir, model_dir=None):
    expected, unscored = [], []
    for file in dataset.uploads:
        ids = file.file_id, file.advertiser_id
        reason = file.verdict[0].replace("ok", "no_usable_rows")
        if file.facts:
            expected.append(
                (
                    *ids,
                    *_expected_score(
                        file.facts, dataset.models.get(file.advertiser_id)
                    ),
                )
            )
            reason = expected[-1][4]
        unscored += [(*ids, reason)] * (reason != "ok")
    assert_rows(
        uploads.stored_model_monitoring(spark, dataset.dir, out_dir, model_dir),
        expected,
        1,
    )
    assert_rows(spark.read.parquet(f"{out_dir}/not_scored"), unscored)
    return {reason for *_, reason in unscored}


def test_every_upload_is_scored_or_reported_as_unscored(spark, data, tmp_path):
    _check_monitoring(spark, data, str(tmp_path))


def test_scoring_with_stored_models_does_not_require_campaign_data(spark, tmp_path):
    files = [
        _file(1, 1, "1,A,5,1", "1,New,-9,1", "2,A,8,2"),
        _file(2, 1, "1,A,-1,1"),
        _file(3, 1, "1,A,5,1", advertiser=2),
        _file(4, 1, "1,A,5%,1"),
        _file(5, 1),
        _file(6, 1, "1,New,5,1", "2,New,5,1"),
    ]
    rows = [make_campaign_row(f"2023-01-0{n}", "A", f"{n * n}", "2") for n in (1, 2, 3)]
    dataset = Dataset.write(tmp_path, campaigns=rows, campaign_files=files)
    advertisers.advertiser_response_models(spark, dataset.dir, f"{tmp_path}/models")
    Dataset.write(tmp_path, campaign_files=files)
    reasons = _check_monitoring(spark, dataset, f"{tmp_path}/out", f"{tmp_path}/models")
    assert reasons == {"bad_spend", "no_model", "malformed_number", "no_usable_rows"}
