import random
from types import SimpleNamespace

from spendcurve.operators.uploads import upload_facts, validate_uploads
from spendcurve.plans import uploads
from spendcurve.streaming.uploads import stream_latest_upload_plan, upload_ingest
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.odd_rows import HEADER


def _expected_rejection_reasons(data):
    """Return the rejection reason for each upload that produces no report, keyed by file ID."""
    reasons = {}
    for upload in data.uploads:
        if (status := upload.verdict[0]) != "ok":
            reasons[upload.file_id] = status
        elif upload.file_id not in data.upload_models:
            reason = "spend_outside_log_domain" if upload.facts else "no_usable_rows"
            reasons[upload.file_id] = reason
    return reasons


def test_upload_validation(spark, data):
    expected = [(upload.file_id, *upload.verdict) for upload in data.uploads]
    assert_rows(uploads.upload_validation(spark, data.dir), expected, 1)


def test_csv_parsing_matches_reference_parser_on_fuzzed_input(spark):
    # Generate deliberately corrupted files from characters that affect CSV parsing.
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", "\n", "\r\n", "\r", " ", "x", "é", "\\"]
    header = "Date,Acquisition_Cost,ROI,Channel_Used,A,B,C"
    texts = [
        header
        + "".join(
            f"\n2024-01-01,1,1,{''.join(rng.choices(tokens, k=4))}" for _ in range(2)
        )
        for _ in range(3000)
    ]
    files = [
        SimpleNamespace(file_id=n, date_format=None, csv_text=t)
        for n, t in enumerate(texts)
    ]
    schema = "file_id BIGINT, date_format STRING, csv_text STRING"
    validated_df = validate_uploads(
        spark.createDataFrame(list(map(vars, files)), schema)
    )
    expected = list(map(naive.read_upload, files))
    assert {upload.verdict[0] for upload in expected} == {
        "ok",
        "unreadable",
        "malformed_number",
    }
    expected_validation = [(upload.file_id, *upload.verdict) for upload in expected]
    assert_rows(validated_df.drop("date_format", "records"), expected_validation)
    assert_rows(
        upload_facts(validated_df).select("file_id", "record_no", "channel"),
        [
            (u.file_id, fact.record_no, fact.channel)
            for u in expected
            for fact in u.facts
        ],
    )


def test_large_file_is_read_without_truncation(spark):
    text = f"{HEADER}\n" + '2024-01-01,"A",1,1\n' * 100_000
    files_df = spark.createDataFrame(
        [(text,), (text + "2024-01-01,A,x,1",)], "csv_text STRING"
    )
    validated_df = validate_uploads(files_df).select("status", "n_rows")
    assert_rows(validated_df, [("ok", 100_000), ("malformed_number", 100_001)])


def test_upload_ingest(spark, data, tmp_path):
    expected = [
        (
            u.file_id,
            f.record_no,
            u.advertiser_id,
            f.period,
            f.channel,
            f.cost,
            f.roi,
            f.revenue,
        )
        for u in data.uploads
        for f in u.facts
    ]
    out_dir = f"{tmp_path}/with space"
    for _ in range(2):
        assert_rows(upload_ingest(spark, data.dir, out_dir), expected, 2)
    if rejected := [
        (u.file_id, u.verdict[0]) for u in data.uploads if u.verdict[0] != "ok"
    ]:
        quarantine_df = spark.read.parquet(f"{out_dir}/quarantine")
        assert_rows(quarantine_df.select("file_id", "status"), rejected)


def test_upload_budget_reports(spark, data, tmp_path):
    expected = []
    for file_id, model in data.upload_models.items():
        plan = naive.allocate_budget(model.coefs)
        file_metrics = (
            model.r2,
            plan.revenue,
            plan.even_revenue,
            naive.net_roi(model.facts),
        )
        for channel, coef, spend in zip(model.channels, model.coefs, plan.optimal):
            budgets = naive.round_to_cents(spend), naive.round_to_cents(plan.even)
            expected.append((file_id, channel, coef / 101, *budgets, *file_metrics))
    assert_rows(
        uploads.upload_budget_reports(spark, data.dir, str(tmp_path)), expected, 2
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/no_report"),
        _expected_rejection_reasons(data).items(),
    )
    summaries_df = spark.read.parquet(f"{tmp_path}/financial_summary")
    assert summaries_df.count() == 4 * len(data.upload_models)


def test_stream_latest_upload_plan(spark, data, tmp_path):
    usable_uploads = [
        upload for upload in data.uploads if upload.file_id in data.upload_models
    ]
    expected = []
    for key, advertiser_uploads in naive.group(usable_uploads, "advertiser_id").items():
        _, latest_file_id = max(
            (upload.uploaded_at, upload.file_id) for upload in advertiser_uploads
        )
        model = data.upload_models[latest_file_id]
        for channel, coef, spend in zip(
            model.channels, model.coefs, naive.split(model.coefs)
        ):
            expected.append(
                (
                    key,
                    channel,
                    latest_file_id,
                    coef / 101,
                    naive.round_to_cents(spend),
                    model.r2,
                )
            )
    assert_rows(stream_latest_upload_plan(spark, data.dir, str(tmp_path)), expected, 2)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(
        quarantine_df.select("file_id", "reason"),
        _expected_rejection_reasons(data).items(),
    )
