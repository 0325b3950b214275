"""Restart tests for the streaming jobs. Final results are also checked alongside the other jobs."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from spendcurve.streaming import advertisers, facts, totals, uploads
from spendcurve.streaming.feeds import (
    await_all,
    for_each_batch,
    read_feed,
    replay_table,
)
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row, write_rows
from tests.support.odd_rows import VALID_RECORDS, HEADER


def _fail_before_second_commit(job, *args):
    """Fail a job after its second batch is written but before it is committed to the checkpoint."""

    def foreach_batch(
        writer, handler, original_foreach_batch=DataStreamWriter.foreachBatch
    ):
        def failing_handler(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped for the test")

        return original_foreach_batch(writer, failing_handler)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(*args)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that adds a file of campaign rows to a feed and returns the stream."""
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def append_rows(*rows):
        write_rows(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet", "campaigns", rows
        )
        return read_feed(spark, str(source_dir), "campaigns", files_per_batch=1)

    return append_rows


def test_stream_model_refresh(spark, data):
    expected = [
        (key, *channel_row, model.intercept, model.r2, model.n)
        for key, model in data.models.items()
        for channel_row in zip(model.channels, model.coefs, naive.split(model.coefs))
    ]
    assert_rows(advertisers.stream_model_refresh(spark, data.dir), expected, 2)


@pytest.mark.parametrize(
    ("job", "n_keys"),
    [
        (totals.stream_period_channel_totals, 2),
        (totals.stream_feed_health, 1),
        (facts.stream_deduplicated_facts, None),
        (advertisers.stream_model_refresh, 2),
        (advertisers.stream_budget_pacing, 1),
        (uploads.stream_latest_upload_plan, 2),
    ],
)
def test_batch_replay_is_idempotent(spark, odd_data, tmp_path, job, n_keys):
    _fail_before_second_commit(job, spark, odd_data.dir, str(tmp_path))
    assert_rows(
        job(spark, odd_data.dir, str(tmp_path)),
        job(spark, odd_data.dir).collect(),
        n_keys,
    )
    assert len(list(tmp_path.glob("checkpoints/batches/commits/[0-9]*"))) == 3


def test_late_rows_update_totals_and_malformed_rows_are_quarantined(
    spark, feed, tmp_path
):
    valid = make_campaign_row("2020-01-01", "A", "0.1", "1")
    malformed = make_campaign_row("2020-01-01", "A", "5%", "1")
    for rows in (
        [valid, malformed],
        [make_campaign_row("2024-01-01", "A", "1", "0")],
        [valid, valid],
    ):
        await_all(totals.maintain_totals(feed(*rows), str(tmp_path)))
    totals_df = totals.get_totals_table(spark, str(tmp_path)).read()
    assert_rows(totals_df.select("n_facts", "total_spend"), [(3, 0.3), (1, 1.0)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(quarantine_df.select("reason"), [("malformed_cost",)])


def test_state_store_config_does_not_leak_into_session(spark, odd_data, tmp_path):
    original_conf = spark.conf.getAll
    totals.stream_feed_health(spark, odd_data.dir, str(tmp_path), n_stores=3)
    assert spark.conf.getAll == original_conf
    state_partitions = {
        file.parent.name
        for file in tmp_path.glob("checkpoints/batches/state/0/*/*.changelog")
    }
    assert state_partitions == {"0", "1", "2"}


def _make_two_year_history():
    months = [f"{year}-{month:02}" for year in (2023, 2024) for month in range(1, 13)]
    days = [f"{month}-{day}" for month in months for day in (10, 20)]
    return [
        make_campaign_row(
            day, "A", f"{n + 1}", f"{n % 3}", record_id=n, advertiser_id=key
        )
        for n, day in enumerate(days)
        for key in (1, 2, 3)
    ]


def _run_with_corrupted_files(files, job):
    """Run a job with the given files temporarily corrupted, so it fails if it reads any of them."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    await_all(job())
    for file, content in original_contents.items():
        file.write_bytes(content)
    return len({file.parent for file in files})


def _list_files_outside_partitions(table_dir, *partitions):
    return [
        file
        for file in table_dir.rglob("*.parquet")
        if file.parent.name.split("=")[1] not in partitions
    ]


def test_small_batch_refit_reads_only_affected_month_and_bucket(spark, feed, tmp_path):
    history = _make_two_year_history()
    late_row = make_campaign_row("2024-03-10", "B", "7", "5")
    await_all(advertisers.maintain_models(feed(*history), str(tmp_path)))
    bucket = spark.sql("SELECT string(pmod(hash(1L), 16))").first()[0]
    pruned_files = _list_files_outside_partitions(
        tmp_path / "cells", str(2024 * 12 + 2)
    )
    pruned_files += _list_files_outside_partitions(tmp_path / "moments", bucket)
    assert (
        _run_with_corrupted_files(
            pruned_files,
            lambda: advertisers.maintain_models(feed(late_row), str(tmp_path)),
        )
        > 23
    )

    models = Dataset.write(tmp_path, campaigns=[*history, late_row]).models
    expected = [
        (key, *channel_row)
        for key, model in models.items()
        for channel_row in zip(model.channels, model.coefs)
    ]
    plans_df = advertisers.get_plans_table(spark, str(tmp_path)).read()
    assert_rows(plans_df.select("advertiser_id", "channel", "coef"), expected, 2)


def test_small_batch_pacing_reads_only_months_of_affected_requests(
    spark, feed, tmp_path
):
    request_rows = [
        (1, 1, 150.0, date(2024, 2, 15), date(2024, 3, 31)),
        (2, 1, 1.0, date.min, date(2024, 3, 9)),
    ]
    schema = "request_id LONG, advertiser_id LONG, budget DOUBLE, start_date DATE, end_date DATE"

    def start_pacing_query(*rows):
        requests_df = spark.createDataFrame(request_rows, schema)
        return advertisers.maintain_pacing(feed(*rows), requests_df, str(tmp_path))

    await_all(start_pacing_query(*_make_two_year_history()))
    pruned_files = _list_files_outside_partitions(
        tmp_path / "days", str(2024 * 12 + 1), str(2024 * 12 + 2)
    )
    assert (
        _run_with_corrupted_files(
            pruned_files,
            lambda: start_pacing_query(
                make_campaign_row("2024-03-10", "B", "100", "0")
            ),
        )
        == 22
    )
    expected = [
        (1, 150, 4, 28 + 29 + 100 + 30, date(2024, 3, 10)),
        (2, 1, 28, 406, date(2023, 1, 20)),
    ]
    assert_rows(advertisers.get_pacing_table(spark, str(tmp_path)).read(), expected)


def test_small_batch_deduplication_pushes_down_day_and_record_filters(
    spark, feed, tmp_path
):
    history = _make_two_year_history()
    await_all(facts.maintain_facts(feed(*history), str(tmp_path)))
    batch = [history[0], history[0] | {"roi": "9"}]
    pruned_files = _list_files_outside_partitions(tmp_path / "facts", "2023-01")
    assert (
        _run_with_corrupted_files(
            pruned_files, lambda: facts.maintain_facts(feed(*batch), str(tmp_path))
        )
        == 23
    )

    stored_df = facts.read_stored_facts(spark, str(tmp_path))
    assert stored_df.count() == len(history) + 1
    candidates_df = facts._find_duplicate_candidates(
        stored_df, stored_df.filter("batch = 2").checkpoint()
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        candidates_df._jdf.queryExecution(), "formatted"
    )
    assert "EqualTo(day,2023-01-10)" in plan and "LessThanOrEqual(record_id,0)" in plan


def test_inbox_is_sharded_and_rerun_does_not_rewrite_files(spark, tmp_path):
    def ingest(*file_ids):
        text = f"{HEADER}\n{VALID_RECORDS}"
        files = [
            {"file_id": file_id, "advertiser_id": 9, "csv_text": text}
            for file_id in file_ids
        ]
        Dataset.write(tmp_path, campaign_files=files)
        loaded_df = uploads.upload_ingest(spark, str(tmp_path), f"{tmp_path}/out")
        assert_rows(
            loaded_df.groupBy("file_id").count(), [(file_id, 3) for file_id in file_ids]
        )
        inbox_files = tmp_path.glob("out/inbox/*/*.csv")
        return {
            (file.parent.name, file.stat().st_ino, file.stat().st_mtime_ns)
            for file in inbox_files
        }

    first_snapshot = ingest(1, 2, 1500)
    second_snapshot = ingest(1, 2, 1500, 3, 7000)
    assert len(first_snapshot) == 3 and first_snapshot < second_snapshot
    assert {shard for shard, *_ in second_snapshot} == {"shard-0", "shard-1", "shard-7"}


@pytest.mark.parametrize("small_batch", [100, 0])
def test_deduplicates_across_restarts(spark, feed, tmp_path, monkeypatch, small_batch):
    monkeypatch.setattr(facts, "MAX_BROADCAST_KEYS", small_batch)
    original_row = make_campaign_row("2020-01-01", "A", "$1.00", "-1")
    equivalent_values = ("2020-01-01T00:00:00", "A", "1", "-7")
    for rows in (
        [original_row],
        [
            make_campaign_row(*equivalent_values),
            make_campaign_row(*equivalent_values, record_id=2),
        ],
    ):
        await_all(facts.maintain_facts(feed(*rows), str(tmp_path)))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/facts").select("record_id"), [(1,), (2,)]
    )


def test_batch_replaces_only_affected_advertisers(spark, feed, tmp_path):
    table = advertisers.get_plans_table(spark, str(tmp_path))
    initial_rows = [
        make_campaign_row("2024-01-01", "A", "5", "1", advertiser_id=key)
        for key in (1, 2)
    ]
    await_all(advertisers.maintain_models(feed(*initial_rows), str(tmp_path)))
    assert table.read().count() == 2
    credit_row = make_campaign_row("2024-01-01", "A", "-6", "1", advertiser_id=2)
    await_all(advertisers.maintain_models(feed(credit_row), str(tmp_path)))
    assert_rows(table.read().select("advertiser_id"), [(1,)])
    assert_rows(table.changed_keys(since=1), [(2,)])


def test_each_inbox_file_is_loaded_exactly_once(spark, tmp_path):
    # Synthetic uploads; the last is deliberately invalid UTF-8.
    inbox = tmp_path / "inbox"
    csv_bytes = f"{HEADER}\n{VALID_RECORDS}".encode()
    inbox.mkdir()
    for file_id, content in enumerate(
        [csv_bytes, csv_bytes, csv_bytes, csv_bytes + b"\xff"]
    ):
        (inbox / f"upload-{file_id}_advertiser-9.csv").write_bytes(content)

    def ingest():
        dirs = str(inbox), str(tmp_path)
        await_all(uploads.maintain_upload_facts(spark, *dirs, files_per_batch=1))

    _fail_before_second_commit(ingest)
    ingest()
    counts_df = (
        spark.read.parquet(f"{tmp_path}/facts")
        .groupBy("file_id", "advertiser_id")
        .count()
    )
    assert_rows(counts_df, [(file_id, 9, 3) for file_id in range(3)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(quarantine_df.select("file_id", "status"), [(3, "unreadable")])


def test_await_all_stops_other_queries_on_failure(feed, tmp_path):
    def failing_handler(batch_df, batch_id):
        raise InterruptedError("stopped for the test")

    stream_df = feed(make_campaign_row("2024-01-01", "A", "1", "1"))
    long_running_query = for_each_batch(
        stream_df, lambda *_: None, f"{tmp_path}/other", interval="1 second"
    )
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        await_all(
            long_running_query,
            for_each_batch(stream_df, failing_handler, str(tmp_path)),
        )
    assert not long_running_query.isActive


def test_multi_file_table_is_streamed_without_copying(spark, tmp_path):
    (tmp_path / "campaigns.parquet").mkdir()
    for n in range(6):
        rows = [make_campaign_row("2024-01-01", "A", "1", "1")]
        write_rows(tmp_path / "campaigns.parquet" / f"{n}.parquet", "campaigns", rows)
    stream_df = replay_table(spark, str(tmp_path), "campaigns", f"{tmp_path}/out")
    await_all(totals.maintain_feed_health(stream_df, f"{tmp_path}/out"))
    table = totals.get_feed_health_table(spark, f"{tmp_path}/out")
    assert (table.version(), table.read().first().n_rows) == (3, 6)
    assert not (tmp_path / "out" / "feed").exists()
