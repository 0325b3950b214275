"""Tests for file discovery in the upload inbox. All uploads in this file are synthetic."""

import time

import pytest

from spendcurve.streaming.feeds import await_all
from spendcurve.streaming.uploads import maintain_upload_facts
from tests.support.compare import assert_rows
from tests.support.odd_rows import HEADER
from tests.support.traffic import measure_data_transfer

CSV_TEXT = f"{HEADER}\n2024-01-01,A,1,1\n"


def _write_upload(directory, file_id, text=CSV_TEXT, name="upload-{}_advertiser-9.csv"):
    directory.mkdir(parents=True, exist_ok=True)
    file = directory / name.format(file_id)
    file.write_text(text)
    return f"file:{file}", file_id


def test_large_inbox_listing_is_not_collected_to_driver(spark, tmp_path):
    inbox = tmp_path / "inbox"
    nested_dir = inbox.joinpath(*["x" * 250] * 4)
    files = [
        _write_upload(nested_dir / str(file_id % 40), file_id)
        for file_id in range(4000)
    ]

    def ingest():
        await_all(maintain_upload_facts(spark, str(inbox), f"{tmp_path}/out"))

    assert measure_data_transfer(spark, ingest).result_bytes < sum(
        len(path) for path, _ in files
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/facts").select("path", "file_id"), files
    )


def test_stream_discovers_new_files_and_skips_hidden_or_empty_files(spark, tmp_path):
    inbox = tmp_path / "in box%"
    out_dir = tmp_path / "out"
    files = [_write_upload(inbox, 1), _write_upload(inbox / "a b" / "é%20", 2)]
    _write_upload(inbox / "_temporary", 3)
    _write_upload(inbox, 4, name=".upload-{}_advertiser-9.csv")
    _write_upload(inbox, 5, name="upload-{}_advertiser-9.csv._COPYING_")
    _write_upload(inbox, 6, text="")

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not (out_dir / f"checkpoints/batches/commits/{batch_id}").exists():
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    query = maintain_upload_facts(spark, str(inbox), str(out_dir), interval="1 second")
    try:
        wait_for_commit(0)
        files.append(_write_upload(inbox / "later", 7))
        wait_for_commit(1)
    finally:
        query.stop()
    assert_rows(spark.read.parquet(f"{out_dir}/facts").select("path", "file_id"), files)
    assert spark.read.parquet(f"{out_dir}/quarantine").isEmpty()


def test_rejects_append_to_facts_without_file_manifest(spark, tmp_path):
    _write_upload(tmp_path / "inbox", 1)
    (tmp_path / "facts/batch=1").mkdir(parents=True)
    with pytest.raises(ValueError, match="loaded twice"):
        maintain_upload_facts(spark, f"{tmp_path}/inbox", str(tmp_path))
