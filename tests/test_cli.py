import pytest
from pyspark.errors import AnalysisException

from spendcurve import cli
from tests.support.compare import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_report_accepts_custom_csv_headers(spark, tmp_path, capsys):
    csv_text = "Date,Medium,Acquisition_Cost,ROI\n1/2/2024,A,1,1\n1/3/2024,A,9,1"
    (tmp_path / "in.csv").write_text(csv_text)
    options = [
        "--budget",
        "250",
        "--date-format",
        "M/d/yyyy",
        "--channel-used-header",
        "Medium",
    ]
    cli.main(["report", f"{tmp_path}/in.csv", f"{tmp_path}/out", *options])
    saved_df = spark.read.parquet(f"{tmp_path}/out/recommendation")
    assert_rows(saved_df.select("channel", "recommended_budget"), [("A", 250.0)])
    assert "recommended_budget" in capsys.readouterr().out


def test_table_job_accepts_parameters_as_cli_options(spark, odd_data, tmp_path):
    cli.main(
        [
            "budget_sweep",
            odd_data.dir,
            "--budgets",
            "5",
            "50",
            "--save",
            f"{tmp_path}/sweep",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/sweep").select("budget").distinct(),
        [(5,), (50,)],
    )


def test_save_does_not_overwrite_existing_directory(odd_data, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["table_shape", odd_data.dir, "--save", str(tmp_path)])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_unreadable_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["report", f"{tmp_path}/absent.csv", f"{tmp_path}/out"])
    assert exc_info.value.code == 1 and "cannot read" in capsys.readouterr().err


def test_strict_mode_error_includes_malformed_value(tmp_path, capsys):
    # Synthetic export with an intentionally malformed ROI.
    (tmp_path / "in.csv").write_text(
        "Date,Channel_Used,Acquisition_Cost,ROI\n2024-01-01,A,1,5%"
    )
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["report", f"{tmp_path}/in.csv", f"{tmp_path}/out", "--strict"])
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.endswith("spendcurve: malformed number in roi: 5%\n")


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_table_jobs())


def test_every_table_job_declares_dataframe_return_type():
    assert {
        job.__annotations__["return"] for job in cli.discover_table_jobs().values()
    } == {"DataFrame"}
