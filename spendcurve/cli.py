"""Command-line interface: ``python -m spendcurve --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import tempfile
import typing
import uuid
from collections.abc import Callable, Sequence
from types import NoneType

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from spendcurve import defaults
from spendcurve.functions.formatting import money_text
from spendcurve.plans import (
    advertisers,
    backfill,
    diagnostics,
    history,
    insights,
    portfolio,
    profiles,
    quality,
    requests,
    revisions,
    scenarios,
    steps,
    uploads,
    variants,
)
from spendcurve.session import build_session
from spendcurve.sources.campaign_csv import HEADERS
from spendcurve.sources.workspace import WORK_DIR_ENV_VAR
from spendcurve.streaming import advertisers as live_advertisers
from spendcurve.streaming import facts as live_facts
from spendcurve.streaming import totals as live_totals
from spendcurve.streaming import uploads as live_uploads

JobFunction = Callable[..., DataFrame]

CSV_JOBS = {
    "report": portfolio.report_from_csv,
    "replan": portfolio.plan_from_model,
    "frame": portfolio.prepare_from_csv,
}
JOB_MODULES = (
    portfolio,
    advertisers,
    requests,
    scenarios,
    uploads,
    quality,
    history,
    insights,
    diagnostics,
    variants,
    profiles,
    revisions,
    backfill,
    live_totals,
    live_facts,
    live_advertisers,
    live_uploads,
    steps,
)

PARAMETER_HELP = {
    "alpha": "weight of the squared coefficients in the fitting loss",
    "alphas": "ridge penalties to choose from",
    "base_spend": "spend at which marginal ROI is compared",
    "budget": "dollars to split",
    "budgets": "whole-dollar budgets to try",
    "channels": "channels that get a column of their own",
    "csv_path": "a campaign CSV, or a folder of them",
    "data_dir": "folder of the input tables",
    "date_format": "Spark datetime pattern, such as M/d/yyyy, if dates are not written the ISO way",
    "decays": "daily carry-over rates to choose from",
    "headers": "what the CSV calls its %s column",
    "lot_size": "price of one lot",
    "max_budget": "largest budget that still counts as reachable",
    "max_change": "largest change of a channel's spend, as a share of it",
    "max_share": "largest share of the budget for one family of channels",
    "model_dir": "out_dir of the earlier run that stored the model or models",
    "n_best": "campaigns to list per channel and quarter",
    "n_clusters": "number of peer groups",
    "n_days": "length of the window in days",
    "n_folds": "number of blocks of time",
    "n_months": "length of the window in months",
    "n_resamples": "number of resamples",
    "n_stores": "number of parts of the stream's state",
    "out_dir": "folder for the tables that the job stores",
    "percentiles": "percentiles to estimate",
    "redo": "finished months to compute again, as yyyy-MM",
    "roi_floor": "lowest ROI that a row can have",
    "seed": "seed of the random draws",
    "strict": "fail on a malformed number instead of quarantining its row",
    "target": "name of the revenue column",
    "threshold": "how many times its usual error a model must miss by",
    "tolerance": "largest share of the best possible revenue that the plan may miss",
}


def discover_table_jobs() -> dict[str, JobFunction]:
    """Return the public ``(spark, data_dir, ...)`` functions in ``JOB_MODULES``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument if it is required, otherwise as an option."""
    name = parameter.name
    hint = parameter.annotation
    default = parameter.default
    arg_type = next((arg for arg in typing.get_args(hint) if arg is not NoneType), hint)
    option = "--" + name.replace("_", "-")
    help_text = PARAMETER_HELP[name]
    if name == "budget" and default is parameter.empty:
        default = defaults.BUDGET

    if name == "headers":
        for field, header in HEADERS.items():
            flag = f"--{field.replace('_', '-')}-header"
            subparser.add_argument(
                flag, dest=field, default=header, help=help_text % header
            )
    elif default is parameter.empty:
        subparser.add_argument(name, type=arg_type, help=help_text)
    elif arg_type is bool:
        action = argparse.BooleanOptionalAction
        subparser.add_argument(option, action=action, default=default, help=help_text)
    else:
        nargs = "+" if typing.get_origin(hint) is Sequence else None
        if default not in (None, ()):
            help_text += " (default: %(default)s)"
        subparser.add_argument(
            option, type=arg_type, nargs=nargs, default=default, help=help_text
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an argument for each job parameter."""
    parser = argparse.ArgumentParser(
        "spendcurve", description="Marketing-mix planning on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (CSV_JOBS | discover_table_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=50, help="rows to print"
        )
        subparser.set_defaults(job=job)
    return parser


def _print_report(spark: SparkSession, out_dir: str, n_rows: int) -> None:
    """Print each section of the report stored in ``out_dir``."""
    summary_df, channels_df, financials_df = (
        spark.read.parquet(f"{out_dir}/{name}")
        for name in ("model_summary", "recommendation", "financial_summary")
    )
    text_cols = [name for name in summary_df.columns if name.endswith("_text")]
    sections = {
        "Model and history": summary_df.select(text_cols).toDF(
            *(c.removesuffix("_text") for c in text_cols)
        ),
        "Budget by channel": channels_df.orderBy(desc("mroi"), "channel").select(
            "channel",
            col("mroi_text").alias("marginal_roi"),
            money_text("recommended_budget").alias("recommended_budget"),
            money_text("even_split_budget").alias("even_split_budget"),
        ),
        "Optimal plan against the even split": financials_df.orderBy("position").drop(
            "position"
        ),
    }
    for title, section_df in sections.items():
        print(title)
        section_df.show(n_rows, truncate=False)


def _run_job(
    spark: SparkSession, job: JobFunction, save: str | None, show: int, **arguments
) -> None:
    if HEADERS.keys() <= arguments.keys():
        arguments["headers"] = {field: arguments.pop(field) for field in HEADERS}
    result_df = job(spark, **arguments)
    if save:
        result_df.write.parquet(save)
        result_df = spark.read.parquet(save)
    if job is portfolio.report_from_csv:
        _print_report(spark, arguments["out_dir"], show)
    else:
        result_df.show(show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, exiting with a message and status 1 on invalid input or parameters."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spendcurve").setLevel(logging.INFO)
    os.environ.setdefault(
        WORK_DIR_ENV_VAR, f"{tempfile.gettempdir()}/spendcurve-{uuid.uuid4().hex}"
    )
    try:
        _run_job(build_session(), **arguments)
    except ValueError as error:
        parser.exit(1, f"spendcurve: {error}\n")
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        parser.exit(1, f"spendcurve: {error.getMessageParameters()['errorMessage']}\n")
