"""Save and load fitted models as tables so that later jobs can plan without refitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendcurve.operators.outcomes import filter_accepted, filter_rejected
from spendcurve.sources.outputs import write_tables
from spendcurve.sources.workspace import materialize


def save_models(
    outcomes_df: DataFrame, group_keys: Sequence[str], model_dir: str
) -> DataFrame:
    """Write fits to ``models`` and rejection reasons to ``no_model``; return the stored models."""
    outcomes_df = materialize(outcomes_df)
    tables = {
        "models": filter_accepted(outcomes_df),
        "no_model": filter_rejected(outcomes_df, group_keys),
    }
    return write_tables(tables, model_dir)["models"]


def load_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the models that ``save_models`` wrote to ``model_dir``."""
    return spark.read.parquet(f"{model_dir}/models")
