"""Marketing-mix modelling and budget planning on Apache Spark.

functions  column expressions: parsing, money, dates, the response curve and formatting
operators  DataFrame transformations: cleaning, aggregation, budget allocation and reports
modelling  fitting and validation of the response model and its variants
sources    readers, writers and updatable tables
plans      batch jobs
streaming  streaming jobs that update tables as data arrives

The four steps from raw rows to a budget plan, and the full report job, are re-exported here.
"""

from spendcurve.modelling.models import fit_models
from spendcurve.operators.cleaning import CleaningRules, clean_facts
from spendcurve.operators.planning import plan_channels
from spendcurve.operators.rollups import period_channel_cells
from spendcurve.plans.portfolio import report_from_csv

__all__ = [
    "CleaningRules",
    "clean_facts",
    "fit_models",
    "period_channel_cells",
    "plan_channels",
    "report_from_csv",
]
__version__ = "0.2.0"
