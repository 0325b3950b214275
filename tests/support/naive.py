"""Plain Python reference implementations of cleaning, model fitting and budget allocation.

These use different algorithms from the library, so they provide an independent check.
"""

import math
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal, InvalidOperation
from types import SimpleNamespace

import numpy as np

from tests.support.compare import OneOf

DEFAULT_BUDGET = 1_000_000.0
REQUIRED_COLUMNS = ("Acquisition_Cost", "ROI", "Channel_Used", "Date")
NULL_VALUES = {
    None,
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}


def group(rows, *keys):
    """Group rows by attribute names or functions; group keys are tuples unless only one is given."""
    groups = defaultdict(list)
    for row in rows:
        values = tuple(key(row) if callable(key) else getattr(row, key) for key in keys)
        groups[values[0] if len(keys) == 1 else values].append(row)
    return dict(groups)


def total(rows, field):
    return sum((getattr(row, field) for row in rows), Decimal(0))


def net_roi(facts):
    spend = total(facts, "cost")
    return (total(facts, "revenue") - spend) / spend if spend > 0 else None


def day(fact):
    return fact.period.date()


def month(fact):
    return fact.period.date().replace(day=1)


def get_budget(row):
    return DEFAULT_BUDGET if row.budget is None else row.budget


def number(text):
    if text is None or not set(text.strip(" ")) <= set("0123456789+-.eE"):
        return None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    return value if math.isfinite(value) else None


def period(text, month_first=False):
    formats_by_pattern = (
        {r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y"}
        if month_first
        else {
            r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d": "%Y-%m-%dT%H:%M:%S",
        }
    )
    for pattern, date_format in formats_by_pattern.items():
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                return None
    return None


def parse(row, month_first=False):
    """Parse a raw row into fact fields with Decimal amounts, setting ``reason`` if it is rejected."""
    cost = number(re.sub("[$,]", "", row.acquisition_cost or ""))
    roi = number(row.roi)
    timestamp = period(row.campaign_date, month_first)
    rejection_checks = {
        "malformed_cost": cost is None and row.acquisition_cost not in NULL_VALUES,
        "malformed_roi": roi is None and row.roi not in NULL_VALUES,
        "missing_date": row.campaign_date in NULL_VALUES,
        "bad_date": timestamp is None,
        "missing_channel": row.channel_used in NULL_VALUES,
        "missing_cost": cost is None,
        "missing_roi": roi is None,
    }
    parsed = SimpleNamespace(
        **vars(row), period=timestamp, channel=row.channel_used, cost=cost
    )
    parsed.reason = next(
        (reason for reason, applies in rejection_checks.items() if applies), None
    )
    if not parsed.reason:
        parsed.roi = max(roi, Decimal(-1))
        parsed.revenue = cost * (1 + parsed.roi)
    return parsed


def clean(rows):
    return [fact for fact in map(parse, rows) if not fact.reason]


def read_csv(text):
    """Parse CSV text into records character by character; return None on an unterminated quote."""
    text = text.removeprefix("\ufeff") + "\n"
    records = []
    fields = []
    value = ""
    state = "start"
    line_start = 0
    for pos, char in enumerate(text):
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"' and state in ("start", "closed"):
            state, value = "quoted", value + '"' * (state == "closed")
        elif char in ",\n":
            fields = [*fields, value]
            value = ""
            state = "start"
            if char == "\n":
                if text[line_start:pos].removesuffix("\r").strip(" "):
                    records.append(fields)
                fields, line_start = [], pos + 1
        elif text[pos : pos + 2] != "\r\n":
            state, value = "plain", value + char
    return None if state == "quoted" else records


def read_upload(file):
    """Parse an uploaded file and return it with its validation result and facts."""
    records = read_csv(file.csv_text or "")
    if not records or any(len(record) > len(records[0]) for record in records):
        return SimpleNamespace(
            **vars(file), verdict=("unreadable", None, None, None), facts=[]
        )
    header, *body = records
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in header]
    rows = []
    for record_no, record in enumerate([] if missing_columns else body, start=1):
        padded = record + [None] * len(header)
        cost, roi, channel, date = (
            padded[header.index(name)] for name in REQUIRED_COLUMNS
        )
        raw_row = SimpleNamespace(
            record_no=record_no,
            campaign_date=date,
            channel_used=channel,
            acquisition_cost=cost,
            roi=roi,
        )
        rows.append(parse(raw_row, file.date_format == "M/d/yyyy"))
    has_malformed = any(
        row.reason in ("malformed_cost", "malformed_roi") for row in rows
    )
    status = (
        "missing_columns"
        if missing_columns
        else "malformed_number" if has_malformed else "ok"
    )
    return SimpleNamespace(
        **vars(file),
        verdict=(status, ",".join(missing_columns), len(body), len(header)),
        facts=[row for row in rows if status == "ok" and not row.reason],
    )


def centre(values):
    """Subtract the mean from each column, returning exactly 0 for constant columns."""
    return np.where(np.ptp(values, axis=0) == 0, 0.0, values - values.mean(axis=0))


def nonnegative_ridge(z, y, alpha=0.1):
    """Solve non-negative ridge regression without an intercept using an active-set method.

    Each step adds or removes one variable and solves least squares directly on the design matrix.
    """
    n_features = z.shape[1]
    design = np.vstack([z, math.sqrt(alpha) * np.eye(n_features)])
    target = np.r_[y, np.zeros(n_features)]
    q, design = np.linalg.qr(design)
    tolerance = 1e-12 * np.linalg.norm(design, axis=0) * np.linalg.norm(target)
    target, x = q.T @ target, np.zeros(n_features)
    while True:
        neg_gradient = np.where(
            x > 0, -1.0, design.T @ (target - design @ x) - tolerance
        )
        if not (neg_gradient > 0).any():
            return x
        free_mask = (x > 0) | (np.arange(n_features) == neg_gradient.argmax())
        while True:
            candidate = np.zeros(n_features)
            candidate[free_mask] = np.linalg.lstsq(design[:, free_mask], target)[0]
            infeasible = np.flatnonzero(free_mask & (candidate <= 0))
            if not infeasible.size:
                break
            step_sizes = x[infeasible] / (x[infeasible] - candidate[infeasible])
            x = x + step_sizes.min() * (candidate - x)
            free_mask[infeasible[step_sizes.argmin()]] = False
        x = candidate


def r_squared(y, predicted):
    if len(y) == 1:
        return None
    return (
        1.0
        if np.ptp(y) == 0
        else 1 - ((y - predicted) ** 2).sum() / (centre(y) ** 2).sum()
    )


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def regress(z, y, alpha=0.1):
    coefs = nonnegative_ridge(centre(z), centre(y), alpha)
    intercept = y.mean() - z.mean(axis=0) @ coefs
    fitted = intercept + z @ coefs
    return SimpleNamespace(
        coefs=coefs,
        intercept=intercept,
        fitted=fitted,
        r2=r_squared(y, fitted),
        n=len(y),
    )


def pivot_facts(facts, when="period", channel="channel", target="revenue"):
    """Pivot facts into a spend matrix and target vector, with sorted periods and channels."""
    facts_by_period = group(facts, when)
    channels = sorted(group(facts, channel))
    cells = group(facts, when, channel)
    periods = sorted(facts_by_period)
    spend = [
        [float(total(cells.get((p, c), []), "cost")) for c in channels] for p in periods
    ]
    y = [float(total(facts_by_period[p], target)) for p in periods]
    return SimpleNamespace(
        periods=periods, channels=channels, spend=np.array(spend), y=np.array(y)
    )


def fit(facts, **pivot_options):
    """Return a fitted model with its training data, or None if facts are empty or any spend <= -1."""
    pivoted = pivot_facts(facts, **pivot_options)
    if not facts or (pivoted.spend <= -1).any():
        return None
    z = np.log1p(pivoted.spend)
    return SimpleNamespace(
        **vars(pivoted), **vars(regress(z, pivoted.y)), z=z, facts=facts
    )


def fit_per_group(groups, **pivot_options):
    models = {key: fit(facts, **pivot_options) for key, facts in groups.items()}
    return {key: model for key, model in models.items() if model}


def bisect_max_feasible(is_feasible):
    """Find the largest positive number that satisfies ``is_feasible`` by bisection."""
    low, high = 1e-30, 1e30
    for _ in range(70):
        middle = math.sqrt(low * high)
        low, high = (middle, high) if is_feasible(middle) else (low, middle)
    return low


def split(coefs, budget=DEFAULT_BUDGET):
    """Compute the optimal budget allocation by bisection on the marginal return."""
    coefs = np.asarray(coefs, dtype=float)
    if budget == 0 or not coefs.any():
        return np.full(len(coefs), budget / len(coefs))
    water_level = bisect_max_feasible(
        lambda v: np.maximum(coefs * v - 1, 0).sum() <= budget
    )
    return np.maximum(coefs * water_level - 1, 0)


def allocate_budget(coefs, budget=DEFAULT_BUDGET):
    optimal_spend = split(coefs, budget)
    even_spend = budget / len(coefs)
    revenue = float(coefs @ np.log1p(optimal_spend))
    even_revenue = float(coefs.sum() * math.log1p(even_spend))
    return SimpleNamespace(
        optimal=optimal_spend,
        even=even_spend,
        revenue=revenue,
        even_revenue=even_revenue,
        gain=max(revenue - even_revenue, 0.0),
    )


def _format_with_tolerance(value, formatter):
    """Return a matcher for the formatted value, allowing for floating-point error between methods."""
    if value is None:
        return None
    return OneOf(formatter(float(value) * (1 + error)) for error in (-1e-10, 0, 1e-10))


def round_to_cents(amount):
    return _format_with_tolerance(amount, lambda value: round(value * 100) / 100)


def text(value, template):
    return _format_with_tolerance(value, template.format)


def money(amount):
    return text(amount, "${:z,.2f}")
