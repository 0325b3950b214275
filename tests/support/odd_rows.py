"""Synthetic edge-case rows for every job. Malformed values are intentional."""

import random
from datetime import date, datetime, timedelta

from tests.support.datasets import make_campaign_row

HEADER = "Date,Channel_Used,Acquisition_Cost,ROI"
VALID_RECORDS = (
    '2024-01-01,Email,"$1,000.00",2\n2024-01-02,Email,10,1\n2024-01-02,Search,5,0\n'
)

EDGE_CASE_NUMBERS = (
    "1e2",
    "+5",
    ".5",
    "5.",
    " 7 ",
    "-0",
    "1E-2",
    "1d",
    "1f",
    "0x1p3",
    "1e400",
    "Infinity",
    "inf",
    "NAN",
    " NA",
    "\t5",
    "5\n",
    "1_000",
    "٣",
    "1e",
    ".",
    "-",
    " ",
    "1 2",
    "--1",
    "$",
    ",",
    "$ 5",
    "1,5",
    "(5.00)",
    "5%",
    "N/A",
    "",
    None,
)
EDGE_CASE_DATES = (
    "2024-02-29",
    "2023-02-29",
    "2024-3-7",
    "2024",
    " 2024-03-07",
    "2024-03-07 ",
    "2024-03-07\n",
    "2024-03-07T00:00:00",
    "2024-03-07 06:00",
    "2024-03-07 24:00:00",
    "2024-03-07 23:59:60",
    "2024-03-07 06:00:00Z",
    "2024-03-07 06:00:00.5",
    "0000-01-01",
    "3/7/2024",
    "today",
    "null",
    None,
    "2018-11-04 00:30:00",
    "1500-03-01",
    "9999-12-31 23:59:59",
)
EDGE_CASE_CHANNELS = (
    "Email",
    "email",
    " EMAIL ",
    "a.b",
    "`q`",
    "Revenue",
    "period",
    'x,"y"',
    "two\nlines",
    "back\\",
    "Vid\u00e9o",
    "Vide\u0301o",
    "\uff5e",
    "\U0001f4c8",
    " ",
    "na",
    "it's",
    "${user.name}",
)
EDGE_CASE_FILES = (
    None,
    "",
    " \n\r\n",
    "\ufeff",
    HEADER,
    f"{HEADER}\n{VALID_RECORDS}",
    f"\ufeff\n  \n{HEADER}\n\n{VALID_RECORDS}   ".replace("\n", "\r\n"),
    f'\ufeff"Date",Channel_Used,Acquisition_Cost,"R"OI\n{VALID_RECORDS}',
    f"{HEADER},ROI,Note\n"
    + '2024-01-01,"a""b"c"d,1,2,junk,"x,\r\n\n""y"\n2024-01-02,e"f,3,1\n,,,\n""\n',
    f'{HEADER}\n{VALID_RECORDS}2024-01-03,"Email,1,1\n',
    f'{HEADER}\n{VALID_RECORDS}2024-01-03,Email,1,"1""',
    f"{HEADER}\n{VALID_RECORDS}2024-01-03,Email,1,1,\n",
    f"{HEADER}\n{VALID_RECORDS}2024-01-03\n\t\n",
    f"{HEADER}\n{VALID_RECORDS},,(5),\n",
    f"{HEADER}\n{VALID_RECORDS}2024-01-05,Email,-1,0\n",
    f"{HEADER}\nnever,Email,1,1\n",
    f"{HEADER}\n1/2/2024,A,9,1\n01/03/2024,A,90,1\n2/30/2024,A,1,1\n1/2/24,A,1,1\n2024-01-04,B,1,1",
    "date,Channel_Used, Acquisition_Cost,ROI\n1,2,3,4\n",
    f"{HEADER}\n{VALID_RECORDS}".replace(",", ";"),
    f'{HEADER},Note\n2024-01-01,Email,1,1,"{"long, "" text" * 5000}"\n',
)


def _date_from_offset(number):
    return str(date(2024, 1, 1) + timedelta(number))


def _make_histories():
    """Build one list of (date, channel, cost, roi) tuples per advertiser, keyed by edge case."""
    rng = random.Random(7)

    def make_random_history(dates, channels):
        return [
            (
                campaign_date,
                channel,
                f"{rng.uniform(1, 900):.2f}",
                f"{rng.uniform(-1.5, 4):.2f}",
            )
            for campaign_date in dates
            for channel in channels
            if rng.random() < 0.7
        ]

    return {
        "long": make_random_history(map(_date_from_offset, range(0, 200, 3)), "ABC")
        + [(_date_from_offset(201), "Late", "50", "1")],
        "one period": [
            (_date_from_offset(0), "A", "10", "1"),
            (_date_from_offset(0), "B", "20", "2"),
        ],
        "no facts": [(None, "A", "1", "1"), (_date_from_offset(0), "A", "oops", "1")]
        * 2,
        "only zero costs": [
            (_date_from_offset(n), "A", "$0.00", "2") for n in range(12)
        ],
        "only losses": [
            (_date_from_offset(n), "AB"[n % 2], f"{n + 1}", "-3") for n in range(12)
        ],
        "constant revenue": [
            (
                _date_from_offset(9 * n),
                "AB"[n % 2],
                *[("100", "0.1"), ("110", "0"), ("10", "10")][n % 3],
            )
            for n in range(14)
        ],
        "constant spend": [
            (_date_from_offset(n), "A", "0.3", f"{n}") for n in range(0, 24, 2)
        ]
        + [
            (_date_from_offset(n), "A", cost, "1")
            for n in range(1, 24, 2)
            for cost in ("0.1", "0.2")
        ],
        "nothing helps": [
            (_date_from_offset(n), c, f"{n + 1}", f"{50 / (n + 1) ** 2 - 1:.2f}")
            for n in range(6)
            for c in "AB"
        ],
        "twins": [
            (_date_from_offset(n), c, f"{10 * n + 5}", "2")
            for n in range(11)
            for c in "ABC"
        ],
        "credit of exactly one": [
            (_date_from_offset(300), "Shared", c, "0") for c in ("0.7", "0.2", "-1.9")
        ]
        + make_random_history(map(_date_from_offset, range(120)), "AB"),
        "covers that credit": [(_date_from_offset(300), "Shared", "500", "1")],
        "spend cancels": [
            (_date_from_offset(n), "A", c, "1")
            for n, c in enumerate(("0.1", "0.2", "-0.3"))
        ],
        "more channels than periods": make_random_history(
            map(_date_from_offset, range(3)), EDGE_CASE_CHANNELS
        ),
        "hourly": make_random_history(
            [f"{_date_from_offset(n // 9)} {n % 9:02}:{n:02}:07" for n in range(40)],
            "AB",
        ),
        "odd costs": [
            (_date_from_offset(n), "A", cost, "1")
            for n, cost in enumerate(EDGE_CASE_NUMBERS)
        ],
        "odd returns": [
            (_date_from_offset(n), "A", "10", roi)
            for n, roi in enumerate(EDGE_CASE_NUMBERS)
        ],
        "odd dates": [
            (campaign_date, "A", f"{n + 1}", "1")
            for n, campaign_date in enumerate(EDGE_CASE_DATES)
        ],
    }


def _make_campaigns():
    rows = []
    for advertiser_no, history in enumerate(_make_histories().values(), start=1):
        for fields in history:
            n = len(rows)
            extra_fields = {
                "record_id": -n - 1,
                "advertiser_id": -advertiser_no,
                "campaign_id": (None, 1, 2)[n % 3],
                "market": (
                    (None, "unknown", "north", 'a"b', "")[n % 5]
                    if advertiser_no < 3
                    else "north"
                ),
                "audience": (None, "unknown", "")[n % 3],
                "impressions": (None, -5, 0, 1000)[n % 4],
                "conversions": (3, None, 0, -1, 7)[n % 5],
                "notes": (None, 'said "no",\\\r\nthen left', "lone\rreturn", "\\")[
                    n % 4
                ],
                "received_at": datetime(2024, 1 + n % 7, 1 + n % 28, n % 24),
            }
            rows.append(make_campaign_row(*fields, **extra_fields))
    redelivered_rows = [
        rows[0],
        rows[1] | {"roi": "9"},
        rows[2] | {"received_at": datetime(2026, 1, 1)},
    ]
    signed_zero_rows = [
        rows[3] | {"acquisition_cost": cost, "roi": cost} for cost in ("0", "-0.0")
    ]
    stale_row = rows[4] | {"roi": None, "received_at": datetime(2020, 1, 1)}
    return [
        signed_zero_rows[0],
        *rows,
        *redelivered_rows,
        stale_row,
        signed_zero_rows[1],
    ]


def _make_revisions(campaigns):
    offsetting_record_id = next(
        row["record_id"] for row in campaigns if row["advertiser_id"] == -11
    )
    credit_record_id = next(
        row["record_id"] for row in campaigns if row["acquisition_cost"] == "-1.9"
    )
    changes = [
        (-1, -1, "delete", 5, None),
        (-2, -1, "upsert", 5, (_date_from_offset(1), "Moved", "7", "1")),
        (-2, -1, "upsert", 5, (_date_from_offset(2), "Tie winner", "8", "1")),
        (-3, -1, "upsert", 9, (_date_from_offset(3), "A", "9", "1")),
        (-5, -2, "upsert", 1, (_date_from_offset(3), "A", "9", "1")),
        (-6, -1, "upsert", 1, (None, None, "junk", None)),
        (-7, -1, "DELETE", 1, (_date_from_offset(3), "A", "1", "1")),
        (-8, -4, "upsert", 1, (_date_from_offset(3), "A", "1", "1")),
        (-8, -1, "delete", 2, None),
        (offsetting_record_id, -11, "delete", 1, None),
        (credit_record_id, -10, "delete", 1, None),
        (-9001, -9, "upsert", 1, (_date_from_offset(50), "A", "-500", "1")),
        (-9002, -99, "upsert", 1, (_date_from_offset(50), "A", "5", "1")),
        (-9003, -5, "delete", 1, None),
        (-3, -1, "delete", 8, None),
        (-1, -1, "upsert", 4, (_date_from_offset(1), "Too late", "7", "1")),
    ]
    rows = [
        make_campaign_row(
            *(fields or [None] * 4), record_id=record_id, advertiser_id=advertiser_id
        )
        | {
            "revision_id": n - 100,
            "change_type": change_type,
            "revised_at": datetime(2025, 1, day),
        }
        for n, (record_id, advertiser_id, change_type, day, fields) in enumerate(
            changes
        )
    ]
    return rows + rows[:3]


def _make_requests():
    january = (date(2024, 1, 1), date(2024, 1, 31))
    all_time = (date(1, 1, 2), date(9999, 12, 31))
    requests = [
        (-1, budget, *january) for budget in (None, 0.0, -0.0, 0.01, 0.125, -5.0, 900.0)
    ]
    requests += [(-advertiser_no, 21.81, *all_time) for advertiser_no in range(1, 20)]
    invalid_ranges = (january[::-1], (None, january[1]), (january[0], None))
    requests += [(-1, 5.0, *date_range) for date_range in invalid_ranges]
    requests += [
        (-12, 0.2, *january),
        (-12, 0.295, *january),
        (-2, -1.0, january[0], january[0]),
    ]
    columns = ("advertiser_id", "budget", "start_date", "end_date")
    return [
        dict(
            zip(columns, request), request_id=n - 100, submitted_at=datetime(2024, 1, 1)
        )
        for n, request in enumerate(requests)
    ]


def _plan_lines():
    lines_by_request = {
        -100: [("A", 600_000.0), ("A", 400_000.0)],
        -99: [("A", 0.0)],
        -97: [("A", 0.005)],
        -96: [("a", 0.1), ("B", None)],
        -95: [("A", -3.0), ("A", 5.0)],
        -94: [("A", 900.0), ("B", 0.015)],
        -93: [(None, 1.0), ("A", 1.0)],
        -92: [("A", None)],
        -91: [("A", 1.0)],
        -90: [("A", 22.0)],
        -1: [("A", 1.0)],
    }
    rows = [
        (request_id, *line)
        for request_id, lines in lines_by_request.items()
        for line in lines
    ]
    columns = ("request_id", "channel", "planned_spend")
    return [dict(zip(columns, row), line_id=-n - 1) for n, row in enumerate(rows)]


def _make_scenarios():
    """Build ((budget, revenue target), channels) pairs; a channel is (group, coef, min, max)."""
    unbounded_channels = [("a", 3.0, None, None), ("b", 1.0, None, None)]
    tied_channels = [((None, "", "a", "A")[n % 4], 7.3, None, None) for n in range(60)]
    return [
        ((10.0, 7.0), unbounded_channels),
        ((2.0, 1e-3), unbounded_channels),
        ((0.0, 0.0), unbounded_channels + tied_channels),
        ((-1.0, -4.0), unbounded_channels),
        ((None, 1e6), unbounded_channels),
        ((50.0, 5.0), []),
        ((50.0, -5.0), []),
        (
            (1250.0, 5.0),
            [(None, coef, 1.0, None) for coef in (0.0, None, -2.0, -0.0, 0.0)],
        ),
        ((4321.0, 900.0), tied_channels),
        (
            (30_000.0, None),
            [("a", 1e9, None, 5.0), ("b", 0.01, None, None), *tied_channels],
        ),
        ((0.3, 1.0), [("a", 3.0, 0.1, None), ("b", 1.0, 0.2, 0.2)]),
        ((10.0, 1.0), [("a", 3.0, 6.0, None), ("b", 0.0, 4.1, None)]),
        ((10.0, 1.0), [("a", 3.0, 2.0, 1.0), *unbounded_channels]),
        ((10.0, 1.0), [("a", 0.0, None, -1.0), *unbounded_channels]),
        (
            (500.0, 1.0),
            [("a", 3.0, -2.0, 4.0), ("a", 2.0, None, 0.0), ("c", 0.0, 3.0, None)],
        ),
        (
            (99.0, 1.0),
            [("a", 1000.0, None, 99.0), ("b", 0.1, None, None), ("c", 0.1, None, None)],
        ),
    ]


def make_edge_case_tables():
    """Build edge-case rows for each input table, with negative IDs to avoid sample ID collisions."""
    campaigns = _make_campaigns()
    scenarios = list(enumerate(_make_scenarios(), start=-100))
    channel_columns = ("channel_group", "assumed_coef", "min_spend", "max_spend")
    uploads = [
        (text, date_format)
        for text in EDGE_CASE_FILES
        for date_format in (None, "M/d/yyyy")
    ]
    return {
        "campaigns": campaigns,
        "campaign_revisions": _make_revisions(campaigns),
        "campaign_files": [
            {
                "file_id": -n - 1,
                "advertiser_id": -(n % 3),
                "file_name": "export.csv",
                "date_format": date_format,
                "csv_text": text,
                "uploaded_at": datetime(2024, 1, 1 + n // 12),
            }
            for n, (text, date_format) in enumerate(
                [*uploads, (EDGE_CASE_FILES[5], "d/M/yyyy")]
            )
        ],
        "advertisers": [
            {
                "advertiser_id": -n,
                "advertiser_name": "x",
                "industry": industry,
                "agency_id": agency_id,
            }
            for n, industry, agency_id in [
                (1, "odd", -1),
                (2, "flat", -2),
                (3, "odd", -3),
                (4, "flat", -2),
                (5, "unknown", None),
                (6, None, -1),
                (9, "all", -1),
                (10, "odd", -1),
                (13, "odd", -1),
                (500, "idle", -4),
            ]
        ],
        "channel_catalog": [
            {"channel": name, "channel_group": "odd"} for name in ("EMAIL", "a")
        ],
        "budget_requests": _make_requests(),
        "plan_lines": _plan_lines(),
        "scenarios": [
            {
                "scenario_id": scenario_id,
                "advertiser_id": -1,
                "budget": budget,
                "revenue_target": target,
            }
            for scenario_id, ((budget, target), _) in scenarios
        ],
        "scenario_channels": [
            dict(
                zip(channel_columns, channel),
                scenario_id=scenario_id,
                channel=f"{EDGE_CASE_CHANNELS[n % 18]}{n // 18}",
            )
            for scenario_id, (_, channels) in [*scenarios, (-1, scenarios[0][1])]
            for n, channel in enumerate(channels)
        ],
    }
