"""Generate a small source dataset covering the edge cases allowed in the raw tables.

All data is synthetic, including the malformed strings. It contains null, empty, padded and
duplicate keys and tied timestamps. In each table, one hot key holds about a third of the rows.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from leadyield.sources.schemas import LEADS

INVALID_DATES = [
    "",
    "2024-02-30",
    "2024-1-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "05/01/2024",
    "2024",
]
EDGE_CASE_DATES = [
    "0124-01-22",
    "0000-01-01",
    "2024-02-29",
    "2024-07-01",
    "2023-12-31",
    "2024-10-01",
]
INVALID_AMOUNTS = ["", "n/a", ",", "1,2,3", "9" * 17, "٣٤"]
EDGE_CASE_AMOUNTS = [
    "0",
    "-5,00",
    "1.234,505",
    ",5",
    "7,",
    "EUR 4\u00a0500,40",
    "123 456 789 012 345,67",
]
LIST_ITEMS = [
    "Pizza",
    "pizza",
    "Ｐｉｚｚａ",
    "Café",
    "Cafe\u0301",
    "Fish, Chips",
    "Joe's",
    '"Deli"',
]
EDGE_CASE_LISTS = [
    None,
    "",
    " ",
    "[]",
    "[,]",
    "Pizza",
    " ['A',  'A' ,'A', 'A'] ",
    "['a  b', 'A B', \t]",
]
STATUSES = [
    "New",
    "Converted",
    "Converted",
    "converted",
    " Converted",
    "Disqualified",
    None,
]
STAGES = (
    ["Closed Won", "Closed Lost"] * 3
    + ["Discovery", "On Hold"] * 2
    + ["closed won", "", None]
)
LOST_REASONS = ["Price", " price ", "Timing", "ÉCHEC", "", None]
NOTE_WORDS = [
    "fee",
    "FEE",
    "budget",
    "quarter",
    "Überteuert",
    "mañana",
    "no",
    "🙁",
    "the",
    "\n",
]
MONTHS = [
    "Dec-23",
    "Jan-24",
    "JAN-24",
    "feb-24",
    "Apr-24",
    "May-24",
    "Jun-24",
    "Jul-25",
]
INVALID_MONTHS = [None, "", "Mar-2024", "Foo-24", "Mar-24\n"]
LINE_CORRUPTIONS = [
    lambda line: "",
    lambda line: ",".join(LEADS.names),
    lambda line: line[: len(line) // 2],
    lambda line: f"{line},extra",
    lambda line: f'"{line}',
    lambda line: line.replace(":00:00", ":61:00", 1),
    lambda line: line.replace("True", "yes"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all nine raw tables, keyed by table name."""
    rng = Random(seed)
    leads = [_random_lead(rng, _random_key(rng, "L", 300)) for _ in range(450)]
    opportunities = [
        _random_opportunity(rng, _random_key(rng, "O", 70, hot_share=0.05))
        for _ in range(110)
    ]
    lead_images = [
        _random_lead(rng, _random_key(rng, "L", 400) or "") for _ in range(120)
    ]
    opportunity_images = [
        _random_opportunity(rng, _random_key(rng, "O", 80) or "") for _ in range(400)
    ]
    return {
        "leads": _with_duplicates(rng, leads),
        "opportunities": _with_duplicates(rng, opportunities + opportunities[:1] * 50),
        "expenses_advertising": _random_expenses(rng, "advertising"),
        "expenses_salary_and_commissions": _random_expenses(
            rng, "outbound_sales_team", "inbound_sales_team"
        ),
        "lead_changes": _random_change_feed(rng, lead_images),
        "opportunity_changes": _random_change_feed(rng, opportunity_images),
        "lead_export_lines": [
            _random_export_line(rng, line_id, row)
            for line_id, row in enumerate(leads[:90])
        ],
        "expense_revisions": [
            _random_revision(rng, revision_id) for revision_id in range(25)
        ],
        "exchange_rates": [_rate(rng, rate_id) for rate_id in range(40)],
    }


def _random_key(
    rng: Random, prefix: str, num_keys: int, hot_share: float = 0.33
) -> str | None:
    key = f"{prefix}{0 if rng.random() < hot_share else rng.randrange(num_keys)}"
    return rng.choice([key] * 20 + [f" {key} ", key.lower(), f"{key}\t", "", None])


def _random_timestamp(rng: Random) -> datetime:
    offset = timedelta(days=rng.randrange(330), hours=rng.choice([0, 2, 23]))
    return datetime(2023, 12, 1) + offset


def _random_date_string(rng: Random) -> str | None:
    iso_date = _random_timestamp(rng).date().isoformat()
    return rng.choice(
        [iso_date] * 5
        + [f"00{iso_date[2:]}", rng.choice(INVALID_DATES + EDGE_CASE_DATES), None]
    )


def _random_amount_string(
    rng: Random, edge_cases: list[str] = EDGE_CASE_AMOUNTS[:-1]
) -> str | None:
    valid_amount = (
        f"US$ {rng.randrange(1, 20)} {rng.randrange(1000):03d},{rng.randrange(100):02d}"
    )
    return rng.choice(
        [valid_amount] * 6 + [rng.choice(INVALID_AMOUNTS), rng.choice(edge_cases), None]
    )


def _random_list_string(rng: Random) -> str | None:
    items = rng.choices(LIST_ITEMS, k=rng.randrange(1, 3))
    return rng.choice([str(items), rng.choice(EDGE_CASE_LISTS), None])


def _random_lead(rng: Random, lead_id: str | None) -> dict:
    timestamp_columns = [
        name for name in LEADS.names if name.startswith(("first_", "last_"))
    ]
    count_columns = [name for name in LEADS.names if name.startswith("sales_")]
    list_columns = ["marketplaces_used", "online_ordering_used", "cuisine_types"]
    return {
        "lead_id": lead_id,
        "converted_opportunity_id": rng.choice([_random_key(rng, "O", 80), None]),
        "form_submission_date": rng.choice([_random_date_string(rng), None]),
        **{name: rng.choice([0, 0, 1, 1, 2, 7, -1, None]) for name in count_columns},
        **{
            name: rng.choice([_random_timestamp(rng)] * 4 + [None])
            for name in timestamp_columns
        },
        **{name: _random_list_string(rng) for name in list_columns},
        "predicted_sales": _random_amount_string(rng, EDGE_CASE_AMOUNTS),
        "location_count": rng.choice([None, -1, 0, 1, 1, 2, 5, 6, 20, 21, 100, 101]),
        "connected_with_decision_maker": rng.choice([True, False, None]),
        "status": rng.choice(STATUSES),
    }


def _random_opportunity(rng: Random, opportunity_id: str | None) -> dict:
    note = " ".join(rng.choices(NOTE_WORDS, k=rng.randrange(5)))
    timestamp_columns = ["created_date", "demo_time", "last_sales_call_date_time"]
    return {
        "opportunity_id": opportunity_id,
        "stage_name": rng.choice(STAGES),
        "lost_reason_c": rng.choice(LOST_REASONS),
        "closed_lost_notes_c": rng.choice([note] * 4 + [None]),
        "business_issue_c": rng.choice(["Fees", "fees", None]),
        "how_did_you_hear_about_us_c": rng.choice(["Search", "Search ", "", None]),
        "account_id": rng.choice(
            [f"A{opportunity_id}"] * 4 + [_random_key(rng, "A", 200)]
        ),
        **{
            name: rng.choice([_random_timestamp(rng)] * 3 + [None])
            for name in timestamp_columns
        },
        "demo_set_date": _random_date_string(rng),
        "close_date": _random_date_string(rng),
    }


def _random_expenses(rng: Random, *amount_columns: str) -> list[dict]:
    months = MONTHS + INVALID_MONTHS + rng.sample(MONTHS, 3)
    return [
        {
            "month": month,
            **{name: _random_amount_string(rng) for name in amount_columns},
        }
        for month in months
    ]


def _random_change_feed(rng: Random, row_images: list[dict]) -> list[dict]:
    changes = []
    for change_id, row_image in enumerate(row_images):
        changed_at = _random_timestamp(rng)
        metadata = {
            "change_id": change_id,
            "change_type": rng.choice(["upsert"] * 7 + ["delete", "DELETE"]),
            "changed_at": changed_at,
            "published_at": changed_at + timedelta(hours=rng.choice([0, 1, 2, 5000])),
        }
        changes.append(metadata | row_image)
    return _with_duplicates(rng, changes)


def _random_export_line(rng: Random, line_id: int, row: dict) -> dict:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(row[name] for name in LEADS.names)
    line = buffer.getvalue().removesuffix("\r\n")
    if rng.random() < 0.4:
        line = rng.choice(LINE_CORRUPTIONS)(line)
    return {
        "line_id": line_id,
        "file_name": rng.choice(["a.csv", "A.csv", ""]),
        "line_text": line,
    }


def _random_revision(rng: Random, revision_id: int) -> dict:
    cost_lines = ["advertising", "inbound_salary", "outbound_salary"] * 2 + [
        "Advertising",
        None,
    ]
    return {
        "revision_id": revision_id,
        "revised_at": datetime(2024, 10, rng.randrange(1, 4)),
        "month": rng.choice([*MONTHS[:4], "Mar-24", rng.choice(INVALID_MONTHS)]),
        "cost_line": rng.choice(cost_lines),
        "amount": _random_amount_string(rng),
    }


def _rate(rng: Random, rate_id: int) -> dict:
    return {
        "rate_id": rate_id,
        "month": rng.choice([*MONTHS[1:], rng.choice(INVALID_MONTHS)]),
        "currency": rng.choice(["EUR", "EUR", "eur", "US$", "", None]),
        "usd_micros": rng.choice([rng.randrange(2_000_000)] * 4 + [0, -1, None]),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
