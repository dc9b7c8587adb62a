"""A synthetic seven-lead dataset, small enough to calculate every expected value by hand."""

from __future__ import annotations

from tests.support.tables import parse_timestamp, make_lead, make_opportunity

# lead_id -> ((calls, texts, emails), predicted sales, location count, decision maker reached)
_LEAD_DETAILS = {
    "L1": ((2, 1, 0), "10 000,00", 1, True),
    "L2": ((1, None, None), None, 5, False),
    "L3": ((None, None, None), None, None, True),
    "L4": ((1, 1, 0), "2 000,00", 20, True),
    "L5": ((2, 1, 1), "500,00", 100, None),
    "L6": ((3, 0, 0), None, 101, False),
    "L7": ((1, 0, 0), None, 0, True),
}


def build_example_tables() -> dict[str, list[dict]]:
    """Return example rows for the mart's four source tables, keyed by table name."""
    list_fields = {"marketplaces_used": "['A', 'B']", "online_ordering_used": "['X']"}
    leads = [
        make_lead("L1", "0024-01-22", "O1", **list_fields),
        make_lead("L2", "2024-01-05", marketplaces_used="[]"),
        make_lead("L3", "2024-02-10", "O3", online_ordering_used="['X', 'X']"),
        make_lead(
            "L4", deal="O4", **_make_first_contact_fields("2024-02-02", "2024-01-31")
        ),
        make_lead(
            "L5", deal="O5", **_make_first_contact_fields("2024-01-10", "2024-01-11")
        ),
        make_lead("L6", first_sales_call_date=parse_timestamp("2024-01-15")),
        make_lead("L7", "2024-07-01", "O9"),
    ]
    won_opportunities = [
        make_opportunity(opportunity_id, "Closed Won")
        for opportunity_id in ("O1", "O1 ", "O3", "O4")
    ]
    return {
        "leads": list(map(_with_details, leads)),
        "opportunities": [*won_opportunities, make_opportunity("O5", "Closed Lost")],
        "expenses_advertising": [
            {"month": "Jan-24", "advertising": "US$ 1 000,00"},
            {"month": "Feb-24", "advertising": "US$ 600,00"},
            {"month": "Mar-24", "advertising": "US$ 12 480,75"},
        ],
        "expenses_salary_and_commissions": [
            {
                "month": "Jan-24",
                "inbound_sales_team": "US$ 400",
                "outbound_sales_team": "US$ 9000",
            },
            {
                "month": "Feb-24",
                "inbound_sales_team": "US$ 300",
                "outbound_sales_team": "EUR 500",
            },
        ],
    }


def _make_first_contact_fields(call_date: str, text_date: str) -> dict:
    return {
        "first_sales_call_date": parse_timestamp(call_date),
        "first_text_sent_date": parse_timestamp(text_date),
    }


def _with_details(row: dict) -> dict:
    (calls, texts, emails), predicted_sales, location_count, connected = _LEAD_DETAILS[
        row["lead_id"]
    ]
    return row | {
        "sales_call_count": calls,
        "sales_text_count": texts,
        "sales_email_count": emails,
        "predicted_sales": predicted_sales,
        "location_count": location_count,
        "connected_with_decision_maker": connected,
        "status": "Converted" if row["converted_opportunity_id"] else "Working",
    }
