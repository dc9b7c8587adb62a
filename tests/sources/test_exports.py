"""Tests for parsing and loading CSV exports. All lines, including malformed ones, are synthetic."""

from datetime import datetime

import pytest

from leadyield.plans.loading import LOADED_LEADS_TABLE, REJECTED_LINES_TABLE, load_lines
from leadyield.sources.exports import parse_accepted_leads, validate_lines
from leadyield.sources.schemas import LEADS
from tests.support.compare import assert_same_rows
from tests.support.tables import parse_timestamp, create_df


def make_csv_line(**fields):
    return ",".join(fields.get(name, "") for name in LEADS.names)


def create_lines_df(spark, lines):
    rows = [(line_id, "leads.csv", line) for line_id, line in enumerate(lines)]
    return create_df(spark, "line_id long, file_name string, line_text string", rows)


def get_line_outcomes(spark, lines):
    return [
        row.outcome for row in validate_lines(create_lines_df(spark, lines)).collect()
    ]


@pytest.mark.parametrize(
    ("column", "field", "value"),
    [
        ("lead_id", " L1 ", " L1 "),
        ("lead_id", " ", " "),
        ("lead_id", "#1", "#1"),
        ("lead_id", '""', None),
        ("lead_id", '""""', '"'),
        ("lead_id", '"""a"",""b"""', '"a","b"'),
        ("lead_id", r'"back\"', "back\\"),
        ("lead_id", "\\N", "\\N"),
        ("lead_id", "\ufeffL1", "\ufeffL1"),
        ("lead_id", '"a\x00""b"', 'a\x00"b'),
        ("lead_id", "a\uffffb", "a\uffffb"),
        ("status", "New\r", "New\r"),
        ("status", '"a\r\nb"', "a\r\nb"),
        ("status", '""', None),
        ("status", "null", "null"),
        ("form_submission_date", "0024-02-30", "0024-02-30"),
        ("location_count", '"-007"', -7),
        ("location_count", '""', None),
        ("connected_with_decision_maker", "fAlSe", False),
        (
            "first_sales_call_date",
            "2024-02-29 23:59:59",
            parse_timestamp("2024-02-29 23:59:59"),
        ),
        ("first_sales_call_date", "1582-10-10 00:00:00", parse_timestamp("1582-10-10")),
    ],
)
def test_parsing_preserves_field_values(spark, column, field, value):
    (parsed_row,) = parse_accepted_leads(
        validate_lines(create_lines_df(spark, [make_csv_line(**{column: field})]))
    ).collect()
    fields = {name: parsed_row[name] for name in LEADS.names}
    assert fields == dict.fromkeys(LEADS.names) | {column: value}


def test_long_field_is_not_truncated(spark):
    line = make_csv_line(cuisine_types='"' + 'a""' * 200_000 + '"')
    assert (
        parse_accepted_leads(validate_lines(create_lines_df(spark, [line])))
        .first()
        .cuisine_types
        == 'a"' * 200_000
    )


def test_headers_and_empty_lines_are_skipped(spark):
    assert set(
        get_line_outcomes(spark, ["", ",".join(LEADS.names), "lead_id,cut off"])
    ) == {"skipped"}


def test_rejects_wrong_field_count_or_malformed_quoting(spark):
    misquoted_lines = [
        make_csv_line(lead_id=field)
        for field in ('a"b', '"open', '"a"b"', ' "a"', '"a" ')
    ]
    lines = [
        " ",
        make_csv_line()[1:],
        make_csv_line() + ",",
        make_csv_line(location_count="many") + ",",
        *misquoted_lines,
    ]
    assert set(get_line_outcomes(spark, lines)) == {"bad_shape"}


def test_invalid_values_are_rejected_instead_of_coerced(spark):
    invalid_values = {
        "location_count": ["+1", " 1", "1.0", "-", "1" * 19, "١"],
        "connected_with_decision_maker": ["yes", "1", "true ", "falſe"],
        "first_sales_call_date": [
            "2024-01-01",
            "2024-01-01T00:00:00",
            "2024-01-01 24:00:00",
        ],
    }
    lines = [
        make_csv_line(**{column: field})
        for column, fields in invalid_values.items()
        for field in fields
    ]
    assert set(get_line_outcomes(spark, lines)) == {"bad_value"}


def test_accepts_only_valid_calendar_dates(spark):
    def get_expected_outcome(timestamp):
        try:
            datetime.fromisoformat(timestamp)
        except ValueError:
            return "bad_value"
        return "accepted"

    dates = [f"2023-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    dates += [f"{year:04}-02-29" for year in range(2500)]
    timestamps = [f"{day} 00:00:00" for day in dates]
    lines = [make_csv_line(first_text_sent_date=timestamp) for timestamp in timestamps]
    assert get_line_outcomes(spark, lines) == list(
        map(get_expected_outcome, timestamps)
    )


def test_reload_appends_only_new_lines(spark, warehouse):
    initial_lines = [make_csv_line(lead_id="L1"), "cut off"]
    load_lines(warehouse, create_lines_df(spark, initial_lines))
    load_lines(
        warehouse, create_lines_df(spark, [*initial_lines, make_csv_line(lead_id="L1")])
    )
    loaded_df, rejected_df = map(
        warehouse.read, (LOADED_LEADS_TABLE, REJECTED_LINES_TABLE)
    )
    assert_same_rows(loaded_df.select("line_id", "lead_id"), [(0, "L1"), (2, "L1")])
    assert rejected_df.collect() == [(1, "leads.csv", "cut off", "bad_shape")]
