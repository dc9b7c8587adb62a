import csv

import pytest

from leadyield.cli import main
from leadyield.jobs import JOBS
from tests.support.tables import make_lead, write_parquet_file

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_jobs(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.startswith(" ")] == list(JOBS)


def test_run_prints_result_for_period(example_source, capsys):
    main(["run", "monthly_return", example_source, "--period", "2024-02:2024-02"])
    stdout = capsys.readouterr().out
    assert "2024-02-01" in stdout and "2024-01-01" not in stdout


def test_run_writes_output_file_and_target_table(example_source, warehouse, tmp_path):
    output_args = ["--output", str(tmp_path / "out"), "--format", "csv"]
    main(
        [
            "run",
            "stage_advertising",
            example_source,
            "--target",
            warehouse.root.location,
            *output_args,
        ]
    )
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    first_row = next(csv.DictReader(csv_path.read_text().splitlines()))
    assert first_row == {
        "month": "2024-01-01",
        "currency": "US$",
        "advertising_amount": "1000.00",
    }
    assert warehouse.tables() == ["expenses_advertising_stg"]


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job", "raw"],
        ["run", "segment_leads", "raw", "--target", "mart"],
        ["run", "monthly_return", "raw", "--period", "spring"],
        ["stream", "live_funnel", "landing", "mart"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_streamed_table_can_be_compacted(warehouse, tmp_path, capsys):
    for index in range(3):
        write_parquet_file(
            tmp_path / "in" / "leads" / f"{index}.parquet",
            "leads",
            [make_lead(f"L{index}")],
        )
    warehouse_path = warehouse.root.location
    main(
        [
            "stream",
            "lead_staging",
            str(tmp_path / "in"),
            warehouse_path,
            "--files-per-batch",
            "1",
        ]
    )
    main(["compact", warehouse_path, "leads_stg"])
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert warehouse.read("leads_stg").count() == 3
