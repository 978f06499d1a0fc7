"""Tests for the scheduled nightly refresh and the CLI."""

import pyarrow.parquet as pq

from depotline.cli import main
from tests.support import select_sorted


def test_cli_options_are_passed_as_query_parameters(spark, sample, tmp_path):
    options = "--first-day 2023-03-01 --last-day 2023-03-31 --branch null".split()
    assert (
        main(["sales_report", sample, *options, "--output", str(tmp_path / "march")])
        == 0
    )
    rows = pq.read_table(tmp_path / "march").to_pylist()
    assert set(select_sorted(rows, "year", "month")) == {(2023, 3)}
    assert len(set(select_sorted(rows, "branch_code"))) > 1
