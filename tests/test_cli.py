"""Tests for CLI job dispatch and option forwarding."""

from __future__ import annotations

import pytest

from statloom import cli
from statloom.sources.store import TableStore


def test_cli_forwards_options_to_job(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "stocks",
            awkward_dir,
            str(tmp_path),
            "--start-prices",
            "A=7",
            "--above",
            "9.5",
        ]
    )
    assert "share_above_9_5" in capsys.readouterr().out
    initial_df = TableStore(spark, tmp_path).read("price_paths").filter("step = 0")
    start_prices = {(row.scenario == "A", row.price) for row in initial_df.collect()}
    assert start_prices == {(True, 7), (False, 100)}


def test_cli_requires_job_name(capsys):
    with pytest.raises(SystemExit):
        cli.main([])
    assert "JOB" in capsys.readouterr().err
