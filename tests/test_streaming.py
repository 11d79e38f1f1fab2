"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from statloom.plans import get_reference_sql
from statloom.plans.cover.tables import FEATURES
from statloom.plans.stocks.outcomes import series_yields
from statloom.sources.store import MergedTable
from statloom.streaming.forest_cells import score_arriving_cells
from statloom.streaming.house_sales import track_zipcode_averages
from statloom.streaming.motor_readings import (
    TEMPERATURE_FORMULA,
    track_temperature_error,
)
from statloom.streaming.production_figures import (
    quarantine_table,
    refresh_yearly_report,
)
from tests.support import assert_same_rows, read_pandas, run_sql


def write_inbox_files(
    data_dir: str, table_name: str, inbox: Path, *shards: int
) -> None:
    """Split a table into three shards and write each selected shard as a file in the inbox."""
    rows = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    inbox.mkdir(exist_ok=True)
    for shard in shards:
        pq.write_table(
            rows.take(np.arange(shard, len(rows), 3)), inbox / f"part{shard}.parquet"
        )


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that injects a failure into a streaming job and then restarts it.

    The job fails after writing its second micro-batch but before committing it to the checkpoint.
    """
    original_merge = MergedTable.merge

    def merge_and_fail(table, batch_df, batch_id):
        merged = original_merge(table, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")
        return merged

    def run_with_restart(job, table_name: str):
        inbox = tmp_path / "inbox"
        output = tmp_path / "output"
        write_inbox_files(awkward_dir, table_name, inbox, 2, 0)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(MergedTable, "merge", merge_and_fail)
            job(spark, inbox, output, files_per_batch=1)
        write_inbox_files(awkward_dir, table_name, inbox, 1)
        return job(spark, inbox, output, files_per_batch=1)

    return run_with_restart


def test_zipcode_averages(interrupted, awkward_dir):
    reference_sql = """
        SELECT zipcode, count(*), avg(lastsoldprice), avg(lastsoldprice / nullif(finishedsqft, 0))
        FROM houses GROUP BY zipcode
    """
    assert_same_rows(
        interrupted(track_zipcode_averages, "houses"),
        run_sql(awkward_dir, reference_sql),
    )


def test_temperature_error(interrupted, awkward_dir):
    readings = read_pandas(awkward_dir, "motor_readings").assign(intercept=1.0)
    readings["estimate"] = sum(
        readings[term] * coef for term, coef in TEMPERATURE_FORMULA.items()
    )
    readings["squared_error"] = (readings.estimate - readings.pm) ** 2
    valid_readings = readings.dropna(subset="squared_error")
    expected = [
        (
            int(run_id),
            minute,
            len(g),
            g.pm.mean(),
            g.estimate.mean(),
            g.squared_error.mean() ** 0.5,
        )
        for (run_id, minute), g in valid_readings.groupby(
            ["run_id", valid_readings.measured_at.dt.floor("min")]
        )
    ]
    assert_same_rows(interrupted(track_temperature_error, "motor_readings"), expected)


def test_yearly_production_report(spark, interrupted, awkward_dir, tmp_path):
    reference_sql = """
        SELECT area_code, item_code, year, area, item,
               sum(value) FILTER (element = 'Area harvested'),
               sum(value) FILTER (element = 'Production'),
               sum(value) FILTER (element = 'Yield'), max(loaded_at)
        FROM (
            SELECT DISTINCT ON (area_code, item_code, element_code, year) * FROM production_data
            ORDER BY loaded_at DESC, value DESC NULLS LAST
        )
        NATURAL JOIN production_areas NATURAL JOIN production_items NATURAL JOIN production_elements
        GROUP BY ALL
    """
    job = partial(refresh_yearly_report, dimensions_dir=awkward_dir)
    assert_same_rows(
        interrupted(job, "production_data"), run_sql(awkward_dir, reference_sql)
    )

    quarantined_df = quarantine_table(spark, tmp_path / "output").read()
    for dimension in ("area", "item", "element"):
        unmatched_sql = f"FROM production_data ANTI JOIN production_{dimension}s USING ({dimension}_code)"
        actual = quarantined_df.where(
            f"array_contains(reasons, 'unknown_{dimension}')"
        ).drop("reasons")
        assert_same_rows(actual, run_sql(awkward_dir, unmatched_sql))


def test_cells_are_scored_exactly_once_by_persisted_tree(spark, awkward_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    write_inbox_files(awkward_dir, "forest_cells", inbox, 0, 1)
    first_run_rows = score_arriving_cells(
        spark, inbox, output, files_per_batch=1
    ).collect()
    write_inbox_files(awkward_dir, "forest_cells", inbox, 2)
    result = score_arriving_cells(spark, inbox, output)
    assert set(first_run_rows) < set(result.collect())

    cells = read_pandas(awkward_dir, "forest_cells")
    scored = cells.merge(
        result.drop("cover_type").toPandas(), on="cell_id", validate="one_to_one"
    )
    has_null_features = scored[list(FEATURES)].isna().any(axis=1)
    assert len(scored) == len(cells)
    assert scored.predicted.isna().equals(has_null_features)
    assert scored.confidence.isna().equals(has_null_features)
    assert scored.groupby(list(FEATURES)).confidence.nunique().max() == 1
    complete_rows = scored.dropna()
    majority_baseline = complete_rows.cover_type.value_counts(normalize=True).max()
    assert (
        np.mean(complete_rows.predicted == complete_rows.cover_type)
        >= majority_baseline + 0.25
    )


def test_production_data_is_shuffled_once_before_dimension_joins(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    original_merge = MergedTable.merge

    def explain_and_merge(table, batch_df, batch_id):
        if table.name == "yearly_report":
            table._combine(batch_df).explain()
        return original_merge(table, batch_df, batch_id)

    monkeypatch.setattr(MergedTable, "merge", explain_and_merge)
    write_inbox_files(awkward_dir, "production_data", tmp_path / "inbox", 0)
    refresh_yearly_report(
        spark, tmp_path / "inbox", tmp_path / "out", dimensions_dir=awkward_dir
    )
    post_shuffle_plan, *pre_shuffle_plans = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert (
        len(pre_shuffle_plans) == 1
        and post_shuffle_plan.count("BroadcastHashJoin") == 3
    )
