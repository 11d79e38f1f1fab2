"""Tests for production jobs that persist output or have more than one valid result."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from statloom.operators.star import Dimension, join_dimension_names
from statloom.plans import get_reference_sql
from statloom.plans.production import database, reports, upkeep
from statloom.plans.production.job import production_lookup, production_report
from statloom.plans.production.tables import FACT_KEY, SCHEMAS, load_star_schema
from statloom.sources.store import TableStore
from statloom.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan, run_sql


def test_table_samples_are_subset_of_source_rows(spark, awkward_dir):
    samples = defaultdict(lambda: defaultdict(dict))
    for name, row_no, column, cell in database.table_samples(
        spark, awkward_dir
    ).collect():
        samples[name][row_no][column] = cell
    assert set(samples) == set(SCHEMAS)
    for name, rows in samples.items():
        df = read_table(spark, awkward_dir, name)
        source_rows = Counter(
            df.select(*(F.col(c).cast("string") for c in df.columns)).collect()
        )
        assert sorted(rows) == list(range(1, min(source_rows.total(), 10) + 1))
        assert (
            Counter(tuple(row[c] for c in df.columns) for row in rows.values())
            <= source_rows
        )


def test_approximate_percentiles_are_within_rank_error(spark, awkward_dir):
    statement = """
        SELECT item_code, element_code, unit, list(value ORDER BY value)
        FROM production_data WHERE value IS NOT NULL GROUP BY ALL
    """
    groups = {tuple(key): values for *key, values in run_sql(awkward_dir, statement)}
    rows = reports.value_percentiles(spark, awkward_dir).collect()
    assert len(rows) == 5 * len(groups)
    for *key, percent, n, quantile in rows:
        values = groups[tuple(key)]
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == quantile
        ]
        assert n == len(values)
        assert min(abs(rank - n * percent / 100) for rank in ranks) <= 0.001 * n + 1


def test_star_schema_round_trips_source_extract(spark, awkward_dir, tmp_path):
    extract = reports.named_facts(spark, awkward_dir)
    upkeep.build_star_schema(extract.limit(3), tmp_path)
    entries = upkeep.build_star_schema(extract, tmp_path).toPandas()

    store = TableStore(spark, tmp_path)
    names = ("area", "item", "element")
    dimensions = (Dimension(store.read(name), f"{name}_code", name) for name in names)
    assert_same_rows(
        join_dimension_names(store.read("facts"), *dimensions), extract.collect()
    )
    totals = entries.groupby("dimension").fact_rows.sum()
    assert set(totals[list(names)]) == {extract.count()}
    assert totals["unit"] == extract.where("unit IS NOT NULL").count()


def test_integrity_check_writes_invalid_facts_with_failed_checks(
    spark, awkward_dir, tmp_path
):
    counts = dict(
        upkeep.integrity_check(spark, awkward_dir, tmp_path)
        .drop("total_rows")
        .collect()
    )
    failing = TableStore(spark, tmp_path).read("failing_facts").collect()
    assert all(row.failed_checks for row in failing)
    assert all(
        ("extra_copy" in row.failed_checks) == (row.copies > 1) for row in failing
    )
    assert (
        sum(row.copies for row in failing if row.value is None) == counts["null_value"]
    )


def test_merge_revisions_is_order_independent_and_resumable(
    spark, awkward_dir, tmp_path
):
    facts = load_star_schema(spark, awkward_dir).facts
    latest = {}
    for row in sorted(facts.collect(), key=_precedence):
        latest[tuple(row[name] for name in FACT_KEY)] = row
    first, second, third = (
        facts.where(F.pmod(F.hash("loaded_at"), 3) == i) for i in range(3)
    )
    failing_df = second.withColumn(
        "value", F.expr("if(year > 2000, raise_error('stop'), value)")
    )

    with pytest.raises(Exception, match="stop"):
        upkeep.merge_revisions(spark, [third, failing_df], tmp_path)
    merged = upkeep.merge_revisions(spark, [second, first, second], tmp_path)
    assert_same_rows(merged, latest.values())


def test_table_counts_rerun_overwrites_previous_result(spark, awkward_dir, tmp_path):
    first_run = database.table_counts(spark, awkward_dir, tmp_path).collect()
    database.table_counts(spark, awkward_dir, tmp_path)
    assert_same_rows(spark.table(database.count_table_name(awkward_dir)), first_run)


def test_table_counts_accepts_relative_paths(spark, awkward_dir, tmp_path):
    data_dir, output_dir = map(
        os.path.relpath, (awkward_dir, tmp_path / "100% counted")
    )
    expected = run_sql(awkward_dir, get_reference_sql(database.table_counts))
    assert_same_rows(database.table_counts(spark, data_dir, output_dir), expected)


def test_slice_report_is_registered_as_view(spark, awkward_dir):
    report = reports.slice_report(spark, awkward_dir).collect()
    assert [row.position for row in report] == list(range(1, len(report) + 1))
    assert_same_rows(spark.table(reports.SLICE_VIEW), report)


def test_name_lookup_pushes_down_name_filters(spark, awkward_dir):
    area, item = reports.LOOKUP_PAIRS[0]
    plan = physical_plan(reports.name_lookup(spark, awkward_dir, [(area, item)]))
    assert f"EqualTo(area,{area})" in plan and f"EqualTo(item,{item})" in plan
    unmatched_plan = physical_plan(
        reports.name_lookup(spark, awkward_dir, [("Here", "That")])
    )
    assert "production_data" not in unmatched_plan


@pytest.mark.parametrize(
    ("query", "codes"),
    [
        (reports.name_lookup, ["area_code", "item_code"]),
        (reports.name_search, ["area_code", "item_code"]),
        (reports.top_yield_years, ["element_code"]),
    ],
)
def test_code_filters_are_pushed_down_to_single_fact_scan(
    spark, medium_dir, query, codes
):
    plan = physical_plan(query(spark, medium_dir))
    (filters,) = re.findall(r"production_data.parquet\]\nPushedFilters: (.*)", plan)
    assert all(re.search(rf"(In|EqualTo)\({code},", filters) for code in codes)


def test_build_star_schema_scans_input_twice(spark, awkward_dir):
    extract = reports.named_facts(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    upkeep.build_star_schema(extract.mapInArrow(count_rows, extract.schema)).collect()
    assert rows_read.value == 2 * extract.count()


def test_production_report_filters_by_area_and_item_and_cleans_up_catalog(
    spark, awkward_dir, tmp_path
):
    statement = """
        SELECT area_code, item_code, area, item FROM production_data
        JOIN production_areas USING (area_code) JOIN production_items USING (item_code)
        WHERE area_code <> 33 AND item_code <> 515 AND area <> '' AND item <> ''
        GROUP BY ALL ORDER BY count(*) DESC, 1, 2 LIMIT 1
    """
    ((area_code, item_code, area, item),) = run_sql(awkward_dir, statement)
    (tmp_path / "tables").symlink_to(awkward_dir)
    databases = spark.catalog.listDatabases()
    production_report(spark, tmp_path / "tables", tmp_path, area_code, item_code)
    assert spark.catalog.listDatabases() == databases
    assert not spark.catalog.functionExists(reports.LOOKUP_FUNCTION)
    assert not spark.catalog.tableExists(reports.SLICE_VIEW)

    store = TableStore(spark, tmp_path)
    assert store.read("table_counts").count() == len(SCHEMAS)
    report_rows = store.read("slice_report").drop("position").collect()
    assert_same_rows(store.read("name_lookup").drop("call_no"), report_rows)
    unfiltered_df = reports.top_yield_years(spark, awkward_dir)
    predicate = f"area_code = {area_code} AND item_code = {item_code}"
    assert_same_rows(
        store.read("top_yield_years"), unfiltered_df.where(predicate).collect()
    )

    lookup_df = production_lookup(spark, awkward_dir, tmp_path, area.upper(), item)
    assert_same_rows(
        lookup_df.where(predicate).select(*reports.REPORT_COLUMNS), report_rows
    )
    assert {area_code, item_code} <= {
        row.code for row in store.read("matches").collect()
    }


def _precedence(row) -> list:
    return [
        (row[name] is not None, row[name])
        for name in ("loaded_at", "value", "unit", "flag")
    ]
