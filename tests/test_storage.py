"""Test table storage, the catalog, delimited file I/O and the shared checkpoint directory."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from statloom import runtime
from statloom.sources import catalog
from statloom.sources import store as store_module
from statloom.sources.delimited import read_delimited, read_lines, write_delimited
from statloom.sources.store import MergedTable, TableStore
from tests.awkward import MALFORMED_LINES
from tests.support import assert_same_rows


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path)


def totals(store: TableStore) -> MergedTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergedTable(store, "totals", "key int, n bigint", sum_by_key)


def test_table_can_be_replaced_by_query_that_reads_it(spark, store):
    original_df = store.replace("numbers", spark.range(3))
    store.replace(
        "numbers", original_df.selectExpr("id + 1 AS id", "id % 2 AS part"), ["part"]
    )
    assert_same_rows(store.read("numbers"), [(1, 0), (2, 1), (3, 0)])


def test_failed_write_preserves_previous_version(spark, store):
    store.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="stop"):
        store.replace(
            "numbers",
            spark.range(9).selectExpr("if(id > 7, raise_error('stop'), id) id"),
        )
    assert store.read("numbers").count() == 3
    with pytest.raises(LookupError):
        store.read("other")


def test_export_publishes_only_latest_version_at_stable_path(spark, store, tmp_path):
    for row_count in (5, 3, 2):
        assert (
            store.export("numbers", spark.range(row_count))
            == f"{tmp_path}/numbers/current"
        )
        files = (tmp_path / "numbers" / "current").glob("*.csv")
        assert sorted(pd.concat(map(pd.read_csv, files)).id) == list(range(row_count))
    assert [
        read_delimited(spark, path).count() for path in store.superseded("numbers")
    ] == [5, 3]


def test_merge_is_idempotent_for_replayed_batch(store, table):
    batch = table("key int, n bigint", [(1, 1), (2, 10)])
    assert totals(store).read().isEmpty()
    for batch_id in (0, 1, 1):
        totals(store).merge(batch, batch_id)
    assert_same_rows(totals(store).read(), [(1, 2), (2, 20)])


def test_merge_writes_only_incoming_batch(spark, store):
    merged_table = totals(store)
    merged_table.merge(spark.range(5_000).selectExpr("int(id) AS key", "1L AS n"))
    merged_table.merge(
        spark.range(0, 5_000, 500).selectExpr("int(id) AS key", "1L AS n")
    )
    assert spark.read.parquet(store.versions("totals")[-1].path).count() == 10
    assert_same_rows(merged_table.read().groupBy("n").count(), [(1, 4_990), (2, 10)])
    with pytest.raises(LookupError):
        store.read("totals")


def test_compaction_deletes_only_runs_written_by_same_instance(
    store, table, monkeypatch
):
    monkeypatch.setattr(store_module, "RUNS_PER_LEVEL", 3)
    totals(store).merge(table("key int, n bigint", [(2, 10)]))
    earlier_run_path = store.versions("totals")[-1].path
    merged_table = totals(store)
    for batch_count in range(1, 13):
        merged_table.merge(table("key int, n bigint", [(1, 1)]))
        assert_same_rows(merged_table.read(), [(1, batch_count), (2, 10)])
    assert [run.level for run in store.runs("totals")] == [2, 1, 0]
    assert store.superseded("totals") == [earlier_run_path]


def test_catalog_replaces_external_tables_and_rejects_dropping_managed_tables(
    spark, store
):
    catalog.create_database(spark, "sandbox")
    catalog.create_table_as(spark.range(3), "sandbox.numbers", store)
    catalog.create_table_as(
        spark.table("sandbox.numbers").where("id > 0"), "sandbox.numbers", store
    )
    assert_same_rows(
        catalog.load_database_tables(spark, "sandbox")["numbers"], [(1,), (2,)]
    )

    spark.range(1).write.saveAsTable("sandbox.managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_table(spark, "sandbox.managed")


def test_table_function_is_dropped_on_context_exit(spark, table):
    df = table("name string, x int", [("it's", 1), ("IT'S", 2), (None, 3)])
    with catalog.table_function("by_name", df, {"wanted": "name"}):
        actual = spark.sql("SELECT x FROM by_name(?)", args=["it's"])
    assert_same_rows(actual, [(1,)])
    assert not spark.catalog.functionExists("by_name")


def test_schema_inference_detects_bigint_double_and_string(spark, table, tmp_path):
    rows = [
        (1, 1.0, "true", "2020-01-01", None),
        (2**40, 0.1, "FALSE", "2020-01-02", None),
    ]
    df = table(
        "whole bigint, fraction double, flag string, day string, empty string", rows
    )
    write_delimited(df.repartition(2), str(tmp_path / "files"))
    loaded = read_delimited(spark, str(tmp_path / "files"))
    assert loaded.dtypes == df.dtypes
    assert_same_rows(loaded, rows)


@pytest.mark.parametrize("separator", [",", "\t"])
def test_strings_round_trip_through_delimited_files(spark, table, tmp_path, separator):
    # Synthetic strings that delimited formats tend to corrupt.
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        '"',
        '""',
        "\\",
        '\\"',
        "\0",
        "\ufeff",
        "#",
        "NULL",
        "t",
    ]
    rows = [(text, "007", text) for text in texts]
    write_delimited(
        table("t string, code string, u string", rows), str(tmp_path / "f"), separator
    )
    loaded = read_delimited(
        spark, str(tmp_path / "f"), separator=separator, texts=["code"]
    )
    assert_same_rows(loaded, rows)


@pytest.mark.parametrize("schema", ["id int, note string", None])
def test_large_file_is_split_when_read_with_multiline_file(spark, tmp_path, schema):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    (tmp_path / "large.csv").write_text(
        "id,note\n" + "".join(f'{i},"a,""b"\n' for i in range(9_000))
    )
    (tmp_path / "with break.csv").write_text('id,note\n-1,"a\nb"\n')
    loaded = read_delimited(session, str(tmp_path), schema)
    assert_same_rows(loaded, [(-1, "a\nb"), *((i, 'a,"b') for i in range(9_000))])
    assert loaded.where("id >= 0").select(F.spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_file_with_quoted_newlines_and_unescaped_quotes_is_split(
    spark, tmp_path, end
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Synthetic (raw, parsed) field pairs covering quoting edge cases.
    notes = [
        ('5"', '5"'),
        ('"a\n\n""b"",\nc"', 'a\n\n"b",\nc'),
        ('"\n"', "\n"),
        ("", None),
    ] * 900
    lines = ["id,note", *(f"{i},{raw}" for i, (raw, _) in enumerate(notes))]
    (tmp_path / "large.csv").write_bytes(end.join(lines).encode())
    loaded = read_delimited(session, str(tmp_path), "id int, note string")
    rows = loaded.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, parsed) for i, (_, parsed) in enumerate(notes)
    ]
    assert len({row.task for row in rows}) > 4


def test_read_lines_returns_data_lines_verbatim(spark, tmp_path):
    lines = [line for line in MALFORMED_LINES if line and line.strip()]
    (tmp_path / "a.csv").write_text("\n".join(["some,header", *lines, "", "  "]))
    (tmp_path / "b.csv").write_text("\r\n".join(["other header", *lines]))
    assert_same_rows(read_lines(spark, str(tmp_path)), zip(2 * lines))


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    assert TableStore(spark).root.startswith(checkpoint_dir)
    runtime.materialize(spark.range(1))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(runtime.collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="more than 4 rows"):
        runtime.collect_at_most(spark.range(5), 4, "rows")
