"""Tests for lookup joins: broadcast thresholds and salting to mitigate data skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statloom.operators import joins
from statloom.plans import get_reference_sql
from tests.support import physical_plan


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE skew handling disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_with_duplicate_rows(unaided, hot_key):
    skewed_df = unaided.range(300_000, numPartitions=64).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS k"
    )
    lookup_df = unaided.range(1_000).selectExpr("int(nullif(id, 0)) AS k", "1 AS found")
    joined_df = joins.salted_join(skewed_df, lookup_df, ["k"], "left")
    counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("found"))
        .collect()
    )
    _, partition_sizes, match_counts = zip(*counts)
    assert (sum(partition_sizes), sum(match_counts)) == (300_000, 150_500)
    assert max(partition_sizes) < 300_000 / 4


def test_join_stored_broadcasts_only_small_tables(unaided, tmp_path, monkeypatch):
    path = str(tmp_path / "with space")
    unaided.range(5).selectExpr("id", "string(id) AS name").write.parquet(path)
    df = unaided.range(9)
    lookup_df = unaided.read.parquet(path)
    assert "Broadcast" in physical_plan(joins.join_stored(df, lookup_df, "id"))
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 100)
    assert "Broadcast" not in physical_plan(joins.join_stored(df, lookup_df, "id"))
