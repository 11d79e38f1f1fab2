"""k-nearest-neighbour search and classification of test rows against training rows.

Rows with identical features are deduplicated into one weighted point, so duplicates add no search
cost. Keys must be unique integers and features must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.hashing import random_bucket
from statloom.models.neighbour_search import find_nearest_points
from statloom.operators.joins import salted_join
from statloom.operators.ranking import top_k_per_group
from statloom.runtime import materialize

# The rows of a heavily duplicated point are joined back in batches of about this size.
COPIES_PER_BATCH = 100


def nearest_neighbours(
    test_df: DataFrame, train_df: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest training rows for each test row.

    The result has the key, ``neighbour_id``, ``distance`` and the rank in ``place``. Equidistant
    rows share a rank, and all rows tied at the k-th distance are kept.
    """
    queries = _query_points(test_df, key, features)
    points = _points(train_df, key, features)
    matches = find_nearest_points(queries, points, features, k)
    num_batches = F.ceil(F.col("weight") / COPIES_PER_BATCH).cast("int")
    neighbours = _members(train_df, points, key, features).select(
        "tag",
        random_bucket(num_batches, 1, key).alias("batch"),
        F.col(key).alias("neighbour_id"),
    )
    test_matches = materialize(
        _join_to_test_rows(matches, test_df.select(key, *features), queries, features)
    )
    exploded = test_matches.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), num_batches - 1))
    )
    joined = salted_join(exploded, neighbours, ["tag", "batch"])
    return joined.select(
        key, "neighbour_id", "distance", F.expr("int(nearer + 1) AS place")
    )


def approximate_neighbours(
    test_df: DataFrame,
    train_df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    reach: float = 0.6,
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per test row, ranked by exact ``distance``, then ID.

    In high dimensions, most cells that an exact search must probe barely overlap the search radius
    and rarely contain a neighbour. Cells beyond ``reach`` times the radius are skipped.
    """
    queries = _query_points(test_df, key, features)
    points = _points(train_df, key, features)
    matches = materialize(find_nearest_points(queries, points, features, k, reach))
    lowest_ids = top_k_per_group(
        _members(train_df, points, key, features), ["tag"], [key], k
    )
    candidates = salted_join(
        matches, lowest_ids.select("tag", F.col(key).alias("neighbour_id")), ["tag"]
    )
    nearest = top_k_per_group(candidates, ["query"], ["distance", "neighbour_id"], k)
    test_matches = _join_to_test_rows(nearest, test_df, queries, features)
    return test_matches.select(key, "place", "neighbour_id", "distance")


def classify_by_neighbours(
    test_df: DataFrame,
    train_df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    classes: Sequence,
    k: int,
    winner_only: bool = False,
) -> DataFrame:
    """Classify each test row by a vote of its ``k`` nearest training rows, including distance ties.

    Adds the ``predicted`` class, its ``votes``, the number of ``neighbours`` and their ``radius``.
    Tied votes are broken by the order of ``classes``. Rows with no neighbours get counts of 0 and
    nulls elsewhere. With ``winner_only``, the prediction is the same but only ``predicted`` is
    added, which is much cheaper for a large ``k``.
    """
    class_array = F.lit(list(classes)).cast(f"array<{dict(train_df.dtypes)[target]}>")
    class_index = (F.array_position(class_array, F.col(target)) - 1).alias("tag")
    points = materialize(
        train_df.groupBy(class_index, *features).agg(F.count("*").alias("weight"))
    )
    queries = _query_points(test_df, key, features)
    neighbours = find_nearest_points(
        queries, points, features, k, pool_tags=len(classes), winner_only=winner_only
    )
    vote_counts = neighbours.groupBy("query", "tag").agg(
        F.sum("weight").alias("votes"), F.max("distance").alias("radius")
    )
    predicted_index = F.min_by("tag", F.struct(-F.col("votes"), "tag"))
    predictions = vote_counts.groupBy("query").agg(
        F.get(class_array, predicted_index.cast("int")).alias("predicted"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("neighbours"),
        F.max("radius").alias("radius"),
    )
    classified = _join_to_test_rows(predictions, test_df, queries, features, "left")
    if winner_only:
        return classified.drop("votes", "neighbours", "radius")
    return classified.fillna(0, ["votes", "neighbours"])


def _points(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Deduplicate by ``features``, with the minimum key as ``tag`` and the row count as ``weight``."""
    tag = F.min(key).cast("bigint").alias("tag")
    return materialize(df.groupBy(*features).agg(tag, F.count("*").alias("weight")))


def _query_points(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    return _points(df, key, features).drop("weight").withColumnRenamed("tag", "query")


def _members(
    df: DataFrame, points: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Add the ``tag`` and ``weight`` of each row's point. Only duplicated points need a lookup."""
    joined = salted_join(
        df.select(key, *features), points.filter("weight > 1"), features, "left"
    )
    return joined.withColumn("tag", F.coalesce("tag", key)).fillna({"weight": 1})


def _join_to_test_rows(
    results: DataFrame,
    test_df: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join the results for each distinct query point back to all test rows with those features."""
    return salted_join(
        test_df, queries.join(results, "query").drop("query"), features, how
    )
