"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the full output of the previous one, and all but the last preserve the
``documents`` schema. Handling of nulls, empty texts, ties and duplicate rows is documented on the
operator each stage calls. Empty input yields empty output, and extra columns pass through.

    spark-submit corpus_pipeline.py /data/tables /data/training-mix
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from statloom.llm.decontamination import drop_contaminated
from statloom.llm.jaccard import drop_near_duplicates
from statloom.llm.line_dedup import drop_repeated_lines
from statloom.llm.mixing import cyclic_weights, plan_mix
from statloom.llm.quality_rules import drop_low_quality
from statloom.session import get_or_create_session
from statloom.sources.store import TableStore
from statloom.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents (including null or empty ones) and mostly low-quality sources."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks seen in an earlier document, and drop documents that end up empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 1, 2, 3, 1, ... and add an ``epoch`` column."""
    return plan_mix(docs, cyclic_weights(docs)).resample(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    Outputs go to ``output_dir``, or to a new shared directory if it is not given.
    """
    store = TableStore(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.replace(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder that receives the result of each stage"
    )
    arguments = parser.parse_args()
    run(get_or_create_session(), arguments.data_dir, arguments.output_dir).groupBy(
        "source"
    ).count().show()
