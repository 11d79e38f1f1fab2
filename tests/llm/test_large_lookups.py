"""Tests that lookups too large to broadcast return the same rows and shuffle little text."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statloom.llm import frames
from statloom.llm.decontamination import drop_contaminated, flag_contamination
from statloom.llm.jaccard import drop_near_duplicates, group_near_duplicates
from statloom.llm.line_dedup import drop_repeated_lines
from statloom.llm.mixing import cyclic_weights, plan_mix
from statloom.llm.quality_rules import drop_low_quality, judge_documents
from statloom.sources.tables import literal_table
from tests.llm.corpus import DOCUMENT_SCHEMA, TextGenerator
from tests.support import physical_plan

text_generator = TextGenerator()
ORIGINAL = text_generator.text(200)
LEAKED = text_generator.text(30)
ROWS = [
    (doc_id, text, "en", source, text and len(text) or 0)
    for doc_id, text, source in [
        (0, ORIGINAL, "good"),
        (0, ORIGINAL, "good"),
        (1, ORIGINAL, "good"),
        (2, text_generator.edited(ORIGINAL, 1), "good"),
        (3, LEAKED, None),
        (4, None, None),
        (5, text_generator.text(50), "junk"),
        *((doc_id, text_generator.text(3), "junk") for doc_id in range(6, 30)),
    ]
]


def make_benchmark(docs):
    return literal_table(docs.sparkSession, [(0, LEAKED)], "item_id long, text string")


# Report name -> (callable, result columns).
REPORTS = {
    "contamination": (
        lambda docs: flag_contamination(docs, make_benchmark(docs)),
        ["item_id"],
    ),
    "rules": (judge_documents, ["n_words", "kept"]),
    "mixing": (
        lambda docs: plan_mix(docs, cyclic_weights(docs)).assign(docs),
        ["taken"],
    ),
    "jaccard": (group_near_duplicates, ["n_shingles", "component_id"]),
}
# Filter name -> (callable, IDs of the rows it should drop).
FILTERS = {
    "contamination": (lambda docs: drop_contaminated(docs, make_benchmark(docs)), [3]),
    "rules": (drop_low_quality, range(4, 30)),
    "lines": (drop_repeated_lines, [1]),
    "jaccard": (drop_near_duplicates, [0, 1, 2]),
}


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lookups") / "documents")
    literal_table(spark, ROWS, DOCUMENT_SCHEMA).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def large_results(monkeypatch):
    """Make every lookup table appear to exceed the broadcast threshold."""
    original_look_up = frames.SizedFrame.look_up

    def look_up_without_broadcast(table, *args, **kwargs):
        return original_look_up(
            table._replace(size=frames.BROADCAST_BYTES + 1), *args, **kwargs
        )

    monkeypatch.setattr(frames.SizedFrame, "look_up", look_up_without_broadcast)


@pytest.mark.parametrize("name", REPORTS)
def test_report_joins_results_without_shuffling_text(docs, large_results, name):
    build_report, columns = REPORTS[name]
    plan = physical_plan(build_report(docs).select("doc_id", *columns))
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    id_alias, text_alias = (
        f"c{docs.columns.index(column)}#" for column in ("doc_id", "text")
    )
    assert any(id_alias in inputs for inputs in exchange_inputs)
    assert not any(
        text_alias in inputs or "text#" in inputs for inputs in exchange_inputs
    )


@pytest.mark.parametrize("name", FILTERS)
def test_filter_retains_expected_rows_when_most_bypass_shuffle(
    docs, large_results, name
):
    apply_filter, dropped_ids = FILTERS[name]
    filtered_df = apply_filter(docs)
    assert "LeftAnti" in physical_plan(filtered_df)
    row_counts = Counter(map(tuple, filtered_df.collect()))
    assert row_counts <= Counter(ROWS)
    assert sorted(row[0] for row in (Counter(ROWS) - row_counts).elements()) == list(
        dropped_ids
    )


def test_unmatched_rows_are_filtered_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "salted_join", lambda df, *_: df)
    lookup = frames.SizedFrame.of(spark.range(0, 100_000, 100))
    shuffled_ids = {
        row.id for row in lookup.picked_from(spark.range(100_000), "id").collect()
    }
    assert shuffled_ids >= set(range(0, 100_000, 100)) and len(shuffled_ids) < 3_000


@pytest.mark.parametrize(
    ("filter_words", "expected"),
    [(frames.FILTER_WORDS, range(1_000, 3_000)), (8, [100_000])],
)
def test_sparse_lookup_prefilters_rows_unless_filter_would_saturate(
    spark, monkeypatch, filter_words, expected
):
    shuffled_counts = []
    original_join = frames.salted_join

    def count_and_join(df, *args):
        shuffled_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(frames, "salted_join", count_and_join)
    lookup = frames.SizedFrame.of(spark.range(0, 100_000, 100))
    joined_df, match_col = lookup.look_up(
        spark.range(100_000), F.col("id"), sparse=True
    )
    rows = sorted(map(tuple, joined_df.select("id", match_col.id).collect()))
    assert rows == [(key, None if key % 100 else key) for key in range(100_000)]
    assert shuffled_counts[0] in expected
