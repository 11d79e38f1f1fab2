"""Tests for every operator and stage on nulls, empty or long text, duplicates and name clashes."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from statloom.llm.decontamination import flag_contamination
from statloom.llm.jaccard import group_near_duplicates
from statloom.llm.line_dedup import deduplicate_lines
from statloom.llm.mixing import cyclic_weights, plan_mix
from statloom.llm.pii import detect_pii
from statloom.llm.quality_model import fit_quality_model
from statloom.llm.quality_rules import judge_documents
from statloom.llm.substring_dedup import remove_repeated_substrings
from statloom.llm.tokens import count_tokens
from statloom.llm.toxicity import fit_toxicity_model
from statloom.runtime import parallel_map
from statloom.sources.tables import literal_table, read_table
from tests.llm.corpus import DOCUMENT_SCHEMA, TextGenerator

# These names collide with the operators' output and internal columns.
EXTRA_COLUMNS = (
    "digest key found node _salt _found _record _counts _size _place _draw".split()
)
EXTRA_COLUMNS += ["kept", "score", "size", "epoch"]
SCHEMA = ", ".join(
    [
        DOCUMENT_SCHEMA,
        "`odd.name` string",
        *(f"{name} string" for name in EXTRA_COLUMNS),
    ]
)

text_generator = TextGenerator()
LONG, TWICE, NO_ID, LEAKED = (
    text_generator.text(n_words) for n_words in (60_000, 80, 70, 30)
)
ROWS = [
    (*row, *["extra"] * (len(EXTRA_COLUMNS) + 1))
    for row in [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \n\t", "en", "a", 3),
        (4, LONG, "en", "b", len(LONG)),
        (5, TWICE, None, "b", None),
        (5, TWICE, None, "b", None),
        (None, NO_ID, "en", None, len(NO_ID)),
        (7, LEAKED, "en", "b", len(LEAKED)),
    ]
]


def make_labels(docs):
    return literal_table(
        docs.sparkSession, [(4, 1), (4, 1), (5, None), (None, 0)], "doc_id long, y int"
    )


# Operator name -> (callable, result column, expected values in ROWS order).
OPERATORS = {
    "contamination": (
        lambda docs, data_dir: flag_contamination(
            docs, read_table(docs.sparkSession, data_dir, "benchmark")
        ),
        "contaminated",
        [False] * 7 + [True],
    ),
    "rules": (lambda docs, _: judge_documents(docs), "kept", [False] * 3 + [True] * 5),
    "personal_data": (
        lambda docs, _: detect_pii(docs),
        "redacted",
        [row[1] or "" for row in ROWS],
    ),
    "toxicity": (
        lambda docs, _: fit_toxicity_model(docs, make_labels(docs), "y").score(docs),
        "score",
        [pytest.approx(2 / 3)] * 8,
    ),
    "mixing": (
        lambda docs, _: plan_mix(docs, cyclic_weights(docs)).assign(docs),
        "copies",
        [0, 0, 0, 1, None, None, 3, None],
    ),
    "jaccard": (
        lambda docs, _: group_near_duplicates(docs),
        "component_size",
        [1, 1, 1, 1, 2, 2, 1, 1],
    ),
    "lines": (lambda docs, _: deduplicate_lines(docs), "n_removed_lines", [0] * 8),
    "substrings": (
        lambda docs, _: remove_repeated_substrings(docs),
        "kept_text",
        ["", "", " \n\t", LONG, "", "", NO_ID, LEAKED],
    ),
    "quality": (
        lambda docs, _: fit_quality_model(docs, make_labels(docs), "y").score(docs),
        "score",
        [pytest.approx(2 / 3)] * 8,
    ),
    "tokens": (lambda docs, _: count_tokens(docs), "n_tokens", [0, 0, 3] + [None] * 5),
}
# IDs from ROWS that each filter stage should retain.
EXPECTED_RETAINED_IDS = {
    "quality_rules": [4, 5, 5, None, 7],
    "line_dedup": [1, 2, 3, 4, 5, 5, None, 7],
    "near_duplicates": [1, 2, 3, 4, 5, None, 7],
    "decontamination": [1, 2, 3, 4, 5, 5, None],
}


@pytest.fixture(scope="module")
def run_all(spark, tmp_path_factory):
    """Return a function that runs every operator and stage in parallel and collects the output."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    items = [(None, LEAKED), (None, LEAKED), (1, None), (2, "")]
    benchmark = literal_table(spark, items, "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    steps = {name: operator for name, (operator, _, _) in OPERATORS.items()}
    for name, stage in corpus_pipeline.STAGES:
        steps[name] = lambda docs, data_dir, stage=stage: stage(spark, docs, data_dir)

    def run(rows):
        docs = literal_table(spark, rows, SCHEMA).coalesce(2)
        results = parallel_map(
            spark, lambda step: step(docs, data_dir).collect(), steps.values()
        )
        return dict(zip(steps, results))

    return run


@pytest.fixture(scope="module")
def results(run_all):
    return run_all(ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_every_row_with_expected_result(results, name):
    _, column, expected = OPERATORS[name]
    input_ids = [row[0] for row in ROWS]
    rows = sorted(results[name], key=lambda row: input_ids.index(row.doc_id))
    assert [tuple(row[:16]) for row in rows] == [row[:16] for row in ROWS]
    assert len(set(rows[0].__fields__)) == len(rows[0].__fields__)
    assert rows[4] == rows[5]
    for row, expected_value in zip(rows, expected, strict=True):
        assert (
            row[column] is not None
            if expected_value is None
            else row[column] == expected_value
        )


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_filter_stage_leaves_retained_rows_unchanged(results, name):
    assert Counter(row.doc_id for row in results[name]) == Counter(
        EXPECTED_RETAINED_IDS[name]
    )
    assert set(map(tuple, results[name])) <= set(ROWS)


def test_mixing_stage_assigns_epochs_to_upsampled_rows(results):
    assert sorted(row.epoch for row in results["source_mix"] if row.doc_id is None) == [
        0,
        1,
        2,
    ]
    assert not {1, 2, 3} & {row.doc_id for row in results["source_mix"]}


def test_empty_input_produces_empty_output(run_all):
    assert not any(run_all([]).values())
