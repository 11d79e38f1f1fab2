"""Tests for the LLM corpus queries and pipeline on the provided datasets."""

from __future__ import annotations

import hashlib
import zlib

import pytest

import corpus_pipeline
from statloom.llm import queries
from statloom.plans import get_reference_sql
from statloom.sources.store import TableStore
from tests.llm.corpus import TextGenerator, collect_sorted_by_id, documents
from tests.llm.test_dedup import reference_substring_dedup
from tests.llm.test_filters import plain_counts
from tests.llm.test_scanning import reference_core_spans
from tests.support import assert_same_rows, get_data_dir, read_pandas, run_sql


@pytest.fixture(scope="module")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_pandas(small_dir, "documents").sort_values("doc_id").text.tolist()


def test_near_duplicates_match_reference_sql(spark, medium_dir):
    query = queries.near_duplicate_components
    assert_same_rows(
        query(spark, medium_dir), run_sql(medium_dir, get_reference_sql(query))
    )


def test_quality_verdict_counts_match_reference(spark, small_dir, texts):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, small_dir))
    assert [tuple(row[1:7]) for row in rows] == list(map(plain_counts, texts))


def test_pii_spans_match_reference(spark, small_dir, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data(spark, small_dir)),
        texts,
        strict=True,
    ):
        spans = reference_core_spans(text)
        formatted_spans = [
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        ]
        pii_types = [pii_type for pii_type, _, _ in spans]
        assert list(row[1:5]) == [
            pii_types.count(pii_type) for pii_type in ("email", "ip", "card", "phone")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_substring_dedup_matches_reference(spark, small_dir, texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for text, (spans, deduplicated) in zip(
            texts, reference_substring_dedup(texts, 200)
        )
    ]
    rows = collect_sorted_by_id(queries.repeated_byte_removals(spark, small_dir))
    assert [tuple(row[1:]) for row in rows] == expected


def test_flags_documents_containing_full_benchmark_items(spark, medium_dir):
    docs = read_pandas(medium_dir, "documents")
    items = read_pandas(medium_dir, "benchmark").text
    leaked_ids = {
        doc.doc_id
        for doc in docs.itertuples()
        if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, medium_dir).collect()
        if row.contaminated
    }
    assert (
        leaked_ids
        and leaked_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(leaked_ids)
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_predictions_stay_accurate_when_held_out_labels_are_flipped(
    spark, tmp_path, query, label, folds, fold
):
    data_dir = get_data_dir("sf0.1")
    y_true = read_pandas(data_dir, "labels").set_index("doc_id")[label]
    held_out = y_true.index.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    y_true.where(~held_out, 1 - y_true).reset_index().to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores = query(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    assert (scores.held_out[y_true.index] == held_out).all()
    assert (scores.predicted[y_true.index] == y_true)[held_out].mean() > 0.97


def test_pipeline_applies_every_stage(spark, table, tmp_path):
    generator = TextGenerator()
    clean_texts = [f"{generator.text(80)}\n{generator.text(80)}" for _ in range(40)]
    benchmark_item = generator.text(30)
    unique_text = generator.text(50)
    near_duplicate = f"changed {clean_texts[2]} changed"
    dirty_texts = [
        "too short",
        clean_texts[0],
        f"{unique_text}\n{clean_texts[1]}",
        near_duplicate,
        f"{generator.text(40)} {benchmark_item}",
    ]
    docs = documents(table, clean_texts + dirty_texts, ["a", "b", "c"] * 15)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table("item_id long, text string", [(0, benchmark_item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    mixed_rows = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    store = TableStore(spark, f"{tmp_path}/out")
    stage_outputs = [
        collect_sorted_by_id(store.read(name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [[row.doc_id for row in rows[40:]] for rows in stage_outputs] == [
        [41, 42, 43, 44],
        [42, 43, 44],
        [42, 44],
        [42],
    ]
    assert all(list(rows[0].__fields__) == docs.columns for rows in stage_outputs)
    assert [row.text for row in stage_outputs[-1]] == [*clean_texts, unique_text]
    word_counts = [
        sum(len(row.text.split()) for row in mixed_rows if row.source == source)
        for source in "abc"
    ]
    assert word_counts == pytest.approx(
        [6_450 * weight / 6 for weight in (1, 2, 3)], abs=81
    )
