"""Tests for the toxicity and quality classifiers, training sampling and per-language thresholds."""

from __future__ import annotations

import numpy as np
import pytest

from statloom.llm.learning import LabelledSample, collect_training_sample
from statloom.llm.quality_model import CHUNK_BYTES, chunk_texts, train_byte_network
from statloom.llm.toxicity import (
    flag_toxic,
    tune_language_thresholds,
    train_word_network,
)
from tests.llm.corpus import TextGenerator, documents


def make_sample(make_text, count):
    labels = np.arange(count) % 3 == 0
    return LabelledSample(
        [make_text(label).encode() for label in labels], labels.astype(np.float32)
    )


def accuracy(model, sample):
    return np.mean((model.probabilities(sample.texts) >= 0.5) == sample.labels)


def test_word_network_learns_toxic_phrase_of_benign_words():
    generator = TextGenerator(vocabulary=60)

    def make_text(is_toxic):
        # "grim turnip" is a placeholder for a toxic phrase.
        gap = "" if is_toxic else generator.text(4)
        return (
            f"{generator.text(8)} grim {gap} turnip {generator.text(8 + 4 * is_toxic)}"
        )

    model = train_word_network(make_sample(make_text, 900))
    assert accuracy(model, make_sample(make_text, 300)) > 0.97


def test_word_network_detects_toxic_word_anywhere_in_long_text():
    generator = TextGenerator(vocabulary=300)
    # "blorg" is a placeholder for a toxic word.
    model = train_word_network(
        make_sample(
            lambda is_toxic: generator.text(40) + " blorg" * int(is_toxic), 300
        ),
        steps=200,
    )
    filler = generator.text(30_000)
    texts = [
        text.encode() for text in (filler, f"{filler} BLORG!", "", f"Blorg, {filler}")
    ]
    scores = model.probabilities(texts)
    assert (scores >= 0.5).tolist() == [False, True, False, True]
    assert scores == pytest.approx(
        [model.probabilities([text])[0] for text in texts], abs=1e-6
    )


def test_word_network_generalizes_to_unseen_word_forms():
    generator = TextGenerator(vocabulary=300)

    def make_text(is_toxic):
        # "schnork" is a placeholder for a toxic stem. Every suffix is unique.
        stem = "schnork" if is_toxic else "plimber"
        return f"{generator.text(20)} {stem}{generator.random.getrandbits(40):x} {generator.text(20)}"

    model = train_word_network(make_sample(make_text, 300), steps=200)
    assert accuracy(model, make_sample(make_text, 150)) > 0.97


def test_byte_network_detects_noise_at_end_of_long_text():
    generator = TextGenerator()

    def make_text(is_clean):
        # Simulate low-quality text by inserting symbols between words.
        suffix = generator.text(20).replace(" ", " " if is_clean else "### ")
        return f"{generator.text(generator.random.randint(10, 200))} {suffix}"

    model = train_byte_network(make_sample(make_text, 300), steps=200)
    assert accuracy(model, make_sample(make_text, 150)) > 0.97
    filler = generator.text(5_000)
    p_clean, p_noisy = model.probabilities(
        [filler.encode(), (filler + make_text(False)).encode()]
    )
    assert p_noisy < 0.5 < p_clean


def test_byte_network_gradients_match_finite_differences():
    generator = TextGenerator()
    sample = make_sample(lambda _: generator.text(50), 6)
    model = train_byte_network(sample, steps=3)
    model.weights.update(
        {name: array.astype(float) for name, array in model.weights.items()}
    )

    def loss():
        return -np.mean(
            np.log(np.abs(1 - sample.labels - model.probabilities(sample.texts)))
        )

    for name, gradient in model.gradients(sample.texts, sample.labels).items():
        delta = 1e-7 * np.sign(gradient)
        base_loss = loss()
        model.weights[name] += delta
        assert loss() - base_loss == pytest.approx(
            np.sum(delta * gradient), rel=1e-3
        ), name
        model.weights[name] -= delta


@pytest.mark.parametrize("size", [CHUNK_BYTES, CHUNK_BYTES + 1, 1_000])
def test_chunks_cover_every_sliding_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunks = [chunk.tobytes() for chunk in chunk_texts([text]).values]
    assert all(any(text[i : i + 8] in chunk for chunk in chunks) for i in range(size))


def test_training_sample_is_bounded_and_independent_of_partitioning(table):
    texts = [f"text {i:03}" for i in range(100)] + ["x" * 1_000]
    docs = documents(table, texts)
    labels = table("doc_id long, y int", [(i, i % 2) for i in range(150)])
    sample = collect_training_sample(docs, labels, "y", max_rows=101, max_bytes=240)
    assert len(sample.texts) == 30
    assert [int(text[-3:]) % 2 for text in sample.texts] == sample.labels.tolist()
    subset = collect_training_sample(
        docs.repartition(7), labels, "y", max_rows=10, max_bytes=240
    )
    assert (
        9 <= len(subset.texts) <= 10
        and subset.texts == sample.texts[: len(subset.texts)]
    )


def test_per_language_thresholds_separate_classes(table):
    specs = {
        "de": (0.1, 0.3, 20),
        "fr": (0.7, 0.9, 20),
        None: (0.2, 0.8, 20),
        "rare": (0.1, 0.3, 2),
    }
    rows = [
        (lang, spec[label], label)
        for lang, spec in specs.items()
        for label in (0, 1) * spec[2]
    ]
    scored_df = table(
        "doc_id long, lang string, score double, toxic int",
        [(i, *row) for i, row in enumerate(rows)],
    )
    flagged = flag_toxic(
        scored_df, tune_language_thresholds(scored_df, scored_df)
    ).collect()
    assert {row.lang: row.threshold for row in flagged} == {
        "de": 0.3,
        "fr": 0.701,
        None: 0.5,
        "rare": 0.5,
    }
    assert all(row.flagged == row.toxic for row in flagged if row.lang != "rare")
