"""Tests for quality rules, decontamination and source mixing against brute-force references."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex

from statloom.llm import frames
from statloom.llm.decontamination import SpacedSeeds, flag_contamination
from statloom.llm.mixing import cyclic_weights, plan_mix
from statloom.llm.quality_rules import extract_domain, fit_beta_prior, judge_documents
from tests.llm.corpus import TextGenerator, collect_sorted_by_id, documents, tokenize
from tests.support import physical_plan


def plain_counts(text):
    words = tokenize(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_quality_metrics_match_brute_force(table):
    generator = TextGenerator()
    fragments = [
        "a b c ",
        "é€😀",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "#<",
        "x\n",
        "a b c d e ",
    ]
    texts = ["".join(generator.random.choices(fragments, k=n % 40)) for n in range(300)]
    text_at_threshold = (
        "p q r s t " + " ".join(f"w{i}" for i in range(40)) + " p q r s t"
    )
    texts += [None, text_at_threshold, generator.text(500)]
    rows = collect_sorted_by_id(judge_documents(documents(table, texts)))
    cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [tuple(row[col] for col in cols) for row in rows] == list(
        map(plain_counts, texts)
    )
    assert not rows[-2].base_failed and not any(
        row.kept for row in rows if row.base_failed
    )


def test_rejects_host_only_with_sufficient_evidence(table):
    generator = TextGenerator()
    hosts = {f"good{i}": (38, 2) for i in range(30)} | {
        "spam": (4, 36),
        "tiny": (1, 2),
        None: (1, 20),
    }
    sources = [host for host, counts in hosts.items() for _ in range(sum(counts))]
    texts = [
        t
        for good, bad in hosts.values()
        for t in [generator.text(30)] * good + ["$$$"] * bad
    ]
    rows = judge_documents(documents(table, texts, sources)).collect()
    assert {row.source for row in rows if row.host_rejected} == {"spam"}
    assert {row.source for row in rows if row.kept} == hosts.keys() - {"spam"}
    assert {row.failed_rules for row in rows} == {"", "too_short,symbols"}


def test_beta_prior_recovers_host_failure_rate_distribution(table):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 80, 5_000)
    n_failed = rng.binomial(n_docs, rng.beta(2, 8, len(n_docs)))
    hosts_df = table(
        "n_docs long, n_failed long", zip(n_docs.tolist(), n_failed.tolist())
    )
    assert fit_beta_prior(hosts_df, 1, 1e6) == pytest.approx((2, 8), rel=0.1)


def test_extracts_domain_from_url(table):
    urls = table(
        "url string", [("https://WWW.Example.org:80/a?b",), ("not a url",), (None,)]
    )
    domains = [domain for (domain,) in urls.select(extract_domain("url")).collect()]
    assert domains == ["example.org", None, None]


def overlaps(text, item):
    words, item_words = (
        regex.findall(r"[\p{L}\p{N}]+", s.lower()) for s in (text, item)
    )
    for shift in range(-len(item_words), len(words)):
        matches = [
            0 <= shift + i < len(words) and words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        max_matches = max(sum(matches[i : i + 13]) for i in range(len(matches)))
        if len(item_words) >= 7 and max_matches >= min(11, len(item_words)):
            return True
    return False


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    generator = TextGenerator()
    items = [generator.text(n_words) for n_words in (13, 30, 8, 4)]
    texts = [
        " ".join(
            "other" if i in changed else word for i, word in enumerate(items[0].split())
        )
        for changed in [*combinations(range(13), 2), (0, 1, 2), (3, 6, 9)]
    ]
    texts += [
        f"{generator.text(n % 7)} {generator.edited(items[n % 4], n % 11)} {generator.text(n % 5)}"
        for n in range(120)
    ]
    texts.append(
        f"{generator.text(20)} {items[1].upper().replace(' ', ',\n')} {generator.text(20)}"
    )
    flagged_df = flag_contamination(
        documents(table, texts), table("item_id long, text string", enumerate(items))
    )
    rows = collect_sorted_by_id(flagged_df)
    expected = [
        min((i for i, item in enumerate(items) if overlaps(text, item)), default=None)
        for text in texts
    ]
    assert [row.item_id for row in rows] == expected
    assert [row.contaminated for row in rows[:80]] == [True] * 78 + [False] * 2
    assert (rows[0].n_overlap_words, rows[-1].n_overlap_words) == (11, 30)
    assert "Python" not in physical_plan(flagged_df)


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))


def test_mix_meets_capped_targets_and_smaller_budget_is_subset(table):
    generator = TextGenerator()
    row_counts = {"Z": 3_000, "a": 600, "b": 20, "é": 500, "wordless": 0, None: 90}
    sources = [source for source, count in row_counts.items() for _ in range(count)] + [
        "wordless"
    ]
    texts = [generator.text(generator.random.randint(1, 20)) for _ in sources[:-1]] + [
        None
    ]
    docs = documents(table, texts, sources)
    mix = plan_mix(docs, cyclic_weights(docs), shares=(1.0, 0.3))
    full = collect_sorted_by_id(mix.assign(docs))
    subset = collect_sorted_by_id(mix.assign(docs, 0.3))

    sizes, sampled_sizes = Counter(), Counter()
    for row, text in zip(full, texts):
        assert row.size == len(tokenize(text))
        assert row.taken == row.copies * row.size <= 3 * row.size
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = {"Z": 1, "a": 2, "b": 3, "wordless": 1, "é": 2, None: 3}
    low, high = 0.0, float(sizes.total())
    for _ in range(80):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weight, 3 * sizes[source])
            for source, weight in weights.items()
        }
        low, high = (
            (scale, high) if sum(targets.values()) < sizes.total() else (low, scale)
        )
    assert {row.source: row.target for row in full} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= 10.5
        for source, target in targets.items()
    )
    assert all(small.copies <= large.copies for small, large in zip(subset, full))
    assert sum(row.taken for row in subset) == pytest.approx(
        0.3 * sizes.total(), abs=60
    )

    shuffled_df = docs.repartition(5)
    resampled = (
        plan_mix(shuffled_df, cyclic_weights(shuffled_df))
        .resample(shuffled_df)
        .collect()
    )
    assert Counter(row.doc_id for row in resampled) == Counter(
        {row.doc_id: row.copies for row in full}
    )
