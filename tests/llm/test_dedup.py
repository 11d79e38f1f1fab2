"""Tests for Jaccard, line and substring deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import frames, jaccard
from statloom.llm.components import connected_components
from statloom.llm.jaccard import (
    SimilarityConfig,
    choose_required_matches,
    group_near_duplicates,
    find_similar_pairs,
)
from statloom.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from statloom.llm.patience import align, find_common_blocks
from statloom.llm.prefix_free import PrefixFreeParser
from statloom.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import TextGenerator, collect_sorted_by_id, documents
from tests.support import assert_same_rows


def reference_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            [low if label == high else label for label in roots]
            if low < high
            else roots
        )
    return roots


def reference_shingle_sets(texts, config):
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - config.width + 1, bool(words)))
        yield {tuple(words[i : i + config.width]) for i in starts}


def reference_similar_pairs(texts, config):
    return [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(
            enumerate(reference_shingle_sets(texts, config)), 2
        )
        if a and 100 * len(a & b) >= config.percent * len(a | b)
    ]


def reference_components(texts, config):
    roots = reference_component_roots(
        len(texts), (pair[:2] for pair in reference_similar_pairs(texts, config))
    )
    return list(zip(map(len, reference_shingle_sets(texts, config)), roots))


def test_similarity_join_finds_all_pairs(table):
    generator = TextGenerator()
    templates = [generator.text(n_words) for n_words in (30, 120, 400)]
    texts = [
        f"{generator.edited(templates[n % 3], n % 8)} {generator.text(1 + n % 11)}"
        for n in range(150)
    ]
    expected = reference_similar_pairs(texts, SimilarityConfig())
    assert len(expected) > 500
    assert_same_rows(
        find_similar_pairs(documents(table, [*texts, *texts[:9], None, ""])), expected
    )


def test_components_match_brute_force_near_threshold(table):
    generator = TextGenerator()
    template = generator.text(110)
    passage = generator.text(40)
    texts = [generator.edited(template, 1 + n % 5) for n in range(120)]
    texts += [f"{passage} {generator.text(n % 25)}" for n in range(60)]
    for _ in range(12):
        chain = [generator.text(generator.random.randint(20, 200))]
        for _ in range(6):
            chain.append(generator.edited(chain[-1], generator.random.randint(0, 4)))
        texts += chain
    # A Jaccard similarity of 3/4 is exactly at the threshold; 2/3 is below it.
    texts += ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"]
    texts += [
        None,
        "",
        " ",
        "x y",
        "X\tY",
        "x y z",
        "é",
        "É",
        *(generator.text(50) for _ in range(40)),
    ]
    generator.random.shuffle(texts)
    rows = collect_sorted_by_id(group_near_duplicates(documents(table, texts)))
    actual = [(row.n_shingles, row.component_id) for row in rows]
    assert actual == reference_components(texts, SimilarityConfig())
    sizes = Counter(row.component_id for row in rows)
    assert all(row.component_size == sizes[row.component_id] for row in rows)


def test_components_are_exact_with_broadcast_disabled_and_extra_hubs(
    table, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(jaccard, "PAIRS_PER_ENTRY", 0)
    monkeypatch.setattr(jaccard, "TEXTS_PER_HUB", 16)
    generator = TextGenerator(vocabulary=16)
    config = SimilarityConfig(percent=70, width=1)
    texts = [generator.text(generator.random.randint(1, 14)) for _ in range(150)]
    rows = collect_sorted_by_id(group_near_duplicates(documents(table, texts), config))
    actual = [(row.n_shingles, row.component_id) for row in rows]
    assert actual == reference_components(texts, config)


@pytest.mark.parametrize("crowd_from", [1, 4])
def test_finds_all_pairs_when_frequent_shingles_shorten_prefixes(
    table, monkeypatch, crowd_from
):
    monkeypatch.setattr(jaccard, "CROWD_FROM", crowd_from)
    generator = TextGenerator(vocabulary=60)
    templates = [generator.text(n_words) for n_words in (12, 25, 40)]
    texts = sorted(
        {
            f"{generator.edited(templates[n % 3], n % 4)} {generator.text(n % 7)}"
            for n in range(240)
        }
    )
    word_sets = [set(text.split()) for text in texts]
    expected = [
        (a, b)
        for a in range(len(word_sets))
        for b in range(a + 1, len(word_sets))
        if 100 * len(word_sets[a] & word_sets[b])
        >= 70 * len(word_sets[a] | word_sets[b])
    ]
    pairs = jaccard.find_similar_pairs(
        documents(table, texts), SimilarityConfig(percent=70, width=1)
    )
    assert (
        expected
        and sorted((row.doc_id, row.other_id) for row in pairs.collect()) == expected
    )


def test_near_misses_are_not_compared_with_every_member_of_large_component(
    table, monkeypatch
):
    candidate_dfs, original_fn = [], jaccard._meet_all

    def record_candidates(*args):
        candidate_dfs.append(original_fn(*args))
        return candidate_dfs[-1]

    def make_variant(extra_words: list[str]) -> str:
        word_ids = rng.sample(range(100), 100 - len(extra_words))
        return " ".join([*(f"word{word_id}" for word_id in word_ids), *extra_words])

    monkeypatch.setattr(jaccard, "_meet_all", record_candidates)
    rng = random.Random(0)
    config = SimilarityConfig(width=1)
    members = [make_variant([f"own{n}"]) for n in range(300)]
    # A match needs 86 shared words. A near miss has 85 template words and one from a single member.
    near_misses = [
        make_variant([f"own{n}", *(f"odd{n}x{i}" for i in range(14))])
        for n in range(60)
    ]
    rows = collect_sorted_by_id(
        group_near_duplicates(documents(table, members + near_misses), config)
    )
    actual = [(row.n_shingles, row.component_id) for row in rows]
    assert actual == reference_components(members + near_misses, config)
    assert len({row.component_id for row in rows}) > 1
    assert candidate_dfs[0].count() < len(members)


def test_prefix_extends_only_over_rare_shingles():
    assert choose_required_matches(np.ones(400), spare=100) > 10
    assert choose_required_matches(np.array([1] * 104 + [5_000] * 296), spare=100) == 4
    assert choose_required_matches(np.array([1] * 101 + [5_000] * 299), spare=100) == 1


def test_components_are_labelled_by_min_node_id_across_tasks(table):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[70], node) for node in nodes[71:150]),
    ]
    edges += zip(nodes[150::2], nodes[151::2])
    roots = dict(
        connected_components(
            table("a long, b long", edges), edges_per_task=70
        ).df.collect()
    )
    assert [roots.get(node, node) for node in range(200)] == reference_component_roots(
        200, edges
    )


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_alignment_is_common_subsequence(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:]))
    assert bool(matches) == bool(set(a) & set(b))


def test_unique_lines_anchor_alignment():
    assert find_common_blocks("xAB}}Cy", "zAB}}Cw") == [range(1, 6)]
    assert find_common_blocks("ABCD", "DABC") == [range(1, 4)]
    assert find_common_blocks("ABxCD", "ABCD") == [range(0, 2), range(2, 4)]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_removes_aligned_blocks_from_later_document(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    generator = TextGenerator()
    a, b, c, d, e, f, footer = (generator.text(12) for _ in range(7))
    passage = generator.text(60)
    unique_lines = [generator.text(12) for _ in range(60)]
    cases = [
        (f"{a}\n{b}\nYes.\n{c}", None),
        (f"{d}\n  {a}\r\n\n{b}\n\n{e}", f"{d}\n\n{e}"),
        (f"{a}\n{b}\nYes.\n{c}", ""),
        (f"{f}\nYes.", None),
        (f"{c}\n{e}\n", ""),
        (f"{unique_lines[0]}\n{footer}", None),
        *((f"{line}\n{footer}", line) for line in unique_lines[1:30]),
        (passage, None),
        *((f"{passage}\n{line}", line) for line in unique_lines[30:]),
    ]
    docs = documents(table, [text for text, _ in cases])
    expected = [text if deduped is None else deduped for text, deduped in cases]
    rows = collect_sorted_by_id(deduplicate_lines(docs))
    assert [row.kept_text for row in rows] == expected
    summary = [(row.n_lines, row.n_removed_lines, row.earlier_ids) for row in rows[:5]]
    assert summary == [(4, 0, []), (4, 2, [0]), (4, 4, [0]), (2, 0, []), (2, 2, [0, 1])]
    if broadcast_bytes:
        deduped = [
            (row.text, row.n_chars)
            for row in collect_sorted_by_id(drop_repeated_lines(docs))
        ]
        assert deduped == [(text, len(text)) for text in expected if text]


def test_removes_reordered_and_repeated_passages(table):
    generator = TextGenerator()
    p, q = (f"{generator.text(25)}\n{generator.text(25)}" for _ in range(2))
    unique_lines = [generator.text(12) for _ in range(30)]
    texts = [
        f"{p}\n{q}",
        f"{p}\nAgain.\n{p}",
        *(f"{q}\n{p}\n{line}" for line in unique_lines),
    ]
    rows = collect_sorted_by_id(deduplicate_lines(documents(table, texts)))
    assert [row.kept_text for row in rows] == [texts[0], "Again.", *unique_lines]


def test_removes_duplicate_block_whose_lines_first_occur_separately(table):
    a, b = "a" * 25, "b" * 25
    texts = [f"{a}\nOne.\n{b}", f"Two.\n{a}\n{b}", f"{a}\n\n{b}\nThree."]
    rows = collect_sorted_by_id(deduplicate_lines(documents(table, texts)))
    actual = [(row.kept_text, row.earlier_ids) for row in rows]
    assert actual == [(texts[0], []), (texts[1], []), ("Three.", [1])]


def test_removes_common_passage_despite_earlier_partial_match(table):
    first, second = "a" * 175, "b" * 175
    unique = [f"Text {n}." for n in range(30)]
    texts = [first, *(f"{line}\n{first}\n{second}" for line in unique)]
    rows = collect_sorted_by_id(deduplicate_lines(documents(table, texts)))
    assert [row.kept_text for row in rows] == [
        first,
        f"{unique[0]}\n{second}",
        *unique[1:],
    ]


def reference_line_dedup(texts, min_chars=40):
    seen = set()
    for lines in (text.split("\n") for text in texts):
        nonempty = [i for i, line in enumerate(lines) if line]
        spans = (
            range(first, last + 1)
            for first in nonempty
            for last in nonempty
            if first <= last
        )
        blocks = {span: tuple(lines[i] for i in span if lines[i]) for span in spans}
        removed = {i for span, block in blocks.items() if block in seen for i in span}
        seen.update(
            block for block in blocks.values() if sum(map(len, block)) >= min_chars
        )
        retained_lines = [line for i, line in enumerate(lines) if i not in removed]
        yield "\n".join(retained_lines) if any(retained_lines) else ""


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_line_dedup_matches_brute_force(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    sizes = [0, 0, 1, 5, 10, 13, 19, 20, 20, 21, 39, 40, 90]
    lines = [letter * size for letter, size in zip("abcdefghijklm", sizes)]
    random_texts = (
        "\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(400)
    )
    texts = [text for text in dict.fromkeys(random_texts) if text.strip()]
    rows = collect_sorted_by_id(deduplicate_lines(documents(table, texts)))
    assert [row.kept_text for row in rows] == list(reference_line_dedup(texts))


BYTE_FRAGMENTS = st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abcabd"])
BYTE_STRINGS = st.lists(BYTE_FRAGMENTS, min_size=24).map(b"".join)


@settings(deadline=None)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=6))
def test_prefix_free_parser_sorts_suffixes(texts):
    parser = PrefixFreeParser(24)
    texts = texts + [text[1:] + b"z" for text in texts]
    suffixes = [
        texts[index][offset:]
        for index, offset in zip(*parser.sort_opening_suffixes(texts))
    ]
    assert suffixes == sorted(suffixes) and set(texts) <= set(suffixes)
    triggers = parser.triggers(texts[:1]).offset
    assert (
        np.diff([-1, *triggers, len(texts[0]) - parser.window + 1]).max() <= parser.gap
    )


def reference_substring_dedup(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[i : i + length] for doc in encoded for i in range(len(doc) - length + 1)
    )
    for doc in encoded:
        mask = np.zeros(len(doc), bool)
        for i in range(len(doc) - length + 1):
            mask[i : i + length] |= counts[doc[i : i + length]] > 1
        runs = [
            list(run)
            for removed, run in groupby(range(len(doc)), mask.__getitem__)
            if removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(doc, np.uint8)[
            ~mask
        ].tobytes()


@pytest.mark.parametrize(
    ("length", "per_task", "broadcast_bytes"),
    [(200, 2_500, frames.BROADCAST_BYTES), (200, 8, 0), (12, 100, 2**24)],
)
def test_substring_dedup_matches_brute_force(
    table, monkeypatch, length, per_task, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    generator = TextGenerator()
    passage = generator.text(70)
    original = generator.text(300)
    repeated = generator.text(45)
    texts = [
        f"{generator.text(n % 30)}{passage[n : 150 + 4 * n]}{generator.text(n % 9)}"
        for n in range(60)
    ]
    texts += [generator.edited(original, n) for n in range(8)]
    for size in (length - 1, length, length + 1):
        shared = "".join(generator.random.choices("0123456789", k=size))
        texts += [f"{generator.text(40)}<{shared}>", f"[{shared}]{generator.text(40)}"]
    ascii_text = generator.text(60).encode("ascii", "ignore").decode()[: length + 6]
    texts += [ascii_text, ascii_text[: length // 2], ascii_text[length // 2 :]]
    texts += [
        None,
        "",
        "a" * length,
        "b" * (length + 1),
        "xyz" * 400,
        "\0" * 500,
        "short",
        "short",
    ]
    texts += [
        f"{repeated} | {repeated}",
        *[generator.text(80)] * 3,
        generator.text(400),
    ]
    generator.random.shuffle(texts)
    rows = collect_sorted_by_id(
        remove_repeated_substrings(documents(table, texts), length, per_task)
    )
    actual = [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) for row in rows
    ]
    assert actual == list(reference_substring_dedup(texts, length))
    assert not any("\ufffd" in row.kept_text for row in rows)
