"""Tests for PII detection and token counting. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import os
import random
import re
import time
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from statloom.llm.pii import CORE_RULES, detect_pii, find_spans
from statloom.llm.tokens import DEFAULT_VOCABULARY, count_tokens, load_bpe_vocabulary
from tests.llm.corpus import TextGenerator, collect_sorted_by_id, documents


def reference_core_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(match):
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            13 <= len(extract_digits(match)) <= 19
            and sum(v - 9 * (v > 9) for v in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_core_rule_spans_are_always_retained():
    rng = random.Random(0)
    fragments = [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "10.0.0.1",
        "a@b.c",
    ]
    fragments += [
        "256",
        "007",
        "1",
        ".",
        "@",
        "+",
        " ",
        " ",
        "-",
        "é😀",
        "x",
        " version ",
        ")",
    ]
    core_rule_names = {rule.name for rule in CORE_RULES}
    for _ in range(4_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 10)))
        actual = [span[:3] for span in find_spans(text) if span.rule in core_rule_names]
        assert actual == reference_core_spans(text)


def test_redaction_uses_checksums_and_context(table):
    cases = {
        "😀 mail jo@example.org now": "😀 mail <EMAIL> now",
        "pay GB82 WEST 1234 5698 7654 32 today": "pay <IBAN> today",
        "pay GB83WEST12345698765432 today": None,
        "4111 1111 1111 1112": None,
        "call 555-010-9999": "call <PHONE>",
        "lot 555-010-9999": None,
        "call about invoice 555-010-9999": None,
        "SSN: 123-45-6789": "SSN: <SSN>",
        "SSN: 666-45-6789": None,
        "+1 (555) 010-9999 4111111111111111": "<PHONE> <CARD>",
        "at 2001:db8::8a2e:370 by 12:30:45": "at <IP> by 12:30:45",
        'token = "made0up1for2tests"': 'token = "<SECRET>"',
        "the secret: patience": None,
    }
    rows = collect_sorted_by_id(detect_pii(documents(table, list(cases))))
    assert [row.redacted for row in rows] == [
        redacted or text for text, redacted in cases.items()
    ]
    assert tuple(rows[0].pii_spans[0]) == ("email", 7, 21, 1.0, "email")


@pytest.mark.parametrize("run", ["a", "7", "1.", "1 ", "a@", "f:", "+1"])
def test_repetitive_input_is_scanned_in_linear_time(run):
    start_time = time.process_time()
    find_spans(run * 100_000 + " @ 1.1.1." + "9" * 5_000)
    assert time.process_time() - start_time < 10


def test_token_counts_match_reference_tokenizer(table):
    generator = TextGenerator()
    fragments = [
        "'",
        "s",
        "t",
        "re",
        "ll",
        "'ve",
        " ",
        " ",
        "\n",
        "\t",
        "a",
        "aa",
        "1",
        "é",
        "!",
        "\0",
    ]
    fragments += [
        "<|endoftext|>",
        "<|end",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "中",
        "😀",
        "½",
        "é",
    ]
    texts = [
        "".join(generator.random.choices(fragments, k=n % 14)) for n in range(5_000)
    ]
    texts += [
        generator.text(3_000),
        "a" * 5_001,
        " " * 3_000,
        generator.text(800).replace(" ", ""),
    ]
    texts.append(
        "'s ".join(
            chr(codepoint)
            for codepoint in range(0, 0x34000, 7)
            if codepoint >> 11 != 0x1B
        )
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
    )
    expected = [
        (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for text in texts
    ]
    rows = collect_sorted_by_id(count_tokens(documents(table, texts)))
    assert [(row.n_bytes, row.n_tokens) for row in rows] == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_bpe_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
