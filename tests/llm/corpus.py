"""Helpers for building small test corpora. All text is synthetic, generated from pseudowords."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' tokenization."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    """Seeded generator of reproducible synthetic text."""

    def __init__(self, seed: int = 0, vocabulary: int = 3_000):
        self.random = random.Random(seed)
        syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiouéü"]
        self.vocabulary = [
            "".join(self.random.choices(syllables, k=self.random.randint(1, 4)))
            for _ in range(vocabulary)
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.random.choices(self.vocabulary, k=n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), min(n_edits, len(words))):
            words[index] = f"new{self.random.getrandbits(30)}"
        return " ".join(words)


def documents(table, texts: list, sources: list | None = None) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    sources = sources or ["web"] * len(texts)
    rows = [
        (i, text, "en", sources[i], text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    return table(DOCUMENT_SCHEMA, rows).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)
