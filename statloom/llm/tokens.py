"""Exact token counts for a byte-level BPE vocabulary, using vectorized merges.

The distinct pre-tokens in a batch of texts are concatenated into one symbol array. Each iteration
merges the lowest-ranked pair of every pre-token at once and drops the pre-tokens that have no
merges left. The final symbols are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from statloom.llm.batches import (
    RaggedArray,
    to_binary_array,
    from_binary_array,
    map_texts_to_struct,
    run_starts,
)
from statloom.llm.frames import with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching the counts of the ``tokenizers`` library.

    ``vocabulary`` is the path to a tokenizer file and defaults to ``DEFAULT_VOCABULARY`` under
    ``$TOKENIZER_DIR``. It is loaded once on the driver and serialized with the tasks. No special
    tokens are added, but one that appears in a text counts as a single token. A null or empty text
    has 0 bytes and 0 tokens. No shuffle is required.
    """
    bpe = load_bpe_vocabulary(
        vocabulary or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    )

    def count_batch(texts: list[bytes]) -> tuple:
        return list(map(len, texts)), bpe.count(texts)

    return with_struct_fields(
        docs, map_texts_to_struct(count_batch, "n_bytes long, n_tokens long")
    )


@dataclass(frozen=True)
class BpeVocabulary:
    """An array-backed BPE vocabulary. ``pairs[r]`` has rank r and merges into ``merged[r]``."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special: re.Pattern
    classes: np.ndarray

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        split_texts = [self.special.split(text) for text in texts]
        segments = [
            segment.decode(errors="replace")
            for parts in split_texts
            for segment in parts
        ]
        segments_per_text = np.array([len(parts) for parts in split_texts])
        pre_tokens, segment_idx = _pre_tokenize(segments, self.classes)

        encoded = pre_tokens.dictionary_encode()
        data, lengths = from_binary_array(encoded.dictionary)
        token_counts = self.merge(RaggedArray(self.byte_symbols[data], lengths))[
            encoded.indices.to_numpy()
        ]
        text_idx = np.repeat(np.arange(len(texts)), segments_per_text)[segment_idx]
        return (
            np.bincount(text_idx, token_counts, len(texts)).astype(np.int64)
            + segments_per_text
            - 1
        )

    def merge(self, sequences: RaggedArray) -> np.ndarray:
        """Apply all BPE merges and return the token count of each non-empty sequence."""
        symbols = sequences.values.copy()
        sequence_ids = sequences.owners
        token_counts = sequences.lengths.copy()
        ranks = self._ranks(symbols, sequence_ids, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(run_starts(sequence_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(sequence_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self.merged[ranks[merge_idx]]
            np.subtract.at(token_counts, sequence_ids[merge_idx], 1)

            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            sequence_ids = sequence_ids[active_idx]
            ranks = ranks[active_idx]
            new_merge_idx = np.searchsorted(active_idx, merge_idx)
            stale_idx = np.concatenate(
                [new_merge_idx, new_merge_idx[new_merge_idx > 0] - 1]
            )
            ranks[stale_idx] = self._ranks(symbols, sequence_ids, stale_idx)
        return token_counts

    def _ranks(
        self, symbols: np.ndarray, sequence_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``_NO_MERGE``."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self.pairs.get_indexer(
            symbols[positions] << 32 | symbols[next_positions]
        )
        is_pair = (
            (ranks >= 0)
            & (next_positions > positions)
            & (sequence_ids[positions] == sequence_ids[next_positions])
        )
        return np.where(is_pair, ranks, _NO_MERGE).astype(np.int32)


def load_bpe_vocabulary(path: str | Path) -> BpeVocabulary:
    """Load a tokenizer file, rejecting settings that would produce incorrect counts."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_bpe(config)
    token_ids, merges = config["model"]["vocab"], config["model"]["merges"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
    added_tokens = sorted(
        (token["content"].encode() for token in config["added_tokens"]), key=len
    )
    return BpeVocabulary(
        np.array([token_ids[character] for character in _bytes_to_unicode()], np.int64),
        pd.Index([token_ids[left] << 32 | token_ids[right] for left, right in merges]),
        np.array([token_ids[left + right] for left, right in merges], np.int64),
        re.compile(b"|".join(map(re.escape, reversed(added_tokens))) or b"(?!)"),
        _character_classes(),
    )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so 'aaa' merges to 'aa', 'a'."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(run_starts(positions - indices), indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]


def _pre_tokenize(
    segments: list[str], class_lookup: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split segments into pre-tokens and return them with their source segment indices.

    A pre-token is a contraction, a run of letters, digits or other symbols with an optional leading
    space, or whitespace. The last whitespace character before a word is split from its run.
    """
    joined = "".join(segments)
    num_chars = len(joined)
    code_points = np.frombuffer(f"{joined}   ".encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(segment) for segment in segments])
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[[0, *ends]] = True

    classes = class_lookup[code_points]
    is_start = run_starts(classes) | is_boundary
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    is_start[last_space] = True
    is_start[last_space[code_points[last_space] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + len(suffix) + 1] = True

    starts = np.flatnonzero(is_start[:num_chars])
    encoded = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
    pre_tokens = to_binary_array(encoded, np.append(byte_offsets[starts], len(encoded)))
    return pre_tokens, np.searchsorted(ends, starts, "right")


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, the rest to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version that ``tokenizers`` was built with."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    # Only the first four Unicode planes contain letters, numbers or whitespace.
    characters = "".join(
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        splitter = pre_tokenizers.Split(Regex(f"[^{pattern}]+"), "removed")
        for run, _ in splitter.pre_tokenize_str(characters):
            classes[[ord(character) for character in run]] = char_class
    return classes


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies can be counted")
