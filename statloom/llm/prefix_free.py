"""Suffix sorting for repetitive texts using prefix-free parsing (Boucher et al. 2019).

A trigger is a content-defined byte window selected by a rolling hash. A phrase runs from one
trigger to the end of the next, so no phrase suffix that ends in a trigger is a proper prefix of
another. Two text suffixes can therefore be compared by the remainder of their phrases, with ties
broken by the phrase sequences that follow. Only the suffixes of the phrase dictionary and of the
parse need sorting, and both are small when the texts are repetitive.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from statloom.llm.batches import concat_ranges, run_starts, mix64


class Suffixes(NamedTuple):
    """Suffix positions, as parallel arrays of text indices and byte offsets."""

    text: np.ndarray
    offset: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """A parser whose triggers are sized for finding repeated substrings of ``length`` bytes.

    A window is a trigger if its minimum rolling hash is at its first or last position. Unlike a
    hash-modulo test, this guarantees a trigger within any ``gap`` positions. Phrase length is
    therefore bounded, and every substring of ``length`` bytes contains a complete phrase.
    """

    length: int

    def __post_init__(self):
        if self.length < 4:
            raise ValueError("repeats must have at least 4 bytes")

    @property
    def gram(self) -> int:
        """The n-gram size of the rolling hash, in bytes."""
        return min(self.length // 4, 8)

    @property
    def gap(self) -> int:
        """The maximum distance between consecutive triggers."""
        return min((self.length - self.gram) // 3, 64)

    @property
    def window(self) -> int:
        """The trigger window size, in bytes."""
        return self.gap + self.gram

    @property
    def core(self) -> int:
        """The minimum byte count from the first trigger to the end of a ``length``-byte string."""
        return self.length - self.gap + 1

    def triggers(self, texts: list[bytes]) -> Suffixes:
        """Return the trigger start positions, ordered by text index and offset."""
        lengths = np.array([len(text) for text in texts], np.int64)
        ends = np.cumsum(lengths)
        ngrams = sliding_byte_view(b"".join(texts), "<u8") << np.uint64(
            64 - 8 * self.gram
        )
        hashes = (mix64(ngrams) >> np.uint64(32)).astype(np.uint32)
        minima, lookahead = hashes, 0
        while lookahead < self.gap:
            step = min(lookahead + 1, self.gap - lookahead)
            minima = np.minimum(minima[:-step], minima[step:])
            lookahead = lookahead + step
        starts = np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[self.gap :])
        )
        text_ids = np.searchsorted(ends, starts, "right")
        in_bounds = starts + self.window <= ends[text_ids]
        return Suffixes(
            text_ids[in_bounds], (starts - (ends - lengths)[text_ids])[in_bounds]
        )

    def sort_opening_suffixes(self, texts: list[bytes]) -> Suffixes:
        """Lexicographically sort the suffixes starting at or before each text's first trigger."""
        text_ids, starts = self.triggers(texts)
        is_first = run_starts(text_ids)
        is_last = np.roll(is_first, -1)
        lengths = np.array([len(text) for text in texts])
        stops = np.where(is_last, lengths[text_ids], np.roll(starts, -1) + self.window)
        _, parse = _build_dictionary(
            [
                texts[t][a:b]
                for t, a, b in zip(text_ids.tolist(), starts.tolist(), stops.tolist())
            ]
        )
        parse_ranks = _inverse_suffix_array(parse, is_last)[is_first]

        text_ids, counts = text_ids[is_first], starts[is_first] + 1
        prefixes, prefix_ids = _build_dictionary(
            [
                texts[t][: n - 1 + self.window]
                for t, n in zip(text_ids.tolist(), counts.tolist())
            ]
        )
        dictionary_ranks, phrase_offsets = self._dictionary_ranks(prefixes)
        suffix_ranks = dictionary_ranks[
            concat_ranges(phrase_offsets[prefix_ids], counts)
        ]
        order = np.argsort(suffix_ranks * len(parse) + np.repeat(parse_ranks, counts))
        return Suffixes(
            np.repeat(text_ids, counts)[order],
            concat_ranges(np.zeros_like(counts), counts)[order],
        )

    def _dictionary_ranks(self, phrases: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks of suffixes with a full trigger, and each phrase's offset into them."""
        width = self.gap + self.window
        counts = np.array(
            [len(phrase) - self.window + 1 for phrase in phrases], np.int64
        )
        padded = b"".join(phrase.ljust(2 * width, b"\0") for phrase in phrases)
        suffixes = sliding_byte_view(padded, f"S{width}")[
            concat_ranges(2 * width * np.arange(len(phrases)), counts)
        ]
        order = np.argsort(suffixes, kind="stable")
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(run_starts(suffixes[order]))
        return ranks, np.cumsum(counts) - counts


def sliding_byte_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a view with one fixed-width item at every byte offset, zero-padded at the end."""
    return np.ndarray(
        len(data), dtype, data + bytes(np.dtype(dtype).itemsize), strides=(1,)
    )


def _build_dictionary(phrases: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Return the sorted distinct phrases and the rank of each input phrase."""
    distinct = sorted(set(phrases))
    rank_by_phrase = {phrase: rank for rank, phrase in enumerate(distinct)}
    return distinct, np.array([rank_by_phrase[phrase] for phrase in phrases], np.int64)


def _inverse_suffix_array(parse: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    """Rank the suffixes of several sequences by prefix doubling. Equal suffixes share a rank."""
    ranks = parse
    next_index = np.where(is_last, -1, np.arange(1, len(parse) + 1))
    while (has_next := next_index >= 0).any():
        pair_keys = ranks * (len(parse) + 1) + np.where(
            has_next, ranks[next_index] + 1, 0
        )
        ranks = np.unique(pair_keys, return_inverse=True)[1]
        next_index = np.where(has_next, next_index[next_index], -1)
    return ranks
