"""Vectorized tokenization and hashing of words and n-grams for batches of texts."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

from crossfoot.llm.documents import ASCII_WHITESPACE
from crossfoot.llm.segments import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which derives a new hash function from well-mixed hashes."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_GOLDEN)
    ) | np.uint64(1)


@cache
def folded_alphabet(word_characters: str = r"[\p{L}\p{M}\p{N}]") -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or to 0 for non-word characters."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    alphabet = np.zeros(len(all_chars), np.uint32)
    for match in regex.finditer(f"{word_characters}+", all_chars):
        alphabet[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
    return alphabet


@cache
def verbatim_alphabet() -> np.ndarray:
    """Build a lookup table that keeps characters distinct and treats only ASCII whitespace as a word delimiter."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[[ord(character) for character in ASCII_WHITESPACE]] = 0
    return alphabet


def to_code_points(
    texts: Sequence[str], ending: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each terminated by `ending`, and the text offsets."""
    encoded = ending.join([*texts, ""]).encode("utf-32-le")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(encoded, "<u4"), lengths_to_offsets(lengths + len(ending))


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts. `starts`, `ends` and `text_starts` are indices into `characters`."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    characters: np.ndarray
    text_starts: np.ndarray

    def ends_line(self) -> np.ndarray:
        """Return a boolean mask marking the last word of each line."""
        mask = np.zeros(len(self.hashes) + 1, bool)
        mask[
            np.searchsorted(self.starts, np.flatnonzero(self.characters == ord("\n")))
        ] = True
        return mask[1:]


def split_words(
    texts: Sequence[str], alphabet: np.ndarray | None = None
) -> TokenizedTexts:
    """Tokenize texts and hash each word. By default, words are case-insensitive runs of letters, marks and digits."""
    characters, text_starts = to_code_points(texts)
    char_codes = (folded_alphabet() if alphabet is None else alphabet).take(characters)
    boundaries = np.flatnonzero(np.diff(char_codes != 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    # Polynomial hash: exponents are positions in the batch, so a modular inverse cancels each word's start offset.
    powers, inverses = (
        np.full(len(char_codes), base, np.uint64).cumprod()
        for base in (_MIX_1, pow(_MIX_1, -1, 2**64))
    )
    hashes = mix64(np.add.reduceat(char_codes * powers, starts) * inverses[starts])
    return TokenizedTexts(
        hashes,
        np.searchsorted(starts, text_starts),
        starts,
        ends,
        characters,
        text_starts,
    )


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of an unsigned integer matrix. The hash depends on element order and row length."""
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes *= np.uint64(_GOLDEN)
        hashes += column
    return mix64(hashes)


def sliding_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Return a zero-copy view with one row per window of `size` consecutive values."""
    if len(values) < size:
        return np.empty((0, size), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, size)


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's `size`-word shingle hashes, with offsets. A shorter, non-empty segment yields one shingle."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    padded = np.insert(hashes, np.repeat(offsets[1:], size - 1), 0)
    starts = offsets[:-1] + np.arange(len(lengths)) * (size - 1)
    return hash_rows(sliding_windows(padded, size))[
        concat_ranges(starts, counts)
    ], lengths_to_offsets(counts)


def coverage_mask(matched_starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Return a mask over `length` words marking those covered by a `size`-word window starting at any `matched_starts`."""
    window_ends = np.zeros(length, np.int64)
    window_ends[matched_starts] = matched_starts + size
    return np.maximum.accumulate(window_ends) > np.arange(length)
