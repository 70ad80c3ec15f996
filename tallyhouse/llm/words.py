"""Vectorized word splitting and hashing for batches of texts, avoiding a Python object per word."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio: the SplitMix64 increment.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_VECTORISED_BYTES = 32


def _build_translation_table(word_chars: Iterable[str]) -> bytes:
    """Build a byte table that lowercases A-Z and maps ASCII characters outside ``word_chars`` to spaces."""
    word_bytes = set(map(ord, word_chars))
    return bytes(
        byte if byte > 127 or byte in word_bytes else _SPACE for byte in range(256)
    ).lower()


# Translation tables that define word characters. All three treat non-ASCII characters as part of a word.
NON_BLANK = _build_translation_table(set(map(chr, range(128))) - set(string.whitespace))
ALPHANUMERIC = _build_translation_table(string.ascii_letters + string.digits)
ALPHABETIC = _build_translation_table(string.ascii_letters)


class Words(NamedTuple):
    """The words in a batch of texts; text ``i`` covers word indices ``bounds[i]:bounds[i + 1]``.

    ``written`` holds the raw bytes of all texts, each starting at its ``offsets`` entry and followed by a newline.
    ``folded`` is a copy with A-Z lowercased and separators replaced by spaces. ``starts`` indexes into both.
    """

    written: np.ndarray
    folded: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each normalized word."""
        return _hash_runs(self.folded, self.starts, self.lengths)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def split(texts: pa.Array, translation_table: bytes = NON_BLANK) -> Words:
    """Split non-null ``texts`` into maximal runs of the word characters defined by ``translation_table``."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    # Pad with newlines so an eight-byte read from the start of any word stays in bounds.
    raw = terminated.buffers()[2][: offsets[-1]].to_pybytes() + b"\n" * 8
    normalized = np.frombuffer(raw.translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(normalized != _SPACE, prepend=False))
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]
    return Words(
        np.frombuffer(raw, np.uint8),
        normalized,
        offsets,
        starts,
        lengths,
        np.searchsorted(starts, offsets),
    )


def blank_non_ascii_separators(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII punctuation, symbols and whitespace with spaces so they also delimit words."""
    return pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\p{N}\x00-\x7f]", " ")


def hash_words(text: str, translation_table: bytes = NON_BLANK) -> np.ndarray:
    """Split a single text with :func:`split` and return its word hashes."""
    return split(pa.array([text]), translation_table).hashes()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return mix64(prefix_hashes * HASH_MULTIPLIER + word_hashes)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


def _hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = extend_hashes(
        lengths.astype(np.uint64), leading_bytes(data, starts, lengths)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        hashes[pending] = extend_hashes(
            hashes[pending],
            leading_bytes(data, starts[pending] + offset, lengths[pending] - offset),
        )
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
