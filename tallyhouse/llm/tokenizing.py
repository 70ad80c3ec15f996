"""Encode texts as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import os
import re
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.batches import binary_column, lengths_to_bounds, concat_ranges
from tallyhouse.llm.words import Words, split

_WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_IS_PUNCTUATION = bytes(byte in b"!#$%&)*,.:;?" for byte in range(256))
# All UTF-8 characters with this lead byte are letters, except the multiplication and division signs.
_LATIN_1_LEAD, _TIMES_OR_DIVIDED = "÷".encode()
_PROBE_TEXT = "Don't  STOP,\tÉté, 12.5 km... (x+y)!\nΟΔΟΣ 東京; it's $3, a.b Unbelievable words done?! "


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read the tokenizer JSON from ``filename`` in ``directory``, which defaults to $TOKENIZER_DIR.

    The file is read on the driver and its contents are shipped with the job.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Batch encoder that produces the same ids as tokenizing each full text without special tokens.

    Most words in a text are repeats. A tokenizer that uses an end-of-word suffix and drops whitespace
    encodes each word independently of its context, so up to ``remembered_ids`` token ids are cached.
    """

    def __init__(self, tokenizer_json: str, remembered_ids: int = 2_500_000) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._remembered_ids = remembered_ids
        self._known = pd.Index([], np.uint64)
        self._known_ids, self._known_bounds = _flatten_token_ids([])
        has_preprocessing = (
            self._tokenizer.normalizer is not None
            and self._tokenizer.pre_tokenizer is not None
        )
        self._by_word = has_preprocessing and bool(
            getattr(self._model, "end_of_word_suffix", None)
        )
        if self._by_word:
            self._spellings = _normalized_letters(self._tokenizer)
            self._is_plain = re.compile(
                f"[{''.join(map(chr, self._spellings))}]+"
            ).fullmatch
            probe = pa.array([_PROBE_TEXT])
            self._by_word = np.array_equal(
                self._encode_words(probe)[0], self._encode_whole(probe)[0]
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text in it."""
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(map(self._text_ids, texts.to_pylist()))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_words_and_punctuation(texts)
        codes, unique_hashes = pd.factorize(words.hashes())
        cache_indices = self._known.get_indexer(unique_hashes)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))

        new_ids, new_bounds = _flatten_token_ids(
            map(self._word_ids, _decode_words(words, word_indices[cache_misses]))
        )
        ids = np.concatenate([self._known_ids, new_ids])
        bounds = np.concatenate(
            [self._known_bounds[:-1], len(self._known_ids) + new_bounds]
        )
        if len(ids) <= self._remembered_ids:
            self._known = pd.Index(np.append(self._known, unique_hashes[cache_misses]))
            self._known_ids, self._known_bounds = ids, bounds

        starts = bounds[cache_indices][codes]
        lengths = (bounds[cache_indices + 1] - bounds[cache_indices])[codes]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _word_ids(self, word: str) -> list[int]:
        if self._is_plain(word):
            # Normalization and pre-tokenization dominate runtime; a lookup table replaces both for letter-only words.
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._text_ids(word)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _flatten_token_ids(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = array("I"), [0]
    for sequence in sequences:
        ids.fromlist(sequence)
        bounds.append(len(ids))
    return np.array(ids, "<u4"), np.array(bounds)


def _split_words_and_punctuation(texts: pa.Array) -> Words:
    """Split on whitespace, and between a Latin-1 letter and punctuation to reduce the number of distinct words."""
    words = split(texts, _WHITESPACE_TRANSLATION)
    punctuation_offsets = np.flatnonzero(
        np.frombuffer(words.written.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    lead_bytes = words.written[punctuation_offsets - 2]
    prev_bytes = words.written[punctuation_offsets - 1] | 32
    is_accented = (lead_bytes == _LATIN_1_LEAD) & (prev_bytes != _TIMES_OR_DIVIDED)
    splits = punctuation_offsets[
        is_accented | (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    ]
    idx = np.searchsorted(words.starts, splits)
    starts = np.insert(words.starts, idx, splits)
    ends = np.insert(words.starts + words.lengths, idx - 1, splits)
    return words._replace(
        starts=starts,
        lengths=ends - starts,
        bounds=np.searchsorted(starts, words.offsets),
    )


def _decode_words(words: Words, indices: np.ndarray) -> np.ndarray:
    lengths = words.lengths[indices]
    column = binary_column(
        words.written[concat_ranges(words.starts[indices], lengths)],
        lengths_to_bounds(lengths),
    )
    return column.cast(pa.string()).to_numpy(zero_copy_only=False)


def _normalized_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin, Greek and Cyrillic letters to their normalized, pre-tokenized forms. These letters never combine."""
    translation_table = {}
    for letter in filter(str.isalpha, map(chr, range(0x500))):
        normalized = tokenizer.normalizer.normalize_str(letter)
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if normalized.isalpha() and len(pre_tokens) == 1:
            translation_table[ord(letter)] = pre_tokens[0][0]
    return translation_table
