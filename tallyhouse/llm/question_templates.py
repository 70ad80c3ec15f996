"""Canonicalise texts into templates by replacing numbers, names, units and pronouns with typed placeholders."""

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import lengths_to_bounds, list_column
from tallyhouse.llm.words import (
    ALPHANUMERIC,
    HASH_MULTIPLIER,
    blank_non_ascii_separators,
    hash_words,
    leading_bytes,
    mix64,
    split,
)


class TokenType(IntEnum):
    WORD = 0
    NUMBER = 1
    PRONOUN = 2
    NAME = 3
    UNIT = 4


# Words replaced by each placeholder type. Slashes separate alternative spellings of the same value.
_VOCABULARY = {
    TokenType.NUMBER: (
        "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
        "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand "
        "million billion dozen"
    ),
    TokenType.PRONOUN: "he she they him her them his hers their theirs himself herself themselves",
    TokenType.UNIT: (
        "mm/millimeter/millimeters/millimetre/millimetres cm/centimeter/centimeters/centimetre/centimetres "
        "m/meter/meters/metre/metres km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet "
        "yd/yard/yards mile/miles mph kph mg/milligram/milligrams g/gram/grams kg/kilogram/kilograms/kilo/kilos "
        "ton/tons/tonne/tonnes oz/ounce/ounces lb/lbs/pound/pounds ml/milliliter/milliliters/millilitre/millilitres "
        "l/liter/liters/litre/litres cup/cups pint/pints gallon/gallons sec/second/seconds min/minute/minutes "
        "h/hr/hour/hours day/days week/weeks month/months year/years cent/cents usd/dollar/dollars eur/euro/euros "
        "yen rupee/rupees percent degree/degrees watt/watts volt/volts joule/joules calorie/calories"
    ),
}
_CHARACTER_BYTES = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)


class TokenView(NamedTuple):
    """A batch of tokenised texts. Token ``i`` covers words ``firsts[i]`` to ``lasts[i]`` of text ``owners[i]``.

    ``symbols`` holds word or placeholder hashes, and ``values`` identifies what each placeholder replaced.
    """

    symbols: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def windows(self, widths: set[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with its sliding-window hashes and a mask of the windows that lie within one text."""
        rolling_hashes = self.symbols
        for width in range(1, min(max(widths, default=0), len(self.symbols)) + 1):
            if width > 1:
                rolling_hashes = (
                    rolling_hashes[:-1] * HASH_MULTIPLIER + self.symbols[width - 1 :]
                )
            if width in widths:
                yield width, mix64(rolling_hashes), self.owners[
                    : len(rolling_hashes)
                ] == self.owners[width - 1 :]

    def places(self, token_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level token indices to positions within their texts."""
        return token_indices - np.searchsorted(self.owners, self.owners[token_indices])

    def slots(self, starts: np.ndarray, width: int) -> pa.Array:
        """Return the name and unit values of each window in token order."""
        token_indices = starts[:, None] + np.arange(width)
        is_name_or_unit = self.kinds[token_indices] >= TokenType.NAME
        return list_column(
            self.values[token_indices][is_name_or_unit].view(np.int64),
            lengths_to_bounds(is_name_or_unit.sum(axis=1)),
        )


class Canonicaliser:
    """Gives two views of texts, both blind to case and punctuation: their words, and their templates.

    A name is any other word with a capital, wherever it stands; that needs no context, so a passage
    has the same template in every document. ``1,250.5`` and ``Mary Ann`` are one placeholder each.
    """

    def __init__(self) -> None:
        entries = [
            (word, kind, spellings[0])
            for kind, values in _VOCABULARY.items()
            for spellings in (
                hash_words(value, ALPHANUMERIC) for value in values.split()
            )
            for word in spellings
        ]
        words, kinds, values = zip(*entries, strict=True)
        self._words = pd.Index(np.array(words))
        self._kinds = np.array([*kinds, TokenType.WORD], np.uint8)
        self._values = np.array(values)

    def views(self, texts: pa.Array) -> tuple[TokenView, TokenView]:
        texts = blank_non_ascii_separators(texts)
        cased_words = split(texts, ALPHANUMERIC)
        words = split(pc.utf8_lower(texts), ALPHANUMERIC)
        hashes = words.hashes()
        doc_indices = words.owners()
        positions = np.arange(len(hashes)) - words.bounds[doc_indices]

        vocab_indices = self._words.get_indexer(hashes)
        kinds = self._kinds[vocab_indices]
        initials = cased_words.written[cased_words.starts]
        initial_widths = _CHARACTER_BYTES[initials]
        cased_initials, lower_initials = (
            leading_bytes(variant.written, variant.starts, initial_widths)
            for variant in (cased_words, words)
        )
        kinds[(cased_initials != lower_initials) & (kinds == TokenType.WORD)] = (
            TokenType.NAME
        )
        kinds[(initials >= ord("0")) & (initials <= ord("9"))] = TokenType.NUMBER
        values = np.where(kinds == TokenType.UNIT, self._values[vocab_indices], hashes)

        candidates = np.flatnonzero(
            (kinds[:-1] == kinds[1:]) & (kinds[1:] != TokenType.WORD)
        )
        ends = words.starts[candidates] + words.lengths[candidates]
        is_mergeable = (kinds[candidates] == TokenType.NUMBER) | (
            kinds[candidates] == TokenType.NAME
        ) & (words.written[ends] == ord(" "))
        merged = candidates[
            is_mergeable
            & (words.starts[candidates + 1] == ends + 1)
            & (doc_indices[candidates] == doc_indices[candidates + 1])
        ]
        last_indices = np.delete(np.arange(len(kinds)), merged)
        symbols = np.where(
            kinds == TokenType.WORD,
            hashes,
            mix64(np.arange(len(TokenType), dtype=np.uint64))[kinds],
        )
        first_positions = np.delete(positions, merged + 1)
        return (
            TokenView(
                hashes, np.zeros_like(kinds), hashes, doc_indices, positions, positions
            ),
            TokenView(
                symbols[last_indices],
                kinds[last_indices],
                values[last_indices],
                doc_indices[last_indices],
                first_positions,
                positions[last_indices],
            ),
        )
