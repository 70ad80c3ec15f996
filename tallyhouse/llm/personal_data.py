"""Detect and mask plain or obfuscated PII: e-mail addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import Columns, lengths_to_bounds, with_text_columns
from tallyhouse.llm.transducers import PII_PREFILTER_PATTERN, RewrittenText

PII_TYPES = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every numeric identifier lies within one such span, so the rest of the text is scanned only once.
_NUMERIC_SPAN_PATTERN = re.compile(r"[+0-9][ ().+0-9-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIXTEEN_DIGIT_PATTERN = re.compile(
    r"(?<![0-9A-Za-z])(?<![0-9]\.)[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])"
)
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII match at code points ``start:end``; ``plain`` is true if the standard pattern matches the original text."""

    kind: str
    start: int
    end: int
    plain: bool


def find_personal_data(docs: DataFrame, mistyped_cards: bool = False) -> DataFrame:
    """Add a ``spans`` column with the result of :func:`find_spans`; null or empty texts have no spans.

    Rows are processed independently and without a shuffle, so duplicate rows get identical results.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        return {"spans": find_spans_by_line(texts, mistyped_cards)}

    return with_text_columns(
        docs,
        detect_batch,
        "spans array<struct<kind: string, start: long, end: long, plain: boolean>>",
    )


def mask_personal_data(docs: DataFrame, mistyped_cards: bool = True) -> DataFrame:
    """Replace each PII match in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's tag. Other characters and null texts are unchanged.
    """

    def mask_batch(texts: pa.Array) -> Columns:
        return {
            "text": list(
                map(
                    _mask_spans,
                    texts.to_pylist(),
                    find_spans_by_line(texts, mistyped_cards),
                )
            )
        }

    return with_text_columns(docs, mask_batch, "text string", keep_nulls=True)


def find_spans(text: str, mistyped_cards: bool = False) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start offset and then in :data:`PII_TYPES` order.

    The first pass scans the original text and the second scans the deobfuscated text, mapping its
    matches back to the original offsets. The second pass also accepts card numbers adjacent to
    another number and, with ``mistyped_cards``, those with an invalid check digit.
    """
    plain_by_match = dict.fromkeys(_find_identifiers(text), True)
    rewritten = RewrittenText(text)
    deobfuscated_matches = (
        [] if rewritten.text == text else list(_find_identifiers(rewritten.text))
    )
    for kind, start, end in [
        *deobfuscated_matches,
        *_find_sixteen_digit_cards(rewritten.text, mistyped_cards),
    ]:
        plain_by_match.setdefault((kind, *rewritten.source_span(start, end)), False)
    spans = [Span(*match, is_plain) for match, is_plain in plain_by_match.items()]
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def find_spans_by_line(
    texts: pa.Array, mistyped_cards: bool = False
) -> list[list[Span]]:
    """Return each text's PII spans. Matches never cross lines, so a vectorised prefilter lets Python skip most lines."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    first_lines = lines_by_text.offsets.to_numpy()
    starts = lengths_to_bounds(pc.utf8_length(lines).to_numpy() + 1)
    candidates = np.flatnonzero(
        pc.match_substring_regex(lines, PII_PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    doc_indices = np.searchsorted(first_lines, candidates, side="right") - 1
    line_offsets = starts[candidates] - starts[first_lines[doc_indices]]
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for doc_index, offset, line in zip(
        doc_indices,
        line_offsets.tolist(),
        lines.take(candidates).to_pylist(),
        strict=True,
    ):
        for kind, start, end, is_plain in find_spans(line, mistyped_cards):
            spans[doc_index].append(Span(kind, start + offset, end + offset, is_plain))
    return spans


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII type, dropping those that fail validation."""
    yield from _find_emails(text)
    for numeric_span in _NUMERIC_SPAN_PATTERN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            matches = pattern.finditer(text, *numeric_span.span())
            yield from (
                (kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield e-mail matches. Anchoring on the at sign keeps the scan linear regardless of word length."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield "email", start, domain.end()
            cursor = domain.end()
        else:
            cursor = start + 1


def _find_sixteen_digit_cards(
    text: str, mistyped_cards: bool
) -> Iterator[tuple[str, int, int]]:
    for numeric_span in _NUMERIC_SPAN_PATTERN.finditer(text):
        for match in _SIXTEEN_DIGIT_PATTERN.finditer(
            text, numeric_span.start(), numeric_span.end() + 1
        ):
            if mistyped_cards or _is_card(match[0]):
                yield "card", *match.span()


def _is_ip(number: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in number.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", number)
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


def _is_phone(number: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", number)) <= 15


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            segments += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*segments, text[cursor:]])
