"""Deobfuscate text while tracking character offsets back to the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Maps Cyrillic and Greek letters, dashes and dots to their ASCII homoglyphs.
_HOMOGLYPH_MAP = dict(
    pair
    for pair in (
        "аa еe іi јj кk оo рp сc ѕs уy хx һh ԁd ԛq ԝw АA ВB ЕE ІI ЈJ КK МM НH ОO РP СC ЅS ТT УY ХX "
        "αa ιi κk νv οo ρp υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX ıi ɡg "
        "‐- ‑- ‒- –- —- −- 。. ｡. ·. ∙."
    ).split()
)
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}

# Skip accented Latin-1 letters, which are common in ordinary text.
_NON_LATIN1_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÿ]")
_ANY_DIGIT_NAME = f"(?:{'|'.join(_DIGITS)})"
_DIGIT_NAME_PATTERN = re.compile(rf"\b{_ANY_DIGIT_NAME}\b", re.IGNORECASE)
_DIGIT_SEPARATOR_PATTERN = re.compile(r"[ ,-]{1,2}")

_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|punto)"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_OBFUSCATED_DOT = rf"(?: ?{_OPEN}(?:{_DOT}|point|\.){_CLOSE} ?|[ _-]{_DOT}[ _-]|&#46;)"
_OBFUSCATED_SYMBOL_PATTERN = re.compile(
    # A bare "at" is a common word, so match it only before a domain whose dot is also obfuscated.
    rf"(?P<at> ?{_OPEN}(?:{_AT}|@){_CLOSE} ?| @ |&#64;|%40|[ _-]{_AT}[ _-](?=[a-z0-9.-]{{1,253}}{_OBFUSCATED_DOT}[a-z]))"
    rf"|(?P<dot>{_OBFUSCATED_DOT})|(?P<plus>\bplus ?(?=[0-9]))",
    re.IGNORECASE,
)
_SYMBOLS = {"at": "@", "dot": ".", "plus": "+"}

# Text that does not match contains no at sign or multi-digit number, even after deobfuscation.
PII_PREFILTER_PATTERN = rf"[0-9@\[({{<]|{_NON_LATIN1_PATTERN.pattern}|(?i:[ _-]{_DOT}[ _-]|{_ANY_DIGIT_NAME}[^a-z]*{_ANY_DIGIT_NAME})"


def homoglyphs(text: str) -> Iterator[Edit]:
    """Normalize homoglyphs, full-width and styled forms and Unicode digits to ASCII; remove invisible characters."""
    if text.isascii():
        return
    for match in _NON_LATIN1_PATTERN.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character.isdecimal():
            replacement = str(unicodedata.decimal(character))
        else:
            replacement = _HOMOGLYPH_MAP.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield *match.span(), replacement


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to numerals and concatenate adjacent ones: ``one nine two`` becomes ``192``."""
    previous_end = None
    for match in _DIGIT_NAME_PATTERN.finditer(text):
        if digit := _DIGITS.get(match[0].lower()):
            if previous_end is not None and _DIGIT_SEPARATOR_PATTERN.fullmatch(
                text, previous_end, match.start()
            ):
                yield previous_end, match.start(), ""
            yield *match.span(), digit
            previous_end = match.end()


def hidden_signs(text: str) -> Iterator[Edit]:
    """Restore obfuscated symbols such as ``[at]``, ``(dot)`` and ``plus`` before a digit."""
    return (
        (*match.span(), _SYMBOLS[match.lastgroup])
        for match in _OBFUSCATED_SYMBOL_PATTERN.finditer(text)
    )


DEOBFUSCATION: tuple[Transducer, ...] = (homoglyphs, spelled_digits, hidden_signs)


class RewrittenText:
    """Applies a chain of transducers to ``source`` and exposes the result as ``text``.

    Each transducer yields (start, end, replacement) edits from left to right. Only the edited spans
    are stored, because the text between two edits shifts by a constant offset.
    """

    def __init__(
        self, source: str, transducers: Iterable[Transducer] = DEOBFUSCATION
    ) -> None:
        self.text = source
        self._steps: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer(self.text))

    def _apply(self, edits: Iterable[Edit]) -> None:
        parts = []
        span_mappings = []
        read_offset = 0
        write_offset = 0
        for start, end, replacement in edits:
            parts += [self.text[read_offset:start], replacement]
            write_offset += start - read_offset + len(replacement)
            span_mappings.append(
                (write_offset - len(replacement), write_offset, start, end)
            )
            read_offset = end
        if span_mappings:
            self.text = "".join([*parts, self.text[read_offset:]])
            self._steps.append(span_mappings)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span ``text[start:end]`` back to its offsets in the source."""
        for span_mappings in reversed(self._steps):
            start = _map_to_source_span(span_mappings, start)[0]
            end = _map_to_source_span(span_mappings, end - 1)[1]
        return start, end


def _map_to_source_span(
    span_mappings: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    index = bisect_right(span_mappings, position, key=lambda mapping: mapping[0])
    _, new_end, old_start, old_end = span_mappings[index - 1] if index else (0, 0, 0, 0)
    if position < new_end:
        return old_start, old_end
    return old_end + position - new_end, old_end + position - new_end + 1
