"""Language-agnostic document features for text quality classification."""

import string

import numpy as np
import pyarrow as pa

from tallyhouse.llm.words import Words, extend_hashes, split

_SENTENCE_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": string.whitespace,
    "sentence_marks": _SENTENCE_MARKS,
    "symbols": "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
# Translation table that makes split() return lines instead of words.
_LINE_TRANSLATION = bytes.maketrans(b" \n", b"_ ")

FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "repeated_words",
    "top_word",
    "stuttered_words",
    "repeated_pairs",
    "line_words",
    "repeated_lines",
    "closed_lines",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. Most are ratios; word-based ones are 0 for a text with no words."""
    words = split(texts)
    lines = split(texts, _LINE_TRANSLATION)
    byte_classes = np.frombuffer(
        words.written[: words.offsets[-1]].tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    features = {
        name: np.add.reduceat(
            byte_classes == class_id, words.offsets[:-1], dtype=np.int32
        )
        / np.diff(words.offsets)
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts() > 0]] = 0
    features["repeated_words"], features["top_word"] = _repetition_ratios(words, hashes)
    features |= {
        "log_words": np.log1p(words.counts()),
        "word_length": _mean_per_text(words, words.lengths),
        "short_words": _mean_per_text(words, (words.lengths > 1) & (words.lengths < 4)),
        "stuttered_words": _mean_per_text(words, hashes == prev_hashes),
        "repeated_pairs": _repetition_ratios(words, extend_hashes(prev_hashes, hashes))[
            0
        ],
        "line_words": words.counts() / np.maximum(lines.counts(), 1),
        "repeated_lines": _repetition_ratios(lines, lines.hashes())[0],
        "closed_lines": _mean_per_text(
            lines,
            np.isin(lines.written[lines.starts + lines.lengths - 1], list(b'.?!"')),
        ),
    }
    return np.stack([features[name] for name in FEATURES], axis=1)


def _mean_per_text(segments: Words, values: np.ndarray) -> np.ndarray:
    return np.bincount(segments.owners(), values, len(segments.counts())) / np.maximum(
        segments.counts(), 1
    )


def _repetition_ratios(
    segments: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate segments and the relative frequency of its most common segment."""
    num_texts = len(segments.counts())
    id_bits = np.uint64(num_texts.bit_length())
    keys, counts = np.unique(
        segments.owners().view(np.uint64) << 64 - id_bits | hashes >> id_bits,
        return_counts=True,
    )
    text_ids = (keys >> 64 - id_bits).view(np.int64)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, text_ids, counts)
    totals = np.maximum(segments.counts(), 1)
    return np.bincount(text_ids, counts - 1, num_texts) / totals, max_counts / totals
