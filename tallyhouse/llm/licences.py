"""Licence notice detection using a positional inverted index of each template's rarest words."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    Columns,
    lengths_to_bounds,
    concat_ranges,
    with_text_columns,
)
from tallyhouse.llm.licence_templates import TEMPLATES, Template
from tallyhouse.llm.words import ALPHANUMERIC, hash_words, split

_NUM_ANCHORS = 3
_VERIFY_BATCH_SIZE = 512
_OUTPUT_FIELDS = "n_words long, notices array<struct<label: string, template: int, start: long, end: long, score: double>>"


class _EncodedTemplate(NamedTuple):
    """A template encoded as vocabulary IDs, with its key phrase spans (start, end) and anchor positions."""

    words: np.ndarray
    phrases: list[tuple[int, int]]
    anchors: np.ndarray


class LicenceIndex:
    """Inverted index of (template, position) postings for anchors: each template's highest-IDF key phrase words.

    A match must contain every key phrase and therefore every anchor, so looking up only anchor words
    loses no matches. IDF is computed over the templates, so a text's result does not depend on the
    rest of the corpus. Words may be shifted by up to ``slack`` positions relative to the template.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_score: float = 0.75,
        slack: int = 4,
    ) -> None:
        self.labels = [template.label for template in templates]
        self.min_score, self.slack = min_score, slack
        parsed = [_parse_template(template.wording) for template in templates]
        vocabulary, doc_freqs = np.unique(
            np.concatenate([np.unique(hashes) for hashes, _ in parsed]),
            return_counts=True,
        )
        self._vocabulary = pd.Index(vocabulary)
        self._idf = np.log1p(len(templates) / doc_freqs)
        self._wordings = [
            self._index(self._vocabulary.get_indexer(hashes), phrases)
            for hashes, phrases in parsed
        ]
        postings = sorted(
            (encoded.words[position], template_id, position, rank)
            for template_id, encoded in enumerate(self._wordings)
            for rank, position in enumerate(encoded.anchors)
        )
        word_ids, self._templates, self._places, self._ranks = np.array(postings).T
        self._posting_counts = np.bincount(word_ids, minlength=len(vocabulary) + 1)
        self._posting_starts = lengths_to_bounds(self._posting_counts)

    def _index(
        self, word_ids: np.ndarray, phrases: list[tuple[int, int]]
    ) -> _EncodedTemplate:
        positions = np.concatenate([np.arange(start, end) for start, end in phrases])
        return _EncodedTemplate(
            word_ids,
            phrases,
            positions[
                np.argsort(-self._idf[word_ids[positions]], kind="stable")[
                    :_NUM_ANCHORS
                ]
            ],
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count and matched licence notices for each text."""
        tokens = split(texts, ALPHANUMERIC)
        word_ids = self._vocabulary.get_indexer(tokens.hashes())
        notices: list[dict] = [{} for _ in range(len(texts))]
        for template_id, anchor_positions in self._candidates(word_ids):
            text_indices = (
                np.searchsorted(tokens.bounds, anchor_positions, side="right") - 1
            )
            text_starts = tokens.bounds[text_indices]
            text_ends = tokens.bounds[text_indices + 1]
            starts, ends, scores = self._verify(
                self._wordings[template_id],
                word_ids,
                anchor_positions,
                text_starts,
                text_ends,
            )
            for i in np.flatnonzero(scores >= self.min_score):
                start = starts[i] - text_starts[i]
                end = ends[i] - text_starts[i]
                notices[text_indices[i]].setdefault(
                    (start, template_id),
                    (self.labels[template_id], template_id, start, end, scores[i]),
                )
        return {
            "n_words": tokens.counts(),
            "notices": [
                [matches[key] for key in sorted(matches)] for matches in notices
            ],
        }

    def _slack_of(self, template: _EncodedTemplate) -> int:
        return 0 if template.phrases == [(0, len(template.words))] else self.slack

    def _candidates(self, word_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield, per template, the positions of its rarest anchor where all anchors imply roughly the same start."""
        positions = np.flatnonzero(self._posting_counts[word_ids])
        counts = self._posting_counts[word_ids[positions]]
        postings = concat_ranges(self._posting_starts[word_ids[positions]], counts)
        implied_starts = np.repeat(positions, counts) - self._places[postings]
        template_ids = self._templates[postings]
        ranks = self._ranks[postings]
        for template_id in np.unique(template_ids[ranks == 0]):
            template = self._wordings[template_id]
            hits = np.flatnonzero(template_ids == template_id)
            slack = self._slack_of(template)
            starts = implied_starts[hits[ranks[hits] == 0]]
            for rank in range(1, len(template.anchors)):
                other_starts = implied_starts[hits[ranks[hits] == rank]]
                starts = starts[
                    other_starts.searchsorted(starts - slack)
                    < other_starts.searchsorted(starts + slack, "right")
                ]
            for offset in range(0, len(starts), _VERIFY_BATCH_SIZE):
                yield template_id, starts[
                    offset : offset + _VERIFY_BATCH_SIZE
                ] + template.anchors[0]

    def _verify(
        self,
        template: _EncodedTemplate,
        word_ids: np.ndarray,
        anchor_positions: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's start, end and IDF-weighted coverage (-1 if a key phrase is missing)."""
        slack = self._slack_of(template)
        # Axes: candidate, shift, template word.
        offsets = (
            np.arange(-slack, slack + 1)[:, None]
            + np.arange(len(template.words))
            - template.anchors[0]
        )
        positions = anchor_positions[:, None, None] + offsets
        in_bounds = (positions >= text_starts[:, None, None]) & (
            positions < text_ends[:, None, None]
        )
        is_match = in_bounds & (word_ids.take(positions, mode="clip") == template.words)
        has_all_phrases = np.all(
            [
                is_match[:, :, start:end].all(axis=2).any(axis=1)
                for start, end in template.phrases
            ],
            axis=0,
        )
        weights = self._idf[template.words]
        coverage = 1 - ~is_match.any(axis=1) @ weights / weights.sum()
        starts = anchor_positions - template.anchors[0]
        ends = np.minimum(starts + len(template.words), text_ends)
        return (
            np.maximum(starts, text_starts),
            ends,
            np.where(has_all_phrases, coverage, -1.0),
        )


def _parse_template(template_text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
    parts = [
        hash_words(part, ALPHANUMERIC) for part in re.split(r"[\[\]]", template_text)
    ]
    bounds = lengths_to_bounds([len(part) for part in parts]).tolist()
    phrases = list(zip(bounds[1::2], bounds[2::2])) or [(0, bounds[-1])]
    if any(start == end for start, end in phrases):
        raise ValueError(f"a key phrase of {template_text!r} has no words")
    return np.concatenate(parts), phrases


def scan_licences(docs: DataFrame, index: LicenceIndex | None = None) -> DataFrame:
    """Add ``n_words`` and ``notices`` to ``docs``, with notices sorted by start and then by template.

    Words are runs of letters and digits, compared ignoring ASCII case. Each notice has a ``label``,
    the index of its ``template``, the word span ``start:end`` that the template covers, and a
    ``score``: the IDF-weighted fraction of template words matched. Null and empty texts have no
    words and no notices. Rows are processed independently, without a shuffle.
    """
    return with_text_columns(docs, (index or LicenceIndex()).scan, _OUTPUT_FIELDS)
