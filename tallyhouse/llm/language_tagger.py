"""Linear-chain conditional random field (CRF) for word-level language identification."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import concat_ranges
from tallyhouse.llm.chains import forward_backward
from tallyhouse.llm.words import (
    ALPHABETIC,
    HASH_MULTIPLIER,
    Words,
    leading_bytes,
    mix64,
    split,
)

_FEATURE_BITS = 18
_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (2, 3, 4)
_LEXICON_WORDS = 2000
_PASSAGES_PER_CHAIN = 3
_PASSAGES_PER_STEP = 96


class TaggingResult(NamedTuple):
    """Each word's language probabilities and the fraction of its byte bigrams seen in training."""

    words: Words
    marginals: np.ndarray
    familiarity: np.ndarray


def split_letter_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and combining marks."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\x00-\x7f]", " ")
    return split(pc.utf8_lower(cleaned_texts), ALPHABETIC)


class LanguageTagger:
    """CRF tagger with hashed affix, n-gram and lexicon features, plus transition scores between languages.

    Training shuffles and concatenates monolingual ``passages`` into code-switched sequences,
    then maximises their conditional likelihood with AdaGrad.
    """

    def __init__(
        self,
        passages: pa.Array,
        languages: Sequence[str],
        steps: int = 200,
        seed: int = 0,
    ) -> None:
        labels, label_names = pd.factorize(np.array(languages, object), sort=True)
        self.languages: list[str] = list(label_names)
        self.weights = np.zeros((len(label_names), 2**_FEATURE_BITS), np.float32)
        self.transitions = np.zeros((len(label_names), len(label_names)), np.float32)

        words = split_letter_words(passages)
        self._lexicon, self._listed_in = _lexicon(
            words.hashes(), labels[words.owners()]
        )
        self._seen_pairs = np.zeros(2**16, bool)
        self._seen_pairs[
            leading_bytes(words.folded, concat_ranges(words.starts, words.lengths), 2)
        ] = True
        if len(label_names) > 1:
            self._train(passages, labels, steps, np.random.default_rng(seed))

    def tag(self, texts: pa.Array) -> TaggingResult:
        """Tag every word, treating each text as a single sequence regardless of its length."""
        words = split_letter_words(texts)
        vocab = _Distinct.of(words)
        scores = self._scores(self._features(vocab), len(vocab.hashes))
        marginals, _ = forward_backward(
            scores[vocab.of_word], words.bounds, self.transitions
        )
        is_seen = self._seen_pairs[
            leading_bytes(words.folded, concat_ranges(vocab.starts, vocab.lengths), 2)
        ]
        bigram_coverage = (
            np.bincount(vocab.byte_owners(), is_seen, len(vocab.hashes)) / vocab.lengths
        )
        return TaggingResult(
            words, marginals, bigram_coverage.astype(np.float32)[vocab.of_word]
        )

    def _features(self, vocab: "_Distinct") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of word indices and hashed feature IDs for each feature type."""
        data = vocab.data
        starts = vocab.starts
        lengths = vocab.lengths
        word_ids = np.arange(len(starts))
        yield word_ids, _hash_features(
            0, self._listed_in[self._lexicon.get_indexer(vocab.hashes)]
        )
        for size in _AFFIX_BYTES:
            affix_lengths = np.minimum(lengths, size)
            yield word_ids, _hash_features(
                size, leading_bytes(data, starts, affix_lengths)
            )
            yield word_ids, _hash_features(
                10 + size,
                leading_bytes(data, starts + lengths - affix_lengths, affix_lengths),
            )
        for size in _NGRAM_BYTES:
            counts = np.maximum(lengths - size + 1, 0)
            ngrams = leading_bytes(data, concat_ranges(starts, counts), size)
            yield np.repeat(word_ids, counts), _hash_features(20 + size, ngrams)

    def _scores(
        self, features: Iterable[tuple[np.ndarray, np.ndarray]], num_words: int
    ) -> np.ndarray:
        scores = np.zeros((len(self.languages), num_words), np.float32)
        for word_ids, feature_ids in features:
            for language_scores, weights in zip(scores, self.weights, strict=True):
                language_scores += np.bincount(
                    word_ids, weights[feature_ids], num_words
                )
        return scores.T

    def _train(
        self,
        passages: pa.Array,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        weight_grad_sq = np.ones_like(self.weights)
        transition_grad_sq = np.ones_like(self.transitions)
        for _ in range(steps):
            batch_indices = rng.integers(len(passages), size=_PASSAGES_PER_STEP)
            words = split_letter_words(passages.take(batch_indices))
            true_labels = labels[batch_indices][words.owners()]
            bounds = words.bounds[::_PASSAGES_PER_CHAIN]
            vocab = _Distinct.of(words)
            word_ids, feature_ids = map(
                np.concatenate, zip(*self._features(vocab), strict=True)
            )
            scores = self._scores([(word_ids, feature_ids)], len(vocab.hashes))
            marginals, expected_counts = forward_backward(
                scores[vocab.of_word], bounds, self.transitions
            )

            feature_codes, active_features = pd.factorize(feature_ids)
            for label, (weights, grad_sq) in enumerate(
                zip(self.weights, weight_grad_sq, strict=True)
            ):
                errors = np.bincount(
                    vocab.of_word, (true_labels == label) - marginals[:, label]
                )
                _adagrad_step(
                    weights,
                    grad_sq,
                    active_features,
                    np.bincount(feature_codes, errors[word_ids]),
                    rate=0.1,
                )
            transition_ends = np.setdiff1d(np.arange(len(true_labels)), bounds)
            np.subtract.at(
                expected_counts,
                (true_labels[transition_ends - 1], true_labels[transition_ends]),
                1,
            )
            _adagrad_step(
                self.transitions,
                transition_grad_sq,
                slice(None),
                -expected_counts,
                rate=1.0,
            )


class _Distinct(NamedTuple):
    """Deduplicated words of a batch, so that features are computed only once per distinct word."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    of_word: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Distinct":
        word_ids, hashes = pd.factorize(words.hashes())
        representatives = np.empty(len(hashes), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        return cls(
            words.folded,
            words.starts[representatives],
            words.lengths[representatives],
            hashes,
            word_ids,
        )

    def byte_owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.hashes)), self.lengths)


def _lexicon(
    word_hashes: np.ndarray, labels: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the frequent words and, for each, a hash of the set of languages it is frequent in.

    The extra code at the end is for out-of-vocabulary words.
    """
    counts = pd.DataFrame({"label": labels, "word": word_hashes}).value_counts()
    frequent_words = (
        counts[counts > 1].groupby("label").head(_LEXICON_WORDS).reset_index()
    )
    word_ids, lexicon = pd.factorize(frequent_words["word"])
    codes = np.zeros(len(lexicon) + 1, np.uint64)
    np.add.at(
        codes,
        word_ids,
        mix64(frequent_words["label"].to_numpy(np.uint64) + HASH_MULTIPLIER),
    )
    return lexicon, codes


def _hash_features(feature_type: int, values: np.ndarray) -> np.ndarray:
    return (
        (values + np.uint64(feature_type << 40)) * HASH_MULTIPLIER
        >> np.uint64(64 - _FEATURE_BITS)
    ).view(np.int64)


def _adagrad_step(
    weights: np.ndarray,
    grad_sq: np.ndarray,
    indices: np.ndarray | slice,
    grad: np.ndarray,
    rate: float,
) -> None:
    grad_sq[indices] += grad**2
    weights[indices] += rate * grad / np.sqrt(grad_sq[indices])
