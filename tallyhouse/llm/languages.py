"""Language identification for whole documents and for spans within mixed-language documents."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Columns,
    run_bounds,
    sanitized_text,
    with_text_columns,
)
from tallyhouse.llm.language_tagger import LanguageTagger
from tallyhouse.llm.steps import unique_column_name
from tallyhouse.session import broadcast_if_small

UNDETERMINED = "und"

_PASSAGE_PATTERN = r"(?s)\p{L}(?:.{0,199}(?!\p{L})|.{199})"
_TAGGED_BYTES_TIMES_LANGUAGES = 8 * 2**20
_OUTPUT_FIELDS = "lang_pred string, score double, stretches array<struct<lang: string, start: long, end: long>>"


def train_language_tagger(
    docs: DataFrame, max_passages: int = 16_000, seed: int = 0
) -> LanguageTagger:
    """Train a tagger on the ``text`` and ``lang`` columns of ``docs``, ignoring rows where either is null.

    The training set has at most ``max_passages`` passages of up to 200 characters. They are sampled
    by hash from the full text of a roughly equal number of documents per language.
    """
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    ).select("lang", sanitized_text())
    lang_counts_df = broadcast_if_small(
        docs.filter(F.col("lang").isNotNull()).groupBy("lang").count()
    )
    documents_per_language = max_passages / 4 / max(lang_counts_df.count(), 1)
    sample_bucket = F.pmod(F.xxhash64(F.lit(seed), "text"), F.col("count"))
    sample = (
        labelled_df.join(lang_counts_df, "lang")
        .filter(sample_bucket < documents_per_language)
        .select(
            "lang",
            F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
                "passage"
            ),
        )
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "passage"), "lang")
        .limit(max_passages)
        .toArrow()
    )
    return LanguageTagger(
        sample["passage"].combine_chunks(), sample["lang"].to_pylist(), seed=seed
    )


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``stretches`` (monolingual word spans ``start:end``) to ``docs``.

    The prediction is the language with the highest expected fraction of letters, with ties broken
    by name. The score is that fraction; letters unseen in training count towards no language. A
    null text, a text without letters, or an untrained tagger gives ``und`` with a score of 0.
    Rows are processed independently, without a shuffle.
    """
    return with_text_columns(
        docs,
        lambda texts: _predict_languages(texts, tagger),
        _OUTPUT_FIELDS,
        _slice_bytes(tagger),
    )


def filter_by_language_score(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = 0.35
) -> DataFrame:
    """Keep rows that score at least ``min_score``. An untrained tagger rejects only texts without letters."""
    if not tagger.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    accepted_col = unique_column_name(docs, "accepted")

    def flag_accepted(texts: pa.Array) -> Columns:
        scores = _predict_languages(texts, tagger)["score"]
        return {accepted_col: (scores >= min_score) & (scores > 0)}

    return (
        with_text_columns(
            docs, flag_accepted, f"{accepted_col} boolean", _slice_bytes(tagger)
        )
        .filter(accepted_col)
        .drop(accepted_col)
    )


def _slice_bytes(tagger: LanguageTagger) -> int:
    return _TAGGED_BYTES_TIMES_LANGUAGES // max(len(tagger.languages), 4)


def _predict_languages(texts: pa.Array, tagger: LanguageTagger) -> Columns:
    if not tagger.languages:
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": np.zeros(len(texts)),
            "stretches": [[]] * len(texts),
        }
    words, marginals, bigram_coverage = tagger.tag(texts)
    text_indices = words.owners()
    word_weights = words.lengths * bigram_coverage
    scores = np.stack(
        [
            np.bincount(text_indices, word_weights * probs, len(texts))
            for probs in marginals.T
        ]
    )
    scores = scores / np.maximum(
        np.bincount(text_indices, words.lengths, len(texts)), 1
    )
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    text_labels = np.where(has_letter, scores.argmax(axis=0), len(scores))

    word_labels = marginals.argmax(axis=1)
    spans: list[list] = [[] for _ in range(len(texts))]
    for start, end in pairwise(
        run_bounds(text_indices * len(tagger.languages) + word_labels).tolist()
    ):
        text_start = words.bounds[text_indices[start]]
        spans[text_indices[start]].append(
            (tagger.languages[word_labels[start]], start - text_start, end - text_start)
        )
    return {
        "lang_pred": pa.array([*tagger.languages, UNDETERMINED]).take(text_labels),
        "score": np.minimum(scores.max(axis=0), 1) * has_letter,
        "stretches": spans,
    }
