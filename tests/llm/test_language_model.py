"""Test the Pitman-Yor model against exact seating distributions, reference counts and held-out texts."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.language_model import PitmanYorConfig, score_texts
from tallyhouse.llm.seating import sample_table_counts, log_stirling_numbers
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    table,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows

SHORT_CHAIN = PitmanYorConfig(burn_in=0, samples=1)
BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def unigram_scores(rows, is_held_out):
    tokenized_docs = [(doc_id, [*tokenize(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = math.fsum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            counts[token] > 0 for token in tokens
        ), total, score


def test_weighted_stirling_numbers_sum_to_rising_factorial():
    discount, strength, customers = 0.7, 2.5, 9
    new_table_weights = np.cumprod([1, *(strength + discount * np.arange(customers))])
    seating_weights = (
        np.exp(log_stirling_numbers(discount, customers)[customers]) * new_table_weights
    )
    assert seating_weights.sum() == pytest.approx(
        np.prod(strength + np.arange(customers))
    )


@pytest.mark.parametrize(
    ("customers", "weight"),
    [(2, 0.3), (40, 5.0), (900, 0.05), (900, 30.0), (900, 2000.0)],
)
def test_sampled_table_counts_match_conditional_distribution(customers, weight):
    table_counts = np.arange(customers + 1)
    logits = log_stirling_numbers(0.8, customers)[customers] + table_counts * np.log(
        weight
    )
    probs = np.exp(logits - np.logaddexp.reduce(logits))
    samples = sample_table_counts(
        np.full(20_000, customers),
        np.full(20_000, weight),
        0.8,
        np.random.default_rng(0),
    )
    assert samples.mean() == pytest.approx(probs @ table_counts, rel=0.03)
    assert samples.std() == pytest.approx(
        np.sqrt(probs @ table_counts**2 - (probs @ table_counts) ** 2), rel=0.08
    )


def test_score_matches_closed_form_without_repeated_bigrams(spark):
    config = PitmanYorConfig(0.5, 2.0, 0.25, 3.0, burn_in=0, samples=2)
    scores = score_texts(
        make_documents(spark, [(1, "a b"), (2, "b new")]), F.col("doc_id") == 2, config
    )
    p_unknown = (3 + 0.25 * 3) / 4 / (3 + 3)
    p_known = p_unknown + 0.75 / (3 + 3)
    backoff = 2.5 / 3
    expected = {
        1: 3 * math.log10(0.5 / 3 + backoff * p_known),
        2: math.log10(backoff**2 * p_known**2 * p_unknown),
    }
    assert dict(collect_rows(scores, "doc_id", "score")) == pytest.approx(expected)


def test_sampler_approximates_exact_posterior_predictive(spark):
    """In ``a a a a a a a a a`` only the bigram (a, a) repeats, so all seating arrangements can be enumerated."""
    config = PitmanYorConfig(0.5, 1.0, 0.5, 1.0, burn_in=1, samples=8)
    stirling = np.exp(log_stirling_numbers(0.5, 10))
    total_weight = weighted_sum = 0.0
    for child_tables, parent_tables in product(range(1, 9), range(1, 10)):
        new_table_weight = np.prod(1 + 0.5 * np.arange(child_tables + 1)) * np.prod(
            1 + 0.5 * np.arange(parent_tables + 1)
        )
        weight = (
            stirling[8, child_tables]
            * stirling[child_tables + 1, parent_tables]
            * new_table_weight
            / 3 ** (parent_tables + 1)
            / math.factorial(child_tables + 2)
        )
        p_end_given_end = (
            1.5 / 2 * (0.5 + (1 + 0.5 * (parent_tables + 1)) / 3) / (child_tables + 3)
        )
        total_weight = total_weight + weight
        weighted_sum = weighted_sum + weight * p_end_given_end
    scores = score_texts(
        make_documents(spark, [(1, "a " * 9), (2, "")]), F.col("doc_id") == 2, config
    )
    assert 10 ** dict(collect_rows(scores, "doc_id", "score"))[2] == pytest.approx(
        weighted_sum / total_weight, rel=0.25
    )


def test_multi_part_edge_case_scores_are_independent_of_partitioning(spark):
    docs = make_edge_case_documents(spark)
    held_out = F.col("doc_id") == 8
    scores = score_texts(docs, held_out, SHORT_CHAIN, tokens_per_part=10_000)
    assert_same_rows(
        collect_rows(scores, *BASE_COLUMNS),
        unigram_scores(EDGE_CASE_ROWS, lambda doc_id: doc_id == 8),
    )
    repartitioned_scores = score_texts(
        docs.repartition(3),
        held_out,
        SHORT_CHAIN,
        block_bytes=20,
        tokens_per_part=10_000,
    )
    assert_same_rows(collect_rows(repartitioned_scores), collect_rows(scores))


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_without_training_rows(spark, rows):
    scores = score_texts(make_documents(spark, rows), F.lit(True), SHORT_CHAIN)
    assert collect_rows(scores, "n_known", "base_score", "score") == [(0, 0, 0)] * len(
        rows
    )


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    scores = queries.language_model_scores(spark, medium_dir)
    rows = table(medium_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    expected = unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert_same_rows(collect_rows(scores, *BASE_COLUMNS), expected)
    held_out = scores.where("held_out").toPandas()
    assert (held_out.score > held_out.base_score).mean() > 0.9
