"""Test the additive model on known functions, and quality scores against held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import additive_model, queries
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.text_features import FEATURES, extract_features
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    table,
)
from tests.support import collect_column, make_df, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_features_match_hand_computed_values():
    empty_features, text_features = extract_features(
        pa.array(["", "Go go go!\n12 ab\n12 ab"])
    )
    expected = {
        "capitals": 1 / 22,
        "digits": 4 / 22,
        "symbols": 1 / 22,
        "word_length": 15 / 7,
        "repeated_words": 3 / 7,
        "top_word": 2 / 7,
        "stuttered_words": 1 / 7,
        "repeated_pairs": 1 / 7,
        "line_words": 7 / 3,
        "repeated_lines": 1 / 3,
        "closed_lines": 1 / 3,
    }
    assert {
        name: text_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not any(empty_features[FEATURES.index(name)] for name in expected)


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(0).random((4000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    model = additive_model.fit(
        features[:3000], labels[:3000], additive_model.BoostingConfig(pairs=1)
    )
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)]
    assert ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_probabilities_fit_nonlinear_effect():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 2))
    true_probs = 0.1 + 0.8 * np.sin(np.pi * features[:, 0])
    model = additive_model.fit(
        features, (rng.random(len(true_probs)) < true_probs).astype(float)
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (4, 1), (4, 0), (6, 1), (6, 1), (8, None), (None, 1), (77, 0), (9, 5)],
    )
    scored = score_quality(docs, train_quality_model(docs, labels, max_rows=3))
    scores = collect_rows(scored, "doc_id", "score")
    assert scored.columns == docs.columns and len(scores) == len(EDGE_CASE_ROWS)
    assert (
        all(0 < score < 1 for _, score in scores) and dict(scores)[1] == dict(scores)[2]
    )


def test_empty_tables(spark):
    model = train_quality_model(
        make_documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()
    assert collect_column(
        score_quality(make_documents(spark, [(1, "any text")]), model), "score"
    ) == [0.5]


def test_query_per_class_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .toPandas()
        .merge(table(data_dir, "labels"))
    )
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() > 0.97
