"""Test forward-backward against brute force, and language identification on held-out and code-switched texts."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.chains import forward_backward
from tallyhouse.llm.languages import (
    identify_languages,
    filter_by_language_score,
    train_language_tagger,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    table,
)
from tests.support import collect_column, collect_rows


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return train_language_tagger(
        queries.read_corpus_table(spark, medium_dir, "documents").where(
            "doc_id % 2 = 0"
        )
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8])
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths, positions = list(product(range(3), repeat=end - start)), np.arange(
            start, end
        )
        path_scores = [
            scores[positions, list(path)].sum()
            + sum(map(transitions.item, pairwise(path)))
            for path in paths
        ]
        for path, prob in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum(), strict=True
        ):
            marginals[positions, list(path)] += prob
            for transition in pairwise(path):
                transition_counts[transition] += prob
    actual_marginals, actual_transition_counts = forward_backward(
        scores, bounds, transitions
    )
    assert actual_marginals == pytest.approx(marginals)
    assert actual_transition_counts == pytest.approx(transition_counts)


def test_trained_tagger_favours_same_language_transitions(tagger):
    assert tagger.languages == ["de", "en", "es", "fr"]
    assert (tagger.transitions.argmax(axis=1) == np.arange(4)).all()


def test_segments_code_switched_text_by_language(spark, medium_dir, tagger):
    labelled_docs = table(medium_dir, "documents").merge(table(medium_dir, "labels"))
    texts = (
        labelled_docs.query("doc_id % 2 == 1 and quality == 1 and n_chars > 3000")
        .groupby("lang")
        .text.first()
    )
    lengths = {"fr": 30, "de": 12, "en": 70, "es": 25}
    segments = [
        [word for word in texts[lang].split() if word.isalpha()][100 : 100 + n]
        for lang, n in lengths.items()
    ]
    result = identify_languages(
        make_documents(spark, [(1, " ".join(map(" ".join, segments)))]), tagger
    ).first()
    assert [span.lang for span in result.stretches] == list(lengths)
    assert [span.end for span in result.stretches] == pytest.approx(
        [30, 42, 112, 137], abs=2
    )
    assert result.lang_pred == "en" and 0.3 < result.score < 0.7


def test_edge_case_rows(spark, tagger):
    predictions = collect_rows(
        identify_languages(make_edge_case_documents(spark), tagger),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ] == [(1, 0), (2, 0), (3, 0), (8, 0)]
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in predictions
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, tagger):
    docs = make_documents(
        spark,
        [
            (1, None),
            (2, "12 %"),
            (3, "東京 大阪 Москва"),
            (4, "the and that with"),
            (5, "und"),
        ],
    )
    assert collect_column(filter_by_language_score(docs, tagger), "doc_id") == [4, 5]
    assert filter_by_language_score(make_documents(spark, []), tagger).isEmpty()


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("xx", "xx")])
def test_training_on_zero_or_one_language(spark, lang, expected):
    tagger = train_language_tagger(
        make_edge_case_documents(spark).withColumn("lang", F.lit(lang).cast("string"))
    )
    docs = make_documents(spark, [(1, "word"), (2, "")])
    assert collect_column(identify_languages(docs, tagger), "lang_pred") == [
        expected,
        "und",
    ]
    assert collect_column(filter_by_language_score(docs, tagger), "doc_id") == [1]


def test_query_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = (
        queries.document_languages(spark, medium_dir).where("held_out").toPandas()
    )
    predictions = predictions.merge(table(medium_dir, "documents"))
    assert (predictions.lang_pred == predictions.lang).mean() > 0.99
