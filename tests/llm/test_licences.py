"""Test licence notice detection against a brute-force search."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.licence_templates import BASE_PHRASES, TEMPLATES
from tallyhouse.llm.licences import LicenceIndex, scan_licences
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    ascii_lower,
    make_edge_case_documents,
    random_text,
    table,
)
from tests.support import assert_same_rows, collect_rows

INDEX = LicenceIndex()
FRAGMENTS = [
    "CC",
    "by",
    "nc",
    "cc-by",
    "under the",
    "MIT license",
    "Apache License,",
    "version 2",
    "é",
]
PERMISSION_NOTICE = next(
    template.wording for template in TEMPLATES if "free of charge" in template.wording
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text))


def find_base_phrase_positions(text):
    words = tokenize(text)
    phrases = [(phrase.label, tokenize(phrase.wording)) for phrase in BASE_PHRASES]
    return [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


def scan_notices(*texts):
    return INDEX.scan(pa.array(texts))["notices"]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None)
def test_finds_all_base_phrase_matches_within_text_boundaries(texts):
    for text, notices in zip(texts, scan_notices(*texts), strict=True):
        assert [
            (start, label)
            for label, template_id, start, *_ in notices
            if template_id < 3
        ] == find_base_phrase_positions(text)


def test_detects_every_template_embedded_in_long_text():
    texts = [
        f"{random_text(1, 500)} {template.wording} {random_text(2, 20)}"
        for template in TEMPLATES
    ]
    for template_id, notices in enumerate(scan_notices(*texts)):
        assert (
            TEMPLATES[template_id].label,
            template_id,
            500,
            500 + len(tokenize(TEMPLATES[template_id].wording)),
            1,
        ) in notices


@pytest.mark.parametrize(
    ("old", "new", "labels"),
    [
        ("any person obtaining a copy", "whoever gets a copy", ["mit"]),
        ("associated documentation", "all of its accompanying help", ["mit"]),
        ("free of charge", "for a fee", []),
        ("without restriction", "with this restriction", []),
    ],
)
def test_rewording_lowers_score_but_key_phrases_are_mandatory(old, new, labels):
    (notices,) = scan_notices(PERMISSION_NOTICE.replace(old, new))
    assert [label for label, *_ in notices] == labels
    assert all(0.75 <= score < 1 for *_, score in notices)


def test_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark)
    scanned = scan_licences(docs)
    assert scanned.columns == [*docs.columns, "n_words"]
    assert collect_rows(scanned, "doc_id", "n_words", "notices") == [
        (i, len(tokenize(text)), []) for i, text in EDGE_CASE_ROWS
    ]
    assert scan_licences(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force_search(spark, medium_dir):
    expected = []
    for doc in table(medium_dir, "documents").itertuples():
        matches = dict(find_base_phrase_positions(doc.text))
        match_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc.doc_id,
                len(tokenize(doc.text)),
                len(matches),
                *match_bounds,
                ",".join(sorted({*matches.values()})),
            )
        )
    actual = collect_rows(queries.licence_labels(spark, medium_dir))
    assert_same_rows([row[:6] for row in actual], expected)
    assert {"gpl-3", "all-rights-reserved"} < {row[6] for row in actual}
