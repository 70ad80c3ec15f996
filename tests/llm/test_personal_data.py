"""Test PII detection against reference regexes. All addresses and numbers here are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    find_spans,
    mask_personal_data,
    find_spans_by_line,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    table,
)
from tests.support import assert_same_rows, collect_column, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+-( \né𠮷",
    "a@b.c",
    "1",
    "0255",
    "1.2",
    "256.",
    "4111 1111",
    "11111111",
    "+1 (555)",
    " dot ",
    "Two ",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "[at]", "one.", "７", "\u200b"]), max_size=25
).map("".join)


def is_valid(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    luhn = sum(digits[::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    spans = [
        (k, *match.span())
        for k in PII_TYPES
        for match in re.finditer(PATTERNS[k], text)
        if is_valid(k, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(TEXTS, min_size=1, max_size=3))
@settings(deadline=None, database=None, max_examples=500)
def test_plain_spans_match_regexes_and_line_prefilter_matches_full_scan(texts):
    for text, spans in zip(texts, find_spans_by_line(pa.array(texts)), strict=True):
        assert [span[:3] for span in spans if span.plain] == reference_spans(text)
        assert spans == find_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo dot doe AT mail dot example DOT org"),
        ("email", "jo(at)example.com"),
        ("email", "jо\u200bhn＠exаmple．cοm"),
        ("email", "ﬁona&#64;example.com"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "４１１１ 𝟏𝟏𝟏𝟏 ١١١١ one-one-one-one"),
        ("phone", "plus one (five five five) 010 zero one nine nine"),
        ("phone", "+49 null drei null eins zwei drei vier fünf"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguise):
    text = f"𠮷 ﬃ one\u200b line\nTwo ﬃ or {disguise} and more"
    spans = [span for span in find_spans_by_line(pa.array([text]))[0] if not span.plain]
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        (kind, disguise)
    ]


@pytest.mark.parametrize(
    "text",
    ["Look at example.com", "at one or two, on the dot", "Москва 1.2.3", "1" * 100_000],
)
def test_no_false_positives_on_ordinary_text(text):
    assert find_spans(text, mistyped_cards=True) == []


def test_masking(spark):
    expected_by_text = {
        "Ask jo [at] example.com or 192.0.2.1 4111111111111111.": "Ask <EMAIL> or <IP> <CARD>.",
        "a.192.0.2.1@example.com, 4111-1111-1111-1112": "<EMAIL>, <CARD>",
    }
    assert collect_column(
        mask_personal_data(make_documents(spark, enumerate(expected_by_text))), "text"
    ) == list(expected_by_text.values())


def test_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark)
    assert collect_rows(mask_personal_data(docs)) == collect_rows(docs)
    assert collect_column(find_personal_data(docs), "spans") == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert find_personal_data(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_spans(spark, medium_dir):
    expected = []
    for doc in table(medium_dir, "documents").itertuples():
        spans = reference_spans(doc.text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc.doc_id,
                *([span[0] for span in spans].count(kind) for kind in PII_TYPES),
                digest,
            )
        )
    assert_same_rows(
        collect_rows(queries.personal_data_spans(spark, medium_dir).drop("spans")),
        expected,
    )
