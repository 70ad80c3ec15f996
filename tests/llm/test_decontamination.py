"""Test contamination detection on synthetic benchmark questions, verbatim and with numbers, names and units replaced."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
)
from tests.support import collect_column, make_df, collect_rows

QUESTION_TEMPLATE = "{} buys {} {} of flour and gives {} {} to {}. How many {} of flour does {} have left after {} gets home?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 12, "pounds", 1, "pound", "Bob", "pounds", "Alice", "she"
)
ITEMS_SCHEMA = "item_id long, text string"


def test_detects_verbatim_and_reparameterised_questions_without_false_positives(spark):
    passages = {
        "verbatim": ORIGINAL_QUESTION,
        "other case and punctuation": ORIGINAL_QUESTION.upper().replace(" ", " —\n"),
        "other slots": QUESTION_TEMPLATE.format(
            "Mary Ann",
            "1,250.5",
            "kg",
            "twenty five",
            "kilos",
            "Émile",
            "kg",
            "Ann",
            "he",
        ),
        "one name for two": QUESTION_TEMPLATE.format(
            "Tom", 3, "cups", 2, "cups", "Tom", "cups", "Tom", "he"
        ),
        "two names for one": QUESTION_TEMPLATE.format(
            "Tom", 3, "cups", 2, "cups", "Sue", "cups", "Carl", "he"
        ),
        "two units for one": QUESTION_TEMPLATE.format(
            "Tom", 3, "cups", 2, "miles", "Sue", "cups", "Tom", "he"
        ),
        "a few words": "of flour does Alice have left after she gets",
        "part of a long item": " ".join(random_text(9, 80).split()[30:45]),
        "short item": "what is the boiling point",
        "tiny item": "true or false",
    }
    docs = make_documents(
        spark,
        enumerate(
            f"{random_text(1, 50)} {text} {random_text(2, 50)}"
            for text in passages.values()
        ),
    )
    items = [
        (1, ORIGINAL_QUESTION),
        (7, ORIGINAL_QUESTION),
        (2, random_text(9, 80)),
        (3, "What is the boiling point?"),
        (4, "True or false"),
    ]
    leaks = collect_rows(
        find_leaks(docs, make_df(spark, ITEMS_SCHEMA, items)),
        "doc_id",
        "item_id",
        "verbatim",
    )
    assert {(list(passages)[doc_id], *leak) for doc_id, *leak in leaks} == {
        ("verbatim", 1, True),
        ("other case and punctuation", 1, True),
        ("other slots", 1, False),
        ("part of a long item", 2, True),
        ("short item", 3, True),
    }


def test_windows_do_not_cross_document_boundaries(spark):
    docs = make_documents(
        spark, [(1, "alpha beta gamma"), (2, "delta epsilon")]
    ).coalesce(1)
    assert find_leaks(
        docs, make_df(spark, ITEMS_SCHEMA, [(1, "alpha beta gamma delta epsilon")])
    ).isEmpty()


def test_edge_case_rows_are_flagged_by_text_not_id(spark):
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, [(None, "clean"), (6, "clean")]), allowMissingColumns=True
    )
    items = [
        (1, None),
        (2, ""),
        (None, "a row without an id"),
        (3, "twice the same row"),
        (4, EDGE_CASE_ROWS[-1][1][-200:]),
    ]
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    flagged = flag_contamination(docs, benchmark).filter("contaminated")
    assert collect_rows(flagged, "doc_id", "item_id", "n_items") == [
        (6, 3, 1),
        (6, 3, 1),
        (None, None, 1),
        (2**62, 4, 1),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert (
        clean_docs.columns == docs.columns
        and clean_docs.count() == len(EDGE_CASE_ROWS) + 2 - 4
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, ORIGINAL_QUESTION)]), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_empty_tables(spark, rows, items):
    assert (
        collect_rows(
            drop_contaminated(
                make_documents(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
            )
        )
        == rows
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    docs = table(medium_dir, "documents")
    items = table(medium_dir, "benchmark").text
    flagged = queries.benchmark_contamination(spark, medium_dir)
    expected = [
        doc.doc_id
        for doc in docs.itertuples()
        if any(item in doc.text for item in items)
    ]
    assert flagged.count() == len(docs)
    assert (
        sorted(collect_column(flagged.filter("contaminated"), "doc_id"))
        == sorted(expected)
        != []
    )
