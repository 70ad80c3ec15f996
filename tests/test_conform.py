"""Tests for the cleaning, enrichment and tidying operators on small hand-written DataFrames."""

import pytest

from tallyhouse.operators import cleaning, conform, enrichment, tidying
from tallyhouse.schema import CONFORMED_RECORDS_SCHEMA, FACTS_SCHEMA
from tallyhouse.sources import snapshot
from tallyhouse.sources.lookups import read_aliases
from tests.odd_snapshot import WIDE_SPACE
from tests.support import (
    make_df,
    make_record,
    make_records_df,
    collect_rows,
    write_lines,
)


def test_clean_and_tag_strips_whitespace_drops_null_rows_and_adds_tags(spark):
    rows = [
        (" 東京都 ", 50000.0),
        (f"大阪府{WIDE_SPACE}", 48000.0),
        (None, None),
        (" ", None),
    ]
    df = make_df(spark, "a string, b double", rows).toDF(" pre.fecture ", "votes")
    cleaned_df = tidying.clean_and_tag(
        df, {"data_type": "districts", "election_year": 2024}
    )
    assert cleaned_df.columns == ["pre.fecture", "votes", "data_type", "election_year"]
    assert collect_rows(cleaned_df) == [
        ("東京都", 50000.0, "districts", 2024),
        ("大阪府", 48000.0, "districts", 2024),
        ("", None, "districts", 2024),
    ]


def test_clean_and_tag_overwrites_tag_in_place_and_renames_conflicting_columns(spark):
    df = make_df(spark, "a int, b int, c int, d int, e int", [(1, 2, 3, 4, 5)]).toDF(
        "YEAR", "year", "x", "x", ""
    )
    cleaned_df = tidying.clean_and_tag(df, {"year": 2024})
    assert cleaned_df.first().asDict() == {
        "YEAR_2": 1,
        "year": 2024,
        "x": 3,
        "x_2": 4,
        "unnamed_1": 5,
    }


def test_clean_fields_parses_available_columns(spark):
    rows = [("50,000", "45", "35.5", "山田"), ("", None, "inf", " 山田太郎 ")]
    cleaned_df = conform.clean_fields(
        make_df(spark, "votes string, age string, vshare string, name string", rows)
    )
    assert collect_rows(cleaning.filter_accepted(cleaned_df)) == [
        (50000, 45, 35.5, "山田"),
        (None, None, None, "山田太郎"),
    ]
    assert collect_rows(
        conform.clean_fields(make_df(spark, "name string", [(" a",)]))
    ) == [("a", None)]


def test_clean_fields_rejects_only_infinite_counts(spark):
    votes = ["inf", " -Infinity ", "1e999", "i,nf", "nan", "1e30", "many"]
    cleaned_df = conform.clean_fields(
        make_df(spark, "votes string", [(value,) for value in votes])
    )
    assert (
        collect_rows(cleaned_df) == [(None, "infinite_number")] * 4 + [(None, None)] * 3
    )


def test_parse_flags_accepts_numeric_and_string_columns(spark):
    flags_df = make_df(
        spark,
        "win_smd bigint, win_pr double, duplicate string, dup boolean",
        [(1, 0.0, "1", False)],
    )
    assert collect_rows(cleaning.parse_flags(flags_df)) == [(True, False, True, False)]


def test_nullify_missing_values_requires_exact_match(spark):
    values = ("NA", "nan", "", "None", "na", 0)
    df = make_df(
        spark, "a string, b string, c string, d string, e string, f int", [values]
    )
    assert collect_rows(cleaning.nullify_missing_values(df, df.columns)) == [
        (None, None, None, None, "na", 0)
    ]


def test_party_aliases_are_normalized_and_unknown_parties_pass_through(spark, lookups):
    expected = {
        "自民": "自由民主党",
        "立民": "立憲民主党",
        "維新": "日本維新の会",
        "新党X": "新党X",
        "Ｎ党": "Ｎ党",
        None: None,
    }
    parties_df = make_df(spark, "party string", [(party,) for party in expected])
    normalized_df = enrichment.with_canonical_party(parties_df, lookups.aliases)
    assert (
        dict(collect_rows(normalized_df, "party_original", "party_normalized"))
        == expected
    )


def test_with_place_codes_derives_prefecture_and_district_codes(spark, lookups):
    expected = {
        ("東京都", "東京1区", "13", "13-01"),
        ("大阪府", "大阪3区", "27", "27-03"),
        ("京都", "京都６区", "26", "26-06"),
        ("沖縄", "沖縄区", "47", None),
        ("不明", "不明1区", None, None),
        (None, None, None, None),
    }
    places_df = make_df(
        spark, "prefecture string, district string", [row[:2] for row in expected]
    )
    assert (
        set(collect_rows(enrichment.with_place_codes(places_df, lookups.prefectures)))
        == expected
    )


def test_built_in_prefecture_codes_match_standard_codes(spark, lookups, small_dir):
    assert sorted(collect_rows(lookups.prefectures)) == sorted(
        collect_rows(snapshot.lookups(spark, small_dir).prefectures)
    )


def test_conform_output_matches_conformed_records_schema(spark, lookups):
    conformed_df = cleaning.filter_accepted(
        conform.conform(make_records_df(spark, [make_record(1, 0, "A", 5)]), lookups)
    )
    assert conformed_df.schema.toNullable() == CONFORMED_RECORDS_SCHEMA


def test_conform_handles_missing_and_already_numeric_columns(spark, lookups):
    records_df = make_df(
        spark,
        "party string, votes string, age int, win_smd double",
        [("自民", "50,000", 0, 1.0)],
    )
    conformed_df = cleaning.filter_accepted(conform.conform(records_df, lookups))
    assert conformed_df.schema.toNullable() == FACTS_SCHEMA
    assert collect_rows(
        conformed_df, "party_normalized", "votes", "age", "win_smd", "district_code"
    ) == [("自由民主党", 50000, 0, True, None)]


def test_read_aliases_deduplicates_rows_and_rejects_conflicting_mappings(
    spark, tmp_path
):
    duplicates_path = write_lines(
        tmp_path / "repeated.csv", "alias,canonical", "森,森の党", "森,森の党"
    )
    assert collect_rows(read_aliases(spark, duplicates_path)) == [("森", "森の党")]
    with pytest.raises(ValueError, match="several canonical names"):
        read_aliases(
            spark,
            write_lines(
                tmp_path / "ambiguous.csv", "alias,canonical", "森,森の党", "森,森の会"
            ),
        )
