"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tallyhouse.named_queries import QUERIES
from tallyhouse.operators.cleaning import filter_accepted
from tallyhouse.plans.loading import conform_lines
from tallyhouse.schema import CANDIDATE_KEY, FACTS_SCHEMA
from tallyhouse.sources.lines import drop_header_lines, read_lines
from tallyhouse.sources.tables import StoredTable
from tallyhouse.streaming.results import get_latest_records_table
from tests.support import (
    HEADER,
    fact,
    make_facts_df,
    make_df,
    timestamp_at_hour,
    make_landed_line,
    get_query_plan,
    setting,
    write_lines,
)

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("conform_candidates", 0),
        ("tidy_district_sources", 0),
        ("party_summary", 1),
        ("closest_contests", 1),
        ("duplicate_audit", 1),
        ("contest_standings", 1),
        ("contest_integrity_audit", 1),
        ("conflicting_results", 1),
        ("seat_flips", 1),
        ("pr_seat_audit", 1),
        ("party_head_to_head", 3),
        ("column_profile", 2),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(
    spark, small_dir, name, expected
):
    plan = get_query_plan(QUERIES[name](spark, small_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_load_scans_files_once_in_jvm_without_shuffle(spark, lookups, tmp_path):
    lines_df = read_lines(
        spark, write_lines(tmp_path / "a.csv", HEADER, make_landed_line())
    )
    plan = get_query_plan(
        filter_accepted(conform_lines(drop_header_lines(lines_df), lookups))
    )
    assert count_shuffles(plan) == 0
    assert len(re.findall(r"^\(\d+\) Scan text", plan, re.MULTILINE)) == 1
    assert plan.count("split(line") == 1
    assert "Python" not in plan


def test_schema_inference_scans_source_lines_once(spark, small_dir):
    assert (
        get_query_plan(QUERIES["infer_source_schemas"](spark, small_dir)).count(
            "source_lines.parquet"
        )
        == 1
    )


def test_conform_codegen_stays_below_jit_limit(spark, small_dir, lookups, tmp_path):
    lines_df = read_lines(
        spark, write_lines(tmp_path / "a.csv", HEADER, make_landed_line())
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        generated_code = get_query_plan(
            QUERIES["conform_candidates"](spark, small_dir), "codegen"
        )
        generated_code += get_query_plan(
            conform_lines(drop_header_lines(lines_df), lookups), "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT
    )


def test_predicate_pushdown_and_column_pruning_apply_through_view(spark, small_dir):
    plan = get_query_plan(QUERIES["prefecture_drilldown"](spark, small_dir))
    assert (
        "EqualTo(election_year,2024)" in plan and "EqualTo(prefecture_code,13)" in plan
    )
    assert "yomi" not in plan


def test_top_two_window_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_query_plan(QUERIES["closest_contests"](spark, small_dir), "simple")
    assert re.search(
        r"TakeOrderedAndProject.*Exchange.*WindowGroupLimit[^\n]*Partial",
        plan,
        re.DOTALL,
    )


def test_election_year_filter_prunes_partitions(spark, namespace):
    table = StoredTable(spark, f"{namespace}.districts", FACTS_SCHEMA)
    table.append(
        make_facts_df(spark, [fact(2021, "13-01", "a"), fact(2024, "13-01", "b")])
    )
    (input_file,) = spark.table(table.name).filter("election_year = 2024").inputFiles()
    assert "election_year=2024" in input_file


def test_key_lookup_applies_semi_join_before_shuffle(spark, namespace):
    table = get_latest_records_table(spark, f"{namespace}.current", [])
    df = make_df(
        spark, table.schema.toDDL(), [(1, timestamp_at_hour(0), "13-01", "a", 2024)]
    )
    table.append(df)
    plan = get_query_plan(table.read_matching(df.select(*CANDIDATE_KEY)), "simple")
    assert re.search(r"Exchange hashpartitioning.*LeftSemi.*FileScan", plan, re.DOTALL)
