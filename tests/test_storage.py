"""Tests for atomicity, idempotency and catalog recovery of stored tables and result folders."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from tallyhouse.schema import CANDIDATE_KEY, FACTS_SCHEMA, STRING, LONG, struct_of
from tallyhouse.session import (
    SHARED_FOLDER_SETTING,
    broadcast_if_small,
    get_shared_folder,
)
from tallyhouse.sources import catalog
from tallyhouse.sources.files import StoragePath, VersionedFolders
from tallyhouse.sources.results import FORMATS, ResultFolder
from tallyhouse.sources.tables import (
    KeyedTable,
    LoadId,
    StoredTable,
    collect_partition_years,
)
from tests.support import (
    collect_column,
    fact,
    make_facts_df,
    inject_failure,
    make_df,
    get_query_plan,
    collect_rows,
    stop_at,
    write_parquet,
)


@pytest.fixture
def table(spark, namespace):
    stored_table = StoredTable(spark, f"{namespace}.districts", FACTS_SCHEMA)
    stored_table.append(
        make_facts_df(
            spark,
            [fact(2021, "13-01", "a"), fact(2024, "13-01", "b"), fact(None, None, "c")],
        )
    )
    return stored_table


def make_single_fact_df(spark, year, name):
    return make_facts_df(spark, [fact(year, "13-01", name)])


def read_candidate_names(table):
    """Return the sorted, concatenated names, asserting that the SQL view and table.read() agree."""
    names = sorted(collect_column(table.spark.table(table.name), "name"))
    assert names == sorted(collect_column(table.read(), "name"))
    return "".join(names)


def test_new_table_is_empty_with_expected_schema(spark, namespace):
    table = StoredTable(spark, f"{namespace}.districts", FACTS_SCHEMA)
    assert spark.table(table.name).schema == FACTS_SCHEMA
    assert read_candidate_names(table) == ""


def test_missing_table_raises_when_create_is_false(spark, namespace):
    with pytest.raises(LookupError, match="nothing has been loaded"):
        StoredTable(spark, f"{namespace}.districts", FACTS_SCHEMA, create=False)


@pytest.mark.parametrize("name", ["districts", "a.b; DROP TABLE c", "a./b", ".b"])
def test_rejects_invalid_or_unqualified_table_names(spark, name):
    with pytest.raises(ValueError, match="is required"):
        StoredTable(spark, name, FACTS_SCHEMA)


def test_retried_append_is_idempotent_across_compaction(spark, table):
    table.append(make_single_fact_df(spark, 2024, "d"), LoadId("feed", 0))
    table.append(make_single_fact_df(spark, 2024, "d"), LoadId("feed", 0))
    table.compact()
    table.append(make_single_fact_df(spark, 2024, "d"), LoadId("feed", 0))
    table.append(make_single_fact_df(spark, -5, "e"), LoadId("feed", 1))
    assert read_candidate_names(table) == "abcde"
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "load_no=1",
        "load_no=2",
    ]


def test_replace_accepts_query_over_same_table(table):
    original_df = table.read()
    table.replace(original_df.filter("name != 'b'"))
    assert read_candidate_names(table) == "ac"
    assert original_df.count() == 3


def test_replace_years_preserves_other_years_and_later_appends(spark, table):
    table.replace_years(make_single_fact_df(spark, 2024, "x"), [2024, None])
    table.append(make_single_fact_df(spark, 2024, "y"))
    assert read_candidate_names(table) == "axy"
    table.replace_years(make_single_fact_df(spark, 2024, "z"), [2024])
    assert read_candidate_names(table) == "az"


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="stopped at"):
        table.replace(inject_failure(table.read()))
    with stop_at(VersionedFolders, "finish"):
        table.append(make_single_fact_df(spark, 2024, "lost"))
    assert read_candidate_names(table) == "abc"
    table.append(make_single_fact_df(spark, 2024, "d"))
    assert read_candidate_names(table) == "abcd"


def test_opening_table_recovers_from_failed_view_publish(spark, table):
    with stop_at(catalog, "publish_view"):
        table.replace(make_single_fact_df(spark, 2024, "x"))
    assert spark.table(table.name).count() == 3
    assert read_candidate_names(StoredTable(spark, table.name, FACTS_SCHEMA)) == "x"


def test_opening_table_restores_missing_catalog_entries(spark, table):
    table.replace_years(make_single_fact_df(spark, 2024, "x"), [2024])
    spark.sql(f"DROP VIEW {table.name}")
    spark.sql(f"DROP TABLE {table.name}_loads")
    assert (
        read_candidate_names(StoredTable(spark, table.name, FACTS_SCHEMA, create=False))
        == "acx"
    )


def test_updating_adopted_rows_does_not_modify_source_files(spark, namespace, tmp_path):
    source_path = tmp_path / "original.parquet"
    write_parquet(
        source_path,
        [fact(2021, "13-01", "a"), fact(2024, "13-01", "b"), fact(None, None, "c")],
        FACTS_SCHEMA,
    )
    original_bytes = source_path.read_bytes()
    table = StoredTable(spark, f"{namespace}.districts", FACTS_SCHEMA)
    table.adopt(str(source_path))
    table.append(make_single_fact_df(spark, 2021, "d"))
    assert read_candidate_names(table) == "abcd"

    table.replace_years(make_single_fact_df(spark, 2024, "x"), [2024])
    spark.sql(f"DROP VIEW {table.name}")
    spark.sql(f"DROP TABLE {table.name}_adopted")
    assert (
        read_candidate_names(StoredTable(spark, table.name, FACTS_SCHEMA, create=False))
        == "acdx"
    )

    table.replace(table.read().filter("name != 'a'"))
    assert read_candidate_names(table) == "cdx"
    assert source_path.read_bytes() == original_bytes
    with pytest.raises(ValueError, match="only a new table"):
        table.adopt(str(source_path))


def test_keyed_table_returns_latest_version_across_compactions(spark, namespace):
    schema = struct_of(name=STRING, size=LONG)
    table = KeyedTable(
        spark, f"{namespace}.sizes", schema, ["name"], shown="size > 0", max_loads=2
    )
    for rows in ([("a", 1), ("b", 1), (None, 1)], [("a", 2)], [("b", 0)], [(None, 3)]):
        table.append(make_df(spark, schema.toDDL(), rows))
    assert dict(collect_rows(spark.table(table.name))) == {"a": 2, None: 3}
    assert len(table.superseded_folders()) == 3


def test_last_upsert_and_previous_version_are_readable_after_compaction(
    spark, namespace
):
    schema = struct_of(name=STRING, size=LONG)
    table = KeyedTable(spark, f"{namespace}.sizes", schema, ["name"], max_loads=1)
    for rows in ([("a", 1), ("b", 1)], [("a", 2)], [("a", 3)]):
        table.append(make_df(spark, schema.toDDL(), rows))
    last_upsert_df = table.read_last_upsert(spark)
    assert table.superseded_folders()
    assert collect_rows(last_upsert_df) == [("a", 3)]
    assert collect_rows(
        table.read_matching(last_upsert_df.select("name"), before_last_upsert=True)
    ) == [("a", 2)]


def test_keyed_table_reads_and_compacts_only_affected_buckets(spark, namespace):
    def open_table():
        return KeyedTable(
            spark,
            f"{namespace}.current",
            FACTS_SCHEMA,
            CANDIDATE_KEY,
            max_loads=2,
            buckets=8,
        )

    table = open_table()
    table.append(
        make_facts_df(
            spark, [fact(2024, f"13-{i:02}", "a", votes=0) for i in range(80)]
        )
    )
    for votes in (1, 2, 3):
        table.append(make_facts_df(spark, [fact(2024, "13-01", "a", votes=votes)]))
    assert 0 < table.read_load(4).count() < 25
    matching_df = table.read_matching(
        make_single_fact_df(spark, 2024, "a").select(*CANDIDATE_KEY)
    )
    assert collect_column(matching_df, "votes") == [3]
    assert len({Path(path).parent.name for path in matching_df.inputFiles()}) == 1

    spark.sql(f"DROP VIEW {table.name}")
    spark.sql(f"DROP TABLE {table.name}_loads")
    assert sorted(collect_column(open_table().read(), "votes")) == [0] * 79 + [3]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "load_no=2",
        "load_no=3",
    ]


def test_append_path_accesses_do_not_grow_with_load_count(spark, namespace, tmp_path):
    def count_path_accesses(num_prior_loads):
        table = StoredTable(spark, f"{namespace}.after_{num_prior_loads}", FACTS_SCHEMA)
        for i in range(num_prior_loads):
            (tmp_path / f"after_{num_prior_loads}" / f"load_no={i + 1}").mkdir()
        table.replace(make_single_fact_df(spark, 2024, "a"))
        with (
            mock.patch.object(
                VersionedFolders,
                "numbers",
                side_effect=AssertionError("listed all loads"),
            ),
            mock.patch.object(
                StoragePath, "__init__", autospec=True, side_effect=StoragePath.__init__
            ) as mock_path_init,
        ):
            table.append(make_single_fact_df(spark, 2024, "b"), LoadId("feed", 0))
        return mock_path_init.call_count

    catalog.create_namespace(spark, namespace, str(tmp_path))
    assert count_path_accesses(1000) == count_path_accesses(10)


def test_latest_version_is_found_despite_corrupt_pointer_file(spark, tmp_path):
    folders = VersionedFolders(StoragePath(spark, str(tmp_path)), "run")
    folders.finish(5, {"run": 5})
    (tmp_path / "_newest.json").write_text("")
    assert (folders.latest_receipt(), folders.next_number()) == ({"run": 5}, 6)


def test_out_of_range_years_share_one_partition_and_preserve_values(spark, table):
    out_of_range_df = make_facts_df(
        spark, [fact(year, "13-01", "x") for year in range(-300, 300)]
    )
    stored_df = table.read_load(table.append(out_of_range_df))
    assert collect_partition_years(out_of_range_df) == [None]
    assert len({Path(path).parent for path in stored_df.inputFiles()}) == 1
    assert sorted(collect_column(stored_df, "election_year")) == list(range(-300, 300))
    assert spark.table(table.name).filter("election_year IN (7, 2024)").count() == 2


def test_stable_result_path_contains_only_latest_rows(spark, tmp_path):
    folder = ResultFolder(spark, str(tmp_path))
    folder.save({"report": make_single_fact_df(spark, 2024, "old")})
    with stop_at(StoragePath, "move_to", call=3):
        folder.save({"report": make_single_fact_df(spark, 2024, "half moved")})
    assert collect_column(folder.read("report"), "name") == ["half moved"]
    folder.save({"report": make_single_fact_df(spark, 2024, "new")})
    assert collect_column(
        spark.read.csv(str(tmp_path / "report"), header=True), "name"
    ) == ["new"]

    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError):
        folder.save({"notes": make_single_fact_df(spark, 2024, "x")})


@pytest.mark.parametrize("file_format", FORMATS)
def test_saved_results_round_trip(spark, tmp_path, file_format):
    rows = [
        (' 𠮷田, "x"\\ ', 0.1),
        ("", None),
        (None, -1e30),
        ("two\nlines", 2.0),
        ("#null", 3.0),
    ]
    folder = ResultFolder(spark, str(tmp_path))
    folder.save(
        {"sample": make_df(spark, "name string, share double", rows).coalesce(1)},
        file_format,
    )
    assert collect_rows(folder.read("sample")) == rows


def test_only_successful_run_overwrites_saved_results(spark, tmp_path):
    folder = ResultFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read("first")
    folder.save({"first": make_single_fact_df(spark, 2024, "old")})
    with pytest.raises(Exception, match="stopped at"):
        folder.save(
            {
                "first": make_single_fact_df(spark, 2024, "lost"),
                "second": inject_failure(make_single_fact_df(spark, 2024, "x")),
            }
        )
    assert collect_column(folder.read("first"), "name") == ["old"]
    folder.save({"first": make_single_fact_df(spark, 2024, "new")})
    assert collect_column(folder.read("first"), "name") == ["new"]


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_broadcast_hint_respects_row_and_byte_limits(spark):
    assert "broadcast" in get_query_plan(
        broadcast_if_small(spark.range(5), max_rows=5), "extended"
    )
    assert "broadcast" not in get_query_plan(
        broadcast_if_small(spark.range(6), max_rows=5), "extended"
    )
    large_rows_df = spark.range(2).selectExpr("repeat('x', 600) AS text")
    assert "broadcast" not in get_query_plan(
        broadcast_if_small(large_rows_df, max_bytes=1000), "extended"
    )
