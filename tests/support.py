"""Test data builders and assertion helpers."""

from __future__ import annotations

import csv
import io
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schema import DISTRICTS, FACTS_SCHEMA, RAW_RECORDS_SCHEMA
from tallyhouse.session import create_small_df

HEADER = ",".join(DISTRICTS.landed_schema.names)


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2025, 4, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(ddl))


def fact(year, code, name, party=None, votes=None, **overrides) -> dict:
    """Build a fact table row. Unspecified columns are treated as null."""
    place_codes = {"district_code": code, "prefecture_code": code and code[:2]}
    return {
        "election_year": year,
        **place_codes,
        "name": name,
        "party_normalized": party,
        "votes": votes,
        **overrides,
    }


def make_fields(name: str = "候補", votes: object = 100, **overrides: object) -> dict:
    """Build the string fields of a valid landed record for 東京1区 in 2024, applying any ``overrides``."""
    defaults = {
        "prefecture": "東京",
        "district": "東京1区",
        "party": "自民",
        "election_year": 2024,
    }
    values = {**defaults, "name": name, "votes": votes, **overrides}
    return {
        column: None if value is None else str(value)
        for column, value in values.items()
    }


def make_record(
    record_id: int, landed_hour: float, name: str, votes: object, **overrides: object
) -> dict:
    return {
        "record_id": record_id,
        "landed_at": timestamp_at_hour(landed_hour),
        **make_fields(name, votes, **overrides),
    }


def to_csv_line(values: Iterable[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_landed_line(
    name: str = "候補", votes: object = 100, **overrides: object
) -> str:
    return to_csv_line(
        map(make_fields(name, votes, **overrides).get, DISTRICTS.landed_schema.names)
    )


def make_facts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_small_df(
        spark,
        ([row.get(name) for name in FACTS_SCHEMA.names] for row in rows),
        FACTS_SCHEMA,
    )


def make_records_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_small_df(
        spark,
        ([row.get(name) for name in RAW_RECORDS_SCHEMA.names] for row in rows),
        RAW_RECORDS_SCHEMA,
    )


def inject_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a ``name`` column that fails any job that evaluates it."""
    return df.repartition(2).withColumn(
        "name", F.raise_error(F.concat(F.lit("stopped at "), "name")).cast("string")
    )


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and returning timestamps as timezone-aware datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""

    def normalize_timestamps(row: Sequence) -> tuple:
        return tuple(
            v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row
        )

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
            if both_floats
            else left == right
        )

    actual, expected = (
        sorted(map(normalize_timestamps, rows), key=sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(snapshot_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a snapshot and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(snapshot_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def stop_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash on the given call to ``function`` and assert that the enclosed job fails."""
    original = getattr(owner, function)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, fail_on_nth_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
