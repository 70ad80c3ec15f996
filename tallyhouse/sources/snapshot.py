"""Snapshots: folders that hold an export of each table as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schema import (
    ELECTORATES_SCHEMA,
    FACTS_SCHEMA,
    PR_CANDIDATES,
    PR_PARTIES,
    RAW_RECORDS_SCHEMA,
    STRING,
    LONG,
    Dataset,
    struct_of,
)
from tallyhouse.sources.lookups import ALIAS_SCHEMA, PREFECTURE_SCHEMA, Lookups


def _published_schema(dataset: Dataset) -> StructType:
    return StructType(
        [dataset.table_schema[name] for name in dataset.landed_schema.names]
    )


TABLE_SCHEMAS = {
    "districts": FACTS_SCHEMA,
    "pr_candidates": _published_schema(PR_CANDIDATES),
    "pr_parties": _published_schema(PR_PARTIES),
    "electorates": ELECTORATES_SCHEMA,
    "raw_candidates": RAW_RECORDS_SCHEMA,
    "raw_lines": struct_of(file_name=STRING, line_no=LONG, line=STRING),
    "source_files": struct_of(
        source_id=LONG, election_year=LONG, data_type=STRING, header_line=STRING
    ),
    "source_lines": struct_of(line_id=LONG, source_id=LONG, line=STRING),
    "party_aliases": ALIAS_SCHEMA,
    "prefecture_codes": PREFECTURE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a snapshot table, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def write(folder: str, **tables_by_name: DataFrame) -> None:
    """Write tables to a snapshot using :data:`TABLE_SCHEMAS`. They must not already exist in it."""
    for name, df in tables_by_name.items():
        df.to(TABLE_SCHEMAS[name]).write.parquet(table_path(folder, name))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot table using its schema from :data:`TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named snapshot tables in the given order."""
    return [table(spark, folder, name) for name in names]


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's fact table."""
    return table(spark, folder, "districts")


def lookups(spark: SparkSession, folder: str) -> Lookups:
    """Read the snapshot's party aliases and prefecture codes."""
    return Lookups(*tables(spark, folder, "party_aliases", "prefecture_codes"))
