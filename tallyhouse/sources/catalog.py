"""Namespaces and views in the Spark catalog."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tallyhouse.functions.text import sql_text

_IDENTIFIER = re.compile("[A-Za-z_][A-Za-z0-9_]*")


def validate_identifier(name: str | None, kind: str) -> str:
    """Return ``name`` if it is a plain SQL identifier, safe for statements and paths; otherwise raise."""
    if not name or not _IDENTIFIER.fullmatch(name):
        raise ValueError(
            f"a {kind} made of letters, digits and underscores is required, got {name!r}"
        )
    return name


def qualify_name(namespace: str, table: str) -> str:
    """Return the qualified name of a table or view."""
    return f"{validate_identifier(namespace, 'namespace')}.{validate_identifier(table, 'table name')}"


def split_qualified_name(name: str) -> tuple[str, str]:
    """Split ``namespace.table`` into its two validated identifiers."""
    namespace, _, table = name.rpartition(".")
    return validate_identifier(namespace, "namespace"), validate_identifier(
        table, "table name"
    )


def create_namespace(
    spark: SparkSession, namespace: str, folder: str | None = None
) -> str:
    """Create ``namespace`` if it does not exist, by default in Spark's warehouse, and return its location."""
    location_clause = f"LOCATION {sql_text(folder)}" if folder else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {validate_identifier(namespace, 'namespace')} {location_clause}"
    )
    return spark.catalog.getDatabase(namespace).locationUri


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or redefine a view. Unlike CREATE OR REPLACE, ALTER never leaves the view temporarily missing."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS {query}")


def register_parquet(spark: SparkSession, name: str, path: str, columns: str) -> None:
    """Register existing Parquet data as the external table ``name`` without copying it."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {sql_text(path)}"
    )
