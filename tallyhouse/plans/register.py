"""Loading and reconciliation of the voter register, used by the turnout and electoral block reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, null_to_zero
from tallyhouse.operators.merging import first_per_key
from tallyhouse.schema import CONTEST_KEY, ELECTORATES_SCHEMA
from tallyhouse.sources import catalog
from tallyhouse.sources.tables import (
    StoredTable,
    in_year_partitions,
    read_table,
    collect_partition_years,
)


def load_electorates(spark: SparkSession, path: str, namespace: str) -> DataFrame:
    """Upsert the Parquet voter register at ``path`` into ``<namespace>.electorates``.

    Entries are matched by year and district code, and unmatched existing entries are kept. The load
    is idempotent. Returns the :func:`reconcile_electorates` report for the updated table.
    """
    facts = read_table(spark, namespace)
    incoming = spark.read.schema(ELECTORATES_SCHEMA).parquet(path)
    table = StoredTable(
        spark, catalog.qualify_name(namespace, "electorates"), ELECTORATES_SCHEMA
    )
    years = collect_partition_years(incoming)
    existing = table.read().filter(in_year_partitions(years))
    combined = incoming.withColumn("stored", F.lit(False)).union(
        existing.withColumn("stored", F.lit(True))
    )
    table.replace_years(
        first_per_key(combined, CONTEST_KEY, ["stored", *ELECTORATES_SCHEMA.names]),
        years,
    )
    return reconcile_electorates(facts, table.read())


def reconcile_electorates(facts: DataFrame, electorates: DataFrame) -> DataFrame:
    """Return one row per register entry or contest, with a ``status`` showing whether turnout can be computed."""
    contests = facts.filter(all_not_null(*CONTEST_KEY)).groupBy(*CONTEST_KEY).count()
    status = (
        F.when(F.isnull("listed"), "no_entry")
        .when(F.isnull("count"), "no_contest")
        .when(F.col("registered_voters") > 0, "matched")
        .otherwise("no_voters")
    )
    return (
        electorates.withColumn("listed", F.lit(True))
        .join(contests, CONTEST_KEY, "full")
        .withColumns({"result_rows": null_to_zero("count"), "status": status})
        .select(
            *CONTEST_KEY,
            "block",
            "registered_voters",
            "area_type",
            "result_rows",
            "status",
        )
    )
