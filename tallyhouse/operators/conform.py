"""Conversion of raw lines and records to typed table rows, shared by all loads and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import all_not_null, evaluate_once
from tallyhouse.functions.csv_fields import split_fields
from tallyhouse.operators import cleaning, enrichment
from tallyhouse.schema import CANDIDATE_KEY, DISTRICTS, Dataset
from tallyhouse.sources.lookups import Lookups


def parse_csv_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` as CSV and add its fields as string columns, matched to ``schema`` by position.

    A line that is invalid CSV or has the wrong number of fields gets the reason ``malformed``.
    """
    return lines.withColumn(
        "_fields", evaluate_once(split_fields(F.col("line")))
    ).selectExpr(
        *lines.columns,
        *(
            f"get(_fields, {index}) AS {name}"
            for index, name in enumerate(schema.names)
        ),
        f"IF(array_size(_fields) <=> {len(schema)}, NULL, '{cleaning.MALFORMED}') AS {cleaning.REASON_COLUMN}",
    )


def clean_fields(records: DataFrame, dataset: Dataset = DISTRICTS) -> DataFrame:
    """Trim every field and parse the numeric ones, setting ``reason`` on rejected records."""
    string_cols = [
        name
        for name in dataset.landed_schema.names
        if name not in cleaning.NUMERIC_COLUMNS
    ]
    return cleaning.parse_numbers(cleaning.strip_fields(records, string_cols))


def validate_lines(lines: DataFrame, dataset: Dataset = DISTRICTS) -> DataFrame:
    """Add the rejection ``reason`` to each raw line, or null if the line is valid."""
    cleaned_df = clean_fields(parse_csv_fields(lines, dataset.landed_schema), dataset)
    return cleaned_df.select(*lines.columns, cleaning.REASON_COLUMN)


def conform(
    records: DataFrame, lookups: Lookups, dataset: Dataset = DISTRICTS
) -> DataFrame:
    """Convert raw string fields to the table columns of ``dataset``, followed by ``reason``.

    Missing fields are null. Extra columns, such as a record's id or file, are passed through first.
    No row is dropped or duplicated; split the result with :func:`cleaning.filter_accepted` and
    :func:`cleaning.filter_rejected`.
    """
    table_cols = dataset.table_schema.names
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in dataset.landed_schema.names
        if name not in records.columns
    }
    df = cleaning.parse_flags(clean_fields(records.withColumns(missing_cols), dataset))
    if dataset == DISTRICTS:
        df = enrichment.with_canonical_party(df, lookups.aliases)
        df = enrichment.with_place_codes(df, lookups.prefectures)
        df = cleaning.nullify_missing_values(df, table_cols)
    else:
        df = cleaning.nullify_missing_values(df, table_cols)
        df = enrichment.resolve_alias(df, lookups.aliases, "party", "party_normalized")
    passthrough_cols = [
        name
        for name in records.columns
        if name not in (*table_cols, cleaning.REASON_COLUMN)
    ]
    return df.select(*passthrough_cols, *table_cols, cleaning.REASON_COLUMN)


def conform_for_upsert(records: DataFrame, lookups: Lookups) -> DataFrame:
    """Conform district records for an upsert by candidate key, also rejecting those with a null key column.

    Rejected records retain their raw values, so that they can be fixed and resubmitted.
    """
    df = conform(records.withColumn("_record", F.struct(*records.columns)), lookups)
    missing_key_reason = F.when(~all_not_null(*CANDIDATE_KEY), cleaning.MISSING_KEY)
    df = df.withColumn(
        cleaning.REASON_COLUMN, F.coalesce(cleaning.REASON_COLUMN, missing_key_reason)
    )
    return cleaning.with_reject_details(df, "_record.*").drop("_record")
