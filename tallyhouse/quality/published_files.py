"""Checks on published source files before ingestion into the raw zone.

Both checks take the ``headers`` and ``lines`` DataFrames returned by
``sources.published.read_sources``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import null_to_zero
from tallyhouse.functions.csv_fields import header_names
from tallyhouse.functions.text import strip, string_array_literal
from tallyhouse.operators import tidying
from tallyhouse.schema import DATASETS

# The inferable types, ordered from narrowest to widest.
_TYPES = ("bigint", "double", "string")
_PLAIN_INTEGER = r"\A[+-]?[0-9]++\z"
_PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def validate_sources(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each file's header and field counts against the layout that loads map by position."""
    expected_columns = F.coalesce(
        *(
            F.when(
                F.col("data_type") == name,
                string_array_literal(dataset.published_fields),
            )
            for name, dataset in DATASETS.items()
        )
    )
    sources = headers.filter(
        F.col("data_type").isin(*DATASETS) & (F.col("header_line") != "")
    ).select(
        "source_id",
        expected_columns.alias("expected"),
        F.coalesce(header_names(F.col("header_line")), F.array("header_line")).alias(
            "names"
        ),
    )

    def format_difference(left_column: str, right_column: str) -> Column:
        return F.array_join(
            F.filter(left_column, lambda name: ~F.array_contains(right_column, name)),
            ",",
        )

    def count_lines_where(condition: str) -> Column:
        return null_to_zero(F.sum(F.when(F.expr(condition), F.col("count"))))

    return (
        sources.join(tidying.count_lines_by_width(lines), "source_id", "left")
        .groupBy(*sources.columns)
        .agg(
            format_difference("expected", "names").alias("missing_columns"),
            format_difference("names", "expected").alias("unexpected_columns"),
            (F.col("names") == F.col("expected")).alias("header_ok"),
            count_lines_where("true").alias("line_count"),
            count_lines_where("width IS NULL").alias("broken_lines"),
            count_lines_where("width < array_size(names)").alias("short_lines"),
            count_lines_where("width > array_size(names)").alias("long_lines"),
        )
        .drop("expected", "names")
    )


def infer_source_schemas(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each parseable file."""
    value = F.col("value")
    type_index = (
        # A value that sorts after the digits cannot be numeric, so most text skips the regex checks.
        F.when(value >= ":", _TYPES.index("string"))
        .when(
            value.rlike(_PLAIN_INTEGER) & value.try_cast("bigint").isNotNull(),
            _TYPES.index("bigint"),
        )
        .when(value.rlike(_PLAIN_DECIMAL), _TYPES.index("double"))
        .when(value != "", _TYPES.index("string"))
    )
    sources = headers.select(
        "source_id", header_names(F.col("header_line")).alias("names")
    )
    header_widths = sources.select("source_id", F.array_size("names").alias("width"))
    column_stats = (
        tidying.with_fields(lines.join(header_widths, "source_id"))
        # An unparseable line flags every column of its file, so the lines only need to be split once.
        .withColumn(
            "unreadable", F.expr("fields IS NULL OR array_size(fields) > width")
        )
        .filter(F.col("unreadable") | tidying.has_values())
        .withColumn("index", F.explode(F.expr("sequence(0, width - 1)")))
        .withColumn("value", strip(F.get("fields", "index")))
        .withColumn("type_no", type_index)
        .groupBy("source_id", "index")
        .agg(
            F.max("type_no").alias("type_no"),
            F.count("type_no").alias("values"),
            F.count("*").alias("lines"),
            F.bool_or("unreadable").alias("unreadable"),
        )
    )
    return (
        sources.select("source_id", F.posexplode("names").alias("index", "column_name"))
        .join(column_stats, ["source_id", "index"], "left")
        .filter("unreadable IS NOT TRUE")
        .select(
            "source_id",
            (F.col("index") + 1).cast("bigint").alias("column_no"),
            "column_name",
            F.coalesce(
                F.get(string_array_literal(_TYPES), "type_no"), F.lit("string")
            ).alias("inferred_type"),
            null_to_zero("values").alias("value_count"),
            null_to_zero(F.col("lines") - F.col("values")).alias("missing_count"),
        )
    )
