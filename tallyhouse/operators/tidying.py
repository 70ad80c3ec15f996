"""Cleaning of published source files, whose columns are known only from their headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once, alias_sql
from tallyhouse.functions.csv_fields import header_names, split_fields
from tallyhouse.functions.text import (
    WHITE_SPACE,
    sql_text,
    strip_sql,
    string_array_literal,
)
from tallyhouse.schema import DISTRICTS, TAG_COLUMNS, Dataset
from tallyhouse.session import broadcast_if_small

# Missing-value markers written by spreadsheets and statistics packages.
SOURCE_NULL_MARKERS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "NULL",
        "null",
        "None",
        "<NA>",
    ),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
# Alternative column names used by some source files.
HEADER_ALIASES = {"vshare": "votshare"}


def clean_and_tag(df: DataFrame, tags: Mapping[str, str | int]) -> DataFrame:
    """Trim column names and string values, drop all-null rows and add ``tags`` as literal columns."""
    # Source column names are arbitrary, so reference the columns by position.
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    trim_exprs = [
        strip_sql(name) if data_type == "string" else name
        for name, data_type in positional_df.dtypes
    ]
    return (
        positional_df.dropna(how="all")
        .selectExpr(*trim_exprs)
        .toDF(
            *deduplicate_column_names(
                [name.strip(WHITE_SPACE) for name in df.columns], list(tags)
            )
        )
        .withColumns({tag: F.lit(value) for tag, value in tags.items()})
    )


def deduplicate_column_names(
    names: Sequence[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Add a numeric suffix to names that would collide under Spark's case-insensitive resolution.

    The first column that exactly matches a ``reserved`` name keeps that name.
    """
    unused_reserved = set(reserved)
    used_names = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        if name in unused_reserved:
            unused_reserved.remove(name)
        elif not name or name.lower() in used_names:
            alternatives = (
                f"{name or 'unnamed'}_{suffix}" for suffix in count(2 if name else 1)
            )
            name = next(
                alternative
                for alternative in alternatives
                if alternative.lower() not in used_names
            )
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def find_header_positions(fields: Sequence[str], header: Sequence[str]) -> list[int]:
    """Return each field's first index in ``header``, falling back to its alias, or -1 if absent."""
    names = [
        field if field in header else HEADER_ALIASES.get(field) for field in fields
    ]
    return [header.index(name) if name in header else -1 for name in names]


def with_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with a parsed ``fields`` array, converting null markers to nulls.

    The array itself is null if the line is not well-formed CSV.
    """
    null_markers_sql = ", ".join(map(sql_text, SOURCE_NULL_MARKERS))
    nullified_fields = F.expr(
        f"transform(fields, field -> IF(field IN ({null_markers_sql}), NULL, field))"
    )
    parsed = lines.withColumn("fields", split_fields(F.col("line"))).drop("line")
    return parsed.withColumn("fields", evaluate_once(nullified_fields))


def has_values() -> Column:
    """Return a predicate that is true when ``fields`` contains a non-null value."""
    return F.expr("exists(fields, field -> field IS NOT NULL)")


def count_lines_by_width(lines: DataFrame) -> DataFrame:
    """Count lines by source and field count (``width``), which is null for malformed CSV lines."""
    return lines.groupBy(
        "source_id", F.array_size(split_fields(F.col("line"))).alias("width")
    ).count()


def readable_sources(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return sources whose lines are all valid CSV no wider than the header, with their column ``names``."""
    line_stats = (
        count_lines_by_width(lines)
        .groupBy("source_id")
        .agg(
            F.bool_or(F.isnull("width")).alias("broken"), F.max("width").alias("width")
        )
    )
    return (
        headers.withColumn("names", header_names(F.col("header_line")))
        .join(line_stats, "source_id", "left")
        .filter(
            "names IS NOT NULL AND (broken OR width > array_size(names)) IS NOT TRUE"
        )
        .select("source_id", *TAG_COLUMNS, "names")
    )


def union_sources(
    headers: DataFrame, lines: DataFrame, dataset: Dataset = DISTRICTS
) -> DataFrame:
    """Clean and tag all readable files of a dataset, and union them by column name.

    Missing columns are filled with nulls. If a header repeats a name, the first occurrence is used.
    """
    target_columns = dataset.published_fields
    positions = F.transform(
        string_array_literal(target_columns),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    sources = readable_sources(
        headers.filter(F.col("data_type") == dataset.name), lines
    )
    field_exprs = {
        name: strip_sql(f"get(fields, positions[{index}])")
        for index, name in enumerate(target_columns)
    }
    passthrough_columns = [
        name for name in lines.columns if name not in ("source_id", "line")
    ]
    return (
        with_fields(
            lines.join(
                broadcast_if_small(sources.withColumn("positions", positions)),
                "source_id",
            )
        )
        .filter(has_values())
        .selectExpr(*passthrough_columns, *alias_sql(field_exprs), *TAG_COLUMNS)
    )
