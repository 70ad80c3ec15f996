"""Deterministic repairs for malformed lines and rows that still contain the correct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import FIELD_PATTERN
from tallyhouse.functions.places import (
    district_number,
    full_prefecture_name,
    extract_prefecture,
    normalize_district_code,
)
from tallyhouse.schema import FORMER_MEMBER, INCUMBENT, NEWCOMER, Dataset

_GROUPED_NUMBER = "[0-9]{1,3}(?:,[0-9]{3}){1,6}"
_PADDING = r"[\s\p{Z}]*+"


def _nullable_field_pattern(value_pattern: str) -> str:
    return f"{_PADDING}(?:{value_pattern}|NA|nan|None)?{_PADDING}"


# Expected formats of the fields around the votes, used to detect columns shifted by an extra comma.
_FIELD_PATTERNS = {
    **dict.fromkeys(
        ("age", "previous", "vshare", "pr_wins"),
        _nullable_field_pattern('[-+.]?[0-9０-９][^",]*+'),
    ),
    **dict.fromkeys(
        ("duplicate", "win_smd", "win_pr"),
        _nullable_field_pattern(r"[01](?:\.0)?|true|false"),
    ),
    "status": _nullable_field_pattern(f"{NEWCOMER}|{INCUMBENT}|{FORMER_MEMBER}"),
    "party": f"(?![0-9]++,){FIELD_PATTERN}",
}


def repair_line(line: Column, dataset: Dataset) -> Column:
    """Repair a landed line with too many fields, or return it unchanged if it cannot be repaired.

    Vote counts split by an unquoted thousands separator are quoted, and anything after the two tag
    columns is truncated. The position of the dataset tag determines which repair applies. An
    unquoted comma in a name also adds a field and can make two numbers look like a split vote count,
    so votes are merged only if the surrounding numeric, flag, status and party fields are then valid.
    """
    field_names = dataset.published_fields
    tags_pattern = f"{dataset.name},{FIELD_PATTERN}"

    def build_pattern(fields: Sequence[str]) -> str:
        return "".join(
            f"{_FIELD_PATTERNS.get(name, FIELD_PATTERN)}," for name in fields
        )

    if "votes" in field_names:
        prefix = build_pattern(field_names[: field_names.index("votes")])
        suffix = build_pattern(field_names[field_names.index("votes") + 1 :])
        line = F.regexp_replace(
            line,
            rf"\A({prefix})({_GROUPED_NUMBER}),({suffix}{tags_pattern})\z",
            '$1"$2",$3',
        )
    return F.regexp_replace(
        line,
        rf"(?s)\A((?:{FIELD_PATTERN},){{{len(field_names)}}}{tags_pattern}),.*",
        "$1",
    )


def with_repaired_codes(facts: DataFrame, prefectures: DataFrame) -> DataFrame:
    """Add each row's normalized district code as ``new_code``.

    Missing codes are rebuilt. For those rows, an unknown prefecture is parsed from the district
    label, which also backfills ``prefecture_code``, and ``dist_no`` is used if the label has no number.
    """
    prefecture_lookup = prefectures.select(
        F.col("prefecture_name").alias("_labelled"),
        F.col("prefecture_code").alias("_code"),
    )
    label = F.when(F.isnull("district_code"), F.col("district"))
    number = F.coalesce(
        district_number(label),
        F.when(F.col("dist_no") > 0, F.col("dist_no").cast("string")),
    )
    rebuilt_code = F.concat("prefecture_code", F.lit("-"), number)
    return (
        facts.withColumn("_labelled", full_prefecture_name(extract_prefecture(label)))
        .join(prefecture_lookup, "_labelled", "left")
        .withColumn("prefecture_code", F.coalesce("prefecture_code", "_code"))
        .select(
            *facts.columns,
            normalize_district_code(F.coalesce("district_code", rebuilt_code)).alias(
                "new_code"
            ),
        )
    )
