"""Table schemas and the keys that identify contests, candidates and results."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A contest is one single-member district in one election.
CONTEST_KEY = ["election_year", "district_code"]
CANDIDATE_KEY = [*CONTEST_KEY, "name"]
# Deduplication key for results. A recount has a different vote count, so it is not a duplicate.
RESULT_KEY = [*CANDIDATE_KEY, "party_normalized", "votes"]
PARTY_KEY = ["election_year", "party_normalized"]
# A block is the region in which party-list votes are counted.
BLOCK_KEY = ["election_year", "block"]
# Orders a candidate's records by arrival; the latest record has the highest values.
ARRIVAL_ORDER = ["landed_at", "record_id"]


def move_year_last(key: Iterable[str]) -> list[str]:
    """Move ``election_year`` last to speed up sorts. Spark compares whole rows whenever the first column ties."""
    return sorted(key, key=lambda name: name == "election_year")


FACTS_SCHEMA = struct_of(
    prefecture=STRING,
    prefecture_code=STRING,
    district=STRING,
    district_code=STRING,
    dist_no=LONG,
    name=STRING,
    yomi=STRING,  # phonetic reading of the name
    lastname=STRING,
    firstname=STRING,
    last_kana=STRING,
    first_kana=STRING,
    age=LONG,
    party=STRING,
    party_normalized=STRING,
    party_original=STRING,
    recommended=STRING,  # endorsing groups
    status=STRING,
    previous=LONG,  # wins before this election
    duplicate=BOOLEAN,  # also runs on a party list; unrelated to duplicate rows
    win_smd=BOOLEAN,  # won the district
    win_pr=BOOLEAN,  # elected through the party list
    votes=LONG,
    vshare=DOUBLE,  # reported percentage of the contest's votes
    data_type=STRING,
    election_year=LONG,
)

# Values of the status column.
NEWCOMER = "新"
INCUMBENT = "前"
FORMER_MEMBER = "元"

# Metadata columns added to every source file during landing.
TAG_COLUMNS = ("data_type", "election_year")


@dataclass(frozen=True)
class Dataset:
    """A source file layout and the schema of its target table."""

    name: str
    published_fields: tuple[str, ...]
    table_schema: StructType

    @property
    def landed_schema(self) -> StructType:
        """The all-string schema of a landed file, in file column order."""
        return struct_of(**dict.fromkeys(self.published_fields + TAG_COLUMNS, STRING))


DISTRICTS = Dataset(
    name="districts",
    published_fields=(
        "prefecture",
        "dist_no",
        "district",
        "name",
        "yomi",
        "lastname",
        "firstname",
        "last_kana",
        "first_kana",
        "age",
        "party",
        "recommended",
        "status",
        "previous",
        "duplicate",
        "win_smd",
        "win_pr",
        "votes",
        "vshare",
    ),
    table_schema=FACTS_SCHEMA,
)

PR_CANDIDATES = Dataset(
    name="pr_candidates",
    published_fields=("block", "party", "name", "rank", "win_pr"),
    table_schema=struct_of(
        block=STRING,
        party=STRING,
        party_normalized=STRING,
        name=STRING,
        rank=LONG,
        win_pr=BOOLEAN,
        data_type=STRING,
        election_year=LONG,
    ),
)

PR_PARTIES = Dataset(
    name="pr_parties",
    published_fields=("block", "party", "votes", "vshare", "pr_wins"),
    table_schema=struct_of(
        block=STRING,
        party=STRING,
        party_normalized=STRING,
        votes=LONG,
        vshare=DOUBLE,
        pr_wins=LONG,
        data_type=STRING,
        election_year=LONG,
    ),
)

DATASETS = {dataset.name: dataset for dataset in (DISTRICTS, PR_CANDIDATES, PR_PARTIES)}

# The voter register, with at most one row per contest.
ELECTORATES_SCHEMA = struct_of(
    district_code=STRING,
    election_year=LONG,
    block=STRING,
    registered_voters=LONG,
    area_type=STRING,
)

# A record is a landed district line parsed into fields, plus ingestion metadata.
_ARRIVAL_SCHEMA = struct_of(record_id=LONG, landed_at=TIMESTAMP)
RAW_RECORDS_SCHEMA = StructType([*_ARRIVAL_SCHEMA, *DISTRICTS.landed_schema])
CONFORMED_RECORDS_SCHEMA = StructType([*_ARRIVAL_SCHEMA, *FACTS_SCHEMA])
