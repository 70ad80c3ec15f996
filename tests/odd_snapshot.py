"""Generate a small, low-cardinality snapshot that covers combinations of nulls, duplicates and ties.

All people, parties and deliberately malformed strings are synthetic test data.
"""

from __future__ import annotations

import random
from pathlib import Path

from tallyhouse.schema import DATASETS, DISTRICTS, Dataset
from tallyhouse.sources import snapshot
from tests.support import to_csv_line, timestamp_at_hour, write_parquet

WIDE_SPACE = chr(0x3000)
NO_BREAK_SPACE = chr(0xA0)
BYTE_ORDER_MARK = chr(0xFEFF)

YEARS = [2012, 2017, 2021, 2021, 2024, 2024]
CODES = [
    f"{prefecture}-{number:02d}"
    for prefecture in ("13", "26", "99")
    for number in range(1, 9)
]
PARTIES = ["森の党", "森の党", "海風連合", "海風", "星", "𠮷野会", "Ｚ党", "", "a,b"]
NAMES = [
    "山 一",
    "山一",
    f"山{WIDE_SPACE}一",
    "𠮷田",
    "ｱｲ",
    'say "hi", ok',
    " ",
    *(f"候補{n}" for n in range(25)),
]
ALIASES = [
    ("森", "森の党"),
    ("海風", "海風連合"),
    ("海", "海風"),
    ("Z党", "Z党"),
    ("None", "無党"),
    ("空", "NA"),
]
PREFECTURES = [("北海道", "01"), ("岩手県", "03"), ("東京都", "13"), ("京都府", "26")]

NUMBERS = [
    *["0", "7", "100", "100", "250", "250"] * 6,
    *(
        "50,000",
        "１２",
        "45.9",
        "-1.9",
        ".5",
        "5.",
        "1e2",
        "1_0",
        "1__0",
        "+3",
        "1d",
        "0x1F",
        "12 3",
        "nan",
        "NA",
        "",
    ),
    *("1e30", "9223372036854775808", "inf", "-Infinity", "1e999"),
]
FLAGS = ["1", "0", "1", "0", "1.0", "0.0", "true", "false", "yes", "TRUE", "NA"]
TEXTS = {
    "prefecture": ["東京", "東京", "東京都", "京都", "岩手", "北海道", "不明", "NA"],
    "district": [
        "東京1区",
        "東京1区",
        "東京１区",
        "第2の3区4区",
        "東京003区",
        "東京123区",
        "東京区",
    ],
    "name": [*NAMES[:7], "None"],
    "party": [
        *PARTIES,
        "森",
        "海",
        "空",
        "None",
        "N/A",
        "森 の党",
        "森の会",
        "海風連盟",
        "𠮷野の会",
    ],
    "recommended": ["森・海", "x" * 3000 + '"', "nan"],
    "election_year": ["2024", "2024", "2024", "2021", "２０２１", "2024.0"],
    **dict.fromkeys(
        ("dist_no", "age", "previous", "votes", "vshare", "rank", "pr_wins"), NUMBERS
    ),
    **dict.fromkeys(("duplicate", "win_smd", "win_pr"), FLAGS),
}
MALFORMED_CODE_ROWS = [
    *(
        {"district_code": code, "votes": 5}
        for code in ("13-0１", "13-003", "13-000", "13-7", "13-0x", "007", "")
    ),
    *(
        {"district": label, "dist_no": 4}
        for label in ("京都０３区", "不明1区", "東京全県区", "1区", None)
    ),
    *(
        {"prefecture_code": "13", "dist_no": number, "election_year": 2024}
        for number in (4, 123, 0, None)
    ),
]


def write(output_dir: Path, seed: int = 0) -> str:
    for name, rows in _TableGenerator(random.Random(seed)).all().items():
        write_parquet(
            output_dir / f"{name}.parquet", rows, snapshot.TABLE_SCHEMAS[name]
        )
    return str(output_dir)


class _TableGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng

    def all(self) -> dict[str, list[dict]]:
        source_files, source_lines = self.sources()
        return {
            "districts": self.with_copies([self.fact() for _ in range(600)])
            + MALFORMED_CODE_ROWS,
            "pr_candidates": self.with_copies([self.list_entry() for _ in range(500)]),
            "pr_parties": self.with_copies([self.list_result() for _ in range(90)]),
            "electorates": [
                self.electorate(year, code)
                for year in (2009, 2017, 2021, 2024)
                for code in CODES[:-3]
            ],
            "raw_candidates": self.records(),
            "raw_lines": self.raw_lines(),
            "source_files": source_files,
            "source_lines": source_lines,
            "party_aliases": [
                {"alias": alias, "canonical": canonical} for alias, canonical in ALIASES
            ],
            "prefecture_codes": [
                {"prefecture_name": name, "prefecture_code": code}
                for name, code in PREFECTURES
            ],
        }

    def pick(self, values: list) -> object:
        return None if self.chance.random() < 0.06 else self.chance.choice(values)

    def row(self, **choices: list) -> dict:
        return {column: self.pick(values) for column, values in choices.items()}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = [*rows, *self.chance.choices(rows, k=len(rows) // 4), {}, {}]
        return self.chance.sample(rows, len(rows))

    def fact(self) -> dict:
        # Skew a third of the rows into one district so it has too many candidates for a single bracket.
        is_hot_key = self.chance.random() < 1 / 3
        code = CODES[0] if is_hot_key else self.chance.choice(CODES)
        year = self.chance.choice(YEARS)
        return self.row(
            election_year=[year],
            district_code=[code],
            prefecture_code=[code[:2]] * 20 + [""],
            prefecture=[f"県{code[:2]}"] * 9 + [code[:2]],
            district=[f"{code}区"],
            name=NAMES + [f"多{n}" for n in range(60 * is_hot_key)],
            yomi=[
                "",
                "やま いち",
                "やまいち",
                "山一",
                *(f"よみ{n}" for n in range(40)),
            ],
            age=[
                year - birth_year for birth_year in (1960, 1961, 1962, 1963, 1980, 2030)
            ],
            party_normalized=PARTIES,
            party_original=[*PARTIES, "森", "海"],
            recommended=[None, "森・森の党", f"・海{WIDE_SPACE}・ 海風・", "", "星"],
            status=["新", "新", "前", "元", "?"],
            previous=[0, 1, 2, -1],
            duplicate=[True, False],
            win_smd=[True, False, False],
            win_pr=[True, False, False],
            votes=[
                0,
                -5,
                100,
                100,
                300,
                self.chance.randrange(1000),
                self.chance.randrange(1000),
            ],
            vshare=[0.0, -0.0, 10.01, 10.02, 50.1, 100.0, 33.333],
        )

    def list_entry(self) -> dict:
        entry = self.row(
            election_year=YEARS,
            block=["北", "南"],
            party=[*PARTIES, "森"],
            name=NAMES,
            win_pr=[True, False],
        )
        return {**entry, "rank": len(entry["name"] or "") % 4 or None}

    def list_result(self) -> dict:
        return self.row(
            election_year=YEARS,
            block=["北", "南", "西"],
            party=[*PARTIES, "森", "海"],
            votes=[0, -3, 100, 200, 300, 600, 777],
            pr_wins=[-1, 0, 1, 2, 9],
        )

    def electorate(self, year: int, code: str) -> dict:
        attributes = self.row(
            block=["北", "南"],
            registered_voters=[0, -1, 500, 2000],
            area_type=["urban", "rural"],
        )
        return {"election_year": year, "district_code": code, **attributes}

    def text(self, column: str) -> str | None:
        value = self.pick(TEXTS.get(column, ["あ", "NaN", "null", ""]))
        padding = self.chance.choice(
            [""] * 12 + [" ", "\t", WIDE_SPACE, NO_BREAK_SPACE]
        )
        return None if value is None else padding + value + padding

    def line(self, columns: list[str]) -> str:
        return to_csv_line(map(self.text, columns))

    def records(self) -> list[dict]:
        raw_rows = [
            {column: self.text(column) for column in DISTRICTS.landed_schema.names}
            for _ in range(400)
        ]
        return [
            {
                "record_id": 10 * index,
                "landed_at": timestamp_at_hour(self.chance.randrange(6) / 2),
                **row,
            }
            for index, row in enumerate(self.with_copies(raw_rows))
        ]

    def raw_lines(self) -> list[dict]:
        files = {}
        for dataset in DATASETS.values():
            columns = dataset.landed_schema.names
            header = ",".join(columns)
            well_formed = [self.line(columns) for _ in range(90)]
            malformed = [
                "",
                "  ",
                header,
                well_formed[0] + ",",
                well_formed[1][:9],
                'a"b' + "," * (len(columns) - 1),
                '"open,',
            ]
            malformed += self.too_wide(dataset)
            files[f"raw/election_2024_{dataset.name}_20250401_120000.csv"] = [
                header,
                *well_formed[:60],
                *malformed,
                well_formed[2],
            ]
            files[f"raw/election_2021_{dataset.name}_20250230_250000.csv"] = [
                "",
                *well_formed[40:],
                "",
            ]
            files[f"raw/election_2024_{dataset.name}_写し 1+%41.csv"] = [
                well_formed[5],
                *well_formed[:9],
            ]
            files[f"raw/election_2017_{dataset.name}_20250402_000000.csv"] = [header]
            files[f"raw/election_2024_{dataset.name}_20250403_000000.csv.tmp"] = [
                header,
                *well_formed[:5],
            ]
            files[f"raw/election_old/2024_{dataset.name}_20250403_000000.csv"] = [
                header,
                *well_formed[:5],
            ]
        return [
            {"file_name": name, "line_no": line_no, "line": line}
            for name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]

    def too_wide(self, dataset: Dataset) -> list[str]:
        def make_line(votes: str, *extra_fields: str) -> str:
            values = [
                votes if column == "votes" else "100"
                for column in dataset.published_fields[1:]
            ]
            return ",".join(['"a,""b"""', *values, dataset.name, "2024", *extra_fields])

        unquoted_comma_lines = map(
            make_line, ("50,000", "150,000", "1,234,567", "5,00", "5000,000")
        )
        return [
            *unquoted_comma_lines,
            make_line("50", "再送"),
            make_line("50", "", '"open'),
            make_line("inf", "再送"),
            make_line("50,000", "再送"),
        ]

    def sources(self) -> tuple[list[dict], list[dict]]:
        standard_columns = list(DISTRICTS.published_fields)
        short_lines = ["", " ", "NA,,null", f"{WIDE_SPACE}, NA ", "東京"]
        source_specs = [
            ("districts", ",".join(standard_columns), standard_columns, short_lines),
            (
                "districts",
                BYTE_ORDER_MARK + " , ".join([*standard_columns[:-1], "votshare"]),
                standard_columns,
                [],
            ),
            (
                "districts",
                'votes,"a,b",name,votes,,Name',
                ["votes", "age", "name", "party", "x", "x"],
                short_lines,
            ),
            (
                "districts",
                ",".join([*standard_columns, "election_year"]),
                [*standard_columns, "election_year"],
                [],
            ),
            (
                "districts",
                ",".join(standard_columns),
                standard_columns,
                ["," * len(standard_columns)],
            ),
            (
                "districts",
                ",".join(standard_columns),
                standard_columns,
                ['stray"quote'],
            ),
            ("districts", None, standard_columns, []),
            ("pr_parties", "", ["votes"], []),
            ("pr_parties", "block,party,votes,vshare,pr_wins", None, []),
            (
                "turnout",
                "whole,decimal,huge,empty",
                None,
                ["-7, .5,9223372036854775808,", "+8,1e2,1, "],
            ),
        ]
        files, lines = [], [(99, "of,no,listed,source")]
        for source_id, (data_type, header, columns, extra_lines) in enumerate(
            source_specs, start=1
        ):
            year = 2021 + 3 * (source_id % 2)
            files.append(
                {
                    "source_id": source_id,
                    "election_year": year,
                    "data_type": data_type,
                    "header_line": header,
                }
            )
            lines += [
                (source_id, self.line(columns)) for _ in range(50 if columns else 0)
            ]
            lines += [(source_id, line) for line in extra_lines]
        return files, [
            {"line_id": n - 3, "source_id": source, "line": line}
            for n, (source, line) in enumerate(lines)
        ]
