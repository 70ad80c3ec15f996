"""Lookup tables used during a load: party aliases and prefecture codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import STRING, struct_of
from tallyhouse.session import create_small_df

ALIAS_SCHEMA = struct_of(alias=STRING, canonical=STRING)
PREFECTURE_SCHEMA = struct_of(prefecture_name=STRING, prefecture_code=STRING)

# Canonical party names mapped to the aliases used in published results.
PARTY_ALIASES = {
    "自由民主党": ("自民", "自由民主", "自民党"),
    "立憲民主党": ("立民", "立憲"),
    "公明党": ("公明",),
    "日本維新の会": ("維新", "維新の会"),
    "日本共産党": ("共産", "共産党"),
    "国民民主党": ("国民", "国民民主"),
    "れいわ新選組": ("れいわ",),
    "社会民主党": ("社民", "社民党"),
    "NHK党": ("NHK党", "NHKから国民を守る党"),
    "無所属": ("無", "無所"),
}

# The prefectures in the order of the JIS X 0401 standard, which numbers them from 01 to 47.
PREFECTURES = """
    北海道 青森県 岩手県 宮城県 秋田県 山形県 福島県 茨城県 栃木県 群馬県
    埼玉県 千葉県 東京都 神奈川県 新潟県 富山県 石川県 福井県 山梨県 長野県
    岐阜県 静岡県 愛知県 三重県 滋賀県 京都府 大阪府 兵庫県 奈良県 和歌山県
    鳥取県 島根県 岡山県 広島県 山口県 徳島県 香川県 愛媛県 高知県 福岡県
    佐賀県 長崎県 熊本県 大分県 宮崎県 鹿児島県 沖縄県
""".split()


@dataclass(frozen=True)
class Lookups:
    """Party alias and prefecture code tables, each uniquely keyed by its first column.

    They are joined without a hint: Spark knows their size and broadcasts them if they are small enough.
    """

    aliases: DataFrame
    prefectures: DataFrame

    @classmethod
    def built_in(cls, spark: SparkSession) -> Lookups:
        """Build the default lookups from the national party aliases and standard prefecture codes."""
        aliases = [
            (alias, party) for party, names in PARTY_ALIASES.items() for alias in names
        ]
        codes = [
            (name, f"{number:02d}") for number, name in enumerate(PREFECTURES, start=1)
        ]
        return cls(
            create_small_df(spark, aliases, ALIAS_SCHEMA),
            create_small_df(spark, codes, PREFECTURE_SCHEMA),
        )


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """An alias list from a CSV file with the header ``alias,canonical``.

    An alias with two meanings would multiply the rows of a load, so such a list is refused.
    """
    raw_aliases = spark.read.csv(
        path, ALIAS_SCHEMA, header=True, escape='"', enforceSchema=False
    )
    aliases = raw_aliases.dropna().distinct()
    ambiguous = aliases.groupBy("alias").count().filter("count > 1").first()
    if ambiguous:
        raise ValueError(
            f"alias {ambiguous['alias']!r} has several canonical names in {path}"
        )
    return aliases
