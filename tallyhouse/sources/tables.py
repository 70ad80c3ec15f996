"""Named Parquet tables with atomic writes.

Overwriting plain Parquet is unsafe: a job that fails midway has already deleted the old rows.
Instead, each write goes to a new ``load_no`` partition of the catalog table ``<name>_loads``, and
``<name>`` is a view over the active loads. Redefining the view publishes the change.
The same definition is saved as a manifest next to the data, so a session with a fresh catalog
can re-register the table. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.text import sql_text
from tallyhouse.operators.merging import first_per_key
from tallyhouse.schema import CONTEST_KEY, DATASETS, ELECTORATES_SCHEMA, LONG
from tallyhouse.sources import catalog
from tallyhouse.sources.files import StoragePath, VersionedFolders, escape_glob

_YEAR_COLUMN = "election_year"
# Only valid election years get their own partition. All other values go to the null partition.
_PARTITION_YEAR_SQL = f"IF({_YEAR_COLUMN} BETWEEN 1890 AND 2100, {_YEAR_COLUMN}, NULL)"
_INVALID_YEAR_COLUMN = "odd_year"
_BUCKET_COLUMN = "bucket"
_UNFIT = "unfit"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SCHEMAS = {"electorates": ELECTORATES_SCHEMA} | {
    name: dataset.table_schema for name, dataset in DATASETS.items()
}

# Called with the load number after the rows are written and before they are published.
PrePublishHook = Callable[[int], None]


def collect_partition_years(df: DataFrame) -> list[int | None]:
    """Return the distinct year partitions of ``df``, with None for null and out-of-range years."""
    return [year for (year,) in df.selectExpr(_PARTITION_YEAR_SQL).distinct().collect()]


def in_year_partitions(years: Sequence[int | None]) -> Column:
    """Return a predicate matching rows in the partitions for ``years``."""
    in_years = F.col(_YEAR_COLUMN).isin([year for year in years if year is not None])
    return (
        in_years | F.expr(_PARTITION_YEAR_SQL).isNull() if None in years else in_years
    )


class LoadId(NamedTuple):
    """Idempotency key for a write. Sequence numbers increase monotonically per sender."""

    sender: str
    sequence: int = 0


@dataclass
class _TableManifest:
    """Metadata defining a table's current contents. Its size does not grow with the number of appends."""

    # Loads in this range are active, except those whose job failed before publishing them.
    first_load: int = 1
    last_load: int = 0
    abandoned: list[int] = field(default_factory=list)
    # Path of the adopted Parquet data, which is treated as older than every load.
    adopted: str | None = None
    # Each replaced year, with the load that replaced it.
    replaced_years: list[tuple[int | None, int]] = field(default_factory=list)
    # Each sender's last sequence number.
    senders: dict[str, int] = field(default_factory=dict)
    # Active loads per bucket (keyed tables only).
    bucket_loads: dict[str, list[int]] | None = None

    def loads(self) -> Sequence[int]:
        """Return the numbers of the loads that may contain active rows."""
        if self.bucket_loads is not None:
            return sorted(
                {load for loads in self.bucket_loads.values() for load in loads}
            )
        return [
            load
            for load in range(self.first_load, self.last_load + 1)
            if load not in self.abandoned
        ]

    def condition(self) -> str:
        """Build the SQL predicate that selects the active rows across all loads."""
        predicates = [f"load_no BETWEEN {self.first_load} AND {self.last_load}"]
        predicates += [
            f"load_no != {load}" for load in self.abandoned if load >= self.first_load
        ]
        predicates += [
            f"NOT ({_year_predicate(_YEAR_COLUMN, year)} AND load_no < {load})"
            for year, load in self.replaced_years
        ]
        if self.bucket_loads:
            buckets_by_first_load = defaultdict(list)
            for bucket, loads in self.bucket_loads.items():
                buckets_by_first_load[loads[0]].append(bucket)
            predicates += [f"load_no IN ({', '.join(map(str, self.loads()))})"]
            predicates += [
                f"NOT ({_BUCKET_COLUMN} IN ({', '.join(buckets)}) AND load_no < {n})"
                for n, buckets in buckets_by_first_load.items()
            ]
        return " AND ".join(predicates)

    def adopted_condition(self) -> str:
        """Build the SQL predicate that selects the adopted rows that have not been replaced."""
        predicates = (
            _year_predicate(_YEAR_COLUMN if year else _PARTITION_YEAR_SQL, year)
            for year, _ in self.replaced_years
        )
        return (
            " AND ".join(f"NOT {is_replaced}" for is_replaced in predicates) or "true"
        )


def _year_predicate(column: str, year: int | None) -> str:
    return f"{column} <=> {'NULL' if year is None else year}"


class StoredTable:
    """A table named ``namespace.table``. If missing, it is created, or an error is raised when ``create`` is false.

    A table with a numeric ``election_year`` is partitioned by it.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType, create: bool = True
    ) -> None:
        namespace, table = catalog.split_qualified_name(name)
        self.spark = spark
        self.name = name
        self.schema = schema
        self._all_loads = f"{name}_loads"
        self._adopted = f"{name}_adopted"
        self._by_year = (
            _YEAR_COLUMN in schema.names and schema[_YEAR_COLUMN].dataType == LONG
        )
        root = (
            StoragePath(spark, catalog.create_namespace(spark, namespace))
            / table.lower()
        )
        self._folders = VersionedFolders(root, "load_no")
        if not create and not self._contents().last_load:
            raise LookupError(
                f"nothing has been loaded into {name}; looked in {root.path}"
            )
        self._register()

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not change the returned DataFrame."""
        return self.spark.sql(self._view(self._contents()))

    def read_load(self, load_no: int) -> DataFrame:
        """Return the rows written by a single load."""
        return self.spark.sql(self._query(f"load_no = {load_no:d}"))

    def read_unseen_by(self, target_table: StoredTable) -> tuple[DataFrame, LoadId]:
        """Return the rows that ``target_table`` has not yet ingested, and the load id to write them with."""
        manifest = self._contents()
        last_ingested = target_table._contents().senders.get(self.name, 0)
        incremental_df = self.spark.sql(
            self._query(f"{manifest.condition()} AND load_no > {last_ingested:d}")
        )
        return incremental_df, LoadId(self.name, manifest.last_load)

    def has_taken(self, load_id: LoadId) -> bool:
        """Return whether a write with this id has already been published."""
        return self._contents().senders.get(load_id.sender, -1) >= load_id.sequence

    def is_published(self, load_no: Column) -> Column:
        """Return a predicate matching published load numbers, including those since superseded."""
        manifest = self._contents()
        return (load_no <= manifest.last_load) & ~load_no.isin(manifest.abandoned)

    def read_hidden(self, load_no: int, hidden_schema: StructType) -> DataFrame:
        """Read the ``hidden`` columns that :meth:`append_sorting_out` stored with a load's accepted rows."""
        folder = self._folders.folder(load_no)
        paths = [
            escape_glob((folder / name).path) for name in self._partitions_of(load_no)
        ]
        return self.spark.read.schema(hidden_schema).parquet(*paths)

    def read_replacement(self, load_no: int, hidden: StructType) -> DataFrame:
        """Read a load written by :meth:`replace_years`, with its ``hidden`` columns appended."""
        read_schema = StructType([*self.schema, *hidden]).add(
            _INVALID_YEAR_COLUMN, LONG
        )
        df = self.spark.read.schema(read_schema).parquet(
            escape_glob(self._folders.folder(load_no).path)
        )
        return df.withColumn(
            _YEAR_COLUMN, F.coalesce(_YEAR_COLUMN, _INVALID_YEAR_COLUMN)
        ).select(*self.schema.names, *hidden.names)

    def adopt(self, path: str) -> None:
        """Initialise a new table as a writable shallow clone of existing Parquet data.

        The source files are never copied or modified. All changes are written to the table's own folder.
        """
        if self._contents().last_load:
            raise ValueError(
                f"only a new table can adopt rows, but {self.name} has been written to"
            )
        catalog.register_parquet(self.spark, self._adopted, path, self.schema.toDDL())
        self._publish(self._folders.next_number(), _TableManifest(adopted=path), None)

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> int | None:
        """Append ``df`` and return its load number, or None if ``load_id`` was already published."""
        if load_id and self.has_taken(load_id):
            return None
        self._prepare_append()
        load_no = self._write(df)
        manifest = self._contents()
        self._publish(load_no, manifest, load_id)
        return load_no

    def append_sorting_out(
        self,
        df: DataFrame,
        reject_column: str,
        rejects_table: StoredTable,
        load_id: LoadId | None = None,
        hidden: Sequence[str] = (),
        before_publishing: PrePublishHook | None = None,
    ) -> None:
        """Append valid rows to this partitioned table, routing non-null ``reject_column`` structs to ``rejects_table``.

        The input is read only once. Rejected rows are written in the same pass, to a folder that is
        never registered as a partition, and are copied from there.
        """
        if load_id and self.has_taken(load_id):
            return
        self._prepare_append()
        load_no = self._folders.next_number()
        folder, (partition_column,) = (
            self._folders.folder(load_no),
            self._partition_columns(),
        )
        output_df = self._laid_out(
            df.select(*self.schema.names, *hidden, F.col(reject_column).alias(_UNFIT))
        )
        partition_value = F.expr(
            f"IF({_UNFIT} IS NULL, string({partition_column}), '{_UNFIT}')"
        )
        output_df.withColumn(partition_column, partition_value).write.parquet(
            folder.path, partitionBy=partition_column
        )

        rejects_folder = folder / f"{partition_column}={_UNFIT}"
        if rejects_folder.exists():
            reader = self.spark.read.schema(
                StructType().add(_UNFIT, rejects_table.schema)
            )
            rejects_table.append(
                reader.parquet(rejects_folder.path).select(f"{_UNFIT}.*"), load_id
            )
        self._publish(load_no, self._contents(), load_id, before_publishing)

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the whole table with ``df``, which may be derived from this table."""
        if load_id and self.has_taken(load_id):
            return
        load_no = self._write(df)
        previous = self._contents()
        self._publish(
            load_no,
            _TableManifest(
                load_no,
                previous.last_load,
                previous.abandoned,
                senders=previous.senders,
            ),
            load_id,
        )

    def replace_years(
        self,
        df: DataFrame,
        years: Iterable[int | None],
        load_id: LoadId | None = None,
        before_publishing: PrePublishHook | None = None,
        hidden: Sequence[str] = (),
    ) -> int:
        """Overwrite the partitions for ``years`` with ``df`` and record ``load_id``; other years are not rewritten.

        The ``hidden`` columns are stored but not exposed in the table schema. Returns the load number.
        """
        load_no = self._write(df, hidden)
        manifest = self._contents()
        manifest.replaced_years = list(
            (dict(manifest.replaced_years) | dict.fromkeys(years, load_no)).items()
        )
        self._publish(load_no, manifest, load_id, before_publishing)
        return load_no

    def compact(self) -> None:
        """Compact many small loads into one with evenly sized files."""
        self.replace(
            self.read().hint("rebalance", *([_YEAR_COLUMN] if self._by_year else []))
        )

    def superseded_folders(self) -> list[str]:
        """Return the paths of inactive load folders, so the caller can apply a retention policy."""
        manifest = self._contents()
        inactive_loads = sorted(set(self._folders.numbers()) - set(manifest.loads()))
        return [
            self._folders.folder(load_no).path
            for load_no in inactive_loads
            if load_no < manifest.last_load
        ]

    def _prepare_append(self) -> None:
        """Run any maintenance needed before an append. A no-op in the base class."""

    def _view(self, manifest: _TableManifest) -> str:
        loads_sql = self._query(manifest.condition())
        adopted_sql = (
            f"SELECT * FROM {self._adopted} WHERE {manifest.adopted_condition()}"
        )
        return f"{loads_sql} UNION ALL {adopted_sql}" if manifest.adopted else loads_sql

    def _query(self, condition: str) -> str:
        def build_select(year_column: str, partition_filter: str) -> str:
            columns = ", ".join(
                f"{year_column} AS {name}" if name == _YEAR_COLUMN else name
                for name in self.schema.names
            )
            return f"SELECT {columns} FROM {self._all_loads} WHERE {condition} AND {partition_filter}"

        if not self._by_year:
            return build_select(_YEAR_COLUMN, "true")
        # Use a union rather than a single expression so that year filters can prune partitions.
        return f"{build_select(_YEAR_COLUMN, f'{_YEAR_COLUMN} IS NOT NULL')} UNION ALL {build_select(_INVALID_YEAR_COLUMN, f'{_YEAR_COLUMN} IS NULL')}"

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add the storage and partition columns to ``df``."""
        return df.withColumns(
            {
                name: F.expr(expression)
                for name, expression in self._storage_columns().items()
            }
        )

    def _storage_columns(self) -> dict[str, str]:
        return (
            {
                _YEAR_COLUMN: _PARTITION_YEAR_SQL,
                _INVALID_YEAR_COLUMN: f"nullif({_YEAR_COLUMN}, {_PARTITION_YEAR_SQL})",
            }
            if self._by_year
            else {}
        )

    def _partition_columns(self) -> list[str]:
        return [_YEAR_COLUMN] if self._by_year else []

    def _contents(self) -> _TableManifest:
        return _TableManifest(**(self._folders.latest_receipt() or {}))

    def _register(self) -> None:
        manifest = self._contents()
        if not self.spark.catalog.tableExists(self.name):
            self._folders.root.create_folder()
            extra_columns = [
                f"{name} BIGINT"
                for name in (*self._storage_columns(), "load_no")
                if name != _YEAR_COLUMN
            ]
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._all_loads} ({', '.join([self.schema.toDDL(), *extra_columns])})"
                f" USING parquet PARTITIONED BY ({', '.join(['load_no', *self._partition_columns()])})"
                f" LOCATION {sql_text(self._folders.root.path)}"
            )
            self._add_partitions(manifest.loads())
            if manifest.adopted:
                catalog.register_parquet(
                    self.spark, self._adopted, manifest.adopted, self.schema.toDDL()
                )
        catalog.publish_view(self.spark, self.name, self._view(manifest))

    def _write(self, df: DataFrame, hidden: Sequence[str] = ()) -> int:
        load_no = self._folders.next_number()
        write_schema = StructType([*self.schema, *(df.schema[name] for name in hidden)])
        writer = self._laid_out(df.select(*write_schema.names).to(write_schema)).write
        writer.parquet(
            self._folders.folder(load_no).path, partitionBy=self._partition_columns()
        )
        return load_no

    def _count_in(self, load_no: int, manifest: _TableManifest) -> None:
        manifest.abandoned += range(manifest.last_load + 1, load_no)
        manifest.last_load = load_no

    def _publish(
        self,
        load_no: int,
        manifest: _TableManifest,
        load_id: LoadId | None,
        before_publishing: PrePublishHook | None = None,
    ) -> None:
        if before_publishing:
            before_publishing(load_no)
        self._count_in(load_no, manifest)
        if load_id:
            manifest.senders[load_id.sender] = load_id.sequence
        self._add_partitions([load_no])
        self._folders.finish(load_no, asdict(manifest))
        catalog.publish_view(self.spark, self.name, self._view(manifest))

    def _partitions_of(self, load_no: int) -> list[str]:
        return [
            name
            for name in self._folders.folder(load_no).names()
            if "=" in name and not name.endswith(_UNFIT)
        ]

    def _add_partitions(self, loads: Sequence[int]) -> None:
        specs = [f"load_no = {load_no}" for load_no in loads]
        if self._partition_columns():
            specs = [
                f"load_no = {load_no}, {name.replace(_NULL_PARTITION, 'NULL')}"
                for load_no in loads
                for name in self._partitions_of(load_no)
            ]
        if specs:
            partitions = " ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(
                f"ALTER TABLE {self._all_loads} ADD IF NOT EXISTS {partitions}"
            )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per ``key``, for frequent small upserts.

    An append acts as an upsert and writes only the incoming rows, which must be unique by key. The view
    returns the top row per key by descending ``order``, by default the one written last, provided that
    it satisfies the SQL predicate ``shown``.

    If the key includes the contest key, each election is partitioned into ``buckets`` by a hash of the
    district. Lookups scan only the buckets of their keys. A bucket is compacted independently after
    ``max_loads`` upserts have written to it, which limits the row versions that a read must scan.
    ``buckets`` must stay the same for the lifetime of a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str] = (),
        shown: str = "true",
        max_loads: int = 32,
        buckets: int = 16,
    ) -> None:
        self._bucket = "0L"
        if set(CONTEST_KEY) <= set(key):
            self._bucket = f"nvl({_PARTITION_YEAR_SQL}, 0) * {buckets:d} + pmod(xxhash64(district_code), {buckets:d})"
        self._key, self._order = key, [*order, "load_no"]
        self._shown, self._max_loads = shown, max_loads
        super().__init__(spark, name, schema)

    def read_last_upsert(self, spark: SparkSession) -> DataFrame:
        """Read the rows of the latest write using ``spark``, since each stream has its own session."""
        return (
            spark.table(self._all_loads)
            .filter(f"load_no = {self._contents().last_load}")
            .select(*self.schema.names)
        )

    def read_matching(
        self, keys_df: DataFrame, before_last_upsert: bool = False
    ) -> DataFrame:
        """Return the rows matching ``keys_df``, whose columns are the full key or the contest key.

        Only the buckets of those keys are scanned, and only the matching versions are ranked.
        """
        manifest = self._contents()
        versions_df = keys_df.sparkSession.table(self._all_loads).filter(
            manifest.condition()
        )
        if before_last_upsert:
            versions_df = versions_df.filter(f"load_no < {manifest.last_load}")
        buckets_to_scan = [
            bucket
            for (bucket,) in keys_df.selectExpr(self._bucket).distinct().collect()
        ]
        versions_df = versions_df.filter(F.col(_BUCKET_COLUMN).isin(buckets_to_scan))
        # Repartition the matches by the full key so that Spark can still split skewed partitions in the join.
        matched_df = versions_df.join(
            keys_df, keys_df.columns, "left_semi"
        ).repartition(*self._key)
        latest_df = first_per_key(
            matched_df, self._key, [F.desc(name) for name in self._order]
        )
        return latest_df.filter(self._shown).select(*self.schema.names)

    def _prepare_append(self) -> None:
        manifest = self._contents()
        buckets_to_compact = [
            bucket
            for bucket, loads in (manifest.bucket_loads or {}).items()
            if len(loads) > self._max_loads
        ]
        if buckets_to_compact:
            latest_df = self.spark.sql(
                self._query(
                    f"{manifest.condition()} AND {_BUCKET_COLUMN} IN ({', '.join(buckets_to_compact)})"
                )
            )
            manifest.bucket_loads = {
                bucket: loads
                for bucket, loads in manifest.bucket_loads.items()
                if bucket not in buckets_to_compact
            }
            self._publish(self._write(latest_df), manifest, None)

    def _count_in(self, load_no: int, manifest: _TableManifest) -> None:
        super()._count_in(load_no, manifest)
        manifest.bucket_loads = manifest.bucket_loads or {}
        for name in self._partitions_of(load_no):
            manifest.bucket_loads.setdefault(
                name.removeprefix(f"{_BUCKET_COLUMN}="), []
            ).append(load_no)

    def _storage_columns(self) -> dict[str, str]:
        return {_BUCKET_COLUMN: self._bucket}

    def _partition_columns(self) -> list[str]:
        return [_BUCKET_COLUMN]

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return super()._laid_out(df).hint("rebalance", _BUCKET_COLUMN)

    def _query(self, condition: str) -> str:
        order_by = ", ".join(f"{name} DESC" for name in self._order)
        return f"""
            SELECT {", ".join(self.schema.names)}
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self._key)} ORDER BY {order_by}
                ) AS recency
                FROM {self._all_loads}
                WHERE {condition}
            )
            WHERE recency = 1 AND ({self._shown})
        """


def read_table(
    spark: SparkSession, namespace: str, table: str = "districts"
) -> DataFrame:
    """Read a table in ``namespace``, re-registering a loaded dataset from storage if it is not in the catalog."""
    name = catalog.qualify_name(namespace, table)
    if table in _SCHEMAS and not spark.catalog.tableExists(name):
        StoredTable(spark, name, _SCHEMAS[table], create=False)
    return spark.table(name)
