"""Land, load, maintain and analyse election results."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.live_reports import REPORTS, run_report
from tallyhouse.named_queries import QUERIES
from tallyhouse.operators.cleaning import filter_accepted
from tallyhouse.operators.conform import conform
from tallyhouse.plans import (
    dashboard,
    landing,
    loading,
    publishing,
    register,
    stages,
    upkeep,
)
from tallyhouse.quality import dry_runs, landed_files, published_files, sampling
from tallyhouse.schema import DATASETS, FACTS_SCHEMA, RAW_RECORDS_SCHEMA
from tallyhouse.session import build_session
from tallyhouse.sources import published, raw_zone, results, snapshot
from tallyhouse.sources.lookups import Lookups, read_aliases
from tallyhouse.sources.tables import StoredTable, read_table
from tallyhouse.streaming.monitor import start_ingest_monitor
from tallyhouse.streaming.results import start_deduplication, start_latest_results
from tallyhouse.streaming.runner import StreamOptions, stream_records
from tallyhouse.streaming.standings import start_contest_leaders, start_party_tally

_STREAMS = {
    "deduplicate": start_deduplication,
    "latest-results": start_latest_results,
    "party-tally": start_party_tally,
    "contest-leaders": start_contest_leaders,
    "ingest-monitor": start_ingest_monitor,
}

_ARGUMENTS = {
    "manifest": {
        "help": "CSV file with the header source_id,election_year,data_type,path"
    },
    "raw_folder": {"help": "folder of the raw zone"},
    "pattern": {
        "help": "pattern of landed files, such as 'raw/election_*_districts_*.csv'"
    },
    "records": {
        "help": "Parquet folder of landed records with record_id and landed_at"
    },
    "files": {"nargs": "+", "help": "paths of landed files"},
    "register": {"help": "Parquet file or folder of the voter register"},
    "results": {"help": "folder that the reports were exported to"},
    "namespace": {"help": "catalog namespace that holds the table districts"},
    "table": {"help": "table name, as namespace.table"},
    "folder": {"help": "folder to write to"},
    "snapshot": {"help": "folder with one Parquet export per table"},
    "checkpoint": {"help": "shared folder in which the stream records its progress"},
    "load_name": {"help": "name of this load; a retry under the same name is ignored"},
    "year": {"type": int, "help": "year of the election"},
    "statement": {"help": "Spark SQL, such as 'SELECT * FROM elections.party_summary'"},
    "job": {"choices": _STREAMS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of: %(choices)s"},
    "--year": {"type": int, "help": "election, for reports on a single one"},
    "--prefecture": {"help": "name of a prefecture, with or without its suffix"},
    "--earlier": {"type": int, "help": "first election, for reports that compare two"},
    "--later": {"type": int, "help": "second election, for reports that compare two"},
    "--limit": {"type": int, "help": "number of rows, for reports of the top few"},
    "--seed": {
        "type": int,
        "default": 0,
        "help": "the same seed draws the same contests",
    },
    "--aliases": {
        "help": "CSV file with the header alias,canonical, in place of the built-in party aliases"
    },
    "--align": {
        "action": "store_true",
        "help": "give each copy its dataset's columns, matched by name",
    },
    "--dataset": {"choices": DATASETS, "default": "districts"},
    "--write-method": {"choices": loading.WRITE_METHODS, "default": "batch"},
    "--checkpoint": {
        "help": "shared folder in which a streaming load records its progress"
    },
    "--interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "--format": {"choices": results.FORMATS, "default": "csv"},
    "--save": {
        "metavar": "FOLDER",
        "help": "save the whole result there instead of showing its first rows",
    },
}
_RESULT_OPTIONS = ("--save", "--format")
_REPORT_OPTIONS = ("year", "prefecture", "earlier", "later", "limit")
_MAX_DISPLAY_ROWS = 100

_Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[_Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[_Command], _Command]:
    def decorator(handler: _Command) -> _Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return decorator


@_register_command("validate", "manifest", *_RESULT_OPTIONS)
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """validate the headers and field counts of source files"""
    manifest = published.read_manifest(spark, args.manifest)
    return published_files.validate_sources(*published.read_sources(spark, manifest))


@_register_command("infer-schemas", "manifest", *_RESULT_OPTIONS)
def _infer_schemas(spark: SparkSession, args: Namespace) -> DataFrame:
    """infer the column types of source files"""
    manifest = published.read_manifest(spark, args.manifest)
    return published_files.infer_source_schemas(
        *published.read_sources(spark, manifest)
    )


@_register_command("land", "manifest", "raw_folder", "--align", *_RESULT_OPTIONS)
def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """copy source files into the raw zone"""
    manifest = published.read_manifest(spark, args.manifest)
    landing_results = landing.land_sources(
        spark, manifest, args.raw_folder, align_columns=args.align
    )
    return landing.build_landing_report(spark, landing_results)


@_register_command(
    "load",
    "pattern",
    "table",
    "--dataset",
    "--write-method",
    "--checkpoint",
    "--interval",
    "--aliases",
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """append landed files to a table"""
    stream_options = (
        StreamOptions(args.checkpoint, args.interval) if args.checkpoint else None
    )
    dataset = DATASETS[args.dataset]
    loading.load(
        spark,
        args.pattern,
        args.table,
        args.write_method,
        dataset,
        _load_lookups(spark, args),
        stream_options,
    )


@_register_command("load-electorates", "register", "namespace", *_RESULT_OPTIONS)
def _load_electorates(spark: SparkSession, args: Namespace) -> DataFrame:
    """merge entries into the voter register, and match it with the stored contests"""
    return register.load_electorates(spark, args.register, args.namespace)


@_register_command("retract", "table", "files", "--dataset", "--aliases")
def _retract(spark: SparkSession, args: Namespace) -> DataFrame:
    """delete the rows loaded from the given landed files"""
    dataset = DATASETS[args.dataset]
    table = StoredTable(spark, args.table, dataset.table_schema, create=False)
    return upkeep.retract_load(table, args.files, _load_lookups(spark, args), dataset)


@_register_command(
    "dashboard", "namespace", "results", "--year", "--prefecture", *_RESULT_OPTIONS
)
def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """read the dashboard's panels from the views and the saved reports"""
    prefectures = Lookups.built_in(spark).prefectures
    return dashboard.build_dashboard_panels(
        spark, args.namespace, args.results, prefectures, **_get_report_options(args)
    )


@_register_command("chamber", "namespace", "table", "--aliases", *_RESULT_OPTIONS)
def _chamber(spark: SparkSession, args: Namespace) -> DataFrame:
    """store the roster of elected members as a table, and count each party's seats"""
    tables = [
        read_table(spark, args.namespace, name)
        for name in ("districts", "pr_candidates", "electorates")
    ]
    return publishing.store_chamber(
        args.table, *tables, _load_lookups(spark, args).aliases
    )


@_register_command("export", "namespace", "folder", "--format")
def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """publish the summary views and save the four reports"""
    return publishing.export_reports(spark, args.namespace, args.folder, args.format)


@_register_command(
    "run-all", "manifest", "raw_folder", "namespace", "folder", "--align", "--aliases"
)
def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """run the full pipeline: land, load and export"""
    manifest = published.read_manifest(spark, args.manifest)
    lookups = _load_lookups(spark, args)
    report = stages.run_all_stages(
        spark,
        manifest,
        args.raw_folder,
        args.namespace,
        args.folder,
        lookups,
        args.align,
    )
    return report.outputs


@_register_command("quarantine", "raw_folder", "folder", "--dataset")
def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """save the landed lines that a load rejects, with their line numbers"""
    lines = raw_zone.read_as_archive(spark, args.raw_folder)
    return landed_files.quarantine_bad_lines(lines, args.folder, DATASETS[args.dataset])


@_register_command("reconcile", "raw_folder", "--dataset", *_RESULT_OPTIONS)
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """reconcile the line counts of every landed file"""
    return landed_files.load_reconciliation(
        raw_zone.read_as_archive(spark, args.raw_folder), DATASETS[args.dataset]
    )


@_register_command("repair", "table")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """deduplicate a fact table after repeated loads"""
    upkeep.repair_duplicates(_get_fact_table(spark, args))


@_register_command("append-new", "table", "records", "--aliases")
def _append_new(spark: SparkSession, args: Namespace) -> DataFrame:
    """append the results that are not already in a fact table"""
    return upkeep.append_new_results(
        _get_fact_table(spark, args),
        _read_records(spark, args),
        _load_lookups(spark, args),
    )


@_register_command("preview-upsert", "table", "records", "--aliases", *_RESULT_OPTIONS)
def _preview_upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """count the stored values that an upsert would update, populate or set to null"""
    table = _get_fact_table(spark, args)
    records = loading.align_district_codes(
        table, _read_conformed_records(spark, args), _load_lookups(spark, args)
    )
    return dry_runs.upsert_preview(table.read(), records)


@_register_command("upsert", "table", "records", "--aliases")
def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """merge new and corrected results into a fact table"""
    merged = upkeep.upsert_results(
        _get_fact_table(spark, args),
        _read_records(spark, args),
        _load_lookups(spark, args),
    )
    return merged.groupBy("merge_action").count()


@_register_command("reload-year", "table", "raw_folder", "year", "--aliases")
def _reload_year(spark: SparkSession, args: Namespace) -> DataFrame:
    """overwrite one election by reloading its landed files"""
    return upkeep.reload_election_year(
        _get_fact_table(spark, args),
        args.raw_folder,
        args.year,
        _load_lookups(spark, args),
    )


@_register_command("renormalize", "table", "--aliases", *_RESULT_OPTIONS)
def _renormalize(spark: SparkSession, args: Namespace) -> DataFrame:
    """apply an updated alias list to the stored party names"""
    return upkeep.renormalize_parties(
        _get_fact_table(spark, args), _load_lookups(spark, args).aliases
    )


@_register_command("repair-codes", "table", *_RESULT_OPTIONS)
def _repair_codes(spark: SparkSession, args: Namespace) -> DataFrame:
    """normalize district codes and backfill missing ones"""
    return upkeep.repair_district_codes(
        _get_fact_table(spark, args), Lookups.built_in(spark).prefectures
    )


@_register_command("replay", "table", "--dataset", "--aliases")
def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """repair rejected lines and append those that are now valid"""
    dataset = DATASETS[args.dataset]
    table = StoredTable(spark, args.table, dataset.table_schema, create=False)
    return upkeep.replay_rejected_lines(table, _load_lookups(spark, args), dataset)


@_register_command("compact", "table")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """compact a fact table into a single load and list the superseded folders"""
    table = _get_fact_table(spark, args)
    table.compact()
    print(*table.superseded_folders(), sep="\n")


@_register_command("history", "records", "table", "--aliases")
def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """store every version of each candidate's result"""
    return publishing.store_revision_history(
        _read_conformed_records(spark, args), args.table
    )


@_register_command("store-summary", "namespace")
def _store_summary(spark: SparkSession, args: Namespace) -> None:
    """materialize the party summary from the fact table"""
    publishing.StoredPartySummary(spark, args.namespace).rebuild(
        read_table(spark, args.namespace)
    )


@_register_command("refresh-summary", "namespace", "records", "load_name", "--aliases")
def _refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """incrementally update the materialized party summary with a new load"""
    publishing.StoredPartySummary(spark, args.namespace).add_load(
        _read_conformed_records(spark, args), args.load_name
    )


@_register_command(
    "stream", "job", "records", "table", "checkpoint", "--interval", "--aliases"
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """run a streaming job that updates a table from incoming records"""
    options = StreamOptions(args.checkpoint, args.interval)
    records = stream_records(spark, args.records, options)
    _STREAMS[args.job](
        records, args.table, _load_lookups(spark, args), options
    ).awaitTermination()


@_register_command(
    "report",
    "report",
    "namespace",
    *(f"--{name}" for name in _REPORT_OPTIONS),
    "--aliases",
    *_RESULT_OPTIONS,
)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a report, audit or model on the tables of a namespace"""
    return run_report(
        spark,
        args.report,
        args.namespace,
        _load_lookups(spark, args),
        **_get_report_options(args),
    )


@_register_command("sql", "namespace", "statement", *_RESULT_OPTIONS)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """run SQL on the fact table and the summary views"""
    read_table(spark, args.namespace)
    publishing.publish_views(spark, args.namespace)
    return spark.sql(args.statement)


@_register_command("sample", "namespace", "folder", "--seed")
def _sample(spark: SparkSession, args: Namespace) -> DataFrame:
    """save a random sample of complete contests for manual review"""
    contests = sampling.sample_contests_for_review(
        read_table(spark, args.namespace), args.folder, seed=args.seed
    )
    return contests.filter("selected")


@_register_command("snapshot", "namespace", "folder", "--aliases")
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """export the fact table and the lookups as a snapshot"""
    facts = read_table(spark, args.namespace)
    lookups = _load_lookups(spark, args)
    snapshot.write(
        args.folder,
        districts=facts,
        party_aliases=lookups.aliases,
        prefecture_codes=lookups.prefectures,
    )


@_register_command("query", "name", "snapshot", *_RESULT_OPTIONS)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a named query on a snapshot"""
    return QUERIES[args.name](spark, args.snapshot)


def _load_lookups(spark: SparkSession, args: Namespace) -> Lookups:
    built_in = Lookups.built_in(spark)
    return (
        Lookups(read_aliases(spark, args.aliases), built_in.prefectures)
        if args.aliases
        else built_in
    )


def _get_report_options(args: Namespace) -> dict[str, int | str]:
    return {
        name: getattr(args, name)
        for name in _REPORT_OPTIONS
        if getattr(args, name, None) is not None
    }


def _get_fact_table(spark: SparkSession, args: Namespace) -> StoredTable:
    return StoredTable(spark, args.table, FACTS_SCHEMA, create=False)


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(RAW_RECORDS_SCHEMA).parquet(args.records)


def _read_conformed_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return filter_accepted(
        conform(_read_records(spark, args), _load_lookups(spark, args))
    )


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse and validate the command and its arguments."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--warehouse",
        help="folder for new namespaces; by default Spark's own warehouse",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(save=None)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    if args.command == "report":
        report_fn, _ = REPORTS[args.report]
        if (
            unsupported_options := _get_report_options(args).keys()
            - inspect.signature(report_fn).parameters.keys()
        ):
            parser.error(f"{args.report} does not take --{min(unsupported_options)}")
    return args


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, and show or save its result."""
    result = _COMMANDS[args.command][0](spark, args)
    if args.save:
        print(
            results.ResultFolder(spark, args.save).save({"result": result}, args.format)
        )
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def main() -> None:
    args = parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark_conf = {"spark.sql.warehouse.dir": args.warehouse} if args.warehouse else {}
    with build_session(f"tallyhouse {args.command}", spark_conf) as spark:
        run(spark, args)
