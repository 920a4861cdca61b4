"""Locate fixed IP addresses from Wi-Fi sightings, and report on the result."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipanchor.plans.bids import LocatedBidsTable, locate_bids
from ipanchor.plans.intake import validate_sightings
from ipanchor.plans.job import (
    ALL_STAGES,
    RESULT_STAGES,
    StageStore,
    run_job,
    store_by_network,
)
from ipanchor.plans.merges import (
    NameHistory,
    merge_located_ips,
    filter_sightings_by_month,
)
from ipanchor.plans.publishing import publish, publish_run
from ipanchor.registry import QUERIES, REPORTS, STREAMS, StoredRun
from ipanchor.reports.coverage import REPORT_DAY
from ipanchor.reports.located import inspect_stage
from ipanchor.reports.tuning import run_drift
from ipanchor.session import build_session
from ipanchor.settings import DEFAULTS, Settings
from ipanchor.sources.store import PartitionedTable
from ipanchor.sources.tables import SchemaError, Sources, union_all
from ipanchor.streaming import jobs
from ipanchor.streaming.inbox import FILES_PER_BATCH, read_inbox

# Optional arguments accepted by some of the named queries.
_QUERY_OPTIONS = {
    "country": "the one country to look at",
    "ip": "the one address to look at",
    "name": "the network name to look up",
    "output": "folder of the table that the query stores",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.settings = _build_settings(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ipanchor").setLevel(logging.INFO)

    try:
        result = args.command(build_session(), args)
    except (SchemaError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        _output_result(result, args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.format(args.format).option("header", True).save(args.save)
    elif args.save_table:
        publish(result, args.save_table, kind=args.format)
    else:
        result.show(args.show, truncate=60)


def _cmd_run(spark: SparkSession, args: Namespace) -> None:
    """Run the whole job and store its stages."""
    stages_to_keep = {*RESULT_STAGES} if args.lean else {*ALL_STAGES}
    if args.by_network:
        stages_to_keep.add("1")
    sources = _load_sources(spark, args)
    result = run_job(
        sources, args.stages, args.settings, keep=stages_to_keep, resume=args.resume
    )
    if args.merge_into:
        merge_located_ips(
            PartitionedTable(spark, args.merge_into), result, args.settings, sources
        )
    if args.by_network:
        store_by_network(_store(spark, args), args.countries)


def _cmd_by_network(spark: SparkSession, args: Namespace) -> None:
    """Replace a stored run's final table by its form with one row per network."""
    store_by_network(_store(spark, args), args.countries)


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    """Create or replace each country's catalog tables of anchors and located addresses."""
    store = _store(spark, args)
    publish_run(store, args.countries, per_network=args.by_network, folder=args.output)


def _cmd_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the feed into accepted and quarantined sightings, and count both."""
    return validate_sightings(
        _load_sources(spark, args)["sightings"], args.output, args.settings
    )


def _cmd_locate_bids(spark: SparkSession, args: Namespace) -> None:
    """Store ad requests with the position of their address."""
    bids = _load_sources(spark, args)["bids"]
    if args.days:
        bids = bids.filter(F.col("pday").isin(args.days))
    LocatedBidsTable(spark, args.output).replace_days(
        locate_bids(bids, _store(spark, args)["final"])
    )


def _history(spark: SparkSession, args: Namespace) -> None:
    """Merge months of sightings into the history of each address and name."""
    history = NameHistory(spark, args.output)
    sightings = _load_sources(spark, args)["sightings"]
    for month in args.months:
        history.merge(
            month, filter_sightings_by_month(sightings, month, args.countries)
        )


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date from arriving files."""
    job_class, static_inputs = STREAMS[args.name], []
    if job_class is jobs.NetworkProfiles:
        static_inputs = [_load_sources(spark, args)["network_dictionary"]]
    elif job_class is jobs.BidCoverage:
        if not args.stages:
            raise SystemExit("bid-coverage needs --stages")
        static_inputs = [_store(spark, args)["final"]]
    job = job_class(spark, args.output, *static_inputs, args.settings)
    input_stream = read_inbox(spark, args.inbox, job.source, args.files_per_batch)
    job.start(input_stream, args.every).awaitTermination()


def _cmd_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on a stored run, under the settings that it was made with."""
    store = _store(spark, args)
    sources = _load_sources(spark, args)
    if incomplete_countries := store.mixed_countries(args.countries):
        raise SystemExit(
            f"the last run of {', '.join(incomplete_countries)} is unfinished; resume it first"
        )
    return union_all(
        REPORTS[args.name](
            StoredRun(store.only(settings.countries), sources, settings, args.day)
        )
        for settings in store.stored_settings(args.countries)
    )


def _cmd_compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the addresses that were kept, gained, lost or moved since an earlier run."""
    stores = StageStore(spark, args.earlier), _store(spark, args)
    return union_all(
        run_drift(
            *[store.only(settings.countries)["final"] for store in stores], settings
        )
        for settings in stores[1].stored_settings(args.countries)
    )


def _cmd_inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show or export rows of a stored stage."""
    stage_df = _store(spark, args).in_any_form(args.stage)
    return inspect_stage(
        stage_df, args.ip, args.network_like, args.name_like, args.largest
    )


def _cmd_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the stored stages and the input tables."""
    if args.stages:
        _store(spark, args).create_views()
    if args.data:
        _load_sources(spark, args).create_views()
    return spark.sql(args.statement)


def _cmd_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one named query from the input tables alone, with the default settings."""
    query = QUERIES[args.query]
    query_kwargs = {
        name: vars(args)[name]
        for name in _QUERY_OPTIONS
        if vars(args)[name] is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.query} takes no --{min(unsupported)}")
    return query(spark, args.data, **query_kwargs)


def _cmd_unused(spark: SparkSession, args: Namespace) -> None:
    """List the stage folders that no current table uses, for a retention job."""
    store = StageStore(spark, args.stages)
    for label in ALL_STAGES:
        for folder in store.table(label).unused_folders():
            print(folder)


def _load_sources(spark: SparkSession, args: Namespace) -> Sources:
    return (
        Sources.in_folder(spark, args.data) if args.data else Sources.in_catalog(spark)
    )


def _store(spark: SparkSession, args: Namespace) -> StageStore:
    return StageStore(spark, args.stages, args.countries)


def _build_settings(args: Namespace) -> Settings:
    options = vars(args)
    overrides = {
        field.name: options[field.name]
        for field in fields(Settings)
        if field.name in options
    }
    return Settings(**overrides | dict(options.get("set", ())))


def _parse_setting(assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``. The value is decoded as JSON unless the setting is a string."""
    name, _, raw_value = assignment.partition("=")
    if name == "countries" or name not in {field.name for field in fields(Settings)}:
        raise ArgumentTypeError(f"{name!r} is not a threshold")
    expected_type = type(getattr(DEFAULTS, name))
    value = raw_value if expected_type is str else json.loads(raw_value)
    if type(value) not in (expected_type, {float: int, tuple: list}.get(expected_type)):
        raise ArgumentTypeError(
            f"{name} takes a value like {json.dumps(getattr(DEFAULTS, name))}"
        )
    return name, expected_type(value)


def _build_parser() -> ArgumentParser:
    country_options = ArgumentParser(add_help=False)
    country_options.add_argument(
        "--countries", nargs="+", default=DEFAULTS.countries, metavar="CODE"
    )

    input_options = ArgumentParser(add_help=False, parents=[country_options])
    input_options.add_argument(
        "--data", help="folder of input tables (default: the session's catalog)"
    )

    setting_options = ArgumentParser(add_help=False)
    setting_options.add_argument(
        "--first-hour", type=int, default=DEFAULTS.first_hour, metavar="yyyyMMddHH"
    )
    setting_options.add_argument(
        "--last-hour", type=int, default=DEFAULTS.last_hour, metavar="yyyyMMddHH"
    )
    setting_options.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a threshold, such as min_days=30; may be repeated",
    )

    stage_options = ArgumentParser(add_help=False)
    stage_options.add_argument(
        "--stages", required=True, help="folder of the stage tables"
    )

    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, help="folder of the tables that this job keeps"
    )

    result_options = ArgumentParser(add_help=False)
    target_group = result_options.add_mutually_exclusive_group()
    target_group.add_argument(
        "--show", type=int, default=60, help="print this many rows"
    )
    target_group.add_argument(
        "--save", metavar="FOLDER", help="write all rows to a new folder"
    )
    target_group.add_argument(
        "--save-table", metavar="TABLE", help="create or replace a catalog table"
    )
    result_options.add_argument(
        "--format", default="parquet", help="any format that the session can write"
    )

    parser = ArgumentParser(prog="ipanchor", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command(
        "run", _cmd_run, input_options, setting_options, stage_options
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are still valid"
    )
    run_parser.add_argument(
        "--lean", action="store_true", help="store only the anchors and the result"
    )
    run_parser.add_argument(
        "--merge-into", help="also merge the result into this table of last positions"
    )
    run_parser.add_argument(
        "--by-network", action="store_true", help="end with one row per network"
    )

    add_command("by-network", _cmd_by_network, country_options, stage_options)

    publish_parser = add_command(
        "publish", _cmd_publish, country_options, stage_options
    )
    publish_parser.add_argument(
        "--by-network", action="store_true", help="with one row per network"
    )
    publish_parser.add_argument(
        "--output", help="folder of the tables' files (default: the warehouse)"
    )

    add_command(
        "validate",
        _cmd_validate,
        input_options,
        setting_options,
        output_options,
        result_options,
    )

    bids_parser = add_command(
        "locate-bids", _cmd_locate_bids, input_options, stage_options, output_options
    )
    bids_parser.add_argument(
        "--days", nargs="+", type=int, metavar="yyyyMMdd", help="default: all"
    )

    history_parser = add_command("history", _history, input_options, output_options)
    history_parser.add_argument(
        "--months", nargs="+", type=int, required=True, metavar="yyyyMM"
    )

    stream_parser = add_command(
        "stream", _cmd_stream, input_options, setting_options, output_options
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--stages", help="folder of the stage tables, for bid-coverage"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes' (default: catch up, then stop)"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    report_parser = add_command(
        "report", _cmd_report, input_options, stage_options, result_options
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--day", type=int, default=REPORT_DAY, metavar="yyyyMMdd"
    )

    compare_parser = add_command(
        "compare", _cmd_compare, country_options, stage_options, result_options
    )
    compare_parser.add_argument(
        "--earlier", required=True, help="folder of the earlier run's stages"
    )

    inspect_parser = add_command(
        "inspect", _cmd_inspect, country_options, stage_options, result_options
    )
    inspect_parser.add_argument("stage", choices=ALL_STAGES)
    inspect_parser.add_argument("--ip", nargs="+", default=())
    inspect_parser.add_argument(
        "--network-like", nargs="+", default=(), metavar="PATTERN"
    )
    inspect_parser.add_argument("--name-like", nargs="+", default=(), metavar="PATTERN")
    inspect_parser.add_argument(
        "--largest", metavar="COLUMN", help="order by this column, descending"
    )

    sql_parser = add_command("sql", _cmd_sql, input_options, result_options)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--stages", help="folder of the stage tables")

    query_parser = add_command("query", _cmd_query, result_options)
    query_parser.add_argument(
        "query", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    for name, help_text in _QUERY_OPTIONS.items():
        query_parser.add_argument(f"--{name}", help=help_text)

    add_command("unused", _cmd_unused, stage_options)
    return parser
