"""Command-line interface. Run ``python -m addrecon`` or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import getpass
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from addrecon.operators.lookup import AUTHORITY_TABLES, Authority, AuthoritySnapshot
from addrecon.operators.resolution import METHODS
from addrecon.plans import follow_up, rebasing, register_snapshot
from addrecon.plans.address_update import AddressUpdate, run_address_update
from addrecon.plans.database_update import update_database
from addrecon.plans.extract_merge import merge_extract
from addrecon.plans.harvest import harvest_snapshots
from addrecon.plans.outputs import RunOutputs
from addrecon.queries.catalog import QUERIES
from addrecon.session import build_session
from addrecon.settings import RunSettings
from addrecon.sources.commits import (
    SOURCE_TABLE_NAMES,
    INITIAL_COMMIT_NAME,
    RunConflict,
)
from addrecon.sources.database import Database, DatabaseError
from addrecon.sources.extract import (
    SchemaMismatch,
    check_schemas,
    read_register,
    read_table,
)
from addrecon.sources.lookup_log import ServiceError
from addrecon.sources.pacing import RateLimit
from addrecon.sources.service import HttpFetch, LookupService


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("addrecon").setLevel(logging.INFO)
    try:
        args.command(args)
    except (
        DatabaseError,
        FileNotFoundError,
        RunConflict,
        SchemaMismatch,
        ServiceError,
    ) as error:
        raise SystemExit(f"addrecon: {error}") from error


def _run(args: argparse.Namespace) -> None:
    spark = build_session()
    settings = _build_settings(args)

    def run_update() -> AddressUpdate:
        update = run_address_update(
            spark,
            args.input,
            args.output,
            settings,
            authority=_load_authority(spark, args),
            base=args.continue_from,
            publish=args.publish and not args.split,
            log_changes=True,
        )
        if args.split:
            follow_up.publish_split_register(update)
        return update

    if args.rebase:
        job = rebasing.retry_with_rebase(
            run_update, RunOutputs(spark, args.output), args.input, settings
        )
    else:
        job = run_update()
    if args.resolve is not None:
        follow_up.publish_resolutions(job, args.resolve or METHODS)


def _run_database_update(args: argparse.Namespace) -> None:
    spark = build_session()
    authority = _load_authority(spark, args)
    credentials = {
        name: spark.conf.get(f"spark.addrecon.jdbc.{name}", None)
        for name in ("user", "password")
    }
    database = Database.connect(
        spark, args.url, {name: value for name, value in credentials.items() if value}
    )
    update_database(database, authority, args.output, _build_settings(args))


def _run_recheck(args: argparse.Namespace) -> None:
    spark = build_session()
    outputs = RunOutputs(spark, args.output)
    register = read_register(spark, args.input)
    follow_up.recheck_run(
        outputs,
        args.run_id,
        register,
        _load_authority(spark, args),
        _build_settings(args),
    )


def _run_undo(args: argparse.Namespace) -> None:
    follow_up.undo_run(RunOutputs(build_session(), args.output), args.run_id)


def _run_merge(args: argparse.Namespace) -> None:
    merge_extract(RunOutputs(build_session(), args.output), args.input)


def _list_commits(args: argparse.Namespace) -> None:
    for commit in RunOutputs(build_session(), args.output).register.since():
        print(commit.number, commit.writer, commit.name, commit.base or "", sep="\t")


def _run_diff(args: argparse.Namespace) -> None:
    commits = RunOutputs(build_session(), args.output).register
    diff_df = commits.difference(args.table, args.since, args.until)
    if args.to:
        _write_output(diff_df, args.to, args.format)
    else:
        diff_df.drop("before", "after").show(truncate=80)


def _run_harvest(args: argparse.Namespace) -> None:
    if not args.service:
        raise SystemExit("name the service to harvest with --service")
    spark = build_session()
    check_schemas(spark, args.input, ["reg_lot"])
    lots_df = read_table(spark, args.input, "reg_lot")
    print(
        harvest_snapshots(
            lots_df,
            _build_lookup_service(args),
            args.output,
            _build_settings(args).run_id,
        )
    )


def _load(args: argparse.Namespace) -> None:
    spark = build_session()
    run_id = _build_settings(args).run_id
    register_snapshot.load_register(spark, args.input, args.output, run_id)
    print(register_snapshot.get_snapshot_table(spark, args.output).folder(run_id))


def _run_export(args: argparse.Namespace) -> None:
    outputs = RunOutputs(build_session(), args.output)
    run_id = args.run_id or max(outputs.exceptions.labels(), default=None)
    for name, table in (
        ("exceptions", outputs.exceptions),
        ("unmatched", outputs.unmatched),
    ):
        _write_output(table.read(run_id), f"{args.to}/{name}_{run_id}", "csv")


def _run_query(args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    available_kwargs = {"settings": _build_settings(args), "output_dir": args.output}
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    result_df = query(build_session(), args.input, **query_kwargs)
    if args.to:
        _write_output(result_df, args.to, args.format)
    else:
        result_df.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _write_output(df: DataFrame, path: str, file_format: str) -> None:
    """Write to a new directory. CSV preserves whitespace and uses spreadsheet-style quoting."""
    csv_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.format(file_format).options(
        **(csv_options if file_format == "csv" else {})
    ).save(path)


def _build_settings(args: argparse.Namespace) -> RunSettings:
    return RunSettings(
        args.as_of,
        None if args.all_history else args.window_days,
        operator=args.operator or getpass.getuser(),
    )


def _load_authority(spark: SparkSession, args: argparse.Namespace) -> Authority:
    if args.service:
        return _build_lookup_service(args)
    if not (snapshot_dir := args.authority or args.input):
        raise SystemExit(
            "name the authority's snapshots with --input, or its --service"
        )
    check_schemas(spark, snapshot_dir, AUTHORITY_TABLES)
    return AuthoritySnapshot.read(spark, snapshot_dir)


def _build_lookup_service(args: argparse.Namespace) -> LookupService:
    lot_url, address_url = args.service
    return LookupService(
        HttpFetch({"lot": lot_url, "address": address_url}),
        connections=args.connections,
        rate=RateLimit(args.requests_per_minute),
        pages=args.pages,
    )


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    now = datetime.now().replace(microsecond=0)
    settings_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=now,
        help="the run time; give it again to resume a run",
    )
    settings_parser.add_argument(
        "--window-days",
        type=int,
        default=RunSettings.window_days,
        help="what counts as recent",
    )
    settings_parser.add_argument(
        "--all-history", action="store_true", help="use no window"
    )
    settings_parser.add_argument(
        "--operator", help="the name for the run log; by default the login name"
    )

    job_parser = argparse.ArgumentParser(add_help=False, parents=[settings_parser])
    job_parser.add_argument(
        "--output", required=True, help="the folder for reports and published tables"
    )
    job_parser.add_argument(
        "--service",
        nargs=2,
        metavar=("LOT_URL", "ADDRESS_URL"),
        help="ask the live service, not the snapshots",
    )
    job_parser.add_argument(
        "--connections",
        type=int,
        default=LookupService.connections,
        help="parallel requests to the service",
    )
    job_parser.add_argument(
        "--requests-per-minute",
        type=int,
        default=RateLimit.requests,
        help="the most that all connections together may send, retries included",
    )
    job_parser.add_argument(
        "--no-paging",
        dest="pages",
        action="store_false",
        help="follow a truncated answer with narrower requests at once",
    )
    job_parser.add_argument(
        "--authority", help="a folder of snapshots to use in place of the input's"
    )

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input", required=True, help="the folder of Parquet tables"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--output", required=True, help="the output folder")

    parser = argparse.ArgumentParser(
        prog="addrecon",
        description="Repair incomplete addresses in a property register.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run",
        parents=[input_parser, job_parser],
        help="run or resume the address update on an extract",
    )
    publish_group = run_parser.add_mutually_exclusive_group()
    publish_group.add_argument(
        "--resolve",
        nargs="*",
        choices=METHODS,
        help="also publish these resolutions of ambiguous matches; all if none is named",
    )
    publish_group.add_argument(
        "--split",
        action="store_true",
        help="move repaired properties off addresses that other properties share",
    )
    publish_group.add_argument(
        "--no-publish",
        dest="publish",
        action="store_false",
        help="stop once the reports are written",
    )
    base_commit_group = run_parser.add_mutually_exclusive_group()
    base_commit_group.add_argument(
        "--rebase",
        action="store_true",
        help="if another writer commits first, begin again on its result instead of failing",
    )
    base_commit_group.add_argument(
        "--continue-from",
        metavar="RUN_ID",
        help="start from this run's addresses, not the latest; 'initial' takes the input's alone",
    )
    run_parser.set_defaults(command=_run)

    database_parser = subparsers.add_parser(
        "run-database",
        parents=[job_parser],
        help="run the address update on a database",
    )
    database_parser.add_argument(
        "--url",
        action="append",
        required=True,
        help="a JDBC URL; repeat it to name fallbacks",
    )
    database_parser.add_argument(
        "--input", help="the folder with the authority's two snapshot tables"
    )
    database_parser.set_defaults(command=_run_database_update)

    recheck_parser = subparsers.add_parser(
        "recheck",
        parents=[input_parser, job_parser],
        help="correct a run by what the authority says now",
    )
    recheck_parser.add_argument("--run-id", required=True)
    recheck_parser.set_defaults(command=_run_recheck)

    undo_parser = subparsers.add_parser(
        "undo", parents=[output_parser], help="take one commit back"
    )
    undo_parser.add_argument("--run-id", required=True, help="the name of the commit")
    undo_parser.set_defaults(command=_run_undo)

    diff_parser = subparsers.add_parser(
        "diff", parents=[output_parser], help="compare two commits"
    )
    diff_parser.add_argument("--table", choices=SOURCE_TABLE_NAMES, default="addresses")
    diff_parser.add_argument(
        "--since",
        default=INITIAL_COMMIT_NAME,
        help="a commit's name; by default the first",
    )
    diff_parser.add_argument("--until", help="a commit's name; by default the last")
    diff_parser.add_argument(
        "--to", help="a new folder for the rows; without it the first are shown"
    )
    diff_parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    diff_parser.set_defaults(command=_run_diff)

    simple_commands = {
        "merge": (
            _run_merge,
            [input_parser, output_parser],
            "take a newer extract into the published register",
        ),
        "commits": (
            _list_commits,
            [output_parser],
            "list each commit's number, writer, name and base",
        ),
        "harvest": (
            _run_harvest,
            [input_parser, job_parser],
            "build the authority's snapshots from its service",
        ),
        "load": (
            _load,
            [input_parser, output_parser, settings_parser],
            "store an extract in buckets and by month",
        ),
    }
    for name, (command, parents, help_text) in simple_commands.items():
        subparsers.add_parser(name, parents=parents, help=help_text).set_defaults(
            command=command
        )

    export_parser = subparsers.add_parser(
        "export", parents=[output_parser], help="write a run's reports as CSV"
    )
    export_parser.add_argument("--run-id", help="by default the latest")
    export_parser.add_argument(
        "--to", required=True, help="the folder for the CSV files"
    )
    export_parser.set_defaults(command=_run_export)

    query_parser = subparsers.add_parser(
        "query", parents=[input_parser, settings_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--output", help="the folder for whatever the query publishes"
    )
    query_parser.add_argument(
        "--to", help="a new folder for the result; without it the first rows are shown"
    )
    query_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


if __name__ == "__main__":
    main()
