"""The command line: one subcommand for each job, plus reports and SQL."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame

from shelfgauge import commands
from shelfgauge.queries.lookup import all_queries
from shelfgauge.session import build_session
from shelfgauge.settings import Thresholds
from shelfgauge.sources.store import Store

Command = Callable[[Store, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then print its result or write it to ``--output``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfgauge").setLevel(logging.INFO)
    store = Store(build_session(args.master), args.store)
    if not store.exists() and args.run not in (commands.create_store, commands.report):
        parser.error(f"there is no store at {args.store}; create-store makes one")
    try:
        result = args.run(store, args)
    except commands.UsageError as error:
        parser.error(str(error))
    if result is None:
        return
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.show, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfgauge", description="Online prices against the CPI."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, *, landing: bool = False) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = subcommands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        _add_common_options(sub)
        if landing:
            sub.add_argument(
                "--landing", help="folder of landed tables; create-store remembers it"
            )
        return sub

    sub = command(commands.create_store, landing=True)
    sub.add_argument("--history", help="folder of existing tables to import")

    sub = command(commands.load_listings, landing=True)
    sub.add_argument(
        "--date", type=date.fromisoformat, help="load this price date only"
    )
    _add_date_range(sub, required=False)
    sub.add_argument(
        "--items", nargs="+", default=(), metavar="CODE", help="load these items only"
    )

    command(commands.retry_held, landing=True)
    _add_date_range(command(commands.backfill, landing=True), required=True)
    _add_date_range(command(commands.plan_collection, landing=True), required=True)

    sub = command(commands.load_index, landing=True)
    sub.add_argument("--series", help="load this series only")
    sub.add_argument("--start", metavar="YYYYMM", help="first period to load")
    sub.add_argument("--end", metavar="YYYYMM", help="last period to load")

    sub = command(commands.aggregate)
    sub.add_argument(
        "--date", type=date.fromisoformat, help="recompute this price date"
    )
    sub.add_argument("--month", metavar="YYYYMM", help="recompute this index period")

    sub = command(commands.repair)
    sub.add_argument(
        "--since", type=datetime.fromisoformat, required=True, help="collection time"
    )

    command(commands.retract_failed)
    command(commands.report_failures, landing=True)
    _add_check_options(command(commands.validate))
    command(commands.check_drift, landing=True)
    command(commands.check_catalogs, landing=True)

    sub = command(commands.run_all, landing=True)
    sub.add_argument(
        "--skip-listings", action="store_true", help="leave out the listing load"
    )
    sub.add_argument(
        "--skip-index", action="store_true", help="leave out the index load"
    )
    sub.add_argument(
        "--afresh", action="store_true", help="do not carry on with a stopped run"
    )
    _add_check_options(sub)

    command(commands.build_mapping, landing=True)
    command(commands.merge_run_events, landing=True)

    sub = command(commands.expire)
    sub.add_argument(
        "--keep-from", type=date.fromisoformat, required=True, help="price date"
    )
    sub = command(commands.compact)
    sub.add_argument(
        "--min-folders", type=int, default=8, help="per month; default: %(default)s"
    )
    command(commands.unused_folders)

    sub = command(commands.stream, landing=True)
    sub.add_argument("feed", choices=commands.FEEDS)
    sub.add_argument(
        "--files-per-batch", type=int, help="default: all new files at once"
    )

    sub = command(commands.status)
    sub.add_argument("-n", "--runs", type=int, default=10, help="how many runs to list")

    sub = command(commands.report)
    sub.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    _add_parameters(sub)

    sub = command(commands.sql)
    sub.add_argument("statement")
    _add_parameters(sub)
    return parser


def _add_common_options(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="root folder of the store")
    group = parser.add_argument_group("session and output")
    group.add_argument("--master", help="Spark master, unless spark-submit sets it")
    group.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="time to stamp rows with",
    )
    group.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    group.add_argument(
        "--output", help="write the whole result to this new folder instead"
    )
    group.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )


def _add_date_range(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--start", type=date.fromisoformat, required=required, help="first date"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, required=required, help="last date"
    )


def _add_check_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="count ages up to this day"
    )
    group = parser.add_argument_group("thresholds")
    for field in fields(Thresholds):
        option = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            option,
            type=field.type,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )


def _add_parameters(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--set", type=_assignment, action="append", default=[], metavar="KEY=VALUE"
    )


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
