"""Build, check and query the medal warehouse from the command line."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from podiumlake.jobs import JOB_GROUPS, JOBS
from podiumlake.learning.linkage import adopt_accepted_links
from podiumlake.plans.build import rebuild, row_counts
from podiumlake.plans.gated import build_gated
from podiumlake.plans.nightly import (
    NightlyInputs,
    run_nightly_with_checks,
    run_log_table,
)
from podiumlake.plans.promotion import promote
from podiumlake.quality.checks import PASS
from podiumlake.quality.evaluation import ChecksFailedError, raise_on_errors
from podiumlake.quality.reports import store_check_results
from podiumlake.reports.measures import measure_query
from podiumlake.reports.pages import extract_page_metrics, publish_pages
from podiumlake.session import get_spark_session
from podiumlake.sources.readers import (
    read_feed,
    read_input,
    read_lines,
    read_source,
    read_source_csv,
)
from podiumlake.sources.schemas import SOURCE_COLUMNS
from podiumlake.sources.store import DEFAULT_BUCKETS, TARGETS, Store
from podiumlake.sources.table import MissingTableError
from podiumlake.staging.exports import export_table, load_exports
from podiumlake.staging.landing import reload_day
from podiumlake.warehouse.catalog import publish_catalog, register_views
from podiumlake.warehouse.standing import persist_event_fixes, persist_medal_repairs
from podiumlake.warehouse.tables import MODELS, Tables

logger = logging.getLogger(__name__)

# Exit codes other than 0.
CHECKS_FAILED, BAD_REQUEST = 1, 2


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _source(store: Store, args: Namespace) -> DataFrame:
    if args.source_exports:
        return export_table(store).read().select(*SOURCE_COLUMNS)
    return (
        read_source_csv(store.spark, args.source_csv)
        if args.source_csv
        else read_source(store.spark, args.data)
    )


def _build(store: Store, args: Namespace) -> None:
    """Rebuild the warehouse, or one layer or table and everything downstream."""
    if args.gated:
        build = build_gated(_source(store, args), store, args.run_id)
        _write_or_show(build.outcomes, args)
        raise_on_errors(build.check_report)
    else:
        source = _source(store, args) if args.select.startswith("bronze") else None
        rebuilt = rebuild(store, args.select, source, args.run_id)
        _write_or_show(row_counts(Tables.from_store(store), rebuilt), args)


def _test(store: Store, args: Namespace) -> None:
    """Run all checks on the stored warehouse and show those that do not pass."""
    tables = Tables.from_store(store, lambda: _source(store, args))
    if missing := [name for name in MODELS if not tables.is_given(name)]:
        raise MissingTableError(f"the store lacks {', '.join(missing)}")
    report = store_check_results(tables, store)
    _write_or_show(report.where(report.status != PASS), args)
    raise_on_errors(report)


def _nightly(store: Store, args: Namespace) -> None:
    """Land and merge the change files of a range of days, rebuild and test the warehouse, and log the run."""
    last_day = args.last_day or datetime.now(UTC).date() - timedelta(days=1)
    night = run_nightly_with_checks(
        NightlyInputs.read(store.spark, args.data), store, args.first_day, last_day
    )
    _write_or_show(run_log_table(store).read_partitions([last_day]), args)
    raise_on_errors(night.check_report)


def _correct(store: Store, args: Namespace) -> None:
    """Store a standing correction, which every later build applies."""
    if args.kind == "medals":
        persist_medal_repairs(store)
    elif args.kind == "disciplines":
        persist_event_fixes(read_input(store.spark, args.data, "event_fixes"), store)
    else:
        adopt_accepted_links(store)


def _promote(store: Store, args: Namespace) -> None:
    """Replace the warehouse in pro with that in dev, unless an error-level check fails more often there."""
    outcome = promote(store)
    _write_or_show(outcome.checks.where("blocking"), args)
    if not outcome.promoted:
        raise ChecksFailedError("dev was not promoted")


def _pages(store: Store, args: Namespace) -> None:
    """Store all dashboard reports from the imported reporting model, and show their figures."""
    _write_or_show(extract_page_metrics(publish_pages(store)), args)


def _reload_day(store: Store, args: Namespace) -> None:
    """Land one day afresh after files that were cut short have been sent again."""
    feed = read_feed(store.spark, args.data)
    notices = read_input(store.spark, args.data, "stage_files")
    landed = reload_day(feed, notices, store, args.day)
    _write_or_show(
        landed.where(landed.load_date == args.day).groupBy("file_id").count(), args
    )


def _load_csv(store: Store, args: Namespace) -> None:
    """Load CSV exports whose headers may differ, set broken lines aside, and show the rows per file."""
    _write_or_show(
        load_exports(read_lines(store.spark, args.path), store)
        .groupBy("file_name")
        .count(),
        args,
    )


def _run(store: Store, args: Namespace) -> None:
    """Run any job by name."""
    job = JOBS[args.job]
    options = {"store": store} if "store" in inspect.signature(job).parameters else {}
    _write_or_show(job(store.spark, args.data, **options), args)


def _stream(store: Store, args: Namespace) -> None:
    """Run a streaming job until it has caught up, or for good."""
    _write_or_show(JOBS[args.job](store.spark, args.data, store, args.every), args)


def _query(store: Store, args: Namespace) -> None:
    """Evaluate measures, grouped and filtered by any fields of the star."""
    where = defaultdict(list)
    for field, value in args.where:
        where[field].append(value)
    tables = Tables.open(store.spark, args.data, store)
    _write_or_show(
        measure_query(tables, args.measures, args.by, where, args.order_by), args
    )


def _sql(store: Store, args: Namespace) -> None:
    """Run a Spark SQL query over the stored warehouse tables."""
    register_views(store)
    _write_or_show(store.spark.sql(args.query), args)


def _publish(store: Store, args: Namespace) -> None:
    """Point permanent catalog views at the stored warehouse tables."""
    print(*publish_catalog(store), sep="\n")


def _compact(store: Store, args: Namespace) -> None:
    """Merge the appends of every table, and list the folders that are no longer used."""
    for table in store.stored_tables():
        table.compact()
        for folder in table.superseded_folders():
            print(folder)


def _format_job_list() -> str:
    lines = []
    for group, jobs in JOB_GROUPS.items():
        lines += [
            group,
            *(f"  {job.__name__:30}{job.__doc__.splitlines()[0]}" for job in jobs),
        ]
    return "\n".join(lines).replace("``", "") + "\n"


def _condition(text: str) -> tuple[str, str]:
    field, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected FIELD=VALUE, not {text!r}")
    return field, value


def _build_parser() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument(
        "--store", required=True, help="folder in which the tables are kept"
    )
    shared.add_argument("--target", choices=TARGETS, default="dev")
    shared.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="partitions of a large keyed table",
    )
    shared.add_argument(
        "--data",
        default=".",
        help="folder with the raw inputs (default: the current one)",
    )
    shared.add_argument("--master", help="Spark master; leave out under spark-submit")
    shared.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    shared.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of the result to show",
    )

    parser = ArgumentParser(prog="podiumlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that `run` takes.")

    def command(
        name: str, action: Callable[[Store, Namespace], None]
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, parents=[shared], help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    build = command("build", _build)
    test = command("test", _test)
    extent = build.add_mutually_exclusive_group()
    extent.add_argument(
        "--select",
        default="bronze",
        help="layer or table to start from (default: everything)",
    )
    extent.add_argument(
        "--gated",
        action="store_true",
        help="test each table and build nothing from a failed one",
    )
    build.add_argument("--run-id", help="id of a stopped run to resume")
    for subparser in (build, test):
        origin = subparser.add_mutually_exclusive_group()
        origin.add_argument(
            "--source-csv",
            metavar="PATH",
            help="read the source from CSV, not the data folder",
        )
        origin.add_argument(
            "--source-exports",
            action="store_true",
            help="take as source what load-csv has loaded",
        )

    nightly = command("nightly", _nightly)
    nightly.add_argument("--first-day", type=date.fromisoformat)
    nightly.add_argument(
        "--last-day", type=date.fromisoformat, help="default: yesterday"
    )

    command("reload-day", _reload_day).add_argument("day", type=date.fromisoformat)
    command("load-csv", _load_csv).add_argument(
        "path", help="a file, folder or pattern"
    )
    command("run", _run).add_argument("job", choices=JOBS, metavar="JOB")

    stream = command("stream", _stream)
    stream.add_argument("job", choices=[job.__name__ for job in JOB_GROUPS["Streams"]])
    stream.add_argument(
        "--every",
        help="keep running and look for new files at this interval, such as '1 minute'",
    )

    query = command("query", _query)
    query.add_argument("measures", nargs="*", metavar="MEASURE")
    query.add_argument("--by", action="append", default=[], metavar="FIELD")
    query.add_argument(
        "--where", action="append", default=[], type=_condition, metavar="FIELD=VALUE"
    )
    query.add_argument(
        "--order-by",
        action="append",
        default=[],
        help="write --order-by=-COLUMN for descending",
    )

    command("sql", _sql).add_argument("query")
    command("correct", _correct).add_argument(
        "kind", choices=["medals", "disciplines", "links"]
    )
    command("promote", _promote)
    command("pages", _pages)
    command("publish", _publish)
    command("compact", _compact)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if an error-level check failed, 2 for a bad request."""
    args = _build_parser().parse_args(arguments)
    if args.command == "jobs":
        print(_format_job_list(), end="")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("podiumlake").setLevel(logging.INFO)
    try:
        args.action(
            Store(
                get_spark_session(args.master), args.store, args.target, args.buckets
            ),
            args,
        )
    except ChecksFailedError as failure:
        logger.error("%s", failure)
        return CHECKS_FAILED
    except (MissingTableError, ValueError) as refusal:
        logger.error("%s", refusal)
        return BAD_REQUEST
    return 0
