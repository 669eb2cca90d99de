"""Build and maintain a validated data warehouse from raw retail feeds."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from martwright.errors import MissingTableError, WarehouseError
from martwright.functions.times import utc_now
from martwright.plans import customers, purge
from martwright.plans.backfill import ROWS_PER_RUN, backfill
from martwright.plans.books import close_books
from martwright.plans.facts import rekey_facts
from martwright.plans.load import (
    count_changes_since,
    read_validated_input,
    load_warehouse,
)
from martwright.plans.raw_tables import LandedTables, land_feeds
from martwright.plans.restatement import RESTATED_ROWS
from martwright.plans.rollback import roll_back
from martwright.plans.run_log import STALE_AFTER_MINUTES, close_stale_runs
from martwright.plans.sign_off import verdicts
from martwright.plans.true_up import true_up
from martwright.retail import integrity, monitoring, reports
from martwright.retail.audits import SUITES, row_counts
from martwright.retail.control import REPAIR_REQUESTS
from martwright.retail.facts import FACTS
from martwright.retail.feeds import CUSTOMERS, FEEDS, open_input
from martwright.session import start_session
from martwright.sources.landing import csv_files, json_files
from martwright.sources.warehouse import Warehouse
from martwright.streaming.jobs import keep_warehouse

REPORTS = {
    "audit_verdicts": verdicts,
    "constraints": integrity.constraint_summary,
    "open_issues": monitoring.open_issues,
    "row_accounting": monitoring.row_accounting,
    "control_totals": monitoring.control_totals,
    "field_conformance": monitoring.field_conformance,
    "feed_cardinality": monitoring.feed_cardinality,
    "arrival_lag": monitoring.arrival_lag,
    "orders_with_customer": reports.orders_with_customer,
    "child_counts": reports.child_counts,
    "join_fanout": reports.join_fanout,
    "order_rollup": reports.order_rollup,
    "financial_reconciliation": reports.financial_reconciliation,
    "lost_to_dimensions": reports.lost_to_dimensions,
    "order_lineage": reports.order_lineage,
    "sales_by_region": reports.sales_by_region,
    "seller_returns": reports.seller_returns,
}


class _TableCatalog(ChainMap):
    """Combined lookup of warehouse tables and raw feeds."""

    def __missing__(self, name: str) -> DataFrame:
        raise MissingTableError(f"The warehouse has no table {name}. Run a load first.")


def _raw_tables(warehouse: Warehouse, options: Namespace) -> Mapping[str, DataFrame]:
    return (
        read_validated_input(warehouse.spark, options.input)
        if options.input
        else LandedTables(warehouse)
    )


def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Ingest new files from INBOX/<feed>/ into the warehouse's raw tables."""
    land_feeds(warehouse, options.inbox, json_files if options.json else csv_files)


def _load(warehouse: Warehouse, options: Namespace) -> None:
    """Run an initial or incremental load from the raw feeds."""
    run = load_warehouse(
        warehouse,
        _raw_tables(warehouse, options),
        options.strict,
        audit=not options.skip_audits,
    )
    count_changes_since(warehouse, run.started_at).show()


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Replay the raw feeds as one load per ingestion date, resuming where the last backfill stopped."""
    backfill(
        warehouse,
        _raw_tables(warehouse, options),
        options.through,
        options.rows_per_run,
    )


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Stream new Parquet files from INBOX/raw_<feed>.parquet/ into the warehouse."""
    source = open_input(warehouse.spark, options.inbox)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = keep_warehouse(
        {feed.raw: source.stream(feed.raw) for feed in FEEDS}, warehouse
    )
    writer.trigger(**trigger).start().awaitTermination()


def _audit(warehouse: Warehouse, options: Namespace) -> int:
    """Run both audit suites read-only and exit with status 1 if any check fails."""
    tables = _TableCatalog(warehouse, _raw_tables(warehouse, options))
    passed = True
    for name, suite in SUITES.items():
        for check in suite(tables).collect():
            print(
                f"{check.status}  {name} {check.check_id:>2}  {check.check_name}: {check.failed_rows} failed"
            )
            passed &= check.suite_passed
    row_counts(warehouse, (fact.table for fact in FACTS)).show()
    return 0 if passed else 1


def _show(warehouse: Warehouse, options: Namespace) -> None:
    """Print the first rows of a table or report, or export all rows as Parquet."""
    if options.name in REPORTS:
        df = REPORTS[options.name](
            _TableCatalog(warehouse, _raw_tables(warehouse, options))
        )
    elif options.name in warehouse:
        df = warehouse[options.name]
    else:
        raise SystemExit(
            f"No table or report {options.name}. There are: {', '.join([*warehouse, *REPORTS])}."
        )
    _output_rows(df, options)


def _list_issues(warehouse: Warehouse, options: Namespace) -> None:
    """List the data quality issues in a feed's batch, with the raw business keys."""
    feed = next(feed for feed in FEEDS if feed.name == options.feed)
    tables = _TableCatalog(warehouse, _raw_tables(warehouse, options))
    report = monitoring.rows_with_issues(
        tables, feed, options.batch, options.with_clean_rows
    )
    _output_rows(report.orderBy("raw_record_id", "issue_id"), options)


def _output_rows(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=40)


def _roll_back(warehouse: Warehouse, options: Namespace) -> None:
    """Roll back batches whose id starts with PREFIX across all feeds, and list the restated fact rows."""
    _output_rows(
        roll_back(warehouse, _raw_tables(warehouse, options), options.prefix), options
    )


def _reconcile(warehouse: Warehouse, options: Namespace) -> None:
    """Reconcile the warehouse to match a full load, preserving its keys, and list the restated fact rows."""
    _output_rows(true_up(warehouse, _raw_tables(warehouse, options)), options)


def _close_months(warehouse: Warehouse, options: Namespace) -> None:
    """Load and close every open month, recording the results in the monthly_closes table."""
    close_books(warehouse, _raw_tables(warehouse, options), options.through)


def _repair(warehouse: Warehouse, options: Namespace) -> None:
    """Queue the requests in FOLDER/repair_requests.parquet, repair the customer history, and re-key the facts."""
    now = utc_now()
    with warehouse.publishing() as txn:
        customers.queue_requests(
            txn, open_input(warehouse.spark, options.folder)[REPAIR_REQUESTS]
        )
        customers.drain_queue(txn, CUSTOMERS.staged, now)
        rekey_facts(txn, now)


def _rebuild_customers(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the customer dimension from all staged versions, and re-key the facts."""
    now = utc_now()
    with warehouse.publishing() as txn:
        customers.build_dimension(txn, txn[CUSTOMERS.staged], now, options.strict)
        customers.verify_dimension(txn)
        rekey_facts(txn, now)


def _retract_batches(warehouse: Warehouse, options: Namespace) -> None:
    """Retract customer batches whose id starts with PREFIX from every layer, and list the restated fact rows."""
    with warehouse.publishing() as txn:
        purge.withdraw_batches(
            txn,
            _raw_tables(warehouse, options)[CUSTOMERS.raw],
            options.prefix,
            utc_now(),
        )
    if RESTATED_ROWS in warehouse:
        _output_rows(warehouse.since(RESTATED_ROWS, txn.load_id - 1), options)


def _retract_ambiguous_versions(warehouse: Warehouse, _: Namespace) -> None:
    """Remove staged customer versions whose tied timestamps cause a strict load to fail."""
    with warehouse.publishing() as txn:
        purge.withdraw_ambiguous_versions(txn)


def _erase_closed_customers(warehouse: Warehouse, options: Namespace) -> None:
    """Erase customers whose current status is closed, listing their fact rows in the erased_fact_rows table."""
    with warehouse.publishing() as txn:
        closed_customers = purge.closed_customers(txn[CUSTOMERS.staged])
        purge.erase_customers(
            txn, _raw_tables(warehouse, options)[CUSTOMERS.raw], closed_customers
        )
        report = purge.rows_erased(warehouse, txn)
    report.show(truncate=False)


def _erase_customers(warehouse: Warehouse, options: Namespace) -> None:
    """Erase customers by id, validate the fact table keys, and list the deleted fact rows."""
    ids = warehouse.spark.createDataFrame(
        [(customer,) for customer in options.customers], "customer_id bigint"
    )
    _output_rows(
        purge.erase_from_warehouse(
            warehouse, _raw_tables(warehouse, options)[CUSTOMERS.raw], ids
        ),
        options,
    )


def _fail_stale_runs(warehouse: Warehouse, options: Namespace) -> None:
    """Mark runs stuck in RUNNING after a crash as FAILED."""
    with warehouse.publishing() as txn:
        close_stale_runs(txn, utc_now(), options.minutes).show()


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite the given tables to compact small files, and list unreferenced paths."""
    with warehouse.publishing() as txn:
        for name in options.tables:
            txn.rewrite(name, lambda df: df)
    print("\n".join(warehouse.unused_paths()))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, reads_feeds: bool = False, allow_strict: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse folder"
        )
        if reads_feeds:
            subparser.add_argument(
                "--input",
                help="a folder of raw_<feed>.parquet tables; default: the landed ones",
            )
        if allow_strict:
            subparser.add_argument(
                "--strict",
                action="store_true",
                help="fail on rows that would be quarantined",
            )
        subparser.set_defaults(job=job)
        return subparser

    ingest = add_command("land", _ingest)
    ingest.add_argument("inbox")
    ingest.add_argument(
        "--json", action="store_true", help="the files are JSON lines, not CSV"
    )
    load = add_command("load", _load, reads_feeds=True, allow_strict=True)
    load.add_argument(
        "--skip-audits",
        action="store_true",
        help="do not run the audit suites afterwards",
    )
    replay = add_command("backfill", _backfill, reads_feeds=True)
    replay.add_argument(
        "--through", type=date.fromisoformat, help="the last day to replay"
    )
    replay.add_argument(
        "--rows-per-run",
        type=int,
        default=ROWS_PER_RUN,
        help="publish after about so many raw rows",
    )
    close_months = add_command("close-books", _close_months, reads_feeds=True)
    close_months.add_argument(
        "--through", type=date.fromisoformat, help="a day of the last month to close"
    )
    stream = add_command("stream", _stream)
    stream.add_argument("inbox")
    stream.add_argument(
        "--every",
        help="keep running, as in '5 minutes'; default: take what is there and stop",
    )
    add_command("audit", _audit, reads_feeds=True)
    show = add_command("show", _show, reads_feeds=True)
    show.add_argument("name", help=f"a table, or one of: {', '.join(REPORTS)}")
    issues = add_command("issues", _list_issues, reads_feeds=True)
    issues.add_argument("feed", choices=[feed.name for feed in FEEDS])
    issues.add_argument("batch")
    issues.add_argument(
        "--with-clean-rows",
        action="store_true",
        help="also list the rows without an issue",
    )
    rollback = add_command("roll-back", _roll_back, reads_feeds=True)
    rollback.add_argument("prefix")
    retract = add_command("withdraw-batches", _retract_batches, reads_feeds=True)
    retract.add_argument("prefix")
    erase = add_command("erase", _erase_customers, reads_feeds=True)
    erase.add_argument("customers", type=int, nargs="+")
    for command in (
        show,
        issues,
        rollback,
        retract,
        erase,
        add_command("true-up", _reconcile, reads_feeds=True),
    ):
        command.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
        command.add_argument(
            "--output", help="a new folder to write all rows to instead"
        )
    add_command("repair", _repair).add_argument("folder")
    add_command("rebuild-customers", _rebuild_customers, allow_strict=True)
    add_command("withdraw-ambiguous", _retract_ambiguous_versions)
    add_command("erase-closed", _erase_closed_customers, reads_feeds=True)
    add_command("close-stale-runs", _fail_stale_runs).add_argument(
        "--minutes", type=int, default=STALE_AFTER_MINUTES
    )
    add_command("tidy", _compact).add_argument("tables", nargs="*")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 on audit failure, 2 on a `WarehouseError`."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    try:
        return options.job(Warehouse(start_session(), options.warehouse), options) or 0
    except WarehouseError as error:
        print(f"{type(error).__name__}:", *error.args, file=sys.stderr)
        return 2
