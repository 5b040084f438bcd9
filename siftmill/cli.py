"""The command line: ``python -m siftmill COMMAND``, or ``spark-submit siftmill/__main__.py``."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from siftmill.governance import catalog, clearance, views
from siftmill.operators.frames import stack_tables
from siftmill.plans import (
    change_feed,
    erasure,
    exports,
    order_updates,
    sales_facts,
    trials,
)
from siftmill.plans.incremental import IncrementalTable
from siftmill.plans.quality_run import QualityRun, ResumeError
from siftmill.plans.replay import COUNTRY_SPELLINGS, QuarantineReplay
from siftmill.plans.warehouse import AUDIT_LOG, Run, Warehouse
from siftmill.profiling import diagnosis
from siftmill.quality import ledger
from siftmill.registry import discover_queries
from siftmill.schema import SchemaError
from siftmill.session import build_session
from siftmill.shop import EVENTS, ORDER_LINES, ORDERS, TABLES
from siftmill.snapshot import Snapshot
from siftmill.sources.batches import BatchStore
from siftmill.sources.csv_records import BrokenCsvError
from siftmill.sources.dictionary import CLASSIFICATION_LEVELS, read_dictionary
from siftmill.sources.onboarding import onboard
from siftmill.sources.tables import PrimaryKeyError
from siftmill.streaming.activity import AbandonedCarts, HourlyActivity
from siftmill.streaming.cleaning import CleanStream, SalesByCountry
from siftmill.streaming.feeds import read_feed
from siftmill.streaming.integrity import UnmatchedLines
from siftmill.streaming.visits import CustomerVisits

_TABLES = {spec.name: spec for spec in TABLES}
_RULES = [*(f"R{number}" for number in range(1, 11)), "RETENCION"]

# Each streaming job: the feeds it reads, and how to make it from its store and the extracts.
_STREAMS = {
    "clean-events": (
        [EVENTS],
        lambda store, shop: CleanStream(store, shop.chain(EVENTS)),
    ),
    "sales-by-country": (
        [ORDERS],
        lambda store, shop: SalesByCountry(store, shop.chain(ORDERS)),
    ),
    "hourly-activity": ([EVENTS], lambda store, shop: HourlyActivity(store)),
    "customer-visits": ([EVENTS], lambda store, shop: CustomerVisits(store)),
    "abandoned-carts": ([EVENTS], lambda store, shop: AbandonedCarts(store)),
    "unmatched-lines": (
        [ORDERS, ORDER_LINES],
        lambda store, shop: UnmatchedLines(store),
    ),
}

# Failures that the user can put right, and that need no stack trace.
_EXPECTED_ERRORS = (
    BrokenCsvError,
    FileExistsError,
    FileNotFoundError,
    PrimaryKeyError,
    ResumeError,
    SchemaError,
    exports.ExportError,
    sales_facts.UnbalancedFacts,
    views.StatementRefused,
)


def _run(shop: Snapshot, args: Namespace) -> DataFrame:
    """Run or resume the whole quality job."""
    warehouse = Warehouse(shop.spark, args.output, args.protect_quarantine, args.csv)
    return (
        QualityRun(shop, warehouse, Run.at(shop.now, args.run_name))
        .execute()
        .orderBy("tabla")
    )


def _report(shop: Snapshot, args: Namespace) -> DataFrame:
    """Score every stored run, and write the newest run's report again."""
    lines = Warehouse(shop.spark, args.output).read_log(AUDIT_LOG)
    exports.write_quality_report(
        lines, ledger.get_latest_run(lines), args.output, order="paso"
    )
    return ledger.build_scorecard(lines, order="paso").orderBy(
        "ejecucion", "tabla", ascending=[0, 1]
    )


def _catalog(shop: Snapshot, args: Namespace) -> DataFrame:
    """Split the data dictionary into one catalog per table, and show the tables' policies."""
    catalog.write_catalogs(read_dictionary(shop.spark, shop.folder), args.output)
    return catalog.table_policies(
        catalog.read_catalogs(shop.spark, args.output)
    ).orderBy("tabla")


def _diagnose(shop: Snapshot, args: Namespace) -> DataFrame:
    """Count every kind of defect in the raw extracts."""
    return diagnosis.diagnose(shop).orderBy("check_name", "tabla", "columna")


def _sql(shop: Snapshot, args: Namespace) -> DataFrame:
    """Run one query on the stored typed tables, without their personal columns."""
    warehouse = Warehouse(shop.spark, args.output)
    stored = warehouse.typed_tables(TABLES)
    if args.clearance:
        layers = {spec: warehouse.read_clean(spec) for spec in stored}
        shown = clearance.publish_views_for_clearance(
            layers, shop.dictionary, args.clearance
        )
    else:
        shown = views.publish_views(
            {s.name: rows for s, rows in stored.items()}, shop.dictionary
        )
    return views.SqlGuard(shop.spark, shown).run(args.statement)


def _export(shop: Snapshot, args: Namespace) -> DataFrame:
    """Export the business results again from the stored typed tables."""
    results = exports.export_from_warehouse(Warehouse(shop.spark, args.output))
    if not results:
        raise FileNotFoundError("every result needs a table that has not been stored")
    return exports.compute_control_totals(results)


def _facts(shop: Snapshot, args: Namespace) -> DataFrame:
    """Publish the line-level sales table from the stored typed tables."""
    return sales_facts.publish_sales_facts(Warehouse(shop.spark, args.output))


def _changes(shop: Snapshot, args: Namespace) -> DataFrame:
    """Publish the rows inserted, changed and deleted since an earlier state."""
    old = Warehouse(shop.spark, args.since)
    new = Warehouse(shop.spark, args.output)
    feeds = change_feed.publish_change_feed(old, new, f"{args.output}/change_feed")
    kinds = stack_tables(
        {spec.name: feed.select("change_type") for spec, feed in feeds.items()}
    )
    return kinds.groupBy(*kinds.columns).count().orderBy(*kinds.columns)


def _erase(shop: Snapshot, args: Namespace) -> DataFrame:
    """Erase the listed customers from every stored layer and run."""
    listed = shop.spark.read.parquet(args.ids)
    erasure.erase_customers(Warehouse(shop.spark, args.output), listed)
    return listed.selectExpr("count(DISTINCT cliente_id) AS listed_customers")


def _onboard(shop: Snapshot, args: Namespace) -> DataFrame:
    """Store a folder of undeclared CSV tables with inferred types, and draft their dictionary."""
    tables = onboard(shop.spark, shop.folder, args.output)
    return stack_tables({name: table.describe() for name, table in tables.items()})


def _rule(shop: Snapshot, args: Namespace) -> DataFrame:
    """Store the rows that pass one rule alone, and those it rejects with their reasons."""
    return trials.write_rule_split(
        shop, args.label, f"{args.output}/rules/{args.label}"
    )


def _protect(shop: Snapshot, args: Namespace) -> DataFrame:
    """Store the extracts with their sensitive columns redacted or hashed."""
    return trials.write_masked_extracts(shop, f"{args.output}/protected")


def _query(shop: Snapshot, args: Namespace) -> DataFrame:
    """Run a ready-made query on the extracts."""
    query = discover_queries()[args.name]
    timing = {"now": shop.now} if "now" in inspect.signature(query).parameters else {}
    return query(shop.spark, shop.folder, **timing)


def _load(shop: Snapshot, args: Namespace) -> DataFrame:
    """Add one delivery to a typed table, and show that load's ledger."""
    spec = _TABLES[args.table]
    store = BatchStore(shop.spark, f"{args.output}/incremental/{spec.name}")
    table = IncrementalTable(store, shop.chain(spec), args.protect_quarantine)
    table.load(args.load_no, shop.raw(spec))
    table.publish(args.load_no, Warehouse(shop.spark, args.output).typed(spec))
    return table.ledger().filter(f"load_no = {args.load_no}").orderBy("paso")


def _merge(shop: Snapshot, args: Namespace) -> DataFrame:
    """Merge delivered order files into the typed order table."""
    warehouse = Warehouse(shop.spark, args.output)
    order_updates.merge_order_files(shop, warehouse)
    outcomes = order_updates.get_merge_outcomes(warehouse.typed(ORDERS))
    return outcomes.groupBy("outcome").count().orderBy("outcome")


def _replay(shop: Snapshot, args: Namespace) -> DataFrame:
    """Recover orders from a run's quarantine into the typed table."""
    warehouse = Warehouse(shop.spark, args.output)
    run = Run.at(shop.now, args.run_name)
    replay = QuarantineReplay(
        warehouse, run, shop.chain(ORDERS), {"pais_envio": COUNTRY_SPELLINGS}
    )
    replay.execute()
    return replay.releases.read().groupBy("repaired", "later_copy").count()


def _stream(shop: Snapshot, args: Namespace) -> DataFrame:
    """Run a streaming job on the files under FEEDS/TABLE, from where it last stopped."""
    specs, make_job = _STREAMS[args.job]
    job = make_job(BatchStore(shop.spark, f"{args.output}/streams/{args.job}"), shop)
    feeds = [
        read_feed(shop.spark, f"{args.feeds}/{s.name}", s, args.format) for s in specs
    ]
    running = job.start(*feeds, every=args.every)
    while running:
        running = [query for query in running if not query.awaitTermination(1)]
    return job.read()


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="siftmill", description="Data quality and analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(handler: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = handler.__name__.lstrip("_")
        purpose = handler.__doc__
        sub = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        sub.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument(
            "--show", type=int, default=100, help="rows to print (default: 100)"
        )
        sub.set_defaults(handler=handler)
        return sub

    reads, stores, timed, cleans, rejects = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    reads.add_argument(
        "--input", required=True, help="folder of extracts and dictionary"
    )
    stores.add_argument("--output", required=True, help="folder of stored layers")
    timed.add_argument("--now", type=datetime.fromisoformat, help="default: the clock")
    cleans.add_argument("--salt-file", type=Path, help="secret to mix into pseudonyms")
    cleans.add_argument(
        "--strict-dates", action="store_true", help="reject garbled critical dates"
    )
    cleans.add_argument(
        "--date-layout", action="append", help="also read e.g. dd/MM/yyyy"
    )
    rejects.add_argument(
        "--protect-quarantine", action="store_true", help="pseudonymise rejects"
    )
    parser.set_defaults(
        input="", now=None, salt_file=None, strict_dates=False, date_layout=None
    )
    job = (reads, stores, timed, cleans)

    run = command(_run, *job, rejects)
    run.add_argument("--run-name", help="default: named after --now")
    run.add_argument(
        "--csv", action="store_true", help="also write the clean layer as CSV"
    )
    command(_report, stores)
    command(_catalog, reads, stores)
    command(_diagnose, reads, timed)
    sql = command(_sql, reads, stores)
    sql.add_argument("statement")
    sql.add_argument(
        "--clearance",
        choices=CLASSIFICATION_LEVELS,
        help="filter by secrecy level instead",
    )
    command(_export, stores)
    command(_facts, stores)
    command(_changes, stores).add_argument(
        "--since", required=True, help="earlier output folder"
    )
    command(_erase, stores).add_argument(
        "ids", help="Parquet table with a cliente_id column"
    )
    command(_onboard, reads, stores)
    command(_rule, *job).add_argument("label", choices=_RULES)
    command(_protect, reads, stores, cleans)
    command(_query, reads, timed).add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    load = command(_load, *job, rejects)
    load.add_argument("table", choices=_TABLES)
    load.add_argument("load_no", type=int)
    command(_merge, *job)
    command(_replay, *job).add_argument("--run-name", required=True)
    stream = command(_stream, *job)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--feeds", required=True, help="folder with a subfolder per table"
    )
    stream.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    stream.add_argument(
        "--every", help="keep polling, e.g. '1 minute'; default: catch up and stop"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(arguments)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("siftmill").setLevel(logging.INFO)
    spark = spark or build_session()
    now = args.now or datetime.now().replace(microsecond=0)
    salt = args.salt_file.read_text(encoding="utf-8").strip() if args.salt_file else ""
    shop = Snapshot(
        spark, args.input, now, salt, args.strict_dates, args.date_layout or ()
    )
    try:
        result = args.handler(shop, args)
    except _EXPECTED_ERRORS as error:
        print(f"siftmill {args.command}: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0
