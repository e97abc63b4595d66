"""Run a job from the command line: ``python -m tallyhouse <job> --help``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.plans.code import help_wanted, popularity
from tallyhouse.plans.loads import export, nightly
from tallyhouse.plans.retail import hourly, revenue, sellers
from tallyhouse.plans.wines import search
from tallyhouse.queries import all_queries
from tallyhouse.session import build_session
from tallyhouse.sinks.database import FolderDatabase
from tallyhouse.sinks.jdbc import JdbcDatabase
from tallyhouse.sources.bus import stream_records
from tallyhouse.sources.corpus import (
    JAVA_FILES,
    limit_files,
    query_corpus,
    read_source_folder,
)
from tallyhouse.sources.lines import (
    read_lines,
    stream_arrivals,
    stream_lines,
    stream_shards,
)
from tallyhouse.sources.messages import stream_deliveries
from tallyhouse.sources.sales_lines import parse_offers
from tallyhouse.streaming import (
    alerts,
    confirmations,
    deliveries,
    messages,
    shards,
    till,
)

# The stream jobs with a single input, and how each reads it.
_STREAMING_JOBS = {
    "landing": (deliveries.BusLanding, stream_records),
    "sales": (deliveries.SalesToTable, stream_deliveries),
    "dead-letters": (deliveries.DeadLetters, stream_deliveries),
    "on-time-windows": (deliveries.OnTimeWindows, stream_deliveries),
    "unique-sales": (messages.UniqueSales, stream_deliveries),
    "product-totals": (messages.ProductTotals, stream_deliveries),
    "daily-leaders": (messages.DailyLeaders, stream_deliveries),
    "bursts": (messages.SalesBursts, stream_deliveries),
    "alerts": (alerts.TopSellerAlerts, stream_deliveries),
    "hourly-counts": (till.HourlyCounts, stream_lines),
    "closed-windows": (till.ClosedWindows, stream_arrivals),
    "shards": (shards.IncrementalSalesLoad, stream_shards),
}

# An option that is left out takes the default of the job's function.
_ARGUMENTS = {
    "source": {"help": "input file, folder or pattern"},
    "offers": {"help": "offer file, folder or pattern"},
    "bus": {"help": "folder in which the deliveries of the message bus arrive"},
    "kind": {"choices": list(_STREAMING_JOBS)},
    "output": {"help": "folder for the job's outputs"},
    "base": {"help": "folder that holds datasets/ and gets output/"},
    "corpus": {
        "help": "catalog table with content, and with file_id if it is to be capped"
    },
    "jdbc": {"type": Path, "help": "JSON file with url, schema and properties"},
    "query": {"help": "SQL query in the database's own dialect"},
    "name": {
        "help": "name of the query",
        "choices": sorted(all_queries()),
        "metavar": "name",
    },
    "data_dir": {"help": "folder of captured tables"},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "--jdbc": {
        "type": Path,
        "help": "JSON file with url, schema and properties; else tables go to <base>/tables",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the run's time in UTC; by default now",
    },
    "--pattern": {"help": "pattern for the names of the input files"},
    "--term": {"help": "literal text to look for"},
    "--count": {"type": int, "help": "length of the top list"},
    "--cap": {"type": int, "help": "read only this many documents, for a trial run"},
    "--query": {
        "help": "SQL query that selects content from the corpus, which it calls source_files"
    },
    "--split-by": {
        "help": "number or date column of the result by which to fetch it in parallel"
    },
    "--table": {"help": "catalog table to append to"},
    "--top-from": {"type": int, "help": "least quantity of a top seller"},
    "--poor-below": {"type": int, "help": "quantity that a poor seller stays below"},
    "--length": {"help": "length of a window, such as '1 hour'"},
    "--slide": {"help": "time between the starts of two windows"},
    "--strict": {
        "action": "store_true",
        "help": "fail on unusable lines instead of setting them aside",
    },
    "--file-format": {"help": "format of the delivery files, parquet or json"},
    "--batch-bytes": {
        "dest": "maxBytesPerTrigger",
        "metavar": "BYTES",
        "help": "most input for one batch",
    },
    "--every": {
        "help": "keep running, with a batch this often; else stop once caught up"
    },
}


def run_nightly(
    spark: SparkSession, base: str, jdbc: Path | None = None, **options
) -> None:
    """Load the wine list and the sales, and print each load's report."""
    database = (
        JdbcDatabase(**json.loads(jdbc.read_text()))
        if jdbc
        else FolderDatabase(f"{base}/tables")
    )
    reports = nightly.run_nightly(spark, base, database, **options)
    for report in reports:
        print(json.dumps(asdict(report)))
    if failed := [report.dataset for report in reports if not report.loaded]:
        raise SystemExit(f"not loaded: {', '.join(failed)}")


def run_export(
    spark: SparkSession, jdbc: Path, query: str, output: str, **options
) -> None:
    """Export the result of a query on the database as Parquet."""
    export.run_export(
        spark, JdbcDatabase(**json.loads(jdbc.read_text())), query, output, **options
    )


def run_grep(
    spark: SparkSession, source: str, output: str, pattern: str = JAVA_FILES, **options
) -> None:
    """Write the lines of a folder's source files that start with a term."""
    popularity.run_grep(read_source_folder(spark, source, pattern), output, **options)


def run_popular_packages(
    spark: SparkSession, source: str, output: str, pattern: str = JAVA_FILES, **options
) -> None:
    """Write the package prefixes that a folder's source files import most."""
    popularity.run_popular_packages(
        read_source_folder(spark, source, pattern), output, **options
    )


def run_packages_needing_help(
    spark: SparkSession, corpus: str, output: str, cap: int | None = None, **options
) -> None:
    """Write the scores of the packages that are widely imported and full of open notes."""
    files = (
        spark.table(corpus) if cap is None else limit_files(spark.table(corpus), cap)
    )
    help_wanted.run_packages_needing_help(query_corpus(files, **options), output)


def run_stream(
    spark: SparkSession,
    kind: str,
    source: str,
    output: str,
    every: str | None = None,
    **options,
) -> None:
    """Keep tables up to date from a folder in which messages, till logs or shards arrive."""
    job, read = _STREAMING_JOBS[kind]
    job(spark, output).catch_up(read(spark, source, **options), every=every)


def run_offer_stream(
    spark: SparkSession,
    source: str,
    offers: str,
    output: str,
    every: str | None = None,
    **options,
) -> None:
    """Report the top till lines of products on offer as they arrive."""
    job = till.TopSellersOnOffer(spark, output, parse_offers(read_lines(spark, offers)))
    job.catch_up(stream_lines(spark, source, **options), every=every)


def run_confirmation_stream(
    spark: SparkSession,
    source: str,
    bus: str,
    output: str,
    every: str | None = None,
    **options,
) -> None:
    """Keep a table of the arriving till sales that no message confirms."""
    streams = stream_lines(spark, source, **options), stream_deliveries(
        spark, bus, **options
    )
    confirmations.UnconfirmedSales(spark, output).catch_up(*streams, every=every)


def finish_alerts(spark: SparkSession, output: str) -> None:
    """Append the alerts of the last moment of an alert stream whose input has ended."""
    alerts.TopSellerAlerts(spark, output).finish()


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run any query by its name on a folder of captured tables."""
    result = all_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


_JOBS: dict[str, tuple[Callable, str]] = {
    "nightly": (run_nightly, "base --jdbc --run-time --pattern"),
    "export": (run_export, "jdbc query output --split-by"),
    "search": (search.run_search, "source output --term"),
    "product-revenue": (revenue.run_product_revenue, "source output --strict"),
    "top-products": (revenue.run_top_products, "source output --count --strict"),
    "revenue-to-table": (
        revenue.run_revenue_to_table,
        "source output --table --strict",
    ),
    "seller-tiers": (
        sellers.run_seller_tiers,
        "source output --top-from --poor-below --strict",
    ),
    "top-sellers-on-offer": (
        sellers.run_top_sellers_on_offer,
        "source offers output --top-from --strict",
    ),
    "hourly-sales": (
        hourly.run_hourly_sales,
        "source output --run-time --length --slide",
    ),
    "grep": (run_grep, "source output --pattern --term"),
    "popular-packages": (run_popular_packages, "source output --pattern --count"),
    "packages-needing-help": (run_packages_needing_help, "corpus output --cap --query"),
    "stream": (run_stream, "kind source output --file-format --batch-bytes --every"),
    "stream-on-offer": (run_offer_stream, "source offers output --batch-bytes --every"),
    "stream-unconfirmed": (
        run_confirmation_stream,
        "source bus output --batch-bytes --every",
    ),
    "finish-alerts": (finish_alerts, "output"),
    "query": (run_query, "name data_dir --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """A parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one of the Tallyhouse jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arguments) in _JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        command = commands.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.set_defaults(job=job)
        for argument in arguments.split():
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name, in the active session or else a new one."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    job = arguments.pop("job")
    job(SparkSession.getActiveSession() or build_session(), **arguments)
