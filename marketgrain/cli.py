"""Command-line interface with one subcommand per job. Results are printed, or written as CSV with ``--output``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from importlib import import_module
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketgrain.dashboard.interactive import (
    dashboard,
    build_experience_panels,
    published_dashboard,
)
from marketgrain.dashboard.offline import export_json
from marketgrain.dashboard.scope import Filters, Scope
from marketgrain.errors import InputError
from marketgrain.measures.conditions import Between, Condition
from marketgrain.measures.definitions import MEASURES
from marketgrain.measures.evaluation import evaluate
from marketgrain.measures.publishing import Slicers, publish_pages
from marketgrain.model.star import Model
from marketgrain.model.store import StoredModel
from marketgrain.model.warehouse import read_from_catalog, save_to_catalog
from marketgrain.plans.build import build_model, row_counts
from marketgrain.plans.order_updates import CurrentOrders, filter_received_since
from marketgrain.plans.refresh import STAGES, OutputFolder, full_refresh
from marketgrain.plans.report_updates import (
    refresh_monthly_sales,
    refresh_sales_reports,
)
from marketgrain.plans.statements import ModelSql
from marketgrain.plans.status_history import StatusHistory
from marketgrain.quality.findings import (
    AUDIT_EXPORT_NAME,
    CHECKS_EXPORT_NAME,
    write_audit,
    write_checks,
)
from marketgrain.reports.published import (
    PublishedReports,
    leaderboards,
    publish_reports,
)
from marketgrain.session import create_session
from marketgrain.sources.csv_files import write_csv
from marketgrain.sources.csv_records import load_records
from marketgrain.sources.deliveries import LOAD_REPORT, ingest_delivery
from marketgrain.sources.inputs import FORMATS, SourceFolder, Sources
from marketgrain.sources.schemas import RECORD_FEEDS, SOURCE_SCHEMAS
from marketgrain.sources.table_sets import current_paths, new_export, superseded_paths
from marketgrain.streaming.feeds import read_feed
from marketgrain.streaming.orders import DailyOrderChanges, LiveOrderStatus
from marketgrain.streaming.reviews import LateDeliveryComplaints, LiveReviewsByOrder
from marketgrain.streaming.sales import LiveMonthlySales

Results = Mapping[str, DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], Results]

QUERY_PACKAGES = (
    "model",
    "quality",
    "reports",
    "dashboard",
    "measures",
    "estimates",
    "learning",
)

STREAMS = {
    "monthly_sales": (LiveMonthlySales, ["items"], ["orders"]),
    "order_status": (LiveOrderStatus, ["order_updates"], []),
    "daily_order_changes": (DailyOrderChanges, ["order_updates"], []),
    "reviews_by_order": (LiveReviewsByOrder, ["reviews"], []),
    "late_delivery_complaints": (LateDeliveryComplaints, ["orders", "reviews"], []),
}
"""Maps each streaming job name to its class, streaming inputs and static inputs."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = create_session(args.master)
    try:
        for name, df in args.command(spark, args).items():
            if args.output:
                with new_export(spark, args.output, [name]) as version_dir:
                    print(f"Wrote {write_csv(df, version_dir, name)}")
            else:
                print(name)
                df.show(args.rows, truncate=False)
    except (InputError, AnalysisException, ValueError) as error:
        print(f"marketgrain: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Build the model, reports and dashboard JSON from the sources, resuming from the last completed stage."""
    target = OutputFolder(args.target)
    executed_stages = full_refresh(
        spark,
        _build_source_folder(args),
        target,
        through=args.through,
        force=args.force,
    )
    print(f"Stages run: {', '.join(executed_stages) or 'none'}")
    return (
        {}
        if args.through == "model"
        else {"totals": PublishedReports(spark, target.reports).reconciliation()}
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Build and store the model with its audit and checks."""
    return {
        "tables": row_counts(
            build_model(
                spark, _build_source_folder(args), args.model, csv=not args.no_csv
            )
        )
    }


def _save_to_catalog(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Copy a stored model into an existing catalog database, with its fact tables bucketed by order."""
    bucketed_tables = save_to_catalog(
        StoredModel(spark, args.model), args.database, args.buckets
    )
    print(f"Bucketed tables: {', '.join(bucketed_tables) or 'none'}")
    return {}


def _audit(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Write the audit and the relationship checks, even if the sources would fail a model build."""
    sources = _build_source_folder(args).load(spark)
    return {
        AUDIT_EXPORT_NAME: write_audit(sources, args.target),
        CHECKS_EXPORT_NAME: write_checks(sources, args.target),
    }


def _load_records(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Parse one source's raw CSV records into a typed table, and list the rejected records."""
    records = _build_source_folder(args).read(spark, RECORD_FEEDS[args.name])
    return {"rejected": load_records(records, args.name, args.target).rejected}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Ingest the raw CSV records of all nine sources and produce a load report covering every value."""
    return {
        LOAD_REPORT: ingest_delivery(
            Sources.from_folder(spark, _build_source_folder(args)), args.target
        )
    }


def _locate(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Print the path to the current version of each table in an output folder."""
    for name, path in current_paths(spark, args.folder):
        print(f"{name}\t{path}")
    return {}


def _superseded(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Print an output folder's superseded and orphaned table paths, which can be deleted once they have no readers."""
    for path in superseded_paths(spark, args.folder):
        print(path)
    return {}


def _publish(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Publish the standard reports of a stored model."""
    return {
        "reports": publish_reports(_model(spark, args), args.reports).control_totals()
    }


def _export_json(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Export the KPIs and the published reports for the offline dashboard."""
    export_json(_model(spark, args), args.reports, args.target)
    return {}


def _leaderboards(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Show the leaderboards from the published reports."""
    return {"leaderboards": leaderboards(spark, args.reports).orderBy("board", "place")}


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Compute the dashboard's panels for the selected filters."""
    return {"panels": dashboard(spark, args.model, args.reports, _build_filters(args))}


def _experience(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Compute the dashboard's delivery, review and top-product panels for the selected filters."""
    return {
        "panels": build_experience_panels(
            Scope(_model(spark, args), _build_filters(args))
        )
    }


def _published_dashboard(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Show every panel of the hosted dashboard from the published reports."""
    return {"panels": published_dashboard(spark, args.reports)}


def _pages(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Write the four pages of the management report for the selected slicers."""
    slicers = Slicers(
        **{field.name: getattr(args, field.name) for field in fields(Slicers)}
    )
    return publish_pages(_model(spark, args), args.target, slicers)


def _measures(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Evaluate the named measures with the given group-by attributes and filters."""
    return {
        "measures": evaluate(
            _model(spark, args), args.measures, args.by, dict(args.where)
        )
    }


def _sql(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run one SQL statement on a stored model."""
    return {
        "result": ModelSql(StoredModel(spark, args.model)).query(
            args.text, args.parameters
        )
    }


def _analyses(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run the standard analyses or a custom SQL script on a stored model."""
    sql = ModelSql(StoredModel(spark, args.model))
    return (
        sql.script(args.script.read_text(encoding="utf-8"))
        if args.script
        else sql.standard_analyses()
    )


def _merge_updates(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Merge order updates into the current orders table, which is initialized from a stored model."""
    model = StoredModel(spark, args.model)
    orders = CurrentOrders(spark, args.target)
    orders.initialize(model.fact_orders)
    orders.merge(
        filter_received_since(
            _build_source_folder(args).read(spark, "order_updates"), args.since
        ),
        model.customers,
    )
    return {}


def _refresh_months(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Recompute the published monthly sales for the months affected by order updates."""
    updates = _build_source_folder(args).read(spark, "order_updates")
    return {
        "monthly_sales": refresh_monthly_sales(
            StoredModel(spark, args.model), updates, args.reports, args.since
        )
    }


def _refresh_sales(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Recompute the published category, state and product sales for the groups affected by order updates."""
    updates = _build_source_folder(args).read(spark, "order_updates")
    reports = refresh_sales_reports(
        StoredModel(spark, args.model), updates, args.reports, args.since
    )
    return {"reports": reports.control_totals()}


def _status_history(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Merge order updates into the status history, then show the full history or a point-in-time snapshot."""
    source = _build_source_folder(args)
    history = StatusHistory(spark, args.target)
    history.initialize(source.read(spark, "orders"))
    history.merge(
        filter_received_since(source.read(spark, "order_updates"), args.since)
    )
    return {"periods": history.as_of(args.as_of) if args.as_of else history.read()}


def _stream(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run a streaming job that updates a live table as Parquet files land in its input folders."""
    job_class, streaming_inputs, static_inputs = STREAMS[args.name]
    source = _build_source_folder(args)
    job = job_class(spark, args.target, args.interval)
    streams = [
        read_feed(spark, source.location(name), name, args.files_per_batch)
        for name in streaming_inputs
    ]
    job.start(
        *streams, *[source.read(spark, name) for name in static_inputs]
    ).awaitTermination()
    return {args.name: job.read()}


def _query(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Compute one table, report, saved view or prediction directly from Parquet sources."""
    return {args.name: _discover_queries()[args.name](spark, args.source_dir)}


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


def _model(spark: SparkSession, args: argparse.Namespace) -> Model:
    model = (
        read_from_catalog(spark, args.model)
        if args.catalog
        else StoredModel(spark, args.model)
    )
    return (
        CurrentOrders(spark, args.current_orders).applied_to(model)
        if args.current_orders
        else model
    )


def _build_filters(args: argparse.Namespace) -> Filters:
    return Filters(
        args.first_month, args.last_month, args.statuses, args.states, args.categories
    )


def _build_source_folder(args: argparse.Namespace) -> SourceFolder:
    return SourceFolder(args.source, args.format, dict(args.file))


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _condition(text: str) -> tuple[str, Condition]:
    attribute, values = _assignment(text)
    low, separator, high = values.partition("..")
    return attribute, (
        Between(low or None, high or None) if separator else values.split(",")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketgrain", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    path_help = {
        "source": "folder of the sources",
        "model": "folder of the stored model",
        "reports": "folder of the published reports",
        "target": "folder to write to",
    }

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for path_arg in path_args:
            sub.add_argument(path_arg, help=path_help[path_arg])
        if "source" in path_args:
            sub.add_argument(
                "--format",
                choices=FORMATS,
                default="parquet",
                help="format of the sources",
            )
            sub.add_argument(
                "--file",
                type=_assignment,
                action="append",
                default=[],
                metavar="SOURCE=FILE_NAME",
            )
        if command in (_publish, _export_json, _measures, _experience, _pages):
            sub.add_argument(
                "--catalog",
                action="store_true",
                help="the model is the catalog database of that name",
            )
            sub.add_argument(
                "--current-orders",
                metavar="FOLDER",
                help="use the orders that merge-updates keeps there",
            )
        sub.add_argument(
            "--master", help="Spark master, unless spark-submit supplies it"
        )
        sub.add_argument(
            "--output", metavar="FOLDER", help="write results as CSV under this folder"
        )
        sub.add_argument(
            "--rows", type=int, default=100, help="rows to print per result"
        )
        return sub

    sub = add_command("refresh", _refresh, "source", "target")
    sub.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    sub.add_argument("--force", action="store_true", help="run finished stages again")

    sub = add_command("build", _build, "source", "model")
    sub.add_argument(
        "--no-csv", action="store_true", help="skip the CSV export of the tables"
    )

    sub = add_command("save-to-catalog", _save_to_catalog, "model")
    sub.add_argument("database")
    sub.add_argument(
        "--buckets",
        type=int,
        required=True,
        help="aim for a few hundred megabytes of items in each",
    )

    add_command("audit", _audit, "source", "target")
    add_command("load-records", _load_records, "source", "target").add_argument(
        "name", choices=SOURCE_SCHEMAS
    )
    add_command("ingest", _ingest, "source", "target")
    add_command("locate", _locate).add_argument("folder")
    add_command("superseded", _superseded).add_argument("folder")
    add_command("publish", _publish, "model", "reports")
    add_command("export-json", _export_json, "model", "reports", "target")
    add_command("leaderboards", _leaderboards, "reports")
    add_command("published-dashboard", _published_dashboard, "reports")

    for sub in (
        add_command("dashboard", _dashboard, "model", "reports"),
        add_command("experience", _experience, "model"),
    ):
        sub.add_argument("--first-month", metavar="YYYY-MM")
        sub.add_argument("--last-month", metavar="YYYY-MM")
        sub.add_argument("--statuses", nargs="*")
        sub.add_argument("--states", nargs="*", default=())
        sub.add_argument("--categories", nargs="*", default=())

    sub = add_command("pages", _pages, "model", "target")
    for option in ("--first-day", "--last-day"):
        sub.add_argument(option, type=dt.date.fromisoformat, metavar="YYYY-MM-DD")
    for option in ("--statuses", "--states", "--categories"):
        sub.add_argument(option, nargs="+", default=())
    for option in ("--lowest-score", "--highest-score"):
        sub.add_argument(option, type=float, metavar="SCORE")

    sub = add_command("measures", _measures, "model")
    sub.add_argument(
        "--measures", nargs="+", choices=MEASURES, default=MEASURES, metavar="MEASURE"
    )
    sub.add_argument("--by", nargs="+", default=(), metavar="ATTRIBUTE")
    sub.add_argument(
        "--where",
        type=_condition,
        action="append",
        default=[],
        metavar="ATTRIBUTE=A,B|LOW..HIGH",
    )

    sub = add_command("sql", _sql, "model")
    sub.add_argument("text")
    sub.add_argument("parameters", nargs="*", help="values for the ? markers")

    add_command("analyses", _analyses, "model").add_argument(
        "--script", type=Path, help="a local file of statements"
    )

    for sub in (
        add_command("merge-updates", _merge_updates, "source", "model", "target"),
        add_command("refresh-months", _refresh_months, "source", "model", "reports"),
        add_command("refresh-sales", _refresh_sales, "source", "model", "reports"),
        history_parser := add_command(
            "status-history", _status_history, "source", "target"
        ),
    ):
        sub.add_argument(
            "--since",
            metavar="TIME",
            help="updates received before this were applied already",
        )
    history_parser.add_argument(
        "--as-of",
        metavar="TIME",
        help="show only the period that each order was in at this time",
    )

    sub = add_command("stream", _stream, "source", "target")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--interval",
        help="keep running, with a batch every such interval, like '1 minute'",
    )
    sub.add_argument("--files-per-batch", type=int)

    sub = add_command("query", _query)
    sub.add_argument(
        "name",
        choices=sorted(_discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    sub.add_argument("source_dir", help=path_help["source"])
    return parser
