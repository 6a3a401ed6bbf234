"""Run the warehouse's jobs and reports from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, get_args

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.models import (
    anomalies,
    clusters,
    forecast,
    recommendations,
    repeat_purchase,
)
from tillhouse.operators import (
    cube,
    customers,
    daily,
    products,
    profiling,
    reports,
    validation,
)
from tillhouse.operators.views import REPORT_VIEWS
from tillhouse.plans import database, incremental, load, summaries
from tillhouse.plans.clean_export import clean_export
from tillhouse.plans.sign_off import reconcile_export
from tillhouse.queries import all_queries
from tillhouse.schemas import DELIVERED_LINES_SCHEMA, RAW_LINES_SCHEMA
from tillhouse.session import build_session
from tillhouse.sources import catalog
from tillhouse.sources.csv_export import (
    DEFAULT_FORMAT,
    ExportFormat,
    read_records,
    filter_valid_records,
)
from tillhouse.sources.jdbc import Database
from tillhouse.sources.snapshots import latest_snapshot
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star
from tillhouse.streaming import arrivals, cancellations, cleaning, deliveries, totals

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    **{view: partial(Star.sql, query=query) for view, query in REPORT_VIEWS.items()},
    **{
        report.__name__: report
        for report in (
            reports.monthly_revenue,
            reports.mom_growth,
            reports.ytd_revenue,
            reports.country_revenue,
            reports.top_countries,
            reports.top_products,
            reports.top_ranked_products,
            reports.product_category_rank,
            reports.top_products_per_category,
            reports.top_customers_per_segment,
            reports.top_ranked_customers,
            products.net_product_revenue,
            products.product_abc,
            customers.cohort_retention,
            customers.rfm_scores,
            customers.segment_migration,
            cube.revenue_cube,
            daily.rolling_daily_kpis,
            clusters.customer_clusters,
            repeat_purchase.repeat_purchase_model,
            recommendations.product_recommendations,
            forecast.daily_revenue_forecast,
            anomalies.unusual_invoices,
        )
    },
}

PROFILES = (
    profiling.summary,
    profiling.preview,
    profiling.column_profile,
    profiling.numeric_profile,
    profiling.top_values,
    profiling.anomalies,
)

# Maps each streaming job name to its function and Parquet input schema. "clean" reads CSV exports, so its schema is None.
STREAMS = {
    "clean": (cleaning.clean_exports, None),
    "funnel": (cleaning.monitor_funnel, RAW_LINES_SCHEMA),
    "daily-revenue": (totals.track_daily_revenue, RAW_LINES_SCHEMA),
    "customer-segments": (totals.track_customer_segments, RAW_LINES_SCHEMA),
    "cancellations": (cancellations.flag_cancellations, RAW_LINES_SCHEMA),
    "deliveries": (deliveries.merge_arriving_deliveries, DELIVERED_LINES_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if a load was not published or a check failed, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    return 1 if options.run(spark, options) is False else 0


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Profile CSV exports for row counts, missing values and anomalies."""
    lines_df = filter_valid_records(
        read_records(spark, options.export, _get_export_format(options))
    ).select(*RAW_LINES_SCHEMA.names)
    for profile in PROFILES:
        profile(lines_df).show(truncate=60, vertical=profile is profiling.summary)


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Clean CSV exports into a new snapshot and produce a data quality report."""
    formats = {
        "snapshot_format": options.snapshot_format or "csv",
        "export_format": _get_export_format(options),
    }
    _print_metrics(
        clean_export(spark, options.export, options.snapshots, **formats).counts
    )


def _load_dimensions(spark: SparkSession, options: Namespace) -> None:
    """Reload the four dimensions from the latest snapshot. If facts are already published, stage the dimensions until load-fact."""
    _print_metrics(
        load.load_dimensions(options.snapshots, Warehouse(spark, options.warehouse))
    )


def _load_fact(spark: SparkSession, options: Namespace) -> bool:
    """Reload the fact table from the latest snapshot and publish it together with any staged dimensions."""
    return _summarize_load(
        load.load_fact(
            options.snapshots, Warehouse(spark, options.warehouse), options.mode
        )
    )


def _rebuild(spark: SparkSession, options: Namespace) -> bool:
    """Atomically rebuild all five tables from the latest snapshot."""
    snapshot = latest_snapshot(spark, options.snapshots)
    return _summarize_load(
        load.rebuild(snapshot, Warehouse(spark, options.warehouse), mode=options.mode)
    )


def _build(spark: SparkSession, options: Namespace) -> bool:
    """Clean CSV exports, rebuild the warehouse from them, and attach it to a catalog database."""
    report = load.build_warehouse(
        options.export,
        options.snapshots,
        Warehouse(spark, options.warehouse),
        database=options.database,
        mode=options.mode,
        snapshot_format=options.snapshot_format or "parquet",
        export_format=_get_export_format(options),
    )
    return _summarize_load(report)


def _attach(spark: SparkSession, options: Namespace) -> None:
    """Register the warehouse's five tables and four views in a catalog database and keep them in sync with later loads."""
    Warehouse(spark, options.warehouse).attach(options.database)


def _sign_off(spark: SparkSession, options: Namespace) -> None:
    """Reconcile every line of the source exports against the warehouse just built from them."""
    records_df = read_records(spark, options.export, _get_export_format(options))
    _write_or_show(
        reconcile_export(records_df, Warehouse(spark, options.warehouse)).orderBy(
            "file_name", "outcome"
        ),
        options,
    )


def _merge_twins(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the customer, product and country dimensions."""
    incremental.merge_twins(
        _load_current_star(spark, options), Warehouse(spark, options.warehouse)
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh the monthly revenue summary table and show the restated months."""
    _write_or_show(
        summaries.refresh_monthly_revenue(Warehouse(spark, options.warehouse)).filter(
            "restated"
        ),
        options,
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert Parquet deliveries of new, late and corrected invoices into the warehouse."""
    deliveries_df = spark.read.schema(DELIVERED_LINES_SCHEMA).parquet(
        options.deliveries
    )
    incremental.merge_deliveries(deliveries_df, Warehouse(spark, options.warehouse))


def _check(spark: SparkSession, options: Namespace) -> bool:
    """Show row counts, totals, non-product stock codes, constraint violations and orphan keys."""
    star = _load_current_star(spark, options)
    for metrics_df in (
        validation.count_table_rows(star),
        validation.compute_fact_sanity_metrics(star.facts),
    ):
        metrics_df.show()
    validation.find_non_product_codes(star.products).show()
    checks = [
        *validation.count_constraint_violations(star).collect(),
        validation.count_orphan_keys(star).first(),
    ]
    for check in checks:
        print(check.asDict())
    return all(check.passed for check in checks)


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Set orphan customer keys in the fact table to null and quarantine rows with any other orphan key."""
    repairs_df = incremental.repair_facts(
        _load_current_star(spark, options), Warehouse(spark, options.warehouse)
    )
    repairs_df.groupBy("action").count().show()


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report or a model on the warehouse."""
    _write_or_show(REPORTS[options.report](_load_current_star(spark, options)), options)


def _invoice(spark: SparkSession, options: Namespace) -> None:
    """Show one invoice's totals."""
    _write_or_show(
        reports.invoice_drilldown(
            _load_current_star(spark, options), options.invoice_no
        ),
        options,
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over the warehouse's five tables and four views."""
    catalog.register_star_temp_views(_load_current_star(spark, options))
    catalog.publish_session_views(spark)
    _write_or_show(spark.sql(options.statement), options)


def _create_schema(spark: SparkSession, options: Namespace) -> None:
    """Recreate the five tables and four views in a catalog database."""
    catalog.create_star_schema(spark, options.database, options.location)
    if options.copy_from:
        catalog.insert_star(
            spark,
            options.database,
            Warehouse(spark, options.copy_from).current().star(),
        )
    catalog.publish_database_views(spark, options.database)


def _export(spark: SparkSession, options: Namespace) -> bool:
    """Export the warehouse to the SQL database configured by spark.tillhouse.jdbc.* and check it for orphan keys."""
    release = Warehouse(spark, options.warehouse).current()
    return _summarize_database_check(
        database.export_release(release, Database.configured(spark))
    )


def _send_changes(spark: SparkSession, options: Namespace) -> None:
    """Incrementally sync the SQL database with the rows changed since the last exported release."""
    database.send_changes(
        Warehouse(spark, options.warehouse), Database.configured(spark)
    )


def _load_database(spark: SparkSession, options: Namespace) -> bool:
    """Load the latest snapshot directly into the SQL database and validate the loaded tables."""
    return _summarize_database_check(
        database.load_database(options.snapshots, Database.configured(spark))
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that arrive in an input directory."""
    job, schema = STREAMS[options.job]
    if schema:
        stream_df = arrivals.read_parquet_stream(
            spark, options.arrivals, schema, options.files_per_batch
        )
    else:
        stream_df = arrivals.read_csv_line_stream(
            spark, options.arrivals, options.files_per_batch
        )
        job = partial(job, export_format=_get_export_format(options))
    stream_options = arrivals.StreamOptions(
        options.interval, options.state_partitions, options.keep_releases
    )
    job(
        stream_df, Warehouse(spark, options.warehouse), stream_options
    ).awaitTermination()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files that merges or micro-batches have added to a table."""
    Warehouse(spark, options.warehouse).compact(options.table)


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List the warehouse directories that no retained release references."""
    print(
        *Warehouse(spark, options.warehouse).current().unused_folders(options.retain),
        sep="\n",
    )


def _list(spark: SparkSession, options: Namespace) -> None:
    """List the named queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:<30}{query.__doc__}")


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    _write_or_show(all_queries()[options.query](spark, options.data_dir), options)


def _build_parser() -> ArgumentParser:
    arg_specs: dict[str, dict[str, Any]] = {
        "export": {"help": "a CSV export, or a folder of them"},
        "snapshots": {"help": "the folder of cleaned snapshots"},
        "warehouse": {"help": "the warehouse's folder"},
        "deliveries": {"help": "Parquet files of delivered lines"},
        "arrivals": {"help": "the folder in which files arrive"},
        "data_dir": {"help": "a folder of Parquet tables"},
        "database": {"help": "the name of the catalog database"},
        "location": {"help": "the folder for the database's tables"},
        "table": {"help": "the name of a table in the warehouse"},
        "invoice_no": {"help": "the exact invoice number"},
        "statement": {"help": "a Spark SQL query"},
        "report": {
            "choices": REPORTS,
            "metavar": "report",
            "help": "one of: %(choices)s",
        },
        "job": {"choices": STREAMS},
        "query": {
            "choices": sorted(all_queries()),
            "metavar": "query",
            "help": "one of: %(choices)s",
        },
        "--encoding": {
            "default": DEFAULT_FORMAT.encoding,
            "help": "default: %(default)s",
        },
        "--time-format": {
            "default": DEFAULT_FORMAT.time_format,
            "help": "default: %(default)s",
        },
        "--snapshot-format": {
            "choices": ("csv", "parquet"),
            "help": "default: csv for clean, parquet for build",
        },
        "--mode": {
            "choices": get_args(load.ValidationMode),
            "default": "report",
            "help": "enforce: broken rules stop the load",
        },
        "--database": {
            "default": load.DEFAULT_DATABASE,
            "help": "the catalog database (default: %(default)s)",
        },
        "--retain": {
            "type": int,
            "default": 1,
            "help": "the releases to keep readable (default: %(default)s)",
        },
        "--copy-from": {"help": "a warehouse whose rows fill the new tables"},
        "--interval": {
            "help": "keep running, and look for files this often, such as '1 minute'"
        },
        "--files-per-batch": {"type": int, "help": "the most files in one batch"},
        "--state-partitions": {
            "type": int,
            "help": "fixed at the first start (default: the shuffle partitions)",
        },
        "--keep-releases": {
            "type": int,
            "help": "expire older ones after each batch (default: keep all)",
        },
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--rows": {
            "type": int,
            "default": 50,
            "help": "rows to show without --output (default: %(default)s)",
        },
    }
    csv_args = ("--encoding", "--time-format")
    output_args = ("--output", "--rows")
    stream_args = (
        "--interval",
        "--files-per-batch",
        "--state-partitions",
        "--keep-releases",
    )
    commands = {
        "profile": (_profile, "export", *csv_args),
        "clean": (_clean, "export", "snapshots", "--snapshot-format", *csv_args),
        "load-dimensions": (_load_dimensions, "snapshots", "warehouse"),
        "load-fact": (_load_fact, "snapshots", "warehouse", "--mode"),
        "rebuild": (_rebuild, "snapshots", "warehouse", "--mode"),
        "build": (
            _build,
            "export",
            "snapshots",
            "warehouse",
            "--database",
            "--mode",
            "--snapshot-format",
            *csv_args,
        ),
        "attach": (_attach, "warehouse", "database"),
        "sign-off": (_sign_off, "export", "warehouse", *csv_args, *output_args),
        "merge": (_merge, "deliveries", "warehouse"),
        "refresh": (_refresh, "warehouse", *output_args),
        "merge-twins": (_merge_twins, "warehouse"),
        "check": (_check, "warehouse"),
        "repair": (_repair, "warehouse"),
        "report": (_report, "report", "warehouse", *output_args),
        "invoice": (_invoice, "invoice_no", "warehouse", *output_args),
        "sql": (_sql, "statement", "warehouse", *output_args),
        "create-schema": (_create_schema, "database", "location", "--copy-from"),
        "export": (_export, "warehouse"),
        "send-changes": (_send_changes, "warehouse"),
        "load-database": (_load_database, "snapshots"),
        "stream": (_stream, "job", "arrivals", "warehouse", *stream_args, *csv_args),
        "compact": (_compact, "table", "warehouse"),
        "unused": (_unused, "warehouse", "--retain"),
        "list": (_list,),
        "query": (_query, "query", "data_dir", *output_args),
    }
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def _get_export_format(options: Namespace) -> ExportFormat:
    return ExportFormat(encoding=options.encoding, time_format=options.time_format)


def _load_current_star(spark: SparkSession, options: Namespace) -> Star:
    return Warehouse(spark, options.warehouse).current().star()


def _summarize_load(report: Row) -> bool:
    _print_metrics(report.asDict())
    return report.published


def _summarize_database_check(metrics_df: DataFrame) -> bool:
    row = metrics_df.first()
    _print_metrics(row.asDict())
    return not any(row[name] for name in validation.ORPHAN_COUNT_COLUMNS.values())


def _print_metrics(metrics: Mapping[str, Any]) -> None:
    for name, value in metrics.items():
        print(f"{name:<20}{value}")


def _write_or_show(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)
