"""Full loads that build, write and validate the star schema from the latest snapshot or directly from CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, count

from tillhouse.functions.dates import utc_now
from tillhouse.operators import facts, validation
from tillhouse.operators.deliveries import get_max_key
from tillhouse.operators.dimensions import get_dimension_builders
from tillhouse.operators.frames import combine_summaries
from tillhouse.plans.clean_export import clean_export
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.schemas import DELIVERED_LINES_SCHEMA, FACT_SALES_SCHEMA, STAR_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import register_database_temp_views
from tillhouse.sources.csv_export import DEFAULT_FORMAT, ExportFormat
from tillhouse.sources.scratch import job_scratch, materialize
from tillhouse.sources.snapshots import FileFormat, Snapshot, latest_snapshot
from tillhouse.sources.warehouse import (
    FACT_PARTITION_SPEC,
    LAST_SALES_ID,
    Transaction,
    Warehouse,
)
from tillhouse.star import DIMENSIONS, Star

LOAD_REPORT = "load_report"
REJECTED_LINES = "set_aside_lines"
RECEIVED_LINES = "received_lines"
VIOLATING_ROWS = "offending_rows"
DEFAULT_DATABASE = "tillhouse"

# How a load handles length or unique constraint violations: record them and continue, or keep the existing star schema.
ValidationMode = Literal["report", "enforce"]

_STAGING_TABLES = {
    dimension.table: f"staged_{dimension.table}" for dimension in DIMENSIONS
}

logger = logging.getLogger(__name__)


def import_star(
    star: Star, warehouse: Warehouse, tables: Iterable[str] = tuple(STAR_SCHEMAS)
) -> Warehouse:
    """Copy tables from an external star schema into the warehouse unchanged."""
    txn = warehouse.draft()

    def copy_table(table: str) -> None:
        if table == "fact_sales":
            overwrite_fact(txn, star.facts)
        else:
            txn.replace(table, star.table(table))

    run_concurrently(warehouse.spark, *[partial(copy_table, table) for table in tables])
    txn.publish()
    return warehouse


def overwrite_fact(txn: Transaction, facts_df: DataFrame) -> None:
    """Overwrite the fact table and record its maximum ``sales_id`` so later merges need not scan for it."""
    txn.replace("fact_sales", facts_df, FACT_PARTITION_SPEC)
    txn.figures("fact_sales")[LAST_SALES_ID] = get_max_key(
        txn.read("fact_sales"), "sales_id"
    )


def load_dimensions(
    snapshot_dir: str, warehouse: Warehouse, rules: BusinessRules = DEFAULT_RULES
) -> dict[str, int]:
    """Rebuild the four dimensions from the latest snapshot and return their row counts.

    Surrogate keys are regenerated and must not be joined to existing fact rows. If the warehouse has any, the new
    dimensions are only staged: readers see the previous version until ``load_fact`` publishes all five tables together.
    """
    current_release = warehouse.current()
    with job_scratch(warehouse.spark):
        load = FullLoad(
            latest_snapshot(warehouse.spark, snapshot_dir), warehouse, rules
        )
        load.write_dimensions()
    counts = count_dimension_members(load.draft.star())
    if (
        "fact_sales" in current_release.tables
        and not current_release.star().facts.isEmpty()
    ):
        load.draft.tables = current_release.tables | {
            staging_table: load.draft.tables[table]
            for table, staging_table in _STAGING_TABLES.items()
        }
    load.draft.publish()
    logger.info("Loaded dimensions from %s: %s", load.snapshot.name, counts)
    return counts


def load_fact(
    snapshot_dir: str, warehouse: Warehouse, mode: ValidationMode = "report"
) -> Row:
    """Rebuild the fact table from the latest snapshot and the staged or current dimensions. Return the load report."""
    with job_scratch(warehouse.spark):
        load = FullLoad(latest_snapshot(warehouse.spark, snapshot_dir), warehouse)
        return load.check_and_publish(load.write_fact(), mode)


def rebuild(
    snapshot: Snapshot,
    warehouse: Warehouse,
    rules: BusinessRules = DEFAULT_RULES,
    mode: ValidationMode = "report",
) -> Row:
    """Replace all five tables atomically and return the load report. Readers see the previous version until commit."""
    with job_scratch(warehouse.spark):
        load = FullLoad(snapshot, warehouse, rules)
        load.write_dimensions()
        return load.check_and_publish(load.write_fact(), mode)


def build_warehouse(
    export_path: str,
    snapshot_dir: str,
    warehouse: Warehouse,
    *,
    database: str | None = DEFAULT_DATABASE,
    mode: ValidationMode = "report",
    snapshot_format: FileFormat = "parquet",
    export_format: ExportFormat = DEFAULT_FORMAT,
    rules: BusinessRules = DEFAULT_RULES,
) -> Row:
    """Clean CSV exports, rebuild the star schema from the snapshot, and register it in a catalog database.

    The current session can query the five tables and four views by unqualified name. Returns the load report with a
    ``parsed_lines`` count added. Parquet snapshots are read in place; CSV snapshots must be parsed and copied again.
    """
    format_options = {
        "snapshot_format": snapshot_format,
        "export_format": export_format,
    }
    clean_result = clean_export(
        warehouse.spark, export_path, snapshot_dir, rules=rules, **format_options
    )
    report = rebuild(clean_result.snapshot, warehouse, rules, mode)
    if report.published and database:
        warehouse.attach(database)
        register_database_temp_views(warehouse.spark, database)
    return Row(parsed_lines=clean_result.counts["initial_rows"], **report.asDict())


def build_dry_run_star(
    cleaned_df: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> Star:
    """Build a star schema from cleaned lines for pre-load validation. Fact rows are not yet rounded or rejected."""
    lines_df = materialize(cleaned_df, "cleaned-lines")
    builders = get_dimension_builders(lines_df, rules)
    dimensions = dict(
        zip(builders, run_concurrently(lines_df.sparkSession, *builders.values()))
    )
    star = Star(dimensions.__getitem__)
    return star.with_tables(fact_sales=facts.fact_sales(lines_df, star))


def count_dimension_members(star: Star) -> dict[str, int]:
    """Return the row count of each dimension, keyed by ``<dimension>_rows``."""
    count_dfs = [
        star.table(dimension.table).agg(count("*").alias(f"{dimension.name}_rows"))
        for dimension in DIMENSIONS
    ]
    return combine_summaries(*count_dfs).first().asDict()


class FullLoad:
    """The steps of a full load. They write to a single transaction, so an interrupted load changes nothing."""

    def __init__(
        self,
        snapshot: Snapshot,
        warehouse: Warehouse,
        rules: BusinessRules = DEFAULT_RULES,
    ) -> None:
        self.snapshot = snapshot
        self.draft = warehouse.draft()
        for table, staging_table in _STAGING_TABLES.items():
            if staging_table in self.draft.tables:
                self.draft.tables[table] = self.draft.tables.pop(staging_table)
        self._spark = warehouse.spark
        self._rules = rules
        self._loaded_at = utc_now()
        lines_df = snapshot.read(self._spark)
        # Each of the five tables needs only a few columns, so materialize non-Parquet snapshots for column pruning.
        self.cleaned = (
            lines_df
            if snapshot.file_format == "parquet"
            else materialize(lines_df, "snapshot")
        )

    def write_dimensions(self) -> None:
        """Write the four dimensions and truncate the fact table, which references the old surrogate keys."""
        builders = get_dimension_builders(self.cleaned, self._rules)
        run_concurrently(
            self._spark,
            *[partial(self._write_dimension, *builder) for builder in builders.items()],
        )
        self._discard_facts()
        self.draft.notes["dimensions_from"] = self.snapshot.name

    def write_fact(self) -> DataFrame:
        """Write the fact table and the rejected lines. Return all lines with their resolved keys for validation."""
        if self.draft.notes.get("dimensions_from") != self.snapshot.name:
            logger.warning(
                "The dimensions were not built from %s and may lack members",
                self.snapshot.name,
            )
        resolved_df = facts.select_fact_columns(
            facts.resolve_keys(self.cleaned, self.draft.star())
        )
        lines_df = facts.assign_sales_ids(
            resolved_df,
            coalesce(facts.missing_key_reason(), facts.invalid_value_reason()),
        )
        self._discard_facts()
        facts_df = facts.conform_to_schema(
            facts.get_accepted_lines(lines_df), FACT_SALES_SCHEMA, self._loaded_at
        )
        # ID assignment already partitioned the lines evenly in export order, so write without another shuffle.
        run_concurrently(
            self._spark,
            lambda: self.draft.replace(
                "fact_sales", facts_df, FACT_PARTITION_SPEC, rebalance=False
            ),
            lambda: self.draft.replace(
                REJECTED_LINES, facts.get_rejected_lines(lines_df)
            ),
        )
        return lines_df

    def check_and_publish(
        self, lines_df: DataFrame, mode: ValidationMode = "report"
    ) -> Row:
        """Validate the written tables against the built lines, publish them if they pass, and return the load report.

        A row count mismatch or orphan rows block publishing. Length or unique constraint violations block it only in
        ``enforce`` mode, but are recorded in ``offending_rows`` in both modes. A revenue mismatch is only reported,
        because rounding many sub-penny amounts can cause one in a valid load.
        """
        if mode not in get_args(ValidationMode):
            raise ValueError(f"Unknown mode: {mode}")
        star = self.draft.star()
        check_results = run_concurrently(
            self._spark,
            lambda: facts.audit_unresolved_keys(lines_df).first().asDict(),
            lambda: count_dimension_members(star),
            lambda: validation.reconcile_load(
                facts.get_accepted_lines(lines_df), star.facts
            )
            .first()
            .asDict(),
            lambda: validation.count_orphan_keys(star).first().asDict(),
            lambda: self._list_offenders(star),
        )
        report = {
            name: value for result in check_results for name, value in result.items()
        }
        report["orphan_rows"] = (
            0 if report.pop("passed") else validation.find_orphan_facts(star).count()
        )
        has_violations = report["too_long_rows"] + report["repeated_rows"] > 0
        blocked_by_violations = has_violations and mode == "enforce"
        report["published"] = (
            report["rows_match"]
            and report["orphan_rows"] == 0
            and not blocked_by_violations
        )

        report_metadata = {
            LOAD_REPORT: {name: str(value) for name, value in report.items()}
        }
        if report["published"]:
            self.draft.figures("fact_sales")[LAST_SALES_ID] = report["built_rows"]
            self.draft.notes.update(report_metadata)
            self.draft.publish()
        elif blocked_by_violations:
            audit_txn = self.draft.warehouse.draft()
            audit_txn.tables.update(
                {
                    name: self.draft.tables[name]
                    for name in (VIOLATING_ROWS, REJECTED_LINES)
                }
            )
            audit_txn.notes.update(report_metadata)
            audit_txn.publish()
        all_checks_passed = (
            report["published"]
            and report["revenue_matches"]
            and not report["dropped_lines"]
            and not has_violations
        )
        logger.log(
            logging.INFO if all_checks_passed else logging.WARNING,
            "Load of %s: %s",
            self.snapshot.name,
            report,
        )
        return Row(**report)

    def _list_offenders(self, star: Star) -> dict[str, int]:
        self.draft.replace(VIOLATING_ROWS, validation.offending_rows(star))
        return (
            self.draft.read(VIOLATING_ROWS)
            .agg(*validation.violation_count_exprs())
            .first()
            .asDict()
        )

    def _write_dimension(self, table: str, builder: Callable[[], DataFrame]) -> None:
        self.draft.replace(
            table,
            facts.conform_to_schema(builder(), STAR_SCHEMAS[table], self._loaded_at),
        )

    def _discard_facts(self) -> None:
        self.draft.create("fact_sales", FACT_SALES_SCHEMA)
        # Reset the delivery history along with the fact table, so earlier deliveries can be merged again.
        self.draft.create(RECEIVED_LINES, DELIVERED_LINES_SCHEMA)
