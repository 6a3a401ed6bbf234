"""A directory of Parquet tables with atomic multi-table commits.

Parquet has no transactions, so jobs never overwrite data in place. A job writes to new directories and
then publishes a *release*: a small JSON manifest listing the directories of every table. Readers use the
latest release. A failed job leaves only unreferenced directories behind and can safely be rerun.

A warehouse supports one writer at a time; a transaction fails to publish if another has committed since it began.
If the warehouse is attached to a catalog database, every publish points that database's views at the new release.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import astuple, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_by_name
from tillhouse.schemas import STAR_SCHEMAS
from tillhouse.sources import catalog
from tillhouse.sources.files import FileSystemPath, ManagedDirectory, ManagedPath
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.star import Star

_DATABASE_KEY = "catalog_database"
_MAX_ADDITIONS = 32
_VERSION_PATTERN = re.compile("([0-9]+)-[0-9a-f]{32}")


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions a table by an integer SQL ``expression``, so that partitions can be overwritten individually.

    Rows can also be replaced by their value in the first ``sorted_by`` column.
    """

    name: str
    expression: str
    sorted_by: tuple[str, ...] = ()

    def parts(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in a DataFrame."""
        return {
            partition
            for (partition,) in df.selectExpr(self.expression).distinct().collect()
        }


FACT_PARTITION_SPEC = PartitionSpec(
    "sales_month", "date_key DIV 100", sorted_by=("date_key", "invoice_no")
)
# Fact table statistics: the highest assigned ID, and the days changed by merges since the last summary refresh.
LAST_SALES_ID = "last_sales_id"
CHANGED_DAYS = "changed_days"


@dataclass(frozen=True)
class Warehouse:
    """The versioned tables under ``root``. The directory is created on first write."""

    spark: SparkSession
    root: str
    _written: dict[str, ManagedPath] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that is cleaned up with other scratch data."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def current(self) -> Release:
        """Return the latest release. It is unaffected by later commits and stays readable until it expires."""
        latest_manifest = self._releases.last_name("*.json")
        return (
            self._read_release(int(latest_manifest.removesuffix(".json")))
            if latest_manifest
            else Release(self)
        )

    def release(self, number: int) -> Release:
        """Return a published, unexpired release by number. Numbering starts at 1."""
        if number < self.oldest_number():
            raise LookupError(
                f"Release {number} of the warehouse at {self.root} has expired"
            )
        return self._read_release(number)

    def oldest_number(self) -> int:
        """Return the number of the oldest unexpired release."""
        marker_file = self._releases.last_name("*.oldest")
        return int(marker_file.removesuffix(".oldest")) if marker_file else 1

    def draft(self) -> Transaction:
        """Begin a transaction based on the current release."""
        current = self.current()
        return Transaction(self, current.number + 1, current.tables, current.notes)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, commit, and return the stored table."""
        txn = self.draft()
        txn.replace(name, df)
        return txn.publish().read(name)

    def attach(self, database: str) -> None:
        """Expose the star schema and report views to all sessions in a catalog database, refreshed after each load.

        The database is created if it does not exist. It contains only views, so no data is copied.
        """
        txn = self.draft()
        txn.notes[_DATABASE_KEY] = database
        txn.publish()

    def compact(self, name: str) -> None:
        """Rewrite a table into fewer, well-sized files. Every merge and streaming micro-batch adds a directory."""
        txn = self.draft()
        df = txn.read(name)
        partition_spec = txn.tables[name]["layout"]
        stats = txn.figures(name)
        if partition_spec:
            txn.replace(name, df, PartitionSpec(*partition_spec))
        else:
            txn.replace(name, df.hint("rebalance"))
        txn.figures(name).update(stats)
        txn.publish()

    def expire(self, retain: int) -> list[str]:
        """Expire all but the latest ``retain`` releases, delete unreferenced directories, and return their paths.

        Only directories written by this instance are deleted, which suits a stream or a series of merges. Those from
        other runs are left in place and listed by ``unused_folders``. Releases are marked expired first, so a partially
        deleted one cannot be opened, and retrying after an error completes the cleanup.
        """
        current = self.current()
        dirs_to_delete = [
            directory
            for directory in current.unused_folders(retain)
            if directory in self._written
        ]
        if (oldest_retained := current.number - retain + 1) > self.oldest_number():
            (self._releases / f"{oldest_retained:012}.oldest").create_text("")
        for directory in dirs_to_delete:
            self._written[directory].remove()
            for path in [
                path for path in self._written if _is_subpath(path, directory)
            ]:
                del self._written[path]
        return dirs_to_delete

    def _read_release(self, number: int) -> Release:
        return Release(self, **json.loads(self._release_file(number).read_text()))

    @property
    def _releases(self) -> FileSystemPath:
        return FileSystemPath(self.spark, f"{self.root}/_releases")

    def _release_file(self, number: int) -> FileSystemPath:
        return self._releases / f"{number:012}.json"


@dataclass
class Release:
    """A point-in-time snapshot of a warehouse's tables, with job metadata in ``notes``."""

    warehouse: Warehouse
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def read(self, name: str, parts: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to the partitions in ``parts``."""
        if name not in self.tables:
            raise LookupError(
                f"The warehouse at {self.warehouse.root} has no table {name}"
            )
        table = self.tables[name]
        if parts is not None and None in table["folders"].values():
            raise ValueError(f"The table {name} is not stored in parts")
        return self._read_groups(name, self._folders_by_condition(name, parts))

    def read_in_sql(self, name: str, schema: StructType) -> str:
        """Build a Spark SQL query that reads a table as of this release. A missing table yields no rows."""
        dirs_by_condition = (
            self._folders_by_condition(name) if name in self.tables else {}
        )
        if not dirs_by_condition:
            null_columns = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in schema
            ]
            return f"SELECT {', '.join(null_columns)} WHERE false"
        escaped_root = re.sub(
            r"[][{}*?\\]",
            r"\\\g<0>",
            FileSystemPath(self.warehouse.spark, self.warehouse.root).uri,
        )
        paths = {
            condition: catalog.quoted(f"{escaped_root}/{{{','.join(dirs)}}}")
            for condition, dirs in dirs_by_condition.items()
        }
        columns = ", ".join(schema.names)
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.{paths[condition]} WHERE {condition}"
            for condition in paths
        )

    def figures(self, name: str) -> dict[str, Any]:
        """Return the statistics that jobs have recorded for a table. Writing to the table clears them."""
        return self.tables[name].setdefault("figures", {})

    def star(self) -> Star:
        return Star(self.read)

    def facts_of_days(self, date_keys: Collection[int]) -> DataFrame:
        """Read the fact rows for the given dates, scanning only the matching month partitions."""
        # Match the partition expression: DIV truncates toward zero.
        months = {key // 100 if key >= 0 else -(-key // 100) for key in date_keys}
        return self.read("fact_sales", months).filter(
            f"date_key IN ({', '.join(map(str, date_keys)) or 'NULL'})"
        )

    def changes_since(
        self, base_release: Release, name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and added since ``base_release``, skipping data shared by both releases."""
        removed_df = base_release._not_shared_with(self, name)
        added_df = self._not_shared_with(base_release, name)
        return removed_df.exceptAll(added_df), added_df.exceptAll(removed_df)

    def uses(self, path: str) -> bool:
        """Return whether any table references this directory or one of its subdirectories."""
        dirs = (
            directory
            for table in self.tables.values()
            for directory in table["folders"]
        )
        return any(
            _is_subpath(f"{self.warehouse.root}/{directory}", path)
            for directory in dirs
        )

    def unused_folders(self, retain: int = 1) -> list[str]:
        """List the directories not referenced by this release or the previous ``retain - 1``, which may be expired.

        Directories written after this release are excluded because their job may still be running.
        """
        if retain < 1:
            raise ValueError("At least one release must be retained")
        oldest_retained = max(self.number - retain + 1, self.warehouse.oldest_number())
        retained_releases = [
            self,
            *map(self.warehouse.release, range(oldest_retained, self.number)),
        ]
        referenced_dirs = {
            directory
            for release in retained_releases
            for table in release.tables.values()
            for directory in table["folders"]
        }
        referenced_parents = {
            directory.rpartition("/")[0] for directory in referenced_dirs
        }
        root = FileSystemPath(self.warehouse.spark, self.warehouse.root)
        candidates = []
        for name in self.tables:
            for version in (root / name).names():
                if (
                    not (version_match := _VERSION_PATTERN.fullmatch(version))
                    or int(version_match[1]) > self.number
                ):
                    continue
                directory = f"{name}/{version}"
                if directory in referenced_parents:
                    candidates += [
                        f"{directory}/{child}"
                        for child in (root / directory).names()
                        if "=" in child
                    ]
                else:
                    candidates.append(directory)
        return [
            f"{root.path}/{directory}"
            for directory in candidates
            if directory not in referenced_dirs
        ]

    def _folders_by_condition(
        self, name: str, parts: Collection[int] | None = None
    ) -> dict[str, list[str]]:
        """Group a table's directories by the SQL predicate that filters out their superseded rows."""
        dirs_by_condition = defaultdict(list)
        for directory, partition in self.tables[name]["folders"].items():
            if parts is None or partition in parts:
                replaced_sql = ", ".join(
                    map(str, self._replaced_values(name, directory))
                )
                dirs_by_condition[
                    (
                        f"{self._sort_column(name)} NOT IN ({replaced_sql})"
                        if replaced_sql
                        else "true"
                    )
                ].append(directory)
        return dirs_by_condition

    def _replaced_values(self, name: str, directory: str) -> list[int]:
        return self.tables[name].get("replaced", {}).get(_get_version(directory), [])

    def _sort_column(self, name: str) -> str:
        return PartitionSpec(*self.tables[name]["layout"]).sorted_by[0]

    def _not_shared_with(self, other: Release, name: str) -> DataFrame:
        """Read this release's rows that ``other`` excludes, either by omitting their directory or by replacing them."""
        dirs_by_condition = defaultdict(list)
        for condition, dirs in self._folders_by_condition(name).items():
            for directory in dirs:
                if directory not in other.tables[name]["folders"]:
                    dirs_by_condition[condition].append(directory)
                elif values := set(other._replaced_values(name, directory)) - set(
                    self._replaced_values(name, directory)
                ):
                    values_sql = ", ".join(map(str, sorted(values)))
                    dirs_by_condition[
                        f"{other._sort_column(name)} IN ({values_sql})"
                    ].append(directory)
        return self._read_groups(name, dirs_by_condition)

    def _read_groups(
        self, name: str, dirs_by_condition: dict[str, list[str]]
    ) -> DataFrame:
        schema, dirs_by_condition = StructType.fromJson(
            self.tables[name]["schema"]
        ), dirs_by_condition or {"true": []}
        return union_by_name(
            self._read_folders(dirs, schema).filter(condition)
            for condition, dirs in dirs_by_condition.items()
        )

    def _read_folders(self, dirs: Collection[str], schema: StructType) -> DataFrame:
        spark = self.warehouse.spark
        root = self.warehouse.root
        if not dirs:
            # limit(0) lets the optimizer treat this as an empty relation.
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(
            *[f"{root}/{directory}" for directory in dirs]
        )


class Transaction(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until published."""

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table with that name."""
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "layout": None,
            "folders": {},
        }

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_spec: PartitionSpec | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite a table with ``df``.

        With ``rebalance=False`` there is no shuffle, and each task writes one file per table partition it has rows for.
        """
        self._write(
            name, df, partition_spec, keep=lambda partition: False, rebalance=rebalance
        )

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_spec: PartitionSpec,
        parts: Collection[int],
    ) -> None:
        """Drop the given partitions and append ``df``, which may also contain rows for other partitions."""
        self._write(
            name, df, partition_spec, keep=lambda partition: partition not in parts
        )

    def replace_values(
        self,
        name: str,
        df: DataFrame,
        partition_spec: PartitionSpec,
        values: Collection[int],
    ) -> None:
        """Delete the rows whose first sort column is in ``values``, such as a set of dates, and append ``df``.

        This is merge-on-read: only new rows are written, and readers filter out deleted ones until ``compact`` runs.
        To keep query plans small, incremental writes are merged into one when their count exceeds ``_MAX_ADDITIONS``.
        """
        table = self.tables[name]
        prior_versions = list(dict.fromkeys(map(_get_version, table["folders"])))
        if len(prior_versions) > _MAX_ADDITIONS:
            dirs, prior_versions = table["folders"], prior_versions[:1]
            table["folders"] = {
                directory: partition
                for directory, partition in dirs.items()
                if _get_version(directory) not in prior_versions
            }
            df = df.unionByName(self.read(name))
            table["folders"] = {
                directory: partition
                for directory, partition in dirs.items()
                if _get_version(directory) in prior_versions
            }
        self._write(name, df, partition_spec, keep=lambda partition: True)
        replaced_by_version = self.tables[name]["replaced"]
        replaced_by_version.update(
            {
                version: sorted({*replaced_by_version.get(version, []), *values})
                for version in prior_versions
            }
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table, creating it if needed, and return only the appended rows, read back from storage."""
        return self._read_folders(
            self._write(name, df, None, keep=lambda partition: True), df.schema
        )

    def publish(self) -> Release:
        """Commit all writes atomically and return the new release."""
        manifest_json = json.dumps(
            {"number": self.number, "tables": self.tables, "notes": self.notes}
        )
        self.warehouse._release_file(self.number).create_text(manifest_json)
        release = Release(self.warehouse, **json.loads(manifest_json))
        if database := self.notes.get(_DATABASE_KEY):
            queries = {
                table: release.read_in_sql(table, schema)
                for table, schema in STAR_SCHEMAS.items()
            }
            catalog.create_star_views(
                self.warehouse.spark,
                database,
                f"{self.warehouse.root}/_catalog",
                queries,
            )
        return release

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_spec: PartitionSpec | None,
        keep: Callable[[int | None], bool],
        rebalance: bool = True,
    ) -> Collection[str]:
        """Write ``df`` to new directories and return them. Existing partitions are retained if they satisfy ``keep``."""
        target_dir = ManagedDirectory(
            self.warehouse.spark, f"{self.warehouse.root}/{name}", str(self.number)
        )
        version_dir = target_dir.path.removeprefix(f"{self.warehouse.root}/")
        self.warehouse._written[target_dir.path] = target_dir
        if partition_spec:
            output_df = df.withColumn(
                partition_spec.name, expr(partition_spec.expression)
            )
            if rebalance:
                # Rebalance to avoid small files and to split skewed partitions across tasks.
                output_df = output_df.hint("rebalance", partition_spec.name)
            output_df = output_df.sortWithinPartitions(
                partition_spec.name, *partition_spec.sorted_by
            )
            output_df.write.parquet(
                target_dir.path, mode="append", partitionBy=partition_spec.name
            )
            self.warehouse._written.update(
                {entry.path: entry for entry in target_dir.entries()}
            )
            added_dirs = {
                f"{version_dir}/{child}": int(child.split("=")[1])
                for child in target_dir.names()
                if "=" in child
            }
        else:
            df.write.parquet(target_dir.path, mode="append")
            added_dirs = {version_dir: None}
        previous_table = self.tables.get(name, {})
        retained_dirs = {
            directory: partition
            for directory, partition in previous_table.get("folders", {}).items()
            if keep(partition)
        }
        retained_versions = set(map(_get_version, retained_dirs))
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "layout": partition_spec and astuple(partition_spec),
            "folders": retained_dirs | added_dirs,
            "replaced": {
                version: values
                for version, values in previous_table.get("replaced", {}).items()
                if version in retained_versions
            },
        }
        return added_dirs


def _is_subpath(path: str, directory: str) -> bool:
    return f"{path}/".startswith(f"{directory}/")


def _get_version(directory: str) -> str:
    """Return the version ID of the write that created a directory."""
    return directory.split("/")[1]
