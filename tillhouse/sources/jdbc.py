"""Read and write tables in an external SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SETTINGS_PREFIX = "spark.tillhouse.jdbc."
REQUIRED_SETTINGS = ("url", "user", "password")
BATCH_SIZE = 10_000
DEFAULT_CONNECTIONS = 8


@dataclass(frozen=True)
class Database:
    """A SQL database configured with Spark JDBC options. ``numPartitions`` limits concurrent connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self) -> None:
        missing = [
            SETTINGS_PREFIX + name
            for name in REQUIRED_SETTINGS
            if not self.options.get(name)
        ]
        if missing:
            raise ValueError(f"Missing database settings: {', '.join(missing)}")

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database configured by the session's ``spark.tillhouse.jdbc.*`` settings."""
        return cls(spark, _get_jdbc_settings(spark))

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "tillhouse") -> Database:
        """Return an in-memory Derby database. It does not listen on a port, so it only works in local mode."""
        # Stop Derby from writing its log to the working directory. Derby ignores the placeholder credentials.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark,
            {
                "url": f"jdbc:derby:memory:{name};create=true",
                "user": "app",
                "password": "unused",
            },
        )

    @classmethod
    @contextmanager
    def configured_or_embedded(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield the configured database, or a temporary embedded one for a local session with no JDBC settings."""
        if spark.sparkContext.master.partition("[")[0] != "local" or _get_jdbc_settings(
            spark
        ):
            yield cls.configured(spark)
            return
        name = uuid4().hex
        try:
            yield cls.embedded(spark, name)
        finally:
            # Derby raises an exception even when the database is dropped successfully.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(
                    f"jdbc:derby:memory:{name};drop=true"
                )

    @property
    def connections(self) -> int:
        return int(self.options.get("numPartitions", DEFAULT_CONNECTIONS))

    def quoted(self, column: str) -> str:
        """Quote and escape a column name for this database's SQL dialect."""
        quote = (
            "`"
            if self.options["url"].startswith(("jdbc:mysql", "jdbc:mariadb"))
            else '"'
        )
        return quote + column.replace(quote, quote * 2) + quote

    def replace_table(
        self, table: str, df: DataFrame, column_types: str | None = None
    ) -> None:
        """Truncate or create a table, then insert the rows in batches. If truncation fails, nothing is inserted.

        A newly created table is indexed on its first column, and ``column_types`` overrides its default types,
        e.g. ``name VARCHAR(50)``.
        """
        table_existed = self.column_widths(table) is not None
        writer = self._writer(table, df).option("truncate", True)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.mode("overwrite").save()
        if not table_existed:
            self.execute(
                f"CREATE INDEX {table}_by_key ON {table} ({self.quoted(df.columns[0])})"
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table in batches."""
        self._writer(table, df).mode("append").save()

    def execute(self, sql: str) -> int:
        """Execute a DDL or DML statement in the database and return the number of affected rows."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            return statement.executeUpdate(sql)

    def column_widths(self, table: str) -> dict[str, int] | None:
        """Return each column's length or precision, keyed by lowercase name, or None if the table does not exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            table_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            widths = {}
            with closing(
                metadata.getColumns(
                    connection.getCatalog(), connection.getSchema(), table_name, None
                )
            ) as columns:
                while columns.next():
                    widths[columns.getString("COLUMN_NAME").lower()] = columns.getInt(
                        "COLUMN_SIZE"
                    )
        return widths or None

    def query(self, sql: str, partition_column: str | None = None) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame.

        For large results, pass an integer column as ``partition_column`` to read ranges of it in parallel.
        """
        options = {
            "fetchsize": BATCH_SIZE,
            "preferTimestampNTZ": True,
            **self.options,
            "dbtable": f"({sql}) q",
        }
        if partition_column:
            quoted_column = self.quoted(partition_column)
            lower_bound, upper_bound = self.query(
                f"SELECT MIN({quoted_column}) AS low_key, MAX({quoted_column}) AS high_key FROM ({sql}) r"
            ).first()
            if lower_bound is not None:
                partition_options = {
                    "partitionColumn": partition_column,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                }
                options.update(partition_options, numPartitions=self.connections)
        return self.spark.read.format("jdbc").options(**options).load()

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        options = {
            "batchsize": BATCH_SIZE,
            "numPartitions": self.connections,
            **self.options,
            "dbtable": table,
        }
        return df.write.format("jdbc").options(**options)

    def _connection(self) -> closing[JavaObject]:
        jvm = self.spark._jvm
        if "driver" in self.options:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.options["driver"]
            )
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(
            jvm.java.sql.DriverManager.getConnection(self.options["url"], properties)
        )


def _get_jdbc_settings(spark: SparkSession) -> dict[str, str]:
    settings = spark.conf.getAll
    return {
        key.removeprefix(SETTINGS_PREFIX): settings[key]
        for key in settings
        if key.startswith(SETTINGS_PREFIX)
    }
