"""A storage-independent view of the star schema, used as input to reports and data quality checks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.schemas import STAR_SCHEMAS


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, fact table join key and natural key."""

    name: str
    table: str
    key: str
    natural_key: str


CUSTOMER_DIM = Dimension("customer", "dim_customer", "customer_key", "customer_id")
PRODUCT_DIM = Dimension("product", "dim_product", "product_key", "stock_code")
DATE_DIM = Dimension("date", "dim_date", "date_key", "full_date")
COUNTRY_DIM = Dimension("country", "dim_country", "country_key", "country_name")
DIMENSIONS = (CUSTOMER_DIM, PRODUCT_DIM, DATE_DIM, COUNTRY_DIM)


class Star:
    """The fact table and its four dimensions, each loaded lazily.

    ``read_table`` returns a table by name, so ``Star(spark.table)`` reads from the current database.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(read_table)

    @property
    def facts(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMER_DIM.table)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCT_DIM.table)

    @property
    def dates(self) -> DataFrame:
        return self.table(DATE_DIM.table)

    @property
    def countries(self) -> DataFrame:
        return self.table(COUNTRY_DIM.table)

    @property
    def sales(self) -> DataFrame:
        """Fact rows that count as revenue. Excludes returns and rows where ``is_return`` is null."""
        return self.facts.filter(~col("is_return"))

    @property
    def dated_sales(self) -> DataFrame:
        """Sales inner-joined to the date dimension."""
        return self.sales.join(self.dates, DATE_DIM.key)

    def with_tables(self, **tables: DataFrame) -> Star:
        """Return a copy of the star schema with the given tables overridden."""
        return Star(lambda name: tables[name] if name in tables else self.table(name))

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query with table names as placeholders, as in ``SELECT * FROM {dim_date}``."""
        tables = {
            name: self.table(name) for name in STAR_SCHEMAS if f"{{{name}}}" in query
        }
        return next(iter(tables.values())).sparkSession.sql(query, **tables)
