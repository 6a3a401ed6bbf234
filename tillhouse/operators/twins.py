"""Find and merge duplicate dimension members: rows with the same natural key but different surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.text import strip, strip_upper
from tillhouse.operators.frames import null_safe_join, salted_join, union_by_name
from tillhouse.star import COUNTRY_DIM, CUSTOMER_DIM, PRODUCT_DIM, Dimension, Star

_NATURAL_KEY_NORMALIZERS = {
    CUSTOMER_DIM: col,
    PRODUCT_DIM: strip_upper,
    COUNTRY_DIM: strip,
}


def find_duplicate_members(star: Star) -> DataFrame:
    """Return ``dimension``, ``deleted_key`` and ``surviving_key`` for each duplicate dimension member.

    The lowest surrogate key survives for each normalized natural key. Members with a null natural key are ignored.
    """

    def find_duplicates(dimension: Dimension) -> DataFrame:
        natural_key = _NATURAL_KEY_NORMALIZERS[dimension](dimension.natural_key)
        members_df = (
            star.table(dimension.table)
            .select(natural_key, dimension.key)
            .toDF("name", "deleted_key")
            .dropna()
        )
        survivors_df = members_df.groupBy("name").agg(
            F.min("deleted_key").alias("surviving_key")
        )
        duplicates_df = null_safe_join(members_df, survivors_df, ["name"]).filter(
            col("deleted_key") != col("surviving_key")
        )
        return duplicates_df.select(
            lit(dimension.name).alias("dimension"), "deleted_key", "surviving_key"
        )

    return union_by_name(map(find_duplicates, _NATURAL_KEY_NORMALIZERS))


def merge_duplicate_members(star: Star, duplicates_df: DataFrame) -> Star:
    """Remove duplicate members and remap their fact rows to the surviving keys. Null and orphan keys are unchanged."""
    dimension_tables, facts_df = {}, star.facts
    for dimension in _NATURAL_KEY_NORMALIZERS:
        key = dimension.key
        key_mapping_df = (
            duplicates_df.filter(col("dimension") == dimension.name)
            .drop("dimension")
            .toDF(key, "surviving_key")
        )
        dimension_tables[dimension.table] = star.table(dimension.table).join(
            key_mapping_df, key, "left_anti"
        )
        joined_df = salted_join(
            facts_df,
            key_mapping_df,
            [key],
            "left",
            spread_by="sales_id",
            counted_in=star.facts,
        )
        facts_df = joined_df.withColumn(key, coalesce("surviving_key", key)).drop(
            "surviving_key"
        )
    return star.with_tables(fact_sales=facts_df, **dimension_tables)
