"""Column expressions that classify invoice lines, products, customers and countries using the business rules."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, upper, when

from tillhouse.rules import DEFAULT_RULES, BusinessRules


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default).cast("string"))


def is_cancellation(rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Return whether ``invoice_no`` starts with the cancellation prefix, or false if it is null."""
    return col("invoice_no").isNotNull() & col("invoice_no").startswith(
        rules.cancellation_prefix
    )


def product_category(
    description: Column, rules: BusinessRules = DEFAULT_RULES
) -> Column:
    """Return the first category with a keyword in the description, using a case-insensitive substring match."""
    upper_description = upper(description)
    conditions = {
        category: upper_description.rlike(
            "|".join(re.escape(keyword.upper()) for keyword in keywords)
        )
        for category, keywords in rules.category_keywords.items()
        if keywords
    }
    matched_category = first_matching_label(conditions, rules.category_without_keyword)
    return when(description.isNull(), rules.category_without_description).otherwise(
        matched_category
    )


def customer_segment(spend: Column, rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Return the highest segment whose minimum spend threshold is met."""
    segments_descending = sorted(
        rules.segment_floors, key=rules.segment_floors.get, reverse=True
    )
    conditions = {
        segment: spend >= rules.segment_floors[segment]
        for segment in segments_descending
    }
    return first_matching_label(conditions, rules.lowest_segment)


def region(country: Column, rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Map a country to its sales region by exact name match."""
    conditions = {
        name: country.isin(*countries)
        for name, countries in rules.region_countries.items()
    }
    return first_matching_label(conditions, rules.other_region)
