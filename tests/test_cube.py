from __future__ import annotations

from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id

from tests.builders import make_fact, make_star
from tests.comparison import assert_same_rows
from tillhouse.operators.cube import revenue_cube


def test_matches_builtin_cube_when_categories_exceed_one_bitmask_word(spark):
    rng = Random(9)
    facts = [
        make_fact(
            invoice_no=str(rng.randrange(150)),
            product_key=key,
            customer_key=rng.randint(1, 3),
        )
        for key in [*range(1, 141), *range(1, 141)]
    ]
    star = make_star(
        spark,
        facts,
        dim_product=[{"product_category": str(i) if i else None} for i in range(140)],
        dim_customer=[
            {"customer_segment": segment} for segment in ("VIP", "VIP", None)
        ],
    )
    expected_df = (
        star.dated_sales.join(star.countries, "country_key")
        .join(star.products, "product_key")
        .join(star.customers, "customer_key")
        .cube("year", "region", "product_category", "customer_segment")
        .agg(
            grouping_id().alias("rolled_up"),
            F.sum("total_amount").alias("revenue"),
            F.sum("quantity").alias("units_sold"),
            count_distinct("invoice_no").alias("orders"),
            count_distinct("customer_key").alias("customers"),
        )
    )
    cube_df = revenue_cube(star)
    assert_same_rows(cube_df.collect(), expected_df.select(*cube_df.columns).collect())
