"""Test text normalization, label mappings and custom business rules."""

from __future__ import annotations

import sys
from decimal import Decimal

from pyspark.sql.functions import col

from tests.builders import make_df, line, make_raw_df, values
from tillhouse.functions.labels import product_category, region
from tillhouse.functions.text import strip, strip_upper
from tillhouse.operators import dimensions
from tillhouse.operators.cleaning import clean_transactions, rejected_lines
from tillhouse.rules import BusinessRules


def test_strip_and_upper_match_python(spark):
    whitespace = [
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    ]
    texts = [
        "",
        "é",
        "straße",
        "\N{ZERO WIDTH SPACE}a",
        "\x00a\x7f",
        "à",
        "".join(whitespace),
    ]
    texts += [
        pattern.format(space)
        for space in whitespace
        for pattern in ("{0}a{0}b", "é{0}{0}", "{0}a{0}")
    ]
    df = make_df(spark, [{"text": text} for text in texts], "id int, text string")
    results = df.select("text", strip("text"), strip_upper(col("text"))).collect()
    assert sorted(map(tuple, results)) == sorted(
        (text, text.strip(), text.strip().upper()) for text in texts
    )


def apply_label(spark, label_fn, texts):
    df = make_df(spark, [{"text": text} for text in texts], "id int, text string")
    return dict(df.select("text", label_fn(col("text"))).collect())


def test_maps_keywords_to_categories(spark):
    category_keywords = {
        "Bags & Purses": "bag,purse,tote,handbag,christmas bag",
        "Kitchen & Dining": "mug,cup,bowl,plate,kitchen,cake,glass",
        "Lighting & Candles": "candle,holder,lantern,light,lamp",
        "Stationery & Cards": "card,wrap,paper,envelope,sticker,notebook",
        "Home Decor": "frame,clock,sign,plaque,wall,mirror,design",
        "Children & Toys": "children,child,baby,toy,game,doll",
        "Seasonal & Gifts": "christmas,xmas,easter,halloween,holiday",
        "Garden & Floral": "flower,plant,garden,botanical,rose",
        "Jewelry & Accessories": "charm,bracelet,necklace,earring,jewel",
        "General Giftware": "doormat,",
    }
    expected = {
        keyword: category
        for category, keywords in category_keywords.items()
        for keyword in keywords.split(",")
    }
    assert apply_label(spark, product_category, [*expected, None]) == expected | {
        None: "Uncategorized"
    }


def test_maps_countries_to_regions(spark):
    region_countries = [
        (
            "Western Europe",
            "United Kingdom,EIRE,Channel Islands,Germany,France,Netherlands,Belgium,Switzerland",
        ),
        ("Western Europe", "Austria,European Community"),
        ("Southern Europe", "Spain,Portugal,Italy,Greece,Cyprus,Malta"),
        ("Northern Europe", "Norway,Sweden,Denmark,Finland,Iceland"),
        ("Eastern Europe", "Poland,Czech Republic,Lithuania"),
        ("North America", "USA,Canada"),
        ("Oceania", "Australia"),
        ("Asia", "Japan,Singapore,Hong Kong"),
        ("Middle East", "Israel,Lebanon,Bahrain,Saudi Arabia,United Arab Emirates"),
        ("South America", "Brazil"),
        ("Africa", "South Africa,Nigeria,RSA"),
        ("Unknown", "Unspecified"),
        ("Other", "france,France ,Peru"),
    ]
    expected = {
        country: region_name
        for region_name, countries in region_countries
        for country in countries.split(",")
    }
    assert apply_label(spark, region, expected) == expected


def test_cleaning_applies_custom_rules(spark):
    rules = BusinessRules(cancellation_prefix="X", non_product_codes=("FRT",))
    raw_df = make_raw_df(
        spark,
        line(invoice_no="C1"),
        line(invoice_no="X1"),
        line(stock_code="POST"),
        line(stock_code="FRT"),
    )
    assert values(clean_transactions(raw_df, rules), "source_order") == [1, 3]
    assert values(rejected_lines(raw_df, rules), "reason") == [
        "cancelled_orders",
        "non_product_codes",
    ]


def test_dimensions_apply_custom_rules(spark):
    rules = BusinessRules(
        category_keywords={"Unused": (), "Sets": ("(3+1)",), "Mugs": ("mug",)},
        segment_floors={"Regular": 2, "Gold": 100},
        region_countries={"Home": ("France",)},
    )
    raw_df = make_raw_df(
        spark,
        line(),
        line(
            stock_code="11",
            description="mug (3+1)",
            customer_id=2,
            unit_price=Decimal(100),
        ),
    )
    cleaned_df = clean_transactions(raw_df)
    products_df = dimensions.dim_product(cleaned_df, rules)
    customers_df = dimensions.dim_customer(cleaned_df, rules)
    assert values(products_df, "stock_code", "product_category") == [
        ("10", "Mugs"),
        ("11", "Sets"),
    ]
    assert values(customers_df, "customer_id", "customer_segment") == [
        (1, "Regular"),
        (2, "Gold"),
    ]
    assert values(dimensions.dim_country(cleaned_df, rules), "region") == ["Home"]
