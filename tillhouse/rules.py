"""Configurable business rules. Pass a custom ``BusinessRules`` to any job or operator to override the defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Stock codes for postage, fees and manual adjustments.
NON_PRODUCT_CODES = ("POST", "M", "DOT", "BANK CHARGES", "AMAZONFEE")

# Keywords for each product category, with categories in priority order.
CATEGORY_KEYWORDS = {
    "Bags & Purses": ("BAG", "PURSE", "TOTE"),
    "Kitchen & Dining": ("MUG", "CUP", "BOWL", "PLATE", "KITCHEN", "CAKE", "GLASS"),
    "Lighting & Candles": ("CANDLE", "HOLDER", "LANTERN", "LIGHT", "LAMP"),
    "Stationery & Cards": ("CARD", "WRAP", "PAPER", "ENVELOPE", "STICKER", "NOTEBOOK"),
    "Home Decor": ("FRAME", "CLOCK", "SIGN", "PLAQUE", "WALL", "MIRROR"),
    "Children & Toys": ("CHILD", "BABY", "TOY", "GAME", "DOLL"),
    "Seasonal & Gifts": ("CHRISTMAS", "XMAS", "EASTER", "HALLOWEEN", "HOLIDAY"),
    "Garden & Floral": ("FLOWER", "PLANT", "GARDEN", "BOTANICAL", "ROSE"),
    "Jewelry & Accessories": ("CHARM", "BRACELET", "NECKLACE", "EARRING", "JEWEL"),
}

# Minimum spend in GBP for each customer segment.
SEGMENT_THRESHOLDS = {"VIP": 5000, "High Value": 1000, "Mid Value": 200}

# Countries in each sales region, spelled as they appear in the exports.
REGION_COUNTRIES = {
    "Western Europe": (
        "United Kingdom",
        "EIRE",
        "Channel Islands",
        "Germany",
        "France",
        "Netherlands",
        "Belgium",
        "Switzerland",
        "Austria",
        "European Community",
    ),
    "Southern Europe": ("Spain", "Portugal", "Italy", "Greece", "Cyprus", "Malta"),
    "Northern Europe": ("Norway", "Sweden", "Denmark", "Finland", "Iceland"),
    "Eastern Europe": ("Poland", "Czech Republic", "Lithuania"),
    "North America": ("USA", "Canada"),
    "Oceania": ("Australia",),
    "Asia": ("Japan", "Singapore", "Hong Kong"),
    "Middle East": (
        "Israel",
        "Lebanon",
        "Bahrain",
        "Saudi Arabia",
        "United Arab Emirates",
    ),
    "South America": ("Brazil",),
    "Africa": ("South Africa", "Nigeria", "RSA"),
    "Unknown": ("Unspecified",),
}


@dataclass(frozen=True)
class BusinessRules:
    """Rules for identifying valid sales and classifying products, customers and countries."""

    cancellation_prefix: str = "C"
    non_product_codes: Sequence[str] = NON_PRODUCT_CODES
    category_keywords: Mapping[str, Sequence[str]] = field(
        default_factory=CATEGORY_KEYWORDS.copy
    )
    category_without_keyword: str = "General Giftware"
    category_without_description: str = "Uncategorized"
    segment_floors: Mapping[str, int] = field(default_factory=SEGMENT_THRESHOLDS.copy)
    lowest_segment: str = "Low Value"
    region_countries: Mapping[str, Sequence[str]] = field(
        default_factory=REGION_COUNTRIES.copy
    )
    other_region: str = "Other"


DEFAULT_RULES = BusinessRules()
