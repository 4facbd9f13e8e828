"""Normalized join keys for matching values that differ in case or spacing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lower, nullif, replace, trim

# Maps each join key to its source text column.
KEY_SOURCES = {
    "client_key": "client_name",
    "address_key": "delivery_address",
    "postcode_key": "delivery_postcode",
    "city_key": "delivery_city",
    "country_key": "delivery_country",
    "product_key": "product_name",
    "type_key": "product_type",
    "billing_key": "payment_billing_code",
    "payment_type_key": "payment_type",
}
PLACE_KEYS = ["address_key", "postcode_key"]
DELIVERY_KEYS = ["client_key", *PLACE_KEYS]


def match_key(column: Column | str) -> Column:
    """Lowercase and trim spaces. Tabs, non-breaking spaces and internal spaces are preserved."""
    return trim(lower(column))


def normalize_postcode(postcode: Column | str) -> Column:
    """Lowercase and remove all spaces so that 'QA1 1ZZ' matches 'qa11zz'. Return null if blank."""
    return nullif(replace(lower(postcode), lit(" ")), lit(""))


def key(name: str) -> Column:
    """Derive the named join key from its source column."""
    return match_key(KEY_SOURCES[name]).alias(name)


def with_keys(df: DataFrame, *names: str) -> DataFrame:
    """Add the named join keys to a DataFrame that contains their source columns."""
    return df.select("*", *map(key, names))
