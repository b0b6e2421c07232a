"""JSON form of the product dimension and its parsing back into attributes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Keys of the product lookup value, in the order they are written.
PRODUCT_JSON_KEYS = ("product_name", "aisle_id", "department_id")


def attributes_json(*columns: str) -> Column:
    """Compact JSON object of string values, one key per column, nulls kept.

    Integers are written as decimal text; a null column is a JSON null.
    """
    fields = [F.col(c).cast("string").alias(c) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def json_string_map(text: Column) -> Column:
    """Parse a JSON object of string values into ``map<string,string>``."""
    return F.from_json(text, "map<string,string>")


def without_key(m: Column, key: str) -> Column:
    """The map without one key."""
    return F.map_filter(m, lambda k, v: k != F.lit(key))
