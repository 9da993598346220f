"""Declared schemas of the raw tables.

Every table is read with its declared column names and types, never inferred.
No column is declared NOT NULL and no key is enforced: the data arrives dirty
and the analyses handle NULLs explicitly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Food-delivery domain.
ORDER_LINES = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("item_id", LongType()),
    ("exclusions", StringType()),
    ("extras", StringType()),
    ("order_ts", TimestampNTZType()),
)
DELIVERIES = _schema(
    ("order_id", LongType()),
    ("driver_id", LongType()),
    ("pickup_ts", TimestampNTZType()),
    ("distance", StringType()),
    ("duration", StringType()),
    ("cancellation", StringType()),
)
MENU = _schema(("item_id", LongType()), ("item_name", StringType()))
RECIPES = _schema(("item_id", LongType()), ("ingredient_ids", StringType()))
INGREDIENTS = _schema(("ingredient_id", LongType()), ("ingredient_name", StringType()))
DRIVERS = _schema(("driver_id", LongType()), ("registered_on", DateType()))

# Loyalty-programme domain.
PURCHASES = _schema(
    ("user_id", LongType()),
    ("sale_date", DateType()),
    ("product_id", LongType()),
)
PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("price", LongType()),
)
POINT_RULES = _schema(("product_id", LongType()), ("spend_per_point", LongType()))
APP_USERS = _schema(("user_id", LongType()), ("signed_up_on", StringType()))
MEMBERSHIPS = _schema(("user_id", LongType()), ("member_since", DateType()))

DELIVERY_TABLES: dict[str, StructType] = {
    "order_lines": ORDER_LINES,
    "deliveries": DELIVERIES,
    "menu": MENU,
    "recipes": RECIPES,
    "ingredients": INGREDIENTS,
    "drivers": DRIVERS,
}
LOYALTY_TABLES: dict[str, StructType] = {
    "purchases": PURCHASES,
    "products": PRODUCTS,
    "point_rules": POINT_RULES,
    "app_users": APP_USERS,
    "memberships": MEMBERSHIPS,
}
ALL_TABLES: dict[str, StructType] = {**DELIVERY_TABLES, **LOYALTY_TABLES}
