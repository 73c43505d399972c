"""Silver views: fixed column sets over bronze, no cleaning.

Silver is lazy: each function is a projection that Catalyst inlines into
whatever reads it, so column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.sources.bronze import latest_extract
from storehouse.sources.schemas import ORDER_COLUMNS, ORDER_ITEM_COLUMNS


def stg_orders(orders: DataFrame) -> DataFrame:
    """The 11 order columns, one row per bronze row, values unchanged."""
    return orders.select(*ORDER_COLUMNS)


def stg_order_items(items: DataFrame) -> DataFrame:
    """The 10 order-line columns, one row per bronze row, values unchanged."""
    return items.select(*ORDER_ITEM_COLUMNS)


def stg_users(users: DataFrame) -> DataFrame:
    """Renamed user columns; passwords, SSNs, bank and other personal fields are dropped.

    ``users`` is the bronze users table: one full extract.
    """
    return users.select(
        F.col("id").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "email",
        "phone",
        "gender",
        "age",
        F.col("birthDate").alias("birth_date"),
        "role",
        "source",
        "ingestion_ts",
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Renamed catalog columns; ``products`` is the bronze products table (one extract)."""
    return products.select(
        F.col("id").alias("product_id"),
        "title",
        "category",
        "brand",
        "price",
        F.col("discountPercentage").alias("discount_percentage"),
        "rating",
        "stock",
        "source",
        "ingestion_ts",
    )


def current_users(user_extracts: DataFrame) -> DataFrame:
    """The bronze users table: the latest stacked extract."""
    return latest_extract(user_extracts)


def current_products(product_extracts: DataFrame) -> DataFrame:
    """The bronze products table: the latest stacked extract."""
    return latest_extract(product_extracts)
