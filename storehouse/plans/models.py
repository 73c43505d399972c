"""The bronze inputs of the model build and the lazy model graph over them.

``Bronze`` bundles the four bronze tables. ``build_models`` wires silver,
history, dimensions, fact and aggregates in dependency order as lazy
DataFrames; nothing runs until a caller stores or reads one of them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storehouse.operators.history import (
    dim_customers,
    latest_customer_keys,
    scd2_replay,
    user_snapshots,
)
from storehouse.plans import gold, silver
from storehouse.sources.bronze import (
    BRONZE_ORDER_ITEMS,
    BRONZE_ORDERS,
    PRODUCT_EXTRACTS,
    USER_EXTRACTS,
    loaded_up_to,
    read_table,
)


@dataclass(frozen=True)
class Bronze:
    """The four bronze tables: appended orders and lines, stacked user and product extracts."""

    orders: DataFrame
    items: DataFrame
    user_extracts: DataFrame
    product_extracts: DataFrame
    # False for bronze as it stood at an earlier time.
    is_current: bool = True

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Bronze":
        return cls(
            orders=read_table(spark, root, BRONZE_ORDERS),
            items=read_table(spark, root, BRONZE_ORDER_ITEMS),
            user_extracts=read_table(spark, root, USER_EXTRACTS),
            product_extracts=read_table(spark, root, PRODUCT_EXTRACTS),
        )

    def as_of(self, cut: _dt.datetime | str) -> "Bronze":
        """Bronze as it stood at ``cut``: only rows loaded at or before it."""
        return Bronze(
            orders=loaded_up_to(self.orders, cut),
            items=loaded_up_to(self.items, cut),
            user_extracts=loaded_up_to(self.user_extracts, cut),
            product_extracts=loaded_up_to(self.product_extracts, cut),
            is_current=False,
        )

    def users(self) -> DataFrame:
        """The bronze users table: the latest extract."""
        return silver.current_users(self.user_extracts)

    def products(self) -> DataFrame:
        """The bronze products table: the latest extract."""
        return silver.current_products(self.product_extracts)


def customer_history(bronze: Bronze) -> DataFrame:
    """Type-2 user history replayed over every stacked extract."""
    return scd2_replay(user_snapshots(bronze.user_extracts))


def build_models(bronze: Bronze, history: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every silver and gold relation of a full build, as lazy DataFrames.

    ``history`` is the stored customer history; when absent it is replayed
    from the stacked extracts.
    """
    stg_orders = silver.stg_orders(bronze.orders)
    stg_order_items = silver.stg_order_items(bronze.items)
    stg_users = silver.stg_users(bronze.users())
    stg_products = silver.stg_products(bronze.products())
    scd = history if history is not None else customer_history(bronze)
    dim_products = gold.dim_products(stg_products)
    dim_date = gold.dim_date(stg_orders)
    dim_cust = dim_customers(scd)
    fact = gold.fct_sales(stg_orders, stg_order_items, latest_customer_keys(dim_cust), dim_products)
    return {
        "stg_orders": stg_orders,
        "stg_order_items": stg_order_items,
        "stg_users": stg_users,
        "stg_products": stg_products,
        "scd_customers": scd,
        "dim_products": dim_products,
        "dim_date": dim_date,
        "dim_customers": dim_cust,
        "fct_sales": fact,
        "agg_daily_sales": gold.agg_daily_sales(fact),
        "agg_sales_by_category": gold.agg_sales_by_category(fact),
    }
