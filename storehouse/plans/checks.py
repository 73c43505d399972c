"""The warehouse's declared data-quality checks, by layer.

Bronze tables are ``orders`` and ``order_items`` (every loaded row) and
``users`` and ``products`` (the latest extract); silver tables are the stg
views; the rest is gold. A relationship check belongs to its child table.
``run_checks`` runs every check (or one layer's) and reports one row per check
instance with its failure count. All checks on single rows of a table share
one pass over it; those on keys have an aggregation each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storehouse.operators import quality as q
from storehouse.sources.schemas import ACCEPTED_ORDER_STATUSES

# Columns declared not null, per table.
NOT_NULL = {
    "orders": ["order_id"],
    "order_items": ["order_item_id", "order_id", "product_id"],
    "users": ["id"],
    "products": ["id"],
    "stg_orders": ["order_id", "user_id"],
    "stg_order_items": ["order_item_id", "order_id", "product_id"],
    "stg_users": ["user_id", "email"],
    "stg_products": ["product_id", "category"],
}

# Columns declared unique, per table.
UNIQUE = [
    ("orders", "order_id"),
    ("order_items", "order_item_id"),
    ("users", "id"),
    ("products", "id"),
    ("fct_sales", "order_item_id"),
    ("dim_products", "product_key"),
    ("dim_products", "product_id"),
    ("dim_customers", "customer_key"),
    ("dim_date", "date_day"),
    ("agg_daily_sales", "sale_date"),
]

BRONZE_TABLES = {"orders", "order_items", "users", "products"}


def layer_of(table_name: str) -> str:
    if table_name in BRONZE_TABLES:
        return "bronze"
    if table_name.startswith("stg_"):
        return "silver"
    return "gold"


def check_tables(models: dict[str, DataFrame], users: DataFrame, products: DataFrame,
                 orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Tables the checks read, by the names the checks use."""
    return {
        "orders": orders,
        "order_items": items,
        "users": users,
        "products": products,
        **models,
    }


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [q.not_null_counts(tables[t], t, cols) for t, cols in NOT_NULL.items()]
    return reduce(DataFrame.unionByName, parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [q.unique(tables[t], t, c) for t, c in UNIQUE]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_status(tables: dict[str, DataFrame]) -> DataFrame:
    return q.accepted_values(tables["fct_sales"], "order_status", ACCEPTED_ORDER_STATUSES).select(
        "order_item_id", "order_status")


# Relationship checks: name, child table, child column, parent table, parent column.
RELATIONSHIPS = [
    ("order_items_to_orders", "order_items", "order_id", "orders", "order_id"),
    ("order_items_to_products", "order_items", "product_id", "products", "id"),
    ("orders_to_users", "orders", "user_id", "users", "id"),
    ("fct_sales_to_customers", "fct_sales", "user_id", "dim_customers", "user_id"),
    ("fct_sales_to_products", "fct_sales", "product_id", "dim_products", "product_id"),
]


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        q.relationships(tables[child], F.col(ccol), tables[parent], F.col(pcol), name)
        for name, child, ccol, parent, pcol in RELATIONSHIPS
    ]
    return reduce(DataFrame.unionByName, parts)


# Date coverage checks: name, child table, child date expression, parent table, parent date expression.
def _date_checks(tables: dict[str, DataFrame]) -> list[tuple[str, str, str, DataFrame, DataFrame]]:
    fact_dates = tables["fct_sales"].select(F.to_date("order_date"))
    return [
        ("fct_sales_to_dim_date", "fct_sales", "order_date", fact_dates, tables["dim_date"].select("date_day")),
        ("agg_daily_to_fct_sales", "agg_daily_sales", "sale_date",
         tables["agg_daily_sales"].select("sale_date"), fact_dates),
        ("agg_category_to_fct_sales", "agg_sales_by_category", "sale_date",
         tables["agg_sales_by_category"].select("sale_date"), fact_dates),
    ]


def check_date_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [q.missing_dates(child, parent, name) for name, _, _, child, parent in _date_checks(tables)]
    return reduce(DataFrame.unionByName, parts)


def check_positive_quantity(tables: dict[str, DataFrame]) -> DataFrame:
    return q.positive_quantity(tables["fct_sales"])


def check_positive_amounts(tables: dict[str, DataFrame]) -> DataFrame:
    return q.positive_amounts(tables["stg_orders"], tables["stg_order_items"])


def check_non_negative_revenue(tables: dict[str, DataFrame]) -> DataFrame:
    return q.non_negative_revenue(tables["agg_daily_sales"])


def _instance(table: str, check: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(layer_of(table)).alias("layer"), F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"), F.col("failures").cast("bigint").alias("failures"),
    )


def run_checks(tables: dict[str, DataFrame], layer: str = "all") -> DataFrame:
    """One row per check instance of ``layer`` ('bronze', 'silver', 'gold' or 'all') with its failures."""
    # Each check's table, name and column, and how to count its failures. Tables of other layers may be absent.
    checks: list[tuple[str, str, str, Callable[[], DataFrame]]] = []
    for t, c in UNIQUE:
        checks.append((t, "unique", c, lambda t=t, c=c: q.count_rows(q.unique(tables[t], t, c))))
    for name, child, ccol, parent, pcol in RELATIONSHIPS:
        checks.append((child, "relationships", ccol, lambda n=name, c=child, cc=ccol, p=parent, pc=pcol: q.sum_column(
            q.relationships(tables[c], F.col(cc), tables[p], F.col(pc), n), "occurrences")))
    if layer in ("gold", "all"):
        for name, child, ccol, cdates, pdates in _date_checks(tables):
            checks.append((child, "date_relationships", ccol,
                           lambda n=name, c=cdates, p=pdates: q.count_rows(q.missing_dates(c, p, n))))
    parts = [_instance(t, check, c, count()) for t, check, c, count in checks if layer in (layer_of(t), "all")]
    parts += [failures.select(F.lit(layer_of(t)).alias("layer"), "*") for t, failures in _row_failures(
        {t: df for t, df in tables.items() if layer in (layer_of(t), "all")}, NOT_NULL)]
    return reduce(DataFrame.unionByName, parts)


# Checks on single rows: table, name, column, and when a value fails.
ROW_CHECKS: list[tuple[str, str, str, Callable[[Column], Column]]] = [
    ("fct_sales", "accepted_values", "order_status", lambda status: ~status.isin(*ACCEPTED_ORDER_STATUSES)),
    ("fct_sales", "positive_quantity", "quantity", lambda quantity: quantity.isNull() | (quantity <= 0)),
    ("stg_orders", "positive_amounts", "total_amount_usd", lambda amount: amount <= 0),
    ("stg_order_items", "positive_amounts", "final_price", lambda price: price <= 0),
    ("agg_daily_sales", "non_negative_revenue", "total_amount_usd", lambda revenue: revenue < 0),
]


def _row_failures(tables: dict[str, DataFrame], not_null: dict[str, list[str]]) -> list[tuple[str, DataFrame]]:
    """Failures of all checks on single rows, those for missing values included: each table is read once."""
    found = []
    for table, df in tables.items():
        checks = [("not_null", c, F.col(c).isNull()) for c in not_null.get(table, [])]
        checks += [(check, c, fails(F.col(c))) for t, check, c, fails in ROW_CHECKS if t == table]
        if checks:
            found.append((table, q.row_failures(df, table, checks)))
    return found


# What every build must hold: columns never null, and those marked with * unique too.
MODEL_COLUMNS = {
    "stg_orders": "order_id* user_id",
    "stg_order_items": "order_item_id* order_id product_id",
    "stg_users": "user_id* email",
    "stg_products": "product_id* category",
    "dim_customers": "user_id customer_key*",
    "dim_products": "product_key* product_id*",
    "dim_date": "date_day*",
    "fct_sales": "order_item_id* order_id user_id product_id",
    "agg_daily_sales": "sale_date*",
    "agg_sales_by_category": "sale_date category",
}

# Child table and column, parent table and column.
MODEL_RELATIONSHIPS = [
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_orders", "user_id", "stg_users", "user_id"),
    ("fct_sales", "user_id", "dim_customers", "user_id"),
    ("fct_sales", "product_id", "dim_products", "product_id"),
]
MODEL_DATES = [
    ("fct_sales", "order_date", "dim_date", "date_day"),
    ("agg_daily_sales", "sale_date", "fct_sales", "order_date"),
    ("agg_sales_by_category", "sale_date", "fct_sales", "order_date"),
]


def model_checks(models: dict[str, DataFrame]) -> DataFrame:
    """One row per check declared on the silver and gold models: its failures, and whether it ``passed``.

    NULLs and rows without a parent count as rows, repeats as distinct values.
    """
    found, not_null = [], {}
    for table, columns in MODEL_COLUMNS.items():
        not_null[table] = columns.replace("*", "").split()
        found += [_counted(table, "unique", c[:-1], q.count_rows(q.unique(models[table], table, c[:-1])))
                  for c in columns.split() if c.endswith("*")]
    for kind, related, key in (("relationships", MODEL_RELATIONSHIPS, F.col), ("date_relationships", MODEL_DATES, F.to_date)):
        found += [_counted(child, kind, column, q.sum_column(
            q.relationships(models[child], key(column), models[parent], key(parent_column), kind), "occurrences"))
            for child, column, parent, parent_column in related]
    found += [failures for _, failures in _row_failures({table: models[table] for table in MODEL_COLUMNS}, not_null)]
    return reduce(DataFrame.unionByName, found).withColumn("passed", F.col("failures") == 0)


def _counted(table: str, check: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                           F.col("failures").cast("bigint").alias("failures"))
