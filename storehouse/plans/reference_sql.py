"""Reference SQL (DuckDB dialect) stating what each model job returns.

Each constant is one self-contained query over the bronze tables registered as
views under their own names (bronze_orders, bronze_order_items,
user_extracts, product_extracts, fx_rates, promo_windows, landing_lines).
The tests run a job and its constant on the same Parquet files and compare
the results as multisets. The SQL is written for clarity, not speed.
"""

from __future__ import annotations

from storehouse.plans.parameters import CUT_TIME, FRESHNESS_NOW, SEED


def _micros(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"


def _round_div(n: str, d: str) -> str:
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )


def _sum_money(x: str) -> str:
    return f"CAST({_round_div(f'sum({_micros(x)})', '10000')} AS DOUBLE) / 100.0"


def _allocate(line: str, total_micros: str, usd: str) -> str:
    return (
        f"CASE WHEN {line} IS NULL OR {usd} IS NULL THEN NULL "
        f"WHEN {total_micros} IS NULL OR {total_micros} = 0 THEN 0.0 "
        f"ELSE CAST({_round_div(f'{_micros(line)} * {_micros(usd)}', f'{total_micros} * 10000')} AS DOUBLE) / 100.0 END"
    )


def _latest(table: str, key: str) -> str:
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY ingestion_ts DESC) AS _rn FROM {table}) WHERE _rn = 1)"
    )


def _bronze_ctes(orders: str = "bronze_orders", items: str = "bronze_order_items",
                 users: str = "user_extracts", products: str = "product_extracts") -> str:
    """Current orders and lines, latest extracts, history, dimensions and the fact."""
    return f"""
cur_orders AS {_latest(orders, 'order_id')},
cur_lines AS {_latest(items, 'order_item_id')},
latest_users AS (SELECT * FROM {users} WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM {users})),
latest_products AS (SELECT * FROM {products} WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM {products})),
stg_products AS (
  SELECT id AS product_id, title, category, brand, price, discountPercentage AS discount_percentage,
         rating, stock, source, ingestion_ts FROM latest_products),
dim_products AS (
  SELECT DISTINCT md5(CAST(product_id AS VARCHAR)) AS product_key, product_id, title, category, brand, price,
         discount_percentage, rating, stock FROM stg_products),
loads AS (
  SELECT as_of, row_number() OVER (ORDER BY as_of) AS idx FROM (SELECT DISTINCT ingestion_ts AS as_of FROM {users})),
snap AS (
  SELECT DISTINCT id AS user_id, firstName AS first_name, lastName AS last_name, email, phone, gender, age,
         birthDate AS birth_date, role, ingestion_ts AS as_of FROM {users}),
snap_idx AS (SELECT s.*, l.idx FROM snap s JOIN loads l USING (as_of)),
snap_prev AS (
  SELECT *, lag(idx) OVER w AS p_idx, lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name,
         lag(email) OVER w AS p_email, lag(phone) OVER w AS p_phone, lag(gender) OVER w AS p_gender,
         lag(age) OVER w AS p_age, lag(birth_date) OVER w AS p_birth_date, lag(role) OVER w AS p_role
  FROM snap_idx WINDOW w AS (PARTITION BY user_id ORDER BY idx)),
snap_run AS (
  SELECT *, sum(CASE WHEN p_idx IS NULL OR p_idx <> idx - 1
      OR first_name IS DISTINCT FROM p_first_name OR last_name IS DISTINCT FROM p_last_name
      OR email IS DISTINCT FROM p_email OR phone IS DISTINCT FROM p_phone OR gender IS DISTINCT FROM p_gender
      OR age IS DISTINCT FROM p_age OR birth_date IS DISTINCT FROM p_birth_date OR role IS DISTINCT FROM p_role
      THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run
  FROM snap_prev),
runs AS (
  SELECT user_id, run, min(as_of) AS valid_from, max(idx) AS last_idx,
         any_value(first_name) AS first_name, any_value(last_name) AS last_name, any_value(email) AS email,
         any_value(phone) AS phone, any_value(gender) AS gender, any_value(age) AS age,
         any_value(birth_date) AS birth_date, any_value(role) AS role
  FROM snap_run GROUP BY user_id, run),
scd_customers AS (
  SELECT r.user_id, r.first_name, r.last_name, r.email, r.phone, r.gender, r.age, r.birth_date, r.role,
         md5(CAST(r.user_id AS VARCHAR) || '-' || strftime(r.valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
         r.valid_from, l.as_of AS valid_to
  FROM runs r LEFT JOIN loads l ON l.idx = r.last_idx + 1),
dim_customers AS (
  SELECT CAST(1000000 + row_number() OVER (ORDER BY valid_from, user_id) AS BIGINT) AS customer_key,
         user_id, scd_id, valid_from, coalesce(CAST(valid_to AS DATE), DATE '9999-12-31') AS valid_to,
         valid_to IS NULL AS is_current, first_name, last_name, email, phone, gender, age, birth_date, role
  FROM scd_customers),
fct_sales AS (
  SELECT order_item_id, order_id, cur_orders.user_id,
         (SELECT max_by(customer_key, valid_from) FROM dim_customers WHERE user_id = cur_orders.user_id) AS customer_key,
         product_id, product_key, category, cur_orders.order_date, order_status, currency, quantity, unit_price, discount_pct,
         final_price AS final_price_local,
         {_allocate('final_price', f"sum({_micros('final_price')}) OVER (PARTITION BY order_id)", 'total_amount_usd')} AS final_price_usd,
         cur_orders.ingestion_ts
  FROM cur_lines JOIN cur_orders USING (order_id) LEFT JOIN dim_products USING (product_id)),
agg_daily_sales AS (
  SELECT CAST(order_date AS DATE) AS sale_date, count(DISTINCT order_id) AS total_orders,
         sum(quantity) AS total_items, {_sum_money('final_price_usd')} AS total_amount_usd
  FROM fct_sales GROUP BY 1),
agg_sales_by_category AS (
  SELECT CAST(order_date AS DATE) AS sale_date, coalesce(category, 'Unknown') AS category,
         count(DISTINCT order_id) AS total_orders, sum(quantity) AS total_items,
         {_sum_money('final_price_usd')} AS total_amount_usd
  FROM fct_sales GROUP BY 1, 2)
"""


def _with(body: str, **tables: str) -> str:
    return "WITH " + _bronze_ctes(**tables) + body


FCT_SALES = _with("SELECT * FROM fct_sales")

FCT_SALES_ALL_VERSIONS = _with("""
SELECT f.order_item_id, f.order_id, f.user_id, d.customer_key, f.product_id, f.product_key, f.category,
       f.order_date, f.order_status, f.currency, f.quantity, f.unit_price, f.discount_pct,
       f.final_price_local, f.final_price_usd, f.ingestion_ts
FROM fct_sales f LEFT JOIN dim_customers d ON d.user_id = f.user_id
""")

AGG_DAILY_SALES = _with("SELECT * FROM agg_daily_sales")

AGG_SALES_BY_CATEGORY = _with("SELECT * FROM agg_sales_by_category")

SCD_CUSTOMERS_SNAPSHOT = _with("SELECT * FROM scd_customers")

DIM_CUSTOMERS = _with("SELECT * FROM dim_customers")

DIM_CUSTOMERS_INCREMENTAL = DIM_CUSTOMERS

DIM_PRODUCTS = _with("SELECT * FROM dim_products")

DIM_DATE = """
SELECT date_day, CAST(year(date_day) AS BIGINT) AS year_num, CAST(month(date_day) AS BIGINT) AS month_num,
       CAST(day(date_day) AS BIGINT) AS day_of_month, strftime(date_day, '%A') AS day_of_week_name,
       CAST(dayofweek(date_day) + 1 AS BIGINT) AS day_of_week_num, strftime(date_day, '%Y-%m') AS year_month
FROM (SELECT DISTINCT CAST(order_date AS DATE) AS date_day FROM bronze_orders WHERE order_date IS NOT NULL)
"""

STG_ORDERS = """
SELECT order_id, user_id, order_date, currency, total_amount_local, total_amount_usd, discount_amount,
       payment_method, order_status, source, ingestion_ts FROM bronze_orders
"""

STG_ORDER_ITEMS = """
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct, final_price, order_date,
       source, ingestion_ts FROM bronze_order_items
"""

STG_USERS = """
SELECT id AS user_id, firstName AS first_name, lastName AS last_name, email, phone, gender, age,
       birthDate AS birth_date, role, source, ingestion_ts
FROM user_extracts WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM user_extracts)
"""

STG_PRODUCTS = """
SELECT id AS product_id, title, category, brand, price, discountPercentage AS discount_percentage, rating, stock,
       source, ingestion_ts
FROM product_extracts WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM product_extracts)
"""

ORDER_LINE_TOTALS = f"""
WITH cur_lines AS {_latest('bronze_order_items', 'order_item_id')}
SELECT order_id, {_sum_money('final_price')} AS line_total, count(*) AS lines, count(final_price) AS priced_lines
FROM cur_lines GROUP BY order_id
"""

ALLOCATE_ORDER_USD = _with("""
SELECT order_item_id, order_id, final_price_local AS final_price, final_price_usd FROM fct_sales
""")

ALLOCATION_RECONCILIATION = _with("""
SELECT f.order_id, o.total_amount_usd, """ + _sum_money("f.final_price_usd") + """ AS allocated_usd,
       count(*) AS lines,
       CAST(""" + _round_div(_round_div("sum(" + _micros("f.final_price_usd") + ")", "10000") + " * 10000 - "
                            + _micros("o.total_amount_usd"), "10000") + """ AS BIGINT) AS gap_cents
FROM fct_sales f JOIN cur_orders o ON o.order_id = f.order_id
GROUP BY f.order_id, o.total_amount_usd
""")


def _u(key: str, seed: int = SEED) -> str:
    """u(key, seed) = first 8 hex digits of MD5('<key>|<seed>') / 2^32."""
    return f"(CAST(('0x' || substr(md5(CAST({key} AS VARCHAR) || '|{seed}'), 1, 8)) AS UBIGINT) / 4294967296.0)"


_CUR_LINES = f"cur_lines AS {_latest('bronze_order_items', 'order_item_id')}"
_CUR_ORDERS = f"cur_orders AS {_latest('bronze_orders', 'order_id')}"
_LATEST_PRODUCTS = ("latest_products AS (SELECT * FROM product_extracts "
                    "WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM product_extracts))")
_LATEST_USERS = ("latest_users AS (SELECT * FROM user_extracts "
                 "WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM user_extracts))")

PRICE_LINES = f"""
WITH {_CUR_LINES},
ex AS (SELECT DISTINCT ingestion_ts AS ts FROM product_extracts),
dated AS (SELECT l.*, (SELECT max(ts) FROM ex WHERE ts <= l.order_date) AS extract_ts FROM cur_lines l),
cat AS (SELECT DISTINCT id, ingestion_ts, price FROM product_extracts)
SELECT d.order_item_id, d.product_id, c.price,
  CAST({_round_div(_micros('c.price') + ' * (100 - d.discount_pct) * d.quantity', '1000000')} AS DOUBLE) / 100.0
    AS net_amount,
  CAST({_round_div(_micros('c.price') + ' * d.discount_pct * d.quantity', '1000000')} AS DOUBLE) / 100.0
    AS discount_amount
FROM dated d LEFT JOIN cat c ON c.id = d.product_id AND c.ingestion_ts = d.extract_ts
"""

APPLY_PROMOTIONS = f"""
WITH {_CUR_LINES},
p AS (SELECT promo_month, promo_day, sum(extra_discount) AS pts FROM promo_windows GROUP BY 1, 2)
SELECT l.order_item_id, l.order_date, l.discount_pct, CAST(coalesce(p.pts, 0) AS BIGINT) AS promo_points,
       CAST(l.discount_pct + coalesce(p.pts, 0) AS BIGINT) AS effective_pct
FROM cur_lines l LEFT JOIN p ON p.promo_month = month(l.order_date) AND p.promo_day = day(l.order_date)
"""

_OK_LINE = "unit_price IS NOT NULL AND quantity IS NOT NULL AND discount_pct IS NOT NULL"

ROLLUP_ORDERS = f"""
WITH {_CUR_LINES}
SELECT order_id,
  CAST({_round_div(f"sum(CASE WHEN {_OK_LINE} THEN {_micros('unit_price')} * (100 - discount_pct) * quantity END)",
                   '1000000')} AS DOUBLE) / 100.0 AS net_total,
  CAST({_round_div(f"sum(CASE WHEN {_OK_LINE} THEN {_micros('unit_price')} * discount_pct * quantity END)",
                   '1000000')} AS DOUBLE) / 100.0 AS discount_total,
  count(*) AS lines
FROM cur_lines GROUP BY order_id
"""

_RESOLVED_RATES = """
days AS (SELECT DISTINCT CAST(order_date AS DATE) AS rate_date FROM bronze_orders WHERE order_date IS NOT NULL),
live AS (SELECT rate_date, currency, arg_max(rate, fetched_ts) AS rate FROM fx_rates
         WHERE rate IS NOT NULL AND currency IN ('EUR', 'LKR') GROUP BY 1, 2),
pv AS (SELECT rate_date, max(CASE WHEN currency = 'EUR' THEN rate END) AS eur,
              max(CASE WHEN currency = 'LKR' THEN rate END) AS lkr FROM live GROUP BY 1),
d AS (SELECT days.rate_date, eur, lkr, (eur IS NOT NULL AND lkr IS NOT NULL) AS ok FROM days LEFT JOIN pv USING (rate_date)),
rates AS (
  SELECT rate_date, 'USD' AS currency, CAST(1.0 AS DOUBLE) AS rate, NOT ok AS is_fallback FROM d
  UNION ALL SELECT rate_date, 'EUR', CAST(CASE WHEN ok THEN eur ELSE 0.92 END AS DOUBLE), NOT ok FROM d
  UNION ALL SELECT rate_date, 'LKR', CAST(CASE WHEN ok THEN lkr ELSE 310.0 END AS DOUBLE), NOT ok FROM d)
"""

RESOLVE_RATES = "WITH " + _RESOLVED_RATES + "SELECT * FROM rates"

CONVERT_TO_USD = f"""
WITH {_CUR_ORDERS}, {_RESOLVED_RATES}
SELECT o.order_id, o.currency,
  CASE WHEN o.total_amount_local IS NOT NULL THEN r.rate END AS rate,
  CASE WHEN o.total_amount_local IS NOT NULL AND r.rate IS NOT NULL THEN
    CAST({_round_div(_micros('o.total_amount_local') + ' * 100', _micros('r.rate'))} AS DOUBLE) / 100.0 END AS usd_amount
FROM cur_orders o LEFT JOIN rates r ON r.rate_date = CAST(o.order_date AS DATE) AND r.currency = o.currency
"""

EXPECTED_VOLUME = """
SELECT d AS order_day,
  CAST(floor(200 * (CASE WHEN dayofweek(d) IN (0, 6) THEN 1.3 ELSE 1 END)
       * (CASE WHEN day(d) >= 25 THEN 1.2 ELSE 1 END)
       * (CASE WHEN month(d) = 11 AND day(d) = 25 THEN 3 ELSE 1 END)) AS BIGINT) AS expected_orders,
  count(DISTINCT order_id) AS actual_orders
FROM (SELECT CAST(order_date AS DATE) AS d, order_id FROM bronze_orders WHERE order_date IS NOT NULL) GROUP BY d
"""

PRICE_TIER_WEIGHTS = f"""
WITH {_LATEST_PRODUCTS},
p AS (SELECT DISTINCT id, price FROM latest_products),
r AS (SELECT id, price, row_number() OVER (ORDER BY price DESC NULLS LAST, id) AS price_rank,
             count(*) OVER () AS n FROM p)
SELECT id, price, CAST(price_rank AS BIGINT) AS price_rank,
  CASE WHEN price_rank <= n // 5 THEN CAST(0.6 AS DOUBLE) / (n // 5)
       ELSE CAST(0.4 AS DOUBLE) / (n - n // 5) END AS weight
FROM r
"""

WEIGHTED_CURRENCY_ASSIGN = f"""
SELECT order_id, {_u('order_id')} AS u,
  CASE WHEN {_u('order_id')} <= 0.7 THEN 'USD' WHEN {_u('order_id')} <= 0.9 THEN 'EUR' ELSE 'LKR' END
    AS assigned_currency
FROM (SELECT DISTINCT order_id FROM bronze_orders)
"""

_SEGMENTS = f"""
segments AS (
  SELECT user_id, {_u('user_id')} AS u,
    CASE WHEN {_u('user_id')} < 0.2 THEN 'high' WHEN {_u('user_id')} < 0.7 THEN 'medium' ELSE 'low' END AS segment
  FROM (SELECT DISTINCT id AS user_id FROM latest_users))
"""

ASSIGN_SEGMENTS = f"WITH {_LATEST_USERS}, {_SEGMENTS} SELECT * FROM segments"

SAMPLE_BY_SEGMENT = f"""
WITH {_LATEST_USERS}, {_SEGMENTS}, {_CUR_ORDERS}
SELECT o.order_id, o.user_id, s.segment
FROM cur_orders o JOIN segments s ON s.user_id = o.user_id
WHERE {_u('o.order_id')} <= CASE s.segment WHEN 'high' THEN 0.7 WHEN 'medium' THEN 0.4 ELSE 0.15 END
"""

RETURN_RISK = f"""
WITH {_CUR_LINES}, {_LATEST_PRODUCTS},
cats AS (SELECT DISTINCT id, category FROM latest_products),
last AS (SELECT order_id, arg_max(product_id, order_item_id) AS product_id,
                max(order_item_id) AS last_item FROM cur_lines GROUP BY order_id),
lastp AS (SELECT l.order_id, li.product_id FROM last l JOIN cur_lines li ON li.order_item_id = l.last_item)
SELECT p.order_id, c.category AS last_category,
  CAST(CASE WHEN lower(c.category) = 'electronics' THEN 0.08 ELSE 0.05 END AS DOUBLE) AS rate,
  {_u('p.order_id')} < CASE WHEN lower(c.category) = 'electronics' THEN 0.08 ELSE 0.05 END AS flagged
FROM lastp p LEFT JOIN cats c ON c.id = p.product_id
"""


# Check tables by the names the checks use.
_CHECK_VIEWS = """,
orders AS (SELECT * FROM bronze_orders),
order_items AS (SELECT * FROM bronze_order_items),
users AS (SELECT * FROM latest_users),
products AS (SELECT * FROM latest_products),
stg_orders AS (SELECT * FROM bronze_orders),
stg_order_items AS (SELECT * FROM bronze_order_items),
stg_users AS (SELECT id AS user_id, email FROM latest_users),
dim_date AS (SELECT DISTINCT CAST(order_date AS DATE) AS date_day FROM bronze_orders WHERE order_date IS NOT NULL)
"""

_NOT_NULL = [
    ("orders", "order_id"), ("order_items", "order_item_id"), ("order_items", "order_id"),
    ("order_items", "product_id"), ("users", "id"), ("products", "id"), ("stg_orders", "order_id"),
    ("stg_orders", "user_id"), ("stg_order_items", "order_item_id"), ("stg_order_items", "order_id"),
    ("stg_order_items", "product_id"), ("stg_users", "user_id"), ("stg_users", "email"),
    ("stg_products", "product_id"), ("stg_products", "category"),
]

_UNIQUE = [
    ("orders", "order_id"), ("order_items", "order_item_id"), ("users", "id"), ("products", "id"),
    ("fct_sales", "order_item_id"), ("dim_products", "product_key"), ("dim_products", "product_id"),
    ("dim_customers", "customer_key"), ("dim_date", "date_day"), ("agg_daily_sales", "sale_date"),
]

_RELATIONSHIPS = [
    ("order_items_to_orders", "order_items", "order_id", "orders", "order_id"),
    ("order_items_to_products", "order_items", "product_id", "products", "id"),
    ("orders_to_users", "orders", "user_id", "users", "id"),
    ("fct_sales_to_customers", "fct_sales", "user_id", "dim_customers", "user_id"),
    ("fct_sales_to_products", "fct_sales", "product_id", "dim_products", "product_id"),
]


def _checks(body: str) -> str:
    return "WITH " + _bronze_ctes() + _CHECK_VIEWS + body


def _not_null_rows() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}"
        for t, c in _NOT_NULL
    )


def _unique_rows(t: str, c: str) -> str:
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
            f"count(*) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1")


def _relationship_rows(name: str, child: str, ccol: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{name}' AS check_name, CAST({ccol} AS VARCHAR) AS child_key, count(*) AS occurrences "
            f"FROM {child} WHERE {ccol} IS NOT NULL AND {ccol} NOT IN "
            f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY {ccol}")


_DATE_CHECKS = [
    ("fct_sales_to_dim_date", "SELECT CAST(order_date AS DATE) AS d FROM fct_sales", "SELECT date_day FROM dim_date"),
    ("agg_daily_to_fct_sales", "SELECT sale_date FROM agg_daily_sales",
     "SELECT CAST(order_date AS DATE) FROM fct_sales"),
    ("agg_category_to_fct_sales", "SELECT sale_date FROM agg_sales_by_category",
     "SELECT CAST(order_date AS DATE) FROM fct_sales"),
]


def _date_rows(name: str, child: str, parent: str) -> str:
    return (f"SELECT DISTINCT '{name}' AS check_name, d AS missing_date FROM ({child}) c(d) "
            f"WHERE d IS NOT NULL AND d NOT IN (SELECT p FROM ({parent}) x(p) WHERE p IS NOT NULL)")


CHECK_NOT_NULL = _checks(_not_null_rows())

CHECK_UNIQUE = _checks("\nUNION ALL ".join(_unique_rows(t, c) for t, c in _UNIQUE))

CHECK_ACCEPTED_STATUS = _checks("""
SELECT order_item_id, order_status FROM fct_sales
WHERE order_status IS NOT NULL AND order_status NOT IN ('completed', 'returned')""")

CHECK_RELATIONSHIPS = _checks("\nUNION ALL ".join(_relationship_rows(*r) for r in _RELATIONSHIPS))

CHECK_DATE_COVERAGE = _checks("\nUNION ALL ".join(_date_rows(*d) for d in _DATE_CHECKS))

CHECK_POSITIVE_QUANTITY = _checks("SELECT order_item_id, quantity FROM fct_sales WHERE quantity IS NULL OR quantity <= 0")

CHECK_POSITIVE_AMOUNTS = """
SELECT 'stg_orders' AS model_name, order_id AS record_id, total_amount_usd AS amount
FROM bronze_orders WHERE total_amount_usd <= 0
UNION ALL
SELECT 'stg_order_items', order_item_id, final_price FROM bronze_order_items WHERE final_price <= 0
"""

CHECK_NON_NEGATIVE_REVENUE = _checks("SELECT sale_date, total_amount_usd FROM agg_daily_sales WHERE total_amount_usd < 0")

CHECK_FRESHNESS = _checks(f"""
SELECT table_name, newest,
  CAST(date_diff('microsecond', newest, TIMESTAMP '{FRESHNESS_NOW}') AS DOUBLE) / 3600000000.0 AS age_hours,
  CASE WHEN date_diff('microsecond', newest, TIMESTAMP '{FRESHNESS_NOW}') <= 24 * 3600000000 THEN 'pass'
       WHEN date_diff('microsecond', newest, TIMESTAMP '{FRESHNESS_NOW}') <= 48 * 3600000000 THEN 'warn'
       ELSE 'error' END AS status
FROM (SELECT 'orders' AS table_name, max(ingestion_ts) AS newest FROM orders
      UNION ALL SELECT 'order_items', max(ingestion_ts) FROM order_items
      UNION ALL SELECT 'users', max(ingestion_ts) FROM users
      UNION ALL SELECT 'products', max(ingestion_ts) FROM products)
""")


def _layer(t: str) -> str:
    if t in ("orders", "order_items", "users", "products"):
        return "bronze"
    return "silver" if t.startswith("stg_") else "gold"


def _run_checks_rows() -> str:
    rows = []
    for t, c in _NOT_NULL:
        rows.append(f"SELECT '{_layer(t)}' AS layer, '{t}' AS table_name, 'not_null' AS check_name, "
                    f"'{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}")
    for t, c in _UNIQUE:
        rows.append(f"SELECT '{_layer(t)}', '{t}', 'unique', '{c}', count(*) FROM ({_unique_rows(t, c)})")
    rows.append("SELECT 'gold', 'fct_sales', 'accepted_values', 'order_status', count(*) FROM fct_sales "
                "WHERE order_status IS NOT NULL AND order_status NOT IN ('completed', 'returned')")
    for r in _RELATIONSHIPS:
        rows.append(f"SELECT '{_layer(r[1])}', '{r[1]}', 'relationships', '{r[2]}', "
                    f"coalesce(sum(occurrences), 0) FROM ({_relationship_rows(*r)})")
    for (name, child, parent), (t, c) in zip(_DATE_CHECKS, [("fct_sales", "order_date"),
                                                             ("agg_daily_sales", "sale_date"),
                                                             ("agg_sales_by_category", "sale_date")]):
        rows.append(f"SELECT 'gold', '{t}', 'date_relationships', '{c}', count(*) FROM ({_date_rows(name, child, parent)})")
    rows.append("SELECT 'gold', 'fct_sales', 'positive_quantity', 'quantity', count(*) FROM fct_sales "
                "WHERE quantity IS NULL OR quantity <= 0")
    rows.append("SELECT 'silver', 'stg_orders', 'positive_amounts', 'total_amount_usd', count(*) FROM stg_orders "
                "WHERE total_amount_usd <= 0")
    rows.append("SELECT 'silver', 'stg_order_items', 'positive_amounts', 'final_price', count(*) "
                "FROM stg_order_items WHERE final_price <= 0")
    rows.append("SELECT 'gold', 'agg_daily_sales', 'non_negative_revenue', 'total_amount_usd', count(*) "
                "FROM agg_daily_sales WHERE total_amount_usd < 0")
    return "\nUNION ALL ".join(rows)


RUN_CHECKS = _checks("SELECT layer, table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures FROM ("
                     + _run_checks_rows() + ")")


def _cut(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE ingestion_ts <= TIMESTAMP '{CUT_TIME}')"


# The fact as built from the tables as they stood at the cut time.
_PREVIOUS_FACT = "(" + _with(
    "SELECT * FROM fct_sales",
    orders=_cut("bronze_orders"), items=_cut("bronze_order_items"),
    users=_cut("user_extracts"), products=_cut("product_extracts"),
) + ")"

_FACT_COLS = ["order_item_id", "order_id", "user_id", "customer_key", "product_id", "product_key", "category",
              "order_date", "order_status", "currency", "quantity", "unit_price", "discount_pct",
              "final_price_local", "final_price_usd", "ingestion_ts"]
_KEEP_ON_MATCH = {"order_item_id", "customer_key", "product_key"}


def _merged_fact_select() -> str:
    cols = []
    for c in _FACT_COLS:
        if c == "order_item_id":
            cols.append("coalesce(p.order_item_id, d.order_item_id) AS order_item_id")
        elif c in _KEEP_ON_MATCH:
            cols.append(f"CASE WHEN p.order_item_id IS NOT NULL THEN p.{c} ELSE d.{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN d.order_item_id IS NOT NULL THEN d.{c} ELSE p.{c} END AS {c}")
    return "SELECT " + ", ".join(cols) + " FROM prev p FULL OUTER JOIN delta d ON p.order_item_id = d.order_item_id"


FCT_SALES_INCREMENTAL = f"""
WITH prev AS {_PREVIOUS_FACT},
delta AS (
  WITH {_bronze_ctes()},
  wm AS (SELECT coalesce(max(ingestion_ts), TIMESTAMP '1900-01-01 00:00:00') AS w FROM prev),
  d_orders AS {_latest("(SELECT * FROM bronze_orders WHERE ingestion_ts > (SELECT w FROM wm))", "order_id")},
  d_lines AS {_latest("(SELECT * FROM bronze_order_items WHERE ingestion_ts > (SELECT w FROM wm))", "order_item_id")}
  SELECT order_item_id, order_id, o.user_id,
         (SELECT max_by(customer_key, valid_from) FROM dim_customers WHERE user_id = o.user_id) AS customer_key,
         product_id, product_key, category, o.order_date, order_status, currency, quantity, unit_price, discount_pct,
         final_price AS final_price_local, {_allocate('final_price', 'whole', 'total_amount_usd')} AS final_price_usd, o.ingestion_ts
  FROM d_lines JOIN d_orders o USING (order_id) LEFT JOIN dim_products USING (product_id)
  LEFT JOIN (SELECT order_id, sum({_micros('final_price')}) AS whole FROM cur_lines GROUP BY 1) USING (order_id))
{_merged_fact_select()}
"""


def _agg_sql(source: str, by_category: bool, where: str = "") -> str:
    cat = ", coalesce(category, 'Unknown') AS category" if by_category else ""
    group = "1, 2" if by_category else "1"
    return (f"SELECT CAST(order_date AS DATE) AS sale_date{cat}, count(DISTINCT order_id) AS total_orders, "
            f"sum(quantity) AS total_items, {_sum_money('final_price_usd')} AS total_amount_usd "
            f"FROM {source} {where} GROUP BY {group}")


def _agg_incremental(by_category: bool) -> str:
    match = "r.sale_date = p.sale_date" + (" AND r.category = p.category" if by_category else "")
    return f"""
WITH prev AS ({_agg_sql(_PREVIOUS_FACT, by_category)}),
fact AS ({FCT_SALES_INCREMENTAL}),
bound AS (SELECT CAST(max(sale_date) - INTERVAL 1 DAY AS DATE) AS b FROM prev),
rec AS ({_agg_sql('fact', by_category,
                  "WHERE (SELECT b FROM bound) IS NULL OR CAST(order_date AS DATE) >= (SELECT b FROM bound)")})
SELECT * FROM prev p WHERE NOT EXISTS (SELECT 1 FROM rec r WHERE {match})
UNION ALL SELECT * FROM rec
"""


AGG_DAILY_SALES_INCREMENTAL = _agg_incremental(False)
AGG_SALES_BY_CATEGORY_INCREMENTAL = _agg_incremental(True)

AFTER_WATERMARK = f"""
WITH prev AS {_PREVIOUS_FACT}
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct, final_price, order_date, source,
       ingestion_ts
FROM bronze_order_items
WHERE ingestion_ts > (SELECT coalesce(max(ingestion_ts), TIMESTAMP '1900-01-01 00:00:00') FROM prev)
"""

WITHIN_LOOKBACK = f"""
WITH target AS ({_agg_sql(_PREVIOUS_FACT, False)}),
f AS ({FCT_SALES})
SELECT order_item_id, order_id, order_date, final_price_usd FROM f
WHERE (SELECT count(*) FROM target) = 0
   OR CAST(order_date AS DATE) >= (SELECT CAST(max(sale_date) - INTERVAL 1 DAY AS DATE) FROM target)
"""

USER_LATEST_STATE = """
SELECT id, firstName, lastName, email, phone, role, ingestion_ts,
       ingestion_ts = (SELECT max(ingestion_ts) FROM user_extracts) AS present_in_latest
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_ts DESC) AS _rn FROM user_extracts)
WHERE _rn = 1
"""

ORDER_STATUS_CORRECTIONS = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts) AS _rn
                          FROM bronze_orders) WHERE _rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts DESC) AS _rn
                     FROM bronze_orders) WHERE _rn = 1)
SELECT f.order_id, f.user_id, f.order_date, f.currency, f.total_amount_local, f.total_amount_usd, f.discount_amount,
       f.payment_method,
       CASE WHEN l.ingestion_ts > f.ingestion_ts THEN l.order_status ELSE f.order_status END AS order_status,
       f.source,
       CASE WHEN l.ingestion_ts > f.ingestion_ts THEN l.ingestion_ts ELSE f.ingestion_ts END AS ingestion_ts
FROM f JOIN l USING (order_id)
"""

LOAD_APPEND_ORDERS = STG_ORDERS

LOAD_REPLACE_USERS = "SELECT * FROM user_extracts WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM user_extracts)"

LOAD_REPLACE_PRODUCTS = ("SELECT * FROM product_extracts "
                         "WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM product_extracts)")

ADD_AUDIT_COLUMNS = f"""
WITH {_LATEST_PRODUCTS}
SELECT id, title, category, price, 'catalog_api' AS source, TIMESTAMP '2026-01-02 02:00:00' AS ingestion_ts
FROM latest_products
"""

BRONZE_HIGH_WATER = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, max(ingestion_ts) AS high_water, count(*) AS rows, "
    f"count(DISTINCT ingestion_ts) AS loads FROM {t}"
    for t in ["bronze_orders", "bronze_order_items", "user_extracts", "product_extracts"]
)

_ORDER_COLS = ("order_id, user_id, order_date, currency, total_amount_local, total_amount_usd, discount_amount, "
               "payment_method, order_status, source, ingestion_ts")
_LINE_COLS = ("order_item_id, order_id, product_id, quantity, unit_price, discount_pct, final_price, order_date, "
              "source, ingestion_ts")


def _twice(table: str, cols: str) -> str:
    return (f"SELECT '{table}' AS table_name, ingestion_ts, CAST(sum(n) AS BIGINT) AS rows, "
            f"count(*) AS distinct_rows FROM (SELECT ingestion_ts, count(*) AS n FROM {table} GROUP BY {cols}) "
            f"GROUP BY ingestion_ts HAVING max(n) > 1")


TWICE_LOADED_BATCHES = _twice("bronze_orders", _ORDER_COLS) + "\nUNION ALL " + _twice("bronze_order_items", _LINE_COLS)

LATE_LINE_REPORT = f"""
WITH {_CUR_LINES}, {_CUR_ORDERS},
fl AS (SELECT order_id, min(ingestion_ts) AS order_loaded FROM bronze_orders GROUP BY 1)
SELECT l.order_item_id, l.order_id, fl.order_loaded, l.ingestion_ts AS line_loaded,
       CAST(date_diff('microsecond', fl.order_loaded, l.ingestion_ts) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM cur_lines l JOIN cur_orders o ON o.order_id = l.order_id JOIN fl ON fl.order_id = l.order_id
WHERE l.ingestion_ts > fl.order_loaded
"""

ORDER_TOTAL_MISMATCHES = f"""
WITH {_CUR_ORDERS}, r AS ({ROLLUP_ORDERS}),
j AS (SELECT o.order_id, o.total_amount_local, r.net_total AS line_net,
             {_round_div(_micros('o.total_amount_local') + ' - ' + _micros('r.net_total'), '10000')} AS diff_cents
      FROM cur_orders o LEFT JOIN r ON r.order_id = o.order_id)
SELECT order_id, total_amount_local, line_net, CAST(diff_cents AS DOUBLE) / 100.0 AS difference FROM j
WHERE total_amount_local IS NULL OR line_net IS NULL OR abs(diff_cents) > 1
"""

FIRST_PRODUCTS_BY_ID = f"""
WITH {_LATEST_PRODUCTS}
SELECT DISTINCT id, title, category, price FROM latest_products ORDER BY id LIMIT 100
"""

SALES_BY_CUSTOMER_VERSION_AS_OF = _with("""
SELECT f.order_item_id, f.user_id, f.order_date, h.scd_id, h.email
FROM fct_sales f LEFT JOIN scd_customers h ON h.user_id = f.user_id AND h.valid_from <= f.order_date
  AND (h.valid_to IS NULL OR f.order_date < h.valid_to)
""")

SEGMENT_DAILY_SALES = "WITH " + _bronze_ctes() + ", " + _SEGMENTS + f"""
SELECT CAST(f.order_date AS DATE) AS sale_date, coalesce(s.segment, 'unknown') AS segment,
       count(DISTINCT f.order_id) AS total_orders, {_sum_money('f.final_price_usd')} AS total_amount_usd
FROM fct_sales f LEFT JOIN segments s ON s.user_id = f.user_id
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_RETURN_RATES = _with("""
SELECT coalesce(category, 'Unknown') AS category, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN order_status = 'returned' THEN order_id END) AS returned_orders,
       CAST(count(DISTINCT CASE WHEN order_status = 'returned' THEN order_id END) AS DOUBLE)
         / count(DISTINCT order_id) AS return_rate
FROM fct_sales GROUP BY 1
""")

REFRESH_MODELS = _with("""
SELECT 'stg_orders' AS relation, count(*) AS rows FROM bronze_orders
UNION ALL SELECT 'stg_order_items', count(*) FROM bronze_order_items
UNION ALL SELECT 'stg_users', count(*) FROM latest_users
UNION ALL SELECT 'stg_products', count(*) FROM latest_products
UNION ALL SELECT 'scd_customers', count(*) FROM scd_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT CAST(order_date AS DATE) FROM bronze_orders
                                            WHERE order_date IS NOT NULL)
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'fct_sales', count(*) FROM fct_sales
UNION ALL SELECT 'agg_daily_sales', count(*) FROM agg_daily_sales
UNION ALL SELECT 'agg_sales_by_category', count(*) FROM agg_sales_by_category
""")


# ----------------------------------------------------------------- landing ----

def _raw(field: str) -> str:
    return f"json_extract_string(j, '$.\"{field}\"')"


def _typed_json(field: str, kind: str) -> str:
    raw = _raw(field)
    if kind == "string":
        return raw
    if kind == "bigint":
        return f"(CASE WHEN regexp_matches(trim({raw}), '^[+-]?\\d+$') THEN TRY_CAST(trim({raw}) AS BIGINT) END)"
    if kind == "double":
        return f"TRY_CAST({raw} AS DOUBLE)"
    return (f"(CASE WHEN regexp_matches({raw}, '\\d[T ]\\d') AND regexp_matches({raw}, '(Z|z|[+-]\\d{{2}}:?\\d{{2}})$') "
            f"THEN timezone('UTC', TRY_CAST({raw} AS TIMESTAMPTZ)) ELSE TRY_CAST({raw} AS TIMESTAMP) END)")


_LANDING_FIELDS = {
    "orders": [("order_id", "string"), ("user_id", "bigint"), ("order_date", "ts"), ("currency", "string"),
               ("total_amount_local", "double"), ("total_amount_usd", "double"), ("discount_amount", "double"),
               ("payment_method", "string"), ("order_status", "string"), ("source", "string"),
               ("ingestion_ts", "ts")],
    "order_items": [("order_item_id", "string"), ("order_id", "string"), ("product_id", "bigint"),
                    ("quantity", "bigint"), ("unit_price", "double"), ("discount_pct", "bigint"),
                    ("final_price", "double"), ("order_date", "ts"), ("source", "string"), ("ingestion_ts", "ts")],
}


def _parsed_landing(entity: str) -> str:
    fields = _LANDING_FIELDS[entity]
    typed = ", ".join(f"{_typed_json(f, k)} AS {f}" for f, k in fields)
    bad = " OR ".join(f"({_raw(f)} IS NOT NULL AND {_typed_json(f, k)} IS NULL)" for f, k in fields)
    return (f"SELECT entity, dt, file_path, line_no, line, j, {typed}, "
            f"(j IS NULL OR json_type(j) <> 'OBJECT' OR {bad}) AS malformed "
            f"FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM landing_lines "
            f"WHERE entity = '{entity}' AND NOT regexp_matches(line, '^\\s*$'))")


def _read_landing(entity: str) -> str:
    cols = ", ".join(f for f, _ in _LANDING_FIELDS[entity])
    return f"SELECT {cols} FROM ({_parsed_landing(entity)}) WHERE NOT malformed"


READ_LANDING_ORDERS = _read_landing("orders")
READ_LANDING_ORDER_ITEMS = _read_landing("order_items")

QUARANTINE_LANDING_LINES = "\nUNION ALL ".join(
    f"SELECT entity, dt, file_path, line_no, line FROM ({_parsed_landing(e)}) WHERE malformed"
    for e in ("orders", "order_items")
)


def _drift(entity: str) -> str:
    known = ", ".join(f"'{f}'" for f, _ in _LANDING_FIELDS[entity])
    return f"""
SELECT '{entity}' AS entity, k AS field_name, 'extra' AS kind, count(*) AS lines
FROM (SELECT DISTINCT file_path, line_no, unnest(json_keys(j)) AS k FROM ({_parsed_landing(entity)})
      WHERE NOT malformed)
WHERE k NOT IN ({known}) GROUP BY k
UNION ALL
SELECT '{entity}', k, 'missing', count(*)
FROM (SELECT file_path, line_no, json_keys(j) AS keys FROM ({_parsed_landing(entity)}) WHERE NOT malformed),
     (SELECT unnest([{known}]) AS k)
WHERE NOT list_contains(keys, k) GROUP BY k"""


SCHEMA_DRIFT_REPORT = _drift("orders") + "\nUNION ALL " + _drift("order_items")

UNWRAP_USER_PAGES = """
SELECT (CASE WHEN regexp_matches(trim(json_extract_string(u, '$.id')), '^[+-]?\\d+$')
             THEN TRY_CAST(trim(json_extract_string(u, '$.id')) AS BIGINT) END) AS id,
       json_extract_string(u, '$.firstName') AS firstName, json_extract_string(u, '$.lastName') AS lastName,
       json_extract_string(u, '$.email') AS email, json_extract_string(u, '$.phone') AS phone,
       json_extract_string(u, '$.gender') AS gender,
       (CASE WHEN regexp_matches(trim(json_extract_string(u, '$.age')), '^[+-]?\\d+$')
             THEN TRY_CAST(trim(json_extract_string(u, '$.age')) AS BIGINT) END) AS age,
       TRY_CAST(json_extract_string(u, '$.birthDate') AS DATE) AS birthDate,
       json_extract_string(u, '$.role') AS role,
       json_extract_string(u, '$.address.postalCode') AS postal_code, dt
FROM (SELECT dt, unnest(json_extract(line, '$.users[*]')) AS u FROM landing_lines
      WHERE entity = 'users_api' AND json_valid(line))
"""

UNWRAP_PRODUCT_PAGES = """
SELECT (CASE WHEN regexp_matches(trim(json_extract_string(p, '$.id')), '^[+-]?\\d+$')
             THEN TRY_CAST(trim(json_extract_string(p, '$.id')) AS BIGINT) END) AS id,
       json_extract_string(p, '$.title') AS title, json_extract_string(p, '$.category') AS category,
       json_extract_string(p, '$.brand') AS brand, TRY_CAST(json_extract_string(p, '$.price') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(p, '$.discountPercentage') AS DOUBLE) AS discountPercentage,
       TRY_CAST(json_extract_string(p, '$.rating') AS DOUBLE) AS rating,
       (CASE WHEN regexp_matches(trim(json_extract_string(p, '$.stock')), '^[+-]?\\d+$')
             THEN TRY_CAST(trim(json_extract_string(p, '$.stock')) AS BIGINT) END) AS stock,
       CASE WHEN json_type(p, '$.tags') = 'ARRAY' THEN CAST(json_extract_string(p, '$.tags[*]') AS VARCHAR[]) END AS tags,
       dt
FROM (SELECT dt, unnest(json_extract(line, '$.products[*]')) AS p FROM landing_lines
      WHERE entity = 'products_api' AND json_valid(line))
"""

LAND_ORDERS_DAY = f"""
{STG_ORDERS} WHERE CAST(ingestion_ts AS DATE) = (SELECT max(CAST(ingestion_ts AS DATE)) FROM bronze_orders)
"""

INGEST_DAY = f"""
WITH d AS (SELECT max(dt) AS day FROM landing_lines),
o AS (SELECT * FROM ({_parsed_landing('orders')}) WHERE dt = (SELECT day FROM d)),
i AS (SELECT * FROM ({_parsed_landing('order_items')}) WHERE dt = (SELECT day FROM d)),
u AS (SELECT coalesce(sum(json_array_length(line, '$.users')), 0) AS n FROM landing_lines
      WHERE entity = 'users_api' AND dt = (SELECT day FROM d) AND json_valid(line)),
p AS (SELECT coalesce(sum(json_array_length(line, '$.products')), 0) AS n FROM landing_lines
      WHERE entity = 'products_api' AND dt = (SELECT day FROM d) AND json_valid(line))
SELECT 'orders' AS entity, count(*) AS lines_read, count(*) FILTER (WHERE NOT malformed) AS rows_loaded,
       count(*) FILTER (WHERE malformed) AS rows_rejected, 'append' AS write_mode FROM o
UNION ALL SELECT 'order_items', count(*), count(*) FILTER (WHERE NOT malformed), count(*) FILTER (WHERE malformed),
       'append' FROM i
UNION ALL SELECT 'users', CAST(n AS BIGINT), CAST(n AS BIGINT), 0, 'replace' FROM u
UNION ALL SELECT 'products', CAST(n AS BIGINT), CAST(n AS BIGINT), 0, 'replace' FROM p
"""


def _not_loaded(entity: str, columns: str, key: str) -> str:
    return f"""
SELECT '{entity}' AS entity, {key} AS record_id, ingestion_ts, min(dt) AS first_dt, CAST(sum(landed) AS BIGINT) AS landed, CAST(sum(loaded) AS BIGINT) AS loaded
FROM (SELECT {columns}, dt, 1 AS landed, 0 AS loaded FROM ({_parsed_landing(entity)}) WHERE NOT malformed
      UNION ALL SELECT {columns}, NULL, 0, 1 FROM bronze_{entity})
GROUP BY {columns} HAVING sum(landed) > sum(loaded)"""


LANDED_RECORDS_NOT_LOADED = (_not_loaded("orders", _ORDER_COLS, "order_id") + "\nUNION ALL "
                             + _not_loaded("order_items", _LINE_COLS, "order_item_id"))


def _last_landed(entity: str, key: str) -> str:
    """The last readable record of each key: by load time (a missing one is earliest), then by day, file and line."""
    return (f"(SELECT * FROM ({_parsed_landing(entity)}) WHERE NOT malformed AND {key} IS NOT NULL QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY ingestion_ts DESC NULLS LAST, dt DESC, file_path DESC, line_no DESC) = 1)")


# The catalog of the last day whose product pages are all readable.
_LANDED_PRODUCTS = """(
SELECT CAST(p->>'id' AS BIGINT) AS id, p->>'title' AS title, p->>'category' AS category, p->>'brand' AS brand, 0 AS price,
       0 AS discountPercentage, 0 AS rating, 0 AS stock, '' AS source, TIMESTAMP '2000-01-01' AS ingestion_ts
FROM (SELECT file_path, line_no, unnest(json_extract(line, '$.products[*]')) AS p, generate_subscripts(json_extract(line, '$.products[*]'), 1) AS place
      FROM landing_lines WHERE entity = 'products_api' AND json_valid(line) AND dt = (
        SELECT max(dt) FROM (SELECT dt FROM landing_lines WHERE entity = 'products_api' AND line NOT SIMILAR TO '\\s*'
                             GROUP BY dt HAVING bool_and(json_valid(line)))))
WHERE p->>'id' IS NOT NULL QUALIFY row_number() OVER (PARTITION BY p->>'id' ORDER BY file_path DESC, line_no DESC, place DESC) = 1)"""

LANDING_TO_GOLD = _with("SELECT * FROM agg_sales_by_category", orders=_last_landed("orders", "order_id"),
                        items=_last_landed("order_items", "order_item_id"), products=_LANDED_PRODUCTS)




DAILY_REVENUE_BY_CURRENCY = _with(f"""
SELECT CAST(order_date AS DATE) AS sale_date, currency, count(DISTINCT order_id) AS total_orders,
       {_sum_money('final_price_local')} AS revenue_local, {_sum_money('final_price_usd')} AS revenue_usd
FROM fct_sales GROUP BY 1, 2
""")

CUSTOMER_ORDER_SUMMARY = _with(f"""
SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       {_sum_money('final_price_usd')} AS revenue_usd, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM fct_sales WHERE user_id IS NOT NULL GROUP BY user_id
""")


_TIER_SPANS = f"""
ranked AS (SELECT id, price_rank, count(*) OVER () AS n, count(*) OVER () // 5 AS top FROM ({PRICE_TIER_WEIGHTS})),
-- ten times the added-up weights, over the tier's size
spans AS (SELECT id, price_rank, n,
    CASE WHEN price_rank <= top THEN 6.0 * (price_rank - 1) / top ELSE CASE WHEN top > 0 THEN 6 ELSE 0 END
         + 4.0 * (price_rank - 1 - top) / (n - top) END / 10 AS low,
    CASE WHEN price_rank <= top THEN 6.0 * price_rank / top ELSE CASE WHEN top > 0 THEN 6 ELSE 0 END
         + 4.0 * (price_rank - top) / (n - top) END / 10 AS high FROM ranked)
"""

WEIGHTED_PRODUCT_ASSIGN = f"""
WITH {_TIER_SPANS},
draws AS (SELECT DISTINCT order_item_id, {_u('order_item_id')} AS u FROM bronze_order_items)
SELECT order_item_id, u, id AS assigned_product_id FROM draws LEFT JOIN spans
ON (u > low OR price_rank = 1) AND (u <= high OR price_rank = n)
"""

CUSTOMER_COHORT_RETENTION = _with("""
, dated AS (SELECT user_id, date_trunc('month', order_date) AS month FROM fct_sales WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort FROM dated GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month) AS months_since,
       count(DISTINCT user_id) AS active_customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) / any_value(cohort_size) AS retention_rate
FROM dated JOIN firsts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month
""")

LINE_LOAD_DELAYS = """
WITH first AS (SELECT order_id, min(ingestion_ts) AS loaded FROM bronze_orders GROUP BY 1)
SELECT date_diff('day', CAST(loaded AS DATE), CAST(ingestion_ts AS DATE)) AS delay_days, count(DISTINCT order_item_id) AS lines
FROM bronze_order_items JOIN first USING (order_id) GROUP BY 1
"""

PRODUCTS_BOUGHT_TOGETHER = _with("""
, baskets AS (SELECT DISTINCT order_id, product_id FROM fct_sales WHERE product_id IS NOT NULL),
per_product AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM pairs JOIN per_product a ON a.product_id = product_a JOIN per_product b ON b.product_id = product_b
""")

GENERATE_SALES = f"""
WITH {_LATEST_USERS}, {_LATEST_PRODUCTS}, {_SEGMENTS}, {_RESOLVED_RATES}, {_TIER_SPANS},
people AS (SELECT user_id, segment, row_number() OVER (ORDER BY user_id) - 1 AS place, count(*) OVER () AS people FROM segments),
attempts AS (SELECT order_day, order_day || '/' || unnest(range(1, expected_orders + 1)) AS order_id FROM ({EXPECTED_VOLUME})),
orders AS (
  SELECT order_day, order_id, user_id, {_u("order_id || '/currency'")} AS c,
         CASE WHEN c <= 0.7 THEN 'USD' WHEN c <= 0.9 THEN 'EUR' ELSE 'LKR' END AS currency
  FROM attempts JOIN people
  ON place = CAST(floor({_u("order_id || '/user'")} * (SELECT max(people) FROM people)) AS BIGINT)
  WHERE {_u("order_id || '/keep'")} <= CASE segment WHEN 'high' THEN 0.7 WHEN 'medium' THEN 0.4 ELSE 0.15 END),
numbered AS (SELECT *, unnest(range(1, 2 + CAST(floor({_u("order_id || '/lines'")} * 5) AS BIGINT))) AS line FROM orders),
points AS (SELECT promo_month, promo_day, sum(extra_discount) AS points FROM promo_windows GROUP BY 1, 2),
lines AS (
  SELECT l.*, order_id || '/' || line AS item, {_u("item || '/product'")} AS draw,
         1 + CAST(floor({_u("item || '/quantity'")} * 3) AS BIGINT) AS quantity,
         CAST(5 * floor({_u("item || '/discount'")} * 4) + coalesce(points, 0) AS BIGINT) AS discount_pct
  FROM numbered l LEFT JOIN points ON promo_month = month(order_day) AND promo_day = day(order_day)),
priced AS (
  SELECT l.*, s.id AS product_id, price, category FROM lines l
  LEFT JOIN spans s ON (draw > low OR price_rank = 1) AND (draw <= high OR price_rank = n)
  LEFT JOIN (SELECT DISTINCT id, price, category FROM latest_products) p ON p.id = s.id),
amounts AS (SELECT *, {_micros('price')} * quantity * (100 - discount_pct) AS line_net,
                   {_micros('price')} * quantity * discount_pct AS line_off FROM priced),
totals AS (SELECT order_id, sum(line_net) AS net, sum(line_off) AS off, max(line) AS last FROM amounts GROUP BY 1)
SELECT p.item AS order_item_id, p.order_id, p.user_id, p.order_day AS order_date, p.currency, p.product_id, p.quantity,
  p.price AS unit_price, p.discount_pct, CAST({_round_div('p.line_net', '1000000')} AS DOUBLE) / 100.0 AS final_price,
  CAST({_round_div('net', '1000000')} AS DOUBLE) / 100.0 AS total_amount_local,
  CAST({_round_div('net', _micros('rate'))} AS DOUBLE) / 100.0 AS total_amount_usd,
  CAST({_round_div('off', '1000000')} AS DOUBLE) / 100.0 AS discount_amount,
  ['card', 'paypal', 'cash'][1 + CAST(floor({_u("p.order_id || '/payment'")} * 3) AS BIGINT)] AS payment_method,
  CASE WHEN {_u("p.order_id || '/status'")} < CASE WHEN lower(z.category) = 'electronics' THEN 0.08 ELSE 0.05 END
       THEN 'returned' ELSE 'completed' END AS order_status
FROM amounts p JOIN totals t ON t.order_id = p.order_id JOIN priced z ON z.order_id = p.order_id AND z.line = t.last
JOIN rates r ON r.rate_date = p.order_day AND r.currency = p.currency
"""
