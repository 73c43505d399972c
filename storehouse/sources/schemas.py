"""Bronze and silver column definitions.

Order and order-line records are flat; user and product records are nested
API objects. Identifiers that look numeric but carry leading zeros (postal
codes, card numbers, barcodes, wallets) are kept as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_COLUMNS = [
    "order_id", "user_id", "order_date", "currency", "total_amount_local", "total_amount_usd",
    "discount_amount", "payment_method", "order_status", "source", "ingestion_ts",
]

ORDER_ITEM_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct",
    "final_price", "order_date", "source", "ingestion_ts",
]

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_amount_local", T.DoubleType()),
    T.StructField("total_amount_usd", T.DoubleType()),
    T.StructField("discount_amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampNTZType()),
])

ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount_pct", T.LongType()),
    T.StructField("final_price", T.DoubleType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampNTZType()),
])

# Bronze schema per landing entity, by the entity's folder name.
ENTITY_SCHEMAS = {
    "orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
}

_ADDRESS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("stateCode", T.StringType()),
    T.StructField("postalCode", T.StringType()),
    T.StructField("coordinates", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ])),
    T.StructField("country", T.StringType()),
])

# One user record as the user API sends it, typed as bronze stores it.
USER_RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("birthDate", T.DateType()),
    T.StructField("role", T.StringType()),
    T.StructField("maidenName", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("bloodGroup", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("eyeColor", T.StringType()),
    T.StructField("hair", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("color", T.StringType()),
    ])),
    T.StructField("ip", T.StringType()),
    T.StructField("address", _ADDRESS),
    T.StructField("macAddress", T.StringType()),
    T.StructField("university", T.StringType()),
    T.StructField("bank", T.StructType([
        T.StructField("cardExpire", T.StringType()),
        T.StructField("cardNumber", T.StringType()),
        T.StructField("cardType", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("iban", T.StringType()),
    ])),
    T.StructField("company", T.StructType([
        T.StructField("department", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("address", _ADDRESS),
    ])),
    T.StructField("ein", T.StringType()),
    T.StructField("ssn", T.StringType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("crypto", T.StructType([
        T.StructField("coin", T.StringType()),
        T.StructField("wallet", T.StringType()),
        T.StructField("network", T.StringType()),
    ])),
])

# One product record as the catalog API sends it, typed as bronze stores it.
PRODUCT_RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("discountPercentage", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("stock", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("weight", T.LongType()),
    T.StructField("thumbnail", T.StringType()),
    T.StructField("returnPolicy", T.StringType()),
    T.StructField("availabilityStatus", T.StringType()),
    T.StructField("shippingInformation", T.StringType()),
    T.StructField("warrantyInformation", T.StringType()),
    T.StructField("minimumOrderQuantity", T.LongType()),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("dimensions", T.StructType([
        T.StructField("width", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
    ])),
    T.StructField("meta", T.StructType([
        T.StructField("createdAt", T.TimestampNTZType()),
        T.StructField("updatedAt", T.TimestampNTZType()),
        T.StructField("barcode", T.StringType()),
        T.StructField("qrCode", T.StringType()),
    ])),
    T.StructField("reviews", T.ArrayType(T.StructType([
        T.StructField("rating", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("reviewerEmail", T.StringType()),
    ]))),
])

# Columns the history tracks for each user version.
TRACKED_USER_COLUMNS = ["first_name", "last_name", "email", "phone", "gender", "age", "birth_date", "role"]


FACT_COLUMNS = [
    "order_item_id", "order_id", "user_id", "customer_key", "product_id", "product_key", "category",
    "order_date", "order_status", "currency", "quantity", "unit_price", "discount_pct",
    "final_price_local", "final_price_usd", "ingestion_ts",
]

# Columns a later load of an existing fact line may change; both surrogate
# keys keep the value they were given when the line was first merged.
FACT_UPDATE_COLUMNS = [
    "order_id", "user_id", "product_id", "category", "order_date", "order_status", "currency",
    "quantity", "unit_price", "discount_pct", "final_price_local", "final_price_usd", "ingestion_ts",
]

DIM_CUSTOMERS_COLUMNS = [
    "customer_key", "user_id", "scd_id", "valid_from", "valid_to", "is_current",
    *TRACKED_USER_COLUMNS,
]


# Order statuses the fact accepts.
ACCEPTED_ORDER_STATUSES = ["completed", "returned"]
