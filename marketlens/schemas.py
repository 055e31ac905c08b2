"""Declared schemas of the six raw marketplace extracts."""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 2)
_TS = T.TimestampNTZType()

MARKET_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", _TS),
    T.StructField("order_approved_at", _TS),
    T.StructField("order_delivered_carrier_date", _TS),
    T.StructField("order_delivered_customer_date", _TS),
    T.StructField("order_estimated_delivery_date", _TS),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("shipping_limit_date", _TS),
    T.StructField("price", _MONEY),
    T.StructField("freight_value", _MONEY),
])

ORDER_PAYMENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("payment_sequential", T.IntegerType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", _MONEY),
])

ORDER_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("review_score", T.IntegerType()),
    T.StructField("review_comment_title", T.StringType()),
    T.StructField("review_comment_message", T.StringType()),
    T.StructField("review_creation_date", _TS),
    T.StructField("review_answer_timestamp", _TS),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_unique_id", T.LongType()),
    T.StructField("customer_zip_code_prefix", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

SELLERS = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("seller_zip_code_prefix", T.StringType()),
    T.StructField("seller_city", T.StringType()),
    T.StructField("seller_state", T.StringType()),
])

# Table name -> declared schema, in load order.
TABLES = {
    "market_orders": MARKET_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
}

# Row identity of each table: rows equal on these columns are identical copies.
IDENTITY = {
    "market_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
}
