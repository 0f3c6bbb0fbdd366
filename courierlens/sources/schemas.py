"""Declared schemas of the six raw tables.

Every read uses these schemas; nothing is inferred. Columns are nullable
because file sources never guarantee otherwise; the jobs check keys explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


USERS = _schema(("user_id", L), ("age", L), ("gender", S), ("location", S),
                ("avg_monthly_spend", D), ("loyalty_score", L),
                ("signup_date", DT), ("high_value_flag", L))

RIDERS = _schema(("rider_id", L), ("rider_name", S), ("vehicle_type", S),
                 ("rating", D), ("avg_speed_kmph", D), ("experience_months", L))

PRODUCTS = _schema(("product_id", L), ("product_name", S), ("category", S),
                   ("brand", S), ("price", L), ("stock", L))

ORDERS = _schema(("order_id", L), ("user_id", L), ("delivery_partner_id", L),
                 ("distance_km", D), ("traffic_level", S), ("order_value", D),
                 ("delivery_time_minutes", D), ("placed_at", TS), ("updated_at", TS))

FEEDBACK = _schema(("feedback_id", L), ("rating", D), ("review", S),
                   ("submitted_at", TS))

ETA_REQUESTS = _schema(("request_id", L), ("requested_at", TS), ("user_id", L),
                       ("distance_km", D), ("traffic_level", S),
                       ("avg_speed_kmph", D), ("loyalty_score", L),
                       ("order_value", D))

# Table name as stored -> declared schema.
TABLES: dict[str, T.StructType] = {
    "app_users": USERS,
    "riders": RIDERS,
    "products": PRODUCTS,
    "delivery_orders": ORDERS,
    "feedback": FEEDBACK,
    "eta_requests": ETA_REQUESTS,
}

# Columns that identify a row of each table.
KEYS: dict[str, list[str]] = {
    "app_users": ["user_id"],
    "riders": ["rider_id"],
    "products": ["product_id"],
    "delivery_orders": ["order_id", "updated_at"],
    "feedback": ["feedback_id"],
    "eta_requests": ["request_id"],
}
