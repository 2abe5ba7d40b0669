"""Declared schemas of the raw inputs and of the long funnel fact."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
WEIGHT = T.DecimalType(5, 4)
VALUE = T.DecimalType(24, 6)
TOTAL = T.DecimalType(38, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, D, TS, L, I, DB = (
    T.StringType(),
    T.DateType(),
    T.TimestampType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "geo": _schema(("location_id", S), ("unit", S), ("city", S), ("country", S), ("region", S)),
    "spend": _schema(
        ("campaign_date", D), ("market", S), ("product", S),
        ("team", MONEY), ("share", MONEY), ("meet", MONEY),
    ),
    "web_visits": _schema(
        ("visitor_id", S), ("visit_date", D), ("unit", S), ("city", S),
        ("product", S), ("is_paid", I), ("loaded_at", TS),
    ),
    "contacts": _schema(
        ("contact_id", L), ("email", S), ("create_date", D), ("acquisition_channel", S),
        ("digital_channel", S), ("product", S), ("location_id", S), ("service", S),
        ("location", S), ("analytics_source", S), ("acquisition_source", S), ("synced_at", TS),
    ),
    "deals": _schema(
        ("deal_id", L), ("contact_id", L), ("modified_at", TS), ("create_date", D),
        ("contact_create_date", D), ("close_date", D), ("pipeline_stage", S),
        ("acquisition_channel", S), ("digital_channel", S), ("acquisition_source", S),
        ("product", S), ("unit", S), ("city", S), ("region", S),
        ("monthly_amount", MONEY), ("lease_term", I),
    ),
    "engagements": _schema(
        ("engagement_id", L), ("engagement_type", S), ("created_at", TS), ("synced_at", TS),
    ),
    "meetings": _schema(("engagement_id", L), ("title", S), ("start_time", TS)),
    "engagement_contacts": _schema(("engagement_id", L), ("contact_id", L)),
    "sales_summary": _schema(
        ("contact_id", L), ("first_task_date", D), ("product", S), ("city", S), ("review", S),
        ("time_to_first_engagement", DB), ("time_to_first_completed_task", DB),
        ("num_tasks", I), ("completed_tasks", I),
    ),
    "sales_detail": _schema(
        ("engagement_date", D), ("product", S), ("city", S), ("engagement_type", S),
        ("engagements", L),
    ),
    "sessions": _schema(
        ("visit_id", L), ("visit_start_time", TS), ("medium", S), ("source", S),
        ("campaign", S), ("continent", S),
    ),
    "hits": _schema(("visit_id", L), ("hit_number", I), ("page_path", S)),
}

# Columns the inputs promise never to hold nulls; validation checks them on request.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "geo": ("location_id",),
    "spend": ("campaign_date",),
    "web_visits": ("loaded_at", "visit_date"),
    "contacts": ("contact_id", "create_date", "synced_at"),
    "deals": ("create_date", "deal_id", "modified_at"),
    "engagements": ("created_at", "engagement_id", "engagement_type", "synced_at"),
    "meetings": ("engagement_id",),
    "engagement_contacts": ("contact_id", "engagement_id"),
    "sales_summary": ("contact_id", "first_task_date"),
    "sales_detail": ("engagement_date",),
    "sessions": ("visit_id", "visit_start_time"),
    "hits": ("hit_number", "visit_id"),
}

FACT_SCHEMA = _schema(
    ("event_date", D), ("event_week", D), ("event_month", D), ("event_quarter", D),
    ("day_of_week", I), ("day_of_month", I), ("day_of_quarter", I),
    ("cohort_date", D), ("cohort_week", D), ("cohort_month", D), ("cohort_quarter", D),
    ("is_paid", I), ("unit", S), ("city", S), ("region", S),
    ("product_stated", S), ("product", S), ("measure", S), ("value", VALUE),
)

FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in FACT_SCHEMA.fields)

# Dimensions that never stay null in the published fact.
FILLED_DIMENSIONS: tuple[str, ...] = ("unit", "city", "region", "product_stated", "product")
