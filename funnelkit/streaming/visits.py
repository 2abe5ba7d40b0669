"""Web visit streams: distinct visitors per day and city, and load lateness per load day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.functions.calendar import utc_date
from funnelkit.operators.quality import late_row
from funnelkit.schemas import INPUT_SCHEMAS
from funnelkit.streaming.results import read_result, run_available, stream_table

VISITORS_SCHEMA = T.StructType(
    [T.StructField("visit_date", T.DateType()), T.StructField("city", T.StringType()),
     T.StructField("visitors", T.LongType())]
)
ROWS_SCHEMA = T.StructType(
    [T.StructField("visit_date", T.DateType()), T.StructField("city", T.StringType()),
     T.StructField("rows", T.LongType())]
)
LATE_SCHEMA = T.StructType(
    [T.StructField("load_date", T.DateType()), T.StructField("rows", T.LongType()),
     T.StructField("late_rows", T.LongType()), T.StructField("max_lag_days", T.IntegerType())]
)


def visitor_counts(visits: DataFrame) -> DataFrame:
    """Streaming distinct visitors per (visit_date, city).

    De-duplication keeps every (day, city, visitor) key in the state store, so
    a visit counts however late it loads; the count that follows is updated
    in place for every day a new visitor reaches.
    """
    return (
        visits.select("visit_date", "city", "visitor_id")
        .dropDuplicates(["visit_date", "city", "visitor_id"])
        .groupBy("visit_date", "city")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


def row_counts(visits: DataFrame) -> DataFrame:
    """Streaming row counts per (visit_date, city), repeats included."""
    return visits.groupBy("visit_date", "city").agg(F.count(F.lit(1)).alias("rows"))


def daily_visitors(spark: SparkSession, folder: str, base: str, name: str | None = "web_visits") -> DataFrame:
    """Runs both streams over what has arrived in ``folder`` and returns visitors and rows per day and city."""
    visits = stream_table(spark, folder, INPUT_SCHEMAS["web_visits"], name)
    run_available(visitor_counts(visits), f"{base}/visitors", ["visit_date", "city"], f"{base}/checkpoints/visitors")
    run_available(row_counts(visits), f"{base}/rows", ["visit_date", "city"], f"{base}/checkpoints/rows")
    v = read_result(spark, f"{base}/visitors", VISITORS_SCHEMA)
    r = read_result(spark, f"{base}/rows", ROWS_SCHEMA)
    key = v.visit_date.eqNullSafe(r.visit_date) & v.city.eqNullSafe(r.city)
    return r.join(v, key, "left").select(r.visit_date, r.city, F.coalesce(v.visitors, F.lit(0)).alias("visitors"), r.rows)


def lateness_counts(visits: DataFrame) -> DataFrame:
    """Streaming rows, late rows and worst lag per UTC load day.

    The state is one row per load day and is kept, so load days may arrive
    in any order.
    """
    load_date = utc_date("loaded_at")
    lag = F.datediff(load_date, F.col("visit_date"))
    return (
        visits.groupBy(load_date.alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(late_row(), F.lit(False))).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def late_arrivals(spark: SparkSession, folder: str, base: str, name: str | None = "web_visits") -> DataFrame:
    visits = stream_table(spark, folder, INPUT_SCHEMAS["web_visits"], name)
    run_available(lateness_counts(visits), f"{base}/late", ["load_date"], f"{base}/checkpoints/late")
    return read_result(spark, f"{base}/late", LATE_SCHEMA)
