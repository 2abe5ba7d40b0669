"""CRM streams: new marketing leads per creation day, and current deal state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.schemas import INPUT_SCHEMAS, MONEY
from funnelkit.streaming.results import read_result, run_available, stream_table

LEADS_SCHEMA = T.StructType(
    [T.StructField("create_date", T.DateType()), T.StructField("leads", T.LongType()),
     T.StructField("paid_leads", T.LongType())]
)
DEAL_SCHEMA = T.StructType(
    [
        T.StructField("deal_id", T.LongType()), T.StructField("modified_at", T.TimestampType()),
        T.StructField("pipeline_stage", T.StringType()), T.StructField("close_date", T.DateType()),
        T.StructField("monthly_amount", MONEY), T.StructField("lease_term", T.IntegerType()),
        T.StructField("versions", T.LongType()),
    ]
)


def lead_counts(contacts: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming marketing leads and paid leads per creation day; each contact counts once."""
    marketing = contacts.where(F.col("acquisition_channel") == config.marketing_channel)
    return (
        marketing.dropDuplicates(["contact_id"])
        .groupBy("create_date")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if(F.col("digital_channel") == config.paid_channel).alias("paid_leads"),
        )
    )


def lead_counts_stream(spark: SparkSession, folder: str, base: str, name: str | None = "contacts") -> DataFrame:
    contacts = stream_table(spark, folder, INPUT_SCHEMAS["contacts"], name)
    run_available(lead_counts(contacts), f"{base}/leads", ["create_date"], f"{base}/checkpoints/leads")
    return read_result(spark, f"{base}/leads", LEADS_SCHEMA)


def deal_states(deals: DataFrame) -> DataFrame:
    """Streaming current version per deal and the number of distinct version times.

    The newest version is a struct maximum ordered by modified_at, so an
    older version arriving late never replaces a newer one.
    """
    latest = F.max(F.struct("modified_at", "pipeline_stage", "close_date", "monthly_amount", "lease_term"))
    out = deals.groupBy("deal_id").agg(latest.alias("v"), F.collect_set("modified_at").alias("seen"))
    return out.select(
        "deal_id",
        "v.modified_at", "v.pipeline_stage", "v.close_date", "v.monthly_amount", "v.lease_term",
        F.size("seen").cast("long").alias("versions"),
    )


def deal_state_stream(spark: SparkSession, folder: str, base: str, name: str | None = "deals") -> DataFrame:
    deals = stream_table(spark, folder, INPUT_SCHEMAS["deals"], name)
    run_available(deal_states(deals), f"{base}/deals", ["deal_id"], f"{base}/checkpoints/deals", buckets=64)
    return read_result(spark, f"{base}/deals", DEAL_SCHEMA)
