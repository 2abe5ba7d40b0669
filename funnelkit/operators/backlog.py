"""Open deals at each month end, from the saved deal versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.calendar import utc_date
from funnelkit.operators.deals import contract_value_expr


def open_deals_month_end(deals: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deals open at the end of each month per stage, and their contract value.

    A deal's last version of a month holds until the next month that has a
    version of it. Each open stretch counts as one arrival and one departure,
    and running sums over these few changes give the stock of every month, so
    no row per deal and month is made. Months run from the first to the last
    ``modified_at`` (UTC); closed stages are left out, a null stage is its own.
    """
    month = F.trunc(utc_date("modified_at"), "month")
    last = deals.agg(F.max(month)).scalar()
    newest = F.max_by(F.struct("pipeline_stage", contract_value_expr(config).alias("contract_value")), "modified_at")
    states = deals.groupBy("deal_id", month.alias("month")).agg(newest.alias("state"))
    # One row per deal and month with versions, so this window never holds all versions of a busy deal.
    until = F.lead("month").over(Window.partitionBy("deal_id").orderBy("month"))
    stretches = states.select("month", until.alias("until"), "state.*")
    stretches = stretches.where(~F.coalesce(F.col("pipeline_stage").isin(*config.closed_stages), F.lit(False)))
    changes = stretches.select(
        "pipeline_stage",
        F.inline(F.array(
            F.struct(F.col("month"), F.lit(1).alias("deals"), F.col("contract_value").alias("value")),
            F.struct(F.col("until").alias("month"), F.lit(-1).alias("deals"), (-F.col("contract_value")).alias("value")),
        )),
    ).where(F.col("month").isNotNull())
    net = changes.groupBy("pipeline_stage", "month").agg(F.sum("deals").alias("deals"), F.sum("value").alias("value"))
    by_month = Window.partitionBy("pipeline_stage").orderBy("month")
    stock = net.select(
        "pipeline_stage",
        "month",
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("through"),
        F.sum("deals").over(by_month).alias("deals"),
        F.sum("value").over(by_month).cast("decimal(38,2)").alias("contract_value"),
    ).where(F.col("deals") > 0)
    months = F.explode(F.sequence("month", "through", F.expr("INTERVAL 1 MONTH")))
    return stock.select(months.alias("month"), "pipeline_stage", "deals", "contract_value")
