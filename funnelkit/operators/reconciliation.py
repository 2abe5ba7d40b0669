"""Accounting from the raw inputs to the funnel fact, measure by measure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.allocation import weight
from funnelkit.functions.text import strip_word
from funnelkit.operators import facts
from funnelkit.operators.deals import contract_value_expr, current_deals
from funnelkit.operators.geography import city_regions, market_city_expr
from funnelkit.operators.joins import small_side
from funnelkit.schemas import TOTAL
from funnelkit.sources.tables import FunnelInputs


def _ledger(rows: DataFrame, measure: str, amount: Column, copies: Column | int = 1, credited: Column | None = None) -> DataFrame:
    """One row: what ``rows`` hold, and what the fact drops (no copy), leaves uncredited or repeats of it."""
    copies = copies if isinstance(copies, Column) else F.lit(copies)
    credited = F.lit(True) if credited is None else credited
    held = rows.select(amount.alias("amount"), copies.alias("copies"), credited.alias("credited"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)
    placed = F.col("copies") > 0
    return held.agg(
        total(F.col("amount")).alias("source"),
        total(F.when(~placed, F.col("amount"))).alias("unplaced"),
        total(F.when(placed & ~F.col("credited"), F.col("amount"))).alias("uncredited"),
        total(F.when(placed & F.col("credited"), F.col("amount") * (F.col("copies") - 1))).alias("duplicated"),
    ).select(F.lit(measure).alias("measure"), "*")


def source_ledger(inputs: FunnelInputs, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per measure what the raw inputs hold and what becomes of it, without building any fact rows."""
    regions = city_regions(inputs.geo)
    # Spend repeats for each (country, region) of its city, visits only for each region.
    lines = small_side(regions.groupBy("city").agg(F.count(F.lit(1)).alias("copies")))
    areas = small_side(regions.groupBy("city").agg(F.count_distinct("region").alias("copies")))

    amount = reduce(Column.__add__, [F.coalesce(F.col(p.lower()), F.lit(0)) for p in config.products])
    spend = inputs.spend.select(amount.alias("amount"), market_city_expr("market", config).alias("city"))
    spend = spend.join(lines, "city", "left")

    visits = facts.distinct_visits(inputs.web_visits, inputs.geo).groupBy("city", "product").agg(
        F.count(F.lit(1)).alias("visits")).join(areas, "city", "left")
    stated = F.coalesce("product", F.lit(config.unspecified))

    tours = facts.tours(inputs.meetings, inputs.engagement_contacts, inputs.contacts, inputs.engagements, config)
    current = current_deals(inputs.deals)
    won = facts.won_deals(current, config)
    one = F.lit(1)
    has_credit = lambda label, policy: weight(label, config.products[0], policy, config).isNotNull()
    parts = [
        _ledger(spend, "marketing_spend", F.col("amount"), F.coalesce("copies", F.lit(1))),
        _ledger(visits, "web_traffic", F.col("visits"), F.coalesce("copies", F.lit(0)), has_credit(stated, "exact_strict")),
        _ledger(facts.marketing_contacts(inputs.contacts, config), "leads", one),
        _ledger(facts.marketing_deals(current, config), "opptys", one),
        _ledger(tours, "tour_created", one),
        _ledger(tours, "tour_scheduled", one),
        _ledger(won, "won", one),
        _ledger(won, "deal_revenue", contract_value_expr(config), 1,
                has_credit(strip_word("product", config.brand_word), "contains_strict")),
    ]
    return reduce(DataFrame.unionByName, parts)


def fact_reconciliation(inputs: FunnelInputs, fact: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw totals beside the fact's, per measure: source - unplaced - uncredited + duplicated = fact.

    ``fact`` may be the published fact or a plan that builds it; its totals
    are summed from its own rows, so the two sides check each other.
    """
    total = lambda c: F.sum(c).cast(TOTAL)
    built = fact.groupBy("measure").agg(
        total(F.col("value")).alias("fact"),
        total(F.when(F.col("event_date").isNull(), F.col("value"))).alias("undated"),
        total(F.when(F.col("city") == config.unspecified, F.col("value"))).alias("without_city"),
    )
    joined = source_ledger(inputs, config).join(built, "measure", "left")
    sums = [F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in ("fact", "undated", "without_city")]
    return joined.select("measure", "source", "unplaced", "uncredited", "duplicated", *sums)
