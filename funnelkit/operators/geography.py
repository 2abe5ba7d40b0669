"""Location hierarchy lookups: city to region, location to site, market text to city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.text import first_match


def city_regions(geo: DataFrame) -> DataFrame:
    """Distinct complete (city, country, region) triples, compared as stored.

    A city listed under two regions keeps both rows; joins on city then
    count such rows once per region (see ``geo_conflicts``).
    """
    return geo.select("city", "country", "region").dropna(how="any").distinct()


def geo_conflicts(geo: DataFrame) -> DataFrame:
    """Cities placed in more than one (country, region) pair, with their regions and location count."""
    complete = geo.where(F.col("city").isNotNull() & F.col("country").isNotNull() & F.col("region").isNotNull())
    pairs = complete.groupBy("city").agg(
        F.count_distinct("country", "region").alias("pairs"),
        F.array_join(F.array_sort(F.collect_set("region")), ", ").alias("regions"),
    )
    locations = geo.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("locations"))
    return (
        pairs.where(F.col("pairs") >= 2)
        .join(locations, "city", "left")
        .select("city", "pairs", "regions", "locations")
    )


def market_city_expr(market: str = "market", config: FunnelConfig = DEFAULT_CONFIG):
    """City a free-text market targets: first rule word it contains, else unspecified."""
    return first_match(market, config.city_rules, config.unspecified, ignore_case=True)


def market_city(spend: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per distinct market (null included) with its city and spend row count."""
    return spend.groupBy("market").agg(F.count(F.lit(1)).alias("spend_rows")).select(
        "market", market_city_expr("market", config).alias("city"), "spend_rows"
    )


def locations(geo: DataFrame) -> DataFrame:
    """Site attributes keyed by location_id (unique in the hierarchy)."""
    return geo.select("location_id", "unit", "city", "region")


def spend_by_market(spend: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact spend per raw market text, with the city its rules place it in.

    Shows which market labels place spend nowhere (city unspecified). The
    amount of a line is its three product amounts, nulls skipped; a market
    whose amounts are all null has a null spend.
    """
    amounts = [F.col(p.lower()) for p in config.products]
    line = F.coalesce(amounts[0], F.lit(0))
    for a in amounts[1:]:
        line = line + F.coalesce(a, F.lit(0))
    any_amount = F.greatest(*[a.isNotNull().cast("int") for a in amounts]) == 1
    out = spend.groupBy("market").agg(
        F.sum(F.when(any_amount, line)).cast("decimal(38,2)").alias("spend"),
        F.count(F.lit(1)).alias("spend_rows"),
        F.min("campaign_date").alias("first_day"),
        F.max("campaign_date").alias("last_day"),
    )
    city = market_city_expr("market", config)
    return out.select(
        "market", city.alias("city"), (city == config.unspecified).alias("unplaced"),
        "spend", "spend_rows", "first_day", "last_day",
    )
