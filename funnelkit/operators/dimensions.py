"""Reference tables derived from the inputs: the reporting calendar and the
product weight table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.allocation import weight
from funnelkit.functions.calendar import calendar_row
from funnelkit.functions.text import strip_word


def calendar_attributes(date_columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """One calendar row per distinct non-null date found in the given (table, column) pairs.

    Each column is reduced to its distinct dates before the union, so the
    largest table contributes a few thousand rows, not its size.
    """
    dates = [df.select(F.col(c).alias("date")).where(F.col("date").isNotNull()).distinct() for df, c in date_columns]
    every = reduce(DataFrame.union, dates).distinct()
    row = calendar_row("date")
    return every.select(*[v.alias(k) for k, v in row.items()])


def product_allocation(
    web_visits: DataFrame, contacts: DataFrame, deals: DataFrame, config: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Weight of each (policy, stated label, product) for the labels found in the inputs."""
    visits = web_visits.select(
        F.lit("exact_strict").alias("policy"),
        F.coalesce(F.col("product"), F.lit(config.unspecified)).alias("product_stated"),
    )
    crm = contacts.select("product").union(deals.select("product")).select(
        F.lit("exact_fallback").alias("policy"), strip_word("product", config.brand_word).alias("product_stated")
    )
    revenue = deals.select(
        F.lit("contains_strict").alias("policy"), strip_word("product", config.brand_word).alias("product_stated")
    )
    labels = visits.union(crm).union(revenue).distinct()
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("product"),
                F.when(F.col("policy") == "exact_strict", weight(F.col("product_stated"), p, "exact_strict", config))
                .when(
                    F.col("policy") == "exact_fallback", weight(F.col("product_stated"), p, "exact_fallback", config)
                )
                .otherwise(weight(F.col("product_stated"), p, "contains_strict", config))
                .alias("weight"),
            )
            for p in config.products
        ]
    )
    return labels.select("policy", "product_stated", F.inline(rows))
