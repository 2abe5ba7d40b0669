"""Deal versions: current state, version counts and contract value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig

DEAL_COLUMNS = (
    "deal_id", "contact_id", "modified_at", "create_date", "contact_create_date", "close_date",
    "pipeline_stage", "acquisition_channel", "digital_channel", "acquisition_source", "product",
    "unit", "city", "region", "monthly_amount", "lease_term",
)


def current_deals(deals: DataFrame, with_history: bool = False) -> DataFrame:
    """One row per deal from the version with the greatest ``modified_at``.

    Versions equal in (deal_id, modified_at) are copies, so the struct
    maximum (ordered by modified_at first) picks the newest version
    deterministically. This is one partial aggregation: no window, so a deal
    never needs all its versions in one place before the shuffle.
    ``with_history`` adds ``versions`` (distinct modified_at values) and
    ``first_seen`` (least modified_at).
    """
    rest = [c for c in deals.columns if c not in ("deal_id", "modified_at")]
    aggs = [F.expr(f"max(struct(modified_at, {', '.join(rest)}))").alias("latest")]
    if with_history:
        aggs += [
            F.count_distinct("modified_at").alias("versions"),
            F.min("modified_at").alias("first_seen"),
        ]
    out = deals.groupBy("deal_id").agg(*aggs)
    cols = ["deal_id"] + [f"latest.{c} AS {c}" for c in ["modified_at", *rest]]
    if with_history:
        cols += ["versions", "first_seen"]
    ordered = list(deals.columns) + (["versions", "first_seen"] if with_history else [])
    return out.selectExpr(*cols).select(*ordered)


def contract_value_expr(config: FunnelConfig = DEFAULT_CONFIG, product_col: str = "product") -> Column:
    """Monthly amount times lease term, with default terms by product word; 0 otherwise.

    The product is read as stored, brand word and all; a null product matches no word.
    """
    amount, term, product = F.col("monthly_amount"), F.col("lease_term"), F.col(product_col)
    expr = F.when(amount.isNotNull() & term.isNotNull(), amount * term)
    for word, months in config.default_terms:
        expr = expr.when(
            amount.isNotNull() & term.isNull() & F.lower(product).contains(word.lower()),
            amount * F.lit(months),
        )
    return expr.otherwise(F.lit(0)).cast("decimal(24,2)")


def contract_values(deals: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Contract value of every deal's current version."""
    return current_deals(deals).select("deal_id", contract_value_expr(config).alias("contract_value"))
