"""Crediting a source amount to the three products.

A source row names a product (or not); its amount is credited to Team, Share
and Meet under one of three policies:

- ``exact_strict``: a label equal to a product gives it everything; the
  unspecified label splits 40/40/20; any other label gives null credit.
- ``exact_fallback``: as above, but every other label (null included) splits.
- ``contains_strict``: the first product word the label contains, ignoring
  case and searched Team, Meet, Share, gives it everything; the unspecified
  label splits; anything else, null included, gives null credit.

The result is one row per product, produced by ``inline`` of an array of
three structs, so the fan-out is a single generator inside the stage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.schemas import VALUE, WEIGHT

POLICIES = ("exact_strict", "exact_fallback", "contains_strict")


def _w(x: Decimal | int) -> Column:
    return F.lit(Decimal(x)).cast(WEIGHT)


def weight(label: Column, product: str, policy: str, config: FunnelConfig = DEFAULT_CONFIG) -> Column:
    """Share of an amount credited to ``product`` for a row labelled ``label``."""
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}")
    if product not in config.products:
        raise ValueError(f"unknown product {product!r}")
    split = _w(config.split[config.products.index(product)])
    if policy == "contains_strict":
        expr = None
        for p in config.contains_order:
            cond = F.lower(label).contains(p.lower())
            w = _w(1 if p == product else 0)
            expr = F.when(cond, w) if expr is None else expr.when(cond, w)
        return expr.when(label == config.unspecified, split).otherwise(F.lit(None).cast(WEIGHT))
    expr = None
    for p in config.products:
        w = _w(1 if p == product else 0)
        expr = F.when(label == p, w) if expr is None else expr.when(label == p, w)
    if policy == "exact_strict":
        return expr.when(label == config.unspecified, split).otherwise(F.lit(None).cast(WEIGHT))
    return expr.otherwise(split)


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _w_sql(x: Decimal | int) -> str:
    return f"CAST({Decimal(x)} AS DECIMAL(5,4))"


def weight_sql(label: str, product: str, policy: str, config: FunnelConfig = DEFAULT_CONFIG) -> str:
    """``weight`` as a SQL expression over the SQL expression ``label``."""
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}")
    split = _w_sql(config.split[config.products.index(product)])
    none = "CAST(NULL AS DECIMAL(5,4))"
    if policy == "contains_strict":
        branches = [
            f"WHEN contains(lower({label}), {sql_str(p.lower())}) THEN {_w_sql(1 if p == product else 0)}"
            for p in config.contains_order
        ]
        branches.append(f"WHEN {label} = {sql_str(config.unspecified)} THEN {split}")
        return "CASE " + " ".join(branches) + f" ELSE {none} END"
    branches = [f"WHEN {label} = {sql_str(p)} THEN {_w_sql(1 if p == product else 0)}" for p in config.products]
    if policy == "exact_strict":
        branches.append(f"WHEN {label} = {sql_str(config.unspecified)} THEN {split}")
        return "CASE " + " ".join(branches) + f" ELSE {none} END"
    return "CASE " + " ".join(branches) + f" ELSE {split} END"


def credit_sql(label: str, amount: str, policy: str, config: FunnelConfig = DEFAULT_CONFIG) -> str:
    """SQL for an array of (product, value) structs, one per product.

    ``label`` and ``amount`` are SQL expressions (usually column names).
    Built as one expression so the whole fan-out is a single parse.
    """
    parts = [
        f"named_struct('product', {sql_str(p)}, 'value', "
        f"CAST(({amount}) * {weight_sql(label, p, policy, config)} AS DECIMAL(24,6)))"
        for p in config.products
    ]
    return "array(" + ", ".join(parts) + ")"


def credit_struct(
    label: str | Column, amount: str | Column, policy: str, config: FunnelConfig = DEFAULT_CONFIG
) -> Column:
    """Array of (product, value) structs, one per product, for ``F.inline``.

    Pass column names (or SQL expressions) for the fast path.
    """
    if isinstance(label, str) and isinstance(amount, str):
        return F.expr(credit_sql(label, amount, policy, config))
    label_c = F.col(label) if isinstance(label, str) else label
    amount_c = F.col(amount) if isinstance(amount, str) else amount
    return F.array(
        *[
            F.struct(
                F.lit(p).alias("product"),
                (amount_c * weight(label_c, p, policy, config)).cast(VALUE).alias("value"),
            )
            for p in config.products
        ]
    )


def allocate_products(
    df: DataFrame,
    label: str | Column,
    amount: str | Column,
    policy: str,
    config: FunnelConfig = DEFAULT_CONFIG,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per input row and product with the credited ``value``.

    ``keep`` lists the input columns carried over (all by default).
    """
    label_c = F.col(label) if isinstance(label, str) else label
    amount_c = F.col(amount) if isinstance(amount, str) else amount
    cols = keep if keep is not None else df.columns
    return df.select(
        *[F.col(c) for c in cols],
        F.inline(credit_struct(label_c, amount_c, policy, config)),
    )
