"""Small input tables built in tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from funnelkit.schemas import INPUT_SCHEMAS
from funnelkit.sources.tables import FunnelInputs

UTC = dt.timezone.utc


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of input ``name``; columns a row leaves out are null."""
    schema = INPUT_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def inputs(spark, **tables: list[dict]) -> FunnelInputs:
    """FunnelInputs with the given tables and every other table empty."""
    names = FunnelInputs.__dataclass_fields__
    return FunnelInputs(**{n: frame(spark, n, tables.get(n, [])) for n in names})
