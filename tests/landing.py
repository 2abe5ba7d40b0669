"""Landing folders for stream tests: each batch becomes one Parquet file."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from funnelkit.schemas import INPUT_SCHEMAS


def _arrow(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.DateType):
        return pa.date32()
    if isinstance(t, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    if isinstance(t, T.DecimalType):
        return pa.decimal128(t.precision, t.scale)
    raise TypeError(t)


def write_batch(folder: str, name: str, index: int, rows: list[dict]) -> str:
    """Writes ``rows`` of input ``name`` as ``<folder>/<name>-<index>.parquet``."""
    schema = INPUT_SCHEMAS[name]
    arrow = pa.schema([pa.field(f.name, _arrow(f.dataType)) for f in schema.fields])
    table = pa.Table.from_pylist([{f.name: r.get(f.name) for f in schema.fields} for r in rows], schema=arrow)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}-{index:04d}.parquet")
    pq.write_table(table, path)
    return path
