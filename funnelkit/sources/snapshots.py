"""Atomic publication of table sets under a base folder.

A publish writes every table of a set to ``<base>/runs/<run id>/<table>``
and only then appends one row to the manifest ``<base>/manifest``. Readers
resolve the newest manifest row, so they see a whole set or the previous
one, never a partial, mixed or doubled set. A publish that stops before its
manifest row leaves an unreferenced run folder and no visible change; a
rerun writes a fresh run id.

A table may also be published as *slices*: one folder per value of a slice
column (a month, say). A later publish can rewrite some slices and carry
the others over by reference, so refreshing one month of a large table
neither copies nor rewrites the rest.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.sources.workspace import new_run_id

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("published_us", T.LongType(), False),
        T.StructField("tables", T.ArrayType(T.StringType()), False),
        T.StructField("slices", T.MapType(T.StringType(), T.ArrayType(T.StringType())), True),
        T.StructField("schemas", T.MapType(T.StringType(), T.StringType()), True),
    ]
)


@dataclass(frozen=True)
class Published:
    run_id: str
    published_at: dt.datetime
    tables: tuple[str, ...]
    base: str
    slices: dict = field(default_factory=dict, compare=False)
    schemas: dict = field(default_factory=dict, compare=False)

    def path(self, table: str) -> str:
        if table not in self.tables:
            raise KeyError(f"{table} is not part of snapshot {self.run_id}")
        return f"{self.base}/runs/{self.run_id}/{table}"


def to_micros(t: dt.datetime) -> int:
    """Epoch microseconds of an aware datetime (naive values are taken as UTC)."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def _manifest_path(base: str) -> str:
    return f"{base.rstrip('/')}/manifest"


def current(spark: SparkSession, base: str) -> Published | None:
    """The newest published set under ``base``, or None when nothing was published."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(base))
    except Exception as exc:  # no manifest folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    newest = manifest.orderBy(F.col("published_us").desc(), F.col("run_id").desc()).limit(1).collect()
    if not newest:
        return None
    row = newest[0]
    slices = {k: tuple(v) for k, v in (row.slices or {}).items()}
    return Published(row.run_id, from_micros(row.published_us), tuple(row.tables), base.rstrip("/"),
                     slices, dict(row.schemas or {}))


#: Folder name of the slice of rows without a slice value, as Spark writes it.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def slice_value(path: str) -> str:
    """The slice value a slice folder holds (the text after its last '=')."""
    return path.rstrip("/").rsplit("=", 1)[1]


def publish(
    spark: SparkSession,
    base: str,
    tables: dict[str, tuple[DataFrame, tuple[str, ...]]],
    published_at: dt.datetime,
    values: dict[str, Sequence[str]] | None = None,
    sliced: dict[str, tuple[DataFrame | None, str, list[str]]] | None = None,
) -> Published:
    """Writes ``tables`` ({name: (frame, partition columns)}) and then records them as current.

    ``values`` may list all values of a table's only partition column. Each is then
    written on its own, in the order in which its rows come, so that no rows are sorted by it.

    ``sliced`` maps a table to (new rows or None, slice column, carried
    slice folders). New rows are written as one folder per slice value -
    the files keep every column - and the table becomes those folders plus
    the carried ones. Slice columns should be dates or numbers.
    """
    base = base.rstrip("/")
    run_id = new_run_id()
    for name, (df, partition_by) in tables.items():
        path = f"{base}/runs/{run_id}/{name}"
        if name in (values or {}):
            (column,) = partition_by
            for value in values[name]:
                df.where(F.col(column) == value).drop(column).write.mode("errorifexists").parquet(f"{path}/{column}={value}")
            continue
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    slices: dict[str, list[str]] = {}
    schemas: dict[str, str] = {}
    for name, (df, column, carried) in (sliced or {}).items():
        folders = list(carried)
        if df is not None:
            schemas[name] = df.schema.json()
            target = f"{base}/runs/{run_id}/{name}"
            key = f"{column}_slice"
            keyed = df.withColumn(key, F.col(column))
            keyed.write.mode("errorifexists").partitionBy(key).parquet(target)
            written = spark.read.schema(keyed.schema).parquet(target).select(key).distinct().collect()  # one row per slice value
            folders += [f"{target}/{key}={NO_VALUE if r[0] is None else r[0]}" for r in written]
        slices[name] = sorted(folders)
    previous = current(spark, base) if sliced and any(df is None for df, _, _ in sliced.values()) else None
    for name, (df, _, _) in (sliced or {}).items():
        if df is None and previous is not None and name in previous.schemas:
            schemas[name] = previous.schemas[name]
    names = sorted([*tables, *slices])
    entry = spark.createDataFrame(
        [(run_id, to_micros(published_at), names, slices, schemas)], schema=MANIFEST_SCHEMA
    )
    entry.coalesce(1).write.mode("append").parquet(_manifest_path(base))
    return Published(run_id, published_at, tuple(names), base, {k: tuple(v) for k, v in slices.items()}, schemas)


def read_published(spark: SparkSession, snapshot: Published, table: str) -> DataFrame:
    """One table of a published set; a sliced table reads all its current slice folders."""
    if table in snapshot.slices:
        schema = T.StructType.fromJson(json.loads(snapshot.schemas[table]))
        folders = snapshot.slices[table]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*folders)
    return spark.read.parquet(snapshot.path(table))
