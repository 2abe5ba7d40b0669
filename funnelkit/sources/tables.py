"""Validated reads of the raw input tables.

Each input has a declared schema (``funnelkit.schemas``). A read compares
the file schema with it before any job runs, so a changed upstream export
fails fast instead of producing a silently wrong fact. Columns come back in
declared order and are pruned by Catalyst to what a query uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """An input's columns or types differ from its declared schema."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    # Parquet has no separate local-time timestamp here; both spellings are UTC instants.
    return found == declared


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raises SchemaMismatch listing every missing column and every type change."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _same_type(have[f.name], f.dataType):
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files rather than as one file."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def table_files(spark: SparkSession, root: str, name: str) -> list[str]:
    """The files that make up a table now."""
    path = table_path(root, name)
    return sorted(map(unquote, spark.read.parquet(path).inputFiles())) if is_folder(spark, path) else [path]


def file_versions(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Size and time of change of each file or folder; another value means that it was written anew."""
    conf, found = spark.sparkContext._jsc.hadoopConfiguration(), {}
    for path in paths:
        location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = location.getFileSystem(conf)
        found[path] = f"{files.getContentSummary(location).getLength()}:{files.getFileStatus(location).getModificationTime()}"
    return found


def fingerprint(spark: SparkSession, root: str, names: list[str]) -> str:
    """Tells whether the files of some tables are still the same: a hash of their paths, sizes and times of change.

    Spark lists the files; their content is not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(root, n) for n in names])
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)"))).first()
    return f"{row[0]}:{row[1]}"


def file_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema stored in the Parquet footer at ``path``; read anew each time, as an export may change."""
    return spark.read.parquet(path).schema


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Reads input ``name`` under ``root`` with its declared schema.

    With ``validate`` the stored schema is compared with the declared one
    first; the read itself then uses the declared schema, so Spark does
    not infer it again and returns the columns in declared order.
    """
    declared = INPUT_SCHEMAS[name]
    path = table_path(root, name)
    if validate:
        check_schema(name, file_schema(spark, path), declared)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class FunnelInputs:
    """The raw tables a funnel build reads, as lazy DataFrames."""

    geo: DataFrame
    spend: DataFrame
    web_visits: DataFrame
    contacts: DataFrame
    deals: DataFrame
    engagements: DataFrame
    meetings: DataFrame
    engagement_contacts: DataFrame
    sales_summary: DataFrame
    sales_detail: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, validate: bool = True) -> "FunnelInputs":
        names = [f for f in cls.__dataclass_fields__]
        return cls(**{n: read_table(spark, root, n, validate) for n in names})

    def replace(self, **tables: DataFrame) -> "FunnelInputs":
        values = {n: getattr(self, n) for n in self.__dataclass_fields__}
        values.update(tables)
        return FunnelInputs(**values)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Reads a warehouse relation over JDBC.

    Give ``table`` with a numeric ``partition_column`` and bounds to read in
    ``num_partitions`` parallel range scans, or ``query`` to push a whole
    statement to the warehouse (one connection).
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs bounds and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
