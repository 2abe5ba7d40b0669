"""Intermediate tables in the folder that all executors share.

A written table survives lost executors and cuts the lineage of what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.sources.workspace import job_dir, new_run_id


class Scratch:
    """Tables of one run, each under its own name; only folders that this object wrote are ever removed."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = job_dir(spark, "llm", job, new_run_id())
        self.written: set[str] = set()
        self.tables: dict[str, str] = {}  # names in the session's catalog

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Stores ``df`` and returns the stored table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_sliced(self, name: str, df: DataFrame, key: str, slices: int, dealt: bool = False) -> DataFrame:
        """Stores ``df`` sorted in slices by ``key``; tables of as many slices join on it without a shuffle.

        ``dealt`` says that ``df`` is partitioned into as many slices by ``key`` alone already.
        """
        path = f"{self.root}/{name}"
        table = f"{self.root.rsplit('/', 1)[1]}_{name}"
        rows = df if dealt else df.repartition(slices, key)
        rows.write.bucketBy(slices, key).sortBy(key).option("path", path).saveAsTable(f"`t{table}`")
        self.written.add(name)
        self.tables[name] = f"`t{table}`"
        return self.spark.table(f"`t{table}`")

    def remove(self, *names: str) -> None:
        """Frees the space of tables that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self.written:
                if name in self.tables:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.tables.pop(name)}")
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self.written.remove(name)
