"""File exports for people: a single CSV with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Writes ``df`` as one CSV file with a header, replacing an earlier export at ``path``.

    Only small report tables go through here: one file means one writing task.
    """
    out = df.coalesce(1)
    if order_by:
        out = df.orderBy(*order_by).coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .csv(path)
    )


def read_csv_text(spark, path: str, schema) -> DataFrame:
    """Reads back a text export: empty strings (written quoted) stay empty strings, bare empty fields are nulls."""
    return spark.read.option("header", True).option("nullValue", "\u0000").schema(schema).csv(path)
