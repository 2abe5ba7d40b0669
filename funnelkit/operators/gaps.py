"""Days on which a raw input fell silent or ran far below its usual level."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.calendar import utc_date

#: The column that dates each table's rows.
DATED_BY: dict[str, str] = {
    "spend": "campaign_date", "web_visits": "visit_date", "contacts": "create_date", "deals": "modified_at",
    "engagements": "created_at", "sales_summary": "first_task_date", "sales_detail": "engagement_date",
    "sessions": "visit_start_time",
}
#: A day is compared with the same weekday of this many weeks before it.
WEEKS = 8


def source_gaps(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Days with under half of the rows expected, from each table's first day to ``as_of``.

    ``expected`` is the median count of the same weekday in the eight weeks
    before; days without eight weeks of history are not judged, and days without
    rows count 0. Rows are counted per day first, so what follows sees one
    row for each table and day.
    """
    def daily(name: str, df: DataFrame) -> DataFrame:
        column = DATED_BY[name]
        day = utc_date(column) if df.schema[column].dataType.typeName() == "timestamp" else F.col(column)
        return df.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "day", "rows")

    last = F.lit(as_of).cast("date")
    counts = reduce(DataFrame.unionByName, [daily(n, df) for n, df in tables.items()]).where(F.col("day") <= last)
    # Each counted day is followed by the empty days up to the next one.
    by_day = Window.partitionBy("table_name").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last)
    filled = counts.withColumn("until", until).withColumn("date", F.explode(F.sequence("day", "until")))
    days = filled.select("table_name", F.col("date").alias("day"), F.when(F.col("date") == F.col("day"), F.col("rows")).otherwise(0).alias("rows"))
    before = F.array_sort(F.array(*[F.lag("rows", 7 * week).over(by_day) for week in range(1, WEEKS + 1)]))
    judged = days.withColumn("before", before).withColumn("history", F.row_number().over(by_day) - 1).where(F.col("history") >= 7 * WEEKS)
    expected = (F.col("before")[WEEKS // 2 - 1] + F.col("before")[WEEKS // 2]) / 2
    return judged.select("table_name", "day", "rows", expected.alias("expected")).where(F.col("rows") < F.col("expected") / 2)
