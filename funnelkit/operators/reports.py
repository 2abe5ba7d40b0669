"""Dashboard reports over the long fact: funnel, trend, KPI tiles and selectors.

Every report first narrows the fact with ``select_facts`` - a date range on
the chosen axis plus product and city selections - so the filters sit on
stored columns and reach the Parquet scan. Aggregations are conditional
sums in one pass (``sum(when(measure = m, value))``) rather than one scan
per measure; the window and reshaping steps run on the few aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.config import KPI_BANDS, KPIS, MEASURES, STAGES, TREND_CONVERSIONS, ReportParams
from funnelkit.functions.calendar import day_of_period
from funnelkit.functions.ratios import log_width, percent_1dp, ratio, trunc_long
from funnelkit.functions.text import selection


def axis_column(params: ReportParams, what: str) -> str:
    """Fact column of the chosen axis: what is 'date', 'week', 'month' or 'quarter'."""
    return f"{params.axis}_{what}"


def select_facts(facts: DataFrame, params: ReportParams, date_axis: str | None = None) -> DataFrame:
    """Fact rows inside the date range, product and city selections.

    ``date_axis`` overrides the axis the range applies to (some tiles always
    use event dates). The product selection reads ``product`` under blended
    attribution and ``product_stated`` under explicit attribution.
    """
    axis = date_axis or params.axis
    date_col = F.col(f"{axis}_date")
    cond = date_col.between(F.lit(params.start), F.lit(params.end))
    if params.products:
        column = "product" if params.attribution == "blended" else "product_stated"
        cond = cond & selection(column, params.products)
    if params.cities:
        cond = cond & selection("city", params.cities)
    return facts.where(cond)


def period_to_date(facts: DataFrame, params: ReportParams, axis: str | None = None) -> DataFrame:
    """Keeps, in every period of the grain, the days up to the ordinal of ``as_of``.

    On the event axis the stored day ordinals are compared; on the cohort
    axis they are derived from the cohort date.
    """
    if not params.to_date:
        return facts
    axis = axis or params.axis
    cut = cut_ordinal(params)
    if axis == "event":
        ordinal = F.col({"week": "day_of_week", "month": "day_of_month", "quarter": "day_of_quarter"}[params.grain])
    else:
        ordinal = day_of_period(f"{axis}_date", params.grain)
    return facts.where(ordinal <= F.lit(cut))


def cut_ordinal(params: ReportParams) -> int:
    """Day of the week, month or quarter that a period-to-date cut keeps last."""
    as_of = params.cut_date()
    return {"week": as_of.isoweekday(), "month": as_of.day, "quarter": _day_of_quarter(as_of)}[params.grain]


def _day_of_quarter(d) -> int:
    import datetime as dt

    start = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    return (d - start).days + 1


def measure_sum(measure: str, value: str = "value", strict_nulls: bool = False) -> Column:
    """Sum of non-null values of one measure (null when there are none).

    With ``strict_nulls`` one null value of the measure makes the sum null.
    """
    picked = F.when(F.col("measure") == measure, F.col(value))
    total = F.sum(picked)
    if not strict_nulls:
        return total
    return F.when(F.count_if(F.col("measure") == measure) == F.count(picked), total)


def total_of(value: str = "value", strict_nulls: bool = False) -> Column:
    """Sum of a column, optionally null as soon as one value is null."""
    total = F.sum(value)
    return F.when(F.count(F.lit(1)) == F.count(value), total) if strict_nulls else total


def measure_rows(measure: str) -> Column:
    """Number of fact rows of one measure, zero-valued and null rows included."""
    return F.count_if(F.col("measure") == measure)


def funnel_stage_list(params: ReportParams) -> list[str]:
    other = "tour_created" if params.tours == "scheduled" else "tour_scheduled"
    return [s for s in STAGES if s != other]


def stage_order(c: Column) -> Column:
    """1-based position of a stage in the business order; null for other values."""
    return F.nullif(F.array_position(F.array(*[F.lit(s) for s in STAGES]), c), F.lit(0)).cast("int")


def funnel_stages(facts: DataFrame, params: ReportParams) -> DataFrame:
    """Total per stage, conversion from the nearest earlier stage present, and log bar width."""
    stages = funnel_stage_list(params)
    picked = select_facts(facts, params).where(F.col("measure").isin(stages))
    totals = picked.groupBy("measure").agg(total_of("value", params.strict_nulls).cast("double").alias("total"))
    # At most six aggregated rows reach this window.
    order = Window.orderBy("stage_order")
    ordered = totals.select(
        F.col("measure").alias("stage"), stage_order(F.col("measure")).alias("stage_order"), "total"
    )
    previous = F.lag("total").over(order)
    return ordered.select(
        "stage",
        "stage_order",
        "total",
        F.when(previous != 0, ratio(F.col("total"), previous)).alias("conversion"),
        log_width(F.col("total")).alias("log_width"),
    )


def measure_totals(
    facts: DataFrame, group_by: list[str | Column], truncate: bool = False, strict_nulls: bool = False
) -> DataFrame:
    """One row per group with one column per measure: its sum of non-null values, 0 when none."""
    cols = []
    for m in MEASURES:
        total = measure_sum(m, strict_nulls=strict_nulls)
        if truncate:
            total = trunc_long(total)
        cols.append(F.coalesce(total, F.lit(0)).alias(m))
    return facts.groupBy(*group_by).agg(*cols)


def trend_table(facts: DataFrame, params: ReportParams) -> DataFrame:
    """Per period of the grain: truncated totals of the eight measures and three conversions."""
    period = axis_column(params, params.grain)
    picked = period_to_date(select_facts(facts, params), params)
    totals = measure_totals(picked, [F.col(period).alias(params.grain)], truncate=True,
                            strict_nulls=params.strict_nulls)
    conversions = [ratio(F.col(n), F.col(d)).alias(name) for name, n, d in TREND_CONVERSIONS]
    return totals.select(params.grain, *MEASURES, *conversions)


TREND_METRICS = (
    "web_traffic", "leads", "opptys", "tour_scheduled", "won", "deal_revenue", "marketing_spend",
    "visit_conversion", "lead_to_oppty_conversion", "lead_to_won_conversion",
)


def trend_series(trend: DataFrame, metric: str, period: str = "month") -> DataFrame:
    """One metric of a trend table by period, with the first and last period of the series."""
    if metric not in TREND_METRICS:
        raise ValueError(f"unknown trend metric {metric!r}")
    # The trend holds one row per period, so the whole-series window stays small.
    whole = Window.partitionBy(F.lit(0))
    return trend.select(
        period,
        metric,
        F.min(period).over(whole).alias(f"first_{period}"),
        F.max(period).over(whole).alias(f"last_{period}"),
    )


def _kpi_value(n: str, d: str, pct: bool) -> Column:
    num, den = F.col(f"s_{n}"), F.col(f"s_{d}")
    present = (F.col(f"n_{n}") > 0) & (F.col(f"n_{d}") > 0)
    value = percent_1dp(num, den) if pct else ratio(num, den)
    return F.when(present & (den != 0), value)


def kpi_inputs(facts: DataFrame, group_by: list[str | Column] | None = None) -> DataFrame:
    """Per group: sum and row count of every measure, in one aggregation."""
    aggs = []
    for m in MEASURES:
        aggs += [measure_sum(m).alias(f"s_{m}"), measure_rows(m).alias(f"n_{m}")]
    return facts.groupBy(*(group_by or [])).agg(*aggs)


def kpis_from_inputs(inputs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    return inputs.select(*(keys or []), *[_kpi_value(n, d, p).alias(name) for name, n, d, p in KPIS])


def funnel_kpis(facts: DataFrame, params: ReportParams, date_axis: str | None = "event") -> DataFrame:
    """The eight KPI tiles in one row, from one conditional aggregation."""
    return kpis_from_inputs(kpi_inputs(select_facts(facts, params, date_axis)))


def kpi_status(facts: DataFrame, params: ReportParams, date_axis: str | None = "event") -> DataFrame:
    """Per KPI: ok, missing_denominator, missing_numerator or zero_denominator, and its value when ok."""
    inputs = kpi_inputs(select_facts(facts, params, date_axis))
    rows = []
    for name, n, d, pct in KPIS:
        status = (
            F.when(F.col(f"n_{d}") == 0, F.lit("missing_denominator"))
            .when(F.col(f"n_{n}") == 0, F.lit("missing_numerator"))
            .when(F.coalesce(F.col(f"s_{d}"), F.lit(0)) == 0, F.lit("zero_denominator"))
            .otherwise(F.lit("ok"))
        )
        rows.append(
            F.struct(
                F.lit(name).alias("kpi"),
                status.alias("status"),
                F.when(status == "ok", _kpi_value(n, d, pct)).alias("value"),
            )
        )
    return inputs.select(F.inline(F.array(*rows)))


def band_of(kpi: str, value: Column) -> Column:
    """danger, warning or success by the KPI's bands; the better band wins on a shared end."""
    (d_lo, d_hi), (w_lo, w_hi), (s_lo, s_hi) = KPI_BANDS[kpi]
    return (
        F.when(value.between(s_lo, s_hi), F.lit("success"))
        .when(value.between(w_lo, w_hi), F.lit("warning"))
        .when(value.between(d_lo, d_hi), F.lit("danger"))
    )


def kpi_bands(kpis: DataFrame) -> DataFrame:
    """Gauge band of each conversion KPI of a one-row KPI table."""
    rows = [
        F.struct(F.lit(k).alias("kpi"), F.col(k).alias("value"), band_of(k, F.col(k)).alias("band"))
        for k in KPI_BANDS
    ]
    return kpis.select(F.inline(F.array(*rows)))


def filter_domains(facts: DataFrame) -> DataFrame:
    """Distinct credited products and cities of the fact, with their row counts."""
    pairs = F.array(
        F.struct(F.lit("product").alias("dimension"), F.col("product").alias("value")),
        F.struct(F.lit("city").alias("dimension"), F.col("city").alias("value")),
    )
    return (
        facts.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
