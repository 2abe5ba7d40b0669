"""The whole dashboard for one choice of its controls, from one aggregation of the fact.

The fact is reduced to totals per measure and period. Grouping sets over
these few rows give each period and the whole range, from which the funnel,
the trend and the KPI tiles all follow. The inside-sales tiles come from one
aggregation of each of their own tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import KPIS, MEASURES, TREND_CONVERSIONS, ReportParams
from funnelkit.functions.calendar import day_of_period
from funnelkit.functions.formats import percent
from funnelkit.functions.ratios import percent_1dp, ratio, trunc_long
from funnelkit.functions.text import selection
from funnelkit.operators import reports, sales


def dashboard_totals(fact: DataFrame, params: ReportParams) -> DataFrame:
    """One row per period, and one without a period for the whole range.

    Columns ``axis_<measure>``, ``event_<measure>`` and ``trend_<measure>``
    hold sums over rows dated in the range on the chosen axis, dated in it by
    event, and left by the period-to-date cut; ``<column>_rows`` count rows.
    """
    product = "product" if params.attribution == "blended" else "product_stated"
    inside = lambda axis: F.coalesce(F.col(f"{axis}_date").between(F.lit(params.start), F.lit(params.end)), F.lit(False))
    in_axis = inside(params.axis)
    in_trend = in_axis
    if params.to_date:
        cut = F.lit(reports.cut_ordinal(params))
        in_trend = in_axis & (day_of_period(f"{params.axis}_date", params.grain) <= cut)
    rows = fact.where(selection(product, params.products) & selection("city", params.cities) & (in_axis | inside("event")))
    period = F.when(in_axis, F.col(reports.axis_column(params, params.grain))).alias("period")
    small = rows.groupBy("measure", period, in_axis.alias("axis"), inside("event").alias("event"), in_trend.alias("trend")).agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("rows"))
    sums = []
    for scope in ("axis", "event", "trend"):
        for m in MEASURES:
            here = F.col(scope) & (F.col("measure") == m)
            sums += [F.sum(F.when(here, F.col("value"))).alias(f"{scope}_{m}"),
                     F.coalesce(F.sum(F.when(here, F.col("rows"))), F.lit(0)).alias(f"{scope}_{m}_rows")]
    return small.groupingSets([["period"], []], "period").agg((F.grouping("period") == 1).alias("whole"), *sums)


def _metric(report: str, metric: str, value: Column, period: Column | None = None, label: Column | None = None) -> Column:
    none = lambda kind: F.lit(None).cast(kind)
    return F.struct(
        F.lit(report).alias("report"), (none("date") if period is None else period).alias("period"),
        F.lit(metric).alias("metric"), value.cast("double").alias("value"),
        (none("string") if label is None else label).alias("label"),
    )


def _present(total: str) -> Column:
    return F.col(f"{total}_rows") > 0


def stage_label(total: Column, conversion: Column) -> Column:
    """Text of a funnel bar: '1,235<br>12.3%', or the total alone for a stage without conversion."""
    text = F.format_number(F.bround(total, 0), 0)
    return F.when(conversion.isNull(), text).otherwise(F.concat(text, F.lit("<br>"), percent(conversion)))


def _funnel(params: ReportParams) -> Iterable[Column]:
    """Stages that have rows, each with the conversion from the nearest earlier one."""
    earlier: list[str] = []
    for stage in reports.funnel_stage_list(params):
        total, previous = F.col(f"axis_{stage}"), F.lit(None).cast("double")
        for s in earlier:  # the last stage present wins
            previous = F.when(_present(f"axis_{s}"), F.col(f"axis_{s}").cast("double")).otherwise(previous)
        found = _metric("funnel", stage, total, label=stage_label(total, ratio(total, previous)))
        yield F.when(_present(f"axis_{stage}"), found)
        earlier.append(stage)


def _trend() -> Iterable[Column]:
    total = {m: F.coalesce(trunc_long(F.col(f"trend_{m}")), F.lit(0)) for m in MEASURES}
    for m in MEASURES:
        yield _metric("trend", m, total[m], F.col("period"))
    for name, n, d in TREND_CONVERSIONS:
        yield _metric("trend", name, ratio(total[n], total[d]), F.col("period"))


def _kpis() -> Iterable[Column]:
    """Percentages always follow event dates, costs the chosen axis."""
    for name, n, d, is_percentage in KPIS:
        n, d = (f"{'event' if is_percentage else 'axis'}_{m}" for m in (n, d))
        value = (percent_1dp if is_percentage else ratio)(F.col(n), F.col(d))
        yield _metric("kpi", name, F.when(_present(n) & _present(d), value))


def _as_rows(df: DataFrame, metrics: Iterable[Column]) -> DataFrame:
    """One row per metric; metrics that are null as a whole are left out."""
    return df.select(F.inline(F.array_compact(F.array(*metrics))))


def dashboard_report(fact: DataFrame, summary: DataFrame, detail: DataFrame, params: ReportParams) -> DataFrame:
    """Funnel, trend, KPI tiles and inside-sales tiles in one table of (report, period, metric, value, label)."""
    totals = dashboard_totals(fact, params)
    any_trend = F.greatest(*[F.col(f"trend_{m}_rows") for m in MEASURES]) > 0
    chosen = (params.start, params.end, params.products, params.cities)
    card = sales.sales_scorecard(summary, *chosen)
    engagements = sales.sales_engagement_total(detail, *chosen)
    return (
        _as_rows(totals.where("whole"), [*_funnel(params), *_kpis()])
        .unionByName(_as_rows(totals.where(~F.col("whole") & any_trend), _trend()))
        .unionByName(_as_rows(card, [_metric("sales", c, F.col(c)) for c in card.columns]))
        .unionByName(_as_rows(engagements, [_metric("sales", "engagements", F.col("engagements"))]))
    )
