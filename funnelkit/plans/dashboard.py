"""Dashboard reports as runnable jobs over the fact.

Each job reads the published fact while it is up to date with the inputs.
Otherwise it plans the fact over the raw tables; filters on measure and dates
are then pushed into every union branch, so a report that needs only leads
never touches web visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.config import MEASURES, TREND_CONVERSIONS, ReportParams
from funnelkit.functions.formats import format_report
from funnelkit.operators import analysis, reports
from funnelkit.plans import presets
from funnelkit.plans.jobs import report_fact


def funnel_stages(spark: SparkSession, root: str) -> DataFrame:
    return reports.funnel_stages(report_fact(spark, root), presets.DASHBOARD)


def funnel_stages_cohort_team_dallas(spark: SparkSession, root: str) -> DataFrame:
    return reports.funnel_stages(report_fact(spark, root), presets.TEAM_DALLAS_COHORT)


def lookback_funnel_stages(spark: SparkSession, root: str) -> DataFrame:
    start, end = presets.lookback_window(presets.LOOKBACK_AS_OF)
    return reports.funnel_stages(report_fact(spark, root), presets.DASHBOARD.with_(start=start, end=end))


def funnel_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend_table(report_fact(spark, root), presets.DASHBOARD)


def funnel_trend_weekly_cohort_to_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend_table(report_fact(spark, root), presets.COHORT_WEEK_TO_DATE)


def funnel_trend_quarterly_explicit(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend_table(report_fact(spark, root), presets.SHARE_QUARTER_TO_DATE)


def trend_series_leads(spark: SparkSession, root: str) -> DataFrame:
    trend = reports.trend_table(report_fact(spark, root), presets.DASHBOARD)
    return reports.trend_series(trend, "leads", "month")


def funnel_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.funnel_kpis(report_fact(spark, root), presets.DASHBOARD)


def kpi_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_status(report_fact(spark, root), presets.DASHBOARD)


def kpi_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_bands(reports.funnel_kpis(report_fact(spark, root), presets.DASHBOARD))


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_domains(report_fact(spark, root))


def format_trend(trend: DataFrame, period: str = "month") -> DataFrame:
    """The trend table as display text: dollars, thousands separators and percentages."""
    money = {"marketing_spend", "deal_revenue"}
    formats = {m: "dollars" if m in money else "thousands" for m in MEASURES}
    formats.update({name: "percent" for name, _, _ in TREND_CONVERSIONS})
    return format_report(trend, formats, dates=(period,))


def trend_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the formatted monthly trend as one CSV file and returns what was written."""
    from funnelkit.sources.exports import read_csv_text, write_csv
    from funnelkit.sources.workspace import job_dir, key_for

    formatted = format_trend(reports.trend_table(report_fact(spark, root), presets.DASHBOARD))
    path = job_dir(spark, "exports", key_for(root), "funnel_trend_monthly")
    write_csv(formatted, path, order_by=["month"])
    return read_csv_text(spark, path, formatted.schema)


def funnel_by_city_product(spark: SparkSession, root: str) -> DataFrame:
    return analysis.funnel_by_city_product(report_fact(spark, root), presets.DASHBOARD)


def paid_vs_organic_funnel(spark: SparkSession, root: str) -> DataFrame:
    return analysis.paid_vs_organic_funnel(report_fact(spark, root), presets.DASHBOARD)


def cohort_conversion_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analysis.cohort_conversion_monthly(report_fact(spark, root))


def spend_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    return analysis.spend_by_city_month(report_fact(spark, root))


def cost_per_lead_by_city_quarter(spark: SparkSession, root: str) -> DataFrame:
    return analysis.cost_per_lead_by_city_quarter(report_fact(spark, root))


def roas_by_product_quarter(spark: SparkSession, root: str) -> DataFrame:
    return analysis.roas_by_product_quarter(report_fact(spark, root))


def month_to_date_leads(spark: SparkSession, root: str) -> DataFrame:
    params = presets.DASHBOARD.with_(as_of=presets.MONTH_TO_DATE_AS_OF)
    return analysis.month_to_date(report_fact(spark, root), params, "leads")


def new_vs_returning_traffic(spark: SparkSession, root: str) -> DataFrame:
    return analysis.new_vs_returning_traffic(report_fact(spark, root))


def traffic_cohort_matrix(spark: SparkSession, root: str) -> DataFrame:
    return analysis.traffic_cohort_matrix(report_fact(spark, root))


def kpi_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analysis.kpi_trend(report_fact(spark, root), presets.DASHBOARD)


def dashboard_report(spark: SparkSession, root: str, params: ReportParams = presets.COHORT_YEAR) -> DataFrame:
    """Every report of the dashboard for one choice of dates, products, cities, axis and the other controls."""
    from funnelkit.operators.dashboard import dashboard_report as report
    from funnelkit.sources.tables import read_table

    tables = [read_table(spark, root, t) for t in ("sales_summary", "sales_detail")]
    return report(report_fact(spark, root), *tables, params)
