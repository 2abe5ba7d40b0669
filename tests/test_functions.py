"""Column functions: calendar, text rules, allocation policies, contract value, bands, formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tables import d, frame, money

from funnelkit.functions import calendar, formats, text
from funnelkit.functions.allocation import weight, weight_sql
from funnelkit.operators import reports
from funnelkit.operators.deals import contract_values


@pytest.mark.parametrize(
    "day, week, quarter, ordinals",
    [
        ("2024-01-07", "2024-01-01", "2024-01-01", (7, 7, 7)),
        ("2024-02-29", "2024-02-26", "2024-01-01", (4, 29, 60)),
        ("2024-09-30", "2024-09-30", "2024-07-01", (1, 30, 92)),
        ("2025-01-01", "2024-12-30", "2025-01-01", (3, 1, 1)),
    ],
)
def test_calendar_edges(spark, day, week, quarter, ordinals):
    df = spark.createDataFrame([(d(day),)], "d date")
    row = df.select(*[v.alias(k) for k, v in calendar.calendar_row("d").items()]).first()
    assert row.week_start == d(week)
    assert row.quarter_start == d(quarter)
    assert (row.day_of_week, row.day_of_month, row.day_of_quarter) == ordinals


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(calendar.utc_date("t")).first()[0] == dt.date(2024, 3, 1)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(calendar.utc_date("t")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_market_rules_first_match_wins(spark):
    rows = [("US Dallas and Irvine",), ("uk LONDON ",), (None,), ("brand",), ("irvine",)]
    df = spark.createDataFrame(rows, "m string")
    rules = (("dallas", "Dallas"), ("irvine", "Irvine"), ("london", "London"))
    got = [r[0] for r in df.select(text.first_match("m", rules, "Not Specified")).collect()]
    assert got == ["Dallas", "London", "Not Specified", "Not Specified", "Irvine"]


def test_selection_is_literal_substring(spark):
    df = spark.createDataFrame([("Team and Share",), ("team",), ("T.am",), (None,)], "p string")
    assert df.where(text.selection("p", ["Team"])).count() == 1
    assert df.where(text.selection("p", ["T.am"])).count() == 1
    assert df.where(text.selection("p", [])).count() == 3


LABELS = ["Team", "Share", "Meet", "Not Specified", "Team and Share", "Meet and Share", " Team", None]


@pytest.mark.parametrize("policy", ["exact_strict", "exact_fallback", "contains_strict"])
def test_weight_sql_matches_column_form(spark, policy):
    df = spark.createDataFrame([(x,) for x in LABELS], "label string")
    for product in ("Team", "Share", "Meet"):
        a = [r[0] for r in df.select(weight(F.col("label"), product, policy)).collect()]
        b = [r[0] for r in df.select(F.expr(weight_sql("label", product, policy))).collect()]
        assert a == b


def test_allocation_policies(spark):
    df = spark.createDataFrame([(x,) for x in LABELS], "label string")
    cols = [weight(F.col("label"), p, pol).alias(f"{pol}_{p}")
            for pol in ("exact_strict", "exact_fallback", "contains_strict") for p in ("Team", "Share", "Meet")]
    got = {r.label: r for r in df.select("label", *cols).collect()}
    one, zero, four, two = Decimal("1.0000"), Decimal("0.0000"), Decimal("0.4000"), Decimal("0.2000")
    assert [got["Team"][f"exact_strict_{p}"] for p in ("Team", "Share", "Meet")] == [one, zero, zero]
    assert [got["Not Specified"][f"exact_strict_{p}"] for p in ("Team", "Share", "Meet")] == [four, four, two]
    assert got["Team and Share"]["exact_strict_Team"] is None
    assert [got[None][f"exact_fallback_{p}"] for p in ("Team", "Share", "Meet")] == [four, four, two]
    assert [got[" Team"][f"exact_fallback_{p}"] for p in ("Team", "Share", "Meet")] == [four, four, two]
    assert [got["Team and Share"][f"contains_strict_{p}"] for p in ("Team", "Share", "Meet")] == [one, zero, zero]
    assert [got["Meet and Share"][f"contains_strict_{p}"] for p in ("Team", "Share", "Meet")] == [zero, zero, one]
    assert got[None]["contains_strict_Team"] is None


@pytest.mark.parametrize(
    "product, term, value",
    [("Share", None, 300), ("Meet", None, 0), ("Not Specified", 6, 600), ("Team and Share", None, 1200),
     ("Meet and Share", None, 300), ("Other", 6, 600), (None, 6, 600), (None, None, 0)],
)
def test_contract_value(spark, product, term, value):
    deals = frame(spark, "deals", [dict(deal_id=1, modified_at=dt.datetime(2024, 1, 1), create_date=d("2024-01-01"),
                                         product=product, monthly_amount=money(100), lease_term=term)])
    assert contract_values(deals).first().contract_value == Decimal(value)


def test_contract_value_null_amount_is_zero(spark):
    deals = frame(spark, "deals", [dict(deal_id=1, modified_at=dt.datetime(2024, 1, 1), create_date=d("2024-01-01"),
                                         product="Team", monthly_amount=None, lease_term=12)])
    assert contract_values(deals).first().contract_value == 0


@pytest.mark.parametrize(
    "kpi, value, band",
    [("visit_to_lead_pct", 2.0, "warning"), ("visit_to_lead_pct", 4.5, None), ("visit_to_lead_pct", 5.0, "success"),
     ("visit_to_lead_pct", 0.0, "danger"), ("visit_to_lead_pct", 16.0, None), ("lead_to_tour_pct", 15.0, "warning"),
     ("lead_to_tour_pct", 30.0, "success"), ("lead_to_won_pct", 25.0, "success"), ("lead_to_won_pct", None, None)],
)
def test_kpi_bands(spark, kpi, value, band):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(reports.band_of(kpi, F.col("v"))).first()[0] == band


def test_display_formats(spark):
    df = spark.createDataFrame([(1234567, -2500, 0.1234, None, 0.125)], "a long, b long, c double, e double, f double")
    row = df.select(formats.dollars(F.col("a")), formats.dollars(F.col("b")), formats.thousands(F.col("a")),
                    formats.percent(F.col("c")), formats.percent(F.col("e")), formats.percent(F.col("f"))).first()
    assert tuple(row) == ("$1,234,567", "-$2,500", "1,234,567", "12.3%", "", "12.5%")


def test_percent_rounds_ties_to_even(spark):
    from funnelkit.functions.ratios import percent_1dp

    df = spark.createDataFrame([(Decimal("667"), Decimal("2000")), (Decimal("1"), Decimal("0"))], "n decimal(24,6), m decimal(24,6)")
    got = [r[0] for r in df.select(percent_1dp(F.col("n"), F.col("m"))).collect()]
    assert got == [33.4, None]


def test_format_report_renders_named_columns(spark):
    df = spark.createDataFrame([(d("2024-05-01"), 1500, 12345, 0.5, "x")], "month date, spend long, n long, r double, other string")
    row = formats.format_report(df, {"spend": "dollars", "n": "thousands", "r": "percent"}, dates=("month",)).first()
    assert tuple(row) == ("2024-05-01", "$1,500", "12,345", "50.0%", "x")
    with pytest.raises(ValueError):
        formats.format_report(df, {"n": "roman"})


def test_scoping_keeps_core_sites_and_known_products(spark):
    from funnelkit.operators.scoping import scope_contacts, scope_deals

    geo = frame(spark, "geo", [dict(location_id="L1", city="Dallas"), dict(location_id="L2", city="Paris")])
    # Made-up contacts: one per reason to keep or drop.
    rows = [
        dict(contact_id=1, location_id="L1", product="Acme Team", acquisition_source=None),
        dict(contact_id=2, location_id="L1", product="Acme Team", acquisition_source="Cold OUTREACH"),
        dict(contact_id=3, location_id="L2", product="Acme Team"),
        dict(contact_id=4, location_id="L1", product="Team"),
        dict(contact_id=5, location_id=None, product="Not Specified"),
        dict(contact_id=6, location_id="L1", product="Not Specified", acquisition_source="web"),
    ]
    kept = {r.contact_id for r in scope_contacts(frame(spark, "contacts", rows), geo).collect()}
    assert kept == {1, 6}
    deals = frame(spark, "deals", [dict(deal_id=1, city="London"), dict(deal_id=2, city="Paris"),
                                   dict(deal_id=3, city="Irvine", acquisition_source="outreach list")])
    assert {r.deal_id for r in scope_deals(deals).collect()} == {1}


def test_snake_case_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Lead to Won %` int, `webTraffic` int, `Month` int")
    assert formats.snake_case_columns(df).columns == ["lead_to_won", "web_traffic", "month"]


def test_strict_nulls_make_totals_missing(spark):
    from funnelkit.config import ReportParams

    fact = spark.createDataFrame(
        [(d("2024-01-02"), d("2024-01-01"), "web_traffic", Decimal("2")), (d("2024-01-03"), d("2024-01-01"), "web_traffic", None),
         (d("2024-01-02"), d("2024-01-01"), "leads", Decimal("1"))],
        "event_date date, event_month date, measure string, value decimal(24,6)")
    params = ReportParams(start=d("2024-01-01"), end=d("2024-01-31"))
    lenient = {r.stage: r.total for r in reports.funnel_stages(fact, params).collect()}
    strict = {r.stage: r.total for r in reports.funnel_stages(fact, params.with_(strict_nulls=True)).collect()}
    assert lenient == {"web_traffic": 2.0, "leads": 1.0}
    assert strict == {"web_traffic": None, "leads": 1.0}
    trend = reports.trend_table(fact, params.with_(strict_nulls=True)).first()
    assert (trend.web_traffic, trend.leads) == (0, 1)


def test_allocate_products_fans_out_and_conserves(spark):
    from funnelkit.functions.allocation import allocate_products

    df = spark.createDataFrame([("Team", Decimal("10.00")), ("Not Specified", Decimal("10.00")), ("other", Decimal("5.00"))],
                               "label string, amount decimal(18,2)")
    out = allocate_products(df, "label", "amount", "exact_fallback", keep=["label"]).collect()
    per_label = {}
    for r in out:
        per_label.setdefault(r.label, {})[r.product] = r.value
    assert per_label["Team"] == {"Team": Decimal("10.000000"), "Share": Decimal("0E-6"), "Meet": Decimal("0E-6")}
    assert sum(per_label["Not Specified"].values()) == Decimal("10")
    assert per_label["other"]["Meet"] == Decimal("1.000000")


def test_jdbc_reader_rejects_ambiguous_requests(spark):
    from funnelkit.sources.tables import read_jdbc

    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none", table="t", query="select 1")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none", table="t", partition_column="id", lower_bound=0)


def test_declared_schema_mismatch_is_reported(spark, tmp_path):
    from funnelkit.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([(1, "x")], "location_id long, unit string").write.parquet(str(tmp_path / "geo.parquet"))
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, str(tmp_path), "geo")
    assert "location_id is bigint, expected string" in str(err.value) and "missing column city" in str(err.value)


def test_sales_enrichment_keeps_every_row_once(spark):
    from funnelkit.operators.sales import enrich_sales_locations

    geo = frame(spark, "geo", [dict(location_id="L1", unit="Tower", city="Dallas"),
                               dict(location_id="L2", unit="Plaza", city="Dallas"),
                               dict(location_id="L3", unit="Mary Axe", city="London")])
    summary = frame(spark, "sales_summary", [
        dict(contact_id=1, first_task_date=d("2024-01-01"), city=" dallas"),
        dict(contact_id=1, first_task_date=d("2024-01-01"), city=" dallas"),
        dict(contact_id=2, first_task_date=d("2024-01-02"), city="Paris"),
        dict(contact_id=3, first_task_date=d("2024-01-03"), city=None),
    ])
    rows = enrich_sales_locations(summary, geo).collect()
    assert len(rows) == 4
    by_city = {(r.contact_id, r.city): (r.site_city, r.site_names, r.sites) for r in rows}
    assert by_city[(1, " dallas")] == ("Dallas", "Plaza, Tower", 2)
    assert by_city[(2, "Paris")] == (None, None, None)
    assert by_city[(3, None)] == (None, None, None)


def test_percent_ties_go_to_the_even_digit(spark):
    from funnelkit.functions.formats import percent

    ratios = spark.sql("SELECT 23 / 80 AS a, 49 / 80 AS b, CAST(NULL AS double) AS c")
    assert tuple(ratios.select(percent(F.col("a")), percent(F.col("b")), percent(F.col("c"))).first()) == ("28.8%", "61.2%", "")
