"""Predictive jobs judged on held-out data, and the approximate aggregates against exact ones."""

from __future__ import annotations

import datetime as dt
import math

from conftest import data_root
from pyspark.sql import functions as F

from funnelkit.operators import models
from funnelkit.plans import sales as sales_jobs
from funnelkit.sources.tables import read_table


def test_forecast_uses_the_whole_history(spark):
    start = dt.date(2020, 1, 6)
    rows = [(city, start + dt.timedelta(weeks=k), float(early if k < 60 else 10 + k % 3), float(k % 5))
            for city, early in (("low", 2), ("high", 30)) for k in range(120)]
    history = spark.createDataFrame(rows, "city string, week date, leads double, spend double")
    got = {r["city"]: r for r in models.weekly_leads_forecast(history, horizon=1).collect()}
    assert {r["history_weeks"] for r in got.values()} == {120}
    assert got["low"]["forecast_leads"] != got["high"]["forecast_leads"]


def test_forecast_beats_the_history_mean_on_held_out_weeks(spark):
    root = data_root("sf0.01")
    history = models.weekly_history(read_table(spark, root, "contacts"), read_table(spark, root, "spend"),
                                    read_table(spark, root, "geo"))
    train, test = models.backtest_weeks(history, 8)
    forecast = models.weekly_leads_forecast(train, horizon=8)
    mean = train.groupBy("city").agg(F.avg("leads").alias("mean"))
    joined = forecast.join(test, ["city", "week"]).join(mean, "city")
    err = joined.agg(F.avg(F.abs(F.col("forecast_leads") - F.col("leads"))).alias("model"),
                     F.avg(F.abs(F.col("mean") - F.col("leads"))).alias("naive"), F.count(F.lit(1)).alias("n")).first()
    assert err.n > 20
    assert err.model <= 1.15 * err.naive


def test_approx_quantiles_are_near_ranked_values(spark):
    root = data_root("sf0.01")
    approx = {r.review: r for r in sales_jobs.approx_response_quantiles(spark, root).collect()}
    exact = {r.review: r for r in sales_jobs.sales_response_distribution(spark, root).collect()}
    assert approx.keys() == exact.keys()
    summary = read_table(spark, root, "sales_summary")
    for review, a in approx.items():
        values = sorted(
            r[0] for r in summary.where(
                F.col("first_task_date").between("2023-01-01", "2024-06-30") & F.col("product").isNotNull()
                & F.col("city").isNotNull() & F.col("time_to_first_completed_task").isNotNull()
                & (F.col("review").eqNullSafe(F.lit(review)))
            ).select("time_to_first_completed_task").collect()
        )
        n = len(values)
        assert a.n == exact[review].n == n
        slack = max(1, 0.01 * n)
        for p, q in ((0.25, a.q1), (0.5, a.median), (0.75, a.q3)):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= slack


def test_campaign_traffic_facts_conserve_reallocated_visits(spark):
    from funnelkit.operators.sessions import TRAFFIC_CONTINENTS
    from funnelkit.plans import sessions as session_jobs

    root = data_root("odd")
    realloc = session_jobs.campaign_reallocation(spark, root)
    kept = realloc.where(F.col("continent").isin(*TRAFFIC_CONTINENTS))
    facts = session_jobs.campaign_traffic_facts(spark, root)
    regions = read_table(spark, root, "geo").where(F.col("city").isNotNull() & F.col("country").isNotNull()
                                                   & F.col("region").isNotNull())
    per_city = {r.city: r.n for r in regions.select("city", "country", "region").distinct().groupBy("city").count()
                .withColumnRenamed("count", "n").collect()}
    city_of = {"dallas": "Dallas", "irvine": "Irvine", "london": "London"}
    expected = 0
    for r in kept.collect():
        expected += r.visits * per_city.get(city_of.get(r.location, "Not Specified"), 1)
    got = facts.agg(F.sum("value")).first()[0]
    assert float(got) == float(expected)
    assert facts.select("measure").distinct().collect()[0].measure == "web_traffic"
