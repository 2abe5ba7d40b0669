"""Jobs with outputs: snapshot publication and refresh, ingest reruns, upserts, CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from conftest import data_root
from landing import write_batch
from pyspark.sql import functions as F
from tables import d, frame, ts

from funnelkit.plans import jobs
from funnelkit.sources import snapshots
from funnelkit.sources.tables import table_path

NOW = dt.datetime(2024, 7, 1, 6, 0, tzinfo=dt.timezone.utc)


def test_refresh_only_when_stale(spark, scratch_dir):
    root, base = data_root("sf0.001"), tempfile.mkdtemp(dir=scratch_dir)
    first, rebuilt = jobs.refresh_snapshot(spark, root, base, NOW)
    assert rebuilt
    same, rebuilt = jobs.refresh_snapshot(spark, root, base, NOW + dt.timedelta(hours=23))
    assert not rebuilt and same.run_id == first.run_id
    newer, rebuilt = jobs.refresh_snapshot(spark, root, base, NOW + dt.timedelta(hours=25))
    assert rebuilt and newer.run_id != first.run_id
    assert snapshots.current(spark, base).run_id == newer.run_id
    fact = snapshots.read_published(spark, newer, "fact")
    assert set(newer.tables) == {"fact", "sales_summary", "sales_detail", "geo_conflicts"}
    assert fact.count() == snapshots.read_published(spark, first, "fact").count()


def test_unfinished_publish_is_invisible(spark, scratch_dir):
    base = tempfile.mkdtemp(dir=scratch_dir)
    good = snapshots.publish(spark, base, {"t": (spark.range(3), ())}, NOW)
    # A run that wrote its table but stopped before its manifest row leaves the old set current.
    spark.range(5).write.parquet(f"{base}/runs/unfinished/t")
    assert snapshots.current(spark, base).run_id == good.run_id
    assert snapshots.read_published(spark, snapshots.current(spark, base), "t").count() == 3


def test_listed_values_are_written_in_the_order_of_their_rows(spark, scratch_dir):
    rows = spark.range(3000, numPartitions=1).select((F.col("id") % 2).cast("string").alias("part"), (-F.col("id")).alias("n"))
    published = snapshots.publish(spark, tempfile.mkdtemp(dir=scratch_dir), {"t": (rows, ("part",))}, NOW, values={"t": ["0", "1"]})
    stored = snapshots.read_published(spark, published, "t")
    assert [r.n for r in stored.where("part = 1").collect()] == list(range(-1, -3000, -2))
    assert stored.count() == 3000


def test_fact_is_partitioned_by_measure(spark, scratch_dir):
    root, base = data_root("sf0.001"), tempfile.mkdtemp(dir=scratch_dir)
    published = jobs.build_and_publish(spark, root, base, NOW)
    folders = {os.path.basename(p) for p in glob.glob(published.path("fact") + "/measure=*")}
    assert folders == {f"measure={m}" for m in (
        "marketing_spend", "web_traffic", "leads", "opptys", "tour_created", "tour_scheduled", "won", "deal_revenue")}


def test_ingest_rejects_bad_files_and_reruns_add_nothing(spark, scratch_dir):
    target = tempfile.mkdtemp(dir=scratch_dir)
    landing = tempfile.mkdtemp(dir=scratch_dir)
    good = table_path(data_root("sf0.001"), "web_visits")
    bad = os.path.join(landing, "bad.parquet")
    spark.range(3).toPandas().to_parquet(bad)
    report = jobs.ingest_web_visits(spark, [good, bad], target)
    assert report["accepted"] == [good] and [f for f, _ in report["rejected"]] == [bad]
    once = {tuple(r) for r in jobs.clean_visits(spark, target).collect()}
    jobs.ingest_web_visits(spark, [good], target)
    assert {tuple(r) for r in jobs.clean_visits(spark, target).collect()} == once
    raw = spark.read.parquet(good)
    assert sum(r.copies for r in jobs.clean_visits(spark, target).collect()) <= raw.count()


def test_ingest_quarantines_with_reasons(spark, scratch_dir):
    target, landing = tempfile.mkdtemp(dir=scratch_dir), tempfile.mkdtemp(dir=scratch_dir)
    # Made-up visit rows: a repeated valid row, a row loaded before its visit, a bad paid flag, a null visitor.
    rows = [
        dict(visitor_id="a", visit_date=d("2024-01-02"), is_paid=1, loaded_at=ts("2024-01-03T00:00:00")),
        dict(visitor_id="a", visit_date=d("2024-01-02"), is_paid=1, loaded_at=ts("2024-01-03T00:00:00")),
        dict(visitor_id="b", visit_date=d("2024-01-05"), is_paid=0, loaded_at=ts("2024-01-04T23:00:00")),
        dict(visitor_id="c", visit_date=d("2024-01-05"), is_paid=2, loaded_at=ts("2024-01-06T00:00:00")),
        dict(visitor_id=None, visit_date=d("2024-01-05"), is_paid=None, loaded_at=ts("2024-01-05T00:00:00")),
    ]
    path = write_batch(landing, "web_visits", 0, rows)
    jobs.ingest_web_visits(spark, [path], target)
    clean = {(r.visitor_id, r.copies) for r in jobs.clean_visits(spark, target).collect()}
    assert clean == {("a", 2), (None, 1)}
    reasons = {r.visitor_id: r.reason for r in spark.read.parquet(f"{target}/quarantine").collect()}
    assert reasons == {"b": "loaded_before_visit", "c": "bad_is_paid"}


def _versions():
    def v(deal, day, stage):
        return dict(deal_id=deal, contact_id=1, modified_at=ts(f"2024-03-{day:02d}T00:00:00"), create_date=d("2024-01-01"),
                    pipeline_stage=stage)
    return [v(1, 1, "Qualification"), v(1, 5, "Closed Won"), v(1, 3, "Proposal"), v(2, 2, "Proposal"), v(2, 2, "Proposal")]


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3, 4]], [[1], [0, 2], [3, 4]], [[4, 3], [2], [1, 0], [1, 0]]])
def test_deal_upserts_any_order_and_batches(spark, scratch_dir, batches):
    base = tempfile.mkdtemp(dir=scratch_dir)
    versions = _versions()
    for batch in batches:
        out = jobs.upsert_deals(spark, base, frame(spark, "deals", [versions[i] for i in batch]))
    rows = out.select("deal_id", "pipeline_stage", "versions", F.unix_seconds("first_seen").alias("first")).collect()
    got = {r.deal_id: (r.pipeline_stage, r.versions, r.first) for r in rows}
    first = {k: int(ts(v).timestamp()) for k, v in {1: "2024-03-01T00:00:00", 2: "2024-03-02T00:00:00"}.items()}
    assert got == {1: ("Closed Won", 3, first[1]), 2: ("Proposal", 1, first[2])}


def test_contact_upsert_newest_sync_wins(spark, scratch_dir):
    base = tempfile.mkdtemp(dir=scratch_dir)
    new = dict(contact_id=1, email=" A@X.COM ", create_date=d("2024-01-01"), synced_at=ts("2024-02-01T00:00:00"))
    old = dict(new, email="old@x.com", synced_at=ts("2024-01-01T00:00:00"))
    jobs.upsert_contacts(spark, base, frame(spark, "contacts", [new]))
    out = jobs.upsert_contacts(spark, base, frame(spark, "contacts", [old]))
    assert [r.email for r in out.collect()] == [" A@X.COM "]


def test_csv_export_is_one_file_with_header(spark):
    from funnelkit.plans.dashboard import trend_csv_export
    from funnelkit.sources.workspace import job_dir, key_for

    root = data_root("sf0.001")
    trend_csv_export(spark, root)
    path = job_dir(spark, "exports", key_for(root), "funnel_trend_monthly")
    files = glob.glob(path.replace("file:", "") + "/*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        rows = list(csv.DictReader(fh))
    assert list(rows[0]) == ["month", "marketing_spend", "web_traffic", "leads", "opptys", "tour_created",
                             "tour_scheduled", "won", "deal_revenue", "visit_conversion",
                             "lead_to_oppty_conversion", "lead_to_won_conversion"]
    assert rows == sorted(rows, key=lambda r: r["month"])
    assert all(r["marketing_spend"].lstrip("-").startswith("$") for r in rows)


def test_quality_log_keeps_every_run(spark):
    from funnelkit.plans.jobs import input_quality_report
    from funnelkit.sources.workspace import job_dir, key_for

    root = data_root("sf0.001")
    input_quality_report(spark, root)
    input_quality_report(spark, root)
    log = spark.read.parquet(job_dir(spark, "quality_log", key_for(root)))
    assert log.select("run_id").distinct().count() >= 2
    assert log.groupBy("run_id").count().where(F.col("count") != 8).count() == 0


def test_csv_export_keeps_empty_ratios_as_empty_text(spark, scratch_dir):
    from funnelkit.plans.dashboard import format_trend
    from funnelkit.sources.exports import read_csv_text, write_csv

    trend = spark.createDataFrame(
        [(d("2024-01-01"), -1500, 0, 3, 1, 0, 0, 0, 2000, None, 0.3333, 0.0)],
        "month date, marketing_spend long, web_traffic long, leads long, opptys long, tour_created long, "
        "tour_scheduled long, won long, deal_revenue long, visit_conversion double, "
        "lead_to_oppty_conversion double, lead_to_won_conversion double")
    formatted = format_trend(trend)
    path = tempfile.mkdtemp(dir=scratch_dir) + "/export"
    write_csv(formatted, path, order_by=["month"])
    row = read_csv_text(spark, path, formatted.schema).first()
    assert (row.month, row.marketing_spend, row.deal_revenue) == ("2024-01-01", "-$1,500", "$2,000")
    assert (row.visit_conversion, row.lead_to_oppty_conversion, row.lead_to_won_conversion) == ("", "33.3%", "0.0%")


def test_ingest_picks_up_files_added_to_a_table(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    # Made-up visits, one per file.
    visit = lambda v: [dict(visitor_id=v, visit_date=d("2024-01-02"), is_paid=1, loaded_at=ts("2024-01-03T00:00:00"))]
    table = table_path(root, "web_visits")
    write_batch(table, "web_visits", 0, visit("a"))
    assert {(r.visitor_id, r.copies) for r in jobs.web_visits_ingest(spark, root).collect()} == {("a", 1)}
    write_batch(table, "web_visits", 1, visit("b"))
    # A stop before the log was written leaves the rows of the second file without an entry; a third file arrives.
    target = jobs.job_dir(spark, "web_visits_ingest", jobs.key_for(root))
    log = spark.read.parquet(f"{target}/ingested").collect()
    jobs.web_visits_ingest(spark, root)
    spark.createDataFrame(log).write.mode("overwrite").parquet(f"{target}/ingested")
    write_batch(table, "web_visits", 2, visit("c"))
    assert {(r.visitor_id, r.copies) for r in jobs.web_visits_ingest(spark, root).collect()} == {("a", 1), ("b", 1), ("c", 1)}


def test_no_deals_give_no_current_deals(spark, scratch_dir):
    out = jobs.upsert_deals(spark, tempfile.mkdtemp(dir=scratch_dir), frame(spark, "deals", []))
    assert out.count() == 0 and "versions" in out.columns


def test_ingest_replaces_files_written_anew(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    # Made-up visits, one per visitor.
    visits = lambda names: [dict(visitor_id=v, visit_date=d("2024-01-02"), is_paid=1, loaded_at=ts("2024-01-03T00:00:00")) for v in names]
    table = table_path(root, "web_visits")
    found = lambda: sorted((r.visitor_id, r.copies) for r in jobs.web_visits_ingest(spark, root).collect())
    write_batch(table, "web_visits", 0, visits("ab"))
    write_batch(table, "web_visits", 1, visits("c"))
    assert found() == [("a", 1), ("b", 1), ("c", 1)]
    write_batch(table, "web_visits", 0, visits("bdd"))
    assert found() == [("b", 1), ("c", 1), ("d", 2)]
    assert found() == [("b", 1), ("c", 1), ("d", 2)]


def test_reports_read_the_published_fact_only_while_inputs_are_unchanged(spark, scratch_dir):
    import shutil

    from test_plans import plan_of

    from funnelkit.plans import dashboard

    root = shutil.copytree(data_root("odd"), f"{tempfile.mkdtemp(dir=scratch_dir)}/tables")
    reports = [dashboard.funnel_stages, dashboard.funnel_trend_monthly, dashboard.funnel_kpis, dashboard.filter_domains,
               dashboard.dashboard_report]
    assert all("web_visits" in plan_of(report(spark, root)) for report in reports)
    before = [sorted(map(str, report(spark, root).collect())) for report in reports]
    jobs.funnel_fact_build(spark, root)
    assert not any("web_visits" in plan_of(report(spark, root)) for report in reports)
    assert [sorted(map(str, report(spark, root).collect())) for report in reports] == before
    os.chmod(table_path(root, "deals"), 0o644)
    shutil.copy(table_path(data_root("sf0.001"), "deals"), table_path(root, "deals"))
    assert jobs.up_to_date(spark, root) is None
    assert "web_visits" in plan_of(dashboard.funnel_stages(spark, root))
