"""The incremental fact equals a full rebuild over what has arrived, after every refresh."""

from __future__ import annotations

import tempfile
from collections import Counter

from conftest import data_root
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelkit.operators.facts import funnel_facts
from funnelkit.plans.incremental import ARRIVING, WHOLE_LOADS, incremental_fact_refresh, published_fact, refresh_fact
from funnelkit.sources.tables import FunnelInputs


def _split(df, order_col, parts, folder, name):
    """Writes ``df`` as ``parts`` arrival batches in ``order_col`` order; returns their paths."""
    ranked = df.withColumn("_bucket", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/{name}-{i}"
        ranked.where(F.col("_bucket") == i).drop("_bucket").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_refreshes_track_full_rebuilds(spark, scratch_dir):
    inputs = FunnelInputs.load(spark, data_root("odd"))
    folder, base = tempfile.mkdtemp(dir=scratch_dir), tempfile.mkdtemp(dir=scratch_dir)
    batches = {
        "web_visits": _split(inputs.web_visits, "loaded_at", 3, folder, "web_visits"),
        "deals": _split(inputs.deals, "modified_at", 3, folder, "deals"),
        "contacts": _split(inputs.contacts, "synced_at", 3, folder, "contacts"),
    }
    loads = {t: getattr(inputs, t) for t in WHOLE_LOADS}
    published = None
    for step in range(1, 4):
        arrived = {t: paths[:step] for t, paths in batches.items()}
        published = refresh_fact(spark, base, arrived, loads)
        so_far = inputs.replace(**{t: spark.read.parquet(*paths) for t, paths in arrived.items()})
        assert _rows(published_fact(spark, published)) == _rows(funnel_facts(so_far)), f"after arrival {step}"
    again = refresh_fact(spark, base, {t: paths for t, paths in batches.items()}, loads)
    assert again.run_id == published.run_id
    assert _rows(published_fact(spark, again)) == _rows(funnel_facts(inputs))


def test_unchanged_traffic_months_are_carried_by_reference(spark, scratch_dir):
    inputs = FunnelInputs.load(spark, data_root("sf0.001"))
    folder, base = tempfile.mkdtemp(dir=scratch_dir), tempfile.mkdtemp(dir=scratch_dir)
    visits = _split(inputs.web_visits, "loaded_at", 2, folder, "web_visits")
    deals = _split(inputs.deals, "modified_at", 2, folder, "deals")
    loads = {t: getattr(inputs, t) for t in WHOLE_LOADS}
    people = _split(inputs.contacts, "synced_at", 1, folder, "contacts")
    first = refresh_fact(spark, base, {"web_visits": visits[:1], "deals": deals[:1], "contacts": people}, loads)
    only_deals = refresh_fact(spark, base, {"web_visits": visits[:1], "deals": deals, "contacts": people}, loads)
    assert only_deals.run_id != first.run_id
    assert only_deals.slices["traffic"] == first.slices["traffic"]
    assert only_deals.slices["lead_facts"] == first.slices["lead_facts"]
    assert set(only_deals.slices["deal_facts"]) & set(first.slices["deal_facts"])
    more_visits = refresh_fact(spark, base, {"web_visits": visits, "deals": deals, "contacts": people}, loads)
    kept = set(more_visits.slices["traffic"]) & set(first.slices["traffic"])
    rewritten = set(more_visits.slices["traffic"]) - set(first.slices["traffic"])
    assert rewritten and all(first.run_id in f for f in kept)
    everything = inputs.replace(web_visits=spark.read.parquet(*visits), deals=spark.read.parquet(*deals))
    assert _rows(published_fact(spark, more_visits)) == _rows(funnel_facts(everything))


def test_later_part_files_and_changed_whole_loads_are_read(spark, scratch_dir):
    inputs = FunnelInputs.load(spark, data_root("sf0.001"))
    root = tempfile.mkdtemp(dir=scratch_dir)
    halves = {t: getattr(inputs, t).randomSplit([0.5, 0.5], seed=1) for t in ARRIVING}

    def append(name, rows):
        rows.write.mode("append").parquet(f"{root}/{name}.parquet")

    def check():
        now = inputs.replace(**{t: spark.read.parquet(f"{root}/{t}.parquet") for t in (*ARRIVING, *WHOLE_LOADS)})
        want = _rows(funnel_facts(now))
        assert _rows(incremental_fact_refresh(spark, root)) == want
        return want

    for t in WHOLE_LOADS:
        append(t, getattr(inputs, t))
    for t in ARRIVING:
        append(t, halves[t][0])
    first = check()
    for t in ARRIVING:
        append(t, halves[t][1])
    second = check()
    append("spend", inputs.spend.limit(20))
    assert len({frozenset(rows.items()) for rows in (first, second, check())}) == 3


def test_rewritten_files_and_visits_without_a_date(spark, scratch_dir):
    inputs = FunnelInputs.load(spark, data_root("sf0.001"))
    folder, base = tempfile.mkdtemp(dir=scratch_dir), tempfile.mkdtemp(dir=scratch_dir)
    loads = {t: getattr(inputs, t) for t in WHOLE_LOADS}
    some = inputs.web_visits.limit(300)
    undated = some.withColumn("visit_date", F.when(F.hash("visitor_id") % 5 != 0, F.col("visit_date")))
    paths = {t: [f"{folder}/{t}"] for t in ARRIVING}
    for t in ARRIVING:
        (undated if t == "web_visits" else getattr(inputs, t)).write.parquet(paths[t][0])

    def check():
        published = refresh_fact(spark, base, paths, loads)
        now = inputs.replace(**{t: spark.read.parquet(*paths[t]) for t in ARRIVING})
        assert _rows(published_fact(spark, published)) == _rows(funnel_facts(now))

    check()
    inputs.web_visits.limit(900).write.mode("overwrite").parquet(paths["web_visits"][0])
    check()
