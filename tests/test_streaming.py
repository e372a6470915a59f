"""Streaming and incremental reports equal their batch forms after many micro-batches, late rows and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketlens.operators.ranking import global_row_number
from basketlens.plans import anomalies, quality, sales, views
from basketlens.sources.tables import load_tables
from basketlens.streaming import monthly, queries as streams
from basketlens.streaming.stores import ManualReviewStore
from conftest import odd_folder

TABLES = ("shop_orders", "payments", "shipments")


def _slices(df, k):
    tagged = df.withColumn("_pos", F.monotonically_increasing_id())
    ranked = global_row_number(tagged, [F.col("_pos")], out="_rn", total="_n")
    piece = F.floor((F.col("_rn") - 1) * k / F.col("_n"))
    return [ranked.where(piece == i).drop("_pos", "_rn", "_n") for i in range(k)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _feed(src, folder, parts):
    """Write the given slices as files; payments are written first so some arrive before their orders."""
    for name in ("payments", "shipments", "shop_orders"):
        for i in parts:
            src[name][i].coalesce(1).write.parquet(os.path.join(folder, name, f"part-{i:02d}"))


def _stream_dirs(folder):
    return {name: os.path.join(folder, name, "*") for name in TABLES}


def test_streams_survive_restart_and_late_rows(spark, data_root):
    t = load_tables(spark, odd_folder(data_root))
    src = {name: _slices(t.get(name), 4) for name in TABLES}
    folder = tempfile.mkdtemp(prefix="basketlens-stream-in-")
    root = tempfile.mkdtemp(prefix="basketlens-stream-state-")
    paths = _stream_dirs(folder)
    _feed(src, folder, [0, 1])
    streams.streaming_monthly_kpis(spark, paths, os.path.join(root, "kpi"), max_files_per_trigger=1)
    streams.streaming_manual_review_alerts(spark, paths, os.path.join(root, "alerts"), max_files_per_trigger=1)
    streams.streaming_order_status_counts(spark, paths["shop_orders"], os.path.join(root, "status"), 1)
    streams.streaming_payment_exceptions(spark, paths["payments"], paths["shop_orders"], os.path.join(root, "pay"), 1)
    log = ManualReviewStore(spark, os.path.join(root, "alerts", "store")).log
    first = log().groupBy().agg(F.count("*"), F.sum("change")).first()
    assert first[0] == first[1] > 0
    # Restart every query from its checkpoint after the rest of the input has arrived.
    _feed(src, folder, [2, 3])
    kpis = streams.streaming_monthly_kpis(spark, paths, os.path.join(root, "kpi"), max_files_per_trigger=1)
    alerts = streams.streaming_manual_review_alerts(spark, paths, os.path.join(root, "alerts"), max_files_per_trigger=1)
    status = streams.streaming_order_status_counts(spark, paths["shop_orders"], os.path.join(root, "status"), 1)
    pay = streams.streaming_payment_exceptions(spark, paths["payments"], paths["shop_orders"],
                                               os.path.join(root, "pay"), 1)
    facts = views.order_facts(t.shop_orders, t.payments, t.shipments)
    assert _rows(kpis) == _rows(views.monthly_kpis(facts))
    assert _rows(alerts) == _rows(anomalies.manual_review_orders(
        views.order_quality_flags(t.shop_orders, t.payments, t.shipments)))
    # Alerts of the first run stay in the log; a run without new input adds nothing.
    size = log().count()
    assert size >= first[0]
    streams.streaming_manual_review_alerts(spark, paths, os.path.join(root, "alerts"), max_files_per_trigger=1)
    assert log().count() == size
    assert _rows(status) == _rows(sales.orders_by_status(t.shop_orders))
    assert _rows(pay) == _rows(quality.payment_exceptions(t.payments, t.shop_orders))


def test_signature_stream_matches_batch(spark, data_root):
    t = load_tables(spark, odd_folder(data_root))
    folder = tempfile.mkdtemp(prefix="basketlens-sig-in-")
    for i, part in enumerate(_slices(t.shop_orders, 3)):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
    got = streams.streaming_duplicate_order_signatures(
        spark, os.path.join(folder, "*"), tempfile.mkdtemp(prefix="basketlens-sig-"), 1)
    assert _rows(got) == _rows(anomalies.duplicate_order_signatures(t.shop_orders))


def test_incremental_merge_is_idempotent_and_resumable(spark, data_root):
    t = load_tables(spark, odd_folder(data_root))
    parts = {name: _slices(t.get(name), 4) for name in TABLES}
    batches = [{name: parts[name][i] for name in TABLES} for i in range(4)]
    root = tempfile.mkdtemp(prefix="basketlens-merge-")
    streams.monthly_kpis_incremental_merge(spark, batches[:2], root)
    # A stop after two batches, then a restart that sees all batches again: the first two are skipped.
    final = streams.monthly_kpis_incremental_merge(spark, batches, root)
    want = views.monthly_kpis(views.order_facts(t.shop_orders, t.payments, t.shipments))
    assert _rows(final) == _rows(want)
    again = streams.monthly_kpis_incremental_merge(spark, batches, root)
    assert _rows(again) == _rows(want)


def test_interrupted_attempt_is_never_read(spark, data_root, monkeypatch):
    t = load_tables(spark, odd_folder(data_root))
    parts = {name: _slices(t.get(name), 3) for name in TABLES}
    batches = [{name: parts[name][i] for name in TABLES} for i in range(3)]
    root = tempfile.mkdtemp(prefix="basketlens-merge-crash-")
    streams.monthly_kpis_incremental_merge(spark, batches[:1], root)

    def fail(*_):
        raise RuntimeError("stopped before the batch was marked")

    with monkeypatch.context() as patch:
        patch.setattr(monthly.MonthlyKpiStore, "_mark", fail)
        with pytest.raises(RuntimeError):
            streams.monthly_kpis_incremental_merge(spark, batches, root)
    final = streams.monthly_kpis_incremental_merge(spark, batches, root)
    want = views.monthly_kpis(views.order_facts(t.shop_orders, t.payments, t.shipments))
    assert _rows(final) == _rows(want)


def test_merged_runs_hold_every_row_once(spark, data_root, monkeypatch):
    """Runs are merged twice over, while payments come before their orders."""
    monkeypatch.setattr(monthly, "FAN", 2)
    t = load_tables(spark, odd_folder(data_root))
    parts = {name: _slices(t.get(name), 4) for name in TABLES}
    none = {name: t.get(name).limit(0) for name in TABLES}
    batches = [none | {"payments": parts["payments"][3]}] + [
        {name: parts[name][i] if (name, i) != ("payments", 3) else none[name] for name in TABLES} for i in range(4)]
    root = tempfile.mkdtemp(prefix="basketlens-merge-runs-")
    final = streams.monthly_kpis_incremental_merge(spark, batches, root)
    assert _rows(final) == _rows(views.monthly_kpis(views.order_facts(t.shop_orders, t.payments, t.shipments)))
    assert [m.level for m in monthly.live_runs(monthly.MonthlyKpiStore(spark, root)._marks())] == [0, 2]


def test_lookup_ranges_leave_out_the_gaps(spark):
    ids = spark.createDataFrame([(i,) for i in (5, 6, 900, -(2**62), 2**62)], "order_id long")
    kept = spark.createDataFrame([(i,) for i in (5, 900, 2**62, 2**61, -7)], "order_id long").where(monthly.id_ranges(ids))
    assert sorted(r[0] for r in kept.collect()) == [5, 900, 2**62]


def test_history_in_parts_of_consecutive_rows(spark, data_root):
    folder = odd_folder(data_root)
    parts = streams.parts_in_file_order(spark, folder, 3)
    for name in TABLES:
        whole = load_tables(spark, folder).get(name).collect()
        assert [r for p in parts for r in p[name].collect()] == whole


def test_parts_of_large_tables_are_not_shuffled(spark, data_root):
    """However large the tables are, their rows stay in place when they are cut into parts."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = streams.parts_in_file_order(spark, odd_folder(data_root), 2)[0]["payments"]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
