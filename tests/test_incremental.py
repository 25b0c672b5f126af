"""Streaming jobs and the incremental summary: results equal a full batch
rebuild after restarts, late lines and re-sent copies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwise.operators import brands, households
from cartwise.operators.cleaning import drop_nonpositive_sales
from cartwise.operators.quality import late_line_monitor
from cartwise.plans import upsert
from cartwise.sources.readers import Tables
from cartwise.streaming import jobs as stream
from tests.compare import diff
from tests.conftest import data


def _land(lines, feed, parts, start=0):
    """Write `lines` as `parts` load-ordered files under `feed`."""
    bounds = lines.agg(F.percentile_approx("loaded_at", [i / parts for i in range(1, parts)], 1000)).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        part = lines
        if edges[i] is not None:
            part = part.where(F.col("loaded_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("loaded_at") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{feed}/load_{start + i:04d}")


def _halves(lines):
    mid = lines.agg(F.percentile_approx("loaded_at", 0.5, 1000)).first()[0]
    return lines.where(F.col("loaded_at") <= mid), lines.where(F.col("loaded_at") > mid)


def test_streams_survive_a_restart(spark, scratch):
    t = Tables(spark, data("odd"))
    lines, catalog = t.lines, t.catalog
    first, second = _halves(lines)
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    _land(first, feed, 2)
    runs = {
        "ingest": lambda: stream.stream_line_ingest(spark, f"{feed}/load_*", f"{out}/ingest", max_files=1),
        "totals": lambda: stream.stream_household_totals(spark, f"{feed}/load_*", f"{out}/totals", max_files=1),
        "influence": lambda: stream.stream_daily_coupon_influence(spark, f"{feed}/load_*", catalog, f"{out}/influence", max_files=1),
        "weekly": lambda: stream.stream_weekly_category_sales(spark, f"{feed}/load_*", catalog, f"{out}/weekly", max_files=1),
        "dedup": lambda: stream.stream_resent_line_dedup(spark, f"{feed}/load_*", f"{out}/dedup", max_files=1),
        "late": lambda: stream.stream_late_line_monitor(spark, f"{feed}/load_*", f"{out}/late", max_files=1),
    }
    for run in runs.values():
        run().collect()
    # The job stops; more of the feed lands; the same jobs start again.
    _land(second, feed, 2, start=2)
    got = {name: run().collect() for name, run in runs.items()}
    assert diff(got["ingest"], drop_nonpositive_sales(lines).collect()) == ""
    assert diff(got["totals"], households.household_totals(lines).collect()) == ""
    assert diff(got["influence"], brands.coupon_influence(lines, catalog).collect()) == ""
    assert diff(got["weekly"], brands.weekly_category_sales(lines, catalog).collect()) == ""
    assert diff(got["late"], late_line_monitor(lines).collect()) == ""
    key = [c for c in lines.columns if c != "loaded_at"]
    first_copies = lines.groupBy(*key).agg(F.min("loaded_at").alias("loaded_at")).select(*lines.columns)
    assert diff(got["dedup"], first_copies.collect()) == ""


def test_resent_copies_in_later_batches_are_dropped(spark, scratch):
    lines = Tables(spark, data("sf0.001")).lines.limit(50)
    feed = f"{scratch}/feed"
    lines.coalesce(1).write.parquet(f"{feed}/load_0000")
    # Made up for the test: the feed re-sends every line a day later.
    lines.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY")).coalesce(1).write.parquet(f"{feed}/load_0001")
    got = stream.stream_resent_line_dedup(spark, f"{feed}/load_*", f"{scratch}/out", max_files=1).collect()
    key = [c for c in lines.columns if c != "loaded_at"]
    want = lines.groupBy(*key).agg(F.min("loaded_at").alias("loaded_at")).select(*lines.columns).collect()
    assert diff(got, want) == ""


def test_upsert_equals_full_rebuild_and_restarts_cleanly(spark, scratch):
    lines = Tables(spark, data("odd")).lines
    store = f"{scratch}/store"
    cutoffs = upsert.load_cutoffs(lines, 3)
    upsert.upsert_run(spark, lines, store, cutoffs[0])
    # A run that stops before committing leaves its run folders behind.
    run, *_ = upsert.last_commit(spark, store)
    delta = lines.where(F.col("loaded_at") > cutoffs[0]).limit(10)
    delta.select("household", "day").write.mode("overwrite").parquet(f"{store}/days/run={run + 1}")
    for cutoff in cutoffs[1:]:
        upsert.upsert_run(spark, lines, store, cutoff)
    summary = upsert.upsert_run(spark, lines, store, cutoffs[-1])
    assert upsert.last_commit(spark, store)[0] == len(cutoffs)
    assert diff(summary.collect(), households.household_summary(lines).collect()) == ""
    later = cutoffs[-1] + dt.timedelta(days=1)
    unchanged = upsert.upsert_run(spark, lines, store, later)
    assert diff(unchanged.collect(), summary.collect()) == ""


def test_upsert_recovers_from_a_stop_after_each_write(spark, scratch, monkeypatch):
    lines = Tables(spark, data("odd")).lines
    first, last = upsert.load_cutoffs(lines, 2)
    upsert.upsert_run(spark, lines, scratch, first)
    for writer in ("publish_table", "published_folder", "write_text_file"):

        def stop(*args, _write=getattr(upsert, writer), **kwargs):
            _write(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(upsert, writer, stop)
            upsert.upsert_run(spark, lines, scratch, last)
        assert upsert.last_commit(spark, scratch)[0] == 1
    summary = upsert.upsert_run(spark, lines, scratch, last)
    assert diff(summary.collect(), households.household_summary(lines).collect()) == ""


def test_continuous_mode_returns_running_queries(spark, scratch):
    lines = Tables(spark, data("sf0.001")).lines
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    _land(lines, feed, 2)
    running = stream.stream_household_totals(spark, f"{feed}/load_*", out, available_now=False)
    try:
        for q in running:
            q.processAllAvailable()
    finally:
        for q in running:
            q.stop()
    got = stream.household_totals_table(spark, out).collect()
    assert diff(got, households.household_totals(lines).collect()) == ""
