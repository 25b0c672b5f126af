"""A refresh agrees with its inputs, and damage to what it stored is reported."""

from __future__ import annotations

import pytest
from cartwise.plans import jobs, reconciliation
from cartwise.sources import sinks
from tests.conftest import data

CHECKS = {"line_rows", "catalog_rows", "promo_rows", "households", "spend", "segmented_households", "category_shoppers", "coupon_lines"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_refresh_agrees_with_its_inputs(spark, scratch, folder):
    report = reconciliation.refresh_reconciliation(spark, data(folder), scratch)
    assert {r.check for r in report.collect()} == CHECKS and report.where("NOT passed OR expected = 0").count() == 0
    assert report.dtypes == [("check", "string"), ("expected", "decimal(38,2)"), ("actual", "decimal(38,2)"), ("passed", "boolean")]


def test_damage_is_reported(spark, scratch):
    folder = data("sf0.001")
    jobs.nightly_refresh(spark, folder, scratch, run_id="first")
    first = jobs.last_refresh(spark, scratch)
    damaged = jobs.read_refreshed(spark, scratch, "rfm_table").limit(5)
    # Another version of a table doesn't count until a refresh names it.
    sinks.publish_table(damaged, scratch, "rfm_table")
    assert reconciliation.reconcile(spark, folder, scratch).where("passed").count() == len(CHECKS)
    changed = first | {"tables": first["tables"] | {"rfm_table": sinks.published_folder(spark, scratch, "rfm_table").removeprefix(f"{scratch}/")}}
    sinks.write_text_file(spark, f"{scratch}/{jobs.REFRESHED}", jobs.json.dumps(changed))
    with pytest.raises(reconciliation.RefreshMismatch, match="households"):
        reconciliation.reconcile(spark, folder, scratch)
    stored = {r.check: r.passed for r in sinks.read_published(spark, scratch, "refresh_reconciliation").collect()}
    assert {check for check, passed in stored.items() if not passed} == {"households", "spend"}


def test_readers_keep_to_one_complete_refresh(spark, scratch, monkeypatch):
    folder = data("sf0.001")
    jobs.nightly_refresh(spark, folder, scratch, run_id="first")
    before = jobs.last_refresh(spark, scratch)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs.clustering, "segment_households", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.nightly_refresh(spark, data("odd"), scratch, run_id="second")
    assert jobs.last_refresh(spark, scratch) == before
    assert reconciliation.reconcile(spark, folder, scratch).where("NOT passed").count() == 0
