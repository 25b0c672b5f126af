"""Every report against its long-hand reference SQL run in DuckDB, on the
clean small tables and on the odd copy with NULLs and repeated keys."""

from __future__ import annotations

import pytest

from cartwise.plans import queries
from cartwise.plans.sql import available, reference_sql
from tests.compare import diff, duck
from tests.conftest import data

# Reference queries whose Spark side is a job or stream, tested elsewhere.
NOT_REPORTS = {"ingest_basket_lines", "ingest_product_catalog", "ingest_promo_calendar", "stream_resent_line_dedup"}
REPORTS = [n for n in available() if n not in NOT_REPORTS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, name, folder):
    path = data(folder)
    got = getattr(queries, name)(spark, path).collect()
    want = duck(path).execute(reference_sql(name)).fetchall()
    assert diff(got, want) == ""


def test_every_reference_has_a_query():
    assert all(hasattr(queries, n) for n in REPORTS)


def test_lateness_does_not_depend_on_session_time_zone(spark):
    path = data("odd")
    want = duck(path).execute(reference_sql("late_line_monitor")).fetchall()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = queries.late_line_monitor(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert diff(got, want) == ""
