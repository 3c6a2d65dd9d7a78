"""Whole jobs on the small tables: the recommendation log, the governed run, and workers without the library."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

import elastica
from elastica.operators import cleaning
from elastica.plans import jobs
from elastica.session import work_path
from tests.samples import sales


def test_recommendation_log_outlives_a_run(spark, small_tables_dir):
    log = work_path(spark, "lasting-log")
    first = jobs.recommendations_job(spark, small_tables_dir, log, "2024-12-31 06:00:00").count()
    assert jobs.recommendations_job(spark, small_tables_dir, log, "2024-12-31 06:00:00").count() == first
    both = jobs.recommendations_job(spark, small_tables_dir, log, "2025-01-01 06:00:00").toPandas()
    assert len(both) == 2 * first and both.recommendation_id.is_unique and both.issued_at.nunique() == 2


def test_series_too_short_to_forecast_are_reported(spark):
    clean = sales(spark, [("long", k, 10.0, 5, None) for k in range(30)] + [("short", k, 10.0, 5, None) for k in range(29)])
    assert {r.series_id for r in cleaning.to_series(clean).collect()} == {"long"}
    failed = cleaning.short_series(clean).collect()
    assert [(r.series_id, r.n_rows, r.status, r.message) for r in failed] == [("short", 29, "failed", "too short: 29 clean rows, at least 30 needed")]


def test_governed_run_publishes_each_priced_series_once(spark, small_tables_dir):
    found = jobs.governed_recommendations_job(spark, small_tables_dir)
    decisions = jobs.price_tomorrow_job(spark, small_tables_dir)
    assert sorted(r.series_id for r in found.collect()) == sorted(r.series_id for r in decisions.collect())
    settled = found.filter("not requires_review and not human_reviewed")
    assert settled.filter(F.col("approved") & (F.col("final_price") == F.col("optimal_price"))).count() == settled.count()
    assert found.filter("requires_review and approved and not human_reviewed").count() == 0


def test_first_job_of_a_session_finds_the_library_in_its_workers(small_tables_dir, scratch):
    """The session starts in another folder, as the workers of a cluster do."""
    script = f"""
import sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(elastica.__file__))!r})
from elastica.session import local_session
from elastica.plans import jobs
print("rows", jobs.recommendation_audit_job(local_session("audit", cores="2"), {small_tables_dir!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert "rows" in done.stdout, done.stderr[-2000:]
