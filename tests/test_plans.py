"""Physical plans: filters reach the scan, no Python functions or cross
products in the core jobs."""

import contextlib
import io

import pytest

from rateloom.operators.feed import valid_ratings
from rateloom.plans import exploration, feed, modelling, splits
from rateloom.sources.tables import read_table
from tests.oracle import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_validity_filter_reaches_the_scan(spark):
    plan = plan_of(valid_ratings(read_table(spark, data_dir("sf0.001"), "ratings")))
    assert "PushedFilters: [IsNotNull(item_id), IsNotNull(rating), IsNotNull(ts)" in plan


def test_projection_is_pruned(spark):
    plan = plan_of(exploration.top_users(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("title" not in s and "genre" not in s for s in scans)


@pytest.mark.parametrize("job", [splits.holdout_coverage_check, splits.split_leakage_count,
                                 exploration.top_items, exploration.missing_counts,
                                 feed.rating_quality_report, feed.item_rating_stats,
                                 modelling.predict_ratings, modelling.model_comparison])
def test_core_plans_stay_in_the_jvm(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word
