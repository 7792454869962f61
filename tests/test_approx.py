"""Approximate profiles stay within their stated error of the exact values."""

import pytest

from rateloom.plans import feed
from tests.oracle import data_dir, duck
from rateloom.plans.preparation import CURRENT_SQL, VALID_SQL, with_ctes


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_counts_within_two_percent(spark, scale):
    base = data_dir(scale)
    got = feed.approx_distinct_counts(spark, base).first()
    users, items = duck(base).execute(with_ctes(VALID_SQL, "SELECT count(DISTINCT user_id), count(DISTINCT item_id) FROM valid")).fetchone()
    assert abs(got["users"] - users) <= 0.02 * users
    assert abs(got["items"] - items) <= 0.02 * items


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_activity_quantiles_within_rank_error(spark, scale):
    base = data_dir(scale)
    counts = sorted(r[0] for r in duck(base).execute(
        with_ctes(CURRENT_SQL, "SELECT count(*) FROM current_ratings GROUP BY user_id")).fetchall())
    n = len(counts)
    rows = {r["q"]: r["value"] for r in feed.approx_user_activity_quantiles(spark, base).collect()}
    assert set(rows) == {0.5, 0.9, 0.99}
    for q, value in rows.items():
        positions = [i + 1 for i, c in enumerate(counts) if c == value]
        assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_heavy_hitters(spark, scale):
    base = data_dir(scale)
    exact = dict(duck(base).execute(with_ctes(CURRENT_SQL, """
        SELECT item_id, count(*) / (SELECT count(*) FROM current_ratings) FROM current_ratings GROUP BY item_id""")).fetchall())
    got = {r["item_id"]: r["share"] for r in feed.approx_top_items(spark, base).collect()}
    assert {k for k, v in exact.items() if v >= 0.01} <= set(got)
    assert all(exact[k] >= 0.009 and abs(exact[k] - v) <= 0.001 for k, v in got.items())
