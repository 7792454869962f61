"""Steps that work on each user's ratings where they lie, without a shuffle."""

import re
import tempfile
from pathlib import Path

import pytest

from rateloom.operators import backtest, joins
from rateloom.operators import effects as fx
from rateloom.operators.bootstrap import user_errors
from rateloom.operators.history import history_features
from rateloom.plans import modelling, splits
from rateloom.plans.preparation import prepared
from tests.test_plans import plan_of

KEYS = ["item_id", "user_id", "genre"]


@pytest.fixture(scope="module")
def folder(spark):
    scratch = tempfile.mkdtemp(prefix="rateloom-test-")
    spark.range(1500).selectExpr(
        "id % 60 AS user_id", "id div 60 AS item_id", "CAST(1 + id * 13 % 9 AS DOUBLE) / 2 AS rating", "id * 977 % 1500 * 250000 AS ts",
        "timestamp_seconds(id * 250000) AS received_at").write.parquet(f"{scratch}/ratings.parquet")
    spark.range(25).selectExpr("id AS item_id", "concat('Film ', id, ' (1990)') AS title", "if(id % 2 = 0, 'A|B', 'B') AS genres").write.parquet(f"{scratch}/movies.parquet")
    return scratch


@pytest.fixture()
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shuffled_by(df, key: str) -> bool:
    return re.search(rf"hashpartitioning\([^\n]*{key}", plan_of(df)) is not None


def test_training_rows_are_summed_by_user_in_place(spark, folder):
    assert not shuffled_by(prepared(spark, folder).train.groupBy("user_id").count(), "user_id")


def test_effects_of_many_users_are_joined_in_place(spark, folder, no_broadcast):
    prep = prepared(spark, folder)
    grid = fx.fit_effect_grid(prep.train, KEYS, [0.0, 4.5], prep.ws, name="large", broadcast_max_rows=30)
    assert not grid.small["user_id"]
    assert not shuffled_by(fx.with_effects(grid, prep.test), "user_id")


def test_errors_are_added_up_by_user_in_place(spark, folder, no_broadcast):
    prep = prepared(spark, folder)
    grid = fx.fit_effect_grid(prep.train, KEYS, [4.5], prep.ws, name="errors_of", broadcast_max_rows=30)
    scored = fx.with_effects(grid, prep.validation_rows)
    assert not shuffled_by(user_errors(scored, scored["rating"], [fx.prediction(grid, KEYS)]), "user_id")


def test_many_penalties_do_not_make_the_item_table_large(spark, folder, monkeypatch):
    prep = prepared(spark, folder)
    prep.train.count()
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 1000)
    grid = fx.fit_effect_grid(prep.train, KEYS, modelling.GRID, prep.ws, name="penalties")
    assert grid.small["item_id"]
    found = grid.join_effect(grid.tables["item_id"], "item_id", "again").collect()
    assert len(found) > 20 and all(r["b"] == r["again"] for r in found)


def test_leakage_is_counted_without_a_join(spark, folder):
    plan = plan_of(splits.split_leakage_count(spark, folder))
    assert "Join" not in plan and "hashpartitioning" not in plan


def test_backtest_takes_some_years_at_a_time(spark, folder, no_broadcast, monkeypatch):
    prep = prepared(spark, folder)
    whole = backtest.backtest_by_year(prep.dev_rows, KEYS, 4.5, prep.ws).orderBy("rating_year").collect()
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 1000)
    parts = backtest.backtest_by_year(prep.dev_rows, KEYS, 4.5, prep.ws)
    assert not shuffled_by(parts, "item_id") and not shuffled_by(parts, "user_id")
    found = parts.orderBy("rating_year").collect()
    assert len(found) == len(whole) > 5
    for a, b in zip(found, whole):
        assert a[:3] == b[:3] and a["rmse"] == pytest.approx(b["rmse"])


def test_user_history_is_found_in_place(spark, folder):
    prep = prepared(spark, folder)
    current = prep.current
    assert not shuffled_by(history_features(current).select("user_n"), "user_id")
