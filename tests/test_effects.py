"""Additive effects on a hand-worked example, and the laws of the fitter."""

import math

import pytest
from pyspark.sql import functions as F

from rateloom.operators import effects as fx
from rateloom.operators.staging import Workspace
from rateloom.plans.preparation import Preparation
from tests.oracle import data_dir

SCHEMA = "user_id bigint, item_id bigint, genre string, rating_year int, rating double"
TRAIN = [(1, 10, "A", 2000, 5.0), (1, 20, "B", 2000, 3.0), (2, 10, "A", 2001, 4.0),
         (2, 30, "B", 2001, 2.0), (3, 20, "B", 2000, 4.0), (3, 10, "A", 2001, 3.0)]
TEST = [(1, 30, "B", 2001, 3.0), (2, 20, "B", 2000, 3.5)]
KEYS = ["item_id", "user_id", "genre", "rating_year"]


@pytest.fixture()
def fitted(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    grid = fx.fit_effect_grid(train, KEYS, [0.0, 1.0], Workspace(spark, "test-effects"))
    return grid


def effects_of(grid, key, index):
    return {r[key]: r["b"] for r in grid.effect_table(key, index).collect()}


def test_mean_and_plain_effects(fitted):
    assert fitted.mu == pytest.approx(3.5)
    assert effects_of(fitted, "item_id", 0) == pytest.approx({10: 0.5, 20: 0.0, 30: -1.5})
    assert effects_of(fitted, "user_id", 0) == pytest.approx({1: 0.25, 2: 0.0, 3: -0.25})
    assert effects_of(fitted, "genre", 0) == pytest.approx({"A": 0.0, "B": 0.0})
    assert effects_of(fitted, "rating_year", 0) == pytest.approx({2000: 0.25, 2001: -0.25})


def test_shrunken_effects(fitted):
    assert effects_of(fitted, "item_id", 1) == pytest.approx({10: 3 / 8, 20: 0.0, 30: -3 / 4})
    assert effects_of(fitted, "user_id", 1) == pytest.approx({1: 5 / 24, 2: -5 / 24, 3: -1 / 8})
    assert effects_of(fitted, "genre", 1) == pytest.approx({"A": 1 / 8, "B": -5 / 32})


def score(spark, grid, keys, index, unseen, rows=TEST):
    test = fx.with_effects(grid, spark.createDataFrame(rows, SCHEMA))
    pred = fx.prediction(grid, keys, index, unseen)
    out = test.agg(fx.rmse(F.col("rating"), pred).alias("rmse"),
                   F.collect_list(F.struct("user_id", pred.alias("p"))).alias("preds")).first()
    return out["rmse"], {r["user_id"]: r["p"] for r in out["preds"]}


def test_ladder_errors(spark, fitted):
    expected = [0.353553, 0.707107, 0.530330, 0.530330, 0.728869]
    for j, want in enumerate(expected):
        got, _ = score(spark, fitted, KEYS[:j], 0, "null")
        assert got == pytest.approx(want, abs=1e-6)
    _, preds = score(spark, fitted, KEYS, 0, "null")
    assert preds == pytest.approx({1: 2.0, 2: 15 / 4})


def test_regularised_predictions(spark, fitted):
    got, preds = score(spark, fitted, KEYS[:3], 1, "zero")
    assert preds == pytest.approx({1: 269 / 96, 2: 301 / 96})
    assert got == pytest.approx(0.293336, abs=1e-6)


def test_unseen_values(spark, fitted):
    rows = [(9, 30, "C", 2001, 3.0)]  # unseen user and genre
    rmse_null, preds_null = score(spark, fitted, KEYS[:3], 0, "null", rows)
    assert rmse_null is None and preds_null[9] is None
    _, preds_zero = score(spark, fitted, KEYS[:3], 1, "zero", rows)
    assert preds_zero[9] == pytest.approx(3.5 - 3 / 4)


def test_null_genre_is_its_own_value(spark):
    rows = [(1, 10, None, 2000, 5.0), (2, 10, None, 2000, 3.0), (3, 10, "A", 2000, 1.0)]
    grid = fx.fit_effect_grid(spark.createDataFrame(rows, SCHEMA), ["item_id", "genre"], [0.0],
                              Workspace(spark, "test-effects"))
    genre = effects_of(grid, "genre", 0)
    assert genre == pytest.approx({None: 1.0, "A": -2.0})
    scored = fx.with_effects(grid, spark.createDataFrame([(5, 10, None, 2000, 4.0)], SCHEMA))
    assert scored.select(fx.prediction(grid, ["item_id", "genre"], 0, "null")).first()[0] == pytest.approx(4.0)


def test_penalty_grid_equals_separate_fits(spark):
    train = Preparation(spark, data_dir("sf0.001")).train
    ws = Workspace(spark, "test-effects")
    keys = KEYS[:3]
    together = fx.fit_effect_grid(train, keys, [1.0, 4.5], ws, name="together")
    for index, lam in enumerate([1.0, 4.5]):
        alone = fx.fit_effect_grid(train, keys, [lam], ws, name=f"alone{index}")
        for key in keys:
            a = effects_of(together, key, index)
            b = effects_of(alone, key, 0)
            assert a.keys() == b.keys()
            assert all(math.isclose(a[k], b[k], abs_tol=1e-9) for k in a)


def test_joint_small_keys_equal_sequential_fit(spark):
    train = Preparation(spark, data_dir("sf0.001")).train
    ws = Workspace(spark, "test-effects")
    joint = fx.fit_effect_grid(train, KEYS, [0.0, 2.0], ws, name="joint")
    plain = fx.fit_effect_grid(train, KEYS, [0.0, 2.0], ws, low_cardinality=(), name="plain")
    for index in (0, 1):
        for key in KEYS:
            a = effects_of(joint, key, index)
            b = effects_of(plain, key, index)
            assert a.keys() == b.keys()
            assert all(math.isclose(a[k], b[k], abs_tol=1e-9) for k in a)


def test_effect_law_weighted_sum(spark):
    train = Preparation(spark, data_dir("sf0.001")).train
    grid = fx.fit_effect_grid(train, ["item_id"], [0.0], Workspace(spark, "test-effects"))
    total = grid.effect_table("item_id").agg(F.sum(F.col("b") * F.col("n"))).first()[0]
    resid = train.agg(F.sum(F.col("rating") - F.lit(grid.mu))).first()[0]
    assert total == pytest.approx(resid, abs=1e-6)


def test_saved_model_round_trip(spark, fitted, scratch):
    path = fx.save_grid(fitted, f"{scratch}/model", KEYS[:3], index=1)
    model = fx.load_grid(spark, path)
    assert model.mu == pytest.approx(3.5) and model.lams == [1.0] and model.keys == KEYS[:3]
    for key in KEYS[:3]:
        assert effects_of(model, key, 0) == pytest.approx(effects_of(fitted, key, 1))


def test_large_user_table_path_equals_broadcast_path(spark):
    train = Preparation(spark, data_dir("sf0.001")).train
    ws = Workspace(spark, "test-effects")
    small = fx.fit_effect_grid(train, KEYS, [0.0, 3.0], ws, name="broadcast")
    large = fx.fit_effect_grid(train, KEYS, [0.0, 3.0], ws, name="shuffled", broadcast_max_rows=0)
    assert not any(large.small.values())
    for index in (0, 1):
        for key in KEYS:
            a = effects_of(small, key, index)
            b = effects_of(large, key, index)
            assert a.keys() == b.keys()
            assert all(math.isclose(a[k], b[k], abs_tol=1e-9) for k in a)
