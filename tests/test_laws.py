"""Laws of the preparation and model jobs on the shipped tables."""

import math

import pytest
from pyspark.sql import functions as F

from rateloom.operators import effects as fx
from rateloom.plans import exploration, modelling, splits
from rateloom.plans.preparation import prepared
from tests.oracle import data_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_holdout_is_a_warm_partition(spark, scale):
    base = data_dir(scale)
    p = prepared(spark, base)
    split = p.split
    assert split.count() == p.enriched.count()
    assert split.select("user_id", "item_id").distinct().count() == split.count()
    check = splits.holdout_coverage_check(spark, base).first()
    assert check["cold_users"] == 0 and check["cold_items"] == 0
    assert check["dev_rows"] + check["validation_rows"] == split.count()


@pytest.mark.parametrize("scale", SCALES)
def test_clean_rows_cover_every_rating(spark, scale):
    p = prepared(spark, data_dir(scale))
    per_rating = p.cleaned.groupBy("user_id", "item_id").count()
    assert per_rating.count() == p.split.count()


@pytest.mark.parametrize("scale", SCALES)
def test_train_test_partition(spark, scale):
    p = prepared(spark, data_dir(scale))
    assert p.inner.count() == p.cleaned_dev.count()
    test = p.test
    train_users = p.train.select("user_id").distinct()
    train_items = p.train.select("item_id").distinct()
    assert test.join(train_users, "user_id", "left_anti").count() == 0
    assert test.join(train_items, "item_id", "left_anti").count() == 0
    lf = p.leak_free_inner
    both = lf.groupBy("user_id", "item_id").agg(F.countDistinct("role").alias("roles"))
    assert both.where("roles > 1").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_zero_penalty_equals_plain_effects(spark, scale):
    m = modelling.fitted_model(spark, data_dir(scale))
    alone = fx.fit_effect_grid(m.prep.train, modelling.REGULARIZED_KEYS, [0.0], m.ws, name="zero_penalty")
    for key in modelling.REGULARIZED_KEYS:
        a = {r[key]: r["b"] for r in alone.effect_table(key).collect()}
        b = {r[key]: r["b"] for r in m.grid.effect_table(key, m.grid.index(0.0)).collect()}
        assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], abs_tol=1e-9) for k in a)


@pytest.mark.parametrize("scale", SCALES)
def test_histograms_count_every_key(spark, scale):
    base = data_dir(scale)
    items = exploration.ratings_per_item(spark, base).count()
    users = exploration.ratings_per_user(spark, base).count()
    assert exploration.item_activity_histogram(spark, base).agg(F.sum("items")).first()[0] == items
    assert exploration.user_activity_histogram(spark, base).agg(F.sum("users")).first()[0] == users


@pytest.mark.parametrize("scale", SCALES)
def test_model_comparison_repeats_the_single_jobs(spark, scale):
    base = data_dir(scale)
    table = {r["method"]: r["rmse"] for r in modelling.model_comparison(spark, base).collect()}
    assert table["just the avg"] == pytest.approx(modelling.mean_model(spark, base).first()["rmse"])
    assert table["validation"] == pytest.approx(modelling.validation_rmse(spark, base).first()["rmse"])
    best = modelling.best_lambda(spark, base).first()
    sweep = {r["lambda"]: r["rmse"] for r in modelling.lambda_sweep(spark, base).collect()}
    assert best["rmse"] == min(v for v in sweep.values() if v is not None)
    assert table["regularization"] == pytest.approx(sweep[4.5])
