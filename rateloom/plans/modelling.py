"""Rating models: fitting, scoring, penalty tuning and the final comparison.

A job that asks for one model fits only the effects and the penalty of that
model. The reports that compare models share one fit: the effects of item,
user, genre and rating year for penalty 0 (the unregularised ladder) and for
every penalty of the tuning grid at once, each effect table holding one value
per penalty. Test and validation rows are then scored in a single pass that
yields every error of the report.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.operators import effects as fx
from rateloom.operators.bootstrap import drawn_errors, intervals, user_errors
from rateloom.operators.catalogue import explode_genres
from rateloom.operators.joint_effects import fit_joint_effects
from rateloom.operators.joins import lookup
from rateloom.plans.preparation import INNER_SQL, Preparation, prepared, with_ctes

MODEL_KEYS = ["item_id", "user_id", "genre", "rating_year"]
REGULARIZED_KEYS = MODEL_KEYS[:3]
# Penalties tried when tuning: 1 to 8 in steps of 0.5.
LAMBDA_GRID = [1.0 + 0.5 * i for i in range(15)]
# The fixed penalty of the final model; best_lambda reports the tuned one
# alongside it without replacing it.
FINAL_LAMBDA = 4.5
GRID = [0.0] + LAMBDA_GRID

# Method names of the comparison table, in step order.
LADDER_METHODS = ["just the avg", "movie_eff", "user_eff", "genre_eff", "timestamp_eff"]


class Modelling:
    """Fitted grid and scores for one input folder, computed once."""

    def __init__(self, spark: SparkSession, base_dir: str, prep: Preparation | None = None):
        self.prep = prep or prepared(spark, base_dir)
        self.ws = self.prep.ws
        self.fits: list[fx.EffectGrid] = []

    @property
    def grid(self) -> fx.EffectGrid:
        """Every key at every penalty of the reports."""
        return self.fit(MODEL_KEYS, GRID)

    def fit(self, keys: list[str], lams: list[float]) -> fx.EffectGrid:
        """A model that has ``keys``, in order, at the penalties ``lams``. One that
        is fitted already is taken, also if it has further keys or penalties."""
        for grid in self.fits:
            if grid.keys[:len(keys)] == keys and set(lams) <= set(grid.lams):
                return grid
        if keys:
            grid = fx.fit_effect_grid(self.prep.train, keys, lams, self.ws, name=self.ws.unique("effects"))
        else:
            mean = self.prep.train.agg(F.avg("rating")).first()[0]
            grid = fx.EffectGrid(mu=math.nan if mean is None else mean, lams=lams, keys=[])
        self.fits.append(grid)
        return grid

    @cached_property
    def summary(self) -> DataFrame:
        """Per role ('test', 'validation'): every error of the report."""
        g = self.grid
        i0 = g.index(0.0)
        aggs = [fx.rmse(F.col("rating"), fx.prediction(g, MODEL_KEYS[:j], i0, "null")).alias(f"ladder{j}")
                for j in range(len(MODEL_KEYS) + 1)]
        aggs += [fx.rmse(F.col("rating"), fx.prediction(g, REGULARIZED_KEYS, g.index(lam), "zero"))
                 .alias(f"reg{k}") for k, lam in enumerate(LAMBDA_GRID)]
        # a role without rows still has its errors, all NULL
        found = [fx.with_effects(g, rows.select(*MODEL_KEYS, "rating")).agg(*aggs).select(F.lit(role).alias("role"), "*")
                 for role, rows in (("test", self.prep.test), ("validation", self.prep.validation_rows))]
        return self.ws.table("errors", found[0].unionByName(found[1]))

    def error(self, rows: DataFrame, keys: list[str], lam: float, unseen: str) -> DataFrame:
        """The error on ``rows`` of the model with ``keys`` at one penalty."""
        grid = self.fit(keys, [lam])
        scored = fx.with_effects(grid, rows.select(*keys, "rating"), keys)
        return scored.agg(fx.rmse(F.col("rating"), fx.prediction(grid, keys, grid.index(lam), unseen)).alias("rmse"))


def fitted_model(spark, base_dir) -> Modelling:
    """The fitted model of the session's preparation of ``base_dir``."""
    prep = prepared(spark, base_dir)
    model = getattr(prep, "modelling", None)
    if model is None:
        model = prep.modelling = Modelling(spark, base_dir, prep)
    return model


def global_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean training rating (each genre row counts) and the number of rows."""
    return prepared(spark, base_dir).train.agg(F.avg("rating").alias("mu"), F.count("*").alias("rows"))


def fitted_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unregularised effects of item, user, genre and rating year."""
    grid = fitted_model(spark, base_dir).fit(MODEL_KEYS, [0.0])
    return fx.effect_report(grid, grid.index(0.0))


def _ladder(spark, base_dir, step: int) -> DataFrame:
    m = fitted_model(spark, base_dir)
    return m.error(m.prep.test, MODEL_KEYS[:step], 0.0, "null").select(F.lit(LADDER_METHODS[step]).alias("method"), "rmse")


def mean_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error of predicting the training mean."""
    return _ladder(spark, base_dir, 0)


def item_effect_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error of mean plus item effect (NULL if an item is unseen)."""
    return _ladder(spark, base_dir, 1)


def user_effect_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error of mean plus item and user effects."""
    return _ladder(spark, base_dir, 2)


def genre_effect_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error of mean plus item, user and genre effects."""
    return _ladder(spark, base_dir, 3)


def year_effect_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error of mean plus item, user, genre and rating-year effects."""
    return _ladder(spark, base_dir, 4)


def save_final_model(m: Modelling, lam: float = FINAL_LAMBDA) -> str:
    """Write the final model (mu, the penalty and the item, user and genre
    effect tables) to the run folder and return its path."""
    path = m.ws.path(m.ws.unique("final_model"))
    grid = m.fit(REGULARIZED_KEYS, [lam])
    return fx.save_grid(grid, path, REGULARIZED_KEYS, grid.index(lam))


def regularized_effects(spark: SparkSession, base_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Shrunken item, user and genre effects at the final penalty, written as
    the saved model and reported from it."""
    m = fitted_model(spark, base_dir)
    model = fx.load_grid(spark, save_final_model(m, lam))
    return fx.effect_report(model)


def predict_ratings(spark: SparkSession, base_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Regularised prediction for every test row; unseen values count 0."""
    m = fitted_model(spark, base_dir)
    grid = m.fit(REGULARIZED_KEYS, [lam])
    scored = fx.with_effects(grid, m.prep.test.select(*REGULARIZED_KEYS, "rating"), REGULARIZED_KEYS)
    pred = fx.prediction(grid, REGULARIZED_KEYS, grid.index(lam), "zero")
    return scored.select("user_id", "item_id", "genre", "rating", pred.alias("pred"))


def lambda_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error of the regularised model for each penalty 1, 1.5, .., 8."""
    m = fitted_model(spark, base_dir)
    test = m.summary.where(F.col("role") == "test")
    pairs = F.array(*[F.struct(F.lit(lam).alias("lambda"), F.col(f"reg{k}").alias("rmse"))
                      for k, lam in enumerate(LAMBDA_GRID)])
    return test.select(F.inline(pairs))


def best_lambda(spark: SparkSession, base_dir: str) -> DataFrame:
    """The penalty with the lowest test error (smallest on ties)."""
    sweep = lambda_sweep(spark, base_dir).where(F.col("rmse").isNotNull())
    return sweep.orderBy("rmse", "lambda").limit(1)


def validation_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the final model, fitted on train rows only, on validation."""
    m = fitted_model(spark, base_dir)
    return m.error(m.prep.validation_rows, REGULARIZED_KEYS, FINAL_LAMBDA, "zero").select(F.lit("validation").alias("method"), "rmse")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole modelling job: from the rating feed to the seven-row table of
    every model's error, ending with the validation score."""
    m = fitted_model(spark, base_dir)
    k = LAMBDA_GRID.index(FINAL_LAMBDA)
    s = m.summary
    rows = [F.struct(F.lit(j + 1).alias("step"), F.lit(LADDER_METHODS[j]).alias("method"),
                     F.col(f"ladder{j}").alias("rmse")) for j in range(len(LADDER_METHODS))]
    test = s.where(F.col("role") == "test").select(F.inline(F.array(
        *rows, F.struct(F.lit(6).alias("step"), F.lit("regularization").alias("method"),
                        F.col(f"reg{k}").alias("rmse")))))
    val = s.where(F.col("role") == "validation").select(
        F.lit(7).alias("step"), F.lit("validation").alias("method"), F.col(f"reg{k}").alias("rmse"))
    out = test.unionByName(val).select(F.col("step").cast("int"), "method", "rmse")
    return m.ws.table(m.ws.unique("results"), out)


def score_ratings(model: fx.EffectGrid, ratings: DataFrame, movies: DataFrame, index: int = 0) -> DataFrame:
    """Score new (user_id, item_id, rating, ts) rows with a saved model: one
    row per rating and genre token of its item (NULL genre when the item is
    unknown); a missing effect counts 0."""
    tokens = explode_genres(movies).select("item_id", "genre")
    rows = lookup(ratings, tokens, ["item_id"], "left")
    scored = fx.with_effects(model, rows)
    pred = fx.prediction(model, model.keys, index, "zero")
    return scored.select("user_id", "item_id", "rating", "ts", "genre", pred.alias("pred"))


LADDER_MODEL_SQL = INNER_SQL + """,
train AS (SELECT * FROM inner_split WHERE role = 'train'),
test AS (SELECT * FROM inner_split WHERE role = 'test'),
mu AS (SELECT avg(rating) AS mu, count(*) AS rows FROM train),
b_i AS (SELECT item_id, avg(rating - mu) AS b, count(*) AS n FROM train, mu GROUP BY item_id),
b_u AS (SELECT user_id, avg(rating - mu - b_i.b) AS b, count(*) AS n
        FROM train JOIN b_i USING (item_id), mu GROUP BY user_id),
b_g AS (SELECT genre, avg(rating - mu - b_i.b - b_u.b) AS b, count(*) AS n
        FROM train JOIN b_i USING (item_id) JOIN b_u USING (user_id), mu GROUP BY genre),
b_y AS (SELECT rating_year, avg(rating - mu - b_i.b - b_u.b - b_g.b) AS b, count(*) AS n
        FROM train t JOIN b_i USING (item_id) JOIN b_u USING (user_id)
             JOIN b_g ON t.genre IS NOT DISTINCT FROM b_g.genre, mu GROUP BY rating_year),
preds AS (
  SELECT t.rating, mu.mu AS p0, mu.mu + i.b AS p1, mu.mu + i.b + u.b AS p2,
         mu.mu + i.b + u.b + g.b AS p3, mu.mu + i.b + u.b + g.b + y.b AS p4
  FROM test t CROSS JOIN mu
  LEFT JOIN b_i i ON t.item_id = i.item_id LEFT JOIN b_u u ON t.user_id = u.user_id
  LEFT JOIN b_g g ON t.genre IS NOT DISTINCT FROM g.genre LEFT JOIN b_y y ON t.rating_year = y.rating_year)"""


def _rmse_sql(p: str) -> str:
    return f"CASE WHEN count({p}) = count(*) THEN sqrt(avg((rating - {p}) * (rating - {p}))) END"


GLOBAL_MEAN_SQL = with_ctes(LADDER_MODEL_SQL, "SELECT mu, rows FROM mu")

FITTED_EFFECTS_SQL = with_ctes(LADDER_MODEL_SQL, """
SELECT 'item' AS effect, CAST(item_id AS VARCHAR) AS key_value, b, n FROM b_i UNION ALL
SELECT 'user', CAST(user_id AS VARCHAR), b, n FROM b_u UNION ALL
SELECT 'genre', genre, b, n FROM b_g UNION ALL
SELECT 'year', CAST(rating_year AS VARCHAR), b, n FROM b_y""")

MEAN_MODEL_SQL = with_ctes(LADDER_MODEL_SQL, f"SELECT 'just the avg' AS method, {_rmse_sql('p0')} AS rmse FROM preds")
ITEM_EFFECT_MODEL_SQL = with_ctes(LADDER_MODEL_SQL, f"SELECT 'movie_eff' AS method, {_rmse_sql('p1')} AS rmse FROM preds")
USER_EFFECT_MODEL_SQL = with_ctes(LADDER_MODEL_SQL, f"SELECT 'user_eff' AS method, {_rmse_sql('p2')} AS rmse FROM preds")
GENRE_EFFECT_MODEL_SQL = with_ctes(LADDER_MODEL_SQL, f"SELECT 'genre_eff' AS method, {_rmse_sql('p3')} AS rmse FROM preds")
YEAR_EFFECT_MODEL_SQL = with_ctes(LADDER_MODEL_SQL, f"SELECT 'timestamp_eff' AS method, {_rmse_sql('p4')} AS rmse FROM preds")


def _regularized_sql(lam_source: str) -> str:
    """Shrunken effects per penalty ``lam`` of ``lam_source`` and the
    regularised predictions of test and cleaned validation rows."""
    return f""",
lams AS ({lam_source}),
r_i AS (SELECT lam, item_id, sum(rating - mu) / (count(*) + lam) AS b, count(*) AS n
        FROM train, mu, lams GROUP BY lam, item_id),
r_u AS (SELECT t.lam, user_id, sum(rating - mu - r_i.b) / (count(*) + t.lam) AS b, count(*) AS n
        FROM (SELECT * FROM train, lams) t JOIN r_i ON t.item_id = r_i.item_id AND t.lam = r_i.lam, mu
        GROUP BY t.lam, user_id),
r_g AS (SELECT t.lam, genre, sum(rating - mu - r_i.b - r_u.b) / (count(*) + t.lam) AS b, count(*) AS n
        FROM (SELECT * FROM train, lams) t
             JOIN r_i ON t.item_id = r_i.item_id AND t.lam = r_i.lam
             JOIN r_u ON t.user_id = r_u.user_id AND t.lam = r_u.lam, mu
        GROUP BY t.lam, genre),
scored AS (
  SELECT l.lam, x.role, x.user_id, x.item_id, x.genre, x.rating,
         mu.mu + coalesce(i.b, 0) + coalesce(u.b, 0) + coalesce(g.b, 0) AS pred
  FROM (SELECT user_id, item_id, genre, rating, 'test' AS role FROM test
        UNION ALL
        SELECT user_id, item_id, genre, rating, 'validation' FROM cleaned WHERE split = 'validation') x
       CROSS JOIN lams l CROSS JOIN mu
       LEFT JOIN r_i i ON x.item_id = i.item_id AND l.lam = i.lam
       LEFT JOIN r_u u ON x.user_id = u.user_id AND l.lam = u.lam
       LEFT JOIN r_g g ON x.genre IS NOT DISTINCT FROM g.genre AND l.lam = g.lam)"""


FINAL_MODEL_SQL = LADDER_MODEL_SQL + _regularized_sql("SELECT 4.5 AS lam")
SWEEP_MODEL_SQL = LADDER_MODEL_SQL + _regularized_sql(
    "SELECT unnest([1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0, 5.5, 6.0, 6.5, 7.0, 7.5, 8.0]) AS lam")

REGULARIZED_EFFECTS_SQL = with_ctes(FINAL_MODEL_SQL, """
SELECT 'item' AS effect, CAST(item_id AS VARCHAR) AS key_value, b, n FROM r_i UNION ALL
SELECT 'user', CAST(user_id AS VARCHAR), b, n FROM r_u UNION ALL
SELECT 'genre', genre, b, n FROM r_g""")

PREDICT_RATINGS_SQL = with_ctes(FINAL_MODEL_SQL, """
SELECT user_id, item_id, genre, rating, pred FROM scored WHERE role = 'test'""")

LAMBDA_SWEEP_SQL = with_ctes(SWEEP_MODEL_SQL, """
SELECT CAST(lam AS DOUBLE) AS "lambda", sqrt(avg((rating - pred) * (rating - pred))) AS rmse
FROM scored WHERE role = 'test' GROUP BY lam""")

BEST_LAMBDA_SQL = with_ctes(SWEEP_MODEL_SQL + """,
sweep AS (SELECT CAST(lam AS DOUBLE) AS "lambda", sqrt(avg((rating - pred) * (rating - pred))) AS rmse
          FROM scored WHERE role = 'test' GROUP BY lam)""", """
SELECT "lambda", rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, "lambda" LIMIT 1""")

VALIDATION_RMSE_SQL = with_ctes(FINAL_MODEL_SQL, """
SELECT 'validation' AS method, sqrt(avg((rating - pred) * (rating - pred))) AS rmse
FROM scored WHERE role = 'validation'""")

MODEL_COMPARISON_SQL = with_ctes(FINAL_MODEL_SQL, f"""
SELECT 1 AS step, 'just the avg' AS method, {_rmse_sql('p0')} AS rmse FROM preds UNION ALL
SELECT 2, 'movie_eff', {_rmse_sql('p1')} FROM preds UNION ALL
SELECT 3, 'user_eff', {_rmse_sql('p2')} FROM preds UNION ALL
SELECT 4, 'genre_eff', {_rmse_sql('p3')} FROM preds UNION ALL
SELECT 5, 'timestamp_eff', {_rmse_sql('p4')} FROM preds UNION ALL
SELECT 6, 'regularization', sqrt(avg((rating - pred) * (rating - pred))) FROM scored WHERE role = 'test' UNION ALL
SELECT 7, 'validation', sqrt(avg((rating - pred) * (rating - pred))) FROM scored WHERE role = 'validation'""")


# Bands of user activity (training rows per user): label and lower bound.
ACTIVITY_BANDS = [("1-9", 1), ("10-49", 10), ("50-199", 50), ("200+", 200)]


def rmse_by_user_activity(spark: SparkSession, base_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Test error of the final model per band of user activity, to show
    whether light or heavy users drive the error. A user's activity is its
    number of training rows; users without any fall in band 'unseen'."""
    m = fitted_model(spark, base_dir)
    grid = m.fit(REGULARIZED_KEYS, [lam])
    users = grid.tables["user_id"].select("user_id", F.col("n").alias("activity"))
    test = lookup(fx.with_effects(grid, m.prep.test.select(*REGULARIZED_KEYS, "rating"), REGULARIZED_KEYS),
                  users, ["user_id"], "left", small=grid.small["user_id"])
    band = F.when(F.col("activity").isNull(), "unseen")
    for i, (label, low) in enumerate(ACTIVITY_BANDS):
        high = ACTIVITY_BANDS[i + 1][1] if i + 1 < len(ACTIVITY_BANDS) else None
        band = band.when((F.col("activity") >= low) if high is None
                         else ((F.col("activity") >= low) & (F.col("activity") < high)), label)
    pred = fx.prediction(grid, REGULARIZED_KEYS, grid.index(lam), "zero")
    return test.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("test_rows"), fx.rmse(F.col("rating"), pred).alias("rmse"))


RMSE_BY_USER_ACTIVITY_SQL = with_ctes(FINAL_MODEL_SQL + """,
activity AS (SELECT user_id, count(*) AS activity FROM train GROUP BY user_id)""", """
SELECT CASE WHEN a.activity IS NULL THEN 'unseen' WHEN a.activity < 10 THEN '1-9'
            WHEN a.activity < 50 THEN '10-49' WHEN a.activity < 200 THEN '50-199' ELSE '200+' END AS band,
       count(*) AS test_rows, sqrt(avg((rating - pred) * (rating - pred))) AS rmse
FROM scored s LEFT JOIN activity a USING (user_id)
WHERE s.role = 'test'
GROUP BY 1""")


def joint_effects(spark: SparkSession, base_dir: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Item, user and genre effects fitted together; written as a model, with
    its test error beside that of the effects fitted one after another."""
    m = fitted_model(spark, base_dir)
    grid = fit_joint_effects(m.prep.train, REGULARIZED_KEYS, lam, m.fit([], [0.0]).mu, m.ws)
    m.ws.write("joint_errors", joint_errors(m, grid, lam))
    model = fx.load_grid(spark, fx.save_grid(grid, m.ws.path(m.ws.unique("joint_model"))))
    return fx.effect_report(model)


def joint_errors(m: Modelling, joint: fx.EffectGrid, lam: float) -> DataFrame:
    """``model, rmse`` on the test rows of jointly and successively fitted effects."""
    scored = fx.with_effects(joint, m.prep.test.select(*joint.keys, "rating"))
    own = scored.agg(fx.rmse(F.col("rating"), fx.prediction(joint, joint.keys)).alias("rmse")).select(F.lit("joint").alias("model"), "rmse")
    return own.unionByName(m.error(m.prep.test, joint.keys, lam, "zero").select(F.lit("successive").alias("model"), "rmse"))


def model_error_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model comparison with 95 % intervals for each error and for its gain
    over the step before, as they would vary with other users."""
    m = fitted_model(spark, base_dir)
    g = m.grid
    final = fx.prediction(g, REGULARIZED_KEYS, g.index(FINAL_LAMBDA), "zero")
    ladder = [fx.prediction(g, MODEL_KEYS[:j], g.index(0.0), "null") for j in range(len(LADDER_METHODS))]
    steps = spark.createDataFrame(list(enumerate([*LADDER_METHODS, "regularization", "validation"], 1)), "step int, method string")
    found = None
    for rows, predictions, first in ((m.prep.test, [*ladder, final], 1), (m.prep.validation_rows, [final], len(ladder) + 2)):
        scored = fx.with_effects(g, rows.select(*MODEL_KEYS, "rating"))
        users = m.ws.table(m.ws.unique("user_errors"), user_errors(scored, F.col("rating"), predictions))
        part = intervals(drawn_errors(users, len(predictions)), len(predictions)).withColumn("step", F.col("model") + first).drop("model")
        found = part if found is None else found.unionByName(part)
    return steps.join(F.broadcast(found), "step", "left")
