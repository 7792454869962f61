"""Jointly fitted effects, error intervals and activity sketches against
plain computations on made-up rows."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateloom.operators import activity
from rateloom.operators.bootstrap import drawn_errors, intervals, user_errors
from rateloom.operators.joint_effects import fit_joint_effects
from rateloom.operators.staging import Workspace


@pytest.fixture()
def ws(spark, scratch):
    return Workspace(spark, "test", root=scratch)


def test_joint_effects_equal_a_dense_solution(spark, ws):
    r = random.Random(4)
    rows = [(r.randrange(9), r.randrange(14) << 40, r.choice(["A", "B", None]), r.choice([1.0, 2.5, 4.0, 5.0])) for _ in range(250)]
    rows += rows[:20]
    keys = ["item_id", "user_id", "genre"]
    columns = {(k, v): j for j, (k, v) in enumerate(sorted({(i, x[i]) for x in rows for i in range(3)}, key=repr))}
    z = np.zeros((len(rows), len(columns)))
    for i, x in enumerate(rows):
        for k in range(3):
            z[i, columns[k, x[k]]] = 1
    exact = np.linalg.solve(z.T @ z + 1.5 * np.eye(len(columns)), z.T @ (np.array([x[3] for x in rows]) - 3.1))
    for max_rows in (100, 1):  # the other effects fit into a vector, or stay in tables
        grid = fit_joint_effects(spark.createDataFrame(rows, "item_id bigint, user_id bigint, genre string, rating double"), keys, 1.5, 3.1, ws, max_rows=max_rows)
        found = {(k, x[key]): (x["b"][0], x["n"]) for k, key in enumerate(keys) for x in grid.tables[key].collect()}
        assert found.keys() == columns.keys()
        assert all(b == pytest.approx(exact[columns[at]], abs=0.0005) and n == z[:, columns[at]].sum() for at, (b, n) in found.items())
    nothing = fit_joint_effects(spark.createDataFrame([], "item_id bigint, rating double"), ["item_id"], 1.5, 3.0, ws)
    assert nothing.tables["item_id"].count() == 0


def test_intervals_match_drawing_users(spark):
    r = np.random.default_rng(7)
    users = r.integers(0, 150, 3000)
    actual = r.normal(size=3000)
    a = actual + r.normal(size=3000) * (1 + users % 5)
    b = actual + r.normal(size=3000) * (1 + users % 4)
    df = spark.createDataFrame([(int(u), *map(float, x)) for u, *x in zip(users, actual, a, b)], "user_id bigint, rating double, a double, b double")
    sums = user_errors(df.repartition(5), F.col("rating"), [F.col("a"), F.col("b"), F.when(F.col("user_id") > 3, F.col("a"))])
    found = {x["model"]: x for x in intervals(drawn_errors(sums, 3), 3).collect()}

    n = np.bincount(users, minlength=150)
    squares = [np.bincount(users, (actual - p) ** 2, 150) for p in (a, b)]
    drawn = r.integers(0, 150, (20_000, 150))
    errors = [np.sqrt(s[drawn].sum(1) / n[drawn].sum(1)) for s in squares]
    for model, values, low, high in ((0, errors[0], "low", "high"), (1, errors[1], "low", "high"), (1, errors[0] - errors[1], "gain_low", "gain_high")):
        exact = np.quantile(values, [0.025, 0.975])
        assert np.abs(np.array([found[model][low], found[model][high]]) - exact).max() < 0.1 * (exact[1] - exact[0])
    assert found[0]["rmse"] == pytest.approx(np.sqrt(np.mean((actual - a) ** 2))) and found[0]["gain_low"] is None
    assert tuple(found[2])[1:] == (None,) * 5  # a model without some predictions


def test_activity_of_ranges_of_days(spark, scratch):
    r = random.Random(9)
    start = date(2005, 1, 1)
    rows = [(r.randrange(3000), r.randrange(500), (12784 + r.choice([*range(0, 40), 75, 140])) * 86400 + r.randrange(86400)) for _ in range(12000)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, ts bigint")
    path = f"{scratch}/summaries"
    for late in (False, True):  # every seventh user's ratings come late, and some come twice
        activity.add_to_summaries(df.where((F.col("user_id") % 7 == 0) == late), path)
    activity.add_to_summaries(df.where("user_id < 100"), path)
    days = {}
    for user, item, ts in rows:
        days.setdefault(start + timedelta(days=ts // 86400 - 12784), []).append((user, item))

    def exact(first, last):
        found = [x for d, some in days.items() if first <= d <= last for x in some]
        return len({u for u, _ in found}), len({i for _, i in found})

    def close(a, b):
        return abs(a - b) <= max(1, 0.05 * b)

    summaries = activity.read_summaries(spark, path)
    found = {x["day"]: x for x in activity.rolling_activity(summaries).collect()}
    assert found.keys() == days.keys()
    for day, x in found.items():
        users, items = exact(day - timedelta(days=29), day)
        assert close(x["users_1d"], exact(day, day)[0]) and close(x["users_30d"], users) and close(x["items_30d"], items)
    between = activity.active_between(summaries, start + timedelta(days=3), start + timedelta(days=80)).first()
    assert all(close(a, b) for a, b in zip(between, exact(start + timedelta(days=3), start + timedelta(days=80))))
    assert tuple(activity.active_between(summaries, start - timedelta(days=9), start - timedelta(days=3)).first()) == (0, 0)
