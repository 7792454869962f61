"""Recommendations, factorisation, the backtest and the rating merge on rows
that the tests make up."""

import math
import random

import numpy as np
import pytest

from rateloom.operators import recommend
from rateloom.operators.backtest import backtest_by_year
from rateloom.operators.rating_table import RatingTable, with_change
from rateloom.operators.staging import Workspace
from rateloom.plans.ingest import RatingStore, merge_lines
from rateloom.sources import text_lines

LINES = "file string, line_no bigint, line string"
EVENTS = "user_id bigint, item_id bigint, rating double, ts bigint"


@pytest.fixture()
def ws(spark, scratch):
    return Workspace(spark, "test", root=scratch)


def test_recommended_items_equal_brute_force(spark, ws):
    r = random.Random(2)
    scores = {i: r.choice([0.1, 0.2, 0.20000001, -1.0, r.random()]) for i in range(40)}
    rated = {u: r.sample(range(40), r.choice([0, 1, 12, 31, 38, 40])) for u in range(1, 60)}
    rated[1], rated[2] = list(range(40)), [99, 98]  # the whole catalogue, and only unknown items
    order = sorted(scores, key=lambda i: (-round(scores[i], 6), i))
    rated[3] = order[:25]
    rows = spark.createDataFrame([(u, i) for u, items in rated.items() for i in items], "user_id bigint, item_id bigint")
    ranked = recommend.ranked_items(spark.createDataFrame(list(scores.items()), "item_id bigint, score double"), ws)
    found = {}
    for x in recommend.recommend(rows, ranked, 5).collect():
        found.setdefault(x["user_id"], {})[x["rank"]] = x["item_id"]
    expected = {u: dict(enumerate([i for i in order if i not in items][:5], 1)) for u, items in rated.items() if items}
    assert found == {u: items for u, items in expected.items() if items}


def ratings_with_tastes(n_users: int, n_items: int, share: float, seed: int):
    """Made-up ratings in which two kinds of users like opposite kinds of items."""
    r = np.random.default_rng(seed)
    user, item = np.nonzero(r.random((n_users, n_items)) < share)
    level = r.normal(0, 0.3, n_users)[user] + r.normal(0, 0.3, n_items)[item]
    rating = 3 + level + np.where(user % 2 == item % 2, 0.8, -0.8) + r.normal(0, 0.2, len(user))
    return [(int(u) << 40, int(i), float(x), bool(t)) for u, i, x, t in zip(user, item, rating, r.random(len(user)) < 0.2)]


def test_backtest_equals_separate_fits(spark, ws):
    r = random.Random(5)
    rows = [(r.randrange(12), r.randrange(9), r.choice(["A", "B", None]), r.choice([2000, 2001, 2003, 2004]), r.choice([1.0, 2.5, 4.0, 5.0]))
            for _ in range(300)]
    schema = "user_id bigint, item_id bigint, genre string, rating_year int, rating double"
    keys = ["item_id", "user_id", "genre"]

    def alone(year):
        past, now = [x for x in rows if x[3] < year], [x for x in rows if x[3] == year]
        left = [x[4] - np.mean([p[4] for p in past]) for x in past]
        off = [x[4] - np.mean([p[4] for p in past]) for x in now]
        for at in (1, 0, 2):
            effect = {v: sum(e for e, p in zip(left, past) if p[at] == v) / (sum(p[at] == v for p in past) + 2.0) for v in {p[at] for p in past}}
            left = [e - effect[p[at]] for e, p in zip(left, past)]
            off = [e - effect.get(x[at], 0) for e, x in zip(off, now)]
        return len(past), len(now), math.sqrt(np.mean(np.square(off)))

    found = {x["rating_year"]: tuple(x)[1:] for x in backtest_by_year(spark.createDataFrame(rows, schema), keys, 2.0, ws).collect()}
    assert found.keys() == {2001, 2003, 2004}
    for year, values in found.items():
        assert values == pytest.approx(alone(year))
    early = backtest_by_year(spark.createDataFrame([x for x in rows if x[3] < 2004], schema), keys, 2.0, ws).collect()
    assert {x["rating_year"]: x["rmse"] for x in early} == pytest.approx({y: v[2] for y, v in found.items() if y < 2004})
    assert backtest_by_year(spark.createDataFrame(rows[:0], schema), keys, 2.0, ws).count() == 0


# Made-up deliveries: b repeats a line of a and holds an older one, c a tie, a bad line and a new pair.
STORED = [(1, 10, 3.0, 100), (2, 10, 4.0, 100), (3, 11, 2.0, 100), (4, 12, 5.0, 900)]
FILES = {"a": ["1::10::4::200", "2::10::1::50"], "b": ["1::10::4::200", "1::10::5::150", "3::11::3::100"], "c": ["1::10::4.5::200", "junk", "9::9::1::1"]}
MERGED = {(1, 10, 4.5, 200, "updated"), (2, 10, 4.0, 100, "unchanged"), (3, 11, 3.0, 100, "updated"),
          (4, 12, 5.0, 900, "unchanged"), (9, 9, 1.0, 1, "inserted")}


def lines_of(spark, names):
    return spark.createDataFrame([(f, i, line) for f in names for i, line in enumerate(FILES[f], 1)], LINES)


@pytest.mark.parametrize("order", [["abc"], "abc", "cba", ["bc", "ab"]])
def test_files_merge_in_any_order(spark, scratch, order):
    table, done = RatingTable(spark, f"{scratch}/ratings", buckets=4), RatingStore(spark, scratch)
    table.create(spark.createDataFrame(STORED, EVENTS))
    for names in order:
        merge_lines(lines_of(spark, names), table, done)
    assert {tuple(r) for r in with_change(table.read()).collect()} == MERGED
    assert merge_lines(lines_of(spark, "abc"), table, done) == 0


def test_a_merge_that_stops_midway_changes_nothing(spark, scratch, monkeypatch):
    table = RatingTable(spark, f"{scratch}/ratings", buckets=4)
    assert not table.exists() and table.read().count() == 0
    table.create(spark.createDataFrame(STORED, EVENTS))
    before = table._state()
    events = text_lines.parse_rating_lines(lines_of(spark, "abc")).where("reason IS NULL").select("user_id", "item_id", "rating", "ts")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", stop)  # the data is written, the log is not
        with pytest.raises(KeyboardInterrupt):
            table.merge(events)
    assert table._state() == before
    assert {tuple(r) for r in table.read().select("user_id", "item_id", "rating", "ts").collect()} == set(STORED)
    assert table.merge(events) == 3
    assert {tuple(r) for r in with_change(table.read()).collect()} == MERGED
    before = table._state()[1]
    assert table.merge(spark.createDataFrame([(4, 12, 1.0, 901)], EVENTS)) == 1
    assert sum(before[bucket] != folder for bucket, folder in table._state()[1].items()) == 1  # only the user's bucket is new


def test_an_empty_table_takes_ratings(spark, scratch):
    table = RatingTable(spark, scratch)
    table.create(spark.createDataFrame([], EVENTS))
    assert table.exists() and table.read().count() == 0
    assert table.merge(spark.createDataFrame(STORED, EVENTS)) == 4
    assert with_change(table.read()).where("change = 'inserted'").count() == 4
