"""The stratified sample against a brute-force sort, and its laws."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateloom.operators.staging import Workspace
from rateloom.operators.sampling import rating_quartiles, still_held, stratified_sample, warm_holdout, warm_split

SCHEMA = "user_id bigint, item_id bigint, rating double"


def key_of(r):
    return f"{r[0]}:{r[1]}"


def brute_force(rows, salt, p):
    """Sort each stratum by digest then key and take ceil(m * p) rows."""
    values = sorted(r[2] for r in rows)
    qs = np.quantile(values, [0, 0.25, 0.5, 0.75, 1.0])  # linear interpolation
    breaks = sorted(set(float(q) for q in qs))

    def stratum(v):
        return 1 + sum(1 for b in breaks[1:-1] if v > b)

    strata = {}
    for r in rows:
        strata.setdefault(stratum(r[2]), []).append(r)
    sampled = set()
    for s, members in strata.items():
        order = sorted(members, key=lambda r: (hashlib.md5((salt + key_of(r)).encode()).hexdigest(), key_of(r)))
        quota = math.ceil(len(members) * p)
        sampled.update(key_of(r) for r in order[:quota])
    return {key_of(r): stratum(r[2]) for r in rows}, sampled


def run(spark, rows, p, salt="1:outer:", partitions=3):
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    key = F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("item_id").cast("string"))
    out = stratified_sample(df, key, salt, p).collect()
    return {key_of(r): r["stratum"] for r in out}, {key_of(r) for r in out if r["sampled"]}


@pytest.mark.parametrize("p", ["0.1", "0.25", Fraction(1, 3)])
def test_matches_brute_force(spark, p):
    rnd = random.Random(7)
    scale = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
    weights = [1, 2, 1, 3, 2, 8, 6, 12, 5, 4]  # skewed, like real stars
    rows = list({(rnd.randrange(300), rnd.randrange(500)): None for _ in range(6000)})
    rows = [(u, i, rnd.choices(scale, weights)[0]) for u, i in rows]
    strata, sampled = run(spark, rows, p)
    want_strata, want_sampled = brute_force(rows, "1:outer:", float(Fraction(p)))
    assert strata == want_strata
    assert sampled == want_sampled


def test_independent_of_partitioning(spark):
    rows = [(u, i, [1.0, 3.0, 4.0, 5.0][(u * 7 + i) % 4]) for u in range(40) for i in range(30)]
    a = run(spark, rows, "0.1", partitions=1)
    b = run(spark, rows, "0.1", partitions=7)
    assert a == b


def test_constant_rating_is_one_stratum(spark):
    rows = [(u, 1, 4.0) for u in range(100)]
    strata, sampled = run(spark, rows, 0.07)
    assert set(strata.values()) == {1}
    assert len(sampled) == 7


def test_tiny_input(spark):
    strata, sampled = run(spark, [(1, 1, 2.0)], "0.1")
    assert strata == {"1:1": 1} and sampled == {"1:1"}


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1, 1, v) for v in [1.0, 2.0, 3.0, 4.0]], SCHEMA)
    got = {r["q"]: r["value"] for r in rating_quartiles(df).collect()}
    assert got == {0.0: 1.0, 0.25: 1.75, 0.5: 2.5, 0.75: 3.25, 1.0: 4.0}


def test_warm_repair(spark):
    rows = [(1, 10, True), (1, 11, False), (2, 10, False), (3, 12, True), (3, 13, False), (4, 12, False),
            (5, 14, True)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, sampled boolean")
    held = {(r["user_id"], r["item_id"]): r["held"] for r in warm_holdout(df, Workspace(spark, "warm")).collect()}
    assert len(held) == len(rows)
    # (1, 10): user 1 and item 10 both occur unsampled; (3, 12): item 12 via user 4;
    # (5, 14): neither user 5 nor item 14 occurs unsampled, so it returns.
    assert held[(1, 10)] and held[(3, 12)] and not held[(5, 14)]
    assert not any(held[k] for k in [(1, 11), (2, 10), (3, 13), (4, 12)])


def test_all_rows_of_an_item_sampled_return(spark):
    rows = [(1, 10, True), (2, 10, True), (1, 11, False), (2, 11, False)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, sampled boolean")
    assert warm_holdout(df, Workspace(spark, "warm")).where("held").count() == 0


def test_warm_split_writes_each_unsampled_row_once(spark, scratch):
    rows = [(u, i, 3.0, (u + i) % 4 == 0) for u in range(6) for i in range(5)] + [(9, 0, 3.0, True)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, sampled boolean")
    ws = Workspace(spark, "warm", scratch)
    expected = {(r["user_id"], r["item_id"]): r["held"] for r in warm_holdout(df, ws).collect()}
    found = [(r["user_id"], r["item_id"], r["split"] == "out") for r in warm_split(df, ws, "parts", "split", "out", "in").collect()]
    assert sorted(found) == sorted((*key, held) for key, held in expected.items())
    assert not expected[9, 0]  # a user with no other row returns
    # the table holds every row once, and the sampled ones once more from before the repair
    assert ws.read("parts").count() == len(rows) + sum(r[3] for r in rows)


def test_held_rows_are_not_shuffled_to_judge_them(spark, scratch):
    df = spark.createDataFrame([(1, 10, "A", True), (1, None, "B", True), (1, 11, "C", False), (2, 10, "D", False)],
                               "user_id bigint, item_id bigint, title string, sampled boolean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more keys than Spark broadcasts unasked
    try:
        judged = still_held(df.where("NOT sampled"), df.where("sampled"), Workspace(spark, "warm", scratch))
        assert {r["title"]: r["held"] for r in judged.collect()} == {"A": True, "B": False}
        assert "SortMergeJoin" not in judged._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
