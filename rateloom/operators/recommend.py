"""Choosing unrated items for every user from one common order of the items.

The additive model ranks the items alike for all users: a user's own effect
moves every prediction by the same amount. A list of recommendations is
therefore the head of the common order less what the user has rated, and
nothing is computed for the product of users and items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateloom.operators import effects as fx
from rateloom.operators.catalogue import explode_genres
from rateloom.operators.joins import lookup
from rateloom.operators.numbering import with_positions
from rateloom.operators.staging import Workspace


def item_scores(model: fx.EffectGrid, movies: DataFrame, index: int = 0) -> DataFrame:
    """``item_id, score``: each item's effect plus the mean effect of its genre
    tokens, repeated tokens counting each time and missing effects as 0."""
    tokens = model.join_effect(explode_genres(movies).select("item_id", "genre"), "genre", "b_genre")
    genre = tokens.groupBy("item_id").agg(F.avg(F.coalesce(F.col("b_genre")[index], F.lit(0.0))).alias("genre_score"))
    scored = model.join_effect(genre, "item_id", "b_item")
    return scored.select("item_id", (F.coalesce(F.col("b_item")[index], F.lit(0.0)) + F.col("genre_score")).alias("score"))


def ranked_items(scores: DataFrame, ws: Workspace, decimals: int = 6) -> DataFrame:
    """``scores`` with their ``position``: the greatest rounded score first, then the smallest id."""
    return with_positions(scores, [F.round("score", decimals).desc(), F.col("item_id")], ws, "ranked_items")


def open_positions(rated: DataFrame, ranked: DataFrame, k: int = 10) -> DataFrame:
    """Where each user's first ``k`` unrated items stand in the order of ``ranked``.

    ``rated`` holds distinct ``user_id, item_id`` rows. With a user's rated
    positions p1 < p2 < .., the j-th unrated item stands at j plus the number
    of those with p_i - i < j. Returns ``user_id`` and the array ``open`` for
    j = 1 to k, for every user of ``rated``; positions past the end of the
    catalogue are left out.
    """
    placed = lookup(rated.select("user_id", "item_id"), ranked.select("item_id", "position"), ["item_id"])
    # a user has at most one row for each item of the catalogue; unknown items come last and count for nothing
    order = Window.partitionBy("user_id").orderBy(F.col("position").asc_nulls_last())
    free_before = placed.select("user_id", (F.col("position") - F.row_number().over(order)).alias("free"))
    blocked = free_before.groupBy("user_id").agg(*[F.count_if(F.col("free") < j).alias(f"_{j}") for j in range(1, k + 1)])
    size = ranked.count()
    return blocked.select("user_id", F.filter(F.array(*[F.col(f"_{j}") + j for j in range(1, k + 1)]),
                                              lambda position: position <= size).alias("open"))


def recommend(rated: DataFrame, ranked: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, item_id, score``: every user's ``k`` best items without a row in ``rated``."""
    places = open_positions(rated, ranked, k).select("user_id", F.posexplode("open").alias("place", "position"))
    # the order is only needed as far as the furthest list reaches
    last = places.agg(F.max("position")).first()[0] or 0
    head = ranked.where(F.col("position") <= last).select("position", "item_id", "score")
    return lookup(places, head, ["position"], "inner").select(
        "user_id", (F.col("place") + 1).cast("int").alias("rank"), "item_id", "score")
