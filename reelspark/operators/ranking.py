"""Per-key ranking: stable top-k rows and ranked lists.

``row_number() <= k`` over a window lets Spark plan a ``WindowGroupLimit`` that keeps only k rows
per key in each map task before the shuffle, so a hot key ships k rows per task instead of all of
its rows. Ties are always broken by an explicit column so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.joins import maybe_broadcast


def top_k(df: DataFrame, key: str | list[str], order: list[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked from 1 within ``key`` by ``order``; only the first ``k`` when k is given."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k) if k is not None else ranked


def ranked_list(df: DataFrame, key: str, rank_col: str, fields: list[str],
                out_col: str = "recs") -> DataFrame:
    """One row per key with ``fields`` gathered into an array ordered by ``rank_col``.

    Flattening the array with positions from 1 restores the ranked rows.
    """
    item = F.struct(F.col(rank_col).alias("_r"), *[F.col(f) for f in fields])
    gathered = F.array_sort(F.collect_list(item))
    return (df.groupBy(key)
            .agg(gathered.alias("_l"))
            .select(key, F.transform("_l", lambda x: F.struct(*[x[f].alias(f) for f in fields]))
                    .alias(out_col)))


def fill_from_ranking(places: DataFrame, taken: DataFrame, ranking: DataFrame) -> DataFrame:
    """``(uid, place, mid)``: for each user the first ``open`` films of one shared ranking that aren't taken.

    ``places`` has one row per user with the number ``open`` of places, ``taken`` the pairs ``(uid, mid)`` to
    leave out, and ``ranking`` every film once with its ``position`` from 1. A user's places lie within the
    first ``open`` positions plus one for each film taken, so the ranking is read only so deep for each.
    """
    ranking = maybe_broadcast(ranking.select("mid", "position"))
    blocked = (taken.select("uid", "mid").distinct().join(ranking, "mid")
               .groupBy("uid").agg(F.collect_list("position").alias("_blocked")))
    blocked_or_none = F.coalesce("_blocked", F.array().cast("array<int>"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.col("open") + F.size(blocked_or_none)), blocked_or_none),
                   F.lit(1), F.col("open"))
    return (places.where(F.col("open") > 0).join(blocked, "uid", "left")
            .select("uid", F.posexplode(free).alias("_at", "position"))
            .join(ranking, "position").select("uid", (F.col("_at") + 1).alias("place"), "mid"))
