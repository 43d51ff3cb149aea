"""Impression-log hygiene: re-delivered copies share an impression id and are identical."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IMPRESSION_COLUMNS = ["imp_id", "uid", "mid", "shown_at", "city", "device", "slot", "features", "clicked"]


def dedupe_impressions(impressions: DataFrame) -> DataFrame:
    """One row per ``imp_id`` with all columns and ``copies`` (raw rows with that id).

    A single aggregation with map-side combining; the kept copy is the smallest row, so the
    result does not depend on input order even if copies ever differed.
    """
    rest = [c for c in IMPRESSION_COLUMNS if c != "imp_id"]
    best = F.min(F.struct(*[F.col(c) for c in rest])).alias("_r")
    return (impressions.groupBy("imp_id")
            .agg(best, F.count(F.lit(1)).alias("copies"))
            .select("imp_id", *[F.col(f"_r.{c}").alias(c) for c in rest], "copies"))


def with_next_rating(impressions: DataFrame, valid: DataFrame) -> DataFrame:
    """``(imp_id, uid, mid, shown_at, rated_at, score)``: the first rating by the same user of the same film
    at or after each impression, nulls if there is none.

    Both tables are sorted together by user, film and time, and a single pass from the latest row back
    carries the next rating along, so no impression is ever paired with all later ratings. Of ratings of
    one time the one that was received last counts, then the higher score.
    """
    shown = impressions.select("uid", "mid", F.col("shown_at").alias("at"), "imp_id",
                               F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("double").alias("score"))
    rated = valid.select("uid", "mid", F.col("rated_at").alias("at"), F.lit(None).cast("long").alias("imp_id"),
                         "received_at", "score")
    is_rating = F.col("imp_id").isNull()
    backwards = (Window.partitionBy("uid", "mid").orderBy(F.desc("at"), is_rating.desc(), "received_at", "score")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.last(F.when(is_rating, F.struct(F.col("at").alias("rated_at"), "score")), ignorenulls=True)
    return (shown.unionByName(rated).withColumn("next", following.over(backwards)).where(~is_rating)
            .select("imp_id", "uid", "mid", F.col("at").alias("shown_at"), "next.rated_at", "next.score"))
