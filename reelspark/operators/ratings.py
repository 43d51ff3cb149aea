"""Rating hygiene and the current-ratings table.

Raw ratings arrive with repeats, re-ratings, late rows, nulls and out-of-range scores, and one
film holds about a tenth of all rows. Everything here is a single-pass aggregation with partial
(map-side) combining, or a join against the film id set, which is broadcast only when its
measured size allows; so the hot film never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.operators.joins import maybe_broadcast

RATING_COLUMNS = ["uid", "mid", "score", "rated_at", "received_at"]
MIN_SCORE, MAX_SCORE, SCORE_STEP = 0.5, 5.0, 0.5


def rejection_reason(known_film: Column) -> Column:
    """First failing check of a rating row, or null when the row is valid."""
    score = F.col("score")
    on_grid = (F.col("score") / F.lit(SCORE_STEP)) == F.floor(F.col("score") / F.lit(SCORE_STEP))
    return (F.when(score.isNull() | F.isnan(score), F.lit("null_score"))
            .when((score < MIN_SCORE) | (score > MAX_SCORE) | ~on_grid, F.lit("bad_score"))
            .when(F.col("rated_at").isNull(), F.lit("null_time"))
            .when(~known_film, F.lit("unknown_film")))


def with_rejection_reason(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Every rating row plus ``reason`` (null for valid rows)."""
    film_ids = films.select("mid").where(F.col("mid").isNotNull()).distinct().withColumn("_known", F.lit(True))
    joined = ratings.join(maybe_broadcast(film_ids), "mid", "left")
    return joined.withColumn("reason", rejection_reason(F.coalesce(F.col("_known"), F.lit(False)))).drop("_known")


def validate_ratings(ratings: DataFrame, films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``; the quarantine keeps each bad row (repeats included) and its reason."""
    tagged = with_rejection_reason(ratings, films)
    valid = tagged.where(F.col("reason").isNull()).select(*[c for c in ratings.columns])
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "uid", "mid", "score", "rated_at", "reason")
    return valid, quarantine


def latest_state(valid: DataFrame) -> DataFrame:
    """Fold valid rows into the current-ratings state: one row per (uid, mid).

    The winner is the latest ``rated_at``, then the latest ``received_at``, then the higher
    score; ``versions`` counts the valid rows seen for the pair. The fold is associative and
    commutative, so batches may be merged in any order or grouping. The arrival is carried as the delay since
    ``rated_at``, a small number that takes less room in the shuffle.
    """
    if "versions" not in valid.columns:
        valid = valid.withColumn("versions", F.lit(1).cast("long"))
    delay = F.unix_micros("received_at") - F.unix_micros("rated_at")
    best = F.max(F.struct("rated_at", delay.alias("delay"), "score")).alias("_best")
    return (valid.groupBy("uid", "mid")
            .agg(best, F.sum("versions").alias("versions"))
            .select("uid", "mid", F.col("_best.score").alias("score"),
                    F.col("_best.rated_at").alias("rated_at"),
                    F.timestamp_micros(F.unix_micros("_best.rated_at") + F.col("_best.delay")).alias("received_at"), "versions"))


def merge_latest(current: DataFrame | None, batch_valid: DataFrame) -> DataFrame:
    """Upsert a batch of valid rows into the current-ratings state."""
    batch = latest_state(batch_valid)
    if current is None:
        return batch
    cols = ["uid", "mid", "score", "rated_at", "received_at", "versions"]
    return latest_state(current.select(*cols).unionByName(batch.select(*cols)))


def current_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Validate then fold: the table every rating consumer reads."""
    valid, _ = validate_ratings(ratings, films)
    return latest_state(valid)


def merge_removals(state: DataFrame | None, valid: DataFrame | None, removals: DataFrame | None) -> DataFrame:
    """Fold ratings and removals into ``(uid, mid, latest, removed_at)``: each pair's latest rating, with
    ties as in ``latest_state``, and its last removal.

    A removal cancels all ratings up to its time. If it cancels the latest it cancels every other, so these
    two are all there is to remember, and batches may come in any order, size and number.
    """
    rating = "struct<rated_at: timestamp, received_at: timestamp, score: double>"
    parts = []
    if state is not None:
        parts.append(state.select("uid", "mid", "latest", "removed_at"))
    if valid is not None:
        parts.append(valid.select("uid", "mid", F.struct("rated_at", "received_at", "score").cast(rating).alias("latest"),
                                  F.lit(None).cast("timestamp").alias("removed_at")))
    if removals is not None:
        parts.append(removals.select("uid", "mid", F.lit(None).cast(rating).alias("latest"), "removed_at"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("uid", "mid").agg(F.max("latest").alias("latest"), F.max("removed_at").alias("removed_at"))


def without_removed(state: DataFrame) -> DataFrame:
    """The ratings of a table made by ``merge_removals`` that no removal cancels."""
    stands = F.col("latest").isNotNull() & (F.col("removed_at").isNull()
                                            | (F.col("latest.rated_at") > F.col("removed_at")))
    return state.where(stands).select("uid", "mid", "latest.score", "latest.rated_at")


def film_rating_stats(current: DataFrame) -> DataFrame:
    """Per film: raters, mean score, sample deviation (null for one rater), share of scores >= 4."""
    return (current.groupBy("mid")
            .agg(F.count(F.lit(1)).alias("raters"), F.avg("score").alias("mean_score"),
                 F.stddev_samp("score").alias("stddev"),
                 F.avg((F.col("score") >= 4.0).cast("double")).alias("share_high")))


def user_activity(current: DataFrame) -> DataFrame:
    """Per user: films rated, mean score and first/last rating time."""
    return (current.groupBy("uid")
            .agg(F.count(F.lit(1)).alias("films"), F.avg("score").alias("mean_score"),
                 F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at")))


def utc_day(ts: Column | str) -> Column:
    """Calendar date in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(ratings: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Per UTC arrival day: rows arrived, rows later than ``max_delay_hours``, largest delay (s)."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("rated_at")
    return (ratings.where(F.col("rated_at").isNotNull())
            .select(utc_day("received_at").alias("day"), delay_us.alias("_d"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("arrived"),
                 F.count(F.when(F.col("_d") > F.lit(max_delay_hours * 3_600_000_000), 1)).alias("late"),
                 F.floor(F.max("_d") / F.lit(1_000_000)).cast("long").alias("max_delay_s")))
