"""What was known before a moment: running totals per key for rows of an event log, without a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def rating_changes(valid: DataFrame) -> DataFrame:
    """``(uid, mid, at, ratings, total)``: by how much each arriving row changes the number and the sum of
    current ratings.

    A pair's current rating is chosen as in the current-ratings table, from the rows received so far. A
    re-rating changes the sum only, and a row that arrives after a newer one changes nothing.
    """
    row = F.struct("rated_at", "received_at", "score")
    arrivals = Window.partitionBy("uid", "mid").orderBy("received_at", "rated_at", "score")
    upto = lambda last: F.max(row).over(arrivals.rowsBetween(Window.unboundedPreceding, last))["score"]
    steps = (valid.select("uid", "mid", "score", "rated_at", "received_at").distinct()
             .select("uid", "mid", F.col("received_at").alias("at"), upto(Window.currentRow).alias("new"), upto(-1).alias("old")))
    return (steps.where(F.col("old").isNull() | (F.col("old") != F.col("new")))
            .select("uid", "mid", "at", F.col("old").isNull().cast("long").alias("ratings"),
                    (F.col("new") - F.coalesce("old", F.lit(0.0))).alias("total")))


def totals_before(rows: DataFrame, events: DataFrame, key: str, time: str, values: list[str]) -> DataFrame:
    """``rows`` with the sum of each of ``values`` over the events of the same ``key`` with an earlier time.

    ``events`` has ``key``, ``at`` and ``values``. Events and rows are sorted together within a day, and each
    day starts from the sum of the days before, so a key that holds much of the log is spread over as many
    tasks as it has days. Events at exactly the time of a row don't count.
    """
    both = (rows.withColumn("_event", F.lit(False))
            .unionByName(events.select(key, F.col("at").alias(time), *values, F.lit(True).alias("_event")), allowMissingColumns=True)
            .withColumn("_day", F.floor(F.unix_micros(time) / F.lit(DAY_US))))
    days = both.groupBy(key, "_day").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "_day").orderBy(time, "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda v, window, name: F.coalesce(F.sum(v).over(window), F.lit(0)).alias(name + v)
    carried = days.select(key, "_day", *[total(v, earlier, "_carried_") for v in values])
    return (both.select("*", *[total(v, within, "_within_") for v in values]).where(~F.col("_event"))
            .join(carried, [key, "_day"])
            .select(*rows.columns, *[(F.col(f"_carried_{v}") + F.col(f"_within_{v}")).alias(v) for v in values]))


def with_known_history(impressions: DataFrame, changes: DataFrame) -> DataFrame:
    """Each impression ``(imp_id, uid, mid, shown_at, clicked)`` with the ratings of its user and film and the
    earlier impressions and clicks of its film, as they stood just before it was shown.

    ``changes`` comes from ``rating_changes``. Counts are 0 and means null where nothing was known.
    """
    by_user = changes.select("uid", "at", F.col("ratings").alias("user_films"), F.col("total").alias("user_total"))
    by_film = changes.select("mid", "at", F.col("ratings").alias("film_raters"), F.col("total").alias("film_total"),
                             F.lit(0).cast("long").alias("film_shown"), F.lit(0).cast("long").alias("film_clicks"))
    shown = impressions.select("mid", F.col("shown_at").alias("at"), F.lit(0).cast("long").alias("film_raters"),
                               F.lit(0.0).alias("film_total"), F.lit(1).cast("long").alias("film_shown"),
                               F.coalesce((F.col("clicked") == 1).cast("long"), F.lit(0)).alias("film_clicks"))
    rows = totals_before(impressions.select("imp_id", "uid", "mid", "shown_at", "clicked"), by_user, "uid", "shown_at",
                         ["user_films", "user_total"])
    rows = totals_before(rows, by_film.unionByName(shown), "mid", "shown_at",
                         ["film_raters", "film_total", "film_shown", "film_clicks"])
    return rows.select("imp_id", "uid", "mid", "shown_at", "user_films",
                       F.try_divide("user_total", "user_films").alias("user_mean"), "film_raters",
                       F.try_divide("film_total", "film_raters").alias("film_mean"), "film_shown", "film_clicks", "clicked")
