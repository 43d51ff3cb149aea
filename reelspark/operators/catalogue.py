"""Film catalogue hygiene: cleaning, one row per film id, and conflict reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions.text import clean_text
from reelspark.sources.feeds import FILM_TEXT_FIELDS

FILM_COLUMNS = ["mid"] + FILM_TEXT_FIELDS
FILM_SCHEMA = "mid long, " + ", ".join(f"{c} string" for c in FILM_TEXT_FIELDS)


def clean_films(films: DataFrame) -> DataFrame:
    """Strip characters up to U+0020 at both ends of the nine text fields; empty becomes null."""
    return films.select("mid", *[clean_text(c).alias(c) for c in FILM_TEXT_FIELDS])


def merge_films(rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One cleaned row per mid plus ``copies`` (raw rows seen for the mid).

    The kept row is the smallest by (name, genres, then the remaining fields) in binary order
    with nulls first, so the result does not depend on input order, and merging batches one by
    one into ``current`` gives the same table as merging them all at once. A single aggregation
    with partial (map-side) combining; a hot mid costs no more than any other.
    """
    cleaned = clean_films(rows).withColumn("copies", F.lit(1).cast("long"))
    if current is not None:
        cleaned = cleaned.unionByName(current.select(*FILM_COLUMNS, "copies"))
    order = ["name", "genres"] + [c for c in FILM_TEXT_FIELDS if c not in ("name", "genres")]
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_best")
    merged = cleaned.groupBy("mid").agg(best, F.sum("copies").alias("copies"))
    return merged.select("mid", *[F.col(f"_best.{c}").alias(c) for c in FILM_TEXT_FIELDS], "copies")


def merge_changes(known: DataFrame | None, changes: DataFrame) -> DataFrame:
    """All changes of the catalogue so far, cleaned, one per film and time of sending: the one with the
    largest ``change_id``. Changes that alter nothing stay too, as one that arrives late may turn them
    into a return to earlier content."""
    cleaned = changes.select("change_id", "mid", "sent_at", *[clean_text(c).alias(c) for c in FILM_TEXT_FIELDS])
    rows = cleaned if known is None else known.select(*cleaned.columns).unionByName(cleaned)
    last = F.max(F.struct("change_id", *FILM_TEXT_FIELDS)).alias("last")
    return rows.groupBy("mid", "sent_at").agg(last).select("mid", "sent_at", "last.*")


def film_versions(changes: DataFrame) -> DataFrame:
    """Every version of each film's row with its period of validity, from the table of ``merge_changes``.

    A film's changes meet in one task in order of time, which keeps one row at a time in memory.
    """
    in_time = Window.partitionBy("mid").orderBy("sent_at")
    content = F.struct(*FILM_TEXT_FIELDS)
    # The struct is never null, so a null before it means that there is no earlier change.
    starts = changes.withColumn("_before", F.lag(content).over(in_time)).where(~F.col("_before").eqNullSafe(content))
    return starts.select("mid", F.row_number().over(in_time).cast("int").alias("version"),
                         F.col("sent_at").alias("valid_from"), F.lead("sent_at").over(in_time).alias("valid_to"),
                         *FILM_TEXT_FIELDS)


def film_conflicts(rows: DataFrame) -> DataFrame:
    """Film ids sent more than once whose cleaned copies differ: copies, variants, fields.

    ``fields`` lists (sorted) the columns whose values differ among the copies, a null and a
    value counting as different. Exact and white-space-only repeats are not conflicts.
    """
    cleaned = clean_films(rows)
    aggs = [F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[F.col(c) for c in FILM_TEXT_FIELDS])).alias("variants")]
    for c in FILM_TEXT_FIELDS:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    per_mid = cleaned.groupBy("mid").agg(*aggs).where(F.col("copies") > 1)

    def differs(c: str):
        return ((F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))
                | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies"))))

    fields = F.array_sort(F.filter(
        F.array(*[F.when(differs(c), F.lit(c)) for c in FILM_TEXT_FIELDS]), lambda x: x.isNotNull()))
    return (per_mid.where(F.col("variants") > 1)
            .select("mid", "copies", F.col("variants").cast("long"), fields.alias("fields")))
