"""Rating hygiene and rating analytics jobs.

Each job is ``job(spark, data_dir)``: it reads the raw tables it needs from ``data_dir``,
publishes its tables under the session's shared checkpoint folder and returns the result.
Everything here is aggregation with map-side partial combining or a join against the film id
set, so the hot film (a tenth of all ratings) costs no more than its share of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.text import strip_controls
from reelspark.operators import ratings as R
from reelspark.operators.catalogue import merge_films
from reelspark.operators.fairscores import fair_scores
from reelspark.operators.joins import maybe_broadcast
from reelspark.operators.ranking import ranked_list, top_k
from reelspark.session import TableStore, input_fingerprint
from reelspark.sources.tables import read_table

CURRENT_COLUMNS = ["uid", "mid", "score", "rated_at", "versions"]


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings").select(*R.RATING_COLUMNS)


def load_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def current_ratings_table(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The current-ratings table of ``data_dir``, with rating files merged in that it doesn't hold yet.

    Readers keep seeing the previous version until the new one is complete. A changed catalogue can make
    other ratings valid, so it rebuilds the table.
    """
    store = store or TableStore.published(spark, data_dir)
    films = load_films(spark, data_dir)
    return store.merge_new_files(
        "current_ratings", {"ratings": f"{data_dir.rstrip('/')}/film_ratings.parquet"},
        lambda current, new: R.merge_latest(current, R.validate_ratings(new["ratings"].select(*R.RATING_COLUMNS), films)[0]),
        context=input_fingerprint(spark, [f"{data_dir.rstrip('/')}/films.parquet"]))


def film_table(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One cleaned row per film id, with catalogue files merged in that the table doesn't hold yet."""
    store = store or TableStore.published(spark, data_dir)
    return store.merge_new_files("films", {"films": f"{data_dir.rstrip('/')}/films.parquet"},
                                 lambda current, new: merge_films(new["films"], current))


def ratings_with_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings without those that users took back; a later rating brings the pair back.

    New rating and removal files are merged into a table that remembers each pair's last removal, so a
    rating that arrives late but was made before it stays out.
    """
    base, films = data_dir.rstrip("/"), load_films(spark, data_dir)

    def merge(current: DataFrame | None, new: dict[str, DataFrame]) -> DataFrame:
        valid = R.validate_ratings(new["ratings"].select(*R.RATING_COLUMNS), films)[0] if "ratings" in new else None
        return R.merge_removals(current, valid, new.get("removals"))

    state = TableStore.published(spark, data_dir).merge_new_files(
        "ratings_and_removals",
        {"ratings": f"{base}/film_ratings.parquet", "removals": f"{base}/rating_removals.parquet"}, merge,
        context=input_fingerprint(spark, [f"{base}/films.parquet"]))
    return R.without_removed(state)


def ratings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined ratings with the first failing check; valid rows go to the clean table."""
    store = TableStore.for_run(spark, "ratings_validate")
    tagged = R.with_rejection_reason(load_ratings(spark, data_dir), load_films(spark, data_dir))
    tagged = store.write("tagged_ratings", tagged)
    store.write("clean_ratings", tagged.where(F.col("reason").isNull()).select(*R.RATING_COLUMNS))
    quarantine = tagged.where(F.col("reason").isNotNull()).select("uid", "mid", "score", "rated_at", "reason")
    return store.write("quarantine", quarantine)


def ratings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-ratings table: latest valid score per (uid, mid) and how many versions."""
    return current_ratings_table(spark, data_dir).select(*CURRENT_COLUMNS)


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-film raters, mean, sample deviation and share of scores of 4 or more."""
    return R.film_rating_stats(current_ratings_table(spark, data_dir))


def fair_film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film scores that allow for strict and generous raters and for films with few ratings."""
    return fair_scores(current_ratings_table(spark, data_dir), TableStore.for_run(spark, "fair_film_scores"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user count of current ratings, mean score and first and last rating time."""
    return R.user_activity(current_ratings_table(spark, data_dir))


def user_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 20 highest-rated films (ties: newer rating first, then smaller film id)."""
    current = current_ratings_table(spark, data_dir)
    ranked = top_k(current, "uid", [F.col("score").desc(), F.col("rated_at").desc(), F.col("mid")], 20)
    return ranked.select("uid", F.col("rank").cast("int"), "mid", "score")


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current ratings as one list ordered by score, uncapped.

    A user's list is one row, so its size is that user's rating count; the heaviest rater sets
    the largest row, which is what the table is for.
    """
    current = current_ratings_table(spark, data_dir)
    ranked = top_k(current, "uid", [F.col("score").desc(), F.col("mid")], None)
    lists = ranked_list(ranked, "uid", "rank", ["mid", "score"])
    return lists.select("uid", F.size("recs").cast("int").alias("n"), "recs")


def film_genres(merged_films: DataFrame) -> DataFrame:
    """``(mid, genre)``: pipe-separated genres trimmed and lower-cased, empty pieces dropped,
    each genre once per film."""
    return (merged_films.select("mid", F.explode(F.split("genres", r"\|", -1)).alias("g"))
            .select("mid", F.lower(strip_controls("g")).alias("genre"))
            .where(F.col("genre") != "")
            .distinct())


def genre_top_films(spark: SparkSession, data_dir: str, k: int = 10, min_raters: int = 5) -> DataFrame:
    """Best-rated films of each genre: the fallback list for users with no history.

    Films need ``min_raters`` current ratings; ranked by mean score, then raters (both
    descending), then film id. Per-film statistics are one row per film before the join, and
    the per-genre cut is a top-k window that Spark limits per task before the shuffle.
    """
    genres = film_genres(merge_films(load_films(spark, data_dir)))
    stats = R.film_rating_stats(current_ratings_table(spark, data_dir)).where(F.col("raters") >= min_raters)
    ranked = top_k(genres.join(stats, "mid"), "genre",
                   [F.col("mean_score").desc(), F.col("raters").desc(), F.col("mid")], k)
    return ranked.select("genre", F.col("rank").cast("int"), "mid", "raters", "mean_score")


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current ratings per genre: ratings, mean score and share of the user's rated
    films that have genres (a film counts once per listed genre, so shares may sum above 1).

    The genre table joins the ratings by film id; it is broadcast when its measured size allows,
    and otherwise adaptive execution splits the hot film's partition of the shuffle join.
    """
    genres = film_genres(merge_films(load_films(spark, data_dir)))
    current = current_ratings_table(spark, data_dir).select("uid", "mid", "score")
    rated = current.join(maybe_broadcast(genres), "mid")
    per_genre = rated.groupBy("uid", "genre").agg(F.count(F.lit(1)).alias("ratings"),
                                                  F.avg("score").alias("mean_score"))
    with_genres = (current.join(maybe_broadcast(genres.select("mid").distinct()), "mid", "left_semi")
                   .groupBy("uid").agg(F.count(F.lit(1)).alias("_films")))
    return (per_genre.join(with_genres, "uid")
            .select("uid", "genre", "ratings", "mean_score", (F.col("ratings") / F.col("_films")).alias("share")))


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per genre: distinct films, ratings and mean score; a film counts once per genre.

    Genres are exploded on the (small) catalogue side first, then joined to per-film rating
    sums, so the rating table is aggregated to one row per film before any join.
    """
    genres = film_genres(merge_films(load_films(spark, data_dir)))
    per_film = (current_ratings_table(spark, data_dir).groupBy("mid")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")))
    return (genres.join(per_film, "mid")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("films"), F.sum("n").alias("ratings"),
                 (F.sum("s") / F.sum("n")).alias("mean_score")))


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: rows arrived, rows more than a day late, and the largest delay."""
    return R.late_arrivals(load_ratings(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per film from a mergeable HyperLogLog sketch.

    Each task keeps one fixed-size sketch per film, so the hot film ships a few kilobytes per
    task instead of its user ids. Small films stay in the sketch's exact list mode.
    """
    return (load_ratings(spark, data_dir).groupBy("mid")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", 12)).alias("raters")))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of each film's valid scores (rank error under 1%)."""
    valid, _ = R.validate_ratings(load_ratings(spark, data_dir), load_films(spark, data_dir))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], 1000)
    return (valid.groupBy("mid").agg(q.alias("_q"))
            .select("mid", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id and film id seen in the ratings with its row count."""
    ratings = load_ratings(spark, data_dir)
    users = ratings.groupBy(F.col("uid").alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    films = ratings.groupBy(F.col("mid").alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    return (users.select(F.lit("user").alias("kind"), "id", "rows")
            .unionByName(films.select(F.lit("film").alias("kind"), "id", "rows")))


# ---------------------------------------------------------------------------------------------
# The same results stated in plain SQL over the raw tables (views named after them), used by
# the tests as an independent statement of what each job returns.

VALID_AND_CURRENT_RATINGS_SQL = """
WITH valid AS (
  SELECT r.* FROM film_ratings r
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND r.score >= 0.5 AND r.score <= 5.0
    AND r.score / 0.5 = floor(r.score / 0.5) AND r.rated_at IS NOT NULL
    AND EXISTS (SELECT 1 FROM films f WHERE f.mid = r.mid)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid, mid
                               ORDER BY rated_at DESC, received_at DESC, score DESC) AS rn,
         count(*) OVER (PARTITION BY uid, mid) AS versions
  FROM valid
), current AS (
  SELECT uid, mid, score, rated_at, versions FROM ranked WHERE rn = 1
)
"""

QUARANTINED_RATINGS_SQL = """
SELECT uid, mid, score, rated_at, reason FROM (
  SELECT r.uid, r.mid, r.score, r.rated_at,
         CASE WHEN r.score IS NULL OR isnan(r.score) THEN 'null_score'
              WHEN r.score < 0.5 OR r.score > 5.0 OR r.score / 0.5 <> floor(r.score / 0.5) THEN 'bad_score'
              WHEN r.rated_at IS NULL THEN 'null_time'
              WHEN NOT EXISTS (SELECT 1 FROM films f WHERE f.mid = r.mid) THEN 'unknown_film'
         END AS reason
  FROM film_ratings r) t
WHERE reason IS NOT NULL
"""

CURRENT_RATINGS_SQL = VALID_AND_CURRENT_RATINGS_SQL + "SELECT uid, mid, score, rated_at, versions FROM current"

FILM_RATING_STATS_SQL = VALID_AND_CURRENT_RATINGS_SQL + """
SELECT mid, count(*) AS raters, avg(score) AS mean_score, stddev_samp(score) AS stddev,
       avg(CASE WHEN score >= 4.0 THEN 1.0 ELSE 0.0 END) AS share_high
FROM current GROUP BY mid
"""

USER_ACTIVITY_SQL = VALID_AND_CURRENT_RATINGS_SQL + """
SELECT uid, count(*) AS films, avg(score) AS mean_score, min(rated_at) AS first_at, max(rated_at) AS last_at
FROM current GROUP BY uid
"""

USER_TOP_RATED_SQL = VALID_AND_CURRENT_RATINGS_SQL + """
SELECT uid, rank, mid, score FROM (
  SELECT uid, mid, score,
         CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, rated_at DESC, mid) AS INTEGER) AS rank
  FROM current) t
WHERE rank <= 20
"""

_FILM_GENRES_CTE = r"""
, cleaned AS (
  SELECT mid,
         nullif(regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS name,
         nullif(regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS genres,
         nullif(regexp_replace(descri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS descri,
         nullif(regexp_replace(timelong, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS timelong,
         nullif(regexp_replace(issue, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS issue,
         nullif(regexp_replace(shoot, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS shoot,
         nullif(regexp_replace(language, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS language,
         nullif(regexp_replace(actors, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS actors,
         nullif(regexp_replace(directors, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS directors
  FROM films
), merged AS (
  SELECT mid, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY name NULLS FIRST, genres NULLS FIRST,
             descri NULLS FIRST, timelong NULLS FIRST, issue NULLS FIRST, shoot NULLS FIRST,
             language NULLS FIRST, actors NULLS FIRST, directors NULLS FIRST) AS rn
    FROM cleaned) t WHERE rn = 1
), film_genres AS (
  SELECT DISTINCT mid, lower(regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS genre
  FROM (SELECT mid, unnest(string_split(genres, '|')) AS g FROM merged WHERE genres IS NOT NULL) s
)
"""

GENRE_POPULARITY_SQL = VALID_AND_CURRENT_RATINGS_SQL + _FILM_GENRES_CTE + """
, per_film AS (
  SELECT mid, count(*) AS n, sum(score) AS s FROM current GROUP BY mid
)
SELECT genre, count(*) AS films, sum(n) AS ratings, sum(s) / sum(n) AS mean_score
FROM film_genres JOIN per_film USING (mid)
WHERE genre <> ''
GROUP BY genre
"""

GENRE_TOP_FILMS_SQL = VALID_AND_CURRENT_RATINGS_SQL + _FILM_GENRES_CTE + """
, stats AS (
  SELECT mid, count(*) AS raters, avg(score) AS mean_score FROM current GROUP BY mid HAVING count(*) >= 5
)
SELECT genre, rank, mid, raters, mean_score FROM (
  SELECT genre, mid, raters, mean_score,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_score DESC, raters DESC, mid) AS INTEGER) AS rank
  FROM film_genres JOIN stats USING (mid) WHERE genre <> '') t
WHERE rank <= 10
"""

USER_GENRE_PROFILE_SQL = VALID_AND_CURRENT_RATINGS_SQL + _FILM_GENRES_CTE + """
, rated AS (
  SELECT c.uid, c.mid, c.score, g.genre FROM current c JOIN film_genres g USING (mid) WHERE g.genre <> ''
), films_with_genres AS (
  SELECT uid, count(DISTINCT mid) AS n FROM rated GROUP BY uid
)
SELECT uid, genre, count(*) AS ratings, avg(score) AS mean_score, count(*) / any_value(n) AS share
FROM rated JOIN films_with_genres USING (uid)
GROUP BY uid, genre
"""

USER_RATING_LISTS_SQL = VALID_AND_CURRENT_RATINGS_SQL + """
SELECT uid, CAST(count(*) AS INTEGER) AS n, list({'mid': mid, 'score': score} ORDER BY score DESC, mid) AS recs
FROM current GROUP BY uid
"""

LATE_RATINGS_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS DATE) AS day,
       count(*) AS arrived,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 86400000000) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(rated_at)) / 1000000) AS BIGINT) AS max_delay_s
FROM film_ratings WHERE rated_at IS NOT NULL
GROUP BY 1
"""

DISTINCT_RATING_IDS_SQL = """
SELECT 'user' AS kind, uid AS id, count(*) AS rows FROM film_ratings GROUP BY uid
UNION ALL
SELECT 'film' AS kind, mid AS id, count(*) AS rows FROM film_ratings GROUP BY mid
"""
