"""Rating-model jobs: train the factor model and publish recommendations and neighbours.

Every job shares one fitted model per input snapshot. The model is saved under the shared
checkpoint folder keyed by a digest of the input files, so the jobs of one refresh (user lists,
film neighbours, factor tables, predictions) train once, and a changed input retrains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.functions.hashing import key_hash_percent
from reelspark.operators import factors as M
from reelspark.operators.corated import co_rated_pairs, film_similarities, item_based_recommendations
from reelspark.operators.explanations import explain_recommendations
from reelspark.operators.ranking import fill_from_ranking, ranked_list
from reelspark.operators.ratings import film_rating_stats
from reelspark.operators.similarity import dense_cosine_neighbours
from reelspark.plans.ratings import current_ratings_table, film_genres, film_table, load_ratings
from reelspark.session import TableStore, checkpoint_root, cut_lineage, input_fingerprint
from reelspark.sources.tables import read_table

TOP_K = 20
THRESHOLD = 0.7
HOLDOUT_SEED = 10
HOLDOUT_PERCENT = 20
LIKED = 4.0


def _inputs(data_dir: str) -> list[str]:
    base = data_dir.rstrip("/")
    return [f"{base}/film_ratings.parquet", f"{base}/films.parquet"]


def rating_model(spark: SparkSession, data_dir: str) -> M.RatingModel:
    """The factor model trained on the current ratings of ``data_dir`` (fitted once, then reused)."""
    digest = input_fingerprint(spark, _inputs(data_dir))
    settings = f"r{M.RANK}-i{M.MAX_ITER}-l{M.REG_PARAM}-s{M.SEED}"
    folder = f"{checkpoint_root(spark)}/reelspark/models/rating-model-{settings}-{digest}"
    if M.RatingModel.load(spark, folder) is None:
        M.fit_rating_model(current_ratings_table(spark, data_dir)).save(folder)
    return M.RatingModel.load(spark, folder)


def als_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 20 best positively predicted films (rated films included)."""
    recs = M.user_recommendations(rating_model(spark, data_dir), TOP_K)
    return TableStore.for_run(spark, "als_user_recs").write("user_recs", recs)


def user_recs_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user recommendations as one ranked list per user."""
    store = TableStore.for_run(spark, "user_recs_lists")
    recs = store.write("user_recs", M.user_recommendations(rating_model(spark, data_dir), TOP_K))
    return store.write("user_rec_lists", ranked_list(recs, "uid", "rank", ["mid", "score"]))


def unseen_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 20 best positive predictions among films with no rating row of theirs."""
    model = rating_model(spark, data_dir)
    recs = M.unseen_recommendations(model, load_ratings(spark, data_dir), TOP_K)
    return TableStore.for_run(spark, "unseen_user_recs").write("user_recs", recs)


def recs_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recommended unseen film, the three films the user rated that speak for it most."""
    recs = unseen_user_recs(spark, data_dir)
    reasons = explain_recommendations(recs, current_ratings_table(spark, data_dir), rating_model(spark, data_dir).itemFactors,
                                      M.REG_PARAM)
    return TableStore.for_run(spark, "recs_explained").write("reasons", reasons)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user and film factor tables of the rating model."""
    return M.factor_table(rating_model(spark, data_dir))


def als_similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every other film with factor cosine above 0.7, uncapped: the live recommender's table."""
    items = rating_model(spark, data_dir).itemFactors
    pairs = dense_cosine_neighbours(items, None, THRESHOLD, id_col="id", vec_col="features")
    result = pairs.select(F.col("id").alias("mid"), "rank", F.col("other_id").alias("similar_mid"), "score")
    return TableStore.for_run(spark, "als_similar_films").write("film_neighbours", result)


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users most alike by factor cosine (above 0.7) for every user."""
    users = rating_model(spark, data_dir).userFactors
    pairs = dense_cosine_neighbours(users, TOP_K, THRESHOLD, id_col="id", vec_col="features")
    result = pairs.select(F.col("id").alias("uid"), "rank", F.col("other_id").alias("other_uid"), "score")
    return TableStore.for_run(spark, "similar_users").write("similar_users", result)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings for the distinct (user, film) pairs of the impressions log."""
    pairs = read_table(spark, data_dir, "impressions").select("uid", "mid").distinct()
    return M.predict_pairs(rating_model(spark, data_dir), pairs)


def split_ratings(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: a repeatable 20% of the current ratings is held out, chosen by a hash of
    (seed, uid, mid), so it does not depend on partitioning."""
    held_out = key_hash_percent(HOLDOUT_SEED, "uid", "mid") < HOLDOUT_PERCENT
    rows = current.select("uid", "mid", "score")
    return rows.where(~held_out), rows.where(held_out)


def _count_and_mean(train: DataFrame) -> tuple[int, float]:
    row = train.agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean")).first()
    return row["n"], float(row["mean"] or 0.0)


def held_out_error(model: M.RatingModel, test: DataFrame) -> DataFrame:
    """``(test_rows, rmse, baseline_rmse)`` over the test pairs whose user and film were trained; the
    baseline predicts the training mean."""
    scored = M.predict_pairs(model, test).join(test, ["uid", "mid"])
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.sqrt(F.avg((F.col("score") - F.col("prediction")) ** 2)).alias("rmse"),
                      F.sqrt(F.avg((F.col("score") - F.lit(model.base)) ** 2)).alias("baseline_rmse"))


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a model trained without the held-out ratings, on those.

    The factors model the deviation from the training mean: with few ratings per user, factors that must
    also reproduce the mean overfit.
    """
    train, test = split_ratings(current_ratings_table(spark, data_dir))
    rows, mean = _count_and_mean(train)
    return held_out_error(M.fit_rating_model(train, base=mean), test).select(
        F.lit(rows).cast("long").alias("train_rows"), "test_rows", "rmse", "baseline_rmse")


def als_tuning(spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = (10, 20),
               regularisations: tuple[float, ...] = (0.01, 0.1, 0.3)) -> DataFrame:
    """Held-out error of each setting of the rating model; the best is fitted again on all current ratings
    and kept with this table under ``tuned_model`` in the published tables.

    Equal errors go to the smaller rank, then to the stronger regularisation.
    """
    current = current_ratings_table(spark, data_dir)
    train, test = (part.persist() for part in split_ratings(current))
    _, mean = _count_and_mean(train)
    tried = []
    for rank in ranks:
        for reg in regularisations:
            error = held_out_error(M.fit_rating_model(train, rank=rank, reg_param=reg, base=mean), test).first()
            tried.append((rank, reg, error["test_rows"], error["rmse"]))
    train.unpersist(), test.unpersist()
    best = min(tried, key=lambda t: (float("inf") if t[3] is None else t[3], t[0], -t[1]))
    store = TableStore.published(spark, data_dir)
    _, mean = _count_and_mean(current)
    M.fit_rating_model(current, rank=best[0], reg_param=best[1], base=mean).save(
        f"{store.root}/tuned_model/{input_fingerprint(spark, _inputs(data_dir))}-r{best[0]}-l{best[1]}")
    return store.write("tuning", spark.createDataFrame(
        [(*t, t == best) for t in tried], "rank int, regularisation double, test_rows long, rmse double, chosen boolean"))


def recs_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out ratings of 4 or more the model's top-20 lists contain, against popular films.

    Both lists are made from the training part alone, for the users of these ratings only.
    """
    store = TableStore.for_run(spark, "recs_ranking_quality")
    train, test = (store.write(name, part) for name, part in
                   zip(("train", "test"), split_ratings(current_ratings_table(spark, data_dir))))
    relevant = store.write("relevant", test.where(F.col("score") >= LIKED).select("uid", "mid")
                           .join(train.select("uid").distinct(), "uid", "left_semi"))
    users = relevant.select("uid").distinct()
    own = train.join(users, "uid", "left_semi").select("uid", "mid")
    rows, mean = _count_and_mean(train)
    if rows:
        by_model = M.unseen_recommendations(M.fit_rating_model(train, base=mean), own, TOP_K, users).select("uid", "mid")
    else:
        by_model = own
    raters = train.groupBy("mid").agg(F.count(F.lit(1)).alias("raters"))
    ranking = raters.select("mid", F.row_number().over(Window.orderBy(F.desc("raters"), "mid")).alias("position"))
    popular = fill_from_ranking(users.withColumn("open", F.lit(TOP_K)), own, ranking).select("uid", "mid")

    hit = lambda found, name: found.withColumn(name, F.lit(1))
    counted = (relevant.join(hit(by_model, "by_model"), ["uid", "mid"], "left")
               .join(hit(popular, "by_popularity"), ["uid", "mid"], "left")
               .agg(F.count_distinct("uid").alias("users"), F.count(F.lit(1)).alias("relevant"),
                    F.count("by_model").alias("model_hits"), F.count("by_popularity").alias("popular_hits")))
    return counted.select("*", F.try_divide("model_hits", "relevant").alias("model_recall"),
                          F.try_divide("popular_hits", "relevant").alias("popular_recall"))


def item_based_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 20 best unrated films by how alike their ratings are to those of the films they rated."""
    store = TableStore.published(spark, data_dir)
    current = current_ratings_table(spark, data_dir).select("uid", "mid", "score")
    similar = store.write("film_rating_similarity", film_similarities(current))
    return store.write("item_based_recs", item_based_recommendations(current, similar, TOP_K))


def co_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of films that the same users have rated, with the number of these users."""
    return co_rated_pairs(current_ratings_table(spark, data_dir)).select("mid", "other_mid", "raters")


def home_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 films each user sees: their own recommendations, then popular films they have not rated."""
    ratings = load_ratings(spark, data_dir).select("uid", "mid")
    others = [read_table(spark, data_dir, name).select("uid") for name in ("film_tags", "impressions")]
    users = ratings.select("uid").union(others[0]).union(others[1]).distinct()
    own = unseen_user_recs(spark, data_dir).select("uid", "rank", "mid")
    stats = film_rating_stats(current_ratings_table(spark, data_dir))
    best_first = Window.orderBy(F.desc("raters"), F.desc(F.round("mean_score", 6)), "mid")
    ranking = stats.select("mid", F.row_number().over(best_first).alias("position"))
    # Most users have a full list of their own; what the others have rated is all that must be left out.
    places = cut_lineage(users.join(own.groupBy("uid").agg(F.count(F.lit(1)).cast("int").alias("own")), "uid", "left")
                         .select("uid", F.coalesce("own", F.lit(0)).alias("own"))
                         .withColumn("open", F.lit(TOP_K) - F.col("own")).where(F.col("open") > 0))
    taken = ratings.union(own.select("uid", "mid")).join(places, "uid", "left_semi")
    filled = fill_from_ranking(places, taken, ranking).join(places, "uid")
    lists = (own.withColumn("source", F.lit("model"))
             .unionByName(filled.select("uid", (F.col("own") + F.col("place")).cast("int").alias("rank"), "mid",
                                        F.lit("popular").alias("source"))))
    return TableStore.published(spark, data_dir).write("home_recs", lists)


def recs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the catalogue, and of each genre, in the user recommendations that were last published.

    Reads the published table and trains nothing; it is an error if none has been published.
    """
    recommended = (TableStore.published(spark, data_dir).read("user_recs").select("mid").distinct()
                   .withColumn("recommended", F.lit(1)))
    films = film_table(spark, data_dir)
    scopes = (films.select("mid", F.lit("catalogue").alias("scope"), F.lit("").alias("genre"))
              .unionByName(film_genres(films).select("mid", F.lit("genre").alias("scope"), "genre")))
    return (scopes.join(recommended, "mid", "left").groupBy("scope", "genre")
            .agg(F.count(F.lit(1)).alias("films"), F.count("recommended").alias("recommended"))
            .withColumn("coverage", F.col("recommended") / F.col("films")))


def candidate_grid(spark: SparkSession, data_dir: str, film_count: int = 100) -> DataFrame:
    """Every rating user with every film of a given film set, and whether the pair was rated.

    The film set is a parameter (here the ``film_count`` smallest rated film ids). The grid has
    users x films rows by definition; the bounded set of film ids is attached to each user row
    as a literal array and exploded, so the grid is built where the users are, without a
    product operator or a shuffle of the grid.
    """
    ratings = load_ratings(spark, data_dir)
    film_ids = [r["mid"] for r in ratings.select("mid").distinct().orderBy("mid").limit(film_count).collect()]
    rows = ratings.where(F.col("mid").isin(film_ids)).select("uid", "mid")
    users = rows.select("uid").distinct()
    grid = users.select("uid", F.explode(F.array(*[F.lit(m).cast("long") for m in film_ids])).alias("mid"))
    rated = rows.distinct().withColumn("rated", F.lit(True))
    return (grid.join(rated, ["uid", "mid"], "left")
            .select("uid", "mid", F.coalesce("rated", F.lit(False)).alias("rated")))


# The candidate grid stated in plain SQL over the raw table (a view named film_ratings), for
# the default film set of the 100 smallest rated film ids.

CANDIDATE_GRID_SQL = """
WITH films AS (SELECT DISTINCT mid FROM film_ratings ORDER BY mid LIMIT 100),
     picked AS (SELECT r.uid, r.mid FROM film_ratings r JOIN films USING (mid)),
     users AS (SELECT DISTINCT uid FROM picked),
     rated AS (SELECT DISTINCT uid, mid FROM picked)
SELECT u.uid, f.mid, (r.uid IS NOT NULL) AS rated
FROM users u CROSS JOIN films f LEFT JOIN rated r ON r.uid = u.uid AND r.mid = f.mid
"""
