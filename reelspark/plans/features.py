"""Feature-engineering jobs over impressions and specimens: indexing, one-hot encoding,
assembling, scaling, chi-squared selection, PCA and repeatable splits.

Each job is ``job(spark, data_dir)`` returning a DataFrame. Fitted state (dictionaries, moments,
covariances) is learned with one distributed aggregation; applying it is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.text import strip_controls
from reelspark.operators import encoding as E
from reelspark.operators.history import rating_changes, with_known_history
from reelspark.operators.impressions import dedupe_impressions, with_next_rating
from reelspark.operators.ratings import validate_ratings
from reelspark.plans.ratings import load_ratings
from reelspark.session import TableStore
from reelspark.sources.tables import read_table

SPLIT_SEED = 10
TEST_PERCENT = 20
CHI_SQUARE_DIMS = [2, 3, 5]


def load_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression rows that carry a feature vector (repeats kept)."""
    return load_impressions(spark, data_dir).where(F.col("features").isNotNull())


def _city_index(spark: SparkSession, data_dir: str):
    imps = load_impressions(spark, data_dir).where(F.col("city").isNotNull())
    model = E.fit_label_index(imps, "city", "city_index")
    return imps, model


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each impression's city mapped to its index by descending city frequency."""
    imps, model = _city_index(spark, data_dir)
    return model.transform(imps).select("imp_id", "city", "city_index")


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned city dictionary: index, label and row count."""
    imps, model = _city_index(spark, data_dir)
    return E.label_dictionary(imps, "city", model)


def index_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """City indices decoded back to labels from the dictionary in the column's metadata."""
    imps, model = _city_index(spark, data_dir)
    indexed = model.transform(imps).select("imp_id", "city_index")
    return E.decode_index(indexed, "city_index", "city_decoded").select("imp_id", "city_index", "city_decoded")


def species_labels(specimens: DataFrame) -> list[str]:
    """Trimmed non-blank species by descending count, ties in binary order (a short list)."""
    counts = (specimens.select(strip_controls("species").alias("s")).where(F.col("s") != "")
              .groupBy("s").count().orderBy(F.col("count").desc(), F.col("s")))
    return [r["s"] for r in counts.collect()]


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in class predictions from petal length, decoded with an explicit label list."""
    specimens = read_table(spark, data_dir, "specimens")
    labels = species_labels(specimens)
    pl = F.col("petal_length")
    scored = (specimens.where(pl.isNotNull())
              .select("petal_length", F.when(pl < 2.5, 0.0).when(pl < 5.0, 1.0).otherwise(2.0).alias("prediction")))
    return E.decode_with_labels(scored, "prediction", labels, "predicted_species")


def one_hot_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and slot indices one-hot encoded together, the last category of each dropped."""
    imps = load_impressions(spark, data_dir)
    device = E.fit_label_index(imps, "device", "device_index")
    staged = device.transform(imps).withColumn("slot_index", (F.col("slot") - 1).cast("double"))
    encoded, _ = E.one_hot_positions(staged, ["device_index", "slot_index"], drop_last=True)
    return encoded.select("imp_id", F.col("device_index_size").alias("device_size"),
                          F.col("device_index_hot").alias("device_hot"),
                          F.col("slot_index_size").alias("slot_size"), F.col("slot_index_hot").alias("slot_hot"))


def one_hot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names indexed and one-hot encoded with every category kept."""
    imps, model = _city_index(spark, data_dir)
    encoded, _ = E.one_hot_positions(model.transform(imps), ["city_index"], drop_last=False)
    return encoded.select("imp_id", "city", F.col("city_index_size").alias("size"), F.col("city_index_hot").alias("hot"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """[slot, clicked, six features] as one vector per impression with features."""
    rows = with_features(spark, data_dir)
    return E.assemble(rows, ["slot", "clicked", "features"]).select("imp_id", "vector")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature dimension rescaled to [0, 1]."""
    return E.minmax_scale(with_features(spark, data_dir), "features").select("imp_id", "scaled")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature dimension centred and divided by its sample standard deviation."""
    return E.standard_scale(with_features(spark, data_dir), "features").select("imp_id", "scaled")


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared test of the discrete feature dimensions against the click label."""
    return E.chi_square_scores(with_features(spark, data_dir), "features", CHI_SQUARE_DIMS, "clicked")


def chi_square_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single discrete dimension most dependent on clicks, and its value on each row."""
    rows = with_features(spark, data_dir)
    chosen = E.best_feature(E.chi_square_scores(rows, "features", CHI_SQUARE_DIMS, "clicked"))
    return rows.select("imp_id", F.lit(chosen).cast("int").alias("selected"),
                       F.col("features")[chosen].alias("value"))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred projection onto the three leading principal components, with variance shares."""
    rows = with_features(spark, data_dir)
    components, explained = E.principal_components(rows, "features", 3)
    return (E.project(rows, "features", components)
            .select("imp_id", "pc", F.array(*[F.lit(x) for x in explained]).alias("explained")))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 train/test assignment by a hash of (seed, imp_id)."""
    imps = load_impressions(spark, data_dir)
    return imps.select("imp_id", E.split_part(SPLIT_SEED, TEST_PERCENT, "imp_id").alias("part"))


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a fixed click rule (slot 1-2 on a TV predicts a click) over all impressions."""
    imps = load_impressions(spark, data_dir)
    prediction = F.when((F.col("slot") <= 2) & (F.col("device") == "tv"), 1.0).otherwise(0.0)
    correct = (prediction == F.col("clicked")).cast("long")
    return (imps.agg(F.count(F.lit(1)).alias("rows"), F.sum(correct).alias("correct"))
            .select("rows", F.coalesce("correct", F.lit(0)).alias("correct"),
                    F.try_divide(F.col("correct"), F.col("rows")).cast("double").alias("accuracy")))


def impressions_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per impression id with the number of delivered copies."""
    result = dedupe_impressions(load_impressions(spark, data_dir))
    return TableStore.for_run(spark, "impressions_dedupe").write("impressions", result)


def impression_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film shown to a user, the rating that user gave it next, if any."""
    valid, _ = validate_ratings(load_ratings(spark, data_dir), read_table(spark, data_dir, "films"))
    shown = load_impressions(spark, data_dir).select("imp_id", "uid", "mid", "shown_at").dropDuplicates(["imp_id"])
    return with_next_rating(shown, valid)


def click_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film shown, what was known about user and film just before: training rows for click models."""
    valid, _ = validate_ratings(load_ratings(spark, data_dir), read_table(spark, data_dir, "films"))
    changes = TableStore.for_run(spark, "click_training_rows").write("rating_changes", rating_changes(valid))
    shown = (load_impressions(spark, data_dir).select("imp_id", "uid", "mid", "shown_at", "clicked")
             .dropDuplicates(["imp_id"]))
    return with_known_history(shown, changes)


def click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate per device and slot over distinct impressions."""
    distinct = dedupe_impressions(load_impressions(spark, data_dir))
    return (distinct.groupBy("device", "slot")
            .agg(F.count(F.lit(1)).alias("shown"), F.sum(F.col("clicked")).cast("long").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("shown")))


# Plain-SQL statements of the impression jobs over the raw table (a view named impressions).

DEDUPED_IMPRESSIONS_SQL = """
SELECT imp_id, min(uid) AS uid, min(mid) AS mid, min(shown_at) AS shown_at, min(city) AS city,
       min(device) AS device, min(slot) AS slot, min(features) AS features, min(clicked) AS clicked,
       count(*) AS copies
FROM impressions GROUP BY imp_id
"""

CLICK_RATES_SQL = """
WITH d AS (SELECT imp_id, min(device) AS device, min(slot) AS slot, min(clicked) AS clicked
           FROM impressions GROUP BY imp_id)
SELECT device, slot, count(*) AS shown, CAST(sum(clicked) AS BIGINT) AS clicks,
       CAST(sum(clicked) AS BIGINT) / count(*) AS ctr
FROM d GROUP BY device, slot
"""

_CITY_DICTIONARY_CTE = """
WITH freq AS (SELECT city, count(*) AS n FROM impressions WHERE city IS NOT NULL GROUP BY city),
     dictionary AS (SELECT city, n, row_number() OVER (ORDER BY n DESC, city) - 1 AS idx FROM freq)
"""

CITY_INDEX_SQL = _CITY_DICTIONARY_CTE + """
SELECT i.imp_id, i.city, CAST(d.idx AS DOUBLE) AS city_index
FROM impressions i JOIN dictionary d ON i.city = d.city
"""

CITY_DICTIONARY_SQL = _CITY_DICTIONARY_CTE + """
SELECT CAST(idx AS INTEGER) AS idx, city AS label, n AS freq FROM dictionary
"""

CITY_DECODED_SQL = _CITY_DICTIONARY_CTE + """
SELECT i.imp_id, CAST(d.idx AS DOUBLE) AS city_index, d.city AS city_decoded
FROM impressions i JOIN dictionary d ON i.city = d.city
"""

TRAIN_TEST_PARTS_SQL = """
SELECT imp_id,
       CASE WHEN CAST('0x' || substr(md5('10:' || CAST(imp_id AS VARCHAR)), 1, 8) AS UBIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS part
FROM impressions
"""

FIXED_RULE_ACCURACY_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN slot <= 2 AND device = 'tv' THEN 1.0 ELSE 0.0 END) = clicked) AS correct,
       count(*) FILTER (WHERE (CASE WHEN slot <= 2 AND device = 'tv' THEN 1.0 ELSE 0.0 END) = clicked)
         / count(*) AS accuracy
FROM impressions
"""

ASSEMBLED_FEATURES_SQL = """
SELECT imp_id, list_concat([CAST(slot AS DOUBLE), clicked], features) AS vector
FROM impressions WHERE features IS NOT NULL
"""

_FEATURE_CELLS_CTE = """
WITH kept AS (SELECT imp_id, features, row_number() OVER () AS rid FROM impressions WHERE features IS NOT NULL),
     cells AS (SELECT rid, imp_id, generate_subscripts(features, 1) AS j, unnest(features) AS x FROM kept)
"""

MINMAX_SCALED_SQL = _FEATURE_CELLS_CTE + """
, stats AS (SELECT j, min(x) AS lo, max(x) AS hi FROM cells GROUP BY j)
SELECT imp_id, list(CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY j) AS scaled
FROM cells JOIN stats USING (j) GROUP BY rid, imp_id
"""

STANDARD_SCALED_SQL = _FEATURE_CELLS_CTE + """
, stats AS (SELECT j, avg(x) AS m, stddev_samp(x) AS s FROM cells GROUP BY j)
SELECT imp_id, list(CASE WHEN s = 0 OR s IS NULL THEN 0.0 ELSE (x - m) / s END ORDER BY j) AS scaled
FROM cells JOIN stats USING (j) GROUP BY rid, imp_id
"""

CITY_ONE_HOT_SQL = _CITY_DICTIONARY_CTE + """
SELECT i.imp_id, i.city, CAST((SELECT count(*) FROM freq) AS INTEGER) AS size, CAST(d.idx AS INTEGER) AS hot
FROM impressions i JOIN dictionary d ON i.city = d.city
"""

DEVICE_SLOT_ONE_HOT_SQL = """
WITH freq AS (SELECT device, count(*) AS n FROM impressions WHERE device IS NOT NULL GROUP BY device),
     dictionary AS (SELECT device, row_number() OVER (ORDER BY n DESC, device) - 1 AS idx FROM freq),
     sizes AS (SELECT (SELECT max(idx) FROM dictionary) AS device_size,
                      (SELECT max(slot) - 1 FROM impressions) AS slot_size)
SELECT i.imp_id, CAST(z.device_size AS INTEGER) AS device_size,
       CAST(CASE WHEN d.idx < z.device_size THEN d.idx END AS INTEGER) AS device_hot,
       CAST(z.slot_size AS INTEGER) AS slot_size,
       CAST(CASE WHEN i.slot - 1 < z.slot_size THEN i.slot - 1 END AS INTEGER) AS slot_hot
FROM impressions i JOIN dictionary d ON i.device = d.device CROSS JOIN sizes z
"""
