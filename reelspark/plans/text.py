"""Text jobs over film descriptions and tags: tokens, count vectors and word vectors, plus
catalogue and tag hygiene.

Each job is ``job(spark, data_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.text import normalize_tag, strip_controls, whitespace_tokens
from reelspark.operators.catalogue import film_conflicts, film_versions, merge_changes
from reelspark.operators.textfeatures import (count_terms_per_row, fit_word_vectors, mean_word_vectors, top_terms_of_lists,
                                              word_vector_table)
from reelspark.plans.ratings import film_table
from reelspark.session import TableStore, checkpoint_root, input_fingerprint, save_model, saved_model_path
from reelspark.sources.tables import read_table

VOCAB_SIZE = 5
MIN_DF = 1
TAG_VOCAB_SIZE = 3
WORD_VECTOR_SIZE = 6
DESCRIPTIONS_PER_TRAINING_TASK = 20_000


def load_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def description_tokens(films: DataFrame, drop_empty: bool = False) -> DataFrame:
    """``(mid, tokens)`` per film row; a null description gives no tokens."""
    tokens = F.coalesce(whitespace_tokens("descri"), F.array().cast("array<string>"))
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return films.select("mid", tokens.alias("tokens"))


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film row and token position: lower-case tokens split at each white space."""
    films = load_films(spark, data_dir)
    return (films.select("mid", F.posexplode(whitespace_tokens("descri")).alias("pos", "token"))
            .select("mid", F.col("pos").cast("int"), "token"))


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the 5 most frequent description terms in each film row's description."""
    docs = description_tokens(load_films(spark, data_dir))
    vocabulary = top_terms_of_lists(docs, "tokens", VOCAB_SIZE, MIN_DF)
    return count_terms_per_row(docs, ["mid"], "tokens", vocabulary)


def tag_documents(tags: DataFrame) -> DataFrame:
    """``(mid, term)`` per non-null tag row: the whole tag, stripped and lower-cased."""
    return tags.where(F.col("tag").isNotNull()).select("mid", F.lower(strip_controls("tag")).alias("term"))


def count_vectors_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of a given tag vocabulary per film, in the vocabulary's order.

    The vocabulary here is the 3 most frequent normalised tags of the table (ties by term);
    any list works. Counting is one aggregation per (film, term) after a semi-join with the
    short vocabulary, so only matching tag rows are shuffled.
    """
    terms = tag_documents(read_table(spark, data_dir, "film_tags"))
    ranked = (terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), F.col("term")).limit(TAG_VOCAB_SIZE).collect())
    vocabulary = [r["term"] for r in ranked]
    index = F.array_position(F.array(*[F.lit(t) for t in vocabulary]), F.col("term")) - 1
    return (terms.where(F.col("term").isin(vocabulary))
            .groupBy("mid", "term").agg(F.count(F.lit(1)).cast("double").alias("count"))
            .select("mid", index.cast("int").alias("term_index"), "term", "count"))


def _word_model(spark: SparkSession, data_dir: str) -> Word2VecModel:
    """Skip-gram model of the descriptions, fitted once per input snapshot and kept."""
    digest = input_fingerprint(spark, [f"{data_dir.rstrip('/')}/films.parquet"])
    folder = f"{checkpoint_root(spark)}/reelspark/models/word-vectors-{WORD_VECTOR_SIZE}-{digest}"
    path = saved_model_path(spark, folder)
    if path is not None:
        return Word2VecModel.load(path)
    docs = description_tokens(load_films(spark, data_dir), drop_empty=True)
    model = fit_word_vectors(docs, "tokens", vector_size=WORD_VECTOR_SIZE,
                             num_partitions=1 + docs.count() // DESCRIPTIONS_PER_TRAINING_TASK)
    return Word2VecModel.load(save_model(model, folder))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-dimensional skip-gram vectors of every description word."""
    return word_vector_table(_word_model(spark, data_dir))


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word vector of each film row's description (unknown words count in the divisor)."""
    words = word_vector_table(_word_model(spark, data_dir))
    docs = description_tokens(load_films(spark, data_dir), drop_empty=True)
    # Film ids repeat, so rows get a number; stored, as both sides of a join read it.
    numbered = TableStore.for_run(spark, "document_vectors").write(
        "tokens", docs.select("mid", "tokens", F.monotonically_increasing_id().alias("row")))
    vectors = mean_word_vectors(numbered, "row", "tokens", words, WORD_VECTOR_SIZE)
    return numbered.select("row", "mid").join(vectors, "row").select("mid", "vector")


def catalogue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per film id, merged into the film table."""
    return film_table(spark, data_dir)


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each film's catalogue row with its period of validity; new changes are merged into
    the changes known so far, so one that arrives late repairs the versions around it."""
    changes = TableStore.published(spark, data_dir).merge_new_files(
        "film_changes", {"changes": f"{data_dir.rstrip('/')}/film_changes.parquet"},
        lambda known, new: merge_changes(known, new["changes"]))
    return film_versions(changes)


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids sent more than once with different cleaned content, and which fields differ."""
    return film_conflicts(load_films(spark, data_dir))


def tags_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tags per film: distinct taggers, uses and first and last use."""
    tags = read_table(spark, data_dir, "film_tags")
    cleaned = tags.select("uid", "mid", "tagged_at", normalize_tag("tag").alias("tag")).where(F.col("tag").isNotNull())
    return (cleaned.groupBy("mid", "tag")
            .agg(F.count_distinct("uid").alias("users"), F.count(F.lit(1)).alias("uses"),
                 F.min("tagged_at").alias("first_at"), F.max("tagged_at").alias("last_at")))


# The catalogue jobs stated in plain SQL over the raw table (a view named films).

_CLEANED_FILMS_CTE = r"""
WITH cleaned AS (
  SELECT mid,
         nullif(regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS name,
         nullif(regexp_replace(descri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS descri,
         nullif(regexp_replace(timelong, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS timelong,
         nullif(regexp_replace(issue, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS issue,
         nullif(regexp_replace(shoot, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS shoot,
         nullif(regexp_replace(language, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS language,
         nullif(regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS genres,
         nullif(regexp_replace(actors, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS actors,
         nullif(regexp_replace(directors, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS directors
  FROM films
)
"""

MERGED_FILMS_SQL = _CLEANED_FILMS_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY name NULLS FIRST, genres NULLS FIRST,
           descri NULLS FIRST, timelong NULLS FIRST, issue NULLS FIRST, shoot NULLS FIRST,
           language NULLS FIRST, actors NULLS FIRST, directors NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY mid) AS copies
  FROM cleaned
)
SELECT mid, name, descri, timelong, issue, shoot, language, genres, actors, directors, copies
FROM ranked WHERE rn = 1
"""

CATALOGUE_CONFLICTS_SQL = _CLEANED_FILMS_CTE + """
SELECT mid, copies, variants, fields FROM (
  SELECT mid, count(*) AS copies,
         count(DISTINCT row(name, descri, timelong, issue, shoot, language, genres, actors, directors)) AS variants,
         list_sort(list_distinct([
    CASE WHEN min(name) <> max(name) OR (count(name) > 0 AND count(name) < count(*)) THEN 'name' END,
    CASE WHEN min(descri) <> max(descri) OR (count(descri) > 0 AND count(descri) < count(*)) THEN 'descri' END,
    CASE WHEN min(timelong) <> max(timelong) OR (count(timelong) > 0 AND count(timelong) < count(*)) THEN 'timelong' END,
    CASE WHEN min(issue) <> max(issue) OR (count(issue) > 0 AND count(issue) < count(*)) THEN 'issue' END,
    CASE WHEN min(shoot) <> max(shoot) OR (count(shoot) > 0 AND count(shoot) < count(*)) THEN 'shoot' END,
    CASE WHEN min(language) <> max(language) OR (count(language) > 0 AND count(language) < count(*)) THEN 'language' END,
    CASE WHEN min(genres) <> max(genres) OR (count(genres) > 0 AND count(genres) < count(*)) THEN 'genres' END,
    CASE WHEN min(actors) <> max(actors) OR (count(actors) > 0 AND count(actors) < count(*)) THEN 'actors' END,
    CASE WHEN min(directors) <> max(directors) OR (count(directors) > 0 AND count(directors) < count(*)) THEN 'directors' END
         ])) AS fields
  FROM cleaned GROUP BY mid) t
WHERE copies > 1 AND variants > 1
"""

FIXED_VOCABULARY_COUNTS_SQL = r"""
WITH terms AS (
  SELECT mid, lower(regexp_replace(tag, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM film_tags WHERE tag IS NOT NULL
), vocabulary AS (
  SELECT term, row_number() OVER (ORDER BY n DESC, term) - 1 AS term_index
  FROM (SELECT term, count(*) AS n FROM terms GROUP BY term) t
  ORDER BY n DESC, term LIMIT 3
)
SELECT t.mid, CAST(v.term_index AS INTEGER) AS term_index, t.term, CAST(count(*) AS DOUBLE) AS count
FROM terms t JOIN vocabulary v ON t.term = v.term
GROUP BY t.mid, v.term_index, t.term
"""
