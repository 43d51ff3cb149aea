"""Rating and impression jobs against their plain-SQL statements, on sample and odd tables."""

from __future__ import annotations

import pytest

from reelspark.plans import factors, features, ratings, text
from sqlcheck import assert_same

CASES = [
    (ratings.ratings_validate, ratings.QUARANTINED_RATINGS_SQL),
    (ratings.ratings_latest, ratings.CURRENT_RATINGS_SQL),
    (ratings.film_rating_stats, ratings.FILM_RATING_STATS_SQL),
    (ratings.user_activity, ratings.USER_ACTIVITY_SQL),
    (ratings.user_top_rated, ratings.USER_TOP_RATED_SQL),
    (ratings.genre_popularity, ratings.GENRE_POPULARITY_SQL),
    (ratings.genre_top_films, ratings.GENRE_TOP_FILMS_SQL),
    (ratings.user_genre_profile, ratings.USER_GENRE_PROFILE_SQL),
    (ratings.late_ratings, ratings.LATE_RATINGS_SQL),
    (ratings.distinct_ids, ratings.DISTINCT_RATING_IDS_SQL),
    (features.impressions_dedupe, features.DEDUPED_IMPRESSIONS_SQL),
    (features.click_rates, features.CLICK_RATES_SQL),
    (features.string_index, features.CITY_INDEX_SQL),
    (features.label_dictionary, features.CITY_DICTIONARY_SQL),
    (features.index_to_string, features.CITY_DECODED_SQL),
    (features.train_test_split, features.TRAIN_TEST_PARTS_SQL),
    (features.classifier_accuracy, features.FIXED_RULE_ACCURACY_SQL),
    (features.assemble_features, features.ASSEMBLED_FEATURES_SQL),
    (features.minmax_scale, features.MINMAX_SCALED_SQL),
    (features.standard_scale, features.STANDARD_SCALED_SQL),
    (features.one_hot_full, features.CITY_ONE_HOT_SQL),
    (features.one_hot_multi, features.DEVICE_SLOT_ONE_HOT_SQL),
    (text.catalogue_merge, text.MERGED_FILMS_SQL),
    (text.count_vectors_fixed, text.FIXED_VOCABULARY_COUNTS_SQL),
    (ratings.user_rating_lists, ratings.USER_RATING_LISTS_SQL),
    (text.catalogue_conflicts, text.CATALOGUE_CONFLICTS_SQL),
    (factors.candidate_grid, factors.CANDIDATE_GRID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_equals_sql(spark, small_dir, odd_dir, which, job, sql):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, data_dir), sql, data_dir)
