"""Known history, fair scores and reasons against plain Python (rows made up for the test, or the stored odd tables)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from reelspark.operators.fairscores import PENALTY, fair_scores
from reelspark.operators.history import rating_changes, with_known_history
from reelspark.plans import factors, features, ratings
from reelspark.session import TableStore

RATING = "uid long, mid long, score double, rated_at timestamp, received_at timestamp"


def test_history_known_before_each_impression(spark):
    r = random.Random(5)
    at = lambda: dt.datetime(2022, 1, 1) + dt.timedelta(hours=6 * r.randint(0, 16))  # few times, so many ties
    rated = [(r.randint(1, 4), r.randint(1, 4), r.choice([1.0, 2.5, 5.0]), at(), at()) for _ in range(150)]
    shown = [(i, r.randint(1, 5), r.randint(1, 5), at(), float(r.randint(0, 1))) for i in range(120)]
    expected = {}
    for imp_id, uid, mid, shown_at, clicked in shown:
        current = {}
        for row in rated:
            if row[4] < shown_at:
                current[row[:2]] = max(current.get(row[:2], ()), (row[3], row[4], row[2]))
        mean = lambda scores: sum(scores) / len(scores) if scores else None
        mine, films = ([s[2] for pair, s in current.items() if pair[i] == x] for i, x in ((0, uid), (1, mid)))
        before = [x for x in shown if x[2] == mid and x[3] < shown_at]
        expected[imp_id] = (uid, mid, shown_at, len(mine), mean(mine), len(films), mean(films), len(before),
                            sum(x[4] == 1 for x in before), clicked)
    found = with_known_history(spark.createDataFrame(shown, "imp_id long, uid long, mid long, shown_at timestamp, clicked double"),
                               rating_changes(spark.createDataFrame(rated + rated[:40], RATING)))
    assert {x.imp_id: tuple(x)[1:] for x in found.collect()} == expected


def test_history_without_ratings(spark):
    shown = spark.createDataFrame([(1, 1, 1, dt.datetime(2022, 1, 1), 1.0)], "imp_id long, uid long, mid long, shown_at timestamp, clicked double")
    found = with_known_history(shown, rating_changes(spark.createDataFrame([], RATING))).collect()
    assert [tuple(x)[4:] for x in found] == [(0, None, 0, None, 0, 0, 1.0)]


def test_training_rows_of_stored_impressions(spark, odd_dir):
    found = features.click_training_rows(spark, odd_dir).collect()
    assert sorted(x.imp_id for x in found) == sorted(x.imp_id for x in features.impressions_dedupe(spark, odd_dir).collect())
    assert any(x.film_raters for x in found) and any(x.film_shown for x in found)


def test_fair_scores_solve_the_normal_equations(spark, odd_dir):
    found = {x.mid: x for x in ratings.fair_film_scores(spark, odd_dir).collect()}
    plain = {x.mid: x for x in ratings.film_rating_stats(spark, odd_dir).collect()}
    assert {m: (x.raters, pytest.approx(x.mean_score)) for m, x in plain.items()} == {m: (x.raters, x.mean_score) for m, x in found.items()}
    rows = ratings.ratings_latest(spark, odd_dir).select("uid", "mid", "score").collect()
    mean = sum(x.score for x in rows) / len(rows)
    by_user, left = defaultdict(list), defaultdict(float)
    for x in rows:
        by_user[x.uid].append((x.mid, x.score - found[x.mid].fair_score))
    for scores in by_user.values():
        habit = sum(s for _, s in scores) / (len(scores) + PENALTY)
        for mid, s in scores:
            left[mid] += s - habit
    for mid, total in left.items():
        assert PENALTY * (found[mid].fair_score - mean) == pytest.approx(total, abs=1e-6)


def test_fair_scores_of_odd_tables(spark, tmp_path):
    same = spark.createDataFrame([(u, m, 3.0) for u in range(3) for m in range(2)], "uid long, mid long, score double")
    scores = fair_scores(same, TableStore(spark, str(tmp_path / "same"))).collect()
    assert sorted(tuple(x) for x in scores) == [(0, 3, 3.0, 3.0), (1, 3, 3.0, 3.0)]
    assert fair_scores(same.limit(0), TableStore(spark, str(tmp_path / "none"))).collect() == []


def test_reasons_are_ratings_of_the_user(spark, odd_dir):
    found = factors.recs_explained(spark, odd_dir).collect()
    rated = {(x.uid, x.mid) for x in ratings.ratings_latest(spark, odd_dir).collect()}
    assert found and all((x.uid, x.rated_mid) in rated and (x.uid, x.mid) not in rated for x in found)
