"""Recommendation jobs against plain Python (ratings made up for the test, or the stored odd tables)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from reelspark.operators.impressions import with_next_rating
from reelspark.operators.ranking import fill_from_ranking
from reelspark.plans import factors, features, ratings

WIDE = 2 ** 40


@pytest.fixture(scope="module")
def wide_ratings(spark):
    r = random.Random(8)
    rows = [(u * WIDE, -m * WIDE, float(r.randint(1, 10)) / 2) for u in range(30) for m in r.sample(range(12), 5)]
    rows += [(3 * WIDE, m, 5.0) for m in range(50, 80)]  # films that only this user rated, and alike: equal factors
    return spark.createDataFrame(rows, "uid long, mid long, score double")


def test_places_filled_from_one_ranking(spark):
    r = random.Random(3)
    ranked = r.sample(range(100, 140), 25)
    taken = {u: set(r.sample(range(95, 145), r.randint(0, 40))) for u in range(20)} | {20: set(ranked), 21: set()}
    places = {u: r.randint(0, 8) for u in taken} | {21: 99}
    found = defaultdict(list)
    for x in sorted(fill_from_ranking(
            spark.createDataFrame(list(places.items()), "uid long, open int"),
            spark.createDataFrame([(u, m) for u, films in taken.items() for m in films] * 2, "uid long, mid long"),
            spark.createDataFrame([(m, i) for i, m in enumerate(ranked, 1)], "mid long, position int")).collect()):
        found[x.uid].append((x.place, x.mid))
    for u, films in taken.items():
        assert found[u] == list(enumerate([m for m in ranked if m not in films][:places[u]], 1))


def test_next_rating(spark):
    r = random.Random(4)
    at = lambda: dt.datetime(2022, 1, 1) + dt.timedelta(hours=r.randint(0, 12))
    shown = [(i, r.randint(1, 3), r.randint(1, 3), at()) for i in range(80)]
    rated = [(r.randint(1, 3), r.randint(1, 4), r.choice([1.0, 2.0, 5.0]), at(), at()) for _ in range(60)]
    expected = {}
    for imp_id, uid, mid, shown_at in shown:
        later = [x for x in rated if x[:2] == (uid, mid) and x[3] >= shown_at]
        first = min((x[3] for x in later), default=None)
        best = max(((x[4], x[2]) for x in later if x[3] == first), default=(None, None))
        expected[imp_id] = (uid, mid, shown_at, first, best[1])
    found = with_next_rating(
        spark.createDataFrame(shown, "imp_id long, uid long, mid long, shown_at timestamp"),
        spark.createDataFrame(rated + rated[:9], "uid long, mid long, score double, rated_at timestamp, received_at timestamp"))
    assert {x.imp_id: tuple(x)[1:] for x in found.collect()} == expected


def test_every_impression_keeps_its_row(spark, odd_dir):
    found = features.impression_ratings(spark, odd_dir).collect()
    shown = {x.imp_id for x in spark.read.parquet(f"{odd_dir}/impressions.parquet").collect()}
    assert sorted(x.imp_id for x in found) == sorted(shown)
    assert all(x.rated_at is None or x.rated_at >= x.shown_at for x in found)


def test_home_lists(spark, odd_dir):
    read = lambda name: spark.read.parquet(f"{odd_dir}/{name}.parquet").collect()
    rated = {(x.uid, x.mid) for x in read("film_ratings")}
    own = defaultdict(list)
    for x in sorted(factors.unseen_user_recs(spark, odd_dir).collect()):
        own[x.uid].append(x.mid)
    popular = [x.mid for x in sorted(ratings.film_rating_stats(spark, odd_dir).collect(),
                                     key=lambda x: (-x.raters, -round(x.mean_score, 6), x.mid))]
    found = defaultdict(list)
    for x in sorted(factors.home_recs(spark, odd_dir).collect()):
        found[x.uid].append((x.rank, x.mid, x.source))
    users = {x.uid for name in ("film_ratings", "film_tags", "impressions") for x in read(name)}
    for u in users:
        more = [m for m in popular if (u, m) not in rated and m not in own[u]][:20 - len(own[u])]
        expected = [(m, "model") for m in own[u]] + [(m, "popular") for m in more]
        assert found.pop(u, []) == [(i, *x) for i, x in enumerate(expected, 1)]
    assert not found


def test_only_lists_with_open_places_are_compared_with_popular_films(spark, tmp_path, monkeypatch):
    r, day = random.Random(4), dt.datetime(2024, 1, 1)
    rated = [(u, m, r.choice([3.5, 4.0, 5.0]), day, day) for u in range(12) for m in r.sample(range(60), 15)]
    text = ("name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors")
    tables = {"films": ([(m, *["x"] * len(text)) for m in range(60)], "mid long, " + ", ".join(f"{c} string" for c in text)),
              "film_ratings": (rated, "uid long, mid long, score double, rated_at timestamp, received_at timestamp"),
              "film_tags": ([(1,)], "uid long"), "impressions": ([(99,)], "uid long")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    compared, fill = [], factors.fill_from_ranking

    def watched(places, taken, ranking):
        compared.append({x.uid for x in places.collect()} | {x.uid for x in taken.collect()})
        return fill(places, taken, ranking)

    monkeypatch.setattr(factors, "fill_from_ranking", watched)
    lists = factors.home_recs(spark, str(tmp_path)).collect()
    full = {x.uid for x in lists if x.rank == 20 and x.source == "model"}
    assert full and 99 in compared[0] and not full & compared[0]
    assert len([x for x in lists if x.uid == 99 and x.source == "popular"]) == 20


def test_tuning_and_ranking_quality(spark, small_dir):
    tried = factors.als_tuning(spark, small_dir, ranks=(2, 4), regularisations=(0.1, 0.3)).collect()
    test_rows = factors.als_holdout_rmse(spark, small_dir).first().test_rows
    assert len(tried) == 4 and {x.test_rows for x in tried} == {test_rows}
    assert [x.rmse for x in tried if x.chosen] == [min(x.rmse for x in tried)]

    train, test = (part.collect() for part in factors.split_ratings(ratings.current_ratings_table(spark, small_dir)))
    own = defaultdict(set)
    for x in train:
        own[x.uid].add(x.mid)
    relevant = [(x.uid, x.mid) for x in test if x.score >= 4 and x.uid in own]
    popular = [m for m, _ in sorted(Counter(x.mid for x in train).items(), key=lambda c: (-c[1], c[0]))]
    hits = sum(m in [p for p in popular if p not in own[u]][:20] for u, m in relevant)
    quality = factors.recs_ranking_quality(spark, small_dir).first()
    assert (quality.users, quality.relevant, quality.popular_hits) == (len({u for u, _ in relevant}), len(relevant), hits)
    assert 0 < quality.model_hits <= quality.relevant and quality.model_recall == quality.model_hits / quality.relevant
