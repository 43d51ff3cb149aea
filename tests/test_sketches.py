"""Approximate aggregates against exact answers over the sample and odd tables."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from reelspark.operators import ratings as R
from reelspark.plans import ratings


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_raters_within_error(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    est = {r["mid"]: r["raters"] for r in ratings.approx_distinct_raters(spark, data_dir).collect()}
    exact = {r["mid"]: r["n"] for r in ratings.load_ratings(spark, data_dir).groupBy("mid")
             .agg(F.count_distinct("uid").alias("n")).collect()}
    assert set(est) == set(exact)
    for mid, n in exact.items():
        if n < 10:
            assert est[mid] == n
        else:
            assert abs(est[mid] - n) <= 0.15 * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_score_quantiles_within_rank_error(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    got = {r["mid"]: (r["q1"], r["median"], r["q3"]) for r in ratings.approx_score_quantiles(spark, data_dir).collect()}
    valid, _ = R.validate_ratings(ratings.load_ratings(spark, data_dir), ratings.load_films(spark, data_dir))
    scores = {r["mid"]: sorted(r["s"]) for r in valid.groupBy("mid").agg(F.collect_list("score").alias("s")).collect()}
    assert set(got) == set(scores)
    for mid, values in scores.items():
        n = len(values)
        for p, q in zip((0.25, 0.5, 0.75), got[mid]):
            assert q in values
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
            # Some rank held by the returned value lies within 0.01 * n of p * n, allowing one
            # position for rounding p * n to a whole rank.
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n
