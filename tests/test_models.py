"""Invariants of the fitted models, where no SQL can state the result."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from reelspark.operators.encoding import principal_components, project
from reelspark.plans.ratings import current_ratings_table


def test_pca_matches_numpy_up_to_sign(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 4)) @ np.diag([3.0, 2.0, 1.0, 0.5])
    df = spark.createDataFrame([([float(v) for v in row],) for row in x], "v array<double>")
    pc, _ = principal_components(df, "v", 2)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        assert min(np.abs(pc[:, j] - top[:, j]).max(), np.abs(pc[:, j] + top[:, j]).max()) < 1e-6
    projected = np.array([r["pc"] for r in project(df, "v", pc).collect()])
    assert np.allclose(projected, x @ pc)


def test_word_vectors_differ_across_frequent_words(spark, small_dir):
    from reelspark.plans import text
    vectors = text.word_vectors(spark, small_dir)
    assert vectors.count() > 1
    assert vectors.select("vector").distinct().count() > 1


def test_description_vectors_are_means_of_word_vectors(spark, small_dir):
    from reelspark.plans import text
    words = {r.word: r.vector for r in text.word_vectors(spark, small_dir).collect()}
    rows = text.description_tokens(text.load_films(spark, small_dir), drop_empty=True).select("mid", "tokens").collect()
    want = sorted((r.mid, [sum(words[t][i] for t in r.tokens if t in words) / max(1, len(r.tokens)) for i in range(6)])
                  for r in rows)
    found = sorted((r.mid, r.vector) for r in text.document_vectors(spark, small_dir).collect())
    assert [m for m, _ in found] == [m for m, _ in want]
    assert all(abs(a - b) < 1e-5 for (_, x), (_, y) in zip(found, want) for a, b in zip(x, y))
