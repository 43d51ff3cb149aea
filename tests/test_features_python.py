"""Readers, vocabularies, selection, residuals and factor tables against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from reelspark.operators.encoding import best_feature, chi_square_scores
from reelspark.plans import features, text
from reelspark.sources.tables import read_header_csv


def test_header_csv_gets_its_types_from_the_data(spark, tmp_path):
    (tmp_path / "flowers.csv").write_text("sepal_length,species,n\n5.1, setosa,1\n,,2\n4.9,virginica,\n")
    table = read_header_csv(spark, str(tmp_path / "flowers.csv"))
    assert table.dtypes == [("sepal_length", "double"), ("species", "string"), ("n", "int")]
    assert [tuple(x) for x in table.collect()] == [(5.1, " setosa", 1), (None, None, 2), (4.9, "virginica", None)]


def test_counts_of_learned_terms(spark, odd_dir):
    found = text.count_vectors(spark, odd_dir).collect()
    docs = [(x.mid, re.sub(r"\s+$", "", x.descri).lower()) for x in text.load_films(spark, odd_dir).collect() if x.descri is not None]
    docs = [(mid, re.split(r"\s", t)) for mid, t in docs if t]
    totals = Counter(w for _, words in docs for w in words)
    terms = [t for t, _ in sorted(totals.items(), key=lambda c: (-c[1], c[0].encode()))[:text.VOCAB_SIZE]]
    expected = Counter((mid, terms.index(w), w, words.count(w)) for mid, words in docs for w in set(words) & set(terms))
    assert Counter((x[0], x[1], x[2], int(x[3])) for x in found) == expected


def test_chi_square_and_the_chosen_feature(spark, odd_dir):
    rows = [(x.features, x.clicked) for x in features.with_features(spark, odd_dir).collect()]
    scores = {x.feature: x for x in features.chi_square_scores(spark, odd_dir).collect()}
    for d in features.CHI_SQUARE_DIMS:
        seen = Counter((f[d], y) for f, y in rows)
        values, labels = Counter(f[d] for f, _ in rows), Counter(y for _, y in rows)
        statistic = sum((seen[v, y] - n * m / len(rows)) ** 2 / (n * m / len(rows)) for v, n in values.items() for y, m in labels.items())
        assert scores[d].statistic == pytest.approx(statistic)
        assert scores[d].degrees_of_freedom == (len(values) - 1) * (len(labels) - 1)
    best = min(scores.values(), key=lambda x: (x.p_value, -x.statistic, x.feature)).feature
    assert {x.selected for x in features.chi_square_select(spark, odd_dir).collect()} == {best}
    made_up = spark.createDataFrame([([float(i % 2), float(i % 3)], float(i % 2)) for i in range(60)], "v array<double>, y double")
    assert best_feature(chi_square_scores(made_up, "v", [0, 1], "y")) == 0
