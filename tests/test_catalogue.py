"""Catalogue merge and conflict report."""

from __future__ import annotations

from reelspark.operators.catalogue import FILM_SCHEMA, film_conflicts, merge_films


def film(mid, name="A (1990)", genres="Drama", **kw):
    fields = dict(descri="d", timelong="90 minutes", issue="May 1, 1990", shoot="1990", language="English",
                  actors="x", directors="y")
    fields.update(kw)
    return (mid, name, fields["descri"], fields["timelong"], fields["issue"], fields["shoot"], fields["language"],
            genres, fields["actors"], fields["directors"])


ROWS = [film(1), film(1, name=" A (1990)\t"), film(2, genres="Comedy"), film(2, name="B (1991)", genres="Action"),
        film(3, actors=None), film(3, actors="")]


def test_merge_is_order_independent_and_counts_copies(spark):
    df = spark.createDataFrame(ROWS, FILM_SCHEMA)
    at_once = sorted(tuple(r) for r in merge_films(df).collect())
    first, second = spark.createDataFrame(ROWS[3:], FILM_SCHEMA), spark.createDataFrame(ROWS[:3], FILM_SCHEMA)
    stepwise = sorted(tuple(r) for r in merge_films(second, merge_films(first)).collect())
    assert at_once == stepwise
    by_mid = {r[0]: r for r in at_once}
    assert by_mid[1][1] == "A (1990)" and by_mid[1][-1] == 2
    assert by_mid[2][1] == "A (1990)" and by_mid[2][7] == "Comedy"


def test_conflicts_ignore_whitespace_repeats(spark):
    got = [tuple(r) for r in film_conflicts(spark.createDataFrame(ROWS, FILM_SCHEMA)).collect()]
    assert got == [(2, 2, 2, ["genres", "name"])]
