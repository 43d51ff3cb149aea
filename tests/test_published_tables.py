"""Tables that grow by merging: the same result for any order and size of batches (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from reelspark.operators import catalogue as C
from reelspark.operators import ratings as R
from reelspark.plans import ratings, text
from reelspark.session import TableStore
from reelspark.sources.feeds import FILM_TEXT_FIELDS

T0 = dt.datetime(2021, 3, 1)
RATINGS = "uid long, mid long, score double, rated_at timestamp, received_at timestamp"
REMOVALS = "uid long, mid long, removed_at timestamp, received_at timestamp"
CHANGES = "change_id long, mid long, sent_at timestamp, " + ", ".join(f"{c} string" for c in FILM_TEXT_FIELDS)


def hour(h):
    return T0 + dt.timedelta(hours=h)


def test_new_files_are_merged_once(spark, tmp_path):
    source, store = str(tmp_path / "in"), TableStore(spark, str(tmp_path / "tables"))
    add = lambda *x: spark.createDataFrame([(i,) for i in x], "x int").coalesce(1).write.mode("append").parquet(source)
    merged = []

    def merge(current, new):
        merged.append(new["in"].count())
        return new["in"] if current is None else current.union(new["in"])

    table = lambda context="": sorted(r.x for r in store.merge_new_files("t", {"in": source}, merge, context).collect())
    add(1, 2)
    assert table() == [1, 2] == table()
    before = store.read("t")
    add(3)
    assert table() == [1, 2, 3] and merged == [2, 1]
    assert sorted(r.x for r in before.collect()) == [1, 2]  # a reader of the version before is not disturbed
    assert table("other catalogue") == [1, 2, 3] and merged == [2, 1, 3]


@pytest.fixture(scope="module")
def feeds():
    r = random.Random(9)
    pair = lambda: (r.randint(1, 4), r.randint(1, 4))
    rated = [(*pair(), r.choice([1.0, 3.5, 5.0]), hour(r.randint(0, 9)), hour(r.randint(0, 99))) for _ in range(40)]
    removed = [(*pair(), hour(r.randint(0, 9)), hour(r.randint(0, 99))) for _ in range(12)]
    return rated + rated[:5], removed + removed[:3] + [(77, 1, hour(1), hour(1))]


def test_removals(spark, feeds):
    rated, removed = feeds
    expected = {}
    for uid, mid, score, rated_at, received_at in rated:
        if not any((u, m) == (uid, mid) and at >= rated_at for u, m, at, _ in removed):
            expected[uid, mid] = max(expected.get((uid, mid), (hour(-1),)), (rated_at, received_at, score))
    expected = {key: (score, at) for key, (at, _, score) in expected.items()}
    assert 0 < len(expected) < len({x[:2] for x in rated})
    for seed in range(3):
        r, state = random.Random(seed), None
        batches = [(rated[i::3], None) for i in range(3)] + [(None, removed[i::2]) for i in range(2)]
        r.shuffle(batches)
        for some_rated, some_removed in batches:
            frame = lambda rows, schema: None if rows is None else spark.createDataFrame(rows, schema)
            state = R.merge_removals(state, frame(some_rated, RATINGS), frame(some_removed, REMOVALS))
        assert {(x.uid, x.mid): (x.score, x.rated_at) for x in R.without_removed(state).collect()} == expected


def test_removals_leave_other_ratings_alone(spark, small_dir):
    taken_back = {(x.uid, x.mid) for x in spark.read.parquet(f"{small_dir}/rating_removals.parquet").collect()}
    rows = lambda df: {(x.uid, x.mid): (x.score, x.rated_at) for x in df.collect() if (x.uid, x.mid) not in taken_back}
    assert rows(ratings.ratings_with_removals(spark, small_dir)) == rows(ratings.ratings_latest(spark, small_dir))


def plain_history(changes):
    clean = lambda v: (v or "").strip("".join(map(chr, range(33)))) or None
    last = {}
    for change_id, mid, sent_at, *fields in changes:
        last[mid, sent_at] = max(last.get((mid, sent_at), (-1,)), (change_id, tuple(map(clean, fields))), key=lambda x: x[0])
    films, out = defaultdict(list), set()
    for (mid, sent_at), (_, fields) in sorted(last.items()):
        if not films[mid] or films[mid][-1][1] != fields:
            films[mid].append((sent_at, fields))
    for mid, versions in films.items():
        ends = [start for start, _ in versions[1:]] + [None]
        out |= {(mid, i, start, end, *fields) for i, ((start, fields), end) in enumerate(zip(versions, ends), 1)}
    return out


def test_history_with_late_changes(spark):
    r = random.Random(1)
    change = lambda i: (i, r.randint(1, 3), hour(r.randint(0, 8)), r.choice(["A", " A\t", "B", None, ""]), *["x"] * 8)
    changes = [change(i) for i in range(60)]
    changes += changes[:6]
    expected = plain_history(changes)
    for seed in range(3):
        random.Random(seed).shuffle(changes)
        known = None
        for i in range(3):
            known = C.merge_changes(known, spark.createDataFrame(changes[i::3], CHANGES))
        assert set(map(tuple, C.film_versions(known).collect())) == expected


def test_history_of_stored_changes(spark, odd_dir):
    changes = spark.read.parquet(f"{odd_dir}/film_changes.parquet").select("change_id", "mid", "sent_at", *FILM_TEXT_FIELDS)
    found = text.catalogue_history(spark, odd_dir).collect()
    assert set(map(tuple, found)) == plain_history(map(tuple, changes.collect())) and len(set(found)) == len(found)
