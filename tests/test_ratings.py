"""Rating hygiene: rejection reasons, and the laws of the current-ratings fold (ratings made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelspark.operators import ratings as R

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)
SCHEMA = "uid long, mid long, score double, rated_at timestamp, received_at timestamp"


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def films(spark):
    return spark.createDataFrame([(10,), (11,)], "mid long")


def test_rejection_reasons_first_that_applies(spark):
    rows = [
        (1, 10, 4.0, ts(0), ts(1)),                # valid
        (1, 10, float("nan"), ts(0), ts(1)),       # null_score
        (1, 10, None, None, ts(1)),                # null_score before null_time
        (1, 10, 0.0, ts(0), ts(1)),                # bad_score (below range)
        (1, 10, 5.5, ts(0), ts(1)),                # bad_score (above range)
        (1, 10, 3.3, ts(0), ts(1)),                # bad_score (off the half-star grid)
        (1, 10, 3.5, None, ts(1)),                 # null_time
        (1, 99, 3.5, ts(0), ts(1)),                # unknown_film
        (1, 99, 3.5, ts(0), ts(1)),                # the repeat is reported again
    ]
    got = [r["reason"] for r in R.with_rejection_reason(spark.createDataFrame(rows, SCHEMA), films(spark))
           .orderBy(F.monotonically_increasing_id()).collect()]
    assert sorted(got, key=str) == sorted([None, "null_score", "null_score", "bad_score", "bad_score", "bad_score",
                                           "null_time", "unknown_film", "unknown_film"], key=str)


def _state(df):
    return sorted(tuple(r) for r in df.select("uid", "mid", "score", "rated_at", "versions").collect())


def test_latest_state_winner_and_versions(spark):
    rows = [
        (1, 10, 3.0, ts(0), ts(1)),
        (1, 10, 4.0, ts(5), ts(6)),        # later rating wins
        (1, 10, 4.0, ts(5), ts(6)),        # exact repeat counts as a version
        (2, 10, 2.0, ts(0), ts(3)),
        (2, 10, 2.5, ts(0), ts(2)),        # same rated_at: later received_at wins (2.0)
        (3, 11, 1.0, ts(0), ts(1)),
        (3, 11, 1.5, ts(0), ts(1)),        # full tie: higher score wins
    ]
    state = _state(R.latest_state(spark.createDataFrame(rows, SCHEMA)))
    assert state == [(1, 10, 4.0, ts(5), 3), (2, 10, 2.0, ts(0), 2), (3, 11, 1.5, ts(0), 2)]


def test_merge_in_batches_equals_merge_at_once(spark):
    rows = [(u, m, float(1 + (u * m + h) % 9) / 2, ts(h), ts(h + 1))
            for u in range(1, 6) for m in (10, 11) for h in range(4)]
    df = spark.createDataFrame(rows, SCHEMA)
    at_once = _state(R.latest_state(df))
    parts = df.randomSplit([0.3, 0.3, 0.4], seed=3)
    state = None
    for part in reversed(parts):
        state = R.merge_latest(state, part)
    assert _state(state) == at_once


def test_merging_same_batch_twice_changes_only_versions(spark):
    rows = [(1, 10, 3.0, ts(0), ts(1)), (1, 10, 4.0, ts(2), ts(3)), (2, 11, 5.0, ts(0), ts(1))]
    batch = spark.createDataFrame(rows, SCHEMA)
    once = _state(R.merge_latest(None, batch))
    twice = _state(R.merge_latest(R.merge_latest(None, batch), batch))
    assert [r[:4] for r in once] == [r[:4] for r in twice]
    assert [2 * r[4] for r in once] == [r[4] for r in twice]


def test_late_arrivals_per_day(spark):
    rows = [(1, 10, 3.0, ts(0), ts(1)), (1, 10, 3.0, ts(-48), ts(2)), (1, 10, 3.0, None, ts(2))]
    got = [tuple(r) for r in R.late_arrivals(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(dt.date(2020, 1, 1), 2, 1, 50 * 3600)]


def test_the_fold_carries_a_short_delay_and_returns_the_exact_arrival(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    rows = [(1, 1, 3.0, at("2022-05-01T10:00:00.000001"), at("2022-05-01T10:00:00.000007")),
            (1, 1, 4.0, at("2022-05-01T10:00:00.000001"), at("2022-09-01T00:00:00.123456")),
            (2, 1, 5.0, at("2022-05-02T10:00:00"), at("2022-05-01T09:59:59.999999"))]  # arrived before it was made: a wrong clock
    folded = R.latest_state(spark.createDataFrame(rows, SCHEMA))
    assert "delay" in folded._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(x) for x in sorted(folded.collect())] == [(1, 1, *rows[1][2:], 2), (2, 1, *rows[2][2:], 1)]
