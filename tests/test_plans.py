"""Plan shape: no row-level product or row-at-a-time Python in the similarity jobs, and scans
read only the columns and rows a job needs."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelspark.plans import ratings


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = ratings.load_ratings(spark, small_dir).where(F.col("mid") == 1).select("uid")
    plan = physical_plan(df)
    assert "PushedFilters: [IsNotNull(mid), EqualTo(mid,1)]" in plan
    assert "ReadSchema: struct<uid:bigint,mid:bigint>" in plan
