"""Feed and LIBSVM line parsers on hand-written lines, malformed ones included (made up for the test)."""

from __future__ import annotations

import pytest

from reelspark.sources.feeds import parse_catalogue_lines, parse_rating_lines, parse_tag_lines, read_text_lines


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "line_id long, line string")


@pytest.mark.parametrize("open_cost", ["0", "4194304"])  # several splits a task, one split a task
def test_lines_keep_their_numbers_and_bytes_over_many_splits(spark, tmp_path, open_cost):
    long = "\n".join(f"{i},é,{'x' * (i % 90)}" + "\r" * (i % 7 == 0) + "\n" * (i % 11 == 0) for i in range(400))
    texts = {"marked.txt": "\ufeff" + long + "\n", "open-end.txt": "\ufeff" + long, "plain.txt": long + "\n",
             "plain-open-end.txt": long, "one.txt": "a", "empty.txt": "", "blank.txt": "\n\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    settings = {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.files.openCostInBytes": open_cost}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = read_text_lines(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 8
        got = sorted((r["file"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in found.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = [(name, i, line) for name, text in texts.items()
            for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)]
    assert got == sorted(want)


def test_rating_lines(spark):
    texts = ["1,10,4.5,1000000000", "2,11,3,1000000001\r", "﻿3,10,4,1", "4,10,4,5,6", "x5,10,4,1",
             "6,10,NaN,1", "7,10,4,5", "", "8, 10,4,1", "9,10,-1.5,1"]
    valid, bad = parse_rating_lines(lines(spark, texts))
    assert sorted(r["uid"] for r in valid.collect()) == [1, 2, 7, 9]
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {3: "bad_id", 4: "field_count", 5: "bad_id", 6: "bad_number", 8: "field_count", 9: "bad_id"}


def test_tag_lines(spark):
    texts = ["1,10, Funny ,1000", "1,10,a,b,1000", "1,10,,1000"]
    valid, bad = parse_tag_lines(lines(spark, texts))
    assert sorted((r["line_id"], r["tag"]) for r in valid.collect()) == [(1, "Funny"), (3, "")]
    assert [r["reason"] for r in bad.collect()] == ["field_count"]


def test_catalogue_lines(spark):
    good = "7^ Name (1999) ^d^90 minutes^May 1, 1999^1999^English^Drama|Comedy^^dir"
    texts = [good, "8^too^few", "x9" + good[1:]]
    valid, bad = parse_catalogue_lines(lines(spark, texts))
    row = valid.collect()[0]
    assert row["mid"] == 7 and row["name"] == "Name (1999)" and row["actors"] is None
    assert sorted(r["reason"] for r in bad.collect()) == ["bad_id", "field_count"]
