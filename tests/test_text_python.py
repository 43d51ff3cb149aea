"""Tag cleaning and description tokens against plain-Python statements of the same rules."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest

from reelspark.plans import text


def expected_tag(tag):
    if tag is None:
        return None
    s = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", tag).lower()).strip(" ")
    return s or None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tags_clean_matches_python(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    groups = defaultdict(lambda: {"users": set(), "uses": 0, "times": []})
    for r in spark.read.parquet(f"{data_dir}/film_tags.parquet").collect():
        tag = expected_tag(r["tag"])
        if tag is None:
            continue
        g = groups[(r["mid"], tag)]
        g["users"].add(r["uid"])
        g["uses"] += 1
        g["times"].append(r["tagged_at"])
    want = sorted((mid, tag, len(g["users"]), g["uses"], min(g["times"]), max(g["times"]))
                  for (mid, tag), g in groups.items())
    got = sorted(tuple(r) for r in text.tags_clean(spark, data_dir).collect())
    assert got == want


def expected_tokens(s):
    """Split at every single white-space character; trailing empty pieces dropped, the empty
    text being one empty token."""
    if s is None:
        return []
    if s == "":
        return [""]
    parts = re.split(r"\s", s.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("which", ["small", "odd"])
def test_description_tokens_match_python(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    want = sorted((r["mid"], i, t) for r in spark.read.parquet(f"{data_dir}/films.parquet").collect()
                  for i, t in enumerate(expected_tokens(r["descri"])))
    got = sorted(tuple(r) for r in text.tokenize_descriptions(spark, data_dir).collect())
    assert got == want
