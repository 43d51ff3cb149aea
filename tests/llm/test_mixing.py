"""Source mixing against sharing out the excess round by round. The documents are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from reelspark.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size long, part long, target string"


def plain_targets(sizes, weights, total_share, max_repeats):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total = total_share * sum(sizes.values())
    target = {s: total * weight[s] / sum(weight.values()) for s in order}
    while above := [s for s in order if target[s] > max_repeats * sizes[s] + 1e-9]:
        excess = sum(target[s] - max_repeats * sizes[s] for s in above)
        for s in above:
            target[s] = max_repeats * sizes[s]
        free = [s for s in order if target[s] < max_repeats * sizes[s] - 1e-9]
        if not free:
            break
        for s in free:
            target[s] += excess * weight[s] / sum(weight[t] for t in free)
    return target


@pytest.mark.parametrize("weights, share, limit", [((5, 2, 1), 1.5, 2.0), ((1, 100), 0.4, 3.0), ((5, 2, 1), 2.5, 2.0)])
def test_targets_and_sample(spark, weights, share, limit):
    r = random.Random(11)
    sources = [None, "", "Z", "a", "é", "hot", "none"]
    rows = [(i, "w " * r.randint(0, 40) + "\n", r.choice(sources[:-1]), 1, 1, "t") for i in range(400)]
    rows += [(1000 + i, "x\t" * r.randint(1, 90), "hot", 1, 1, "t") for i in range(600)]
    rows += [(5000, None, "none", 1, 1, "t"), (5001, "", "none", 1, 1, "t"), (5002, "long " * 50_000, "a", 1, 1, "t"),
             rows[0], rows[0], (None, "no id", "Z", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs, weights, share, limit).collect()
    assert Counter((x.doc_id, x.size) for x in found) == Counter(
        (i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, *_ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for x in found:
        sizes[x.source] += x.size
        taken[x.source] += x.taken
        assert x.taken == x.repeats * x.size + x.partial_words <= limit * x.size
    expected = plain_targets(sizes, weights, share, limit)
    for x in found:
        assert x.source_size == sizes[x.source] and x.target == pytest.approx(expected[x.source])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    assert sum(x.partial_words > 0 for x in found) <= len(sizes)
    again = mix_sources(docs.repartition(7), weights, share, limit).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_no_documents_and_no_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    only = mix_sources(spark.createDataFrame([(1, " ", "a", 1, 1, "")], SCHEMA)).collect()
    assert [(x.taken, x.target) for x in only] == [(0, 0.0)]
