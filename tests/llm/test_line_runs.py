"""Line runs against a search for every repeated run. The texts are made up for these tests."""

from __future__ import annotations

import random

from reelspark.llm.line_runs import without_copied_runs


def plain_cut(texts, min_words):
    lines = [t.split("\n") for t in texts]
    earlier, out = [], []
    for d, own in enumerate(lines):
        gone = set()
        for i in range(len(own)):
            for end in range(i + 1, len(own) + 1):
                block = own[i:end]
                if sum(len(x.split()) for x in block) < min_words:
                    continue
                if any(other[j:j + len(block)] == block for e, other in enumerate(lines[:d + 1])
                       for j in range(len(other)) if e < d or j < i):
                    gone |= set(range(i, end))
        out.append(("\n".join(x for i, x in enumerate(own) if i not in gone), len(gone)))
    return out


def test_equal_to_searching_every_run(spark):
    r = random.Random(12)
    known = ["", " ", "a b c", "d e", "f", "g h i j k l m", "n o", "p q r s"]
    texts = ["\n".join(r.choice(known) for _ in range(r.randint(1, 12))) for _ in range(60)]
    texts += [texts[0], "a b c\n" * 30, "f\n" * 40 + "g h i j k l m"]
    for min_words in (1, 6, 15):
        found = without_copied_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_words)
        assert [(x.text, x.removed_lines) for x in sorted(found.collect())] == plain_cut(texts, min_words)


def test_passages_that_only_meet_here_stay(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(20)) for x in "abc")
    docs = spark.createDataFrame([(1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (3, f"{a}\n{b}\n{c}")], "doc_id long, text string")
    assert {x.removed_lines for x in without_copied_runs(docs).collect()} == {0}
