"""Collocations against a plain count of every phrase. The texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from reelspark.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def plain_collocations(rows, min_count, top, contained_percent=80):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        within = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i:i + size]] = max(within[p[i:i + size]], a)
        kept = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * within[p] < contained_percent * a:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def test_equal_to_counting_every_phrase(spark):
    r = random.Random(5)
    words = ["a", "B", "ça", "d'e", "日本", "x" * 300, " ", "q"]
    text = lambda n: "".join(r.choice(words) + r.choice([" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", " ! "]) for _ in range(n))
    rows = [(i, text(r.randint(0, 60)), r.choice(["en", "de", None, ""]), 7, "x") for i in range(120)]
    rows += [rows[0], rows[0], (None, text(20_000), "en", None, None), (1, None, "en", 1, ""), (2, "", None, 1, ""),
             (3, " .\n\t ", "fr", 1, ""), (4, "one", "fr", 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for min_count, top in ((3, 10_000), (8, 7)):
        found = collocations(docs, min_count, top)
        assert {tuple(row) for row in found.collect()} == plain_collocations(rows, min_count, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
