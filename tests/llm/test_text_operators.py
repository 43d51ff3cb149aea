"""Operators on documents against plain-Python statements of their results.

The documents are made up for these tests. They include null, empty and very long texts, repeated
rows, null ids and extra columns whose names the operators use themselves.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from reelspark.llm import decontamination, languages, licenses, line_runs, quality_rules, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, line string"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(1, 60)
    texts = [prose(2, 80), prose(2, 80), prose(3, 3000), None, "", " \n\t\n", "one two", passage + "\n" + prose(4, 30),
             prose(5, 30) + "\n" + passage, "a b c d e " * 12, prose(6, 40) + "\nRELEASED under the MIT License.",
             "same line\nsame line\n" + prose(7, 20), "ÉTÉ été 9.5 km #$%"]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, prose(8, 20), None, None, None, None, None)], SCHEMA)


def test_quality_statistics(docs):
    rows = quality_rules.judge_documents(docs, max_documents=1).collect()
    texts = Counter()
    for d in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", d.text or "")
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {j for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (d.text or "").split("\n") if x.strip()]
        texts[d.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", d.text or "")),
              len(lines) - len(set(lines)), len(again), len(words) < 10 or 100 * len(again) > 20 * len(words)] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in rows) == texts


def test_lines_frequent_on_a_host_deplete_documents(spark):
    menu = prose(9, 30)
    rows = [(i, menu if i < 5 else menu + "\n" + prose(i, 100), "a") for i in range(8)] + [(9, menu, "b")]
    found = {r.doc_id: r for r in quality_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=4).collect()}
    assert [i for i in found if found[i].kept] == [i for i in found if i >= 5]
    assert found[7].removed_chars == len(menu) and found[9].removed_chars == 0


def test_lines_are_frequent_by_their_share_of_a_host(spark):
    pages = [(host, i) for host, size in (("a", 50), ("b", 5000)) for i in range(size)]
    rows = [(n, f"{host} menu\n" + ("on one page in 25" if i % 25 == 0 else f"page {i}"), host)
            for n, (host, i) in enumerate(pages)]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.removed_chars for r in found.collect()} == {len("a menu")}


def test_pages_of_short_frequent_lines_only_are_rejected(spark):
    menu = "\n\n".join(["Home", "News", "Login", "Help", "About", "Terms", "Shop", "Jobs", "Press", "Blog", "Map"])
    rows = [(i, menu if i < 5 else menu + "\n" + prose(60 + i, 100), "a") for i in range(10)]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.collect() if r.kept} == {5, 6, 7, 8, 9}


def test_near_duplicate_groups(docs):
    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    rows = simhash.near_duplicate_groups(docs).collect()
    want = {d.doc_id: bits(d.text) for d in docs.collect()}
    assert len(rows) == docs.count() and {r.doc_id: r.fingerprint % 2 ** 64 for r in rows} == want
    group = {r.doc_id: r.component_id for r in rows}
    assert (group[1], group[4], group[5], group[2]) == (0, 3, 3, 2)


def test_close_fingerprints_match_brute_force(spark):
    r = random.Random(3)
    prints = {r.getrandbits(64) for _ in range(40)} | {0}
    prints |= {p ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for p in list(prints) for _ in range(6)}
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for distance in (1, 2, 3):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= distance}
        assert {tuple(x) for x in simhash.close_pairs(table, distance).collect()} == want


def test_components_of_a_chain_and_a_star(spark):
    from reelspark.llm.components import connected_components
    from reelspark.session import TableStore
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 199)]
    found = dict(map(tuple, connected_components(
        spark.createDataFrame(links, "a long, b long"), TableStore.for_run(spark, "test")).collect()))
    assert found == {**{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(40)}, 199: 199, 200: 199}


def test_later_copies_of_line_runs_go(spark, docs):
    found = line_runs.without_copied_runs(docs)
    assert found.columns == docs.columns + ["removed_lines"]
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[7].removed_lines == 0 and rows[8].text == prose(5, 30) and rows[1].text == ""
    assert rows[8].n_chars == len(rows[8].text) and rows[3].text is None and rows[11].removed_lines == 0
    lines = [prose(i, 12) for i in range(9)]
    runs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(["x", *lines[2:7], "y"])),
                                  (3, "\n".join(["u", *lines[3:6], "v"]))], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_runs.without_copied_runs(runs).collect()} == {
        1: "\n".join(lines), 2: "x\ny", 3: "\n".join(["u", *lines[3:6], "v"])}


def test_benchmark_items_are_found_also_with_other_numbers(spark, docs):
    item = "Anna walked 12 km in 3 hours and then rested for 12 minutes before the next part of the way home"
    changed = item.replace("12", "40").replace("3 ", "5 ")
    uneven = item.replace("12 km", "40 km").replace("3 ", "5 ")  # one slot filled in two ways
    rows = [(100, prose(1, 30) + ". " + item + ". " + prose(2, 9)), (101, prose(3, 31) + ". " + changed), (102, uneven)]
    all_docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.reworded) for r in decontamination.benchmark_leaks(all_docs, items).collect()}
    assert found == {(100, 1, False), (101, 1, True)}
    assert decontamination.without_leaks(all_docs, items).count() == all_docs.count() - 2


def test_benchmark_items_are_found_also_with_words_more_or_less(spark):
    before, after = prose(20, 16), prose(21, 16)
    item = f"{before} Mary Ann {after}"
    texts = [f"{before} Sue {after}", f"{before} Mary Ann really {after}", f"{before} {after}",
             before, f"{before} {prose(22, 30)} {after}"]
    docs = spark.createDataFrame([(i, f"{prose(23, 5)} {t} {prose(24, 5)}") for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.first_word, r.reworded) for r in found.collect()} == {(0, 5, True), (1, 5, False), (2, 5, False)}


def test_benchmark_items_of_many_numbers_are_found_at_every_place(spark):
    mean, series = "Find the mean of 3, 5, 7, 9, 11, 13, 15, 17, 19, 21, 23.", "2 3 5 7 11 13 17 19 23 29 31"
    items = spark.createDataFrame([(1, mean), (2, series), (3, prose(25, 8))], "item_id long, text string")
    texts = [f"{prose(30 + i, i)} {t}" for t in (mean, series) for i in range(1, 5)] + ["4 6 8 9 10 12 14 15 16 18 20 21"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for benchmark in (items, items.where("item_id < 3")):
        found = decontamination.benchmark_leaks(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id, r.first_word, r.reworded) for r in found} == {
            (i, 1 + i // 4, 1 + i % 4, False) for i in range(8)}


def test_short_benchmark_items_and_scripts_without_spaces(spark):
    short, chinese, thai = "What is 7 times 8?", "小明有三个苹果，又买了五个，一共有几个？", "กรุงเทพเป็นเมืองหลวงของประเทศใด"
    items = spark.createDataFrame(list(enumerate([short, chinese, thai, "?!"])), "item_id long, text string")
    texts = [f"{prose(40, 6)}. {short} {prose(41, 6)}", f"练习：{chinese}答案是八。", f"ถาม {thai} ตอบ", "What is 6 times 9?", "小明有苹果"]
    found = decontamination.benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id, r.coverage, r.reworded) for r in found.collect()} == {(i, i, 1.0, False) for i in range(3)}
    both = spark.createDataFrame([(t + " Rock’n’Roll B12.5 by Anna-Lena O'Neil, 3.5km on 4/5, 9 km",) for t in texts], "text string")
    assert both.where(decontamination.F.size(decontamination.template_words(decontamination.F.col("text"))) !=
                      decontamination.F.size(decontamination.slot_values(decontamination.F.col("text")))).count() == 0


def test_licence_names_and_notices(spark, docs):
    notice = licenses.NOTICES[2][1]
    more = spark.createDataFrame([(50, "General Public License, general public license"),
                                  (51, prose(1, 9) + " " + notice.replace("charge", "any charge"))], "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licences(docs.select("doc_id", "text").unionByName(more)).collect()}
    assert [tuple(p) for p in rows[50].phrases] == [(0, "gpl"), (3, "gpl")]
    assert [(s.label, s.first_word) for s in rows[51].spans] == [("mit", 9)]
    assert [p.label for p in rows[10].phrases] == ["mit"] and rows[3].n_words == 0 and rows[2].spans is None


def test_short_licence_notices_with_a_word_more(spark):
    want = {"licensed under the CC BY 4.0": {"cc-by"}, "licensed under the CC BY-SA 4.0": {"cc-by-sa"},
            "licensed under a CC BY-NC 4.0": {"cc-by-nc"}, "Licensed under CC BY-SA 4.0": {"cc-by-sa"},
            "Licensed under CC BY-ND 4.0": {"cc-by-nd"}, "CC BY, CC BY, CC BY, CC BY, CC BY": set(),
            "Licensed under CC BY 4.0. " * 2: {"cc-by"}}
    texts = spark.createDataFrame([(i, f"{prose(50, 7)} {t} {prose(51, 7)}") for i, t in enumerate(want)], "doc_id long, text string")
    found = {r.doc_id: r.spans or [] for r in licenses.scan_licences(texts).collect()}
    assert [{s.label for s in found[i]} for i in range(len(want))] == list(want.values())
    assert [(s.first_word, s.last_word) for s in found[0]] == [(7, 13)] and len(found[6]) == 2


def test_languages_on_held_out_text():
    r = random.Random(1)
    syllables = {"aa": ["the", "ing", "tion", "er"], "bb": ["sch", "ung", "ein", "keit"], "cc": ["eau", "oux", "lle", "é"]}
    make = lambda lang: " ".join("".join(r.choices(syllables[lang], k=2)) for _ in range(r.randint(5, 40)))
    labels = [lang for lang in syllables for _ in range(80)]
    model = languages.train([make(x) for x in labels], labels)
    assert all(model.predict(make(x))[0] == x for x in labels)
    assert model.predict(None)[0] == model.predict("12 ½ ² !?")[0] == "und"
    assert languages.train([], []).predict("text")[0] == "und"


def test_languages_are_learned_from_a_bounded_sample(spark, monkeypatch):
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}

    def text(lang: str, seed: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choice(letters[lang]) for _ in range(5)) for _ in range(30))

    # One language has most rows, one id repeats, and some rows lack an id, a text or a language.
    rows = [(i, text("aa", i), "aa") for i in range(3000)] + [(5, text("aa", 5), "aa")] * 500
    rows += [(i, text(lang, i), lang) for lang in ("bb", "cc") for i in range(4000, 4060)]
    rows += [(None, text("bb", 1), "bb"), (1, None, "aa"), (2, text("cc", 2), None), (3, text("cc", 3) * 9000, "cc")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    taken, train = [], languages.train
    monkeypatch.setattr(languages, "train", lambda texts, names: taken.append(Counter(names)) or train(texts, names))
    model = languages.fit_languages(labelled, per_language=100, max_bytes=3 << 20)
    assert taken.pop() == {"aa": 100, "bb": 61, "cc": 60}
    languages.fit_languages(labelled, max_texts=30)
    assert taken.pop() == {"aa": 10, "bb": 10, "cc": 10}

    new = [(i, text(lang, i), lang) for lang in letters for i in range(9000, 9020)] + [(1, None, None), (2, "", None), (3, "12 %", None)]
    asked = spark.createDataFrame(new, "doc_id long, text string, lang string")
    found = languages.predict_languages(asked, model, "doc_id", "lang").collect()
    assert len(found) == len(new) and all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    none = labelled.limit(0)
    assert languages.predict_languages(none, languages.fit_languages(none), "doc_id").count() == 0


def test_benchmark_search_takes_endless_names_and_numbers(spark):
    texts = ["in " + "Anna Berg " * 50_000, "sum " + ",".join(map(str, range(50_000))), "see " + "A1.2.3 " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "How far do the two trains travel before they meet at noon?")], "item_id long, text string")
    assert decontamination.benchmark_leaks(docs, items).collect() == []
