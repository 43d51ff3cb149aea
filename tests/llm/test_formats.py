"""Tokens, packing, token files and web archives: exact round trips over made-up rows."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelspark.llm import packing, rans, tokenfiles, webarchive
from reelspark.llm.tokens import tokenizer_path
from reelspark.session import run_folder

TEXTS = ["It's 'odd' don't we'll ...!? x--y", None, "", " \t\x0b ", "ÀÉ é Σας 9.81 m/s² 中文 ok", "<|endoftext|> a", "word " * 9000,
         "Two, three. FOUR!!! five***", "Two, three. FOUR!!! five***"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, b"x") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (3, "again", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids binary").repartition(3)


def expected(docs, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return sorted(((d.doc_id if d.doc_id is not None else -1,
                    tokenizer.encode(d.text or "", add_special_tokens=False).ids + [end_id]) for d in docs.collect()))


def test_packing_places_every_id_once(docs):
    pieces = packing.pack_documents(docs, size=64).collect()
    by_sequence, by_document = {}, {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
        by_document.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.ids))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts).bit_count() == 1 and sum(n for _, n in parts) <= 64
    ids = lambda b: np.frombuffer(b, "<u4").tolist()
    got = sorted((d if d is not None else -1, ids(b"".join(x for _, x in sorted(parts)))) for (d, _), parts in by_document.items())
    assert got == expected(docs, 2)


def test_a_document_goes_to_the_level_with_the_lowest_sum_of_squares():
    state, random = packing.OpenSequences(16), np.random.default_rng(5)
    for _ in range(300):
        length = int(random.integers(1, 16))
        before = state.count.copy()
        state.place((0, 0, length, bytes(4 * length)))
        outcomes = []
        for level in [0, *np.flatnonzero(before[:17 - length])]:
            after = before.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            outcomes.append((after ** 2).sum())
        assert (state.count ** 2).sum() == min(outcomes)


def test_token_files_round_trip(spark, docs):
    index = tokenfiles.write_token_files(docs, run_folder(spark, "test-token-files"))
    rows = sorted(tokenfiles.read_token_files(index).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == [sum(len(x.ids) // 4 for x in rows[:i]) for i in range(len(rows))]
    assert sorted((r.doc_id if r.doc_id is not None else -1, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == expected(docs, 1)
    assert tokenfiles.read_token_files(tokenfiles.write_token_files(
        docs.limit(0), run_folder(spark, "test-token-files"))).count() == 0


@pytest.mark.parametrize("count", [1, 2047, 2048, 50_000])
def test_blocks_of_skewed_ids_decode_exactly(count):
    ids = np.random.default_rng(count).zipf(1.3, count).clip(0, 2 ** 31).astype("<u4")
    table = rans.FrequencyTable.of(ids)
    assert table.frequencies.sum() == 1 << table.bits and table.frequencies.min() > 0
    assert (rans.decode_block(rans.encode_block(ids, table), count, table) == ids).all()


def test_web_archives_round_trip(spark):
    rows = [(1, "http://a/1", "<p>x</p>\r\n\r\nrest"), (2, "http://a/\r\n2", "same"), (3, None, "same"), (4, "u", None), (5, "u", ""),
            (6, "http://a/é", "é" * 70_000), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = webarchive.write_archives(pages, run_folder(spark, "test-archives"))
    found = {r.page_id: r for r in webarchive.read_archives(index).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        body = (html or "").encode()
        assert found[page].payload_bytes == len(body)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert found[page].payload == (b"" if found[page].record_type == "revisit" else body)
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {2: 3, 4: 5}
    one = webarchive.read_archives(index.where("page_id = 6")).collect()
    assert [r.page_id for r in one] == [6] and zlib.crc32(one[0].payload) == zlib.crc32(("é" * 70_000).encode())
