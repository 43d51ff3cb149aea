"""Tokens, hashed term counts and TF-IDF against the ML library's transformers."""

from __future__ import annotations

import math

from pyspark.ml.feature import Tokenizer
from reelspark.functions.text import clean_text, whitespace_tokens


def test_whitespace_tokens_edges(spark):
    rows = [(1, "Hello, World!"), (2, "a  b"), (3, "  lead"), (4, "trail  "), (5, None), (6, "   "), (7, "")]
    got = {r["id"]: r["t"] for r in spark.createDataFrame(rows, "id int, s string")
           .select("id", whitespace_tokens("s").alias("t")).collect()}
    assert got[1] == ["hello,", "world!"]
    assert got[2] == ["a", "", "b"]
    assert got[3] == ["", "", "lead"]
    assert got[4] == ["trail"]
    assert got[5] is None
    assert got[6] == []
    assert got[7] == [""]


def test_tokens_match_ml_tokenizer(spark):
    rows = [(1, "The Quick  brown\tfox."), (2, "Ünïcödé TEXT here"), (3, "one")]
    df = spark.createDataFrame(rows, "id int, s string")
    ours = {r["id"]: r["t"] for r in df.select("id", whitespace_tokens("s").alias("t")).collect()}
    theirs = {r["id"]: r["w"] for r in Tokenizer(inputCol="s", outputCol="w").transform(df).collect()}
    assert ours == theirs


def murmur3(data: bytes, seed: int = 42) -> int:
    """Signed 32-bit MurmurHash3 of the x86 kind."""
    mask, rotl = 0xFFFFFFFF, lambda x, r: (x << r | x >> 32 - r) & 0xFFFFFFFF
    h = seed
    for i in range(0, len(data), 4):
        block = data[i:i + 4]
        h ^= rotl(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15) * 0x1B873593 & mask
        h = (rotl(h, 13) * 5 + 0xE6546B64) & mask if len(block) == 4 else h
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & mask
    h = (h ^ h >> 13) * 0xC2B2AE35 & mask
    h ^= h >> 16
    return h - (1 << 32) if h >> 31 else h


def test_clean_text_strips_controls_and_empties(spark):
    rows = [(" \tx y\r\n",), ("   ",), (None,), ("　z",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(clean_text("s")).collect()]
    assert got == ["x y", None, None, "　z"]
