"""Words and rolling word windows as Spark SQL expressions, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    An expression that is used inside a higher-order function is otherwise inlined there and
    evaluated again for every element.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column, separator: str = WHITE_SPACE) -> Column:
    """The non-empty pieces of ``text`` between separators; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def window_hashes(words: Column, size: int) -> Column:
    """64-bit hash of every window of ``size`` consecutive words, in order; empty when the text
    is shorter.

    Hashes of windows twice as long are made from pairs of shorter ones, and the last step joins
    two that overlap where ``size`` is no power of two, so the cost grows with the logarithm of
    the window.
    """
    def pairs(hashes: Column, apart: int) -> Column:
        return F.transform(hashes, lambda first, at: F.xxhash64(first, F.get(hashes, at + apart)))

    def widen(hashes: Column, width: int) -> Column:
        if width == size:
            return F.slice(hashes, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
        step = min(width, size - width)
        return let(pairs(hashes, step), lambda wider: widen(wider, width + step))

    return let(F.transform(words, lambda word: F.xxhash64(word)) if size == 1 else pairs(words, 1),
               lambda hashes: widen(hashes, min(size, 2)))
