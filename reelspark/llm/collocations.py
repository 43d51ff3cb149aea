"""Collocations: word sequences that occur together far more often than their parts do apart.

Each word opens one window of up to four words, padded where its piece of text ends. Only these longest
windows are counted; the counts of all shorter phrases are the sums that Spark's ROLLUP makes over window
prefixes, since a phrase begins exactly one window per occurrence.

Most windows are rare, and shipping all of them would cost several times the text. So two passes before it
count adjacent words, first pairs and then triples, in a fixed number of hashed cells, and a window ends
before the first pair or triple whose cell stays below the least count. A phrase of interest has none, so
its counts are exact whatever cells collide; a fuller filter only means more windows to sum up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.tokens import chunks
from reelspark.operators.ranking import top_k
from reelspark.session import TableStore
from reelspark.sources.tables import read_table

WORDS = ["first", "second", "third", "fourth"]
MIN_COUNT = 30
CONTAINED_PERCENT = 80
SCORE_SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"
# Spans of these sizes are counted in 2 ** 27 cells each; a filter made of them takes 16 MB at any input size.
FILTERED_SIZES = (2, 3)
CELL_BITS = 27
BITMAP_BITS = 32768  # of one of Spark's bitmaps
# A task counts so many bytes of text at a time, which takes it some fifteen times as much memory.
COUNTED_BYTES = 6_000_000
SPACE, BREAK = 32, 10


def _byte_roles() -> np.ndarray:
    """Each byte in lower case, with tabs as spaces and everything that ends a piece as a line end."""
    of = np.arange(256, dtype=np.uint8)
    of[ord("A"):ord("Z") + 1] += 32
    of[9] = SPACE
    of[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
    return of


BYTE_ROLES = _byte_roles()


def words_in_order(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of ``texts`` in order, and for each whether the next one follows in the same piece."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return pa.array([], pa.binary()).dictionary_encode(), np.zeros(0, dtype=bool)
    raw = BYTE_ROLES[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]]
    edge = raw == BREAK
    letter = ~edge & (raw != SPACE)
    opens = np.zeros(len(raw), dtype=bool)  # a text's first byte
    opens[(offsets[:-1] - offsets[0])[offsets[:-1] < offsets[-1]]] = True
    begin = letter.copy()
    begin[1:] &= ~letter[:-1] | opens[1:]
    piece = np.cumsum(edge | opens, dtype=np.int32)[begin]
    starts = np.append(np.flatnonzero(begin[letter]), letter.sum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                  [None, pa.py_buffer(starts), pa.py_buffer(raw[letter])])
    return words.dictionary_encode(), np.append(piece[1:] == piece[:-1], False)[:len(words)]


def word_hashes(words: pa.DictionaryArray, language: str) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(language.encode())
    known = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words.dictionary.to_pylist()),
                        dtype=np.uint64, count=len(words.dictionary))
    return known[np.asarray(words.indices)]


def span_cells(hashes: np.ndarray, size: int) -> np.ndarray:
    """The cell of every span of ``size`` words."""
    mixed = hashes[:max(len(hashes) - size + 1, 0)]
    for lead in range(1, size):
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[lead:][:len(mixed)]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def possible_spans(hashes: np.ndarray, joined: np.ndarray, size: int, filters: list[np.ndarray]) -> np.ndarray:
    """Where a span of ``size`` words begins that lies in one piece and has no shorter span, nor is one
    itself, that a filter knows to be rare. The filters are for spans of 2, 3 and so on words."""
    if size == 1:
        return np.ones(len(hashes), dtype=bool)
    fits = joined if size == 2 else possible_spans(hashes, joined, size - 1, filters)
    if size > 2:
        fits = fits & np.append(fits[1:], False)
    if size - 2 < len(filters):
        at = np.flatnonzero(fits)
        cells = span_cells(hashes, size)[at]
        fits = np.zeros(len(fits), dtype=bool)
        fits[at] = filters[size - 2][cells >> 3] >> (cells & 7).astype(np.uint8) & 1
    return fits


def _texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    languages = pc.fill_null(batch.column("lang"), UNKNOWN_LANGUAGE)
    texts = pc.fill_null(batch.column("text"), "")
    for language in languages.unique().to_pylist():
        for chunk in chunks(texts.filter(pc.equal(languages, language)), COUNTED_BYTES):
            yield language, chunk


def frequent_spans(docs: DataFrame, size: int, shorter: Broadcast, min_count: int) -> np.ndarray:
    """Bitmap of the cells in which spans of ``size`` words occur ``min_count`` times or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, texts in _texts_by_language(batch):
                words, joined = words_in_order(texts)
                hashes = word_hashes(words, language)
                at = np.flatnonzero(possible_spans(hashes, joined, size, shorter.value))
                if len(at):
                    cells, n = np.unique(span_cells(hashes, size)[at], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], names=["cell", "n"])

    position = F.col("cell") + 1  # Spark numbers the bits of its bitmaps from 1
    rows = (docs.select("lang", "text").mapInArrow(count, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            .groupBy(F.bitmap_bucket_number(position).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")).collect())
    bitmap = np.zeros((2 ** CELL_BITS // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for row in rows:
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap.reshape(-1)


def longest_windows(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang``, four word columns and ``n``: how often each padded window opens at a word."""
    context = docs.sparkSession.sparkContext
    filters: list[np.ndarray] = []
    for size in FILTERED_SIZES:
        filters = filters + [frequent_spans(docs, size, context.broadcast(filters), min_count)]
    frequent = context.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, texts in _texts_by_language(batch):
                words, joined = words_in_order(texts)
                if not len(words):
                    continue
                hashes, codes, columns = word_hashes(words, language), np.asarray(words.indices), {}
                for lead, name in enumerate(WORDS):
                    reached = possible_spans(hashes, joined, lead + 1, frequent.value)
                    columns[name] = pa.array(np.append(codes[lead:], codes[:lead]), mask=~reached)
                found = pa.table(columns).group_by(WORDS, use_threads=False).aggregate([([], "count_all")])
                spelled = words.dictionary.cast(pa.string())
                yield from pa.table(
                    {"lang": pa.repeat(language, len(found))} | {w: spelled.take(found[w]) for w in WORDS}
                    | {"n": found["count_all"]}).combine_chunks().to_batches()

    windows = docs.select("lang", "text").mapInArrow(
        count, "lang string, " + ", ".join(f"{w} string" for w in WORDS) + ", n long")
    return windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``(lang, size, phrase, f)``: phrases of one to four words found ``min_count`` times or more; the
    row of size 0 counts all words of the language."""
    sums = (longest_windows(docs, min_count).rollup("lang", *WORDS)
            .agg(F.sum("n").alias("f"), F.bit_count(F.grouping_id()).alias("left_out"))
            .where(F.col("left_out") < 5).withColumn("size", 4 - F.col("left_out")))
    whole = F.get(F.array(*WORDS), F.col("size") - 1).isNotNull() & (F.col("f") >= min_count)
    return (sums.where((F.col("size") == 0) | whole)
            .select("lang", "size", F.concat_ws(" ", *WORDS).alias("phrase"), "f"))


def _part(phrase: Column, start: Column, size: Column) -> Column:
    """``size`` words of a phrase from the word ``start`` on."""
    return F.array_join(F.slice(F.split(phrase, " "), start + 1, size), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int | None = 2000,
                 contained_percent: int = CONTAINED_PERCENT) -> DataFrame:
    """Per language the ``top`` phrases of two to four words by how exclusively their parts go together.

    A phrase with ``a`` occurrences is cut in two where that speaks least for it: the score is
    ``2 a / (l + r)`` in millionths, rounded down, for the counts ``l`` and ``r`` of both parts. Phrases
    that mostly occur within one longer phrase are left out. ``n`` is the number of words of the language.

    Null texts have no words, a null language is ``und``; repeated rows count as often as they come; an
    empty table gives no rows. Other columns are not read.
    """
    store = TableStore.for_run(docs.sparkSession, "collocations")
    counts = store.write("phrase_counts", phrase_counts(docs, min_count))
    parts = counts.where("size > 0").select("lang", "phrase", "f")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))

    words, k = F.col("phrase"), F.col("k")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", words.alias("whole"), "a", "k", _part(words, F.lit(0), k).alias("left_part"),
                    _part(words, k, F.col("size") - k).alias("right_part")))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left_part"), F.col("f").alias("l")),
                      ["lang", "left_part"])
            .join(parts.select("lang", F.col("phrase").alias("right_part"), F.col("f").alias("r")),
                  ["lang", "right_part"]))
    score = F.expr(f"(cast(a as decimal(20)) * {SCORE_SCALE}) div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    scored = (cuts.groupBy("lang", "whole", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", F.col("whole").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))

    spans = F.explode(F.filter(
        F.array(*[F.struct(F.lit(s).alias("start"), F.lit(n).alias("words")) for n in (2, 3) for s in (0, 1, 2)]),
        lambda s: (s["words"] < F.col("size")) & (s["start"] + s["words"] <= F.col("size")))).alias("s")
    longer = (phrases.where("size > 2").select("lang", "phrase", "a", spans)
              .groupBy("lang", _part(words, F.col("s.start"), F.col("s.words")).alias("phrase"))
              .agg(F.max("a").alias("within")))
    apart = F.expr(f"within is null or cast(within as decimal(20)) * 100 < cast(a as decimal(20)) * {contained_percent}")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(apart)

    ranked = top_k(kept, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents table."""
    return collocations(read_table(spark, data_dir, "documents"))
