"""Rule-based quality filter: text statistics plus lines that a host repeats across documents.

Menus, cookie notices and footers recur on thousands of pages of one host. Lines are hashed after
normalisation, distinct documents are counted per host and line, lines above the limit are taken
out, and a document that is left with next to nothing is rejected. All of it runs as SQL
expressions and joins on hashes; text never leaves the first scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.wordgrams import let, window_hashes, words_of
from reelspark.session import TableStore
from reelspark.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


def repeated_words(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``size`` words that occurs at least twice in the text.

    Windows are compared by 64-bit hash. Most texts repeat none, which a set-size comparison
    settles; only the others sort their hashes to find the positions.
    """
    def covered(positions: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(-size).alias("last"))
        step = lambda acc, at: F.struct(
            (acc["words"] + F.least(F.lit(size), at - acc["last"])).alias("words"), at.alias("last"))
        return F.aggregate(positions, start, step, lambda acc: acc["words"])

    def from_sorted(s: Column) -> Column:
        same = lambda e, i, step: F.coalesce(F.get(s, i + step)["hash"] == e["hash"], F.lit(False))
        twice = F.filter(s, lambda e, i: same(e, i, -1) | same(e, i, 1))
        return covered(F.sort_array(F.transform(twice, lambda e: e["at"])))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)) \
                .otherwise(let(F.sort_array(placed), from_sorted))

    return let(window_hashes(words, size), count)


def normalised_line(line: Column) -> Column:
    """Hash of a line without regard to case and outer spaces."""
    return F.xxhash64(F.lower(F.trim(line)))


def word_statistics(text: Column) -> Column:
    """Struct of word count, code points in words and words in repeated windows."""
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


def line_statistics(text: Column) -> Column:
    """Struct of the number of lines that equal an earlier one, and ``lines``: normalised hash and
    length of every line. Only lines with a word count."""
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    return let(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), has_word), lambda lines: F.struct(
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.transform(lines, lambda line: F.struct(
            normalised_line(line).alias("line"), F.length(line).alias("chars"))).alias("lines")))


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = 10, max_repeat_percent: int = 20,
                    max_documents: int = 5, max_line_share: float = 0.05,
                    max_removed_share: float = 0.9) -> DataFrame:
    """One row per row of ``docs``: its statistics, the base rules' verdict and the final one.

    A line is removed when more than ``max_line_share`` of the distinct rows of one host hold it, and
    more than ``max_documents``, which keeps chance repeats on small hosts. A document is rejected when the base rules fail, or when more than ``max_removed_share`` of the
    characters of its lines go. ``removed_lines`` carries the normalised hashes of the removed lines
    (null: none), from which ``without_lines`` cleans a text.

    Null and blank texts have no words and fail the base rules. Rows with a null host count as one
    host. Repeated rows count as separate documents. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    store = TableStore.for_run(spark, "quality-rules")
    text = F.col("text")
    stats = store.write("statistics", docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col(host).alias("host"),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        word_statistics(text).alias("w"), line_statistics(text).alias("l"))
        .select("row", "doc_id", "host", "n_symbols", "w.*", "l.*",
                F.aggregate("l.lines", F.lit(0), lambda total, line: total + line["chars"]).alias("chars")))

    spread = (stats.select("host", F.explode(F.array_distinct(F.col("lines.line"))).alias("line"))
              .groupBy("host", "line").count().where(F.col("count") > max_documents)
              .select(F.col("host").alias("on_host"), F.col("line").alias("on_line"), F.col("count").alias("holding")))
    hosts = stats.groupBy("host").agg(F.count("*").alias("documents"))
    spread = (spread.join(hosts, F.col("on_host").eqNullSafe(F.col("host")))
              .where(F.col("holding") > max_line_share * F.col("documents")).select("on_host", "on_line"))
    lines = stats.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.*")
    removed = (lines.join(spread, F.col("host").eqNullSafe(F.col("on_host")) & (F.col("line") == F.col("on_line")))
               .groupBy("row").agg(F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("removed_lines")))

    fails = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    depleted = F.col("removed_chars") > max_removed_share * F.col("chars")
    return (stats.drop("lines").join(removed, "row", "left")
            .withColumn("removed_chars", F.coalesce("removed_chars", F.lit(0)).cast("long"))
            .withColumn("base_failed", fails)
            .withColumn("kept", ~fails & ~F.coalesce(depleted, F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "removed_chars", "removed_lines"))


def without_lines(text: Column, removed_lines: Column) -> Column:
    """``text`` without the lines whose normalised hashes are in ``removed_lines``."""
    keep = lambda line: ~F.array_contains(removed_lines, normalised_line(line))
    return F.when(removed_lines.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), keep), "\n"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, hosts taken from ``source``."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_chars")
