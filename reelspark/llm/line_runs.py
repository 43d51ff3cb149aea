"""Remove passages that documents share: runs of whole lines that occurred earlier.

Lines become ids, and the suffixes of all line sequences are ranked by prefix doubling: after ``k`` rounds
two suffixes have the same rank if their first ``2^k`` lines agree. Two overlapping ranks name the stretch
of the suffix array whose suffixes have any given length in common. That is looked up at the least length
that makes a run, counted from each line on and back from each line: a run that occurred earlier as a whole
is the union of such least blocks, each of which did. Passages that only meet in a document are thus never
taken for one. The suffixes are never sorted, since equal ones need no order. Within a stretch the first
place is the original and the others are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.operators.joins import maybe_broadcast
from reelspark.session import TableStore
from reelspark.sources.tables import read_table

# Rows of removed line numbers that are sent to every executor; more are joined by shuffling.
BROADCAST_RUNS = 100_000
BLANK = r"^[\x20\x09-\x0D]*$"


def least_blocks(lines: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, row, start, end)``: for each place between lines the shortest block of lines with
    ``min_words`` words that begins there, and the one that ends there. ``lines`` has a last, empty line."""
    whole = Window.partitionBy("row")
    ahead = F.sum("words").over(whole.orderBy("line").rowsBetween(Window.unboundedPreceding, -1))
    placed = lines.select("doc_id", "row", "line", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    far = lambda order: whole.orderBy(order).rangeBetween(Window.unboundedPreceding, -min_words)
    block = lambda start, end: F.struct(F.col(start).alias("start"), F.col(end).alias("end"))
    return (placed.withColumn("stop", F.min("line").over(far(F.desc("ahead"))))
            .withColumn("begin", F.max("line").over(far(F.asc("ahead"))))
            .select("doc_id", "row", F.explode(F.array(block("line", "stop"), block("begin", "line"))).alias("b"))
            .select("doc_id", "row", "b.*").where("start is not null and end is not null"))


def copied_blocks(lines: DataFrame, blocks: DataFrame, store: TableStore) -> DataFrame:
    """The ``blocks`` whose lines occur in the same order earlier. ``lines`` has ``doc_id, row, line, rank``,
    the rank being the hash of the line."""
    named, length = None, 1
    longest = blocks.agg(F.max(F.col("end") - F.col("start"))).first()[0] or 0
    while length <= longest:
        # Most lines occur once. They end here, before the join with the lines themselves.
        partners = lines.groupBy("rank").agg(F.count("*").alias("members")).where("members > 1").select("rank")
        # As tables of their own they can be joined in any way, and a very frequent line is split.
        shared = store.write("shared", lines.join(store.write("partners", partners), "rank").select("row", "line", "rank"))
        size = F.col("end") - F.col("start")
        here = (blocks.where((size >= length) & (size < 2 * length))
                .join(shared.select("row", F.col("line").alias("start"), F.col("rank").alias("head")), ["row", "start"])
                .join(shared.select("row", (F.col("line") + length).alias("end"), F.col("rank").alias("tail")), ["row", "end"])
                .select("doc_id", "row", "start", "end", F.xxhash64("head", "tail", size).alias("block")))
        named = here if named is None else named.union(here)
        # If the next block repeats, all suffixes between its halves do too and are still here.
        after = F.lead(F.struct("line", "rank"), length).over(Window.partitionBy("row").orderBy("line"))
        lines = (shared.select("row", "line", "rank", after.alias("after"))
                 .where(F.col("after.line") == F.col("line") + length)
                 .select("row", "line", F.xxhash64("rank", "after.rank").alias("rank")))
        length *= 2
    if named is None:
        return blocks
    named = store.write("named", named)
    place = F.struct("doc_id", "row", "start")
    first = store.write("first", named.groupBy("block").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                        .where(F.col("first") != F.col("last")).select("block", "first"))
    return named.join(first, "block").where(place != F.col("first")).select("row", "start", "end")


def merged_runs(blocks: DataFrame) -> DataFrame:
    """``(row, runs)``: each row's blocks, those that overlap or touch joined, as ``start`` and ``end``."""
    along = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (blocks.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(along))
            .groupBy("row", "run").agg(F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span"))
            .groupBy("row").agg(F.collect_list("span").alias("runs")))


def without_copied_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with the later copies of repeated line runs cut from ``text``, plus ``removed_lines``.

    A run counts from ``min_words`` words on, all of which follow each other in the earlier place too. The copy in the smallest ``doc_id`` stays, or the
    earliest within one document. Runs are compared whole and by exact line; blank lines belong to a
    run but can't make one. A text that is a copy throughout becomes empty. ``n_chars`` follows the new
    text where the column exists. Null texts stay null. Repeated rows count as copies of each other.
    """
    store = TableStore.for_run(docs.sparkSession, "line-runs")
    number = "_row_of_document"
    kept = store.write("documents", docs.withColumn(number, F.monotonically_increasing_id()))
    split = kept.select("doc_id", F.col(number).alias("row"), F.posexplode(
        F.concat(F.split("text", "\n"), F.array(F.lit("")))  # the place after the last line
    ).alias("line", "content"))
    lines = store.write("lines", split.select(
        "doc_id", "row", "line", F.xxhash64("content").alias("rank"),
        F.when(F.col("content").rlike(BLANK), 0).otherwise(
            F.size(F.split(F.trim("content"), r"[\x20\x09-\x0D]+"))).alias("words")))
    blocks = store.write("blocks", least_blocks(lines, min_words))
    runs = maybe_broadcast(store.write("runs", merged_runs(copied_blocks(lines.drop("words"), blocks, store))),
                           max_rows=BROADCAST_RUNS)
    runs = runs.select(F.col("row").alias("_cut_row"), F.col("runs").alias("_cut_runs"))
    within = lambda at: F.exists("_cut_runs", lambda run: (at >= run["start"]) & (at < run["end"]))
    cut = F.array_join(F.filter(F.split("text", "\n"), lambda _, at: ~within(at)), "\n")
    changed = F.col("_cut_runs").isNotNull()
    out = (kept.join(runs, kept[number] == runs["_cut_row"], "left")
           .withColumn("text", F.when(changed, cut).otherwise(F.col("text")))
           .withColumn("removed_lines", F.coalesce(F.aggregate(
               "_cut_runs", F.lit(0), lambda n, run: n + run["end"] - run["start"]), F.lit(0))))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return out.select(*(c for c in docs.columns if c != "removed_lines"), "removed_lines")


def documents_without_copied_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier document has."""
    return without_copied_runs(read_table(spark, data_dir, "documents"))
