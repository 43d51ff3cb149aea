"""Mixing sources of documents to target weights, within a limit on how often a document may repeat.

A source whose share exceeds the limit is held at it, and what it leaves is shared out among the others
by weight, as water fills vessels of different height. Every document is then taken the whole number of
times that its source's target allows, and a seeded sample of the documents once more for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.operators.joins import maybe_broadcast
from reelspark.session import TableStore
from reelspark.sources.tables import read_table

# A source's documents are dealt into so many parts by hash; only one of them has to be put in order.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]++", "w")
    return F.length(F.regexp_replace(spaced, r"[\x20\x09-\x0D]++", "")).cast("long")


def source_targets(sizes: DataFrame, total: Column, max_repeats: float) -> DataFrame:
    """``sizes`` (``source, source_size, weight``; one row per source) plus ``target``.

    Sources reach the limit in order of size by weight. With the first k at their limit, the others get
    the rest by weight, which is right for the first k whose next source stays within its limit; that is the
    highest level of all that do. Holding back one source after the other and sharing the excess again ends
    at the same targets.
    """
    limit, weight = F.col("source_size") * F.lit(float(max_repeats)), F.col("weight").cast("double")
    order = Window.orderBy(limit / weight, "weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(weight).over(onwards)
    return (sizes.withColumn("_level", level).withColumn("_limit", limit)
            .withColumn("_level", F.max(F.when(F.col("_level") * weight <= F.col("_limit"), F.col("_level"))).over(whole))
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * weight, "_limit")))
            .drop("_level", "_limit"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                max_repeats: float = 2.0, seed: int = 42, source: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``source``, its size in words, its source's size and
    target, how often the mix takes it whole (``repeats``), how many words of one further, partial
    repetition (``partial_words``), and ``taken`` in all.

    The mix has ``total_share`` times the words of all documents. Sources in order of their names, the
    null source last, have ``weights`` in turn. At most one document per source is taken in part, which
    brings every source within a word of its target. The choice depends on the seed, the ids and the
    texts only; equal rows are told apart by an arbitrary but fixed number. Documents without words and
    sources of such documents take part with size 0. An empty table gives no rows. Sources are ranked in
    one task, so their number has to stay within millions.
    """
    store = TableStore.for_run(docs.sparkSession, "source-mix")
    sized = store.write("sizes", docs.select(
        "doc_id", F.col(source).alias("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")).alias("draw")))
    part = F.pmod(F.col("draw"), F.lit(PARTS))
    parts = sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("part_size"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))

    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(turn, place % len(weights)))
    everything = F.sum("source_size").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    targets = source_targets(weighted.withColumn("_total", everything * F.lit(float(total_share))),
                             F.col("_total"), max_repeats).drop("_total")

    # The partial repetition takes a source's parts in order, up to somewhere within part ``_cut``.
    rounds = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    rest = F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long")
    targets = store.write("targets", targets.withColumn("repeats", rounds).withColumn("rest", rest).select(
        *(F.col(c).alias(f"_{c}") for c in ("source", "source_size", "target", "repeats", "rest"))))
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (parts.withColumn("begin", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
            .join(maybe_broadcast(targets), same_source).where(F.col("begin") <= F.col("_rest"))
            .groupBy("_source", "_source_size", "_target", "_repeats")
            .agg(F.max(F.struct("part", (F.col("_rest") - F.col("begin")).alias("room"))).alias("_cut")))
    placed = sized.withColumn("part", part).join(maybe_broadcast(cuts), same_source)

    # Only that part's documents have to be put in order, by their draw.
    cut = F.col("part") == F.col("_cut.part")
    ahead = (Window.partitionBy("source").orderBy("draw", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, -1))
    room = F.col("_cut.room") - F.coalesce(F.sum("size").over(ahead), F.lit(0))
    more = (placed.where(~cut).withColumn("more", F.when(F.col("part") < F.col("_cut.part"), F.col("size")).otherwise(F.lit(0)))
            .unionByName(placed.where(cut).withColumn("more", F.greatest(F.lit(0), F.least("size", room)))))
    full = (F.col("more") == F.col("size")) & (F.col("size") > 0)
    return more.select(
        "doc_id", "source", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_repeats") + full.cast("long")).alias("repeats"),
        F.when(full, F.lit(0)).otherwise(F.col("more")).cast("long").alias("partial_words"),
        (F.col("_repeats") * F.col("size") + F.col("more")).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of one and a half times the documents table takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "partial_words")
