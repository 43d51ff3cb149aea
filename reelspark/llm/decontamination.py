"""Find documents that hold benchmark items, also when the item's numbers or names were changed.

Texts are brought to a template first: numbers, units and names become typed placeholders. Windows
of the templates are joined by hash, which yields few candidate pairs; each pair is then laid side
by side, and a changed item counts only if its slots were filled consistently. An inserted or missing
word moves the rest of an item to a neighbouring offset, so neighbouring offsets are followed together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.wordgrams import let, window_hashes, words_of
from reelspark.operators.joins import maybe_broadcast
from reelspark.session import TableStore
from reelspark.sources.tables import read_table

NUMBER, NAME, UNIT = "0", "1", "2"
UNITS = ("mm cm m km in ft yd mi mile miles meter meters metre metres g kg mg lb lbs oz pound pounds ton tons l ml "
         "liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week "
         "weeks month months year years percent dollar dollars euro euros cent cents degrees kmh mph").split()
WINDOW = 8
MIN_LITERALS = 4
# Offsets this many words beside one with a common window are tried too, for parts shorter than a window.
BESIDE = 2
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"
# The rest of a word; a number keeps its inner points.
# Repetitions never give anything back: Java would keep each one on its stack in case they had to.
REST = r"[\p{L}\p{M}\p{N}]*+(?:(?<=[0-9])[.,:/][0-9][\p{L}\p{M}\p{N}]*+)*+"
# A capitalised word inside a sentence, with the capitalised words that follow it.
NAMES = rf"\p{{Lu}}(?<=[\p{{Ll}}\p{{N}},] .){REST}(?:[ '’-]\p{{Lu}}{REST})*+"


def spaced(text: Column) -> Column:
    """``text`` with each letter of a script without spaces as a word of its own."""
    letters = F.regexp_replace(text, rf"[\p{{L}}&&{UNSPACED}]\p{{M}}*", " $0 ")
    return F.when(text.rlike(UNSPACED), letters).otherwise(text)


def template_words(text: Column) -> Column:
    """Lower-case words of ``text`` with a placeholder for each number, for a unit that follows a
    number, and for each run of capitalised words inside a sentence."""
    text = spaced(text)
    numbers = F.regexp_replace(text, r"[0-9]++(?:[.,:/][0-9]++)*+", NUMBER)
    units = F.regexp_replace(numbers, rf"(?<=0 )(?:{'|'.join(UNITS)})\b", UNIT)
    typed = F.when(text.rlike("[0-9]"), units).otherwise(text)
    names = F.regexp_replace(typed, NAMES, NAME)
    return words_of(F.lower(names), r"[^\p{L}\p{M}\p{N}]+")


def slot_values(text: Column) -> Column:
    """The words of ``text`` as written, one for each word of ``template_words``."""
    return F.regexp_extract_all(F.coalesce(spaced(text), F.lit("")), F.lit(rf"{NAMES}|[\p{{L}}\p{{M}}\p{{N}}]{REST}"), F.lit(0))


def placed_windows(words: Column, sizes: list[int]) -> Column:
    """Start, size and hash of the windows of each of the ``sizes`` at every word."""
    def placed(size: int) -> Column:
        return F.transform(window_hashes(words, size), lambda h, at: F.struct(
            at.alias("at"), F.lit(size).alias("size"), h.alias("window")))

    return F.concat(*(placed(size) for size in sizes))


def lowered(values: Column) -> Column:
    return F.transform(values, lambda value: F.lower(value))


def neighbouring_offsets(aligned: DataFrame) -> DataFrame:
    """The offsets of each document and item in ``aligned`` and those beside them, as one sorted array
    ``shifts`` for each run without a gap of more than a window. ``exact`` stays true for an offset that
    only windows with equal values speak for."""
    pair = Window.partitionBy("id", "item_id").orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(pair) > WINDOW
    beside = F.explode(F.sequence(F.col("shift") - BESIDE, F.col("shift") + BESIDE))
    return (aligned.select("id", "item_id", "exact", beside.alias("shift"))
            .groupBy("id", "item_id", "shift").agg(F.min("exact").alias("exact"))
            .withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(pair))
            .groupBy("id", "item_id", "run").agg(F.sort_array(F.collect_list(F.struct("shift", "exact"))).alias("shifts")).drop("run"))


def item_in_place() -> Column:
    """How the words of ``item`` lie in ``words`` at the offsets ``shifts``: ``found`` (number of words),
    ``first`` (offset of the first one) and ``slots`` (values in the item and in the document).

    The item is followed word by word along every offset at once. Going over to another offset costs
    as much as one word, and no word of the document counts twice. Where an offset is ``exact``, numbers
    and names count only if their values are equal.
    """
    start = F.transform("shifts", lambda s: F.struct(
        F.lit(0).alias("score"), F.lit(0).alias("found"), s["shift"].alias("first"), F.lit(-1).alias("last"),
        F.array().cast("array<struct<is:string,was:string>>").alias("slots")))
    moved = lambda p: F.struct((p["score"] - 1).alias("score"), *(p[c].alias(c) for c in ("found", "first", "last", "slots")))

    def follow(p: Column, i: Column, offset: Column) -> Column:
        word, shift = F.get("item", i), offset["shift"]
        at = i + shift
        equal = ~offset["exact"] | (F.lower(F.get("item_values", i)) == F.lower(F.get("values", at)))
        pair = F.struct(F.get("item_values", i).alias("is"), F.get("values", at).alias("was"))
        return F.when((F.get("words", at) == word) & (at > p["last"]) & equal, F.struct(
            (p["score"] + 1).alias("score"), (p["found"] + 1).alias("found"),
            F.when(p["found"] == 0, shift).otherwise(p["first"]).alias("first"), at.alias("last"),
            F.when(word.isin(NUMBER, NAME), F.array_append(p["slots"], pair)).otherwise(p["slots"]).alias("slots"))
        ).otherwise(p)

    step = lambda paths, i: let(F.array_max(paths), lambda best: F.transform("shifts", lambda offset, k: let(
        F.greatest(F.get(paths, k), moved(best)), lambda p: follow(p, i, offset))))
    return F.aggregate(F.sequence(F.lit(0), F.size("item") - 1), start, step, F.array_max)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.7) -> DataFrame:
    """One row per document and benchmark item it holds: ``doc_id``, ``item_id``, ``first_word``
    (where the item starts), ``coverage`` (share of the item's words found in place) and ``reworded``
    (true when slots were filled anew).

    Items under eight words match as a whole and with their own values only, since ordinary prose has
    templates as short. Letters count as words in scripts without spaces. Null texts hold nothing; null
    ids are kept as ids. Of repeated rows each is judged by itself, the result lists a
    pair once. Other columns of the inputs are not read.
    """
    spark = docs.sparkSession
    store = TableStore.for_run(spark, "benchmark-leaks")
    items = store.write("items", benchmark.where(F.col("text").isNotNull()).select(
        "item_id", template_words(F.col("text")).alias("item"), slot_values(F.col("text")).alias("item_values"))
        .where(F.size("item") > 0))
    size = F.least(F.size("item"), F.lit(WINDOW))
    sizes = sorted(r[0] for r in items.select(size).distinct().collect()) or [WINDOW]
    windows = lambda words: placed_windows(words, sizes)
    literals = lambda at: F.size(F.filter(F.slice("item", at + 1, WINDOW), lambda w: ~w.isin(NUMBER, NAME, UNIT)))
    by_value = (F.size("item") < WINDOW) | (literals(F.col("w.at")) < MIN_LITERALS)
    known = (items.select("item_id", "item", F.explode(windows(F.col("item"))).alias("w")).where(F.col("w.size") == size)
             .select("item_id", F.col("w.at").alias("item_at"), F.col("w.window").alias("window"),
                     by_value.alias("exact")))
    # Short items, and windows made mostly of placeholders, have templates that many texts share. Here
    # they only tell which documents to search for the values themselves.
    sought = known.where(~F.col("exact")).unionByName(known.where("exact").select(
        F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), F.lit(None).cast("int").alias("item_at"), "window", "exact").distinct())
    found = (docs.select("doc_id", F.explode(let(template_words(F.col("text")), windows)).alias("w"))
             .select("doc_id", F.col("w.at").alias("at"), F.col("w.window").alias("window")))
    offset = (F.col("at") - F.col("item_at")).alias("shift")
    hits = store.write("hits", found.join(maybe_broadcast(sought), "window")
                       .select(F.col("doc_id").alias("id"), "item_id", offset, "exact").distinct())

    def with_text(ids: DataFrame) -> DataFrame:
        ids = maybe_broadcast(ids.select("id").distinct())
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), "left_semi")

    item_values = (items.select("item_id", "item", F.explode(let(lowered(F.col("item_values")), windows)).alias("w"))
                   .where((F.col("w.size") == size) & by_value)
                   .select("item_id", F.col("w.at").alias("item_at"), F.col("w.window").alias("window")))
    equal = (with_text(hits.where("exact"))
             .select("doc_id", F.explode(let(lowered(slot_values(F.col("text"))), windows)).alias("w"))
             .select("doc_id", F.col("w.at").alias("at"), F.col("w.window").alias("window"))
             .join(maybe_broadcast(item_values), "window")
             .select(F.col("doc_id").alias("id"), "item_id", offset, F.lit(True).alias("exact")).distinct())
    aligned = store.write("aligned", hits.where(~F.col("exact")).unionByName(equal))

    texts = with_text(aligned).select(
        "doc_id", template_words(F.col("text")).alias("words"), slot_values(F.col("text")).alias("values"))
    side_by_side = (neighbouring_offsets(aligned).join(maybe_broadcast(items), "item_id")
                    .join(texts, F.col("id").eqNullSafe(F.col("doc_id"))))
    # One value of the item has one value in the document wherever it recurs.
    consistent = lambda s: F.size(F.array_distinct(F.transform(s, lambda x: x["is"]))) == F.size(F.array_distinct(s))
    judged = side_by_side.select("doc_id", "item_id", let(item_in_place(), lambda p: F.struct(
        (p["found"] / F.size("item")).alias("coverage"), p["first"].alias("shift"),
        consistent(p["slots"]).alias("consistent"),
        F.exists(p["slots"], lambda x: x["is"] != x["was"]).alias("reworded"))).alias("j"))
    best = F.max(F.struct("j.coverage", -F.col("j.shift"), "j.reworded"))
    return (judged.where((F.col("j.coverage") >= min_coverage) & F.col("j.consistent"))
            .groupBy("doc_id", "item_id").agg(best.alias("b"))
            .select("doc_id", "item_id", (-F.col("b.col2")).alias("first_word"), F.col("b.coverage").alias("coverage"),
                    F.col("b.reworded").alias("reworded")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaked"]), "left_anti")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
