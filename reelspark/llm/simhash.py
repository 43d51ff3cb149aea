"""Near-duplicates by SimHash: 64-bit fingerprints that differ in few bits are linked.

Candidates come from the ring form of the pigeonhole principle. The fingerprint is cut into
segments laid out in a ring. If two fingerprints differ in at most ``d`` of 64 bits, then from some
segment on every chain of consecutive segments stays within its share of the ``d`` bits. With
``2d + 1`` segments such a chain starts with at least two equal segments, which make the join key;
the longer chains are checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelspark.llm.components import connected_components
from reelspark.session import TableStore
from reelspark.sources.tables import read_table

BITS = 64
HASH_SEED = 42


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(width)))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf(LongType())
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")
    return of_batches(text.cast("binary"))


def segments_of(distance: int) -> list[tuple[int, int]]:
    """Lowest bit and width of the ``2 * distance + 1`` segments."""
    edges = np.linspace(0, BITS, 2 * distance + 2).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]


def mask(segments: list[tuple[int, int]]) -> int:
    """The bits of ``segments`` as a signed 64-bit integer."""
    bits = sum(((1 << width) - 1) << low for low, width in segments)
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints in ``prints(fingerprint)`` at most ``distance``
    bits apart."""
    ring = segments_of(distance)
    count = len(ring)
    chain = lambda start, length: [ring[(start + i) % count] for i in range(length)]
    budget = lambda length: length * distance // count
    equal = max(n for n in range(1, count + 1) if budget(n) == 0)
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask(chain(s, equal)))) for s in range(count)))
    keyed = prints.select("fingerprint", F.posexplode(keys).alias("start", "key"))
    a = keyed.select(F.col("fingerprint").alias("a"), "start", "key")
    b = keyed.select(F.col("fingerprint").alias("b"), F.col("start").alias("start_b"), F.col("key").alias("key_b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(True)
    for length in range(equal + 1, count):
        masks = F.array(*(F.lit(mask(chain(s, length))) for s in range(count)))
        within = within & (F.bit_count(differ.bitwiseAND(F.get(masks, F.col("start")))) <= budget(length))
    return (a.join(b, (F.col("start") == F.col("start_b")) & (F.col("key") == F.col("key_b"))
                   & (F.col("a") < F.col("b")) & within & (F.bit_count(differ) <= distance))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` that links of at most ``distance`` bits reach.

    Equal fingerprints are merged before anything is compared, so thousands of copies count once.
    Texts without words have fingerprint 0 and are linked like any other. Repeated rows share their
    group. A row with a null id belongs to its group, and a group of null ids only has a null
    component. Other columns are not read.
    """
    store = TableStore.for_run(docs.sparkSession, "near-duplicates")
    marked = store.write("fingerprints", docs.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    groups = store.write("groups", marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    linked = connected_components(close_pairs(groups.select("fingerprint"), distance), store)
    placed = groups.join(linked, groups["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near-duplicates; rows without an
    id stay."""
    groups = near_duplicate_groups(docs, shingle_words, distance)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, distance=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
