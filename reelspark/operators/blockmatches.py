"""Best matches between two sets of vectors, exact, without a table of candidate pairs.

The queries are dealt into groups. A task holds one group and lets every block of targets pass by: one matrix
product in single precision per tile finds the pairs that can matter, and only these are scored in double
precision. With ``k``, each query keeps its best so far, and later blocks are measured against the worst of them.
The work is quadratic, as the problem is. What is shuffled is the targets once per group, never the pairs, and a
task's memory is one group, one block and the group's lists. Many targets pass by few, large groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.session import cut_lineage

BLOCK_ROWS = 1024
GROUP_ROWS = 131_072
GROUP_CELLS = 32_000_000
# So many groups at least, to keep all cores busy; fewer where more than PASSED_CELLS would be shuffled.
MIN_GROUPS = 24
MIN_LARGE_GROUPS = 8
PASSED_CELLS = 120_000_000
LEVELS = 16
# A tile's products with a block fit a core's own cache, so they are compared as fast as they are made.
TILE_ROWS = 128
EXACT_CELLS = 4_000_000
SCORE_DECIMALS = 6
_PAIRS = "id long, rank int, other_id long, score double"


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + sizes[i] - 1`` of all spans, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class BlockVectors:
    """Some vectors of one width: whole rows, or the places and values of what is not zero."""

    def __init__(self, rows: list[dict], width: int, cosine: bool):
        join = lambda name: np.concatenate([r[name] for r in rows])
        self.width, self.ids, self.values = width, join("ids"), join("values")
        self.places, self.sizes = join("places"), join("sizes")
        self.sparse = len(self.places) > 0
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(self.ids)), self.sizes if self.sparse else width)
        squares = np.bincount(owner, self.values.astype(np.float64) ** 2, minlength=len(self.ids))
        norms = np.sqrt(squares)
        self.scale = 1 / norms if cosine else np.ones(len(norms))
        self.reach = norms * self.scale

    def rows(self, chosen: np.ndarray) -> np.ndarray:
        if not self.sparse:
            return self.values.reshape(-1, self.width)[chosen].astype(np.float64)
        out, sizes = np.zeros((len(chosen), self.width)), self.sizes[chosen]
        at = _spans(self.starts[chosen], sizes)
        out[np.repeat(np.arange(len(chosen)), sizes), self.places[at]] = self.values[at]
        return out

    def single(self) -> np.ndarray:
        """All vectors, scaled, in single precision, with one more column of ones."""
        out = np.ones((len(self.ids), self.width + 1), dtype=np.float32)
        for low in range(0, len(self.ids), TILE_ROWS):
            chosen = np.arange(low, min(low + TILE_ROWS, len(self.ids)))
            out[chosen, :-1] = self.rows(chosen) * self.scale[chosen, None]
        return out


class MatchGroup:
    """The queries of one task with what they have found so far."""

    def __init__(self, rows: list[dict], width: int, k: int | None, threshold: float, cosine: bool, same: bool):
        self.queries, self.k, self.threshold, self.cosine = BlockVectors(rows, width, cosine), k, threshold, cosine
        self.matrix = self.queries.single()
        n = len(self.queries.ids)
        self.floor = np.full(n, float(threshold))
        # The worst id in each full list: among equal scores, only smaller ones still enter.
        self.last = np.full(n, np.iinfo(np.int64).max)
        self.found, self.size = [], 0
        self.cells, self.flags = np.empty(0, np.float32), np.empty(0, bool)
        skipped = np.concatenate([r["skip"] for r in rows])
        skipped_by = np.repeat(np.arange(n), np.concatenate([r["skips"] for r in rows]))
        if same:
            skipped, skipped_by = np.append(skipped, self.queries.ids), np.append(skipped_by, np.arange(n))
        order = np.argsort(skipped, kind="stable")
        self.skipped, self.skipped_by = skipped[order], skipped_by[order]

    def _left_out(self, ids: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row among ``live`` and column of each pair that must not be matched, by row."""
        first = np.searchsorted(self.skipped, ids, side="left")
        count = np.searchsorted(self.skipped, ids, side="right") - first
        row, column = self.skipped_by[_spans(first, count)], np.repeat(np.arange(len(ids)), count)
        at = np.minimum(np.searchsorted(live, row), len(live) - 1)
        here = live[at] == row
        order = np.argsort(at[here], kind="stable")
        return at[here][order], column[here][order]

    def _highest(self, across: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """No query's score with a target of the block is above this.

        Vectors are split into the part along the block's mean direction and the rest. Blocks of targets that
        point much the same way have little rest, so most queries that point elsewhere are done with them.
        """
        axis = across[:-1].sum(axis=1, dtype=np.float64)
        axis = (axis / (np.linalg.norm(axis) or 1.0)).astype(np.float32)
        slack = 1 + 8 * (self.queries.width + 4) * 2.0 ** -23  # single precision must not make the rest too small
        rest = lambda length, along: np.sqrt(np.maximum(length ** 2 * slack - along.astype(np.float64) ** 2, 0))
        along, asked = axis @ across[:-1], self.matrix[:, :-1] @ axis
        return (np.maximum(asked * float(along.max()), asked * float(along.min()))
                + rest(self.queries.reach, asked) * rest(reach, along).max())

    def _products(self, tile: np.ndarray, across: np.ndarray) -> np.ndarray:
        """Their matrix product, in memory that all tiles share: to get new memory for each takes as long as to
        fill it."""
        size = len(tile) * across.shape[1]
        if size > len(self.cells):
            self.cells, self.flags = np.empty(size, np.float32), np.empty(size + 8, bool)
        return np.matmul(tile, across, out=self.cells[:size].reshape(len(tile), -1))

    def _hits(self, above: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Flat places of the positive cells; while a tile has too many for its lists, those among each row's best.
        They are few, so they are looked for eight at a time."""
        flags = self.flags[:-(-above.size // 8) * 8]
        flags[above.size:] = False
        positive = flags[:above.size].reshape(above.shape)
        np.greater(above, 0, out=positive)
        if self.k is not None and above.shape[1] > self.k and np.count_nonzero(positive) > self.k * len(above):
            worst = np.partition(above, -self.k, axis=1)[:, -self.k] - 2 * error
            positive &= above >= worst[:, None]
        eights = np.flatnonzero(flags.view(np.uint64))
        which, place = np.nonzero(flags.reshape(-1, 8)[eights])
        return eights[which] * 8 + place

    def meet(self, targets: BlockVectors) -> Iterator[pa.RecordBatch]:
        """Score all queries against a block; without ``k`` the matches leave at once."""
        farthest = self.queries.reach * targets.reach.max()
        # More than single precision can be off in a product of this width.
        error = (self.queries.width + 4) * 2.0 ** -23 * (farthest + np.abs(self.floor)) + 10.0 ** -SCORE_DECIMALS
        open_to = farthest + error > self.floor
        if self.cosine:  # nothing is above 1
            open_to &= (self.floor < 1) | (self.last > targets.ids.min())
        if not open_to.any():
            return
        across = np.ascontiguousarray(targets.single().T)
        live = np.flatnonzero(open_to & (self._highest(across, targets.reach) + 2 * error > self.floor))
        if not len(live):
            return
        out_row, out_column = self._left_out(targets.ids, live)
        for low in range(0, len(live), TILE_ROWS):
            chosen = live[low:low + TILE_ROWS]
            tile = self.matrix[chosen]
            tile[:, -1] = error[chosen] - self.floor[chosen]
            above = self._products(tile, across)
            cut = slice(*np.searchsorted(out_row, (low, low + len(chosen))))
            above[out_row[cut] - low, out_column[cut]] = -1
            hits = self._hits(above, error[chosen])
            if len(hits):
                row, column = np.divmod(hits, above.shape[1])
                found = self._exact(targets, chosen[row], column)
                if self.k is None:
                    yield self._batch(*found)
                else:
                    self.found.append(found)
                    self.size += len(found[0])
        if self.k is not None and self.size > 2 * self.k * len(self.floor):
            self._keep_best()

    def _exact(self, targets: BlockVectors, row: np.ndarray, column: np.ndarray):
        score, step = np.empty(len(row)), max(1, EXACT_CELLS // self.queries.width)
        for low in range(0, len(row), step):
            part = slice(low, low + step)
            score[part] = (self.queries.rows(row[part]) * targets.rows(column[part])).sum(axis=1)
        score *= self.queries.scale[row] * targets.scale[column]
        score = np.round(score, SCORE_DECIMALS) if self.cosine else score.astype(np.float32).astype(np.float64)
        ids = targets.ids[column]
        keep = (score > self.threshold) & ((score > self.floor[row]) | (score == self.floor[row]) & (ids < self.last[row]))
        return row[keep], ids[keep], score[keep]

    def _best_first(self, row, other, score) -> np.ndarray:
        """Order by row, then score descending, then other id. Row and score fit one whole number, as scores have
        6 decimals or single precision; only where these are equal are ids compared."""
        if self.cosine:
            worth = np.rint(score * 10 ** SCORE_DECIMALS).astype(np.int64)
        else:
            bits = score.astype(np.float32).view(np.int32).astype(np.int64)
            worth = np.where(bits < 0, -(bits & 0x7FFFFFFF), bits)
        key = (row.astype(np.int64) << 33) - worth
        order = np.argsort(key)
        equal = np.diff(key[order]) == 0
        tied = np.flatnonzero(np.append(equal, False) | np.append(False, equal))
        among = order[tied]
        order[tied] = among[np.lexsort((other[among], key[among]))]
        return order

    def _keep_best(self):
        row, other, score = (np.concatenate([f[i] for f in self.found]) for i in range(3))
        order = self._best_first(row, other, score)
        row, other, score = row[order], other[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < self.k
        last = place == self.k - 1
        self.floor[row[last]], self.last[row[last]] = score[last], other[last]
        self.found, self.size = [(row[keep], other[keep], score[keep])], int(keep.sum())

    def _batch(self, row, other, score, rank=None) -> pa.RecordBatch:
        rank = pa.nulls(len(row), pa.int32()) if rank is None else pa.array(rank, pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(self.queries.ids[row]), rank, pa.array(other), pa.array(score)],
                                          ["id", "rank", "other_id", "score"])

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self.found:
            self._keep_best()
            row = self.found[0][0]
            yield self._batch(*self.found[0], np.arange(len(row)) - np.searchsorted(row, row) + 1)


def _match_groups(k: int | None, threshold: float, cosine: bool, same: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, group = None, [], None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                now = row["part"].as_py(), row["width"].as_py()
                block = {name: row[name].values.to_numpy(zero_copy_only=False)
                         for name in ("ids", "values", "places", "sizes", "skip", "skips")}
                if now != key:
                    if group is not None:
                        yield from group.finish()
                    key, waiting, group = now, [], None
                if not row["target"].as_py():
                    waiting.append({name: np.array(values) for name, values in block.items()})
                    continue
                if group is None and waiting:
                    group, waiting = MatchGroup(waiting, now[1], k, threshold, cosine, same), []
                if group is not None:
                    yield from group.meet(BlockVectors([block], now[1], cosine))
        if group is not None:
            yield from group.finish()
    return run


def _in_blocks(vectors: DataFrame, blocks: int, level: Column | None = None) -> DataFrame:
    """Vectors gathered into blocks by a hash of their id, within each level if given."""
    number = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    flat = lambda name: F.flatten(F.collect_list(name)).alias(name)
    return (vectors.withColumn("level", F.lit(0) if level is None else level).groupBy("width", "level", number.alias("block"))
            .agg(F.collect_list("id").alias("ids"), flat("values"), flat("places"),
                 (F.collect_list(F.size("places"))).alias("sizes"), flat("skip"), F.collect_list(F.size("skip")).alias("skips")))


def _columns(vectors: DataFrame) -> DataFrame:
    """``vectors`` with all columns of the scoring: ``places`` (none: whole rows), ``width`` and ``skip``."""
    for name, value in (("places", F.array().cast("array<int>")), ("skip", F.array().cast("array<long>")),
                        ("width", F.size("values"))):
        if name not in vectors.columns:
            vectors = vectors.withColumn(name, value)
    return vectors.select(F.col("id").cast("long").alias("id"), "values", "places", "skip", F.col("width").cast("int").alias("width"))


def _along_mean(vectors: DataFrame) -> Column:
    """Each vector's product with the mean of all."""
    mean = vectors.select(F.posexplode("values").alias("at", "value")).groupBy("at").agg(F.avg("value").alias("mean")).collect()
    return sum((F.coalesce(F.get("values", F.lit(m["at"])), F.lit(0.0)) * m["mean"] for m in mean), F.lit(0.0))


def best_matches(queries: DataFrame, targets: DataFrame | None = None, k: int | None = None, threshold: float = 0.0,
                 cosine: bool = True, block_rows: int = BLOCK_ROWS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(id, rank, other_id, score)``: each query's targets with a score above ``threshold``; with ``k``, the
    best ``k`` by score descending, then other id. Without ``k`` there is no rank.

    Both tables have ``id`` and ``values``, and ``places`` and ``width`` where ``values`` leaves zeros out. No
    vector may be all zeros with ``cosine``. Vectors of unequal width never match. The score is the cosine,
    rounded to 6 decimals, or the dot product in single precision. A query never matches the ids of its array
    ``skip``. Without ``targets`` the queries are matched with each other, and none with its own id.
    """
    same = targets is None
    queries = _columns(queries)
    size = queries.agg(F.count(F.lit(1)).alias("n"), F.max("width").alias("width")).first()
    if not size["n"]:
        return queries.sparkSession.createDataFrame([], _PAIRS)
    n_blocks = lambda n: -(-n // block_rows) or 1
    group_rows = max(block_rows, min(group_rows, GROUP_CELLS // size["width"]))
    if not same:
        targets = _columns(targets)
    offers = size["n"] if same else targets.count()
    few = max(MIN_LARGE_GROUPS, PASSED_CELLS // max(1, offers * size["width"]))
    groups = max(-(-size["n"] // group_rows), min(MIN_GROUPS, few, n_blocks(size["n"])))
    blocks = n_blocks(-(-size["n"] // groups))
    if same:
        # Small ids first: where many vectors point the same way, later ones can't enter their lists any more.
        levels = min(LEVELS, blocks)
        steps = queries.approxQuantile("id", [i / levels for i in range(1, levels)], 0.01) if levels > 1 else []
        level = sum((F.when(F.col("id") > int(step), 1).otherwise(0) for step in steps), F.lit(0))
        asked = offered = cut_lineage(_in_blocks(queries, groups * -(-blocks // levels), level))
    else:
        asked = _in_blocks(queries, groups * blocks)
        # Long vectors first: they fill the lists with high scores, and short ones can't reach these any more.
        # Within a level, the vectors of a block are about equally close to the mean direction.
        parts = n_blocks(offers // LEVELS)
        bands = 1 if cosine else min(LEVELS, parts)
        norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
        measured = targets.withColumn("norm", norm)
        if bands > 1:
            measured = measured.withColumn("aligned", F.try_divide(_along_mean(targets), "norm"))

        def below(column: str, n: int) -> Column:
            steps = measured.approxQuantile(column, [i / n for i in range(1, n)], 0.01) if n > 1 else []
            return sum((F.when(F.col(column) < step, 1).otherwise(0) for step in steps), F.lit(0))

        offered = cut_lineage(_in_blocks(measured, -(-parts // bands), below("norm", LEVELS) * bands + below("aligned", bands)))
    fields = ["width", "level", "ids", "values", "places", "sizes", "skip", "skips"]
    home = asked.select(F.pmod("block", F.lit(groups)).alias("part"), F.lit(False).alias("target"), *fields)
    passing = offered.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), F.lit(True).alias("target"), *fields)
    return (home.unionByName(passing).repartitionById(groups, "part").sortWithinPartitions("part", "width", "target", "level")
            .mapInArrow(_match_groups(k, threshold, cosine, same), _PAIRS))
