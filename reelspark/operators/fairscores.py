"""Film scores without the habits of their raters: user and film offsets fitted together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.joins import maybe_broadcast
from reelspark.session import TableStore

PENALTY = 5.0
PRECISION = 1e-20  # of the squared, scaled error that the fit starts with
MAX_STEPS = 200


def fair_scores(current: DataFrame, store: TableStore, penalty: float = PENALTY) -> DataFrame:
    """``(mid, raters, mean_score, fair_score)``: the mean score of all ratings plus the film's offset.

    The offsets of users and films minimise the squared error of mean + user offset + film offset, plus
    ``penalty`` times the squares of all offsets. Given the films' offsets, the best offset of a user is a
    weighted mean, so only the films' offsets are left to find. Conjugate gradients find them in a few
    dozen steps, each of them one pass over the ratings. The ratings stay partitioned and sorted by user
    (at most one per film, so a user's share is bounded by the catalogue); a step shuffles sums per film
    only, and is written to ``store``, so a lost executor never repeats earlier steps.
    """
    ratings = store.write("scores", current.select("uid", "mid", "score"))
    mean = ratings.agg(F.avg("score")).first()[0]
    of_user = Window.partitionBy("uid")
    by_user = (ratings.repartition("uid").sortWithinPartitions("uid")
               .select("uid", "mid", (F.col("score") - F.lit(mean)).alias("above"),
                       (F.count(F.lit(1)).over(of_user) + F.lit(penalty)).alias("weight")).persist())

    def user_part(rows: DataFrame, value: str) -> DataFrame:
        """Per film, the sum over its raters of their weighted mean of ``value``."""
        return (rows.withColumn("part", F.sum(value).over(of_user) / F.col("weight"))
                .groupBy("mid").agg(F.sum("part").alias("user_part")))

    films = ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("raters"), F.avg("score").alias("mean_score"))
    error = (F.col("mean_score") - F.lit(mean)) * F.col("raters") - F.col("user_part")
    state = store.write("start", films.join(user_part(by_user, "above"), "mid")
                        .select("mid", "raters", "mean_score", (F.col("raters") + F.lit(penalty)).alias("scale"),
                                F.lit(0.0).alias("offset"), error.alias("error"))
                        .withColumn("step", F.col("error") / F.col("scale")))
    first = None
    for _ in range(MAX_STEPS):
        moved = user_part(by_user.join(maybe_broadcast(state.select("mid", "step")), "mid"), "step")
        state = store.write("steps", state.join(moved, "mid")
                            .withColumn("change", F.col("scale") * F.col("step") - F.col("user_part")).drop("user_part"))
        total = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("scale"))
        now, along, crossed, changed = state.agg(total("error", "error"), F.sum(F.col("step") * F.col("change")),
                                                 total("error", "change"), total("change", "change")).first()
        first = now if first is None else first
        if not now or now <= PRECISION * first:
            break
        length = now / along
        turn = max(now - 2 * length * crossed + length * length * changed, 0.0) / now
        state = (state.withColumn("offset", F.col("offset") + F.lit(length) * F.col("step"))
                 .withColumn("error", F.col("error") - F.lit(length) * F.col("change"))
                 .withColumn("step", F.col("error") / F.col("scale") + F.lit(turn) * F.col("step")).drop("change"))
    else:
        raise ArithmeticError(f"film offsets did not settle in {MAX_STEPS} steps")
    by_user.unpersist()
    return state.select("mid", "raters", "mean_score", (F.lit(mean) + F.col("offset")).alias("fair_score"))
