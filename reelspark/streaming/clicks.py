"""Click scores for impressions as they arrive, from the click model that training kept."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.plans.models import click_inputs
from reelspark.session import TableStore

IMPRESSION_SCHEMA = ("imp_id long, uid long, mid long, shown_at timestamp, city string, device string, slot int, "
                     "features array<double>")


def score_impressions(spark: SparkSession, source: str, model: PipelineModel, store: TableStore,
                      files_per_batch: int | None = None) -> DataFrame:
    """``(imp_id, uid, mid, probability)`` for the impressions landing in ``source`` that have features.

    Scoring has no state: a row's probability depends on the row and the model alone. Copies within a
    micro-batch are scored once. A copy that comes later gets the same scores again and is left out when
    the table is read, so nothing has to be remembered however late it comes. Each batch is written under
    its own number, and a batch that is replayed after a stop keeps what it wrote.
    """
    reader = spark.readStream.schema(IMPRESSION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = model.transform(click_inputs(batch.dropDuplicates(["imp_id"])))
        store.write("click_scores", scored.select("imp_id", "uid", "mid", vector_to_array("probability")[1].alias("probability")),
                    version=f"{batch_id:012d}")

    (reader.parquet(source).writeStream.foreachBatch(sink)
     .option("checkpointLocation", store.path_for("_checkpoints/clicks")).trigger(availableNow=True)
     .start().awaitTermination())
    scores = store.read_all_versions("click_scores")
    if scores is None:
        return spark.createDataFrame([], "imp_id long, uid long, mid long, probability double")
    same = F.min(F.struct("uid", "mid", "probability")).alias("s")
    return scores.groupBy("imp_id").agg(same).select("imp_id", "s.*")
