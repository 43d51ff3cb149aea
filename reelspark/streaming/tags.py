"""Hourly tag activity from the tag stream, with event-time windows closed by a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.functions.text import normalize_tag
from reelspark.session import TableStore

TAG_SCHEMA = "uid long, mid long, tag string, tagged_at timestamp"
WATERMARK = "1 hour"
WINDOW = "1 hour"


def hourly_tag_activity(spark: SparkSession, source: str, store: TableStore,
                        files_per_batch: int | None = None) -> DataFrame:
    """``(window_start, mid, tag, uses, users)`` per UTC hour, film and normalised tag.

    A watermarked streaming aggregation: state per open window holds the row count and the set
    of users, and a window's state is dropped once the watermark (latest tag time minus one
    hour) passes its end. Each micro-batch emits the windows it changed (update mode); they are
    stored per batch and the newest value per window is the result. Rows arriving after their
    window closed are dropped by Spark and counted from the query progress into ``late_rows``.
    """
    reader = spark.readStream.schema(TAG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    tags = reader.parquet(source)
    cleaned = tags.select("uid", "mid", "tagged_at", normalize_tag("tag").alias("tag")).where(F.col("tag").isNotNull())
    windows = (cleaned.withWatermark("tagged_at", WATERMARK)
               .groupBy(F.window("tagged_at", WINDOW), "mid", "tag")
               .agg(F.count(F.lit(1)).alias("uses"), F.size(F.collect_set("uid")).cast("long").alias("users")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(F.col("window.start").alias("window_start"), "mid", "tag", "uses", "users",
                           F.lit(batch_id).cast("long").alias("batch_id"))
        store.write("window_updates", out, version=f"{batch_id:012d}")

    query = (windows.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", store.path_for("_checkpoints/tags"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    dropped = sum(int(op.get("numRowsDroppedByWatermark", 0))
                  for p in query.recentProgress for op in p.get("stateOperators", []))
    store.write("late_rows", spark.createDataFrame([(dropped,)], "late_rows long"))
    updates = store.read_all_versions("window_updates")
    if updates is None:
        return spark.createDataFrame([], "window_start timestamp, mid long, tag string, uses long, users long")
    newest = Window.partitionBy("window_start", "mid", "tag").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
            .select("window_start", "mid", "tag", "uses", "users"))
