"""Parse delimited feed files as they land in a folder, one typed table per feed."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.session import TableStore
from reelspark.sources.feeds import PARSERS, read_text_lines

FEEDS = ["ratings", "tags", "catalogue"]
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _as_text(col: str, dtype: str) -> Column:
    if dtype == "timestamp":
        return F.date_format(F.to_utc_timestamp(F.col(col), F.current_timezone()), _ISO_UTC).alias(col)
    return F.col(col)


def record_json(valid: DataFrame, columns: list[str]) -> Column:
    """The parsed columns as one JSON object; timestamps as ISO 8601 UTC text, nulls kept."""
    types = dict(valid.dtypes)
    return F.to_json(F.struct(*[_as_text(c, types[c]) for c in columns]), {"ignoreNullFields": "false"})


def parse_landing_feeds(spark: SparkSession, landing: str, store: TableStore,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream files from ``landing/<feed>/`` through that feed's parser.

    Files are picked up once (the file source records processed files in the checkpoint). The stream
    carries their paths only; each micro-batch reads its files in splits and parses them. Each
    micro-batch appends to ``<feed>`` and ``<feed>_quarantine`` under a version named after the
    batch id, and to ``records``: ``(file, line_no, feed, record)`` with the parsed row as JSON.
    """
    queries = []
    for feed in FEEDS:
        reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        files = reader.load(f"{landing.rstrip('/')}/{feed}").select("path")

        def sink(batch: DataFrame, batch_id: int, feed: str = feed) -> None:
            # Characters with a meaning in path patterns stand for themselves here.
            paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", r["path"]) for r in batch.select("path").collect()]
            valid, quarantine = PARSERS[feed](read_text_lines(spark, paths), keep=["file", "line_no"])
            valid = valid.persist()
            version = f"{batch_id:012d}"
            store.write(feed, valid, version=version)
            store.write(f"{feed}_quarantine", quarantine, version=version)
            columns = [c for c in valid.columns if c not in ("file", "line_no")]
            store.write(f"records_{feed}", valid.select("file", "line_no", F.lit(feed).alias("feed"),
                                                        record_json(valid, columns).alias("record")),
                        version=version)
            valid.unpersist()

        query = (files.writeStream.foreachBatch(sink)
                 .option("checkpointLocation", store.path_for(f"_checkpoints/{feed}"))
                 .trigger(availableNow=True).start())
        queries.append(query)
    for query in queries:
        query.awaitTermination()
    parts = [store.read_all_versions(f"records_{feed}") for feed in FEEDS]
    parts = [p for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], "file string, line_no long, feed string, record string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
