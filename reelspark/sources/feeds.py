"""Delimited text feeds: ratings, tags and the caret-separated catalogue.

Feed files are read in splits, so one large file occupies many tasks. Lines end at a newline only: a
carriage return or a byte-order mark stays in its line, where the quarantine must report it.

Each parser takes a DataFrame of raw lines plus any identifying columns and returns
``(valid, quarantine)``; validation is a set of anchored regular expressions evaluated row by row
in generated code, so the scan is one narrow stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.functions.text import clean_text, strip_controls
from reelspark.operators.joins import maybe_broadcast
from reelspark.session import cut_lineage

BYTE_ORDER_MARK = "\ufeff"

FILM_TEXT_FIELDS = ["name", "descri", "timelong", "issue", "shoot", "language",
                    "genres", "actors", "directors"]

_ID = r"[0-9]{1,18}"
_EPOCH = r"[0-9]{1,12}"
_DECIMAL = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def read_text_lines(spark: SparkSession, path: str | list[str], glob: str | None = None) -> DataFrame:
    """Lines of every uncompressed file under ``path``: ``(file, line_no, line)``, bytes kept as they are.

    A first pass counts the lines and bytes of each split. A line's number is the count of all lines in
    earlier splits of its file plus its place in its own. A file is longer than its lines where the
    reader dropped a byte-order mark; the mark is put back. A final newline does not start an extra
    line; blank lines inside the file are kept.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"))
    counted = lines.groupBy("file", "split").agg(
        F.min("at").alias("first"), F.count("*").alias("lines"), F.max("size").alias("size"),
        F.sum(F.octet_length("line") + 1).alias("bytes"))
    of_file = Window.partitionBy("file")
    before = F.sum("lines").over(of_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    splits = counted.select(
        "file", "split", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"),
        (F.col("size") - F.sum("bytes").over(of_file) >= len(BYTE_ORDER_MARK.encode()) - 1).alias("marked"))
    number = F.col("at") + F.col("shift")
    return (lines.join(maybe_broadcast(cut_lineage(splits)), ["file", "split"])
            .select("file", number.alias("line_no"),
                    F.when(F.col("marked") & (number == 1), F.concat(F.lit(BYTE_ORDER_MARK), "line"))
                    .otherwise(F.col("line")).alias("line")))


def _without_trailing_cr(col: str = "line") -> Column:
    return F.regexp_replace(F.col(col), r"\r\z", "")


def _split_result(lines: DataFrame, ok: Column, reason: Column, keep: list[str],
                  parsed: list[Column]) -> tuple[DataFrame, DataFrame]:
    tagged = lines.withColumn("_ok", ok)
    valid = tagged.where(F.col("_ok")).select(*keep, *parsed)
    quarantine = (tagged.where(~F.col("_ok"))
                  .select(*keep, F.col("line").alias("raw_line"), reason.alias("reason")))
    return valid, quarantine


def parse_rating_lines(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``uid,mid,score,epoch_seconds`` lines into typed ratings.

    Valid: exactly four comma-separated fields; ids of 1-18 ASCII digits; the score a plain
    decimal (optional minus, at most one point); epoch seconds of 1-12 digits; no spaces. Score
    range is not checked here (that is rating validation's job).
    """
    keep = keep or ["line_id"]
    body = _without_trailing_cr()
    pattern = rf"^({_ID}),({_ID}),({_DECIMAL}),({_EPOCH})\z"
    lines = lines.withColumn("_body", body)
    ok = F.col("_body").rlike(pattern)
    fields = F.size(F.split(F.col("_body"), ",", -1))
    reason = (F.when(fields != 4, F.lit("field_count"))
              .when(~F.col("_body").rlike(rf"^{_ID},{_ID},"), F.lit("bad_id"))
              .otherwise(F.lit("bad_number")))

    def g(i: int) -> Column:
        return F.regexp_extract("_body", pattern, i)

    parsed = [g(1).cast("long").alias("uid"), g(2).cast("long").alias("mid"),
              g(3).cast("double").alias("score"),
              F.timestamp_seconds(g(4).cast("long")).alias("rated_at")]
    return _split_result(lines, ok, reason, keep, parsed)


def parse_tag_lines(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``uid,mid,tag,epoch_seconds`` lines; a comma inside the tag makes the line invalid.

    The tag is stripped of characters up to U+0020 at both ends, case and Unicode kept; an empty
    tag stays the empty string.
    """
    keep = keep or ["line_id"]
    pattern = rf"^({_ID}),({_ID}),([^,]*),({_EPOCH})\z"
    lines = lines.withColumn("_body", _without_trailing_cr())
    ok = F.col("_body").rlike(pattern)
    fields = F.size(F.split(F.col("_body"), ",", -1))
    reason = (F.when(fields != 4, F.lit("field_count"))
              .when(~F.col("_body").rlike(rf"^{_ID},{_ID},"), F.lit("bad_id"))
              .otherwise(F.lit("bad_number")))

    def g(i: int) -> Column:
        return F.regexp_extract("_body", pattern, i)

    parsed = [g(1).cast("long").alias("uid"), g(2).cast("long").alias("mid"),
              strip_controls(g(3)).alias("tag"),
              F.timestamp_seconds(g(4).cast("long")).alias("tagged_at")]
    return _split_result(lines, ok, reason, keep, parsed)


def parse_catalogue_lines(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Ten ``^``-separated fields: film id, then the nine text fields of the catalogue.

    Valid: exactly ten fields and a first field of 1-18 ASCII digits with nothing else (so a
    byte-order mark, a space or a letter invalidates it). Text fields are stripped of
    characters up to U+0020 at both ends and an empty result becomes null.
    """
    keep = keep or ["line_id"]
    lines = lines.withColumn("_parts", F.split(_without_trailing_cr(), r"\^", -1))
    first = F.element_at("_parts", 1)
    ok = (F.size("_parts") == 10) & first.rlike(rf"^{_ID}\z")
    reason = F.when(F.size("_parts") != 10, F.lit("field_count")).otherwise(F.lit("bad_id"))
    parsed = [first.cast("long").alias("mid")] + [
        clean_text(F.element_at("_parts", i + 2)).alias(name) for i, name in enumerate(FILM_TEXT_FIELDS)]
    return _split_result(lines, ok, reason, keep, parsed)


PARSERS = {"ratings": parse_rating_lines, "tags": parse_tag_lines, "catalogue": parse_catalogue_lines}


def scan_feed(spark: SparkSession, path: str, feed: str, store=None) -> DataFrame:
    """Read one delimited feed from ``path`` (a file or folder of text files) into typed rows.

    Returns ``(file, line_no, ...parsed columns)`` for valid lines; malformed lines, with their
    position, raw text and reason, go to the ``<feed>_quarantine`` table. When ``store`` (a
    ``TableStore``) is given, both tables are published there and the typed table is returned
    as read back.
    """
    lines = read_text_lines(spark, path)
    valid, quarantine = PARSERS[feed](lines, keep=["file", "line_no"])
    if store is None:
        return valid
    store.write(f"{feed}_quarantine", quarantine)
    return store.write(feed, valid)
