"""Licence scan: find known licence notices and names in documents by diagonal voting.

All rolling two-word hashes of the documents are joined to the positions they have in the known
texts. Hits of one copied passage share the difference of the two positions, its diagonal; an
inserted or missing word moves the rest of the passage to a neighbouring one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.wordgrams import let, window_hashes, words_of
from reelspark.session import TableStore
from reelspark.sources.tables import read_table

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 2

# Names that count wherever their words stand side by side.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

# Opening sentences of widespread licence notices.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
]


def licence_words(text: Column) -> Column:
    return words_of(F.lower(text), SEPARATOR)


def template_grams(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Position of every two-word hash in the phrases and notices; a few hundred rows."""
    rows = [(i, label, text, kind) for i, (label, text, kind) in enumerate(
        [(*p, "phrase") for p in PHRASES] + [(*n, "notice") for n in notices])]
    texts = spark.createDataFrame(rows, "template int, label string, text string, kind string")
    return (texts.select("template", "label", "kind", licence_words(F.col("text")).alias("words"))
            .select("template", "label", "kind", (F.size("words") - GRAM + 1).alias("template_grams"),
                    F.posexplode(window_hashes(F.col("words"), GRAM)).alias("template_at", "template_gram")))


def scan_licences(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_share: float = 0.8,
                  max_gap: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``phrases`` (label and word position of
    every licence name), ``spans`` (label, first and last word, share of the notice found).

    Diagonals at most ``max_gap`` apart are merged, up to twice that from first to last; a merged span
    counts if it holds ``min_share`` of the notice's word pairs, each counted once. Where notices of two
    licences overlap, the one with more of its words there counts. Null and blank texts have no words and no findings.
    Repeated rows are scanned each by itself. Other columns are not read.
    """
    spark = docs.sparkSession
    store = TableStore.for_run(spark, "licence-scan")
    grams = let(licence_words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.concat(F.array(F.lit(None).cast("long")), window_hashes(w, GRAM)).alias("grams")))
    scanned = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", grams.alias("g"))
               .select("row", "doc_id", "g.n_words", F.posexplode("g.grams").alias("place", "gram")))
    # Place 0 carries the document itself, so that one pass yields its word count and its hits.
    hits = store.write("hits", scanned.join(F.broadcast(template_grams(spark, notices)),
                                            F.col("gram") == F.col("template_gram"), "left")
                       .where((F.col("place") == 0) | F.col("template").isNotNull())
                       .select("row", "doc_id", "n_words", (F.col("place") - 1).alias("at"), "template", "label",
                               "kind", "template_grams", "template_at"))

    diagonals = (hits.where(F.col("template").isNotNull())
                 .groupBy("row", "template", "label", "kind", "template_grams",
                          (F.col("at") - F.col("template_at")).alias("diagonal"))
                 .agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"),
                      F.collect_list("template_at").alias("places")))
    phrases = (diagonals.where((F.col("kind") == "phrase") & (F.col("votes") == F.col("template_grams")))
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(F.col("first").alias("at"), "label")))
                                   .alias("phrases")))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > max_gap
    chained = (diagonals.where(F.col("kind") == "notice")
               .withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along)))

    def merged(reach: int) -> Column:
        """The passage on a diagonal and those up to ``reach`` after it."""
        near = Window.partitionBy("row", "template", "run").orderBy("diagonal").rangeBetween(0, reach)
        first, last = F.min("first").over(near), F.max("last").over(near)
        return F.struct(F.size(F.array_distinct(F.flatten(F.collect_list("places").over(near)))).alias("votes"),
                        (first - last).alias("shortness"), first.alias("first"), last.alias("last"))

    share_of = lambda votes: F.col(votes) / F.col("template_grams")
    passages = (chained.select("row", "template", "label", "template_grams", "diagonal",
                               F.greatest(*(merged(reach) for reach in range(2 * max_gap + 1))).alias("m"))
                .select("row", "template", "label", "template_grams", "diagonal", "m.*")
                .where((F.col("votes") > 1) & (share_of("votes") >= min_share))
                .withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
                .groupBy("row", "template", "label", "template_grams", "run")
                .agg(F.max(F.struct("votes", "shortness", "first", "last")).alias("m"))
                .select("row", "label", "m.votes", "m.first", "m.last", share_of("m.votes").alias("share")))
    longest = max((len(text) for _, text in notices), default=0)
    around = Window.partitionBy("row").orderBy("first").rangeBetween(-longest, longest)
    beaten = F.exists("others", lambda o: (o["label"] != F.col("label")) & (o["votes"] > F.col("votes"))
                      & (o["first"] <= F.col("last")) & (o["last"] >= F.col("first")))
    spans = (passages.withColumn("others", F.collect_list(F.struct("label", "votes", "first", "last")).over(around))
             .where(~beaten).groupBy("row").agg(F.collect_list(F.struct(
                 "label", F.col("first").alias("first_word"), (F.col("last") + GRAM - 1).alias("last_word"),
                 "share")).alias("spans")))
    return (hits.where(F.col("at") == -1).select("row", "doc_id", "n_words")
            .join(phrases, "row", "left").join(spans, "row", "left").drop("row"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices of every document, as counts, places and label lists."""
    found = scan_licences(read_table(spark, data_dir, "documents"))
    none = F.array().cast("array<string>")
    base = F.coalesce(F.col("phrases.label"), none)
    labels = lambda c: F.array_join(F.sort_array(F.array_distinct(c)), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min("phrases.at").cast("long").alias("first_word"),
        F.array_max("phrases.at").cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.concat(base, F.coalesce(F.col("spans.label"), none))).alias("labels"),
        F.greatest(F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.lit(0.0)),
                   F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"))
