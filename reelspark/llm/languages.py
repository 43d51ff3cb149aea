"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text is the mean of the embeddings of its subwords, runs of three and four bytes that don't cross
a word boundary. Embeddings and softmax weights are trained together by stochastic gradient descent
on a bounded sample. For prediction the two are multiplied out once, so that a subword costs one
table look-up. A part of the sample is held back to calibrate the scores and the limit under which a
prediction is not to be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 15
CHUNK_BYTES = 1 << 20
# Lower-cases ASCII letters, keeps bytes of other scripts, and turns the rest into spaces.
FOLD = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of all subwords of the whole text, in chunks of bounded size."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", dtype=np.uint8)
    for start in range(0, len(data), CHUNK_BYTES):
        b = FOLD[data[start:start + CHUNK_BYTES + 3]]
        inner = b != 32
        three = (b[:-2] * np.uint32(0x01000193) + b[1:-1]) * np.uint32(0x9E3779B1) + b[2:] * np.uint32(0x85EBCA6B)
        yield three[inner[1:-1] & (inner[:-2] | inner[2:])] >> np.uint32(17)
        if len(b) > 3:
            four = three[:-1] * np.uint32(0x27D4EB2F) + b[3:] * np.uint32(0xC2B2AE35)
            yield four[inner[1:-2] & inner[2:-1]] >> np.uint32(17)


@dataclass
class LanguageModel:
    labels: list[str]
    table: np.ndarray  # buckets x labels: embedding times softmax weights
    bias: np.ndarray
    temperature: float = 1.0
    trusted_from: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.labels)), 0
        for buckets in subwords(text):
            total += self.table[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return total / max(count, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether the probability suffices to trust it."""
        if not text or not self.labels or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        p = softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.labels[best], float(p[best]), bool(p[best] >= self.trusted_from)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], dimensions: int = 8, epochs: int = 8, rate: float = 0.5,
          precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit on four fifths of the examples, calibrate on the rest. No examples give an empty model."""
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels], dtype=np.int64)
    bags = [np.unique(np.concatenate(list(subwords(t))), return_counts=True) for t in texts]
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    held, fitted = order[:len(order) // 5], order[len(order) // 5:]
    embed = random.normal(0, 0.1, (BUCKETS, dimensions))
    weight, bias = random.normal(0, 0.1, (dimensions, len(names))), np.zeros(len(names))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(fitted):
            buckets, counts = bags[i]
            if not len(buckets):
                continue
            share = counts / counts.sum()
            mean = share @ embed[buckets]
            error = softmax(mean @ weight + bias)
            error[target[i]] -= 1
            back = weight @ error
            weight -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
            # The mean dilutes the gradient of each embedding; the length of the bag restores it.
            embed[buckets] -= step * np.outer(share * np.sqrt(len(buckets)), back)
    model = LanguageModel(names, (embed @ weight).astype(np.float32), bias)
    if len(held) and names:
        logits = np.array([model.logits(texts[i]) for i in held])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-12).mean()
        model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
        p = softmax(logits / model.temperature)
        right, score = p.argmax(axis=1) == target[held], p.max(axis=1)
        falling = np.argsort(-score)
        good = np.flatnonzero(np.cumsum(right[falling]) >= precision * np.arange(1, len(held) + 1))
        model.trusted_from = float(score[falling[good[-1]]]) if len(good) else 1.0
    return model


def fit_languages(labelled: DataFrame, per_language: int = 800, max_texts: int = 160_000,
                  max_bytes: int = 256 << 20) -> LanguageModel:
    """Train on up to ``per_language`` texts of each language in ``labelled(doc_id, text, lang)``.

    With many languages each gets an equal part of ``max_texts`` and ``max_bytes``, but one text at least;
    texts longer than that part of the bytes are not trained on. Texts and labels alone enter the model;
    the id picks the sample. Rows that repeat an id and language count once.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = max(1, known.agg(F.count_distinct("lang")).first()[0])
    texts, size = max(1, min(per_language, max_texts // languages)), max_bytes // languages
    # About twice as many ids as needed pass by their hash alone, so that no task ranks a whole language.
    ids = known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("ids"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (known.where(F.octet_length("text") <= size).join(F.broadcast(ids), "lang")
            .where(chance * F.col("ids") <= 2 * texts + 50)
            .groupBy("lang", "doc_id").agg(F.min("text").alias("text"))
            .withColumn("n", F.row_number().over(by_hash))
            .withColumn("bytes", F.sum(F.octet_length("text")).over(by_hash.rowsBetween(Window.unboundedPreceding, 0)))
            .where((F.col("n") <= texts) & (F.col("bytes") <= size)).select("text", "lang").collect())
    rows.sort(key=lambda r: (r.lang, r.text))
    return train([r.text for r in rows], [r.lang for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``trusted``.

    Whole texts are read. A null text or one without letters is ``und`` with score 0. Repeated rows
    get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts = batch.columns
            found = [shared.value.predict(text.as_py()) for text in texts]
            languages, scores, trusted = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(trusted, pa.bool_())],
                [*batch.schema.names[:-1], "lang_pred", "score", "trusted"])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(predict, schema + "lang_pred string, score double, trusted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents, by id, is never trained on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model, "doc_id", held_out.alias("held_out"))
