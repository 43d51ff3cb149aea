"""Encoding, scaling, selection and splitting of features, on top of the ML library's stages.

Estimators learn small state (label dictionaries, per-dimension moments, a covariance matrix)
with one distributed aggregation and apply it row by row, so every ``transform`` here is a
narrow projection. Published results are flat columns (``array<double>`` instead of the ML
vector type, active positions instead of one-hot vectors) so they join and compare like any
other table.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import (PCA, IndexToString, MinMaxScaler, OneHotEncoder, StandardScaler,
                                StringIndexer, StringIndexerModel, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelspark.functions.hashing import key_hash_percent


def fit_label_index(df: DataFrame, col: str, out_col: str, handle_invalid: str = "error") -> StringIndexerModel:
    """Index labels from 0.0 by descending frequency; equal counts in ascending binary order."""
    indexer = StringIndexer(inputCol=col, outputCol=out_col, stringOrderType="frequencyDesc",
                            handleInvalid=handle_invalid)
    return indexer.fit(df.where(F.col(col).isNotNull()))


def label_dictionary(df: DataFrame, col: str, model: StringIndexerModel) -> DataFrame:
    """``(idx, label, freq)``: the fitted dictionary as a joinable table.

    The label list already lives in the fitted model; it is joined with the per-label row
    counts, an aggregation with one output row per label.
    """
    spark = df.sparkSession
    labels = spark.createDataFrame(list(enumerate(model.labels)), "idx int, label string")
    freq = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("freq"))
    return labels.join(freq, "label").select("idx", "label", "freq")


def decode_index(indexed: DataFrame, index_col: str, out_col: str) -> DataFrame:
    """Decode indices with the label dictionary carried in the indexed column's metadata."""
    return IndexToString(inputCol=index_col, outputCol=out_col).transform(indexed)


def decode_with_labels(df: DataFrame, index_col: str, labels: list[str], out_col: str) -> DataFrame:
    """Decode indices with an explicit label list; an index beyond the list decodes to null."""
    table = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    return df.withColumn(out_col, F.try_element_at(table, (F.col(index_col).cast("int") + 1)))


def one_hot_positions(df: DataFrame, index_cols: list[str], drop_last: bool) -> tuple[DataFrame, list[int]]:
    """Fit a one-hot encoder on ``index_cols``; return each row's active position per column.

    For column ``c`` the result has ``c_size`` (vector width) and ``c_hot`` (active position,
    null for the all-zero vector of the last category when ``drop_last``). The encoder learns
    the category counts; the positions follow from them without materialising the vectors.
    """
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=[f"{c}_vec" for c in index_cols],
                            dropLast=drop_last)
    model = encoder.fit(df)
    sizes = [int(s) - (1 if drop_last else 0) for s in model.categorySizes]
    out = df
    for c, size in zip(index_cols, sizes):
        idx = F.col(c).cast("int")
        out = out.withColumn(f"{c}_size", F.lit(size).cast("int")).withColumn(
            f"{c}_hot", F.when(idx < size, idx).cast("int"))
    return out, sizes


def assemble(df: DataFrame, cols: list[str], out_col: str = "vector") -> DataFrame:
    """Concatenate numeric and array columns, in the given order, into one ``array<double>``."""
    inputs = []
    staged = df
    for c in cols:
        value = F.col(c)
        is_array = isinstance(df.schema[c].dataType, ArrayType)
        staged = staged.withColumn(f"_v_{c}", array_to_vector(value) if is_array else value.cast("double"))
        inputs.append(f"_v_{c}")
    out = VectorAssembler(inputCols=inputs, outputCol="_assembled").transform(staged)
    return out.withColumn(out_col, vector_to_array("_assembled")).drop("_assembled", *inputs)


def minmax_scale(df: DataFrame, col: str, out_col: str = "scaled") -> DataFrame:
    """Per dimension ``(x - min) / (max - min)``; a constant dimension gives 0.5."""
    staged = df.withColumn("_v", array_to_vector(col))
    model = MinMaxScaler(inputCol="_v", outputCol="_s").fit(staged)
    return model.transform(staged).withColumn(out_col, vector_to_array("_s")).drop("_v", "_s")


def standard_scale(df: DataFrame, col: str, out_col: str = "scaled") -> DataFrame:
    """Per dimension ``(x - mean) / sample std``; a dimension with zero deviation gives 0."""
    staged = df.withColumn("_v", array_to_vector(col))
    model = StandardScaler(inputCol="_v", outputCol="_s", withMean=True, withStd=True).fit(staged)
    return model.transform(staged).withColumn(out_col, vector_to_array("_s")).drop("_v", "_s")


def chi_square_scores(df: DataFrame, col: str, dims: list[int], label: str) -> DataFrame:
    """``(feature, statistic, degrees_of_freedom, p_value)`` per chosen dimension of ``col``.

    Each distinct value of a dimension is a category. The contingency tables are built by the
    ML library's test with one distributed aggregation over (feature, value, label) counts.
    """
    picked = df.select(array_to_vector(F.array(*[F.col(col)[d] for d in dims])).alias("_v"),
                       F.col(label).cast("double").alias("_y"))
    res = ChiSquareTest.test(picked, "_v", "_y", flatten=True)
    index = F.array(*[F.lit(d) for d in dims])
    return res.select(F.element_at(index, F.col("featureIndex") + 1).cast("int").alias("feature"),
                      F.col("statistic").cast("double").alias("statistic"),
                      F.col("degreesOfFreedom").cast("int").alias("degrees_of_freedom"),
                      F.col("pValue").cast("double").alias("p_value"))


def best_feature(scores: DataFrame) -> int:
    """The most dependent feature: smallest p-value, then larger statistic, then lower index."""
    row = scores.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("feature").asc()).first()
    return int(row["feature"])


def principal_components(df: DataFrame, col: str, k: int) -> tuple[np.ndarray, list[float]]:
    """Top-k eigenvectors of the sample covariance (columns, unit length) and variance shares.

    Each component is signed so its largest-magnitude loading is positive (ties: lowest index),
    which makes the result independent of the eigen-solver's arbitrary signs.
    """
    staged = df.select(array_to_vector(col).alias("_v"))
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(staged)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc, [float(x) for x in model.explainedVariance.toArray()]


def project(df: DataFrame, col: str, components: np.ndarray, out_col: str = "pc") -> DataFrame:
    """Uncentred projection ``x . w_j`` for each component column ``w_j``."""
    dims, k = components.shape
    coords = [sum((F.col(col)[i] * F.lit(float(components[i, j])) for i in range(dims)), F.lit(0.0))
              for j in range(k)]
    return df.withColumn(out_col, F.array(*coords))


def split_part(seed: int, test_percent: int, *keys: Column | str) -> Column:
    """``'test'`` for about ``test_percent``% of keys, ``'train'`` otherwise; a function of the key only."""
    return F.when(key_hash_percent(seed, *keys) < test_percent, F.lit("test")).otherwise(F.lit("train"))
