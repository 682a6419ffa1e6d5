"""One-hot encoding for columns of very many values.

The vocabulary is a table, from which each row looks up its positions, and the encoded row is a
sparse vector. Neither grows on Spark's driver with the number of values. For columns of
few values ``TabularEncoder`` is simpler, as it needs no join.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.operators.ranking import global_positions
from churnlake.session import fresh_location

_VECTOR = T.StructType([T.StructField("v", VectorUDT())])


def indicator_vector(size: int, positions: Column) -> Column:
    """Sparse vector with 1 at ``positions``, an ascending array of integers from 0.

    SQL has no function for sparse vectors, but its JSON reader fills a vector from its parts.
    """
    ones = F.transform(positions, lambda _: F.lit(1.0))
    parts = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), positions.alias("indices"), ones.alias("values")
    )
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), _VECTOR)["v"]


class _CategoryParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "categorical columns", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", TypeConverters.toString)


def _text(c: str) -> Column:
    return F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))


class CategoryEncoder(Estimator, _CategoryParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the values of ``inputCols``; NULL counts as the empty string."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="categories"):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(inputCols=[], outputCol="categories")

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        spark = dataset.sparkSession
        pairs = [F.struct(F.lit(c).alias("column"), _text(c).alias("value")) for c in self.getOrDefault(self.inputCols)]
        values = dataset.select(F.inline(F.array(*pairs))).distinct()
        numbered = global_positions(values, [F.col("column"), F.col("value")])
        place = fresh_location(spark, "vocabularies")
        numbered.select("column", "value", (F.col("position") - 1).cast("int").alias("position")).write.parquet(place)
        return self._copyValues(CategoryEncoderModel(vocabulary=place, size=spark.read.parquet(place).count()))


class CategoryEncoderModel(Model, _CategoryParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``outputCol``: 1 for each value that a row has. Values unseen in training have no place.

    A saved model refers to its vocabulary's folder, which must stay.
    """

    vocabulary = Param(Params._dummy(), "vocabulary", "folder of the vocabulary", TypeConverters.toString)
    size = Param(Params._dummy(), "size", "number of values of all columns", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, vocabulary="", size=0):
        super().__init__()
        self._set(**self._input_kwargs)

    def values(self, dataset: DataFrame) -> DataFrame:
        """The vocabulary: column, value and position in the vector, from 0."""
        return dataset.sparkSession.read.parquet(self.getOrDefault(self.vocabulary))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = dataset.columns
        found = []
        for i, c in enumerate(self.getOrDefault(self.inputCols)):
            value, position = f"_value_{i}", f"_position_{i}"
            known = self.values(dataset).where(F.col("column") == c)
            known = known.select(F.col("value").alias(value), F.col("position").alias(position))
            dataset = dataset.withColumn(value, _text(c)).join(known, value, "left")
            found.append(F.col(position))
        places = F.array_sort(F.array_compact(F.array(*found)))
        vector = indicator_vector(self.getOrDefault(self.size), places)
        return dataset.select(*[F.col(f"`{c}`") for c in columns], vector.alias(self.getOrDefault(self.outputCol)))
