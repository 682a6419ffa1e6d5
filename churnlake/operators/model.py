"""Classifiers behind one scoring interface.

Every model here is a Spark ML ``Transformer`` that takes raw feature
columns and adds two columns: ``probability`` (double, the chance of the
positive class) and ``prediction`` (int, 1 above the threshold, NULL when
the probability is NULL). A trained pipeline and the closed-form scorer are
therefore interchangeable in scoring, gating and explanation jobs.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel, keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.scoring import hard_prediction, logistic_score
from churnlake.operators.preprocess import ColumnCoderModel, Standardizer, StandardizerModel, TabularEncoder, coded_name

PROBABILITY = "probability"
PREDICTION = "prediction"
FEATURES = "features"


class FixedLogisticScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A closed-form logistic scorer with the trained models' interface."""

    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)
    weightsJson = Param(Params._dummy(), "weightsJson", "column weights", TypeConverters.toString)
    indicatorsJson = Param(
        Params._dummy(), "indicatorsJson", "[column, text, weight] steps", TypeConverters.toString
    )
    threshold = Param(Params._dummy(), "threshold", "decision threshold", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, intercept=0.0, weightsJson="{}", indicatorsJson="[]", threshold=0.5):
        super().__init__()
        self._setDefault(intercept=0.0, weightsJson="{}", indicatorsJson="[]", threshold=0.5)
        self._set(**self._input_kwargs)

    @staticmethod
    def of(
        intercept: float,
        weights: Mapping[str, float],
        indicators: Mapping[tuple[str, str], float] | None = None,
        threshold: float = 0.5,
    ) -> "FixedLogisticScorer":
        steps = [[c, t, w] for (c, t), w in (indicators or {}).items()]
        return FixedLogisticScorer(
            intercept=float(intercept),
            weightsJson=json.dumps(dict(weights)),
            indicatorsJson=json.dumps(steps),
            threshold=threshold,
        )

    def weights(self) -> dict[str, float]:
        return json.loads(self.getOrDefault(self.weightsJson))

    def indicators(self) -> dict[tuple[str, str], float]:
        return {(c, t): w for c, t, w in json.loads(self.getOrDefault(self.indicatorsJson))}

    def input_columns(self) -> list[str]:
        cols = list(self.weights())
        cols += [c for c, _ in self.indicators() if c not in cols]
        return cols

    def probability_expr(self):
        return logistic_score(self.getOrDefault(self.intercept), self.weights(), self.indicators())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        p = self.probability_expr()
        return dataset.withColumn(PROBABILITY, p).withColumn(
            PREDICTION, hard_prediction(PROBABILITY, self.getOrDefault(self.threshold))
        )


class ProbabilityExtractor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns a classifier's probability vector into the scalar interface.

    Keeps the positive-class probability as ``probability``, sets
    ``prediction`` by the threshold and drops the intermediate vectors.
    """

    threshold = Param(Params._dummy(), "threshold", "decision threshold", TypeConverters.toFloat)
    dropCols = Param(Params._dummy(), "dropCols", "columns to drop", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, threshold=0.5, dropCols=None):
        super().__init__()
        self._setDefault(threshold=0.5, dropCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        p = vector_to_array(F.col(PROBABILITY))[1]
        out = dataset.withColumn(PROBABILITY, p).withColumn(
            PREDICTION, hard_prediction(PROBABILITY, self.getOrDefault(self.threshold))
        )
        return out.drop("rawPrediction", *self.getOrDefault(self.dropCols))


def min_instances_for_child_weight(min_child_weight: float) -> int:
    """Rows per leaf that bound a hessian sum of ``min_child_weight``.

    A logistic loss hessian is at most 0.25 per row, so a leaf needs at least
    ``4 * min_child_weight`` rows to reach that sum.
    """
    return max(1, int(math.ceil(4.0 * float(min_child_weight) - 1e-9)))


def boosted_classifier(
    params: Mapping[str, float], label: str, seed: int, features: str = FEATURES
) -> GBTClassifier:
    """Binary gradient-boosted trees from search-space parameters.

    ``n_estimators`` and ``max_depth`` are cast to int; ``learning_rate`` is
    the step size and ``min_child_weight`` becomes a minimum leaf size.
    """
    return GBTClassifier(
        featuresCol=features,
        labelCol=label,
        maxIter=int(params["n_estimators"]),
        stepSize=float(params["learning_rate"]),
        maxDepth=int(params["max_depth"]),
        minInstancesPerNode=min_instances_for_child_weight(params["min_child_weight"]),
        seed=int(seed),
        cacheNodeIds=False,
        checkpointInterval=10,
    )


def training_partitions(spark) -> int:
    """Partitions for rows that boosting passes over many times: one per core of the cluster.

    Each tree level is one job over these partitions, so every core takes part
    in every level; on a large cluster the partition count grows with the cores.
    """
    return max(1, spark.sparkContext.defaultParallelism)


def model_pipeline(
    train: DataFrame,
    booleans: Sequence[str],
    numerics: Sequence[str],
    categoricals: Sequence[str],
    params: Mapping[str, float],
    label: str,
    seed: int,
) -> PipelineModel:
    """Fit preprocessing, scaling and boosted trees as one raw-columns model.

    The preprocessed training rows are persisted while the trees are grown,
    since every boosting iteration passes over them. Categories of fewer rows than
    a leaf needs are left out, as no tree could split on them.
    """
    leaf_rows = min_instances_for_child_weight(params["min_child_weight"])
    prep = fit_sparse_preprocessing(train, booleans, numerics, categoricals, leaf_rows)
    ready = (
        prep.transform(train)
        .select(label, FEATURES)
        .repartition(training_partitions(train.sparkSession))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        gbt = boosted_classifier(params, label, seed).fit(ready)
    finally:
        ready.unpersist()
    return PipelineModel(stages=[*prep.stages, gbt, scalar_output(prep)])


def fit_preprocessing(
    train: DataFrame,
    booleans: Sequence[str],
    numerics: Sequence[str],
    categoricals: Sequence[str],
    category_rows: int = 1,
) -> PipelineModel:
    """Fitted encoder, standardizer and assembler (features vector column).

    Only categories that at least ``category_rows`` training rows have become features.
    Fitting makes several passes over the training rows, so they are
    persisted for the duration of the fit.
    """
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encoder = TabularEncoder(
            booleanCols=list(booleans), numericCols=list(numerics), categoricalCols=list(categoricals)
        ).fit(cached).with_rows(category_rows)
        encoded = encoder.output_columns()
        scaler = Standardizer(inputCols=encoded).fit_encoded(encoder, cached)
    finally:
        cached.unpersist()
    assembler = VectorAssembler(inputCols=encoded, outputCol=FEATURES, handleInvalid="keep")
    return PipelineModel(stages=[encoder, scaler, assembler])


def fit_sparse_preprocessing(
    train: DataFrame,
    booleans: Sequence[str],
    numerics: Sequence[str],
    categoricals: Sequence[str],
    category_rows: int = 1,
) -> PipelineModel:
    """The features of :func:`fit_preprocessing` as sparse vectors, for columns with many categories.

    A row then takes no more work or space with more categories. Indicators are scaled but not
    centred, as that would leave no zeros. Trees split alike on both, and a linear model's intercept
    makes up for it.
    """
    encoder, scaler, _ = fit_preprocessing(train, booleans, numerics, categoricals, category_rows).stages
    coder = ColumnCoderModel.of(encoder)
    numbers, places, parts, center, scale, factors = [], [], [], [], [], []
    moments = zip(scaler.getOrDefault(scaler.centers), scaler.getOrDefault(scaler.scales))
    known = coder.categories()
    for c, categories in known.items():
        own = [next(moments) for _ in categories]
        if categories == [None]:
            numbers.append(coded_name(c))
            parts.append(coded_name(c))
            center.append(own[0][0])
            scale.append(own[0][1])
            factors.append(1.0)
        else:
            places.append(c)
            parts.append(f"_hot_{c}")
            factors += [1 / deviation for _, deviation in own]
    stages = [coder, StandardizerModel(inputCols=numbers, centers=center, scales=scale)]
    if places:
        hot = [f"_hot_{c}" for c in places]
        # The encoder learns the number of places from the last one. Unknown values come after it and get no indicator.
        last = train.sparkSession.createDataFrame([[len(known[c]) - 1.0 for c in places]], [coded_name(c) for c in places])
        stages.append(OneHotEncoder(inputCols=last.columns, outputCols=hot, handleInvalid="keep", dropLast=True).fit(last))
    stages.append(VectorAssembler(inputCols=parts, outputCol="_unscaled", handleInvalid="keep"))
    stages.append(ElementwiseProduct(scalingVec=Vectors.dense(factors), inputCol="_unscaled", outputCol=FEATURES))
    return PipelineModel(stages=stages)


def scalar_output(prep: PipelineModel) -> ProbabilityExtractor:
    added = [*prep.stages[0].output_columns(), FEATURES]
    for stage in prep.stages[1:]:
        if stage.hasParam("outputCols") and stage.isSet("outputCols"):
            added += stage.getOrDefault("outputCols")
        elif stage.hasParam("outputCol"):
            added.append(stage.getOrDefault("outputCol"))
    return ProbabilityExtractor(dropCols=list(dict.fromkeys(added)))


def fit_with_preprocessing(
    prep: PipelineModel, ready: DataFrame, params: Mapping[str, float], label: str, seed: int
) -> PipelineModel:
    """Fit trees on already preprocessed rows and return the raw-columns model."""
    gbt = boosted_classifier(params, label, seed).fit(ready)
    return PipelineModel(stages=[*prep.stages, gbt, scalar_output(prep)])
