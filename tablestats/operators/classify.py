"""Classifiers built with MLlib pipelines, with deterministic hash-based hold-out splits.

Rows with NULL features are still scored: numeric features are imputed with the training
median and categorical ones get their own "unknown" index.  The fitted pipeline is saved so
new rows can be scored later with ``PipelineModel.load``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Imputer, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.functions.hashing import keyed_fraction_test
from tablestats.functions.names import col


def holdout_flag(key: str, fraction: float = 0.2, salt: str = "holdout"):
    """True for rows whose key falls in the deterministic hold-out share."""
    return keyed_fraction_test(key, fraction, salt)


def _features(numeric: Sequence[str], categorical: Sequence[str]):
    stages = []
    imputed = [f"_num_{i}" for i in range(len(numeric))]
    casted = [f"_raw_{i}" for i in range(len(numeric))]
    if numeric:
        stages.append(Imputer(inputCols=casted, outputCols=imputed, strategy="median"))
    idx = [f"_idx_{i}" for i in range(len(categorical))]
    ohe = [f"_ohe_{i}" for i in range(len(categorical))]
    for i, out in enumerate(idx):
        stages.append(StringIndexer(inputCol=f"_cat_{i}", outputCol=out, handleInvalid="keep"))
    if categorical:
        stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + ohe, outputCol="features", handleInvalid="keep"))
    return stages


def _prepared(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    extra = [col(c).cast("double").alias(f"_raw_{i}") for i, c in enumerate(numeric)]
    extra += [F.coalesce(col(c).cast("string"), F.lit("<null>")).alias(f"_cat_{i}") for i, c in enumerate(categorical)]
    return df.select("*", *extra)


def train_binary(train: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str],
                 model_path: str | None = None, seed: int = 7) -> PipelineModel:
    """Fit a gradient-boosted-tree pipeline predicting ``label == 1``."""
    data = _prepared(train, numeric, categorical).withColumn("_label", col(label).cast("double"))
    clf = GBTClassifier(featuresCol="features", labelCol="_label", maxIter=40, maxDepth=4, seed=seed)
    model = Pipeline(stages=[*_features(numeric, categorical), clf]).fit(data)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_binary(model: PipelineModel, df: DataFrame, key: str, numeric: Sequence[str],
                 categorical: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """``key, probability, predicted`` for every row of ``df``."""
    scored = model.transform(_prepared(df, numeric, categorical))
    prob = vector_to_array("probability")[1]
    return scored.select(col(key), prob.alias("probability"), (prob >= F.lit(threshold)).alias("predicted"))


def train_multiclass(train: DataFrame, label: str, numeric: Sequence[str], model_path: str | None = None,
                     seed: int = 7) -> PipelineModel:
    """Fit a random-forest pipeline predicting the string ``label``; predictions map back to
    the training label values."""
    data = _prepared(train, numeric, [])
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip").fit(data)
    clf = RandomForestClassifier(featuresCol="features", labelCol="_label", numTrees=60, maxDepth=8, seed=seed)
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    model = Pipeline(stages=[*_features(numeric, []), indexer, clf, back]).fit(data)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_multiclass(model: PipelineModel, df: DataFrame, key: str, label: str, numeric: Sequence[str]) -> DataFrame:
    """``key, predicted`` for every row of ``df``."""
    # Scoring needs no label: drop the fitted label indexer (it would skip rows with unseen or
    # missing labels) and keep features, forest and the index-to-label mapping.
    data = _prepared(df, numeric, [])
    stages = [s for s in model.stages if not (hasattr(s, "labels") and s.getOutputCol() == "_label")]
    return PipelineModel(stages).transform(data).select(col(key), F.col("predicted_label").alias("predicted"))
