"""Filling in missing urban/rural codes with a classifier trained on the rows that have them.

A school rarely moves, so what it reported in other years says most.  Its state,
category and size serve where it never reported its location.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.workspace import materialize

URBAN, RURAL = 1, 2
CATEGORIES = ("elsewhere", "state", "dependency", "internet")
COUNTS = ("QT_MAT_BAS", "QT_DOC_BAS", "QT_TUR_BAS")


def location_features(rows: DataFrame) -> DataFrame:
    """``NU_ANO_CENSO, CO_ENTIDADE``, the model's inputs, and ``rural`` (1.0, 0.0, or null where unknown).

    ``elsewhere`` is the location that the school's other rows mostly report; a row's own
    code is no input of its own prediction.
    """
    vote = F.when(F.col("TP_LOCALIZACAO") == RURAL, 1).when(F.col("TP_LOCALIZACAO") == URBAN, -1).otherwise(0)
    others = F.sum(vote).over(Window.partitionBy("CO_ENTIDADE")) - vote
    text = lambda column: F.coalesce(column.cast("string"), F.lit("unknown"))
    size = lambda name: F.log1p(F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)).cast("double")).alias(name)
    return rows.select(
        "NU_ANO_CENSO",
        "CO_ENTIDADE",
        F.when(others > 0, "rural").when(others < 0, "urban").otherwise("unknown").alias("elsewhere"),
        text(F.col("SG_UF")).alias("state"),
        text(F.col("TP_DEPENDENCIA")).alias("dependency"),
        text(F.col("IN_INTERNET")).alias("internet"),
        *map(size, COUNTS),
        F.when(F.col("TP_LOCALIZACAO").isin(URBAN, RURAL), (F.col("TP_LOCALIZACAO") == RURAL).cast("double")).alias("rural"),
    )


def fit_location_model(features: DataFrame) -> PipelineModel:
    """A logistic regression over the rows whose location is known; new categories count as a category of their own."""
    index = StringIndexer(inputCols=list(CATEGORIES), outputCols=[f"{c}_index" for c in CATEGORIES], handleInvalid="keep")
    encode = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{c}_vector" for c in CATEGORIES])
    gather = VectorAssembler(inputCols=[*encode.getOutputCols(), *COUNTS], outputCol="features")
    model = LogisticRegression(labelCol="rural", regParam=0.001, maxIter=50)
    return Pipeline(stages=[index, encode, gather, model]).fit(features.where("rural is not null"))


def predict_location(features: DataFrame, model: PipelineModel) -> DataFrame:
    """``NU_ANO_CENSO, CO_ENTIDADE, TP_LOCALIZACAO, probability``: the likelier code and how likely it is."""
    code = F.when(F.col("prediction") == 1, RURAL).otherwise(URBAN).alias("TP_LOCALIZACAO")
    found = model.transform(features).withColumn("probability", F.array_max(vector_to_array("probability")))
    return found.select("NU_ANO_CENSO", "CO_ENTIDADE", code, "probability")


def impute_locations(rows: DataFrame) -> DataFrame:
    """A predicted code for each row that lacks one.  Fails where no row has a code to learn from."""
    features = materialize(location_features(rows), "imputation")
    return predict_location(features.where("rural is null"), fit_location_model(features))
