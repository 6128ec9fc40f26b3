"""ERC-721 classifier: predict a missing ``is_erc721`` flag from function selectors.

Features are the contract's set of 4-byte selectors (binary bag of words, so
order and repeats do not matter) plus ``is_erc20``; the model is Spark ML's
logistic regression, trained on contracts whose flag is stored.  Labels are
noisy, so the job also reports agreement with stored labels on a held-out
fifth of the labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage, work_dir


def _features(contracts: DataFrame) -> DataFrame:
    return contracts.select(
        "address",
        "block_number",
        F.array_distinct(F.coalesce(F.col("function_sighashes"), F.array().cast("array<string>"))).alias("selectors"),
        F.coalesce(F.col("is_erc20"), F.lit(False)).cast("double").alias("erc20"),
        F.col("is_erc721").cast("double").alias("label"),
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="selectors", outputCol="sel_vec", binary=True, numFeatures=1 << 13),
            VectorAssembler(inputCols=["sel_vec", "erc20"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )


def _fit(rows: DataFrame) -> PipelineModel:
    """Fit and reload from a saved copy under the checkpoint folder.  A freshly fitted
    model keeps its training summary, which holds the session; reloading drops it,
    so scoring tasks never serialise session state, and the saved model can be
    reused."""
    path = work_dir(rows.sparkSession, "erc721-model")
    _pipeline().fit(rows).write().save(path)
    return PipelineModel.load(path)


@dataclass
class Erc721Model:
    model: PipelineModel
    heldout_agreement: float
    heldout_rows: int
    report: DataFrame  # the two figures as a written table


def train(contracts: DataFrame, seed: int = 7, holdout: float = 0.2) -> Erc721Model:
    """Fit on the labelled contracts and measure agreement on a random held-out share,
    then refit on all labelled rows."""
    labelled = _features(contracts).where(F.col("label").isNotNull())
    train_rows, test_rows = labelled.randomSplit([1.0 - holdout, holdout], seed=seed)
    scored = _fit(train_rows).transform(test_rows)
    agree = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("ok")
    ).first()
    n = int(agree["n"])
    agreement = (agree["ok"] / n) if n else float("nan")
    report = cut_lineage(contracts.sparkSession.createDataFrame([(agreement, n)], "heldout_agreement double, heldout_rows long"), "erc721-agreement")
    return Erc721Model(_fit(labelled), agreement, n, report)


def label_missing(contracts: DataFrame, model: Erc721Model) -> DataFrame:
    """``address``, ``block_number`` and ``predicted`` for every contract row whose flag is NULL."""
    missing = _features(contracts).where(F.col("label").isNull())
    return model.model.transform(missing).select(
        "address", "block_number", (F.col("prediction") > 0.5).alias("predicted")
    )
