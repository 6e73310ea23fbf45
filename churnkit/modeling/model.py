"""Split, fit and score the churn model with MLlib.

Objective: minimise ``0.5 * |w|^2 + C * sum(logistic loss)`` with an
unpenalised intercept on the eight unscaled features.  MLlib minimises
``mean(loss) + regParam * 0.5 * |w|^2``; dividing the objective by
``C * n`` shows the two agree when ``regParam = 1 / (C * n)`` with
``standardization = False`` and ``elasticNetParam = 0``.

Training runs on the executors (each step is one distributed sum over the
rows); only these sums and the coefficients reach the driver.  The optimum is found
by Newton's method (``churnkit.modeling.newton``) and given to MLlib as the only
point its bounds allow, so the fitted model is an ordinary MLlib model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from churnkit.modeling import newton
from churnkit.schemas import FEATURES

LABEL = "churn"


def complete_rows(model_rows: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Modelling rows whose features are all non-NULL (the rows a model can
    be trained on or applied to)."""
    cond = None
    for f in features:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return model_rows.where(cond)


def with_numeric_features(df: DataFrame, features: tuple[str, ...] = FEATURES, label: str = LABEL) -> DataFrame:
    """Cast the features to double (badproduct as 1/0) and the label to 0/1."""
    out = df
    for f in features:
        out = out.withColumn(f, F.col(f).cast("double"))
    if label in df.columns:
        out = out.withColumn("label", F.col(label).cast("double"))
    return out


def assemble_features(df: DataFrame, output: str = "features") -> DataFrame:
    """Features as one vector column and the label as 0/1 ``label``; the key is
    never a feature."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol=output)
    return assembler.transform(with_numeric_features(complete_rows(df)))


def test_flag(key: Column, test_fraction: float = 0.25, seed: int = 4) -> Column:
    """True for a test row: the first eight hex digits of md5('<seed>:<key>') fall
    below ``test_fraction * 2^32`` (a NULL key hashes as the empty string).

    Membership depends only on the key and seed, so it is the same however the
    data is partitioned, and independent of label and features."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(int(test_fraction * (1 << 32)))


def split_train_test(
    df: DataFrame, key: str = "customerid", test_fraction: float = 0.25, seed: int = 4
) -> DataFrame:
    """Add ``is_test`` to every row."""
    return df.withColumn("is_test", test_flag(F.col(key), test_fraction, seed))


def fit_churn_model(
    train: DataFrame,
    c: float = 1.0,
    max_iter: int = 10000,
    tol: float = 1e-9,
    rows_per_partition: int = 100_000,
    features: tuple[str, ...] = FEATURES,
    label: str = LABEL,
) -> PipelineModel:
    """Fit the L2-penalised logistic regression on complete rows of ``train``.

    Every iteration is one pass over the training rows, so they are cached, in partitions
    of at most about ``rows_per_partition`` rows.  More partitions than cores are merged up
    to that size, which saves every iteration many near-empty tasks.
    """
    rows = with_numeric_features(complete_rows(train, features), features, label).select(*features, "label")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    sized = None
    try:
        n, labels = rows.agg(F.count("*"), F.count_distinct("label")).first()
        if n == 0:
            raise ValueError("no complete training rows")
        cores = rows.sparkSession.sparkContext.defaultParallelism
        found = rows.rdd.getNumPartitions()
        parts = max(min(found, cores), -(-n // rows_per_partition))
        sized = rows.repartition(parts) if parts != found else rows
        if sized is not rows:
            sized = sized.persist(StorageLevel.MEMORY_AND_DISK)
            sized.count()
            rows.unpersist()
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            regParam=1.0 / (c * n),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=tol,
        )
        if labels > 1:
            *weights, intercept = newton.minimise(sized, features, "label", c, max_iter, tol).tolist()
            point, base = Matrices.dense(1, len(weights), weights), Vectors.dense([intercept])
            lr = lr.setLowerBoundsOnCoefficients(point).setUpperBoundsOnCoefficients(point)
            lr = lr.setLowerBoundsOnIntercepts(base).setUpperBoundsOnIntercepts(base)
        return Pipeline(stages=[assembler, lr]).fit(sized)
    finally:
        rows.unpersist()
        if sized is not None:
            sized.unpersist()


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``(term, coefficient)``: the intercept and one row per feature."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [
        (f, float(w)) for f, w in zip(FEATURES, lr.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict_churn(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = ("customerid", "churn")) -> DataFrame:
    """Score complete rows: ``probability`` of churn and ``predicted`` =
    probability > 0.5, beside the ``keep`` columns."""
    scored = model.transform(with_numeric_features(complete_rows(df)))
    prob = vector_to_array("probability").getItem(1)
    return scored.select(*keep, prob.alias("probability")).withColumn(
        "predicted", F.col("probability") > F.lit(0.5)
    )
