"""Predict, from a device's history before an order, whether the order will
be dispatched blind (no poll in the three minutes before it) or to a device
whose last status is OFFLINE.

Features use only what was known three minutes before the order -- polls
between one hour and three minutes before it, and the last status change
before that point -- so the label's own window never leaks into them.  The
model is a Spark ML pipeline (assembler, scaler, logistic regression)
trained on the earlier orders and scored on the later ones, as it would be
used: fit on the past, saved, and loaded to score new orders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.functions.text import normalised
from eventscope.plans.connectivity import (
    dispatched_orders,
    order_poll_counts,
    order_poll_health,
    polls_if,
    status_changes,
    timed_polls,
)
from eventscope.operators.temporal import asof_join

#: Seconds before the order at which the features' knowledge stops.
HORIZON = 180
#: How far back the poll history reaches.
LOOKBACK = 3600

FEATURES = (
    "hist_polls",
    "hist_ok_share",
    "hist_no_response",
    "hist_errors",
    "secs_since_last_poll",
    "offline_before",
    "hour_of_day",
)


def risk_features(
    dispatch_orders: DataFrame, polling: DataFrame, connectivity: DataFrame
) -> DataFrame:
    """Per timed dispatched order: the features above and ``label`` (1.0 when
    the order went out blind or to an offline device)."""
    orders = dispatched_orders(dispatch_orders).where(F.col("_order_sec").isNotNull())
    polls = timed_polls(polling)
    pairs = order_poll_counts(orders, polls, -LOOKBACK, -HORIZON - 1)
    status = F.col("status_code")
    history = pairs.groupBy("order_id").agg(
        F.sum("polls").alias("hist_polls"),
        polls_if(status == 200).alias("_ok"),
        polls_if(status == 0).alias("hist_no_response"),
        polls_if(F.col("error_code").isNotNull()).alias("hist_errors"),
        F.max("offset_seconds").alias("_last_offset"),
    )
    cutoff = orders.withColumn("_known_sec", F.col("_order_sec") - HORIZON)
    known = asof_join(
        cutoff,
        status_changes(connectivity).select(
            "device_id", "_status_sec", "conn_status_creation_time", "id", "status"
        ),
        ["device_id"], "_known_sec", "_status_sec", ["status"],
        direction="backward", inclusive=False,
        tie_breakers=["conn_status_creation_time", "id"], name="_st",
    )
    report = order_poll_health(dispatch_orders, polling, connectivity).select(
        "order_id",
        (
            (F.col("polls_before_180s") == 0)
            | F.coalesce(normalised("conn_status") == "OFFLINE", F.lit(False))
        ).cast("double").alias("label"),
    )
    zero = F.lit(0).cast("long")
    feats = known.join(history, "order_id", "left").select(
        "order_id",
        "device_id",
        "order_creation_time",
        "_order_sec",
        F.coalesce("hist_polls", zero).cast("double").alias("hist_polls"),
        F.coalesce(F.col("_ok") / F.col("hist_polls"), F.lit(0.0)).alias("hist_ok_share"),
        F.coalesce("hist_no_response", zero).cast("double").alias("hist_no_response"),
        F.coalesce("hist_errors", zero).cast("double").alias("hist_errors"),
        F.coalesce(-F.col("_last_offset"), F.lit(LOOKBACK)).cast("double").alias(
            "secs_since_last_poll"
        ),
        F.coalesce(normalised("_st.status") == "OFFLINE", F.lit(False)).cast("double").alias(
            "offline_before"
        ),
        F.hour("order_creation_time").cast("double").alias("hour_of_day"),
    )
    return feats.join(report, "order_id")


def risk_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def split_by_time(features: DataFrame, train_share: float = 0.75) -> tuple[DataFrame, DataFrame, int]:
    """Earlier orders for training, later ones held out; the split second is
    the approximate ``train_share`` quantile of order times."""
    split = features.agg(F.percentile_approx("_order_sec", train_share).alias("s")).first()["s"]
    train = features.where(F.col("_order_sec") < split)
    test = features.where(F.col("_order_sec") >= split)
    return train, test, int(split)


def fit_risk_model(train: DataFrame) -> PipelineModel:
    return risk_pipeline().fit(train)


def blind_dispatch_risk(
    dispatch_orders: DataFrame, polling: DataFrame, connectivity: DataFrame
) -> DataFrame:
    """Held-out orders with their true label, the predicted probability of a
    blind or offline dispatch, and the predicted class."""
    features = risk_features(dispatch_orders, polling, connectivity).checkpoint()
    train, test, _ = split_by_time(features)
    model = fit_risk_model(train)
    scored = model.transform(test)
    return scored.select(
        "order_id",
        "label",
        vector_to_array("probability")[1].alias("risk"),
        "prediction",
    )


def save_risk_model(features: DataFrame, path: str) -> None:
    """Train on ``features`` (of :func:`risk_features`) and save the model at ``path``,
    replacing an earlier one there."""
    fit_risk_model(features).write().overwrite().save(path)


def score_orders(features: DataFrame, path: str) -> DataFrame:
    """The saved model's ``risk`` for each order of ``features``: the probability that it
    goes out blind or to an offline device.  ``at_fault`` tells whether it did.

    Each order is scored by its own features and nothing else."""
    scored = PipelineModel.load(path).transform(features)
    return scored.select(
        "order_id",
        "device_id",
        "order_creation_time",
        (F.col("label") == 1).alias("at_fault"),
        vector_to_array("probability")[1].alias("risk"),
    )


def blind_dispatch_risk_scoring(
    dispatch_orders: DataFrame, polling: DataFrame, connectivity: DataFrame, score_from: str, path: str
) -> DataFrame:
    """Train on the orders created before ``score_from``, save the model at ``path``, and
    score all later orders with the model as loaded from there."""
    features = risk_features(dispatch_orders, polling, connectivity).checkpoint()
    later = F.col("order_creation_time") >= F.lit(score_from).cast("timestamp_ntz")
    save_risk_model(features.where(~later), path)
    return score_orders(features.where(later), path)
