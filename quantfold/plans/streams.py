"""Streaming jobs over the card transaction feed, each run to completion on the data
available and returning its final table. Checkpoints and outputs live under the
session's checkpoint root (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators.ordering import running_sum
from quantfold.session import saved, scratch_path
from quantfold.streaming import alerts as S
from quantfold.sources.tables import read_table

# The table is a file or a folder of files; only a pattern lets a stream read either.
TXN_GLOB = "card_txns.parquet*"


def _ingest(spark: SparkSession, root: str, then=None) -> str:
    table = scratch_path(spark, "txn_table")
    S.ingest_transactions(spark, root, table, table + "-ckpt", TXN_GLOB, then=then)
    return table


def txn_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return S.ingested_transactions(spark, _ingest(spark, root))


def adaptive_threshold_alerts(spark: SparkSession, root: str, initial: float = 2.5) -> DataFrame:
    out = scratch_path(spark, "alerts")
    _ingest(spark, root, S.adaptive_alerts(out, lambda rows: S.scored_by_key(rows, -F.col("v14")), initial))
    return S.decided_alerts(spark, out, initial).select("txn_id", "stream_key", "score", "threshold", "alert")


def stream_alert_counts(spark: SparkSession, root: str, threshold: float = 2.5) -> DataFrame:
    counts = scratch_path(spark, "alert_counts")
    _ingest(spark, root, S.alert_counts(counts, -F.col("v14") > threshold))
    return S.alert_totals(spark.read.parquet(counts))


def running_error_cost(spark: SparkSession, root: str, threshold: float = 2.5,
                       fp_cost: float = 10.0, fn_cost: float = 500.0) -> DataFrame:
    """Cumulative misclassification cost in event order (ties by txn_id)."""
    t = read_table(spark, root, "card_txns").dropDuplicates(["txn_id"]).where(F.col("v14").isNotNull())
    alert = -F.col("v14") > threshold
    step = (F.when(alert & (F.col("label") == 0), fp_cost)
             .when(~alert & (F.col("label") == 1), fn_cost).otherwise(0.0))
    t = t.select("txn_id", "event_ts", step.cast("double").alias("step_cost"))
    return running_sum(t, "step_cost", ["event_ts", "txn_id"], out="cum_cost")


def fraud_stream_alerting(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Score the stream with a saved classifier, adapt a per-key threshold on its fraud
    probability, and report final confusion counts, cost and threshold per key.

    Without ``model_path`` a class-weighted logistic model is first fitted on the
    training split and saved, standing in for the output of the training job.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    from quantfold.plans import fraud
    if model_path is None:
        s = fraud.stratified_split(fraud.complete_txns(spark, root))
        model = fraud.supervised_models()["logistic"].fit(fraud.with_class_weights(s.where(F.col("split") == "train")))
        model_path = scratch_path(spark, "stream_model")
        model.write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)

    def score(rows: DataFrame) -> DataFrame:
        scored = model.transform(rows.dropna(subset=fraud.FEATURES))
        return S.scored_by_key(scored, vector_to_array("probability")[1])

    out = scratch_path(spark, "stream_alerts")
    _ingest(spark, root, S.adaptive_alerts(out, score, initial=0.5))
    decisions = saved(S.decided_alerts(spark, out, initial=0.5), "decisions")
    counts = S.alert_totals(S.confusion_by_key(decisions))
    final_t = decisions.groupBy("stream_key").agg(F.max_by("threshold", F.struct("event_ts", "txn_id")).alias("last_threshold"))
    return counts.join(final_t, "stream_key", "left")
