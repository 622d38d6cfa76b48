"""Streaming card transactions: exactly-once ingest, adaptive alert thresholds and
running alert counts.

The source is a file stream read with the declared schema. Each batch writes one folder
named after its batch id, which a replayed batch simply overwrites, so a stream can be
stopped and restarted at any point. What depends on the order of events does not depend on
the order of files: lateness is decided when the table is read, and thresholds move on only
over rows that no later file should precede.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators.ordering import running_max_before
from quantfold.sources.tables import SCHEMAS

INGEST_COLUMNS = ["txn_id", "event_ts", "ingest_ts", "card_id", "merchant_id", "channel", "amount", "label", "is_late"]


def ingest_transactions(spark: SparkSession, folder: str, table: str, checkpoint: str, file_glob: str,
                        files_per_batch: int | None = None, then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Append each distinct transaction of the files once to ``table``, and hand the new ones of each batch to ``then``.

    ``file_glob`` names files or folders of Parquet files. A copy shares its ingest time
    with the first delivery, so a batch is compared only with the table's partitions of the
    ingest dates it holds, and the stream keeps no ids in its state. ``then`` gets the
    batch's rows and id; it may run again for the same batch after a stop.
    """
    r = spark.readStream.schema(SCHEMAS["card_txns"])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["txn_id"]).withColumn("channel", F.lower(F.trim("channel"))).withColumn("ingest_date", F.to_date("ingest_ts"))
        if batch_id:
            dates = [r[0] for r in batch.select(F.to_date("ingest_ts")).distinct().collect()]
            known = spark.read.schema("txn_id long, batch_id long, ingest_date date").parquet(table)
            rows = rows.join(known.where((F.col("batch_id") < batch_id) & F.col("ingest_date").isin(dates)), "txn_id", "left_anti")
        path = f"{table}/batch_id={batch_id}"
        rows.write.mode("overwrite").partitionBy("ingest_date").parquet(path)
        if then:
            then(spark.read.schema(SCHEMAS["card_txns"]).parquet(path), batch_id)

    query = (r.parquet(f"{folder}/{file_glob}").writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def ingested_transactions(spark: SparkSession, table: str, late_after_hours: float = 1.0) -> DataFrame:
    """The ingested table with ``is_late``: whether a row's event came more than ``late_after_hours`` before the latest of those ingested earlier.

    Earlier means by ingest_ts, then txn_id, in whatever order the files arrived.
    """
    rows = running_max_before(spark.read.schema(SCHEMAS["card_txns"]).parquet(table), "event_ts", ["ingest_ts", "txn_id"], out="_prior")
    late = F.col("event_ts") < F.col("_prior") - F.expr(f"INTERVAL {int(late_after_hours * 3600)} SECONDS")
    return rows.withColumn("is_late", F.coalesce(late, F.lit(False))).select(*INGEST_COLUMNS)


def adaptive_threshold_kernel(initial: float = 2.5, window: int = 100, every: int = 50, min_buffer: int = 10,
                              high: float = 0.05, low: float = 0.01, up: float = 1.05, down: float = 0.98):
    """Per-key scan: push the score, alert when score > t, and after every ``every``-th
    row with at least ``min_buffer`` buffered scores raise t by ``up`` when more than
    ``high`` of the buffer is above t, or lower it by ``down`` when under ``low``."""

    def scan(pdf: pd.DataFrame, t: float, n: int, buf: deque) -> tuple[pd.DataFrame, float, int]:
        pdf = pdf.sort_values(["event_ts", "txn_id"], kind="mergesort")
        scores = [float(v) for v in pdf["score"]]
        thr = np.empty(len(scores))
        alert = np.empty(len(scores), dtype=bool)
        for i, s in enumerate(scores):
            buf.append(s)
            thr[i] = t
            alert[i] = s > t
            n += 1
            if n % every == 0 and len(buf) >= min_buffer:
                share = float(np.mean(np.fromiter(buf, float) > t))
                if share > high:
                    t *= up
                elif share < low:
                    t *= down
        out = pd.DataFrame({"txn_id": pdf["txn_id"].to_numpy(), "event_ts": pdf["event_ts"].to_numpy(),
                            "stream_key": pdf["stream_key"].to_numpy(),
                            "score": np.asarray(scores, dtype=float), "threshold": thr, "alert": alert,
                            "label": pdf["label"].to_numpy()})
        return out, t, n

    return scan


# What a batch leaves behind: the state of each key, the rows decided, and those that still wait.
STATE, DECIDED, WAITING = 0, 1, 2
ALERTS = ("stream_key int, kind int, event_ts timestamp_ntz, txn_id long, score double, label int, "
          "threshold double, alert boolean, seen long, recent array<double>")


def _decide(rows: DataFrame, initial: float, window: int) -> DataFrame:
    """Decide rows in event order, key by key, from the state row that a key may begin with; each key's new state follows."""
    scan = adaptive_threshold_kernel(initial, window)
    columns = [c.split()[0] for c in ALERTS.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, t, n, recent = None, initial, 0, deque(maxlen=window)

        def state() -> pd.DataFrame:
            return pd.DataFrame([dict.fromkeys(columns) | {"stream_key": key, "kind": STATE, "threshold": t, "seen": n, "recent": list(recent)}])

        for pdf in frames:
            for this, part in pdf.groupby("stream_key", sort=False, dropna=False):
                if key is not None and this != key:
                    yield state()
                if this != key:
                    key, t, n, recent = this, initial, 0, deque(maxlen=window)
                if part["kind"].iloc[0] == STATE:
                    kept = part.iloc[0]
                    t, n, recent = kept["threshold"], int(kept["seen"]), deque(kept["recent"], maxlen=window)
                    part = part.iloc[1:]
                if len(part):
                    out, t, n = scan(part, t, n, recent)
                    yield out.assign(kind=DECIDED, seen=None, recent=None)[columns]
        if key is not None:
            yield state()

    return rows.repartition("stream_key").sortWithinPartitions("stream_key", "kind", "event_ts", "txn_id").mapInPandas(run, ALERTS)


def scored_by_key(rows: DataFrame, score: F.Column) -> DataFrame:
    """Transactions with a score as rows to decide; the stream key is card_id mod 4."""
    none = {c.split()[0]: F.lit(None).cast(c.split()[1]) for c in ALERTS.split(", ")[6:]}
    return (rows.withColumns({"score": score.cast("double"), "stream_key": F.pmod("card_id", F.lit(4)).cast("int"), "kind": F.lit(DECIDED), **none})
            .where("score IS NOT NULL AND stream_key IS NOT NULL").select(*[c.split()[0] for c in ALERTS.split(", ")]))


def adaptive_alerts(path: str, score: Callable[[DataFrame], DataFrame], initial: float = 2.5, window: int = 100,
                    settled_after: str = "INTERVAL 10 DAYS") -> Callable[[DataFrame, int], None]:
    """A step for :func:`ingest_transactions` that raises alerts by a threshold which adapts to each key's last scores.

    ``score`` turns a batch into rows like those of :func:`scored_by_key`. A row waits until
    events ``settled_after`` later have come in, and is then decided in event order, so files
    may arrive in any order within that time. A row that comes later still is decided with
    the next batch. Thresholds, last scores and waiting rows are kept in the batch's folder.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = score(batch)
        if batch_id:
            rows = rows.unionByName(batch.sparkSession.read.schema(ALERTS).parquet(f"{path}/batch_id={batch_id - 1}").where(F.col("kind") != DECIDED))
        latest = rows.agg(F.max("event_ts")).first()[0]
        settled = (F.col("kind") == STATE) | F.col("event_ts").isNull() | (F.col("event_ts") <= F.lit(latest).cast("timestamp_ntz") - F.expr(settled_after))
        decided = _decide(rows.where(settled).withColumn("kind", F.when(F.col("kind") == STATE, STATE).otherwise(DECIDED)), initial, window)
        decided.unionByName(rows.where(~settled).withColumn("kind", F.lit(WAITING))).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return process


def decided_alerts(spark: SparkSession, path: str, initial: float = 2.5, window: int = 100) -> DataFrame:
    """All decisions so far. Rows that still wait are decided as if the feed ended here; later batches may change those."""
    found = spark.read.schema(f"{ALERTS}, batch_id long").parquet(path)
    last = found.agg(F.max("batch_id")).first()[0]
    rest = _decide(found.where((F.col("batch_id") == last) & (F.col("kind") != DECIDED)).drop("batch_id"), initial, window)
    return found.drop("batch_id").unionByName(rest).where(F.col("kind") == DECIDED).select("txn_id", "event_ts", "stream_key", "score", "threshold", "alert", "label")


def alert_counts(table: str, alert: F.Column) -> Callable[[DataFrame, int], None]:
    """A step for :func:`ingest_transactions` that counts hits and errors of ``alert`` per stream key.

    Each batch leaves its own counts; the running totals are their sums (see :func:`alert_totals`).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("alert", alert).where(F.col("alert").isNotNull()).withColumn("stream_key", F.pmod("card_id", F.lit(4)).cast("int"))
        confusion_by_key(rows).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return process


def confusion_by_key(df: DataFrame) -> DataFrame:
    y, a = F.col("label") == 1, F.col("alert")
    return df.groupBy("stream_key").agg(F.count_if(a & y).alias("tp"), F.count_if(a & ~y).alias("fp"),
                                        F.count_if(~a & y).alias("fn"), F.count_if(~a & ~y).alias("tn"))


def alert_totals(counts: DataFrame, fp_cost: float = 10.0, fn_cost: float = 500.0) -> DataFrame:
    """Totals per stream key plus an overall row with stream_key -1, and their cost."""
    per = counts.groupBy("stream_key").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")])
    allk = per.agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")]).select(F.lit(-1).alias("stream_key"), "*")
    out = per.unionByName(allk)
    return out.select(F.col("stream_key").cast("int"), *[F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")],
                      (F.col("fp") * fp_cost + F.col("fn") * fn_cost).cast("double").alias("cost"))
