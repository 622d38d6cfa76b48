"""Streaming jobs: the adaptive threshold against a plain loop, known answers, and
stream results that do not depend on batch boundaries or restarts."""

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quantfold.plans import streams
from quantfold.sources.tables import SCHEMAS, read_table
from quantfold.streaming import alerts as S


def loop_reference(rows, initial=2.5):
    t, n, buf, out = initial, 0, deque(maxlen=100), {}
    for txn_id, score in rows:
        buf.append(score)
        out[txn_id] = (t, score > t)
        n += 1
        if n % 50 == 0 and len(buf) >= 10:
            share = sum(1 for b in buf if b > t) / len(buf)
            if share > 0.05:
                t *= 1.05
            elif share < 0.01:
                t *= 0.98
    return out


def test_kernel_known_answers():
    scan = S.adaptive_threshold_kernel(initial=1.0)
    ts = pd.Timestamp("2024-01-01")
    pdf = pd.DataFrame({"txn_id": np.arange(50), "event_ts": [ts] * 50, "stream_key": 0, "score": 2.0, "label": 0})
    out, t, _ = scan(pdf, 1.0, 0, deque(maxlen=100))
    assert out["alert"].all() and abs(t - 1.05) < 1e-12
    pdf = pd.DataFrame({"txn_id": np.arange(100), "event_ts": [ts] * 100, "stream_key": 0, "score": 0.0, "label": 0})
    out, t, _ = scan(pdf, 1.0, 0, deque(maxlen=100))
    assert not out["alert"].any() and abs(t - 0.9604) < 1e-12


def test_adaptive_alerts_match_loop(spark, sf_dir):
    got = streams.adaptive_threshold_alerts(spark, sf_dir).toPandas().set_index("txn_id")
    t = read_table(spark, sf_dir, "card_txns").dropDuplicates(["txn_id"]).where(F.col("v14").isNotNull()).toPandas()
    t["key"] = t["card_id"] % 4
    for key, grp in t.groupby("key"):
        grp = grp.sort_values(["event_ts", "txn_id"])
        want = loop_reference(zip(grp["txn_id"], -grp["v14"]))
        for txn_id, (thr, alert) in want.items():
            assert np.isclose(got.loc[txn_id, "threshold"], thr, rtol=1e-12)
            assert bool(got.loc[txn_id, "alert"]) == alert
    assert len(got) == len(t)


def _split_files(spark, sf_dir, folder, parts=4):
    # Writes the real card rows into several files in ingest order, so a stream sees
    # several batches; the last file repeats some rows to act as re-deliveries.
    t = read_table(spark, sf_dir, "card_txns").toPandas().sort_values(["ingest_ts", "txn_id"])
    chunks = np.array_split(t, parts)
    chunks[-1] = pd.concat([chunks[-1], chunks[-1].head(20)])
    for i, c in enumerate(chunks):
        spark.createDataFrame(c, SCHEMAS["card_txns"]).coalesce(1).write.parquet(f"{folder}/part{i}")
    return t


def test_ingest_survives_restart_and_matches_single_run(spark, sf_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    _split_files(spark, sf_dir, str(tmp_path / "staging"))
    import glob
    import shutil
    files = sorted(glob.glob(str(tmp_path / "staging" / "part*" / "*.parquet")))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i, f in enumerate(files[:2]):
        shutil.copy(f, src / f"card_txns_{i}.parquet")
    S.ingest_transactions(spark, str(src), table, ckpt, "card_txns*.parquet", files_per_batch=1)
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, src / f"card_txns_{i}.parquet")
    S.ingest_transactions(spark, str(src), table, ckpt, "card_txns*.parquet", files_per_batch=1)
    got = S.ingested_transactions(spark, table)
    whole = streams.txn_stream_ingest(spark, sf_dir)
    assert got.count() == got.select("txn_id").distinct().count() == whole.count()
    diff = got.select(*S.INGEST_COLUMNS).exceptAll(whole)
    assert diff.count() == 0


def test_table_as_folder_and_a_file_delivered_late(spark, sf_dir, tmp_path):
    table = spark.read.parquet(f"{sf_dir}/card_txns.parquet")
    # By time of ingestion, the first quarter of the rows arrives last.
    parts = table.orderBy("ingest_ts").toPandas()
    cuts = [0, len(parts) // 4, len(parts) // 2, len(parts)]
    folder = tmp_path / "card_txns.parquet"
    folder.mkdir()
    for name, k in (("a", 1), ("b", 2), ("c", 0)):
        rows = spark.createDataFrame(parts.iloc[cuts[k] : cuts[k + 1]], table.schema).coalesce(1)
        rows.write.parquet(str(tmp_path / name))
        next((tmp_path / name).glob("part-*.parquet")).rename(folder / f"{name}.parquet")
    target = str(tmp_path / "out")
    S.ingest_transactions(spark, str(tmp_path), target, f"{target}-ckpt", "card_txns.parquet", files_per_batch=1)
    assert spark.read.parquet(target).count() == table.select("txn_id").distinct().count()


def test_order_of_files_changes_nothing(spark, sf_dir, tmp_path):
    rows = read_table(spark, sf_dir, "card_txns").toPandas().sort_values("ingest_ts", kind="mergesort")
    parts = np.array_split(rows, 12)
    parts[3], parts[4] = parts[4], parts[3]  # one file is delivered late
    folder = tmp_path / "card_txns.parquet"
    folder.mkdir()
    for i, part in enumerate(parts):
        spark.createDataFrame(part, SCHEMAS["card_txns"]).coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        next((tmp_path / f"p{i}").glob("part-*.parquet")).rename(folder / f"{i:02}.parquet")
    table, alerts = str(tmp_path / "table"), str(tmp_path / "alerts")
    then = S.adaptive_alerts(alerts, lambda batch: S.scored_by_key(batch, -F.col("v14")), settled_after="INTERVAL 40 DAYS")
    S.ingest_transactions(spark, str(tmp_path), table, f"{table}-ckpt", "card_txns.parquet", files_per_batch=1, then=then)
    assert spark.read.parquet(alerts).where(F.col("kind") == S.DECIDED).select("batch_id").distinct().count() > 3
    got = S.decided_alerts(spark, alerts).select("txn_id", "stream_key", "score", "threshold", "alert")
    assert got.exceptAll(streams.adaptive_threshold_alerts(spark, sf_dir)).isEmpty() and got.count() == got.distinct().count()
    late = S.ingested_transactions(spark, table)
    assert late.exceptAll(streams.txn_stream_ingest(spark, sf_dir)).isEmpty()
    # The same in plain pandas.
    once = rows.drop_duplicates("txn_id").sort_values(["ingest_ts", "txn_id"])
    before = once.event_ts.cummax().shift()
    want = set(once.txn_id[once.event_ts < before - pd.Timedelta(hours=1)])
    assert {r["txn_id"] for r in late.where("is_late").collect()} == want and want
