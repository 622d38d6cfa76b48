"""Toxicity scores: boosted trees over a few dense features of a text, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.llm.store import drawn

_WORD = re.compile(r"[^\W_]+")
_HIDDEN = re.compile(r"[^\W\d_]+[@$*#0-9!]+[^\W\d_]+")
_CAPITALS = re.compile(r"\b[A-Z]{3,}\b")
# Second-person pronouns of the corpus languages: English, French, Spanish and German.
SECOND_PERSON = frozenset("you your yours yourself tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros du dich dir dein deine ihr euch euer".split())
FEATURES = ("strongest", "lexicon", "second_person", "capitals", "marks", "hidden")


def _stems(word: str) -> set[str]:
    """A word stands for itself and for its first letters, as insults are inflected or joined to other words."""
    return {word, *(word[:n] + "-" for n in (4, 5) if len(word) >= n)}


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts, toxic = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"]):
            found = {t for w in set(_WORD.findall((text or "").lower())) for t in _stems(w)}
            counts.update(found)
            if label:
                toxic.update(found)
        yield pd.DataFrame({"term": list(counts), "n": list(counts.values()), "toxic": [toxic[t] for t in counts]}).astype({"term": str, "n": "int64", "toxic": "int64"})


def learn_lexicon(rows: DataFrame, base: float, most: int = 2000) -> dict[str, float]:
    """Terms that stand in toxic texts (text, toxic) far more often than chance has it, with that share."""
    counts = rows.mapInPandas(_terms, "term string, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    surprise = (F.col("toxic") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base))
    share = F.col("toxic") / (F.col("n") + 1)
    best = counts.where((surprise >= 5) & (share >= 0.5)).orderBy(surprise.desc(), "term").limit(most)
    return {r["term"]: r["share"] for r in best.select("term", share.alias("share")).collect()}


def text_features(text: str, lexicon: dict[str, float]) -> tuple[float, ...]:
    """The values of FEATURES for one text, each a rate, so that a text's length does not count."""
    words = _WORD.findall(text.lower())
    if not words:
        return (0.0,) * len(FEATURES)
    hits = [i for i, w in enumerate(words) if w in lexicon or w[:4] + "-" in lexicon or w[:5] + "-" in lexicon]
    weights = [max(lexicon.get(t, 0.0) for t in _stems(words[i])) for i in hits]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3) : i + 4]) for i in hits)
    marks = text.count("!") + text.count("?")
    counts = (sum(weights), near, len(_CAPITALS.findall(text)), marks, len(_HIDDEN.findall(text)))
    return max(weights, default=0.0), *(c / len(words) for c in counts)


def _with_features(rows: DataFrame, text: str, lexicon: dict[str, float]) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(text_features(t or "", sent.value)) for t in texts])

    rows = rows.withColumn("_features", features(text))
    for i, name in enumerate(FEATURES):
        rows = rows.withColumn(f"_{name}", F.col("_features")[i])
    return VectorAssembler(inputCols=[f"_{n}" for n in FEATURES], outputCol="_vector").transform(rows)


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> DataFrame:
    """(doc_id, text, toxic) of at most about `sample` rows of `labels` (doc_id, toxic), drawn before any text is read, so that no text travels."""
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(drawn(labels, sample)), "doc_id")


def toxicity_scores(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3, sample: int = 12_000) -> DataFrame:
    """Add to each row of `docs` (text, ...) its toxicity `score` from 0 to 1 and whether it reaches `threshold` as `predicted`.

    `labelled` (doc_id, text, toxic 0 or 1) is what is learnt from: at most `sample` rows,
    drawn by a hash of doc_id; rows without a label are left out. All
    of them give the lexicon, two thirds the trees and one third the calibration. If one of the labels is missing
    there, every score is the share of toxic rows. Null texts count as empty; they are
    scored too. Columns of `docs` named score or predicted are replaced.
    """
    docs = docs.drop("score", "predicted")
    labelled = labelled.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("double").alias("toxic"))
    fitted = drawn(labelled, sample).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))).cache()
    shares = {r["part"]: r["share"] for r in fitted.groupBy("part").agg(F.avg("toxic").alias("share")).collect()}
    base = fitted.agg(F.avg("toxic")).first()[0] or 0.0
    if len(shares) < 3 or not all(0 < s < 1 for s in shares.values()):
        return docs.withColumn("score", F.lit(float(base))).withColumn("predicted", F.lit(int(base >= threshold)))
    lexicon = learn_lexicon(fitted, base)
    rows = _with_features(fitted, "text", lexicon).cache()
    trees = GBTClassifier(labelCol="toxic", featuresCol="_vector", predictionCol="_label", maxIter=10, maxDepth=3, seed=7)
    trees = trees.setRawPredictionCol("_margin").setProbabilityCol("_odds").fit(rows.where("part > 0"))
    raw: Column = vector_to_array("_odds")[1]
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="_raw", predictionCol="score").fit(trees.transform(rows.where("part = 0")).withColumn("_raw", raw))
    scored = calibration.transform(trees.transform(_with_features(docs, "text", lexicon)).withColumn("_raw", raw))
    rows.unpersist()
    fitted.unpersist()
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")).select(*docs.columns, "score", "predicted")
