"""Language of a text: frequencies of known words first, then of ever shorter word endings."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.llm.store import drawn

_WORD = re.compile(r"[^\W\d_]+")
_ENDINGS = range(6, 0, -1)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for text, lang in zip(batch["text"], batch["lang"]):
            for word, n in Counter(_WORD.findall((text or "").lower())).items():
                counts[lang, 0, word] += n
                for size in _ENDINGS:
                    if len(word) >= size:
                        counts[lang, size, word[-size:]] += n
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "size", "gram", "n"]).astype({"lang": str, "gram": str})


class LanguageModel:
    """Log frequencies per language of words (size 0) and of word endings of one to six letters."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        self.tables: dict[int, dict[str, int]] = {}
        rows = []
        for size, part in counts.groupby("size"):
            grid = part.pivot_table(index="gram", columns="lang", values="n", aggfunc="sum", fill_value=0).reindex(columns=self.languages, fill_value=0)
            shares = (grid.to_numpy(float) + 0.5) / (part.groupby("lang")["total"].first().reindex(self.languages, fill_value=1).to_numpy(float) + 1)
            self.tables[int(size)] = {gram: len(rows) + i for i, gram in enumerate(grid.index)}
            rows.extend(np.log(shares))
        self.logs = np.array(rows)
        self.logs -= self.logs.max(axis=1, keepdims=True)

    def _row(self, word: str) -> int:
        for size in _ENDINGS:
            row = self.tables.get(size, {}).get(word[-size:])
            if row is not None:
                return row
        return -1

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; 'und' and 0 for a text without letters."""
        words = _WORD.findall((text or "").lower())
        if not words or not self.languages:
            return "und", 0.0
        known = self.tables.get(0, {}).get
        rows = [r for r in (known(w, -1) if w in self.tables[0] else self._row(w) for w in words) if r >= 0]
        total = self.logs[rows].sum(axis=0) if rows else np.zeros(len(self.languages))
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def learn_languages(rows: DataFrame, sample: int = 10_000, most: int = 20_000) -> LanguageModel:
    """Fit on at most `sample` labelled rows (doc_id, text, lang); the `most` frequent grams of each size and language are kept."""
    labelled = rows.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text", "lang")
    counts = drawn(labelled, sample).select("text", "lang").mapInPandas(_counted, "lang string, size int, gram string, n long")
    counts = counts.groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))
    kind = Window.partitionBy("lang", "size")
    ranked = counts.withColumn("total", F.sum("n").over(kind)).withColumn("place", F.row_number().over(kind.orderBy(F.desc("n"), "gram")))
    return LanguageModel(ranked.where((F.col("place") <= most) & (F.col("n") > 1)).drop("place").toPandas())


def predicted_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add lang_pred and score (0 to 1) to each row of `docs` (text, ...), learnt from `labelled` (doc_id, text, lang).

    A text that is null or has no letter gives 'und' with score 0, as does every text if
    nothing was labelled. Columns of `docs` with these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_found", predict("text")).select(*docs.columns, "_found.lang_pred", "_found.score")
