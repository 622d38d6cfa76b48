"""Building retrievable documents from articles, macro observations and fundamentals,
and keeping the lasting document index up to date."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.functions.text import blank_to_null, iso_timestamp
from quantfold.sources.lasting import next_run, read_lasting, write_lasting


def news_documents(articles: DataFrame, headline_only: bool = False) -> DataFrame:
    """One news document per doc_id from the articles with a non-blank headline.

    text is ``headline + '. ' + summary`` trimmed (the headline alone without a
    summary). doc_id is the dedup hash, else ``news_<ticker>_<ISO time>_<md5[:8]>`` of
    the full text; rows sharing a doc_id keep the smallest article_id. With
    ``headline_only`` the text is the trimmed headline, under the same ids.
    """
    a = articles.where(F.trim(F.coalesce("headline", F.lit(""))) != "")
    full = F.when(F.col("summary").isNull(), F.trim("headline")) \
        .otherwise(F.trim(F.concat(F.col("headline"), F.lit(". "), F.col("summary"))))
    ticker_raw = blank_to_null(F.trim("ticker"))
    fallback = F.concat(F.lit("news_"), F.coalesce(ticker_raw, F.lit("UNKNOWN")), F.lit("_"),
                        F.coalesce(iso_timestamp("published_at"), F.lit("")), F.lit("_"),
                        F.substring(F.md5(F.col("text")), 1, 8))
    docs = (a.withColumn("text", full)
             .withColumn("doc_id", F.coalesce(blank_to_null("dedup_hash"), fallback))
             .withColumn("ticker", F.coalesce(blank_to_null(F.upper(F.trim("ticker"))), F.lit("UNKNOWN"))))
    if headline_only:
        docs = docs.withColumn("text", F.trim("headline"))
    first = F.min(F.struct("article_id", "ticker", "published_at", "source", "text")).alias("f")
    return (docs.groupBy("doc_id").agg(first)
                .select("doc_id", "f.article_id", "f.ticker", "f.published_at", "f.source", "f.text"))


def dedupe_articles(articles: DataFrame) -> DataFrame:
    """One row per content hash (or per article without one): the earliest copy."""
    key = F.coalesce(F.col("dedup_hash"), F.col("article_id").cast("string"))
    x = articles.withColumn("group_key", key) \
        .withColumn("_late", F.col("published_at").isNull())
    pick = F.min(F.struct("_late", "published_at", "article_id", "source")).alias("p")
    return (x.groupBy("group_key").agg(pick, F.count(F.lit(1)).alias("n_copies"))
             .select("group_key", "p.article_id", "p.published_at", "p.source", "n_copies"))


def latest_vintage(obs: DataFrame) -> DataFrame:
    """Current value per (series_id, obs_date): the latest vintage, with its revision count."""
    best = F.max(F.struct("vintage", "value", "name", "category")).alias("b")
    return (obs.groupBy("series_id", "obs_date")
               .agg(best, (F.count_distinct("vintage") - 1).cast("int").alias("n_revisions"))
               .select("series_id", "obs_date", "b.value", "b.name", "b.category", "b.vintage", "n_revisions"))


def macro_documents(current: DataFrame) -> DataFrame:
    """One sentence per current observation with a value; id ``macro_<series>_<date>``."""
    x = current.where(F.col("value").isNotNull())
    date = F.date_format("obs_date", "yyyy-MM-dd")
    text = F.format_string("%s (%s) on %s: %.4f", F.col("name"), F.col("series_id"), date, F.col("value"))
    return x.select(F.concat(F.lit("macro_"), F.col("series_id"), F.lit("_"), date).alias("doc_id"),
                    "series_id", "obs_date", "value", F.lit("macro").alias("collection"), text.alias("text"))


def _money(c: str) -> F.Column:
    v = F.col(c)
    a = F.abs(v)
    return (F.when(a >= 1e9, F.format_string("%.2f billion", v / 1e9))
             .when(a >= 1e6, F.format_string("%.2f million", v / 1e6))
             .otherwise(F.format_string("%.2f", v)))


def _pct(c: str) -> F.Column:
    return F.format_string("%.2f%%", F.col(c) * 100)


def _num(c: str) -> F.Column:
    return F.format_string("%.2f", F.col(c))


# Sentence templates per reported figure: (column, label, formatter).
FUNDAMENTAL_FIGURES = [
    ("revenue", "Revenue", _money), ("net_income", "Net income", _money), ("eps", "EPS", _num),
    ("gross_margin", "Gross margin", _pct), ("operating_margin", "Operating margin", _pct),
    ("net_margin", "Net margin", _pct), ("revenue_growth_yoy", "Revenue growth (YoY)", _pct),
    ("pe_ratio_ttm", "P/E ratio (TTM)", _num), ("ev_to_ebitda_ttm", "EV/EBITDA (TTM)", _num),
    ("debt_to_equity", "Debt to equity", _num), ("free_cash_flow", "Free cash flow", _money),
    ("market_cap", "Market capitalisation", _money), ("beta", "Beta", _num),
]


def fundamentals_documents(rows: DataFrame) -> DataFrame:
    """Render each fundamentals row as sentences of its non-null figures.

    id is ``fundamentals_<symbol>_<period>_<date>`` with 'unknown' for gaps; rows
    without a symbol are skipped.
    """
    period = F.coalesce(F.lower(F.trim("period_type")), F.lit("unknown"))
    date = F.coalesce(F.date_format("fiscal_date_ending", "yyyy-MM-dd"), F.lit("unknown"))
    sentences = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{label}: "), fmt(c), F.lit(".")))
                 for c, label, fmt in FUNDAMENTAL_FIGURES]
    body = F.concat_ws(" ", *sentences)
    header = F.concat(F.col("symbol"), F.lit(" "), period, F.lit(" results for the period ending "), date, F.lit(". "))
    x = (rows.where(F.col("symbol").isNotNull())
             .withColumn("_body", body))
    return x.select(F.concat(F.lit("fundamentals_"), F.col("symbol"), F.lit("_"), period, F.lit("_"), date).alias("doc_id"),
                    "symbol", period.alias("period"), "fiscal_date_ending",
                    F.lit("fundamentals").alias("collection"), F.concat(header, F.col("_body")).alias("text")) \
        .dropDuplicates(["doc_id"])


def add_documents(docs: DataFrame, path: str, rebuild: bool = False) -> int:
    """Add the documents whose doc_id the lasting index at ``path`` lacks; return how many there were.

    Each row keeps the number of the run that added it as ``run``. Documents already there
    stay as they are. ``rebuild`` replaces the index by ``docs``.
    """
    known = None if rebuild else read_lasting(docs.sparkSession, path)
    new = docs if known is None else docs.join(known.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    return write_lasting(new.withColumn("run", F.lit(next_run(docs.sparkSession, path))), path, whole=rebuild)


def refresh_index(sources: dict[str, Callable[[], DataFrame]], path: str, wanted: list[str] | None = None,
                  rebuild: bool = False) -> dict[str, int]:
    """Bring the documents of each source up to date; return how many were added, -1 where a source failed.

    ``sources`` gives each source's name and how to build its documents. ``wanted`` limits
    the run to some of them; an unknown name is an error. A failed source leaves its
    documents as they were, and the next run takes it up again.
    """
    if unknown := set(wanted or []) - set(sources):
        raise ValueError(f"unknown sources: {', '.join(sorted(unknown))}")
    added = {}
    for name in wanted or sources:
        try:
            added[name] = add_documents(sources[name](), f"{path}/{name}", rebuild)
        except Exception:
            logging.getLogger(__name__).exception("documents of %s were not refreshed", name)
            added[name] = -1
    return added


def index_stats(index: DataFrame) -> DataFrame:
    """Documents per collection and, for the macro collection, the sorted distinct series."""
    series = F.when(F.col("collection") == "macro", F.sort_array(F.collect_set("series_id"))) \
        .otherwise(F.array().cast("array<string>"))
    return index.groupBy("collection").agg(F.count(F.lit(1)).alias("n_docs"), series.alias("series"))
