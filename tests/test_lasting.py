"""Tables that grow from run to run: second runs, stopped runs, rebuilds and failing sources."""

import pytest

from quantfold.operators.documents import refresh_index
from quantfold.plans import market, news


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def documents(spark, *ids):
    return lambda: spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id string, text string")


def test_second_run_of_each_job_changes_nothing(spark, sf_dir, tmp_path):
    for job in (market.bar_ingest_upsert, news.news_index_build, news.fundamentals_index_build, news.macro_latest_vintage, news.document_index_refresh):
        path = str(tmp_path / job.__name__)
        first = rows(job(spark, sf_dir, path=path))
        assert first and rows(job(spark, sf_dir, path=path)) == first


REFRESHED = """
WITH n AS (
  SELECT *, coalesce(nullif(trim(dedup_hash), ''), NULL) AS h FROM articles WHERE trim(coalesce(headline, '')) <> '' AND dedup_hash IS NOT NULL
)
SELECT h AS doc_id, CASE WHEN min(published_at) < TIMESTAMP '2024-01-01' THEN 1 ELSE 2 END AS run FROM n GROUP BY h
UNION ALL
SELECT 'macro_' || series_id || '_' || strftime(obs_date, '%Y-%m-%d'),
       CASE WHEN arg_max(value IS NOT NULL, vintage) FILTER (WHERE vintage < DATE '2024-01-01') THEN 1 ELSE 2 END
FROM macro_obs GROUP BY series_id, obs_date HAVING arg_max(value IS NOT NULL, vintage) OR arg_max(value IS NOT NULL, vintage) FILTER (WHERE vintage < DATE '2024-01-01')
"""


def test_refresh_numbers_the_run_of_each_document(spark, duck, sf_dir, tmp_path):
    path = str(tmp_path / "index")
    got = news.document_index_refresh(spark, sf_dir, path)
    assert got.count() == got.select("source", "doc_id").distinct().count()
    want = dict(duck.execute(REFRESHED).fetchall())
    found = {r["doc_id"]: r["run"] for r in got.where("source = 'macro' OR doc_id NOT LIKE 'news_%'").where("source <> 'fundamentals'").collect()}
    assert found == want
    report = {(r["source"], r["run"]): r["added"] for r in spark.read.parquet(f"{path}-report").collect()}
    assert report == {(r["source"], r["run"]): r["count"] for r in got.groupBy("source", "run").count().collect()}
