"""News, macro and fundamentals document jobs, keyword and vector retrieval over a
table of questions, and the checks applied to stored model answers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfold.functions.text import capital_runs, cited_sources, tokenize
from quantfold.operators import bars as B
from quantfold.operators import documents as D
from quantfold.operators import retrieval as RT
from quantfold.operators import routing
from quantfold.operators.selection import select_under_quotas
from quantfold.sources.lasting import read_lasting, write_lasting
from quantfold.sources.tables import read_table
from quantfold.operators.timeseries import as_known, returns_after
from quantfold.session import saved, scratch_path


def _news(spark: SparkSession, root: str, headline_only: bool = False) -> DataFrame:
    return D.news_documents(read_table(spark, root, "articles"), headline_only)


def news_index_build(spark: SparkSession, root: str, path: str | None = None, rebuild: bool = False) -> DataFrame:
    """Add the news documents that the index at ``path`` lacks, and return the whole index.

    Each document keeps the number of the run that added it. Without a path the index is a new one.
    """
    path = path or scratch_path(spark, "news-index")
    D.add_documents(_news(spark, root), path, rebuild)
    return read_lasting(spark, path).select("doc_id", "article_id", "ticker", "published_at", "source", "text")


def _sources(articles: DataFrame, fundamentals: DataFrame, macro: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """How to build the documents of each source from the rows of its table."""
    columns = ("doc_id", "ticker", "doc_date", "text")
    return {
        "news": lambda: D.news_documents(articles).withColumn("doc_date", F.to_date("published_at")).select(*columns),
        "fundamentals": lambda: D.fundamentals_documents(fundamentals).withColumnsRenamed({"symbol": "ticker", "fiscal_date_ending": "doc_date"}).select(*columns),
        "macro": lambda: D.macro_documents(D.latest_vintage(macro)).withColumns({"ticker": F.lit(None).cast("string"), "doc_date": F.col("obs_date")}).select(*columns),
    }


def document_index_refresh(spark: SparkSession, root: str, path: str | None = None, cutoff: str = "2024-01-01") -> DataFrame:
    """One lasting index of all documents, filled by a first run on what was known before ``cutoff`` and a second one on everything.

    ``<path>-report`` lists what each run added per source.
    """
    path = path or scratch_path(spark, "document-index")
    tables = {name: read_table(spark, root, name) for name in ("articles", "fundamentals", "macro_obs")}
    dated = {"articles": F.to_date("published_at"), "fundamentals": F.col("fiscal_date_ending"), "macro_obs": F.col("vintage")}
    early = [table.where(dated[name] < F.lit(cutoff).cast("date")) for name, table in tables.items()]
    report = [(source, run, added) for run, seen in enumerate((early, tables.values()), 1)
              for source, added in D.refresh_index(_sources(*seen), path).items()]
    spark.createDataFrame(report, "source string, run int, added long").coalesce(1).write.mode("overwrite").parquet(f"{path}-report")
    found = None
    for source in _sources(*early):
        part = read_lasting(spark, f"{path}/{source}").select(F.lit(source).alias("source"), "doc_id", "run", "ticker", "doc_date", "text")
        found = part if found is None else found.unionByName(part)
    return found


def macro_latest_vintage(spark: SparkSession, root: str, recent: int = 50, path: str | None = None) -> DataFrame:
    """Merge published figures into the lasting table at ``path``, and return the current one of each date.

    Only vintages that the table lacks are added. Without a path the table is a new one.
    """
    path, key = path or scratch_path(spark, "macro-vintages"), ["series_id", "obs_date", "vintage"]
    known, published = read_lasting(spark, path), read_table(spark, root, "macro_obs").dropDuplicates(key)
    write_lasting(published if known is None else published.join(known, key, "left_anti").select(*published.columns), path)
    cur = D.latest_vintage(read_lasting(spark, path))
    w = Window.partitionBy("series_id").orderBy(F.col("obs_date").desc())
    return (cur.withColumn("recent_rank", F.row_number().over(w).cast("int"))
               .withColumn("recent", F.col("recent_rank") <= recent))


def macro_as_known(spark: SparkSession, root: str, series_ids: list[str] | None = None) -> DataFrame:
    """What each macro series was known to stand at on every trading day, untouched by later revisions."""
    obs = read_table(spark, root, "macro_obs")
    if series_ids is not None:
        obs = obs.where(F.col("series_id").isin(series_ids))
    known = as_known(obs, read_table(spark, root, "price_bars").select("trade_date").distinct())
    return known.select("trade_date", "series_id", "obs_date", "vintage", "value", "name", "category")


def macro_documents(spark: SparkSession, root: str) -> DataFrame:
    return D.macro_documents(D.latest_vintage(read_table(spark, root, "macro_obs")))


def fundamentals_index_build(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Add the fundamentals documents that the index at ``path`` lacks, and return the whole index."""
    path = path or scratch_path(spark, "fundamentals-index")
    D.add_documents(D.fundamentals_documents(read_table(spark, root, "fundamentals")), path)
    return read_lasting(spark, path).select("doc_id", "symbol", "period", "fiscal_date_ending", "collection", "text")


def article_dedup(spark: SparkSession, root: str) -> DataFrame:
    return D.dedupe_articles(read_table(spark, root, "articles"))


def text_tokens(spark: SparkSession, root: str) -> DataFrame:
    return _news(spark, root).select("doc_id", tokenize("text").alias("tokens"))


def _questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "questions").select("question_id", "text")


def bm25_search(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    index = RT.bm25_index(_news(spark, root))
    return RT.bm25_search(_questions(spark, root), index, k).select("question_id", "doc_id", "score", "rank")


def reciprocal_rank_fusion(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    q = _questions(spark, root)
    heads = RT.bm25_search(q, RT.bm25_index(_news(spark, root, headline_only=True)), 15)
    full = RT.bm25_search(q, RT.bm25_index(_news(spark, root)), 15)
    return RT.reciprocal_rank_fusion([heads, full], 60, k)


def dense_search(spark: SparkSession, root: str, k: int = 15, encoder=None) -> DataFrame:
    """Nearest news documents per question by cosine distance of text embeddings.

    ``encoder`` maps a list of texts to vectors; without one the offline hashed
    lexical encoder is used, which exercises the data flow but not semantics.
    """
    docs = _news(spark, root)
    qs = _questions(spark, root)
    if encoder is None:
        docs, qs = RT.hashed_embeddings(docs), RT.hashed_embeddings(qs)
    else:
        docs, qs = RT.embed_with(docs, encoder), RT.embed_with(qs, encoder)
    hits = RT.blocked_top_k(qs.select("question_id", F.col("embedding").alias("vec")),
                            docs.select("doc_id", F.col("embedding").alias("vec")), k, "cosine",
                            q_id="question_id", i_id="doc_id")
    return hits.select("question_id", "doc_id", F.col("dist").alias("distance"), "rank")


def question_tickers(spark: SparkSession, root: str, stop: list[str] | None = None) -> DataFrame:
    q = read_table(spark, root, "questions")
    t = capital_runs("text", 2, 5, stop)
    return q.select("question_id", t.alias("tickers"), F.size(t).cast("int").alias("n_tickers"))


def citation_check(spark: SparkSession, root: str) -> DataFrame:
    return _citations(read_table(spark, root, "model_answers"))


def _citations(a: DataFrame) -> DataFrame:
    n = F.size("source_ids")
    has = F.col("source_ids").isNotNull()
    cited = F.when(has, cited_sources("response", n)).otherwise(F.array().cast("array<int>"))
    out = a.select("answer_id", F.when(has, n).cast("int").alias("n_sources"), cited.alias("cited"))
    k = F.size("cited")
    conf = (F.when(~F.col("n_sources").isNotNull(), "low")
             .when(k >= 4, "high").when(k >= 2, "medium").when(k == 1, "low")
             .when(F.col("n_sources") >= 2, "medium").otherwise("low"))
    return out.withColumn("n_cited", k.cast("int")).withColumn("confidence", conf)


def structured_answer_fields(spark: SparkSession, root: str) -> DataFrame:
    """Summary, key points and signal read from the JSON object embedded in each answer."""
    return _answer_fields(read_table(spark, root, "model_answers")).drop("stated_confidence")


def _answer_fields(a: DataFrame) -> DataFrame:
    fenced = F.regexp_extract("response", r"(?s)```json(.*?)```", 1)
    braces = F.regexp_extract("response", r"(?s)(\{.*\})", 1)
    cand = F.when(F.col("response").rlike(r"(?s)```json.*?```"), F.trim(fenced)).otherwise(braces)
    v = F.try_parse_json(cand)
    x = a.withColumn("_v", v)
    is_obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    kp_raw = F.try_variant_get("_v", "$.key_points", "variant")
    kp_is_arr = F.coalesce(F.schema_of_variant(kp_raw).startswith("ARRAY"), F.lit(False))
    kp_null = kp_raw.isNull() | F.coalesce(F.is_variant_null(kp_raw), F.lit(False))
    kp = (F.when(kp_null, F.array().cast("array<string>"))
           .when(kp_is_arr, F.try_variant_get("_v", "$.key_points", "array<string>"))
           .otherwise(F.array(F.try_variant_get("_v", "$.key_points", "string"))))
    summary = F.coalesce(F.try_variant_get("_v", "$.summary", "string"), F.lit("N/A"))
    signal = F.coalesce(F.try_variant_get("_v", "$.signal", "string"), F.lit("neutral"))
    return x.select("answer_id", is_obj.alias("parsed"),
                    F.when(is_obj, summary).otherwise(F.trim("response")).alias("summary"),
                    F.when(is_obj, F.coalesce(kp, F.array().cast("array<string>")))
                     .otherwise(F.array().cast("array<string>")).alias("key_points"),
                    F.when(is_obj, signal).otherwise(F.lit("neutral")).alias("signal"),
                    F.when(is_obj, F.try_variant_get("_v", "$.confidence", "string")).alias("stated_confidence"))


def user_positions_context(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Each user's holdings as a sorted ticker list and one text line per position."""
    p = read_table(spark, root, "positions")
    if user_id is not None:
        p = p.where(F.col("user_id") == user_id)
    t = F.upper(F.trim("ticker"))
    cost = F.coalesce(F.format_string("%.2f", F.col("pru")), F.lit("N/A"))
    line = F.format_string("%s: %s shares at unit cost %s %s", t, F.col("quantity").cast("string"), cost,
                           F.coalesce(F.col("currency"), F.lit("")))
    x = p.select("user_id", "position_id", t.alias("t"), F.rtrim(line).alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(F.struct("t", "position_id", "line"))), lambda s: s["line"])
    return x.groupBy("user_id").agg(F.sort_array(F.collect_set("t")).alias("tickers"),
                                    F.count(F.lit(1)).alias("n_positions"), lines.alias("lines"))


def latest_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    f = read_table(spark, root, "fundamentals").withColumn("period", F.lower("period_type")) \
        .where(F.col("period").isin("annual", "quarterly"))
    best = F.max(F.struct("fiscal_date_ending", "revenue", "net_income", "eps")).alias("b")
    return f.groupBy("symbol", "period").agg(best).select(
        "symbol", "period", "b.fiscal_date_ending", "b.revenue", "b.net_income", "b.eps")


def index_stats(spark: SparkSession, root: str) -> DataFrame:
    news = _news(spark, root).select(F.lit("news").alias("collection"), F.lit(None).cast("string").alias("series_id"))
    macro = macro_documents(spark, root).select("collection", "series_id")
    fund = (read_table(spark, root, "fundamentals").where(F.col("symbol").isNotNull())
            .select("symbol", F.lower("period_type").alias("p"), "fiscal_date_ending").distinct()
            .select(F.lit("fundamentals").alias("collection"), F.lit(None).cast("string").alias("series_id")))
    return D.index_stats(news.unionByName(macro).unionByName(fund))


def _vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The words that name a reported figure or a macro series, with their collection."""
    figures = spark.createDataFrame([("fundamentals", label) for _, label, _ in D.FUNDAMENTAL_FIGURES], "collection string, name string")
    series = read_table(spark, root, "macro_obs").select(F.lit("macro").alias("collection"), F.explode(F.array("name", "category")).alias("name"))
    return routing.collection_vocabulary(figures.unionByName(series.distinct()))


def _documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the three collections: doc_id, text, ticker, doc_date, collection and series_id."""
    none = F.lit(None).cast("string")
    news = _news(spark, root).select("doc_id", "text", F.nullif("ticker", F.lit("UNKNOWN")).alias("ticker"), F.col("published_at").cast("date").alias("doc_date"),
                                     F.lit("news").alias("collection"), none.alias("series_id"))
    fund = D.fundamentals_documents(read_table(spark, root, "fundamentals")).select(
        "doc_id", "text", F.col("symbol").alias("ticker"), F.col("fiscal_date_ending").alias("doc_date"), "collection", none.alias("series_id"))
    macro = D.macro_documents(D.latest_vintage(read_table(spark, root, "macro_obs"))).select(
        "doc_id", "text", none.alias("ticker"), F.col("obs_date").alias("doc_date"), "collection", "series_id")
    return news.unionByName(fund).unionByName(macro)


def question_evidence_selection(spark: SparkSession, root: str, size: int = 5, recent_from: str = "2020-01-01") -> DataFrame:
    """The documents that a question's answer should rest on: recent, fair to each asset it names, and varied.

    Macro questions get the best document of each series, comparisons a share for every
    ticker and the best others, and the rest simply the best; for questions about earnings,
    figures from before ``recent_from`` come last.
    """
    questions = _questions(spark, root)
    named = _question_symbols(spark, root).groupBy("question_id").agg(F.sort_array(F.collect_set("ticker")).alias("tickers"))
    questions = questions.join(named, "question_id", "left").withColumn("tickers", F.coalesce("tickers", F.array().cast("array<string>")))
    topics = routing.words_of("text")
    vocabulary = _vocabulary(spark, root)
    about = (questions.select("question_id", F.explode(topics).alias("word")).join(vocabulary, "word")
             .groupBy("question_id").agg(F.collect_set("collection").alias("about")))
    results = F.arrays_overlap(topics, F.array(*map(F.lit, ("earnings", "results", "résultats", "bénéfices"))))
    kind = (F.when((F.size("tickers") == 0) & F.array_contains("about", "macro"), "macro")
            .when(F.size("tickers") >= 2, "comparison")
            .when(results | F.array_contains("about", "fundamentals"), "earnings").otherwise("other"))
    kinds = questions.join(about, "question_id", "left").select("question_id", "tickers", kind.alias("kind"))
    docs = saved(_documents(spark, root), "documents")
    late = F.coalesce((F.col("collection") == "fundamentals") & (F.col("doc_date") < F.lit(recent_from).cast("date")), F.lit(False))
    age = F.when(late, "late").otherwise("timely")
    labels = F.array_compact(F.array(age, F.concat(F.lit("on "), F.substring_index("ticker", ".", 1))))
    among = docs.select("doc_id", labels.alias("labels"), F.coalesce("series_id", "collection").alias("series"))
    # Every list of documents that the quotas below can draw on has a search of its own.
    everything = F.array(F.lit(None).cast("array<string>"))
    lists = (F.when(F.col("kind") == "comparison", F.concat(everything, F.transform("tickers", lambda t: F.array(F.concat(F.lit("on "), t)))))
             .when(F.col("kind") == "earnings", F.array(F.array(F.lit("late")), F.array(F.lit("timely")))).otherwise(everything))
    asked = questions.select("question_id", "text").join(kinds, "question_id").select("question_id", "text", "kind", F.explode(lists).alias("wanted"))
    asked = asked.withColumn("search", F.struct("question_id", "wanted"))
    index, most = RT.bm25_index(docs.select("doc_id", "text")), 3 * size + 3
    varied = RT.bm25_search(asked.where("kind = 'macro'"), index, most, qid="search", among=among, once_per="series", positive=False)
    best = RT.bm25_search(asked.where("kind != 'macro'"), index, most, qid="search", among=among, wanted="wanted", positive=False)
    scores = varied.unionByName(best).select("search.question_id", "doc_id", "score").dropDuplicates(["question_id", "doc_id"])
    found = scores.join(kinds, "question_id").join(docs.drop("text"), "doc_id")
    own = F.get(F.filter("tickers", lambda t: (F.col("ticker") == t) | (F.substring_index("ticker", ".", 1) == t)), F.lit(0))
    found = found.withColumn("group", F.when(F.col("kind") == "macro", F.coalesce("series_id", "collection")).when(F.col("kind") == "comparison", own))
    found = found.withColumn("late", (F.col("kind") == "earnings") & late)
    comparison = F.col("kind") == "comparison"
    quota = F.when(comparison, F.greatest(F.lit(3), F.floor(size / F.size("tickers")) + 1)).otherwise(1)
    total = F.when(F.col("kind") == "macro", size).when(comparison, 2 * size).otherwise(3 * size)
    kept = select_under_quotas(found, "question_id", "group", [F.col("late"), F.col("score").desc(), F.col("doc_id")], quota, total, comparison, most)
    return kept.select("question_id", "kind", "rank", "doc_id", "collection", "ticker", "series_id", "doc_date", "score")


def question_answering_retrieval(spark: SparkSession, root: str, k: int = 5, fused_k: int = 30,
                                 search_k: int = 15) -> DataFrame:
    """Whole retrieval job for a table of questions.

    Each question is routed to collections (news, fundamentals, macro) by its words and
    tickers, expanded into sub-queries per ticker, searched there by BM25 (statistics per
    collection) and by embedding distance, fused by reciprocal rank, merged over
    sub-queries, reranked by query-term overlap (top ``k``), enriched with a 30-day price
    summary of its tickers, and assembled into numbered context blocks with whole texts.
    """
    from quantfold.operators import bars as B
    from quantfold.operators.stats import price_summary
    q = read_table(spark, root, "questions").select("question_id", "text")
    q = q.withColumn("tickers", capital_runs("text", 2, 5))
    routed = routing.route_questions(q, _vocabulary(spark, root)).cache()
    subs = routing.expand_questions(routed).withColumn(
        "sub_key", F.col("question_id") * 1000 + F.col("sub_id")).cache()
    docs = _documents(spark, root).drop("series_id").cache()
    sub_q = subs.select(F.col("sub_key").alias("question_id"), F.col("sub_text").alias("text"), "collections")
    sparse = dense = None
    for coll in ("news", "fundamentals", "macro"):
        asked, there = sub_q.where(F.array_contains("collections", coll)).drop("collections"), docs.where(F.col("collection") == coll)
        part = RT.bm25_search(asked, RT.bm25_index(there), search_k)
        sparse = part if sparse is None else sparse.unionByName(part)
        emb_docs = RT.hashed_embeddings(there).select("doc_id", F.col("embedding").alias("vec"))
        emb_q = RT.hashed_embeddings(asked).select("question_id", F.col("embedding").alias("vec"))
        part = RT.blocked_top_k(emb_q, emb_docs, search_k, "cosine", q_id="question_id", i_id="doc_id").select("question_id", "doc_id", "rank")
        dense = part if dense is None else dense.unionByName(part)
    fused = RT.reciprocal_rank_fusion([dense, sparse.select("question_id", "doc_id", "rank")], 60, fused_k)
    hits = (fused.withColumnRenamed("question_id", "sub_key")
            .join(subs.select("sub_key", "question_id"), "sub_key")
            .join(docs.select("doc_id", "collection", "ticker", "doc_date", "text"), "doc_id"))
    merged = hits.groupBy("question_id", "doc_id").agg(
        F.max("fused").alias("fused"), F.first("collection").alias("collection"), F.first("ticker").alias("ticker"),
        F.first("doc_date").alias("doc_date"), F.first("text").alias("doc_text"))
    qterms = routed.select("question_id", F.array_distinct(tokenize("text")).alias("_qt"))
    scored = merged.join(qterms, "question_id").withColumn(
        "rerank", F.size(F.array_intersect("_qt", F.array_distinct(tokenize("doc_text"))))
        / F.greatest(F.size("_qt"), F.lit(1)))
    w = Window.partitionBy("question_id").orderBy(F.desc("rerank"), F.desc("fused"), "doc_id")
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    block = F.format_string("[%d] (%s, %s, %s) %s", F.col("rank"), F.col("collection"),
                            F.coalesce(F.col("ticker"), F.lit("-")),
                            F.coalesce(F.col("doc_date").cast("string"), F.lit("undated")),
                            F.regexp_replace("doc_text", r"\s+", " "))
    ctx = top.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", block.alias("b")))),
                                 lambda s: s["b"]), "\n").alias("context"))
    latest = B.latest_bars(read_table(spark, root, "price_bars"))
    as_of = latest.agg(F.max("trade_date")).first()[0]
    summary = price_summary(latest, as_of, 30)
    priced = (routed.select("question_id", F.posexplode("tickers").alias("pos", "symbol"))
              .join(summary, "symbol")
              .select("question_id", "pos", F.format_string("%s: last close %.2f, 30-day change %.2f%%",
                                                            "symbol", "latest_close",
                                                            F.coalesce("change_pct", F.lit(0.0))).alias("line")))
    prices = priced.groupBy("question_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "line"))), lambda s: s["line"]),
                     "\n").alias("price_context"))
    return (routed.select("question_id", "topics", "tickers", "collections")
                  .join(ctx, "question_id", "left").join(prices, "question_id", "left")
                  .withColumn("n_sources", F.coalesce("n_sources", F.lit(0)).cast("int"))
                  .withColumn("context", F.coalesce("context", F.lit("No relevant documents were found."))))


def strategy_report(hits: DataFrame, strategy: str = "strategy", qid: str = "question_id",
                    score: str = "score") -> DataFrame:
    """Per strategy, the average over questions of each question's mean score, hit count
    and top score; questions with no hits are excluded."""
    per_q = hits.groupBy(strategy, qid).agg(F.avg(score).alias("_mean"), F.count(F.lit(1)).alias("_n"),
                                            F.max(score).alias("_top"))
    return per_q.groupBy(strategy).agg(F.count(F.lit(1)).alias("n_questions"), F.avg("_mean").alias("mean_score"),
                                       F.avg("_n").alias("mean_hits"), F.avg("_top").alias("mean_top_score"))


def retrieval_report(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Compare keyword (BM25), vector (1 - cosine distance) and fused (reciprocal rank)
    retrieval of news documents over the question table."""
    q = _questions(spark, root)
    docs = _news(spark, root).cache()
    sparse = RT.bm25_search(q, RT.bm25_index(docs), k).cache()
    dense = (RT.blocked_top_k(RT.hashed_embeddings(q).select("question_id", F.col("embedding").alias("vec")),
                              RT.hashed_embeddings(docs).select("doc_id", F.col("embedding").alias("vec")),
                              k, "cosine", q_id="question_id", i_id="doc_id")).cache()
    fused = RT.reciprocal_rank_fusion([dense, sparse], 60, 2 * k)
    hits = (sparse.select(F.lit("keyword").alias("strategy"), "question_id", "score")
            .unionByName(dense.select(F.lit("vector").alias("strategy"), "question_id",
                                      (1 - F.col("dist")).alias("score")))
            .unionByName(fused.select(F.lit("hybrid").alias("strategy"), "question_id",
                                      F.col("fused").alias("score"))))
    return strategy_report(hits)


def answer_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary of stored answers: count, mean sources, mean sources whose article names a
    ticker, mean answer length in characters, and how many answers of each confidence."""
    a = read_table(spark, root, "model_answers").select("answer_id", "response", "source_ids")
    arts = read_table(spark, root, "articles").select("article_id", "ticker")
    sids = a.select("answer_id", F.explode("source_ids").alias("sid")).withColumn(
        "article_id", F.regexp_extract("sid", r"^news_(\d+)$", 1).try_cast("long"))
    tick = F.trim(F.col("ticker"))
    verified = (sids.join(arts, "article_id", "left")
                .groupBy("answer_id").agg(F.count_if(tick.isNotNull() & (tick != "") & (tick != "N/A"))
                                          .alias("n_verified")))
    per = (a.join(verified, "answer_id", "left").join(_citations(a).select("answer_id", "confidence"), "answer_id")
           .select("answer_id", F.coalesce(F.size("source_ids"), F.lit(0)).alias("n_sources"),
                   F.coalesce("n_verified", F.lit(0)).alias("n_verified"),
                   F.length(F.coalesce("response", F.lit(""))).alias("n_chars"),
                   "confidence"))
    return per.agg(F.count(F.lit(1)).alias("n_answers"), F.avg("n_sources").alias("mean_sources"),
                   F.avg("n_verified").alias("mean_verified_sources"), F.avg("n_chars").alias("mean_answer_chars"),
                   F.count_if(F.col("confidence") == "high").alias("n_high"),
                   F.count_if(F.col("confidence") == "medium").alias("n_medium"),
                   F.count_if(F.col("confidence") == "low").alias("n_low"))


def _question_symbols(spark: SparkSession, root: str) -> DataFrame:
    """(question_id, ticker, symbol): tickers named in a question that belong to a listed
    security, written in full or without the exchange suffix."""
    listed = read_table(spark, root, "securities").select(
        "symbol", F.explode(F.array_distinct(F.array("symbol", F.substring_index("symbol", ".", 1)))).alias("ticker"))
    named = question_tickers(spark, root).select("question_id", F.explode("tickers").alias("ticker"))
    return named.join(listed, "ticker").select("question_id", "ticker", "symbol").distinct()


def filtered_news_search(spark: SparkSession, root: str, date_from: str = "2020-01-01", k: int = 15) -> DataFrame:
    """The best news for each question among documents about its tickers, from ``date_from`` (UTC) on.

    The filters apply before the cut to ``k``, and scores still rest on the whole collection.
    A question that names no listed ticker searches all documents.
    """
    docs = _news(spark, root)
    recent = docs.where(F.col("published_at") >= F.lit(date_from).cast("timestamp_ntz")).select(
        "doc_id", "ticker", "published_at")
    wanted = _question_symbols(spark, root).groupBy("question_id").agg(F.sort_array(F.collect_set("ticker")).alias("wanted"))
    questions = _questions(spark, root).join(wanted, "question_id", "left")
    # A ticker answers to its own name and to what stands before each of its dots.
    parts = F.split("ticker", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "."))
    hits = RT.bm25_search(questions, RT.bm25_index(docs), k, among=recent.withColumn("labels", names), wanted="wanted")
    return hits.join(recent, "doc_id").select("question_id", "rank", "doc_id", "ticker", "published_at", "score")


def conversation_history(spark: SparkSession, root: str, n_turns: int = 6) -> DataFrame:
    """The last ``n_turns`` turns of a user's conversation before each question, oldest first.

    Of several answers to an earlier question, the latest given before the new question
    counts. Every earlier question is a turn, so at most ``n_turns`` of them are looked at.
    """
    q = read_table(spark, root, "questions").select("question_id", "user_id", "asked_at", "text")
    order = Window.partitionBy("user_id").orderBy("asked_at", "question_id")
    earlier = F.collect_list(F.struct(F.col("question_id").alias("earlier_id"), F.col("text").alias("earlier_text")))
    q = q.select("question_id", "user_id", "asked_at", earlier.over(order.rowsBetween(-n_turns, -1)).alias("earlier"))
    pairs = q.select("question_id", "asked_at", F.posexplode("earlier").alias("place", "e")).select(
        "question_id", "asked_at", "place", "e.*")
    answers = read_table(spark, root, "model_answers").select(
        F.col("question_id").alias("earlier_id"), "answer_id", "created_at", "response")
    given = pairs.join(answers, "earlier_id").where(F.col("created_at") < F.col("asked_at"))
    latest = given.groupBy("question_id", "place").agg(
        F.max_by("response", F.struct("created_at", "answer_id")).alias("response"))
    said = F.array_compact(F.array(F.concat(F.lit("User: "), F.coalesce("earlier_text", F.lit(""))),
                                   F.concat(F.lit("Assistant: "), F.col("response"))))
    turns = pairs.join(latest, ["question_id", "place"], "left").groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("place", said.alias("said")))).alias("t"))
    spoken = F.flatten(F.transform("t", lambda t: t["said"]))
    last = F.when(F.size(spoken) > n_turns, F.slice(spoken, -n_turns, n_turns)).otherwise(spoken)
    out = q.select("question_id", "user_id").join(turns.select("question_id", last.alias("turns")), "question_id", "left")
    out = out.withColumn("turns", F.coalesce("turns", F.array().cast("array<string>")))
    return out.select("question_id", "user_id", F.size("turns").alias("n_turns"), "turns")


def ticker_signals(spark: SparkSession, root: str) -> DataFrame:
    """What the latest stored answer about each listed security advises, how sure it is, and
    how many news documents there are on it."""
    answers = read_table(spark, root, "model_answers")
    about = _question_symbols(spark, root).select("question_id", "symbol").distinct()
    latest = answers.select("question_id", "answer_id", "created_at").join(about, "question_id").groupBy("symbol").agg(
        F.max(F.struct("created_at", "answer_id")).alias("a")).select("symbol", "a.answer_id")
    chosen = answers.join(latest.select("answer_id").distinct(), "answer_id", "left_semi")
    fields = _answer_fields(chosen).join(_citations(chosen), "answer_id").select(
        "answer_id", "signal", F.coalesce("stated_confidence", "confidence").alias("word"))
    news = _news(spark, root).groupBy(F.col("ticker").alias("symbol")).agg(F.count(F.lit(1)).alias("news_count"))
    out = (read_table(spark, root, "securities").select("symbol").join(latest, "symbol", "left")
           .join(fields, "answer_id", "left").join(news, "symbol", "left"))
    sure = (F.when(F.col("answer_id").isNull(), 0.0).when(F.col("word") == "high", 0.9)
            .when(F.col("word") == "medium", 0.6).otherwise(0.3))
    return out.select("symbol", "answer_id", F.coalesce("signal", F.lit("neutral")).alias("signal"),
                      sure.alias("confidence"), F.coalesce("news_count", F.lit(0)).cast("long").alias("news_count"))


def news_sentiment_returns(spark: SparkSession, root: str) -> DataFrame:
    """Mean return over the next day and week after news of each tone, per symbol and for all ('*')."""
    articles = read_table(spark, root, "articles")
    tone = F.lower(F.trim("sentiment_final"))
    tones = articles.groupBy("article_id").agg(F.coalesce(F.min(F.when(tone != "", tone)), F.lit("none")).alias("sentiment"))
    news = D.news_documents(articles).where("published_at IS NOT NULL").select("article_id", F.col("ticker").alias("symbol"), F.to_date("published_at").alias("day"))
    closes = B.finite_closes(B.daily_closes(read_table(spark, root, "price_bars")))
    found = news.join(tones, "article_id").join(returns_after(closes, [1, 5]), ["symbol", "day"])
    sums = found.groupBy("symbol", "sentiment").agg(F.count(F.lit(1)).alias("n_news"), *[f(f"return_{h}").alias(f"{n}_{h}") for h in (1, 5) for n, f in (("sum", F.sum), ("n", F.count))])
    both = sums.withColumn("symbol", F.explode(F.array("symbol", F.lit("*"))))
    means = [F.try_divide(F.sum(f"sum_{h}"), F.sum(f"n_{h}")).alias(f"mean_return_{h}") for h in (1, 5)]
    return both.groupBy("symbol", "sentiment").agg(F.sum("n_news").alias("n_news"), *means)
