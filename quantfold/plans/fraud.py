"""Card-fraud batch jobs: profiles, rule-score evaluation, splits and rebalancing,
neighbour graph, anomaly models, supervised models and the whole training job."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators import anomaly as A
from quantfold.operators import evaluate as E
from quantfold.operators.graph import neighbourhood_means
from quantfold.operators.ordering import numbered, position
from quantfold.operators.quantiles import exact_quantiles
from quantfold.operators.retrieval import blocked_top_k
from quantfold.operators.stats import equal_width_histogram
from quantfold.session import saved, scratch_path
from quantfold.sources.lasting import write_lasting
from quantfold.sources.tables import V_COLUMNS, read_table

FEATURES = V_COLUMNS + ["amount"]
COSTS = [("a", 1.0, 200.0), ("b", 10.0, 500.0)]


def unique_txns(spark: SparkSession, root: str) -> DataFrame:
    """One row per txn_id (re-deliveries are exact copies)."""
    return read_table(spark, root, "card_txns").dropDuplicates(["txn_id"])


def complete_txns(spark: SparkSession, root: str) -> DataFrame:
    return unique_txns(spark, root).dropna(subset=FEATURES)


def rule_scored(spark: SparkSession, root: str, threshold: float = 2.5) -> DataFrame:
    """Complete transactions with the fixed rule score -v14 and its alert at ``threshold``."""
    t = complete_txns(spark, root)
    return t.withColumn("score", -F.col("v14")).withColumn("pred", (F.col("score") > threshold).cast("int"))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.classification_metrics(rule_scored(spark, root))


def roc_auc_ks(spark: SparkSession, root: str) -> DataFrame:
    return E.roc_auc_ks(rule_scored(spark, root))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return E.average_precision(rule_scored(spark, root))


def error_cost(spark: SparkSession, root: str) -> DataFrame:
    return E.error_cost(rule_scored(spark, root), COSTS)


def focal_loss(spark: SparkSession, root: str) -> DataFrame:
    t = complete_txns(spark, root).withColumn("logit", -F.col("v14") - 2.5)
    return E.focal_loss(t).select(F.col("n").cast("long"), "loss")


def fraud_class_profile(spark: SparkSession, root: str) -> DataFrame:
    t = unique_txns(spark, root)
    total = t.count()
    cls = t.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean_amount")) \
        .select(F.lit("class").alias("level"), F.col("label").cast("string").alias("group"), "n",
                (F.col("n") / total).alias("share"), "mean_amount", F.col("label").cast("double").alias("fraud_rate"))
    mer = t.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean_amount"),
                                       F.avg("label").alias("fraud_rate")) \
        .select(F.lit("merchant").alias("level"), F.col("merchant_id").cast("string").alias("group"), "n",
                (F.col("n") / total).alias("share"), "mean_amount", "fraud_rate")
    return cls.unionByName(mer)


def amount_histogram_by_class(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    h = equal_width_histogram(unique_txns(spark, root), ["label"], "amount", bins)
    return h.select(F.col("label").cast("int"), "bin", "lower", "upper", "count")


def stratified_split(df: DataFrame, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Per label, the first round(train * n) rows in hash order of (txn_id, seed) are train.

    Positions come from bucketed ordering, so the most common label is not sorted in
    one task.
    """
    x = df.withColumn("_h", F.xxhash64(F.col("txn_id"), F.lit(seed)))
    x = position(x, ["_h", "txn_id"], ["label"], out="_pos")
    n = x.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    x = x.join(n, "label")
    return x.withColumn("split", F.when(F.col("_pos") < F.round(F.col("_n") * train), "train").otherwise("test")) \
        .drop("_h", "_pos", "_n")


def standardise(df: DataFrame, features: list[str], fit_on: DataFrame) -> DataFrame:
    """z = (x - mean)/population std with statistics of ``fit_on`` (scale 1 when std is 0)."""
    row = fit_on.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    out = df
    for c in features:
        sd = row[f"s_{c}"] or 0.0
        out = out.withColumn(f"{c}_z", (F.col(c) - F.lit(row[f"m_{c}"])) / F.lit(sd if sd > 0 else 1.0))
    return out


def split_scaled(spark: SparkSession, root: str) -> DataFrame:
    s = stratified_split(complete_txns(spark, root)).cache()
    return standardise(s, FEATURES, s.where(F.col("split") == "train"))


def stratified_split_scale(spark: SparkSession, root: str) -> DataFrame:
    return split_scaled(spark, root).select("txn_id", "label", "split", "amount_z", "v14_z")


def rebalanced_train(train: DataFrame, ratio: float = 0.1, keep: float = 2.0, seed: int = 42) -> DataFrame:
    """SMOTE the minority class up to ``ratio`` x majority, then cut the majority to
    ``keep`` x the minority count at random (hash order)."""
    fraud = train.where(F.col("label") == 1)
    normal = train.where(F.col("label") == 0)
    n_f, n_n = fraud.count(), normal.count()
    n_new = max(0, int(round(ratio * n_n)) - n_f)
    syn = A.smote(fraud, FEATURES, n_new, 5, seed)
    n_keep = int(keep * (n_f + n_new))
    ranked = position(normal.withColumn("_h", F.xxhash64(F.lit(seed), F.col("txn_id"))), ["_h", "txn_id"], out="_p")
    kept = ranked.where(F.col("_p") < n_keep).drop("_h", "_p")
    orig = fraud.unionByName(kept).select(F.concat(F.lit("orig_"), F.col("txn_id").cast("string")).alias("row_id"),
                                          F.col("label").cast("int"), F.lit(False).alias("synthetic"), *FEATURES)
    new = syn.select("row_id", F.lit(1).alias("label"), F.lit(True).alias("synthetic"), *FEATURES)
    return orig.unionByName(new)


def class_rebalance(spark: SparkSession, root: str) -> DataFrame:
    train = stratified_split(complete_txns(spark, root)).where(F.col("split") == "train")
    return rebalanced_train(train).select("row_id", "label", "synthetic", "amount", "v14")


def txn_knn_graph(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Each transaction linked to its ``k`` nearest other transactions, in both directions."""
    t = complete_txns(spark, root).select(F.col("txn_id"), F.array(*V_COLUMNS).alias("vec"))
    nn = blocked_top_k(t.select(F.col("txn_id").alias("qid"), "vec"), t.select(F.col("txn_id").alias("iid"), "vec"),
                       k, "euclidean", exclude_self=True)
    fwd = nn.select(F.col("qid").alias("src"), F.col("iid").alias("dst"), F.col("dist").alias("distance"))
    back = nn.select(F.col("iid").alias("src"), F.col("qid").alias("dst"), F.col("dist").alias("distance"))
    return fwd.unionAll(back)


def quantile(df: DataFrame, column: str, p: float) -> float | None:
    return exact_quantiles(df, [column], [p])[column][0]


def fraud_share(df: DataFrame) -> float:
    return float(df.agg(F.avg("label")).first()[0] or 0.0)


def local_outlier_factor(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    t = complete_txns(spark, root).cache()
    lof = A.local_outlier_factor(t, t.where(F.col("label") == 0), V_COLUMNS, k)
    cut = quantile(lof, "lof", 1 - fraud_share(t))
    return lof.withColumn("flag", F.col("lof") > F.lit(cut))


def isolation_forest_scores(spark: SparkSession, root: str, n_trees: int = 200) -> DataFrame:
    t = complete_txns(spark, root).cache()
    trees, size = A.fit_isolation_forest(t.where(F.col("label") == 0), FEATURES, n_trees)
    s = A.isolation_scores(t, trees, size, FEATURES).cache()
    cut = quantile(s, "score", 1 - fraud_share(t))
    return s.withColumn("flag", F.col("score") > F.lit(cut))


def reconstruction_error_flags(spark: SparkSession, root: str, k: int = 4, q: float = 0.95) -> DataFrame:
    t = complete_txns(spark, root).cache()
    normal = t.where(F.col("label") == 0)
    err = A.pca_reconstruction(t, normal, FEATURES, k).join(t.select("txn_id", "label"), "txn_id").cache()
    cut = quantile(err.where(F.col("label") == 0), "error", q)
    return err.select("txn_id", "error", (F.col("error") > F.lit(cut)).alias("flag"))


def with_class_weights(df: DataFrame) -> DataFrame:
    """Balanced weights n / (2 n_class)."""
    counts = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    n = sum(counts.values())
    w = F.lit(None).cast("double")
    for lab, c in counts.items():
        w = F.when(F.col("label") == lab, F.lit(n / (2.0 * c))).otherwise(w)
    return df.withColumn("weight", w)


def supervised_models(seed: int = 42) -> dict:
    asm = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return {
        "logistic": Pipeline(stages=[asm, LogisticRegression(labelCol="label", weightCol="weight", maxIter=1000,
                                                             regParam=0.0, standardization=True)]),
        "forest": Pipeline(stages=[asm, RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=50,
                                                               maxDepth=8, seed=seed)]),
        "boosted": Pipeline(stages=[asm, GBTClassifier(labelCol="label", weightCol="weight", maxIter=40,
                                                       maxDepth=4, stepSize=0.1, seed=seed)]),
    }


def fit_and_score(train: DataFrame, test: DataFrame) -> tuple[dict, DataFrame]:
    models, scored = {}, None
    for name, pipe in supervised_models().items():
        m = pipe.fit(with_class_weights(train))
        models[name] = m
        s = (m.transform(test).select("txn_id", "label", F.lit(name).alias("model"),
                                      vector_to_array("probability")[1].alias("score")))
        scored = s if scored is None else scored.unionByName(s)
    return models, scored.withColumn("pred", (F.col("score") >= 0.5).cast("int"))


def fraud_classifiers(spark: SparkSession, root: str) -> DataFrame:
    s = stratified_split(complete_txns(spark, root)).cache()
    _, scored = fit_and_score(s.where(F.col("split") == "train"), s.where(F.col("split") == "test"))
    return scored.select("txn_id", "model", "label", "score", "pred")


def leaderboard(scored: DataFrame) -> DataFrame:
    """Per model on the shared test set: AUC, KS, average precision and both costs;
    the best model by average precision (first wins ties) is marked."""
    auc = E.roc_auc_ks(scored, groups=["model"])
    ap = E.average_precision(scored, groups=["model"])
    y, p = F.col("label") == 1, F.col("pred") == 1
    cost = scored.groupBy("model").agg(F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn"))
    for name, cfp, cfn in COSTS:
        cost = cost.withColumn(f"cost_{name}", F.col("fp") * cfp + F.col("fn") * cfn)
    board = auc.join(ap, "model").join(cost, "model")
    best = board.orderBy(F.col("ap").desc_nulls_last(), "model").first()["model"]
    return board.withColumn("is_best", F.col("model") == best)


def fraud_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Scale and split, rebalance the training part, fit supervised and anomaly models,
    evaluate all on one test set, and save the best supervised model."""
    s = split_scaled(spark, root).cache()
    train, test = s.where(F.col("split") == "train"), s.where(F.col("split") == "test")
    balanced = rebalanced_train(train).withColumn("txn_id", F.lit(None).cast("long"))
    models, scored = fit_and_score(balanced, test)
    normal = train.where(F.col("label") == 0)
    trees, size = A.fit_isolation_forest(normal, FEATURES, 100)
    iso = A.isolation_scores(test, trees, size, FEATURES).join(test.select("txn_id", "label"), "txn_id")
    rec = A.pca_reconstruction(test, normal, FEATURES, 4).join(test.select("txn_id", "label"), "txn_id")
    iso_cut = quantile(A.isolation_scores(train, trees, size, FEATURES), "score", 1 - fraud_share(train))
    rec_cut = quantile(A.pca_reconstruction(normal, normal, FEATURES, 4), "error", 0.95)
    anomaly = (iso.select("txn_id", "label", F.lit("isolation_forest").alias("model"), "score",
                          (F.col("score") > iso_cut).cast("int").alias("pred"))
               .unionByName(rec.select("txn_id", "label", F.lit("reconstruction").alias("model"),
                                       F.col("error").alias("score"), (F.col("error") > rec_cut).cast("int").alias("pred"))))
    board = leaderboard(scored.unionByName(anomaly)).cache()
    best_supervised = (board.where(F.col("model").isin(list(models))).orderBy(F.col("ap").desc_nulls_last(), "model")
                       .first()["model"])
    path = scratch_path(spark, "fraud_model")
    models[best_supervised].write().overwrite().save(path)
    return board.withColumn("saved_path", F.when(F.col("model") == best_supervised, F.lit(path)))


def cost_based_alerts(spark: SparkSession, root: str, alert_cost: float = 10.0, miss_cost: float = 500.0, path: str | None = None) -> DataFrame:
    """Alerts on later transactions, above the score that made errors on earlier ones cheapest.

    A logistic model learns from the first 70% of transactions in event order, the next 15%
    set the threshold, and the rest show what it costs. The model, which carries the
    threshold, and the report on the last part go to the folders ``model`` and ``report`` of
    the new folder ``path``. Missing features take the mean of the training rows.
    """
    path = path or scratch_path(spark, "cost-alerts")
    rows = numbered(unique_txns(spark, root).select("txn_id", "event_ts", "label", *FEATURES), ["event_ts", "txn_id"])
    n = rows.count()
    learnt, checked = 70 * n // 100, 15 * n // 100
    part = F.when(F.col("place") <= learnt, "train").when(F.col("place") <= learnt + checked, "validation").otherwise("test")
    rows = saved(rows.withColumn("part", part), "parts")
    filled = [f"{c}_filled" for c in FEATURES]
    pipe = Pipeline(stages=[Imputer(inputCols=FEATURES, outputCols=filled), VectorAssembler(inputCols=filled, outputCol="features"),
                            LogisticRegression(labelCol="label", weightCol="weight", regParam=0.001)])
    model = pipe.fit(with_class_weights(rows.where("part = 'train'")))
    later = model.transform(rows.where("part != 'train'"))
    scored = saved(later.select("txn_id", "part", "label", vector_to_array("probability")[1].alias("score")), "scores")
    threshold = E.cheapest_threshold(scored.where("part = 'validation'"), alert_cost, miss_cost)
    model.stages[-1].setThreshold(threshold)
    model.save(f"{path}/model")
    out = scored.withColumn("threshold", F.lit(threshold)).withColumn("alert", F.col("score") > threshold)
    counts = E.confusion(out.where("part = 'test'"), pred="alert")
    write_lasting(counts.withColumn("cost", F.col("fp") * alert_cost + F.col("fn") * miss_cost), f"{path}/report", whole=True)
    return out.select("txn_id", "part", "label", "score", "threshold", "alert")


def graph_fraud_model(spark: SparkSession, root: str, k: int = 4, path: str | None = None) -> DataFrame:
    """Fraud scores from each transaction together with the transactions most like it.

    Within the training and the test part, every row is linked to its ``k`` nearest others,
    both ways. A logistic model sees a row's own standardised features, their means over its
    links, and the means of those means, so it learns how much each distance counts. The model
    and its report on the test part go to the folders ``model`` and ``report`` of the new
    folder ``path``.
    """
    path = path or scratch_path(spark, "graph-fraud")
    scaled = [F.col(f"{c}_z").alias(c) for c in FEATURES]
    rows = split_scaled(spark, root).select("txn_id", "label", "split", F.array(*V_COLUMNS).alias("vec"), F.array(*scaled).alias("own"))
    rows = saved(rows, "graph-rows")
    near = None
    for part in ("train", "test"):
        vectors = rows.where(F.col("split") == part)
        found = blocked_top_k(vectors.select(F.col("txn_id").alias("qid"), "vec"), vectors.select(F.col("txn_id").alias("iid"), "vec"), k, "euclidean", exclude_self=True)
        near = found if near is None else near.unionByName(found)
    near = saved(near, "neighbours")
    links = near.select(F.col("qid").alias("src"), F.col("iid").alias("dst"))
    links = links.union(links.select("dst", "src")).distinct()
    once = neighbourhood_means(rows.select(F.col("txn_id").alias("node"), F.col("own").alias("value")), links)
    twice = neighbourhood_means(saved(once, "first-hop"), links)
    seen = rows.drop("vec").join(once.toDF("txn_id", "once"), "txn_id", "left").join(twice.toDF("txn_id", "twice"), "txn_id", "left")
    nothing = F.array_repeat(F.lit(0.0), len(FEATURES))
    features = array_to_vector(F.concat("own", F.coalesce("once", nothing), F.coalesce("twice", nothing)))
    seen = saved(seen.select("txn_id", "label", "split", features.alias("features")), "graph-features")
    train = seen.where("split = 'train'")
    frauds, normal = train.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    weighted = train.withColumn("weight", F.when(F.col("label") == 1, normal / max(frauds, 1)).otherwise(1.0))
    model = LogisticRegression(labelCol="label", weightCol="weight", regParam=0.001).fit(weighted)
    model.save(f"{path}/model")
    lists = near.groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("rank", "iid"))).alias("near")).select(F.col("qid").alias("txn_id"), F.col("near.iid").alias("neighbours"))
    out = model.transform(seen).withColumn("score", vector_to_array("probability")[1]).join(lists, "txn_id", "left")
    out = saved(out.select("txn_id", "split", "label", F.coalesce("neighbours", F.array().cast("array<long>")).alias("neighbours"), "score", (F.col("score") > 0.5).alias("alert")), "graph-scores")
    test = out.where("split = 'test'")
    precision = E.average_precision(test).first()
    costs = [(F.col("fp") * alert + F.col("fn") * miss).alias(f"cost_{name}") for name, alert, miss in COSTS]
    report = E.confusion(test, pred="alert").select("*", *costs, F.lit(precision and precision["ap"]).cast("double").alias("average_precision"))
    write_lasting(report, f"{path}/report", whole=True)
    return out
