"""Credit jobs: loan preparation, imputation and encoding, sensitive groups, rule-based
risk bands, fairness audit, counterfactual steps, explanation agreement and the
feature summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators import credit as C
from quantfold.operators import evaluate as E
from quantfold.operators.ordering import position
from quantfold.operators.quantiles import exact_quantiles
from quantfold.operators.stats import describe_columns
from quantfold.session import saved, scratch_path
from quantfold.sources.lasting import write_lasting
from quantfold.sources.tables import SCHEMAS, read_table, require_columns, table_path

CATEGORICAL = ["grade", "home_ownership", "verification_status", "purpose", "emp_length"]
NUMERIC = [f.name for f in SCHEMAS["loans"].fields if f.dataType.typeName() == "double"]


# Without these columns a loan can't be labelled, dated or described.
REQUIRED = ["loan_id", "issue_d", "loan_status", "loan_amnt", "term", "int_rate", "revol_util", "emp_length",
            "applicant_age"]


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    # The declared schema would read an absent column as nulls, so the file's own is checked.
    require_columns(spark.read.parquet(table_path(root, "loans")), REQUIRED)
    return C.prepare_loans(read_table(spark, root, "loans"))


def loan_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Prepared loans; the train (issued before 2019) and test parts are also written out."""
    prep = _prepared(spark, root).cache()
    out = scratch_path(spark, "loan_splits")
    prep.withColumn("split", F.when(C.train_mask(), "train").otherwise("test")) \
        .write.mode("overwrite").partitionBy("split").parquet(out)
    return prep.select("loan_id", "label", "term_months", "int_rate_pct", "revol_util_pct", "emp_years",
                       "amount_per_month", "young", "long_term")


def fitted_preprocessing(prep: DataFrame, numeric: list[str] = NUMERIC, categorical: list[str] = CATEGORICAL):
    train = prep.where(C.train_mask())
    medians = C.fit_medians(train, numeric)
    modes = C.fit_modes(train, categorical)
    dictionary = C.category_dictionary(C.impute(train, {}, modes), categorical)
    return medians, modes, dictionary


def impute_encode(spark: SparkSession, root: str) -> DataFrame:
    prep = _prepared(spark, root)
    medians, modes, dictionary = fitted_preprocessing(prep)
    filled = C.impute(prep, medians, modes)
    enc = C.ordinal_encode(filled, dictionary, ["purpose", "emp_length"])
    return enc.select("loan_id", "annual_inc", "dti", "purpose_code", "emp_length_code")


def _groups(prep: DataFrame) -> DataFrame:
    median = exact_quantiles(prep, ["annual_inc"], [0.5])["annual_inc"][0]
    return C.sensitive_groups(prep, median)


def sensitive_groups(spark: SparkSession, root: str) -> DataFrame:
    return _groups(_prepared(spark, root)).select("loan_id", "attribute", "grp")


def risk_band(spark: SparkSession, root: str) -> DataFrame:
    prep = _prepared(spark, root).withColumn("score", C.rate_score())
    return prep.select("loan_id", "score", C.risk_band(F.col("score")).alias("band"))


def group_fairness_audit(spark: SparkSession, root: str) -> DataFrame:
    g = _groups(_prepared(spark, root)).withColumn("score", C.rate_score()).where(F.col("score").isNotNull())
    g = g.withColumn("pred", (F.col("score") >= 0.5).cast("int"))
    rates = E.group_rates(g, ["attribute", "grp"], "label", "pred", "score")
    out = E.fairness_audit(rates)
    return out.select("attribute", "grp", F.col("n").cast("long"), "default_rate", "pred_rate", "tpr", "fpr", "auc",
                      "di", "di_pass", "eo_gap")


CF_FEATURES = ["dti", "annual_inc", "int_rate_pct"]


def linear_default_log_odds(x: dict) -> F.Column:
    """Log-odds of default under the stand-in linear score."""
    return 0.08 * x["dti"] - 0.00002 * x["annual_inc"] + 0.1 * x["int_rate_pct"] - 2


def linear_default_score(x: dict) -> F.Column:
    return C.logistic(linear_default_log_odds(x))


def score_counterfactuals(spark: SparkSession, root: str) -> DataFrame:
    prep = _prepared(spark, root)
    train = prep.where(C.train_mask())
    medians = C.fit_medians(train, CF_FEATURES)
    filled = C.impute(prep, medians)
    tr = filled.where(C.train_mask())
    row = tr.agg(*[F.stddev_pop(f).alias(f) for f in CF_FEATURES]).first()
    stds = {f: float(row[f] or 0.0) for f in CF_FEATURES}
    return C.counterfactual_steps(filled, linear_default_score, CF_FEATURES, stds)


def loan_what_if(spark: SparkSession, root: str, scenarios: dict[str, dict] | None = None,
                 score_fn=linear_default_score, features: list[str] = CF_FEATURES) -> DataFrame:
    """How each loan's default score and risk band move when some of its fields change.

    By default, each scenario sets one feature to its median over the training loans.
    """
    prep = _prepared(spark, root)
    medians = C.fit_medians(prep.where(C.train_mask()), features)
    scenarios = scenarios or {f: {f: medians[f]} for f in features}
    return C.what_if(prep, scenarios, score_fn, features, medians)


def representative_loans(spark: SparkSession, root: str, log_odds=linear_default_log_odds, features: list[str] = CF_FEATURES) -> DataFrame:
    """The riskiest, the safest and the most borderline loan, and what each feature adds to their log-odds of default.

    ``log_odds`` maps feature columns to a sum of one term for each. A feature's contribution
    is the change it makes when all others stand at their means over the training loans.
    """
    prep = _prepared(spark, root)
    filled = C.impute(prep, C.fit_medians(prep.where(C.train_mask()), features))
    means = filled.where(C.train_mask()).agg(*[F.avg(f).alias(f) for f in features]).first().asDict()
    return C.representatives(filled, log_odds, features, means)


AGREE_FEATURES = ["dti", "annual_inc", "int_rate_pct", "revol_util_pct", "loan_amnt"]
METHOD_A = [0.8, -0.5, 1.0, 0.3, 0.2]
METHOD_B = [0.7, -0.6, 0.9, 0.5, 0.1]


def explanation_agreement(spark: SparkSession, root: str) -> DataFrame:
    prep = _prepared(spark, root)
    medians = C.fit_medians(prep.where(C.train_mask()), AGREE_FEATURES)
    filled = C.impute(prep, medians)
    row = filled.where(C.train_mask()).agg(*[F.avg(f).alias(f"m_{f}") for f in AGREE_FEATURES],
                                           *[F.stddev_pop(f).alias(f"s_{f}") for f in AGREE_FEATURES]).first()
    z = {f: (F.col(f) - row[f"m_{f}"]) / (row[f"s_{f}"] if row[f"s_{f}"] else 1.0) for f in AGREE_FEATURES}
    top_a = C.top_k_features({f: z[f] * wa for f, wa in zip(AGREE_FEATURES, METHOD_A)})
    top_b = C.top_k_features({f: z[f] * wb for f, wb in zip(AGREE_FEATURES, METHOD_B)})
    x = filled.select("loan_id", (F.size(F.array_intersect(top_a, top_b)) / 3.0).alias("agreement"))
    mean = x.agg(F.avg("agreement")).first()[0]
    return x.withColumn("mean_agreement", F.lit(mean).cast("double"))


SUMMARY_COLUMNS = NUMERIC + ["applicant_age"]


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    return describe_columns(read_table(spark, root, "loans"), SUMMARY_COLUMNS)


# ---------------------------------------------------------------- models and explanations

MODEL_FEATURES = ["loan_amnt", "term_months", "int_rate_pct", "installment", "emp_years", "annual_inc", "dti",
                  "delinq_2yrs", "inq_last_6mths", "open_acc", "pub_rec", "revol_bal", "revol_util_pct",
                  "total_acc", "mort_acc", "pub_rec_bankruptcies", "fico_range_low", "amount_per_month",
                  "grade_code", "home_ownership_code", "verification_status_code", "purpose_code"]


def model_frame(prep: DataFrame) -> DataFrame:
    """Training-imputed, ordinally encoded loans with a ``features`` vector and ``split``."""
    from pyspark.ml.feature import VectorAssembler
    numeric = [c for c in MODEL_FEATURES if not c.endswith("_code")]
    cats = [c[:-5] for c in MODEL_FEATURES if c.endswith("_code")]
    train = prep.where(C.train_mask())
    medians = C.fit_medians(train, numeric)
    modes = C.fit_modes(train, cats)
    dictionary = C.category_dictionary(C.impute(train, {}, modes), cats)
    enc = C.ordinal_encode(C.impute(prep, medians, modes), dictionary, cats)
    enc = enc.withColumn("split", F.when(C.train_mask(), "train").otherwise("test"))
    enc = enc.fillna(0.0, numeric)
    return VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(enc)


def fit_boosted_trees(train: DataFrame, max_iter: int = 30, max_depth: int = 4, seed: int = 42):
    from pyspark.ml.classification import GBTClassifier
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                         seed=seed).fit(train)


def _model_frame_cached(spark: SparkSession, root: str) -> DataFrame:
    return model_frame(_prepared(spark, root)).cache()


def tree_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Exact Shapley attributions of a boosted-tree default model for every loan.

    The model is fitted on loans issued before the cutoff; every loan is explained.
    Long form: one row per loan and feature, with the base value and the model's raw
    output (the boosted margin), so ``base_value + sum(shap) == output`` per loan.
    """
    from quantfold.operators import explain as X
    data = _model_frame_cached(spark, root)
    model = fit_boosted_trees(data.where(F.col("split") == "train"))
    trees, weights = X.parse_ensemble(model.toDebugString)
    covers = X.node_covers(data.where(F.col("split") == "train"), "features", trees)
    att = X.tree_shap(data, "loan_id", "features", trees, weights, covers, len(MODEL_FEATURES))
    names = F.array(*[F.lit(n) for n in MODEL_FEATURES])
    return (att.select(F.col("id").alias("loan_id"), "base_value", "output",
                       F.posexplode(F.arrays_zip(names.alias("feature"), F.col("shap").alias("shap")))
                       .alias("pos", "a"))
               .select("loan_id", "a.feature", "a.shap", "base_value", "output"))


def loan_decision_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Default scores of the newer loans with the main reasons for each, fit to tell an applicant.

    The boosted trees are fitted on the loans issued before the cutoff. Their margin is
    half the log-odds of default.
    """
    from quantfold.operators import explain as X
    prep = _prepared(spark, root)
    data = model_frame(prep).select("loan_id", "label", "split", "features").cache()
    train, new = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    trees, weights = X.parse_ensemble(fit_boosted_trees(train).toDebugString)
    covers = X.node_covers(train, "features", trees)
    att = X.tree_shap(new, "loan_id", "features", trees, weights, covers, len(MODEL_FEATURES)).select(
        "id", (2 * F.col("base_value")).alias("base"), F.transform("shap", lambda v: 2 * v).alias("shap"))
    numeric = [c for c in MODEL_FEATURES if not c.endswith("_code")]
    good = C.fit_medians(prep.where(~C.train_mask() & (F.col("label") == 0)), numeric)
    out = X.decision_reasons(att, MODEL_FEATURES, {f: float(v) for f, v in good.items() if v is not None})
    return out.withColumnRenamed("id", "loan_id")


def _fold_models(seed: int):
    """Preparation, which learns fill values and category codes, and the two models on top of it."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier, LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    numeric = [c for c in MODEL_FEATURES if not c.endswith("_code")]
    cats = [c[:-5] for c in MODEL_FEATURES if c.endswith("_code")]
    filled, codes, flags = [f"{c}_filled" for c in numeric], [f"{c}_code" for c in cats], [f"{c}_flags" for c in cats]
    prepare = Pipeline(stages=[Imputer(strategy="median", inputCols=numeric, outputCols=filled),
                               StringIndexer(inputCols=cats, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
                               OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
                               VectorAssembler(inputCols=filled + flags, outputCol="features")])
    return prepare, {"logistic": LogisticRegression(labelCol="label", regParam=0.01),
                     "boosted": GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, seed=seed)}


def credit_cross_validation(spark: SparkSession, root: str, folds: int = 5, seed: int = 42, report: str | None = None) -> DataFrame:
    """Default scores of every loan from two models that never saw it, with the quality of each fold.

    Loans are dealt to the folds in a random order within each label. Fill values and
    category codes come from the other folds too; a category that these lack has a code of
    its own. Mean and spread of each model's quality are kept as a lasting table at
    ``report``, or at a new path.
    """
    from pyspark.ml.functions import vector_to_array
    prep = _prepared(spark, root).withColumn("_h", F.xxhash64("loan_id", F.lit(seed)))
    loans = saved(position(prep, ["_h", "loan_id"], ["label"]).withColumn("fold", (F.col("pos") % folds + 1).cast("int")), "folds")
    prepare, models = _fold_models(seed)
    scored = None
    for fold in [r["fold"] for r in loans.select("fold").distinct().orderBy("fold").collect()]:
        fitted = prepare.fit(loans.where(F.col("fold") != fold))
        data = fitted.transform(loans).select("loan_id", "fold", "label", "features").cache()
        for name, model in models.items():
            held = model.fit(data.where(F.col("fold") != fold)).transform(data.where(F.col("fold") == fold))
            part = saved(held.select(F.lit(name).alias("model"), "loan_id", "fold", "label", vector_to_array("probability")[1].alias("score")), "fold-scores")
            scored = part if scored is None else scored.unionByName(part)
        data.unpersist()
    quality = saved(E.roc_auc_ks(scored, groups=["model", "fold"]).select("model", "fold", F.col("auc").alias("fold_auc")), "fold-quality")
    spread = quality.groupBy("model").agg(F.avg("fold_auc").alias("mean_auc"), F.stddev("fold_auc").alias("std_auc"), F.min("fold_auc").alias("min_auc"), F.max("fold_auc").alias("max_auc"))
    write_lasting(spread, report or scratch_path(spark, "fold-report"), whole=True)
    return scored.join(F.broadcast(quality), ["model", "fold"]).select("model", "loan_id", "fold", "label", "score", "fold_auc")


SURROGATE_FEATURES = ["int_rate_pct", "annual_inc", "dti", "loan_amnt", "revol_util_pct", "fico_range_low",
                      "term_months", "emp_years", "installment", "open_acc"]


def local_surrogate_explanations(spark: SparkSession, root: str, samples: int = 500, top: int = 8) -> DataFrame:
    """Local linear explanations of a logistic default model for every loan.

    Quartile edges come from the training loans; each loan gets ``samples`` perturbed
    copies (quartile bin drawn per feature), all scored by one ``transform`` of the
    fitted model, and a proximity-weighted ridge per loan gives the ``top`` features'
    weights on the "same quartile as this loan" indicators.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from quantfold.operators import explain as X
    data = _model_frame_cached(spark, root)
    train = data.where(F.col("split") == "train")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=SURROGATE_FEATURES, outputCol="_v"),
        StandardScaler(inputCol="_v", outputCol="_s", withMean=True),
        LogisticRegression(featuresCol="_s", labelCol="label", maxIter=100, regParam=0.01)])
    model = pipe.fit(train)
    qs = train.agg(*[F.struct(F.min(f).alias("lo"), F.percentile_approx(f, [0.25, 0.5, 0.75], 10000).alias("q"),
                              F.max(f).alias("hi")).alias(f) for f in SURROGATE_FEATURES]).first()
    edges = {f: [qs[f]["lo"], *qs[f]["q"], qs[f]["hi"]] for f in SURROGATE_FEATURES}
    copies = X.perturb_by_quartiles(data, "loan_id", SURROGATE_FEATURES, edges, samples)
    scored = model.transform(copies).withColumn("p", vector_to_array("probability")[1])
    out = X.local_surrogates(scored, "loan_id", SURROGATE_FEATURES, "p", top)
    return out.withColumnRenamed("id", "loan_id")


def credit_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole credit job: prepare, impute and encode, split by issue date, fit logistic
    regression, random forest and boosted trees, pick the best by test AUC, explain
    the best tree model's scores and audit its fairness across sensitive groups.

    The explanation and audit tables are written beside the checkpoints; the returned
    table has one row per model with its test AUC and KS, the selection flag, the
    mean absolute attribution's top features and the worst disparate impact and
    equalised-odds gap of the selected model.
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import vector_to_array
    from quantfold.operators import explain as X
    data = _model_frame_cached(spark, root)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True).fit(train)
    n_pos = train.where(F.col("label") == 1).count()
    n_all = train.count()
    pos_w = (n_all - n_pos) / max(n_pos, 1)
    weighted = F.when(F.col("label") == 1, F.lit(pos_w)).otherwise(F.lit(1.0))
    models = {
        "logistic": LogisticRegression(featuresCol="scaled", labelCol="label", weightCol="w", maxIter=200,
                                       regParam=0.01).fit(scaler.transform(train).withColumn("w", weighted)),
        "random_forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100,
                                                maxDepth=6, seed=42).fit(train),
        "boosted_trees": fit_boosted_trees(train),
    }
    scored = {}
    for name, m in models.items():
        frame = scaler.transform(test) if name == "logistic" else test
        scored[name] = (m.transform(frame).select("loan_id", "label",
                                                  vector_to_array("probability")[1].alias("score"))
                        .withColumn("model", F.lit(name)))
    allp = scored["logistic"].unionByName(scored["random_forest"]).unionByName(scored["boosted_trees"])
    metrics = E.roc_auc_ks(allp, "score", "label", ["model"]).collect()
    auc = {r["model"]: r["auc"] for r in metrics}
    best = max(auc, key=lambda k: (auc[k] if auc[k] is not None else -1.0))
    best_tree = best if best != "logistic" else "boosted_trees"
    tm = models[best_tree]
    trees, weights = X.parse_ensemble(tm.toDebugString)
    covers = X.node_covers(train, "features", trees)
    att = X.tree_shap(test, "loan_id", "features", trees, weights, covers, len(MODEL_FEATURES))
    names = F.array(*[F.lit(n) for n in MODEL_FEATURES])
    long_att = att.select(F.col("id").alias("loan_id"),
                          F.explode(F.arrays_zip(names.alias("feature"), F.col("shap").alias("shap"))).alias("a"))
    importance = (long_att.groupBy(F.col("a.feature").alias("feature"))
                  .agg(F.avg(F.abs("a.shap")).alias("mean_abs")))
    top = [r["feature"] for r in importance.orderBy(F.desc("mean_abs"), "feature").limit(5).collect()]
    long_att.select("loan_id", "a.*").write.mode("overwrite").parquet(scratch_path(spark, "credit_attributions"))
    prep_test = _prepared(spark, root).where(~C.train_mask())
    chosen = scored[best].select("loan_id", "score")
    g = _groups(prep_test).join(chosen, "loan_id").withColumn("pred", (F.col("score") >= 0.5).cast("int"))
    audit = E.fairness_audit(E.group_rates(g, ["attribute", "grp"], "label", "pred", "score")).cache()
    audit.write.mode("overwrite").parquet(scratch_path(spark, "credit_fairness"))
    worst = audit.agg(F.min("di").alias("min_di"), F.max("eo_gap").alias("max_eo_gap")).first()
    rows = [(name, float(auc[name]) if auc[name] is not None else None,
             next((float(r["ks"]) for r in metrics if r["model"] == name and r["ks"] is not None), None),
             name == best, top if name == best_tree else [],
             worst["min_di"] if name == best else None, worst["max_eo_gap"] if name == best else None)
            for name in models]
    return spark.createDataFrame(rows, "model string, auc double, ks double, is_best boolean, "
                                       "top_features array<string>, min_disparate_impact double, "
                                       "max_eo_gap double")
