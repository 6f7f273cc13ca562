"""Census income: profile the survey, encode and scale its features, and
classify whether a person's income exceeds 50K.

Categorical columns are coded by frequency rank over all rows; numeric
features are kept as they are.  Train and test membership is a hash of the
person and a seed, and cross-validation folds are a second hash, so every
result is independent of partitioning.  Models are MLlib pipelines whose
scaler is fitted on training rows only.
"""

from __future__ import annotations

import functools
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import local_rows, run_dir
from quarry.functions.scalar import binary_label
from quarry.operators.features import hash_bucket, hash_split, index_categories, stddev_scaled
from quarry.operators.metrics import classification_metrics, confusion_matrix, log_loss, roc_auc
from quarry.operators.profiling import (
    correlation_matrix, distinct_values, filter_funnel, null_counts, profile_numeric, profile_text,
    value_counts_long,
)
from quarry.sources.files import write_table
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

POSITIVE = ">50K"
CATEGORICAL = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
               "native_country")
NUMERIC = ("age", "education_num", "capital_gain", "capital_loss", "hours_per_week")
FEATURES = CATEGORICAL + NUMERIC
PROFILED = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week", "income_target")
TEXT = CATEGORICAL + ("income",)
SEED = 1234
TRAIN_SHARE = 0.6
FOLDS = 4
MLP_HIDDEN = (5, 4)


def load(census: DataFrame) -> DataFrame:
    """Census rows with ``income_target`` = 1 exactly when income is '>50K'."""
    return census.withColumn("income_target", binary_label("income", POSITIVE))


def coded(census: DataFrame) -> DataFrame:
    """Rows with every feature present: person_id, income_target and the 13 features.

    Categorical values are replaced by their frequency rank over all rows.
    """
    df = index_categories(load(census), CATEGORICAL, suffix="__code")
    out = df.select(
        "person_id", "income_target",
        *[F.col(f"{c}__code").alias(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
    )
    for c in FEATURES:
        out = out.where(F.col(c).isNotNull())
    return out


def features_table(census: DataFrame) -> DataFrame:
    """Coded features divided by their sample standard deviation over all kept rows."""
    scaled = stddev_scaled(coded(census), FEATURES, prefix="f_")
    return scaled.select("person_id", "income_target", *[f"f_{c}" for c in FEATURES])


def split_of(person: str = "person_id"):
    return hash_split([person], SEED, TRAIN_SHARE)


def model_table(census: DataFrame) -> DataFrame:
    """Coded rows with split, cross-validation fold and a double label."""
    return coded(census).select(
        "*",
        split_of().alias("split"),
        (hash_bucket([F.col("person_id"), F.lit("fold")], SEED) % FOLDS).alias("fold"),
        F.col("income_target").cast("double").alias("label"),
    )


def classifiers(n_features: int = len(FEATURES)) -> dict[str, object]:
    """The perceptron (input, 5, 4, 2) and the 10-tree, 42-bin forest."""
    return {
        "mlp": MultilayerPerceptronClassifier(
            featuresCol="features", labelCol="label", layers=[n_features, *MLP_HIDDEN, 2], maxIter=100,
            blockSize=128, seed=SEED,
        ),
        "forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=10, maxBins=42,
                                         seed=SEED),
    }


def pipeline_for(model: str) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    return Pipeline(stages=[assembler, scaler, classifiers()[model]])


def f1_evaluator() -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")


def cross_validate(train: DataFrame, model: str):
    """4-fold cross-validation on the fold column; returns (fitted CV model, per-fold rows and F1)."""
    cv = CrossValidator(
        estimator=pipeline_for(model), estimatorParamMaps=ParamGridBuilder().build(),
        evaluator=f1_evaluator(), numFolds=FOLDS, foldCol="fold", parallelism=2, collectSubModels=True,
    )
    fitted = cv.fit(train)
    per_fold = []
    for fold in range(FOLDS):
        held = train.where(F.col("fold") == fold)
        pred = fitted.subModels[fold][0].transform(held)
        rows = held.count()
        per_fold.append((model, fold, rows, f1_evaluator().evaluate(pred) if rows else None))
    return fitted, per_fold


def split_f1(predictions: DataFrame) -> list[tuple[str, int, float]]:
    out = []
    for split in ("train", "test"):
        part = predictions.where(F.col("split") == split)
        rows = part.count()
        out.append((split, rows, f1_evaluator().evaluate(part) if rows else None))
    return out


# ---------------------------------------------------------------- jobs

def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census")


def census_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(_census(spark, data_dir))


def census_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(_census(spark, data_dir))


def census_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_numeric(census_load(spark, data_dir), PROFILED)


def census_numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_numeric(census_load(spark, data_dir), PROFILED, approx=True)


def census_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text(_census(spark, data_dir), TEXT)


def census_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(census_load(spark, data_dir), PROFILED)


def census_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = value_counts_long(_census(spark, data_dir), ["income", "workclass"])
    return counts.orderBy("column_name", F.col("cnt").desc(), "value")


def census_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values(_census(spark, data_dir), TEXT)


def census_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_table(_census(spark, data_dir))


def census_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _census(spark, data_dir).select("person_id", split_of().alias("split"))


def census_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    c = F.col
    return filter_funnel(_census(spark, data_dir), [
        ("all", F.lit(True)),
        ("income_known", c("income").isNotNull()),
        ("workclass_known", c("workclass") != "?"),
        ("occupation_known", c("occupation") != "?"),
        ("country_known", c("native_country") != "?"),
    ])


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed education rule: predict high income when education_num ≥ 13."""
    return census_load(spark, data_dir).select(
        "income_target", F.when(F.col("education_num") >= 13, 1).otherwise(0).alias("pred"), "education_num"
    )


def census_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(rule_predictions(spark, data_dir), "income_target", "pred", [0, 1])


def census_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_metrics(rule_predictions(spark, data_dir), "income_target", "pred")


def census_rule_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    df = rule_predictions(spark, data_dir)
    q = F.col("education_num") / F.lit(17.0)
    prob_true = F.when(F.col("income_target") == 1, q).otherwise(1 - q)
    return log_loss(df, "income_target", prob_true)


def census_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(census_load(spark, data_dir), "income_target", "education_num")


def _fit_scored(spark: SparkSession, data_dir: str, model: str):
    table = model_table(_census(spark, data_dir)).persist()
    train = table.where(F.col("split") == "train")
    fitted, per_fold = cross_validate(train, model)
    return table, fitted, per_fold


def _split_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    table, fitted, _ = _fit_scored(spark, data_dir, model)
    try:
        scores = split_f1(fitted.transform(table))
        return local_rows(spark, scores, "split string, rows long, weighted_f1 double")
    finally:
        table.unpersist()


def census_income_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_scores(spark, data_dir, "mlp")


def census_income_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_scores(spark, data_dir, "forest")


def census_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for model in ("mlp", "forest"):
        table, _fitted, per_fold = _fit_scored(spark, data_dir, model)
        rows += per_fold
        table.unpersist()
    return local_rows(spark, rows, "model string, fold int, rows long, weighted_f1 double")


def run_census_classifier(spark: SparkSession, census: DataFrame, out_dir: str) -> DataFrame:
    """Store the scaled features, cross-validate both models, store and return test predictions."""
    write_table(features_table(census), f"{out_dir}/features")
    table = model_table(census).persist()
    try:
        train = table.where(F.col("split") == "train")
        test = table.where(F.col("split") == "test")
        outputs = []
        for model in ("mlp", "forest"):
            fitted, per_fold = cross_validate(train, model)
            pred = fitted.transform(test).select(
                F.lit(model).alias("model"), "person_id", "income_target",
                F.col("prediction").cast("int").alias("prediction"), "label",
            )
            path = f"{out_dir}/predictions_{model}"
            write_table(pred.drop("label"), path)
            stored = spark.read.parquet(path)
            f1 = classification_metrics(stored, "income_target", "prediction").collect()[0]["weighted_f1"]
            log.info("census %s: folds %s, test weighted F1 %.4f", model, per_fold, f1 or float("nan"))
            outputs.append(stored)
        return outputs[0].unionByName(outputs[1])
    finally:
        table.unpersist()


def census_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_census_classifier(spark, _census(spark, data_dir), run_dir(spark, "census_classifier"))


def census_logistic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression; the probability of high income scores each split's ROC area."""
    table = model_table(_census(spark, data_dir)).persist()
    try:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
        scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
        lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                                maxIter=100)
        fitted = Pipeline(stages=[assembler, scaler, lr]).fit(table.where(F.col("split") == "train"))
        scored = fitted.transform(table).select(
            "split", "income_target", vector_to_array("probability")[1].alias("score")
        )
        rows = []
        for split in ("train", "test"):
            r = roc_auc(scored.where(F.col("split") == split), "income_target", "score").collect()[0]
            rows.append((split, r["positives"] + r["negatives"], r["auc"]))
        return local_rows(spark, rows, "split string, rows long, auc double")
    finally:
        table.unpersist()


# ---------------------------------------------------------------- scoring

#: Persons are dealt into this many parts; each part is scored by a model trained on the others.
SCORING_PARTS = 3


def scoring_model() -> Pipeline:
    """Logistic regression over one indicator per category and the numeric columns of ``scoring_rows``.

    Unlike a forest, which draws rows by their position, it gives the same model in any order of the rows.
    """
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_code" for c in CATEGORICAL], handleInvalid="keep")
    one_hot = OneHotEncoder(inputCols=[f"{c}_code" for c in CATEGORICAL], outputCols=[f"{c}_is" for c in CATEGORICAL])
    numbers = [name for c in NUMERIC for name in (c, f"{c}_missing")]
    assembler = VectorAssembler(inputCols=[*[f"{c}_is" for c in CATEGORICAL], *numbers], outputCol="features")
    return Pipeline(stages=[indexer, one_hot, assembler, LogisticRegression(regParam=1e-3, maxIter=50, family="binomial")])


def scoring_rows(census: DataFrame) -> DataFrame:
    """Every person with part, label and features; a missing feature is a category of its own, or 0 with a mark."""
    numbers = []
    for c in NUMERIC:
        value = F.signum(c) * F.log1p(F.abs(c)) if c.startswith("capital") else F.col(c)  # few gains, but large ones
        numbers += [F.coalesce(value.cast("double"), F.lit(0.0)).alias(c), F.col(c).isNull().cast("double").alias(f"{c}_missing")]
    return census.select("person_id", "income", (hash_bucket([F.col("person_id"), F.lit("part")], SEED) % SCORING_PARTS).alias("part"),
                         binary_label("income", POSITIVE).cast("double").alias("label"),
                         *[F.coalesce(c, F.lit("(missing)")).alias(c) for c in CATEGORICAL], *numbers)


def run_income_scoring(spark: SparkSession, census: DataFrame, out_dir: str) -> DataFrame:
    """Score every person by a model trained without them; store the models and the scores below ``out_dir``.

    Persons without income are scored but train nothing.  Where no other part has a known income, the chance is 0.5.
    """
    write_table(scoring_rows(census), f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    scored = []
    for part in range(SCORING_PARTS):
        others, own = rows.where((F.col("part") != part) & F.col("income").isNotNull()), rows.where(F.col("part") == part)
        if others.isEmpty():
            scored.append(own.select("person_id", "income", F.lit(0.5).alias("probability")))
            continue
        scoring_model().fit(others).write().save(f"{out_dir}/model-{part}")
        model = PipelineModel.load(f"{out_dir}/model-{part}")
        scored.append(model.transform(own).select("person_id", "income", vector_to_array("probability")[1].alias("probability")))
    scores = functools.reduce(DataFrame.unionByName, scored)
    write_table(scores.withColumn("prediction", (F.col("probability") > 0.5).cast("int")), f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def census_income_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's chance of a high income, from saved models that never saw that person's income."""
    return run_income_scoring(spark, _census(spark, data_dir), run_dir(spark, "census_income_scoring"))


# DuckDB SQL over the same tables stating what each query returns; the tests compare each job with it.
_ALL_COLUMNS = ("person_id", "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
                "native_country", "income")

CENSUS_LOAD_SQL = """
    SELECT *, CASE WHEN income = '>50K' THEN 1 ELSE 0 END AS income_target FROM census
"""

CENSUS_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _ALL_COLUMNS
) + " FROM census"

CENSUS_NUMERIC_PROFILE_SQL = f"WITH l AS ({CENSUS_LOAD_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c})::DOUBLE AS mean,
               stddev_samp({c})::DOUBLE AS stddev, min({c})::DOUBLE AS min,
               quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median,
               quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max FROM l"""
    for c in PROFILED
)

CENSUS_TEXT_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, coalesce(sum(cnt), 0)::BIGINT AS n, count(v)::BIGINT AS distinct_values,
               min(v) AS min, max(v) AS max, first(v ORDER BY cnt DESC, v) AS mode, max(cnt)::BIGINT AS mode_count
        FROM (SELECT {c} AS v, count(*) AS cnt FROM census WHERE {c} IS NOT NULL GROUP BY {c}) t"""
    for c in TEXT
)

CENSUS_CORRELATION_SQL = f"WITH l AS ({CENSUS_LOAD_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
               CASE WHEN var_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0
                     AND var_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0
                    THEN covar_samp({a}, {b}) / sqrt(var_samp({a}) FILTER (WHERE {b} IS NOT NULL)
                                                   * var_samp({b}) FILTER (WHERE {a} IS NOT NULL)) END AS corr
        FROM l"""
    for a in PROFILED for b in PROFILED
)

CENSUS_VALUE_COUNTS_SQL = """
    SELECT 'income' AS column_name, income AS value, count(income) AS cnt FROM census GROUP BY income
    UNION ALL
    SELECT 'workclass', workclass, count(workclass) FROM census GROUP BY workclass
"""

CENSUS_DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM census" for c in TEXT
)

_CODES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM census" for c in CATEGORICAL
) + """), cnt AS (SELECT column_name, value, count(*) AS cnt FROM v WHERE value IS NOT NULL GROUP BY ALL)
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) - 1 AS DOUBLE) AS idx
    FROM cnt"""

_CODED_SQL = f"WITH codes AS ({_CODES_SQL}), l AS ({CENSUS_LOAD_SQL}) SELECT l.person_id, l.income_target, " + \
    ", ".join(f"k_{c}.idx AS {c}" for c in CATEGORICAL) + ", " + \
    ", ".join(f"CAST(l.{c} AS DOUBLE) AS {c}" for c in NUMERIC) + " FROM l " + \
    " ".join(f"LEFT JOIN codes k_{c} ON k_{c}.column_name = '{c}' AND k_{c}.value = l.{c}" for c in CATEGORICAL) + \
    " WHERE " + " AND ".join(
        [f"k_{c}.idx IS NOT NULL" for c in CATEGORICAL] + [f"l.{c} IS NOT NULL" for c in NUMERIC])

CENSUS_FEATURES_SQL = f"WITH k AS ({_CODED_SQL}), s AS (SELECT " + ", ".join(
    f"stddev_samp({c}) AS sd_{c}" for c in FEATURES
) + " FROM k) SELECT person_id, income_target, " + ", ".join(
    f"CASE WHEN sd_{c} IS NULL OR sd_{c} = 0 THEN 0.0 ELSE {c} / sd_{c} END AS f_{c}" for c in FEATURES
) + " FROM k, s"

CENSUS_SPLIT_SQL = """
    SELECT person_id,
           CASE WHEN ('0x' || substr(md5(CAST(person_id AS VARCHAR) || '|1234'), 1, 8))::BIGINT % 10000 < 6000
                THEN 'train' ELSE 'test' END AS split
    FROM census
"""

CENSUS_FILTER_FUNNEL_SQL = """
    SELECT 1 AS step_no, 'all' AS step, count(*) AS rows FROM census
    UNION ALL SELECT 2, 'income_known', count(*) FROM census WHERE income IS NOT NULL
    UNION ALL SELECT 3, 'workclass_known', count(*) FROM census WHERE income IS NOT NULL AND workclass <> '?'
    UNION ALL SELECT 4, 'occupation_known', count(*) FROM census
        WHERE income IS NOT NULL AND workclass <> '?' AND occupation <> '?'
    UNION ALL SELECT 5, 'country_known', count(*) FROM census
        WHERE income IS NOT NULL AND workclass <> '?' AND occupation <> '?' AND native_country <> '?'
"""

_RULE_SQL = f"""
    SELECT income_target AS y, CASE WHEN education_num >= 13 THEN 1 ELSE 0 END AS p, education_num
    FROM ({CENSUS_LOAD_SQL}) l
"""

CENSUS_RULE_CONFUSION_SQL = f"""
    WITH r AS ({_RULE_SQL}), g AS (SELECT a, b FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) z(b))
    SELECT g.a AS actual, g.b AS predicted, count(r.y) AS cnt
    FROM g LEFT JOIN r ON r.y = g.a AND r.p = g.b GROUP BY g.a, g.b
"""

CENSUS_RULE_METRICS_SQL = f"""
    WITH r AS ({_RULE_SQL}),
    k AS (SELECT c, (SELECT count(*) FROM r WHERE y = c AND p = c) AS tp,
                    (SELECT count(*) FROM r WHERE y = c) AS act, (SELECT count(*) FROM r WHERE p = c) AS pr
          FROM (VALUES (0), (1)) v(c)),
    f AS (SELECT *, CASE WHEN pr > 0 THEN tp / pr ELSE 0 END AS prec,
                    CASE WHEN act > 0 THEN tp / act ELSE 0 END AS rec FROM k),
    t AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = p) AS ok,
                 count(*) FILTER (WHERE y <> 1 AND p <> 1) AS tn, count(*) FILTER (WHERE y <> 1 AND p = 1) AS fp
          FROM r),
    w AS (SELECT sum(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END * act) AS wf,
                 sum(act * pr) AS chance FROM f)
    SELECT ok / n AS accuracy, ok / n AS precision_micro, ok / n AS recall_micro, ok / n AS f1_micro,
           wf / n AS weighted_f1, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
           (ok / n - chance / (n * n)) / (1 - chance / (n * n)) AS kappa
    FROM t, w
"""

CENSUS_RULE_LOG_LOSS_SQL = f"""
    WITH r AS ({_RULE_SQL}),
    q AS (SELECT CASE WHEN y = 1 THEN education_num / 17.0 ELSE 1 - education_num / 17.0 END AS pt FROM r)
    SELECT count(*) AS rows, avg(-ln(least(greatest(pt, 1e-15), 1 - 1e-15))) AS log_loss FROM q
"""

CENSUS_SCORE_AUC_SQL = f"""
    WITH l AS ({CENSUS_LOAD_SQL}),
    s AS (SELECT education_num AS s, count(*) FILTER (WHERE income_target = 1) AS pos,
                 count(*) FILTER (WHERE income_target <> 1) AS neg
          FROM l WHERE education_num IS NOT NULL GROUP BY education_num),
    c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
          FROM s)
    SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
           sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc FROM c
"""
