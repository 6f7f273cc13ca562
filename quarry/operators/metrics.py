"""Evaluation metrics as aggregates over a prediction table.

``y`` is the actual value, ``p`` the prediction and ``e = y − p``.  Each
metric is one aggregation (map-side partial, no ordering) except the ROC
area, which needs running totals over the score order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.context import local_rows
from quarry.operators.ordered import before_totals

EPS = 2.220446049250313e-16


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def regression_errors(df: DataFrame, y: str | Column, p: str | Column, predictors: int = 1) -> DataFrame:
    """One row: n, mse, rmse, mae, r2, adj_r2, mape, msle, rmsle.

    r2 = 1 − Σe²/Σ(y − ȳ)²; adj_r2 uses ``predictors`` features; mape divides
    by max(|y|, machine epsilon); msle is NULL when any y or p is ≤ −1.
    Zero denominators give NULL.
    """
    yc, pc = _c(y).cast("double"), _c(p).cast("double")
    both = df.select(yc.alias("y"), pc.alias("p")).where(F.col("y").isNotNull() & F.col("p").isNotNull())
    e = F.col("y") - F.col("p")
    agg = both.agg(
        F.count("*").alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        (F.var_pop("y") * F.count("y")).alias("sst"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col("y")), F.lit(EPS))).alias("mape"),
        F.count_if((F.col("y") <= -1) | (F.col("p") <= -1)).alias("bad_log"),
        F.avg(F.pow(F.log1p("y") - F.log1p("p"), 2)).alias("msle_raw"),
    )
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
    adj = F.try_divide((1 - r2) * (F.col("n") - 1), (F.col("n") - predictors - 1).cast("double"))
    msle = F.when(F.col("bad_log") == 0, F.col("msle_raw"))
    return agg.select(
        F.col("n").cast("long").alias("n"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        r2.alias("r2"),
        F.when(F.col("n") - predictors - 1 != 0, 1 - adj).alias("adj_r2"),
        "mape",
        msle.alias("msle"),
        F.sqrt(msle).alias("rmsle"),
    )


def rmse_by(df: DataFrame, group: str, y: str, p: str) -> DataFrame:
    """(group, rows, rmse) with rmse = sqrt(mean((y − p)²))."""
    e = F.col(y) - F.col(p)
    return df.groupBy(group).agg(F.count("*").alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse"))


def mse_mae(df: DataFrame, y: str, p: str) -> tuple[Column, Column]:
    e = F.col(y) - F.col(p)
    return F.avg(e * e), F.avg(F.abs(e))


def confusion_matrix(df: DataFrame, y: str, p: str, labels: Sequence[int]) -> DataFrame:
    """(actual, predicted, cnt) for every pair of ``labels``, zero cells included."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(y).alias("actual"), F.col(p).alias("predicted")).agg(F.count("*").alias("cnt"))
    grid = local_rows(spark, [(a, b) for a in labels for b in labels], "actual int, predicted int")
    return grid.join(F.broadcast(counts) if len(labels) <= 1000 else counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("cnt", F.lit(0).cast("long")).alias("cnt")
    )


def classification_metrics(df: DataFrame, y: str, p: str, positive: int = 1) -> DataFrame:
    """One row: accuracy, micro precision/recall/F1, weighted F1, specificity, Cohen's kappa.

    Per-class counts come from one small aggregation of the confusion cells.
    """
    cells = df.groupBy(F.col(y).alias("a"), F.col(p).alias("b")).agg(F.count("*").alias("c"))
    rows = cells.collect()
    total = sum(r["c"] for r in rows)
    spark = df.sparkSession
    schema = ("accuracy double, precision_micro double, recall_micro double, f1_micro double, "
              "weighted_f1 double, specificity double, kappa double")
    if total == 0:
        return local_rows(spark, [(None,) * 7], schema)
    classes = sorted({r["a"] for r in rows} | {r["b"] for r in rows}, key=lambda v: (v is None, v))
    tp = {k: 0 for k in classes}
    act = {k: 0 for k in classes}
    pred = {k: 0 for k in classes}
    for r in rows:
        act[r["a"]] += r["c"]
        pred[r["b"]] += r["c"]
        if r["a"] == r["b"]:
            tp[r["a"]] += r["c"]
    correct = sum(tp.values())
    acc = correct / total
    wf1 = 0.0
    for k in classes:
        prec = tp[k] / pred[k] if pred[k] else 0.0
        rec = tp[k] / act[k] if act[k] else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        wf1 += f1 * act[k] / total
    tn = sum(r["c"] for r in rows if r["a"] != positive and r["b"] != positive)
    fp = sum(r["c"] for r in rows if r["a"] != positive and r["b"] == positive)
    spec = tn / (tn + fp) if tn + fp else None
    pe = sum(act[k] * pred[k] for k in classes) / (total * total)
    kappa = (acc - pe) / (1 - pe) if pe != 1 else None
    return local_rows(spark, [(acc, acc, acc, acc, wf1, spec, kappa)], schema)


def weighted_f1(df: DataFrame, y: str, p: str) -> float | None:
    """Support-weighted F1 of a prediction table, as a number."""
    return classification_metrics(df, y, p).collect()[0]["weighted_f1"]


def accuracy(df: DataFrame, y: str, p: str) -> Column:
    """Aggregate expression: share of rows with y = p."""
    return F.avg((F.col(y) == F.col(p)).cast("double"))


def log_loss(df: DataFrame, y: str, prob_true: Column, clip: float = 1e-15) -> DataFrame:
    """(rows, log_loss): mean of −ln(probability given to the true class), clipped."""
    q = F.least(F.greatest(prob_true, F.lit(clip)), F.lit(1 - clip))
    return df.agg(F.count("*").alias("rows"), F.avg(-F.log(q)).alias("log_loss"))


def roc_auc(df: DataFrame, y: str, score: str | Column) -> DataFrame:
    """(positives, negatives, auc): P(score⁺ > score⁻), a tie counting one half.

    Scores are counted per distinct value (map-side), then the negatives below
    each score come from ``before_totals``, which never orders all scores in
    one task.  NULL when either class is empty.
    """
    scored = df.select(F.col(y).alias("__y"), _c(score).cast("double").alias("__s")).where(
        F.col("__y").isNotNull() & F.col("__s").isNotNull()
    )
    per_score = scored.groupBy("__s").agg(
        F.count_if(F.col("__y") == 1).alias("pos"), F.count_if(F.col("__y") != 1).alias("neg")
    )
    ranked = before_totals(per_score, "__s", ["neg"])
    res = ranked.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("u"),
    )
    return res.select(
        F.coalesce("positives", F.lit(0).cast("long")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("long")).alias("negatives"),
        F.try_divide(F.col("u"), (F.col("positives") * F.col("negatives")).cast("double")).alias("auc"),
    )


def multi_output_errors(df: DataFrame, output: str, y: str, p: str) -> DataFrame:
    """One row over a long (output, y, p) table: mse and mae averaged over outputs,
    rmse as the mean of per-output roots, and variance-weighted r2 = 1 − ΣSSE/ΣSST."""
    e = F.col(y) - F.col(p)
    per = df.groupBy(output).agg(
        F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.sum(e * e).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
    )
    return per.agg(
        F.avg("mse").alias("mse"), F.avg(F.sqrt("mse")).alias("rmse"), F.avg("mae").alias("mae"),
        F.when(F.sum("sst") > 0, 1 - F.sum("sse") / F.sum("sst")).alias("r2"),
    )
