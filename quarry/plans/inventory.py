"""Inventory: next month's inflow and outflow per product.

Signed movements become monthly flows per (product, direction): inflows sum
positive quantities and outflows the magnitude of negative ones, without
netting.  Quantities are rounded to 4 places and summed as exact decimals,
so totals do not depend on the order rows arrive in (the streaming variant
relies on this).  A series is the flow rows of one (product, direction) in
month order; it has at most one row per calendar month, so per-series
windows stay small however many movements a product has.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import in_bounded_parts, local_rows, run_dir
from quarry.functions.scalar import parse_date, parse_plain_decimal, round_half_even
from quarry.operators.features import hash_bucket, hash_split, min_max_by
from quarry.operators.regression import fit_over, fitted
from quarry.sources.files import write_table
from quarry.sources.raw_text import csv_records
from quarry.sources.tables import read_table, table_path

INCOMPLETE_FROM = "2021-09-01"
SERIES = ["product", "direction"]
TRAIN_PERCENT = 67
POOLED_SEED = 13
POOLED_TRAIN_SHARE = 0.75
LEAF_ROWS = 10
FOLDS = 5
EXACT = "decimal(38,4)"


def movements_clean(movements: DataFrame) -> DataFrame:
    """(product, month, quantity): exact product text, first-of-month month, quantity
    rounded to 4 places half to even; NULLs, zero quantities and the incomplete month dropped."""
    month = parse_date(F.col("created_at"), fmt="yyyy-MM", pattern=r"^\d{4}-\d{2}$", prefix=7)
    out = movements.select(
        F.col("product_name").alias("product"), month.alias("month"),
        round_half_even("quantity", 4).alias("quantity"),
    )
    return out.where(
        F.col("product").isNotNull() & F.col("month").isNotNull() & F.col("quantity").isNotNull()
        & (F.col("quantity") != 0) & (F.col("month") < F.lit(INCOMPLETE_FROM).cast("date"))
    )


def signed_flows(clean: DataFrame) -> DataFrame:
    """(product, direction, month, quantity): 'in' sums positives, 'out' sums |negatives|."""
    direction = F.when(F.col("quantity") > 0, F.lit("in")).otherwise(F.lit("out"))
    return (
        clean.groupBy("product", "month", direction.alias("direction"))
        .agg(F.sum(F.abs(F.col("quantity")).cast(EXACT)).alias("quantity"))
        .select("product", "direction", "month", F.col("quantity").cast("double").alias("quantity"))
    )


def monthly_flows(movements: DataFrame) -> DataFrame:
    return signed_flows(movements_clean(movements))


def _series(order: bool = True):
    w = Window.partitionBy(*SERIES)
    return w.orderBy("month") if order else w


def lag_features(flows: DataFrame, look_back: int = 1) -> DataFrame:
    """(product, direction, month, x, y): x the quantity ``look_back`` rows earlier, y this row's."""
    return flows.select(
        *SERIES, "month", F.lag("quantity", look_back).over(_series()).alias("x"), F.col("quantity").alias("y")
    ).where(F.col("x").isNotNull())


def ordered_split(flows: DataFrame) -> DataFrame:
    """Series rows at positions 1..floor(0.67·n) are 'train', the rest 'test'."""
    pos = F.row_number().over(_series())
    n = F.count("*").over(_series(order=False))
    return flows.withColumn(
        "split", F.when(pos <= F.floor(n * TRAIN_PERCENT / 100), F.lit("train")).otherwise(F.lit("test"))
    )


def next_row_label(flows: DataFrame, wrap: bool = False) -> DataFrame:
    """Each flow row with the next row's quantity of the same series.

    The last row gets NULL, or the series' first quantity when ``wrap``.
    """
    nxt = F.lead("quantity").over(_series())
    if wrap:
        first = F.first("quantity").over(_series().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        nxt = F.coalesce(nxt, first)
    return flows.withColumn("label", nxt)


def lag_windows(flows: DataFrame, k: int) -> DataFrame:
    """(product, direction, month, x, y): x the array of the k previous quantities (oldest first)."""
    w = _series()
    lags = F.array(*[F.lag("quantity", j).over(w) for j in range(k, 0, -1)])
    out = flows.select(*SERIES, "month", lags.alias("x"), F.col("quantity").alias("y"))
    return out.where(F.size(F.filter("x", lambda v: v.isNull())) == 0)


def per_series_predictions(flows: DataFrame) -> DataFrame:
    """Per flow row: the series split, scaled value and one-step predictions.

    Values are min-max scaled with the series' training rows.  Pairs are
    consecutive rows inside one split; y = a + b·x is fitted by least squares
    on training pairs (the mean training y when there are fewer than two or
    x is constant; NULL with no training pairs).  ``prediction`` is the
    forecast for a row that is the y of a pair; ``pair_split`` names that
    pair's split.
    """
    split = ordered_split(flows)
    scaled = min_max_by(split, "quantity", SERIES, out="scaled", fit_rows=F.col("split") == "train")
    w = _series()
    prev = scaled.select(
        "*",
        F.lag("scaled").over(w).alias("x"),
        F.lag("split").over(w).alias("prev_split"),
    ).withColumn(
        "pair_split", F.when(F.col("prev_split") == F.col("split"), F.col("split"))
    )
    whole = _series(order=False)
    is_train = F.col("pair_split") == "train"
    tx = F.when(is_train, F.col("x"))
    ty = F.when(is_train, F.col("scaled"))
    fitted = prev.select(
        "*",
        F.count(ty).over(whole).alias("train_pairs"),
        F.avg(tx).over(whole).alias("mx"),
        F.avg(ty).over(whole).alias("my"),
        F.covar_pop(tx, ty).over(whole).alias("cxy"),
        F.var_pop(tx).over(whole).alias("vx"),
    )
    slope = F.col("cxy") / F.col("vx")
    linear = F.col("my") - slope * F.col("mx") + slope * F.col("x")
    pred = (
        F.when(F.col("train_pairs") == 0, F.lit(None).cast("double"))
        .when((F.col("train_pairs") < 2) | (F.col("vx") == 0), F.col("my"))
        .otherwise(linear)
    )
    return fitted.withColumn("prediction", F.when(F.col("pair_split").isNotNull(), pred))


def per_series_errors(preds: DataFrame) -> DataFrame:
    """Per series: train and test pair counts, MSE and MAE (NULL for a split without pairs)."""
    e = F.col("scaled") - F.col("prediction")

    def errs(split: str):
        on = F.col("pair_split") == split
        return (
            F.count_if(on).alias(f"{split}_pairs"),
            F.avg(F.when(on, e * e)).alias(f"{split}_mse"),
            F.avg(F.when(on, F.abs(e))).alias(f"{split}_mae"),
        )

    tr, te = errs("train"), errs("test")
    return preds.groupBy(*SERIES).agg(*tr, *te).select(
        *SERIES, "train_pairs", "test_pairs", "train_mse", "train_mae", "test_mse", "test_mae"
    )


def aligned(preds: DataFrame) -> DataFrame:
    """Actual scaled flows beside the train and test predictions on one timeline."""
    return preds.select(
        *SERIES, "month", F.col("scaled").alias("actual"),
        F.when(F.col("pair_split") == "train", F.col("prediction")).alias("train_prediction"),
        F.when(F.col("pair_split") == "test", F.col("prediction")).alias("test_prediction"),
    )


def per_series_run(preds: DataFrame) -> DataFrame:
    """(run, direction, train_mse, test_mse) over all pairs of all series of a direction."""
    e2 = F.pow(F.col("scaled") - F.col("prediction"), 2)
    return preds.groupBy("direction").agg(
        F.avg(F.when(F.col("pair_split") == "train", e2)).alias("train_mse"),
        F.avg(F.when(F.col("pair_split") == "test", e2)).alias("test_mse"),
    ).select(F.lit("per_series").alias("run"), "direction", "train_mse", "test_mse")


def pooled_rows(flows: DataFrame) -> DataFrame:
    """Pooled training rows: series-scaled value, product, next row's scaled value, split."""
    scaled = min_max_by(flows, "quantity", SERIES, out="scaled")
    labelled = scaled.withColumn("label", F.lead("scaled").over(_series())).where(F.col("label").isNotNull())
    return labelled.withColumn(
        "split", hash_split([F.col("product"), F.col("direction"), F.col("month")], POOLED_SEED, POOLED_TRAIN_SHARE)
    )


def with_product_effect(rows: DataFrame) -> DataFrame:
    """Add ``effect``: the mean label of the product's training rows, drawn towards the mean of all as if by ten more rows.

    Rows are dealt into five folds, and the effect of a row comes from the other folds, so it never holds the row's own label.
    """
    label = F.when(F.col("split") == "train", F.col("label"))
    mean = rows.agg(F.avg(label)).first()[0] or 0.0
    product, fold = Window.partitionBy("product"), Window.partitionBy("product", "fold")
    total = F.coalesce(F.sum(label).over(product), F.lit(0.0)) - F.coalesce(F.sum(label).over(fold), F.lit(0.0))
    count = F.count(label).over(product) - F.count(label).over(fold)
    folded = rows.withColumn("fold", hash_bucket(["product", "month"], POOLED_SEED, FOLDS))
    return folded.withColumn("effect", (total + LEAF_ROWS * mean) / (count + LEAF_ROWS)).drop("fold")


def pooled_predictions(rows: DataFrame, direction: str) -> DataFrame:
    """Fit one random-forest regressor for a direction and predict all its rows.

    The trees grow in parallel in one pass per level, so the fit costs a few
    Spark jobs however many trees it has.  Shallow trees with at least ten
    rows per leaf keep the forest from fitting noise in short monthly series.

    A tree tells products apart by the order of their mean labels: the best division of
    categories into two groups is always a cut in this order.  So the statistics of
    a node don't grow with the number of products, as those of an indicator per product do.
    """
    part = rows.where(F.col("direction") == direction)
    part = in_bounded_parts(with_product_effect(part), part.count(), ["product", "month"])
    assembler = VectorAssembler(inputCols=["scaled", "effect"], outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=50, maxDepth=4,
                                   minInstancesPerNode=LEAF_ROWS, seed=POOLED_SEED)
    model = Pipeline(stages=[assembler, forest]).fit(part.where(F.col("split") == "train"))
    return model.transform(part)


def pooled_scores(rows: DataFrame) -> list[tuple[str, str, int, float]]:
    out = []
    directions = [r[0] for r in rows.select("direction").distinct().orderBy("direction").collect()]
    for d in directions:
        pred = pooled_predictions(rows, d)
        res = pred.groupBy("split").agg(
            F.count("*").alias("rows"), F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse")
        ).collect()
        out += [(d, r["split"], r["rows"], r["mse"]) for r in res]
    return out


def leaderboard(per_series: DataFrame, pooled: DataFrame) -> DataFrame:
    """Both runs per direction with ``best`` on the lower test MSE (ties to per_series)."""
    runs = per_series.unionByName(pooled)
    w = Window.partitionBy("direction").orderBy(
        F.col("test_mse").asc_nulls_last(), F.when(F.col("run") == "per_series", 0).otherwise(1)
    )
    return runs.withColumn("best", F.row_number().over(w) == 1)


# ---------------------------------------------------------------- jobs

def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_flows(read_table(spark, data_dir, "movements"))


def inventory_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flows(spark, data_dir)


def inventory_minmax_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return min_max_by(_flows(spark, data_dir), "quantity", SERIES, out="scaled")


def inventory_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_features(_flows(spark, data_dir))


def inventory_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered_split(_flows(spark, data_dir)).select(*SERIES, "month", "split")


def inventory_next_row_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_row_label(_flows(spark, data_dir))


def inventory_forecast_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_series_errors(per_series_predictions(_flows(spark, data_dir)))


def inventory_align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned(per_series_predictions(_flows(spark, data_dir)))


def inventory_forecast_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = pooled_rows(_flows(spark, data_dir)).persist()
    try:
        return local_rows(spark, pooled_scores(rows), "direction string, split string, rows long, mse double")
    finally:
        rows.unpersist()


def _pooled_run(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    scores = pooled_scores(rows)
    by_dir: dict[str, dict[str, float]] = {}
    for d, split, _n, mse in scores:
        by_dir.setdefault(d, {})[split] = mse
    return local_rows(
        spark, [("pooled", d, s.get("train"), s.get("test")) for d, s in sorted(by_dir.items())],
        "run string, direction string, train_mse double, test_mse double",
    )


def inventory_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = _flows(spark, data_dir).persist()
    try:
        per_series = per_series_run(per_series_predictions(flows))
        pooled = _pooled_run(pooled_rows(flows))
        board = leaderboard(per_series, pooled).collect()
        return local_rows(spark, [tuple(r) for r in board],
                          "run string, direction string, train_mse double, test_mse double, best boolean")
    finally:
        flows.unpersist()


#: Fields of the movements export by their names in its header line.
EXPORT_FIELDS = {"Product/Name": "product_name", "Quantity": "quantity", "Created on": "created_at"}


def movements_of_export(files: DataFrame) -> DataFrame:
    """(product_name, quantity, created_at) of all movements in CSV files with a header (column ``content``)."""
    return csv_records(files, EXPORT_FIELDS).withColumn("quantity", parse_plain_decimal("quantity"))


def read_movements_export(spark: SparkSession, path: str) -> DataFrame:
    """The movements of the CSV exports at ``path`` (a file, folder or glob)."""
    return movements_of_export(spark.read.text(path, wholetext=True).withColumnRenamed("value", "content"))


def run_inventory_forecast(spark: SparkSession, movements: DataFrame, out_dir: str) -> DataFrame:
    """Write the flow table, per-series errors, aligned predictions and pooled errors; return the leaderboard."""
    write_table(monthly_flows(movements), f"{out_dir}/flows")
    flows = spark.read.parquet(f"{out_dir}/flows")
    preds = per_series_predictions(flows)
    write_table(per_series_errors(preds), f"{out_dir}/per_series_errors")
    write_table(aligned(preds), f"{out_dir}/aligned")
    per_series = per_series_run(preds)
    pooled = _pooled_run(pooled_rows(flows))
    write_table(pooled, f"{out_dir}/pooled")
    board = leaderboard(per_series, pooled)
    write_table(board, f"{out_dir}/leaderboard")
    return spark.read.parquet(f"{out_dir}/leaderboard")


def inventory_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_inventory_forecast(spark, read_table(spark, data_dir, "movements"), run_dir(spark, "inventory"))


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of collected CSV exports, dealt over tasks: its few rows are stored together, however large they are."""
    return spark.read.parquet(table_path(data_dir, "movements_export")).repartition("source_file")


def inventory_forecast_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole inventory forecast from the movements export; returns the errors of each series."""
    out_dir = run_dir(spark, "inventory")
    run_inventory_forecast(spark, movements_of_export(export_files(spark, data_dir)), out_dir)
    return spark.read.parquet(f"{out_dir}/per_series_errors")


LOOK_BACK = 3
LEAST_CASES = 8


def next_month(flows: DataFrame) -> DataFrame:
    """Forecast the row after each series' last from its last three, with the error on held-out rows.

    A case is four successive rows of one split: three features and a label.  Each series has its own least
    squares fit, solved from the means and covariances of its training cases.  With fewer than 8 of them, or
    features that depend on each other, the forecast is their mean label; with none, the mean quantity of the series.
    """
    series, rows = Window.partitionBy(*SERIES), range(LOOK_BACK)
    by_month = series.orderBy("month")
    x = [F.col(f"x{i}") for i in rows]
    cases = ordered_split(flows).select("*", *[F.lag("quantity", LOOK_BACK - i).over(by_month).alias(f"x{i}") for i in rows],
                                        F.lag("split", LOOK_BACK).over(by_month).alias("first_split"))
    case = F.when(F.col("first_split") == F.col("split"), F.col("split"))

    y = F.col("quantity")
    cases = cases.select("*", case.alias("case"), F.avg(y).over(series).alias("mean"))
    cases = fit_over(cases, [f"x{i}" for i in rows], "quantity", series, F.col("case") == "train", least_cases=LEAST_CASES)

    def predicted(features: list[F.Column]) -> F.Column:
        return F.coalesce(fitted(features), F.col("my"), F.col("mean"))

    cases = cases.select("*", F.when(F.col("case") == "test", F.pow(y - predicted(x), 2)).alias("error"),
                         predicted([x[1], x[2], y]).alias("next"))
    return cases.groupBy(*SERIES).agg(
        F.max("month").alias("last_month"), F.max("n").alias("train_cases"), F.count_if(F.col("case") == "test").alias("test_cases"),
        F.avg("error").alias("test_mse"), F.max_by("next", "month").alias("forecast"))


def inventory_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's inflow and outflow of every product, from its last three months."""
    return next_month(_flows(spark, data_dir))


FORECASTERS = ("last", "one", "three")
#: Errors closer than this, relative to the lowest, count as equal.
EQUAL = 1e-9


def model_choice(flows: DataFrame) -> DataFrame:
    """Per series: how three forecasters did on its test rows, the best of them, and its forecast for the next row.

    'last' repeats the previous quantity; 'one' and 'three' are least squares fits on the previous one and
    three quantities.  Every row is forecast from the rows before it only, by fits over a growing window.
    With fewer than 8 cases, or no unique fit, the previous quantity is repeated.  Equal errors, and series
    without test rows, go to the forecaster named first.
    """
    split = ordered_split(flows)
    after = split.groupBy(*SERIES).agg(F.add_months(F.max("month"), 1).alias("month")).withColumn("split", F.lit("next"))
    in_order, past = _series(), _series().rowsBetween(Window.unboundedPreceding, -1)
    lags = [F.lag("quantity", LOOK_BACK - i).over(in_order).alias(f"x{i}") for i in range(LOOK_BACK)]
    rows = split.unionByName(after, allowMissingColumns=True).select("*", *lags)
    rows = fit_over(rows, ["x2"], "quantity", past, F.col("x2").isNotNull(), "one_", LEAST_CASES)
    rows = fit_over(rows, ["x0", "x1", "x2"], "quantity", past, F.col("x0").isNotNull(), "three_", LEAST_CASES)
    x = [F.col(f"x{i}") for i in range(LOOK_BACK)]
    forecasts = {"last": x[2], "one": F.coalesce(fitted(x[2:], "one_"), x[2]), "three": F.coalesce(fitted(x, "three_"), x[2])}
    rows = rows.select(*SERIES, "split", "quantity", *[f.alias(name) for name, f in forecasts.items()])

    tested = (F.col("split") == "test") & F.col("last").isNotNull()
    found = rows.groupBy(*SERIES).agg(
        F.count_if(tested).alias("tested"),
        *[F.avg(F.when(tested, F.abs(F.col(f) - F.col("quantity")))).alias(f"mae_{f}") for f in FORECASTERS],
        *[F.max(F.when(F.col("split") == "next", F.col(f))).alias(f"next_{f}") for f in FORECASTERS])
    bound = F.least(*[F.col(f"mae_{f}") for f in FORECASTERS]) * (1 + EQUAL)
    best = F.coalesce(*[F.when(F.col(f"mae_{f}") <= bound, F.lit(f)) for f in FORECASTERS], F.lit(FORECASTERS[0]))
    found = found.withColumn("best", best)
    forecast = F.coalesce(*[F.when(F.col("best") == f, F.col(f"next_{f}")) for f in FORECASTERS])
    return found.select(*SERIES, "tested", *[f"mae_{f}" for f in FORECASTERS], "best", forecast.alias("forecast"))


def inventory_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecaster that would have served each product best so far, and what it expects next."""
    return model_choice(_flows(spark, data_dir))


def first_movements(movements: DataFrame, n: int = 10) -> DataFrame:
    """The n earliest movements by parsed creation time, ties by movement_id."""
    ts = F.try_to_timestamp(F.trim(F.col("created_at")), F.lit("yyyy-MM-dd HH:mm:ss"))
    return (
        movements.select("movement_id", "product_name", "quantity", ts.alias("created_ts"))
        .where(F.col("created_ts").isNotNull())
        .orderBy("created_ts", "movement_id")
        .limit(n)
    )


def inventory_ordered_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_movements(read_table(spark, data_dir, "movements"))


# DuckDB SQL over the same tables stating what each query returns; the tests compare each job with it.
_CLEAN_SQL = r"""
    SELECT product_name AS product,
           CASE WHEN regexp_full_match(substr(trim(created_at), 1, 7), '[0-9]{4}-[0-9]{2}')
                THEN CAST(try_strptime(substr(trim(created_at), 1, 7), '%Y-%m') AS DATE) END AS month,
           round_even(quantity * 10000, 0) / 10000 AS quantity
    FROM movements
"""

INVENTORY_MONTHLY_FLOWS_SQL = f"""
    WITH c AS ({_CLEAN_SQL})
    SELECT product, CASE WHEN quantity > 0 THEN 'in' ELSE 'out' END AS direction, month,
           sum(abs(quantity)) AS quantity
    FROM c
    WHERE product IS NOT NULL AND month IS NOT NULL AND quantity IS NOT NULL AND quantity <> 0
      AND month < DATE '2021-09-01'
    GROUP BY ALL
"""

INVENTORY_MINMAX_BY_PRODUCT_SQL = f"""
    WITH f AS ({INVENTORY_MONTHLY_FLOWS_SQL})
    SELECT product, direction, month, quantity,
           CASE WHEN max(quantity) OVER s = min(quantity) OVER s THEN 0.0
                ELSE (quantity - min(quantity) OVER s) / (max(quantity) OVER s - min(quantity) OVER s) END AS scaled
    FROM f WINDOW s AS (PARTITION BY product, direction)
"""

INVENTORY_LAG_FEATURES_SQL = f"""
    WITH f AS ({INVENTORY_MONTHLY_FLOWS_SQL}),
    l AS (SELECT product, direction, month,
                 lag(quantity) OVER (PARTITION BY product, direction ORDER BY month) AS x, quantity AS y FROM f)
    SELECT * FROM l WHERE x IS NOT NULL
"""

_SPLIT_SQL = f"""
    WITH f AS ({INVENTORY_MONTHLY_FLOWS_SQL})
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY product, direction ORDER BY month)
                        <= (67 * count(*) OVER (PARTITION BY product, direction)) // 100
                   THEN 'train' ELSE 'test' END AS split
    FROM f
"""

INVENTORY_ORDERED_SPLIT_SQL = f"SELECT product, direction, month, split FROM ({_SPLIT_SQL}) s"

INVENTORY_NEXT_ROW_LABEL_SQL = f"""
    WITH f AS ({INVENTORY_MONTHLY_FLOWS_SQL})
    SELECT product, direction, month, quantity,
           lead(quantity) OVER (PARTITION BY product, direction ORDER BY month) AS label FROM f
"""

_PREDICTIONS_SQL = f"""
    WITH s AS ({_SPLIT_SQL}),
    r AS (SELECT product, direction, min(quantity) AS lo, max(quantity) AS hi FROM s WHERE split = 'train'
          GROUP BY ALL),
    v AS (SELECT s.*, CASE WHEN r.lo IS NULL THEN NULL WHEN r.hi = r.lo THEN 0.0
                           ELSE (s.quantity - r.lo) / (r.hi - r.lo) END AS scaled
          FROM s LEFT JOIN r USING (product, direction)),
    p AS (SELECT *, lag(scaled) OVER w AS x, lag(split) OVER w AS prev_split
          FROM v WINDOW w AS (PARTITION BY product, direction ORDER BY month)),
    q AS (SELECT *, CASE WHEN prev_split = split THEN split END AS pair_split FROM p),
    fit AS (SELECT product, direction, count(*) FILTER (WHERE pair_split = 'train') AS n,
                   avg(x) FILTER (WHERE pair_split = 'train') AS mx,
                   avg(scaled) FILTER (WHERE pair_split = 'train') AS my,
                   covar_pop(x, scaled) FILTER (WHERE pair_split = 'train') AS cxy,
                   var_pop(x) FILTER (WHERE pair_split = 'train') AS vx
            FROM q GROUP BY ALL)
    SELECT q.product, q.direction, q.month, q.scaled, q.pair_split,
           CASE WHEN q.pair_split IS NULL OR fit.n = 0 THEN NULL
                WHEN fit.n < 2 OR fit.vx = 0 THEN fit.my
                ELSE fit.my + (fit.cxy / fit.vx) * (q.x - fit.mx) END AS prediction
    FROM q JOIN fit USING (product, direction)
"""

INVENTORY_FORECAST_PER_PRODUCT_SQL = f"""
    WITH p AS ({_PREDICTIONS_SQL})
    SELECT product, direction,
           count(*) FILTER (WHERE pair_split = 'train') AS train_pairs,
           count(*) FILTER (WHERE pair_split = 'test') AS test_pairs,
           avg(pow(scaled - prediction, 2)) FILTER (WHERE pair_split = 'train') AS train_mse,
           avg(abs(scaled - prediction)) FILTER (WHERE pair_split = 'train') AS train_mae,
           avg(pow(scaled - prediction, 2)) FILTER (WHERE pair_split = 'test') AS test_mse,
           avg(abs(scaled - prediction)) FILTER (WHERE pair_split = 'test') AS test_mae
    FROM p GROUP BY product, direction
"""

INVENTORY_ALIGN_PREDICTIONS_SQL = f"""
    WITH p AS ({_PREDICTIONS_SQL})
    SELECT product, direction, month, scaled AS actual,
           CASE WHEN pair_split = 'train' THEN prediction END AS train_prediction,
           CASE WHEN pair_split = 'test' THEN prediction END AS test_prediction
    FROM p
"""

INVENTORY_ORDERED_FIRST_SQL = """
    SELECT movement_id, product_name, quantity, try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') AS created_ts
    FROM movements WHERE try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    ORDER BY created_ts, movement_id LIMIT 10
"""
