"""Fund forecast: which fund manager has the best profit margin next month.

Inputs are the cells of the financial-statement workbooks (one row per
non-empty cell) and the monthly holdings reports.  The jobs turn the cells
into a monthly margin series per fund, label each fund month with the next
calendar month's margin, convert holdings to local currency, join both into
a labelled holdings panel, store it, and train three MLlib regressors on it.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import local_rows, run_dir
from quarry.functions.scalar import epoch_seconds, month_start, parse_month_text, parse_plain_decimal
from quarry.operators.features import attach_codes, stddev_scaled, time_split
from quarry.operators.metrics import regression_errors, rmse_by
from quarry.operators.profiling import coverage, null_counts, rank_by_frequency
from quarry.operators.relational import key_set_diff, next_period_label
from quarry.sources.files import write_table
from quarry.sources.tables import read_table, table_path
from quarry.sources.workbook import sheet_table, workbook_cells

log = logging.getLogger(__name__)

FIRST_FUND_SHEET = 3
HEADER_ROW = 12
VALUE_ROW = 16
FIRST_COLUMN = 3
CUTOFF = "2022-02-01"
AMOUNTS = ("premium", "cost", "gains", "impairment", "market_value", "market_value_local")
FEATURES = (
    "fund_idx", "security_type", "sector", "currency_idx", "market_value_local", "premium_local",
    "cost_local", "gains_local", "impairment_local", "margin", "month_seconds",
)
FEATURE_NAMES = tuple("month" if f == "month_seconds" else f for f in FEATURES)
SEED = 1234


# ---------------------------------------------------------------- margin series

def margin_cells_by_column(cells: DataFrame) -> DataFrame:
    """Per fund sheet and column from the first data column: header text and value text.

    A sheet of a workbook is identified by (workbook, sheet_index); its name
    is the fund code.  Only header and value rows are read.
    """
    wanted = cells.where(
        (F.col("sheet_index") >= FIRST_FUND_SHEET)
        & F.col("row_no").isin(HEADER_ROW, VALUE_ROW)
        & (F.col("col_no") >= FIRST_COLUMN)
    )
    return wanted.groupBy("workbook", "sheet_index", "sheet", "col_no").agg(
        F.max(F.when(F.col("row_no") == HEADER_ROW, F.col("cell_value"))).alias("header"),
        F.max(F.when(F.col("row_no") == VALUE_ROW, F.col("cell_value"))).alias("value"),
    )


def header_prefix(columns: DataFrame) -> DataFrame:
    """Columns of the gap-free run of header cells starting at the first data column.

    Header columns are numbered in order per sheet; a column belongs to the
    run while its number equals its position, so the walk stops at the first
    column without a header cell.  One window per sheet (a sheet row is
    bounded by the sheet's width).
    """
    w = Window.partitionBy("workbook", "sheet_index").orderBy("col_no")
    headed = columns.where(F.col("header").isNotNull())
    return headed.withColumn("__pos", F.row_number().over(w)).where(
        F.col("col_no") - F.col("__pos") == FIRST_COLUMN - 1
    ).drop("__pos")


def margin_series_and_rejects(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(series, rejects): margins per (fund_code, month), and cells that failed to parse.

    The header is trimmed 'YYYY/MM' text (first day of that month); the value
    a plain decimal.  Missing or unparseable margins are skipped (zero is a
    value); repeated sheets give repeated rows.
    """
    run = header_prefix(margin_cells_by_column(cells)).select(
        "workbook", "sheet", "col_no", "header", "value",
        parse_month_text(F.col("header")).alias("month"),
        parse_plain_decimal(F.col("value")).alias("margin"),
    )
    series = run.where(F.col("month").isNotNull() & F.col("margin").isNotNull()).select(
        F.col("sheet").alias("fund_code"), "month", "margin"
    )
    rejects = run.where(
        F.col("month").isNull() | (F.col("value").isNotNull() & F.col("margin").isNull())
    ).select(
        "workbook", "sheet", "col_no",
        F.when(F.col("month").isNull(), F.lit(HEADER_ROW)).otherwise(F.lit(VALUE_ROW)).alias("row_no"),
        F.when(F.col("month").isNull(), F.col("header")).otherwise(F.col("value")).alias("cell_value"),
    )
    return series, rejects


def margin_series(cells: DataFrame) -> DataFrame:
    return margin_series_and_rejects(cells)[0]


def statement_cells(files: DataFrame) -> DataFrame:
    """The cells of statement workbooks (workbook, content) that the margin series reads.

    Summary sheets and rows other than the header and value rows are skipped
    while each workbook is parsed, so they never leave the task.
    """
    return workbook_cells(files, min_sheet_index=FIRST_FUND_SHEET, rows=[HEADER_ROW, VALUE_ROW])


# ---------------------------------------------------------------- holdings

# 1-based columns of a monthly holdings sheet (A, C, I, O, P, U, W, Y, Z, AA, AB) and their fields.
HOLDINGS_SHEET_COLUMNS = {
    1: "fund_code", 3: "report_date", 9: "security_type", 15: "sector", 16: "currency", 21: "premium",
    23: "cost", 25: "gains", 26: "impairment", 27: "market_value", 28: "market_value_local",
}
HOLDINGS_FIRST_ROW = 12


def read_holdings(files: DataFrame) -> DataFrame:
    """Typed holdings from the active sheets of monthly holdings workbooks (workbook, content).

    The report date is a day number, 1 being 1899-12-31, or 'YYYY-MM-DD' text.  Codes are whole numbers;
    amounts are rounded half up to cents.  Text stays as it is; numbers that do not parse are NULL.
    """
    raw = sheet_table(files, HOLDINGS_FIRST_ROW, HOLDINGS_SHEET_COLUMNS)
    serial = F.col("report_date").try_cast("double")
    report = F.when(serial.isNotNull(), F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).cast("int"))
                    ).otherwise(F.try_to_date(F.substring(F.trim("report_date"), 1, 10), "yyyy-MM-dd"))
    return raw.select(
        "fund_code", report.cast("timestamp_ntz").alias("report_ts"),
        F.col("security_type").try_cast("double").cast("int").alias("security_type"),
        F.col("sector").try_cast("double").cast("int").alias("sector"), "currency",
        *[F.round(F.col(a).try_cast("decimal(38,20)"), 2).try_cast("decimal(12,2)").alias(a) for a in AMOUNTS],
        F.col("workbook").alias("source_file"),
    )


def typed_holdings(holdings: DataFrame) -> DataFrame:
    """Holdings with a first-of-month ``month``; repeated rows kept."""
    return holdings.select(
        "fund_code",
        month_start(F.col("report_ts")).alias("month"),
        "security_type", "sector", "currency",
        *[F.col(a).cast("decimal(12,2)").alias(a) for a in AMOUNTS],
    )


def to_local_currency(typed: DataFrame) -> DataFrame:
    """Add the exchange rate and four amounts converted to local currency.

    rate = market_value_local / market_value rounded half up to cents (NULL on
    a NULL input or a zero market value); each amount × rate rounded half up
    to cents, NULL when it does not fit decimal(12,2).  Decimal arithmetic is
    exact, so the result does not depend on evaluation order.
    """
    rate = F.round(F.try_divide(F.col("market_value_local"), F.col("market_value")), 2).try_cast("decimal(12,2)")
    out = typed.withColumn("rate", rate)
    for a in ("premium", "cost", "gains", "impairment"):
        out = out.withColumn(f"{a}_local", F.round(F.col(a) * F.col("rate"), 2).try_cast("decimal(12,2)"))
    return out


def category_codes(holdings: DataFrame) -> DataFrame:
    """(column_name, value, idx): frequency codes of fund_code and currency."""
    return rank_by_frequency(holdings, ["fund_code", "currency"])


def build_panel(holdings: DataFrame, cells: DataFrame) -> DataFrame:
    """Each holding joined to its fund's margin and next month's margin (the label)."""
    local = to_local_currency(typed_holdings(holdings))
    coded = attach_codes(local, category_codes(holdings), ["fund_code", "currency"])
    labels = next_period_label(margin_series(cells), ["fund_code"], "month", "margin")
    joined = coded.join(labels.drop("next_month"), ["fund_code", "month"], "inner")
    return joined.select(
        "fund_code", "month", F.col("fund_code_idx").alias("fund_idx"), "security_type", "sector",
        F.col("currency_idx"), "market_value_local", "premium_local", "cost_local", "gains_local",
        "impairment_local", F.col("margin").cast("double").alias("margin"), F.col("label").cast("double").alias("label"),
    )


def store_panel(spark: SparkSession, panel: DataFrame, path: str) -> DataFrame:
    """Overwrite the panel table at ``path`` and read it back (cuts the lineage)."""
    write_table(panel, path)
    return spark.read.parquet(path)


def model_table(panel: DataFrame) -> DataFrame:
    """Panel rows with every feature and the label present, with split and scaled features.

    Scaling divides by the training rows' sample standard deviation, without
    centring.  The label is never a feature.
    """
    base = panel.withColumn("month_seconds", epoch_seconds(F.col("month")))
    complete = base.where(F.col("label").isNotNull())
    for f in FEATURES:
        complete = complete.where(F.col(f).isNotNull())
    complete = complete.withColumn("split", time_split("month", CUTOFF))
    scaled = stddev_scaled(complete, FEATURES, fit_rows=F.col("split") == "train", prefix="f_")
    return scaled.select(
        "fund_code", "month", "split", "label",
        *[F.col(f"f_{f}").alias(f"f_{n}") for f, n in zip(FEATURES, FEATURE_NAMES)],
    )


def regressors() -> dict[str, object]:
    cols = "features"
    return {
        "linear": LinearRegression(featuresCol=cols, labelCol="label", maxIter=10, regParam=0.3,
                                   elasticNetParam=0.8),
        "tree": DecisionTreeRegressor(featuresCol=cols, labelCol="label", maxDepth=5, maxBins=32, seed=SEED),
        "forest": RandomForestRegressor(featuresCol=cols, labelCol="label", numTrees=20, maxDepth=5,
                                        maxBins=32, seed=SEED),
    }


def fit_and_predict(table: DataFrame, model: str) -> DataFrame:
    """Fit one regressor on the training rows and predict every row."""
    assembler = VectorAssembler(inputCols=[f"f_{n}" for n in FEATURE_NAMES], outputCol="features")
    pipeline = Pipeline(stages=[assembler, regressors()[model]])
    fitted = pipeline.fit(table.where(F.col("split") == "train"))
    return fitted.transform(table).drop("features")


def split_rmse(predictions: DataFrame) -> DataFrame:
    """(split, rows, rmse) of a prediction table."""
    return rmse_by(predictions, "split", "label", "prediction")


def rank_funds(predictions: DataFrame, n: int = 5) -> DataFrame:
    """The n funds with the highest unweighted mean prediction over test rows."""
    return (
        predictions.where(F.col("split") == "test")
        .groupBy("fund_code").agg(F.avg("prediction").alias("mean_prediction"))
        .orderBy(F.col("mean_prediction").desc(), F.col("fund_code").asc())
        .limit(n)
    )


# ---------------------------------------------------------------- jobs

def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "holdings"), read_table(spark, data_dir, "margin_cells")


def stored_series(spark: SparkSession, cells: DataFrame, out_dir: str) -> DataFrame:
    """The margin series, stored with all cells that failed to parse (tables ``series`` and ``rejects``)."""
    for name, table in zip(("series", "rejects"), margin_series_and_rejects(cells)):
        write_table(table, f"{out_dir}/{name}")
    log.warning("%d statement cells failed to parse; see %s/rejects", spark.read.parquet(f"{out_dir}/rejects").count(), out_dir)
    return spark.read.parquet(f"{out_dir}/series")


def fund_margin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin per fund and month from the statement cells; cells that fail to parse are stored beside it."""
    return stored_series(spark, read_table(spark, data_dir, "margin_cells"), run_dir(spark, "fund_margins"))


def _workbooks(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Collected workbook files.  Each file is work for a task, so they are dealt out before they are parsed."""
    files = spark.read.parquet(table_path(data_dir, name)).select("workbook", "content")
    return files.repartition(spark.sparkContext.defaultParallelism, "workbook")


def fund_margin_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin per fund and month, read from the statement workbooks themselves."""
    return stored_series(spark, statement_cells(_workbooks(spark, data_dir, "statement_workbooks")), run_dir(spark, "fund_margins"))


def holdings_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monthly holdings, read from the holdings workbooks themselves."""
    return typed_holdings(read_holdings(_workbooks(spark, data_dir, "holdings_workbooks")))


def fund_next_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_period_label(margin_series(read_table(spark, data_dir, "margin_cells")),
                             ["fund_code"], "month", "margin")


def fund_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage(margin_series(read_table(spark, data_dir, "margin_cells")), "fund_code", "margin",
                    alias="months")


def fund_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    holdings, cells = _load(spark, data_dir)
    return key_set_diff(holdings, "fund_code", margin_series(cells), "fund_code", "holdings_only",
                        "margins_only", name="fund_code")


def fund_top_margins_after(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    series = margin_series(read_table(spark, data_dir, "margin_cells"))
    return (
        series.where(F.col("month") > F.lit(CUTOFF).cast("date"))
        .orderBy(F.col("margin").desc(), F.col("fund_code").asc(), F.col("month").asc())
        .limit(n)
    )


def fund_persistence_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error catalogue of the naive forecast 'next month's margin equals this month's'."""
    labels = fund_next_month_label(spark, data_dir)
    return regression_errors(labels, "label", "margin", predictors=1)


def holdings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_holdings(read_table(spark, data_dir, "holdings"))


def holdings_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(read_table(spark, data_dir, "holdings"))


def holdings_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_codes(read_table(spark, data_dir, "holdings"))


def holdings_local_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    local = to_local_currency(typed_holdings(read_table(spark, data_dir, "holdings")))
    return local.select("fund_code", "month", "currency", "market_value", "rate", "premium_local",
                        "cost_local", "gains_local", "impairment_local")


def report_inputs(holdings: DataFrame, cells: DataFrame) -> None:
    """Log the NULL counts of the holdings and how many months the margins cover."""
    log.info("holdings NULL counts: %s", null_counts(holdings).collect()[0].asDict())
    months = coverage(margin_series(cells), "fund_code", "margin", alias="months").agg(
        F.count("*").alias("funds"), F.min("months").alias("fewest"), F.max("months").alias("most")).collect()[0]
    log.info("margin panel coverage: %s", months.asDict())


def stored_panel(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Build the labelled panel, report NULL counts and coverage, store it and read it back."""
    holdings, cells = _load(spark, data_dir)
    if report:
        report_inputs(holdings, cells)
    return store_panel(spark, build_panel(holdings, cells), f"{run_dir(spark, 'fund_panel')}/panel")


def fund_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_panel(spark, data_dir)


def fund_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    holdings, cells = _load(spark, data_dir)
    panel = build_panel(holdings, cells)
    return panel.select("fund_code", "month", time_split("month", CUTOFF).alias("split"))


def fund_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_table(stored_panel(spark, data_dir, report=False))


def _model_split_rmse(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    table = model_table(stored_panel(spark, data_dir, report=False)).persist()
    try:
        out = split_rmse(fit_and_predict(table, model))
        return local_rows(spark, out.collect(), "split string, rows long, rmse double")
    finally:
        table.unpersist()


def fund_margin_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_split_rmse(spark, data_dir, "linear")


def fund_margin_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_split_rmse(spark, data_dir, "tree")


def fund_margin_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_split_rmse(spark, data_dir, "forest")


def fund_rank_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five funds by the forest's mean test prediction."""
    table = model_table(stored_panel(spark, data_dir, report=False)).persist()
    try:
        preds = fit_and_predict(table, "forest")
        return local_rows(spark, rank_funds(preds).collect(), "fund_code string, mean_prediction double")
    finally:
        table.unpersist()


def run_fund_forecast(spark: SparkSession, holdings: DataFrame, cells: DataFrame, out_dir: str,
                      n: int = 5) -> tuple[DataFrame, DataFrame]:
    """Store the panel, fit the three regressors, store the winner's predictions.

    Returns (top funds, per-model RMSE table).  The winner has the lowest test
    RMSE; the baseline predicts the mean training label.
    """
    report_inputs(holdings, cells)
    panel = store_panel(spark, build_panel(holdings, cells), f"{out_dir}/panel")
    table = model_table(panel).persist()
    try:
        scores, best, best_rmse = [], None, None
        mean_label = table.where(F.col("split") == "train").agg(F.avg("label")).collect()[0][0]
        base = table.withColumn("prediction", F.lit(mean_label).cast("double"))
        for r in split_rmse(base).collect():
            scores.append(("baseline", r["split"], r["rows"], r["rmse"]))
        for name in regressors():
            preds = fit_and_predict(table, name)
            path = f"{out_dir}/predictions_{name}"
            write_table(preds.select("fund_code", "month", "split", "label", "prediction"), path)
            stored = spark.read.parquet(path)
            for r in split_rmse(stored).collect():
                scores.append((name, r["split"], r["rows"], r["rmse"]))
                if r["split"] == "test" and (best_rmse is None or r["rmse"] < best_rmse):
                    best, best_rmse = name, r["rmse"]
        score_df = local_rows(spark, scores, "model string, split string, rows long, rmse double")
        write_table(score_df, f"{out_dir}/scores")
        log.info("fund model RMSE: %s; winner %s", scores, best)
        top = rank_funds(spark.read.parquet(f"{out_dir}/predictions_{best}"), n)
        return top, score_df
    finally:
        table.unpersist()


def fund_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    holdings, cells = _load(spark, data_dir)
    top, _scores = run_fund_forecast(spark, holdings, cells, run_dir(spark, "fund_forecast"))
    return top


def outlook_features(holdings: DataFrame, margins: DataFrame) -> DataFrame:
    """Each holding with its fund's margin of that month, next month's margin (NULL if there is none), and all features.

    Features that are missing take the column's mean, so every fund gets a forecast.
    """
    typed = typed_holdings(holdings)
    coded = attach_codes(to_local_currency(typed), category_codes(holdings), ["fund_code", "currency"])
    nexts = margins.select("fund_code", F.add_months("month", -1).alias("month"), F.col("margin").alias("label"))
    panel = (coded.join(margins, ["fund_code", "month"]).join(nexts, ["fund_code", "month"], "left")
             .withColumnRenamed("fund_code_idx", "fund_idx").withColumn("month_seconds", epoch_seconds(F.col("month"))))
    means = panel.agg(*[F.avg(f).alias(f) for f in FEATURES if f != "margin"]).first().asDict()
    filled = [F.coalesce(F.col(f).cast("double"), F.lit(means.get(f) or 0.0)).alias(f"f_{name}") for f, name in zip(FEATURES, FEATURE_NAMES)]
    return panel.select("fund_code", "month", "margin", "label", *filled)


def expected_margins(panel: DataFrame, month) -> DataFrame:
    """(fund_code, expected): each fund's margin for the month after ``month``, the mean over its holdings in ``month``.

    Learned from earlier months only, whose labels were known by then.
    """
    known = panel.where((F.col("month") < F.lit(month)) & F.col("label").isNotNull())
    current = panel.where(F.col("month") == F.lit(month))
    if known.isEmpty():  # nothing to learn from: margins stay as they are
        return current.groupBy("fund_code").agg(F.avg("margin").alias("expected"))
    assembler = VectorAssembler(inputCols=[f"f_{n}" for n in FEATURE_NAMES], outputCol="features")
    # Margins move little from month to month, so a penalty on the coefficients would only pull funds to the mean.
    model = Pipeline(stages=[assembler, LinearRegression(labelCol="label", regParam=0.0)]).fit(known)
    return model.transform(current).groupBy("fund_code").agg(F.avg("prediction").alias("expected"))


def run_fund_outlook(spark: SparkSession, holdings: DataFrame, cells: DataFrame, out_dir: str) -> DataFrame:
    """Rank funds by the margin expected for the month after the last statement.

    Stores the holdings, their NULL counts, the months covered per fund, the labelled panel and the
    predictions below ``out_dir``.  ``backtest`` is what the same method expected for the last month.
    """
    series = stored_series(spark, cells, out_dir)
    write_table(holdings, f"{out_dir}/holdings")
    holdings = spark.read.parquet(f"{out_dir}/holdings")
    write_table(null_counts(holdings), f"{out_dir}/holdings_nulls")
    write_table(coverage(series, "fund_code", "margin", alias="months"), f"{out_dir}/coverage")
    margins = series.groupBy("fund_code", "month").agg(F.avg("margin").alias("margin"))
    panel = store_panel(spark, outlook_features(holdings, margins), f"{out_dir}/panel")
    last = margins.agg(F.max("month")).first()[0]
    if last is None:
        return spark.createDataFrame([], "fund_code string, margin double, backtest double, prediction double, rank int")
    before = spark.range(1).select(F.add_months(F.lit(last), -1)).first()[0]
    found = (panel.where(F.col("month") == F.lit(last)).groupBy("fund_code").agg(F.avg("margin").alias("margin"))
             .join(expected_margins(panel, before).withColumnRenamed("expected", "backtest"), "fund_code", "left")
             .join(expected_margins(panel, last).withColumnRenamed("expected", "prediction"), "fund_code"))
    ranked = found.withColumn("rank", F.row_number().over(Window.orderBy(F.col("prediction").desc(), "fund_code")))  # one row a fund
    write_table(ranked.select("fund_code", "margin", "backtest", "prediction", "rank"), f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


def fund_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margins expected for the month without statements, from the workbooks themselves."""
    return run_fund_outlook(spark, read_holdings(_workbooks(spark, data_dir, "holdings_workbooks")),
                            statement_cells(_workbooks(spark, data_dir, "statement_workbooks")), run_dir(spark, "fund_outlook"))


# DuckDB SQL over the same tables stating what each query returns; the tests compare each job with it.
_SERIES_SQL = r"""
    WITH hdr AS (SELECT workbook, sheet_index, sheet, col_no, cell_value AS header
                 FROM margin_cells WHERE sheet_index >= 3 AND row_no = 12 AND col_no >= 3),
    gap AS (SELECT workbook, sheet_index, min(c) AS stop FROM (
              SELECT h.workbook, h.sheet_index, h.col_no + 1 AS c FROM hdr h
              WHERE NOT EXISTS (SELECT 1 FROM hdr x WHERE x.workbook = h.workbook
                                AND x.sheet_index = h.sheet_index AND x.col_no = h.col_no + 1)
              UNION ALL
              SELECT workbook, sheet_index, 3 FROM hdr GROUP BY workbook, sheet_index
              HAVING count(*) FILTER (WHERE col_no = 3) = 0) g
            GROUP BY workbook, sheet_index),
    val AS (SELECT workbook, sheet_index, col_no, cell_value AS value
            FROM margin_cells WHERE sheet_index >= 3 AND row_no = 16),
    run AS (SELECT h.sheet, h.header, v.value FROM hdr h
            JOIN gap g ON g.workbook = h.workbook AND g.sheet_index = h.sheet_index AND h.col_no < g.stop
            LEFT JOIN val v ON v.workbook = h.workbook AND v.sheet_index = h.sheet_index AND v.col_no = h.col_no),
    parsed AS (SELECT sheet AS fund_code,
                 CASE WHEN regexp_full_match(trim(header), '[0-9]{4}/[0-9]{2}')
                      THEN CAST(try_strptime(trim(header), '%Y/%m') AS DATE) END AS month,
                 CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?')
                      THEN CAST(trim(value) AS DOUBLE) END AS margin
               FROM run)
    SELECT fund_code, month, margin FROM parsed WHERE month IS NOT NULL AND margin IS NOT NULL
"""

FUND_MARGIN_SERIES_SQL = _SERIES_SQL

FUND_NEXT_MONTH_LABEL_SQL = f"""
    WITH s AS ({_SERIES_SQL})
    SELECT a.fund_code, a.month, b.month AS next_month, a.margin, b.margin AS label
    FROM s a JOIN s b ON a.fund_code = b.fund_code AND b.month = a.month + INTERVAL 1 MONTH
"""

FUND_PANEL_COVERAGE_SQL = f"""
    WITH s AS ({_SERIES_SQL}) SELECT fund_code, COUNT(margin) AS months FROM s GROUP BY fund_code
"""

FUND_KEY_DIFF_SQL = f"""
    WITH s AS ({_SERIES_SQL}),
    h AS (SELECT DISTINCT fund_code FROM holdings WHERE fund_code IS NOT NULL),
    m AS (SELECT DISTINCT fund_code FROM s)
    SELECT fund_code, 'holdings_only' AS side FROM h WHERE fund_code NOT IN (SELECT fund_code FROM m)
    UNION ALL
    SELECT fund_code, 'margins_only' FROM m WHERE fund_code NOT IN (SELECT fund_code FROM h)
"""

FUND_TOP_MARGINS_AFTER_SQL = f"""
    WITH s AS ({_SERIES_SQL})
    SELECT fund_code, month, margin FROM s WHERE month > DATE '2022-02-01'
    ORDER BY margin DESC, fund_code, month LIMIT 5
"""

FUND_PERSISTENCE_ERRORS_SQL = f"""
    WITH l AS ({FUND_NEXT_MONTH_LABEL_SQL}),
    e AS (SELECT label AS y, margin AS p, label - margin AS e FROM l),
    a AS (SELECT count(*) AS n, avg(e * e) AS mse, avg(abs(e)) AS mae, sum(e * e) AS sse,
                 var_pop(y) * count(y) AS sst,
                 avg(abs(e) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
                 count(*) FILTER (WHERE y <= -1 OR p <= -1) AS bad,
                 avg(pow(ln(1 + y) - ln(1 + p), 2)) FILTER (WHERE y > -1 AND p > -1) AS msle
          FROM e)
    SELECT n, mse, sqrt(mse) AS rmse, mae,
           CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2,
           CASE WHEN sst > 0 AND n > 2 THEN 1 - (sse / sst) * (n - 1) / (n - 2) END AS adj_r2,
           mape, CASE WHEN bad = 0 THEN msle END AS msle, CASE WHEN bad = 0 THEN sqrt(msle) END AS rmsle
    FROM a
"""

_TYPED_HOLDINGS_SQL = """
    SELECT fund_code, CAST(date_trunc('month', report_ts) AS DATE) AS month, security_type, sector,
           currency, premium, cost, gains, impairment, market_value, market_value_local
    FROM holdings
"""

HOLDINGS_MONTHLY_SQL = _TYPED_HOLDINGS_SQL

HOLDINGS_NULL_COUNTS_SQL = """
    SELECT count(*) FILTER (WHERE fund_code IS NULL) AS fund_code,
           count(*) FILTER (WHERE report_ts IS NULL) AS report_ts,
           count(*) FILTER (WHERE security_type IS NULL) AS security_type,
           count(*) FILTER (WHERE sector IS NULL) AS sector,
           count(*) FILTER (WHERE currency IS NULL) AS currency,
           count(*) FILTER (WHERE premium IS NULL) AS premium,
           count(*) FILTER (WHERE cost IS NULL) AS cost,
           count(*) FILTER (WHERE gains IS NULL) AS gains,
           count(*) FILTER (WHERE impairment IS NULL) AS impairment,
           count(*) FILTER (WHERE market_value IS NULL) AS market_value,
           count(*) FILTER (WHERE market_value_local IS NULL) AS market_value_local,
           count(*) FILTER (WHERE source_file IS NULL) AS source_file
    FROM holdings
"""

HOLDINGS_CATEGORY_INDEX_SQL = """
    WITH v AS (SELECT 'fund_code' AS column_name, fund_code AS value FROM holdings
               UNION ALL SELECT 'currency', currency FROM holdings),
    c AS (SELECT column_name, value, count(*) AS cnt FROM v WHERE value IS NOT NULL GROUP BY ALL)
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) - 1 AS DOUBLE) AS idx
    FROM c
"""

# Exact cent arithmetic in integers: rate and amounts rounded half away from zero.
_LOCAL_SQL = f"""
    WITH t AS ({_TYPED_HOLDINGS_SQL}),
    c AS (SELECT *, CAST(market_value * 100 AS HUGEINT) AS mv_c,
                 CAST(market_value_local * 100 AS HUGEINT) AS mvl_c FROM t),
    r AS (SELECT *, CASE WHEN mv_c IS NULL OR mvl_c IS NULL OR mv_c = 0 THEN NULL
                         ELSE sign(mvl_c) * sign(mv_c) * ((2 * abs(mvl_c) * 100 + abs(mv_c)) // (2 * abs(mv_c)))
                    END AS rate_raw FROM c),
    r2 AS (SELECT *, CASE WHEN abs(rate_raw) < 1000000000000 THEN rate_raw END AS rate_c FROM r),
    a AS (SELECT *,
            CAST(premium * 100 AS HUGEINT) * rate_c AS p4, CAST(cost * 100 AS HUGEINT) * rate_c AS c4,
            CAST(gains * 100 AS HUGEINT) * rate_c AS g4, CAST(impairment * 100 AS HUGEINT) * rate_c AS i4
          FROM r2),
    cents AS (SELECT *,
            sign(p4) * ((abs(p4) + 50) // 100) AS p_c, sign(c4) * ((abs(c4) + 50) // 100) AS c_c,
            sign(g4) * ((abs(g4) + 50) // 100) AS g_c, sign(i4) * ((abs(i4) + 50) // 100) AS i_c
          FROM a)
    SELECT fund_code, month, security_type, sector, currency, market_value, market_value_local,
           CAST(rate_c AS DECIMAL(38,0)) / 100 AS rate,
           CASE WHEN abs(p_c) < 1000000000000 THEN CAST(p_c AS DECIMAL(38,0)) / 100 END AS premium_local,
           CASE WHEN abs(c_c) < 1000000000000 THEN CAST(c_c AS DECIMAL(38,0)) / 100 END AS cost_local,
           CASE WHEN abs(g_c) < 1000000000000 THEN CAST(g_c AS DECIMAL(38,0)) / 100 END AS gains_local,
           CASE WHEN abs(i_c) < 1000000000000 THEN CAST(i_c AS DECIMAL(38,0)) / 100 END AS impairment_local
    FROM cents
"""

HOLDINGS_LOCAL_CURRENCY_SQL = f"""
    SELECT fund_code, month, currency, market_value, rate, premium_local, cost_local, gains_local,
           impairment_local FROM ({_LOCAL_SQL}) l
"""

FUND_PANEL_SQL = f"""
    WITH l AS ({_LOCAL_SQL}), idx AS ({HOLDINGS_CATEGORY_INDEX_SQL}), lab AS ({FUND_NEXT_MONTH_LABEL_SQL})
    SELECT l.fund_code, l.month, f.idx AS fund_idx, l.security_type, l.sector, c.idx AS currency_idx,
           l.market_value_local, l.premium_local, l.cost_local, l.gains_local, l.impairment_local,
           lab.margin, lab.label
    FROM l
    LEFT JOIN idx f ON f.column_name = 'fund_code' AND f.value = l.fund_code
    LEFT JOIN idx c ON c.column_name = 'currency' AND c.value = l.currency
    JOIN lab ON lab.fund_code = l.fund_code AND lab.month = l.month
"""

FUND_TIME_SPLIT_SQL = f"""
    SELECT fund_code, month, CASE WHEN month < DATE '2022-02-01' THEN 'train' ELSE 'test' END AS split
    FROM ({FUND_PANEL_SQL}) p
"""
