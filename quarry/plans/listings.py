"""Marketplace listings: clean, profile and featurise scraped listing text,
then compare rating-class models.

Two cleanings exist.  The lenient one keeps every unflagged listing, caps
the price and imputes medians; the strict one keeps only listings with a
rating out of 5 and derives a three-level rating class.  Everything is
native column expressions plus single aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import local_rows, run_dir
from quarry.functions.scalar import inner_path, parse_plain_decimal, round_half_even, strip_tokens, threshold_class
from quarry.operators.features import hash_split
from quarry.operators.neighbors import bagged_knn_accuracy
from quarry.operators.profiling import (
    bin_index, correlation_matrix, filter_funnel, histogram, joint_counts, profile_text,
)
from quarry.operators.quantiles import fill_median
from quarry.sources.files import write_table
from quarry.sources.raw_text import repair_lines, rule_report, split_fields
from quarry.sources.tables import read_table, table_path

FLAG = "Average price may be skewed, outlier found"
CUTS_A = (3.2, 4.1)
CUTS_B = (4.8, 4.98)
PRICE_CAP = 5.0
SEED = 13
TRAIN_SHARE = 0.75
DEPTHS = (3, 4, 5, 6)
FRACTIONS = (0.3, 0.4, 0.5, 0.6)
TEXT_COLUMNS = ("vendor", "category", "item", "price", "origin", "destination", "rating", "remarks")


def not_flagged() -> F.Column:
    return ~F.col("remarks").eqNullSafe(F.lit(FLAG))


def price_num(strip_tilde: bool = True) -> tuple[F.Column, F.Column]:
    """(price, rating) parsed from text: ' BTC' removed from price; '/5' (and '~') from rating."""
    price = parse_plain_decimal(strip_tokens(F.col("price"), [" BTC"]))
    rating_tokens = ["/5", "~"] if strip_tilde else ["/5"]
    rating = parse_plain_decimal(strip_tokens(F.col("rating"), rating_tokens))
    return price, rating


def parsed(listings: DataFrame) -> DataFrame:
    price, rating = price_num()
    return listings.select("listing_id", price.alias("price_num"), rating.alias("rating_num"))


def clean_lenient(listings: DataFrame) -> DataFrame:
    """Drop flagged rows, reduce categories, parse (a '~' rating fails), cap price at 5,
    fill each column's own median over the kept rows and round (4 and 2 places, half to even)."""
    price, rating = price_num(strip_tilde=False)
    kept = listings.where(not_flagged()).select(
        "listing_id", "vendor", inner_path("category").alias("category"), "item",
        price.alias("price"), rating.alias("rating"),
    ).where(F.col("price") <= PRICE_CAP)
    filled = fill_median(kept, ["price", "rating"])
    return filled.select(
        "listing_id", "vendor", "category", "item",
        round_half_even("price", 4).alias("price"), round_half_even("rating", 2).alias("rating"),
    )


def strict_features(listings: DataFrame) -> DataFrame:
    """Unflagged listings with a rating out of 5 and a price: parsed numbers, inner
    category and rating_class (cuts 3.2 and 4.1, closed on the right)."""
    price, rating = price_num()
    kept = listings.where(
        not_flagged() & F.col("rating").isNotNull() & F.col("rating").endswith("/5") & F.col("price").isNotNull()
    )
    out = kept.select(
        "listing_id", "vendor", inner_path("category").alias("category"),
        price.alias("price"), rating.alias("rating"),
    )
    return out.withColumn("rating_class", threshold_class("rating", CUTS_A))


def model_rows(listings: DataFrame) -> DataFrame:
    """Strict features with price, category and class present, split 75/25 by listing."""
    feats = strict_features(listings).where(
        F.col("price").isNotNull() & F.col("category").isNotNull() & F.col("rating_class").isNotNull()
    )
    return feats.select(
        "listing_id", "price", "category", F.col("rating_class").cast("double").alias("label"),
        hash_split(["listing_id"], SEED, TRAIN_SHARE).alias("split"),
    )


def _encoded_pipeline(classifier) -> Pipeline:
    indexer = StringIndexer(inputCol="category", outputCol="category_code", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["category_code"], outputCols=["category_vec"], dropLast=False)
    assembler = VectorAssembler(inputCols=["price", "category_vec"], outputCol="features")
    return Pipeline(stages=[indexer, onehot, assembler, classifier])


def _test_accuracy(fitted, test: DataFrame) -> float:
    pred = fitted.transform(test)
    return pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]


def depth_sweep(rows: DataFrame, model: str, depths=DEPTHS) -> list[tuple[int, float]]:
    """Held-out accuracy of a tree or a 100-tree forest (≥ 4 rows per leaf) at each depth."""
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    out = []
    for d in depths:
        if model == "tree":
            clf = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=d, seed=SEED)
        else:
            clf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=d,
                                         minInstancesPerNode=4, seed=SEED)
        out.append((d, _test_accuracy(_encoded_pipeline(clf).fit(train), test)))
    return out


def encoding_stages(output: str = "features") -> list:
    """Category indicators (none dropped) beside the price, as one feature vector."""
    return [
        StringIndexer(inputCol="category", outputCol="category_code", handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_code"], outputCols=["category_vec"], dropLast=False),
        VectorAssembler(inputCols=["price", "category_vec"], outputCol=output),
    ]


def knn_features(rows: DataFrame) -> DataFrame:
    """(listing_id, split, label, price, category) for the neighbour search."""
    return rows.select("listing_id", "split", F.col("label").cast("int").alias("label"), "price", "category")


# ---------------------------------------------------------------- jobs

def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lenient(_listings(spark, data_dir))


def listings_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_features(_listings(spark, data_dir))


def listings_inner_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listings(spark, data_dir).select("listing_id", "category", inner_path("category").alias("inner_category"))


def listings_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(_listings(spark, data_dir))


def listings_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    c = F.col
    return filter_funnel(_listings(spark, data_dir), [
        ("all", F.lit(True)),
        ("not_flagged", not_flagged()),
        ("has_rating", c("rating").isNotNull()),
        ("rating_out_of_5", c("rating").endswith("/5")),
        ("has_price", c("price").isNotNull()),
        ("price_in_btc", c("price").endswith(" BTC")),
    ])


EXPORT_FIELDS = ("vendor", "category", "item", "item_description", "price", "origin", "destination", "rating", "remarks")


def repaired_export(lines: DataFrame, rules: DataFrame, out_dir: str) -> DataFrame:
    """The repaired lines (line_no, line, hits) of a listings export, stored in ``repaired`` below ``out_dir``."""
    write_table(repair_lines(lines, rules), f"{out_dir}/repaired")
    return lines.sparkSession.read.parquet(f"{out_dir}/repaired")


def listings_of_export(repaired: DataFrame, out_dir: str) -> DataFrame:
    """Clean listings from repaired lines.

    Stores the lines that are not nine sound fields in ``rejects`` and the rows left after each
    step in ``funnel``, below ``out_dir``.
    """
    fields = repaired.select("line_no", "line", split_fields(F.col("line"), EXPORT_FIELDS).alias("f"))
    write_table(fields.where("f IS NULL").select("line_no", "line"), f"{out_dir}/rejects")
    listings = fields.select(F.col("line_no").alias("listing_id"), "f.*", F.col("f").isNotNull().alias("sound"))
    price, _ = price_num(strip_tilde=False)
    write_table(filter_funnel(listings, [
        ("all", F.lit(True)), ("nine_fields", F.col("sound")), ("not_flagged", not_flagged()),
        ("has_price", price.isNotNull()), ("price_up_to_5", price <= PRICE_CAP)]), f"{out_dir}/funnel")
    return clean_lenient(listings.where("sound")).withColumnRenamed("listing_id", "line_no")


def _export(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(spark.read.parquet(table_path(data_dir, name)) for name in ("listings_raw_lines", "listing_repair_rules"))


def listings_repair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of the raw export each repair rule changed; the repaired text is stored."""
    lines, rules = _export(spark, data_dir)
    return rule_report(repaired_export(lines, rules, run_dir(spark, "listings_export")), rules)


def listings_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings from the raw export, with repaired text, rejected lines and row counts stored."""
    out_dir = run_dir(spark, "listings_export")
    return listings_of_export(repaired_export(*_export(spark, data_dir), out_dir), out_dir)


def listings_rating_class(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed(_listings(spark, data_dir))
    return p.select(
        "listing_id", "rating_num",
        threshold_class("rating_num", CUTS_A).alias("class_a"),
        threshold_class("rating_num", CUTS_B).alias("class_b"),
    )


def listings_fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed(_listings(spark, data_dir)).select(
        "listing_id", F.col("price_num").alias("price"), F.col("rating_num").alias("rating"))
    return fill_median(p, ["price", "rating"])


def listings_fill_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed(_listings(spark, data_dir)).select(
        "listing_id", F.col("price_num").alias("price"), F.col("rating_num").alias("rating"))
    return fill_median(p, ["price", "rating"], approx=True)


def class_balance(features: DataFrame) -> DataFrame:
    """(rating_class, cnt, share) over the classes present; share of all input rows."""
    counts = features.groupBy("rating_class").agg(F.count("*").alias("cnt"))
    total = features.count()
    return counts.where(F.col("rating_class").isNotNull()).select(
        "rating_class", "cnt", (F.col("cnt") / F.lit(float(total))).alias("share")
    )


def listings_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance(listings_features(spark, data_dir))


def listings_joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = listings_features(spark, data_dir)
    st = feats.agg(F.min("price").alias("lo"), F.max("price").alias("hi")).collect()[0]
    if st["lo"] is None:
        price_bin = F.lit(None).cast("int")
    else:
        lo, hi = float(st["lo"]), float(st["hi"])
        price_bin = F.when(F.col("price").isNotNull(), bin_index(F.col("price"), lo, (hi - lo) / 10, 10))
    return joint_counts(feats, {
        "price_class": (price_bin, F.col("rating_class")),
        "category_class": (F.col("category"), F.col("rating_class")),
    })


def listings_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(listings_clean(spark, data_dir), "price", 20)


def listings_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(listings_features(spark, data_dir), ["price", "rating", "rating_class"])


def listings_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text(_listings(spark, data_dir), TEXT_COLUMNS)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(_listings(spark, data_dir))


def listings_tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir).persist()
    try:
        return local_rows(spark, depth_sweep(rows, "tree"), "depth int, accuracy double")
    finally:
        rows.unpersist()


def listings_forest_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir).persist()
    try:
        return local_rows(spark, depth_sweep(rows, "forest"), "depth int, accuracy double")
    finally:
        rows.unpersist()


def listings_bagged_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return bagged_knn_accuracy(knn_features(rows), FRACTIONS, k=5, bags=10, seed=SEED)


LEARNING_STEPS = (1, 2, 3, 4, 5)
NETWORKS = {"128-64-32": (128, 64, 32), "64-64-64": (64, 64, 64), "128-64-64-32": (128, 64, 64, 32)}
NETWORK_STEPS = (10, 30)


def listings_rating_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MSE and test MAE of a linear rating regression after each of five optimiser steps."""
    from quarry.operators.models import linear_learning_curve

    feats = strict_features(_listings(spark, data_dir)).where(
        F.col("price").isNotNull() & F.col("category").isNotNull() & F.col("rating").isNotNull()
    ).withColumn("split", hash_split(["listing_id"], SEED, TRAIN_SHARE)).persist()
    try:
        return linear_learning_curve(feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test"),
                                     LEARNING_STEPS, encoding_stages(), label="rating")
    finally:
        feats.unpersist()


def listings_network_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test loss and accuracy of three perceptron shapes on the fine rating classes
    (cuts 4.8 and 4.98), after each number of training steps."""
    from quarry.operators.models import compare_networks

    feats = strict_features(_listings(spark, data_dir)).select(
        "listing_id", "price", "category", threshold_class("rating", CUTS_B).cast("double").alias("label")
    ).where(F.col("price").isNotNull() & F.col("category").isNotNull() & F.col("label").isNotNull())
    feats = feats.withColumn("split", hash_split(["listing_id"], SEED, TRAIN_SHARE)).persist()
    try:
        return compare_networks(
            feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test"), 3,
            NETWORKS, NETWORK_STEPS, encoding_stages(), seed=SEED,
        )
    finally:
        feats.unpersist()


def listings_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree and forest depth sweeps and bagged neighbours, compared by held-out accuracy.

    Also logs the strict-cleaning funnel and the class balance.
    """
    import logging

    log = logging.getLogger(__name__)
    listings = _listings(spark, data_dir)
    log.info("listing funnel: %s", [tuple(r) for r in listings_filter_funnel(spark, data_dir).collect()])
    log.info("class balance: %s", [tuple(r) for r in class_balance(strict_features(listings)).collect()])
    rows = model_rows(listings).persist()
    try:
        out = [("tree", float(d), a) for d, a in depth_sweep(rows, "tree")]
        out += [("forest", float(d), a) for d, a in depth_sweep(rows, "forest")]
        knn = bagged_knn_accuracy(knn_features(rows), FRACTIONS, k=5, bags=10, seed=SEED).collect()
        out += [("bagged_knn", r["fraction"], r["accuracy"]) for r in knn]
        return local_rows(spark, out, "model string, setting double, accuracy double")
    finally:
        rows.unpersist()


# DuckDB SQL over the same tables stating what each query returns; the tests compare each job with it.
_NUM = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _parse_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), {_NUM}) THEN CAST(trim({expr}) AS DOUBLE) END"


_INNER_SQL = """CASE WHEN category IS NULL THEN NULL
         WHEN len(string_split(category, '/')) >= 3
              THEN array_to_string(string_split(category, '/')[2:len(string_split(category, '/')) - 1], '/')
         WHEN len(string_split(category, '/')) = 2 THEN string_split(category, '/')[2]
         ELSE category END"""

_PRICE = _parse_sql("replace(price, ' BTC', '')")
_RATING = _parse_sql("replace(replace(rating, '/5', ''), '~', '')")
_RATING_KEEP_TILDE = _parse_sql("replace(rating, '/5', '')")

LISTINGS_PRICE_PARSE_SQL = f"SELECT listing_id, {_PRICE} AS price_num, {_RATING} AS rating_num FROM listings"

LISTINGS_INNER_CATEGORY_SQL = f"SELECT listing_id, category, {_INNER_SQL} AS inner_category FROM listings"


def _class_sql(col: str, cuts) -> str:
    return (f"CASE WHEN {col} IS NULL OR isnan({col}) THEN NULL ELSE "
            + " + ".join(f"CASE WHEN {col} > {c} THEN 1 ELSE 0 END" for c in cuts) + " END")


LISTINGS_RATING_CLASS_SQL = f"""
    WITH p AS ({LISTINGS_PRICE_PARSE_SQL})
    SELECT listing_id, rating_num, CAST({_class_sql('rating_num', CUTS_A)} AS INTEGER) AS class_a,
           CAST({_class_sql('rating_num', CUTS_B)} AS INTEGER) AS class_b FROM p
"""

LISTINGS_FEATURES_SQL = f"""
    SELECT listing_id, vendor, {_INNER_SQL} AS category, {_PRICE} AS price, {_RATING} AS rating,
           CAST({_class_sql(_RATING, CUTS_A)} AS INTEGER) AS rating_class
    FROM listings
    WHERE remarks IS DISTINCT FROM '{FLAG}' AND rating IS NOT NULL AND ends_with(rating, '/5')
      AND price IS NOT NULL
"""

LISTINGS_CLEAN_SQL = f"""
    WITH k AS (SELECT listing_id, vendor, {_INNER_SQL} AS category, item, {_PRICE} AS price,
                      {_RATING_KEEP_TILDE} AS rating
               FROM listings WHERE remarks IS DISTINCT FROM '{FLAG}'),
    c AS (SELECT * FROM k WHERE price <= 5),
    m AS (SELECT median(price) AS mp, median(rating) AS mr FROM c)
    SELECT listing_id, vendor, category, item,
           round_even(coalesce(price, mp) * 10000, 0) / 10000 AS price,
           round_even(coalesce(rating, mr) * 100, 0) / 100 AS rating
    FROM c, m
"""

LISTINGS_FILL_MEDIAN_SQL = f"""
    WITH p AS ({LISTINGS_PRICE_PARSE_SQL}),
    m AS (SELECT median(price_num) AS mp, median(rating_num) AS mr FROM p)
    SELECT listing_id, coalesce(price_num, mp) AS price, coalesce(rating_num, mr) AS rating FROM p, m
"""

LISTINGS_FILTER_FUNNEL_SQL = f"""
    WITH s AS (SELECT *, remarks IS DISTINCT FROM '{FLAG}' AS f2, rating IS NOT NULL AS f3,
                      coalesce(ends_with(rating, '/5'), false) AS f4, price IS NOT NULL AS f5,
                      coalesce(ends_with(price, ' BTC'), false) AS f6 FROM listings)
    SELECT 1 AS step_no, 'all' AS step, count(*) AS rows FROM s
    UNION ALL SELECT 2, 'not_flagged', count(*) FILTER (WHERE f2) FROM s
    UNION ALL SELECT 3, 'has_rating', count(*) FILTER (WHERE f2 AND f3) FROM s
    UNION ALL SELECT 4, 'rating_out_of_5', count(*) FILTER (WHERE f2 AND f3 AND f4) FROM s
    UNION ALL SELECT 5, 'has_price', count(*) FILTER (WHERE f2 AND f3 AND f4 AND f5) FROM s
    UNION ALL SELECT 6, 'price_in_btc', count(*) FILTER (WHERE f2 AND f3 AND f4 AND f5 AND f6) FROM s
"""

LISTINGS_CLASS_BALANCE_SQL = f"""
    WITH f AS ({LISTINGS_FEATURES_SQL})
    SELECT rating_class, count(*) AS cnt, count(*) / (SELECT count(*) FROM f) AS share
    FROM f WHERE rating_class IS NOT NULL GROUP BY rating_class
"""

LISTINGS_JOINT_DISTRIBUTION_SQL = f"""
    WITH f AS ({LISTINGS_FEATURES_SQL}),
    s AS (SELECT min(price) AS lo, max(price) AS hi FROM f),
    b AS (SELECT f.*, CASE WHEN price IS NULL THEN NULL WHEN s.hi = s.lo THEN 1
                   ELSE least(CAST(floor((price - s.lo) / ((s.hi - s.lo) / 10)) AS INTEGER) + 1, 10) END AS pb
          FROM f, s)
    SELECT 'price_class' AS pair, CAST(pb AS VARCHAR) AS x, CAST(rating_class AS VARCHAR) AS y, count(*) AS cnt
    FROM b GROUP BY pb, rating_class
    UNION ALL
    SELECT 'category_class', category, CAST(rating_class AS VARCHAR), count(*) FROM f GROUP BY category, rating_class
"""

LISTINGS_PRICE_HISTOGRAM_SQL = f"""
    WITH c AS ({LISTINGS_CLEAN_SQL}),
    s AS (SELECT count(price) AS n, min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 20 AS w FROM c),
    b AS (SELECT least(CAST(floor((c.price - s.lo) / s.w) AS INTEGER) + 1, 20) AS bin, count(*) AS cnt
          FROM c, s WHERE c.price IS NOT NULL GROUP BY 1),
    g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
    SELECT g.bin, s.lo + (g.bin - 1) * s.w AS lo, CASE WHEN g.bin = 20 THEN s.hi ELSE s.lo + g.bin * s.w END AS hi,
           coalesce(b.cnt, 0) AS cnt, coalesce(b.cnt, 0) / (s.n * s.w) AS density
    FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
"""

LISTINGS_CORRELATION_SQL = f"WITH f AS ({LISTINGS_FEATURES_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
               CASE WHEN var_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0
                     AND var_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0
                    THEN covar_samp({a}, {b}) / sqrt(var_samp({a}) FILTER (WHERE {b} IS NOT NULL)
                                                   * var_samp({b}) FILTER (WHERE {a} IS NOT NULL)) END AS corr
        FROM f"""
    for a in ("price", "rating", "rating_class") for b in ("price", "rating", "rating_class")
)

LISTINGS_TEXT_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, coalesce(sum(cnt), 0)::BIGINT AS n, count(v)::BIGINT AS distinct_values,
               min(v) AS min, max(v) AS max, first(v ORDER BY cnt DESC, v) AS mode, max(cnt)::BIGINT AS mode_count
        FROM (SELECT {c} AS v, count(*) AS cnt FROM listings WHERE {c} IS NOT NULL GROUP BY {c}) t"""
    for c in TEXT_COLUMNS
)
