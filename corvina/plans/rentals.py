"""Jobs over hourly bike rentals (``rental_hours``).

The modelling jobs use ``R``: rows with no null among the twelve feature
fields and the count; repeated records are kept, as the source has them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.operators import features as FE
from corvina.operators import stats as S
from corvina.operators.linear_model import fit_linear
from corvina.sources.tables import read_table

CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
NUMERIC = ["temp", "atemp", "hum", "windspeed"]
FEATURES = CATEGORICAL + NUMERIC
LABEL = "cnt"


def rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rental_hours")


def model_rows(df: DataFrame) -> DataFrame:
    """``R``: records with every feature and the label present."""
    return df.dropna(subset=FEATURES + [LABEL])


def value_summary(spark: SparkSession, data_dir: str, column: str = LABEL,
                  table: str = "rental_hours") -> DataFrame:
    """Count, mean, extremes, sum and population variance / deviation of one column."""
    return S.numeric_summary(read_table(spark, data_dir, table), column)


def vector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension mean, sample variance and non-zeros of ``[temp, atemp, hum, windspeed]``."""
    return S.vector_summary(rentals(spark, data_dir), NUMERIC)


def rental_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and largest count per hour of day and working-day flag."""
    return rentals(spark, data_dir).groupBy("hr", "workingday").agg(
        F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean_cnt"), F.max(LABEL).alias("max_cnt"))


def approx_rental_quantiles(spark: SparkSession, data_dir: str,
                            qs: tuple[float, ...] = (0.5, 0.9, 0.99), rank_error: float = 0.01) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rentals per hour of day."""
    return S.grouped_quantiles(rentals(spark, data_dir), "hr", LABEL, qs, rank_error)


def labeled_rental_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled dense vectors: the twelve fields season..windspeed, count as label."""
    return FE.labeled_vectors(model_rows(rentals(spark, data_dir)), FEATURES, LABEL)


def rental_category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot index of every categorical value and each column's offset in the one-hot vector."""
    return FE.category_dictionaries(model_rows(rentals(spark, data_dir)), CATEGORICAL).drop("pos")


def rental_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's non-zero one-hot slots and numeric fields as rows, with the count as label."""
    return FE.one_hot_rows(model_rows(rentals(spark, data_dir)), CATEGORICAL, NUMERIC)


def rental_linear_regression(spark: SparkSession, data_dir: str, iterations: int = 100,
                             step: float = 0.01) -> DataFrame:
    """Weights of 100 full-batch gradient-descent steps (step 0.01, no intercept), per slot."""
    r = model_rows(rentals(spark, data_dir))
    return fit_linear(r, CATEGORICAL, NUMERIC, LABEL, iterations=iterations, step=step).weights


def _fitted_values(r: DataFrame, exact: bool) -> DataFrame:
    return fit_linear(r, CATEGORICAL, NUMERIC, LABEL, exact).predict(r).select(
        "instant", F.col(LABEL).cast("double").alias("label"), "prediction")


def rental_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus predicted count of every record under the gradient-descent model."""
    return _fitted_values(model_rows(rentals(spark, data_dir)), exact=False)


def rental_least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values of the converged least-squares model: the projection of the counts."""
    return _fitted_values(model_rows(rentals(spark, data_dir)), exact=True)


def _tree_rows(r: DataFrame) -> DataFrame:
    """``instant, label, features``, with the twelve fields as numbers in a vector."""
    fields = r.select("instant", F.col(LABEL).cast("double").alias("label"),
                      *[F.col(c).cast("double").alias(c) for c in FEATURES])
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(fields) \
        .select("instant", "label", "features")


def rental_regression_tree(spark: SparkSession, data_dir: str, depth: int = 5, bins: int = 32,
                           seed: int = 42) -> DataFrame:
    """Fit a variance regression tree on the twelve fields as numbers and score its own rows."""
    data = _tree_rows(model_rows(rentals(spark, data_dir)))
    model = DecisionTreeRegressor(maxDepth=depth, maxBins=bins, impurity="variance", seed=seed).fit(data)
    return model.transform(data).select("instant", "label", "prediction")


def forecast_error(r: DataFrame, cutoff: str, depth: int = 5, bins: int = 32, seed: int = 42) -> DataFrame:
    """Fit all regressors on the rows before ``cutoff`` and compare their errors on the others.

    One row: the numbers of training and test rows and the root-mean-square
    error of the mean training count, of both linear models and of the tree.
    Errors are null without training or without test rows.
    """
    early = F.coalesce(F.col("dteday") < F.lit(cutoff).cast("date"), F.lit(False))
    train, test = r.where(early), r.where(~early)
    n_train, mean = train.agg(F.count("*"), F.avg(LABEL)).first()
    names = ["mean_rmse", "descent_rmse", "least_squares_rmse", "tree_rmse"]
    counts = [F.lit(n_train).cast("long").alias("n_train"), F.count("*").alias("n_test")]
    if not n_train:
        return test.agg(*counts, *[F.lit(None).cast("double").alias(n) for n in names])
    tree = DecisionTreeRegressor(maxDepth=depth, maxBins=bins, impurity="variance", seed=seed).fit(_tree_rows(train))
    scored = test.withColumn("mean_rmse", F.lit(mean))
    for name, exact in (("descent_rmse", False), ("least_squares_rmse", True)):
        scored = fit_linear(train, CATEGORICAL, NUMERIC, LABEL, exact).predict(scored).withColumnRenamed("prediction", name)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    scored = tree.transform(vector.transform(scored)).withColumnRenamed("prediction", "tree_rmse")
    return scored.agg(*counts, *[F.sqrt(F.avg(F.pow(F.col(n) - F.col(LABEL), F.lit(2.0)))).alias(n) for n in names])


def rental_forecast_error(spark: SparkSession, data_dir: str, cutoff: str = "2026-10-01") -> DataFrame:
    """How well the rental regressors, fitted on earlier hours, predict the later ones."""
    return forecast_error(model_rows(rentals(spark, data_dir)), cutoff)


# ------------------------------------------------------- equivalent SQL
# Plain SQL statements of what the jobs return, over ``rental_hours``.

_R = ("(SELECT * FROM rental_hours WHERE " +
      " AND ".join(f"{c} IS NOT NULL" for c in FEATURES + [LABEL]) + ")")

VALUE_SUMMARY_SQL = """SELECT count(x) AS n, avg(x) AS mean, min(x) AS min_value, max(x) AS max_value,
       sum(x) AS total, var_pop(x) AS var_pop, stddev_pop(x) AS std_pop
FROM (SELECT CAST(cnt AS DOUBLE) AS x FROM rental_hours)"""

VECTOR_SUMMARY_SQL = "WITH v AS (SELECT * FROM rental_hours WHERE " + \
    " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC) + ")\n" + "\nUNION ALL ".join(
        f"SELECT CAST({i} AS INTEGER) AS d, avg({c}) AS mean, "
        f"CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp({c}) END AS variance, "
        f"count(*) FILTER (WHERE {c} <> 0) AS nnz FROM v HAVING count(*) > 0"
        for i, c in enumerate(NUMERIC))

RENTAL_HOURLY_PROFILE_SQL = """SELECT hr, workingday, count(*) AS n, avg(cnt) AS mean_cnt, max(cnt) AS max_cnt
FROM rental_hours GROUP BY hr, workingday"""

LABELED_RENTAL_VECTORS_SQL = (
    "SELECT instant, CAST(cnt AS DOUBLE) AS label, [" +
    ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES) + f"] AS features FROM {_R}")

RENTAL_CATEGORY_DICTIONARIES_SQL = "WITH u AS (" + "\nUNION ALL ".join(
    f"SELECT DISTINCT {i} AS pos, '{c}' AS column_name, {c} AS key FROM {_R}"
    for i, c in enumerate(CATEGORICAL)) + """),
k AS (SELECT pos, count(*) AS k FROM u GROUP BY pos),
o AS (SELECT pos, CAST(coalesce(sum(k) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS INTEGER) AS "offset" FROM k)
SELECT column_name, CAST(key AS VARCHAR) AS value,
       CAST(row_number() OVER (PARTITION BY u.pos ORDER BY key) - 1 AS INTEGER) AS idx, o."offset" AS "offset"
FROM u JOIN o ON u.pos = o.pos"""

RENTAL_ONE_HOT_FEATURES_SQL = "\nUNION ALL ".join(
    [f"SELECT instant, '{c}=' || CAST({c} AS VARCHAR) AS slot, 1.0 AS value, cnt AS label FROM {_R}"
     for c in CATEGORICAL] +
    [f"SELECT instant, '{c}' AS slot, CAST({c} AS DOUBLE) AS value, cnt AS label FROM {_R}" for c in NUMERIC])


# ------------------------------------------------------------ text loading

COLUMNS = [("instant", "bigint"), ("station_id", "bigint"), ("dteday", "date"),
           ("season", "int"), ("yr", "int"), ("mnth", "int"), ("hr", "int"), ("holiday", "int"),
           ("weekday", "int"), ("workingday", "int"), ("weathersit", "int"),
           ("temp", "double"), ("atemp", "double"), ("hum", "double"), ("windspeed", "double"),
           ("casual", "int"), ("registered", "int"), ("cnt", "int")]
# Inclusive ranges every valid record keeps.
RANGES = {"season": (1, 4), "yr": (0, 1), "mnth": (1, 12), "hr": (0, 23), "holiday": (0, 1),
          "weekday": (0, 6), "workingday": (0, 1), "weathersit": (1, 4),
          "temp": (0, 1), "atemp": (0, 1), "hum": (0, 1), "windspeed": (0, 1)}
_INT = "\\A[+-]?[0-9]+\\z"
_NUM = "\\A[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def parse_rental_lines(lines: DataFrame, marker: str = "instant") -> tuple[DataFrame, DataFrame]:
    """Typed rental records from comma-separated lines, and the rejected lines with a reason.

    Every line containing ``marker`` is a header and is dropped.  A record
    needs all 18 fields to parse and every value within its range, and the
    count must equal casual plus registered.
    """
    body = lines.where(~F.col("value").contains(marker))
    f = F.split("value", ",")
    parsed = [F.lit(None).cast(t) for _, t in COLUMNS]
    for i, (name, t) in enumerate(COLUMNS):
        text = F.get(f, F.lit(i))
        if t == "date":
            parsed[i] = F.when(text.rlike("\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
        elif t == "double":
            parsed[i] = F.when(text.rlike(_NUM), text.try_cast("double"))
        else:
            parsed[i] = F.when(text.rlike(_INT), text.try_cast(t))
    typed = body.select("value", F.size(f).alias("_nf"), *[p.alias(n) for p, (n, _) in zip(parsed, COLUMNS)])
    checks = [(F.col("_nf") != len(COLUMNS), "expected 18 fields")]
    checks += [(F.col(n).isNull(), f"{n} does not parse") for n, _ in COLUMNS]
    checks += [(~F.col(n).between(lo, hi), f"{n} out of range") for n, (lo, hi) in RANGES.items()]
    checks += [((F.col("casual") < 0) | (F.col("registered") < 0), "negative rentals"),
               (F.col("cnt") != F.col("casual") + F.col("registered"), "cnt is not casual + registered")]
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    tagged = typed.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(*[n for n, _ in COLUMNS])
    rejected = tagged.where(F.col("reason").isNotNull()).select("value", "reason")
    return valid, rejected


def load_rental_text(spark: SparkSession, path: str, output: str, quarantine: str,
                     marker: str = "instant") -> DataFrame:
    """Read rental text files, drop header lines, type and validate, quarantine, write a table.

    Returns the written table of valid records.
    """
    valid, rejected = parse_rental_lines(spark.read.text(path), marker)
    rejected.write.mode("overwrite").parquet(quarantine)
    valid.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
