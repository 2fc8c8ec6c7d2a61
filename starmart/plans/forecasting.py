"""Predictive queries: monthly arrival forecasts per port and a departure-match classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_mmddyyyy, sas_to_date
from starmart.functions.numbers import to_int
from starmart.model.records import latest_versions
from starmart.plans import inputs
from starmart.session import run_folder
from starmart.sources.tables import stage

# Months forecast after the last file month.
FORECAST_HORIZON = 6


def port_month_series(clean: DataFrame) -> DataFrame:
    """Arrivals per port and file month, with ``t`` = months since year 0."""
    yr, mon = to_int("i94yr"), to_int("i94mon")
    rows = clean.where(F.col("i94port").isNotNull()).select("i94port", yr.alias("y"), mon.alias("m")).where(
        F.col("y").isNotNull() & F.col("m").between(1, 12))
    return rows.groupBy("i94port", "y", "m").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "t", F.col("y") * 12 + F.col("m") - 1)


# Pseudo-observations that pull each calendar month's mean towards the port's overall mean.
SEASONAL_SHRINK = 2.0


def forecast_port_arrivals(series: DataFrame, first_t: int, last_t: int, horizon: int = FORECAST_HORIZON,
                           shrink: float = SEASONAL_SHRINK) -> DataFrame:
    """Per port: its mean monthly arrivals, moved towards its mean in the calendar month.

    Both means cover every month from ``first_t`` to ``last_t``; a month without a row in ``series``
    had no arrivals and counts as zero. A calendar month that the range holds ``k`` times has the
    weight ``k / (k + shrink)``, so a month seen once moves the forecast less than one seen every
    year. In back-tests on the register a least-squares trend made forecasts worse, so none is
    fitted. Everything is a grouped aggregate per port, joined on the port.
    """
    fit = series.groupBy("i94port").agg((F.sum("n") / F.lit(last_t - first_t + 1)).alias("mean"),
                                        F.count(F.lit(1)).alias("history_months"))
    months = series.groupBy("i94port", (F.col("t") % 12 + 1).alias("m")).agg(F.sum("n").alias("month_total"))
    future = fit.withColumn("t", F.explode(F.sequence(F.lit(last_t + 1), F.lit(last_t + horizon)))).withColumn(
        "m", F.col("t") % 12 + 1)
    out = future.join(months, ["i94port", "m"], "left")
    k = F.floor((F.lit(last_t + 1) - F.col("m")) / 12) - F.floor((F.lit(first_t) - F.col("m")) / 12)
    value = (F.coalesce("month_total", F.lit(0)) + F.lit(float(shrink)) * F.col("mean")) / (k + F.lit(float(shrink)))
    return out.select(
        "i94port",
        F.make_date(F.floor(F.col("t") / 12).cast("int"), F.col("m").cast("int"), F.lit(1)).alias("month_start"),
        value.alias("forecast_arrivals"),
        "history_months",
    )


def arrival_volume_forecast(spark: SparkSession, data_dir: str, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Forecast arrivals per port for the ``horizon`` months after the last file month."""
    held = inputs.arrivals_holding(spark, data_dir, "i94port", "i94yr", "i94mon")
    series = stage(port_month_series(held), "port-months")
    first_t, last_t = series.agg(F.min("t"), F.max("t")).first()
    if last_t is None:
        return spark.createDataFrame([], "i94port string, month_start date, forecast_arrivals double, history_months bigint")
    return forecast_port_arrivals(series, int(first_t), int(last_t), horizon)


# Register fields known when a traveller is admitted, used to predict a matched departure.
MATCH_FEATURES = ("visatype", "visa_category", "mode", "gender", "port", "residence", "age_band",
                  "has_airline", "duration_of_status", "permit_days", "file_month")


def match_features(records: DataFrame) -> DataFrame:
    """Features of each record version, and ``label`` = 1.0 when the departure was matched."""
    arrival = sas_to_date("arrdate")
    until = parse_mmddyyyy("dtaddto")
    return records.select(
        "cicid", "i94yr", "i94mon",
        F.col("visatype"),
        to_int("i94visa").cast("string").alias("visa_category"),
        to_int("i94mode").cast("string").alias("mode"),
        F.col("gender"),
        F.col("i94port").alias("port"),
        to_int("i94res").cast("string").alias("residence"),
        (F.floor(to_int("i94bir") / 10) * 10).cast("string").alias("age_band"),
        F.col("airline").isNotNull().cast("double").alias("has_airline"),
        (F.col("dtaddto") == "D/S").cast("double").alias("duration_of_status"),
        F.coalesce(F.datediff(until, arrival).cast("double"), F.lit(0.0)).alias("permit_days"),
        to_int("i94mon").cast("string").alias("file_month"),
        (F.col("matflag") == "M").cast("double").alias("label"),
    ).fillna(0.0, ["has_airline", "duration_of_status"]).fillna(0.0, ["label"])


def match_model(num_features: int = 1 << 14, max_iter: int = 100, reg_param: float = 0.5) -> Pipeline:
    """Hashed features into a regularised logistic regression; no pass over the data is needed
    to index categories, so the model trains in one distributed optimisation."""
    hasher = FeatureHasher(inputCols=list(MATCH_FEATURES), outputCol="features", numFeatures=num_features,
                           categoricalCols=["has_airline", "duration_of_status"])
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param)
    return Pipeline(stages=[hasher, lr])


def _fitted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit the model and return it as saved below the checkpoint folder. Raises if the training did not converge.

    A model fresh from training carries a summary that refers to the session, which not every session can send to
    its executors; a saved one has none.
    """
    model = pipeline.fit(rows)
    regression = model.stages[-1]
    if regression.summary.totalIterations >= regression.getMaxIter():
        raise RuntimeError(f"the departure model did not converge within {regression.getMaxIter()} iterations")
    path = run_folder(rows.sparkSession, "departure-model")
    model.save(path)
    return PipelineModel.load(path)


def score_departure_matches(records: DataFrame) -> DataFrame:
    """Train on every record's match flag and score every record; ``match_probability`` is the
    model's chance that a departure gets matched to the record."""
    feats = match_features(records)
    scored = _fitted(match_model(), feats).transform(feats)
    return scored.select("cicid", "i94yr", "i94mon", F.col("label").cast("boolean").alias("matched"),
                         vector_to_array("probability")[1].alias("match_probability"))


def departure_match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a matched departure per admission record (latest version of each).

    The scores are written out first, so that callers read a plain table and not the fitted model."""
    cols = ["cicid", "i94yr", "i94mon", "arrdate", "dtaddto", "visatype", "i94visa", "i94mode", "gender",
            "i94port", "i94res", "i94bir", "airline", "matflag"]
    records = stage(latest_versions(inputs.source(spark, data_dir, "arrivals"), cols, None), "latest-records")
    return stage(score_departure_matches(records), "departure-matches")


def _forecast_sql() -> str:
    from starmart.plans.cleaning import CLEAN_ARRIVALS_SQL

    return """
WITH s AS (
  SELECT i94port, y, m, count(*) AS n, y * 12 + m - 1 AS t FROM (
    SELECT i94port, CASE WHEN isnan(i94yr) THEN NULL ELSE TRY_CAST(trunc(i94yr) AS INTEGER) END AS y,
           CASE WHEN isnan(i94mon) THEN NULL ELSE TRY_CAST(trunc(i94mon) AS INTEGER) END AS m
    FROM (<clean_arrivals>) WHERE i94port IS NOT NULL)
  WHERE y IS NOT NULL AND m BETWEEN 1 AND 12 GROUP BY 1, 2, 3),
span AS (SELECT min(t) AS first_t, max(t) AS last_t FROM s),
every_month AS (SELECT i94port, u.t, coalesce(n, 0) AS n
                FROM (SELECT DISTINCT i94port FROM s)
                CROSS JOIN (SELECT unnest(range(first_t, last_t + 1)) AS t FROM span) u
                LEFT JOIN s USING (i94port, t)),
fit AS (SELECT i94port, avg(n) AS mean, count(*) FILTER (n > 0) AS history_months FROM every_month GROUP BY 1),
months AS (SELECT i94port, t % 12 AS m, avg(n) AS month_mean, count(*) AS k FROM every_month GROUP BY 1, 2),
future AS (SELECT i94port, mean, history_months, last_t + h AS t FROM fit, span, range(1, 7) r(h))
SELECT future.i94port, make_date(CAST(floor(t / 12) AS INTEGER), CAST(t % 12 + 1 AS INTEGER), 1) AS month_start,
  coalesce(k / (k + 2.0) * month_mean + 2.0 / (k + 2.0) * mean, mean) AS forecast_arrivals, history_months
FROM future LEFT JOIN months ON months.i94port = future.i94port AND months.m = future.t % 12
""".replace("<clean_arrivals>", CLEAN_ARRIVALS_SQL)


ARRIVAL_VOLUME_FORECAST_SQL = _forecast_sql()
