"""City demographics reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import inputs

# City-level columns that should agree on every race row of a city.
CITY_LEVEL_COLUMNS = ("median_age", "male_population", "female_population", "total_population",
                      "number_of_veterans", "foreign_born", "average_household_size")


def city_diversity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One minus the sum of squared race shares, per city (city, state_code)."""
    demo = inputs.clean_demographics(spark, data_dir)
    agg = demo.groupBy("city", "state_code").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("count").cast("bigint").alias("race_total"),
        F.sum(F.col("count").cast("double") * F.col("count").cast("double")).alias("_sq"),
    )
    total = F.col("race_total").cast("double")
    return agg.select("city", "state_code", "races", "race_total",
                      (F.lit(1.0) - F.try_divide(F.col("_sq"), total * total)).alias("diversity"))


def validate_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: race rows, distinct races, whether city-level figures agree across its rows
    (at most one non-NULL value each, checked as min = max), and whether male plus female
    equals the total on every row that has all three."""
    demo = inputs.source(spark, data_dir, "city_demographics")
    aggs = [F.count(F.lit(1)).alias("race_rows"), F.count_distinct("race").alias("distinct_races")]
    for c in CITY_LEVEL_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    complete = F.col("male_population").isNotNull() & F.col("female_population").isNotNull() & F.col(
        "total_population").isNotNull()
    sums = F.col("male_population").cast("bigint") + F.col("female_population").cast("bigint")
    aggs.append(F.bool_and(F.when(complete, sums == F.col("total_population").cast("bigint"))).alias("total_matches"))
    agg = demo.groupBy("city", "state", "state_code").agg(*aggs)
    consistent = None
    for c in CITY_LEVEL_COLUMNS:
        same = F.coalesce(F.col(f"_min_{c}") == F.col(f"_max_{c}"), F.lit(True))
        consistent = same if consistent is None else consistent & same
    return agg.select("city", "state", "state_code", "race_rows", "distinct_races",
                      consistent.alias("consistent"), "total_matches")


VALIDATE_DEMOGRAPHICS_SQL = """
SELECT city, state, state_code, count(*) AS race_rows, count(DISTINCT race) AS distinct_races,
  count(DISTINCT median_age) <= 1 AND count(DISTINCT male_population) <= 1 AND count(DISTINCT female_population) <= 1
  AND count(DISTINCT total_population) <= 1 AND count(DISTINCT number_of_veterans) <= 1
  AND count(DISTINCT foreign_born) <= 1 AND count(DISTINCT average_household_size) <= 1 AS consistent,
  bool_and(CASE WHEN male_population IS NOT NULL AND female_population IS NOT NULL AND total_population IS NOT NULL
      THEN CAST(male_population AS BIGINT) + female_population = total_population END) AS total_matches
FROM city_demographics GROUP BY city, state, state_code
"""


def _with_clean(template: str) -> str:
    from starmart.plans.cleaning import CLEAN_DEMOGRAPHICS_SQL

    return template.replace("<clean_demographics>", CLEAN_DEMOGRAPHICS_SQL)


CITY_DIVERSITY_INDEX_SQL = _with_clean("""
SELECT city, state_code, count(*) AS races, CAST(sum(count) AS BIGINT) AS race_total,
  CASE WHEN sum(count) = 0 THEN NULL
       ELSE 1 - sum(CAST(count AS DOUBLE) * count) / (CAST(sum(count) AS DOUBLE) * sum(count)) END AS diversity
FROM (<clean_demographics>) GROUP BY city, state_code
""")
