"""Temperature reports: anomalies, warming trends, imputation and country-name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, sas_to_date
from starmart.functions.numbers import to_int
from starmart.model.dimensions import is_valid_label, normalised_country
from starmart.operators.joins import join_small
from starmart.plans import inputs

# Reference period of the monthly anomalies.
BASELINE_YEARS = (1951, 1980)
# Years and minimum number of yearly means of the warming trend.
TREND_YEARS = (1900, 2012)
TREND_MIN_YEARS = 30


def country_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly country means against the country's 1951-1980 mean for the same calendar month."""
    temps = inputs.clean_temperatures(spark, data_dir)
    monthly = temps.groupBy(normalised_country(F.col("Country")).alias("country"),
                            month_start("dt").alias("month_start")).agg(
        F.avg("AverageTemperature").alias("monthly_mean"))
    base = monthly.where(F.year("month_start").between(*BASELINE_YEARS)).groupBy(
        "country", F.month("month_start").alias("_moy")).agg(F.avg("monthly_mean").alias("baseline"))
    joined = monthly.withColumn("_moy", F.month("month_start")).join(base, ["country", "_moy"], "left")
    return joined.select("country", "month_start", "monthly_mean", "baseline",
                         (F.col("monthly_mean") - F.col("baseline")).alias("anomaly"))


def country_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares warming rate per century from yearly country means, 1900-2012."""
    temps = inputs.clean_temperatures(spark, data_dir).where(F.year("dt").between(*TREND_YEARS))
    yearly = temps.groupBy(normalised_country(F.col("Country")).alias("country"), F.year("dt").alias("year")).agg(
        F.avg("AverageTemperature").alias("t"))
    trend = yearly.groupBy("country").agg(
        F.count(F.lit(1)).alias("years"),
        (F.regr_slope(F.col("t"), F.col("year").cast("double")) * F.lit(100.0)).alias("slope_per_century"),
        F.avg("t").alias("mean_temperature"),
    )
    return trend.where(F.col("years") >= TREND_MIN_YEARS)


def impute_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing monthly temperatures filled with the city's mean for the same calendar month."""
    temps = inputs.source(spark, data_dir, "city_temperatures")
    city = ["City", "Country", "Latitude", "Longitude"]
    t = F.col("AverageTemperature")
    present = t.isNotNull() & ~F.isnan(t)
    # Means per city and calendar month (at most twelve per city) are pre-aggregated, then
    # broadcast back to the rows after their size is checked, so a city with many rows is
    # never gathered into one task.
    means = temps.where(present).groupBy(*city, F.month("dt").alias("_moy")).agg(F.avg(t).alias("_mean"))
    joined = join_small(temps.withColumn("_moy", F.month("dt")), means, city + ["_moy"], "left")
    return joined.select(
        "dt", *city,
        F.when(present, t).otherwise(F.col("_mean")).alias("filled_temperature"),
        (~present & F.col("_mean").isNotNull()).alias("imputed"),
    )


def unmatched_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature country names (trimmed, upper-cased) that match no lookup label."""
    temps = inputs.source(spark, data_dir, "city_temperatures")
    names = inputs.source(spark, data_dir, "country_codes").select(normalised_country(F.col("Name")).alias("country_name"))
    counts = temps.groupBy(normalised_country(F.col("Country")).alias("country_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("City").alias("cities"))
    return counts.join(names, "country_name", "left_anti")


UNMATCHED_COUNTRY_NAMES_SQL = """
SELECT upper(trim(Country)) AS country_name, count(*) AS rows, count(DISTINCT City) AS cities
FROM city_temperatures
WHERE upper(trim(Country)) NOT IN (SELECT upper(trim(Name)) FROM country_codes WHERE Name IS NOT NULL)
GROUP BY 1
"""


def _with_clean(template: str) -> str:
    from starmart.plans.cleaning import CLEAN_TEMPERATURES_SQL

    return template.replace("<clean_temperatures>", CLEAN_TEMPERATURES_SQL)


COUNTRY_TEMPERATURE_ANOMALIES_SQL = _with_clean("""
WITH m AS (SELECT upper(trim(Country)) AS country, CAST(date_trunc('month', dt) AS DATE) AS month_start,
                  avg(AverageTemperature) AS monthly_mean
           FROM (<clean_temperatures>) GROUP BY 1, 2),
b AS (SELECT country, month(month_start) AS moy, avg(monthly_mean) AS baseline FROM m
      WHERE year(month_start) BETWEEN 1951 AND 1980 GROUP BY 1, 2)
SELECT m.country, m.month_start, m.monthly_mean, b.baseline, m.monthly_mean - b.baseline AS anomaly
FROM m LEFT JOIN b ON b.country = m.country AND b.moy = month(m.month_start)
""")

COUNTRY_WARMING_TREND_SQL = _with_clean("""
WITH y AS (SELECT upper(trim(Country)) AS country, year(dt) AS yr, avg(AverageTemperature) AS t
           FROM (<clean_temperatures>) WHERE year(dt) BETWEEN 1900 AND 2012 GROUP BY 1, 2)
SELECT country, count(*) AS years, 100 * regr_slope(t, yr) AS slope_per_century, avg(t) AS mean_temperature
FROM y GROUP BY 1 HAVING count(*) >= 30
""")

IMPUTE_MISSING_TEMPERATURES_SQL = """
WITH m AS (SELECT City, Country, Latitude, Longitude, month(dt) AS moy, avg(AverageTemperature) AS mean_t
           FROM city_temperatures WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
           GROUP BY 1, 2, 3, 4, 5)
SELECT t.dt, t.City, t.Country, t.Latitude, t.Longitude,
  CASE WHEN t.AverageTemperature IS NOT NULL AND NOT isnan(t.AverageTemperature) THEN t.AverageTemperature ELSE m.mean_t END
    AS filled_temperature,
  (t.AverageTemperature IS NULL OR isnan(t.AverageTemperature)) AND m.mean_t IS NOT NULL AS imputed
FROM city_temperatures t LEFT JOIN m ON m.City = t.City AND m.Country = t.Country AND m.Latitude = t.Latitude
  AND m.Longitude = t.Longitude AND m.moy = month(t.dt)
"""


# Labels suggested for each name.
SUGGESTIONS = 3


def _words(text: Column) -> Column:
    """Runs of letters and digits in upper case."""
    return F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def suggest_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup labels closest to each temperature country name that matches none. A name is compared with the
    first words of a label, however many of them fit best, since labels often say more than the name."""
    codes = inputs.source(spark, data_dir, "country_codes").where(is_valid_label(F.col("Name")) & (F.size(_words(F.col("Name"))) > 0))
    # The lookup has a few hundred rows; each name meets them as one array.
    labels = codes.agg(F.collect_list(F.struct("code", "Name", _words(F.col("Name")).alias("words")))).scalar()
    name = F.array_join(_words(F.col("country_name")), " ")

    def compared(label: Column) -> Column:
        starts = F.transform(F.sequence(F.lit(1), F.size(label["words"])), lambda n: F.levenshtein(F.col("name"), F.array_join(F.slice(label["words"], 1, n), " ")))
        return F.struct(F.array_min(starts).alias("distance"), label["code"].alias("code"), label["Name"].alias("label"))

    names = unmatched_country_names(spark, data_dir).select("country_name", name.alias("name"), labels.alias("labels"))
    nearest = F.slice(F.array_sort(F.transform("labels", compared)), 1, SUGGESTIONS)
    ranked = names.select("country_name", F.posexplode(nearest).alias("at", "s"))
    return ranked.select("country_name", (F.col("at") + 1).alias("rank"), "s.code", "s.label", "s.distance")


SUGGEST_COUNTRY_ALIASES_SQL = f"""
WITH n AS (SELECT country_name, array_to_string(regexp_extract_all(country_name, '[\\pL\\pN]+'), ' ') AS name FROM ({UNMATCHED_COUNTRY_NAMES_SQL})),
l AS (SELECT code, Name AS label, regexp_extract_all(upper(Name), '[\\pL\\pN]+') AS words FROM country_codes
      WHERE NOT (starts_with(Name, 'INVALID:') OR starts_with(Name, 'Collapsed') OR starts_with(Name, 'No Country Code'))),
d AS (SELECT country_name, code, label, min(levenshtein(name, array_to_string(words[1:k], ' '))) AS distance
      FROM n, l, range(1, 30) r(k) WHERE k <= len(words) GROUP BY 1, 2, 3)
SELECT country_name, CAST(rank AS INTEGER) AS rank, code, label, CAST(distance AS INTEGER) AS distance
FROM (SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY distance, code) AS rank FROM d) WHERE rank <= 3
"""


def arrivals_by_home_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature at home in the months in which people of each residence code travel, against that of the whole
    year: above it, they travel in their warm months."""
    normals = inputs.clean_temperatures(spark, data_dir).groupBy(
        normalised_country(F.col("Country")).alias("country"), F.month("dt").alias("month")).agg(F.avg("AverageTemperature").alias("normal"))
    codes = inputs.source(spark, data_dir, "country_codes").select("code", F.col("Name").alias("name"), normalised_country(F.col("Name")).alias("country"))
    # The register is counted first, so the joins see at most twelve rows per residence code.
    trips = inputs.arrivals_holding(spark, data_dir, "arrdate", "i94res").groupBy(
        to_int("i94res").cast("bigint").alias("code"), F.month(sas_to_date("arrdate")).alias("month")).agg(F.count(F.lit(1)).alias("trips"))
    months = codes.join(normals, "country").join(trips, ["code", "month"], "left")
    seasons = months.groupBy("code", "name").agg(
        F.sum("trips").alias("arrivals"), (F.sum(F.col("trips") * F.col("normal")) / F.sum("trips")).alias("travel_temperature"),
        F.avg("normal").alias("yearly_temperature"), F.count(F.lit(1)).alias("months"))
    return seasons.where((F.col("months") == 12) & (F.col("arrivals") > 0)).drop("months")


ARRIVALS_BY_HOME_SEASON_SQL = _with_clean("""
WITH n AS (SELECT upper(trim(Country)) AS country, month(dt) AS m, avg(AverageTemperature) AS normal FROM (<clean_temperatures>) GROUP BY 1, 2),
y AS (SELECT country, avg(normal) AS yearly_temperature FROM n GROUP BY 1 HAVING count(*) = 12),
a AS (SELECT CAST(trunc(i94res) AS BIGINT) AS code, month(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER)) AS m
      FROM arrivals WHERE NOT isnan(i94res) AND NOT isnan(arrdate) AND arrdate <> 0)
SELECT c.code, c.Name AS name, count(*) AS arrivals, avg(n.normal) AS travel_temperature, any_value(y.yearly_temperature) AS yearly_temperature
FROM a JOIN country_codes c USING (code) JOIN y ON y.country = upper(trim(c.Name)) JOIN n ON n.country = y.country AND n.m = a.m GROUP BY 1, 2
""")
