"""Passenger traffic reports and the traffic report's own validation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_month_text, sas_to_date
from starmart.functions.numbers import ratio
from starmart.operators.allocation import allocate
from starmart.operators.copies import collapse_copies, expand_copies
from starmart.operators.dependencies import column_dependencies
from starmart.plans import inputs
from starmart.sources.tables import write_table
from starmart.session import run_folder


def busiest_routes_by_year(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` gateway-to-gateway routes by passengers in each year."""
    t = inputs.source(spark, data_dir, "flight_traffic").where(
        F.col("usg_apt_id").isNotNull() & F.col("fg_apt_id").isNotNull())
    routes = t.groupBy("Year", "usg_apt_id", "fg_apt_id").agg(F.sum("Total").cast("bigint").alias("passengers"))
    w = Window.partitionBy("Year").orderBy(F.col("passengers").desc_nulls_last(), "usg_apt_id", "fg_apt_id")
    ranked = routes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("Year", "rank", "usg_apt_id", "fg_apt_id", "passengers")


def carrier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of reported passengers per month."""
    t = inputs.source(spark, data_dir, "flight_traffic").where(F.col("carrier").isNotNull())
    carriers = t.groupBy("Year", "Month", "carrier").agg(F.sum("Total").cast("bigint").alias("passengers"))
    months = carriers.groupBy("Year", "Month").agg(F.sum("passengers").alias("_month_total"))
    joined = carriers.join(months, ["Year", "Month"])
    return joined.select("Year", "Month", "carrier", "passengers",
                         ratio(F.col("passengers"), F.col("_month_total"), 100.0).alias("share_pct"))


def charter_share_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of charter passengers at each US gateway."""
    t = inputs.source(spark, data_dir, "flight_traffic").where(F.col("usg_apt").isNotNull())
    sums = t.groupBy(F.upper("usg_apt").alias("usg_apt")).agg(
        F.sum("Scheduled").cast("bigint").alias("scheduled"), F.sum("Charter").cast("bigint").alias("charter"))
    total = F.coalesce("scheduled", F.lit(0)) + F.coalesce("charter", F.lit(0))
    return sums.withColumn("charter_pct", ratio(F.col("charter"), F.when(total != 0, total), 100.0))


# Columns that make a traffic row blank when all are NULL (Year, Month and Total are always set).
_BLANK_COLUMNS = ("data_dte", "usg_apt_id", "usg_apt", "usg_wac", "fg_apt_id", "fg_apt", "fg_wac", "airlineid",
                  "carrier", "carriergroup", "type", "Scheduled", "Charter")


def report_rule_breaks(flights: DataFrame) -> DataFrame:
    """Every traffic row with the sorted list of the report's rules it breaks in ``reasons``.

    Exact repeats are found by counting copies of each distinct row (pre-aggregated, so a row
    repeated many times costs one row per task in the shuffle), and rows are then regenerated
    copy by copy; no window gathers a group of copies into one task.
    """
    distinct = collapse_copies(flights, "_copies")
    d = parse_month_text("data_dte")
    blank = None
    for c in _BLANK_COLUMNS:
        cond = F.col(c).isNull()
        blank = cond if blank is None else blank & cond
    rules = [
        ("bad_date", d.isNull()),
        ("blank", blank),
        ("date_mismatch", d.isNotNull() & ((F.year(d) != F.col("Year")) | (F.month(d) != F.col("Month")))),
        ("no_carrier", F.col("carrier").isNull()),
        ("repeated", F.col("_copies") > 1),
        ("total_mismatch", F.col("Scheduled").isNotNull() & F.col("Charter").isNotNull()
         & (F.col("Total") != F.col("Scheduled") + F.col("Charter"))),
    ]
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    reasons = F.array_sort(F.filter(F.array(*flagged), lambda x: x.isNotNull()))
    with_reasons = distinct.withColumn("reasons", reasons)
    return expand_copies(with_reasons, "_copies", "_copy").drop("_copies", "_copy")


def validate_flight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each traffic row's broken rules; write valid rows and quarantined rows to separate
    tables and return all rows read back."""
    checked = report_rule_breaks(inputs.source(spark, data_dir, "flight_traffic"))
    root = run_folder(spark, "traffic-validation")
    # Computed once (kept, spilling to disk) for its two writes.
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(checked.where(F.size("reasons") == 0).drop("reasons"), f"{root}/valid")
        write_table(checked.where(F.size("reasons") > 0), f"{root}/quarantine")
    finally:
        checked.unpersist()
    cols = ["Year", "Month", "usg_apt_id", "fg_apt_id", "airlineid", "data_dte", "Total"]
    valid = spark.read.parquet(f"{root}/valid").select(*cols, F.array().cast("array<string>").alias("reasons"))
    bad = spark.read.parquet(f"{root}/quarantine").select(*cols, "reasons")
    return valid.unionByName(bad)


BUSIEST_ROUTES_BY_YEAR_SQL = """
SELECT Year, CAST(rank AS INTEGER) AS rank, usg_apt_id, fg_apt_id, passengers FROM (
  SELECT Year, usg_apt_id, fg_apt_id, passengers,
    row_number() OVER (PARTITION BY Year ORDER BY passengers DESC NULLS LAST, usg_apt_id, fg_apt_id) AS rank
  FROM (SELECT Year, usg_apt_id, fg_apt_id, CAST(sum(Total) AS BIGINT) AS passengers FROM flight_traffic
        WHERE usg_apt_id IS NOT NULL AND fg_apt_id IS NOT NULL GROUP BY 1, 2, 3)
) WHERE rank <= 10
"""

CARRIER_MARKET_SHARE_SQL = """
WITH c AS (SELECT Year, Month, carrier, CAST(sum(Total) AS BIGINT) AS passengers FROM flight_traffic
           WHERE carrier IS NOT NULL GROUP BY 1, 2, 3)
SELECT Year, Month, carrier, passengers,
  CASE WHEN sum(passengers) OVER (PARTITION BY Year, Month) = 0 THEN NULL
       ELSE 100.0 * passengers / sum(passengers) OVER (PARTITION BY Year, Month) END AS share_pct
FROM c
"""

CHARTER_SHARE_BY_AIRPORT_SQL = """
SELECT upper(usg_apt) AS usg_apt, CAST(sum(Scheduled) AS BIGINT) AS scheduled, CAST(sum(Charter) AS BIGINT) AS charter,
  CASE WHEN coalesce(sum(Scheduled), 0) + coalesce(sum(Charter), 0) = 0 THEN NULL
       ELSE 100.0 * sum(Charter) / (coalesce(sum(Scheduled), 0) + coalesce(sum(Charter), 0)) END AS charter_pct
FROM flight_traffic WHERE usg_apt IS NOT NULL GROUP BY 1
"""


def carrier_route_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per carrier, route and year, with the change from the carrier's passengers
    on the same route the year before (NULL when the route was not flown that year)."""
    t = inputs.source(spark, data_dir, "flight_traffic").where(
        F.col("carrier").isNotNull() & F.col("usg_apt_id").isNotNull() & F.col("fg_apt_id").isNotNull())
    keys = ["carrier", "usg_apt_id", "fg_apt_id"]
    yearly = t.groupBy(*keys, "Year").agg(F.sum("Total").cast("bigint").alias("passengers"))
    before = yearly.select(*keys, (F.col("Year") + 1).alias("Year"), F.col("passengers").alias("prev_passengers"))
    joined = yearly.join(before, keys + ["Year"], "left")
    return joined.select(*keys, "Year", "passengers", "prev_passengers",
                         ratio(F.col("passengers") - F.col("prev_passengers"), F.col("prev_passengers"), 100.0)
                         .alias("growth_pct"))


CARRIER_ROUTE_GROWTH_SQL = """
WITH y AS (SELECT carrier, usg_apt_id, fg_apt_id, Year, CAST(sum(Total) AS BIGINT) AS passengers FROM flight_traffic
           WHERE carrier IS NOT NULL AND usg_apt_id IS NOT NULL AND fg_apt_id IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT y.carrier, y.usg_apt_id, y.fg_apt_id, y.Year, y.passengers, p.passengers AS prev_passengers,
  CASE WHEN p.passengers IS NULL OR p.passengers = 0 THEN NULL
       ELSE 100.0 * (y.passengers - p.passengers) / p.passengers END AS growth_pct
FROM y LEFT JOIN y p ON p.carrier = y.carrier AND p.usg_apt_id = y.usg_apt_id AND p.fg_apt_id = y.fg_apt_id
  AND p.Year = y.Year - 1
"""

VALIDATE_FLIGHT_REPORT_SQL = """
WITH t AS (
  SELECT *, CAST(coalesce(
      CASE WHEN regexp_full_match(data_dte, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(data_dte, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(data_dte, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(data_dte, '%Y-%m-%d') END)
    AS DATE) AS d,
    count(*) OVER (PARTITION BY data_dte, Year, Month, usg_apt_id, usg_apt, usg_wac, fg_apt_id, fg_apt, fg_wac,
                   airlineid, carrier, carriergroup, type, Scheduled, Charter, Total) AS copies
  FROM flight_traffic)
SELECT Year, Month, usg_apt_id, fg_apt_id, airlineid, data_dte, Total,
  list_sort(list_filter([
    CASE WHEN d IS NULL THEN 'bad_date' END,
    CASE WHEN data_dte IS NULL AND usg_apt_id IS NULL AND usg_apt IS NULL AND usg_wac IS NULL AND fg_apt_id IS NULL
              AND fg_apt IS NULL AND fg_wac IS NULL AND airlineid IS NULL AND carrier IS NULL AND carriergroup IS NULL
              AND type IS NULL AND Scheduled IS NULL AND Charter IS NULL THEN 'blank' END,
    CASE WHEN d IS NOT NULL AND (year(d) <> Year OR month(d) <> Month) THEN 'date_mismatch' END,
    CASE WHEN carrier IS NULL THEN 'no_carrier' END,
    CASE WHEN copies > 1 THEN 'repeated' END,
    CASE WHEN Scheduled IS NOT NULL AND Charter IS NOT NULL AND Total <> Scheduled + Charter THEN 'total_mismatch' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM t
"""


def estimate_origin_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air arrivals per port, carrier and month, spread over the foreign gateways from which the carrier reported
    passengers into that port in that month."""
    day = sas_to_date("arrdate")
    key = ["port", "carrier", "year", "month"]
    held = inputs.arrivals_holding(spark, data_dir, "i94port", "airline", "arrdate", "i94mode").where((F.col("i94mode") == 1) & day.isNotNull())
    arrivals = held.groupBy(F.col("i94port").alias("port"), F.col("airline").alias("carrier"), F.year(day).alias("year"), F.month(day).alias("month"))
    traffic = inputs.source(spark, data_dir, "flight_traffic").where("usg_apt IS NOT NULL AND carrier IS NOT NULL AND fg_apt IS NOT NULL")
    routes = traffic.groupBy(F.upper("usg_apt").alias("port"), "carrier", F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("fg_apt").alias("foreign_gateway"))
    passengers = routes.agg(F.sum("Total").cast("bigint").alias("passengers")).where("passengers > 0")
    spread = allocate(arrivals.agg(F.count(F.lit(1)).alias("arrivals")), passengers, key, "arrivals", "passengers", "estimated_arrivals")
    return spread.select(*key, "foreign_gateway", "arrivals", "passengers", "estimated_arrivals")


ESTIMATE_ORIGIN_GATEWAYS_SQL = """
WITH a AS (
  SELECT i94port AS port, airline AS carrier, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS arrivals
  FROM (SELECT *, CASE WHEN arrdate IS NULL OR isnan(arrdate) OR arrdate = 0 THEN NULL ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS d FROM arrivals)
  WHERE i94mode = 1 AND i94port IS NOT NULL AND airline IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2, 3, 4),
p AS (
  SELECT upper(usg_apt) AS port, carrier, Year AS year, Month AS month, fg_apt AS foreign_gateway, CAST(sum(Total) AS BIGINT) AS passengers
  FROM flight_traffic WHERE usg_apt IS NOT NULL AND carrier IS NOT NULL AND fg_apt IS NOT NULL GROUP BY 1, 2, 3, 4, 5 HAVING sum(Total) > 0)
SELECT a.port, a.carrier, a.year, a.month, foreign_gateway, arrivals, passengers,
  coalesce(arrivals * passengers / sum(passengers) OVER (PARTITION BY a.port, a.carrier, a.year, a.month), arrivals) AS estimated_arrivals
FROM a LEFT JOIN p ON a.port = p.port AND a.carrier = p.carrier AND a.year = p.year AND a.month = p.month
"""


# Codes and ids of the report's airports and carriers.
CODES = ("usg_apt_id", "usg_apt", "usg_wac", "fg_apt_id", "fg_apt", "fg_wac", "airlineid", "carrier", "carriergroup")


def discover_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which codes of the traffic report determine which others, and how many rows break the rule: what an airport or
    carrier dimension can hold."""
    return column_dependencies(inputs.source(spark, data_dir, "flight_traffic"), CODES)


_PAIR_SQL = """
SELECT '{a}' AS determinant, '{b}' AS dependent, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(coalesce(sum(n - most), 0) AS BIGINT) AS exceptions,
  coalesce(sum(n), 0) > 0 AND sum(n - most) = 0 AS holds
FROM (SELECT v, sum(n) AS n, max(n) AS most FROM (
  SELECT {a} AS v, {b}, count(*) AS n FROM flight_traffic WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
"""
DISCOVER_COLUMN_DEPENDENCIES_SQL = " UNION ALL ".join(_PAIR_SQL.format(a=a, b=b) for a in CODES for b in CODES if a != b)
