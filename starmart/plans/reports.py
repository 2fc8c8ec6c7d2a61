"""Arrivals reports over the cleaned register, the fact and its dimensions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, parse_mmddyyyy, sas_to_date, utc_date, week_start
from starmart.functions.numbers import ratio, to_int
from starmart.model import dimensions as dims
from starmart.model.fact import arrival_facts, link_country
from starmart.model.records import latest_versions
from starmart.operators.joins import join_small
from starmart.operators.cube import cube_counts
from starmart.plans import inputs
from starmart.plans.deliveries import LATEST_RECORDS_SQL
from starmart.plans.warehouse import DIM_CARRIER_MONTH_SQL, DIM_COUNTRY_SQL
from starmart.sources.tables import stage


def monthly_visa_counts(facts: DataFrame, calendar: DataFrame, visa: DataFrame) -> DataFrame:
    """Arrivals per (arrival_year, arrival_month, visatype) through the fact and its dimensions.

    The fact is first reduced to counts per (calendar key, visa key) -- at most one row per date
    and visa type -- and only that small result is joined to the dimensions.
    """
    counts = facts.groupBy("arrival_date_id", "visa_type_key").agg(F.count(F.lit(1)).alias("n"))
    cal = calendar.select(F.col("id").alias("arrival_date_id"), "arrival_year", "arrival_month")
    vis = visa.select("visa_type_key", "visatype")
    joined = counts.join(cal, "arrival_date_id").join(vis, "visa_type_key")
    return joined.groupBy("arrival_year", "arrival_month", "visatype").agg(F.sum("n").cast("bigint").alias("arrivals"))


def arrivals_by_month_and_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per arrival year, arrival month and visa type, through the fact and its
    dimensions. The fact is reduced to counts per (date, visa type) -- at most one row per
    calendar day and visa type -- which are staged once; the dimensions are derived from the
    same counts, so the register is scanned once and only small tables are joined."""
    facts = arrival_facts(inputs.clean_arrivals(spark, data_dir))
    keyed = stage(facts.groupBy("arrival_date", "visatype", "arrival_date_id", "visa_type_key").agg(
        F.count(F.lit(1)).alias("n")), "date-visa-counts")
    calendar = dims.calendar_members(keyed.select(F.col("arrival_date").alias("arrdate")))
    visa = dims.dim_visa(keyed)
    counts = keyed.select("arrival_date_id", "visa_type_key", "n")
    cal = calendar.select(F.col("id").alias("arrival_date_id"), "arrival_year", "arrival_month")
    joined = counts.join(cal, "arrival_date_id").join(visa, "visa_type_key")
    return joined.groupBy("arrival_year", "arrival_month", "visatype").agg(F.sum("n").cast("bigint").alias("arrivals"))


def arrivals_by_residence_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per residence code with the decoded country name and share of all arrivals."""
    clean = inputs.clean_arrivals(spark, data_dir)
    counts = clean.groupBy(to_int("i94res").alias("residence_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    lookup = inputs.source(spark, data_dir, "country_codes").select(
        F.col("code").alias("residence_code"), F.col("Name").alias("country_name"))
    named = counts.withColumn("residence_code", F.col("residence_code").cast("bigint")).join(
        lookup, "residence_code", "left")
    shared = inputs.with_share(named, "arrivals", "share_pct")
    return shared.select(F.col("residence_code").cast("int").alias("residence_code"), "country_name", "arrivals",
                         "share_pct")


def arrivals_per_capita_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per 100,000 residents of the listed cities of each state."""
    clean = inputs.clean_arrivals(spark, data_dir)
    counts = clean.groupBy(F.col("i94addr").alias("state_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    states = dims.dim_state(inputs.clean_demographics(spark, data_dir))
    joined = states.join(counts, "state_code", "left")
    arrivals = F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint")
    return joined.select("state_code", arrivals.alias("arrivals"), "total_population",
                         ratio(arrivals, F.col("total_population"), 100000.0).alias("per_100k"))


# Months covered by the register's files.
REGISTER_FIRST_MONTH = (2016, 1)
REGISTER_LAST_MONTH = (2017, 12)


def _in_register_months(year, month):
    ym = year * 100 + month
    lo = REGISTER_FIRST_MONTH[0] * 100 + REGISTER_FIRST_MONTH[1]
    hi = REGISTER_LAST_MONTH[0] * 100 + REGISTER_LAST_MONTH[1]
    return ym.between(lo, hi)


def port_arrivals_vs_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air arrivals per port and month against reported passengers at the same US gateway."""
    held = inputs.arrivals_holding(spark, data_dir, "i94mode", "i94port", "arrdate")
    d = sas_to_date("arrdate")
    air = held.where((F.col("i94mode") == 1) & d.isNotNull()).select(
        F.col("i94port").alias("port"), F.year(d).alias("year"), F.month(d).alias("month"))
    arrivals = air.where(_in_register_months(F.col("year"), F.col("month"))).groupBy("port", "year", "month").agg(
        F.count(F.lit(1)).alias("arrivals"))
    traffic = inputs.source(spark, data_dir, "flight_traffic").where(F.col("usg_apt").isNotNull())
    passengers = traffic.where(_in_register_months(F.col("Year"), F.col("Month"))).groupBy(
        F.upper("usg_apt").alias("port"), F.col("Year").alias("year"), F.col("Month").alias("month")).agg(
        F.sum("Total").cast("bigint").alias("passengers"))
    both = arrivals.join(passengers, ["port", "year", "month"], "full")
    a = F.coalesce("arrivals", F.lit(0)).cast("bigint")
    p = F.coalesce("passengers", F.lit(0)).cast("bigint")
    return both.select("port", "year", "month", a.alias("arrivals"), p.alias("passengers"), ratio(a, p).alias("ratio"))


def carrier_arrivals_vs_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered arrivals per carrier and month against the carrier's reported passengers."""
    held = inputs.arrivals_holding(spark, data_dir, "airline", "arrdate")
    d = sas_to_date("arrdate")
    arrivals = held.where(d.isNotNull()).groupBy(
        F.col("airline").alias("carrier"), F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    months = dims.dim_carrier_month(inputs.clean_flights(spark, data_dir)).select(
        "carrier", "year", "month", (F.col("scheduled") + F.col("charter")).alias("passengers"))
    joined = arrivals.join(months, ["carrier", "year", "month"], "left")
    return joined.select("carrier", "year", "month", "arrivals", F.col("passengers").cast("bigint"),
                         ratio(F.col("arrivals"), F.col("passengers")).alias("coverage"))


def arrivals_by_origin_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals grouped by 5-degree bands of their residence country's mean temperature."""
    facts = arrival_facts(inputs.clean_arrivals(spark, data_dir))
    country = dims.dim_country(inputs.source(spark, data_dir, "country_codes"),
                               inputs.clean_temperatures(spark, data_dir))
    linked = link_country(facts.select("country_residence_code"), country)
    band = (F.floor(F.col("average_temperature") / 5) * 5).cast("double")
    return linked.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("country_residence_code").alias("countries"))


def length_of_stay_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay length per visa type over the latest version of each admission record."""
    records = latest_versions(inputs.source(spark, data_dir, "arrivals"), ["visatype", "arrdate", "depdate"], None)
    arr, dep = sas_to_date("arrdate"), sas_to_date("depdate")
    stay = F.when(arr.isNotNull() & dep.isNotNull() & (dep >= arr), F.datediff(dep, arr))
    return records.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(stay).alias("departed"),
        F.avg(stay).alias("avg_stay_days"),
        F.max(stay).cast("int").alias("max_stay_days"),
    )


# Cut-off for records that never left.
OVERSTAY_AS_OF = _dt.date(2018, 6, 30)


def overstay_candidates(spark: SparkSession, data_dir: str, as_of: _dt.date = OVERSTAY_AS_OF) -> DataFrame:
    """Records that left after their admitted-until date, or had not left by ``as_of``."""
    records = latest_versions(inputs.source(spark, data_dir, "arrivals"),
                              ["cicid", "i94yr", "i94mon", "visatype", "depdate", "dtaddto"], None)
    until = parse_mmddyyyy("dtaddto")
    dep = sas_to_date("depdate")
    rows = records.select("cicid", "i94yr", "i94mon", "visatype", until.alias("admitted_until"),
                          dep.alias("departure_date"))
    cutoff = F.lit(as_of)
    over = rows.where(F.col("admitted_until").isNotNull() & (
        (F.col("departure_date") > F.col("admitted_until"))
        | (F.col("departure_date").isNull() & (F.col("admitted_until") < cutoff))))
    return over.withColumn("overstay_days",
                           F.datediff(F.coalesce("departure_date", cutoff), F.col("admitted_until")).cast("int"))


def top_ports_by_month(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` busiest ports of admission in each file month."""
    held = inputs.arrivals_holding(spark, data_dir, "i94port")
    counts = held.groupBy(to_int("i94yr").alias("i94yr"), to_int("i94mon").alias("i94mon"), "i94port").agg(
        F.count(F.lit(1)).alias("arrivals"))
    w = Window.partitionBy("i94yr", "i94mon").orderBy(F.col("arrivals").desc(), F.col("i94port").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("i94yr", "i94mon", "rank", "i94port", "arrivals")


def weekly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per ISO week, each week named by its Monday."""
    d = sas_to_date("arrdate")
    dated = inputs.arrivals_holding(spark, data_dir, "arrdate").select(d.alias("d")).where(F.col("d").isNotNull())
    return dated.groupBy(week_start("d").alias("week_start")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("d").alias("days")).select(
        "week_start", F.weekofyear("week_start").alias("iso_week"), "arrivals", "days")


def visa_mix_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business, pleasure, student and other arrivals per residence country."""
    clean = inputs.clean_arrivals(spark, data_dir)
    v = F.col("i94visa")
    counts = clean.groupBy(to_int("i94res").alias("residence_code")).agg(
        F.count_if(v == 1).alias("business"), F.count_if(v == 2).alias("pleasure"),
        F.count_if(v == 3).alias("student"),
        F.count_if(v.isNull() | ~v.isin(1.0, 2.0, 3.0)).alias("other"))
    lookup = inputs.source(spark, data_dir, "country_codes").select(
        F.col("code").alias("residence_code"), F.col("Name").alias("country_name"))
    named = join_small(counts.withColumn("residence_code", F.col("residence_code").cast("bigint")), lookup,
                       "residence_code", "left")
    return named.select(F.col("residence_code").cast("int").alias("residence_code"), "country_name", "business",
                        "pleasure", "student", "other")


def monthly_arrival_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per arrival month with the change from the previous calendar month."""
    d = sas_to_date("arrdate")
    counts = inputs.arrivals_holding(spark, data_dir, "arrdate").where(d.isNotNull()).groupBy(
        month_start(d).alias("month_start")).agg(F.count(F.lit(1)).alias("arrivals"))
    frozen = stage(counts, "monthly-counts")
    first = frozen.agg(F.min("month_start")).first()[0]
    prev = frozen.select(F.add_months("month_start", 1).alias("month_start"), F.col("arrivals").alias("_prev"))
    joined = frozen.join(prev, "month_start", "left")
    prev_arrivals = F.when(F.col("month_start") == F.lit(first), F.lit(None).cast("bigint")).otherwise(
        F.coalesce("_prev", F.lit(0)).cast("bigint"))
    out = joined.select("month_start", "arrivals", prev_arrivals.alias("prev_arrivals"))
    return out.withColumn("pct_change", F.try_divide(
        (F.col("arrivals") - F.col("prev_arrivals")).cast("double") * F.lit(100.0),
        F.when(F.col("prev_arrivals") != 0, F.col("prev_arrivals")).cast("double")))


def rolling_port_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals per port with a trailing seven-day total."""
    d = sas_to_date("arrdate")
    daily = inputs.arrivals_holding(spark, data_dir, "i94port", "arrdate").where(d.isNotNull()).groupBy(
        "i94port", d.alias("arrival_date")).agg(F.count(F.lit(1)).alias("arrivals"))
    # Partitioned by port over per-day counts: a port holds at most one row per calendar day.
    w = Window.partitionBy("i94port").orderBy(F.unix_date("arrival_date")).rangeBetween(-6, 0)
    return daily.withColumn("last_7_days", F.sum("arrivals").over(w).cast("bigint"))


def age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travellers by visa category, gender and ten-year age band."""
    clean = inputs.clean_arrivals(spark, data_dir)
    age = F.col("i94bir")
    band = F.when(~F.isnan(age) & age.between(0, 120), (F.floor(age / 10) * 10).cast("int"))
    return clean.groupBy(to_int("i94visa").alias("i94visa"), "gender", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("travellers"))


def late_arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file month: rows, rows that arrived in an earlier month, and mean delivery lag."""
    held = inputs.arrivals_holding(spark, data_dir, "i94yr", "i94mon")
    yr, mon = to_int("i94yr"), to_int("i94mon")
    rows = held.select(yr.alias("i94yr"), mon.alias("i94mon"), sas_to_date("arrdate").alias("d"),
                        utc_date("delivered_at").alias("delivered")).where(
        F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull())
    valid = F.col("i94mon").between(1, 12) & F.col("i94yr").between(1, 9999)
    file_start = F.when(valid, F.make_date(F.col("i94yr"), F.col("i94mon"), F.lit(1)))
    return rows.groupBy("i94yr", "i94mon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("d") < file_start).alias("late_rows"),
        F.avg(F.datediff("delivered", "d")).alias("avg_delivery_lag_days"),
    )


def _sql(template: str) -> str:
    from starmart.plans.cleaning import CLEAN_ARRIVALS_SQL, CLEAN_DEMOGRAPHICS_SQL, CLEAN_FLIGHTS_SQL

    return (template.replace("<clean_arrivals>", CLEAN_ARRIVALS_SQL)
            .replace("<clean_demographics>", CLEAN_DEMOGRAPHICS_SQL)
            .replace("<clean_flights>", CLEAN_FLIGHTS_SQL)
            .replace("<arrival>", _SAS_ARRIVAL).replace("<departure>", _SAS_DEPARTURE))


_SAS_ARRIVAL = ("CASE WHEN arrdate IS NULL OR isnan(arrdate) OR arrdate = 0 THEN NULL "
                "ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END")
_SAS_DEPARTURE = _SAS_ARRIVAL.replace("arrdate", "depdate")
_INT = "CASE WHEN isnan({c}) THEN NULL ELSE TRY_CAST(trunc({c}) AS INTEGER) END"

ARRIVALS_BY_MONTH_AND_VISA_SQL = _sql("""
SELECT CAST(year(d) AS INTEGER) AS arrival_year, CAST(month(d) AS INTEGER) AS arrival_month, visatype,
       count(*) AS arrivals
FROM (SELECT <arrival> AS d, visatype FROM (<clean_arrivals>)) GROUP BY 1, 2, 3
""")

ARRIVALS_BY_RESIDENCE_COUNTRY_SQL = _sql(f"""
WITH c AS (SELECT {_INT.format(c='i94res')} AS residence_code, count(*) AS arrivals FROM (<clean_arrivals>) GROUP BY 1)
SELECT residence_code, Name AS country_name, arrivals, 100.0 * arrivals / sum(arrivals) OVER () AS share_pct
FROM c LEFT JOIN country_codes ON code = residence_code
""")

ARRIVALS_PER_CAPITA_BY_STATE_SQL = _sql("""
WITH cities AS (SELECT city, state, state_code, max(total_population) AS total_population
                FROM (<clean_demographics>) GROUP BY 1, 2, 3),
states AS (SELECT state_code, CAST(sum(total_population) AS BIGINT) AS total_population FROM cities GROUP BY 1),
a AS (SELECT i94addr AS state_code, count(*) AS arrivals FROM (<clean_arrivals>) GROUP BY 1)
SELECT s.state_code, coalesce(a.arrivals, 0) AS arrivals, s.total_population,
       CASE WHEN s.total_population = 0 THEN NULL ELSE 100000.0 * coalesce(a.arrivals, 0) / s.total_population END AS per_100k
FROM states s LEFT JOIN a ON a.state_code = s.state_code
""")

PORT_ARRIVALS_VS_PASSENGERS_SQL = _sql("""
WITH a AS (SELECT i94port AS port, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS arrivals
           FROM (SELECT i94port, <arrival> AS d FROM (<clean_arrivals>) WHERE i94mode = 1)
           WHERE i94port IS NOT NULL AND d IS NOT NULL AND year(d) * 100 + month(d) BETWEEN 201601 AND 201712
           GROUP BY 1, 2, 3),
p AS (SELECT upper(usg_apt) AS port, Year AS year, Month AS month, CAST(sum(Total) AS BIGINT) AS passengers
      FROM flight_traffic WHERE usg_apt IS NOT NULL AND Year * 100 + Month BETWEEN 201601 AND 201712 GROUP BY 1, 2, 3)
SELECT coalesce(a.port, p.port) AS port, coalesce(a.year, p.year) AS year, coalesce(a.month, p.month) AS month,
       coalesce(a.arrivals, 0) AS arrivals, coalesce(p.passengers, 0) AS passengers,
       CASE WHEN coalesce(p.passengers, 0) = 0 THEN NULL ELSE coalesce(a.arrivals, 0) / p.passengers END AS ratio
FROM a FULL OUTER JOIN p ON a.port = p.port AND a.year = p.year AND a.month = p.month
""")

TOP_PORTS_BY_MONTH_SQL = _sql(f"""
SELECT i94yr, i94mon, CAST(rank AS INTEGER) AS rank, i94port, arrivals FROM (
  SELECT *, row_number() OVER (PARTITION BY i94yr, i94mon ORDER BY arrivals DESC, i94port) AS rank FROM (
    SELECT {_INT.format(c='i94yr')} AS i94yr, {_INT.format(c='i94mon')} AS i94mon, i94port, count(*) AS arrivals
    FROM (<clean_arrivals>) WHERE i94port IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 5
""")

WEEKLY_ARRIVALS_SQL = _sql("""
SELECT ws AS week_start, CAST(weekofyear(ws) AS INTEGER) AS iso_week, count(*) AS arrivals, count(DISTINCT d) AS days
FROM (SELECT d, CAST(date_trunc('week', d) AS DATE) AS ws FROM (SELECT <arrival> AS d FROM (<clean_arrivals>)) WHERE d IS NOT NULL)
GROUP BY 1
""")

VISA_MIX_BY_RESIDENCE_SQL = _sql(f"""
SELECT c.residence_code, Name AS country_name, business, pleasure, student, other FROM (
  SELECT {_INT.format(c='i94res')} AS residence_code,
    count(*) FILTER (WHERE i94visa = 1) AS business, count(*) FILTER (WHERE i94visa = 2) AS pleasure,
    count(*) FILTER (WHERE i94visa = 3) AS student,
    count(*) FILTER (WHERE i94visa IS NULL OR i94visa NOT IN (1, 2, 3)) AS other
  FROM (<clean_arrivals>) GROUP BY 1) c
LEFT JOIN country_codes ON code = c.residence_code
""")

MONTHLY_ARRIVAL_TREND_SQL = _sql("""
WITH m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS arrivals
           FROM (SELECT <arrival> AS d FROM (<clean_arrivals>)) WHERE d IS NOT NULL GROUP BY 1),
j AS (SELECT m.month_start, m.arrivals,
        CASE WHEN m.month_start = (SELECT min(month_start) FROM m) THEN NULL ELSE coalesce(p.arrivals, 0) END AS prev_arrivals
      FROM m LEFT JOIN m p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE))
SELECT month_start, arrivals, prev_arrivals,
       CASE WHEN prev_arrivals IS NULL OR prev_arrivals = 0 THEN NULL ELSE 100.0 * (arrivals - prev_arrivals) / prev_arrivals END AS pct_change
FROM j
""")

ROLLING_PORT_ARRIVALS_SQL = _sql("""
WITH d AS (SELECT i94port, d AS arrival_date, count(*) AS arrivals
           FROM (SELECT i94port, <arrival> AS d FROM (<clean_arrivals>)) WHERE i94port IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2)
SELECT i94port, arrival_date, arrivals,
  CAST(sum(arrivals) OVER (PARTITION BY i94port ORDER BY arrival_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS last_7_days
FROM d
""")

AGE_GENDER_PROFILE_SQL = _sql(f"""
SELECT {_INT.format(c='i94visa')} AS i94visa, gender,
  CASE WHEN NOT isnan(i94bir) AND i94bir BETWEEN 0 AND 120 THEN CAST(floor(i94bir / 10) * 10 AS INTEGER) END AS age_band,
  count(*) AS travellers
FROM (<clean_arrivals>) GROUP BY 1, 2, 3
""")

LATE_ARRIVAL_RECORDS_SQL = _sql(f"""
SELECT y AS i94yr, m AS i94mon, count(*) AS rows,
  count(*) FILTER (WHERE d < make_date(y, m, 1)) AS late_rows,
  avg(date_diff('day', d, CAST(delivered_at AS DATE))) AS avg_delivery_lag_days
FROM (SELECT {_INT.format(c='i94yr')} AS y, {_INT.format(c='i94mon')} AS m, <arrival> AS d, delivered_at FROM (<clean_arrivals>))
WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY 1, 2
""")

LENGTH_OF_STAY_BY_VISA_SQL = _sql(f"""
SELECT visatype, count(*) AS records, count(stay) AS departed, avg(stay) AS avg_stay_days,
       CAST(max(stay) AS INTEGER) AS max_stay_days
FROM (SELECT visatype, CASE WHEN a IS NOT NULL AND dd IS NOT NULL AND dd >= a THEN date_diff('day', a, dd) END AS stay
      FROM (SELECT visatype, <arrival> AS a, <departure> AS dd FROM ({LATEST_RECORDS_SQL})))
GROUP BY 1
""")

OVERSTAY_CANDIDATES_SQL = _sql(f"""
SELECT cicid, i94yr, i94mon, visatype, u AS admitted_until, dd AS departure_date,
  CAST(date_diff('day', u, coalesce(dd, DATE '2018-06-30')) AS INTEGER) AS overstay_days
FROM (SELECT cicid, i94yr, i94mon, visatype, <departure> AS dd,
        CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS u
      FROM ({LATEST_RECORDS_SQL}))
WHERE u IS NOT NULL AND (dd > u OR (dd IS NULL AND u < DATE '2018-06-30'))
""")


# Travel mode codes of the register.
TRAVEL_MODES = {1: "air", 2: "sea", 3: "land", 9: "not reported"}


def arrivals_by_port_and_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per file month, port of admission and travel mode, for sizing port staffing by
    mode. Modes other than the four register codes, and missing modes, are reported as 'other'."""
    held = inputs.arrivals_holding(spark, data_dir, "i94port")
    code = to_int("i94mode")
    mode = F.coalesce(*[F.when(code == k, F.lit(v)) for k, v in TRAVEL_MODES.items()], F.lit("other"))
    return held.groupBy(to_int("i94yr").alias("i94yr"), to_int("i94mon").alias("i94mon"), "i94port",
                        mode.alias("mode")).agg(F.count(F.lit(1)).alias("arrivals"))


def visa_overstay_rate(spark: SparkSession, data_dir: str, as_of: _dt.date = OVERSTAY_AS_OF) -> DataFrame:
    """Per visa type and residence code: records with a readable admitted-until date (latest
    version of each record), how many overstayed (left after that date, or had not left by
    ``as_of`` although it had passed), and the share that overstayed."""
    records = latest_versions(inputs.source(spark, data_dir, "arrivals"),
                              ["cicid", "i94yr", "i94mon", "visatype", "i94res", "depdate", "dtaddto"], None)
    until, dep = parse_mmddyyyy("dtaddto"), sas_to_date("depdate")
    cutoff = F.lit(as_of)
    over = (dep > until) | (dep.isNull() & (until < cutoff))
    rows = records.where(until.isNotNull()).select("visatype", to_int("i94res").alias("residence_code"),
                                                   over.alias("over"))
    out = rows.groupBy("visatype", "residence_code").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("over").alias("overstays"))
    return out.withColumn("overstay_pct", ratio(F.col("overstays"), F.col("records"), 100.0))


ARRIVALS_BY_PORT_AND_MODE_SQL = _sql(f"""
SELECT {_INT.format(c='i94yr')} AS i94yr, {_INT.format(c='i94mon')} AS i94mon, i94port,
  CASE {_INT.format(c='i94mode')} WHEN 1 THEN 'air' WHEN 2 THEN 'sea' WHEN 3 THEN 'land' WHEN 9 THEN 'not reported'
       ELSE 'other' END AS mode, count(*) AS arrivals
FROM arrivals WHERE i94port IS NOT NULL GROUP BY 1, 2, 3, 4
""")

VISA_OVERSTAY_RATE_SQL = _sql(f"""
SELECT visatype, residence_code, count(*) AS records, count(*) FILTER (WHERE over) AS overstays,
  100.0 * count(*) FILTER (WHERE over) / count(*) AS overstay_pct
FROM (SELECT visatype, {_INT.format(c='i94res')} AS residence_code,
        coalesce(dd > u, false) OR (dd IS NULL AND u < DATE '2018-06-30') AS over, u
      FROM (SELECT visatype, i94res, <departure> AS dd,
              CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS u
            FROM ({LATEST_RECORDS_SQL})))
WHERE u IS NOT NULL GROUP BY 1, 2
""")

CARRIER_ARRIVALS_VS_PASSENGERS_SQL = _sql("""
WITH a AS (SELECT airline AS carrier, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS arrivals
           FROM (SELECT airline, <arrival> AS d FROM (<clean_arrivals>)) WHERE airline IS NOT NULL AND d IS NOT NULL
           GROUP BY 1, 2, 3),
m AS (""" + DIM_CARRIER_MONTH_SQL + """)
SELECT a.carrier, a.year, a.month, a.arrivals, CAST(m.scheduled + m.charter AS BIGINT) AS passengers,
  CASE WHEN m.scheduled + m.charter IS NULL OR m.scheduled + m.charter = 0 THEN NULL
       ELSE a.arrivals / (m.scheduled + m.charter) END AS coverage
FROM a LEFT JOIN m ON m.carrier = a.carrier AND m.year = a.year AND m.month = a.month
""")

ARRIVALS_BY_ORIGIN_TEMPERATURE_SQL = _sql(f"""
WITH a AS (SELECT {_INT.format(c='i94res')} AS code FROM (<clean_arrivals>)),
c AS (""" + DIM_COUNTRY_SQL + """)
SELECT CAST(floor(c.average_temperature / 5) * 5 AS DOUBLE) AS band, count(*) AS arrivals, count(DISTINCT a.code) AS countries
FROM a LEFT JOIN c ON c.code = a.code GROUP BY 1
""")



CUBE_COLUMNS = ("arrival_year", "visatype", "residence_code", "state_code")


def arrivals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and distinct admission records for every combination of year, visa type, residence and state, with all
    subtotals."""
    rows = inputs.clean_arrivals(spark, data_dir).select(
        F.year(sas_to_date("arrdate")).alias("arrival_year"), "visatype", to_int("i94res").alias("residence_code"), F.col("i94addr").alias("state_code"),
        "i94yr", "i94mon", "cicid")
    return cube_counts(rows, CUBE_COLUMNS, ("i94yr", "i94mon", "cicid"), "arrivals", "records")


ARRIVALS_CUBE_SQL = _sql(f"""
WITH r AS (SELECT CAST(year(d) AS INTEGER) AS arrival_year, visatype, {_INT.format(c='i94res')} AS residence_code, i94addr AS state_code,
             CASE WHEN i94yr IS NOT NULL AND i94mon IS NOT NULL AND cicid IS NOT NULL THEN [i94yr, i94mon, cicid] END AS record
           FROM (SELECT *, <arrival> AS d FROM (<clean_arrivals>)))
SELECT concat_ws(',', CASE WHEN grouping(arrival_year) = 0 THEN 'arrival_year' END, CASE WHEN grouping(visatype) = 0 THEN 'visatype' END,
         CASE WHEN grouping(residence_code) = 0 THEN 'residence_code' END, CASE WHEN grouping(state_code) = 0 THEN 'state_code' END) AS grouped_by,
  arrival_year, visatype, residence_code, state_code, count(*) AS arrivals, count(DISTINCT record) AS records
FROM r GROUP BY CUBE (arrival_year, visatype, residence_code, state_code)
""")
