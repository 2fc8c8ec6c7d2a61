"""Load pipelines: raw sources in, published Parquet tables out.

Each pipeline reads its source once, writes its tables below a warehouse root (one folder per
table, replaced in one step on rerun), checks what it wrote and returns the published table read back.
The warehouse build writes dimensions and roll-ups first and the fact last, so a reader never
finds fact keys whose dimension is missing; with ``resume`` it reuses tables that were published from
the same source files and writes the rest, which gives the same output because every key is a function
of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.model import cleaners
from starmart.model import dimensions as dims
from starmart.model.fact import FACT_COLUMNS, arrival_facts, link_facts
from starmart.operators.quality import (
    QualityCheckError,
    check_not_empty,
    enforce,
    foreign_key_report,
    not_empty_report,
    primary_key_report,
)
from starmart.operators.profiling import column_contents
from starmart.session import run_concurrently
from starmart.sources.published import fingerprint, is_published, publish, read_published
from starmart.sources.readers import read_csv, read_demographics_csv
from starmart.sources.schemas import SOURCES
from starmart.sources.tables import stage, table_path

# Partitioning of published tables.
CALENDAR_PARTITIONS = ("arrival_year", "arrival_month", "arrival_week")
FACT_PARTITIONS = ("i94yr", "i94mon")

# Tables of the warehouse, in publication order; the fact comes last.
DIMENSION_TABLES = (
    "dim_visa", "dim_calendar", "dim_demographics", "dim_flight", "dim_temperature",
    "dim_country", "dim_state", "dim_carrier_month",
)
FACT_TABLE = "fact_arrivals"
WAREHOUSE_TABLES = DIMENSION_TABLES + (FACT_TABLE,)

# Primary key of each dimension and roll-up.
PRIMARY_KEYS = {
    "dim_visa": "visa_type_key", "dim_calendar": "id", "dim_demographics": "id", "dim_flight": "flight_key",
    "dim_temperature": "id", "dim_country": "id", "dim_state": "id", "dim_carrier_month": "id",
}
# Fact foreign keys and the table and column each references.
FOREIGN_KEYS = (
    ("visa_type_key", "dim_visa", "visa_type_key"),
    ("arrival_date_id", "dim_calendar", "id"),
    ("demographics_id", "dim_state", "id"),
    ("flight_id", "dim_carrier_month", "id"),
    ("temperature_id", "dim_country", "id"),
)


def _publish(spark: SparkSession, df: DataFrame, root: str, name: str, partition_by=(), cluster=False,
             inputs: str | None = None) -> DataFrame:
    """Publish ``df`` as table ``name`` unless it already is, from these ``inputs``; return it read back."""
    path = table_path(root, name)
    if inputs is None or not is_published(spark, path, inputs):
        publish(df, path, partition_by, cluster=cluster, inputs=inputs)
    return read_published(spark, path)


def _require_rows(tables: Mapping[str, DataFrame]) -> None:
    enforce(not_empty_report(tables), "written table check")


def _members(facts: DataFrame) -> DataFrame:
    """The distinct visa types and arrival dates of the fact, from which both of its own dimensions follow."""
    return stage(facts.select("visatype", F.col("arrival_date").alias("arrdate")).distinct(), "fact-members")


def load_arrivals_warehouse(spark: SparkSession, arrivals: DataFrame, root: str) -> DataFrame:
    """Clean the arrivals register and publish the visa dimension, the calendar dimension
    (partitioned by year, month and week) and the fact (partitioned by file year and month).

    One scan finds the members of both dimensions, a second one writes the fact; no copy of the register is kept.
    Raises :class:`QualityCheckError` when a written table is empty. Returns the fact.
    """
    facts = arrival_facts(cleaners.clean_arrivals(arrivals))
    members = _members(facts)
    visa, calendar, fact = run_concurrently([
        lambda: _publish(spark, dims.dim_visa(members), root, "dim_visa"),
        lambda: _publish(spark, dims.calendar_members(members), root, "dim_calendar", CALENDAR_PARTITIONS, cluster=True),
        lambda: _publish(spark, facts.select(*FACT_COLUMNS), root, FACT_TABLE, FACT_PARTITIONS),
    ])
    _require_rows({"dim_visa": visa, "dim_calendar": calendar, FACT_TABLE: fact})
    return fact


# What became of the rows of each source, published beside the dimensions loaded from them.
AUDIT_TABLE = "load_audit"
AUDIT_SCHEMA = "source string, rows_in bigint, dropped_missing bigint, dropped_duplicate bigint, rows_out bigint"


def _observed_load(spark: SparkSession, source_name: str, raw: DataFrame, complete, clean, build,
                   root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Publish ``build(clean(raw))`` while counting rows read and complete rows during the same
    scan (``DataFrame.observe``); rows kept come from the written table's footers, so the audit
    costs no extra pass over the source."""
    observation = Observation(f"{name}-audit")
    # The checksum uses every column, so a value that does not fit its type fails the load even where it would be dropped.
    observed = raw.observe(observation, F.count(F.lit(1)).alias("rows_in"), F.count_if(complete).alias("complete"),
                           F.bit_xor(F.xxhash64(*raw.columns)).alias("checksum"))
    dim = _publish(spark, build(clean(observed)), root, name)
    metrics = observation.get
    rows_in, kept_complete = int(metrics["rows_in"]), int(metrics["complete"])
    rows_out = dim.count()
    _require_rows({name: dim})
    audit = spark.createDataFrame(
        [(source_name, rows_in, rows_in - kept_complete, kept_complete - rows_out, rows_out)], AUDIT_SCHEMA)
    publish(audit, table_path(root, AUDIT_TABLE), ["source"], mode="replace_parts")
    return dim, audit


def load_demographics_dimension(spark: SparkSession, demographics: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean city demographics and publish ``dim_demographics``. Returns the published table
    and the cleaning audit (rows read, dropped as incomplete, dropped as repeats, kept)."""
    complete = cleaners.all_present(demographics, cleaners.DEMOGRAPHICS_REQUIRED)
    return _observed_load(spark, "city_demographics", demographics, complete, cleaners.clean_demographics,
                          dims.dim_demographics, root, "dim_demographics")


def load_flights_dimension(spark: SparkSession, flights: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean the traffic report and publish ``dim_flight``. Returns the published table and the
    cleaning audit (rows read and kept; the report keeps repeats)."""
    kept = [c for c in flights.columns if c not in cleaners.FLIGHT_DROPPED_COLUMNS]
    complete = cleaners.any_present(flights, kept)
    dim, audit = _observed_load(spark, "flight_traffic", flights, complete, cleaners.clean_flights,
                                dims.dim_flight, root, "dim_flight")
    return dim, audit


def load_temperatures_dimension(spark: SparkSession, temperatures: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean city temperatures and publish ``dim_temperature``. Returns the published table and
    the cleaning audit."""
    complete = cleaners.all_present(temperatures, cleaners.TEMPERATURE_REQUIRED)
    return _observed_load(spark, "city_temperatures", temperatures, complete, cleaners.clean_temperatures,
                          dims.dim_temperature, root, "dim_temperature")


def load_dimensions_from_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Publish the flight, temperature and demographics dimensions and the country lookup from delivered CSV files.

    ``folder`` holds ``flight_traffic.csv``, ``city_temperatures.csv``, ``city_demographics.csv`` (semicolons and
    published headers) and ``country_codes.csv``. A value that does not fit its column's type fails the load. What became
    of the rows of each file is published as ``load_audit``. Returns what each published column holds (see
    :func:`starmart.operators.profiling.column_contents`).
    """
    def csv(name: str) -> DataFrame:
        return read_csv(spark, f"{folder}/{name}.csv", SOURCES[name])

    tables = {
        "dim_flight": load_flights_dimension(spark, csv("flight_traffic"), root)[0],
        "dim_temperature": load_temperatures_dimension(spark, csv("city_temperatures"), root)[0],
        "dim_demographics": load_demographics_dimension(spark, read_demographics_csv(spark, f"{folder}/city_demographics.csv"), root)[0],
        "country_codes": _publish(spark, csv("country_codes"), root, "country_codes"),
    }
    _require_rows(tables)
    return reduce(DataFrame.unionByName, [column_contents(df, name) for name, df in tables.items()])


def write_warehouse(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, resume: bool = False) -> dict[str, DataFrame]:
    """Publish every dimension, roll-up and the linked fact.

    ``sources`` maps ``arrivals``, ``flight_traffic``, ``city_temperatures``,
    ``city_demographics`` and ``country_codes`` to DataFrames. Steps: completeness gate on the
    sources (counts from file footers); dimensions published side by side; roll-ups derived from the published
    dimensions, so no source is cleaned twice or kept in memory; the fact published last, its links resolved
    against the published roll-ups. With ``resume``, tables published from the same source files are reused.
    Returns the tables by name.
    """
    check_not_empty(sources)
    inputs = fingerprint(spark, sources)
    # Without names for its inputs a table can never be told to be up to date.
    known = inputs if resume else None
    facts = arrival_facts(cleaners.clean_arrivals(sources["arrivals"]), with_id=True)
    published: dict[str, DataFrame] = {}

    def build(tables: Mapping[str, Callable[[], DataFrame]]) -> None:
        def one(name: str) -> DataFrame:
            path = table_path(root, name)
            if known is None or not is_published(spark, path, known):
                parts = {"dim_calendar": CALENDAR_PARTITIONS, FACT_TABLE: FACT_PARTITIONS}.get(name, ())
                publish(tables[name](), path, parts, inputs=inputs, cluster=name == "dim_calendar")
            return read_published(spark, path)

        published.update(zip(tables, run_concurrently([lambda n=name: one(n) for name in tables]), strict=True))

    needed = known is None or not all(is_published(spark, table_path(root, t), known) for t in ("dim_visa", "dim_calendar"))
    members = _members(facts) if needed else None
    build({
        "dim_visa": lambda: dims.dim_visa(members),
        "dim_calendar": lambda: dims.calendar_members(members),
        "dim_demographics": lambda: dims.dim_demographics(cleaners.clean_demographics(sources["city_demographics"])),
        "dim_flight": lambda: dims.dim_flight(cleaners.clean_flights(sources["flight_traffic"])),
        "dim_temperature": lambda: dims.dim_temperature(cleaners.clean_temperatures(sources["city_temperatures"])),
    })
    build({
        "dim_country": lambda: dims.dim_country(sources["country_codes"], published["dim_temperature"].withColumnsRenamed(
            {"country": "Country", "average_temperature": "AverageTemperature"})),
        "dim_state": lambda: dims.dim_state(published["dim_demographics"]),
        "dim_carrier_month": lambda: dims.carrier_months(published["dim_flight"].withColumnRenamed("air_carrier_code", "carrier")),
    })
    build({FACT_TABLE: lambda: link_facts(facts, published["dim_state"], published["dim_carrier_month"], published["dim_country"], stored_dimensions=True)})
    return published


def build_warehouse(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, resume: bool = False) -> DataFrame:
    """Publish the warehouse (see :func:`write_warehouse`), then check it.

    The empty-table, primary-key and foreign-key checks raise :class:`QualityCheckError` after writing when any
    fails. Returns one row per table: ``table_name, row_count, passed``.
    """
    published = write_warehouse(spark, sources, root, resume)
    summary, pk, fk = run_concurrently([
        lambda: not_empty_report(published).collect(),
        lambda: primary_key_report([(n, published[n], k) for n, k in PRIMARY_KEYS.items()]).collect(),
        lambda: foreign_key_report(published[FACT_TABLE],
                                   [(fk, published[dim], key) for fk, dim, key in FOREIGN_KEYS]).collect(),
    ])
    failed = [r for r in summary + pk + fk if not r.passed]
    if failed:
        raise QualityCheckError("warehouse checks failed for: " + ", ".join(str(r[0]) for r in failed), failed)
    return spark.createDataFrame(summary, "table_name string, row_count bigint, passed boolean")


def warehouse_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published tables of a warehouse root, by name."""
    return {name: read_published(spark, table_path(root, name)) for name in WAREHOUSE_TABLES}
