"""The arrivals fact and its links to the dimensions and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import sas_to_date
from starmart.functions.keys import fact_record_id, surrogate_key
from starmart.functions.numbers import to_int
from starmart.model.dimensions import is_valid_label
from starmart.operators.joins import join_small
from starmart.session import run_concurrently
from starmart.sources.tables import stage

# Columns of the fact as the arrivals load publishes it.
FACT_COLUMNS = (
    "record_id", "i94yr", "i94mon", "country_residence_code", "i94port", "arrival_date", "departure_date",
    "state_code", "i94bir", "visatype", "gender", "airline", "visa_type_key", "arrival_date_id",
)
# Columns of the fact with every documented link resolved.
LINKED_FACT_COLUMNS = ("id", *FACT_COLUMNS, "demographics_id", "flight_id", "temperature_id")


def arrival_facts(clean_arrivals: DataFrame, with_id: bool = False) -> DataFrame:
    """Typed fact rows of cleaned arrivals, one per row (repeats included).

    Whole numbers are truncated casts (NaN gives NULL); dates decode from SAS day numbers; the
    visa and calendar keys are computed from the row's own values, so they equal the
    dimensions' keys without a join, NULL members included.
    """
    arrival = sas_to_date("arrdate")
    cols = [
        to_int("cicid", "bigint").alias("record_id"),
        to_int("i94yr").alias("i94yr"),
        to_int("i94mon").alias("i94mon"),
        to_int("i94res").alias("country_residence_code"),
        F.col("i94port"),
        arrival.alias("arrival_date"),
        sas_to_date("depdate").alias("departure_date"),
        F.col("i94addr").alias("state_code"),
        to_int("i94bir").alias("i94bir"),
        F.col("visatype"),
        F.col("gender"),
        F.col("airline"),
        surrogate_key(F.col("visatype")).alias("visa_type_key"),
        surrogate_key(arrival).alias("arrival_date_id"),
    ]
    if with_id:
        cols.insert(0, fact_record_id(F.col("i94yr"), F.col("i94mon"), F.col("cicid")).alias("id"))
    return clean_arrivals.select(*cols)


def link_state(facts: DataFrame, dim_state: DataFrame, materialize: bool = True) -> DataFrame:
    """Add ``demographics_id`` and the state's ``total_population`` where ``state_code``
    matches a roll-up row exactly (NULL never matches)."""
    states = dim_state.select(
        F.col("state_code"), F.col("id").alias("demographics_id"), F.col("total_population"))
    return join_small(facts, states, "state_code", "left", materialize=materialize)


def link_carrier_month(facts: DataFrame, dim_carrier_month: DataFrame, materialize: bool = True) -> DataFrame:
    """Add ``flight_id`` and the roll-up's ``scheduled`` sum where the airline and the arrival
    date's year and month match a carrier month."""
    months = dim_carrier_month.select(
        F.col("carrier").alias("airline"), F.col("year").alias("arrival_year"),
        F.col("month").alias("arrival_month"), F.col("id").alias("flight_id"), F.col("scheduled"))
    dated = facts.withColumns({
        "arrival_year": F.year("arrival_date"), "arrival_month": F.month("arrival_date")})
    return join_small(dated, months, ["airline", "arrival_year", "arrival_month"], "left", materialize=materialize)


def link_country(facts: DataFrame, dim_country: DataFrame, materialize: bool = True) -> DataFrame:
    """Add ``temperature_id`` and the country's ``average_temperature`` where the residence
    code matches a lookup code."""
    countries = dim_country.select(
        F.col("code").alias("country_residence_code"), F.col("id").alias("temperature_id"),
        F.col("average_temperature"))
    keyed = facts.withColumn("country_residence_code", F.col("country_residence_code").cast("bigint"))
    out = join_small(keyed, countries, "country_residence_code", "left", materialize=materialize)
    return out.withColumn("country_residence_code", F.col("country_residence_code").cast("int"))


def linked_facts(clean_arrivals: DataFrame, dim_state: DataFrame, dim_carrier_month: DataFrame,
                 dim_country: DataFrame, stored_dimensions: bool = False) -> DataFrame:
    """The fact with all five documented keys; one row per cleaned arrival, in
    :data:`LINKED_FACT_COLUMNS`. Each roll-up is broadcast after its size is checked, so
    the fact is never shuffled and skewed codes cost nothing extra. ``stored_dimensions``
    says the roll-ups were read from published tables (no need to materialise them)."""
    return link_facts(arrival_facts(clean_arrivals, with_id=True), dim_state, dim_carrier_month, dim_country,
                      stored_dimensions)


def link_facts(facts: DataFrame, dim_state: DataFrame, dim_carrier_month: DataFrame, dim_country: DataFrame,
               stored_dimensions: bool = False) -> DataFrame:
    """Resolve the three roll-up keys of :func:`arrival_facts` rows built ``with_id``."""
    if not stored_dimensions:
        # Materialise the three roll-ups side by side; the size checks then read footers.
        dim_state, dim_carrier_month, dim_country = run_concurrently([
            lambda: stage(dim_state, "join-side"), lambda: stage(dim_carrier_month, "join-side"),
            lambda: stage(dim_country, "join-side")])
    keep = False
    facts = link_state(facts, dim_state, keep)
    facts = link_carrier_month(facts, dim_carrier_month, keep)
    facts = link_country(facts, dim_country, keep)
    return facts.select(*LINKED_FACT_COLUMNS)


def decode_countries(arrivals: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Residence and birth codes of every arrivals row decoded to lookup names; unknown codes
    keep their row with NULL names, and ``residence_valid`` flags placeholder labels."""
    lookup = country_codes.select(F.col("code").cast("bigint").alias("code"), F.col("Name").alias("name"))
    rows = arrivals.select(
        "cicid",
        to_int("i94res").alias("residence_code"),
        to_int("i94cit").alias("birth_code"),
    )
    res = lookup.select(F.col("code").alias("residence_code"), F.col("name").alias("residence_name"))
    birth = lookup.select(F.col("code").alias("birth_code"), F.col("name").alias("birth_name"))
    rows = rows.withColumns({
        "residence_code": F.col("residence_code").cast("bigint"), "birth_code": F.col("birth_code").cast("bigint")})
    out = join_small(rows, res, "residence_code", "left")
    out = join_small(out, birth, "birth_code", "left")
    return out.select(
        "cicid",
        F.col("residence_code").cast("int").alias("residence_code"),
        "residence_name",
        F.when(F.col("residence_name").isNotNull(), is_valid_label(F.col("residence_name"))).alias("residence_valid"),
        F.col("birth_code").cast("int").alias("birth_code"),
        "birth_name",
    )
