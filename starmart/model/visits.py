"""Stays put together from separate notices of arrival and departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_departures(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Match departure notices to the arrivals they end.

    ``arrivals`` holds ``visitor, arrival_date`` and ``departures`` holds ``visitor, departure_date``. Notices that lack
    either value are left out, and repeated ones count once. A departure belongs to the visitor's latest arrival on or
    before its date, and the earliest departure of an arrival ends the stay.

    Returns ``visitor, arrival_date, departure_date, status, stay_days``: one row per arrival, ``matched`` or
    ``no_departure``, and one per departure left over, ``no_arrival``.

    With a visitor's notices in order of date, arrivals first, a stay is an arrival directly followed by a departure. So
    each notice only looks at its neighbours, and no arrival is compared with all departures. Notices are made distinct
    first, which leaves a visitor with two a day at most.
    """
    def notices(rows: DataFrame, day: str, departs: bool) -> DataFrame:
        return rows.select("visitor", F.col(day).alias("day"), F.lit(departs).alias("departs")).where("visitor IS NOT NULL AND day IS NOT NULL")

    both = notices(arrivals, "arrival_date", False).unionByName(notices(departures, "departure_date", True)).distinct()
    in_order = Window.partitionBy("visitor").orderBy("day", "departs")
    placed = both.withColumns({"after_departure": F.lag("departs", 1, True).over(in_order), "next": F.lead(F.struct("day", "departs")).over(in_order)})
    # A departure that directly follows an arrival is reported with it.
    reported = placed.where(~F.col("departs") | F.col("after_departure"))
    arrival = F.when(~F.col("departs"), F.col("day"))
    departure = F.when(F.col("departs"), F.col("day")).when(F.col("next.departs"), F.col("next.day"))
    status = F.when(F.col("departs"), "no_arrival").when(F.col("next.departs"), "matched").otherwise("no_departure")
    return reported.select("visitor", arrival.alias("arrival_date"), departure.alias("departure_date"), status.alias("status"),
                           F.datediff(departure, arrival).alias("stay_days"))
