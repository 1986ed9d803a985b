"""Connections that late arrivals broke.

Every arrival offers connections to the flights that leave the same airport soon after. The
two are joined by airport and block of time, so a hub's flights spread over many tasks, and
repeated lines are counted before the join instead of being paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import bind_columns
from tarmac.operators.filters import is_operated
from tarmac.plans.current import with_flight_date
from tarmac.sources.flights import (
    ARRIVAL_DELAY,
    DEPARTURE_DELAY,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    number_at,
)

#: Minutes between arrival and departure that make a connection, and that changing takes.
SHORTEST, LONGEST = 30, 180
DAY_MINUTES = 24 * 60


def minute_of_day(clock: Column) -> Column:
    """Minutes after midnight of a time written as an ``hhmm`` number, NULL if it is none."""
    return F.when(clock.between(0, 2359) & (clock % 100 < 60), F.floor(clock / 100) * 60 + clock % 100)


def _timed(flights: DataFrame) -> DataFrame:
    """Operated flights with their scheduled times in minutes since 1970 and their delays."""
    # Each step is bound once; nested in each other the reads would be repeated many times.
    read = bind_columns(
        with_flight_date(flights.where(is_operated()).select("iata_code", "origin", "dest", "fields")),
        departure=number_at(SCHEDULED_DEPARTURE),
        arrival=number_at(SCHEDULED_ARRIVAL),
        departure_delay=number_at(DEPARTURE_DELAY).cast("bigint"),
        arrival_delay=number_at(ARRIVAL_DELAY).cast("bigint"),
    )
    midnight = F.datediff("flight_date", F.lit("1970-01-01").cast("date")).cast("bigint") * DAY_MINUTES
    timed = bind_columns(
        read, midnight=midnight, departs=minute_of_day(F.col("departure")), arrives=minute_of_day(F.col("arrival"))
    )
    next_day = F.when(F.col("arrives") < F.col("departs"), DAY_MINUTES).when(F.col("departs").isNotNull(), 0)
    return timed.select(
        "iata_code",
        "origin",
        "dest",
        (F.col("midnight") + F.col("departs")).alias("departs"),
        (F.col("midnight") + F.col("arrives") + next_day).alias("arrives"),
        "departure_delay",
        "arrival_delay",
    )


def missed_connections(flights: DataFrame) -> DataFrame:
    """Per airport and arriving carrier, how many connections there were and were missed.

    A connection leaves :data:`SHORTEST` to :data:`LONGEST` minutes after the scheduled
    arrival and doesn't go back to where the arriving flight came from. It is missed if it
    really left less than :data:`SHORTEST` minutes after the real arrival. Flights without
    the times or delay that their part needs are left out of it. Returns ``airport,
    iata_code, connections, missed``.
    """
    timed = _timed(flights)
    count = F.count(F.lit(1))
    arriving = timed.where("dest <> '' AND arrives IS NOT NULL AND arrival_delay IS NOT NULL")
    arriving = arriving.groupBy(
        F.col("dest").alias("airport"), "iata_code", F.col("origin").alias("from"), "arrives", "arrival_delay"
    ).agg(count.alias("arrivals"))
    leaving = timed.where("origin <> '' AND departs IS NOT NULL AND departure_delay IS NOT NULL")
    leaving = leaving.groupBy(F.col("origin").alias("airport"), F.col("dest").alias("to"), "departs", "departure_delay").agg(
        count.alias("departures")
    )

    def block(minute: Column) -> Column:
        return F.floor(minute / LONGEST)

    # The departures of one arrival lie within at most two blocks.
    blocks = F.sequence(block(F.col("arrives") + SHORTEST), block(F.col("arrives") + LONGEST))
    arriving = arriving.withColumn("block", F.explode(blocks))
    leaving = leaving.withColumn("block", block(F.col("departs")))
    pairs = arriving.join(leaving, ["airport", "block"]).where(
        (F.col("departs") - F.col("arrives")).between(SHORTEST, LONGEST) & (F.col("to") != F.col("from"))
    )
    late = F.col("departs") + F.col("departure_delay") < F.col("arrives") + F.col("arrival_delay") + SHORTEST
    both = F.col("arrivals") * F.col("departures")
    return pairs.groupBy("airport", "iata_code").agg(
        F.sum(both).alias("connections"), F.sum(F.when(late, both).otherwise(0)).alias("missed")
    )
