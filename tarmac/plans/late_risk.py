"""How likely a flight is to arrive late, estimated when it takes off.

At take-off the departure delay, the minutes spent taxiing and the scheduled duration are
known. How long the rest of the flight takes follows from the distance. Together they give
a projected arrival delay, and earlier flights with a projection in the same band show how
often that ends in a late arrival.

The model is a small table: a straight line from distance to remaining minutes, and the
flights and late flights of each band. Its size is fixed by the bands, not by the flights.
Fitting it takes two aggregations over the earlier flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.filters import is_operated
from tarmac.sources.flights import (
    ARRIVAL_DELAY,
    DEPARTURE_DELAY,
    SCHEDULED_MINUTES,
    TAXI_OUT,
    number_at,
    text_at,
)

#: An arrival counts as late from so many minutes of delay on.
LATE_MINUTES = 15
#: Width of a band of delay in minutes, and the first and last band.
BAND_MINUTES = 5
BANDS = (-20, 40)
#: How many flights with the overall late share are added to each band, which steadies
#: bands of few flights.
PRIOR_FLIGHTS = 10
#: Distances and durations outside these are taken for errors of the feed.
PLAUSIBLE_DISTANCE = (1, 12_000)
PLAUSIBLE_MINUTES = (-200, 2_000)

MODEL_SCHEMA = "projection STRING, band INT, flights BIGINT, late BIGINT, per_distance DOUBLE, fixed DOUBLE"


def _known_at_take_off(flights: DataFrame) -> DataFrame:
    """``line_id``, ``year``, the outcome and the facts that a projection may use."""
    plausible = F.col("distance").between(*PLAUSIBLE_DISTANCE)
    known = F.col("_outcome_text") != ""
    return flights.where(is_operated()).withColumn("_outcome_text", text_at(ARRIVAL_DELAY)).select(
        "line_id",
        "year",
        F.when(known, F.col("arrival_delay") >= LATE_MINUTES).alias("arrived_late"),
        F.when(known, F.col("arrival_delay").cast("bigint")).alias("_delay"),
        F.when(plausible, F.col("distance")).alias("_distance"),
        number_at(DEPARTURE_DELAY).cast("bigint").alias("_departed"),
        number_at(TAXI_OUT).cast("bigint").alias("_taxi"),
        number_at(SCHEDULED_MINUTES).cast("bigint").alias("_scheduled"),
    )


def _spent() -> Column:
    """Minutes used since the scheduled departure, less all that the schedule has."""
    return F.col("_departed") + F.col("_taxi") - F.col("_scheduled")


def _projections(per_distance: float | None, fixed: float | None) -> Column:
    """Bands of delay that a flight falls into at take-off, the best founded one first.

    Those are the projected arrival delay, the departure delay and, last, one band that all
    flights share. A projection whose facts are missing is left out.
    """
    arrival = _spent() + F.col("_distance") * F.lit(per_distance).cast("double") + F.lit(fixed).cast("double")

    def band(projection: str, minutes: Column) -> Column:
        number = F.greatest(F.least(F.floor(minutes / BAND_MINUTES), F.lit(BANDS[1])), F.lit(BANDS[0]))
        fields = F.struct(F.lit(projection).alias("projection"), number.cast("int").alias("band"))
        return F.when(minutes.isNotNull(), fields)

    return F.array_compact(F.array(band("arrival", arrival), band("departure", F.col("_departed")), band("none", F.lit(0))))


def learn_late_risk(flights: DataFrame, before_year: int, path: str) -> None:
    """Fit the model on accepted flights of years 1 to ``before_year - 1`` and store it.

    Flights without an arrival delay don't say how they ended and are left out. A flight
    counts in each of its bands, so that flights with fewer facts have some to be judged by.
    """
    earlier = _known_at_take_off(flights).where(
        (F.col("year") > 0) & (F.col("year") < before_year) & F.col("arrived_late").isNotNull()
    )
    remaining = F.col("_delay") - _spent()
    per_distance, fixed = (
        earlier.where(remaining.between(*PLAUSIBLE_MINUTES))
        .agg(F.regr_slope(remaining, F.col("_distance")), F.regr_intercept(remaining, F.col("_distance")))
        .first()
    )
    bands = earlier.select(F.explode(_projections(per_distance, fixed)).alias("_at"), "arrived_late")
    counts = bands.groupBy("_at.projection", "_at.band").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("arrived_late").alias("late")
    )
    line = [F.lit(per_distance).cast("double").alias("per_distance"), F.lit(fixed).cast("double").alias("fixed")]
    counts.select("*", *line).write.mode("error").parquet(path)


def late_arrival_risk(spark: SparkSession, flights: DataFrame, year: int, path: str) -> DataFrame:
    """The stored model's estimate for every operated flight of ``year``.

    Returns ``line_id``, ``arrived_late`` (NULL where the arrival delay is missing) and
    ``late_risk`` from 0 to 1, which is NULL only if the model was fitted on no flight.
    """
    model = spark.read.schema(MODEL_SCHEMA).parquet(path)
    fitted = model.select("per_distance", "fixed").first() or (None, None)
    overall = model.where("projection = 'none'").select((F.col("late") / F.col("flights")).alias("share"))
    (share,) = overall.first() or (None,)
    share = F.lit(share).cast("double")
    risk = (F.col("late") + PRIOR_FLIGHTS * share) / (F.col("flights") + PRIOR_FLIGHTS)
    bands = model.select("projection", "band", risk.alias("_risk"))
    scored = _known_at_take_off(flights).where(F.col("year") == year)
    scored = scored.select("line_id", "arrived_late", F.get(_projections(*fitted), 0).alias("_at"))
    scored = scored.select("line_id", "arrived_late", "_at.*")
    # The table of bands has a fixed greatest size.
    scored = scored.join(F.broadcast(bands), ["projection", "band"], "left")
    return scored.select("line_id", "arrived_late", F.coalesce("_risk", share).alias("late_risk"))
