"""Orderings of a ranking: global sort, positions and top-k.

A ranking holds one row per matched airline, so its size follows the airline
dimension, not the flight table. The global sort is a range-partitioned sort and the
top-k keeps k rows per task before merging. Rank numbers need no task that sees all rows:
values are cut into bands, rows are numbered within their band, and the sizes of the
bands before are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.workspace import shared_dir

#: Bands of values that are numbered apart from each other.
BANDS = 64


def kpi_order(prefix: Sequence[str] = ()) -> list[Column]:
    """Sort keys of a ranking: KPI ascending (NULL first, +Infinity and NaN last), then
    airline in binary order."""
    return [*[F.col(c).asc() for c in prefix], F.col("kpi").asc_nulls_first(), F.col("airline").asc()]


def order_by_kpi(df: DataFrame, prefix: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Drop the code and sort by KPI then airline: ``[*prefix,] airline, kpi[, *keep]``."""
    return df.select(*prefix, "airline", "kpi", *keep).orderBy(*kpi_order(prefix))


def _in_bands(rows: DataFrame, value: str, counted: str = "true") -> DataFrame:
    """``rows`` with the ``_band`` that their value lies in, and how many ``counted`` rows
    the bands before have as ``_before``. NULL is a band of its own, before all others.

    Rows are written to the shared folder first, so that what they come from runs once.
    """
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    (cuts,) = rows.agg(F.percentile_approx(value, [i / BANDS for i in range(1, BANDS)])).first()
    band = F.size(F.filter(F.lit(cuts or [0.0]), lambda cut: cut < F.col(value)))
    rows = rows.withColumn("_band", F.when(F.col(value).isNull(), -1).otherwise(band))
    before, total = F.lit(0), 0
    for number, size in sorted(rows.groupBy("_band").agg(F.count_if(F.expr(counted))).collect()):
        before = F.when(F.col("_band") >= number, total).otherwise(before)
        total += size
    return rows.withColumn("_before", before.cast("bigint"))


def with_rank(ranking: DataFrame, name: str = "rank") -> DataFrame:
    """Add ``1 + number of rows with a strictly smaller KPI``: ties share, gaps follow."""
    rank = F.col("_before") + F.rank().over(Window.partitionBy("_band").orderBy("kpi"))
    ranked = _in_bands(ranking, "kpi").withColumn(name, rank.cast("int"))
    return ranked.drop("_band", "_before").orderBy(*kpi_order())


def with_position(ranking: DataFrame, name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in ranking order."""
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_band").orderBy(*kpi_order()))
    return _in_bands(ranking, "kpi").withColumn(name, place.cast("int")).drop("_band", "_before")


def count_below(rows: DataFrame, value: str, than: str, name: str) -> DataFrame:
    """Add how many rows have a ``value`` strictly below this row's ``than``.

    NULL is never below anything, and nothing is below it. Each row stands in the order
    twice, once to be counted and once to count, so no two rows are ever compared.
    """
    places = F.array(
        F.struct(F.col(than).alias("at"), F.lit(0).alias("counts")),
        F.struct(F.col(value).alias("at"), F.lit(1).alias("counts")),
    )
    placed = rows.select(F.struct("*").alias("_row"), F.inline(places).alias("_at", "_counts"))
    placed = _in_bands(placed.where("_counts = 0 OR _at IS NOT NULL"), "_at", "_counts = 1")
    # At equal places those that count come first.
    so_far = Window.partitionBy("_band").orderBy("_at", "_counts").rowsBetween(Window.unboundedPreceding, 0)
    below = placed.withColumn(name, F.col("_before") + F.sum("_counts").over(so_far))
    return below.where("_counts = 0").select("_row.*", name)


def top_k(ranking: DataFrame, k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ranking order, numbered from 1."""
    head = ranking.orderBy(*kpi_order()).limit(k)
    in_order = F.row_number().over(Window.orderBy(*kpi_order()))
    return head.select(in_order.cast("int").alias(name), "airline", "kpi").orderBy(name)
