"""The airline ranking and its variants.

The ranking answers one question: which airlines lose the fewest arrival-delay minutes
per unit of distance flown, counting only operated flights that arrived late. Three
variants of the job disagree on edge cases; each is a preset of :func:`rank_airlines`:

=================  ==============  ==============  ================
case               ``airline_     ``airline_      ``airline_
                   ranking``      ranking_sql``   ranking_outer``
=================  ==============  ==============  ================
zero distance sum  +Infinity,     NULL, first     +Infinity, last
                   last
unmatched codes    dropped        dropped         kept (``""`` or
                                                  ``0.0``)
duplicate codes    fan out        fan out         one name per code
equal KPIs         all kept       all kept        one airline each
airline quotes     removed        removed         kept
=================  ==============  ==============  ================

The plan is scan → parse → filter → partial aggregate → shuffle by code → final
aggregate → join with the airline dimension → sort. Aggregation happens before the
join, so the join and the sort only see one row per code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.aggregates import carrier_kpi, carrier_totals, collapse_ties, kpi_from_totals
from tarmac.operators.joins import attach_names_outer, attach_names_sql, collapse_names
from tarmac.operators.ordering import order_by_kpi, top_k, with_position, with_rank
from tarmac.sources.sinks import format_report


def rank_airlines(
    flights: DataFrame,
    airlines: DataFrame,
    *,
    on_zero: str = "infinity",
    unmatched: str = "drop",
    duplicates: str = "keep",
    ties: str = "keep",
    by: Sequence[str] = (),
    ordered: bool = True,
) -> DataFrame:
    """Rank airlines by delay per distance: ``[*by,] airline, kpi`` in ranking order.

    * ``on_zero``: ``"infinity"`` or ``"null"`` for a zero distance sum.
    * ``unmatched``: ``"drop"`` (inner join) or ``"keep"`` (full outer join, missing
      name ``""``, missing KPI ``0.0``).
    * ``duplicates``: ``"keep"`` (a code listed k times gives k rows) or
      ``"collapse"`` (the greatest non-empty name per code).
    * ``ties``: ``"keep"`` or ``"collapse"`` (one airline, the least name, per KPI).
    * ``by``: extra grouping columns of ``flights`` (file, year, month); the
      ranking is computed separately within each group.
    * ``ordered``: sort the result; consumers that group, number or cut the rows
      themselves skip the global sort.
    """
    kpis = carrier_kpi(flights, on_zero, by=(*by, "iata_code"))
    names = collapse_names(airlines) if duplicates == "collapse" else airlines.select("iata_code", "airline")
    if unmatched == "drop":
        joined = kpis.join(names, "iata_code", "inner")
    elif unmatched == "keep":
        if by:
            raise ValueError("unmatched='keep' is defined for the whole table only")
        joined = attach_names_outer(kpis, names)
    else:
        raise ValueError(f"unmatched must be 'drop' or 'keep', not {unmatched!r}")
    if ties == "collapse":
        joined = collapse_ties(joined.select(*by, "airline", "kpi"), by=by)
    result = joined.select(*by, "airline", "kpi")
    return order_by_kpi(result, prefix=by) if ordered else result


def airline_ranking(flights: DataFrame, airlines: DataFrame, ordered: bool = True) -> DataFrame:
    """The main ranking: inner join, +Infinity for a zero distance, all rows kept."""
    return rank_airlines(flights, airlines, ordered=ordered)


def airline_ranking_sql(
    spark: SparkSession, flights: DataFrame, airlines: DataFrame, ordered: bool = True
) -> DataFrame:
    """The SQL form: per-code KPIs (NULL on a zero distance) joined in SQL to airlines."""
    kpis = carrier_kpi(flights, on_zero="null")
    return attach_names_sql(spark, kpis, airlines, ordered=ordered)


def staged_ranking(flights: DataFrame, airlines_quoted: DataFrame, ordered: bool = True) -> DataFrame:
    """The three-stage ranking computed in one plan.

    Stage 1 gives the KPI per code, stage 2 a full outer join with one name per
    code, stage 3 one airline per distinct KPI. A name holding a tab cannot pass
    through the tab-separated stage table, so it is lost before stage 3, exactly as
    when the stages exchange text files (see :mod:`tarmac.plans.staged`).
    """
    kpis = carrier_kpi(flights, "infinity")
    joined = attach_names_outer(kpis, collapse_names(airlines_quoted))
    readable = joined.where(~F.col("airline").contains("\t"))
    collapsed = collapse_ties(readable.select("airline", "kpi"))
    return order_by_kpi(collapsed) if ordered else collapsed


def ranking_with_counts(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The main ranking plus the counted flights behind each KPI:
    ``airline, kpi, counted_flights``, in ranking order."""
    totals = carrier_totals(flights, with_count=True)
    kpis = kpi_from_totals(totals, "infinity").select("iata_code", "kpi", "counted_flights")
    joined = kpis.join(airlines.select("iata_code", "airline"), "iata_code", "inner")
    return order_by_kpi(joined, keep=("counted_flights",))


def airline_ranking_positions(ranking: DataFrame) -> DataFrame:
    """The ranking with a shared rank number for equal KPIs."""
    return with_rank(ranking).select("airline", "kpi", "rank")


def airline_ranking_top(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows: ``position, airline, kpi``."""
    return top_k(ranking, k)


def kpi_ties_collapsed(ranking: DataFrame) -> DataFrame:
    """One airline (least name) per distinct KPI of a ranking, in KPI order."""
    return order_by_kpi(collapse_ties(ranking))


def ranking_mode_comparison(rankings: Sequence[DataFrame]) -> DataFrame:
    """Per airline name, its row count and least KPI in each ranking.

    Columns ``airline, rows_mode0.., min_kpi_mode0..``; a count is 0 and a KPI NULL
    where the ranking has no row (or only NULL KPIs) for the name.
    """
    tagged = None
    for i, r in enumerate(rankings):
        t = r.select("airline", "kpi", F.lit(i).alias("_mode"))
        tagged = t if tagged is None else tagged.unionByName(t)
    modes = range(len(rankings))
    return tagged.groupBy("airline").agg(
        *[F.count_if(F.col("_mode") == i).alias(f"rows_mode{i}") for i in modes],
        *[F.min(F.when(F.col("_mode") == i, F.col("kpi"))).alias(f"min_kpi_mode{i}") for i in modes],
    )


def report_lines(rankings: dict[str, DataFrame]) -> DataFrame:
    """Render rankings as the lines each variant prints: ``style, position, line``.

    ``tuple`` gives ``(name,kpi)``, ``bracket`` ``[name,kpi]`` and ``tsv``
    ``name<TAB>kpi``; see :func:`tarmac.sources.sinks.format_report`.
    """
    out = None
    for style, ranking in rankings.items():
        lines = with_position(ranking).select(
            F.lit(style).alias("style"), "position", format_report(style).alias("line")
        )
        out = lines if out is None else out.unionByName(lines)
    return out
