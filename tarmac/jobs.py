"""One function per job, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` is a folder holding the raw tables as ``<name>.parquet``
(``flight_lines``, ``airline_lines``, ``kpi_lines``, ``load_log``). Every job reads
those tables whole; jobs that publish files write them under a fresh folder of the
shared work area (see :mod:`tarmac.workspace`) and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import approx
from tarmac.operators.aggregates import carrier_kpi as _carrier_kpi
from tarmac.operators.aggregates import carrier_totals as _carrier_totals
from tarmac.operators.filters import delayed_flights as _delayed
from tarmac.operators.filters import flight_measures as _measures
from tarmac.operators.filters import operated_flights as _operated
from tarmac.operators.joins import attach_names, attach_names_outer, collapse_names, stack_sources
from tarmac.plans import (
    confidence,
    connections,
    current,
    diagnostics,
    entry,
    history,
    incremental,
    ingest,
    late_risk,
    ranking,
    routes,
    staged,
    stored_runs,
)
from tarmac.sources import airlines as air
from tarmac.sources import flights as fl
from tarmac.sources import kpi_lines as kl
from tarmac.sources import tables
from tarmac.sources.sinks import read_numbered_lines, write_kpi_table
from tarmac.workspace import fresh_dir


# --- shared inputs -------------------------------------------------------------------


def parsed_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight line with its parsed values and reject reason."""
    return fl.parse_flight_lines(tables.flight_lines(spark, tables_dir))


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flights with every parsed column (code, numbers, month, origin, file)."""
    return fl.accepted_flights(parsed_flight_lines(spark, tables_dir))


def airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines with quotes removed, header row kept."""
    return air.ingest_airlines(tables.airline_lines(spark, tables_dir))


def airlines_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines with quotes kept and the header code excluded."""
    return air.ingest_airlines_quoted(tables.airline_lines(spark, tables_dir))


def _stored_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.stored_kpi_values(tables.kpi_lines(spark, tables_dir))


# --- parsing and quarantine -----------------------------------------------------------


def flight_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight line split into positional fields, quotes untouched: ``line_id, fields, field_count``."""
    return fl.flight_line_fields(tables.flight_lines(spark, tables_dir))


def flight_line_fields_unquoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight line split into fields with double quotes deleted inside each field."""
    return fl.flight_line_fields_unquoted(tables.flight_lines(spark, tables_dir))


def flight_number_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, distance and arrival delay of every flight line as 32-bit integers, NULL when invalid."""
    return fl.flight_number_fields(tables.flight_lines(spark, tables_dir))


def flight_cancel_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cancelled flag text and meaning of every flight line with at least 25 fields."""
    return fl.flight_cancel_flags(tables.flight_lines(spark, tables_dir))


def ingest_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed flight table and the quarantine, return the typed table."""
    out = fresh_dir(spark, "flight_tables")
    ingest.write_flight_tables(tables.flight_lines(spark, tables_dir), out)
    return ingest.read_typed_flights(spark, out)


def rejected_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantined flight lines with their reason and return them."""
    out = fresh_dir(spark, "flight_quarantine")
    ingest.write_flight_tables(tables.flight_lines(spark, tables_dir), out, rejected_only=True)
    return ingest.read_quarantine(spark, out)


def ingest_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines parsed with quotes removed, header row kept: ``line_id, iata_code, airline``."""
    return airlines(spark, tables_dir)


def ingest_airlines_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines parsed with quotes kept and the header code excluded."""
    return airlines_quoted(spark, tables_dir)


def rejected_airline_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline lines with fewer than two fields, with the reason."""
    return air.rejected_airline_lines(tables.airline_lines(spark, tables_dir))


def stored_kpi_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable stored ``KEY<TAB>KPI`` lines: ``line_id, run_id, stage, key, kpi``."""
    return _stored_values(spark, tables_dir)


def rejected_stored_kpi_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored KPI lines that cannot be read back, with the reason."""
    return kl.rejected_stored_kpi_lines(tables.kpi_lines(spark, tables_dir))


# --- filters and aggregates -----------------------------------------------------------


def operated_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flights that were not cancelled."""
    return _operated(flights(spark, tables_dir)).select(*fl.FLIGHT_COLUMNS)


def delayed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flights with a strictly positive arrival delay, cancelled or not."""
    return _delayed(flights(spark, tables_dir)).select(*fl.FLIGHT_COLUMNS)


def flight_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code, delay and distance of the flights that enter the KPI."""
    return _measures(flights(spark, tables_dir))


def carrier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact code, summed delay and distance of counted flights (64-bit)."""
    return _carrier_totals(flights(spark, tables_dir))


def carrier_totals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file and code, the partial totals that merge into ``carrier_totals``."""
    return _carrier_totals(flights(spark, tables_dir), by=("source_file", "iata_code"))


def carrier_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact code, delay minutes per unit of distance; a zero distance sum gives +Infinity."""
    return _carrier_kpi(flights(spark, tables_dir), "infinity")


def carrier_kpi_null_on_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact code, the KPI with NULL for a zero distance sum."""
    return _carrier_kpi(flights(spark, tables_dir), "null")


def carrier_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code, accepted, cancelled, operated and delayed flights."""
    return diagnostics.carrier_flight_counts(flights(spark, tables_dir))


def overall_delay_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: counted flights, totals and the KPI over all carriers together."""
    return diagnostics.overall_delay_kpi(flights(spark, tables_dir))


def origin_airport_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI per origin airport."""
    return diagnostics.origin_airport_kpi(flights(spark, tables_dir))


# --- joins ----------------------------------------------------------------------------


def attach_airline_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-code KPIs inner-joined with airline names; duplicate codes fan out."""
    return attach_names(carrier_kpi(spark, tables_dir), airlines(spark, tables_dir))


def airline_names_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per airline code (greatest non-empty name, else empty)."""
    return collapse_names(airlines_quoted(spark, tables_dir))


def attach_airline_names_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer join of per-code KPIs and one name per code."""
    return attach_names_outer(carrier_kpi(spark, tables_dir), airline_names_collapsed(spark, tables_dir))


def stacked_code_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-code KPIs and airline rows stacked into one padded table."""
    return stack_sources(carrier_kpi(spark, tables_dir), airlines_quoted(spark, tables_dir))


# --- rankings -------------------------------------------------------------------------


def airline_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: airlines by delay minutes per unit of distance, lowest first."""
    return ranking.airline_ranking(flights(spark, tables_dir), airlines(spark, tables_dir))


def airline_ranking_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking joined in SQL, with a NULL KPI (ranked first) for a zero distance sum."""
    return ranking.airline_ranking_sql(spark, flights(spark, tables_dir), airlines(spark, tables_dir))


def airline_ranking_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three stage tables and return the final ranking read back."""
    out = fresh_dir(spark, "staged_ranking")
    return staged.publish_staged_ranking(
        spark, flights(spark, tables_dir), airlines_quoted(spark, tables_dir), out, run_id=uuid.uuid4().hex
    )


def ranking_entry_mode(spark: SparkSession, tables_dir: str, mode: str | None = None) -> DataFrame:
    """The ranking chosen by ``mode`` over all flight lines; no mode gives the main one."""
    return entry.rank_by_mode(
        spark, tables.flight_lines(spark, tables_dir), tables.airline_lines(spark, tables_dir), mode
    )


def staged_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-stage ranking as one plan, without publishing stage tables."""
    return ranking.staged_ranking(flights(spark, tables_dir), airlines_quoted(spark, tables_dir))


def _unordered_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.airline_ranking(flights(spark, tables_dir), airlines(spark, tables_dir), ordered=False)


def airline_ranking_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main ranking with a shared rank number for equal KPIs."""
    return ranking.airline_ranking_positions(_unordered_ranking(spark, tables_dir))


def airline_ranking_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best rows of the main ranking, numbered."""
    return ranking.airline_ranking_top(_unordered_ranking(spark, tables_dir), 10)


def kpi_ties_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main ranking reduced to one airline (least name) per distinct KPI."""
    return ranking.kpi_ties_collapsed(_unordered_ranking(spark, tables_dir))


def airline_ranking_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main ranking computed separately per flight year."""
    return ranking.rank_airlines(flights(spark, tables_dir), airlines(spark, tables_dir), by=("year",))


def airline_ranking_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main ranking computed per flight year and month (invalid months left out)."""
    dated = flights(spark, tables_dir).where("month IS NOT NULL")
    return ranking.rank_airlines(dated, airlines(spark, tables_dir), by=("year", "month"))


def airline_ranking_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main ranking computed separately per delivered file."""
    return ranking.rank_airlines(flights(spark, tables_dir), airlines(spark, tables_dir), by=("source_file",))


def ranking_mode_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline name, rows and least KPI in each of the three ranking variants."""
    f, a = flights(spark, tables_dir), airlines(spark, tables_dir)
    return ranking.ranking_mode_comparison(
        [
            ranking.airline_ranking(f, a, ordered=False),
            ranking.airline_ranking_sql(spark, f, a, ordered=False),
            ranking.staged_ranking(f, airlines_quoted(spark, tables_dir), ordered=False),
        ]
    )


def ranking_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three rankings rendered as the lines each variant prints or writes."""
    f, a = flights(spark, tables_dir), airlines(spark, tables_dir)
    return ranking.report_lines(
        {
            "tuple": ranking.airline_ranking(f, a, ordered=False),
            "bracket": ranking.airline_ranking_sql(spark, f, a, ordered=False),
            "tsv": ranking.staged_ranking(f, airlines_quoted(spark, tables_dir), ordered=False),
        }
    )


def sampled_airline_ranking(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A quick preview of the ranking from a Bernoulli sample of flight lines:
    ``airline, kpi, counted_flights`` where the count is the sampled flights behind
    each KPI, a measure of how far the preview can be trusted."""
    lines = approx.sample_lines(tables.flight_lines(spark, tables_dir), fraction, seed)
    sampled = fl.accepted_flights(fl.parse_flight_lines(lines))
    return ranking.ranking_with_counts(sampled, airlines(spark, tables_dir))


# --- diagnostics ----------------------------------------------------------------------


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected flight lines per delivered file and reason, with distinct texts."""
    return diagnostics.rejection_summary(fl.rejected_flight_lines(tables.flight_lines(spark, tables_dir)))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, accepted, rejected and counted flights."""
    return diagnostics.ingest_reconciliation(parsed_flight_lines(spark, tables_dir))


def duplicate_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts delivered more than once, with copies, files and first line id."""
    return diagnostics.duplicate_flight_lines(tables.flight_lines(spark, tables_dir))


def duplicate_airline_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline codes listed more than once, with their names."""
    return diagnostics.duplicate_airline_codes(airlines(spark, tables_dir))


def code_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes written in several spellings (case, surrounding spaces)."""
    return diagnostics.code_spelling_variants(flights(spark, tables_dir))


def unmatched_flight_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with counted flights but no airline row, which inner joins drop."""
    return diagnostics.unmatched_flight_codes(flights(spark, tables_dir), airlines(spark, tables_dir))


def airlines_without_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline codes without any counted flight."""
    return diagnostics.airlines_without_delays(flights(spark, tables_dir), airlines(spark, tables_dir))


def zero_distance_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose counted flights sum to zero or negative distance."""
    return diagnostics.zero_distance_carriers(flights(spark, tables_dir))


def route_delay_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI per route (origin, destination)."""
    return diagnostics.route_delay_kpi(flights(spark, tables_dir))


def carrier_kpi_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code and flight month, the KPI and its change from the code's previous month."""
    return diagnostics.carrier_kpi_trend(flights(spark, tables_dir))


def cancellation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per code and cancellation reason."""
    return diagnostics.cancellation_reasons(flights(spark, tables_dir))


def delay_cause_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code, flights delayed 15 minutes or more and their delay minutes by cause."""
    return diagnostics.delay_cause_minutes(flights(spark, tables_dir))


def carrier_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code, counted flights in arrival-delay bands."""
    return diagnostics.carrier_delay_distribution(flights(spark, tables_dir))


def airline_ranking_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main ranking computed separately per origin airport."""
    return ranking.rank_airlines(flights(spark, tables_dir), airlines(spark, tables_dir), by=("origin",))


def late_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flights delivered two or more calendar months after their flight month."""
    return diagnostics.late_flight_lines(flights(spark, tables_dir))


# --- what lies behind the ranking ------------------------------------------------------


def airline_ranking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main ranking as it stood at the end of each delivery month."""
    lines = tables.flight_lines(spark, tables_dir)
    return history.airline_ranking_history(lines, flights(spark, tables_dir), airlines(spark, tables_dir))


def route_adjusted_airline_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines by their delay against all carriers' delay on the same routes."""
    return routes.route_adjusted_airline_ranking(flights(spark, tables_dir), airlines(spark, tables_dir))


def ranking_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range of each airline's KPI, and the best and worst rank it allows."""
    return confidence.ranking_confidence(flights(spark, tables_dir), airlines(spark, tables_dir))


def schedule_padding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code and year, the spare minutes in the schedule."""
    return routes.schedule_padding(flights(spark, tables_dir))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport and arriving carrier, possible connections and those that delay broke."""
    return connections.missed_connections(flights(spark, tables_dir))


def late_arrival_risk(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Learn from all years before ``year``, store the model and score that year's flights with it."""
    model = fresh_dir(spark, "late_risk_model")
    late_risk.learn_late_risk(flights(spark, tables_dir), year, model)
    return late_risk.late_arrival_risk(spark, flights(spark, tables_dir), year, model)


def current_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of current flights and set undated lines aside; return the table."""
    out = fresh_dir(spark, "current_flights")
    current.write_current_flights(flights(spark, tables_dir), out)
    return current.read_current_flights(spark, out).select(*current.COLUMNS)


# --- stored runs ----------------------------------------------------------------------


def stored_join_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join stage rerun on each stored run's ``CODE<TAB>KPI`` lines."""
    return stored_runs.stored_join_stage(
        _stored_values(spark, tables_dir), airlines_quoted(spark, tables_dir), tables.kpi_lines(spark, tables_dir)
    )


def stored_sort_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final sort stage rerun on each stored run's ``NAME<TAB>KPI`` lines."""
    return stored_runs.stored_sort_stage(_stored_values(spark, tables_dir))


def stored_run_kpi_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code, runs with a stored KPI and the finite KPI range across them."""
    return stored_runs.stored_run_kpi_drift(_stored_values(spark, tables_dir))


# --- estimates ------------------------------------------------------------------------


def approx_carrier_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-code KPI estimate (computed exactly)."""
    return approx.approx_carrier_kpi(flights(spark, tables_dir))


def approx_distinct_flight_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct codes among accepted flights (HyperLogLog++)."""
    return approx.approx_distinct_codes(flights(spark, tables_dir))


def approx_arrival_delay_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code, counted flights and an approximate median positive delay."""
    return approx.approx_median_delay(flights(spark, tables_dir))


# --- published tables and incremental loads -----------------------------------------


def kpi_table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-code KPI table as one TSV file and return its lines read back."""
    out = fresh_dir(spark, "kpi_table")
    write_kpi_table(carrier_kpi(spark, tables_dir), out, key="iata_code")
    return read_numbered_lines(spark, out)


def carrier_totals_upsert(spark: SparkSession, tables_dir: str, cutoff: str = "2016-01-01 00:00:00") -> DataFrame:
    """Store the totals of files delivered before ``cutoff``, merge in the later ones."""
    store = fresh_dir(spark, "totals_store")
    return incremental.upsert_by_arrival(spark, tables.flight_lines(spark, tables_dir), store, cutoff)


def pending_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files with no committed load, with line and start counts."""
    return incremental.pending_files(tables.flight_lines(spark, tables_dir), tables.load_log(spark, tables_dir))
