"""Every job agrees with its plain-SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from tarmac import duckdb_sql as q
from tarmac import jobs

from .conftest import as_multiset, data_dir

CASES = {
    "flight_line_fields": q.FLIGHT_LINE_FIELDS,
    "flight_line_fields_unquoted": q.FLIGHT_LINE_FIELDS_UNQUOTED,
    "flight_number_fields": q.FLIGHT_NUMBER_FIELDS,
    "flight_cancel_flags": q.FLIGHT_CANCEL_FLAGS,
    "ingest_airlines": q.INGEST_AIRLINES,
    "ingest_airlines_quoted": q.INGEST_AIRLINES_QUOTED,
    "rejected_airline_lines": q.REJECTED_AIRLINE_LINES,
    "airline_names_collapsed": q.AIRLINE_NAMES_COLLAPSED,
    "stored_kpi_values": q.STORED_KPI_VALUES,
    "rejected_stored_kpi_lines": q.REJECTED_STORED_KPI_LINES,
    "operated_flights": q.OPERATED_FLIGHTS,
    "delayed_flights": q.DELAYED_FLIGHTS,
    "flight_measures": q.FLIGHT_MEASURES,
    "carrier_totals": q.CARRIER_TOTALS,
    "carrier_totals_by_file": q.CARRIER_TOTALS_BY_FILE,
    "carrier_kpi": q.CARRIER_KPI,
    "carrier_kpi_null_on_zero": q.CARRIER_KPI_NULL_ON_ZERO,
    "approx_carrier_kpi": q.CARRIER_KPI,
    "carrier_flight_counts": q.CARRIER_FLIGHT_COUNTS,
    "overall_delay_kpi": q.OVERALL_DELAY_KPI,
    "origin_airport_kpi": q.ORIGIN_AIRPORT_KPI,
    "attach_airline_names": q.ATTACH_AIRLINE_NAMES,
    "attach_airline_names_outer": q.ATTACH_AIRLINE_NAMES_OUTER,
    "stacked_code_sources": q.STACKED_CODE_SOURCES,
    "airline_ranking": q.AIRLINE_RANKING,
    "airline_ranking_sql": q.AIRLINE_RANKING_SQL,
    "staged_ranking": q.AIRLINE_RANKING_OUTER,
    "airline_ranking_positions": q.AIRLINE_RANKING_POSITIONS,
    "airline_ranking_top10": q.AIRLINE_RANKING_TOP10,
    "kpi_ties_collapsed": q.KPI_TIES_COLLAPSED,
    "airline_ranking_by_year": q.AIRLINE_RANKING_BY_YEAR,
    "airline_ranking_by_month": q.AIRLINE_RANKING_BY_MONTH,
    "airline_ranking_by_file": q.AIRLINE_RANKING_BY_FILE,
    "ranking_mode_comparison": q.RANKING_MODE_COMPARISON,
    "rejection_summary": q.REJECTION_SUMMARY,
    "ingest_reconciliation": q.INGEST_RECONCILIATION,
    "duplicate_flight_lines": q.DUPLICATE_FLIGHT_LINES,
    "duplicate_airline_codes": q.DUPLICATE_AIRLINE_CODES,
    "code_spelling_variants": q.CODE_SPELLING_VARIANTS,
    "unmatched_flight_codes": q.UNMATCHED_FLIGHT_CODES,
    "airlines_without_delays": q.AIRLINES_WITHOUT_DELAYS,
    "zero_distance_carriers": q.ZERO_DISTANCE_CARRIERS,
    "late_flight_lines": q.LATE_FLIGHT_LINES,
    "stored_join_stage": q.STORED_JOIN_STAGE,
    "stored_sort_stage": q.STORED_SORT_STAGE,
    "stored_run_kpi_drift": q.STORED_RUN_KPI_DRIFT,
    "ingest_flights": q.INGEST_FLIGHTS,
    "rejected_flight_lines": q.REJECTED_FLIGHT_LINES,
    "airline_ranking_outer": q.AIRLINE_RANKING_OUTER,
    "ranking_entry_mode": q.AIRLINE_RANKING,
    "carrier_totals_upsert": q.CARRIER_TOTALS,
    "pending_flight_files": q.PENDING_FLIGHT_FILES,
    "route_delay_kpi": q.ROUTE_DELAY_KPI,
    "carrier_kpi_trend": q.CARRIER_KPI_TREND,
    "cancellation_reasons": q.CANCELLATION_REASONS,
    "delay_cause_minutes": q.DELAY_CAUSE_MINUTES,
    "airline_ranking_by_origin": q.AIRLINE_RANKING_BY_ORIGIN,
    "carrier_delay_distribution": q.CARRIER_DELAY_DISTRIBUTION,
    "airline_ranking_history": q.AIRLINE_RANKING_HISTORY,
    "current_flights": q.CURRENT_FLIGHTS,
    "missed_connections": q.MISSED_CONNECTIONS,
    "kpi_table_export": q.KPI_TABLE_EXPORT,
    "ranking_report_lines": q.RANKING_REPORT_LINES,
}

# Results that add up fractions; the order of adding changes their last digits.
SUMMED_FRACTIONS = {
    "route_adjusted_airline_ranking": q.ROUTE_ADJUSTED_AIRLINE_RANKING,
    "ranking_confidence": q.RANKING_CONFIDENCE,
    "schedule_padding": q.SCHEDULE_PADDING,
}

TABLES = ("flight_lines", "airline_lines", "kpi_lines", "load_log")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    d = data_dir(folder)
    got = getattr(jobs, name)(spark, d).collect()
    want = duckdb_rows(d, CASES[name])
    assert as_multiset(got) == as_multiset(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SUMMED_FRACTIONS))
def test_job_matches_sql_to_nine_digits(spark, folder, name):
    def rounded(rows):
        return as_multiset([[float(f"{v:.9g}") if isinstance(v, float) else v for v in r] for r in rows])

    d = data_dir(folder)
    got = getattr(jobs, name)(spark, d).collect()
    assert rounded(got) == rounded(duckdb_rows(d, SUMMED_FRACTIONS[name]))
