"""Each job's result stated as one DuckDB query over the raw tables.

These statements restate what the Spark jobs return in plain SQL, so the tests can
run both on the same small tables and compare. They expect the raw tables as views
named ``flight_lines``, ``airline_lines``, ``kpi_lines`` and ``load_log``. They are
a check, not an execution path: the jobs never run them.

DuckDB lists are 1-based, so field ``i`` of a line is ``raw_fields[i + 1]``.
"""

from __future__ import annotations


def _int(text: str) -> str:
    """Empty text is 0; a plain signed ASCII integer in 32-bit range is its value."""
    return (
        f"(CASE WHEN {text} = '' THEN 0 "
        f"WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INTEGER) END)"
    )


def _split(text: str, sep: str) -> str:
    """Split at every separator and drop trailing empty fields."""
    return (
        f"(CASE WHEN rtrim({text}, {sep}) = '' AND {text} <> '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({text}, {sep}), {sep}) END)"
    )


def _unq(text: str) -> str:
    return f"replace({text}, '\"', '')"


_DOUBLE_TEXT = r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*"

BASE_VIEWS = f"""
split_lines AS (
  SELECT *, {_split('line', "','")} AS raw_fields FROM flight_lines
),
flight_texts AS (
  SELECT line_id, source_file, arrived_at, line, raw_fields,
         len(raw_fields) AS field_count,
         {_unq('raw_fields[1]')} AS year_text,
         {_unq('raw_fields[2]')} AS month_text,
         {_unq('raw_fields[5]')} AS iata_code,
         {_unq('raw_fields[8]')} AS origin,
         {_unq('raw_fields[9]')} AS dest,
         {_unq('raw_fields[18]')} AS distance_text,
         {_unq('raw_fields[23]')} AS delay_text,
         {_unq('raw_fields[25]')} AS cancelled_text
  FROM split_lines
),
typed_flights AS (
  SELECT *,
         {_int('year_text')} AS year,
         {_int('month_text')} AS month,
         {_int('distance_text')} AS distance,
         {_int('delay_text')} AS arrival_delay,
         NOT (cancelled_text IN ('', '0')) AS cancelled
  FROM flight_texts
),
parsed_flights AS (
  SELECT *,
         CASE WHEN field_count < 25 THEN 'too_few_fields'
              WHEN year IS NULL OR distance IS NULL OR arrival_delay IS NULL THEN 'bad_number' END AS reason
  FROM typed_flights
),
flights AS (SELECT * FROM parsed_flights WHERE reason IS NULL),
counted AS (SELECT * FROM flights WHERE NOT cancelled AND arrival_delay > 0),
totals AS (
  SELECT iata_code, count(*)::BIGINT AS counted_flights,
         sum(arrival_delay)::BIGINT AS total_delay, sum(distance)::BIGINT AS total_distance
  FROM counted GROUP BY iata_code
),
kpis AS (
  SELECT iata_code, counted_flights, total_delay, total_distance,
         CASE WHEN total_distance = 0 THEN 'Infinity'::DOUBLE
              ELSE total_delay::DOUBLE / total_distance::DOUBLE END AS kpi,
         total_delay::DOUBLE / nullif(total_distance, 0)::DOUBLE AS kpi_null
  FROM totals
),
airline_split AS (
  SELECT line_id, line, {_split('line', "','")} AS raw_fields FROM airline_lines
),
airlines AS (
  SELECT line_id, {_unq('raw_fields[1]')} AS iata_code, {_unq('raw_fields[2]')} AS airline
  FROM airline_split WHERE len(raw_fields) >= 2
),
airlines_quoted AS (
  SELECT line_id, raw_fields[1] AS iata_code, raw_fields[2] AS airline
  FROM airline_split WHERE len(raw_fields) >= 2 AND raw_fields[1] <> 'IATA_CODE'
),
collapsed_names AS (
  SELECT iata_code, coalesce(max(nullif(airline, '')), '') AS airline
  FROM airlines_quoted GROUP BY iata_code
),
kpi_split AS (
  SELECT *, {_split('line', 'chr(9)')} AS raw_fields FROM kpi_lines
),
kpi_parsed AS (
  SELECT *, raw_fields[1] AS key,
         CASE WHEN regexp_full_match(raw_fields[2], '{_DOUBLE_TEXT}')
              THEN try_cast(trim(raw_fields[2]) AS DOUBLE) END AS kpi,
  FROM kpi_split
),
kpi_checked AS (
  SELECT *, CASE WHEN len(raw_fields) < 2 THEN 'too_few_fields'
                 WHEN kpi IS NULL THEN 'bad_number' END AS reason
  FROM kpi_parsed
),
stored_values AS (
  SELECT line_id, run_id, stage, key, kpi FROM kpi_checked WHERE reason IS NULL
),
ranking AS (
  SELECT a.airline, k.kpi FROM kpis k JOIN airlines a ON a.iata_code = k.iata_code
),
ranking_sql AS (
  SELECT a.airline, k.kpi_null AS kpi FROM kpis k JOIN airlines a ON a.iata_code = k.iata_code
),
outer_joined AS (
  SELECT coalesce(k.iata_code, n.iata_code) AS iata_code,
         coalesce(n.airline, '') AS airline,
         CASE WHEN k.iata_code IS NULL THEN 0.0 ELSE k.kpi END AS kpi
  FROM kpis k FULL OUTER JOIN collapsed_names n ON k.iata_code = n.iata_code
),
ranking_outer AS (
  SELECT min(airline) AS airline, kpi FROM outer_joined
  WHERE NOT contains(airline, chr(9)) GROUP BY kpi
)
"""


def _with(body: str) -> str:
    return "WITH " + BASE_VIEWS.strip() + "\n" + body.strip() + "\n"


FLIGHT_LINE_FIELDS = _with("SELECT line_id, raw_fields AS fields, len(raw_fields)::INT AS field_count FROM split_lines")

FLIGHT_LINE_FIELDS_UNQUOTED = _with(
    "SELECT line_id, list_transform(raw_fields, lambda x: replace(x, '\"', '')) AS fields, "
    "len(raw_fields)::INT AS field_count FROM split_lines"
)

FLIGHT_NUMBER_FIELDS = _with("SELECT line_id, year, distance, arrival_delay FROM parsed_flights")

FLIGHT_CANCEL_FLAGS = _with(
    "SELECT line_id, cancelled_text AS flag_text, cancelled FROM parsed_flights WHERE field_count >= 25"
)

INGEST_FLIGHTS = _with("SELECT line_id, year, iata_code, distance, arrival_delay, cancelled FROM flights")

REJECTED_FLIGHT_LINES = _with(
    "SELECT line_id, source_file, line, reason FROM parsed_flights WHERE reason IS NOT NULL"
)

INGEST_AIRLINES = _with("SELECT line_id, iata_code, airline FROM airlines")

INGEST_AIRLINES_QUOTED = _with("SELECT line_id, iata_code, airline FROM airlines_quoted")

REJECTED_AIRLINE_LINES = _with(
    "SELECT line_id, line, 'too_few_fields' AS reason FROM airline_split WHERE len(raw_fields) < 2"
)

AIRLINE_NAMES_COLLAPSED = _with("SELECT iata_code, airline FROM collapsed_names")

STORED_KPI_VALUES = _with("SELECT line_id, run_id, stage, key, kpi FROM stored_values")

REJECTED_STORED_KPI_LINES = _with(
    "SELECT line_id, run_id, stage, line, reason FROM kpi_checked WHERE reason IS NOT NULL"
)

OPERATED_FLIGHTS = _with(
    "SELECT line_id, year, iata_code, distance, arrival_delay, cancelled FROM flights WHERE NOT cancelled"
)

DELAYED_FLIGHTS = _with(
    "SELECT line_id, year, iata_code, distance, arrival_delay, cancelled FROM flights WHERE arrival_delay > 0"
)

FLIGHT_MEASURES = _with("SELECT line_id, iata_code, arrival_delay, distance FROM counted")

CARRIER_TOTALS = _with("SELECT iata_code, total_delay, total_distance FROM totals")

CARRIER_TOTALS_BY_FILE = _with(
    "SELECT source_file, iata_code, sum(arrival_delay)::BIGINT AS total_delay, "
    "sum(distance)::BIGINT AS total_distance FROM counted GROUP BY source_file, iata_code"
)

CARRIER_KPI = _with("SELECT iata_code, kpi FROM kpis")

CARRIER_KPI_NULL_ON_ZERO = _with("SELECT iata_code, kpi_null AS kpi FROM kpis")

CARRIER_FLIGHT_COUNTS = _with(
    """
SELECT iata_code, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE cancelled)::BIGINT AS cancelled_flights,
       count(*) FILTER (WHERE NOT cancelled)::BIGINT AS operated_flights,
       count(*) FILTER (WHERE NOT cancelled AND arrival_delay > 0)::BIGINT AS delayed_flights
FROM flights GROUP BY iata_code
"""
)

OVERALL_DELAY_KPI = _with(
    """
SELECT count(*)::BIGINT AS counted_flights, sum(arrival_delay)::BIGINT AS total_delay,
       sum(distance)::BIGINT AS total_distance,
       CASE WHEN sum(distance) = 0 THEN 'Infinity'::DOUBLE
            ELSE sum(arrival_delay)::DOUBLE / sum(distance)::DOUBLE END AS kpi
FROM counted
"""
)

ORIGIN_AIRPORT_KPI = _with(
    """
SELECT origin, count(*)::BIGINT AS counted_flights,
       CASE WHEN sum(distance) = 0 THEN 'Infinity'::DOUBLE
            ELSE sum(arrival_delay)::DOUBLE / sum(distance)::DOUBLE END AS kpi
FROM counted GROUP BY origin
"""
)

ATTACH_AIRLINE_NAMES = _with(
    "SELECT k.iata_code, a.airline, k.kpi FROM kpis k JOIN airlines a ON a.iata_code = k.iata_code"
)

ATTACH_AIRLINE_NAMES_OUTER = _with("SELECT iata_code, airline, kpi FROM outer_joined")

STACKED_CODE_SOURCES = _with(
    "SELECT iata_code, '' AS airline, kpi FROM kpis "
    "UNION ALL SELECT iata_code, airline, 0.0::DOUBLE AS kpi FROM airlines_quoted"
)

AIRLINE_RANKING = _with("SELECT airline, kpi FROM ranking ORDER BY kpi, airline")

AIRLINE_RANKING_SQL = _with("SELECT airline, kpi FROM ranking_sql ORDER BY kpi NULLS FIRST, airline")

AIRLINE_RANKING_OUTER = _with("SELECT airline, kpi FROM ranking_outer ORDER BY kpi")

AIRLINE_RANKING_POSITIONS = _with(
    "SELECT airline, kpi, (rank() OVER (ORDER BY kpi))::INT AS rank FROM ranking ORDER BY kpi, airline"
)

AIRLINE_RANKING_TOP10 = _with(
    "SELECT (row_number() OVER (ORDER BY kpi, airline))::INT AS position, airline, kpi "
    "FROM ranking ORDER BY kpi, airline LIMIT 10"
)

KPI_TIES_COLLAPSED = _with("SELECT min(airline) AS airline, kpi FROM ranking GROUP BY kpi ORDER BY kpi")

AIRLINE_RANKING_BY_YEAR = _with(
    """
SELECT t.year, a.airline,
       CASE WHEN t.d = 0 THEN 'Infinity'::DOUBLE ELSE t.s::DOUBLE / t.d::DOUBLE END AS kpi
FROM (SELECT year, iata_code, sum(arrival_delay) AS s, sum(distance) AS d FROM counted GROUP BY year, iata_code) t
JOIN airlines a ON a.iata_code = t.iata_code
ORDER BY t.year, kpi, a.airline
"""
)

AIRLINE_RANKING_BY_MONTH = _with(
    """
SELECT t.year, t.month, a.airline,
       CASE WHEN t.d = 0 THEN 'Infinity'::DOUBLE ELSE t.s::DOUBLE / t.d::DOUBLE END AS kpi
FROM (SELECT year, month, iata_code, sum(arrival_delay) AS s, sum(distance) AS d
      FROM counted WHERE month IS NOT NULL GROUP BY year, month, iata_code) t
JOIN airlines a ON a.iata_code = t.iata_code
ORDER BY t.year, t.month, kpi, a.airline
"""
)

AIRLINE_RANKING_BY_FILE = _with(
    """
SELECT t.source_file, a.airline,
       CASE WHEN t.d = 0 THEN 'Infinity'::DOUBLE ELSE t.s::DOUBLE / t.d::DOUBLE END AS kpi
FROM (SELECT source_file, iata_code, sum(arrival_delay) AS s, sum(distance) AS d
      FROM counted GROUP BY source_file, iata_code) t
JOIN airlines a ON a.iata_code = t.iata_code
ORDER BY t.source_file, kpi, a.airline
"""
)

RANKING_MODE_COMPARISON = _with(
    """
SELECT airline,
       count(*) FILTER (WHERE mode = 0)::BIGINT AS rows_mode0,
       count(*) FILTER (WHERE mode = 1)::BIGINT AS rows_mode1,
       count(*) FILTER (WHERE mode = 2)::BIGINT AS rows_mode2,
       min(kpi) FILTER (WHERE mode = 0) AS min_kpi_mode0,
       min(kpi) FILTER (WHERE mode = 1) AS min_kpi_mode1,
       min(kpi) FILTER (WHERE mode = 2) AS min_kpi_mode2
FROM (SELECT airline, kpi, 0 AS mode FROM ranking
      UNION ALL SELECT airline, kpi, 1 FROM ranking_sql
      UNION ALL SELECT airline, kpi, 2 FROM ranking_outer) r
GROUP BY airline
"""
)

REJECTION_SUMMARY = _with(
    """
SELECT source_file, reason, count(*)::BIGINT AS lines, count(DISTINCT line)::BIGINT AS distinct_texts
FROM parsed_flights WHERE reason IS NOT NULL GROUP BY source_file, reason
"""
)

INGEST_RECONCILIATION = _with(
    """
SELECT source_file, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND NOT cancelled AND arrival_delay > 0)::BIGINT AS counted
FROM parsed_flights GROUP BY source_file
"""
)

DUPLICATE_FLIGHT_LINES = _with(
    """
SELECT line, count(*)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS files,
       min(line_id) AS first_line_id
FROM flight_lines GROUP BY line HAVING count(*) >= 2
"""
)

DUPLICATE_AIRLINE_CODES = _with(
    """
SELECT iata_code, count(*)::BIGINT AS row_count, list_sort(list(DISTINCT airline)) AS names
FROM airlines GROUP BY iata_code HAVING count(*) >= 2
"""
)

CODE_SPELLING_VARIANTS = _with(
    """
SELECT normalized, list_sort(list(DISTINCT iata_code)) AS spellings, count(*)::BIGINT AS flights
FROM (SELECT iata_code, translate(trim(iata_code, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalized FROM flights) f
GROUP BY normalized HAVING count(DISTINCT iata_code) >= 2
"""
)

UNMATCHED_FLIGHT_CODES = _with(
    """
SELECT iata_code, counted_flights, kpi FROM kpis k
WHERE NOT EXISTS (SELECT 1 FROM airlines a WHERE a.iata_code = k.iata_code)
"""
)

AIRLINES_WITHOUT_DELAYS = _with(
    """
SELECT iata_code, list_sort(list(DISTINCT airline)) AS names FROM airlines a
WHERE iata_code <> 'IATA_CODE'
  AND NOT EXISTS (SELECT 1 FROM counted c WHERE c.iata_code = a.iata_code)
GROUP BY iata_code
"""
)

ZERO_DISTANCE_CARRIERS = _with(
    "SELECT iata_code, counted_flights, total_delay, total_distance FROM totals WHERE total_distance <= 0"
)

LATE_FLIGHT_LINES = _with(
    """
SELECT * FROM (
  SELECT line_id, source_file, year, month, arrived_at,
         ((year(arrived_at) * 12 + month(arrived_at)) - (year * 12 + month))::INT AS months_late
  FROM flights WHERE month BETWEEN 1 AND 12 AND year <> 0
) WHERE months_late >= 2
"""
)

STORED_JOIN_STAGE = _with(
    """
SELECT coalesce(k.run_id, n.run_id) AS run_id, coalesce(k.iata_code, n.iata_code) AS iata_code,
       coalesce(n.airline, '') AS airline,
       CASE WHEN k.iata_code IS NULL THEN 0.0 ELSE k.kpi END AS kpi
FROM (SELECT run_id, key AS iata_code, coalesce(max(nullif(kpi, 0.0)), 0.0) AS kpi
      FROM stored_values WHERE stage = 'kpi' GROUP BY run_id, key) k
FULL OUTER JOIN (SELECT r.run_id, c.iata_code, c.airline
                 FROM (SELECT DISTINCT run_id FROM kpi_lines) r CROSS JOIN collapsed_names c) n
  ON k.run_id = n.run_id AND k.iata_code = n.iata_code
"""
)

STORED_SORT_STAGE = _with(
    """
SELECT run_id, min(key) AS airline, kpi FROM stored_values WHERE stage = 'joined'
GROUP BY run_id, kpi ORDER BY run_id, kpi
"""
)

STORED_RUN_KPI_DRIFT = _with(
    """
SELECT key, count(DISTINCT run_id)::BIGINT AS runs,
       min(CASE WHEN isfinite(kpi) THEN kpi END) AS min_kpi,
       max(CASE WHEN isfinite(kpi) THEN kpi END) AS max_kpi
FROM stored_values WHERE stage = 'kpi' GROUP BY key
"""
)

PENDING_FLIGHT_FILES = _with(
    """
SELECT f.source_file, f.line_count, coalesce(s.started_count, 0)::BIGINT AS started_count
FROM (SELECT source_file, count(*)::BIGINT AS line_count FROM flight_lines GROUP BY source_file) f
LEFT JOIN (SELECT source_file, count(*) AS started_count FROM load_log
           WHERE status = 'started' GROUP BY source_file) s ON s.source_file = f.source_file
WHERE NOT EXISTS (SELECT 1 FROM load_log l WHERE l.status = 'committed' AND l.source_file = f.source_file)
"""
)

MONTHLY_CARRIER_TOTALS = _with(
    """
SELECT year, month, iata_code, sum(arrival_delay)::BIGINT AS total_delay, sum(distance)::BIGINT AS total_distance
FROM counted WHERE month IS NOT NULL GROUP BY year, month, iata_code
"""
)

ROUTE_DELAY_KPI = _with(
    """
SELECT origin, dest, count(*)::BIGINT AS counted_flights,
       CASE WHEN sum(distance) = 0 THEN 'Infinity'::DOUBLE
            ELSE sum(arrival_delay)::DOUBLE / sum(distance)::DOUBLE END AS kpi
FROM counted GROUP BY origin, dest
"""
)

CARRIER_KPI_TREND = _with(
    """
SELECT iata_code, year, month, counted_flights, kpi,
       lag(kpi) OVER w AS previous_kpi, kpi - lag(kpi) OVER w AS kpi_change
FROM (SELECT iata_code, year, month, count(*)::BIGINT AS counted_flights,
             CASE WHEN sum(distance) = 0 THEN 'Infinity'::DOUBLE
                  ELSE sum(arrival_delay)::DOUBLE / sum(distance)::DOUBLE END AS kpi
      FROM counted WHERE month BETWEEN 1 AND 12 AND year <> 0 GROUP BY iata_code, year, month) m
WINDOW w AS (PARTITION BY iata_code ORDER BY year, month)
"""
)

CANCELLATION_REASONS = _with(
    """
SELECT iata_code, coalesce(replace(raw_fields[26], '"', ''), '') AS cancel_reason,
       count(*)::BIGINT AS cancelled_flights
FROM flights WHERE cancelled GROUP BY ALL
"""
)

DELAY_CAUSE_MINUTES = _with(
    f"""
SELECT iata_code, count(*)::BIGINT AS late_flights,
       sum({_int(_unq('raw_fields[27]'))})::BIGINT AS system_delay,
       sum({_int(_unq('raw_fields[28]'))})::BIGINT AS security_delay,
       sum({_int(_unq('raw_fields[29]'))})::BIGINT AS carrier_delay,
       sum({_int(_unq('raw_fields[30]'))})::BIGINT AS late_aircraft_delay,
       sum({_int(_unq('raw_fields[31]'))})::BIGINT AS weather_delay
FROM flights WHERE NOT cancelled AND arrival_delay >= 15 GROUP BY iata_code
"""
)

AIRLINE_RANKING_BY_ORIGIN = _with(
    """
SELECT t.origin, a.airline,
       CASE WHEN t.d = 0 THEN 'Infinity'::DOUBLE ELSE t.s::DOUBLE / t.d::DOUBLE END AS kpi
FROM (SELECT origin, iata_code, sum(arrival_delay) AS s, sum(distance) AS d FROM counted GROUP BY origin, iata_code) t
JOIN airlines a ON a.iata_code = t.iata_code
ORDER BY t.origin, kpi, a.airline
"""
)

CARRIER_DELAY_DISTRIBUTION = _with(
    """
SELECT iata_code, count(*)::BIGINT AS counted_flights,
       count(*) FILTER (WHERE arrival_delay BETWEEN 1 AND 14)::BIGINT AS delay_1_14,
       count(*) FILTER (WHERE arrival_delay BETWEEN 15 AND 59)::BIGINT AS delay_15_59,
       count(*) FILTER (WHERE arrival_delay BETWEEN 60 AND 179)::BIGINT AS delay_60_179,
       count(*) FILTER (WHERE arrival_delay >= 180)::BIGINT AS delay_180_plus
FROM counted GROUP BY iata_code
"""
)


def _jvm_text_views(source: str, prefix: str) -> str:
    """CTEs that add ``jvm_text`` to every row of ``source`` (column ``x``): the double
    as the JVM prints it, from DuckDB's shortest round-trip digits."""
    p = prefix
    return f"""
{p}1 AS (SELECT *, CAST(abs(x) AS VARCHAR) AS t_s FROM {source}),
{p}2 AS (SELECT *, split_part(t_s, 'e', 1) AS t_m,
              CASE WHEN contains(t_s, 'e') THEN CAST(split_part(t_s, 'e', 2) AS INTEGER) ELSE 0 END AS t_e FROM {p}1),
{p}3 AS (SELECT *, split_part(t_m, '.', 1) AS t_i, split_part(t_m, '.', 2) AS t_f FROM {p}2),
{p}4 AS (SELECT *,
              CASE WHEN ltrim(t_i, '0') <> '' THEN length(ltrim(t_i, '0')) - 1 + t_e
                   ELSE -(length(t_f) - length(ltrim(t_f, '0'))) - 1 + t_e END AS t_x,
              coalesce(nullif(rtrim(ltrim(t_i || t_f, '0'), '0'), ''), '0') AS t_d FROM {p}3),
{p}5 AS (SELECT *, rpad(t_d, CAST(greatest(t_x + 1, length(t_d)) AS INTEGER), '0') AS t_p FROM {p}4),
{p} AS (SELECT *,
              CASE WHEN x IS NULL THEN 'null'
                   WHEN isnan(x) THEN 'NaN'
                   WHEN isinf(x) THEN CASE WHEN x > 0 THEN 'Infinity' ELSE '-Infinity' END
                   WHEN x = 0 THEN CAST(x AS VARCHAR)
                   ELSE (CASE WHEN x < 0 THEN '-' ELSE '' END) ||
                        CASE WHEN t_x >= 0 AND t_x < 7
                               THEN left(t_p, t_x + 1) || '.' ||
                                    coalesce(nullif(substr(t_p, t_x + 2), ''), '0')
                             WHEN t_x < 0 AND t_x >= -3
                               THEN '0.' || repeat('0', CAST(greatest(-t_x - 1, 0) AS BIGINT)) || t_d
                             ELSE left(t_d, 1) || '.' || coalesce(nullif(substr(t_d, 2), ''), '0') || 'E' || t_x
                        END
              END AS jvm_text FROM {p}5)"""


KPI_TABLE_EXPORT = _with(
    ", kpi_rows AS (SELECT iata_code, kpi AS x FROM kpis),"
    + _jvm_text_views("kpi_rows", "kpi_text")
    + """
SELECT (row_number() OVER (ORDER BY iata_code))::INT AS line_no, iata_code || chr(9) || jvm_text AS line
FROM kpi_text
"""
)

RANKING_REPORT_LINES = _with(
    """, report_rows AS (
  SELECT 'tuple' AS style, airline, kpi AS x, row_number() OVER (ORDER BY kpi NULLS FIRST, airline) AS position
  FROM ranking
  UNION ALL
  SELECT 'bracket', airline, kpi, row_number() OVER (ORDER BY kpi NULLS FIRST, airline) FROM ranking_sql
  UNION ALL
  SELECT 'tsv', airline, kpi, row_number() OVER (ORDER BY kpi NULLS FIRST, airline) FROM ranking_outer
),"""
    + _jvm_text_views("report_rows", "report_text")
    + """
SELECT style, position::INT AS position,
       CASE style WHEN 'tuple' THEN '(' || airline || ',' || jvm_text || ')'
                  WHEN 'bracket' THEN '[' || airline || ',' || jvm_text || ']'
                  ELSE airline || chr(9) || jvm_text END AS line
FROM report_text
"""
)

AIRLINE_RANKING_HISTORY = _with(
    """, months AS (
  SELECT DISTINCT date_trunc('month', arrived_at)::DATE AS as_of_month FROM flight_lines
), standings AS (
  SELECT m.as_of_month, f.iata_code, sum(f.arrival_delay)::DOUBLE AS delay, sum(f.distance)::DOUBLE AS distance
  FROM months m JOIN counted f ON date_trunc('month', f.arrived_at)::DATE <= m.as_of_month
  GROUP BY ALL
), named AS (
  SELECT as_of_month, airline, CASE WHEN distance = 0 THEN 'Infinity'::DOUBLE ELSE delay / distance END AS kpi
  FROM standings JOIN airlines USING (iata_code)
)
SELECT as_of_month, airline, kpi, rank() OVER (PARTITION BY as_of_month ORDER BY kpi)::INT AS rank FROM named
"""
)

ROUTE_ADJUSTED_AIRLINE_RANKING = _with(
    """, norms AS (SELECT *, avg(arrival_delay) OVER (PARTITION BY origin, dest) AS norm FROM counted),
scores AS (
  SELECT iata_code, sum(arrival_delay)::BIGINT AS total_delay, sum(norm) AS expected_delay FROM norms GROUP BY iata_code
)
SELECT iata_code, airline, total_delay, expected_delay, total_delay / expected_delay AS score
FROM scores JOIN airlines USING (iata_code) ORDER BY score, airline, iata_code
"""
)


def _number(field: int) -> str:
    """The integer in a field of a line, NULL when empty, absent or invalid."""
    return _int(f"nullif({_unq(f'raw_fields[{field + 1}]')}, '')")


def _clock(field: int) -> str:
    """Minutes after midnight of an hhmm field."""
    n = _number(field)
    return f"(CASE WHEN {n} BETWEEN 0 AND 2359 AND {n} % 100 < 60 THEN {n} // 100 * 60 + {n} % 100 END)"


_DATED_FLIGHTS = f""", dated AS (
  SELECT *, try_cast(
    CASE WHEN {_number(0)} BETWEEN 1 AND 9999
         THEN format('{{:04d}}-{{:02d}}-{{:02d}}', {_number(0)}, {_number(1)}, {_number(2)}) END AS DATE) AS flight_date
  FROM flights
)"""

CURRENT_FLIGHTS = _with(
    _DATED_FLIGHTS
    + f""", keyed AS (
  SELECT flight_date, iata_code, {_unq('raw_fields[6]')} AS flight_number, origin, dest AS destination, distance,
         arrival_delay, cancelled, nullif({_unq('raw_fields[26]')}, '') AS cancel_reason,
         {_number(26)} AS system_delay, {_number(27)} AS security_delay, {_number(28)} AS carrier_delay,
         {_number(29)} AS late_aircraft_delay, {_number(30)} AS weather_delay, line_id, arrived_at
  FROM dated WHERE flight_date IS NOT NULL
)
SELECT * EXCLUDE (arrived_at), count(*) OVER same_flight AS versions FROM keyed
WINDOW same_flight AS (PARTITION BY flight_date, iata_code, flight_number, origin, destination)
QUALIFY row_number() OVER (
  PARTITION BY flight_date, iata_code, flight_number, origin, destination ORDER BY arrived_at DESC, line_id DESC) = 1
"""
)

MISSED_CONNECTIONS = _with(
    _DATED_FLIGHTS
    + f""", timed AS (
  SELECT iata_code, origin, dest, epoch(flight_date)::BIGINT // 60 AS midnight,
         {_clock(9)} AS departs, {_clock(20)} AS arrives, {_number(11)} AS left_late, {_number(22)} AS came_late
  FROM dated WHERE NOT cancelled
), placed AS (
  SELECT *, midnight + departs AS leaves,
         midnight + arrives + CASE WHEN arrives < departs THEN 1440 ELSE 0 END AS comes
  FROM timed
)
SELECT a.dest AS airport, a.iata_code, count(*) AS connections,
       count(*) FILTER (b.leaves + b.left_late < a.comes + a.came_late + 30) AS missed
FROM placed a JOIN placed b ON a.dest = b.origin AND b.leaves BETWEEN a.comes + 30 AND a.comes + 180
WHERE a.dest <> '' AND b.dest <> a.origin AND a.came_late IS NOT NULL AND b.left_late IS NOT NULL
GROUP BY ALL
"""
)

RANKING_CONFIDENCE = _with(
    f""", days AS (
  SELECT iata_code, sum(arrival_delay)::DOUBLE AS delay, sum(distance)::DOUBLE AS distance
  FROM counted GROUP BY iata_code, {', '.join(_unq(f'raw_fields[{i}]') for i in (1, 2, 3))}
), whole AS (
  SELECT iata_code, sum(delay) AS delay, sum(distance) AS distance, count(*) AS n FROM days GROUP BY iata_code
), errors AS (
  SELECT w.iata_code, any_value(CASE WHEN w.distance = 0 THEN 'Infinity'::DOUBLE ELSE w.delay / w.distance END) AS kpi,
         CASE WHEN any_value(w.n) > 1 AND any_value(w.distance) <> 0 THEN
           sqrt(any_value(w.n) / (any_value(w.n) - 1) * sum((d.delay - w.delay / nullif(w.distance, 0) * d.distance) ** 2))
           / abs(any_value(w.distance)) END AS s
  FROM whole w JOIN days d ON d.iata_code = w.iata_code GROUP BY w.iata_code
), ranges AS (
  SELECT iata_code, airline, kpi, kpi - 1.96 * s AS kpi_low, kpi + 1.96 * s AS kpi_high
  FROM errors JOIN airlines USING (iata_code)
)
SELECT *, 1 + (SELECT count(*) FROM ranges o WHERE o.kpi_high < r.kpi_low) AS best_rank,
       (SELECT count(*) FROM ranges) - (SELECT count(*) FROM ranges o WHERE o.kpi_low > r.kpi_high) AS worst_rank
FROM ranges r
"""
)

SCHEDULE_PADDING = _with(
    f""", timed AS (
  SELECT iata_code, year, {_number(14)} AS scheduled, median({_number(15)}) OVER (PARTITION BY origin, dest) AS need
  FROM flights WHERE NOT cancelled AND {_number(14)} > 0 AND {_number(15)} > 0
)
SELECT iata_code, year, count(*) AS flights, avg(scheduled - need) AS padding FROM timed GROUP BY ALL
"""
)
