"""Parser for the airline file (``CODE,NAME`` lines).

Lines are split at every comma with no quoting rules and trailing empty fields are
dropped; a line needs two fields. Field 0 is the code and field 1 the name, both kept
verbatim (no trimming, no case folding); later fields are ignored. The header line
parses like any other line and gives the row ``(IATA_CODE, AIRLINE)``: the inner-join
rankings drop it only because no flight carries that code.

Two variants exist. The Spark rankings delete double quotes from each field, so
``"Name, Inc."`` reads as ``Name``. The staged ranking keeps the quotes and instead
excludes the header by its code value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import bind_columns, field, split_fields

# The code of the airline file's header line, excluded by value in the staged ranking.
HEADER_CODES = ("IATA_CODE",)

TOO_FEW_FIELDS = "too_few_fields"


def parse_airline_lines(lines: DataFrame, strip_quotes: bool = True) -> DataFrame:
    """All airline lines with ``iata_code, airline`` and ``reason`` (NULL when parsed)."""
    split = bind_columns(lines.select("line_id", "line"), _fields=split_fields("line", ","))
    f = F.col("_fields")
    return split.select(
        "line_id",
        "line",
        field(f, 0, unquote=strip_quotes).alias("iata_code"),
        field(f, 1, unquote=strip_quotes).alias("airline"),
        F.when(F.size(f) < 2, F.lit(TOO_FEW_FIELDS)).alias("reason"),
    )


def ingest_airlines(lines: DataFrame, strip_quotes: bool = True) -> DataFrame:
    """Parsed airlines: ``line_id, iata_code, airline``; repeated lines each give a row."""
    return (
        parse_airline_lines(lines, strip_quotes)
        .where(F.col("reason").isNull())
        .select("line_id", "iata_code", "airline")
    )


def exclude_keys(df: DataFrame, key: str, values: Iterable[str] = HEADER_CODES) -> DataFrame:
    """Drop rows whose ``key`` is exactly one of ``values``."""
    return df.where(~F.col(key).isin(*values))


def ingest_airlines_quoted(lines: DataFrame) -> DataFrame:
    """Airlines as the staged ranking reads them: quotes kept, header code excluded."""
    return exclude_keys(ingest_airlines(lines, strip_quotes=False), "iata_code")


def rejected_airline_lines(lines: DataFrame) -> DataFrame:
    """Airline lines with fewer than two fields: ``line_id, line, reason``."""
    return (
        parse_airline_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "line", "reason")
    )
