"""Reader for stored tab-separated ``KEY<TAB>KPI`` lines written by earlier runs.

The key is a carrier code (stage ``kpi``) or an airline name (stage ``joined``). A line
is split at every tab with trailing empty fields dropped; it needs two fields, and field
1 must read as a double (a signed decimal or scientific number, ``Infinity`` or ``NaN``,
surrounding blanks ignored). A name that holds a tab shifts the number to a later
field, so such a line is unreadable, as it was for the job that consumed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import bind_columns, double_or_null, field, split_fields

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"


def parse_kpi_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``key, kpi`` and ``reason`` (NULL when readable)."""
    split = bind_columns(lines, _fields=split_fields("line", "\t"))
    f = F.col("_fields")
    read = bind_columns(split, key=field(f, 0, unquote=False), kpi=double_or_null(field(f, 1, unquote=False)))
    reason = F.when(F.size(f) < 2, F.lit(TOO_FEW_FIELDS)).when(F.col("kpi").isNull(), F.lit(BAD_NUMBER))
    return read.select(*lines.columns, "key", "kpi", reason.alias("reason"))


def stored_kpi_values(lines: DataFrame) -> DataFrame:
    """Readable lines as ``line_id, run_id, stage, key, kpi``."""
    return (
        parse_kpi_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_id", "run_id", "stage", "key", "kpi")
    )


def rejected_stored_kpi_lines(lines: DataFrame) -> DataFrame:
    """Unreadable lines as ``line_id, run_id, stage, line, reason``."""
    return (
        parse_kpi_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "run_id", "stage", "line", "reason")
    )


def read_kpi_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published ``KEY<TAB>KPI`` text table back as ``key, kpi``.

    Unreadable lines are skipped, as the consuming stage skipped them. Lines end at
    ``\n`` only, the separator the writer uses, so a carriage return stays inside a
    line.
    """
    lines = spark.read.text(path, lineSep="\n").select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line"))
    return parse_kpi_lines(lines).where(F.col("reason").isNull()).select("key", "kpi")
