"""Text outputs: report lines and headerless tab-separated tables.

Numbers are printed as the JVM prints doubles (``0.0734``, ``1.0E-4``, ``Infinity``);
see :func:`tarmac.functions.text.java_double_text`. Names are written verbatim,
without quoting or escaping, so a name holding a tab or comma is written as is.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import java_double_text

# Report line layouts: the tuple print, the row print and the tab-separated table.
STYLES = {
    "tuple": ("(", ",", ")"),
    "bracket": ("[", ",", "]"),
    "tsv": ("", "\t", ""),
}


def format_report(style: str, name: str = "airline", value: str = "kpi") -> Column:
    """One report line per row; a NULL KPI prints as ``null``."""
    try:
        left, sep, right = STYLES[style]
    except KeyError:
        raise ValueError(f"style must be one of {sorted(STYLES)}, not {style!r}") from None
    text = F.coalesce(java_double_text(value), F.lit("null"))
    return F.concat(F.lit(left), F.col(name), F.lit(sep), text, F.lit(right))


def print_report(df: DataFrame, style: str, out=None) -> int:
    """Print a ranking's report lines in order; returns the number of lines.

    Lines are fetched one partition at a time, so the driver never holds more than
    one partition of the (already small) ranking.
    """
    count = 0
    for row in df.select(format_report(style).alias("line")).toLocalIterator():
        print(row["line"], file=out)
        count += 1
    return count


def write_kpi_table(df: DataFrame, path: str, key: str, order_by: list[str] | None = None) -> None:
    """Write ``key<TAB>kpi`` lines as one headerless, unquoted text file, replacing
    anything at ``path``.

    ``order_by`` names the columns of ``df`` that fix the line order (default: the
    key). The table holds one row per code or airline, so a single part file is
    small; the rows are sorted inside that one partition, which fixes their order in
    the file.
    """
    order = list(order_by) if order_by is not None else [key]
    lines = df.select(*dict.fromkeys([key, "kpi", *order])).withColumn("value", format_report("tsv", key))
    (
        lines.repartition(1)
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a written text table back as ``line_no, line`` in file order.

    Each file is read whole and split at line breaks, so numbering follows the bytes
    of the file; a table written by :func:`write_kpi_table` is one file.
    """
    files = spark.read.text(path, wholetext=True).where(F.col("value") != "")
    body = F.regexp_replace("value", "\n$", "")
    exploded = files.select(F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return exploded.select((F.col("pos") + 1).cast("int").alias("line_no"), "line").orderBy("line_no")


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file unless it exists; whether this call created it.

    The text is written under another name and then moved, so a stop leaves the whole file
    or none, and of several calls at once one wins. The file system refuses to move onto an
    existing file; HDFS checks and moves in one step.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    part = hadoop.Path(target.getParent(), f".{uuid.uuid4().hex}")
    stream = target.getFileSystem(conf).create(part)
    stream.write(bytearray(text.encode()))
    stream.close()
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(part, target, no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        target.getFileSystem(conf).delete(part, False)
        return False
    return True
